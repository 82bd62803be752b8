"""Checks and transforms of a published text-plus-vector dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.functions.vectors import float_key, has_nan, has_non_finite, has_null, is_zero, length, norm, unit

VECTOR_ISSUES = ("bad_length", "null_value", "nan", "zero", "not_unit")


def common_dim(df: DataFrame, vec: str = "embedding") -> int | None:
    """The most common vector length, ties to the smaller."""
    top = (df.groupBy(length(F.col(vec)).alias("d")).count()
             .orderBy(F.col("count").desc(), F.col("d")).limit(1).collect())
    return int(top[0]["d"]) if top else None


def validate(df: DataFrame, dim: int | None = None, tolerance: float = 1e-3, strict: bool = False) -> DataFrame:
    """One row per (row_pos, issue): bad length, null element, non-finite element, zero vector,
    norm off unit by more than ``tolerance``, missing title or text, ``_id`` held by another row.

    In strict mode the job fails when any vector issue exists, before ground truth is built on it.
    """
    dim = common_dim(df) if dim is None else dim
    v = F.col("embedding")
    ids = (df.filter(F.col("_id").isNotNull()).groupBy("_id").agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") > 1).select("_id", F.lit(True).alias("_repeated")))
    n = norm(v)
    checks = [
        ("bad_length", length(v) != F.lit(dim)),
        ("null_value", has_null(v)),
        ("nan", has_non_finite(v)),
        ("zero", is_zero(v)),
        ("not_unit", ~has_null(v) & ~has_nan(v) & (F.abs(n - F.lit(1.0)) > F.lit(tolerance))),
        ("null_text", F.col("title").isNull() | F.col("text").isNull()),
        ("repeated_id", F.coalesce(F.col("_repeated"), F.lit(False))),
    ]
    flagged = df.join(ids, "_id", "left")
    issues = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]), lambda x: x.isNotNull())
    out = flagged.select("row_pos", "_id", F.explode(issues).alias("issue")).select("row_pos", "issue", "_id")
    if strict:
        bad = out.filter(F.col("issue").isin(*VECTOR_ISSUES)).limit(1).collect()
        if bad:
            raise ValueError(f"row {bad[0]['row_pos']}: {bad[0]['issue']}; fix the vectors before ground truth")
    return out


def normalize(df: DataFrame) -> DataFrame:
    """Vectors scaled to unit length; null (``ok`` false) when the norm is 0 or an element is not finite."""
    v = F.col("embedding")
    original = F.when(~has_null(v) & ~F.exists(v, lambda x: F.isnan(x)), norm(v))
    return df.select("row_pos", unit(v).alias("embedding"), original.alias("norm")) \
             .withColumn("ok", F.col("embedding").isNotNull())


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Vector values held by two or more rows, with their ids, texts and row positions.

    The grouping key treats 0.0 and -0.0 as one value. The row position list is the answer
    itself, so it grows with the number of copies of a vector.
    """
    return (df.groupBy(float_key(F.col("embedding")).alias("_v"))
              .agg(F.min("row_pos").alias("first_row_pos"), F.count(F.lit(1)).alias("n_rows"),
                   F.count_distinct("_id").alias("n_ids"),
                   F.count_distinct(F.struct("text")).alias("n_texts"),
                   F.sort_array(F.collect_list("row_pos")).alias("row_positions"))
              .filter(F.col("n_rows") >= 2)
              .select("first_row_pos", "n_rows", "n_ids", "n_texts", "row_positions"))
