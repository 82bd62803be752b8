"""Seeded train/test split of exact size, vector validation and hash sampling.

Each row's key is the md5 of ``"<seed>:<id>"``. Rows in (key, id) order are numbered without a
global sort (:mod:`vectorloom.operators.numbering`); the first ``t`` are the test set and the
rest the train set. The split is repeatable and disjoint, and positions within each half follow
the same order, so ``neighbor_pos`` values index the train table as written.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.functions.text import seeded_md5
from vectorloom.functions.vectors import has_nan, has_null, length
from vectorloom.operators.numbering import number_by_hex


def resolve_test_size(test_size: float | int, n: int) -> int:
    """A count, or, below 1, a fraction of ``n`` rounded up; must leave both halves non-empty."""
    t = math.ceil(Fraction(str(test_size)) * n) if test_size < 1 else int(test_size)
    if not 1 <= t <= n - 1:
        raise ValueError(f"test size {test_size} gives {t} test rows of {n}; it must be between 1 and n-1")
    return t


def split(vectors: DataFrame, id_col: str = "row_pos", test_size: float | int = 10_000,
          seed: int = 42) -> tuple[DataFrame, int, int]:
    """Add ``split`` ("test" or "train") and ``split_pos`` (0-based rank within its half).

    Returns the frame, the test count and the row count.
    """
    keyed = vectors.withColumn("_key", seeded_md5(seed, F.col(id_col)))
    ranked, n = number_by_hex(keyed, "_key", id_col, "_rank")
    t = resolve_test_size(test_size, n)
    out = (ranked.withColumn("split", F.when(F.col("_rank") < F.lit(t), F.lit("test")).otherwise(F.lit("train")))
                 .withColumn("split_pos", F.when(F.col("_rank") < F.lit(t), F.col("_rank"))
                             .otherwise(F.col("_rank") - F.lit(t)))
                 .drop("_key", "_rank"))
    return out, t, n


def vector_dim(vectors: DataFrame, vec: str = "embedding") -> int:
    """The common length of all vectors; raises on mixed lengths, a null vector, a NaN or a null element."""
    row = vectors.agg(F.min(length(F.col(vec))).alias("lo"), F.max(length(F.col(vec))).alias("hi"),
                      F.count_if(F.col(vec).isNull()).alias("n_null_vec"),
                      F.count_if(has_nan(F.col(vec))).alias("n_nan"),
                      F.count_if(has_null(F.col(vec))).alias("n_null"),
                      F.count(F.lit(1)).alias("n")).first()
    if row["n"] == 0:
        raise ValueError("no vectors")
    if row["n_null_vec"] or row["n_nan"] or row["n_null"]:
        raise ValueError(f"{row['n_null_vec']} null vectors, {row['n_nan']} with a NaN, "
                         f"{row['n_null']} with a null element")
    if row["lo"] != row["hi"]:
        raise ValueError(f"vectors have lengths from {row['lo']} to {row['hi']}")
    return int(row["lo"])


def split_shape(split_df: DataFrame, vec: str = "embedding") -> DataFrame:
    """Per split: vector count, shortest and longest vector, vectors with a null or a NaN."""
    v = F.col(vec)
    return (split_df.groupBy("split")
                    .agg(F.count(F.lit(1)).alias("n_vectors"),
                         F.min(length(v)).cast("int").alias("min_dim"),
                         F.max(length(v)).cast("int").alias("max_dim"),
                         F.count_if(has_null(v)).alias("n_null_values"),
                         F.count_if(has_nan(v)).alias("n_nan")))


def hash_sample(df: DataFrame, id_col: str = "row_pos", fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows whose md5 of ``"<seed>:<id>"`` (first 15 hex digits) is below ``fraction * 16**15``.

    The threshold is computed exactly from the decimal fraction, so a larger fraction keeps
    every row a smaller one keeps, and the same seed always gives the same sample.
    """
    threshold = math.ceil(Fraction(str(fraction)) * 16 ** 15)
    value = F.conv(F.substring(seeded_md5(seed, F.col(id_col)), 1, 15), 16, 10).cast("bigint")
    return df.filter(value < F.lit(threshold))


def leakage(split_df: DataFrame, id_col: str = "row_pos", vec: str = "embedding") -> DataFrame:
    """Test rows with a train row of equal vector or equal (title, text), null equal to null.

    Train rows are first aggregated per vector and per text, so a value repeated across many
    train rows joins as one row and no pairs are produced.
    """
    test = split_df.filter(F.col("split") == "test")
    train = split_df.filter(F.col("split") == "train")
    by_vec = (train.groupBy(F.col(vec).alias("_v"))
                   .agg(F.count(F.lit(1)).alias("n_same_vector"), F.min(id_col).alias("_first_v")))
    by_text = (train.groupBy(F.col("title").alias("_ti"), F.col("text").alias("_tx"))
                    .agg(F.count(F.lit(1)).alias("n_same_text"), F.min(id_col).alias("_first_t")))
    q = test.select(F.col(id_col).alias("query_id"), vec, "title", "text")
    joined = (q.join(by_vec, q[vec] == by_vec["_v"], "left")
               .join(by_text, q["title"].eqNullSafe(by_text["_ti"]) & q["text"].eqNullSafe(by_text["_tx"]), "left"))
    return (joined.select("query_id",
                          F.coalesce("n_same_vector", F.lit(0)).cast("bigint").alias("n_same_vector"),
                          F.coalesce("n_same_text", F.lit(0)).cast("bigint").alias("n_same_text"),
                          F.least("_first_v", "_first_t").alias("first_train_id"))
                  .filter((F.col("n_same_vector") > 0) | (F.col("n_same_text") > 0)))
