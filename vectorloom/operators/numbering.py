"""Dense 0-based numbering of rows in the order of a unique key, without a global sort.

A window over a whole table runs in one task. Instead the keys are cut into ordered buckets; one
small aggregate counts the rows of each bucket, the running offsets of those counts (one value per
bucket, so their size is known) are broadcast, and rows are numbered within their bucket. Buckets
follow the key order, so offset + rank within bucket is the global rank. The borders of a long key come
from its approximate quantiles, so a few keys far from the rest don't put the rest into one bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows a single bucket should hold.
ROWS_PER_BUCKET = 2_000_000
# Upper bound on buckets, so the broadcast offset table stays small.
MAX_BUCKETS = 200_000
# Parts of about equal numbers of rows that a long key's range is cut into first.
CELLS = 64
# Leading hex digits of an md5 key used for its bucket.
HEX_DIGITS = 6


def _bucket_count(spark, rows: int) -> int:
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(MAX_BUCKETS, max(parts, math.ceil(rows / ROWS_PER_BUCKET))))


def cell_of(key: str, starts: list[int], first: int = 0) -> str:
    """SQL for the number of the last start that is not above the key, by halving."""
    if len(starts) == 1:
        return str(first)
    middle = len(starts) // 2
    return (f"if({key} < {starts[middle]}L, {cell_of(key, starts[:middle], first)}, "
            f"{cell_of(key, starts[middle:], first + middle)})")


def number_by_long(df: DataFrame, key: str, out: str = "position") -> tuple[DataFrame, int]:
    """Number rows 0, 1, 2, ... in ascending order of a unique, non-null long column.

    Returns the numbered frame and the row count. Two small actions run on the driver: the key's range
    and quantiles, and the per-bucket counts (one row per bucket). Each cell between two quantiles is cut
    into buckets of equal width.
    """
    name, shares = f"`{key}`", ", ".join(f"{i / CELLS}D" for i in range(1, CELLS))
    n, lo, hi, inner = df.selectExpr(f"count({name})", f"min({name})", f"max({name})", f"percentile_approx({name}, array({shares}), {100 * CELLS})").first()
    if lo is None:
        return df.withColumn(out, F.lit(None).cast("bigint")), 0
    starts = sorted({lo, *inner})
    per_cell = math.ceil(_bucket_count(df.sparkSession, n) / len(starts))
    widths = [max(1, math.ceil((end - start) / per_cell)) for start, end in zip(starts, [*starts[1:], hi + 1], strict=True)]
    at = lambda values: f"element_at(array({', '.join(f'{v}L' for v in values)}), _nb_cell + 1)"
    bucket = F.expr(f"_nb_cell * {per_cell}L + floor(({name} - {at(starts)}) / {at(widths)})").cast("bigint")
    numbered, total = _number(df.withColumn("_nb_cell", F.expr(cell_of(name, starts))), bucket, [F.col(name)], out)
    return numbered.drop("_nb_cell"), total


def number_by_hex(df: DataFrame, hex_key: str, tie: str, out: str) -> tuple[DataFrame, int]:
    """Number rows in ascending order of (lowercase hex string, unique tie-break column).

    The hex key is a uniform hash, so buckets cut by its leading digits are balanced.
    """
    spark = df.sparkSession
    nb = _bucket_count(spark, 16 ** HEX_DIGITS)
    nb = min(nb, 16 ** HEX_DIGITS)
    lead = F.conv(F.substring(F.col(hex_key), 1, HEX_DIGITS), 16, 10).cast("bigint")
    bucket = (lead * F.lit(nb)).cast("bigint") / F.lit(16 ** HEX_DIGITS)
    bucket = F.floor(bucket).cast("bigint")
    return _number(df, bucket, [F.col(hex_key), F.col(tie)], out)


def _number(df: DataFrame, bucket: Column, order: list[Column], out: str) -> tuple[DataFrame, int]:
    spark = df.sparkSession
    keyed = df.withColumn("_nb_bucket", bucket)
    counts = sorted((r[0], r[1]) for r in keyed.groupBy("_nb_bucket").count().collect())
    offsets, total = [], 0
    for b, n in counts:
        offsets.append((b, total))
        total += n
    if not offsets:
        return df.withColumn(out, F.lit(None).cast("bigint")), 0
    offset_df = spark.createDataFrame(offsets, "_nb_bucket bigint, _nb_offset bigint")
    w = Window.partitionBy("_nb_bucket").orderBy(*order)
    numbered = (keyed.withColumn("_in_bucket", F.row_number().over(w))
                     .join(F.broadcast(offset_df), "_nb_bucket")
                     .withColumn(out, F.col("_nb_offset") + F.col("_in_bucket") - F.lit(1))
                     .drop("_nb_bucket", "_in_bucket", "_nb_offset"))
    return numbered, total
