"""Contiguous shards of equal byte size, from prefix sums over ordered parts of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.session import cut

# Bytes counted for a document beside its text, such as its length and id in a shard file.
ROW_BYTES = 8


def in_ordered_parts(rows: DataFrame, key: str) -> DataFrame:
    """Adds ``part``: rows of one part all precede, in the order of ``key``, those of the next.

    Part borders follow a sample of the keys, so gaps and outliers in them don't matter. The frame
    should be narrow: it is written once, which fixes the parts.
    """
    rows = cut(rows, "narrow")
    return cut(rows.repartitionByRange(key).withColumn("part", F.spark_partition_id()), "parts")


def shards_by_bytes(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Cut ``docs``, in the order of ``doc_id``, into contiguous shards of nearly equal size.

    Returns per row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8; a null text has none),
    ``text_crc32`` (of the UTF-8 text; 0 for a null or empty one), ``shard`` from 0 and ``slot``,
    the row's gapless place in its shard. A document belongs to the shard that holds its middle
    byte, so a shard misses its share by at most one document, however long. Rows without an id
    come first; repeated ids stay side by side. Other columns of ``docs`` are ignored.

    Texts are read once and never shuffled. Each part sums its own rows; the running totals over
    the parts, one row each, place every part in the whole.
    """
    text = F.coalesce("text", F.lit(""))
    rows = in_ordered_parts(docs.select("doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("bigint").alias("size"),
                                        F.crc32(text).alias("text_crc32")), "doc_id")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
             .select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
                     F.sum("bytes").over(Window.partitionBy()).alias("total")))
    inside = Window.partitionBy("part").orderBy("doc_id", "size", "text_crc32")
    end = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (rows.join(parts, "part")
              .withColumn("place", F.col("rows_before") + F.row_number().over(inside))
              .withColumn("end", end)
              .withColumn("shard", F.expr(f"int((2 * `end` - size) * {shards} div (2 * total))"))
              .select("doc_id", "size", "text_crc32", "shard", "place"))
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))
    # One row per shard.
    return (placed.join(F.broadcast(starts), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot")))
