"""Rows of a published dataset that a corrected release leaves out, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.functions.text import model_input
from vectorloom.functions.vectors import has_non_finite, has_null, length


def usual_length(vectors: DataFrame) -> int | None:
    """The most common vector length, the smaller one of equally common ones."""
    row = (vectors.where("embedding is not null").groupBy(length(F.col("embedding")).alias("n")).count()
           .orderBy(F.desc("count"), "n").first())
    return row and row.n


def with_fault(rows: DataFrame) -> DataFrame:
    """Add ``reason``, the first fault of a published row, or null for a good one.

    ``null``: an empty field among ``_id``, title and text. ``vector``: no vector, one of an unusual length, or an
    element that is null, NaN or infinite. ``repeat``: a good row with a smaller ``row_pos`` has the same
    model input. Inputs meet as digests, and the first row of each is found before anything is
    joined, so an input that many rows share makes no hot key.
    """
    v = F.col("embedding")
    own = (F.when(F.col("_id").isNull() | F.col("title").isNull() | F.col("text").isNull(), "null")
           .when(v.isNull() | (length(v) != F.lit(usual_length(rows))) | has_null(v) | has_non_finite(v), "vector"))
    marked = rows.withColumn("_own", own)
    first = (marked.where("_own is null").groupBy(F.sha2(model_input(F.col("title"), F.col("text")), 256).alias("_input"))
             .agg(F.min("row_pos").alias("row_pos")).select("row_pos", F.lit(True).alias("_first")))
    return (marked.join(first, "row_pos", "left")
            .withColumn("reason", F.coalesce("_own", F.when(F.col("_first").isNull(), "repeat"))).drop("_own", "_first"))
