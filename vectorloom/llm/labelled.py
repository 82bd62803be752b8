"""Bounded samples of labelled documents, from which the classifiers learn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts of at most ``most`` labelled documents, half of either label where there are enough.

    Returns ``doc_id``, ``label`` (0 or 1), ``text`` and ``weight``. Weighted examples have the label
    shares of all labelled documents, so that scores don't shift with the size of the table; the
    smaller weight is 1. The choice follows a hash of the id, so it is the same in every run. Labels
    other than 0 and 1, and rows without id or text, are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null").distinct()
    order = F.xxhash64("doc_id", F.lit("sample"))
    half = max(1, most // 2)
    counts = dict(known.where("label in (0, 1)").groupBy("label").count().collect())
    stands_for = {value: max(1.0, n / half) for value, n in counts.items()}
    chosen = [known.where(F.col("label") == value).orderBy(order, "doc_id").limit(half)
              .withColumn("weight", F.lit(stands_for.get(value, 1.0) / min(stands_for.values(), default=1.0))) for value in (0, 1)]
    return (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "label", "text", "weight"))
