"""Connected components of a link table, as joins over written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.session import cut


def components(links: DataFrame) -> DataFrame:
    """Label every id in ``links`` (a, b) with the smallest id it can reach: columns (id, label).

    Each pass takes the smallest label among an id's neighbours and then that label's own label,
    so chains shorten quickly. Only the number of changed rows reaches the driver. Every pass is
    written to the shared folder, so a lost executor never costs more than one pass.
    """
    both = cut(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
               "links")
    labels = cut(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                 .select("id", F.least("id", "near").alias("label")), "labels")
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near")))
        roots = labels.select(F.col("id").alias("label"), F.col("label").alias("root"))
        passed = cut(labels.withColumnRenamed("label", "old").join(near, "id")
                     .select("id", "old", F.least("old", "near").alias("label"))
                     .join(roots, "label")
                     .select("id", F.least("label", "root").alias("label"), "old"), "labels")
        labels = passed.select("id", "label")
        if passed.where("label != old").isEmpty():
            return labels
