"""A table kept current by upserts: each batch appends its rows, reads resolve the latest per key.

Batch ``b`` writes its rows to ``<path>/batch=<b>`` with overwrite, so a batch replayed after a
failure replaces its own earlier attempt and nothing else: the upsert is idempotent per batch id.
A read keeps, per key, the row with the greatest ``(order column, batch)``, so a row older than
one already applied never wins. Appends touch only the new batch's files.
"""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.sources.npy import exists_dir, filesystem


class KeyedTable:
    """Rows keyed by ``keys``; ``order`` ranks versions of a key; ``partition_by`` lays batches out in
    folders so a read filtered on those columns prunes the folders it does not need."""

    def __init__(self, path: str, keys: list[str], order: str | None = None,
                 partition_by: list[str] | None = None):
        self.path = path.rstrip("/")
        self.keys = keys
        self.order = order
        self.partition_by = partition_by or []

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        writer = rows.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/batch={batch_id}")

    def batches(self) -> list[int]:
        if not exists_dir(self.path):
            return []
        fs, p = filesystem(self.path)
        out = []
        for info in fs.get_file_info(pafs.FileSelector(p)):
            if info.base_name.startswith("batch=") and \
                    fs.get_file_info(f"{info.path}/_SUCCESS").type == pafs.FileType.File:
                out.append(int(info.base_name.split("=", 1)[1]))
        return sorted(out)

    def log(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """Every stored row with its ``batch``, optionally only batches below ``before``."""
        ids = [b for b in self.batches() if before is None or b < before]
        if not ids:
            return None
        return (spark.read.option("basePath", self.path)
                     .parquet(*[f"{self.path}/batch={b}" for b in ids]))

    def read(self, spark: SparkSession, where=None) -> DataFrame:
        """The latest row per key; ``where`` filters the stored rows first (pruning partition folders)."""
        log = self.log(spark)
        if log is None:
            raise FileNotFoundError(f"{self.path} holds no committed batch")
        if where is not None:
            log = log.filter(where)
        cols = [c for c in log.columns if c != "batch"]
        order = [F.col(self.order)] if self.order else []
        latest = (log.groupBy(*self.keys)
                     .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c not in self.keys]),
                                   F.struct(*order, F.col("batch"))).alias("_row")))
        return latest.select(*self.keys, "_row.*")
