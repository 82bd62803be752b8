"""Compaction: the merged vectors of a shard store rewritten as few files without overlaps."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.functions import names
from vectorloom.sources import npy

# Written last: a store without it is unfinished and isn't read.
COMPLETE = "complete.json"


def write_compact(merged: DataFrame, root: str, rows_per_file: int = 100) -> None:
    """Write ``merged`` (model, dim, position, embedding) as shard files under the new folder ``root``.

    A file holds consecutive positions of one block of ``rows_per_file`` positions, so a task holds one
    block at a time, and a position's file doesn't depend on the rest of the store. The files are read
    back and compared with ``merged`` element by element before the store is marked complete.
    """
    if npy.exists_dir(root):
        raise ValueError(f"{root} exists; a compacted store needs a new folder")

    def write(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        model, dim, at = block["model"].iloc[0], int(block["dim"].iloc[0]), block["position"].to_numpy()
        runs = np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) != 1) + 1)
        files = [names.shard_name(root, model, dim, int(at[run[0]]), len(run)) for run in runs]
        for file, run in zip(files, runs, strict=True):
            npy.write_whole(file, npy.npy_bytes(npy.matrix_of(block["embedding"].iloc[run])))
        return pd.DataFrame({"files": [len(files)], "rows": [len(at)]})

    written = (merged.select("model", "dim", "position", "embedding")
               .groupBy("model", "dim", F.floor(F.col("position") / F.lit(rows_per_file)).alias("block"))
               .applyInPandas(write, "files bigint, rows bigint")
               .agg(F.coalesce(F.sum("files"), F.lit(0)).alias("files"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).first())
    differing = differences(merged, shards(merged.sparkSession, root)).count() if written.files else 0
    if differing:
        raise ValueError(f"{differing} vectors under {root} differ from the merged store; it isn't offered for use")
    npy.write_whole(f"{root}/{COMPLETE}", json.dumps({"files": written.files, "rows": written.rows, "rows_per_file": rows_per_file}).encode())


def shards(spark: SparkSession, root: str) -> DataFrame:
    """The vectors of all files under ``root``, with file names below it."""
    rows = npy.read_shards(spark, root).select(F.concat(F.lit("/"), npy.relative_to("path", root)).alias("shard_file"), "row_in_shard", "embedding")
    return (names.with_shard_fields(rows)
            .select("model", "dim", (F.col("chunk_start") + F.col("row_in_shard")).alias("position"),
                    F.substring("shard_file", 2, 1 << 30).alias("shard_file"), "embedding"))


def differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """Keys whose vector isn't the same in both, counting repeats; a null element equals a NaN.

    Vectors are compared by a digest of their text form, which tells 0.0 from -0.0, so none is shuffled.
    """
    def narrow(rows: DataFrame, sign: int) -> DataFrame:
        values = F.transform("embedding", lambda x: F.coalesce(x, F.lit(float("nan"))).cast("string"))
        return rows.select("model", "dim", "position", F.sha2(F.array_join(values, ","), 256).alias("digest"), F.lit(sign).alias("sign"))
    return narrow(a, 1).union(narrow(b, -1)).groupBy("model", "dim", "position", "digest").agg(F.sum("sign").alias("more")).where("more != 0")


def read_compact(spark: SparkSession, root: str) -> DataFrame:
    """The vectors of a complete compacted store: ``(model, dim, position, shard_file, embedding)``."""
    if not npy.exists(f"{root}/{COMPLETE}"):
        raise ValueError(f"{root} holds no complete store")
    return shards(spark, root)
