"""What stored vectors were made from: one small JSON record per chunk, beside its shards.

A record names the chunk's digest of model inputs, the shard files that hold its vectors, older files
that they replace, and the rows that the model refused. It is written without the digest before any
shard and with it afterwards, so vectors of unknown content are never taken for those of a text:
after a crash in between, the chunk is embedded again. Shards without a record, as other tools leave
them, are trusted by their name.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.functions import names
from vectorloom.sources import npy

RECORD_SCHEMA = ("chunk string, inputs string, files array<string>, replaced array<string>, "
                 "refused array<struct<position: bigint, error: string>>")


def record_name(root: str, model: str, dim: int, start: int) -> str:
    return f"{root}/{model}/inputs_dim_{dim}_{start}.json"


def digest(inputs: Sequence[str]) -> str:
    """The digest of a chunk's model inputs in position order."""
    each = (hashlib.sha256(text.encode("utf-8")).hexdigest() for text in inputs)
    return hashlib.sha256("".join(each).encode()).hexdigest()


def digest_col() -> Column:
    """The same digest as an aggregate over ``position`` and ``input``; it collects one digest per row of a chunk."""
    each = F.array_sort(F.collect_list(F.struct("position", F.sha2("input", 256).alias("d"))))
    return F.sha2(F.array_join(F.transform(each, lambda r: r["d"]), ""), 256)


def read_record(path: str) -> dict | None:
    if not npy.exists(path):
        return None
    fs, p = npy.filesystem(path)
    with fs.open_input_stream(p) as f:
        return json.loads(f.read())


def write_record(path: str, chunk: str, inputs: str | None, files: list[str], replaced: list[str], refused: list[dict]) -> None:
    record = {"chunk": chunk, "inputs": inputs, "files": files, "replaced": replaced, "refused": refused}
    npy.write_whole(path, json.dumps(record).encode())


def records(spark: SparkSession, folder: str) -> DataFrame:
    """All records under a folder."""
    return (spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").option("pathGlobFilter", "inputs_dim_*.json").json(folder)
            .where(F.col("chunk").isNotNull()))


def outdated_files(known: DataFrame) -> DataFrame:
    """Shard files (``shard_file``) that newer ones replace, or whose chunk was being written when its run ended."""
    old = F.when(F.col("inputs").isNull(), F.concat("replaced", "files")).otherwise(F.col("replaced"))
    return known.select(F.explode(old).alias("shard_file")).distinct()


def stored_chunks(listed: DataFrame, known: DataFrame) -> DataFrame:
    """Stored chunks for a resumed run: ``shard_file`` (the name of the whole chunk), ``files`` and ``inputs``.

    ``inputs`` is null where nothing is recorded, and '' where something is still to be embedded.
    """
    named = known.select(F.explode(F.concat("files", "replaced", F.array("chunk"))).alias("shard_file")).distinct()
    plain = (listed.where(names.is_final_shard(F.col("shard_file"))).join(named, "shard_file", "left_anti")
             .select("shard_file", F.array("shard_file").alias("files"), F.lit(None).cast("string").alias("inputs")))
    done = F.when(F.size("refused") == 0, F.col("inputs"))
    return plain.unionByName(known.select(F.col("chunk").alias("shard_file"), "files", F.coalesce(done, F.lit("")).alias("inputs")))
