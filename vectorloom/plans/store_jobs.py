"""Shard store and inventory jobs over a folder of tables."""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.functions.standin import StandInModel
from vectorloom.operators import embed as E
from vectorloom.operators import inventory as inv
from vectorloom.operators import store as S
from vectorloom.operators.compact import read_compact, write_compact
from vectorloom.plans.corpus_jobs import prepared, prepared_size
from vectorloom.plans.embed_jobs import plan
from vectorloom.session import cut, fresh_dir
from vectorloom.sources import tables
from vectorloom.sources.npy import exists_dir, filesystem
from vectorloom.streaming.upsert import KeyedTable


def shard_scan_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All finished shard files of every run as one vector row per file and position."""
    return S.scan_flatten(tables.shard_vectors(spark, tables_dir))


def dimension_check(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Shard files holding vectors of another length than their name promises."""
    return S.dimension_check(tables.shard_vectors(spark, tables_dir), strict)


def shard_row_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard files whose row count or row indices disagree with their name."""
    return S.row_count_check(tables.shard_vectors(spark, tables_dir))


def missing_shards(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Every uncovered run of positions per variant: the completeness gate before publishing."""
    n = prepared_size(spark, tables_dir) if n is None else n
    return S.missing_shards(tables.shard_vectors(spark, tables_dir), n)


def coverage_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per variant: how much of the prepared corpus has vectors, is held twice or is missing."""
    return S.coverage_by_variant(tables.shard_vectors(spark, tables_dir), prepared_size(spark, tables_dir))


def vector_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per variant: zero vectors, NaN values, wrong lengths and the range of norms."""
    return S.vector_health(tables.shard_vectors(spark, tables_dir))


def temp_leftovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial ``.tmp`` shards and whether their finished file exists."""
    return S.temp_leftovers(tables.shard_vectors(spark, tables_dir), tables.shard_files(spark, tables_dir))


def overlapping_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of valid files of one variant covering the same positions, and their disagreements."""
    return S.overlapping_shards(tables.shard_vectors(spark, tables_dir))


def merge_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> str:
    """Merge all shard waves into the stored table at ``store`` and return the new version's path.

    The store keeps versions ``<store>/version=<k>``; a merge reads the latest version, adds the
    rows of every valid file and writes version k+1, so a rerun with no new files rewrites the
    same rows.
    """
    store = store or fresh_dir(spark, "merged-store")
    rows = S.merge_rows(tables.shard_vectors(spark, tables_dir), tables.shard_files(spark, tables_dir))
    version = 0
    if exists_dir(store):
        fs, p = filesystem(store)
        found = [int(i.base_name.split("=", 1)[1]) for i in fs.get_file_info(pafs.FileSelector(p))
                 if i.base_name.startswith("version=") and fs.get_file_info(f"{i.path}/_SUCCESS").type
                 == pafs.FileType.File]
        if found:
            version = max(found)
            rows = rows.unionByName(spark.read.parquet(f"{store}/version={version}"))
    out = f"{store}/version={version + 1}"
    S.merge_latest(rows).write.mode("overwrite").parquet(out)
    return out


def shard_store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vector per model, dimension and position: the latest-written file wins."""
    return spark.read.parquet(merge_store(spark, tables_dir)).select(
        "model", "dim", "position", "shard_file", "embedding")


def store_compact(spark: SparkSession, tables_dir: str, rows_per_file: int = 100, root: str | None = None) -> DataFrame:
    """The merged store rewritten as few files of up to ``rows_per_file`` rows, and read back from them.

    The old files stay as they are. ``root`` is a new folder; the store there is complete or refused by its reader.
    """
    root = root or fresh_dir(spark, "compact-store")
    write_compact(spark.read.parquet(merge_store(spark, tables_dir)), root, rows_per_file)
    return read_compact(spark, root)


def store_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard files that can be deleted without losing a vector, and the storage they hold."""
    return S.cleanup(tables.shard_vectors(spark, tables_dir), tables.shard_files(spark, tables_dir))


def assemble_audit(spark: SparkSession, tables_dir: str, model: str = "te-large", dim: int = 64) -> DataFrame:
    """Positions of one variant without vector, without text, with conflicting or bad vectors."""
    rows, _ = prepared(spark, tables_dir)
    return S.assemble_audit(rows, tables.shard_vectors(spark, tables_dir), model, dim)


def publish(spark: SparkSession, tables_dir: str, model: str = "te-large", dim: int = 64, n: int | None = None,
            output: str | None = None, fill: bool = True, embedder=None, stored: DataFrame | None = None) -> str:
    """Publish text plus vector for positions 0..n-1 under ``model=/dim=``; without ``n``, for the whole corpus.

    Positions without a good stored vector, and only those, are embedded with ``embedder`` (the
    stand-in model by default); with ``fill`` off one such position fails the job. All vectors are
    checked before anything is published, so a refused dataset leaves no partial output. ``stored``
    are shard rows to use in place of the table of the folder, such as those an embed run has
    written.
    """
    rows, total = prepared(spark, tables_dir)
    n = total if n is None else n
    text = rows.filter(F.col("position") < F.lit(n))
    if stored is None:
        vectors = cut(S.good_vectors(tables.shard_vectors(spark, tables_dir), model, dim, n), "good-vectors")
    else:
        vectors = S.write_good_vectors(stored, model, dim, n)
    if fill:
        gaps = text.join(vectors.select("position"), "position", "left_anti")
        new = E.embed_rows(plan(gaps, [(model, dim)], 0, n), embedder or StandInModel())
        vectors = vectors.unionByName(cut(new.select("position", "embedding"), "new-vectors"))
    S.check_complete(vectors, dim, n)
    out = f"{output or fresh_dir(spark, 'published')}/model={model}/dim={dim}"
    S.in_order(text.select("position", "_id", "title", "text"), vectors).write.mode("overwrite").parquet(out)
    return out


def assemble_dataset(spark: SparkSession, tables_dir: str, model: str = "te-large", dim: int = 64,
                     n: int | None = None, fill: bool = True) -> DataFrame:
    """The whole prepared corpus with one variant's vectors, as published; gaps in the store are embedded anew."""
    out = publish(spark, tables_dir, model, dim, n, fill=fill)
    return spark.read.parquet(out).select("position", "_id", "title", "text", "embedding")


def same_input_vector_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical model inputs that received different vectors within one variant."""
    rows, _ = prepared(spark, tables_dir)
    return S.same_input_vector_mismatch(rows, tables.shard_vectors(spark, tables_dir))


def upsert_inventory(spark: SparkSession, lines: DataFrame, table: str) -> KeyedTable:
    """Merge listing lines, of any snapshots and in any order, into the stored state of their paths."""
    store = KeyedTable(table, ["path"])
    done, rows = store.batches(), inv.state(lines)
    if done:
        known = store.read(spark).join(rows.select("path"), "path", "left_semi")
        rows = inv.merged(rows.unionByName(known))
    store.upsert(rows, batch_id=done[-1] + 1 if done else 0)
    return store


def inventory_current(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The current state of every listed path, upserted into a stored table keyed by path."""
    store = upsert_inventory(spark, tables.shard_files(spark, tables_dir), table or fresh_dir(spark, "inventory-current"))
    return store.read(spark).select("path", "size_bytes", "modified_at", "first_listed_at", "last_listed_at",
                                    "n_snapshots")


def inventory_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that reached the inventory one or more snapshots after they were written."""
    return inv.late_arrivals(tables.shard_files(spark, tables_dir))


def inventory_size_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard files whose stored size does not match a complete file of the named shape."""
    return inv.size_mismatch(tables.shard_files(spark, tables_dir))


def shard_name_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed path split into kind, worker root, model, dimension, first position and rows."""
    return inv.name_parse(tables.shard_files(spark, tables_dir))
