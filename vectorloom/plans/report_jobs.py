"""Progress-report jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vectorloom.operators import reports as R
from vectorloom.sources import tables


def report_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per chunk outcome of every report, with chunk starts parsed safely."""
    return R.flatten(tables.progress_reports(spark, tables_dir))


def latest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest report per worker root and dimension, where a retry starts."""
    return R.latest(tables.progress_reports(spark, tables_dir))


def run_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sortable run id, root, dimension and times of each report."""
    return R.run_ids(tables.progress_reports(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's summary recomputed from its lists and checked against the stored one."""
    return R.summary_check(tables.progress_reports(spark, tables_dir))


def failure_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five failures of each report and how many more there are."""
    return R.failure_sample(tables.progress_reports(spark, tables_dir))


def chunk_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome history per chunk across all reports."""
    return R.chunk_manifest(tables.progress_reports(spark, tables_dir))


def poison_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks that keep failing and never succeeded."""
    return R.poison_chunks(tables.progress_reports(spark, tables_dir))


def error_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per dimension and error class."""
    return R.error_classes(tables.progress_reports(spark, tables_dir))


def report_vs_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported shards missing from the store and stored shards no report records."""
    return R.report_vs_store(tables.progress_reports(spark, tables_dir), tables.shard_vectors(spark, tables_dir))


def rows_processed_overcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows claimed by reports against positions actually stored, per worker and dimension."""
    return R.rows_processed_overcount(tables.progress_reports(spark, tables_dir),
                                      tables.shard_vectors(spark, tables_dir))


def worker_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per worker and variant: positions embedded, files, reports and latest run."""
    return R.worker_progress(tables.progress_reports(spark, tables_dir), tables.shard_vectors(spark, tables_dir))


def failed_but_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks reported as failed whose shard exists anyway."""
    return R.failed_but_stored(tables.progress_reports(spark, tables_dir), tables.shard_vectors(spark, tables_dir))
