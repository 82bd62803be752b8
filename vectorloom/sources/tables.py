"""Readers for the input tables, each with an explicit schema so no type is ever inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vectorloom.session import table_path
from vectorloom.sources.csv import read_csv

CORPUS_SCHEMA = T.StructType([
    T.StructField("row_pos", T.LongType(), False),
    T.StructField("_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
])

SHARD_VECTORS_SCHEMA = T.StructType([
    T.StructField("shard_file", T.StringType(), False),
    T.StructField("row_in_shard", T.IntegerType(), False),
    T.StructField("embedding", T.ArrayType(T.DoubleType()), False),
])

SHARD_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
    T.StructField("listed_at", T.TimestampType(), False),
])

OUTCOME_STRUCT = T.StructType([
    T.StructField("success", T.BooleanType()),
    T.StructField("rows", T.LongType()),
    T.StructField("chunk_start", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("error", T.StringType()),
])

SUMMARY_STRUCT = T.StructType([
    T.StructField("successful_chunks", T.LongType()),
    T.StructField("failed_chunks", T.LongType()),
    T.StructField("total_rows_processed", T.LongType()),
])

PROGRESS_REPORTS_SCHEMA = T.StructType([
    T.StructField("report_file", T.StringType(), False),
    T.StructField("timestamp", T.StringType()),
    T.StructField("embedding_dimension", T.IntegerType()),
    T.StructField("summary", SUMMARY_STRUCT),
    T.StructField("successful_chunks", T.ArrayType(OUTCOME_STRUCT)),
    T.StructField("failed_chunks", T.ArrayType(OUTCOME_STRUCT)),
])

PUBLISHED_VECTORS_SCHEMA = T.StructType([
    T.StructField("row_pos", T.LongType(), False),
    T.StructField("_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType()), False),
])

BENCHMARK_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "benchmark": BENCHMARK_SCHEMA,
    "corpus": CORPUS_SCHEMA,
    "shard_vectors": SHARD_VECTORS_SCHEMA,
    "shard_files": SHARD_FILES_SCHEMA,
    "progress_reports": PROGRESS_REPORTS_SCHEMA,
    "published_vectors": PUBLISHED_VECTORS_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named input table from a folder of Parquet tables, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus")


def shard_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shard_vectors")


def shard_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shard_files")


def progress_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "progress_reports")


def published_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "published_vectors")


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "benchmark")


def read_corpus(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A corpus stored as Parquet, JSON lines or header CSV, read with the corpus schema.

    A corpus without ``row_pos`` cannot be positioned; its source order must be written down as
    that column before it is stored.
    """
    reader = spark.read.schema(CORPUS_SCHEMA)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "csv":
        return read_csv(spark, path, CORPUS_SCHEMA)
    raise ValueError(f"unknown corpus format {fmt!r}")


def read_published(spark: SparkSession, path: str, id_col: str = "position") -> DataFrame:
    """The vectors of a published text-plus-vector dataset: its id column and ``embedding`` only."""
    return spark.read.parquet(path).select(id_col, "embedding")
