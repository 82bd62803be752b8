"""Corpus jobs over a folder of tables: preparation, CSV hand-off, model input and chunk plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.operators import corpus as C
from vectorloom.session import fresh_dir
from vectorloom.sources import csv, tables

# Default size of the prepared corpus: the first million source rows.
DEFAULT_LIMIT = 1_000_000


def prepared(spark: SparkSession, tables_dir: str, stored: str | None = None) -> tuple[DataFrame, int]:
    """The prepared corpus of a folder of tables, with no row limit.

    With ``stored`` (a table written by :func:`write_prepared`) the positions are read back
    instead of being derived again, which saves a shuffle of the whole corpus per job.
    """
    if stored is not None:
        rows = spark.read.parquet(stored)
        return rows, rows.count()
    return C.prepare(tables.corpus(spark, tables_dir))


def write_prepared(spark: SparkSession, tables_dir: str, out: str, n: int | None = None) -> str:
    """Write the prepared corpus once as Parquet, range-partitioned and sorted by position.

    Later jobs read it with ``prepared(..., stored=out)``; a filter on position then prunes whole
    files and row groups, so a run over a range reads only that range.
    """
    rows, _ = C.prepare(tables.corpus(spark, tables_dir), n)
    (rows.repartitionByRange("position").sortWithinPartitions("position")
         .write.mode("overwrite").parquet(out))
    return out


def corpus_null_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows with a value in every one of ``_id``, ``title`` and ``text``."""
    return C.drop_null_rows(tables.corpus(spark, tables_dir))


def corpus_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based position of every non-null corpus row."""
    return C.positions(tables.corpus(spark, tables_dir))


def prepare_corpus(spark: SparkSession, tables_dir: str, n: int = DEFAULT_LIMIT, output: str | None = None) -> DataFrame:
    """First ``n`` source rows, nulls dropped, numbered, written as CSV; returns the rows written."""
    rows, _ = C.prepare(tables.corpus(spark, tables_dir), n)
    out = output or fresh_dir(spark, "prepared-corpus")
    csv.write_csv(rows.select("position", "_id", "title", "text").repartitionByRange("position")
                      .sortWithinPartitions("position"), out)
    return csv.read_csv(spark, out)


def corpus_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard preparation: first 1,000,000 rows, nulls dropped, numbered, as CSV."""
    return prepare_corpus(spark, tables_dir, DEFAULT_LIMIT)


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole prepared corpus written as CSV and read back with an explicit schema."""
    rows, _ = prepared(spark, tables_dir)
    out = fresh_dir(spark, "csv-round-trip")
    csv.write_csv(rows.select("position", "_id", "title", "text"), out)
    return csv.read_csv(spark, out)


def model_input(spark: SparkSession, tables_dir: str, null_text: str = "nan") -> DataFrame:
    """The exact model input of every prepared row."""
    rows, _ = prepared(spark, tables_dir)
    return C.with_model_input(rows, null_text).select("position", "input")


def model_input_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct model inputs with their row count, first position and length."""
    rows, _ = prepared(spark, tables_dir)
    return C.input_dedup(rows)


def row_range_select(spark: SparkSession, tables_dir: str, skip: int = 0, nrows: int = 10_000,
                     chunk: int = 50, align: bool = False) -> DataFrame:
    """Prepared rows of an embed run's range."""
    rows, _ = prepared(spark, tables_dir)
    return C.select_range(rows, skip, nrows, chunk, align).select("position", "_id", "title", "text")


def chunk_plan(spark: SparkSession, tables_dir: str, skip: int = 0, nrows: int = 10_000, chunk: int = 50,
               align: bool = False) -> DataFrame:
    """Chunks of an embed run: start, rows, first and last position."""
    rows, _ = prepared(spark, tables_dir)
    return C.chunk_plan(C.select_range(rows, skip, nrows, chunk, align), chunk)


def chunk_input_sizes(spark: SparkSession, tables_dir: str, skip: int = 0, nrows: int = 10_000,
                      chunk: int = 50, limit: int = 16_000) -> DataFrame:
    """Input sizes of each planned chunk, flagging inputs over the model's limit."""
    rows, _ = prepared(spark, tables_dir)
    return C.chunk_input_sizes(C.select_range(rows, skip, nrows, chunk, False), chunk, limit)


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: nulls, empty, blank and placeholder strings, line breaks, longest value."""
    return C.profile(tables.corpus(spark, tables_dir))


def corpus_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``_id`` values held by several rows, exact repeats told from conflicting contents."""
    return C.duplicate_ids(tables.corpus(spark, tables_dir))


def title_passage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages, characters and position span per title, with the title's share of all rows."""
    rows, total = prepared(spark, tables_dir)
    return C.title_passage_counts(rows, total)


def approx_distinct_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct model inputs per title."""
    rows, _ = prepared(spark, tables_dir)
    return C.approx_distinct_inputs(rows)


def prepared_size(spark: SparkSession, tables_dir: str) -> int:
    """Number of prepared corpus rows (non-null rows), a narrow scan with the null flags only."""
    c = tables.corpus(spark, tables_dir)
    return C.no_null(c).select(F.lit(1)).count()
