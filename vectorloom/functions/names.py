"""Parse the names of shard files and progress reports.

A shard is ``<worker root>/<model>/embedded_kb_dim_<dim>_<start>_<rows>.npy``; an interrupted
write leaves the same name with ``.tmp`` appended. A progress report is
``<worker root>/progress_report_dim_<dim>_<yyyyMMdd_HHmmss>.json``. The name alone carries the
variant, the first position and the row count, so every store audit starts here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARD_PREFIX = "embedded_kb_dim_"
SHARD_RE = r"^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$"
SHARD_FILE_RE = r"^embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$"
REPORT_FILE_RE = r"^progress_report_dim_([0-9]+)_([0-9]{8}_[0-9]{6})\.json$"
DIGITS_RE = r"^[0-9]+$"


def shard_name(root: str, model: str, dim: int, start: int, rows: int) -> str:
    """The file name of a finished shard (without the ``.tmp`` suffix)."""
    return f"{root}/{model}/{SHARD_PREFIX}{dim}_{start}_{rows}.npy"


def shard_name_col(root: Column, model: Column, dim: Column, start: Column, rows: Column) -> Column:
    return F.format_string("%s/%s/" + SHARD_PREFIX + "%d_%d_%d.npy", root, model, dim, start, rows)


def report_name(root: str, dim: int, run_id: str) -> str:
    return f"{root}/progress_report_dim_{dim}_{run_id}.json"


def is_shard(path: Column) -> Column:
    """A shard or ``.tmp`` shard name."""
    return path.rlike(SHARD_RE)


def is_tmp_shard(path: Column) -> Column:
    return path.rlike(SHARD_RE) & path.endswith(".npy.tmp")


def is_final_shard(path: Column) -> Column:
    """A finished shard name: matches the pattern and does not end in ``.tmp``."""
    return path.rlike(SHARD_RE) & ~path.endswith(".tmp")


def shard_root(path: Column) -> Column:
    return F.when(is_shard(path), F.regexp_extract(path, SHARD_RE, 1))


def shard_model(path: Column) -> Column:
    return F.when(is_shard(path), F.regexp_extract(path, SHARD_RE, 2))


def shard_dim(path: Column) -> Column:
    return F.when(is_shard(path), F.regexp_extract(path, SHARD_RE, 3).try_cast("int"))


def shard_start(path: Column) -> Column:
    return F.when(is_shard(path), F.regexp_extract(path, SHARD_RE, 4).try_cast("bigint"))


def shard_rows(path: Column) -> Column:
    return F.when(is_shard(path), F.regexp_extract(path, SHARD_RE, 5).try_cast("bigint"))


def parent(path: Column) -> Column:
    """Everything before the last ``/`` (empty when there is none)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_report(path: Column) -> Column:
    return base_name(path).rlike(REPORT_FILE_RE)


def report_dim(path: Column) -> Column:
    """The dimension in a report's file name (digits after ``progress_report_dim_``)."""
    return F.when(is_report(path), F.regexp_extract(base_name(path), REPORT_FILE_RE, 1).try_cast("int"))


def report_run_id(path: Column) -> Column:
    """The sortable ``yyyyMMdd_HHmmss`` part of a report's file name."""
    return F.when(is_report(path), F.regexp_extract(base_name(path), REPORT_FILE_RE, 2))


def all_digits(c: Column) -> Column:
    return F.coalesce(c.rlike(DIGITS_RE), F.lit(False))


def parse_start(c: Column) -> Column:
    """A chunk start written by a report: the number if it is all decimal digits, else null."""
    return F.when(all_digits(c), c.try_cast("bigint"))


def with_shard_fields(df, path_col: str = "shard_file"):
    """Add root, model, dim, chunk_start, rows_named and is_tmp parsed from a shard path column."""
    p = F.col(path_col)
    return (df.withColumn("root", shard_root(p))
              .withColumn("model", shard_model(p))
              .withColumn("dim", shard_dim(p))
              .withColumn("chunk_start", shard_start(p))
              .withColumn("rows_named", shard_rows(p))
              .withColumn("is_tmp", p.endswith(".tmp")))
