"""Progress reports: one JSON document per embed run, audited as tables.

A report carries a timestamp, the dimension, a summary and two outcome lists. Reports can be
read twice (identical rows, collapsed by file name), half-written (null lists), and name chunks
that timed out as ``unknown_<i>``; every query here tolerates all three. Reports are few and
small, but their outcomes are exploded to one row per chunk outcome, so the per-chunk queries
are ordinary aggregates keyed by (root, dim, chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.functions import names
from vectorloom.functions.vectors import array_len


def distinct_reports(reports: DataFrame) -> DataFrame:
    """Reports with repeated reads collapsed: rows with one ``report_file`` are copies."""
    return reports.dropDuplicates(["report_file"])


def with_report_fields(reports: DataFrame) -> DataFrame:
    p = F.col("report_file")
    return (reports.withColumn("root", names.parent(p))
                   .withColumn("name_dim", names.report_dim(p))
                   .withColumn("run_id", names.report_run_id(p)))


def flatten(reports: DataFrame) -> DataFrame:
    """One row per element of each report's successful and failed lists."""
    r = distinct_reports(reports)
    parts = []
    for list_name, col in (("successful", "successful_chunks"), ("failed", "failed_chunks")):
        parts.append(r.select("report_file", F.col("embedding_dimension").alias("dim"),
                              F.lit(list_name).alias("list"),
                              F.posexplode(F.coalesce(F.col(col), F.array())).alias("idx", "o")))
    out = parts[0].unionByName(parts[1])
    return out.select("report_file", "dim", "list", F.col("idx").cast("int").alias("idx"),
                      F.col("o.success").alias("success"), F.col("o.rows").alias("rows"),
                      F.col("o.chunk_start").alias("chunk_start"),
                      names.parse_start(F.col("o.chunk_start")).alias("start_pos"),
                      F.col("o.filename").alias("filename"), F.col("o.error").alias("error"))


def latest(reports: DataFrame) -> DataFrame:
    """The latest report per (worker root, dimension in the name) by greatest file name."""
    r = with_report_fields(distinct_reports(reports))
    info = F.struct(
        F.col("report_file"), F.col("run_id"),
        (F.col("summary").isNotNull() & F.col("successful_chunks").isNotNull()).alias("readable"),
        array_len("failed_chunks").cast("bigint").alias("n_failed"))
    return (r.filter(F.col("name_dim").isNotNull())
             .groupBy("root", F.col("name_dim").alias("dim"))
             .agg(F.max_by(info, F.col("report_file")).alias("_l"))
             .select("root", "dim", "_l.report_file", "_l.run_id", "_l.readable", "_l.n_failed"))


def run_ids(reports: DataFrame) -> DataFrame:
    """Per report: root, dimension from the name, run id, run time and report time."""
    r = with_report_fields(distinct_reports(reports))
    return r.select(
        "report_file", "root", F.col("name_dim").alias("dim"), "run_id",
        F.to_timestamp_ntz(F.col("run_id"), F.lit("yyyyMMdd_HHmmss")).alias("run_time"),
        F.col("timestamp").try_cast("timestamp_ntz").alias("report_time"),
        F.col("name_dim").eqNullSafe(F.col("embedding_dimension")).alias("name_matches_dim"))


def summary_check(reports: DataFrame) -> DataFrame:
    """Each report's summary recomputed from its lists and compared with the stored one."""
    r = distinct_reports(reports)
    succ = array_len("successful_chunks").cast("bigint")
    fail = array_len("failed_chunks").cast("bigint")
    rows = F.aggregate(F.coalesce(F.col("successful_chunks"), F.array()), F.lit(0).cast("bigint"),
                       lambda acc, o: acc + F.coalesce(o["rows"], F.lit(0).cast("bigint")))
    s = F.col("summary")
    matches = F.coalesce(s.isNotNull() & (s["successful_chunks"] == succ) & (s["failed_chunks"] == fail)
                         & (s["total_rows_processed"] == rows), F.lit(False))
    return r.select("report_file", succ.alias("successful"), fail.alias("failed"),
                    rows.alias("rows_processed"), matches.alias("matches"))


def failure_sample(reports: DataFrame, first: int = 5) -> DataFrame:
    """The first ``first`` failures of each report in list order, and how many more follow."""
    r = distinct_reports(reports).filter(F.size("failed_chunks") > 0)
    return (r.select("report_file", F.greatest(F.size("failed_chunks") - first, F.lit(0)).cast("bigint").alias("more"),
                     F.posexplode(F.slice("failed_chunks", 1, first)).alias("idx", "o"))
             .select("report_file", F.col("idx").cast("int").alias("idx"), F.col("o.chunk_start").alias("chunk_start"),
                     F.col("o.error").alias("error"), "more"))


def chunk_outcomes(reports: DataFrame) -> DataFrame:
    """Outcomes with a numeric chunk start, with the worker root of their report."""
    return (flatten(reports).filter(F.col("start_pos").isNotNull())
            .withColumn("root", names.parent(F.col("report_file"))))


def chunk_manifest(reports: DataFrame) -> DataFrame:
    """One outcome history per (root, dim, chunk) across all reports."""
    o = chunk_outcomes(reports)
    order = F.struct(F.col("report_file"), (F.col("list") == "failed").cast("int"), F.col("idx"))
    fail_order = F.when(~F.col("success"), order)
    return (o.groupBy("root", "dim", F.col("start_pos").alias("chunk_start"))
             .agg(F.count_distinct("report_file").alias("n_reports"),
                  F.count_if(F.col("success")).alias("n_success"),
                  F.count_if(~F.col("success")).alias("n_failed"),
                  F.max(F.col("success").cast("int")).cast("boolean").alias("ever_succeeded"),
                  F.max_by(F.col("success"), order).alias("last_success"),
                  F.max_by(F.col("error"), fail_order).alias("last_error"),
                  F.max(F.when(F.col("success"), F.col("rows"))).alias("rows")))


def poison_chunks(reports: DataFrame) -> DataFrame:
    """Chunks that never succeeded and failed in at least two distinct reports."""
    o = chunk_outcomes(reports)
    return (o.groupBy("root", "dim", F.col("start_pos").alias("chunk_start"))
             .agg(F.count_if(F.col("success")).alias("_ok"),
                  F.count_distinct(F.when(~F.col("success"), F.col("report_file"))).alias("_fail_reports"),
                  F.count_if(~F.col("success")).alias("n_failures"),
                  F.sort_array(F.collect_set(F.when(~F.col("success"), F.col("error")))).alias("errors"))
             .filter((F.col("_ok") == 0) & (F.col("_fail_reports") >= 2))
             .select("root", "dim", "chunk_start", "n_failures", "errors"))


def error_class(error) -> "F.Column":
    """Classify a failure message: ``http_<code>``, ``timeout``, ``empty`` or ``other``."""
    return (F.when(error.rlike(r"^Error code: [0-9]{3}"),
                   F.concat(F.lit("http_"), F.regexp_extract(error, r"^Error code: ([0-9]{3})", 1)))
             .when(error.startswith("Process error") | (error == F.lit("Request timed out.")), F.lit("timeout"))
             .when(error.isNull() | (error == F.lit("")), F.lit("empty"))
             .otherwise(F.lit("other")))


def error_classes(reports: DataFrame) -> DataFrame:
    """Failures per (dimension, error class) and the reports they appear in."""
    f = flatten(reports).filter(F.col("list") == "failed")
    return (f.withColumn("error_class", error_class(F.col("error")))
             .groupBy("dim", "error_class")
             .agg(F.count(F.lit(1)).alias("n_failures"), F.count_distinct("report_file").alias("n_reports")))


def reported_files(reports: DataFrame) -> DataFrame:
    """Distinct shard paths that some report lists as a successful chunk."""
    return (flatten(reports).filter(F.col("success") & F.col("filename").isNotNull())
            .select(F.col("filename").alias("path")).distinct())


def report_vs_store(reports: DataFrame, sv: DataFrame) -> DataFrame:
    """Paths reported but not stored (``reported_missing``) or stored but never reported (``unreported``)."""
    rep = reported_files(reports).withColumn("_r", F.lit(True))
    stored = (sv.select(F.col("shard_file").alias("path")).filter(~F.col("path").endswith(".tmp"))
                .distinct().withColumn("_s", F.lit(True)))
    both = rep.join(stored, "path", "full_outer")
    return (both.filter(F.col("_r").isNull() | F.col("_s").isNull())
                .select("path", F.when(F.col("_s").isNull(), F.lit("reported_missing"))
                        .otherwise(F.lit("unreported")).alias("status")))


def ancestors(path) -> "F.Column":
    """Every proper folder prefix of a path (``a``, ``a/b`` for ``a/b/c``), for "under root" matches."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
                       lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def stored_positions(sv: DataFrame) -> DataFrame:
    """Finished shard rows as (shard_file, root, model, dim, chunk_start, position)."""
    p = F.col("shard_file")
    rows = names.with_shard_fields(sv.filter(names.is_final_shard(p)).select("shard_file", "row_in_shard"))
    return rows.withColumn("position", F.col("chunk_start") + F.col("row_in_shard").cast("bigint"))


def rows_processed_overcount(reports: DataFrame, sv: DataFrame) -> DataFrame:
    """Rows the reports claim against distinct positions stored under the worker root."""
    r = with_report_fields(distinct_reports(reports)).filter(F.col("name_dim").isNotNull())
    claims = (r.groupBy("root", F.col("name_dim").alias("dim"))
               .agg(F.count(F.lit(1)).alias("n_reports"),
                    F.coalesce(F.sum(F.col("summary.total_rows_processed")), F.lit(0)).cast("bigint").alias("claimed")))
    held = (stored_positions(sv)
            .select(F.explode(ancestors(F.col("shard_file"))).alias("root"), "dim", "position")
            .join(claims.select("root", "dim"), ["root", "dim"], "left_semi")
            .distinct()
            .groupBy("root", "dim").agg(F.count(F.lit(1)).alias("embedded")))
    return (claims.join(held, ["root", "dim"], "left")
                  .select("root", "dim", "n_reports", "claimed",
                          F.coalesce("embedded", F.lit(0)).cast("bigint").alias("embedded"),
                          (F.col("claimed") - F.coalesce("embedded", F.lit(0))).cast("bigint").alias("overcount")))


def worker_progress(reports: DataFrame, sv: DataFrame) -> DataFrame:
    """Per (root, model, dim): stored files and positions, and the reports of that root and dim."""
    s = (stored_positions(sv)
         .groupBy("root", "model", "dim")
         .agg(F.count_distinct("shard_file").alias("n_files"),
              F.count_distinct("position").alias("n_positions"),
              F.min("position").alias("min_position"), F.max("position").alias("max_position")))
    r = (with_report_fields(distinct_reports(reports)).filter(F.col("name_dim").isNotNull())
         .select(F.explode(ancestors(F.col("report_file"))).alias("root"), F.col("name_dim").alias("dim"),
                 "report_file", "run_id")
         .groupBy("root", "dim")
         .agg(F.count_distinct("report_file").alias("n_reports"),
              F.max_by("run_id", "report_file").alias("last_run_id")))
    return (s.join(r, ["root", "dim"], "left")
             .select("root", "model", "dim", "n_files", "n_positions", "min_position", "max_position",
                     F.coalesce("n_reports", F.lit(0)).cast("bigint").alias("n_reports"), "last_run_id"))


def failed_but_stored(reports: DataFrame, sv: DataFrame) -> DataFrame:
    """Chunks reported failed for which a finished shard with the same root, dim and start exists."""
    o = (flatten(reports).filter(F.col("start_pos").isNotNull())
         .withColumn("root", names.parent(F.col("report_file")))
         .withColumn("dim", names.report_dim(F.col("report_file"))))
    fails = (o.filter(~F.col("success"))
              .groupBy("root", "dim", F.col("start_pos").alias("chunk_start"))
              .agg(F.count(F.lit(1)).alias("n_failures"), F.min("report_file").alias("_first_fail")))
    succ = (o.filter(F.col("success"))
             .groupBy("root", "dim", F.col("start_pos").alias("chunk_start"))
             .agg(F.max("report_file").alias("_last_success")))
    p = F.col("shard_file")
    files = (names.with_shard_fields(sv.filter(names.is_final_shard(p)).select("shard_file").distinct())
             .groupBy("root", "dim", "chunk_start").agg(F.count(F.lit(1)).alias("n_files")))
    return (fails.join(files, ["root", "dim", "chunk_start"])
                 .join(succ, ["root", "dim", "chunk_start"], "left")
                 .select("root", "dim", "chunk_start", "n_failures", "n_files",
                         F.coalesce(F.col("_last_success") > F.col("_first_fail"), F.lit(False))
                         .alias("later_success")))
