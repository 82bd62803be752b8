"""Embed jobs: plan a run over the prepared corpus, call the model per chunk, keep shards and reports.

:func:`embed` is the entry point with the run options (skip, nrows, chunk size, model,
dimension, retry failed). The other jobs run it, or its parts, with the deterministic stand-in
model so that chunking, retries, resume and reports can be exercised without a network.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.functions import names
from vectorloom.functions.standin import StandInModel
from vectorloom.operators import content
from vectorloom.operators import corpus as C
from vectorloom.operators import embed as E
from vectorloom.operators import reports as R
from vectorloom.plans.corpus_jobs import prepared
from vectorloom.session import cut, fresh_dir
from vectorloom.sources import npy, tables
from vectorloom.sources.tables import PROGRESS_REPORTS_SCHEMA

# Variants of the embed_variants job: one model at two sizes and a second model.
DEFAULT_VARIANTS = (("te-large", 64), ("te-large", 32), ("te-small", 48))
# The worker root of the single-worker runs recorded in the store tables.
DEFAULT_ROOT = "runs/w00/output"


def plan(prepared_rows: DataFrame, variants, skip: int = 0, nrows: int = 10_000, chunk: int = 50,
         align: bool = False) -> DataFrame:
    """Rows to embed: ``(model, dim, chunk_start, position, input)`` for each variant.

    Variants are attached with an ``explode`` of a literal list, so each (variant, chunk) is its
    own group later and no variant is a truncation of another.
    """
    selected = C.with_model_input(C.select_range(prepared_rows, skip, nrows, chunk, align))
    var = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.lit(d).alias("dim")) for m, d in variants]))
    return (selected.select("position", "input", var.alias("_v"))
                    .select(F.col("_v.model").alias("model"), F.col("_v.dim").cast("int").alias("dim"),
                            C.chunk_start("position", chunk).alias("chunk_start"), "position", "input"))


def retry_plan(reports: DataFrame, stored: DataFrame, root: str, dim: int) -> DataFrame:
    """Failed chunks of the latest report of ``root`` and ``dim``, and whether a shard now exists.

    ``stored`` lists shard names (``shard_file``). Entries that are not decimal starts are
    skipped; with no report, or a report without a failure list, the plan is empty.
    """
    prefix = f"{root}/progress_report_dim_{dim}_"
    r = R.distinct_reports(reports).filter(F.col("report_file").startswith(prefix))
    last = r.agg(F.max_by("failed_chunks", "report_file").alias("f"))
    failed = (last.select(F.posexplode(F.coalesce("f", F.array())).alias("idx", "o"))
                  .select("idx", names.parse_start(F.col("o.chunk_start")).alias("chunk_start"),
                          F.col("o.error").alias("error"))
                  .filter(F.col("chunk_start").isNotNull())
                  .groupBy("chunk_start").agg(F.min_by("error", "idx").alias("error")))
    p = F.col("shard_file")
    done = (names.with_shard_fields(stored.filter(names.is_final_shard(p) & p.startswith(root + "/")))
                 .filter(F.col("dim") == dim)
                 .select("chunk_start").distinct().withColumn("already_done", F.lit(True)))
    return (failed.join(done, "chunk_start", "left")
                  .select("chunk_start", "error", F.coalesce("already_done", F.lit(False)).alias("already_done")))


def embed(spark: SparkSession, prepared_rows: DataFrame, embedder, model: str = "te-large",
          dim: int = 3072, skip: int = 0, nrows: int = 10_000, chunk: int = 50, retry_failed: bool = False,
          root: str = "output", base: str | None = None, align: bool = True, max_attempts: int = 3,
          wait=E.backoff_wait, reports: DataFrame | None = None, stored: DataFrame | None = None,
          now: datetime | None = None, concurrency: int | None = None, isolate: bool = False,
          in_flight: int = 1) -> DataFrame:
    """One embed run: plan, resume, call, store shards, write a progress report; returns the outcomes.

    With ``retry_failed`` only the chunks that failed in the latest report of this root and
    dimension (and have no shard now) are called; without such failures nothing is called.
    ``align`` starts the range at the first whole chunk at or after ``skip``, as chunked readers that
    skip whole chunks do.
    ``concurrency`` is the number of tasks that call the model (default: four per core), each with up to
    ``in_flight`` calls at a time. With ``isolate``, a
    refused row costs its own vector and not its chunk's.
    """
    run_dir = fresh_dir(spark, "embed-run")
    planned = plan(prepared_rows, [(model, dim)], skip, nrows, chunk, align)
    stored = E.stored_names(spark, base, root) if stored is None else stored
    only = None
    if retry_failed:
        if reports is None:
            reports = read_reports(spark, base, root)
        finished = stored.where("inputs is null or inputs != ''") if "inputs" in stored.columns else stored
        rp = retry_plan(reports, finished, root, dim).filter(~F.col("already_done"))
        only = rp.select(F.lit(model).alias("model"), F.lit(dim).alias("dim"), "chunk_start")
    outcomes = E.run_wave(spark, planned, embedder, root, run_dir, base, stored, only, max_attempts, wait,
                          concurrency, isolate, in_flight)
    E.write_report(outcomes, dim, root, base, now)
    return outcomes


def read_reports(spark: SparkSession, base: str | None, root: str) -> DataFrame:
    """Progress reports written under a worker root, or under all roots below it, as a ``progress_reports`` table."""
    folder = E.physical(base, root)
    schema = PROGRESS_REPORTS_SCHEMA
    if not npy.exists_dir(folder):
        return spark.createDataFrame([], schema)
    body = schema[1:]
    data = (spark.read.schema(body).option("recursiveFileLookup", "true").option("pathGlobFilter", "progress_report_dim_*.json").json(folder)
                 .withColumn("_path", F.col("_metadata.file_path")))
    rel = npy.relative_to("_path", base) if base else F.regexp_replace("_path", r"^file:(//)?", "")
    return data.select(rel.alias("report_file"), *[f.name for f in body.fields])


def read_store(spark: SparkSession, base: str, root: str) -> DataFrame:
    """All finished shards under ``<base>/<root>`` as store rows with parsed names and positions.

    Shards that newer ones replace, or whose content is unknown after a crash, are left out.
    """
    folder = E.physical(base, root)
    rows, rel = spark.createDataFrame([], npy.NPY_ROWS_SCHEMA), npy.relative_to("path", base)
    if npy.exists_dir(folder):
        rows = npy.read_shards(spark, folder, "*.npy")
    rows = rows.select(rel.alias("shard_file"), "row_in_shard", "embedding", "rows_in_file")
    if npy.exists_dir(folder):
        # Written, as Spark then knows how few they are and leaves the vectors where they are.
        rows = rows.join(cut(content.outdated_files(content.records(spark, folder)), "outdated"), "shard_file", "left_anti")
    return (names.with_shard_fields(rows)
            .withColumn("position", F.col("chunk_start") + F.col("row_in_shard").cast("bigint")))


def stand_in_run(spark: SparkSession, tables_dir: str, variants, skip: int = 0, nrows: int = 10_000,
                 chunk: int = 50, root: str = "out") -> tuple[str, DataFrame]:
    """Run the embed job for ``variants`` with the stand-in model; returns the base folder and outcomes."""
    rows, _ = prepared(spark, tables_dir)
    base = fresh_dir(spark, "stand-in-store")
    planned = plan(rows, variants, skip, nrows, chunk, align=False)
    outcomes = E.run_wave(spark, planned, StandInModel(), root, f"{base}/_run", base, wait=E.no_wait)
    for _, dim in sorted(set(variants), key=lambda v: v[1]):
        E.write_report(outcomes, dim, root, base)
    return base, outcomes


def embed_run_stand_in(spark: SparkSession, tables_dir: str, model: str = "te-large", dim: int = 3072,
                       skip: int = 0, nrows: int = 10_000, chunk: int = 50) -> DataFrame:
    """Embed a range with the stand-in model and return the vectors as stored in the shards."""
    base, _ = stand_in_run(spark, tables_dir, [(model, dim)], skip, nrows, chunk)
    return read_store(spark, base, "out").select("position", "chunk_start", "model", "dim", "embedding")


def embed_variants(spark: SparkSession, tables_dir: str, variants=DEFAULT_VARIANTS, skip: int = 0,
                   nrows: int = 10_000, chunk: int = 50) -> DataFrame:
    """Embed the same rows for several variants, written as one table partitioned by model and dim."""
    base, _ = stand_in_run(spark, tables_dir, list(variants), skip, nrows, chunk)
    out = f"{base}/_by_variant"
    (read_store(spark, base, "out").select("model", "dim", "position", "chunk_start", "embedding")
        .write.mode("overwrite").partitionBy("model", "dim").parquet(out))
    return spark.read.parquet(out).select("model", F.col("dim").cast("int").alias("dim"), "position",
                                          "chunk_start", "embedding")


def shard_write_round_trip(spark: SparkSession, tables_dir: str, dim: int = 8) -> DataFrame:
    """Stand-in vectors written as one shard per chunk and read back, names relative to the root."""
    base, _ = stand_in_run(spark, tables_dir, [("te-large", dim)])
    store = read_store(spark, base, "out")
    return store.select("position", F.regexp_replace("shard_file", r"^out/", "").alias("shard_file"), "embedding")


def embed_resume(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, model: str = "te-large",
                 dim: int = 64, skip: int = 0, nrows: int = 10_000, chunk: int = 50) -> DataFrame:
    """For each planned chunk of the chunk-aligned range: ``skip`` if its shard is stored, else ``call``."""
    rows, _ = prepared(spark, tables_dir)
    planned = plan(rows, [(model, dim)], skip, nrows, chunk, align=True)
    stored = tables.shard_vectors(spark, tables_dir).select("shard_file").distinct()
    done, todo = E.split_done(E.chunks_of(planned), stored, root)
    return (done.select("chunk_start", "rows", F.lit("skip").alias("status"))
            .union(todo.select("chunk_start", "rows", F.lit("call"))))


def embed_retry_failed(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, dim: int = 64) -> DataFrame:
    """The chunks a retry would target: failures of the latest report, and whether a shard exists now."""
    stored = tables.shard_vectors(spark, tables_dir).select("shard_file").distinct()
    return retry_plan(tables.progress_reports(spark, tables_dir), stored, root, dim)


def embed_run(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, model: str = "te-large",
              dim: int = 64, skip: int = 0, nrows: int = 1 << 62, chunk: int = 50,
              retry_failed: bool = False) -> DataFrame:
    """Continue the recorded run of a worker with the stand-in model, against the recorded store.

    Chunks whose shard the store already holds are skipped (and reported as successes); the
    rest are called and written under a fresh folder. With ``retry_failed`` only the failures
    of the worker's latest report are called. All prepared rows are planned unless ``skip`` and
    ``nrows`` say otherwise. Returns one outcome per planned chunk.
    """
    rows, _ = prepared(spark, tables_dir)
    base = fresh_dir(spark, "embed-continue")
    stored = tables.shard_vectors(spark, tables_dir).select("shard_file").distinct()
    outcomes = embed(spark, rows, StandInModel(), model, dim, skip, nrows, chunk, retry_failed, root, base,
                     align=True, wait=E.no_wait, reports=tables.progress_reports(spark, tables_dir),
                     stored=stored)
    return outcomes.select("chunk_start", "rows", "success", "skipped", "filename", "error", "attempts")


def until_complete(spark: SparkSession, tables_dir: str, model: str = "te-large", dim: int = 64,
                   chunk: int = 50, max_waves: int = 5, limit: int = 16_000, fail_every: int = 7,
                   root: str = "out", base: str | None = None):
    """Resume-and-retry waves with the stand-in model until no chunk fails or ``max_waves`` ran.

    Wave ``w`` uses a model that fails a chunk holding an input over ``limit`` characters, and
    also the chunks with ``(chunk_start / chunk + w) % fail_every == 0``. Each wave writes its
    report; a done chunk is skipped by every later wave. Returns the base folder, the per-wave
    outcomes and the planned rows.
    """
    rows, _ = prepared(spark, tables_dir)
    base = base or fresh_dir(spark, "until-complete")
    planned = plan(rows, [(model, dim)], 0, 1 << 62, chunk, align=False)
    waves, clock = [], None
    for w in range(1, max_waves + 1):
        model_w = StandInModel(fail_over_chars=limit, fail_every=fail_every, wave=w, chunk_size=chunk)
        outcomes = E.run_wave(spark, planned, model_w, root, f"{base}/_waves/wave={w}", base, wait=E.no_wait)
        clock = E.next_clock(clock)
        E.write_report(outcomes, dim, root, base, clock)
        waves.append(outcomes.withColumn("wave", F.lit(w)))
        if outcomes.filter(~F.col("success")).count() == 0:
            break
    return base, waves, planned


def embed_until_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per chunk: the wave it succeeded in (null if never) and whether it is done."""
    _, waves, planned = until_complete(spark, tables_dir)
    hist = waves[0]
    for w in waves[1:]:
        hist = hist.unionByName(w)
    done = (hist.filter(F.col("success") & ~F.col("skipped"))
                .groupBy("chunk_start").agg(F.min("wave").cast("int").alias("done_wave")))
    return (E.chunks_of(planned).join(done, "chunk_start", "left")
                               .select("chunk_start", "rows", "done_wave", F.col("done_wave").isNotNull().alias("done")))


def progress_report_write(spark: SparkSession, tables_dir: str, dim: int = 64, model: str = "te-large",
                          root: str = "out") -> DataFrame:
    """Wave 1 of the waves job, its report written as JSON and read back into summary columns."""
    base, _, _ = until_complete(spark, tables_dir, model, dim, max_waves=1, root=root)
    rep = read_reports(spark, base, root)
    starts = lambda col: F.transform(F.coalesce(F.col(col), F.array()), lambda o: o["chunk_start"].cast("bigint"))
    return rep.select(
        F.col("embedding_dimension"),
        F.col("summary.successful_chunks").alias("successful_chunks"),
        F.col("summary.failed_chunks").alias("failed_chunks"),
        F.col("summary.total_rows_processed").alias("total_rows_processed"),
        starts("successful_chunks").alias("success_starts"),
        starts("failed_chunks").alias("failed_starts"),
        F.transform(F.coalesce(F.col("successful_chunks"), F.array()), lambda o: o["filename"]).alias("filenames"))


def embed_isolate_refused(spark: SparkSession, tables_dir: str, model: str = "te-large", dim: int = 64, chunk: int = 50,
                          limit: int = 16_000, base: str | None = None, embedder=None) -> DataFrame:
    """Embed the whole corpus with a model that refuses long inputs; each such row alone stays without a vector.

    Refused rows go to the table ``refused`` under ``base`` with the model's error. Run again with the same
    ``base``, the job calls the model for them alone.
    """
    rows, total = prepared(spark, tables_dir)
    base = base or fresh_dir(spark, "isolated")
    embedder = embedder or StandInModel(fail_over_chars=limit, refusal="input too long")
    outcomes = embed(spark, rows, embedder, model, dim, 0, total, chunk, root="out", base=base, align=False, wait=E.no_wait, isolate=True)
    E.refused_rows(outcomes).write.mode("overwrite").parquet(f"{base}/refused")
    refused = spark.read.parquet(f"{base}/refused").select("position", "error")
    return (rows.select("position", C.chunk_start("position", chunk).alias("chunk_start"))
            .join(read_store(spark, base, "out").select("position", "embedding"), "position", "left")
            .join(refused, "position", "left").select("position", "chunk_start", "embedding", "error"))


def embed_report_round_trip(spark: SparkSession, tables_dir: str, model: str = "te-large", dim: int = 64, chunk: int = 50,
                            run_rows: int = 10_000, limit: int = 16_000) -> DataFrame:
    """Embed the corpus in runs of consecutive positions, all in one job, and read back the report of each run."""
    rows, _ = prepared(spark, tables_dir)
    base = fresh_dir(spark, "reported")
    planned = plan(rows, [(model, dim)], 0, 1 << 62, chunk)
    skip = F.col("position") - F.col("position") % run_rows
    planned = planned.withColumn("root", F.concat(F.lit("runs/"), skip.cast("string"), F.lit("/output")))
    outcomes = E.run_wave(spark, planned, StandInModel(fail_over_chars=limit, refusal="input too long"), "runs", f"{base}/_run", base, wait=E.no_wait)
    E.write_reports(outcomes, dim, base=base)
    reports = read_reports(spark, base, "runs")
    return reports.select(F.regexp_extract("report_file", r"^runs/([0-9]+)/", 1).cast("bigint").alias("skip"), *reports.columns)
