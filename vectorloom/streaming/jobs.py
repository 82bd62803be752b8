"""Structured Streaming jobs: inventory upserts, report monitoring, shard ingest and embedding of new rows.

Each job reads a table folder as a file stream (new files are new input), keeps its progress
in a checkpoint under the session's shared folder, and writes every micro-batch through
``foreachBatch`` into a :class:`~vectorloom.streaming.upsert.KeyedTable` under the batch id, so a
batch replayed after a restart replaces its own earlier output: results are exactly-once
although a batch may run twice. ``availableNow`` processes what is there and stops; a
long-running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from vectorloom.functions import names
from vectorloom.functions.standin import StandInModel
from vectorloom.functions.vectors import array_len
from vectorloom.operators import corpus as C
from vectorloom.operators import embed as E
from vectorloom.operators import store as S
from vectorloom.operators.numbering import number_by_long
from vectorloom.plans.corpus_jobs import prepared_size
from vectorloom.plans.embed_jobs import read_store
from vectorloom.session import cut, fresh_dir
from vectorloom.sources.npy import exists, exists_dir
from vectorloom.sources.tables import SCHEMAS
from vectorloom.streaming.upsert import KeyedTable


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table: ``source`` is a folder of tables (``<name>.parquet`` files or
    folders) or a folder holding only that table's files."""
    reader: DataStreamReader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    direct = f"{source.rstrip('/')}/{name}.parquet"
    if exists(direct):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)
    if exists_dir(direct):
        return reader.parquet(direct)
    return reader.parquet(source)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def inventory_stream(spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None) -> KeyedTable:
    """Upsert the current state of each path as listing lines stream in; returns the table."""
    table = KeyedTable(f"{state}/current", ["path"], "last_listed_at")
    lines = table_stream(spark, source, "shard_files", max_files_per_trigger)
    agg = (lines.groupBy("path")
                .agg(F.max_by(F.struct("size_bytes", "modified_at"), "listed_at").alias("_c"),
                     F.min("listed_at").alias("first_listed_at"), F.max("listed_at").alias("last_listed_at"),
                     F.collect_set("listed_at").alias("_seen"))
                .select("path", "_c.size_bytes", "_c.modified_at", "first_listed_at", "last_listed_at",
                        F.size("_seen").cast("bigint").alias("n_snapshots")))
    _run(agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: table.upsert(df, bid)),
         f"{state}/_checkpoint")
    return table


def stream_inventory_current(spark: SparkSession, tables_dir: str, state: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The inventory's current state, kept by a streaming upsert keyed by path."""
    table = inventory_stream(spark, tables_dir, state or fresh_dir(spark, "stream-inventory"), max_files_per_trigger)
    return table.read(spark).select("path", "size_bytes", "modified_at", "first_listed_at", "last_listed_at",
                                    "n_snapshots")


def report_stream(spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None) -> KeyedTable:
    """Per (root, dim): latest report, distinct reports, failures and unknown-start failures."""
    table = KeyedTable(f"{state}/monitor", ["root", "dim"], "n_reports")
    reports = table_stream(spark, source, "progress_reports", max_files_per_trigger)
    p = F.col("report_file")
    failed = F.coalesce(F.col("failed_chunks"), F.array())
    per_report = (reports.dropDuplicates(["report_file"])
                         .select(names.parent(p).alias("root"), names.report_dim(p).alias("dim"), "report_file",
                                 F.size(failed).cast("bigint").alias("n_fail"),
                                 F.size(F.filter(failed, lambda o: ~names.all_digits(o["chunk_start"])))
                                 .cast("bigint").alias("n_unk"))
                         .filter(F.col("dim").isNotNull()))
    agg = (per_report.groupBy("root", "dim")
                     .agg(F.max("report_file").alias("latest_report"), F.count(F.lit(1)).alias("n_reports"),
                          F.sum("n_fail").cast("bigint").alias("n_failures"),
                          F.sum("n_unk").cast("bigint").alias("n_unknown")))
    _run(agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: table.upsert(df, bid)),
         f"{state}/_checkpoint")
    return table


def stream_report_monitor(spark: SparkSession, tables_dir: str, state: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest report and running failure counts per worker root and dimension, kept by a stream."""
    table = report_stream(spark, tables_dir, state or fresh_dir(spark, "stream-reports"), max_files_per_trigger)
    return table.read(spark).select("root", "dim", "latest_report", "n_reports", "n_failures", "n_unknown")


def shard_ingest_stream(spark: SparkSession, source: str, n: int, state: str,
                        max_files_per_trigger: int | None = None) -> KeyedTable:
    """Store shard rows as they arrive (replays collapse by file and row) and refresh coverage.

    Only (file, row, vector length) is kept, in folders per variant. After each batch the coverage
    of the variants that batch touched (a handful of model and dimension pairs) is recomputed from
    their stored rows alone, so a file counts as valid once all of its rows have arrived.
    """
    rows = KeyedTable(f"{state}/rows", ["shard_file", "row_in_shard"], partition_by=["model", "dim"])
    coverage = KeyedTable(f"{state}/coverage", ["model", "dim"])
    stream = table_stream(spark, source, "shard_vectors", max_files_per_trigger)

    def each(batch: DataFrame, bid: int) -> None:
        p = F.col("shard_file")
        narrow = batch.select("shard_file", "row_in_shard", array_len("embedding").alias("vec_len"),
                              names.shard_model(p).alias("model"), names.shard_dim(p).alias("dim"))
        rows.upsert(narrow, bid)
        touched = [(r["model"], r["dim"]) for r in
                   narrow.filter(names.is_final_shard(p)).select("model", "dim").distinct().collect()]
        if not touched:
            return
        where = F.lit(False)
        for model, dim in touched:
            where = where | ((F.col("model") == model) & (F.col("dim") == dim))
        stored = rows.read(batch.sparkSession, where).drop("model", "dim")
        coverage.upsert(S.coverage_by_variant(stored, n), bid)

    _run(stream.writeStream.foreachBatch(each), f"{state}/_checkpoint")
    return coverage


def stream_shard_ingest(spark: SparkSession, tables_dir: str, state: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-variant coverage of the prepared corpus, kept current as shard rows stream in."""
    n = prepared_size(spark, tables_dir)
    table = shard_ingest_stream(spark, tables_dir, n, state or fresh_dir(spark, "stream-shards"),
                                max_files_per_trigger)
    return table.read(spark).select("model", "dim", "n_files", "n_vector_rows", "n_covered", "n_multi",
                                    "n_missing", "n_beyond", "n_invalid_files")


def embed_stream(spark: SparkSession, source: str, state: str, model: str = "te-large", dim: int = 64,
                 chunk: int = 50, embedder=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Embed corpus rows as they arrive; positions continue from the rows of earlier batches.

    New files must hold rows after those already streamed (row_pos order), as a growing corpus
    does. Each batch calls the model once per chunk and writes a chunk's vectors as a shard file as
    soon as they arrive, so a replayed batch calls no finished chunk again. A chunk that the model
    refuses is recorded in ``<state>/outcomes`` with the error, its rows are kept in ``<state>/refused``, and
    the stream goes on; :func:`retry_refused` embeds them later. Returns all vectors so far.
    """
    seen = KeyedTable(f"{state}/seen", ["batch_id"])
    outcomes = KeyedTable(f"{state}/outcomes", ["model", "dim", "chunk_start"])
    refused = KeyedTable(f"{state}/refused", ["model", "dim", "position"])
    stream = table_stream(spark, source, "corpus", max_files_per_trigger)
    embedder = embedder or StandInModel()

    def each(batch: DataFrame, bid: int) -> None:
        s = batch.sparkSession
        earlier = seen.log(s, before=bid)
        offset = 0 if earlier is None else earlier.agg(F.max("n_rows")).first()[0]
        numbered, total = number_by_long(C.no_null(batch), "row_pos", "_rank")
        if total == 0:
            return
        rows = numbered.withColumn("position", F.col("_rank") + F.lit(offset))
        # A chunk that an earlier batch began goes on in a shard of its own.
        start = F.greatest(C.chunk_start("position", chunk), F.lit(offset).cast("bigint"))
        planned = C.with_model_input(rows).select(F.lit(model).alias("model"), F.lit(dim).alias("dim"),
                                                  start.alias("chunk_start"), "position", "input")
        outcomes.upsert(E.call_chunks(planned, embedder, "vectors", state, wait=E.no_wait), bid)
        failed = outcomes.log(s).where((F.col("batch") == bid) & ~F.col("success")).select("model", "dim", "chunk_start")
        refused.upsert(planned.join(failed, ["model", "dim", "chunk_start"], "left_semi"), bid)
        seen.upsert(s.createDataFrame([(bid, offset + total)], "batch_id bigint, n_rows bigint"), bid)

    _run(stream.writeStream.foreachBatch(each), f"{state}/_checkpoint")
    return (read_store(spark, state, "vectors")
            .select("position", C.chunk_start("position", chunk).alias("chunk_start"), "model", "dim", "embedding"))


def retry_refused(spark: SparkSession, state: str, embedder=None) -> DataFrame:
    """Embed the rows that an embedding stream has recorded as refused and that have no vector yet.

    Writes their shards beside the stream's, their outcomes to ``<state>/retries`` and a progress report. A
    second retry finds nothing to do. Returns the outcomes of all retries so far.
    """
    retries = KeyedTable(f"{state}/retries", ["model", "dim", "chunk_start"])
    stored = read_store(spark, state, "vectors").select("model", "dim", "position")
    waiting = KeyedTable(f"{state}/refused", ["model", "dim", "position"]).read(spark).join(stored, ["model", "dim", "position"], "left_anti")
    todo, done = cut(waiting, "retry"), retries.batches()
    if not todo.isEmpty() or not done:
        number = done[-1] + 1 if done else 0
        retries.upsert(E.call_chunks(todo, embedder or StandInModel(), "vectors", state, wait=E.no_wait), number)
        made = retries.log(spark).where(F.col("batch") == number)
        # One report for each dimension that was streamed, a handful.
        for row in todo.select("dim").distinct().collect():
            E.write_report(made, row.dim, "vectors", state)
    return retries.log(spark).drop("batch")


def stream_embed_retry(spark: SparkSession, tables_dir: str, model: str = "te-large", dim: int = 64, chunk: int = 50, fail_every: int = 7,
                       state: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the corpus through a model with an outage, then embed what it refused; ``retried`` tells which rows those are."""
    state = state or fresh_dir(spark, "stream-retry")
    failing = StandInModel(fail_every=fail_every, wave=0, chunk_size=chunk)
    embed_stream(spark, tables_dir, state, model, dim, chunk, failing, max_files_per_trigger)
    late = retry_refused(spark, state).where("success and not skipped").select(F.col("filename").alias("shard_file"), F.lit(True).alias("retried"))
    return (read_store(spark, state, "vectors").join(late, "shard_file", "left")
            .select("position", C.chunk_start("position", chunk).alias("chunk_start"), F.coalesce("retried", F.lit(False)).alias("retried"), "embedding"))


def stream_embed_new_rows(spark: SparkSession, tables_dir: str, model: str = "te-large", dim: int = 64,
                          state: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stand-in vectors of every prepared row, embedded by a stream as corpus files arrive."""
    return embed_stream(spark, tables_dir, state or fresh_dir(spark, "stream-embed"), model, dim,
                        max_files_per_trigger=max_files_per_trigger)
