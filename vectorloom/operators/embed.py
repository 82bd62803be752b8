"""Embedding in resumable chunks: one model call per chunk, shards written whole, a report per run.

The planned rows (position, chunk_start, input) are sorted by chunk within tasks, and a task works on
``in_flight`` chunks at a time, as a remote model mostly makes it wait. The model is called with a chunk's
inputs in position order, up to ``max_attempts`` times with backoff; every reply is checked for one
vector per input and for each vector's length. A good reply is written as
``<root>/<model>/embedded_kb_dim_<dim>_<start>_<rows>.npy`` through a temporary file and a rename; a
chunk whose attempts all fail yields a failure outcome and the other chunks go on. With ``isolate``, a
refused chunk is halved until the refused rows stand alone, and each run of good rows between them
is a shard of its own. Only outcomes travel back through Spark, and they are written to a table at
once, so no later action can call the (paid) model again.

Resume goes by content: beside its shards, each chunk has a record of what they were made from
(``vectorloom.operators.content``). Unchanged chunks are skipped and reported as successes; a chunk with
a changed input is embedded again. Model calls are at-least-once (a lost task is retried), which the
atomic shard writes make harmless; speculative execution should stay off for these jobs.
"""

from __future__ import annotations

import json
import random
import time
import warnings
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import chain, islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.functions import names
from vectorloom.operators import content
from vectorloom.session import cut
from vectorloom.sources import npy

OUTCOME_SCHEMA = ("root string, model string, dim int, chunk_start bigint, rows bigint, success boolean, skipped boolean, "
                  "filename string, error string, attempts int, refused array<struct<position: bigint, error: string>>")
CHUNK = ["root", "model", "dim", "chunk_start"]
# Chunks that a task holds, done or waiting, for each one in flight: others go on while the oldest is slow.
HELD_PER_CALL = 4
# Chunks whose outcomes a task passes on together.
OUTCOME_BATCH = 100

Embedder = Callable[..., Sequence[Sequence[float]]]


def backoff_wait(attempt: int) -> float:
    """Seconds to wait after failed attempt ``attempt`` (0-based): 2**attempt plus up to 1 s jitter."""
    return 2 ** attempt + random.uniform(0, 1)


def no_wait(attempt: int) -> float:
    """No pause between attempts, for models whose failures are deterministic."""
    return 0.0


def call_with_retry(embedder: Embedder, texts: list[str], model: str, dim: int, chunk_start: int,
                    max_attempts: int = 3, wait: Callable[[int], float] = backoff_wait):
    """Call the model, checking one vector per input of length ``dim``; retry any failure.

    Returns ``(vectors, attempts)``; re-raises the last error after ``max_attempts`` attempts.
    """
    last = None
    for attempt in range(max_attempts):
        try:
            vectors = embedder(texts, model=model, dim=dim, chunk_start=chunk_start)
            if len(vectors) != len(texts):
                raise ValueError(f"model returned {len(vectors)} vectors for {len(texts)} inputs")
            for v in vectors:
                if len(v) != dim:
                    raise ValueError(f"model returned a vector of length {len(v)}, expected {dim}")
            return vectors, attempt + 1
        except Exception as exc:
            last = exc
            if attempt < max_attempts - 1:
                pause = wait(attempt)
                if pause > 0:
                    time.sleep(pause)
    raise last


def physical(base: str | None, name: str) -> str:
    """Where a logical file name lives: under ``base`` when given, else the name itself."""
    return f"{base.rstrip('/')}/{name}" if base else name


def embed_parts(call: Callable[[list[str]], tuple[Sequence, int]], texts: list[str], max_attempts: int,
                isolate: bool) -> tuple[list, list[str | None], int]:
    """A vector or an error for every text, and the attempts made.

    With ``isolate``, texts that fail together are halved until each refused one is alone: at most
    1 + 2 r ceil(log2 n) calls for r refused texts of n. Without, they all fail.
    """
    vectors, errors, attempts = [None] * len(texts), [None] * len(texts), 0
    waiting = [(0, len(texts))] if texts else []
    while waiting:
        low, high = waiting.pop()
        try:
            vectors[low:high], tries = call(texts[low:high])
            attempts += tries
        except Exception as exc:
            attempts += max_attempts
            if isolate and high - low > 1:
                middle = (low + high) // 2
                waiting += [(middle, high), (low, middle)]
            else:
                errors[low:high] = [str(exc)] * (high - low)
    return vectors, errors, attempts


def runs_of(positions: list[int], vectors: list) -> list[tuple[int, list]]:
    """First position and vectors of each run of neighbouring positions that have one."""
    runs: list[tuple[int, list]] = []
    for position, vector in zip(positions, vectors, strict=True):
        if vector is None:
            continue
        if not runs or runs[-1][0] + len(runs[-1][1]) != position:
            runs.append((position, []))
        runs[-1][1].append(vector)
    return runs


def _chunk_caller(embedder: Embedder, base: str | None, max_attempts: int, wait: Callable[[int], float], isolate: bool):
    def call(pdf: pd.DataFrame) -> list[dict]:
        pdf = pdf.sort_values("position")
        root, model, dim, start = str(pdf["root"].iloc[0]), str(pdf["model"].iloc[0]), int(pdf["dim"].iloc[0]), int(pdf["chunk_start"].iloc[0])
        rows = dict(zip(pdf["position"].tolist(), pdf["input"].tolist(), strict=True))
        chunk, inputs = names.shard_name(root, model, dim, start, len(rows)), content.digest(list(rows.values()))
        outcome = {"root": root, "model": model, "dim": dim, "chunk_start": start, "rows": 0, "success": False, "skipped": False,
                   "filename": None, "error": None, "attempts": 0, "refused": []}

        def stored(file: str, **more) -> dict:
            first, n = map(int, file.removesuffix(".npy").split("_")[-2:])
            return outcome | {"chunk_start": first, "rows": n, "success": True, "filename": file} | more

        target = physical(base, content.record_name(root, model, dim, start))
        before = content.read_record(target)
        if before is None and npy.exists(physical(base, chunk)):
            return [stored(chunk, skipped=True)]
        # Of an unchanged chunk only the refused rows are left to do.
        same = before is not None and before["inputs"] == inputs
        kept = before["files"] if same else []
        todo = {r["position"]: rows[r["position"]] for r in before["refused"]} if same else rows
        vectors, errors, attempts = embed_parts(
            lambda texts: call_with_retry(embedder, texts, model, dim, start, max_attempts, wait), list(todo.values()), max_attempts, isolate)
        refused = [{"position": p, "error": e} for p, e in zip(todo, errors, strict=True) if e is not None]
        if todo:
            parts = {names.shard_name(root, model, dim, first, len(part)): part for first, part in runs_of(list(todo), vectors)}
            files = [*kept, *parts]
            replaced = sorted({*before["replaced"], *before["files"]} - set(files)) if before else []
            try:
                if parts:
                    content.write_record(target, chunk, None, files, replaced, [])
                for file, part in parts.items():
                    npy.write_whole(physical(base, file), npy.npy_bytes(npy.matrix_of(part)))
                content.write_record(target, chunk, inputs, files, replaced, refused)
            except Exception as exc:
                return [outcome | {"error": str(exc), "attempts": attempts}]
        else:
            parts = {}
        done = [stored(file, skipped=True) for file in kept] + [stored(file, attempts=attempts) for file in parts]
        if refused:
            done.append(outcome | {"error": refused[0]["error"], "attempts": attempts, "refused": refused})
        return done
    return call


def whole_chunks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The chunks in batches of rows that are sorted by chunk; a chunk may lie across batches."""
    last, held = None, []
    for batch in batches:
        for key, part in batch.groupby(CHUNK, sort=False):
            if held and key != last:
                yield pd.concat(held)
                held = []
            last = key
            held.append(part)
    if held:
        yield pd.concat(held)


def overlapped(call: Callable, items: Iterable, in_flight: int) -> Iterator:
    """Results of ``call`` in the order of ``items``, with up to ``in_flight`` calls at a time.

    Items are taken only as results leave, so a bounded number is held.
    """
    pool, waiting = ThreadPoolExecutor(in_flight), deque()
    try:
        for item in items:
            waiting.append(pool.submit(call, item))
            if len(waiting) >= in_flight * HELD_PER_CALL:
                yield waiting.popleft().result()
        while waiting:
            yield waiting.popleft().result()
    finally:
        pool.shutdown(cancel_futures=True)


def with_root(planned: DataFrame, root: str) -> DataFrame:
    """Planned rows of one worker root, unless they name their own."""
    return planned if "root" in planned.columns else planned.withColumn("root", F.lit(root))


def by_chunk(planned: DataFrame, concurrency: int | None = None) -> DataFrame:
    """Spread planned rows over ``concurrency`` tasks by chunk, the number of concurrent model calls.

    Model calls cost time, not bytes, so the count is set explicitly: adaptive execution would
    otherwise merge these few small partitions into one task and call the model serially. The
    key is the chunk start alone, so this exchange is not taken for the resume join's own
    partitioning and removed; a chunk's rows stay together, so what follows needs no other shuffle.
    """
    n = concurrency or planned.sparkSession.sparkContext.defaultParallelism * 4
    return planned.repartition(n, "chunk_start")


def call_chunks(planned: DataFrame, embedder: Embedder, root: str, base: str | None = None,
                max_attempts: int = 3, wait: Callable[[int], float] = backoff_wait,
                concurrency: int | None = None, isolate: bool = False, in_flight: int = 1) -> DataFrame:
    """The outcomes of every chunk of ``planned`` rows, after calling the model.

    Each of the ``concurrency`` tasks has up to ``in_flight`` calls open; with more than one, ``embedder``
    is called from several threads.

    A chunk has one outcome: a success with its shard, or a failure. With ``isolate`` it has a success for
    each shard and a failure that lists the ``refused`` rows. ``attempts`` counts those of the whole chunk.
    """
    rows = with_root(planned, root).select(*CHUNK, "position", "input")
    call = _chunk_caller(embedder, base, max_attempts, wait, isolate)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        outcomes = overlapped(call, whole_chunks(batches), in_flight)
        while some := list(islice(outcomes, OUTCOME_BATCH)):
            yield pd.DataFrame(list(chain.from_iterable(some)))
    return by_chunk(rows, concurrency).sortWithinPartitions(*CHUNK, "position").mapInPandas(run, OUTCOME_SCHEMA)


def _row_embedder(embedder: Embedder, max_attempts: int, wait: Callable[[int], float]):
    def call(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        model = str(pdf["model"].iloc[0])
        dim = int(pdf["dim"].iloc[0])
        start = int(pdf["chunk_start"].iloc[0])
        vectors, _ = call_with_retry(embedder, pdf["input"].tolist(), model, dim, start, max_attempts, wait)
        return pd.DataFrame({"model": model, "dim": dim, "position": pdf["position"].to_numpy(),
                             "chunk_start": start, "embedding": [list(map(float, v)) for v in vectors]})
    return call


EMBEDDED_SCHEMA = "model string, dim int, position bigint, chunk_start bigint, embedding array<double>"


def embed_rows(planned: DataFrame, embedder: Embedder, max_attempts: int = 3,
               wait: Callable[[int], float] = backoff_wait, concurrency: int | None = None) -> DataFrame:
    """Vectors of ``planned`` rows returned as rows, one model call per (model, dim, chunk) group.

    For consumers that store vectors themselves (a stream writing its own batches); a chunk
    whose attempts all fail fails the job, so the batch is retried as a whole.
    """
    return (by_chunk(planned.select("model", "dim", "chunk_start", "position", "input"), concurrency)
                   .groupBy("model", "dim", "chunk_start")
                   .applyInPandas(_row_embedder(embedder, max_attempts, wait), EMBEDDED_SCHEMA))


def chunks_of(planned: DataFrame) -> DataFrame:
    """Planned chunks: their key, number of ``rows``, and the digest of their ``inputs``."""
    key = [c for c in CHUNK if c in planned.columns]
    return planned.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), content.digest_col().alias("inputs"))


def stored_names(spark: SparkSession, base: str | None, root: str) -> DataFrame:
    """The chunks stored under ``<root>/`` right now (names relative to ``base``) and what they were made from."""
    folder = physical(base, root)
    if not npy.exists_dir(folder):
        return spark.createDataFrame([], "shard_file string, files array<string>, inputs string")
    listed = npy.list_files(spark, folder, "*.npy")
    rel = npy.relative_to("path", base) if base else F.regexp_replace(F.col("path"), r"^file:(//)?", "")
    return content.stored_chunks(listed.select(rel.alias("shard_file")), content.records(spark, folder))


def with_done(chunks: DataFrame, stored: DataFrame, root: str) -> DataFrame:
    """Planned chunks, with the ``files`` of those stored and whether they are stored with the same content (``done``).

    ``stored`` lists shard names, and may tell the ``inputs`` digest and the ``files`` of each; where it
    tells no digest, the name counts alone.
    """
    name = names.shard_name_col(F.col("root"), F.col("model"), F.col("dim"), F.col("chunk_start"), F.col("rows"))
    known = stored.filter(names.is_final_shard(F.col("shard_file")))
    if "inputs" not in stored.columns:
        known = known.select("shard_file", F.array("shard_file").alias("files"), F.lit(None).cast("string").alias("inputs"))
    known = known.groupBy("shard_file").agg(F.max(F.struct("inputs", "files")).alias("known"))
    named = with_root(chunks, root).withColumn("shard_file", name).join(known, "shard_file", "left")
    done = F.col("known").isNotNull() & F.coalesce(F.col("known.inputs") == F.col("inputs"), F.lit(True))
    return named.withColumn("done", done).withColumn("files", F.col("known.files")).drop("known", "inputs")


def split_done(chunks: DataFrame, stored: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Planned chunks that are done, as ``with_done`` finds them, and the rest (to call)."""
    marked = with_done(chunks, stored, root)
    return marked.where("done").drop("done"), marked.where("not done").drop("done", "files")


def run_wave(spark: SparkSession, planned: DataFrame, embedder: Embedder, root: str, run_dir: str,
             base: str | None = None, stored: DataFrame | None = None, only: DataFrame | None = None,
             max_attempts: int = 3, wait: Callable[[int], float] = backoff_wait,
             concurrency: int | None = None, isolate: bool = False, in_flight: int = 1) -> DataFrame:
    """Resume and call: skip stored chunks, call the rest (or only those in ``only``), keep outcomes.

    ``planned`` holds (model, dim, chunk_start, position, input), and ``root`` where several workers' runs
    go together. The outcome table of the wave, skipped chunks included, is written to
    ``run_dir/outcomes`` and returned as read back.
    """
    planned = with_root(planned, root)
    stored = stored_names(spark, base, root) if stored is None else stored
    # Small tables, whose size Spark knows: it can send them to the planned rows, which then need no shuffle for the join.
    marked = cut(with_done(chunks_of(planned), stored, root), "chunks")
    done, todo = marked.where("done"), marked.where("not done").select(*CHUNK)
    if only is not None:
        todo = todo.join(only, ["model", "dim", "chunk_start"], "left_semi")
    todo = cut(todo, "to-call")
    to_call = planned.join(todo, CHUNK, "left_semi")
    called = call_chunks(to_call, embedder, root, base, max_attempts, wait, concurrency, isolate, in_flight)
    file = F.col("filename")
    skipped = (done.select("root", "model", "dim", F.explode("files").alias("filename"))
               .select("root", "model", "dim", names.shard_start(file).alias("chunk_start"), names.shard_rows(file).alias("rows"),
                       F.lit(True).alias("success"), F.lit(True).alias("skipped"), "filename", F.lit(None).cast("string").alias("error"),
                       F.lit(0).alias("attempts"), F.expr("cast(array() as array<struct<position: bigint, error: string>>)").alias("refused")))
    called.unionByName(skipped).write.mode("overwrite").parquet(f"{run_dir}/outcomes")
    return spark.read.parquet(f"{run_dir}/outcomes")


def refused_rows(outcomes: DataFrame) -> DataFrame:
    """The rows that the model refused, with its error."""
    return outcomes.select("root", "model", "dim", F.inline("refused"))


def _report_writer(dim: int, base: str | None, now: datetime):
    def write(root: str, outcomes: pd.DataFrame) -> str | None:
        listed = [{"success": bool(o.success), "rows": int(o.rows), "chunk_start": int(o.chunk_start), "filename": o.filename, "error": o.error}
                  for o in outcomes.dropna(subset=["chunk_start"]).sort_values("chunk_start").itertuples()]
        good, bad = [o for o in listed if o["success"]], [o for o in listed if not o["success"]]
        report = {"timestamp": now.isoformat(timespec="microseconds"), "embedding_dimension": dim,
                  "summary": {"successful_chunks": len(good), "failed_chunks": len(bad), "total_rows_processed": sum(o["rows"] for o in good)},
                  "successful_chunks": good, "failed_chunks": bad}
        try:
            npy.write_whole(physical(base, names.report_name(root, dim, now.strftime("%Y%m%d_%H%M%S"))), json.dumps(report).encode())
        except Exception as exc:
            return str(exc)
        return None

    def run(key: tuple, outcomes: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"root": [key[0]], "error": [write(key[0], outcomes)]})
    return run


def write_reports(outcomes: DataFrame, dim: int, roots: Sequence[str] = (), base: str | None = None, now: datetime | None = None) -> list[str]:
    """Write one JSON progress report per worker root; a report that can't be written only warns.

    A run's outcomes, one per chunk of its range, are put together in one task, as one file needs them. The
    ``roots`` get a report even without outcomes. Returns the names of the reports written.
    """
    now = now or datetime.now()
    columns = ["root", "success", "rows", "chunk_start", "filename", "error"]
    given = outcomes.where(F.col("dim") == dim).select(*columns)
    for root in roots:
        given = given.unionByName(given.sparkSession.range(1).select(F.lit(root).alias("root")), allowMissingColumns=True)
    written = given.groupBy("root").applyInPandas(_report_writer(dim, base, now), "root string, error string").collect()
    for r in written:
        if r.error:
            warnings.warn(f"could not write the progress report of {r.root}: {r.error}")
    return [names.report_name(r.root, dim, now.strftime("%Y%m%d_%H%M%S")) for r in written if not r.error]


def write_report(outcomes: DataFrame, dim: int, root: str, base: str | None = None, now: datetime | None = None) -> str | None:
    """Write the report of one worker's run, named by dimension and run id; returns its name, or None after a warning."""
    return next(iter(write_reports(outcomes.withColumn("root", F.lit(root)), dim, [root], base, now)), None)


def next_clock(previous: datetime | None, now: datetime | None = None) -> datetime:
    """A report time at least one second after the previous run's, so run ids never collide."""
    now = now or datetime.now()
    if previous is not None and now < previous + timedelta(seconds=1):
        return previous + timedelta(seconds=1)
    return now
