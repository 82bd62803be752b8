import os
import sys
import threading
import time

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from vectorloom.functions.standin import StandInModel, stand_in_vector
from vectorloom.operators import content
from vectorloom.operators import embed as E
from vectorloom.operators.corpus import prepare
from vectorloom.plans import embed_jobs
from vectorloom.plans.corpus_jobs import prepared_size


# The test model below runs in Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LoggedModel:
    """A test model that records every call in a file and fails on a rule of the test."""

    def __init__(self, log: str, fail=None, bad_shape=None):
        self.log = log
        self.fail = fail or (lambda start, attempt: False)
        self.bad_shape = bad_shape

    def __call__(self, texts, model, dim, chunk_start=None):
        with open(self.log, "a") as f:
            f.write(f"{model}:{chunk_start}\n")
        with open(self.log) as f:
            attempt = sum(1 for line in f if line.strip() == f"{model}:{chunk_start}")
        if self.fail(chunk_start, attempt):
            raise RuntimeError(f"Error code: 503 - chunk {chunk_start} attempt {attempt}")
        out = [stand_in_vector(t, model, dim) for t in texts]
        if self.bad_shape == "length" and chunk_start == 100:
            out[0] = out[0][:-1]
        if self.bad_shape == "count" and chunk_start == 100:
            out = out[:-1]
        return out


def calls(log):
    if not os.path.exists(log):
        return 0
    with open(log) as f:
        return sum(1 for _ in f)


@pytest.fixture
def corpus230(spark):
    rows = [(i, f"id{i}", f"title {i % 7}", f"text\nnumber {i}") for i in range(230)]
    df = spark.createDataFrame(rows, "row_pos bigint, _id string, title string, text string").repartition(3)
    prepared, n = prepare(df)
    assert n == 230
    return prepared


def run(spark, prepared, model, base, name="m", retry_failed=False):
    return embed_jobs.embed(spark, prepared, model, model=name, dim=4, skip=0, nrows=10_000, chunk=50,
                            retry_failed=retry_failed, root="out", base=base, wait=E.no_wait)


def summary(outcomes):
    rows = outcomes.collect()
    ok = [r for r in rows if r["success"]]
    return len(ok), len(rows) - len(ok), sum(r["rows"] for r in ok), sorted(r["chunk_start"] for r in rows if not r["success"])


def test_transient_failure_is_retried(spark, corpus230, tmp_path):
    log = str(tmp_path / "calls")
    model = LoggedModel(log, fail=lambda start, attempt: start == 50 and attempt <= 2)
    out = run(spark, corpus230, model, str(tmp_path / "store"))
    assert calls(log) == 7
    assert summary(out) == (5, 0, 230, [])


@pytest.mark.parametrize("bad", ["always", "length", "count"])
def test_permanent_failure_is_isolated_then_resumed(spark, corpus230, tmp_path, bad):
    log = str(tmp_path / "calls")
    base = str(tmp_path / "store")
    if bad == "always":
        model = LoggedModel(log, fail=lambda start, attempt: start == 100)
    else:
        model = LoggedModel(log, bad_shape=bad)
    out = run(spark, corpus230, model, base)
    assert calls(log) == 7
    assert summary(out) == (4, 1, 180, [100])
    assert not list((tmp_path / "store").rglob("*.tmp"))
    healthy_log = str(tmp_path / "calls2")
    again = run(spark, corpus230, LoggedModel(healthy_log), base)
    assert calls(healthy_log) == 1
    assert summary(again) == (5, 0, 230, [])
    assert again.filter(F.col("skipped")).count() == 4
    other = str(tmp_path / "calls3")
    run(spark, corpus230, LoggedModel(other), base, name="other-model")
    assert calls(other) == 5


def test_retry_targets_only_failures_of_the_latest_report(spark, corpus230, tmp_path):
    base = str(tmp_path / "store")
    first = str(tmp_path / "calls")
    run(spark, corpus230, LoggedModel(first, fail=lambda start, attempt: start in (50, 150)), base)
    retry_log = str(tmp_path / "retry")
    out = run(spark, corpus230, LoggedModel(retry_log), base, retry_failed=True)
    assert calls(retry_log) == 2
    called = out.filter(~F.col("skipped")).select("chunk_start").collect()
    assert sorted(r[0] for r in called) == [50, 150]


def test_retry_without_report_calls_nothing(spark, corpus230, tmp_path):
    log = str(tmp_path / "calls")
    out = run(spark, corpus230, LoggedModel(log), str(tmp_path / "empty"), retry_failed=True)
    assert calls(log) == 0
    assert out.filter(~F.col("skipped")).count() == 0


def test_report_and_shards_round_trip(spark, corpus230, tmp_path):
    base = str(tmp_path / "store")
    run(spark, corpus230, StandInModel(), base)
    rep = embed_jobs.read_reports(spark, base, "out").collect()
    assert len(rep) == 1
    r = rep[0]
    assert r["embedding_dimension"] == 4
    assert (r["summary"]["successful_chunks"], r["summary"]["failed_chunks"], r["summary"]["total_rows_processed"]) == \
        (5, 0, 230)
    assert [o["chunk_start"] for o in r["successful_chunks"]] == ["0", "50", "100", "150", "200"]
    assert r["successful_chunks"][-1]["filename"] == "out/m/embedded_kb_dim_4_200_30.npy"
    store = embed_jobs.read_store(spark, base, "out").collect()
    assert sorted(s["position"] for s in store) == list(range(230))
    by_pos = {s["position"]: s["embedding"] for s in store}
    assert by_pos[17] == stand_in_vector("title 3 text number 17", "m", 4)


def test_chunks_over_range(spark, corpus230):
    def plan(skip, nrows, align):
        p = embed_jobs.plan(corpus230, [("m", 4)], skip, nrows, 50, align)
        return sorted((r["chunk_start"], r["rows"]) for r in E.chunks_of(p).collect())
    assert plan(0, 10_000, False) == [(0, 50), (50, 50), (100, 50), (150, 50), (200, 30)]
    assert plan(75, 100, False) == [(50, 25), (100, 50), (150, 25)]
    assert plan(75, 100, True) == [(100, 50), (150, 25)]
    assert plan(300, 100, False) == []


def test_failed_report_write_only_warns(spark, corpus230, tmp_path):
    blocker = tmp_path / "blocked"
    blocker.write_text("a file where the report folder would go")
    outcomes = E.call_chunks(embed_jobs.plan(corpus230, [("m", 4)]), StandInModel(), "out", str(tmp_path / "s"),
                             wait=E.no_wait)
    with pytest.warns(UserWarning):
        assert E.write_report(outcomes, 4, "blocked", str(tmp_path)) is None


def test_waves_stop_when_no_chunk_fails_and_never_recall_done_chunks(spark, tmp_path):
    # Made-up corpus: row 120 holds an input longer than the stand-in model accepts.
    rows = [(i, f"id{i}", "t", "x" * 16_001 if i == 120 else f"text {i}") for i in range(230)]
    df = spark.createDataFrame(rows, "row_pos bigint, _id string, title string, text string")
    prepared, _ = prepare(df)
    planned = embed_jobs.plan(prepared, [("m", 4)], 0, 1 << 62, 50)
    base = str(tmp_path / "waves")
    called = []
    for w in range(1, 6):
        out = E.run_wave(spark, planned, StandInModel(fail_over_chars=16_000, fail_every=7, wave=w), "out",
                         f"{base}/_w{w}", base, wait=E.no_wait)
        E.write_report(out, 4, "out", base, E.next_clock(None))
        called.append(sorted(r["chunk_start"] for r in out.filter(~F.col("skipped")).collect()))
    assert called[0] == [0, 50, 100, 150, 200]
    assert all(c == [100] for c in called[1:])
    reports = embed_jobs.read_reports(spark, base, "out").collect()
    assert len(reports) >= 1 and all(r["summary"]["failed_chunks"] == 1 for r in reports)


def test_one_report_per_wave(spark, sf001):
    base, waves, _ = embed_jobs.until_complete(spark, sf001)
    reports = embed_jobs.read_reports(spark, base, "out").collect()
    assert len(reports) == len(waves)
    assert len({r["report_file"] for r in reports}) == len(waves)


def test_variants_are_written_partitioned_by_model_and_dim(spark, sf001):
    out = embed_jobs.embed_variants(spark, sf001)
    files = out.inputFiles()
    for model, dim in embed_jobs.DEFAULT_VARIANTS:
        assert any(f"/model={model}/dim={dim}/" in f for f in files)
    assert out.select("model", "dim").distinct().count() == 3
    assert out.groupBy("model", "dim", "position").count().filter("count > 1").count() == 0


def test_a_continued_run_covers_the_whole_corpus(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    total = prepared_size(spark, folder)
    assert total > 10_000
    assert embed_jobs.embed_run(spark, folder, dim=4).agg(F.sum("rows")).first()[0] == total


class PickyModel(LoggedModel):
    """A test model that refuses every call with a text that holds one of the given words."""

    def __init__(self, log: str, refuses=()):
        super().__init__(log)
        self.refuses = refuses

    def __call__(self, texts, model, dim, chunk_start=None):
        out = super().__call__(texts, model, dim, chunk_start)
        if any(word in text for word in self.refuses for text in texts):
            raise ValueError("input refused")
        return out


def vectors(spark, base):
    rows = embed_jobs.read_store(spark, base, "out").collect()
    assert len(rows) == len({r.position for r in rows})
    return {r.position: r.embedding for r in rows}


def edited(prepared, changes):
    text = F.col("text")
    for position, new in changes.items():
        text = F.when(F.col("position") == position, F.lit(new)).otherwise(text)
    return prepared.withColumn("text", text)


def test_only_chunks_with_changed_inputs_are_embedded_again(spark, corpus230, tmp_path):
    base, n = str(tmp_path / "store"), iter(range(10))

    def called(rows):
        log = str(tmp_path / f"calls{next(n)}")
        outcomes = run(spark, rows, LoggedModel(log), base)
        assert summary(outcomes)[:3] == (len({p // 50 for p in range(rows.count())}), 0, rows.count())
        return calls(log)
    assert called(corpus230) == 5
    changed = edited(corpus230, {120: "new", 121: "text number 121"})
    assert [called(changed), called(changed)] == [1, 0]
    # The line feed of row 121 was a space to the model already, so only row 120 is another input.
    assert vectors(spark, base)[120] == stand_in_vector("title 1 new", "m", 4)
    # A shorter last chunk has another name; the shard that it replaces no longer counts.
    assert called(changed.where("position < 210")) == 1
    assert sorted(vectors(spark, base)) == list(range(210))
    assert called(corpus230) == 2
    assert vectors(spark, base)[120] == stand_in_vector("title 1 text number 120", "m", 4)


def test_vectors_of_unknown_content_are_made_again(spark, corpus230, tmp_path):
    base = str(tmp_path / "store")
    run(spark, corpus230, LoggedModel(str(tmp_path / "first")), base)
    target = f"{base}/{content.record_name('out', 'm', 4, 50)}"
    record = content.read_record(target)
    # As a run leaves it that ends between its shard and its record.
    content.write_record(target, record["chunk"], None, record["files"], [], [])
    assert sorted(vectors(spark, base)) == [*range(50), *range(100, 230)]
    run(spark, corpus230, LoggedModel(str(tmp_path / "second")), base)
    assert calls(str(tmp_path / "second")) == 1 and len(vectors(spark, base)) == 230


def test_refused_rows_cost_only_their_own_vectors(spark, corpus230, tmp_path):
    base, refused = str(tmp_path / "store"), [17, 60, 61, 99]
    rows = edited(corpus230, {p: f"bad {p}" for p in refused})

    def isolated(log, refuses):
        out = embed_jobs.embed(spark, rows, PickyModel(str(tmp_path / log), refuses), model="m", dim=4, root="out", base=base, wait=E.no_wait,
                               max_attempts=1, isolate=True)
        assert sorted((r.position, r.error) for r in E.refused_rows(out).collect()) == [(p, "input refused") for p in refused if refuses]
        return calls(str(tmp_path / log))
    # 1 + 2 r ceil(log2 n) calls at most for each chunk of n = 50 with r refused rows.
    assert isolated("first", ["bad"]) <= 3 + (1 + 2 * 6) + (1 + 2 * 3 * 6)
    assert sorted(vectors(spark, base)) == [p for p in range(230) if p not in refused]
    # The stored rows are left alone: one row of the first chunk, and three of the second, halved.
    assert isolated("second", ["bad"]) == 1 + 5
    assert isolated("healthy", []) == 2
    found = vectors(spark, base)
    assert sorted(found) == list(range(230)) and found[17] == stand_in_vector("title 3 bad 17", "m", 4)
    assert isolated("done", []) == 0


def test_runs_of_one_job_have_a_report_file_each(spark, sf001):
    rows = embed_jobs.embed_report_round_trip(spark, sf001, dim=4, run_rows=500).orderBy("skip").collect()
    total = prepared_size(spark, sf001)
    assert [r.skip for r in rows] == list(range(0, total, 500))
    assert sum(r.summary.total_rows_processed + 50 * r.summary.failed_chunks for r in rows) >= total
    for r in rows:
        assert r.report_file.startswith(f"runs/{r.skip}/output/progress_report_dim_4_") and r.report_file.endswith(".json")
        starts = [int(o.chunk_start) for o in [*r.successful_chunks, *r.failed_chunks]]
        assert sorted(starts) == list(range(r.skip, min(r.skip + 500, total), 50))
        assert all(o.filename == f"runs/{r.skip}/output/te-large/embedded_kb_dim_4_{o.chunk_start}_{o.rows}.npy" for o in r.successful_chunks)
        assert all((o.rows, o.filename, o.error) == (0, None, "input too long") for o in r.failed_chunks)


def test_slow_calls_overlap_and_results_keep_their_order():
    running, most, taken = set(), [0], []
    lock = threading.Lock()

    def call(i):
        with lock:
            running.add(i)
            most[0] = max(most[0], len(running))
        # The first call outlasts several later ones.
        time.sleep(0.3 if i == 0 else 0.02)
        with lock:
            running.discard(i)
        return i

    results = []
    for result in E.overlapped(call, (taken.append(i) or i for i in range(40)), 3):
        results.append(result)
        assert len(taken) - len(results) <= 3 * E.HELD_PER_CALL
    assert results == list(range(40)) and most[0] == 3


def test_chunks_are_put_together_across_batches():
    rows = pd.DataFrame({"root": "r", "model": "m", "dim": 4, "chunk_start": [0] * 5 + [50] * 2 + [100], "position": range(8)})
    for size in (1, 3, 8):
        batches = [rows.iloc[i:i + size] for i in range(0, 8, size)]
        assert [c["position"].tolist() for c in E.whole_chunks(batches)] == [[0, 1, 2, 3, 4], [5, 6], [7]]
    assert list(E.whole_chunks([rows.iloc[:0]])) == []


def test_calls_in_flight_do_not_change_what_is_stored(spark, corpus230, tmp_path):
    stored = []
    for in_flight in (1, 4):
        base = str(tmp_path / str(in_flight))
        planned = embed_jobs.plan(corpus230, [("m", 4)])
        outcomes = E.call_chunks(planned, StandInModel(), "out", base, wait=E.no_wait, concurrency=1, in_flight=in_flight)
        stored.append([(r.chunk_start, r.rows, r.success, np.load(f"{base}/{r.filename}").tolist()) for r in outcomes.collect()])
    assert stored[0] == stored[1] and [r[:3] for r in stored[0]] == [(0, 50, True), (50, 50, True), (100, 50, True), (150, 50, True), (200, 30, True)]
