import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vectorloom.functions.text import model_input
from vectorloom.operators import corpus as C
from vectorloom.operators import store as S
from vectorloom.operators.store import good_vectors
from vectorloom.plans import corpus_jobs, embed_jobs, store_jobs
from vectorloom.sources import csv
from vectorloom.sources.npy import write_whole


def test_model_input_keeps_everything_but_line_feeds(spark):
    cases = [("A", "b c", "A b c"), ("A\nB", "c\n\nd", "A B c  d"), ("A", "b\r\nc\t", "A b\r c\t"),
             (None, "x", "nan x"), ("", "x", " x"), ("NA", "x", "NA x")]
    df = spark.createDataFrame([(t, x) for t, x, _ in cases], "title string, text string")
    got = [r[0] for r in df.select(model_input(F.col("title"), F.col("text"))).collect()]
    assert got == [want for _, _, want in cases]


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up rows for the test: every kind of text the hand-off must keep.
    rows = [(0, "007", "A\nB", 'say "hi", then\\ go'), (1, "NA", "", "  edge  "), (2, "x", "é 漢 😀", "a\r\nb\tc"),
            (3, "", "null", ""), (4, None, "t", None)]
    df = spark.createDataFrame(rows, "position bigint, _id string, title string, text string").repartition(3)
    csv.write_csv(df, str(tmp_path / "csv"), rows_per_file=2)
    back = sorted(tuple(r) for r in csv.read_csv(spark, str(tmp_path / "csv")).collect())
    assert back == rows


def test_prepare_limits_before_dropping_nulls(spark):
    rows = [(i, f"id{i}", None if i in (1, 3) else f"t{i}", f"x{i}") for i in range(10)]
    df = spark.createDataFrame(rows, "row_pos bigint, _id string, title string, text string").repartition(4)
    prepared, n = C.prepare(df, limit=5)
    assert n == 3
    assert [(r["position"], r["row_pos"]) for r in prepared.orderBy("position").collect()] == [(0, 0), (1, 2), (2, 4)]


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [(i * 3 + 7, f"id{i}", "t", "x") for i in range(500)]
    df = spark.createDataFrame(rows, "row_pos bigint, _id string, title string, text string")
    a = {r["row_pos"]: r["position"] for r in C.positions(df.repartition(1)).collect()}
    b = {r["row_pos"]: r["position"] for r in C.positions(df.repartition(9)).collect()}
    assert a == b and sorted(a.values()) == list(range(500))


def shard_rows(spark, files):
    rows = [(name, r, vec(r)) for name, n, vec in files for r in range(n)]
    return spark.createDataFrame(rows, "shard_file string, row_in_shard int, embedding array<double>")


def test_missing_shards_lists_every_gap(spark):
    one = lambda r: [1.0, float(r)]
    sv = shard_rows(spark, [("w/m/embedded_kb_dim_2_0_3.npy", 3, one), ("w/m/embedded_kb_dim_2_5_2.npy", 2, one),
                            ("w/m/embedded_kb_dim_2_6_3.npy", 3, one), ("w/m/embedded_kb_dim_2_12_2.npy", 1, one)])
    for block in (1 << 20, 4, 2, 1):
        gaps = sorted((r["gap_start"], r["gap_end"], r["gap_rows"]) for r in S.missing_shards(sv, 14, block).collect())
        assert gaps == [(3, 4, 2), (9, 13, 5)]
    assert [tuple(r)[2:] for r in S.missing_shards(sv, 2, 1).collect()] == []
    assert sorted(tuple(r)[2:] for r in S.missing_shards(sv.limit(0), 3, 2).collect()) == []


def test_gate_refuses_gaps_and_conflicts_and_accepts_agreeing_copies(spark):
    a = lambda r: [1.0, float(r)]
    b = lambda r: [2.0, float(r)]
    gap = shard_rows(spark, [("w/m/embedded_kb_dim_2_0_2.npy", 2, a)])
    with pytest.raises(ValueError):
        S.check_complete(S.good_vectors(gap, "m", 2, 4), 2, 4)
    conflict = shard_rows(spark, [("w/m/embedded_kb_dim_2_0_4.npy", 4, a), ("w/m/embedded_kb_dim_2_2_2.npy", 2, b)])
    with pytest.raises(ValueError):
        S.check_complete(S.good_vectors(conflict, "m", 2, 4), 2, 4)
    agree = shard_rows(spark, [("w/m/embedded_kb_dim_2_0_4.npy", 4, a), ("w/m/embedded_kb_dim_2_2_2.npy", 2,
                                                                         lambda r: a(r + 2))])
    good = S.good_vectors(agree, "m", 2, 4)
    S.check_complete(good, 2, 4)
    with pytest.raises(ValueError):
        S.check_complete(good, 3, 4)
    assert [r["embedding"] for r in good.orderBy("position").collect()] == [a(r) for r in range(4)]


def test_merge_keeps_latest_write_and_is_idempotent(spark):
    import datetime as dt
    a = lambda r: [1.0, float(r)]
    b = lambda r: [2.0, float(r)]
    sv = shard_rows(spark, [("w/m/embedded_kb_dim_2_0_2.npy", 2, a), ("v/m/embedded_kb_dim_2_0_2.npy", 2, b)])
    sf = spark.createDataFrame([("w/m/embedded_kb_dim_2_0_2.npy", 144, dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2))],
                               "path string, size_bytes bigint, modified_at timestamp, listed_at timestamp")
    merged = S.merge_latest(S.merge_rows(sv, sf))
    assert {r["position"]: r["shard_file"] for r in merged.collect()} == {0: "w/m/embedded_kb_dim_2_0_2.npy",
                                                                          1: "w/m/embedded_kb_dim_2_0_2.npy"}
    again = S.merge_latest(S.merge_rows(sv, sf).unionByName(merged))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_stored_merge_rerun_changes_nothing(spark, sf001, tmp_path):
    from vectorloom.plans import store_jobs
    store = str(tmp_path / "merged")
    first = store_jobs.merge_store(spark, sf001, store)
    second = store_jobs.merge_store(spark, sf001, store)
    assert first.endswith("version=1") and second.endswith("version=2")
    cols = ["model", "dim", "position", "shard_file", "embedding"]
    a = sorted(map(tuple, spark.read.parquet(first).select(*cols).collect()))
    b = sorted(map(tuple, spark.read.parquet(second).select(*cols).collect()))
    assert a == b


def test_inventory_upserts_into_an_existing_table(spark, sf001, tmp_path):
    from vectorloom.plans import store_jobs
    table = str(tmp_path / "inventory")
    first = sorted(map(tuple, store_jobs.inventory_current(spark, sf001, table).collect()))
    again = sorted(map(tuple, store_jobs.inventory_current(spark, sf001, table).collect()))
    assert first == again
    assert len(os.listdir(table)) == 2


def test_stored_prepared_corpus_reads_back_the_same_positions(spark, sf001, tmp_path):
    from vectorloom.plans import corpus_jobs
    out = corpus_jobs.write_prepared(spark, sf001, str(tmp_path / "prepared"))
    stored, n = corpus_jobs.prepared(spark, sf001, stored=out)
    derived, m = corpus_jobs.prepared(spark, sf001)
    assert n == m
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, derived.collect()))
    plan = stored.filter(F.col("position") < 100)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(position), LessThan(position,100)]" in plan


def test_corpus_reads_the_same_from_parquet_json_and_csv(spark, sf001, tmp_path):
    from vectorloom.sources import tables
    base = tables.corpus(spark, sf001)
    base.write.json(str(tmp_path / "json"))
    csv.write_csv(base, str(tmp_path / "csv"))
    want = sorted(map(tuple, base.collect()))
    for fmt, path in (("json", tmp_path / "json"), ("csv", tmp_path / "csv")):
        assert sorted(map(tuple, tables.read_corpus(spark, str(path), fmt).collect())) == want
    with pytest.raises(ValueError):
        tables.read_corpus(spark, str(tmp_path), "xml")


def test_csv_read_caps_rows_by_position(spark, tmp_path):
    df = spark.createDataFrame([(i, f"id{i}", "t", "x") for i in range(30)],
                               "position bigint, _id string, title string, text string")
    csv.write_csv(df, str(tmp_path / "csv"), rows_per_file=7)
    assert sorted(r["position"] for r in csv.read_csv(spark, str(tmp_path / "csv"), nrows=12).collect()) == \
        list(range(12))


def test_strict_checks_fail_the_job(spark, sf001):
    from vectorloom.operators import vectors as V
    from vectorloom.plans import store_jobs
    assert store_jobs.dimension_check(spark, sf001).count() > 0
    with pytest.raises(ValueError):
        store_jobs.dimension_check(spark, sf001, strict=True)
    schema = "row_pos bigint, _id string, title string, text string, embedding array<double>"
    clean = spark.createDataFrame([(0, "a", "t", "x", [0.6, 0.8]), (1, "b", "t", "x", [1.0, 0.0])], schema)
    assert V.validate(clean, strict=True).count() == 0
    bad = clean.unionByName(spark.createDataFrame([(2, "c", "t", "x", [float("nan"), 1.0])], schema))
    with pytest.raises(ValueError):
        V.validate(bad, strict=True)
    text_only = clean.unionByName(spark.createDataFrame([(3, "a", None, "x", [0.0, 1.0])], schema))
    assert sorted(r["issue"] for r in V.validate(text_only, strict=True).collect()) == \
        ["null_text", "repeated_id", "repeated_id"]


def test_whole_corpus_is_published_in_order_of_position(spark, sf001):
    out = store_jobs.publish(spark, sf001, "te-large", 64)
    assert "/model=te-large/dim=64" in out
    positions = []
    for f in sorted(glob.glob(os.path.join(out, "part-*.parquet"))):
        positions += pq.read_table(f, columns=["position"]).column("position").to_pylist()
    assert positions == list(range(corpus_jobs.prepared_size(spark, sf001)))


def test_without_filling_a_gap_publishes_nothing(spark, sf001, tmp_path):
    with pytest.raises(ValueError, match="nothing is published"):
        store_jobs.publish(spark, sf001, "te-large", 64, fill=False, output=str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_shards_of_an_embed_run_are_published_as_they_are(spark, sf001):
    base, _ = embed_jobs.stand_in_run(spark, sf001, [("te-small", 8)], nrows=70)
    stored = embed_jobs.read_store(spark, base, "out").select("shard_file", "row_in_shard", "embedding")
    out = store_jobs.publish(spark, sf001, "te-small", 8, n=70, fill=False, stored=stored)
    published = {r.position: r.embedding for r in spark.read.parquet(out).collect()}
    assert published == {r.position: r.embedding for r in embed_jobs.read_store(spark, base, "out").collect()}


def test_vectors_that_disagree_or_are_not_finite_are_not_good(spark):
    nan, inf = float("nan"), float("inf")
    name = "r/te-large/embedded_kb_dim_2_{}_1.npy".format
    rows = [(name(0), 0, [1.0, 0.0]), ("x/" + name(0), 0, [1.0, 0.0]), (name(1), 0, [1.0, 0.0]), ("x/" + name(1), 0, [0.0, 1.0]),
            (name(2), 0, [nan, 1.0]), ("x/" + name(2), 0, [nan, 1.0]), (name(3), 0, [inf, 1.0]), (name(4), 0, [None, 1.0]),
            (name(5), 0, [1.0]), (name(9), 0, [1.0, 0.0])]
    stored = spark.createDataFrame(rows, "shard_file string, row_in_shard int, embedding array<double>")
    assert [tuple(r) for r in good_vectors(stored, "te-large", 2, 9).collect()] == [(0, [1.0, 0.0])]


def test_a_failed_shard_write_leaves_no_file(tmp_path):
    with pytest.raises(TypeError):
        write_whole(str(tmp_path / "a.npy"), "not bytes")
    assert list(tmp_path.iterdir()) == []
