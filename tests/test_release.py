"""Embed, publish and ground truth as one job; extended releases; vectors carried over; store cleanup."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from test_embed import LoggedModel, calls
from vectorloom.functions.standin import stand_in_vector
from vectorloom.operators import store as S
from vectorloom.plans import release_jobs, store_jobs
from vectorloom.sources import tables

CORPUS = "row_pos bigint, _id string, title string, text string"


@pytest.fixture
def small_tables(spark, tmp_path):
    """A made-up corpus of 120 rows, one of them without a title and two with the same input."""
    rows = [(i, f"id{i}", None if i == 7 else "t", f"text {min(i, 118)}") for i in range(120)]
    spark.createDataFrame(rows, CORPUS).write.parquet(str(tmp_path / "tables" / "corpus.parquet"))
    return str(tmp_path / "tables")


def run(spark, folder, tmp_path, log, **options):
    return release_jobs.corpus_to_ground_truth(spark, folder, dim=8, test_size=5, k=3, base=str(tmp_path / "base"),
                                               embedder=LoggedModel(str(tmp_path / log), **options)).collect()


def test_whole_job_equals_brute_force(spark, small_tables, tmp_path):
    rows = run(spark, small_tables, tmp_path, "calls")
    inputs = [f"t text {min(i, 118)}" for i in range(120) if i != 7]
    names = [f"id{i}" for i in range(120) if i != 7]
    m = np.array([stand_in_vector(t, "te-large", 8) for t in inputs])
    m /= np.linalg.norm(m, axis=1)[:, None]
    queries = sorted({r.query_position for r in rows})
    assert len(queries) == 5 and len(rows) == 15
    for q in queries:
        train = [i for i in range(119) if i not in queries]
        want = sorted(train, key=lambda i: (round(1 - float(m[q] @ m[i]), 12), i))[:3]
        got = sorted((r for r in rows if r.query_position == q), key=lambda r: r["rank"])
        assert [r.neighbor_position for r in got] == want
        assert [(r.query_id, r.neighbor_id) for r in got] == [(names[q], names[i]) for i in want]


def test_gap_stops_the_job_and_a_restart_calls_only_the_gap(spark, small_tables, tmp_path):
    with pytest.raises(ValueError, match="nothing is published"):
        run(spark, small_tables, tmp_path, "first", fail=lambda start, attempt: start == 50)
    assert not (tmp_path / "base" / "published").exists()
    assert len(run(spark, small_tables, tmp_path, "second")) == 15
    assert calls(str(tmp_path / "second")) == 1


def test_extending_twice_adds_nothing_the_second_time(spark, tmp_path):
    schema = "row_pos bigint, _id string, title string, text string, embedding array<double>"
    old = spark.createDataFrame([(3, "a", "t", "x", [1.0, 0.0]), (9, "b", None, "y", [0.0, 1.0])], schema)
    text = spark.createDataFrame([(0, "a", "t", "x"), (1, "b", "t", "y"), (2, "c", "t", "z"), (3, "b", "t", "y"), (4, "d", "t", "w")],
                                 "position bigint, _id string, title string, text string")
    vectors = spark.createDataFrame([(p, [float(p), 1.0]) for p in range(4)], "position bigint, embedding array<double>")
    once = release_jobs.extend(old, text, vectors, str(tmp_path / "one"))
    got = [(r.row_pos, r._id, r.embedding) for r in once.orderBy("row_pos").collect()]
    assert got == [(3, "a", [1.0, 0.0]), (9, "b", [0.0, 1.0]), (10, "b", [1.0, 1.0]), (11, "c", [2.0, 1.0]), (12, "b", [3.0, 1.0])]
    assert release_jobs.extend(once, text, vectors, str(tmp_path / "two")).count() == 5


def test_carried_vectors_follow_their_input(spark, sf001):
    corpus = tables.corpus(spark, sf001)
    same = release_jobs.store_carry_over(spark, sf001)
    turned = release_jobs.store_carry_over(spark, sf001, corpus.withColumn("row_pos", 10_000_000 - F.col("row_pos")))
    n = same.select("position").distinct().count()
    key = ["model", "dim", "position"]
    assert same.count() == same.select(*key).distinct().count() == 3 * n
    back = turned.withColumn("position", F.lit(n - 1) - F.col("position"))
    assert same.exceptAll(back).isEmpty() and back.exceptAll(same).isEmpty()
    assert same.where("source_position > position").isEmpty()
    assert same.where("(source_position is null) != (embedding is null)").isEmpty()
    assert same.where("source_position is null").count() > 0


def test_live_files_alone_give_the_same_store(spark, sf001):
    vectors, listed = tables.shard_vectors(spark, sf001), tables.shard_files(spark, sf001)
    files = store_jobs.store_cleanup(spark, sf001)
    assert files.count() == vectors.select("shard_file").distinct().count()
    assert {r.status for r in files.select("status").distinct().collect()} >= {"invalid", "superseded", "live"}
    live = vectors.join(files.where("status = 'live'"), "shard_file", "left_semi")
    # NaN equals NaN here, as in the store.
    merged = [S.merge_latest(S.merge_rows(v, listed)) for v in (vectors, live)]
    assert merged[0].exceptAll(merged[1]).isEmpty() and merged[1].exceptAll(merged[0]).isEmpty()
    assert files.agg(F.sum("n_live")).first()[0] == merged[0].count()


def test_status_of_each_kind_of_file(spark):
    # Made-up files: row counts, lengths and write times chosen by the test.
    name = "w/out/m/embedded_kb_dim_2_{}.npy".format
    files = {name("0_2"): [[1.0, 0.0]] * 2, name("1_1"): [[0.0, 1.0]], name("0_1") + ".tmp": [[1.0, 1.0]],
             name("4_2"): [[1.0, 0.0]], name("6_1"): [[1.0, 0.0, 0.0]], name("8_1"): [[float("nan"), 0.0]], name("8_1").replace("w/", "a/"): [[1.0, 0.0]]}
    vectors = spark.createDataFrame([(f, i, v) for f, rows in files.items() for i, v in enumerate(rows)],
                                    "shard_file string, row_in_shard int, embedding array<double>")
    listed = spark.createDataFrame([(name("0_2"), 10, 1, 1), (name("0_2"), 12, 1, 2), (name("0_2"), 12, 1, 2), (name("1_1"), 5, 3, 3)],
                                   "path string, size_bytes bigint, modified_at int, listed_at int")
    got = {r.shard_file: (r.status, r.n_live, r.size_bytes) for r in S.cleanup(vectors, listed).collect()}
    assert got == {name("0_2"): ("live", 1, 12), name("1_1"): ("live", 1, 5), name("0_1") + ".tmp": ("partial", 0, None),
                   name("4_2"): ("invalid", 0, None), name("6_1"): ("invalid", 0, None), name("8_1"): ("live", 1, None),
                   name("8_1").replace("w/", "a/"): ("superseded", 0, None)}
