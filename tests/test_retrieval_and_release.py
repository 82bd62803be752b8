"""Passage and article search, cleaned releases and compacted stores against brute force on small made-up rows."""

import math
import os

import numpy as np
import pytest

from test_embed import LoggedModel, calls
from vectorloom.functions.standin import stand_in_vector
from vectorloom.operators.compact import COMPLETE, read_compact, write_compact
from vectorloom.plans import release_jobs, retrieval_jobs, store_jobs

PUBLISHED = "row_pos bigint, _id string, title string, text string, embedding array<double>"


def distance(a, b):
    norms = np.linalg.norm(a) * np.linalg.norm(b)
    return min(max(1 - float(np.dot(a, b)) / norms, 0.0), 2.0) if norms else 1.0


def test_passages_are_found_and_only_queries_are_embedded_again(spark, tmp_path):
    corpus = [(i, f"a{i}", None if i == 3 else "t", f"text\n{min(i, 50)}") for i in range(60)]
    spark.createDataFrame(corpus, "row_pos bigint, _id string, title string, text string").write.parquet(str(tmp_path / "corpus.parquet"))
    queries = [(1, "t text\n7"), (1, "t text\n7"), (2, "other"), (3, None), (None, "x"), (4, "t text 50")]
    spark.createDataFrame(queries, "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def search(log):
        rows = retrieval_jobs.corpus_search(spark, str(tmp_path), dim=8, k=4, base=str(tmp_path / "base"), embedder=LoggedModel(str(tmp_path / log)))
        return sorted((r.item_id, r["rank"], r.position, r._id, round(r.distance, 9)) for r in rows.collect())

    kept = [(i, f"t text {min(n, 50)}") for n, (i, _, title, _) in enumerate(corpus) if title]
    want = []
    for item, text in ((1, "t text 7"), (2, "other"), (4, "t text 50")):
        q = stand_in_vector(text, "te-large", 8)
        near = sorted((round(distance(q, stand_in_vector(t, "te-large", 8)), 9), p, i) for p, (i, t) in enumerate(kept))[:4]
        want += [(item, rank, p, f"a{i}", d) for rank, (d, p, i) in enumerate(near, 1)]
    assert search("first") == search("second") == want and want[0][4] == 0
    # Two chunks of passages and one of queries; then the queries alone.
    assert (calls(str(tmp_path / "first")), calls(str(tmp_path / "second"))) == (3, 1)


def test_articles_equal_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    rows = [(f"art{i % 30}", rng.normal(size=4).tolist()) for i in range(100)]
    rows += [("copy é", [1.0, 2.0, 3.0, 4.0]), ("copy z", [2.0, 4.0, 6.0, 8.0]), ("copy", [1.0, 2.0, 3.0, 4.0]), ("zero", [0.0] * 4), ("", [0.0] * 4)]
    found = retrieval_jobs.nearest_articles(retrieval_jobs.pooled(spark.createDataFrame(rows, "article string, embedding array<double>"), "article"), 4, 5)
    got = {(r.article, r["rank"]): (r.neighbor, r.n_passages, round(r.distance, 9)) for r in found.collect()}
    means = {a: np.mean([v for b, v in rows if a == b], axis=0) for a, _ in rows}
    sizes = {a: sum(a == b for b, _ in rows) for a in means}
    want = {}
    for a in means:
        near = sorted((round(distance(means[a], means[b]), 9), b) for b in means if a != b)[:5]
        want |= {(a, rank): (b, sizes[a], d) for rank, (d, b) in enumerate(near, 1)}
    assert got == want


def test_a_clean_release_leaves_out_each_row_for_its_first_fault(spark, tmp_path):
    nan, good = float("nan"), [0.5, 1.0]
    faults = [(0, None, "t", "x", [nan, 1.0], "null"), (1, "b", "t", "x", [nan, 1.0], "vector"), (2, "c", "t", "x", good, None),
              (3, "d", "t", "x", good, "repeat"), (4, "e", "t x", "y\nz", good, None), (5, "f", "t", "x y z", good, "repeat"),
              (6, "g", "t", "X", good, None), (7, "h", "t", "w", [1.0], "vector"), (8, "i", "t", "v", [1.0, None], "vector"),
              (9, "j", "t", "u", [math.inf, 1.0], "vector"), (10, "k", "", "", good, None)]
    rows = spark.createDataFrame([r[:5] for r in faults], PUBLISHED)
    release = release_jobs.clean(rows, str(tmp_path / "first"))
    assert [r.row_pos for r in release.orderBy("row_pos").collect()] == [r[0] for r in faults if not r[5]]
    quarantine = {r.row_pos: r.reason for r in spark.read.parquet(str(tmp_path / "first" / "quarantine")).collect()}
    assert quarantine == {r[0]: r[5] for r in faults if r[5]}
    again = release_jobs.clean(release, str(tmp_path / "second"))
    assert again.count() == release.count()
    assert release_jobs.clean(rows.limit(0), str(tmp_path / "empty")).count() == 0


def test_ground_truth_of_a_clean_release_has_no_repeat(spark, tmp_path):
    rows = [(i, f"r{i}", "t", f"text {i % 40}", stand_in_vector(f"text {i % 40}", "m", 4)) for i in range(60)]
    spark.createDataFrame(rows, PUBLISHED).write.parquet(str(tmp_path / "published_vectors.parquet"))
    pairs = release_jobs.release_clean(spark, str(tmp_path), test_size=3, base=str(tmp_path / "out")).collect()
    assert len(pairs) == 3 * 37 and {r.neighbor_id for r in pairs} | {r.query_id for r in pairs} == set(range(40))


def test_a_compacted_store_holds_every_vector_in_few_files(spark, tmp_path):
    nan = float("nan")
    rows = [("m", 2, p, [float(p), -0.0]) for p in [*range(0, 25), 27, 28, 39]] + [("m", 1, 5, [nan]), ("n", 2, 5, [None, 1.0])]
    merged = spark.createDataFrame(rows, "model string, dim int, position bigint, embedding array<double>")
    root = str(tmp_path / "store")
    write_compact(merged, root, 10)
    got = {(r.model, r.dim, r.position): (r.shard_file, repr(r.embedding)) for r in read_compact(spark, root).collect()}
    files = {**{p: (p // 10 * 10, 10) for p in range(20)}, **{p: (20, 5) for p in range(20, 25)}, 27: (27, 2), 28: (27, 2), 39: (39, 1)}
    want = {("m", 2, p): (f"m/embedded_kb_dim_2_{s}_{n}.npy", repr([float(p), -0.0])) for p, (s, n) in files.items()}
    want |= {("m", 1, 5): ("m/embedded_kb_dim_1_5_1.npy", "[nan]"), ("n", 2, 5): ("n/embedded_kb_dim_2_5_1.npy", "[nan, 1.0]")}
    assert got == want
    with pytest.raises(ValueError, match="exists"):
        write_compact(merged, root, 10)
    os.remove(f"{root}/{COMPLETE}")
    with pytest.raises(ValueError, match="no complete store"):
        read_compact(spark, root)
    write_compact(merged.limit(0), str(tmp_path / "empty"))
    assert read_compact(spark, str(tmp_path / "empty")).count() == 0


def test_the_compacted_tables_hold_the_merged_store(spark):
    tables_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    key = lambda rows: sorted((r.model, r.dim, r.position, repr(r.embedding)) for r in rows.collect())
    assert key(store_jobs.store_compact(spark, tables_dir)) == key(store_jobs.shard_store_merge(spark, tables_dir))
