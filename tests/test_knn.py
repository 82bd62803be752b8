import numpy as np
import pytest

from vectorloom.operators import knn as knn_op
from vectorloom.operators import split as split_op

TRAIN = [(10, [1.0, 0.0]), (11, [0.0, 1.0]), (12, [-1.0, 0.0]), (13, [2.0, 0.0]), (14, [3.0, 4.0]), (15, [0.0, 0.0])]
QUERIES = [(1, [1.0, 0.0]), (2, [0.0, 2.0])]


def frames(spark, train, queries):
    schema = "id bigint, embedding array<double>"
    return spark.createDataFrame(train, schema), spark.createDataFrame(queries, schema)


def result(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["neighbor_id"], round(r["distance"], 12)))
    return out


def test_ties_zero_vectors_and_scaling(spark):
    train, queries = frames(spark, TRAIN, QUERIES)
    got = result(knn_op.knn(train.repartition(3), queries, 6, 2))
    assert got[1] == [(10, 0.0), (13, 0.0), (14, 0.4), (11, 1.0), (15, 1.0), (12, 2.0)]
    assert got[2] == [(11, 0.0), (14, 0.2), (10, 1.0), (12, 1.0), (13, 1.0), (15, 1.0)]


def test_cut_through_a_tie_keeps_the_smaller_id(spark):
    train, queries = frames(spark, TRAIN, QUERIES)
    got = result(knn_op.knn(train.repartition(4), queries, 3, 2))
    assert [n for n, _ in got[2]] == [11, 14, 10]


def brute_force(train, queries, k):
    ids = np.array([i for i, _ in train])
    x = np.array([v for _, v in train], dtype=np.float64)
    out = {}
    for qid, q in queries:
        q = np.asarray(q, dtype=np.float64)
        d = []
        for i, row in zip(ids, x):
            denom = np.sqrt(q @ q) * np.sqrt(row @ row)
            d.append(1.0 if denom == 0 else min(2.0, max(0.0, 1.0 - (q @ row) / denom)))
        order = sorted(range(len(ids)), key=lambda j: (d[j], ids[j]))[:k]
        out[qid] = [(int(ids[j]), round(d[j], 12)) for j in order]
    return out


def test_matches_brute_force_with_duplicates_blocks_and_tiles(spark, monkeypatch):
    rng = np.random.default_rng(7)
    base = rng.standard_normal((60, 5))
    vecs = np.concatenate([base, base[:15], np.zeros((2, 5))])
    train = [(int(i), [float(v) for v in row]) for i, row in enumerate(vecs)]
    queries = [(1000 + i, [float(v) for v in row]) for i, row in enumerate(rng.standard_normal((9, 5)))]
    queries.append((2000, [float(v) for v in base[3]]))
    monkeypatch.setattr(knn_op, "TILE_BYTES", 8 * 10 * 7)
    tr, qs = frames(spark, train, queries)
    got = result(knn_op.knn(tr.repartition(5), qs, 12, 5, block_bytes=8 * 5 * 3))
    assert got == brute_force(train, queries, 12)


def published(spark, rows):
    return spark.createDataFrame(rows, "row_pos bigint, embedding array<double>")


def test_split_is_exact_disjoint_and_repeatable(spark):
    rows = published(spark, [(i, [1.0, float(i)]) for i in range(101)]).repartition(4)
    a, t, n = split_op.split(rows, "row_pos", 0.05, 42)
    b, _, _ = split_op.split(rows.repartition(7), "row_pos", 0.05, 42)
    assert (t, n) == (6, 101)
    ra = {r["row_pos"]: (r["split"], r["split_pos"]) for r in a.collect()}
    rb = {r["row_pos"]: (r["split"], r["split_pos"]) for r in b.collect()}
    assert ra == rb
    tests = sorted(p for s, p in ra.values() if s == "test")
    trains = sorted(p for s, p in ra.values() if s == "train")
    assert tests == list(range(6)) and trains == list(range(95))


def test_lsh_with_no_bits_is_exact_search(spark):
    from vectorloom.operators import lsh
    rng = np.random.default_rng(3)
    train = [(int(i), [float(v) for v in row]) for i, row in enumerate(rng.standard_normal((80, 6)))]
    queries = [(500 + i, [float(v) for v in row]) for i, row in enumerate(rng.standard_normal((7, 6)))]
    tr, qs = frames(spark, train, queries)
    exact = result(knn_op.knn(tr.repartition(3), qs, 5, 6))
    assert result(lsh.lsh_knn(tr.repartition(3), qs, 5, 6, tables=2, bits=0)) == exact
    approx = result(lsh.lsh_knn(tr.repartition(3), qs, 5, 6, tables=4, bits=3))
    for q, found in approx.items():
        assert all(d == dict(brute_force(train, [(q, dict(queries)[q])], 80)[q])[n] for n, d in found)


def test_results_do_not_depend_on_how_the_grid_is_cut(spark, monkeypatch):
    rng = np.random.default_rng(11)
    train = [(int(i), [float(v) for v in row]) for i, row in enumerate(rng.integers(-2, 3, (300, 4)))]
    queries = [(900 + i, [float(v) for v in row]) for i, row in enumerate(rng.integers(-2, 3, (40, 4)))]
    tr, qs = frames(spark, train, queries)
    expected = brute_force(train, queries, 7)
    assert result(knn_op.knn(tr.repartition(20), qs, 7, 4)) == expected
    # Blocks of 8 queries and 15 train rows, of which a task searches at most 4.
    monkeypatch.setattr(knn_op, "TRAIN_BLOCK_BYTES", 8 * 4 * 15)
    monkeypatch.setattr(knn_op, "MOST_BLOCKS", 4)
    assert result(knn_op.knn(tr.repartition(2), qs, 7, 4, block_bytes=8 * 4 * 8)) == expected


def test_no_queries_or_no_train_rows_give_no_pairs(spark):
    train, queries = frames(spark, TRAIN, QUERIES)
    assert knn_op.knn(train, queries.where("id < 0"), 3, 2).collect() == []
    assert knn_op.knn(train.where("id < 0"), queries, 3, 2).collect() == []


def test_search_equals_brute_force_among_copies_and_near_ties():
    rng = np.random.default_rng(5)
    base = rng.standard_normal((900, 8))
    # Many copies of one vector, and vectors that single precision cannot tell apart.
    x = np.concatenate([base, np.repeat(base[:1], 300, axis=0), base[1] + rng.standard_normal((300, 8)) * 1e-9, np.zeros((3, 8))])
    ids, q, k = rng.permutation(len(x)), np.concatenate([base[:40], np.zeros((1, 8))]), 9
    few = knn_op.fewest_copies(ids, x, np.zeros(len(x), np.int32), k)
    assert len(few) == len(x) - 301 + k
    top, scored = knn_op._TopK(q, k), []
    rescore = top.rescore
    top.rescore = lambda x, queries, rows: scored.append(len(rows)) or rescore(x, queries, rows)
    units = knn_op.unit_rows(q)
    for at in range(0, len(few), 100):
        part = few[at:at + 100]
        top.update(units @ knn_op.unit_rows(x[part]).T, ids[part], x[part])
    top.merge()
    for i in range(len(q)):
        d = knn_op.pair_distances(np.repeat(q[i:i + 1], len(x), axis=0), x)
        best = np.lexsort((ids, d))[:k]
        assert top.ids[top.rows == i].tolist() == ids[best].tolist()
        assert top.dist[top.rows == i].tolist() == d[best].tolist()
    # Few pairs are scored one by one.
    assert sum(scored) < len(q) * len(x) / 4
