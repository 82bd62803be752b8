"""Queries whose results are approximate or iterative, checked against brute force or their error bounds."""

import math

import numpy as np
from pyspark.sql import functions as F

from vectorloom.operators import split as split_op
from vectorloom.plans import corpus_jobs, search_jobs
from vectorloom.sources import tables


def published_matrix(spark, sf):
    rows = tables.published_vectors(spark, sf).orderBy("row_pos").collect()
    return [r["row_pos"] for r in rows], np.array([r["embedding"] for r in rows], dtype=np.float64), rows


def lloyd(ids, x, k, iterations):
    norms = np.linalg.norm(x, axis=1)
    keep = (norms > 0) & ~np.isnan(x).any(axis=1)
    ids = [i for i, kp in zip(ids, keep) if kp]
    u = x[keep] / norms[keep][:, None]
    seen, start = set(), []
    for row in u:
        key = tuple(row + 0.0)
        if key not in seen:
            seen.add(key)
            start.append(row)
        if len(start) == k:
            break
    c = np.array(start)
    prev = None
    for _ in range(iterations):
        a = np.argmin(((u[:, None, :] - c[None, :, :]) ** 2).sum(-1), axis=1)
        if prev is not None and np.array_equal(a, prev):
            break
        prev = a
        for j in range(k):
            if (a == j).any():
                c[j] = u[a == j].mean(axis=0)
    counts = np.bincount(prev, minlength=k)
    return c, counts


def test_kmeans_matches_lloyd(spark, sf001):
    ids, x, _ = published_matrix(spark, sf001)
    want_c, want_n = lloyd(ids, x, 16, 20)
    got = {r["cluster"]: r for r in search_jobs.kmeans_centroids(spark, sf001).collect()}
    assert sorted(got) == list(range(16))
    for j in range(16):
        assert got[j]["n_vectors"] == want_n[j]
        assert np.allclose(got[j]["centroid"], want_c[j], atol=1e-9)


def test_approx_distinct_within_bound_and_exact_for_small_titles(spark, sf001):
    got = {r["title"]: r["approx_distinct"] for r in corpus_jobs.approx_distinct_inputs(spark, sf001).collect()}
    rows, _ = corpus_jobs.prepared(spark, sf001)
    from vectorloom.operators.corpus import with_model_input
    exact = (with_model_input(rows).groupBy("title")
             .agg(F.count_distinct("input").alias("d"), F.count(F.lit(1)).alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        if r["n"] <= 100:
            assert got[r["title"]] == r["d"]
        else:
            assert abs(got[r["title"]] - r["d"]) <= 0.05 * r["d"]


def test_probe_recall_matches_brute_force(spark, sf001):
    ids, x, _ = published_matrix(spark, sf001)
    got = {(r["query_id"], r["nprobe"]): r["recall"]
           for r in search_jobs.cluster_probe_recall(spark, sf001, test_size=0.05).collect()}
    c, _ = lloyd(ids, x, 16, 20)
    sp, _, _ = split_op.split(tables.published_vectors(spark, sf001).select("row_pos"), "row_pos", 0.05, 42)
    role = {r["row_pos"]: r["split"] for r in sp.collect()}
    pos = {i: j for j, i in enumerate(ids)}
    norms = np.linalg.norm(x, axis=1)
    unit = np.where(norms[:, None] > 0, x / np.where(norms > 0, norms, 1)[:, None], 0)
    cluster = {i: (int(np.argmin(((unit[pos[i]] - c) ** 2).sum(-1))) if norms[pos[i]] > 0 else -1) for i in ids}
    train = [i for i in ids if role[i] == "train"]

    def dist(a, b):
        va, vb = x[pos[a]], x[pos[b]]
        den = np.linalg.norm(va) * np.linalg.norm(vb)
        return 1.0 if den == 0 else min(2.0, max(0.0, 1 - va @ vb / den))

    for q in (i for i in ids if role[i] == "test"):
        ranked = sorted(train, key=lambda t: (dist(q, t), t))
        truth = set(ranked[:10])
        order = np.argsort(((unit[pos[q]] - c) ** 2).sum(-1), kind="stable")
        for nprobe in (1, 2, 4):
            allowed = set(order[:nprobe].tolist())
            found = [t for t in ranked if cluster[t] in allowed][:10]
            assert math.isclose(got[(q, nprobe)], len(truth & set(found)) / 10)


def test_normalized_vectors_have_unit_norm_and_zero_distance(spark, sf001):
    from vectorloom.plans import vector_jobs
    rows = {r["row_pos"]: r for r in vector_jobs.normalize_vectors(spark, sf001).collect()}
    _, x, raw = published_matrix(spark, sf001)
    for r, v in zip(raw, x):
        out = rows[r["row_pos"]]
        if out["ok"]:
            u = np.asarray(out["embedding"])
            assert abs(np.linalg.norm(u) - 1.0) <= 1e-12
            assert abs(1 - (u @ v) / (np.linalg.norm(u) * np.linalg.norm(v))) <= 1e-12
        else:
            assert out["embedding"] is None


def test_larger_sample_keeps_the_smaller_one(spark, sf001):
    from vectorloom.plans import vector_jobs
    picks = [{r["row_pos"] for r in vector_jobs.sample_vectors(spark, sf001, f).collect()} for f in (0.05, 0.2, 0.5)]
    assert picks[0] <= picks[1] <= picks[2]
    assert picks[0] == {r["row_pos"] for r in vector_jobs.sample_vectors(spark, sf001, 0.05).collect()}
    assert 0.3 < len(picks[2]) / 300 < 0.7
