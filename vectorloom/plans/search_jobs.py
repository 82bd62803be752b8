"""Vector-search jobs built on the exact k-NN operator: clustering, probe recall, store ground truth."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.operators import kmeans as KM
from vectorloom.operators import knn as knn_op
from vectorloom.operators import lsh
from vectorloom.operators import split as split_op
from vectorloom.operators import store as S
from vectorloom.plans import ground_truth as G
from vectorloom.session import cut
from vectorloom.sources import tables

PROBES = (1, 2, 4)


def kmeans_centroids(spark: SparkSession, tables_dir: str, k: int = 16, iterations: int = 20) -> DataFrame:
    """K-means clusters of the published vectors: size and centroid of each cluster."""
    units = KM.unit_rows(tables.published_vectors(spark, tables_dir))
    c, counts = KM.kmeans(units, k, iterations)
    rows = [(i, int(counts[i]), [float(x) for x in c[i]]) for i in range(len(c))]
    return spark.createDataFrame(rows, "cluster int, n_vectors bigint, centroid array<double>")


def cluster_probe_recall(spark: SparkSession, tables_dir: str, clusters: int = 16, iterations: int = 20,
                         test_size: float | int = G.TABLE_TEST_FRACTION, k: int = 10, seed: int = 42,
                         probes=PROBES) -> DataFrame:
    """Recall@k of searching only each query's ``nprobe`` nearest clusters, against exact search."""
    vectors = tables.published_vectors(spark, tables_dir)
    units = KM.unit_rows(vectors)
    centroids, _ = KM.kmeans(units, clusters, iterations)
    member = KM.assign_column(units, centroids).select(F.col("id").alias("row_pos"), "cluster")
    dim = split_op.vector_dim(vectors)
    sp, t, n = split_op.split(vectors.select("row_pos", "embedding"), "row_pos", test_size, seed)
    if k > n - t:
        raise ValueError(f"k = {k} but the train set has {n - t} vectors")
    sp = cut(sp.join(member, "row_pos", "left"))
    train = (sp.filter(F.col("split") == "train")
               .withColumn("cluster", F.coalesce("cluster", F.lit(-1))))
    test = sp.filter(F.col("split") == "test")
    truth = knn_op.knn(train, test, k, dim, train_id="row_pos", query_id="row_pos")

    def allowed(qids, q):
        norms = np.sqrt(np.einsum("ij,ij->i", q, q))
        with np.errstate(divide="ignore", invalid="ignore"):
            uq = np.where(norms[:, None] > 0, q / norms[:, None], q)
        d = ((uq[:, None, :] - centroids[None, :, :]) ** 2).sum(-1)
        order = np.argsort(d, axis=1, kind="stable")
        out = np.zeros((len(probes), len(qids), len(centroids)), dtype=bool)
        for pi, p in enumerate(probes):
            rows = np.repeat(np.arange(len(qids)), min(p, len(centroids)))
            out[pi, rows, order[:, :p].ravel()] = True
        return out

    found = knn_op.knn(train, test, k, dim, train_id="row_pos", query_id="row_pos",
                       train_group="cluster", query_allowed=allowed)
    probe_ids = F.array(*[F.lit(i) for i in range(len(probes))])
    grid = test.select(F.col("row_pos").alias("query_id"), F.explode(probe_ids).alias("probe"))
    hits = (found.join(truth.select("query_id", "neighbor_id"), ["query_id", "neighbor_id"])
                 .groupBy("query_id", "probe").agg(F.count(F.lit(1)).alias("hits")))
    nprobe = F.element_at(F.array(*[F.lit(p) for p in probes]), F.col("probe") + 1)
    return (grid.join(hits, ["query_id", "probe"], "left")
                .select("query_id", nprobe.cast("int").alias("nprobe"),
                        (F.coalesce("hits", F.lit(0)) / F.lit(float(k))).alias("recall")))


def merged_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-write merge of every shard wave, materialised once for the searches over it."""
    return cut(S.merge_latest(S.merge_rows(tables.shard_vectors(spark, tables_dir),
                                           tables.shard_files(spark, tables_dir))))


def store_variant(spark: SparkSession, tables_dir: str, model: str, dim: int,
                  merged: DataFrame | None = None) -> DataFrame:
    """One vector per position of a variant after the latest-write merge, NaN and bad lengths dropped."""
    merged = merged_store(spark, tables_dir) if merged is None else merged
    return S.variant_vectors(merged, model, dim)


def ground_truth_from_store(spark: SparkSession, tables_dir: str, model: str = "te-large", dim: int = 64,
                            test_size: float | int = 0.01, k: int = 100, seed: int = 42) -> DataFrame:
    """Exact cosine ground truth straight from one variant of the shard store, keyed by position."""
    vectors = store_variant(spark, tables_dir, model, dim)
    _, pairs, _, _, _ = G.compute(vectors, "position", test_size, k, seed)
    return pairs.select(F.col("query_id").alias("query_position"), "rank",
                        F.col("neighbor_id").alias("neighbor_position"), "distance")


def dim_variant_recall(spark: SparkSession, tables_dir: str, model: str = "te-large", full_dim: int = 64,
                       small_dim: int = 32, test_size: float | int = 100, k: int = 10,
                       seed: int = 42) -> DataFrame:
    """How well the smaller variant finds the larger variant's k nearest neighbours.

    A test size above half of the positions that both variants cover is lowered to that half.
    """
    merged = merged_store(spark, tables_dir)
    big = store_variant(spark, tables_dir, model, full_dim, merged)
    small = store_variant(spark, tables_dir, model, small_dim, merged)
    both = big.select("position").join(small.select("position"), "position")
    n_both = both.count()
    test_size = min(math.ceil(test_size * n_both) if test_size < 1 else int(test_size), n_both // 2)
    sp, t, n = split_op.split(both, "position", test_size, seed)
    if k > n - t:
        raise ValueError(f"k = {k} but the train set has {n - t} vectors")
    sp = cut(sp)
    results = []
    for vecs, d in ((big, full_dim), (small, small_dim)):
        tagged = cut(sp.join(vecs, "position"), "variant-split")
        train = tagged.filter(F.col("split") == "train")
        test = tagged.filter(F.col("split") == "test")
        results.append(knn_op.knn(train, test, k, d, train_id="position", query_id="position"))
    truth, cand = results
    hits = (truth.join(cand.select("query_id", "neighbor_id"), ["query_id", "neighbor_id"])
                 .groupBy("query_id").agg(F.count(F.lit(1)).alias("hits")))
    top_t = truth.filter(F.col("rank") == 1).select("query_id", F.col("neighbor_id").alias("t1"))
    top_c = cand.filter(F.col("rank") == 1).select("query_id", F.col("neighbor_id").alias("c1"))
    queries = sp.filter(F.col("split") == "test").select(F.col("position").alias("query_id"))
    return (queries.join(hits, "query_id", "left").join(top_t, "query_id", "left").join(top_c, "query_id", "left")
                   .select(F.col("query_id").alias("query_position"),
                           (F.coalesce("hits", F.lit(0)) / F.lit(float(k))).alias("recall"),
                           F.coalesce(F.col("t1") == F.col("c1"), F.lit(False)).alias("top1_agrees")))


def approx_knn_lsh(spark: SparkSession, tables_dir: str, test_size: float | int = G.TABLE_TEST_FRACTION,
                   k: int = 10, seed: int = 42, hash_tables: int = 8, bits: int = 8) -> DataFrame:
    """Approximate neighbours of the test vectors by LSH, each flagged if exact search also finds it.

    ``recall`` on every row is the query's share of its exact k neighbours that LSH returned.
    """
    vectors = tables.published_vectors(spark, tables_dir)
    dim = split_op.vector_dim(vectors)
    sp, t, n = split_op.split(vectors.select("row_pos", "embedding"), "row_pos", test_size, seed)
    if k > n - t:
        raise ValueError(f"k = {k} but the train set has {n - t} vectors")
    sp = cut(sp)
    train = sp.filter(F.col("split") == "train")
    test = sp.filter(F.col("split") == "test")
    approx = lsh.lsh_knn(train, test, k, dim, train_id="row_pos", query_id="row_pos",
                         tables=hash_tables, bits=bits, seed=seed)
    exact = knn_op.knn(train, test, k, dim, train_id="row_pos", query_id="row_pos")
    flagged = approx.join(exact.select("query_id", "neighbor_id", F.lit(True).alias("in_exact")),
                          ["query_id", "neighbor_id"], "left")
    recall = (flagged.groupBy("query_id")
                     .agg((F.count_if(F.col("in_exact").isNotNull()) / F.lit(float(k))).alias("recall")))
    return (flagged.join(recall, "query_id")
                   .select("query_id", "rank", "neighbor_id", "distance",
                           F.coalesce("in_exact", F.lit(False)).alias("in_exact"), "recall"))
