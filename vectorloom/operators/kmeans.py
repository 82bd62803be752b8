"""K-means over unit vectors by iterated nearest-centroid assignment (Lloyd's algorithm).

Centroids (k x dim, known in size before each iteration) are broadcast; every partition
assigns its vectors in NumPy and emits one partial sum and count per cluster, so each
iteration moves ``partitions x k`` small rows. The driver adds the partials in partition order,
which makes the iteration deterministic, and stops after the given iterations or when the
centroids no longer change, which is exactly when no assignment changes any more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.functions.vectors import float_key, unit
from vectorloom.operators.knn import list_to_matrix

# Elements (rows x clusters x dim) of the assignment tile held at once.
TILE_ELEMENTS = 4_000_000


def unit_rows(df: DataFrame, id_col: str = "row_pos", vec: str = "embedding") -> DataFrame:
    """``(id, embedding)`` scaled to unit length; zero vectors and vectors with a NaN are skipped."""
    return (df.select(F.col(id_col).alias("id"), unit(F.col(vec)).alias("embedding"))
              .filter(F.col("embedding").isNotNull()))


def assign(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Index of the nearest centroid by Euclidean distance, ties to the lower index."""
    out = np.empty(len(x), dtype=np.int64)
    step = max(1, TILE_ELEMENTS // max(1, c.shape[0] * c.shape[1]))
    for s in range(0, len(x), step):
        diff = x[s:s + step, None, :] - c[None, :, :]
        out[s:s + step] = np.argmin(np.einsum("ijk,ijk->ij", diff, diff), axis=1)
    return out


def initial_centroids(units: DataFrame, k: int) -> np.ndarray:
    """The ``k`` distinct unit vectors with the smallest ids."""
    first = (units.groupBy(float_key(F.col("embedding")).alias("v")).agg(F.min("id").alias("first"))
                  .orderBy("first").limit(k).collect())
    if len(first) < k:
        raise ValueError(f"only {len(first)} distinct vectors for {k} clusters")
    return np.asarray([r["v"] for r in first], dtype=np.float64)


def _partials(bc, dim: int):
    def run(batches):
        c = bc.value
        k = c.shape[0]
        sums = np.zeros((k, dim))
        counts = np.zeros(k, dtype=np.int64)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = list_to_matrix(batch.column("embedding"), dim)
            a = assign(x, c)
            np.add.at(sums, a, x)
            counts += np.bincount(a, minlength=k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(k, dtype=np.int32)), pa.array(counts), pa.array(list(sums), pa.list_(pa.float64()))],
            names=["cluster", "n", "s"])
    return run


def kmeans(units: DataFrame, k: int = 16, iterations: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Final centroids and cluster sizes; an empty cluster keeps its centroid."""
    spark = units.sparkSession
    sc = spark.sparkContext
    c = initial_centroids(units, k)
    dim = c.shape[1]
    rows = units.select("embedding")
    if rows.rdd.getNumPartitions() < sc.defaultParallelism:
        rows = rows.repartition(sc.defaultParallelism)
    rows = rows.persist()
    counts = np.zeros(k, dtype=np.int64)
    try:
        for _ in range(iterations):
            bc = sc.broadcast(c)
            parts = rows.mapInArrow(_partials(bc, dim), "cluster int, n bigint, s array<double>").collect()
            sums = np.zeros((k, dim))
            counts = np.zeros(k, dtype=np.int64)
            for r in parts:
                sums[r["cluster"]] += np.asarray(r["s"])
                counts[r["cluster"]] += r["n"]
            new = c.copy()
            nz = counts > 0
            new[nz] = sums[nz] / counts[nz][:, None]
            bc.unpersist()
            if np.array_equal(new, c):
                break
            c = new
    finally:
        rows.unpersist()
    return c, counts


def assign_column(units: DataFrame, centroids: np.ndarray, out: str = "cluster") -> DataFrame:
    """Add the nearest-centroid index of each unit vector."""
    spark = units.sparkSession
    bc = spark.sparkContext.broadcast(centroids)
    dim = centroids.shape[1]
    id_type = dict(units.dtypes)["id"]

    def run(batches):
        c = bc.value
        for batch in batches:
            x = list_to_matrix(batch.column("embedding"), dim)
            a = assign(x, c) if len(x) else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(a.astype(np.int32))], names=["id", out])

    return units.select("id", "embedding").mapInArrow(run, f"id {id_type}, {out} int")
