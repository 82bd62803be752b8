"""Approximate cosine neighbours by random-hyperplane locality-sensitive hashing.

Each of ``tables`` hash tables draws ``bits`` random hyperplanes (seeded); a vector's key in a
table is the sign pattern of its projections. A train row is a candidate for a query when the
two share a key in at least one table. The grid of tasks of exact search runs this one as well: each
hashes its train rows, scores only the candidate pairs and keeps a running top-k per query, so no
pair list is ever materialised.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from vectorloom.operators.knn import QUERY_BLOCK_BYTES, pair_distances, search_grid, vectors_of


def hyperplanes(dim: int, tables: int, bits: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((tables, bits, dim))


def keys(x: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Per table, the integer sign pattern of each row's projections: shape (rows, tables)."""
    proj = np.einsum("nd,tbd->ntb", x, planes) >= 0.0
    weights = (1 << np.arange(planes.shape[1], dtype=np.int64))
    return (proj.astype(np.int64) * weights).sum(axis=2)


def lsh_knn(train: DataFrame, queries: DataFrame, k: int, dim: int, *, train_id: str = "id",
            query_id: str = "id", vec: str = "embedding", tables: int = 8, bits: int = 8, seed: int = 42,
            block_bytes: int = QUERY_BLOCK_BYTES) -> DataFrame:
    """Approximate k nearest train rows per query: ``(query_id, rank, neighbor_id, distance)``.

    Distances of the returned pairs are exact; only the candidate set is approximate, so a query
    can get fewer than ``k`` neighbours when few train rows share a key with it.
    """
    planes = hyperplanes(dim, tables, bits, seed)

    def compare(qids: np.ndarray, q: np.ndarray):
        known = keys(q, planes)

        def similarities(x: np.ndarray, theirs: np.ndarray, groups: np.ndarray):
            r, c = np.nonzero((known[:, None, :] == theirs[None, :, :]).any(axis=2))
            similar = np.full((len(q), len(x)), -np.inf, dtype=np.float32)
            if len(r):
                similar[r, c] = 1.0 - pair_distances(q[r], x[c])
            yield similar
        return 1, similarities

    return search_grid(vectors_of(train, train_id, vec), vectors_of(queries, query_id, vec), k, dim, lambda x: keys(x, planes), compare,
                       block_bytes).drop("probe")
