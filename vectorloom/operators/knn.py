"""Exact cosine k-nearest-neighbour search of query vectors against a train set.

Pairs are never materialised. Queries and train rows are written once to the shared folder in blocks of
bounded size, and a grid of tasks searches them: each takes one block of queries and a share of the
train blocks, multiplies them tile by tile in NumPy and keeps a running top-k per query. No vector
passes through the driver, which handles file names alone. A query gets ``k`` candidates from each share,
a few in all, and a window over (query, distance, id) merges them.

Tiles are screened in single precision: a pair goes on if its similarity, plus the largest error that
rounding can make, reaches the query's k-th best so far. Those few pairs are scored one by one in double
precision, so distances and ties are exact, whatever the blocking of the matrix product. Of equal train
vectors, no more than the ``k`` with the smallest ids are looked at in a batch.

Distance is ``1 - a.b / (|a| |b|)`` in double precision, clipped to [0, 2], and 1 when either
vector is zero.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.session import fresh_dir
from vectorloom.sources.npy import filesystem

# Bytes of the vectors in a block of queries, which a task holds, and in a block of train rows, which it streams.
QUERY_BLOCK_BYTES, TRAIN_BLOCK_BYTES = 16 << 20, 256 << 20
# Train blocks that one task searches at most.
MOST_BLOCKS = 64
# Queries and bytes of a tile of similarities (queries x train rows), which should fit a core's cache.
TILE_QUERIES, TILE_BYTES = 512, 4 << 20
# Bytes of the train vectors that a task reads at a time.
BATCH_BYTES = 32 << 20
# Below every similarity.
LEAST = -3.0

KNN_SCHEMA = "probe int, query_id bigint, neighbor_id bigint, distance double"


def list_to_matrix(arr: pa.Array, dim: int) -> np.ndarray:
    """A list<double> Arrow column of equal-length rows as an (n, dim) float64 matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return values.reshape(len(arr), dim) if len(arr) else np.zeros((0, dim))


def pair_distances(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Cosine distances of matching rows of two matrices, one pair at a time."""
    dots = np.einsum("ij,ij->i", q, x)
    nq = np.sqrt(np.einsum("ij,ij->i", q, q))
    nx = np.sqrt(np.einsum("ij,ij->i", x, x))
    denom = nq * nx
    with np.errstate(divide="ignore", invalid="ignore"):
        d = 1.0 - dots / denom
    d = np.clip(d, 0.0, 2.0)
    return np.where(denom == 0.0, 1.0, d)


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to unit length, in single precision; a zero vector stays zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", x, x))
    with np.errstate(invalid="ignore"):
        return (x / np.where(norms == 0.0, 1.0, norms)[:, None]).astype(np.float32)


class _TopK:
    """Running top-k of some queries over tiles of train rows, ordered by (distance, id)."""

    def __init__(self, q: np.ndarray, k: int):
        self.q, self.k = q, k
        # Twice the bound on the error of a single-precision product of unit vectors.
        self.error = (q.shape[1] + 16) * 2.0 ** -23
        self.least = np.full(len(q), LEAST)
        self.rows, self.dist, self.ids = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def rescore(self, x: np.ndarray, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Distances of single pairs, copying a bounded part of their vectors at a time."""
        step = max(1, TILE_BYTES // (8 * max(1, x.shape[1])))
        parts = [pair_distances(self.q[queries[s:s + step]], x[rows[s:s + step]]) for s in range(0, len(rows), step)]
        return np.concatenate(parts)

    def update(self, similar: np.ndarray, ids: np.ndarray, x: np.ndarray) -> None:
        """Take in a tile of similarities; a pair that is left out has -infinity there."""
        width, least = similar.shape[1], self.least
        if width > self.k and least.min() == LEAST:
            kth = -np.partition(-similar, self.k - 1, axis=1)[:, self.k - 1]
            least = np.fmax(least, kth - 2 * self.error)
        hits = np.flatnonzero(similar >= least.astype(np.float32)[:, None])
        if len(hits):
            r, c = np.divmod(hits, width)
            dist = self.rescore(x, r, c)
            good = np.isfinite(dist)
            self.new.append((r[good], dist[good], ids[c[good]]))
            # Merging waits for enough candidates, as it sorts all that are kept.
            if sum(len(part[0]) for part in self.new) >= len(self.q) * self.k:
                self.merge()

    def merge(self) -> None:
        rows, dist, ids = (np.concatenate([old, *parts]) for old, parts in
                           zip((self.rows, self.dist, self.ids), zip(*self.new) if self.new else ((), (), ()), strict=True))
        order = np.lexsort((ids, dist, rows))
        rows, dist, ids = rows[order], dist[order], ids[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(self.q)))[rows]
        last, keep = rank == self.k - 1, rank < self.k
        self.least[rows[last]] = 1.0 - dist[last] - self.error
        self.rows, self.dist, self.ids, self.new = rows[keep], dist[keep], ids[keep], []


def write_blocks(rows: DataFrame, block_rows: int, even: bool = False) -> list[str]:
    """Write rows to the shared folder in files of about ``block_rows`` at most; returns the files.

    ``even`` deals the rows to as few files as that needs, which takes a count and a shuffle.
    """
    if even:
        blocks, cores = max(1, math.ceil(rows.count() / block_rows)), rows.sparkSession.sparkContext.defaultParallelism
        # With more blocks than cores, every core gets the same number.
        rows = rows.repartition(blocks if blocks <= cores else math.ceil(blocks / cores) * cores)
    path = fresh_dir(rows.sparkSession, "search-blocks")
    rows.write.option("maxRecordsPerFile", block_rows).parquet(path)
    return sorted(rows.sparkSession.read.schema(rows.schema).parquet(path).inputFiles())


def fewest_copies(ids: np.ndarray, x: np.ndarray, groups: np.ndarray, k: int) -> np.ndarray:
    """Which rows can be among the ``k`` nearest of any query: of equal vectors in one group, the ``k`` smallest ids."""
    whole = np.ascontiguousarray(np.column_stack([x, groups]))
    _, same, counts = np.unique(whole.view(f"V{whole.shape[1] * 8}").ravel(), return_inverse=True, return_counts=True)
    order = np.lexsort((ids, same))
    rank = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.sort(order[rank < k])


def read_rows(file: str, dim: int, batch_rows: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors and groups of a block, at most ``batch_rows`` rows at a time."""
    fs, path = filesystem(file)
    with fs.open_input_file(path) as f:
        for batch in pq.ParquetFile(f).iter_batches(batch_size=batch_rows):
            yield (batch.column("id").to_numpy(zero_copy_only=False), list_to_matrix(batch.column("vector"), dim),
                   batch.column("group").to_numpy(zero_copy_only=False))


# What a search needs of train vectors, made once for all queries of a task.
Prepare = Callable[[np.ndarray], np.ndarray]
# Given the ids and vectors of some queries: the number of separate searches, and a function from train vectors, what
# was prepared of them, and their groups to a matrix of similarities for each search, -infinity where a pair is left out.
Compare = Callable[[np.ndarray, np.ndarray], tuple[int, Callable[[np.ndarray, np.ndarray, np.ndarray], Iterator[np.ndarray]]]]


def search_grid(train: DataFrame, queries: DataFrame, k: int, dim: int, prepare: Prepare, compare: Compare, block_bytes: int) -> DataFrame:
    """The ``k`` nearest train rows of every query and search: ``(probe, query_id, rank, neighbor_id, distance)``.

    Both sides hold ``id``, ``vector`` and ``group``. Ranks are by (distance, neighbor id).
    """
    spark, vector_bytes = train.sparkSession, 8 * max(1, dim)
    blocks = write_blocks(queries, max(1, block_bytes // vector_bytes), even=True)
    files = write_blocks(train, max(1, TRAIN_BLOCK_BYTES // vector_bytes))
    cores = spark.sparkContext.defaultParallelism
    shares = min(len(files), max(math.ceil(cores / len(blocks)), math.ceil(len(files) / MOST_BLOCKS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (i for batch in batches for i in batch.column("id").to_pylist()):
            block, share = divmod(task, shares)
            parts = []
            for qids, q, _ in read_rows(blocks[block], dim, TILE_QUERIES):
                searches, similarities = compare(qids, q)
                parts.append((qids, similarities, [_TopK(q, k) for _ in range(searches)]))
            if not parts:
                continue
            tile = max(1, TILE_BYTES // (4 * max(len(qids) for qids, _, _ in parts)))
            for file in files[share::shares]:
                for ids, x, groups in read_rows(file, dim, max(1024, BATCH_BYTES // vector_bytes)):
                    few = fewest_copies(ids, x, groups, k)
                    ids, x, groups = ids[few], x[few], groups[few]
                    ready = prepare(x)
                    for at in range(0, len(ids), tile):
                        now = slice(at, at + tile)
                        for _, similarities, tops in parts:
                            for top, similar in zip(tops, similarities(x[now], ready[now], groups[now]), strict=True):
                                top.update(similar, ids[now], x[now])
            for qids, _, tops in parts:
                for probe, top in enumerate(tops):
                    top.merge()
                    yield pa.record_batch([pa.array(np.full(len(top.rows), probe, dtype=np.int32)), pa.array(qids[top.rows]),
                                           pa.array(top.ids), pa.array(top.dist)],
                                          names=["probe", "query_id", "neighbor_id", "distance"])
    tasks = len(blocks) * shares
    found = spark.range(0, tasks, 1, tasks).mapInArrow(run, KNN_SCHEMA)
    w = Window.partitionBy("probe", "query_id").orderBy("distance", "neighbor_id")
    return (found.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.lit(k))
            .select("probe", "query_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "distance"))


def vectors_of(rows: DataFrame, id_col: str, vec: str, group: str | None = None) -> DataFrame:
    """Rows as the search reads them."""
    return rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vec).cast("array<double>").alias("vector"),
                       (F.lit(0) if group is None else F.col(group)).cast("int").alias("group"))


def knn(train: DataFrame, queries: DataFrame, k: int, dim: int, *,
        train_id: str = "id", query_id: str = "id", vec: str = "embedding",
        train_group: str | None = None, query_allowed=None,
        block_bytes: int = QUERY_BLOCK_BYTES) -> DataFrame:
    """The k nearest train rows of every query: ``(query_id, rank, neighbor_id, distance)``.

    ``train`` holds a unique long id and an ``array<double>`` of length ``dim``; so does
    ``queries``. Ranks are by (distance, neighbor id). With ``train_group`` (an int column,
    negative for "no group") and ``query_allowed(qids, q) -> bool[probes, len(qids), groups]``, the
    search runs once per probe setting, restricted to the permitted groups, and the result
    gains a ``probe`` column.
    """
    def compare(qids: np.ndarray, q: np.ndarray):
        units = unit_rows(q)
        if query_allowed is None:
            return 1, lambda x, ready, groups: iter([units @ ready.T])
        allowed = query_allowed(qids, q)

        def similarities(x: np.ndarray, ready: np.ndarray, groups: np.ndarray) -> Iterator[np.ndarray]:
            similar, known = units @ ready.T, groups >= 0
            for permitted in allowed:
                yield np.where(permitted[:, np.where(known, groups, 0)] & known, similar, np.float32(-np.inf))
        return len(allowed), similarities

    found = search_grid(vectors_of(train, train_id, vec, train_group), vectors_of(queries, query_id, vec), k, dim, unit_rows, compare, block_bytes)
    return found if train_group is not None else found.drop("probe")
