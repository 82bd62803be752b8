"""Near-duplicate documents: fast similarity sketches, banding, and exact verification.

A sketch has one coordinate per bin. In each round every shingle is hashed into one bin with a
value that grows with the round, and each bin keeps its smallest value; rounds go on until every
bin is filled, and after as many rounds as bins each further round fills one given bin, so all are
filled for any non-empty set. Two sketches agree in a coordinate with the probability of the sets'
Jaccard similarity, concentrated as for independent hashes, at a fraction of their cost.

Documents that agree in all coordinates of a band meet in a bucket. With 56 bands of 7
coordinates a pair at similarity 0.80 fails to meet once in 500,000 pairs, and with 40 bands of 8
a pair at 0.85 once in 300,000; every pair that meets is confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.components import components
from vectorloom.llm.words import GOLDEN, Shingles, map_texts, mix
from vectorloom.session import cut

# Documents on either side of one block comparison inside a bucket; larger buckets are cut by rare shingles first.
BLOCK = 200
UNFILLED = np.uint64(2**64 - 1)


def sketch_sets(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Fast similarity sketches of non-empty sets of 64-bit hashes: an array (sets, size)."""
    sketch = np.full(len(sets) * size, UNFILLED)
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    low, half = np.uint64(2**32 - 1), np.uint64(32)
    for turn in range(2 * size):
        if not len(elements):
            break
        hashed = mix(elements + np.uint64((turn + 1) * int(GOLDEN) % 2**64))
        bins = ((hashed >> half) * np.uint64(size) >> half).astype(np.int64) if turn < size else turn - size
        np.minimum.at(sketch, owner * size + bins, (np.uint64(turn) << half) | (hashed & low))
        waiting = np.unique(owner)
        open_sets = np.zeros(len(sets), bool)
        open_sets[waiting] = (sketch.reshape(-1, size)[waiting] == UNFILLED).any(axis=1)
        keep = open_sets[owner]
        if not keep.all():
            elements, owner = elements[keep], owner[keep]
    return sketch.reshape(-1, size)


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of a sketch."""
    grouped = sketches.reshape(len(sketches), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), grouped.shape[:2]).copy()
    for i in range(grouped.shape[2]):
        keys = mix(keys * GOLDEN + grouped[:, :, i])
    return keys.view(np.int64)


def sketch_documents(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Per document: number of shingles, a 128-bit digest of the shingle set, and its band keys."""
    def make():
        shingles = Shingles(words)

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [shingles(t) for t in batch.column("text").to_pylist()]
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = np.zeros((len(sets), bands), np.int64)
            if full:
                keys[full] = band_keys(sketch_sets([sets[i] for i in full], bands * rows), bands)
            digest = [np.array([mix(s + salt).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                      for salt in (np.uint64(1), GOLDEN)]
            offsets = np.arange(0, keys.size + 1, bands, dtype=np.int32)
            return pa.record_batch([batch.column("doc_id").cast(pa.int64()),
                                    pa.array([len(s) for s in sets], pa.int64()),
                                    pa.array(digest[0]), pa.array(digest[1]),
                                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
                                   names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])
        return run
    return map_texts(docs.select("doc_id", "text"), make,
                     "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>")


def confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    joined = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("doc_id").alias("b"), "text"), "b"))

    def make():
        shingles = Shingles(words)

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            linked = []
            for x, y in zip(batch.column("text_a").to_pylist(), batch.column("text").to_pylist(), strict=True):
                x, y = shingles(x), shingles(y)
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            return pa.record_batch([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(linked))
        return run
    return map_texts(joined.select("a", "b", "text_a", "text"), make, "a bigint, b bigint")


def links_in_block(block: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    """Links between the ``rest`` and the other documents of one block, one for each pair of labels."""
    shingles = Shingles(words)
    sets = [shingles(t) for t in block["text"]]
    sizes = np.array([len(s) for s in sets])
    rest = np.flatnonzero(block["rest"].to_numpy())
    other = np.flatnonzero(~block["rest"].to_numpy())
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(seen > 1) - 1
    keep = seen[column] > 1
    owner, column = owner[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(rest), len(other)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        part = slice(*np.searchsorted(column, [start, start + 8192]))
        present = np.zeros((len(sets), 8192), np.float32)
        present[owner[part], column[part] - start] = 1
        common += present[rest] @ present[other].T
    label = block["label"].to_numpy()
    union = sizes[rest][:, None] + sizes[other][None, :] - common
    x, y = np.nonzero((100 * common >= percent * union) & (label[rest][:, None] != label[other][None, :]))
    found = pd.DataFrame({"a": label[rest][x], "b": label[other][y]})
    return found.drop_duplicates()


def rare_shingles(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Shingles of which two documents of a bucket share at least one if they are linked.

    ``pairs`` holds ``pivot``, the bucket's first document, and ``doc_id``. The shingles of a document are put in
    one order for the whole bucket: those that the pivot lacks, the rare ones, before the others. Of two linked
    documents, the smaller set's first shingles (``short``) and the larger set's somewhat longer beginning
    have one in common, as otherwise too few are left to share. Pages of one template whose own words
    keep them apart have only own shingles there, and so never meet.
    """
    joined = (pairs.join(texts.select(F.col("doc_id").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
              .join(texts.select("doc_id", "text"), "doc_id"))

    def make():
        shingles = Shingles(words)

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            known, found, short, lengths = {}, [np.empty(0, np.uint64)], [np.empty(0, bool)], []
            for pivot, first, text in zip(*(batch.column(c).to_pylist() for c in ("pivot", "pivot_text", "text")), strict=True):
                if pivot not in known:
                    known = {pivot: shingles(first)}
                own = shingles(text)
                common = np.isin(own, known[pivot], assume_unique=True)
                # The least a linked set shares with this one, and the least if that set is no smaller.
                shared, shared_by_larger = -(-percent * len(own) // 100), -(-2 * percent * len(own) // (100 + percent))
                beginning = np.concatenate([own[~common], own[common]])[:len(own) - shared + 1]
                found.append(beginning)
                short.append(np.arange(len(beginning)) <= len(own) - shared_by_larger)
                lengths.append(len(beginning))
            rows = np.repeat(np.arange(len(lengths)), lengths)
            return pa.record_batch([batch.column("pivot").take(pa.array(rows)), batch.column("doc_id").take(pa.array(rows)),
                                    pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(short))],
                                   names=["pivot", "doc_id", "shingle", "short"])
        return run
    return map_texts(joined.select("pivot", "doc_id", "pivot_text", "text"), make, "pivot bigint, doc_id bigint, shingle bigint, short boolean")


def open_groups(labelled: DataFrame, *more: Column) -> DataFrame:
    """Groups (``band``) of documents with different labels; those with the same members count once."""
    first = F.min(F.struct("doc_id", "label"))
    return (labelled.groupBy("band")
            .agg(F.count("*").alias("n"), first["doc_id"].alias("pivot"), first["label"].alias("main"), F.min("label").alias("low"),
                 F.max("label").alias("high"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"), *more)
            .where("low != high"))


def once(groups: DataFrame) -> DataFrame:
    return groups.groupBy("n", "who").agg(F.min(F.struct("band", "pivot", "main")).alias("b")).select("b.*", "n")


def remaining_links(members: DataFrame, labels: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links inside buckets that the comparison with the bucket's first document left open.

    Documents already joined with the first one need no comparison among themselves. The others,
    the rest, are compared with everyone in the bucket, in blocks of bounded size that spread over
    the cluster. A bucket of more than one block is first cut into groups that share a rare shingle.
    """
    def labelled(rows: DataFrame) -> DataFrame:
        return rows.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))

    placed = labelled(members)
    buckets = cut(once(open_groups(placed).where("n > 2")), "open")
    rows = placed.join(buckets.where(F.col("n") <= BLOCK).select("band", "main"), "band")
    large = placed.join(buckets.where(F.col("n") > BLOCK).select("band", "pivot"), "band").where("doc_id != pivot").select("pivot", "doc_id").distinct()
    rare = labelled(cut(rare_shingles(large, texts, words, percent), "rare")).withColumn("band", F.xxhash64("pivot", "shingle")).drop("pivot")
    groups = once(open_groups(rare, F.max("short").alias("short")).where("short")).select("band", "main")
    rows = cut(rows.select("band", "doc_id", "label", "main").union(rare.join(groups, "band").select("band", "doc_id", "label", "main"))
               .withColumn("rest", F.col("label") != F.col("main")), "open")
    return links_in_groups(rows, texts, words, percent)


def links_in_groups(rows: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the ``rest`` of each group (``band``) and all its documents, in blocks of bounded size."""
    counts = rows.groupBy("band").agg(F.ceil(F.sum(F.col("rest").cast("int")) / BLOCK).cast("int").alias("rests"),
                                      F.ceil(F.count("*") / BLOCK).cast("int").alias("alls"))
    spread = F.xxhash64("doc_id")
    placed = rows.join(counts, "band")
    own = placed.where("rest").select("band", "doc_id", "label", F.lit(True).alias("rest"),
                                      F.pmod(spread, "rests").cast("int").alias("i"),
                                      F.explode(F.sequence(F.lit(0), F.col("alls") - 1)).alias("j"))
    everyone = placed.select("band", "doc_id", "label", F.lit(False).alias("rest"),
                             F.explode(F.sequence(F.lit(0), F.col("rests") - 1)).alias("i"),
                             F.pmod(spread, "alls").cast("int").alias("j"))
    return (own.union(everyone).join(texts, "doc_id")
            .groupBy("band", "i", "j")
            .applyInPandas(lambda block: links_in_block(block, words, percent), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, bands: int = 56, rows: int = 7) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links, the document's own included) and ``kept`` (true for that document).
    Null and word-less texts have no shingles and are linked with nothing. Rows that share an id
    count as one document. A row without an id can't be linked: its component is null and it is
    kept. Other columns of ``docs`` are ignored.

    Copies collapse to one representative before banding, so a group of copies of any size costs
    one aggregate. Members of a bucket are first compared with the bucket's smallest id alone, and
    then only where that left a question open: many pages of one template cost little. Only
    texts that share a bucket are read again; they are set aside once for all comparisons.
    """
    sketches = cut(sketch_documents(docs, words, bands, rows), "sketches")
    found = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = cut(found.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "sets")
    banded = (found.join(sets.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
              .select("doc_id", F.explode("bands").alias("band")))
    buckets = cut(banded.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
                  .where("pivot != last").drop("last"), "buckets")
    members = cut(banded.join(buckets, "band"), "members")
    texts = cut(docs.select("doc_id", "text").join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")
    pairs = members.where("doc_id != pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = cut(confirm(pairs, texts, words, percent), "confirmed")
    labels = components(links)
    more = cut(remaining_links(members.select("band", "doc_id"), labels, texts, words, percent), "confirmed")
    if not more.isEmpty():
        labels = components(links.union(more))
    labelled = (sets.join(labels.withColumnRenamed("id", "first_id"), "first_id", "left")
                .select("set_a", "set_b", F.coalesce("label", "first_id").alias("component_id")))
    linked = found.join(labelled, ["set_a", "set_b"]).select("doc_id", "n_shingles", "component_id")
    alone = (sketches.where("n_shingles = 0 or doc_id is null")
             .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
