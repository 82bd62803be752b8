"""Removal of lines that many documents share, such as menus, notices and footers.

The digests of all lines are range-partitioned and sorted, the documents of each line from the greatest
id down. One pass over the sorted rows then knows the first document of a line, which keeps it, and finds
the others as soon as enough of them have gone by. A line that fills several partitions is settled
afterwards from a few rows for each partition border, so no line has to fit into one task. The result is
a compressed bitmap of the lines that stay for each document that loses any; texts are read again only to
apply it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.words import map_texts
from vectorloom.session import cut

ASCII_SPACE = b" \t\n\v\f\r"
# What the pass over the sorted lines tells of a row: its line goes; a partition border cuts its line,
# which is still open; or it only shows that a document holds an open line.
GOES, OPEN, HOLDER = 0, 1, 2


def line_digests(docs: DataFrame, least_chars: int) -> DataFrame:
    """One row per line of at least ``least_chars`` code points: a 128-bit digest, the document and the place.

    ASCII white space at the ends and the case of A-Z don't count. A place is the CRC-32 of the text
    and the line's number, so that rows with equal ids and other texts stay apart.
    """
    def make():
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, places, digests = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                raw = (text or "").encode()
                version, before = zlib.crc32(raw) << 32, len(places)
                for number, line in enumerate(raw.split(b"\n")):
                    key = line.strip(ASCII_SPACE).lower()
                    if len(key) >= least_chars and (key.isascii() or len(key.decode()) >= least_chars):
                        digests.append(xxhash.xxh3_128_digest(key))
                        places.append(version | number)
                ids += [doc_id] * (len(places) - before)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            return pa.record_batch([pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids, pa.int64()),
                                    pa.array(np.array(places, np.uint64).view(np.int64))], names=["line_a", "line_b", "doc_id", "place"])
        return run
    return map_texts(docs.select("doc_id", "text"), make, "line_a bigint, line_b bigint, doc_id bigint, place bigint")


def settle(rows: np.ndarray, least_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that lose their line, and the rows to hold back for the last line, which may go on.

    Rows are (line, line, document, place, told), sorted. A line's first document keeps it. What is held
    back is one row for each of its first ``least_docs`` documents, marked as told, and while there are
    fewer, all rows of the others.
    """
    new_line = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]
    new_doc = new_line | np.r_[True, rows[1:, 2] != rows[:-1, 2]]
    line, doc = np.cumsum(new_line) - 1, np.cumsum(new_doc)
    starts = np.flatnonzero(new_line)
    nth = doc - doc[starts][line]
    shared = nth[np.r_[starts[1:], len(rows)] - 1][line] + 1 >= least_docs
    goes = rows[shared & (nth > 0) & (rows[:, 4] == 0)]
    last = slice(starts[-1], None)
    keep = new_doc[last] & (nth[last] < least_docs) if shared[-1] else new_doc[last] | (nth[last] > 0)
    held = rows[last][keep]
    held[(nth[last][keep] == 0) | shared[-1], 4] = 1
    return goes, held


def find_shared(least_docs: int):
    """The pass over one partition of sorted lines, for ``mapInArrow``."""
    def told(kind: int, rows: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.full(len(rows), kind, np.int32)), *(pa.array(rows[:, i].copy()) for i in range(4))],
                               names=["kind", "line_a", "line_b", "doc_id", "place"])

    def holders(rows: np.ndarray) -> np.ndarray:
        """One row for each of the greatest documents among the rows of one line."""
        return rows[np.unique(-rows[:, 2], return_index=True)[1][:least_docs]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening = held = np.empty((0, 5), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(name).to_numpy() for name in ("line_a", "line_b", "doc_id", "place")]
            rows = np.column_stack([*columns, np.zeros(batch.num_rows, np.int64)])
            # The partition before may hold greater documents of the first line.
            first = (opening if len(opening) else rows)[0, :2]
            n = int((rows[:, :2] == first).all(axis=1).sum())
            if n:
                yield told(OPEN, rows[:n])
                opening = holders(np.vstack([opening, rows[:n]]))
            if n < len(rows):
                goes, held = settle(np.vstack([held, rows[n:]]), least_docs)
                yield told(GOES, goes)
        yield told(OPEN, held[held[:, 4] == 0])
        yield told(HOLDER, np.vstack([opening, holders(held)]))
    return run


def pack_bitmaps(lines: DataFrame) -> DataFrame:
    """Turn the list ``lines`` of removed line numbers into ``keep``, a compressed bitmap of those that stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = []
            for numbers in batch.column("lines"):
                numbers = np.asarray(numbers.values)
                keep = np.ones(int(numbers.max()) // 8 * 8 + 8, bool)
                keep[numbers] = False
                bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.record_batch([batch.column("doc_id"), batch.column("version"), pa.array(bitmaps, pa.binary())],
                                  names=["doc_id", "version", "keep"])
    return lines.select("doc_id", "version", "lines").mapInArrow(run, "doc_id bigint, version bigint, keep binary")


def common_line_bitmaps(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """The lines that each document keeps once lines found in ``least_docs`` documents stay in the last one alone.

    Returns ``doc_id``, ``version`` (the CRC-32 of the text) and ``keep`` for the documents that lose lines.
    Bit i of the decompressed ``keep`` tells whether line i stays; lines beyond its end stay. Lines are cut
    at line feeds and compared without ASCII white space at their ends and without the case of A-Z; shorter
    ones than ``least_chars`` code points always stay. The document with the greatest id keeps all its
    copies of a line. Rows that share an id count as one document, and rows without an id are left out.
    """
    order = ["line_a", "line_b", F.desc("doc_id"), "place"]
    lines = cut(line_digests(docs.where("doc_id is not null"), least_chars), "lines")
    found = cut(lines.repartitionByRange(*order).sortWithinPartitions(*order)
                .mapInArrow(find_shared(least_docs), "kind int, line_a bigint, line_b bigint, doc_id bigint, place bigint"), "shared")
    line = ["line_a", "line_b"]
    # Broadcast: at most the two lines at the borders of each partition.
    shared = F.broadcast(found.where(F.col("kind") == HOLDER).groupBy(*line)
                         .agg(F.max("doc_id").alias("last"), F.count_distinct("doc_id").alias("n")).where(F.col("n") >= least_docs))
    goes = (found.where(F.col("kind") == GOES).select("doc_id", "place")
            .union(found.where(F.col("kind") == OPEN).join(shared, line).where("doc_id != last").select("doc_id", "place")))
    return pack_bitmaps(goes.groupBy("doc_id", F.shiftrightunsigned("place", 32).alias("version"))
                        .agg(F.collect_list(F.col("place").bitwiseAND(2**32 - 1)).alias("lines")))


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply the bitmaps: ``doc_id``, the remaining ``text``, ``n_lines`` before and ``n_dropped``, for every row of ``docs``.

    A null text stays null and counts as one empty line. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.crc32("text").alias("version"))

    def make():
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts, before, dropped = [], [], []
            for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist(), strict=True):
                before.append((text or "").count("\n") + 1)
                if keep is not None:
                    lines = text.split("\n")
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)].tolist()
                    text = "\n".join([line for line, stays in zip(lines, bits, strict=False) if stays] + lines[len(bits):])
                    dropped.append(len(bits) - sum(bits))
                else:
                    dropped.append(0)
                texts.append(text)
            return pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(texts, pa.string()), pa.array(before, pa.int64()),
                                    pa.array(dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])
        return run
    return map_texts(texts.join(bitmaps, ["doc_id", "version"], "left").select("doc_id", "text", "keep"), make,
                     "doc_id bigint, text string, n_lines bigint, n_dropped bigint")
