"""Removal of lines and sentences that other documents, or the same one, already hold.

Lines are cut further at sentence ends, so a copied passage goes even where the line around it, or
another sentence of it, is new. Parts too short to be compared alone, as in lists, menus and verse,
are compared in runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.llm.words import map_texts
from vectorloom.session import cut

# Shorter parts ("Yes.", "Chapter 2") repeat by chance and stay, unless so many words of them in a row repeat.
LEAST_WORDS, RUN_WORDS = 5, 50
# A part of a text ends with one of these; the second form finds the same places in Spark.
PART_END = re.compile(r"[.!?] |\n")
AFTER_PART_END = r"(?<=[.!?] |\n)"


def digest(words: list[str]) -> bytes:
    return xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))


def run_digests(run: list[tuple[int, int, int, list[str]]]) -> Iterator[tuple[int, int, int, int, bytes | None]]:
    """For every part of a run of short ones: number, start, end, and the stretch of ``RUN_WORDS`` words that begins with it.

    The stretch is given by its last part's number and its digest; -1 and None where the run ends before.
    """
    words = [w for *_, part in run for w in part]
    ends = list(accumulate(len(part) for *_, part in run))
    if len(words) < RUN_WORDS:
        return
    first, last = 0, 0
    for (number, start, end, part), after in zip(run, ends, strict=True):
        while last < len(run) and ends[last] < first + RUN_WORDS:
            last += 1
        yield (number, start, end, run[last][0], digest(words[first:ends[last]])) if last < len(run) else (number, start, end, -1, None)
        first = after


def part_digests(docs: DataFrame, least_words: int) -> DataFrame:
    """One row per line or sentence of at least ``least_words`` words: ids, place in the text, and a 128-bit digest.

    Case and the amount of white space don't count. Shorter parts have rows where they stand in a long
    run; their digest is that of a stretch of the run, and ``upto`` the number of its last part.
    """
    def make():
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, rows = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                text, start, before, short = text or "", 0, len(rows), []
                for number, end in enumerate([*(m.end() for m in PART_END.finditer(text)), len(text)]):
                    words = text[start:end].lower().split()
                    if len(words) >= least_words:
                        rows += run_digests(short)
                        rows.append((number, start, end, None, digest(words)))
                        short = []
                    elif words:
                        short.append((number, start, end, words))
                    start = end
                rows += run_digests(short)
                ids += [doc_id] * (len(rows) - before)
            numbers, starts, ends, upto, digests = zip(*rows, strict=True) if rows else [()] * 5
            halves = np.frombuffer(b"".join(d or bytes(16) for d in digests), ">i8").astype(np.int64).reshape(-1, 2)
            none = np.array([d is None for d in digests], bool)
            return pa.record_batch([pa.array(ids, pa.int64()), *(pa.array(c, pa.int32()) for c in (numbers, starts, ends, upto)),
                                    pa.array(halves[:, 0], mask=none), pa.array(halves[:, 1], mask=none)],
                                   names=["doc_id", "part", "start", "end", "upto", "digest_a", "digest_b"])
        return run
    return map_texts(docs.select("doc_id", "text"), make,
                     "doc_id bigint, part int, start int, end int, upto int, digest_a bigint, digest_b bigint")


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Keep only the first occurrence of every line and sentence, in the order of ``doc_id`` and place in the text.

    Returns all columns of ``docs`` with the remaining ``text``, plus ``removed``: number, start and end of
    each removed part in the original text, ascending. Documents without repeated parts return
    unchanged, a null text stays null, and a document may become empty. Rows that share an id count
    as one document, rows without an id are left as they are. An existing column ``removed`` is
    overwritten. Parts of less than ``least_words`` words go only in stretches of ``RUN_WORDS`` words or
    more that stand earlier as well.

    A part that a third of all documents share costs one partial count per task and one small row;
    only parts that repeat are joined with their first occurrence, and Spark splits such a join
    where one part prevails.
    """
    parts = cut(part_digests(docs.where("doc_id is not null"), least_words), "parts")
    place = F.struct("doc_id", "start")
    repeats = cut(parts.where("digest_a is not null").groupBy("digest_a", "digest_b").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                  .where("first != last").select("digest_a", "digest_b", "first"), "repeats")
    again = lambda rows: rows.join(repeats, ["digest_a", "digest_b"]).where(place != F.col("first"))
    short = parts.where("upto is not null")
    # A short part goes if a repeated stretch that begins at or before it reaches it.
    reached = F.max("upto").over(Window.partitionBy("doc_id").orderBy("part"))
    in_runs = (short.withColumn("upto", F.lit(-1)).select("doc_id", "part", "start", "end", "upto")
               .union(again(short).select("doc_id", "part", "start", "end", "upto"))
               .withColumn("reached", reached).where("reached >= part"))
    removed = (again(parts.where("upto is null")).select("doc_id", "part", "start", "end")
               .union(in_runs.select("doc_id", "part", "start", "end"))
               .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("part", "start", "end"))).alias("removed")))
    docs = docs.drop("removed")
    joined = docs.join(removed, "doc_id", "left").select(*docs.columns, "removed")
    # The outer transform binds the split text, so that it is split once and not for every part.
    rest = F.transform(F.array(F.split("text", AFTER_PART_END, -1)), lambda parts: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("removed.part")), lambda i: F.get(parts, i)), ""))[0]
    return (joined.withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(rest))
            .withColumn("removed", F.coalesce("removed", F.expr("cast(array() as array<struct<part: int, start: int, end: int>>)"))))
