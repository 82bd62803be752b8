"""Benchmark decontamination: find training passages that hold test items.

The test items, not the corpus, are indexed, long ones in parts that fit into a passage. Every
passage of every document is a query: its BM25 score against a part is divided by the score of the
part's own text, so one threshold fits short and long items. Block maxima bound the scores of a passage for groups of items, and only groups
that can reach the threshold are scored. What reaches it is verified: both the question and the
answer of the whole item must stand near the passage.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.block_max import BlockMaxIndex
from vectorloom.llm.words import WordCache, map_texts, share

K1, B = 1.2, 0.75
# Words in a passage, and from one passage to the next.
PASSAGE, STEP = 128, 64
# Words in an indexed part of an item at most: a copy of it lies whole in one of the passages.
PART = PASSAGE - STEP
LEAST_SCORE = 0.5
ITEMS_IN_BLOCK = 8
# A test item of fewer words is left out: every text that uses the word would hold it.
LEAST_WORDS = 2
# Word sequences of this length show that a part of an item was copied, and the share that must be there.
RUN, LEAST_OVERLAP = 3, 0.5
# The last part of an item's words is its answer.
ANSWER_SHARE = 0.25
# Bytes of test items in one index; more items are searched in further passes.
INDEX_BYTES = 32_000_000
OTHER = regex.compile(r"[^\p{L}\p{N}]+")


def plain_word(run: str) -> str:
    word = run.lower()
    return word if word.isalpha() else OTHER.sub("", word)


def item_words(text: str) -> list[str]:
    return [w for w in map(plain_word, text.split()) if w]


def runs_of(words: np.ndarray, width: int = RUN) -> np.ndarray:
    """Hashes of all sequences of ``width`` known words."""
    if len(words) < width:
        return np.empty(0, np.int64)
    stacked = np.lib.stride_tricks.sliding_window_view(words, width)
    known = stacked[(stacked >= 0).all(axis=1)]
    return np.unique(known @ np.array([1_000_003**i for i in range(width)], np.int64))


class TestItems:
    """Parts of test items in a block-max index of BM25 impacts, relative to each part's own score."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = [item_words(text) for _, text in items]
        texts = [t if len(t) >= LEAST_WORDS else [] for t in texts]
        self.ids = [i for i, _ in items]
        self.words = {w: n for n, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
        self.texts = [np.array([self.words[w] for w in t], np.int64) for t in texts]
        parts = [(i, p) for i, t in enumerate(self.texts) for p in np.array_split(t, max(1, -(-len(t) // PART)))]
        # The item that each part belongs to.
        self.owners = np.array([i for i, _ in parts], np.int64)
        seen = Counter(w for _, p in parts for w in set(p.tolist()))
        mean = max(1.0, float(np.mean([len(p) for _, p in parts]))) if parts else 1.0
        entries, terms, impacts = [], [], []
        for i, (_, part) in enumerate(parts):
            own, counts = np.unique(part, return_counts=True)
            idf = np.array([np.log(1 + (len(parts) - seen[w] + 0.5) / (seen[w] + 0.5)) for w in own.tolist()])
            impact = idf * counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(part) / mean))
            entries.append(np.full(len(own), i))
            terms.append(own)
            impacts.append(impact / max(impact.sum(), 1e-12))
        none = [np.empty(0, np.int64)]
        self.index = BlockMaxIndex(np.concatenate(entries or none), np.concatenate(terms or none),
                                   np.concatenate(impacts or [np.empty(0)]), len(self.words), ITEMS_IN_BLOCK)
        # An item of up to ``RUN`` words is one sequence, both question and answer.
        self.widths = [max(1, min(RUN, len(t))) for t in self.texts]
        cuts = [len(t) - max(1, round(len(t) * ANSWER_SHARE)) if len(t) > RUN else len(t) for t in self.texts]
        self.questions = [runs_of(t[:c], w) for t, c, w in zip(self.texts, cuts, self.widths, strict=True)]
        # The answer keeps the words before it that its first sequences need.
        self.answers = [runs_of(t[max(0, c - w + 1):] if len(t) > RUN else t, w)
                        for t, c, w in zip(self.texts, cuts, self.widths, strict=True)]
        self.numbers = WordCache(self.number)

    def number(self, run: str) -> int:
        """The number of the word in a run of non-space characters; -1 if no item has it, -2 if it is none."""
        word = plain_word(run)
        return self.words.get(word, -1) if word else -2

    def read(self, text: str | None) -> np.ndarray:
        """The word numbers of a text."""
        self.numbers.trim()
        runs = (text or "").split()
        words = np.fromiter(map(self.numbers.__getitem__, runs), np.int64, len(runs))
        return words[words != -2]

    def search(self, words: np.ndarray) -> dict[int, tuple[float, float, float]]:
        """Items found in a text given as word numbers (-1: in no item): score, question and answer overlap."""
        n_passages = max(1, -(-(len(words) - PASSAGE + STEP) // STEP))
        # Each known word once in every passage that holds it; STEP divides PASSAGE.
        at = np.flatnonzero(words >= 0)
        passage = (at // STEP)[:, None] - np.arange(PASSAGE // STEP)
        inside = (passage >= 0) & (passage < n_passages)
        n = max(1, len(self.words))
        pairs = np.unique((passage * n + words[at][:, None])[inside])
        found: dict[int, tuple[float, float, float]] = {}
        passages, parts, scores = self.index.search_many(pairs // n, pairs % n, LEAST_SCORE)
        best: dict[tuple[int, int], float] = {}
        for passage, item, score in zip(passages.tolist(), self.owners[parts].tolist(), scores.tolist(), strict=True):
            best[passage, item] = max(best.get((passage, item), 0.0), score)
        for (passage, item), score in best.items():
            start, length = passage * STEP, len(self.texts[item])
            near = runs_of(words[max(0, start - length):start + PASSAGE + length], self.widths[item])
            question, answer = (float(np.isin(part, near).mean()) if len(part) else 0.0
                                for part in (self.questions[item], self.answers[item]))
            if question >= LEAST_OVERLAP and answer >= LEAST_OVERLAP:
                found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (min(score, 1.0), question, answer))
        return found


def find_test_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which test items stand in which documents, whole texts searched.

    Returns a row per document and item: ``doc_id``, ``item_id``, ``score`` (best BM25 score of a
    passage against a part of the item, 1 for the part's own text), ``question_overlap`` and ``answer_overlap``. Null and empty
    texts and items match nothing; an item of a single word or none neither, as every text with that word would hold it. An item of two
    or three words is found where it stands as a whole. Repeated rows of
    either table count once. Case, punctuation and white space don't matter.

    An index holds a bounded amount of items, and as many indexes are searched as the items need.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // INDEX_BYTES + 1
    schema = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    for turn in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).orderBy("item_id", "text")
        get = share(spark.sparkContext, TestItems([tuple(r) for r in part.collect()]))
        found = found.union(search_documents(docs, get, schema))
    return found.groupBy("doc_id", "item_id").agg(*[F.max(c).alias(c) for c in ("score", "question_overlap", "answer_overlap")])


def search_documents(docs: DataFrame, get, schema: str) -> DataFrame:
    def make():
        # Stays with the Python worker, so later tasks find the words of earlier ones.
        known = get()

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [(doc_id, known.ids[item], *values)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                    for item, values in known.search(known.read(text)).items()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                   names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        return run
    return map_texts(docs.select("doc_id", "text"), make, schema)
