"""Toxicity scores from the nearest labelled examples.

Half of a bounded sample of labelled documents tells which words and word beginnings mark toxic
texts; the other half is indexed with TF-IDF weights over these terms; how often a term comes makes further terms. A document gets the votes
of the examples with the highest cosine, weighted by it and by how many labelled documents each
example stands for. As the examples didn't help to choose
the terms, the share of toxic votes is an honest chance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.block_max import BlockMaxIndex
from vectorloom.llm.labelled import labelled_sample
from vectorloom.llm.words import WordCache, map_texts, share
from vectorloom.session import cut

MOST_EXAMPLES = 20_000
MOST_TERMS = 3_000
# A term must stand in so many toxic examples, and be so many times as frequent there.
LEAST_EXAMPLES, LEAST_RATIO = 5, 8.0
BEGINNINGS = (3, 4, 5, 6, 7, 8)
# A term that comes this often in a text counts as further terms of their own.
LEVELS = (1, 2, 3)
NEIGHBOURS = 15
# Votes that the share of toxic texts without any marked term has.
PRIOR_VOTES = 0.5
WORD = regex.compile(r"\w+")


def terms_of(run: str) -> list[str]:
    """The words in a run of non-space characters, and their beginnings with a star."""
    words = WORD.findall(run.lower())
    return [t for w in words for t in (w, *(w[:n] + "*" for n in BEGINNINGS if len(w) > n))]


def with_levels(counts: Counter) -> list[str]:
    """Each term of a text, marked with how often it comes at least."""
    return [f"{term} {level}" for term, n in counts.items() for level in LEVELS if n >= level]


def marking_terms(examples: DataFrame) -> list[str]:
    """The terms that mark toxic examples, the most telling first."""
    def make():
        terms = WordCache(terms_of)

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = Counter(), Counter()
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist(), strict=True):
                counts[label].update(with_levels(Counter(chain.from_iterable(map(terms.__getitem__, text.split())))))
            names = list(counts[0].keys() | counts[1].keys())
            return pa.record_batch([pa.array(names, pa.string()), pa.array([counts[1][t] for t in names], pa.int64()),
                                    pa.array([counts[0][t] for t in names], pa.int64())], names=["term", "toxic", "clean"])
        return run
    n = dict(examples.groupBy("label").count().collect())
    if len(n) < 2:
        return []
    ratio = ((F.col("toxic") + 0.5) / n[1]) / ((F.col("clean") + 0.5) / n[0])
    found = (map_texts(examples.select("label", "text"), make, "term string, toxic bigint, clean bigint")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((F.col("toxic") >= LEAST_EXAMPLES) & (ratio >= LEAST_RATIO))
             .orderBy(F.desc(F.col("toxic") * F.log(ratio)), "term").limit(MOST_TERMS))
    return [row.term for row in found.select("term").collect()]


class Examples:
    """Labelled examples as unit vectors of the marking terms' idf weights, in a block-max index."""

    def __init__(self, terms: list[str], rows: list[tuple[int, int, float, list[int]]]):
        self.terms = {t: i for i, t in enumerate(terms)}
        self.plain = {t.rpartition(" ")[0] for t in terms}
        marked = [r for r in rows if r[3]]
        unmarked = [(label, weight) for _, label, weight, found in rows if not found]
        self.base = (sum(label * weight for label, weight in unmarked) + 0.01) / (sum(weight for _, weight in unmarked) + 1)
        self.ids, self.labels = [r[0] for r in marked], np.array([r[1] for r in marked], float)
        self.votes = np.array([r[2] for r in marked], float)
        lengths = [len(r[3]) for r in marked]
        found = np.fromiter(chain.from_iterable(r[3] for r in marked), np.int64, sum(lengths))
        self.idf = np.log(1 + (len(marked) + 1) / (np.bincount(found, minlength=len(terms)) + 0.5))
        self.index = BlockMaxIndex(np.repeat(np.arange(len(marked)), lengths), found,
                                   np.concatenate([self.weights(r[3]) for r in marked] or [np.empty(0)]), len(terms))

    def weights(self, found: list[int]) -> np.ndarray:
        weights = self.idf[found]
        return weights / np.sqrt((weights**2).sum())

    def marks(self) -> Callable[[str | None], list[int]]:
        """A function that finds the marking terms of a whole text."""
        runs = WordCache(lambda run: tuple(t for t in terms_of(run) if t in self.plain))

        def find(text: str | None) -> list[int]:
            runs.trim()
            counts = Counter(chain.from_iterable(filter(None, map(runs.__getitem__, (text or "").split()))))
            return sorted(self.terms[t] for t in with_levels(counts) if t in self.terms)
        return find

    def score(self, found: list[int]) -> tuple[float, list[int]]:
        """The chance that a text with these terms is toxic, and the ids of the examples that voted."""
        if not found or not self.ids:
            return self.base, []
        nearest, cosines = self.index.search(np.array(found), self.weights(found), 0.0, NEIGHBOURS)
        votes = cosines * self.votes[nearest]
        toxic = (votes * self.labels[nearest]).sum() + PRIOR_VOTES * self.base
        return float(toxic / (votes.sum() + PRIOR_VOTES)), [self.ids[i] for i in nearest.tolist()]


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = MOST_EXAMPLES) -> Examples:
    """Choose the terms and index the examples, from at most ``most`` labelled documents."""
    # Of equal texts the one with the smallest id stays, so that every run learns from the same examples.
    first = F.min(F.struct("doc_id", "label", "weight")).alias("first")
    sample = cut(labelled_sample(docs, labels, label, most).groupBy("text").agg(first).select("first.*", "text"), "examples")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    terms = marking_terms(sample.where(half == 0))
    places = Examples(terms, [])

    def make():
        marks = places.marks()

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [marks(t) for t in batch.column("text").to_pylist()]
            return pa.record_batch([batch.column("doc_id"), batch.column("label"), batch.column("weight"),
                                    pa.array(found, pa.list_(pa.int32()))], names=["doc_id", "label", "weight", "found"])
        return run
    rows = map_texts(sample.where(half == 1), make, "doc_id bigint, label int, weight double, found array<int>").orderBy("doc_id")
    return Examples(terms, [tuple(r) for r in rows.collect()])


def score_toxicity(docs: DataFrame, examples: Examples) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``score`` from 0 to 1, and ``evidence``, the ids of the nearest examples.

    An empty or null text, or one without any marking term, gets the share of toxic texts among
    such examples. Repeated rows get equal scores; other columns are ignored. The examples are
    broadcast; the sample they come from bounds their size.
    """
    get = share(docs.sparkSession.sparkContext, examples)

    def make():
        known = get()
        marks = known.marks()

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            done = [known.score(marks(text)) for text in batch.column("text").to_pylist()]
            return pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array([s for s, _ in done], pa.float64()),
                                    pa.array([e for _, e in done], pa.list_(pa.int64()))], names=["doc_id", "score", "evidence"])
        return run
    return map_texts(docs.select("doc_id", "text"), make, "doc_id bigint, score double, evidence array<bigint>")
