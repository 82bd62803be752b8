"""Spelling variants: words that differ by one letter, found by walking a trie of all words level by level.

A state of the walk is a word, how many of its letters are read, the node reached, and whether its one
edit is spent. Each level joins all states with the edges of their nodes. One edit leaves the first or
the second half of a word as it is, so every word starts in the middle of the trie, and backwards in the
middle of a trie of reversed words; near the root, where every letter goes on, nothing has to be tried.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.words import CACHE_WORDS, slices
from vectorloom.session import cut

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# The trie has a level for each letter; words from this length on, mostly junk, are compared by halves.
LONG = 40


def count_words(docs: DataFrame, least_chars: int = 6, least_count: int = 5) -> DataFrame:
    """The words of all texts with their number ``n``; only A-Z are lower-cased.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF. Shorter and rarer words are left
    out. A null text has none.
    """
    def packed(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in (part for whole in batches for part in slices(whole)):
            for text in batch.column("text").to_pylist():
                # Lower-casing bytes leaves letters beyond A-Z as they are.
                counts.update(LETTERS.findall((text or "").encode().lower().decode()))
            if len(counts) > CACHE_WORDS:
                yield packed(counts)
                counts = Counter()
        yield packed(counts)
    return (docs.select("text").mapInArrow(run, "word string, n bigint").where(F.length("word") >= least_chars)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def next_states() -> F.Column:
    """The states that follow from one, given the ``letters`` that go on from its node.

    '' stands for the end of a word, both among the letters and behind the last letter of the word
    read. A state that reads it has come to the end of another word and has no ``at``. Where equal letters
    stand in a row, only the last is taken for deleted or doubled.
    """
    at, node = F.col("at"), F.col("node")
    letter, after = (F.substring("word", at + i, F.lit(1)) for i in (1, 2))
    state = lambda read, at, spent=True: F.struct(F.concat(node, read).alias("node"), F.when(read != "", at).alias("at"), F.lit(spent).alias("spent"))
    goes_on = lambda read: F.array_contains("letters", read)
    others = F.filter("letters", lambda x: (x != "") & (x != letter))
    # An edit that is spent leaves one way to go on.
    one_way = F.array(F.when(goes_on(letter), state(letter, at + 1)))
    all_ways = F.concat(
        F.array(F.when(letter != "", state(letter, at + 1, False)),
                F.when((letter != "") & (letter != after) & goes_on(after), state(after, at + 2))),
        F.transform(others, lambda x: state(x, at)),
        F.transform(others, lambda x: F.when(letter != "", state(x, at + 1))))
    return F.array_compact(F.when(F.col("spent"), one_way).otherwise(all_ways))


def near_in_trie(words: DataFrame) -> DataFrame:
    """Pairs (word, near) at distance one, by a walk of all words through the trie of all words."""
    n = F.length("word")
    both = cut(words.select(F.lit(False).alias("back"), "word").union(words.select(F.lit(True), F.reverse("word")))
               .withColumn("start", F.when(F.col("back"), n - F.floor(n / 2)).otherwise(F.floor(n / 2)).cast("int")), "trie-words")
    first, last = both.agg(F.min("start"), F.max(n)).first()
    states, found = None, []
    for depth in range(first or 0, (last or -1) + 1):
        node = F.left("word", F.lit(depth)).alias("node")
        # A word may be reached from one that is a letter shorter or longer, which starts at half its length.
        edges = (both.where((n >= depth) & (F.floor((n - 1) / 2) <= depth))
                 .groupBy("back", node).agg(F.collect_set(F.substring("word", depth + 1, 1)).alias("letters")))
        starts = both.where(F.col("start") == depth).select("back", "word", node, F.lit(depth).alias("at"), F.lit(False).alias("spent"))
        level = cut((starts if states is None else states.union(starts)).join(edges, ["back", "node"])
                    .select("back", "word", F.inline(next_states())), "trie-level")
        states = level.where("at is not null").select("back", "word", "node", "at", "spent")
        found.append(level.where("at is null"))
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = found[0]
    for level in found[1:]:
        pairs = pairs.union(level)
    forward = lambda c: F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c))
    return pairs.select(forward("word").alias("word"), forward("node").alias("near"))


def near_by_halves(words: DataFrame) -> DataFrame:
    """Pairs (word, near) at distance one that share their first or their second half.

    Halves are taken for the length of the shorter word, so each word has those of its own length and
    of one letter less.
    """
    sized = words.select("word", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    keyed = sized.select("word", "size", F.posexplode(F.array(F.left("word", half), F.right("word", F.col("size") - half))).alias("side", "half"))
    return (keyed.join(keyed.withColumnRenamed("word", "near"), ["size", "side", "half"])
            .where((F.levenshtein("word", "near", 1) == 1)).select("word", "near"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) of distinct words that differ by one inserted, deleted or replaced code point."""
    n = F.length("word")
    return near_in_trie(words.where(n <= LONG)).union(near_by_halves(words.where(n >= LONG))).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) from form to form: (word, root). Each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                    "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(docs: DataFrame, least_chars: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every frequent word of the texts, and the commoner word that it is likely a misspelling of.

    Returns ``word``, ``form`` (its most frequent near word, if that is at least ``times`` as frequent; of
    equally frequent ones the smallest in code-point order; else null), ``root`` (the end of the chain of
    forms, or the word itself), ``n`` (occurrences), ``n_near`` (near words) and ``form_n``. Words are near if
    one inserted, deleted or replaced code point makes them equal. See ``count_words`` for what a word is.
    Repeated rows count each time, and only ``text`` is read.
    """
    words = cut(count_words(docs, least_chars, least_count), "words")
    near = (near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")))
    joined = words.join(near, "word", "left")
    form_n = F.when(-F.col("best.less") >= times * F.col("n"), -F.col("best.less"))
    formed = cut(joined.select("word", F.when(form_n.isNotNull(), F.col("best.form")).alias("form"), "n",
                               F.coalesce("n_near", F.lit(0)).alias("n_near"), form_n.alias("form_n")), "forms")
    roots = last_forms(formed.where("form is not null"))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
