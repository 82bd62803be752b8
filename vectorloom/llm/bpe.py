"""Byte-pair encoding and decoding of documents by speculation and verification.

A greedy longest match proposes the tokens of every new word. A sequence of tokens is what the
merge rules produce exactly when each adjacent pair is compatible: undoing the merges of both
tokens from the last to the first, no rule that joins the two sides would have applied earlier.
That check runs over all adjacent pairs of a batch at once; only words that fail it are merged
step by step. Words repeat, so their tokens are remembered within a task.
"""

from __future__ import annotations

import heapq
import json
import os
import struct
import unicodedata
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark.sql import DataFrame

from vectorloom.llm.words import map_texts, share

NO_RULE = 2**62
# Letters from which a word is merged with a queue.
LONG_WORD = 200
# Distinct runs between white space, and words, that a Python worker remembers: fewer cost time, more cost memory.
KNOWN_RUNS, KNOWN_WORDS = 100_000, 100_000
# Bytes of text encoded, or of tokens decoded, at once: all their words are held as objects meanwhile.
SLICE_BYTES = 1_000_000
# Separators that Python splits at but that are no white space in Unicode.
INFORMATION_SEPARATORS = regex.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordBpe:
    """The tokens of a lower-casing BPE vocabulary with word ends, read from its JSON definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max(*self.ids.values(), *self.special.values()) + 1
        self.tokens = [""] * size
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.longest = max(map(len, self.ids))
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = byte_letters()
        # How each token is made: its two parts and the rank of the rule; single letters have rank -1.
        self.left, self.right = np.arange(size), np.arange(size)
        self.rank = np.full(size, -1, np.int64)
        self.rules: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair, made = (self.ids[a], self.ids[b]), self.ids[a + b]
            self.rules.setdefault(pair, (rank, made))
            if self.rank[made] < 0:
                self.left[made], self.right[made], self.rank[made] = *pair, rank
        keys = np.array([a * size + b for a, b in self.rules], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.rules.values()], np.int64)[order]

    def propose(self, word: str) -> list[int]:
        """Greedy longest match; the word's last letter always carries the word end."""
        found, at = [], 0
        while at < len(word):
            whole = self.ids.get(word[at:] + self.end) if len(word) - at <= self.longest else None
            if whole is not None:
                return [*found, whole]
            stop = min(len(word) - 1, at + self.longest)
            while word[at:stop] not in self.ids:
                stop -= 1
            found.append(self.ids[word[at:stop]])
            at = stop
        return found

    def rule_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the rule that joins each pair, or a rank beyond all others."""
        keys = a * len(self.tokens) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RULE)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the merge rules leave each adjacent pair of tokens as it is.

        Goes back in time: the side made last is taken apart, and from then on only a rule that
        ranks before that merge could have joined the two sides. At equal rank the leftmost merge
        comes first, so the left token's own merge wins over the boundary and the boundary wins
        over the right token's.
        """
        good = np.ones(len(a), bool)
        open_, limit = np.arange(len(a)), np.full(len(a), NO_RULE)
        a, b = a.copy(), b.copy()
        while len(open_):
            joined = self.rule_ranks(a, b) < limit
            good[open_[joined]] = False
            made_a, made_b = self.rank[a], self.rank[b]
            undo_a = made_a > made_b
            go_on = ~joined & (np.maximum(made_a, made_b) >= 0)
            limit = np.where(undo_a, made_a, made_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            open_, a, b, limit = open_[go_on], a[go_on], b[go_on], limit[go_on]
        return good

    def merge(self, word: str) -> list[int]:
        """Apply the merge rules one by one: always the lowest rank, the leftmost first."""
        tokens = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.end]]
        if len(tokens) > LONG_WORD:
            return self.merge_long(tokens)
        rules, none = self.rules, (NO_RULE, 0)
        ranks = [rules.get(p, none)[0] for p in pairwise(tokens)]
        while ranks and (lowest := min(ranks)) != NO_RULE:
            i = ranks.index(lowest)
            tokens[i:i + 2] = [rules[tokens[i], tokens[i + 1]][1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rules.get((tokens[i - 1], tokens[i]), none)[0]
            if i < len(ranks):
                ranks[i] = rules.get((tokens[i], tokens[i + 1]), none)[0]
        return tokens

    def merge_long(self, tokens: list[int | None]) -> list[int]:
        """The same for very long words: a queue of possible merges instead of a search for each."""
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        queue = [(self.rules[p][0], i, self.rules[p][1], p) for i, p in enumerate(pairwise(tokens)) if p in self.rules]
        heapq.heapify(queue)
        while queue:
            _, i, made, (a, b) = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = made, None, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(tokens) and (pair := (tokens[x], tokens[y])) in self.rules:
                    rank, joined = self.rules[pair]
                    heapq.heappush(queue, (rank, x, joined, pair))
        return [t for t in tokens if t is not None]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed tokens of words given in byte letters."""
        proposed = [self.propose(w) for w in words]
        lengths = np.array([len(p) for p in proposed])
        flat = np.fromiter(chain.from_iterable(proposed), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(flat[inside] * len(self.tokens) + flat[inside + 1], return_inverse=True)
        good = self.compatible(pairs // len(self.tokens), pairs % len(self.tokens))
        for i in np.unique(owner[inside[~good[back]]]).tolist():
            proposed[i] = self.merge(words[i])
        return [struct.pack(f"<{len(p)}I", *p) for p in proposed]

    def split(self, text: str) -> list[str | int]:
        """Words of a text in byte letters, and the ids of special tokens written out in it."""
        if text.isascii() and text.isalpha():
            return [text.lower()]
        found: list[str | int] = []
        for part in self.specials.split(text) if "<" in text else [text]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                # Lower-casing goes letter by letter: a capital sigma has one small form.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += [w if w.isascii() and w.isprintable()
                          else "".join(map(self.letters.__getitem__, w.encode("utf-8", "replace")))
                          for w in self.words.findall(plain)]
        return found


class Encoder:
    """Encodes texts to packed little-endian unsigned 32-bit ids, remembering words and runs of words."""

    def __init__(self, bpe: WordBpe):
        self.bpe = bpe
        self.runs: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        if len(self.runs) > KNOWN_RUNS:
            self.runs = {}
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        split = [WHITE_SPACE.split(t) if INFORMATION_SEPARATORS.search(t) else t.split() for t in (x or "" for x in texts)]
        new = list(set().union(*split).difference(self.runs))
        parts = [self.bpe.split(run) for run in new]
        words = list({w for p in parts for w in p if isinstance(w, str)}.difference(self.known))
        if words:
            self.known.update(zip(words, self.bpe.encode_words(words), strict=True))
        for run, part in zip(new, parts, strict=True):
            self.runs[run] = b"".join([self.known[w] if isinstance(w, str) else w.to_bytes(4, "little") for w in part])
        return [b"".join(map(self.runs.__getitem__, runs)) for runs in split]


def read_definition(path: str | None = None) -> str:
    """A tokenizer's JSON definition; the default is ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files, inner = pa.fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))
    with files.open_input_stream(inner) as f:
        return f.read().decode()


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``ids``, the packed tokens of the whole text.

    A null text is encoded like an empty one, to no tokens. Special tokens written out in a text
    become their ids. Repeated rows are encoded each for itself; other columns are ignored.

    The vocabulary is broadcast: one file of a few megabytes, whatever the size of the corpus. The
    encoder in it stays with its Python worker, so later tasks find the words of earlier ones.
    """
    get = share(docs.sparkSession.sparkContext, Encoder(WordBpe(definition)))

    def make():
        encoder = get()

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = encoder(batch.column("text").to_pylist())
            return pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(ids, pa.binary())],
                                   names=["doc_id", "ids"])
        return run
    return map_texts(docs.select("doc_id", "text"), make, "doc_id bigint, ids binary", most=SLICE_BYTES)


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Adds ``decoded``, the tokens of ``ids`` as text with one space between them, special ones included."""
    shared = encoded.sparkSession.sparkContext.broadcast(WordBpe(definition).tokens)

    def make():
        tokens = shared.value

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [" ".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
                     for ids in batch.column("ids").to_pylist()]
            return pa.record_batch([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())],
                                   names=["doc_id", "ids", "decoded"])
        return run
    return map_texts(encoded.select("doc_id", "ids"), make, "doc_id bigint, ids binary, decoded string", text="ids", most=SLICE_BYTES)
