"""Alignment of two tokenizers: which tokens cover the same text, and in how many documents they do.

Documents are cut at single spaces, where neither tokenizer joins letters, so each distinct piece of text
is encoded and aligned once in a worker. The linked token pairs of a slice of documents are sorted and
written as compressed runs, one for each part of the first vocabulary. A merge of all runs of a part
counts the documents of each pair; as pairs come ordered by their first token, its best partner is known
when the next token begins. The runs then pass by these counts once more, which gives each document its
share. Counting needs one number per pair and run, so common tokens cost no more than rare ones.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import sentencepiece
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.bpe import byte_letters
from vectorloom.llm.words import share, slices
from vectorloom.session import cut

# Parts of the first vocabulary, and tasks that share the runs of one part.
PARTS, SHARES = 32, 8
# Runs merged at once, and distinct pieces of text that a worker remembers.
FAN_IN, KNOWN_TEXTS = 64, 250_000
# A space between two other characters: both tokenizers begin a token there.
CUT = re.compile(r"(?<=\S) (?=\S)")

RUNS = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
        "part int, pairs binary, numbers binary, docs binary, times binary")


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers in the narrowest type that holds them."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return kind.char.encode() + zstandard.compress(values.astype(kind).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data[1:]), data[:1].decode()).astype(np.int64)


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=0))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data))


class Aligner:
    """Encodes texts with a byte-level BPE (A) and a piece model with byte fallback (B) and links their tokens."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.byte_definition, self.piece_model = byte_definition, piece_model
        self.known: dict[str, tuple | None] = {}
        self.a = self.b = None

    def load(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = tokenizers.Tokenizer.from_str(self.byte_definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.bytes_a = [bytes(letters.get(c, 0) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in v]) for v in (self.bytes_a, self.bytes_b))
        self.written = np.array([f"{i}{sign}" for n, signs in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;")) for i in range(n) for sign in signs],
                                object)

    def align(self, texts: list[str]) -> None:
        """Remember for each text its groups in writing, its packed pairs, and how many tokens and groups it has."""
        encoded = zip(texts, self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False), self.b.encode(texts, num_threads=1),
                      strict=True)
        # A byte-level vocabulary restores every text, the other may not.
        good = [(text, a.ids, b) for text, a, b in encoded if b"".join(map(self.bytes_b.__getitem__, b)) == (" " + text).encode()]
        if len(good) < len(texts):
            self.known.update(dict.fromkeys(texts))
        if not good:
            return
        texts, ids_a, ids_b = zip(*good, strict=True)
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, int(n.sum())) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        twice = ends[1:] == ends[:-1]
        common, ends = ends[1:][twice], ends[np.r_[True, ~twice]]
        # Between two neighbouring token ends lies exactly one pair of overlapping tokens.
        pairs = pair_codes(a[np.searchsorted(ends_a, ends)], b[np.searchsorted(ends_b, ends)], *self.vocabulary_sizes()).tobytes()
        # In writing, the tokens of A of a group come before those of B; the last of each has another sign behind it.
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a + (common[group_a] == ends_a)
        order[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * (len(self.bytes_a) + b) + (common[group_b] == ends_b)
        written = self.written[order].tolist()
        last = ends_a[np.cumsum(n_a) - 1]
        token = group = link = 0
        for text, in_a, in_b, to_group, to_link in zip(texts, n_a.tolist(), n_b.tolist(), (np.searchsorted(common, last) + 1).tolist(),
                                                       (8 * np.searchsorted(ends, last) + 8).tolist(), strict=True):
            self.known[text] = "".join(written[token:token + in_a + in_b]), pairs[link:to_link], in_a, in_b, to_group - group
            token, group, link = token + in_a + in_b, to_group, to_link

    def vocabulary_sizes(self) -> tuple[int, int]:
        return len(self.bytes_a), len(self.bytes_b)

    def __call__(self, texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """Per text: tokens of A and B, groups, links and the digest of the groups. Then each link's pair and text."""
        if self.a is None:
            self.load()
        if len(self.known) > KNOWN_TEXTS:
            self.known = {}
        pieces = [cut_text(t) if t else [] for t in texts]
        distinct = dict.fromkeys(p for parts in pieces for p in parts)
        if new := [p for p in distinct if p not in self.known]:
            self.align(new)
        entries = [self.known[p] or ("", b"", -1, 0, 0) for p in distinct]
        place = {p: i for i, p in enumerate(distinct)}
        written = [e[0] for e in entries]
        counts = np.column_stack([np.fromiter((e[i] for e in entries), np.int64, len(entries)) for i in (2, 3, 4)]
                                 + [np.fromiter((len(e[1]) // 8 for e in entries), np.int64, len(entries))])
        links = np.frombuffer(b"".join(e[1] for e in entries), np.int64)
        starts = np.cumsum(counts[:, 3]) - counts[:, 3]
        rows, used, owner = [], [], []
        for i, parts in enumerate(pieces):
            at = np.fromiter(map(place.__getitem__, parts), np.int64, len(parts))
            if not parts or (counts[at, 0] < 0).any():
                rows.append((0, 0, 0, 0, ""))
                continue
            digest = hashlib.sha256("".join(map(written.__getitem__, at.tolist()))[:-1].encode()).hexdigest()
            rows.append((*counts[at].sum(axis=0).tolist(), digest))
            used.append(at)
            owner.append(np.full(len(at), i))
        if not used:
            return rows, np.empty(0, np.int64), np.empty(0, np.int64)
        used, owner = np.concatenate(used), np.concatenate(owner)
        n = counts[used, 3]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return rows, links[np.repeat(starts[used], n) + inside], np.repeat(owner, n)


def cut_text(text: str) -> list[str]:
    """Cut a text at single spaces; where white space is otherwise plain, any space is one."""
    plain = "\n".join([" ".join(line.split()) for line in text.split("\n")]) == text
    return text.split(" ") if plain else CUT.split(text)


def pair_codes(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> np.ndarray:
    """One number per token pair, ordered by part of A, then token of A, then token of B.

    Neighbouring ids are dealt to different parts, as the common tokens have low ids.
    """
    return (a % PARTS * -(-size_a // PARTS) + a // PARTS) * size_b + b


def pair_tokens(codes: np.ndarray, size_a: int, size_b: int) -> tuple[np.ndarray, np.ndarray]:
    part, at = np.divmod(codes // size_b, -(-size_a // PARTS))
    return at * PARTS + part, codes % size_b


def align(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """One row per document with its counts, and the runs of linked pairs: both in one table, as ``RUNS``.

    A run holds the pairs of one part and slice of documents, ascending, the number of documents of each,
    and these documents with the number of links that each has. ``row`` numbers the documents.
    """
    get = share(docs.sparkSession.sparkContext, aligner)
    fields = [f.split()[0] for f in RUNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, first = get(), TaskContext.get().partitionId() << 40
        for batch in (part for whole in batches for part in slices(whole)):
            rows, pairs, owner = aligner(batch.column("text").to_pylist())
            out = [dict(zip(fields, (first + i, doc_id, *row), strict=False))
                   for i, (doc_id, row) in enumerate(zip(batch.column("doc_id").to_pylist(), rows, strict=True))]
            size_a, size_b = aligner.vocabulary_sizes()
            keys, times = np.unique(pairs * len(rows) + owner, return_counts=True)
            pairs, owner = np.divmod(keys, len(rows))
            borders = np.searchsorted(pairs, np.arange(PARTS + 1) * -(-size_a // PARTS) * size_b)
            for part in np.flatnonzero(np.diff(borders)).tolist():
                here = slice(borders[part], borders[part + 1])
                distinct, numbers = np.unique(pairs[here], return_counts=True)
                out.append({"row": first, "part": part, "pairs": pack_sorted(distinct), "numbers": pack(numbers),
                            "docs": pack(owner[here]), "times": pack(times[here])})
            first += len(rows)
            yield pa.RecordBatch.from_pylist(out, RUNS_SCHEMA)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, RUNS)


RUNS_SCHEMA = pa.schema([(name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[kind])
                         for name, kind in (f.split() for f in RUNS.split(", "))])


def merge(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of pairs and add up the numbers of equal pairs."""
    marked = ((pairs * FAN_IN + i).tolist() for i, (pairs, _) in enumerate(runs))
    pairs, run = np.divmod(np.fromiter(heapq.merge(*marked), np.int64), FAN_IN)
    numbers = np.empty(len(pairs), np.int64)
    numbers[np.argsort(run, kind="stable")] = np.concatenate([n for _, n in runs])
    starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
    return pairs[starts], np.add.reduceat(numbers, starts)


def count_pairs(runs: DataFrame, size_b: int) -> DataFrame:
    """Per part: all its pairs, ascending, the documents of each, and whether no partner of the first token has more."""
    def counted(part: int, held: list) -> pa.RecordBatch:
        pairs, numbers = merge(held)
        token = pairs // size_b
        starts = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
        most = np.repeat(np.maximum.reduceat(numbers, starts), np.diff(np.r_[starts, len(pairs)]))
        return pa.record_batch([pa.array([part], pa.int32()), *(pa.array([v], pa.binary()) for v in
                                (pack_sorted(pairs), pack(numbers), pack(numbers == most)))], names=["part", "pairs", "numbers", "best"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for batch in batches:
            for at, *packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != part and held:
                    yield counted(part, held)
                    held = []
                part = at
                held.append((unpack_sorted(packed[0]), unpack(packed[1])))
                if len(held) == FAN_IN:
                    held = [merge(held)]
        if held:
            yield counted(part, held)
    return (runs.where("part is not null").select("part", "pairs", "numbers").repartition("part").sortWithinPartitions("part")
            .mapInArrow(run, "part int, pairs binary, numbers binary, best binary"))


def token_pairs(counts: DataFrame, size_a: int, size_b: int) -> DataFrame:
    """The counts as a table: ``token_a``, ``token_b``, ``n_docs`` and ``best``, one row per pair of ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, numbers, best in zip(*(batch.column(c).to_pylist() for c in ("pairs", "numbers", "best")), strict=True):
                a, b = pair_tokens(unpack_sorted(pairs), size_a, size_b)
                yield pa.record_batch([pa.array(a), pa.array(b), pa.array(unpack(numbers)), pa.array(unpack(best) > 0)],
                                      names=["token_a", "token_b", "n_docs", "best"])
    return counts.mapInArrow(run, "token_a bigint, token_b bigint, n_docs bigint, best boolean")


def document_shares(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document with links: ``n_best`` and ``count_sum`` over its links.

    The runs of a part are dealt to several tasks, each of which first gets the part's counts.
    """
    share_of = F.pmod(F.xxhash64("row"), F.lit(SHARES)).cast("int")
    columns = ["part", "share", "row", "pairs", "numbers", "docs", "times"]
    dealt = (runs.where("part is not null").withColumn("share", share_of).select(*columns)
             .union(counts.select("part", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))), F.lit(None).cast("bigint"), "pairs", "numbers",
                                  F.lit(None).cast("binary"), "best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, row, pairs, numbers, docs, times in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                pairs, numbers, times = unpack_sorted(pairs), unpack(numbers), unpack(times)
                if row is None:
                    known, totals, best = pairs, numbers, times
                    continue
                at, docs = np.repeat(np.searchsorted(known, pairs), numbers), unpack(docs)
                # Sums of whole numbers, exact below 2**53.
                sums = [np.bincount(docs, weights).astype(np.int64) for weights in (best[at] * times, totals[at] * times)]
                present = np.unique(docs)
                yield pa.record_batch([pa.array(present + row), *(pa.array(s[present]) for s in sums)], names=["row", "n_best", "count_sum"])
    return (dealt.repartition("part", "share").sortWithinPartitions("part", "share", "row")
            .mapInArrow(run, "row bigint, n_best bigint, count_sum bigint")
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def read_file(name: str, path: str | None = None) -> bytes:
    """A vocabulary file: ``path``, or else ``name`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], name)
    files, inner = pa.fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))
    with files.open_input_stream(inner) as f:
        return f.read()


def align_tokenizers(docs: DataFrame, byte_definition: str, piece_model: bytes) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two vocabularies over all documents.

    Both encode a space and the text; special tokens written in a text are plain text. Two tokens are
    linked if their bytes overlap. The first result has one row per row of ``docs``: ``doc_id``, ``n_a`` and
    ``n_b`` tokens, ``n_groups`` (stretches between places where tokens of both end), ``n_links``,
    ``n_best`` (links to the partner that most documents have for that token of A, ties included),
    ``count_sum`` (the documents of each link's pair, added up) and ``groups_sha256``. The second has one row
    per pair of linked ids, see ``token_pairs``.

    A text that is null, empty or not restored by the tokens of either side has no tokens, and its
    digest is ''. Repeated rows count as documents of their own; other columns are ignored.
    """
    model = json.loads(byte_definition)
    size_a = 1 + max([*model["model"]["vocab"].values(), *(t["id"] for t in model["added_tokens"])])
    size_b = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    runs = cut(align(docs, Aligner(byte_definition, piece_model)), "runs")
    counts = cut(count_pairs(runs, size_b), "pair-counts")
    per_doc = (runs.where("part is null").join(document_shares(runs, counts), "row", "left")
               .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                       F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
    return per_doc, token_pairs(counts, size_a, size_b)
