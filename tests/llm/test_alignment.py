import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from vectorloom.llm import alignment
from vectorloom.llm.alignment import align_tokenizers, read_file

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def spans(sizes):
    at, out = 0, []
    for size in sizes:
        out.append((at, at + size))
        at += size
    return out


def brute_force(texts):
    """Every pair of tokens of each text compared by its byte range; only for texts that both sides restore."""
    a = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTES))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    size_b = lambda i: 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())
    docs, holders = {}, Counter()
    for key, text in texts.items():
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        at_a, at_b = spans([len(a.id_to_token(i)) for i in ids_a]), spans([size_b(i) for i in ids_b])
        assert at_a[-1][1] == at_b[-1][1] == len(text.encode()) + 1
        links = [(x, y) for x, (s, e) in zip(ids_a, at_a, strict=True) for y, (s2, e2) in zip(ids_b, at_b, strict=True) if s < e2 and s2 < e]
        groups, start = [], 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            inside = [",".join(str(i) for i, (s, e) in zip(ids, at, strict=True) if start <= s and e <= end) for ids, at in ((ids_a, at_a), (ids_b, at_b))]
            groups.append("|".join(inside))
            start = end
        holders.update(set(links))
        docs[key] = (len(ids_a), len(ids_b), groups, links)
    most = {}
    for (x, _), n in holders.items():
        most[x] = max(n, most.get(x, 0))
    return {key: (n_a, n_b, len(groups), len(links), sum(holders[p] == most[p[0]] for p in links), sum(holders[p] for p in links),
                  hashlib.sha256(";".join(groups).encode()).hexdigest()) for key, (n_a, n_b, groups, links) in docs.items()}, holders


@pytest.mark.parametrize("fan_in", [2, 64])
def test_counts_equal_a_comparison_of_all_tokens(documents, monkeypatch, fan_in):
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    good = {1: "The quick brown fox, jumping over 12 lazy dogs.", 2: "the  quick\n\n brown\tfox ", 3: "größer, Ünïcode 漢字 🙂 don't", 4: " ",
            5: "<|endoftext|> <s> </s> <unk> <0x41>", 6: "The quick brown fox", 7: "The quick brown fox", 8: "a" * 5_000, 9: "x y　z \x1c q"}
    nothing = {20: None, 21: "", 22: "a ▁ b", 23: "▁"}
    docs = documents(list((good | nothing).items())).repartition(5)
    per_doc, pairs = align_tokenizers(docs, read_file(BYTES).decode(), read_file(PIECES))
    expected, holders = brute_force(good)
    assert {r.doc_id: tuple(r)[1:] for r in per_doc.collect()} == expected | {i: (0, 0, 0, 0, 0, 0, "") for i in nothing}
    rows = pairs.collect()
    assert {(r.token_a, r.token_b): r.n_docs for r in rows} == holders
    assert all(r.best == (r.n_docs == max(n for (a, _), n in holders.items() if a == r.token_a)) for r in rows[:200])


def test_rows_with_one_id_are_aligned_apart(documents):
    docs = documents([(1, "one"), (1, "one"), (None, "two words"), (1, None)])
    per_doc, _ = align_tokenizers(docs, read_file(BYTES).decode(), read_file(PIECES))
    assert sorted((r.n_a, r.count_sum) for r in per_doc.collect()) == [(0, 0), (1, 2), (1, 2), (2, 2)]


def test_an_empty_table_has_no_pairs(documents):
    per_doc, pairs = align_tokenizers(documents([]), read_file(BYTES).decode(), read_file(PIECES))
    assert per_doc.collect() == [] and pairs.collect() == []
