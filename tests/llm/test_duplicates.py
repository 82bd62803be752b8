import random
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
import vectorloom.llm.near_duplicates as near_duplicates_module
from vectorloom.llm.components import components
from vectorloom.llm.near_duplicates import near_duplicates, sketch_sets
from vectorloom.llm.repeated_lines import remove_repeated_lines
from vectorloom.llm.words import Shingles


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts, percent):
    sets, root = {i: shingle_set(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = sorted((root[a], root[b]), reverse=True)
            root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random():.9f}"
    return " ".join(words)


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_a_comparison_of_all_pairs(documents, percent):
    rng = random.Random(5)
    texts, base = {}, [f"w{rng.randrange(4000)}" for _ in range(160)]
    for i in range(150):
        words = base if i < 90 else [f"w{rng.randrange(4000)}" for _ in range(rng.choice([1, 3, 5, 40]))]
        texts[i * 7] = edited(words, rng.randrange(9), rng)
    texts |= {2000: None, 2001: "", 2002: " \n\t", 2003: "one two", 2004: "ONE\ttwo", 2005: "one two\u00a0", 2006: texts[0].upper()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(texts), percent).collect()}
    assert got == brute_force(texts, percent)


def test_large_buckets_of_pages_of_one_template_lose_no_link(documents, monkeypatch):
    """With small blocks, most buckets are cut by rare shingles; pages differ in length and in words of their own."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 8)
    rng = random.Random(3)
    template = [f"t{i}" for i in range(200)]
    texts = {}
    for i in range(160):
        own = [f"own{rng.randrange(10**9)}" for _ in range(rng.choice([10, 30, 60]))]
        texts[4 * i] = " ".join(template + own)
        if i % 3 == 0:
            texts[4 * i + 1] = " ".join(template + own[:-2] + [f"end{i}"])
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(texts), 90).collect()} == brute_force(texts, 90)


def test_linked_sets_share_a_rare_shingle(spark, documents):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(60)]
    texts = {i: edited(base[:rng.randrange(40, 61)], rng.randrange(5), rng) for i in range(1, 60)} | {0: " ".join(base[:50])}
    pairs = spark.createDataFrame([(0, i) for i in range(1, 60)], "pivot bigint, doc_id bigint")
    rare, short = {i: set() for i in texts}, {i: set() for i in texts}
    for r in near_duplicates_module.rare_shingles(pairs, documents(texts), 5, 60).collect():
        rare[r.doc_id].add(r.shingle)
        if r.short:
            short[r.doc_id].add(r.shingle)
    sets, linked = {i: shingle_set(t) for i, t in texts.items()}, 0
    for a, b in combinations(range(1, 60), 2):
        a, b = sorted((a, b), key=lambda i: len(sets[i]))
        if 100 * len(sets[a] & sets[b]) >= 60 * len(sets[a] | sets[b]):
            linked += 1
            assert short[a] & rare[b]
    assert linked > 100


def test_the_corpus_keeps_one_of_two_texts_with_four_fifths_in_common(spark, documents):
    words = [f"w{i}" for i in range(104)]
    texts = {1: " ".join(words), 2: " ".join([*words[:94], *(f"new{i}" for i in range(10))]), 3: " ".join(words[:70])}
    common, union = shingle_set(texts[1]) & shingle_set(texts[2]), shingle_set(texts[1]) | shingle_set(texts[2])
    assert 0.80 <= len(common) / len(union) < 0.85
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, documents(texts), "").collect()) == [1, 3]


def test_rows_without_id_are_kept_and_repeated_rows_agree(documents):
    rows = near_duplicates(documents([(None, "a b c"), (4, "a b c"), (4, "a b c"), (9, "A B C")])).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in rows) == [(-1, None, True), (4, 4, True), (4, 4, True), (9, 4, False)]
    assert near_duplicates(documents({})).collect() == []


def test_sketches_are_full_and_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    sets = [pool[:1], pool[:2000], pool[500:2500], pool[:2000]]
    sketches = sketch_sets(sets, 320)
    assert (sketches != np.uint64(2**64 - 1)).all()
    assert (sketches[1] == sketches[3]).all()
    assert abs((sketches[1] == sketches[2]).mean() - 1500 / 2500) < 0.12


def test_shingles_are_distinct_and_ignore_ascii_case():
    shingles = Shingles()
    assert len(shingles("a a a a a a a")) == 1
    assert (shingles("One TWO three") == shingles("one two\nthree")).all()
    assert len(np.intersect1d(shingles("É b"), shingles("é b"))) == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)]
    got = {r.id: r.label for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def cut_at_ends(text):
    """The lines of a text, cut at sentence ends, each with its own end."""
    parts = [""]
    for c in text:
        parts[-1] += c
        if c == "\n" or parts[-1][-2:] in (". ", "! ", "? "):
            parts.append("")
    return parts


@pytest.mark.parametrize("least_words", [1, 5])
def test_only_the_first_occurrence_of_a_line_or_sentence_stays(documents, least_words):
    rng = random.Random(2)
    parts = ["a b c d e\n", "A  b c d E. ", "a b c d e. ", "x\n", "\n", ". ", "one two three four five six? ", "é ü ö ä ß 😀\n", "no end here "]
    texts = {i: "".join(rng.choices(parts, k=rng.randrange(1, 9))) for i in range(60)} | {70: None, 71: ""}
    seen, expected = set(), {}
    for i, text in texts.items():
        kept, removed, start = [], [], 0
        for number, part in enumerate(cut_at_ends(text or "")):
            key = " ".join(part.lower().split())
            if len(key.split()) >= least_words and key in seen:
                removed.append((number, start, start + len(part)))
            else:
                kept.append(part)
                seen.add(key)
            start += len(part)
        expected[i] = (text if text is None else "".join(kept), removed)
    rows = remove_repeated_lines(documents(texts), least_words).collect()
    assert {r.doc_id: (r.text, [tuple(x) for x in r.removed]) for r in rows} == expected


def test_a_copied_passage_goes_from_within_a_new_line(documents):
    passage = "The first of its sentences is copied. The second one is copied as well. "
    rows = remove_repeated_lines(documents({1: passage, 2: f"These words are new here. {passage}So are these five words."})).collect()
    assert {r.doc_id: r.text for r in rows} == {1: passage, 2: "These words are new here. So are these five words."}


def test_a_copied_list_goes_though_its_lines_are_short(documents):
    menu = "".join(f"Item {i}\n\n" for i in range(40))
    few = "".join(f"Item {i}\n" for i in range(20))
    texts = {1: f"One list:\n{menu}", 2: f"These words are new here.\nOther list:\n{menu}The end.", 3: few, 4: "word.!! word!!\n" * 90}
    rows = {r.doc_id: r for r in remove_repeated_lines(documents(texts)).collect()}
    assert rows[1].text == texts[1] and rows[3].text == few
    assert rows[2].text.split() == "These words are new here. Other list: The end.".split()
    assert [texts[2][a:b] for _, a, b in rows[2].removed] == [f"Item {i}\n" for i in range(40)]
    assert rows[4].text.split() == ["word.!!", "word!!"]
