import random
import re

import numpy as np
import pytest
import regex

from vectorloom.llm import url_filter
from vectorloom.llm.block_max import BlockMaxIndex
from vectorloom.llm.decontamination import find_test_items
from vectorloom.llm.pseudonyms import luhn_digit, permute, pseudonymise, pseudonymise_documents
from vectorloom.llm.queries import pseudonym_key
from vectorloom.llm.url_filter import judge_urls

KEY = b"key"


@pytest.mark.parametrize("count", [1, 2, 10, 97, 1000])
def test_permutations_are_one_to_one_and_keyed(count):
    mapped = [permute(i, count, KEY, "x") for i in range(count)]
    assert sorted(mapped) == list(range(count))
    assert count < 97 or mapped != [permute(i, count, b"other", "x") for i in range(count)]


# The personal values are made up for this test.
@pytest.mark.parametrize("value", ["jo.81@mail3.example.com", "4111 1111 1111 1111", "176.198.137.143", "+1 (672) 555-0196", "2021-02-28",
                                   "31.12.1999", "123-45-6789", "GB82 WEST 1234 5698 7654 32"])
def test_values_keep_their_format_and_stay_linked(value):
    text, spans = pseudonymise(f"é {value}, again {value}.", KEY)
    first, second = text[2:].removesuffix(".").split(", again ")
    assert first == second != value
    assert [(a, b) for _, a, b in spans] == [(2, 2 + len(value)), (10 + len(value), 10 + 2 * len(value))]
    # The new value is again one that would be replaced.
    assert [kind for kind, _, _ in pseudonymise(first, KEY)[1]] == [spans[0][0]]


# The phone numbers are made up for this test.
@pytest.mark.parametrize("value", ["+33 1 42 68 53 00", "+33 (0)1 42 68 53 00", "+34 612 34 56 78", "+49 170 1234567", "+49 (0)30 123456", "+49 30 123 456 78",
                                   "+44 20 7946 0958", "+352 27 12 34", "+4917012345678", "01 42 68 53 00", "01.42.68.53.00", "020 7946 0958",
                                   "0161 496 0000", "07700 900123", "0170 1234567", "0170 123 45 67", "030/123456", "(030) 123456", "030 123456-78",
                                   "(0161) 496 0000", "672-555-0196"])
def test_phone_numbers_of_many_countries_are_replaced_whole(value):
    text, spans = pseudonymise(f"Tel. {value}, 3 items", KEY)
    new = text.removeprefix("Tel. ").removesuffix(", 3 items")
    assert spans == [("phone", 5, 5 + len(value))] and new != value
    assert [c if not c.isdigit() else "0" for c in new] == [c if not c.isdigit() else "0" for c in value]
    assert pseudonymise(new, KEY)[1] == [("phone", 0, len(value))]
    prefix = regex.match(r"\+\d+(?=\D)(?: \(0\))?|\(?0|", value).group()
    assert new.startswith(prefix)


def test_numbers_that_are_no_phone_numbers_stay():
    text = "ISBN 0-306-40615-2, ISSN 0317-8471, 0.25 1234567, 05 12 34, 1 234 567 890, +12 345, 00 11 22 33 44"
    assert pseudonymise(text, KEY) == (text, [])


def test_numbers_that_fail_their_check_stay():
    text = "4111111111111112 300.1.2.3 2021-02-30 000-12-3456 1234567 version 2.0.1 GB00 WEST 1234 5698 7654 32"
    assert pseudonymise(text, KEY) == (text, [])
    assert luhn_digit("411111111111111") == "1"


# Made-up numbers with valid check digits, followed by what often stands behind them.
@pytest.mark.parametrize(("value", "behind", "kind"), [
    ("4111 1111 1111 1111", " 12/27", "card"), ("4111 1111 1111 1111", " 123", "card"), ("4111-1111-1111-1111", "-12", "card"),
    ("3782 822463 10005", " 05 27", "card"), ("BE68 5390 0754 7034", " EUR", "iban"), ("ES91 2100 0418 4502 0005 1332", " BIC", "iban"),
    ("GB82 WEST 1234 5698 7654 32", " PAID 2024", "iban")])
def test_numbers_are_replaced_whole_whatever_follows(value, behind, kind):
    text, spans = pseudonymise(f"see 12 {value}{behind}", KEY)
    assert spans == [(kind, 7, 7 + len(value))] and text.endswith(behind)
    assert text[:7] == "see 12 " and text[7:7 + len(value)] != value


def test_long_names_and_other_digits_are_no_trouble():
    name = "a" * 300 + "@example.com"
    text, spans = pseudonymise(f"{name} {name}", KEY)
    assert len(spans) == 2 and len(set(text.split())) == 1 and len(text) == 625 and "aaa" not in text
    odd = "00\u0660-12-3456 \u0661\u0662/\u0661\u0662/2020 4111 1111 1111 111\u0661 \u0663.1.2.3"
    assert pseudonymise(odd, KEY) == (odd, [])


def test_without_a_key_every_run_has_its_own(spark):
    assert pseudonym_key(spark) != pseudonym_key(spark)
    spark.conf.set("spark.vectorloom.pseudonym.key", "mine")
    try:
        assert pseudonym_key(spark) == "mine"
    finally:
        spark.conf.unset("spark.vectorloom.pseudonym.key")


def test_documents_keep_rows_and_columns(documents):
    rows = pseudonymise_documents(documents([(1, None), (None, "9.8.7.6"), (3, ""), (3, "")]), "k").collect()
    assert sorted((r.doc_id or 0, r.label, len(r.replaced)) for r in rows) == [(0, "own", 1), (1, "own", 0), (3, "own", 0), (3, "own", 0)]


def test_longest_rule_wins_and_terms_need_borders(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    urls = {1: "https://A.Example.org/es/1?q", 2: "http://x.org/es", 3: "http://notorg/", 4: "http://x.org", 5: "ftp://shop.com/de/", 6: None,
            7: "nothing", 8: "http://casino-x.net/", 9: "http://casinox.net/", 10: "http://free.net/cheap", 11: "http://free.net/free",
            12: "x://a://b.org/#/"}
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(list(urls.items()), "page_id bigint, url string"), rules).collect()}
    assert got == {1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("x.org", "/es", "org/", "allow"),
                   3: ("notorg", "/", None, "allow"), 4: ("x.org", "", None, "allow"), 5: ("shop.com", "/de/", "com/de/", "block"),
                   6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("casino-x.net", "/", None, "block"),
                   9: ("casinox.net", "/", None, "allow"), 10: ("free.net", "/cheap", None, "block"), 11: ("free.net", "/free", None, "allow"),
                   12: ("a:", "//b.org/", None, "allow")}


@pytest.mark.parametrize("most_bounds", [1, 10, 4_000_000])
def test_block_maxima_lose_no_match(monkeypatch, most_bounds):
    monkeypatch.setattr("vectorloom.llm.block_max.MOST_BOUNDS", most_bounds)
    rng = np.random.default_rng(0)
    dense = rng.random((300, 40)) * (rng.random((300, 40)) < 0.2)
    entries, terms = np.nonzero(dense)
    index = BlockMaxIndex(entries, terms, dense[entries, terms], 40, block=16)
    queries = [np.sort(rng.choice(40, 6, replace=False)) for _ in range(20)]
    for q in queries:
        scores = dense[:, q].sum(axis=1)
        best = np.lexsort((np.arange(300), -scores.round(12)))[:7]
        found, cosines = index.search(q, np.ones(6), 0.0, 7)
        assert np.allclose(cosines, scores[best])
    owner, found, scores = index.search_many(np.repeat(np.arange(20), 6), np.concatenate(queries), 1.5)
    expected = [(i, e) for i, q in enumerate(queries) for e in np.flatnonzero(dense[:, q].sum(axis=1) >= 1.5)]
    assert list(zip(owner.tolist(), found.tolist(), strict=True)) == expected


def test_test_items_are_found_whole_and_only_whole(spark, documents):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = {i: [word() for _ in range(rng.randrange(12, 60))] for i in range(30)}
    filler = lambda n: " ".join(word() for _ in range(n))
    texts = {i: f"{filler(rng.randrange(300))} {' '.join(w).upper()}! {filler(90)}" for i, w in items.items()}
    texts |= {100 + i: f"{filler(50)} {' '.join(w[:len(w) // 2])} {filler(50)}" for i, w in items.items()} | {500: None, 501: "", 502: "..."}
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, ""), (0, " ".join(items[0]))], "item_id bigint, text string")
    found = [(r.doc_id, r.item_id) for r in find_test_items(documents(texts), table).collect()]
    assert sorted(found) == [(i, i) for i in items]
    assert find_test_items(documents(texts), table.limit(0)).collect() == []


def test_short_test_items_are_found_as_a_whole(spark, documents):
    items = spark.createDataFrame([(1, "Mount Kailash"), (2, "of the river"), (3, "river"), (4, "?!")], "item_id bigint, text string")
    texts = {1: "near Mount\nKAILASH, they say", 2: "a mount like Kailash", 3: "banks of the river", 4: "the river of", 5: "mount kailash", 6: None}
    assert {(r.doc_id, r.item_id) for r in find_test_items(documents(texts), items).collect()} == {(1, 1), (5, 1), (3, 2)}


def test_long_test_items_are_found_at_any_place(spark, documents):
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    items = {n: words(n) for n in (64, 65, 128, 300, 400, 1500)}
    texts = {1000 * i + n: f"{words(17 * i)} {text} {words(200)}" for n, text in items.items() for i in range(8)}
    halves = {90_000 + n: f"{words(40)} {text[:len(text) // 2]} {words(1600)}" for n, text in items.items()}
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = find_test_items(documents(texts | halves), table).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted((1000 * i + n, n) for n in items for i in range(8))
    assert min(r.score for r in found) > 0.99


def expected_verdict(url, strict, soft, limit):
    """The verdict by a search for every term by itself."""
    def stands(term):
        return re.search(rf"(?<![^\W_]){re.escape(term)}(?![^\W_])", (url or "").lower()) is not None
    return "block" if any(map(stands, strict)) or sum(map(stands, soft)) >= limit else "allow"


def test_terms_of_urls_equal_a_search_term_by_term(spark):
    rng = random.Random(3)
    words = [*url_filter.STRICT_TERMS[:6], *url_filter.SOFT_TERMS, "essex", "paris", "adult", "x", "freedom", "shop", "news", "müller", "betten"]
    urls = [None, "", "no scheme"] + [f"https://{rng.choice(words)}{rng.choice('-._a7')}{rng.choice(words)}.example/{rng.choice(words).title()}" for _ in range(400)]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), {}).collect()
    expected = {i: expected_verdict(u, url_filter.STRICT_TERMS, url_filter.SOFT_TERMS, url_filter.SOFT_LIMIT) for i, u in enumerate(urls)}
    assert {r.page_id: r.verdict for r in got} == expected
    assert set(expected.values()) == {"allow", "block"}


def test_a_vocabulary_comes_from_a_table(spark, monkeypatch):
    rows = [(" Wetten", True), ("wetten", False), ("los", None), ("jetzt", False), (None, True), ("", True)]
    terms = spark.createDataFrame(rows, "term string, strict boolean")
    assert url_filter.vocabulary(terms) == (("wetten",), ("jetzt", "los"))
    monkeypatch.setattr(url_filter, "MOST_TERMS", 2)
    with pytest.raises(ValueError, match="more than 2 terms"):
        url_filter.vocabulary(terms)
