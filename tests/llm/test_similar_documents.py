import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from vectorloom.llm.fingerprints import fingerprint_documents, similar_documents


def prose(numbers):
    return " ".join(f"the word{n} thing{n} place{n}" for n in numbers)


@pytest.mark.parametrize("percent", [50, 80])
def test_links_equal_a_comparison_of_all_pairs(spark, documents, percent):
    rng, texts = random.Random(5), {}
    for group in range(12):
        size = rng.choice([1, 2, 4, 5, 9, 10, 30, 80])
        base = [rng.randrange(40) if rng.random() < 0.3 else 1000 * group + i for i in range(size)]
        edits = rng.choice([0.03, 0.12])
        for _ in range(12):
            # Some pairs end just above the threshold and some just below.
            changed = [n if rng.random() > edits else rng.randrange(10**6) for n in base]
            texts[len(texts)] = prose(changed[:len(changed) - rng.randrange(1 + size // 6)])
    texts |= {500: None, 501: "", 502: "no spots here", 503: texts[3], 504: texts[3]}
    docs = documents(texts)
    sets = {r.doc_id: frozenset(r.signatures) for r in fingerprint_documents(docs).collect()}
    smallest = {}
    for doc_id in sorted(sets, reverse=True):
        smallest[sets[doc_id]] = doc_id
    expected = {}
    for (x, a), (y, b) in combinations(smallest.items(), 2):
        if 100 * len(x & y) >= percent * len(x | y):
            expected[min(a, b), max(a, b)] = len(x & y) / len(x | y)
    members, links = similar_documents(docs, percent)
    found = links.collect()
    assert len(found) == len(expected) > 20
    assert {(r.a, r.b): r.likeness for r in found} == pytest.approx(expected)
    n_links = {c: sum(c in pair for pair in expected) for c in smallest.values()}
    assert {r.doc_id: (r.class_id, r.n_links) for r in members.collect()} == {d: (smallest[s], n_links[smallest[s]]) for d, s in sets.items()}


def test_copies_form_one_class_without_pairs(spark, documents):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(prose(range(20))).alias("text"))
    members, links = similar_documents(docs.union(documents([(5000, prose(range(19))), (5000, prose(range(19))), (None, "x")]).select("doc_id", "text")))
    assert [(r.a, r.b, r.likeness) for r in links.collect()] == [(0, 5000, 0.95)]
    assert {tuple(r) for r in members.groupBy("class_id", "n_links").count().collect()} == {(0, 1, 3000), (5000, 1, 2)}


def test_an_empty_table_has_no_classes(spark, documents):
    members, links = similar_documents(documents([]))
    assert members.count() == links.count() == 0
