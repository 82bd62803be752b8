import random
import re
from collections import Counter

from vectorloom.llm.spelling import near_words, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter makes two different words equal."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)):] == b[at + 1:]


def brute_force(texts):
    counts = Counter()
    for text in texts:
        counts.update("".join(c.lower() if c.isascii() else c for c in w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    forms = {}
    for w, n in words.items():
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        forms[w] = best if best and words[best] >= 5 * n else None
    out = set()
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, n, len(near[w]), words.get(forms[w])))
    return out


def test_variants_equal_a_comparison_of_all_words(documents):
    rng = random.Random(3)
    # Made-up words over few letters, so that many are one or two edits apart, with double letters and accents.
    words = ["".join(rng.choice("abéÉ") for _ in range(rng.choice([5, 6, 7, 8]))) for _ in range(300)]
    chain = ["letters"] * 700 + ["lettres"] * 3 + ["leters"] * 130 + ["leter"] * 50 + ["letrs"] * 9 + ["leterz"] * 20
    text = [*chain, *(w for w in words for _ in range(rng.choice([1, 5, 5, 30, 160])))]
    rng.shuffle(text)
    texts = [" ".join(text[i::7]) for i in range(7)] + [None, "", "x" * 300_000]
    got = [tuple(r) for r in spelling_variants(documents(list(enumerate(texts)))).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(texts)


def test_very_long_words_are_found_by_their_halves(spark):
    long = "ab" * 40
    words = ["a" * n for n in (38, 39, 40, 41, 42, 43)] + [long, long[1:], long[:50] + "x" + long[51:], "y" + long, long + "yy", long[:79] + "z"]
    pairs = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert sorted(map(tuple, pairs)) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_no_words_no_variants(documents):
    assert spelling_variants(documents([(1, None), (2, "12 34")])).collect() == []
