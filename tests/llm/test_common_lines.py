import random
from collections import defaultdict

import pytest

from vectorloom.llm.common_lines import common_line_bitmaps, keep_lines


def line_key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))


def brute_force(texts, least_chars, least_docs):
    holders, out = defaultdict(set), {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(i)
    for i, text in texts.items():
        lines = (text or "").split("\n")
        stays = [line for line in lines if len(k := line_key(line)) < least_chars or len(holders[k]) < least_docs or max(holders[k]) == i]
        out[i] = ("\n".join(stays), len(lines), len(lines) - len(stays))
    return out


def found(docs, **options):
    rows = keep_lines(docs, common_line_bitmaps(docs, **options)).collect()
    return sorted(((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in rows), key=str)


@pytest.mark.parametrize("partitions", ["1", "8", "40"])
@pytest.mark.parametrize("least_docs", [2, 3, 5])
def test_lines_equal_a_count_of_all_holders(spark, documents, partitions, least_docs):
    rng = random.Random(least_docs)
    lines = ["all rights reserved to nobody", *(f"a line of some length {i}" for i in range(40)), "short", "", "é" * 10, "é" * 20, "  " + "x" * 19]
    # The first line stands in nearly every text, often several times, so it fills many partitions.
    texts = {i * 3: "\n".join(rng.choice([lines[0], lines[0].upper() + " \r", rng.choice(lines)]) for _ in range(rng.randrange(12)))
             for i in range(150)}
    texts |= {1000: None, 1001: "", 1002: "\n\n", 1003: "word " * 20_000}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = found(documents(texts), least_docs=least_docs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == sorted(((i, *row) for i, row in brute_force(texts, 20, least_docs).items()), key=str)


def test_rows_without_id_stay_and_rows_with_one_id_count_once(documents):
    line = "this line is long enough to count"
    docs = documents([(None, line), (None, line), (1, line), (1, line), (1, f"other\n{line}")])
    assert {(text, dropped) for _, text, _, dropped in found(docs)} == {(line, 0), (f"other\n{line}", 0)}
    docs = documents([(None, line), (1, line), (1, f"other\n{line}\nmore"), (2, line), (3, line)])
    assert found(docs) == sorted([(None, line, 1, 0), (1, "", 1, 1), (1, "other\nmore", 3, 1), (2, "", 1, 1), (3, line, 1, 0)], key=str)


def test_an_empty_table_has_no_lines(documents):
    assert found(documents([])) == []
