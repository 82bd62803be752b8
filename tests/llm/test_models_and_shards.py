import random
import zlib

from pyspark.sql import functions as F

from vectorloom.llm.fingerprints import fingerprint_documents, likeness
from vectorloom.llm.quality import learn_quality, with_statistics
from vectorloom.llm.sharding import shards_by_bytes
from vectorloom.llm.toxicity import learn_toxicity, score_toxicity


def labelled(spark, seed):
    """Made-up texts: one in three is junk, one in four insults."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeiounrst", k=rng.randrange(2, 7)))
    texts, labels = {}, []
    for i in range(360):
        words = [word() for _ in range(rng.randrange(30, 90))]
        good, toxic = i % 3 > 0, i % 4 == 0
        if toxic:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(["blockhead", "dimwit", "nitwit"])
        texts[i] = " ".join(words if good else [w.upper() + "##" for w in words])
        labels.append((i, int(good), int(toxic)))
    return texts, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def test_quality_rules_hold_for_unseen_documents(spark, documents):
    texts, labels = labelled(spark, 1)
    odd = {900: None, 901: "", 902: "x" * 100_000}
    docs = documents(texts | odd)
    model = learn_quality(docs, labels.where("doc_id < 240"))
    scores = {r.doc_id: r.score for r in with_statistics(docs).select("doc_id", model.score().alias("score")).collect()}
    assert len(scores) == 363 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(240, 360)) >= 116
    assert 0 < len(model.weights) < 60


def test_scores_keep_the_label_shares_where_the_sample_is_small(spark, documents):
    rng = random.Random(8)
    texts = {i: " ".join("".join(rng.choices("aeiounrst", k=4)) for _ in range(rng.randrange(20, 60))) for i in range(1000)}
    docs, labels = documents(texts), spark.createDataFrame([(i, int(i % 10 > 0), int(i % 10 == 0)) for i in texts], "doc_id bigint, quality int, toxic int")
    model = learn_quality(docs, labels, most=200)
    good = with_statistics(docs).agg(F.avg(model.score())).first()[0]
    toxic = score_toxicity(docs, learn_toxicity(docs, labels, most=200)).agg(F.avg("score")).first()[0]
    assert abs(good - 0.9) < 0.05 and abs(toxic - 0.1) < 0.05


def test_quality_without_examples_scores_everything(spark, documents):
    docs = documents({1: "a b", 2: None})
    model = learn_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert all(r.score > 0.99 for r in with_statistics(docs).select(model.score().alias("score")).collect())


def test_toxic_documents_are_found_with_evidence(spark, documents):
    texts, labels = labelled(spark, 2)
    docs = documents(texts | {900: None, 901: ""})
    rows = {r.doc_id: r for r in score_toxicity(docs, learn_toxicity(docs, labels.where("doc_id < 240"))).collect()}
    assert all((rows[i].score >= 0.7) == (i % 4 == 0) for i in range(240, 360))
    assert rows[900].score == rows[901].score < 0.2
    assert {e % 4 for e in rows[240].evidence} == {0} and max(rows[240].evidence) < 240
    none = learn_toxicity(docs, labels.limit(0))
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, none).collect())


def test_shards_are_contiguous_and_equal(documents):
    rng = random.Random(3)
    texts = {i * 10**9 if i == 499 else i: "é" * rng.randrange(200) for i in range(500)} | {600: None, 601: "x" * 9000}
    rows = sorted(shards_by_bytes(documents(texts), 7).collect())
    assert [(r.doc_id, r.size, r.text_crc32) for r in rows] == [
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in sorted(texts.items())]
    sizes, slots = {}, {}
    for r in rows:
        assert r.shard == max(slots, default=0) or r.shard == max(slots) + 1
        assert r.slot == slots.get(r.shard, -1) + 1
        slots[r.shard], sizes[r.shard] = r.slot, sizes.get(r.shard, 0) + r.size
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 9008
    assert shards_by_bytes(documents({}), 7).collect() == []


def test_fingerprints_follow_the_share_of_common_text(documents):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice(["the", "a", "is", "of"]) + " " + "".join(rng.choices("bcdfgaeiou", k=6)) for _ in range(n))
    first, other = prose(90), prose(90)
    half = " ".join(first.split()[:90] + other.split()[:90])
    rows = fingerprint_documents(documents({1: first, 2: first, 3: half, 4: other, 5: None, 6: "", 7: "short"}))
    got = {r.doc_id: r.fingerprint for r in rows.collect()}
    assert got[1] == got[2] and got[5] == got[6] and len(set(got.values())) == 5
    pairs = rows.alias("x").join(rows.alias("y"), F.col("x.doc_id") < F.col("y.doc_id"))
    near = {(r.a, r.b): r.s for r in pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"),
                                                  likeness(F.col("x.signatures"), F.col("y.signatures")).alias("s")).collect()}
    assert near[1, 2] == near[5, 6] == 1 and 0.2 < near[1, 3] < 0.5 and near[1, 4] < 0.05
