"""Document fingerprints from spot signatures.

A spot is a place where a very common word, the anchor, occurs; its signature is the chain of
content words that follows. Navigation, lists and boilerplate hold few anchors, running prose
holds many, so the set of signatures stands for the prose of a document. All steps are Spark
column expressions and joins.

The search for similar documents compares distinct signature sets only. Sets are partitioned by
length, so that each partition needs comparing with itself and the next one alone, and meet where
they share one of their rarest signatures.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.session import cut

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = "the a is was der die das ist le la les est el los las es"
# Other function words of these languages: no anchors, and no content either.
SKIPPED = ("of and to in that it for on with as be by this are at an from und den von zu mit sich auf für nicht im "
           "de que des et un une du au pour dans en y se por con del")
# Content words in a signature at most; the next anchor ends it earlier.
CHAIN = 3


def with_signatures(docs: DataFrame, text: str, out: str, chain: int = CHAIN) -> DataFrame:
    """Adds ``out``, the distinct hashed spot signatures of column ``text`` as a sorted array; never empty.

    A text without any spot has one signature, all of its letters, so that equal texts agree and
    different ones don't. A null text counts as an empty one.
    """
    plain = F.lower(F.coalesce(text, F.lit("")))
    words = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    content = F.regexp_replace(words, f" (?:{SKIPPED.replace(' ', '|')})(?= )", "")
    spots = F.split(content, f" (?:{ANCHORS.replace(' ', '|')})(?= )")
    # What stands before the first anchor belongs to no spot.
    chains = F.transform(spots, lambda s, i: F.when((i > 0) & (F.length(s) > 1),
                                                    F.hash(F.substring_index(F.trim(s), " ", chain))))
    # A column of its own, so that the chains are computed once although they are used twice.
    return (docs.withColumn(out, F.array_sort(F.array_distinct(F.array_compact(chains))))
            .withColumn(out, F.when(F.size(out) > 0, F.col(out)).otherwise(F.array(F.hash(plain)))))


def likeness(a: Column, b: Column, least: float = 0.05) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1.

    Sets whose lengths alone keep the similarity below ``least`` are not compared and get 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(small < large * F.lit(least), F.lit(0.0)).otherwise(common / (small + large - common))


def fingerprint(signature_set: Column) -> Column:
    """A signature set as one string; equal texts have equal fingerprints."""
    return F.array_join(signature_set, " ")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Adds ``signatures`` and ``fingerprint`` of the whole ``text`` to every row of ``docs``."""
    return with_signatures(docs, "text", "signatures").withColumn("fingerprint", fingerprint(F.col("signatures")))


def rarest_signatures(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest signatures of each set, of which two similar sets share at least one.

    A set of n has n - ceil(n * percent / 100) + 1 of them. Returns ``set_key``, ``n``, ``signature``, its place
    ``at`` among the set's signatures from rare to common, and the set's length partition ``part``.
    """
    each = sets.select("set_key", F.size("signatures").alias("n"), F.explode("signatures").alias("signature"))
    shared = each.groupBy("signature").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    # Signatures of one set alone are its rarest and link nothing, so they only count.
    ordered = (each.join(shared, "signature").groupBy("set_key", "n")
               .agg(F.array_sort(F.collect_list(F.struct("sets", "signature"))).alias("ordered"))
               .withColumn("alone", F.col("n") - F.size("ordered")))
    rarest = F.greatest(F.lit(0), F.expr(f"int(n - (n * {percent} + 99) div 100 + 1 - alone)"))
    # A little wider than the ratio of lengths allows, so that rounding never puts similar sets two partitions apart.
    part = F.floor(F.log("n") / (1.001 * math.log(100 / percent) + 1e-6)).cast("int")
    return (ordered.select("set_key", "n", "alone", part.alias("part"), F.posexplode(F.slice("ordered", F.lit(1), rarest)).alias("i", "s"))
            .select("set_key", "n", "part", (F.col("alone") + F.col("i")).alias("at"), "s.signature"))


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different ``signatures`` with a Jaccard similarity of at least ``percent``, once each.

    ``sets`` has a unique ``set_key``. Returns ``a``, ``b`` (keys) and ``likeness``.
    """
    rare = cut(rarest_signatures(sets, percent), "rare-signatures")
    longer = rare.select("signature", "part", F.col("set_key").alias("b"), F.col("n").alias("n_b"), F.col("at").alias("at_b"))
    shorter = rare.select("signature", F.explode(F.array("part", F.col("part") + 1)).alias("part"), F.col("part").alias("own"),
                          F.col("set_key").alias("a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"))
    # What two sets can have in common if this is the first signature that they share.
    most = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    pairs = (longer.join(shorter, ["part", "signature"])
             .where(((F.col("own") < F.col("part")) | (F.col("a") < F.col("b"))) & (most * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent))
             .select("a", "b").distinct())
    of_a, of_b = (sets.select(F.col("set_key").alias(side), F.col("signatures").alias(f"of_{side}")) for side in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return (pairs.join(of_a, "a").join(of_b, "b").select("a", "b", common.alias("common"), union.alias("all"))
            .where(F.col("common") * 100 >= F.col("all") * percent).select("a", "b", (F.col("common") / F.col("all")).alias("likeness")))


def similar_documents(docs: DataFrame, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Classes of documents with equal signature sets, and the links between similar classes.

    The first frame has ``doc_id``, ``class_id`` (the smallest ``doc_id`` with the same set) and ``n_links`` (similar
    other classes) for every row of ``docs``; the second has ``a``, ``b`` (class ids, in this order of size) and
    ``likeness``, so copies are never paired with each other. Null and empty texts form a class. Rows without
    ``doc_id`` are left out; other columns are ignored.
    """
    signed = with_signatures(docs.select("doc_id", "text").where("doc_id is not null"), "text", "signatures")
    digest = F.struct(F.xxhash64("signatures").alias("x"), F.xxhash64(F.lit("second"), "signatures").alias("y"))
    signed = cut(signed.select("doc_id", digest.alias("digest"), "signatures"), "signatures")
    classes = signed.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    # One document stands for its class; a repeated row does so once. Written keys don't change when a task is repeated.
    sets = cut(signed.join(classes, "digest").where("doc_id = class_id").dropDuplicates(["digest"])
               .withColumn("set_key", F.monotonically_increasing_id()), "signature-sets")
    pairs = cut(similar_sets(sets, percent), "similar-sets")
    counts = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).groupBy("set_key").agg(F.count(F.lit(1)).alias("n_links"))
    found = sets.select("digest", "set_key", "class_id").join(counts, "set_key", "left")
    members = signed.select("doc_id", "digest").join(found, "digest").select("doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    named = sets.select("set_key", "class_id")
    links = (pairs.join(named.select(F.col("set_key").alias("a"), F.col("class_id").alias("id_a")), "a")
             .join(named.select(F.col("set_key").alias("b"), F.col("class_id").alias("id_b")), "b")
             .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"), "likeness"))
    return members, links
