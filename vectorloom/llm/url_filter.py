"""URL filter: fixed host and path rules, and a weighted vocabulary for all other URLs."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One of these in a URL is enough to block it. English, German, French and Spanish words.
STRICT_TERMS = tuple((
    "adult-x casino cialis escort escorts hentai malware nsfw phishing porn porno pornos sex sexshop viagra warez x-rated xxx "
    "erotik hure huren nutten sexkontakte spielcasino "
    "erotique putes sexe "
    "erotismo putas sexo").split())
# Several different ones of these block it.
SOFT_TERMS = tuple((
    "adult babes bet bets bonus cheap click dating deal deals farm free gambling girls hot jackpot keygen loan loans lottery nude "
    "pills poker promo slots spam teen torrent win winner "
    "billig gewinn gewinnspiel gluecksspiel kostenlos kredit nackt rabatt sofortkredit wetten "
    "coquine gagnant gratuit loterie nue nues pilules rencontres "
    "apuestas barato chicas citas desnudas ganador gratis loteria pastillas prestamos").split())
# A vocabulary of its own is sent to every task, so a longer one is refused.
MOST_TERMS = 200_000
SOFT_LIMIT = 2


def host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule ``host/path`` that fits; it covers the host, its subdomains, and longer paths."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        same_host = (host == rule_host) | host.endswith("." + rule_host)
        found = F.when(same_host & path.startswith(slash + rule_path), F.lit(rule)).otherwise(found)
    return found


def vocabulary(terms: DataFrame) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """The strict and the soft terms of a table with columns ``term`` and ``strict`` (boolean; null: soft).

    Terms count in lower case. Null and empty ones are left out, and one listed as both is strict. A table
    of more than ``MOST_TERMS`` terms raises an error.
    """
    term = F.lower(F.trim("term"))
    rows = (terms.select(term.alias("term"), F.coalesce("strict", F.lit(False)).alias("strict")).where("term != ''")
            .groupBy("term").agg(F.max("strict").alias("strict")).limit(MOST_TERMS + 1).collect())
    if len(rows) > MOST_TERMS:
        raise ValueError(f"the vocabulary has more than {MOST_TERMS} terms")
    return tuple(tuple(sorted(r.term for r in rows if r.strict == kind)) for kind in (True, False))


def term_hits(strict: tuple[str, ...], soft: tuple[str, ...]):
    """A function of a column of URLs: how many different strict and soft terms stand in each.

    A term counts where neither a letter nor a digit touches it.
    """
    @F.pandas_udf("strict int, soft int")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = ahocorasick.Automaton()
        for group, words in enumerate((strict, soft)):
            for word in words:
                terms.add_word(word, (group, word))
        terms.make_automaton()
        for urls in batches:
            counts = []
            for url in urls.str.lower():
                found = set()
                for end, (group, word) in terms.iter(url or ""):
                    start = end - len(word)
                    if not (start >= 0 and url[start].isalnum()) and not url[end + 1:end + 2].isalnum():
                        found.add((group, word))
                n_strict = sum(1 for group, _ in found if group == 0)
                counts.append((n_strict, len(found) - n_strict))
            yield pd.DataFrame(counts, columns=["strict", "soft"])
    return hits


def judge_urls(pages: DataFrame, rules: dict[str, str], strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Allow or block every page by its ``url``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest fitting rule decides. Without
    one, a URL is blocked for one strict term or ``soft_limit`` different soft ones. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null without one), ``verdict``, ``strict_terms`` and
    ``soft_terms``, one row per row of ``pages``. A null URL has no terms and is allowed.
    """
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                         term_hits(strict, soft)(F.coalesce("url", F.lit(""))).alias("terms"))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    by_terms = F.when((F.col("terms.strict") > 0) | (F.col("terms.soft") >= soft_limit), "block").otherwise("allow")
    return (parts.withColumn("rule", fitting_rule(rules, F.col("host"), F.col("path")))
            .select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_terms).alias("verdict"),
                    F.col("terms.strict").alias("strict_terms"), F.col("terms.soft").alias("soft_terms")))
