"""The operators applied to whole tables of a folder: each function takes (spark, tables_dir)."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.llm import bpe
from vectorloom.llm.alignment import align_tokenizers, read_file
from vectorloom.llm.common_lines import common_line_bitmaps, keep_lines
from vectorloom.llm.decontamination import find_test_items
from vectorloom.llm.near_duplicates import near_duplicates
from vectorloom.llm.pseudonyms import pseudonymise_documents
from vectorloom.llm.quality import learn_quality, with_statistics
from vectorloom.llm.repeated_lines import remove_repeated_lines
from vectorloom.llm.sharding import shards_by_bytes
from vectorloom.llm.toxicity import learn_toxicity, score_toxicity
from vectorloom.llm.url_filter import SOFT_TERMS, STRICT_TERMS, judge_urls, vocabulary
from vectorloom.session import table_path

SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# From this score on a document counts as having the label.
LEAST_SCORE = 0.7


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind the pseudonyms, from the session; without one, a random key that nobody keeps.

    Set a key to get the same pseudonyms in every run.
    """
    return spark.conf.get("spark.vectorloom.pseudonym.key", None) or secrets.token_hex(32)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds by a hash of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def with_prediction(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one, or itself, already holds."""
    return remove_repeated_lines(table(spark, tables_dir, "documents"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL, allowed or blocked by site rules or else by its words.

    The session's ``spark.vectorloom.url.vocabulary`` may name a Parquet table of terms to use instead of the built-in ones.
    """
    own = spark.conf.get("spark.vectorloom.url.vocabulary", None)
    strict, soft = vocabulary(spark.read.parquet(own)) if own else (STRICT_TERMS, SOFT_TERMS)
    return judge_urls(table(spark, tables_dir, "pages"), SITE_RULES, strict, soft)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal values replaced by pseudonyms of the same format."""
    return pseudonymise_documents(table(spark, tables_dir, "documents"), pseudonym_key(spark))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two folds in three."""
    docs, held_out = table(spark, tables_dir, "documents"), in_fold(3, 1)
    examples = learn_toxicity(docs, table(spark, tables_dir, "labels").where(~held_out))
    return with_prediction(score_toxicity(docs, examples), held_out)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that stand in documents."""
    return find_test_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of three folds in four."""
    docs, held_out = table(spark, tables_dir, "documents"), in_fold(4, 2)
    model = learn_quality(docs, table(spark, tables_dir, "labels").where(~held_out))
    return with_prediction(with_statistics(docs.select("doc_id", "text")).select("doc_id", model.score().alias("score")), held_out)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    definition = bpe.read_definition()
    done = bpe.decode(bpe.encode(table(spark, tables_dir, "documents"), definition), definition)
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, linked from a similarity of 0.85 on."""
    return near_duplicates(table(spark, tables_dir, "documents"), percent=85, bands=40, rows=8)


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 24 shards of equal size."""
    return (shards_by_bytes(table(spark, tables_dir, "documents"), 24)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document without the lines that at least three documents share."""
    docs = table(spark, tables_dir, "documents")
    return (keep_lines(docs, common_line_bitmaps(docs))
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies overlap in every document."""
    per_doc, _ = align_tokenizers(table(spark, tables_dir, "documents"), read_file("byte_bpe_50k.json").decode(), read_file("piece_bpe_32k.model"))
    return per_doc
