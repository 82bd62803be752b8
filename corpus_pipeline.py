"""From raw documents to training tokens: filter, deduplicate, decontaminate, pseudonymise, encode.

Every stage reads all its predecessor kept, as a written table, so a stage can be repeated alone
and a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.llm import bpe
from vectorloom.llm.decontamination import find_test_items
from vectorloom.llm.near_duplicates import near_duplicates
from vectorloom.llm.pseudonyms import pseudonymise_documents
from vectorloom.llm.quality import learn_quality, with_statistics
from vectorloom.llm.queries import pseudonym_key, table
from vectorloom.session import cut

# A document stays if it is at least as likely good as bad.
LEAST_QUALITY = 0.5


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with the other columns in one, so that none is taken for a column of an operator."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *others).alias("set_aside"))


def put_back(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("set_aside")[c].alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = learn_quality(docs, table(spark, tables_dir, "labels"))
    return put_back(with_statistics(set_aside(docs)).where(model.score() >= LEAST_QUALITY), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = find_test_items(docs, table(spark, tables_dir, "benchmark")).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def replace_personal_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms; ``n_chars`` follows the new text."""
    done = put_back(pseudonymise_documents(set_aside(docs), pseudonym_key(spark)), docs.columns)
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of every text, their number, and the text decoded from them.

    The tokens are written before they are decoded: in one job, every task would hold two Python workers at a time.
    """
    definition = bpe.read_definition()
    return (bpe.decode(cut(bpe.encode(docs, definition), "tokens"), definition)
            .select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", "decoded"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_test_items),
    ("pseudonyms", replace_personal_values),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut(stage(spark, docs, tables_dir), name)
    return docs
