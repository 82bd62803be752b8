"""Search jobs for readers of the dataset: passages for query texts, and articles like an article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorloom.functions.standin import StandInModel
from vectorloom.functions.text import clean_field
from vectorloom.operators import embed as E
from vectorloom.operators.corpus import chunk_start
from vectorloom.operators.knn import knn
from vectorloom.plans.corpus_jobs import prepared
from vectorloom.plans.release_jobs import finite_vectors, refresh
from vectorloom.plans.search_jobs import merged_store
from vectorloom.session import cut, fresh_dir
from vectorloom.sources import tables


def search_passages(passages: DataFrame, queries: DataFrame, model: str, dim: int, k: int = 10, embedder=None) -> DataFrame:
    """The ``k`` nearest of the embedded ``passages`` (position, _id, title, embedding) for each query text.

    ``queries`` holds ``item_id`` and ``text``; only they are embedded. Rows without an id or a text are left
    out, and of several texts with one id the smallest counts. Ties go to the smaller position.
    """
    wanted = (queries.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("bigint").alias("position"))
              .agg(F.min("text").alias("text")))
    planned = wanted.select(F.lit(model).alias("model"), F.lit(dim).alias("dim"), chunk_start("position", 50).alias("chunk_start"),
                            "position", clean_field(F.col("text")).alias("input"))
    asked = cut(E.embed_rows(planned, embedder or StandInModel()).select("position", "embedding"), "query-vectors")
    found = knn(passages, asked, k, dim, train_id="position", query_id="position")
    return (found.join(passages.select(F.col("position").alias("neighbor_id"), "_id", "title"), "neighbor_id")
            .select(F.col("query_id").alias("item_id"), "rank", F.col("neighbor_id").alias("position"), "_id", "title", "distance"))


def corpus_search(spark: SparkSession, tables_dir: str, model: str = "te-large", dim: int = 64, k: int = 10, base: str | None = None,
                  embedder=None) -> DataFrame:
    """The corpus passages nearest to each benchmark text.

    The corpus vectors are kept under ``base``. A further search with it embeds its queries and no
    passage, unless passages changed.
    """
    embedder = embedder or StandInModel()
    rows, _ = prepared(spark, tables_dir)
    passages = refresh(spark, cut(rows, "prepared"), base or fresh_dir(spark, "search-store"), model, dim, embedder=embedder)
    return search_passages(passages, tables.benchmark(spark, tables_dir), model, dim, k, embedder)


def pooled(rows: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the mean vector of its rows and their number.

    Elements are averaged as rows of their own, so partial sums of a key with many rows are made where
    its rows are.
    """
    elements = rows.select(key, F.posexplode("embedding").alias("i", "x")).groupBy(key, "i").agg(F.avg("x").alias("x"), F.count("*").alias("n"))
    return (elements.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("v"), F.max("n").alias("n_passages"))
            .select(key, F.col("v.x").alias("embedding"), "n_passages"))


def nearest_articles(vectors: DataFrame, dim: int, k: int = 10) -> DataFrame:
    """The ``k`` other articles nearest to each one, ties in the order of their ids.

    ``vectors`` holds one row per ``article``. Articles get numbers in the order of their ids, as the search breaks ties by number.
    """
    numbered = cut(vectors.repartitionByRange("article").sortWithinPartitions("article").withColumn("id", F.monotonically_increasing_id()), "articles")
    # One more than asked for, as an article may find itself.
    found = knn(numbered, numbered, k + 1, dim).where("query_id != neighbor_id")
    order = Window.partitionBy("query_id").orderBy("rank")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(numbered.select(F.col("id").alias("query_id"), "article", "n_passages"), "query_id")
            .join(numbered.select(F.col("id").alias("neighbor_id"), F.col("article").alias("neighbor")), "neighbor_id")
            .select("article", "rank", "neighbor", "n_passages", "distance"))


def article_neighbors(spark: SparkSession, tables_dir: str, model: str = "te-large", dim: int = 64, k: int = 10) -> DataFrame:
    """Similar articles for every article, by the mean of its passages' stored vectors.

    An article's id is the part of ``_id`` before the first ``#``.
    """
    rows, _ = prepared(spark, tables_dir)
    stored = finite_vectors(merged_store(spark, tables_dir).where((F.col("model") == model) & (F.col("dim") == dim)))
    passages = rows.select("position", F.substring_index("_id", "#", 1).alias("article")).join(stored.select("position", "embedding"), "position")
    return nearest_articles(pooled(passages, "article"), dim, k)
