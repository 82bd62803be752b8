"""Jobs that chain the steps of a release: embed, publish, ground truth, and the next release from the last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.functions.standin import StandInModel
from vectorloom.functions.vectors import has_non_finite, has_null
from vectorloom.operators import embed as E
from vectorloom.operators import knn as knn_op
from vectorloom.operators import split as split_op
from vectorloom.operators import store as S
from vectorloom.operators.cleaning import with_fault
from vectorloom.operators.corpus import chunk_start, prepare, with_model_input
from vectorloom.operators.numbering import number_by_long
from vectorloom.plans import embed_jobs, ground_truth
from vectorloom.plans.corpus_jobs import prepared
from vectorloom.plans.search_jobs import merged_store
from vectorloom.plans.store_jobs import publish
from vectorloom.session import cut, fresh_dir
from vectorloom.sources import tables

RELEASE_COLUMNS = ["row_pos", "_id", "title", "text", "embedding"]


def corpus_to_ground_truth(spark: SparkSession, tables_dir: str, model: str = "te-large", dim: int = 64, chunk: int = 50,
                           test_size: float | int = 0.01, k: int = 100, seed: int = 42, base: str | None = None,
                           embedder=None) -> DataFrame:
    """Embed the whole corpus into shard files, publish it from those files, and build its ground truth.

    ``base`` holds the shards, the report, the published dataset and the ground-truth bundle. Run
    again with the same ``base``, the job calls the model only for chunks without a shard. A chunk
    that failed leaves positions without a vector, which stops the job before it publishes.
    """
    base = base or fresh_dir(spark, "release")
    rows, total = prepared(spark, tables_dir)
    embed_jobs.embed(spark, rows, embedder or StandInModel(), model, dim, 0, total, chunk, root="out", base=base,
                     align=False, wait=E.no_wait)
    shards = embed_jobs.read_store(spark, base, "out").select("shard_file", "row_in_shard", "embedding", "rows_in_file")
    published = spark.read.parquet(publish(spark, tables_dir, model, dim, output=f"{base}/published", fill=False, stored=shards))
    built = ground_truth.build(published, f"{base}/ground-truth", "position", test_size, k, seed)
    ids = published.select("position", "_id")
    return (built.table(spark, "pairs")
            .join(ids.select(F.col("position").alias("query_id"), F.col("_id").alias("query_name")), "query_id")
            .join(ids.select(F.col("position").alias("neighbor_id"), F.col("_id").alias("neighbor_name")), "neighbor_id")
            .select(F.col("query_id").alias("query_position"), F.col("query_name").alias("query_id"), "rank",
                    F.col("neighbor_id").alias("neighbor_position"), F.col("neighbor_name").alias("neighbor_id"), "distance"))


def refresh(spark: SparkSession, rows: DataFrame, base: str, model: str = "te-large", dim: int = 64, chunk: int = 50, embedder=None) -> DataFrame:
    """Publish a prepared corpus from the vectors under ``base``, after embedding the chunks whose model input changed.

    ``rows`` is the corpus as it is now, with dense positions; it is read several times, so rows that are costly to
    make should be written first. Returns it with ``chunk_start``,
    ``reembedded`` (this run called the model for the row's chunk) and ``embedding``, as published in
    the order of positions. Any position without a good vector stops the job before that.
    """
    rows = rows.select("position", "_id", "title", "text")
    total = rows.count()
    outcomes = embed_jobs.embed(spark, rows, embedder or StandInModel(), model, dim, 0, total, chunk, root="out", base=base, align=False, wait=E.no_wait)
    called = outcomes.where("success and not skipped").select(chunk_start("chunk_start", chunk).alias("chunk_start")).distinct()
    stored = embed_jobs.read_store(spark, base, "out").select("shard_file", "row_in_shard", "embedding", "rows_in_file")
    vectors = S.write_good_vectors(stored, model, dim, total)
    S.check_complete(vectors, dim, total)
    out = f"{fresh_dir(spark, 'published')}/model={model}/dim={dim}"
    text = (rows.withColumn("chunk_start", chunk_start("position", chunk))
            .join(called.withColumn("reembedded", F.lit(True)), "chunk_start", "left").fillna(False, ["reembedded"])
            .select("position", "_id", "title", "text", "chunk_start", "reembedded"))
    S.in_order(text, vectors).write.parquet(out)
    return spark.read.parquet(out)


def finite_vectors(merged: DataFrame) -> DataFrame:
    """Merged vectors without a null, NaN or infinity."""
    return merged.where(~(has_null(F.col("embedding")) | has_non_finite(F.col("embedding"))))


def extend(published: DataFrame, text: DataFrame, vectors: DataFrame, output: str) -> DataFrame:
    """Publish ``published`` plus the rows of ``text`` that have a vector, ordered by ``row_pos``, at ``output``.

    New rows follow the greatest old ``row_pos`` in the order of ``position``. Rows whose ``_id``,
    title and text equal an old row's are left out, so a repeated run adds nothing.
    """
    last = published.agg(F.max("row_pos")).first()[0]
    new = (text.join(vectors.select("position", "embedding"), "position")
           .join(published.select("_id", "title", "text"), ["_id", "title", "text"], "left_anti"))
    numbered, _ = number_by_long(cut(new, "new-rows"), "position", "_rank")
    added = numbered.withColumn("row_pos", F.col("_rank") + F.lit(0 if last is None else last + 1)).select(*RELEASE_COLUMNS)
    (published.select(*RELEASE_COLUMNS).unionByName(added).repartitionByRange("row_pos").sortWithinPartitions("row_pos")
     .write.parquet(output))
    return published.sparkSession.read.parquet(output)


def release_extend(spark: SparkSession, tables_dir: str, model: str = "te-large", dim: int = 64,
                   test_size: float | int = 0.01, k: int = 100, seed: int = 42) -> DataFrame:
    """The published dataset with all newly embedded passages, searched with the same test queries as before."""
    old = tables.published_vectors(spark, tables_dir)
    text, _ = prepared(spark, tables_dir)
    stored = merged_store(spark, tables_dir).where((F.col("model") == model) & (F.col("dim") == dim))
    release = extend(old, text, finite_vectors(stored), fresh_dir(spark, "release"))
    length = split_op.vector_dim(release)
    halves, _, _ = split_op.split(old.select("row_pos"), "row_pos", test_size, seed)
    queries = cut(halves.where("split = 'test'").select("row_pos"), "queries")
    test = release.join(queries, "row_pos", "left_semi").select("row_pos", "embedding")
    train = cut(release.join(queries, "row_pos", "left_anti").select("row_pos", "embedding"), "train")
    n_train = train.count()
    if not 1 <= k <= n_train:
        raise ValueError(f"k = {k} but the train set has {n_train} vectors")
    last = old.agg(F.max("row_pos")).first()[0]
    return (knn_op.knn(train, test, k, length, train_id="row_pos", query_id="row_pos")
            .select("query_id", "rank", "neighbor_id", (F.col("neighbor_id") > F.lit(last)).alias("is_new"), "distance"))


def clean(rows: DataFrame, base: str) -> DataFrame:
    """Publish the good rows at ``<base>/release``, ordered by ``row_pos``; the others go to ``<base>/quarantine`` with a ``reason``."""
    marked = cut(with_fault(rows), "marked")
    marked.where("reason is not null").write.parquet(f"{base}/quarantine")
    marked.where("reason is null").drop("reason").repartitionByRange("row_pos").sortWithinPartitions("row_pos").write.parquet(f"{base}/release")
    return rows.sparkSession.read.parquet(f"{base}/release")


def release_clean(spark: SparkSession, tables_dir: str, test_size: float | int = 0.01, k: int = 100, seed: int = 42,
                  base: str | None = None) -> DataFrame:
    """The published dataset without incomplete, unusable and repeated rows, and its ground truth.

    ``base`` receives the release, the quarantine and the ground-truth bundle. Searches for at most
    ``k`` neighbours, fewer if the train set is smaller.
    """
    base = base or fresh_dir(spark, "clean-release")
    release = clean(tables.published_vectors(spark, tables_dir), base)
    n = release.count()
    built = ground_truth.build(release, f"{base}/ground-truth", test_size=test_size, k=min(k, n - split_op.resolve_test_size(test_size, n)), seed=seed)
    return built.table(spark, "pairs").select("query_id", "rank", "neighbor_id", "distance")


def store_carry_over(spark: SparkSession, tables_dir: str, new_corpus: DataFrame | None = None) -> DataFrame:
    """For every variant and position of a changed corpus, the vector already paid for its model input, if any.

    A row without ``source_position`` must still be embedded. Inputs are matched by their digest,
    so no text is shuffled.
    """
    digest = lambda rows: with_model_input(rows).select("position", F.sha2("input", 256).alias("digest"))
    old, _ = prepared(spark, tables_dir)
    new = old if new_corpus is None else prepare(new_corpus)[0]
    merged = merged_store(spark, tables_dir)
    # One row per model and dimension.
    variants = [F.struct(F.lit(r.model).alias("model"), F.lit(r.dim).alias("dim"))
                for r in merged.select("model", "dim").distinct().collect()]
    if not variants:
        return merged.select("model", "dim", "position", F.col("position").alias("source_position"), "embedding")
    stored = cut(finite_vectors(merged).select("model", "dim", F.col("position").alias("source_position"), "embedding"), "stored")
    sources = (stored.select("model", "dim", F.col("source_position").alias("position")).join(digest(old), "position")
               .groupBy("model", "dim", "digest").agg(F.min("position").alias("source_position")))
    wanted = digest(new).select(F.inline(F.array(*variants)), "position", "digest")
    return (wanted.join(sources, ["model", "dim", "digest"], "left")
            .join(stored, ["model", "dim", "source_position"], "left")
            .select("model", "dim", "position", "source_position", "embedding"))
