"""Jobs over a published text-plus-vector dataset: validation, normalisation, splits and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vectorloom.operators import split as split_op
from vectorloom.operators import vectors as V
from vectorloom.plans.ground_truth import TABLE_TEST_FRACTION
from vectorloom.sources import tables


def published_validate(spark: SparkSession, tables_dir: str, dim: int | None = None,
                       strict: bool = False) -> DataFrame:
    """Bad vectors, wrong lengths, off-unit norms, missing text and repeated ids of the dataset."""
    return V.validate(tables.published_vectors(spark, tables_dir), dim, strict=strict)


def normalize_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors scaled to unit length, so inner-product search equals cosine search."""
    return V.normalize(tables.published_vectors(spark, tables_dir))


def exact_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of rows with identical vectors."""
    return V.exact_duplicates(tables.published_vectors(spark, tables_dir))


def sample_vectors(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable hash sample of the published vectors."""
    return split_op.hash_sample(tables.published_vectors(spark, tables_dir), "row_pos", fraction, seed) \
                   .select("row_pos", "_id", "embedding")


def train_test_split(spark: SparkSession, tables_dir: str, test_size: float | int = TABLE_TEST_FRACTION,
                     seed: int = 42) -> DataFrame:
    """Seeded split of exact size: split and position within the split of every row."""
    sp, _, _ = split_op.split(tables.published_vectors(spark, tables_dir).select("row_pos"), "row_pos",
                              test_size, seed)
    return sp.select("row_pos", "split", "split_pos")


def dataset_shape(spark: SparkSession, tables_dir: str, test_size: float | int = TABLE_TEST_FRACTION,
                  seed: int = 42) -> DataFrame:
    """Vector counts and dimensions of train and test."""
    sp, _, _ = split_op.split(tables.published_vectors(spark, tables_dir).select("row_pos", "embedding"),
                              "row_pos", test_size, seed)
    return split_op.split_shape(sp)


def split_leakage(spark: SparkSession, tables_dir: str, test_size: float | int = TABLE_TEST_FRACTION,
                  seed: int = 42) -> DataFrame:
    """Test rows duplicated in the train set by vector or by text."""
    sp, _, _ = split_op.split(tables.published_vectors(spark, tables_dir), "row_pos", test_size, seed)
    return split_op.leakage(sp)

