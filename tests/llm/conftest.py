import pytest
from pyspark.sql import types as T

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("label", T.StringType())])


@pytest.fixture
def documents(spark):
    """Makes a frame of documents from texts by id, with a further column named like those of some operators."""
    def make(rows):
        rows = rows.items() if isinstance(rows, dict) else rows
        return spark.createDataFrame([(i, t, "own") for i, t in rows], DOCS).repartition(3)
    return make
