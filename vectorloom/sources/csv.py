"""CSV hand-off of the prepared corpus.

Text holds line feeds, carriage returns, quotes, commas, backslashes and edge spaces, and empty
strings must stay distinct from nulls. Every field is quoted, quotes are doubled, white space is
never trimmed on either side, and files are read back with an explicit schema in multi-line mode.
Multi-line files cannot be split, so the writer keeps many part files for a parallel read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PREPARED_SCHEMA = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
])

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}

# A null is written as this token, which no text holds, and only the token reads back as null;
# an empty string is written as a quoted empty field and stays an empty string.
NULL_TOKEN = "\u0000"


def write_csv(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a frame as header CSV, overwriting, with every field quoted and nothing trimmed."""
    (df.write.mode("overwrite")
       .option("quoteAll", "true")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .option("maxRecordsPerFile", rows_per_file)
       .option("nullValue", NULL_TOKEN)
       .option("emptyValue", '""')
       .options(**_COMMON)
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType = PREPARED_SCHEMA,
             nrows: int | None = None) -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema; ``nrows`` keeps positions below it."""
    df = _read(spark, path, schema)
    return df.filter(df["position"] < nrows) if nrows is not None else df


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema)
                 .option("multiLine", "true")
                 .option("ignoreLeadingWhiteSpace", "false")
                 .option("ignoreTrailingWhiteSpace", "false")
                 .option("mode", "FAILFAST")
                 .option("nullValue", NULL_TOKEN)
                 .option("emptyValue", "")
                 .options(**_COMMON)
                 .csv(path))
