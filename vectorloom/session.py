"""Session helpers: where jobs write their outputs, and how Python tasks reach those folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or one set with
    ``setCheckpointDir``). Only when none is configured, as in a local run, a fresh local folder
    is made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="vectorloom-"))
        base = sc.getCheckpointDir()
    return to_local_if_file(base.rstrip("/"))


def cut(df, name: str = "stage"):
    """Write a frame as a Parquet table in the shared folder and continue from the stored copy.

    Used where several actions read one expensive intermediate (a split numbered over all
    vectors, a merged store): each later action reads the table instead of recomputing its
    lineage, and the copy survives the loss of the executors that computed it. Unlike an RDD
    checkpoint, the frame is computed once, and the copy keeps column pruning.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, named for the job that writes it."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def to_local_if_file(uri: str) -> str:
    """Turn ``file:/x`` or ``file:///x`` into ``/x``; other URIs are returned unchanged."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
