"""Inventory listings of the run output folders, taken as snapshots, merged into current state.

A listing line is (path, size, modified_at, listed_at). Lines can repeat and can reach the
listing one snapshot late. The current state of a path is its line with the greatest
``listed_at``; the whole merge is one aggregate keyed by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.functions import names

# More snapshot days than this would not be inlined into the query plan.
MAX_SNAPSHOT_DAYS = 100_000


def distinct_lines(sf: DataFrame) -> DataFrame:
    """Listing lines with repeated deliveries collapsed: (path, listed_at) identifies a line."""
    return sf.dropDuplicates(["path", "listed_at"])


def current(sf: DataFrame) -> DataFrame:
    """Per path: size and write time of its latest listing, first and last listing, snapshot count."""
    return (distinct_lines(sf).groupBy("path")
            .agg(F.max_by(F.struct("size_bytes", "modified_at"), "listed_at").alias("_c"),
                 F.min("listed_at").alias("first_listed_at"), F.max("listed_at").alias("last_listed_at"),
                 F.count(F.lit(1)).alias("n_snapshots"))
            .select("path", "_c.size_bytes", "_c.modified_at", "first_listed_at", "last_listed_at",
                    "n_snapshots"))


def state(sf: DataFrame) -> DataFrame:
    """:func:`current` with ``listings``, the times a path was listed, so that states can be merged."""
    return merged(distinct_lines(sf).select(
        "path", "size_bytes", "modified_at", F.col("listed_at").alias("last_listed_at"), F.array("listed_at").alias("listings")))


def merged(states: DataFrame) -> DataFrame:
    """One state per path from several: the latest listing wins, and each listing counts once."""
    return (states.groupBy("path")
            .agg(F.max_by(F.struct("size_bytes", "modified_at"), "last_listed_at").alias("_c"),
                 F.max("last_listed_at").alias("last_listed_at"),
                 F.array_distinct(F.flatten(F.collect_list("listings"))).alias("listings"))
            .select("path", "_c.size_bytes", "_c.modified_at", F.array_min("listings").alias("first_listed_at"),
                    "last_listed_at", F.size("listings").cast("bigint").alias("n_snapshots"), "listings"))


def utc_day(ts) -> "F.Column":
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals(sf: DataFrame) -> DataFrame:
    """Paths first listed one or more snapshots after the first snapshot that could have seen them.

    The snapshot days (a handful, one per listing run) are collected with their latest
    ``listed_at`` and inlined as arrays, so each path finds its expected snapshot with an array
    lookup rather than a join.
    """
    lines = distinct_lines(sf).withColumn("day", utc_day(F.col("listed_at")))
    days = lines.groupBy("day").agg(F.max("listed_at").alias("last")).orderBy("day").collect()
    if len(days) > MAX_SNAPSHOT_DAYS:
        raise ValueError(f"{len(days)} snapshot days exceed {MAX_SNAPSHOT_DAYS}")
    if not days:
        return sf.sparkSession.createDataFrame(
            [], "path string, modified_at timestamp, expected_snapshot date, first_snapshot date, snapshots_late int")
    day_arr = F.array(*[F.lit(r["day"]) for r in days])
    last_arr = F.array(*[F.lit(r["last"]) for r in days])
    per_path = (lines.groupBy("path")
                     .agg(F.min_by("modified_at", "listed_at").alias("modified_at"), F.min("day").alias("first_snapshot")))
    expected_idx = F.size(F.filter(last_arr, lambda x: x < F.col("modified_at")))
    first_idx = F.size(F.filter(day_arr, lambda d: d < F.col("first_snapshot")))
    return (per_path.withColumn("_e", expected_idx).withColumn("_f", first_idx)
                    .filter(F.col("_f") > F.col("_e"))
                    .select("path", "modified_at", F.element_at(day_arr, F.col("_e") + 1).alias("expected_snapshot"),
                            "first_snapshot", (F.col("_f") - F.col("_e")).cast("int").alias("snapshots_late")))


def size_mismatch(sf: DataFrame) -> DataFrame:
    """Shard and ``.tmp`` files whose latest listed size differs from ``128 + rows * dim * 8``."""
    name = names.base_name(F.col("path"))
    field = lambda i, kind: F.regexp_extract(name, names.SHARD_FILE_RE, i).try_cast(kind)
    cur = (current(sf).filter(name.rlike(names.SHARD_FILE_RE))
           .withColumns({"dim": field(1, "int"), "rows_named": field(3, "bigint"), "is_tmp": name.endswith(".tmp")}))
    expected = F.lit(128) + F.col("rows_named") * F.col("dim") * F.lit(8)
    implied = F.floor(F.try_divide(F.col("size_bytes") - F.lit(128), F.col("dim") * F.lit(8))).cast("bigint")
    return (cur.withColumn("expected_bytes", expected.cast("bigint"))
               .filter(F.col("size_bytes") != F.col("expected_bytes"))
               .select("path", "is_tmp", "expected_bytes", "size_bytes", implied.alias("implied_rows")))


def name_parse(sf: DataFrame) -> DataFrame:
    """Every distinct listed path split into kind, worker root, model, dim, first position and rows."""
    paths = sf.select("path").distinct()
    p = F.col("path")
    shard = names.is_shard(p)
    report = names.is_report(p)
    kind = (F.when(shard & p.endswith(".npy.tmp"), F.lit("tmp"))
             .when(shard, F.lit("shard"))
             .when(report, F.lit("report"))
             .otherwise(F.lit("other")))
    return paths.select(
        "path", kind.alias("kind"),
        F.when(shard, names.shard_root(p)).when(report, names.parent(p)).alias("root"),
        F.when(shard, names.shard_model(p)).alias("model"),
        F.when(shard, names.shard_dim(p)).when(report, names.report_dim(p)).alias("dim"),
        F.when(shard, names.shard_start(p)).alias("chunk_start"),
        F.when(shard, names.shard_rows(p)).alias("rows"))
