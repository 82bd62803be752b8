import random

from pyspark.sql import functions as F

from vectorloom.operators.numbering import number_by_long


def numbered(spark, keys):
    rows, n = number_by_long(spark.createDataFrame([(k,) for k in keys], "key bigint").repartition(5), "key")
    return {r.key: r.position for r in rows.collect()}, n


def test_numbers_follow_the_keys_whatever_their_spread(spark):
    rng = random.Random(1)
    spreads = [range(1000), [5], [-(2**40), 0, 2**60], [*range(500), 10**15], [-10**12, *range(300), *range(10**9, 10**9 + 300), 10**15],
               rng.sample(range(-10**9, 10**9), 2000)]
    for keys in spreads:
        got, n = numbered(spark, keys)
        assert n == len(keys) and got == {k: i for i, k in enumerate(sorted(keys))}
    assert numbered(spark, []) == ({}, 0)


def test_far_keys_leave_the_buckets_balanced(spark):
    keys = spark.range(100_000).select(F.when(F.col("id") == 7, F.lit(10**15)).otherwise(F.col("id")).alias("key"))
    rows, _ = number_by_long(keys, "key")
    # Each bucket of keys is numbered in one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 30_000
