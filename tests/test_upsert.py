import os

from pyspark.sql import functions as F

from vectorloom.operators.inventory import current
from vectorloom.plans.store_jobs import upsert_inventory
from vectorloom.sources import tables
from vectorloom.streaming.upsert import KeyedTable


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, v bigint, t bigint")


def test_replayed_batch_replaces_itself_and_older_rows_never_win(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ["k"], "t")
    table.upsert(frame(spark, [("a", 1, 10), ("b", 1, 10)]), 0)
    table.upsert(frame(spark, [("a", 2, 20)]), 1)
    table.upsert(frame(spark, [("a", 2, 20), ("c", 9, 5)]), 1)
    table.upsert(frame(spark, [("a", 3, 15)]), 2)
    got = sorted(map(tuple, table.read(spark).select("k", "v", "t").collect()))
    assert got == [("a", 2, 20), ("b", 1, 10), ("c", 9, 5)]


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ["k"], "t")
    table.upsert(frame(spark, [("a", 1, 10)]), 0)
    table.upsert(frame(spark, [("a", 5, 50)]), 1)
    os.remove(tmp_path / "t" / "batch=1" / "_SUCCESS")
    assert table.batches() == [0]
    assert [tuple(r) for r in table.read(spark).select("k", "v").collect()] == [("a", 1)]


def test_inventory_merged_day_by_day_equals_all_at_once(spark, sf001, tmp_path):
    lines = tables.shard_files(spark, sf001)
    days = [r[0] for r in lines.select(F.to_date("listed_at")).distinct().collect()]
    for day in [*reversed(sorted(days)), days[0]]:
        store = upsert_inventory(spark, lines.where(F.to_date("listed_at") == day), str(tmp_path / "t"))
    whole = current(lines)
    assert sorted(store.read(spark).select(*whole.columns).collect()) == sorted(whole.collect())
