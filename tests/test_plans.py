"""Plan shape: no query forms pairs with a cross join or sorts a whole table in one window."""

import re

import pytest

from vectorloom.plans import corpus_jobs, report_jobs, store_jobs, vector_jobs

LAZY = {
    "corpus_null_drop": corpus_jobs.corpus_null_drop, "corpus_positions": corpus_jobs.corpus_positions,
    "model_input_dedup": corpus_jobs.model_input_dedup, "chunk_input_sizes": corpus_jobs.chunk_input_sizes,
    "corpus_profile": corpus_jobs.corpus_profile, "corpus_duplicate_ids": corpus_jobs.corpus_duplicate_ids,
    "title_passage_counts": corpus_jobs.title_passage_counts, "approx_distinct_inputs": corpus_jobs.approx_distinct_inputs,
    "dimension_check": store_jobs.dimension_check, "missing_shards": store_jobs.missing_shards,
    "coverage_by_variant": store_jobs.coverage_by_variant, "overlapping_shards": store_jobs.overlapping_shards,
    "assemble_audit": store_jobs.assemble_audit, "same_input_vector_mismatch": store_jobs.same_input_vector_mismatch,
    "temp_leftovers": store_jobs.temp_leftovers, "inventory_late_arrivals": store_jobs.inventory_late_arrivals,
    "chunk_manifest": report_jobs.chunk_manifest, "failed_but_stored": report_jobs.failed_but_stored,
    "rows_processed_overcount": report_jobs.rows_processed_overcount, "worker_progress": report_jobs.worker_progress,
    "published_validate": vector_jobs.published_validate, "split_leakage": vector_jobs.split_leakage,
    "exact_duplicate_vectors": vector_jobs.exact_duplicate_vectors,
}

def _bracket_groups(text):
    """Number of top-level ``[...]`` groups in a plan node's argument text."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def global_windows(plan):
    """Window nodes without a partition spec (expressions and order only: two groups, not three)."""
    return [line for line in plan.splitlines()
            if re.search(r"\bWindow \[", line) and _bracket_groups(line.split("Window ", 1)[1]) < 3]


@pytest.mark.parametrize("name", sorted(LAZY))
def test_plan_has_no_cross_join_or_global_window(spark, sf001, name):
    plan = LAZY[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert not global_windows(plan), global_windows(plan)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = corpus_jobs.corpus_positions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<row_pos:bigint,_id:string,title:string,text:string>" in plan
    plan = store_jobs.missing_shards(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<shard_file:string,row_in_shard:int,embedding:array<double>>" in plan or \
        "ReadSchema: struct<shard_file:string,embedding:array<double>>" in plan


def test_the_window_check_sees_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert global_windows(df._jdf.queryExecution().executedPlan().toString())
    keyed = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert not global_windows(keyed._jdf.queryExecution().executedPlan().toString())
