import os

import numpy as np
import pytest

from vectorloom.operators import store as S
from vectorloom.plans import embed_jobs
from vectorloom.sources import npy


def rows_of(spark, positions):
    return spark.createDataFrame([(p, [float(p), -float(p)]) for p in positions], "pos bigint, v array<double>").repartition(5)


def test_a_store_read_from_files_is_judged_without_a_second_read(spark, tmp_path):
    vectors = {"m/embedded_kb_dim_2_0_2.npy": [[1.0, 0.0], [0.0, 1.0]], "m/embedded_kb_dim_2_2_3.npy": [[1.0, 1.0]] * 2,
               "m/embedded_kb_dim_2_5_1.npy": [[1.0, 2.0, 3.0]], "m/embedded_kb_dim_2_6_1.npy": [[float("nan"), 1.0]]}
    for name, rows in vectors.items():
        npy.write_whole(f"{tmp_path}/out/{name}", npy.npy_bytes(np.array(rows)))
    stored = embed_jobs.read_store(spark, str(tmp_path), "out").select("shard_file", "row_in_shard", "embedding", "rows_in_file")
    good = S.good_vectors(stored, "m", 2, 9)
    assert good._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    expected = [(0, [1.0, 0.0]), (1, [0.0, 1.0])]
    assert sorted((r.position, r.embedding) for r in good.collect()) == expected
    assert sorted((r.position, r.embedding) for r in S.write_good_vectors(stored, "m", 2, 9).collect()) == expected
    # Another file of the run disagrees about position 1.
    npy.write_whole(f"{tmp_path}/out/m/embedded_kb_dim_2_1_1.npy", npy.npy_bytes(np.array([[0.5, 0.5]])))
    again = embed_jobs.read_store(spark, str(tmp_path), "out").select("shard_file", "row_in_shard", "embedding", "rows_in_file")
    assert [(r.position, r.embedding) for r in S.write_good_vectors(again, "m", 2, 9).collect()] == expected[:1]


def test_text_and_vectors_are_published_in_order_with_one_shuffle(spark):
    text = spark.createDataFrame([(i, f"t{i}") for i in range(50)], "position bigint, text string").repartition(7)
    vectors = spark.createDataFrame([(i, [float(i)]) for i in range(3, 60)], "position bigint, embedding array<double>").repartition(5)
    joined = S.in_order(text, vectors)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "hashpartitioning" not in plan
    assert [(r.position, r.text, r.embedding) for r in joined.collect()] == [(i, f"t{i}", [float(i)]) for i in range(3, 50)]
