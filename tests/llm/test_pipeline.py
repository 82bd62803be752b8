import os
import subprocess
import sys
from pathlib import Path

import pyspark
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Run elsewhere with the library on the path of the main process alone, as on a cluster whose executors lack it.
SCRIPT = """
import sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local-cluster[1,2,1024]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
sys.path.insert(0, sys.argv[1])
from vectorloom.llm import bpe, decontamination
docs = spark.createDataFrame([(1, "one word and the answer to it all is a lot of words")], "doc_id bigint, text string")
definition = bpe.read_definition()
assert bpe.decode(bpe.encode(docs, definition), definition).count() == 1
items = docs.select(docs.doc_id.alias("item_id"), "text")
assert decontamination.find_test_items(docs, items).count() == 1
"""


def test_executors_need_no_copy_of_the_library(tmp_path):
    root = Path(corpus_pipeline.__file__).parent
    # Executors write their logs below Spark's home, which may be read-only.
    home = tmp_path / "spark"
    (home / "work").mkdir(parents=True)
    for part in Path(pyspark.__file__).parent.iterdir():
        if part.name != "work":
            (home / part.name).symlink_to(part)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"SPARK_HOME": str(home)}
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(root), str(tmp_path)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300, check=False)
    assert done.returncode == 0, done.stderr[-2000:]


@pytest.mark.parametrize("stage", ["keep_good", "replace_personal_values"])
def test_stages_keep_columns_named_like_their_own(spark, data_root, stage):
    folder = os.path.join(data_root, "sf0.001")
    docs = (spark.read.parquet(f"{folder}/documents.parquet").withColumn("statistics", F.lit("own")).withColumn("replaced", F.lit("own"))
            .withColumn("set_aside", F.lit("own")).withColumn("a.b", F.lit("own")))
    out = getattr(corpus_pipeline, stage)(spark, docs, folder)
    assert out.dtypes == docs.dtypes
    rows = out.select("statistics", "replaced", "set_aside", "`a.b`").distinct().collect()
    assert [tuple(r) for r in rows] == [("own",) * 4]


def test_encoding_holds_one_python_worker_a_task(spark, documents):
    out = corpus_pipeline.encode_texts(spark, documents({1: "One word, and another", 2: None}), "")
    assert out._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: (r.n_tokens, r.decoded) for r in out.collect()} == {
        1: (5, "one</w> word</w> ,</w> and</w> another</w>"), 2: (0, "")}
