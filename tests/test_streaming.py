import os

from pyspark.sql import functions as F

from frames import assert_same
from test_embed import LoggedModel, calls
from vectorloom.operators import inventory as inv
from vectorloom.operators import store as S
from vectorloom.plans import embed_jobs
from vectorloom.plans.corpus_jobs import prepared_size
from vectorloom.sources import tables
from vectorloom.streaming import jobs as stream_jobs


def split_into_files(df, folder, n, order_col, reverse=False):
    """Write ``n`` parquet files of consecutive ``order_col`` ranges, newest first if ``reverse``."""
    rows = df.orderBy(order_col).collect()
    size = -(-len(rows) // n)
    parts = [rows[i:i + size] for i in range(0, len(rows), size)]
    if reverse:
        parts = parts[::-1]
    for i, part in enumerate(parts):
        df.sparkSession.createDataFrame(part, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(len(parts))]


class Rows:
    """Compare two Spark frames through the shared row comparison."""

    def __init__(self, df):
        self.df = df
        self.columns = df.columns

    def fetchall(self):
        return [tuple(r) for r in self.df.collect()]


def stage(files, dest):
    """Make files visible to a stream by hard-linking them into the watched folder."""
    os.makedirs(dest, exist_ok=True)
    for f in files:
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(dest, f"{os.path.basename(f)}-{name}"))


def test_inventory_stream_matches_batch_across_restart(spark, sf001, tmp_path):
    sf = tables.shard_files(spark, sf001)
    lines = sf.unionByName(sf.limit(20))
    files = split_into_files(lines, str(tmp_path / "src"), 4, "listed_at", reverse=True)
    watched = str(tmp_path / "watched")
    state = str(tmp_path / "state")
    stage(files[:2], watched)
    stream_jobs.inventory_stream(spark, watched, state, max_files_per_trigger=1)
    stage(files[2:], watched)
    got = stream_jobs.inventory_stream(spark, watched, state, max_files_per_trigger=1).read(spark)
    got = got.select("path", "size_bytes", "modified_at", "first_listed_at", "last_listed_at", "n_snapshots")
    assert_same(got, Rows(inv.current(sf)))


def test_report_monitor_counts_repeated_reports_once(spark, sf001, tmp_path):
    reports = tables.progress_reports(spark, sf001)
    doubled = reports.unionByName(reports)
    files = split_into_files(doubled, str(tmp_path / "src"), 3, "report_file", reverse=True)
    watched = str(tmp_path / "watched")
    stage(files, watched)
    got = stream_jobs.stream_report_monitor(spark, watched, state=str(tmp_path / "state"), max_files_per_trigger=1)
    once = stream_jobs.stream_report_monitor(spark, sf001, state=str(tmp_path / "state2"))
    assert_same(got, Rows(once))
    assert got.agg(F.sum("n_reports")).first()[0] == reports.select("report_file").distinct().count()


def test_shard_ingest_matches_coverage_with_replayed_rows(spark, sf001, tmp_path):
    sv = tables.shard_vectors(spark, sf001)
    replayed = sv.unionByName(sv.limit(100))
    files = split_into_files(replayed, str(tmp_path / "src"), 4, "shard_file", reverse=True)
    watched = str(tmp_path / "watched")
    stage(files, watched)
    n = prepared_size(spark, sf001)
    got = stream_jobs.shard_ingest_stream(spark, watched, n, str(tmp_path / "state"), max_files_per_trigger=1)
    cols = ["model", "dim", "n_files", "n_vector_rows", "n_covered", "n_multi", "n_missing", "n_beyond",
            "n_invalid_files"]
    assert_same(got.read(spark).select(*cols), Rows(S.coverage_by_variant(sv, n).select(*cols)))


def test_embed_stream_positions_continue_across_batches_and_restart(spark, sf001, tmp_path):
    corpus = tables.corpus(spark, sf001)
    files = split_into_files(corpus, str(tmp_path / "src"), 3, "row_pos")
    watched = str(tmp_path / "watched")
    state = str(tmp_path / "state")
    stage(files[:1], watched)
    stream_jobs.embed_stream(spark, watched, state, dim=8, max_files_per_trigger=1)
    stage(files[1:], watched)
    out = stream_jobs.embed_stream(spark, watched, state, dim=8, max_files_per_trigger=1)
    got = out.select("position", "chunk_start", "model", "dim", "embedding")
    rows, _ = embed_jobs.prepared(spark, sf001)
    planned = embed_jobs.plan(rows, [("te-large", 8)], 0, 1 << 62, 50)
    from vectorloom.functions.standin import stand_in_vector_col
    want = planned.select("position", "chunk_start", "model", "dim",
                          stand_in_vector_col(F.col("model"), 8, F.col("input")).alias("embedding"))
    assert_same(got, Rows(want))


def test_embed_stream_goes_on_past_a_refused_chunk(spark, tmp_path):
    # Made-up corpus in two files of 130 and 100 rows; the model always refuses the chunk at 50.
    schema = "row_pos bigint, _id string, title string, text string"
    files = []
    for i, (low, high) in enumerate([(0, 130), (130, 230)]):
        files.append(str(tmp_path / f"part{i}"))
        spark.createDataFrame([(p, f"id{p}", "t", f"text {p}") for p in range(low, high)], schema).coalesce(1).write.parquet(files[-1])
    watched, state, log = str(tmp_path / "watched"), str(tmp_path / "state"), str(tmp_path / "calls")
    model = LoggedModel(log, fail=lambda start, attempt: start == 50)
    stage(files[:1], watched)
    first = stream_jobs.embed_stream(spark, watched, state, dim=4, embedder=model)
    assert sorted(r.position for r in first.collect()) == [*range(50), *range(100, 130)]
    assert calls(log) == 2 + 3
    stage(files[1:], watched)
    rows = stream_jobs.embed_stream(spark, watched, state, dim=4, embedder=model).collect()
    assert sorted(r.position for r in rows) == [*range(50), *range(100, 230)]
    assert all(r.chunk_start == r.position // 50 * 50 for r in rows)
    # The second file's chunks alone: 130-149, 150-199 and 200-229.
    assert calls(log) == 2 + 3 + 3


def test_rows_refused_by_the_stream_are_embedded_later(spark, tmp_path):
    # Made-up corpus of 130 and 100 rows; the model refuses the chunks at 50 and 100 while the stream runs.
    schema, files = "row_pos bigint, _id string, title string, text string", []
    for i, (low, high) in enumerate([(0, 130), (130, 230)]):
        files.append(str(tmp_path / f"part{i}"))
        spark.createDataFrame([(p, f"id{p}", "t", f"text {p}") for p in range(low, high)], schema).coalesce(1).write.parquet(files[-1])
    watched, state = str(tmp_path / "watched"), str(tmp_path / "state")
    failing = LoggedModel(str(tmp_path / "stream"), fail=lambda start, attempt: 50 <= start < 150)
    for i in range(2):
        stage(files[i:i + 1], watched)
        stream_jobs.embed_stream(spark, watched, state, dim=4, embedder=failing)
    late = stream_jobs.retry_refused(spark, state, LoggedModel(str(tmp_path / "retry")))
    # The batches cut the chunk at 100 in two.
    assert sorted((r.chunk_start, r.rows, r.success) for r in late.collect()) == [(50, 50, True), (100, 30, True), (130, 20, True)]
    assert calls(str(tmp_path / "retry")) == 3
    assert sorted(r.position for r in embed_jobs.read_store(spark, state, "vectors").collect()) == list(range(230))
    assert embed_jobs.read_reports(spark, state, "vectors").count() == 1
    stream_jobs.retry_refused(spark, state, LoggedModel(str(tmp_path / "again")))
    assert calls(str(tmp_path / "again")) == 0
