"""Corpus preparation: null drop, dense positions, model input, row ranges and chunk plans.

A position is the 0-based rank of a row among the corpus rows with no null in ``_id``,
``title`` or ``text``, in ``row_pos`` order. It is the only link between a text and its vector,
so every embed, audit and assembly step derives it the same way, from :func:`prepare`.
Empty strings and words such as ``"NA"`` are values, never nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.functions.text import BLANK_PATTERN, PLACEHOLDERS, char_length, model_input
from vectorloom.operators.numbering import number_by_long

CORPUS_COLUMNS = ["_id", "title", "text"]


def no_null(df: DataFrame) -> DataFrame:
    """Rows with a value in every one of ``_id``, ``title`` and ``text``."""
    return df.filter(F.col("_id").isNotNull() & F.col("title").isNotNull() & F.col("text").isNotNull())


def drop_null_rows(corpus: DataFrame) -> DataFrame:
    """The corpus rows with no null in ``_id``, ``title`` or ``text``, unchanged."""
    return no_null(corpus.select("row_pos", *CORPUS_COLUMNS))


def prepare(corpus: DataFrame, limit: int | None = None) -> tuple[DataFrame, int]:
    """Take the ``limit`` rows with the smallest ``row_pos``, drop rows with a null, number them.

    The limit comes before the null drop, so fewer than ``limit`` rows may remain; positions
    count the survivors. Returns ``(position, row_pos, _id, title, text)`` and the row count.
    """
    rows = corpus.select("row_pos", *CORPUS_COLUMNS)
    if limit is not None and limit < rows.count():
        ranked, _ = number_by_long(rows, "row_pos", "_source_rank")
        rows = ranked.filter(F.col("_source_rank") < F.lit(limit)).drop("_source_rank")
    numbered, total = number_by_long(no_null(rows), "row_pos", "position")
    return numbered.select("position", "row_pos", *CORPUS_COLUMNS), total


def positions(corpus: DataFrame) -> DataFrame:
    """``(row_pos, position)`` for every non-null corpus row."""
    prepared, _ = prepare(corpus)
    return prepared.select("row_pos", "position")


def profile(corpus: DataFrame) -> DataFrame:
    """Per column among ``_id``, ``title``, ``text``: nulls, empties, blanks, placeholders,
    line breaks and the longest value, in one scan."""
    aggs = []
    for c in CORPUS_COLUMNS:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__n_null"),
            F.count_if(col == F.lit("")).alias(f"{c}__n_empty"),
            F.count_if(col.rlike(BLANK_PATTERN)).alias(f"{c}__n_blank"),
            F.count_if(col.isin(PLACEHOLDERS)).alias(f"{c}__n_placeholder"),
            F.count_if(F.instr(col, "\n") > 0).alias(f"{c}__n_line_feed"),
            F.count_if(F.instr(col, "\r") > 0).alias(f"{c}__n_carriage_return"),
            F.max(char_length(col)).alias(f"{c}__max_chars"),
        ]
    wide = corpus.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    fields = ["n_null", "n_empty", "n_blank", "n_placeholder", "n_line_feed", "n_carriage_return",
              "max_chars"]
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("n_rows").alias("n_rows"),
                 *[F.col(f"{c}__{f}").alias(f) for f in fields])
        for c in CORPUS_COLUMNS])
    return (wide.select(F.inline(per_column))
                .select("column", "n_rows", *[F.col(f).cast("bigint") for f in fields[:-1]],
                        F.col("max_chars").cast("int")))


def duplicate_ids(corpus: DataFrame) -> DataFrame:
    """``_id`` values held by two or more rows; ``conflicting`` when their contents differ.

    Exact repeats collapse in a first aggregate on the whole row, so a hot ``_id`` reaches the
    second aggregate as one row per distinct content, after map-side combining.
    """
    contents = (corpus.filter(F.col("_id").isNotNull())
                      .groupBy("_id", "title", "text")
                      .agg(F.count(F.lit(1)).alias("n"), F.min("row_pos").alias("first_pos")))
    return (contents.groupBy("_id")
                    .agg(F.sum("n").cast("bigint").alias("n_rows"),
                         F.count(F.lit(1)).alias("n_contents"),
                         F.min("first_pos").alias("first_row_pos"))
                    .filter(F.col("n_rows") >= 2)
                    .withColumn("conflicting", F.col("n_contents") > 1)
                    .select("_id", "n_rows", "n_contents", "first_row_pos", "conflicting"))


def with_model_input(prepared: DataFrame, null_text: str = "nan") -> DataFrame:
    return prepared.withColumn("input", model_input(F.col("title"), F.col("text"), null_text))


def title_passage_counts(prepared: DataFrame, total: int) -> DataFrame:
    """Passages, characters and position span per exact title, with its share of all rows."""
    return (prepared.groupBy("title")
                    .agg(F.count(F.lit(1)).alias("n_passages"),
                         F.sum(char_length(F.col("text"))).cast("bigint").alias("n_chars"),
                         F.min("position").alias("first_position"),
                         F.max("position").alias("last_position"))
                    .withColumn("share", F.col("n_passages") / F.lit(float(max(total, 1))))
                    .select("title", "n_passages", "n_chars", "first_position", "last_position", "share"))


def input_dedup(prepared: DataFrame) -> DataFrame:
    """One row per distinct model input: its md5, row count, first position and length.

    Rows are grouped by the input's md5 rather than the input itself, so the shuffle carries
    16-byte keys instead of whole passages; map-side combining absorbs a hot input.
    """
    return (with_model_input(prepared)
            .select("position", F.md5(F.col("input")).alias("input_md5"),
                    char_length(F.col("input")).alias("n_chars"))
            .groupBy("input_md5")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("position").alias("first_position"),
                 F.max("n_chars").cast("int").alias("n_chars"))
            .select("input_md5", "n_rows", "first_position", "n_chars"))


def range_bounds(skip: int, nrows: int, chunk: int, align: bool) -> tuple[int, int]:
    """The ``[lo, hi)`` position range of a run; ``align`` starts at the next whole chunk."""
    lo = -(-skip // chunk) * chunk if align else skip
    return lo, skip + nrows


def select_range(prepared: DataFrame, skip: int = 0, nrows: int = 10_000, chunk: int = 50,
                 align: bool = False) -> DataFrame:
    """Prepared rows with ``lo <= position < hi``; positions past the corpus do not exist."""
    lo, hi = range_bounds(skip, nrows, chunk, align)
    return prepared.filter((F.col("position") >= F.lit(lo)) & (F.col("position") < F.lit(hi)))


def chunk_start(position_col: str, chunk: int):
    return (F.col(position_col) - F.col(position_col) % F.lit(chunk)).cast("bigint")


def chunk_plan(selected: DataFrame, chunk: int = 50) -> DataFrame:
    """One row per chunk holding a selected position: start, rows, first and last position."""
    return (selected.withColumn("chunk_start", chunk_start("position", chunk))
                    .groupBy("chunk_start")
                    .agg(F.count(F.lit(1)).alias("rows"), F.min("position").alias("first_position"),
                         F.max("position").alias("last_position")))


def chunk_input_sizes(selected: DataFrame, chunk: int = 50, limit: int = 16_000) -> DataFrame:
    """Per planned chunk: rows, total and longest input length, inputs over ``limit``, distinct inputs."""
    sized = (with_model_input(selected)
             .withColumn("chunk_start", chunk_start("position", chunk))
             .withColumn("n", char_length(F.col("input"))))
    return (sized.groupBy("chunk_start")
                 .agg(F.count(F.lit(1)).alias("rows"), F.sum("n").cast("bigint").alias("total_chars"),
                      F.max("n").cast("int").alias("max_chars"),
                      F.count_if(F.col("n") > F.lit(limit)).alias("n_over_limit"),
                      F.count_distinct(F.md5(F.col("input"))).alias("n_distinct_inputs")))


def approx_distinct_inputs(prepared: DataFrame, lg_config_k: int = 14, exact_rows: int = 100) -> DataFrame:
    """Estimated distinct model inputs per title, from a mergeable HLL sketch per title.

    The relative error is about 1.04 / 2**(lg_config_k/2); sketches merge map-side, so a hot title
    costs one sketch per partition. Titles with at most ``exact_rows`` rows are counted exactly.
    """
    inputs = with_model_input(prepared).select("title", F.md5(F.col("input")).alias("digest"))
    sketched = inputs.groupBy("title").agg(F.count(F.lit(1)).alias("n"),
                                           F.hll_sketch_estimate(F.hll_sketch_agg("digest", lg_config_k)).alias("estimate"))
    small = sketched.filter(F.col("n") <= F.lit(exact_rows)).select("title")
    exact = inputs.join(small, "title", "left_semi").groupBy("title").agg(F.count_distinct("digest").alias("exact"))
    return (sketched.join(exact, "title", "left")
                    .select("title", F.coalesce("exact", "estimate").cast("bigint").alias("approx_distinct")))
