"""The shard store: vectors left by embed runs, audited and merged by file name and position.

Every row of ``shard_vectors`` is one vector row of one file. The file name carries the
variant (model, dimension), the first position and the row count, so row ``r`` of a file holds
position ``start + r``. A *valid* file is a finished (non-``.tmp``) shard holding exactly the
named number of rows, all of the named length. File-level facts are computed by one aggregate
per file (map-side combined), and position-level facts by aggregates keyed by
(model, dim, position), so no step gathers a variant or a hot file into one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.functions import names
from vectorloom.operators.corpus import with_model_input
from vectorloom.session import cut
from vectorloom.functions.vectors import float_key, has_nan, has_non_finite, has_null, is_zero, length, norm, vectors_equal

# Positions per block when overlapping files are matched.
OVERLAP_BLOCK = 4096
# Positions per block when the ranges of files are swept for gaps.
GAP_BLOCK = 1 << 20


def shard_rows(sv: DataFrame, include_tmp: bool = False) -> DataFrame:
    """Vector rows of shard-named files with parsed name fields and ``position``."""
    p = F.col("shard_file")
    rows = sv.filter(names.is_shard(p) if include_tmp else names.is_final_shard(p))
    return (names.with_shard_fields(rows)
            .withColumn("position", F.col("chunk_start") + F.col("row_in_shard").cast("bigint")))


def scan_flatten(sv: DataFrame) -> DataFrame:
    """One row per vector row of every finished shard file, nothing deduplicated or checked."""
    return shard_rows(sv).select("shard_file", "model", "dim", "chunk_start", "position", "embedding")


def file_stats(sv: DataFrame, include_tmp: bool = False) -> DataFrame:
    """Per shard file: parsed name, rows found, row index range, vector lengths and validity.

    The aggregate is keyed by the file name alone (the name fields are functions of it and
    are parsed again after aggregating), so the shuffle carries one key per partial row.
    """
    p = F.col("shard_file")
    rows = sv.filter(names.is_shard(p) if include_tmp else names.is_final_shard(p))
    length_col = F.col("vec_len") if "vec_len" in sv.columns else length(F.col("embedding"))
    stats = (rows.withColumn("_len", length_col).withColumn("_dim", names.shard_dim(p))
                 .groupBy("shard_file")
                 .agg(F.count(F.lit(1)).alias("n_found"),
                      F.min("row_in_shard").alias("min_row_in_shard"),
                      F.max("row_in_shard").alias("max_row_in_shard"),
                      F.count_if(F.col("_len") != F.col("_dim")).alias("n_bad"),
                      F.min("_len").alias("min_len"),
                      F.max("_len").alias("max_len")))
    stats = names.with_shard_fields(stats)
    valid = (~F.col("is_tmp")) & (F.col("n_found") == F.col("rows_named")) & (F.col("n_bad") == 0)
    return stats.withColumn("valid", valid)


def valid_files(sv: DataFrame) -> DataFrame:
    return file_stats(sv).filter(F.col("valid"))


def valid_rows(sv: DataFrame) -> DataFrame:
    """Vector rows of valid files only.

    Rows that tell ``rows_in_file``, as those read from whole ``.npy`` files, are judged one by one: the vectors
    of such a file have one length.
    """
    if "rows_in_file" in sv.columns:
        return (shard_rows(sv).where((F.col("rows_in_file") == F.col("rows_named")) & (length(F.col("embedding")) == F.col("dim")))
                .drop("rows_in_file"))
    ok = valid_files(sv).select("shard_file")
    return shard_rows(sv).join(ok, "shard_file", "left_semi")


def dimension_check(sv: DataFrame, strict: bool = False) -> DataFrame:
    """Finished shard files holding a vector whose length differs from the named dimension.

    In strict mode the job fails on the first such file instead of reporting them all.
    """
    bad = (file_stats(sv).filter(F.col("n_bad") > 0)
           .select("shard_file", "dim", F.col("n_found").alias("n_vectors"), "n_bad",
                   F.col("min_len").cast("int").alias("min_len"), F.col("max_len").cast("int").alias("max_len")))
    if strict:
        first = bad.orderBy("shard_file").limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(f"{r['shard_file']}: {r['n_bad']} of {r['n_vectors']} vectors are not of "
                             f"length {r['dim']}")
    return bad


def row_count_check(sv: DataFrame) -> DataFrame:
    """Shard files (``.tmp`` included) whose row count or row indices disagree with their name.

    ``(shard_file, row_in_shard)`` never repeats, so indices are exactly 0..n-1 when the
    smallest is 0 and the largest n-1.
    """
    st = file_stats(sv, include_tmp=True)
    off = ((F.col("n_found") != F.col("rows_named")) | (F.col("min_row_in_shard") != 0)
           | (F.col("max_row_in_shard") != F.col("n_found") - 1))
    return st.filter(off).select("shard_file", "is_tmp", "rows_named", "n_found",
                                 F.col("max_row_in_shard").cast("int").alias("max_row_in_shard"))


def missing_shards(sv: DataFrame, n: int, block: int = GAP_BLOCK) -> DataFrame:
    """Maximal runs of positions in ``0..n-1`` that no valid file of a variant covers.

    A sweep over the files' ranges: a gap lies before a file that starts beyond all ends so far. Files are
    swept in blocks of ``block`` positions by their start, and each block is told how far the files of
    earlier blocks reach, by a window over one row per block. There is no row per position.
    """
    variant, in_block = ["model", "dim"], Window.partitionBy("model", "dim", "block").orderBy("start", "end")
    files = (valid_files(sv).select(*variant, F.col("chunk_start").alias("start"), F.least(F.col("chunk_start") + F.col("rows_named"), F.lit(n)).alias("end"))
             .withColumn("block", F.floor(F.col("start") / F.lit(block))))
    # A file of no rows at n closes the last gap.
    ends = files.select(*variant).distinct().select(*variant, F.lit(n).cast("bigint").alias("start"), F.lit(n).cast("bigint").alias("end"))
    ranges = files.where(F.col("start") < n).unionByName(ends.withColumn("block", F.floor(F.col("start") / F.lit(block))))
    earlier = Window.partitionBy(*variant).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    reached = (ranges.groupBy(*variant, "block").agg(F.max("end").alias("reach"))
               .withColumn("before", F.coalesce(F.max("reach").over(earlier), F.lit(0))).drop("reach"))
    inside = F.max("end").over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    return (ranges.withColumn("inside", inside).join(reached, [*variant, "block"])
            .withColumn("gap_start", F.greatest("before", "inside")).where("start > gap_start")
            .select(*variant, "gap_start", (F.col("start") - 1).alias("gap_end"), (F.col("start") - F.col("gap_start")).alias("gap_rows")))


def coverage_by_variant(sv: DataFrame, n: int) -> DataFrame:
    """Per variant: valid files and rows, covered, multiply held, missing and out-of-range positions."""
    st = file_stats(sv)
    per_file = (st.groupBy("model", "dim")
                  .agg(F.count_if(F.col("valid")).alias("n_files"),
                       F.coalesce(F.sum(F.when(F.col("valid"), F.col("n_found"))), F.lit(0)).cast("bigint")
                       .alias("n_vector_rows"),
                       F.count_if(~F.col("valid")).alias("n_invalid_files")))
    held = (valid_rows(sv).groupBy("model", "dim", "position").agg(F.count(F.lit(1)).alias("n_holders"))
            .groupBy("model", "dim")
            .agg(F.count_if((F.col("position") >= 0) & (F.col("position") < F.lit(n))).alias("n_covered"),
                 F.count_if(F.col("n_holders") >= 2).alias("n_multi"),
                 F.count_if(F.col("position") >= F.lit(n)).alias("n_beyond")))
    return (per_file.join(held, ["model", "dim"], "left")
                    .select("model", "dim", "n_files", "n_vector_rows",
                            F.coalesce("n_covered", F.lit(0)).cast("bigint").alias("n_covered"),
                            F.coalesce("n_multi", F.lit(0)).cast("bigint").alias("n_multi"),
                            (F.lit(n) - F.coalesce("n_covered", F.lit(0))).cast("bigint").alias("n_missing"),
                            F.coalesce("n_beyond", F.lit(0)).cast("bigint").alias("n_beyond"),
                            "n_invalid_files"))


def vector_health(sv: DataFrame) -> DataFrame:
    """Per variant: vectors, zero vectors, vectors with a NaN, wrong lengths and the range of norms."""
    rows = shard_rows(sv)
    v = F.col("embedding")
    clean_norm = F.when(~has_nan(v), norm(v))
    return (rows.groupBy("model", "dim")
                .agg(F.count(F.lit(1)).alias("n_vectors"),
                     F.count_if(is_zero(v)).alias("n_zero"),
                     F.count_if(has_nan(v)).alias("n_nan"),
                     F.count_if(length(v) != F.col("dim")).alias("n_wrong_len"),
                     F.min(clean_norm).alias("min_norm"),
                     F.max(clean_norm).alias("max_norm"),
                     F.avg(clean_norm).alias("mean_norm")))


def temp_leftovers(sv: DataFrame, sf: DataFrame) -> DataFrame:
    """``.npy.tmp`` files seen in the vectors or the listing, their finished file and rows found."""
    stored = sv.groupBy(F.col("shard_file").alias("path")).agg(F.count(F.lit(1)).alias("rows_found"))
    listed = sf.select("path").distinct().withColumn("listed", F.lit(True))
    every = stored.select("path").unionByName(listed.select("path")).distinct()
    tmp = every.filter(F.col("path").endswith(".npy.tmp"))
    final = every.select(F.col("path").alias("final_path"), F.lit(True).alias("final_exists"))
    return (tmp.withColumn("final_path", F.regexp_replace("path", r"\.tmp$", ""))
               .join(final, "final_path", "left")
               .join(stored, "path", "left")
               .join(listed, "path", "left")
               .select(F.col("path").alias("tmp_path"), "final_path",
                       F.coalesce("final_exists", F.lit(False)).alias("final_exists"),
                       F.coalesce("rows_found", F.lit(0)).cast("bigint").alias("rows_found"),
                       F.coalesce("listed", F.lit(False)).alias("listed")))


def overlapping_shards(sv: DataFrame, block: int = OVERLAP_BLOCK) -> DataFrame:
    """Pairs of valid files of one variant whose ranges intersect, and how many vectors differ.

    Files are matched by equi-join on (model, dim, block of ``block`` positions) rather than by
    comparing every pair of a variant; a pair is kept only in the block holding its overlap
    start, so each intersecting pair appears once.
    """
    files = valid_files(sv).select("shard_file", "model", "dim", F.col("chunk_start").alias("s"),
                                   (F.col("chunk_start") + F.col("rows_named")).alias("e"))
    blocks = files.withColumn("blk", F.explode(F.sequence(F.floor(F.col("s") / block),
                                                          F.floor((F.col("e") - 1) / block))))
    a = blocks.select(*[F.col(c).alias(f"a_{c}") for c in blocks.columns])
    b = blocks.select(*[F.col(c).alias(f"b_{c}") for c in blocks.columns])
    pairs = (a.join(b, (F.col("a_model") == F.col("b_model")) & (F.col("a_dim") == F.col("b_dim"))
                    & (F.col("a_blk") == F.col("b_blk")) & (F.col("a_shard_file") < F.col("b_shard_file"))
                    & (F.col("a_s") < F.col("b_e")) & (F.col("b_s") < F.col("a_e")))
              .withColumn("overlap_start", F.greatest("a_s", "b_s"))
              .filter(F.floor(F.col("overlap_start") / block) == F.col("a_blk"))
              .select(F.col("a_model").alias("model"), F.col("a_dim").alias("dim"),
                      F.col("a_shard_file").alias("file_a"), F.col("b_shard_file").alias("file_b"),
                      "overlap_start", (F.least("a_e", "b_e") - F.col("overlap_start")).alias("overlap_rows")))
    rows = valid_rows(sv).select("shard_file", "position", "embedding")
    ra = rows.select(F.col("shard_file").alias("file_a"), "position", F.col("embedding").alias("va"))
    rb = rows.select(F.col("shard_file").alias("file_b"), "position", F.col("embedding").alias("vb"))
    at = pairs.select("file_a", "file_b",
                      F.explode(F.sequence("overlap_start", F.col("overlap_start") + F.col("overlap_rows") - 1))
                      .alias("position"))
    disagree = (at.join(ra, ["file_a", "position"]).join(rb, ["file_b", "position"])
                  .groupBy("file_a", "file_b")
                  .agg(F.count_if(~vectors_equal(F.col("va"), F.col("vb"))).alias("n_disagree")))
    return (pairs.join(disagree, ["file_a", "file_b"], "left")
                 .select("model", "dim", "file_a", "file_b", "overlap_start", "overlap_rows",
                         F.coalesce("n_disagree", F.lit(0)).cast("bigint").alias("n_disagree")))


def write_times(sf: DataFrame) -> DataFrame:
    """Each listed path's write time: its greatest ``modified_at`` over all snapshots."""
    return sf.groupBy(F.col("path").alias("shard_file")).agg(F.max("modified_at").alias("write_time"))


def merge_rows(sv: DataFrame, sf: DataFrame) -> DataFrame:
    """Valid vector rows with their file's write time (null, the oldest, when never listed)."""
    return (valid_rows(sv).join(write_times(sf), "shard_file", "left")
            .select("model", "dim", "position", "shard_file", "embedding", "write_time"))


def merge_latest(rows: DataFrame) -> DataFrame:
    """One vector per (model, dim, position): the latest-written file's, ties by greater file name.

    Merging the output again together with no new rows returns the same rows, so a rerun of the
    merge over the stored table plus new waves is idempotent.
    """
    return (rows.groupBy("model", "dim", "position")
                .agg(F.max_by(F.struct("shard_file", "embedding", "write_time"),
                              F.struct("write_time", "shard_file")).alias("_w"))
                .select("model", "dim", "position", "_w.shard_file", "_w.embedding", "_w.write_time"))


def cleanup(sv: DataFrame, sf: DataFrame) -> DataFrame:
    """Per shard file: whether the merged store still needs it, for how many positions, and its listed size.

    ``partial`` (a ``.tmp`` leftover), ``invalid`` and ``superseded`` files can be deleted without
    changing the merge. Vectors stay out of the comparison of write times.
    """
    held = valid_rows(sv).select("model", "dim", "position", "shard_file").join(write_times(sf), "shard_file", "left")
    live = (held.groupBy("model", "dim", "position")
                .agg(F.max(F.struct("write_time", "shard_file"))["shard_file"].alias("shard_file"))
                .groupBy("shard_file").agg(F.count(F.lit(1)).alias("n_live")))
    sizes = sf.groupBy(F.col("path").alias("shard_file")).agg(F.max_by("size_bytes", "listed_at").alias("size_bytes"))
    status = (F.when(F.col("is_tmp"), F.lit("partial")).when(~F.col("valid"), F.lit("invalid"))
               .when(F.col("n_live").isNull(), F.lit("superseded")).otherwise(F.lit("live")))
    return (file_stats(sv, include_tmp=True).select("shard_file", "is_tmp", "valid")
            .join(live, "shard_file", "left").join(sizes, "shard_file", "left")
            .select("shard_file", status.alias("status"), F.coalesce("n_live", F.lit(0)).cast("bigint").alias("n_live"),
                    "size_bytes"))


def variant_vectors(merged: DataFrame, model: str, dim: int) -> DataFrame:
    """Merged vectors of one variant without NaN or wrong-length vectors, keyed by position."""
    v = F.col("embedding")
    return (merged.filter((F.col("model") == model) & (F.col("dim") == dim))
                  .filter(~has_nan(v) & (length(v) == F.lit(dim)))
                  .select("position", "embedding"))


def assemble_audit(prepared: DataFrame, sv: DataFrame, model: str, dim: int) -> DataFrame:
    """Positions whose text-to-vector link is broken for one variant, with the first issue found."""
    v = F.col("embedding")
    rows = shard_rows(sv).filter((F.col("model") == model) & (F.col("dim") == dim))
    per_pos = (rows.groupBy("position")
                   .agg(F.count(F.lit(1)).alias("n_vectors"),
                        (F.count_distinct(F.when(~has_nan(v), float_key(v))) + F.count_if(has_nan(v)))
                        .alias("n_distinct"),
                        F.max((length(v) != F.lit(dim)).cast("int")).alias("bad_len")))
    text = prepared.select("position").withColumn("has_text", F.lit(True))
    both = text.join(per_pos, "position", "full_outer")
    issue = (F.when(F.col("n_vectors").isNull(), F.lit("no_vector"))
              .when(F.col("has_text").isNull(), F.lit("no_text"))
              .when(F.col("n_distinct") >= 2, F.lit("conflict"))
              .when(F.col("bad_len") == 1, F.lit("bad_length")))
    return (both.withColumn("issue", issue).filter(F.col("issue").isNotNull())
                .select("position", "issue", F.coalesce("n_vectors", F.lit(0)).cast("bigint").alias("n_vectors")))


def variant_rows(sv: DataFrame, model: str, dim: int, n: int) -> DataFrame:
    """Vectors of one variant in valid files, for the positions below ``n``: ``(position, embedding, shard_file)``."""
    return (valid_rows(sv).filter((F.col("model") == model) & (F.col("dim") == dim))
            .filter((F.col("position") >= 0) & (F.col("position") < F.lit(n)))
            .select("position", "embedding", "shard_file"))


def agreed_vectors(rows: DataFrame) -> DataFrame:
    """``(position, embedding)`` where all rows of a position hold one vector, without null, NaN or infinity."""
    v = F.col("embedding")
    return (rows.select("position", float_key(v).alias("_key"), (has_null(v) | has_non_finite(v)).alias("_bad"), "embedding", "shard_file")
                .groupBy("position")
                .agg(F.min("_key").alias("_low"), F.max("_key").alias("_high"), F.bool_or("_bad").alias("_bad"),
                     F.min_by("embedding", "shard_file").alias("embedding"))
                .filter((F.col("_low") == F.col("_high")) & ~F.col("_bad"))
                .select("position", "embedding"))


def good_vectors(sv: DataFrame, model: str, dim: int, n: int) -> DataFrame:
    """``(position, embedding)`` of the positions below ``n`` whose stored vector can be published.

    All valid files of the variant must agree on one vector, without null, NaN or infinity.
    """
    return agreed_vectors(variant_rows(sv, model, dim, n))


def write_good_vectors(sv: DataFrame, model: str, dim: int, n: int) -> DataFrame:
    """``good_vectors`` as a written table, for the store of one run.

    Files of one run rarely overlap. Where no position has two vectors, none is shuffled.
    """
    rows = cut(variant_rows(sv, model, dim, n), "run-vectors")
    found = rows.agg(F.count("position").alias("rows"), F.count_distinct("position").alias("positions")).first()
    if found["rows"] > found["positions"]:
        return cut(agreed_vectors(rows), "good-vectors")
    v = F.col("embedding")
    return rows.where(~(has_null(v) | has_non_finite(v))).select("position", "embedding")


def in_order(text: DataFrame, vectors: DataFrame) -> DataFrame:
    """Text rows with their vectors, sorted by ``position`` within and across partitions.

    Positions are unique on both sides, and ``text`` has no nulls. Both sides are dealt by position together, so
    each is shuffled once, where a join and a sort would shuffle both twice.
    """
    both = (text.withColumn("_text", F.lit(True)).unionByName(vectors.select("position", "embedding"), allowMissingColumns=True)
            .repartitionByRange("position"))
    columns = [c for c in text.columns if c != "position"]
    return (both.groupBy("position").agg(*[F.first(c, ignorenulls=True).alias(c) for c in [*columns, "_text", "embedding"]])
            .where("_text and embedding is not null").select("position", *columns, "embedding").sortWithinPartitions("position"))


def check_complete(vectors: DataFrame, dim: int, n: int) -> None:
    """Fail unless there is one vector of length ``dim`` for each of the positions ``0..n-1``."""
    found = vectors.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("position").alias("covered"),
                        F.count_if(length(F.col("embedding")) != F.lit(dim)).alias("bad")).first()
    if found["covered"] != n or found["rows"] != n or found["bad"]:
        raise ValueError(f"{n - found['covered']} of {n} positions have no good vector and {found['bad']} vectors are not "
                         f"{dim} long; nothing is published")


# Rows of the distance tile when the largest pairwise distance of one input's vectors is taken.
PAIR_TILE = 1024


def _max_pair_distance(pdf: pd.DataFrame) -> pd.DataFrame:
    """Largest cosine distance between two distinct vectors of one input, in row tiles of the matrix."""
    m = np.asarray([np.asarray(v, dtype=np.float64) for v in pdf["embedding"]])
    norms = np.sqrt(np.einsum("ij,ij->i", m, m))
    best = None
    for s in range(0, len(m) - 1, PAIR_TILE):
        a, na = m[s:s + PAIR_TILE], norms[s:s + PAIR_TILE]
        b, nb = m[s + 1:], norms[s + 1:]
        denom = na[:, None] * nb[None, :]
        with np.errstate(divide="ignore", invalid="ignore"):
            d = 1.0 - (a @ b.T) / denom
        d = np.where(denom == 0.0, 1.0, np.clip(d, 0.0, 2.0))
        upper = np.arange(len(a))[:, None] <= np.arange(len(b))[None, :]
        if upper.any():
            tile_max = float(d[upper].max())
            best = tile_max if best is None else max(best, tile_max)
    first = pdf.iloc[0]
    return pd.DataFrame({"model": [first["model"]], "dim": [first["dim"]], "input_md5": [first["input_md5"]],
                         "max_distance": [best]})


def same_input_vector_mismatch(prepared: DataFrame, sv: DataFrame) -> DataFrame:
    """Model inputs that received two or more distinct vectors within one variant.

    Vectors are first deduplicated per (variant, input); only the distinct vectors of mismatching
    inputs reach the pairwise distance step, one small group per input.
    """
    inputs = with_model_input(prepared).select("position", F.md5(F.col("input")).alias("input_md5"))
    rows = valid_rows(sv).select("model", "dim", "position", "embedding").join(inputs, "position")
    v = F.col("embedding")
    per_input = (rows.groupBy("model", "dim", "input_md5")
                     .agg(F.count_distinct("position").alias("n_positions"),
                          (F.count_distinct(F.when(~has_nan(v), float_key(v))) + F.count_if(has_nan(v)))
                          .alias("n_distinct_vectors")))
    mismatched = per_input.filter(F.col("n_distinct_vectors") >= 2)
    distinct_vecs = (rows.filter(~has_nan(v))
                         .join(mismatched.select("model", "dim", "input_md5"), ["model", "dim", "input_md5"],
                               "left_semi")
                         .select("model", "dim", "input_md5", float_key(v).alias("embedding"))
                         .distinct())
    dist = distinct_vecs.groupBy("model", "dim", "input_md5").applyInPandas(
        _max_pair_distance, "model string, dim int, input_md5 string, max_distance double")
    return (mismatched.join(dist, ["model", "dim", "input_md5"], "left")
                      .select("model", "dim", "input_md5", "n_positions", "n_distinct_vectors", "max_distance"))

