"""Remove boilerplate lines shared by many sites, such as menus, footers, licences and syndicated passages.

Lines are classified by their distinct site count, so repetition within a single site never causes removal.
Texts are split on line feeds, and lines are compared by a 64-bit hash after trimming ASCII whitespace.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.errors import require_at_least
from labelmill.functions.binding import evaluate_once
from labelmill.llm.batches import concat_ranges, with_arrow_columns
from labelmill.llm.documents import (
    text_or_empty,
    recount_chars,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from labelmill.operators.joins import (
    Measured,
    lookup_join,
    salted_join,
    materialize_with_size,
)
from labelmill.workspace import materialize

#: An estimate within this many standard errors of the threshold is replaced by an exact count.
HLL_MARGIN_STANDARD_ERRORS = 5

_WHITE_SPACE = " \t\v\f\r"


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 5,
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, and add ``n_lines`` and ``n_removed_lines``.

    With ``keep_first``, each line is kept in the document with the smallest ``doc_id`` that contains it, preserving
    one copy of a widely duplicated article. Blank lines are always kept. Null texts stay null and, like empty texts,
    have zero lines. A text becomes empty if all its lines are removed. Rows with a null site count as one site, and a
    null ``doc_id`` is never treated as the first. Duplicate rows do not increase the site count and produce identical
    results. ``n_chars`` is recomputed if present.
    """
    occurrences = materialize(extract_line_occurrences(docs, site))
    boilerplate = materialize_with_size(
        find_boilerplate_lines(occurrences, min_sites, sketch_bits).drop(
            "n_sites", "is_exact"
        )
    )
    if not keep_first:
        boilerplate = boilerplate.part(
            lambda df: df.withColumn("first_doc_id", F.lit(None).cast("long"))
        )
    positions_col = unique_column_name(docs, "_places")
    if boilerplate.fits_broadcast:
        marked = _mark_by_broadcast(docs, boilerplate, positions_col)
    else:
        marked = _mark_by_join(docs, occurrences, boilerplate, positions_col)
    cleaned = with_struct_fields(
        marked,
        _remove_lines_at(F.coalesce(positions_col, F.array().cast("array<int>"))),
    )
    return recount_chars(cleaned.drop(positions_col))


def extract_line_occurrences(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return one row per non-blank line: ``row`` (row key), ``site_hash``, ``place`` (line index) and ``line_hash``."""
    keyed_docs = docs.select(
        row_key().alias("row"), F.xxhash64(site).alias("site_hash"), "text"
    )
    lines = keyed_docs.select(
        "row", "site_hash", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    trimmed = _trim_line(F.col("line"))
    return lines.filter(trimmed != "").select(
        "row", "site_hash", "place", F.xxhash64(trimmed).alias("line_hash")
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return ``line_hash``, ``n_sites``, ``is_exact`` and ``first_doc_id`` for lines on at least ``min_sites`` sites.

    Each task pre-aggregates a line, however frequent, into one HyperLogLog sketch of at most 2 ** ``sketch_bits``
    registers, and the sketches are then merged. Exact site counts are computed only for estimates near the threshold.
    """
    require_at_least(2, min_sites=min_sites)
    margin = 1 + min_sites * HLL_MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(
        2**sketch_bits
    )
    estimates = occurrences.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site_hash", sketch_bits)).alias(
            "estimate"
        ),
        F.min("row.doc_id").alias("first_doc_id"),
    )
    candidates = materialize_with_size(
        estimates.filter(F.col("estimate") >= min_sites - margin)
    )
    borderline = candidates.part(
        lambda df: df.filter(F.col("estimate") <= min_sites + margin).select(
            "line_hash"
        )
    )
    borderline_groups = lookup_join(
        occurrences, borderline, ["line_hash"], "semi"
    ).groupBy("line_hash")
    return (
        candidates.rows.join(
            borderline_groups.agg(F.count_distinct("site_hash").alias("counted")),
            "line_hash",
            "left",
        )
        .select(
            "line_hash",
            F.coalesce("counted", "estimate").alias("n_sites"),
            F.col("counted").isNotNull().alias("is_exact"),
            "first_doc_id",
        )
        .filter(F.col("n_sites") >= min_sites)
    )


def _mark_by_broadcast(
    docs: DataFrame, boilerplate: Measured, output_col: str
) -> DataFrame:
    """Add the positions of the lines to remove, broadcasting their sorted hashes to avoid shuffling the texts."""
    lookup = docs.sparkSession.sparkContext.broadcast(
        boilerplate.rows.toArrow().sort_by("line_hash").combine_chunks()
    )
    line_hashes = F.transform(
        F.split(text_or_empty("text"), "\n"), lambda line: F.xxhash64(_trim_line(line))
    )

    def find_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        boilerplate_hashes = lookup.value["line_hash"].to_numpy()
        first_ids = lookup.value["first_doc_id"]
        for batch in batches:
            hashes = batch["hashes"].flatten().to_numpy()
            counts = batch["hashes"].value_lengths().to_numpy()
            row_idx = np.repeat(np.arange(len(batch)), counts)
            lookup_idx = np.searchsorted(boilerplate_hashes, hashes)
            hits = np.flatnonzero(
                np.searchsorted(boilerplate_hashes, hashes, "right") > lookup_idx
            )
            is_first = pc.equal(
                first_ids.take(lookup_idx[hits]), batch["doc_id"].take(row_idx[hits])
            ).fill_null(False)
            hits = hits[~np.asarray(is_first, bool)]
            offsets = np.searchsorted(row_idx[hits], np.arange(len(batch) + 1))
            yield {
                output_col: pa.ListArray.from_arrays(
                    offsets, concat_ranges(np.zeros_like(counts), counts)[hits]
                )
            }

    input_cols = [
        F.col("doc_id").cast("long").alias("doc_id"),
        line_hashes.alias("hashes"),
    ]
    return with_arrow_columns(
        docs, input_cols, find_positions, f"{output_col} array<int>"
    )


def _mark_by_join(
    docs: DataFrame, occurrences: DataFrame, boilerplate: Measured, output_col: str
) -> DataFrame:
    """Add the positions of the lines to remove via a join. Scales to any line count but shuffles the texts once."""
    join_key = unique_column_name(docs, "_row")
    matches = lookup_join(occurrences, boilerplate, ["line_hash"], "inner")
    lines_to_remove = matches.filter(
        F.coalesce(F.col("row.doc_id") != F.col("first_doc_id"), F.lit(True))
    )
    removals = lines_to_remove.groupBy(F.col("row").alias(join_key)).agg(
        F.collect_set("place").alias(output_col)
    )
    return salted_join(
        docs.withColumn(join_key, row_key()), removals, [join_key], "left"
    ).drop(join_key)


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE_SPACE))


def _remove_lines_at(positions: Column) -> Column:
    def build_result(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        cleaned_text = F.array_join(
            F.transform(retained_positions, lambda pos: lines[pos]), "\n"
        )
        return F.struct(
            F.when(F.size(positions) > 0, cleaned_text)
            .otherwise(F.col("text"))
            .alias("text"),
            F.when(F.col("text") != "", F.size(lines))
            .otherwise(0)
            .cast("long")
            .alias("n_lines"),
            F.size(positions).cast("long").alias("n_removed_lines"),
        )

    return evaluate_once(F.split(text_or_empty("text"), "\n"), build_result)
