"""Deduplicate values that differ only in case, whitespace or typos, so that each is categorized once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from labelmill.functions.text import extract_numbers, text_form
from labelmill.operators.components import connected_components
from labelmill.operators.frames import repartition_if_small
from labelmill.operators.joins import lookup_join, materialize_with_size
from labelmill.workspace import materialize

# Any odd number has an inverse modulo 2**64; this one is 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_DELETION_TYPE = pa.struct(
    {"hash": pa.int64(), "first": pa.int64(), "last": pa.int64()}
)


def most_frequent(text_column: str, weight_column: str = "n_rows") -> Column:
    """Return an aggregate that selects the group's highest-weighted text, breaking ties by code point order."""
    return F.min(
        F.struct(
            (-F.col(weight_column)).alias("rank"), F.col(text_column).alias("text")
        )
    ).text


def group_case_variants(value_counts: DataFrame) -> DataFrame:
    """Add the most frequent case or whitespace variant and the group totals to each ``count_column_values`` row."""
    normalized = materialize(value_counts.withColumn("form", text_form("raw_value")))
    groups = normalized.groupBy("form").agg(
        most_frequent("raw_value").alias("canonical_value"),
        F.count("*").alias("n_variants"),
        F.sum("n_rows").alias("group_rows"),
    )
    return lookup_join(normalized, groups, ["form"], "inner").drop("form")


def count_normalized_forms(value_counts: DataFrame) -> DataFrame:
    """Sum ``n_rows`` of ``count_column_values`` per lowercase, single-spaced ``form``; materialize with an ``id``."""
    forms = value_counts.groupBy(text_form("raw_value").alias("form")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    return materialize(forms.withColumn("id", F.monotonically_increasing_id()))


def find_single_edit_pairs(forms: DataFrame) -> DataFrame:
    """Return all pairs from ``count_normalized_forms`` with equal numbers that are one insertion or substitution apart.

    Two such forms become equal after deleting the same position from both, or one position from the longer. Each form
    is therefore hashed in full and with each position deleted, then self-joined on the hash. However many forms share
    a prefix or suffix, the cost scales with text length and the number of pairs, not quadratically with the number of
    forms. A final string comparison rules out hash collisions.
    """
    join_keys = (
        repartition_if_small(forms)
        .select(
            "id",
            F.xxhash64(extract_numbers("form")).alias("numbers"),
            _compute_deletion_hashes("form").alias("deletions"),
        )
        .select("id", "numbers", F.inline_outer("deletions"))
        .select(F.xxhash64("numbers", "hash").alias("key"), "id", "first", "last")
    )
    a, b = (
        join_keys.toDF("key", f"id_{side}", f"place_{side}", f"last_{side}")
        for side in "ab"
    )
    positions_overlap = F.greatest("place_a", "place_b") <= F.least("last_a", "last_b")
    is_substitution = positions_overlap & (F.col("id_a") < F.col("id_b"))
    is_insertion = (F.col("place_b") == 0) & (F.col("id_a") != F.col("id_b"))
    # Force a sort-merge join to prevent a broadcast: Spark's size estimate ignores that each form has many keys.
    joined = a.join(b.hint("merge"), "key").where(is_substitution | is_insertion)
    candidates = materialize(joined.select("id_a", "place_a", "id_b", "place_b"))

    def delete_char(side: str) -> Column:
        form = F.col(f"form_{side}")
        position = F.col(f"place_{side}")
        return F.when(position == 0, form).otherwise(
            F.overlay(form, F.lit(""), position, 1)
        )

    form_lookup = materialize_with_size(forms.select("id", "form"))
    pairs = lookup_join(
        candidates, form_lookup.renamed("id_a", "form_a"), ["id_a"], "inner"
    )
    pairs = lookup_join(
        pairs,
        form_lookup.renamed("id_b", "form_b"),
        ["id_b"],
        "inner",
        key_source=candidates,
    )
    verified = pairs.where(
        (delete_char("a") == delete_char("b"))
        & (extract_numbers("form_a") == extract_numbers("form_b"))
    )
    return verified.select("id_a", "id_b", "form_a", "form_b").distinct()


def cluster_forms(forms: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cluster ``count_normalized_forms`` rows linked by ``pairs``; add each cluster's most frequent form and size."""
    components = connected_components(pairs.select("id_a", "id_b")).toDF(
        "id", "component"
    )
    members = materialize(forms.join(components, "id", "left"))
    linked = members.where(F.col("component").isNotNull())
    clusters = linked.groupBy("component").agg(
        most_frequent("form").alias("canonical_form"),
        F.count("*").alias("cluster_forms"),
    )
    singletons = members.where(F.col("component").isNull()).withColumns(
        {"canonical_form": F.col("form"), "cluster_forms": F.lit(1)}
    )
    return (
        lookup_join(linked, clusters, ["component"], "inner")
        .unionByName(singletons)
        .drop("id", "component")
    )


@F.arrow_udf(from_arrow_type(pa.list_(_DELETION_TYPE)))
def _compute_deletion_hashes(forms: pa.Array) -> pa.Array:
    """Return the ``hash`` of every single code point deletion of each form, with the full form's hash at position 0.

    Every deletion within a run of identical code points gives the same string, so a run yields one entry with its
    1-based ``first`` and ``last`` positions. A polynomial hash derives all entries from one prefix sum, whereas
    Spark's built-in hashes would rescan the string for each entry, which is quadratic in its length.
    """
    entries = [_hash_form_deletions(form) for form in forms.to_pylist()]
    offsets = np.cumsum([0, *(entry.shape[1] for entry in entries)])
    columns = np.hstack([np.empty((3, 0), np.int64), *entries])
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(columns), fields=list(_DELETION_TYPE))
    )


def _hash_form_deletions(form: str) -> np.ndarray:
    # The leading 0 is a sentinel for the run at position 0: it adds nothing to the sum and equals no other code.
    codes = np.zeros(len(form) + 1, np.uint64)
    codes[1:] = np.frombuffer(form.encode("utf-32-le"), np.uint32) + 1
    terms = codes * np.full(len(codes), _HASH_BASE, np.uint64).cumprod()
    prefix_sums = terms.cumsum()
    hashes = (
        prefix_sums
        - terms
        + (prefix_sums[-1:] - prefix_sums) * np.uint64(_HASH_BASE_INVERSE)
    )
    hashes[0] = prefix_sums[-1]
    run_ends = np.append(np.flatnonzero(codes[1:] != codes[:-1]), len(form))
    return np.array(
        [hashes[run_ends].view(np.int64), np.append(0, run_ends[:-1] + 1), run_ends]
    )
