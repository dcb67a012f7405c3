"""Set similarity join that matches each new value to its most similar known value without comparing all pairs.

Values are compared by the Jaccard similarity of their distinct lowercase words. A match requires a similarity of at
least 4/5 and the same numbers in both values. At most a fifth of a value's words can therefore be missing from its
match, a bound that both candidate generation strategies rely on:

* Short values enumerate every subset of their words that could be the intersection. Known values are reduced to the
  best one per subset before the join, so a subset shared by thousands of values still yields one candidate.
* Long values have too many subsets, but they also contain rare words. Two similar values must share one of their
  rarest words (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). No word is rare in a small vocabulary, so they
  must also share a MinHash band. Values with the same suffix from that word on are deduplicated first, which avoids
  pairwise comparison of thousands of values that follow one template. Every reported similarity is exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.text import extract_numbers, extract_lowercase_words
from labelmill.operators.frames import repartition_if_small
from labelmill.operators.joins import lookup_join, salted_join
from labelmill.operators.ordering import get_latest_per_key
from labelmill.workspace import materialize, materialize_with_metrics

MIN_SIMILARITY = 0.8

# Up to this word count, a match omits at most two words, giving at most 106 subsets.
_MAX_SHORT_WORDS = 14
# Minimum word count needed to match a value longer than _MAX_SHORT_WORDS.
_MIN_LONG_WORDS = 12
# At the minimum similarity, the probability that two values share no LSH band is below 1 in 100,000.
_BANDS, _BAND_ROWS = 64, 8


def label_by_nearest_match(values: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the nearest ``matched_value``, its similarity and labels for each distinct value not in ``mappings``."""
    is_long = F.array_size("words") >= _MIN_LONG_WORDS
    word_sets, metrics = materialize_with_metrics(
        values.join(mappings, "raw_value", "full").select(
            F.monotonically_increasing_id().alias("id"),
            "raw_value",
            "labels",
            F.col("labels").isNotNull().alias("is_known"),
            F.array_distinct(extract_lowercase_words("raw_value")).alias("words"),
            extract_numbers("raw_value").alias("numbers"),
        ),
        long_known=F.count_if(is_long & F.col("is_known")),
        long_new=F.count_if(is_long & ~F.col("is_known")),
    )
    candidates = _match_by_subsets(
        repartition_if_small(word_sets).filter(
            F.array_size("words").between(1, _MAX_SHORT_WORDS)
        )
    )
    if metrics["long_known"] and metrics["long_new"]:
        candidates = candidates.union(_match_by_rare_words(word_sets.filter(is_long)))
    candidates = materialize(candidates.distinct())

    new_values = word_sets.filter(~F.col("is_known")).select(
        "id", "raw_value", "words", "numbers"
    )
    known_values = word_sets.filter("is_known").withColumnsRenamed(
        {
            "id": "known_id",
            "raw_value": "matched_value",
            "words": "known_words",
            "numbers": "known_numbers",
        }
    )
    scored = (
        lookup_join(
            candidates.join(new_values, "id"),
            known_values,
            ["known_id"],
            "inner",
            key_source=candidates,
        )
        .filter(F.col("numbers") == F.col("known_numbers"))
        .select(
            "raw_value",
            "matched_value",
            _jaccard_similarity(F.array_size("words"), F.array_size("known_words")),
            "labels",
        )
    )
    best_matches = get_latest_per_key(
        scored, ["raw_value"], ["similarity", "matched_value"]
    )
    return best_matches.filter(F.col("similarity") >= MIN_SIMILARITY).select(
        scored.columns
    )


def _jaccard_similarity(size: Column, known_size: Column) -> Column:
    intersection_size = F.array_size(F.array_intersect("words", "known_words"))
    return (intersection_size / (size + known_size - intersection_size)).alias(
        "similarity"
    )


def _max_missing_words(size: Column) -> Column:
    """Return the maximum number of a value's words that can be missing from its match."""
    return F.floor(size / 5).cast("int")


def _match_by_subsets(word_sets: DataFrame) -> DataFrame:
    """Return ``(id, known_id)`` candidates: for each subset of a new value, the shortest known value that shares it.

    A subset is keyed by the XOR of its word hashes, so omitting a word takes one more XOR.
    """
    hashes = F.col("hashes")
    size = F.array_size("hashes")

    def xor_with_later_words(word_hash: Column, offset: Column) -> Column:
        return F.transform(
            F.slice(hashes, offset + 2, size),
            lambda later_hash: later_hash.bitwiseXOR(word_hash),
        )

    omitted_hashes = F.concat(
        F.array(F.lit(0)),
        F.when(_max_missing_words(size) >= 1, hashes).otherwise(F.array()),
        F.when(
            _max_missing_words(size) >= 2,
            F.flatten(F.transform(hashes, xor_with_later_words)),
        ).otherwise(F.array()),
    )
    # Rank by fewest words, breaking ties by text hash. Packing both into a bigint lets Spark aggregate without a sort.
    rank = F.shiftleft(size.cast("bigint"), 56) + F.shiftrightunsigned(
        F.xxhash64("raw_value"), 8
    )
    set_hash = F.aggregate(
        hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    subsets = (
        word_sets.withColumn(
            "hashes", F.transform("words", lambda word: F.xxhash64(word))
        )
        .withColumns(
            {
                "numbers": F.xxhash64("numbers"),
                "whole": set_hash,
                "left_out": omitted_hashes,
                "rank": rank,
            }
        )
        .withColumn("left_out", F.explode_outer("left_out"))
        .withColumn(
            "subset",
            F.xxhash64("numbers", F.col("whole").bitwiseXOR(F.col("left_out"))),
        )
    )
    best_known = (
        subsets.filter("is_known")
        .groupBy("subset")
        .agg(F.min_by("id", "rank").alias("known_id"))
    )
    # Each value explodes into many subsets, so file size does not indicate whether they can be broadcast.
    new_subsets = subsets.filter(~F.col("is_known")).select("id", "subset")
    return salted_join(new_subsets, best_known, ["subset"], "inner").select(
        "id", "known_id"
    )


def _match_by_rare_words(word_sets: DataFrame) -> DataFrame:
    """Return ``(id, known_id)`` candidates: for each suffix of a new value, the known value with the closest suffix."""
    suffixes = materialize(
        _explode_word_suffixes(word_sets).withColumn(
            "tail", F.xxhash64("numbers", "size", "words")
        )
    )
    new_suffixes = suffixes.filter(~F.col("is_known"))
    known_suffixes = (
        suffixes.filter("is_known")
        .groupBy(
            *(F.col(name).alias(f"known_{name}") for name in ("tail", "size", "words"))
        )
        .agg(F.min_by("id", "rank").alias("known_id"), F.min("rank").alias("rank"))
    )
    pairs = materialize(_tails_to_compare(suffixes))
    pairs_with_words = lookup_join(
        pairs,
        new_suffixes.select("tail", "size", "words").distinct(),
        ["tail"],
        "inner",
    )
    score = F.struct(_jaccard_similarity(F.col("size"), F.col("known_size")), "rank")
    best_matches = (
        lookup_join(
            pairs_with_words, known_suffixes, ["known_tail"], "inner", key_source=pairs
        )
        .filter(score.similarity >= MIN_SIMILARITY)
        .groupBy("tail")
        .agg(F.max_by("known_id", score).alias("known_id"))
    )
    return lookup_join(new_suffixes, best_matches, ["tail"], "inner").select(
        "id", "known_id"
    )


def _tails_to_compare(tails: DataFrame) -> DataFrame:
    """Return the ``(tail, known_tail)`` suffix pairs that share their numbers, first word and an LSH band."""
    buckets = F.transform(
        "bands", lambda band: F.xxhash64("numbers", F.get("words", 0), band)
    )
    entries = materialize(
        tails.select("is_known", "tail", F.explode(buckets).alias("bucket")).distinct()
    )
    known_entries = entries.filter("is_known").select(
        "bucket", F.col("tail").alias("known_tail")
    )
    candidates = salted_join(
        entries.filter(~F.col("is_known")), known_entries, ["bucket"], "inner"
    )
    return candidates.select("tail", "known_tail").distinct()


def _compute_lsh_bands(hash_lists: pa.Array) -> pa.Array:
    """Hash the MinHash bands of each list (must be non-empty). Uses NumPy, as Spark would interpret every product."""
    hashes = hash_lists.flatten().to_numpy()
    sizes = hash_lists.value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    bands = np.zeros((len(sizes), _BANDS), np.int64)
    odd_multipliers = (
        np.random.default_rng(0).integers(2**63, size=(_BANDS, _BAND_ROWS)) | 1
    )
    for (band, _), multiplier in np.ndenumerate(odd_multipliers):
        bands[:, band] += np.minimum.reduceat(hashes * multiplier, offsets)
    return pa.ListArray.from_arrays(np.arange(len(sizes) + 1) * _BANDS, bands.ravel())


def _explode_word_suffixes(word_sets: DataFrame) -> DataFrame:
    """Explode each value into suffixes of its ``words``, one per word that could be the rarest shared with a match.

    Words are sorted by the number of candidate pairs they would generate. The intersection of two values lies entirely
    in their suffixes from the rarest shared word, so those suffixes and the values' sizes determine their similarity.
    """
    value_columns = ["id", "is_known", "rank", "numbers", "size"]
    occurrences = word_sets.withColumns(
        {
            "rank": F.xxhash64("raw_value"),
            "numbers": F.xxhash64("numbers"),
            "size": F.array_size("words"),
        }
    ).select(*value_columns, F.explode("words").alias("word"))
    n_pairs = F.count_if("is_known").cast("double") * F.count_if(~F.col("is_known"))
    shared_words = (
        occurrences.groupBy("numbers", "word")
        .agg(n_pairs.alias("pairings"))
        .filter(F.col("pairings") > 0)
    )

    n_words = F.array_size("words")
    min_suffix_length = F.col("size") - _max_missing_words(F.col("size"))
    return (
        lookup_join(occurrences, shared_words, ["numbers", "word"], "inner")
        .groupBy(value_columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("pairings", "word"))).word.alias(
                "words"
            )
        )
        .filter(n_words >= min_suffix_length)
        .withColumn(
            "bands",
            F.arrow_udf(_compute_lsh_bands, "array<bigint>")(
                F.transform("words", lambda word: F.xxhash64(word))
            ),
        )
        .withColumn("length", F.explode(F.sequence(min_suffix_length, n_words)))
        .select(
            *value_columns,
            "bands",
            F.slice("words", -F.col("length"), F.col("length")).alias("words"),
        )
    )
