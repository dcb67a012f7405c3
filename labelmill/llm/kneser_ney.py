"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), stored in sorted hash arrays.

The language is part of every context, so each language has its own distributions; the discounts are shared. A word's
negative log probability in bits is additive: the uniform baseline cost plus, for each order, the context's backoff
cost minus the n-gram's gain over backing off. Each term can therefore be looked up in a separate task.
"""

import contextlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.errors import require_at_least
from labelmill.llm.hash_arrays import (
    HashArray,
    ShardedWeights,
    collect_hash_array,
    lookup_keys,
    plan_head_and_shards,
)
from labelmill.llm.ngram_counts import NgramCounter, OrderCounts, mask_parts
from labelmill.llm.words import TokenizedTexts, combine_hashes, hash_texts
from labelmill.operators.frames import union_all
from labelmill.operators.joins import Measured, materialize_with_size
from labelmill.workspace import scratch_path, short_lived_scratch

#: Discounts for counts of 1, 2 and 3+, used when a corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
#: Fixed-point scale for storing costs as integers.
UNITS_PER_BIT = 1 << 16
#: Maximum number of rows (of three numbers each) that a join broadcasts during smoothing.
BROADCAST_ROWS = 250_000

# Set in every word hash so that it cannot collide with a rank or with 0.
_HASHED_ID_FLAG = np.uint64(1 << 63)
_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model of any size. The most frequent words use their ``ranks`` as ids, only to reduce shuffle size."""

    order: int
    ranks: Broadcast
    weights: ShardedWeights
    #: Vocabulary size: the number of distinct words in the corpus, plus one for out-of-vocabulary words.
    n_words: int

    def bits(self, texts: DataFrame, foreign: bytes = b"") -> DataFrame:
        """Return each distinct ``text_key`` with the negative log probability of its whole text as ``bits``.

        Requires non-null ``text_key``, ``text`` and ``lang`` columns. A word containing any of the ``foreign`` bytes
        is scored as out-of-vocabulary, regardless of its frequency in the corpus.
        """
        uniform_cost = round(math.log2(self.n_words) * UNITS_PER_BIT)
        build_terms = partial(
            _build_score_terms,
            ranks=self.ranks,
            order=self.order,
            guess=uniform_cost,
            foreign=foreign,
        )
        sums = self.weights.sums(texts, build_terms)
        return sums.select("text_key", (F.col("weight") / UNITS_PER_BIT).alias("bits"))


def fit_kneser_ney(
    texts: DataFrame,
    order: int = 2,
    min_count: int = 2,
    max_broadcast_keys: int = 4_000_000,
) -> KneserNeyModel:
    """Fit a model on rows with non-null ``text`` and ``lang``, counting all words first and then their n-grams.

    The model keeps every n-gram that occurs at least ``min_count`` times, so it grows with the corpus. The probability
    mass of pruned n-grams goes to their context's backoff, which prevents memorising a single text. At most
    ``max_broadcast_keys`` words and as many weights are broadcast, at 12 bytes each; this limit never affects results.
    """
    require_at_least(1, order=order, min_count=min_count)
    require_at_least(0, max_broadcast_keys=max_broadcast_keys)
    spark = texts.sparkSession
    model_dir = scratch_path(spark, "language-model")
    with short_lived_scratch(spark), sparing_disk(spark):
        counter = NgramCounter(texts.select("text", "lang"), min_count)
        with short_lived_scratch(spark):
            ranks = spark.sparkContext.broadcast(
                _rank_words(counter, max_broadcast_keys)
            )
        counts_by_order = counter.count(
            lambda batch: _build_ngram_parts(
                TokenizedTexts(batch["text"]), batch["lang"], ranks, order
            ),
            order,
        )
        shard_plan = plan_head_and_shards(
            union_all(counts.entries for counts in counts_by_order), max_broadcast_keys
        )
        weights = ShardedWeights.save(
            union_all(_compute_smoothed_weights(counts_by_order)),
            model_dir,
            *shard_plan,
        )
    return KneserNeyModel(order, ranks, weights, counts_by_order[0].n_grams + 1)


def estimate_discounts(counts_of_counts: tuple[int, ...]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    n = dict(enumerate(counts_of_counts, start=1))
    discounts = tuple(
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


@contextlib.contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd compression and shuffle file cleanup, for steps that materialize their results."""
    with contextlib.ExitStack() as stack:
        for name, value in _DISK_SETTINGS.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def _hash_words_with_language(words: TokenizedTexts, languages: pa.Array) -> np.ndarray:
    """Return the hash of each text's language, followed by the hash of each (language, word) pair."""
    language_hashes = hash_texts(languages)
    return (
        np.concatenate(
            [
                language_hashes,
                combine_hashes(language_hashes[words.text_no], words.hashes),
            ]
        )
        | _HASHED_ID_FLAG
    )


def _rank_words(counter: NgramCounter, limit: int) -> HashArray:
    def to_unigrams(batch: pa.RecordBatch) -> np.ndarray:
        hashes = _hash_words_with_language(TokenizedTexts(batch["text"]), batch["lang"])
        return np.stack([hashes, np.zeros_like(hashes)])

    (counts,) = counter.count(to_unigrams, order=1, with_totals=False)
    frequency_cutoff, _ = plan_head_and_shards(counts.entries, limit)
    neg_frequency = -F.least("uses", F.lit(np.iinfo(np.int32).max))
    frequent_words = (
        counts.entries.filter(F.col("uses") > frequency_cutoff)
        .select("word", neg_frequency)
        .toDF("key", "weight")
    )
    words, ranks = collect_hash_array(frequent_words)
    ranks[np.argsort(ranks)] = np.arange(1, len(ranks) + 1, dtype=np.int32)
    return HashArray(words, ranks.view(np.uint32))


def _build_ngram_parts(
    words: TokenizedTexts, languages: pa.Array, ranks: Broadcast, order: int
) -> np.ndarray:
    """Build the n-gram ending at each word. The language id also pads positions before the start of a text."""
    hashes = _hash_words_with_language(words, languages)
    rank, is_ranked = lookup_keys(ranks.value, hashes)
    text_lang_ids, word_ids = np.split(
        np.where(is_ranked, rank, hashes), [len(languages)]
    )
    lang_ids = text_lang_ids[words.text_no]
    context_ids = (
        np.where(words.place >= distance, np.roll(word_ids, distance), lang_ids)
        for distance in range(1, order)
    )
    return np.stack([word_ids, lang_ids, *context_ids])


def _build_score_terms(
    batch: pa.RecordBatch, ranks: Broadcast, order: int, guess: int, foreign: bytes
) -> tuple[np.ndarray, list]:
    words, terms = TokenizedTexts(batch["text"]), []
    full_ngrams = _build_ngram_parts(words, batch["lang"], ranks, order)
    is_allowed = ~words.have_any(foreign)
    for width in range(1, order + 1):
        ngrams = mask_parts(full_ngrams, slice(width + 1, None))
        terms += [
            (words.text_no, mask_parts(ngrams, 0)),
            (words.text_no[is_allowed], ngrams.compress(is_allowed, axis=1)),
        ]
    return words.counts * float(guess), terms


def _compute_smoothed_weights(
    counts_by_order: list[OrderCounts],
) -> Iterator[DataFrame]:
    """Yield ``key``, ``weight`` and ``uses`` for each order's contexts, then for its n-grams."""
    word, count, backoff_mass, total, lower_prob = map(
        F.col, ("word", "count", "freed", "total", "lower")
    )
    key = word.bitwiseXOR(F.col("context")).alias("key")
    lower_order_df = None
    for order_counts in counts_by_order:
        d1, d2, d3_plus = estimate_discounts(order_counts.counts_of_counts)
        discounted_count = count - F.when(count == 1, d1).when(
            count == 2, d2
        ).otherwise(d3_plus)
        # A context's own entry holds its totals, which are at least the count and uses of any of its n-grams.
        context_stats = order_counts.entries.groupBy("context").agg(
            F.max(count).alias("total"),
            (
                F.max(count)
                - F.zeroifnull(
                    F.sum(F.when(word != 0, discounted_count.cast("decimal(24,9)")))
                )
            ).alias("freed"),
            F.max("uses").alias("uses"),
        )
        contexts = materialize_with_size(
            context_stats.withColumn("freed", backoff_mass.cast("double"))
        )
        yield contexts.rows.select(
            F.col("context").alias("key"), _neg_log_weight(backoff_mass / total), "uses"
        )

        ngrams = _skew_aware_join(
            order_counts.entries.filter(word != 0), contexts, "context"
        )
        if lower_order_df is None:
            ngrams = ngrams.withColumn("lower", F.lit(1 / (order_counts.n_grams + 1)))
        else:
            ngrams = ngrams.withColumn("key", word.bitwiseXOR(F.col("shorter_context")))
            ngrams = _skew_aware_join(
                ngrams, materialize_with_size(lower_order_df), "key"
            )
        yield ngrams.select(
            key,
            _neg_log_weight(1 + discounted_count / (backoff_mass * lower_prob)),
            "uses",
        )
        lower_order_df = ngrams.select(
            key,
            ((discounted_count + backoff_mass * lower_prob) / total).alias("lower"),
            "uses",
        )


def _skew_aware_join(ngrams: DataFrame, lookup: Measured, key: str) -> DataFrame:
    """Broadcast join the hot keys, which cover most n-grams, and sort-merge join the rest to avoid a skewed shuffle."""
    if lookup.n_rows <= BROADCAST_ROWS:
        return ngrams.join(F.broadcast(lookup.rows.drop("uses")), key)
    is_hot = F.col("uses") > plan_head_and_shards(lookup.rows, BROADCAST_ROWS)[0]
    hot_df = F.broadcast(lookup.rows.filter(is_hot).drop("uses"))
    cold_df = lookup.rows.filter(~is_hot).drop("uses")
    return ngrams.join(hot_df, key).unionByName(
        ngrams.join(hot_df, key, "anti").join(cold_df.hint("merge"), key)
    )


def _neg_log_weight(factor: Column) -> Column:
    return F.rint(-F.log2(factor) * UNITS_PER_BIT).cast("long").alias("weight")
