"""Tests for quality filtering, with reference implementations of the language model and quality metrics."""

import functools
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from labelmill.llm import hash_arrays, kneser_ney
from labelmill.llm.batches import map_batches
from labelmill.llm.blocks import pack_block, unpack
from labelmill.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    fit_kneser_ney,
)
from labelmill.llm.quality_rules import QualityRules
from labelmill.llm.queries import quality_verdicts
from tests.llm.corpus import ZipfTextGenerator, collect_by_id, documents, split_words


class ReferenceKneserNey:
    """Dict-based interpolated modified Kneser-Ney model, keyed by (language, history, word)."""

    def __init__(self, corpus, order):
        self.order = order
        self.counts = {
            order: Counter(
                ngram
                for language, text in corpus
                for ngram in self.grams(language, text)
            )
        }
        for width in range(order - 1, 0, -1):
            higher_order = self.counts[width + 1]
            self.counts[width] = Counter(
                (language, history[1:], word)
                for language, history, word in higher_order
            )

    def grams(self, language, text):
        padded = [None] * (self.order - 1) + split_words(text)
        return [
            (language, tuple(padded[i : i + self.order - 1]), word)
            for i, word in enumerate(split_words(text))
        ]

    def probabilities(self, language, text):
        ngrams = self.grams(language, text)
        probs = [1 / (len(self.counts[1]) + 1)] * len(ngrams)
        for width, counts in sorted(self.counts.items()):
            n, counts_by_context = Counter(counts.values()), defaultdict(list)
            discount = [
                0,
                *(
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ),
            ]
            for ngram, count in counts.items():
                counts_by_context[ngram[:2]].append(count)
            for i, (_, history, word) in enumerate(ngrams):
                context = language, history[self.order - width :]
                if context_counts := counts_by_context[context]:
                    ngram_count = counts[*context, word]
                    backoff_mass = sum(
                        discount[min(count, 3)] for count in context_counts
                    )
                    probs[i] = (
                        ngram_count
                        - discount[min(ngram_count, 3)]
                        + backoff_mass * probs[i]
                    ) / sum(context_counts)
        return probs


def bits(spark, model, texts, language="en"):
    docs = documents(spark, [(i, text, language) for i, text in enumerate(texts)])
    return np.array(
        [
            row.bits
            for row in sorted(
                model.bits(docs.withColumnRenamed("doc_id", "text_key")).collect()
            )
        ]
    )


def probabilities(spark, model, text, language):
    """Return each word's conditional probability, derived from the bit costs of successive prefixes."""
    words = split_words(text)
    return 2 ** -np.diff(
        bits(
            spark, model, [" ".join(words[:n]) for n in range(len(words) + 1)], language
        )
    )


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_unpruned_model_matches_reference(spark, order):
    gen = ZipfTextGenerator()
    corpus = [("en" if i % 3 else "de", gen.text(150)) for i in range(200)]
    docs = documents(spark, [(0, text, language) for language, text in corpus])
    model = fit_kneser_ney(docs, order, min_count=1)
    reference = ReferenceKneserNey(corpus, order)
    for language, text in corpus[:2]:
        mirrored_text = f"{text} {' '.join(reversed(text.split()))}"
        actual = probabilities(spark, model, mirrored_text, language)
        assert actual == pytest.approx(
            reference.probabilities(language, mirrored_text), rel=1e-4
        )


def test_pruned_model_has_bounded_broadcast_and_sums_to_one(spark):
    gen = ZipfTextGenerator()
    texts = [gen.text(150) for _ in range(200)]
    model = fit_kneser_ney(documents(spark, texts), max_broadcast_keys=1000)
    assert all(
        0 < len(keys) <= 1000
        for keys, _ in (model.ranks.value, model.weights.head.value)
    )
    words = sorted({"unseen", *split_words(" ".join(texts))})
    for context in (gen.vocabulary[0], gen.vocabulary[99], "unseen"):
        context_bits, *bigram_bits = bits(
            spark, model, [context, *(f"{context} {word}" for word in words)]
        )
        assert np.exp2(context_bits - bigram_bits).sum() == pytest.approx(1, rel=1e-4)


@pytest.mark.parametrize("max_broadcast_keys", [0, 500])
def test_sharded_and_broadcast_weights_give_same_results(
    spark, as_if_large, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(hash_arrays, "KEYS_PER_SHARD", 1000)
    gen = ZipfTextGenerator()
    texts = [gen.text(150) for _ in range(100)]
    docs = documents(spark, [*texts, *texts[:3] * 4, None, "", "alone"])
    unsharded = QualityRules.fit(docs)
    monkeypatch.setattr(kneser_ney, "BROADCAST_ROWS", max_broadcast_keys)
    sharded = QualityRules.fit(docs, max_broadcast_keys=max_broadcast_keys)
    assert unsharded.model.weights.n_shards == 0 and sharded.model.weights.n_shards > 2
    assert collect_by_id(sharded.judge(docs)) == collect_by_id(unsharded.judge(docs))


def test_sharded_scoring_avoids_row_explosion(spark, monkeypatch):
    monkeypatch.setattr(hash_arrays, "KEYS_PER_SHARD", 500)
    gen = ZipfTextGenerator()
    texts = [gen.text(150) for _ in range(400)]
    model = fit_kneser_ney(documents(spark, texts), max_broadcast_keys=0)
    n_rows = spark.sparkContext.accumulator(0)

    def map_batches_spy(df, func, schema):
        def count_output_rows(batches):
            for output_batch in func(batches):
                n_rows.add(len(next(iter(output_batch.values()))))
                yield output_batch

        return map_batches(df, count_output_rows, schema)

    monkeypatch.setattr(hash_arrays, "map_batches", map_batches_spy)
    assert len(bits(spark, model, texts)) == len(texts) and model.weights.n_shards > 8
    assert 0 < n_rows.value < 3 * len(texts)


def test_sharded_scores_match_unsharded_across_many_batches(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    monkeypatch.setattr(hash_arrays, "KEYS_PER_SHARD", 300)
    monkeypatch.setattr(hash_arrays, "BUNDLE_SIZE", 300)
    gen = ZipfTextGenerator()
    texts = [gen.text(30) for _ in range(100)] + ["", "alone", "alone"]
    unsharded, sharded = (
        fit_kneser_ney(documents(spark, texts), max_broadcast_keys=limit)
        for limit in (100_000, 50)
    )
    assert unsharded.weights.n_shards == 0 and sharded.weights.n_shards > 1
    assert np.array_equal(bits(spark, sharded, texts), bits(spark, unsharded, texts))


def test_building_broadcast_head_has_bounded_peak_memory(spark, tmp_path):
    n_keys = 1_000_000
    entries = spark.range(n_keys).selectExpr(
        "xxhash64(id) AS key", "id % 1000 - 500 AS weight", "2 AS uses"
    )
    tracemalloc.start()
    try:
        weights = hash_arrays.ShardedWeights.save(
            entries, str(tmp_path / "weights"), most_tail_uses=0, n_shards=0
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    keys, values = weights.head.value
    assert len(keys) == n_keys and peak < 2.4 * (keys.nbytes + values.nbytes)


@pytest.mark.parametrize(
    "keys", [[], [0], [-1], [-(2**63), 2**63 - 1, *range(-500, 500, 3)]]
)
def test_hash_array_lookup_finds_exactly_the_stored_keys(spark, keys):
    stored = {key: i - 100 for i, key in enumerate(keys)}
    array = hash_arrays.collect_hash_array(
        spark.createDataFrame(list(stored.items()), "key long, weight long")
    )
    query_keys = [*keys, *range(-2000, 2000)]
    values, found = hash_arrays.lookup_keys(array, np.array(query_keys).view(np.uint64))
    assert values.tolist() == [stored.get(key, 0) for key in query_keys]
    assert found.tolist() == [key in stored for key in query_keys]


def test_retains_ngrams_of_low_resource_language(spark):
    gen = ZipfTextGenerator()
    rare_words = [f"word{n}" for n in range(30)]
    corpus = [(0, gen.text(500), "large") for _ in range(200)] + [
        (0, " ".join(rare_words), "small")
    ] * 2
    model = fit_kneser_ney(documents(spark, corpus), max_broadcast_keys=100)
    seen_bits, reversed_bits = bits(
        spark, model, [" ".join(rare_words), " ".join(reversed(rare_words))], "small"
    )
    assert seen_bits < reversed_bits / 3


@pytest.mark.parametrize(
    "values", [[], [0, 1, 255, 256, 2**16 - 1, 2**16, 2**24 - 1, 2**24, 2**64 - 1]]
)
def test_blocks_round_trip_values_of_every_width(values):
    table = np.array([values, values[::-1]], np.uint64)
    assert np.array_equal(unpack(pack_block(table)), table)


def test_uses_fallback_discounts_when_estimation_fails():
    assert estimate_discounts((100, 25, 10, 5)) == pytest.approx((2 / 3, 1.2, 5 / 3))
    assert (
        estimate_discounts((100, 25, 0, 5))
        == estimate_discounts((100, 1, 100, 1))
        == FALLBACK_DISCOUNTS
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    parts = [
        "a ",
        "b ",
        "a b\n",
        "\n",
        " \t",
        "\r\n",
        "\v\f",
        "😀é",
        " ",
        "#<",
        "\0",
        "longer-than-eight-bytes ",
    ]
    texts = [
        None,
        "",
        " \n \n",
        *("".join(rng.choices(parts[: 2 + n % 11], k=n)) for n in range(1, 250)),
    ]
    # Boundary cases: exactly 18 and 20 of the 60 words are repeated.
    texts += [
        " ".join(map(str, [*range(60 - repeat_len), *range(repeat_len)]))
        for repeat_len in (9, 10)
    ]
    docs = documents(spark, texts)
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    for row in QualityRules.fit(docs).judge(docs).collect():
        assert tuple(row[name] for name in columns) == compute_quality_metrics(
            row.text
        ), row.text
        assert not (row.base_failed and row.kept) and (row.perplexity is None) == (
            row.n_words == 0
        )


def test_upper_and_lower_bounds_are_fitted_per_language(spark):
    rich_gen = ZipfTextGenerator(1)
    plain_gen = ZipfTextGenerator(2, n_words=60)
    repeated_text = " ".join(f"step{n}" for n in range(40))
    corpus = [(0, rich_gen.text(200), "rich") for _ in range(200)] + [
        (0, plain_gen.text(200), None) for _ in range(50)
    ]
    rules = QualityRules.fit(
        documents(spark, [*corpus, *[(0, repeated_text, "rich")] * 40])
    )
    cases = {
        1: (rich_gen.text(200), "rich", True),
        2: (rich_gen.text(200), None, False),
        3: (plain_gen.text(200), None, True),
        4: (rich_gen.edited(rich_gen.text(200), 150), "rich", False),
        5: (" | ".join(rich_gen.words(200)), "rich", False),
        6: (repeated_text, "rich", False),
        7: (repeated_text, "never seen", True),
    }
    results = collect_by_id(
        rules.judge(
            documents(spark, [(doc_id, *case[:2]) for doc_id, case in cases.items()])
        )
    )
    assert {doc_id: row.kept for doc_id, row in results.items()} == {
        doc_id: case[2] for doc_id, case in cases.items()
    }
    assert results[6].perplexity < results[6].min_perplexity and not any(
        row.base_failed for row in results.values()
    )


def test_rejects_markup_even_when_duplicated_in_training_data(spark):
    gen = ZipfTextGenerator()
    markup, price_text = (
        "### ".join(gen.words(200)),
        f"{gen.text(200)} for $5 & 10% off",
    )
    docs = documents(
        spark, [markup, markup, price_text, *(gen.text(200) for _ in range(100))]
    )
    assert {
        row.doc_id
        for row in QualityRules.fit(docs).judge(docs).filter("NOT kept").collect()
    } == {0, 1}


def test_keeps_unique_documents_when_near_duplicates_dominate_language(spark):
    gen = ZipfTextGenerator()
    original = gen.text(200)
    unique_texts = [gen.text(200) for _ in range(200)]
    docs = documents(
        spark, [*unique_texts, *(gen.edited(original, n % 2) for n in range(600))]
    )
    assert all(
        row.kept
        for row in QualityRules.fit(docs).judge(docs.filter("doc_id < 200")).collect()
    )


@functools.cache
def labelled_outcomes(spark, scale):
    """Count the documents that pass the base rules, grouped by ``(quality, kept)``."""
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    verdicts = quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled = verdicts.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    return Counter((row.quality, row.kept) for row in labelled.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fitted_bounds_keep_high_quality_documents(spark, scale):
    outcomes = labelled_outcomes(spark, scale)
    assert outcomes[1, False] <= 0.02 * outcomes[1, True]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fitted_bounds_reject_low_quality_documents(spark, scale):
    outcomes = labelled_outcomes(spark, scale)
    assert outcomes[0, True] <= 0.2 * outcomes[0, False]
