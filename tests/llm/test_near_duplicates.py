"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import itertools
import re

import numpy as np
import pytest

from labelmill.llm.minhash import (
    MISS_PROBABILITY,
    ROWS_PER_BAND,
    CirculantMinHash,
    compute_num_bands,
    find_spanning_edges,
)
from labelmill.llm.near_duplicates import NearDuplicateDetector
from tests.helpers import assert_same_rows
from tests.llm.corpus import ZipfTextGenerator, documents, split_words


def all_pairs_components(texts, width, min_percent):
    shingles = []
    for text in texts:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingles.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    groups = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (
            shingles[a]
            and groups[a] != groups[b]
            and 100 * len(shingles[a] & shingles[b])
            >= min_percent * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [(i, len(shingles[i]), group, i == group) for i, group in enumerate(groups)]


def make_near_duplicate_corpus():
    """Build texts with variants on both sides of the threshold, isolated pairs, a chain and a shared passage."""
    gen = ZipfTextGenerator()
    original = gen.text(100)
    passage = gen.text(80)
    chain = [gen.text(100)]
    variants = [gen.edited(original, 1 + n % 5) for n in range(100)]
    for _ in range(25):
        chain.append(gen.edited(chain[-1], 2))
    texts = [
        *(
            None,
            "",
            " \n",
            " ",
            "one",
            "ONE",
            "É",
            "é",
            "two words",
            "two\twords\n",
            "a a a",
            "a a a a a a a",
        ),
        *[original] * 30,
        *variants,
        *(gen.edited(variant, 1) for variant in variants[:50]),
        *chain,
        *(f"{passage} {gen.text(n)}" for n in range(3, 40)),
    ]
    return gen.random.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("finder", "threshold"),
    [
        (NearDuplicateDetector(3, 85), "-1"),
        (NearDuplicateDetector(3, 85, 4000), "10m"),
        (NearDuplicateDetector(5, 80, 9000), "10m"),
    ],
)
def test_components_match_brute_force_regardless_of_block_size(
    spark, set_conf, finder, threshold
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    texts = make_near_duplicate_corpus()
    expected = all_pairs_components(texts, finder.shingle_words, finder.min_percent)
    assert_same_rows(finder.components(documents(spark, texts)).collect(), expected)


def test_skips_cross_block_comparison_for_texts_sharing_only_a_template(
    spark, monkeypatch
):
    gen = ZipfTextGenerator()
    assignment_counts = []
    original_compare = NearDuplicateDetector._compare
    template = gen.text(100)
    texts = [
        f"{template} {' '.join(f'own{n}x{i}' for i in range(12))}" for n in range(1500)
    ]

    def compare_spy(detector, assignments, candidates):
        assignment_counts.append(assignments.count())
        return original_compare(detector, assignments, candidates)

    monkeypatch.setattr(NearDuplicateDetector, "_compare", compare_spy)
    components = NearDuplicateDetector(3, 85, 20_000).components(
        documents(spark, [*texts, f"{texts[7]} twin"])
    )
    assert [
        (row.doc_id, row.component_id) for row in components.collect() if not row.kept
    ] == [(1500, 7)]
    assert assignment_counts[1] < 100


def test_drop_keeps_one_row_per_component(spark):
    rows = [
        (3, "same"),
        (1, "same"),
        (1, "same"),
        (None, "same"),
        (4, None),
        (5, None),
        (6, "own"),
        (7, "SAME"),
    ]
    deduplicated = (
        NearDuplicateDetector().drop(documents(spark, rows)).select("doc_id", "text")
    )
    assert_same_rows(
        deduplicated.collect(),
        [(1, "same"), (None, "same"), (4, None), (5, None), (6, "own")],
    )


def test_threshold_is_inclusive_and_spanning_edges_are_minimal():
    shingles = np.arange(100, dtype=np.uint64)
    assert list(
        find_spanning_edges([shingles, shingles[:85], shingles[16:]], np.arange(3), 85)
    ) == [(0, 1)]
    variants = [np.delete(shingles, i) for i in range(100)]
    assert len(list(find_spanning_edges(variants, np.arange(100), 85))) == 99


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = CirculantMinHash(n_bands=400)
    items = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    agreement = np.mean(
        minhash.signature(items[:4000]) == minhash.signature(items[1000:])
    )
    assert agreement == pytest.approx(0.6, abs=0.04)


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_band_count_bounds_miss_probability(percent):
    assert (1 - (percent / 100) ** ROWS_PER_BAND) ** compute_num_bands(
        percent
    ) <= MISS_PROBABILITY
