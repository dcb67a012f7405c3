"""Tests for single-edit pairs, connected components, nearest matches and transitive closure against brute force."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from labelmill.operators import similarity as similarity_module
from labelmill.operators.components import connected_components
from labelmill.operators.similarity import label_by_nearest_match
from labelmill.operators.spelling import count_normalized_forms, find_single_edit_pairs
from labelmill.operators.taxonomy import compute_transitive_closure
from labelmill.queries.variants import nearest_mapped_value
from tests.helpers import run_sql, collect_tuples


def numbers(text):
    return re.findall("[0-9]+", text)


def one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(shorter) + 1 == len(longer) and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def similarity(a, b):
    tokens_a = set(a.lower().split())
    tokens_b = set(b.lower().split())
    return len(tokens_a & tokens_b) / len(tokens_a | tokens_b)


def assert_nearest(matches, values, known_values):
    """Assert that ``matches`` holds a best known match for exactly the new values that meet the similarity threshold."""
    known_by_numbers = {}
    for candidate in known_values:
        known_by_numbers.setdefault(tuple(numbers(candidate)), []).append(candidate)
    best_scores = {
        value: max(
            (
                similarity(value, candidate)
                for candidate in known_by_numbers.get(tuple(numbers(value)), ())
            ),
            default=0,
        )
        for value in set(values) - set(known_values)
    }
    assert sorted((row.raw_value, row.similarity) for row in matches) == sorted(
        (value, score) for value, score in best_scores.items() if score >= 0.8
    )
    for row in matches:
        assert row.matched_value in known_values and numbers(
            row.matched_value
        ) == numbers(row.raw_value)
        assert similarity(row.raw_value, row.matched_value) == row.similarity


def test_finds_all_single_edit_pairs(spark):
    rng = random.Random(2)
    forms = {"".join(rng.choices("ab1é📦", k=rng.randint(1, 5))) for _ in range(500)}
    # These two Thue-Morse strings collide under a polynomial hash modulo 2**64 for every odd base.
    forms |= {
        "".join(letters[n.bit_count() % 2] for n in range(2048))
        for letters in ("ab", "ba")
    }
    forms |= {"x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499}
    values_df = spark.createDataFrame(
        [(form, 1) for form in forms], "raw_value string, n_rows bigint"
    )

    actual = [
        tuple(sorted([row.form_a, row.form_b]))
        for row in find_single_edit_pairs(count_normalized_forms(values_df)).collect()
    ]
    pairs = itertools.combinations(sorted(forms), 2)
    assert sorted(actual) == [
        (a, b) for a, b in pairs if one_edit_apart(a, b) and numbers(a) == numbers(b)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(-1, -n) for n in range(1, 300)]
        + [(9999, 9999)]
    )
    edges += [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(300)
    ]
    expected_by_node = {}
    for a, b in edges:
        if a != b:
            members = expected_by_node.get(a, frozenset([a])) | expected_by_node.get(
                b, frozenset([b])
            )
            expected_by_node.update(dict.fromkeys(members, members))

    nodes_by_component = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, set(expected_by_node.values()))
    )


def test_finds_nearest_match_for_short_and_long_values(spark):
    rng = random.Random(4)
    vocabulary = [
        "".join(letters) for letters in itertools.product("abcdefgh", repeat=2)
    ] + ["7", "80x"]

    def make_variant(words):
        sampled_words = rng.sample(
            words, max(1, len(words) - rng.randrange(len(words) // 6 + 2))
        )
        return " ".join(
            sampled_words + rng.sample(vocabulary, rng.randrange(3))
        ).title()

    base_word_lists = [
        rng.sample(vocabulary[:-2], size) for size in (*range(1, 21), 30, 50)
    ]
    known_values = {
        make_variant(words).lower() for words in base_word_lists for _ in range(6)
    } | {"", "pipa 2", "pipa 3"}
    values = {make_variant(words) for words in base_word_lists for _ in range(25)} | {
        *sorted(known_values)[1:9],
        "Pipa 2",
        "Pipa 3",
    }
    matches = label_by_nearest_match(
        spark.createDataFrame([(value,) for value in values], "raw_value string"),
        spark.createDataFrame(
            [(value, [value]) for value in known_values],
            "raw_value string, labels array<string>",
        ),
    ).collect()

    assert len(matches) > 150 and all(
        row.labels == [row.matched_value] for row in matches
    )
    assert_nearest(matches, values, known_values)


def test_nearest_match_avoids_all_pairs_comparison_for_templated_values(spark):
    template = " ".join(f"kata{letter}" for letter in "abcdefghijklmnopqrst")
    suffix = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    known_df = spark.range(20_000).select(
        F.concat_ws(" ", F.lit(template), suffix).alias("raw_value"), F.array(suffix)
    )
    matches_df = label_by_nearest_match(
        known_df.select(F.upper("raw_value").alias("raw_value")),
        known_df.toDF("raw_value", "labels"),
    )
    assert (
        sum(row.raw_value.lower() == row.matched_value for row in matches_df.collect())
        == 20_000
    )


@pytest.mark.parametrize("n_values", [2000, 8000])
def test_candidate_pairs_are_bounded_for_long_values_with_small_vocabulary(
    spark, monkeypatch, n_values
):
    rng = random.Random(5)
    pair_counts = []
    find_pairs = similarity_module._tails_to_compare
    vocabulary = [
        "".join(letters) for letters in itertools.product("abcdefgh", repeat=2)
    ]
    known_word_lists = [rng.sample(vocabulary, 15) for _ in range(n_values)]
    near_duplicates = [
        " ".join([*words[1:], "baru"]) for words in known_word_lists[:200]
    ]
    values = [
        *near_duplicates,
        *(" ".join(rng.sample(vocabulary, 15)) for _ in range(n_values - 200)),
    ]

    def find_and_count_pairs(suffixes_df):
        pair_counts.append((pairs_df := find_pairs(suffixes_df)).count())
        return pairs_df

    monkeypatch.setattr(similarity_module, "_tails_to_compare", find_and_count_pairs)
    matches_df = label_by_nearest_match(
        spark.createDataFrame([(value,) for value in values], "raw_value string"),
        spark.createDataFrame(
            [(" ".join(words), ["x"]) for words in known_word_lists],
            "raw_value string, labels array<string>",
        ),
    )
    assert {row.raw_value for row in matches_df.collect()} >= set(
        near_duplicates
    ) and pair_counts[0] < 10 * n_values


@pytest.mark.parametrize("dataset", ["generated_dir", "odd_dir", "empty_dir"])
def test_nearest_mapped_value_matches_brute_force(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    _, event_rows = run_sql(
        folder, "SELECT raw_value FROM event_raw_staging WHERE raw_value IS NOT NULL"
    )
    _, mapping_rows = run_sql(
        folder, "SELECT raw_value FROM value_mappings WHERE column_name = 'raw_value'"
    )
    values = {value.strip() for (value,) in event_rows} - {""}
    assert_nearest(
        nearest_mapped_value(spark, folder).collect(),
        values,
        {value for (value,) in mapping_rows},
    )


def test_transitive_closure_handles_deep_chains_cycles_and_dangling_references(spark):
    parents = {n: n + 1 for n in range(40)} | {40: 25, 50: 50, 60: 61, 70: None}
    expected = []
    for start in parents:
        path = [start]
        while parents.get(path[-1]) not in (None, *path):
            path.append(parents[path[-1]])
        expected += [(start, "x", ancestor, hops) for hops, ancestor in enumerate(path)]

    rows = [(category_no, "x", parent_no) for category_no, parent_no in parents.items()]
    taxonomy_df = spark.createDataFrame(
        rows, "category_no bigint, label string, parent_no bigint"
    )
    assert sorted(
        collect_tuples(compute_transitive_closure(taxonomy_df, "parent_no"))
    ) == sorted(expected)
