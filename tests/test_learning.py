"""Tests for label prediction and discovery, evaluated against holdout values and the curated taxonomy."""

import itertools
import json
import logging
from collections import Counter, defaultdict

import pytest

from labelmill.operators.columns import TargetColumn
from labelmill.operators.discovery import discover_categories
from labelmill.operators.learning import PhraseModel
from labelmill.operators.synonyms import discover_synonyms
from labelmill.plans.cascade import label_with_cascade
from labelmill.queries import learned
from labelmill.queries.sql_terms import EVENT_MAPPINGS, EVENT_VALUES
from labelmill.queries.taxonomy import CANONICAL_LABELS_SQL, TAXONOMY_LABELS_SQL
from tests.helpers import run_sql, texts, collect_tuples

VERBS = (
    "beli sewa hibah lelang tender usul kirim rawat pasang ganti tambah pesan".split()
)
PLACES = "utara selatan timur barat hulu hilir pesisir bukit lembah pulau".split()


def training_labels(folder, condition="true"):
    """Return the non-empty labels for each stored event value, omitting values that have none."""
    _, rows = run_sql(
        folder,
        f"SELECT raw_value, to_json(labels) FROM {EVENT_MAPPINGS} WHERE {condition}",
    )
    labels_by_value = {
        value: set(filter(None, json.loads(labels))) for value, labels in rows
    }
    return {value: labels for value, labels in labels_by_value.items() if labels}


def test_predicts_from_most_reliable_phrase_regardless_of_partitioning(spark):
    label_by_item = {
        "pipa air": "Pipa Air",
        "pipa air 2 inci": "Pipa Air 2 inci",
        "meja": "Meja",
    }
    rows = [
        (f"{verb} {item}", [label, None])
        for verb in VERBS
        for item, label in label_by_item.items()
    ]
    rows += [("bukan meja", ["Meja"]), ("meja antik", ["Kuno"])]
    training_df = spark.createDataFrame(rows, ["raw_value", "labels"])
    values_df = texts(
        spark, "PIPA  air baru", "cari pipa air 2 inci", "antik meja", "?"
    ).toDF("raw_value")

    first, second = (
        sorted(
            collect_tuples(
                PhraseModel.train(training_df.repartition(n)).predict(values_df)
            )
        )
        for n in (1, 5)
    )
    assert first == second
    assert [label for _, label, _ in first] == [
        "Meja",
        "Pipa Air",
        "Meja",
        "Pipa Air 2 inci",
    ]
    assert first[0][2] == 0 < 0.7 < min(confidence for _, _, confidence in first[1:])


def test_holdout_hit_rate_exceeds_threshold(spark, generated_dir, caplog):
    with caplog.at_level(logging.INFO, logger=learned.__name__):
        rows = learned.learned_label_holdout(spark, generated_dir).collect()
    assert sum(row.is_hit for row in rows) / len(rows) > 0.7
    assert f"hit rate on {len(rows)} held-out values" in caplog.text


@pytest.mark.parametrize("dataset", ["generated_dir", "odd_dir", "empty_dir"])
def test_holdout_predictions_use_only_training_labels(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    holdout = training_labels(folder, f"categorized_at >= '{learned.HOLDOUT_START}'")
    train_labels = set().union(
        *training_labels(folder, f"categorized_at < '{learned.HOLDOUT_START}'").values()
    )
    rows = learned.learned_label_holdout(spark, folder).collect()

    assert sorted(row.raw_value for row in rows) == sorted(holdout)
    assert all(row.predicted_label in train_labels for row in rows)
    assert all(
        row.is_hit == (row.predicted_label in holdout[row.raw_value]) for row in rows
    )


@pytest.mark.parametrize("dataset", ["generated_dir", "odd_dir", "empty_dir"])
def test_every_unmapped_value_gets_training_label_and_confidence(
    spark, request, dataset
):
    folder = request.getfixturevalue(dataset)
    training_set = training_labels(folder)
    labels = set().union(*training_set.values())
    _, values = run_sql(folder, f"SELECT raw_value, n_rows FROM {EVENT_VALUES}")
    rows = learned.learned_categorize_unmapped(spark, folder).collect()

    assert sorted(row[:2] for row in rows) == sorted(
        row for row in values if row[0] not in training_set
    )
    assert all(
        row.predicted_label in labels and 0 <= row.confidence_score <= 1 for row in rows
    )
    normalized_predictions = {
        (row.raw_value.lower(), row.predicted_label) for row in rows
    }
    assert len(normalized_predictions) == len(dict(normalized_predictions))
    if len(training_set) >= 1000:
        assert (
            sum(
                row.predicted_label.lower().split()[0] in row.raw_value.lower()
                for row in rows
            )
            >= len(rows) / 2
        )


def test_higher_confidence_threshold_lowers_coverage_and_raises_hit_rate(
    spark, generated_dir
):
    rows = sorted(learned.learned_hit_rates(spark, generated_dir).collect())
    holdout = training_labels(
        generated_dir, f"categorized_at >= '{learned.HOLDOUT_START}'"
    )
    assert [row.min_confidence for row in rows] == [
        tenths / 10 for tenths in range(len(rows))
    ]
    assert rows[0].n_values == len(holdout) > rows[8].n_values
    assert rows[0].hit_rate < rows[8].hit_rate
    assert all(row.hit_rate >= row.min_confidence for row in rows[:9])


def test_cascade_calls_model_only_for_values_cheaper_stages_cannot_label(spark, calls):
    mapping_rows = [(f"{verb} kursi lipat", ["Kursi"]) for verb in VERBS] + [
        ("kosong", [""])
    ]
    df = texts(
        spark,
        "beli kursi lipat",
        "KURSI LIPAT sewa",
        "kursi lipat biru",
        "kursi lipat dan meja",
        "kosong",
    )
    mappings_df = spark.createDataFrame(mapping_rows, ["raw_value", "labels"])
    labelled_df = label_with_cascade(
        df, TargetColumn("text"), mappings_df, calls.categorizer()
    )

    assert sorted(collect_tuples(labelled_df)) == [
        ("KURSI LIPAT sewa", ["Kursi"], "nearest", 1.0),
        ("beli kursi lipat", ["Kursi"], "stored", None),
        ("kosong", ["kosong"], "model", None),
        ("kursi lipat biru", ["Kursi"], "learned", 12 / 14),
        ("kursi lipat dan meja", ["kursi lipat", "meja"], "model", None),
    ]
    assert calls.values() == ["kosong", "kursi lipat dan meja"]


@pytest.mark.parametrize("dataset", ["odd_dir", "empty_dir"])
def test_categorize_cheapest_first_labels_every_value_once(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    rows = learned.categorize_cheapest_first(spark, folder).collect()
    assert sorted(row[:1] for row in rows) == sorted(
        run_sql(folder, f"SELECT raw_value FROM {EVENT_VALUES}")[1]
    )
    assert all(any(json.loads(row.labels)) for row in rows)


def test_predicts_null_label_with_empty_training_set(spark):
    model = PhraseModel.train(
        spark.createDataFrame([], "raw_value string, labels array<string>")
    )
    assert collect_tuples(model.predict(spark.sql("SELECT 'a' AS raw_value"))) == [
        ("a", None, 0.0)
    ]


def test_discovered_categories_exclude_leading_verbs_and_trailing_qualifiers(spark):
    items = ["kursi lipat", "laptop", "pipa air 2 inci", "pipa air 3 inci"]
    expected = {
        " ".join(parts): parts[1] for parts in itertools.product(VERBS, items, PLACES)
    }
    expected |= {
        "bli kursi lipat": "kursi lipat",
        "sewa kursu lipat": "kursi lipat",
        "#?!": "lainnya",
    }
    values_df = spark.createDataFrame(
        [(value, 1) for value in expected], "raw_value string, n_rows bigint"
    )
    assert {
        row.raw_value: row.category.lower()
        for row in discover_categories(values_df).collect()
    } == expected


@pytest.mark.parametrize("n_others", [2_000, 40_000])
def test_discovers_rare_category_at_any_scale_and_splits_multi_item_values(
    spark, n_others
):
    items = ["lemari arsip", "meja rapat", "kursi lipat", "kasa steril", "pipa air"]
    rare_values = [
        f"{verb} genset diesel {place}" for verb, place in zip(VERBS[:8], PLACES)
    ]
    common_values = [f"{VERBS[n % 12]} {items[n % 5]} kode{n}" for n in range(n_others)]
    multi_item = "Sewa kasa steril dan lemari arsip DAN genset diesel"
    unrelated = "sewa tenda"
    values_df = texts(
        spark, *rare_values, *common_values, multi_item, unrelated
    ).selectExpr("text AS raw_value", "1L AS n_rows")
    actual = {
        row.raw_value: row.categories
        for row in discover_categories(values_df).collect()
    }
    assert [actual[value] for value in rare_values] == [["Genset Diesel"]] * 8
    assert (actual[multi_item], actual[unrelated]) == (
        ["Kasa Steril", "Lemari Arsip", "Genset Diesel"],
        ["Lainnya"],
    )


@pytest.mark.parametrize(
    ("dataset", "min_purity"),
    [("generated_dir", 0.9), ("odd_dir", 0.9), ("empty_dir", 0)],
)
def test_discovered_categories_cover_all_values_and_match_taxonomy(
    spark, request, dataset, min_purity
):
    folder = request.getfixturevalue(dataset)
    rows = learned.category_discovery(spark, folder).collect()
    category_sizes = Counter(row.category for row in rows)
    _, values = run_sql(folder, f"SELECT raw_value, n_rows FROM {EVENT_VALUES}")
    assert sorted(row[:2] for row in rows) == sorted(values)
    assert all(
        1 <= len(row.category.split()) <= 5
        and row.category_values == category_sizes[row.category]
        for row in rows
    )
    assert len(category_sizes) <= len(rows) / 10

    first_label_sql = f"SELECT raw_value, arg_min(label, first_word) FROM ({TAXONOMY_LABELS_SQL}) GROUP BY raw_value"
    true_labels = dict(run_sql(folder, first_label_sql)[1])
    label_counts_by_category = defaultdict(Counter)
    for row in rows:
        if row.raw_value in true_labels:
            label_counts_by_category[row.category][true_labels[row.raw_value]] += 1
    assert sum(
        max(counts.values()) for counts in label_counts_by_category.values()
    ) >= min_purity * len(true_labels)


def test_merges_synonyms_but_not_different_specifications_or_broader_terms(spark):
    def make_mappings(item, labels, count):
        return [(f"{verb} {item}", labels) for verb in VERBS[:count]]

    rows = [
        *make_mappings("lemari arsip", ["Lemari Arsip"], 12),
        *make_mappings("lemari arsip baru", ["Almari Berkas"], 3),
        *make_mappings("lemari arsip", ["lemari  arsip", None, " "], 1),
        *make_mappings("disk 2 tb", ["Disk 2 TB"], 12),
        *make_mappings("disk 2 tb", ["Disk 2 GB"], 3),
        *make_mappings("disk 2 tb", ["Disk"], 3),
        *make_mappings("kursi", ["Kursi"], 12),
        *make_mappings("kursi", ["Mebel"], 3),
        *make_mappings("kursi", ["Kursi", "Mebel"], 1),
    ]
    synonyms = discover_synonyms(
        spark.createDataFrame(rows, "raw_value string, labels array<string>")
    ).collect()

    assert len(synonyms) == 8
    assert sorted(
        tuple(row) for row in synonyms if row.label != row.canonical_label
    ) == [
        ("Almari Berkas", 3, "Lemari Arsip", "usage"),
        ("lemari  arsip", 1, "Lemari Arsip", "spelling"),
    ]


def test_merges_synonym_seen_only_in_multi_item_values(spark):
    rows = [
        (f"{verb} {item}", [item.title()])
        for verb in VERBS
        for item in ("lemari arsip", "kursi")
    ]
    rows += [
        (f"kursi dan lemari arsip {place}", ["Kursi", "Almari Berkas"])
        for place in PLACES[:3]
    ]
    synonyms_df = discover_synonyms(
        spark.createDataFrame(rows, "raw_value string, labels array<string>")
    )
    assert collect_tuples(synonyms_df.dropna()) == [
        ("Almari Berkas", 3, "Lemari Arsip", "usage")
    ]


def test_discovered_synonyms_share_canonical_taxonomy_label(spark, generated_dir):
    canonical_labels = dict(
        run_sql(
            generated_dir,
            f"SELECT DISTINCT label, canonical_label FROM ({CANONICAL_LABELS_SQL})",
        )[1]
    )
    merges = [
        row
        for row in learned.synonym_discovery(spark, generated_dir).collect()
        if row.evidence == "usage"
    ]
    correct_merges = [
        row
        for row in merges
        if canonical_labels[row.label]
        and canonical_labels[row.label] == canonical_labels[row.canonical_label]
    ]
    assert len(correct_merges) == len(merges) >= 10


@pytest.mark.parametrize("dataset", ["odd_dir", "empty_dir"])
def test_every_label_maps_to_one_unmerged_canonical_label(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    rows = learned.synonym_discovery(spark, folder).collect()
    _, labels = run_sql(folder, "SELECT DISTINCT unnest(labels) FROM value_mappings")
    assert sorted(row.label for row in rows) == sorted(
        label for (label,) in labels if label and label.strip()
    )
    assert {row.canonical_label for row in rows} == {
        row.label for row in rows if row.evidence is None
    }
