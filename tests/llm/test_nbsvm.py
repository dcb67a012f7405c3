"""Tests for NB-SVM solver optimality and classifier accuracy on held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelmill.llm import nbsvm
from labelmill.llm.nbsvm import NbSvm, dual_coordinate_descent
from labelmill.llm.queries import quality_scores
from labelmill.operators.frames import create_small_dataframe
from tests.llm.corpus import ZipfTextGenerator, collect_by_id, documents


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, label int")


def test_solver_finds_maximum_margin():
    rows = [
        (np.array([0]), np.array([2.0])),
        (np.array([1]), np.array([-0.5])),
        (np.array([0]), np.array([9.0])),
    ]
    assert dual_coordinate_descent(rows, 3, cost=100) == pytest.approx([0.5, -2, 0])
    assert dual_coordinate_descent(rows, 3, cost=1) == pytest.approx([0.5, -0.5, 0])


def test_solver_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(0.4, 1, (80, 5))
    weights = dual_coordinate_descent(
        [(np.arange(5), point) for point in points], 5, 0.5, 1e-9, max_epochs=5000
    )

    def loss(candidate):
        return (
            candidate @ candidate / 2
            + 0.5 * np.maximum(0, 1 - points @ candidate).sum()
        )

    assert all(
        loss(weights) <= loss(weights + step) for step in rng.normal(0, 0.01, (500, 5))
    )


@pytest.mark.parametrize("features_per_block", [5_000, 10**9])
def test_learns_word_order_regardless_of_block_size(
    spark, monkeypatch, features_per_block
):
    monkeypatch.setattr(nbsvm, "FEATURES_PER_BLOCK", features_per_block)
    gen = ZipfTextGenerator()
    docs = documents(
        spark,
        [
            f"{gen.text(20)} {('good not', 'not good')[n % 2]} {gen.text(9)}"
            for n in range(500)
        ],
    )
    model = NbSvm.fit(
        docs, labels(spark, [(n, n % 2) for n in range(400)]), max_examples=300
    )
    held_out = model.score(docs.filter("doc_id >= 400")).collect()
    assert sum(round(row.score) == row.doc_id % 2 for row in held_out) >= 97


def test_ignores_invalid_and_duplicate_labels(spark):
    docs = documents(
        spark, ["a b", "a c", "a d", "x y", "x z", "x w", None, "a x", (None, "a a")]
    )
    clean_labels = [(n, int(n < 3)) for n in range(7)]
    dirty_labels = [
        *clean_labels,
        *clean_labels,
        (7, 0),
        (7, 1),
        (None, 1),
        (0, None),
        (1, 7),
        (99, 1),
    ]
    expected = NbSvm.fit(docs, labels(spark, clean_labels)).weights
    assert np.array_equal(
        NbSvm.fit(docs.union(docs), labels(spark, dirty_labels)).weights, expected
    )
    assert {
        row.score for row in NbSvm.fit(docs, labels(spark, [])).score(docs).collect()
    } == {0.5}


def test_predicts_held_out_labels_without_leakage(spark, generated_dir, tmp_path):
    scores = collect_by_id(quality_scores(spark, generated_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels_df = spark.read.parquet(f"{generated_dir}/labels.parquet")
    held_out = [row for row in labels_df.collect() if scores[row.doc_id].held_out]
    assert sum(
        scores[row.doc_id].predicted == row.quality for row in held_out
    ) >= 0.95 * len(held_out)

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out]).cast("int")
    labels_df.withColumn(
        "quality", F.col("quality").bitwiseXOR(is_held_out)
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{generated_dir}/documents.parquet")
    assert collect_by_id(quality_scores(spark, str(tmp_path))) == scores
