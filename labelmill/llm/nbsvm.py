"""An NBSVM text classifier (Wang and Manning, 2012): a linear support vector machine on naive Bayes features.

Features are binary indicators of hashed word unigrams and bigrams, and of word shape n-grams up to length three. Each
is scaled by its log-count ratio between the two classes, and the vector is L2-normalised.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.errors import require_at_least
from labelmill.llm.batches import (
    map_batches,
    slice_batches,
    sorted_unique,
    with_arrow_columns,
)
from labelmill.llm.documents import text_or_empty
from labelmill.llm.words import TokenizedTexts, mix64
from labelmill.operators.joins import lookup_join
from labelmill.workspace import materialize_with_metrics

#: Features are hashed to this many bits, which fixes the model size at 8 MB.
FEATURE_BITS = 20
#: Approximate total number of features in the examples that one task trains on.
FEATURES_PER_BLOCK = 3_000_000
#: Scales the margin before the logistic function is applied, so margins of -1 and 1 score 2% and 98%.
SCORE_SLOPE = 4

_N_FEATURES = 1 << FEATURE_BITS
# A word's shape is the character class of its first and last byte, and whether it repeats the previous word. Each
# ASCII symbol is its own class, and all non-ASCII bytes count as lowercase letters.
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = _BYTE_SHAPE_TABLE[0x80:] = ord("a")


@dataclass(frozen=True)
class NbSvm:
    """A fitted model with per-feature log-count ``ratios`` and ``weights``. An extra final weight is the bias."""

    ratios: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        cost: float = 1.0,
        min_count: int = 3,
    ) -> "NbSvm":
        """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1.

        At most ``max_examples`` labelled ids are sampled, by smallest hash. Spark counts their features per class, and
        features found in fewer than ``min_count`` texts are ignored. Each task then fits one block of examples by dual
        coordinate descent, with ``cost`` as the penalty for margin violations, and the weights are averaged.

        Null ids, null labels and ids with conflicting labels are skipped. Duplicate rows count once. With no training
        examples, every text scores 0.5.
        """
        require_at_least(1, max_examples=max_examples, min_count=min_count)
        labelled_docs = lookup_join(
            docs.select("doc_id", text_or_empty("text")),
            _sample_labels(labels, max_examples),
            ["doc_id"],
            "inner",
        )
        features = map_batches(
            labelled_docs, _to_examples, "doc_id long, label int, features array<int>"
        ).distinct()
        examples, metrics = materialize_with_metrics(
            features, n_features=F.sum(F.size("features"))
        )
        ratios = _log_count_ratios(examples, min_count)

        n_blocks = max(1, math.ceil((metrics["n_features"] or 0) / FEATURES_PER_BLOCK))
        broadcast_ratios = docs.sparkSession.sparkContext.broadcast(ratios)
        block_weights = examples.groupBy(
            F.pmod(F.hash("doc_id"), n_blocks)
        ).applyInArrow(
            lambda block: _fit_block(block, broadcast_ratios.value, cost),
            "feature long, weight double",
        )
        weight_sums = (
            block_weights.groupBy("feature")
            .agg(F.sum("weight").alias("weight"))
            .toArrow()
        )
        weights = np.zeros(_N_FEATURES + 1, np.float32)
        weights[weight_sums["feature"].to_numpy()] = (
            weight_sums["weight"].to_numpy() / n_blocks
        )
        return cls(ratios, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, based only on the full ``text``. Higher scores mean label 1 is more likely.

        A null or empty text is scored by the bias alone.
        """
        model = docs.sparkSession.sparkContext.broadcast((self.ratios, self.weights))
        return with_arrow_columns(
            docs, [text_or_empty("text")], partial(_score, model=model), "score double"
        )


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
    words = TokenizedTexts(texts)
    is_repeat = (words.hashes == words.earlier(words.hashes, 1)).astype(np.uint64)
    shapes = mix64(
        _BYTE_SHAPE_TABLE[words.data[words.starts]] << 16
        | _BYTE_SHAPE_TABLE[words.data[words.ends - 1]] << 8
        | is_repeat
    )
    hashes = np.stack(
        [
            words.ngrams(1),
            words.ngrams(2),
            *(words.ngrams(width, shapes) for width in (1, 2, 3)),
        ]
    )
    packed_pairs = sorted_unique(
        (
            words.text_no << FEATURE_BITS | (hashes >> 64 - FEATURE_BITS).view(np.int64)
        ).ravel()
    )
    return packed_pairs >> FEATURE_BITS, packed_pairs & _N_FEATURES - 1


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    n_weights: int,
    cost: float,
    tolerance: float = 0.01,
    max_epochs: int = 50,
) -> np.ndarray:
    """Return the weights that minimise ``|w|^2 / 2 + cost * sum(max(0, 1 - w @ x))`` (Hsieh et al., 2008).

    Each row x is a sparse (indices, values) pair. It must be pre-multiplied by its class sign and not all zero.
    """
    weights = np.zeros(n_weights)
    duals = [0.0] * len(rows)
    squared_norms = [float(values @ values) for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, values = rows[i]
            dual = min(
                max(
                    duals[i]
                    + (1 - float(weights[indices] @ values)) / squared_norms[i],
                    0.0,
                ),
                cost,
            )
            if step := dual - duals[i]:
                weights[indices] += step * values
                duals[i] = dual
                max_step = max(max_step, abs(step) * squared_norms[i])
        if max_step < tolerance:
            break
    return weights


def _sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    label = F.col("label").cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    consistent_labels = label_ranges.filter(F.col("label") == F.col("highest")).drop(
        "highest"
    )
    return consistent_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)


def _to_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_batches(batches):
        text_indices, features = extract_text_features(batch["text"])
        feature_lists = pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(batch) + 1)),
            features.astype(np.int32),
        )
        yield {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "features": feature_lists,
        }


def _log_count_ratios(examples: DataFrame, min_count: int) -> np.ndarray:
    by_feature = examples.select(
        "label", F.explode("features").alias("feature")
    ).groupBy("feature")
    feature_counts = by_feature.agg(
        F.sum("label").alias("ones"), F.count("*").alias("all")
    )
    table = feature_counts.filter(F.col("all") >= min_count).toArrow()
    pos_counts = table["ones"].to_numpy() + 1.0
    neg_counts = table["all"].to_numpy() - pos_counts + 2.0
    ratios = np.zeros(_N_FEATURES, np.float32)
    ratios[table["feature"].to_numpy()] = np.log(
        pos_counts / pos_counts.sum()
    ) - np.log(neg_counts / neg_counts.sum())
    return ratios


def _fit_block(examples: pa.Table, ratios: np.ndarray, cost: float) -> pa.Table:
    examples, rows = examples.sort_by("doc_id"), []
    for features, label in zip(examples["features"], examples["label"].to_pylist()):
        indices = features.values.to_numpy()
        indices = indices[ratios[indices] != 0]
        values = ratios[indices] / (np.linalg.norm(ratios[indices]) or 1)
        rows.append(
            (
                np.append(indices, _N_FEATURES),
                np.append(values, 1.0) * (1 if label else -1),
            )
        )
    weights = dual_coordinate_descent(rows, _N_FEATURES + 1, cost)
    nonzero_indices = np.flatnonzero(weights)
    return pa.table({"feature": nonzero_indices, "weight": weights[nonzero_indices]})


def _score(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[dict]:
    ratios, weights = model.value
    for batch in slice_batches(batches):
        text_indices, features = extract_text_features(batch["text"])
        values = ratios[features]
        norms = np.sqrt(np.bincount(text_indices, values * values, len(batch)))
        margins = np.bincount(
            text_indices, values * weights[features], len(batch)
        ) / np.where(norms, norms, 1)
        yield {"score": (1 + np.tanh(SCORE_SLOPE / 2 * (margins + weights[-1]))) / 2}
