"""Reject documents that are too short, too repetitive, or n-gram perplexity outliers for their language.

Garbled text and word lists have much higher perplexity than prose; looping and templated text has very low perplexity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.llm.batches import map_batches, slice_batches
from labelmill.llm.documents import (
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from labelmill.llm.kneser_ney import KneserNeyModel, fit_kneser_ney, sparing_disk
from labelmill.llm.words import TokenizedTexts, combine_hashes
from labelmill.operators.joins import Measured, lookup_join, materialize_with_size

MIN_WORDS = 20
#: A text fails if more than this percentage of its words fall within repeated n-grams of ``REPEAT_WINDOW`` words.
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_FAMILY_WORDS = 3
_TEXT_KEY_COLUMNS = ("text_key", "text_check")
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "perplexity",
)
_METRICS_SCHEMA = (
    "text_key long, text_check int, lang string, family long, n_real_words long, "
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
)
# ASCII whitespace and UTF-8 continuation bytes.
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_IS_WORDLIKE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class QualityRules:
    """A language model fitted on ``corpus``, with per-text ``scores`` and the median log perplexity per language."""

    model: KneserNeyModel
    medians: Measured
    corpus: DataFrame
    scores: Measured

    @classmethod
    def fit(cls, docs: DataFrame, **model_settings) -> "QualityRules":
        """Fit the model and compute the medians over all documents. ``model_settings`` go to ``fit_kneser_ney``.

        The model overfits heavily duplicated text, so documents with the same MinHash count once toward the median.
        """
        model = fit_kneser_ney(
            docs.select(text_or_empty("text"), text_or_empty("lang")), **model_settings
        )
        scores = _score_distinct_texts(docs, model)
        minhash_groups = (
            scores.rows.dropna()
            .groupBy("lang", "family")
            .agg(F.max(F.log2("perplexity")).alias("bits"))
        )
        # Bucketing to 0.01 bits limits each language to a few thousand rows, regardless of its document count.
        histogram = minhash_groups.groupBy(
            "lang", F.round("bits", 2).alias("bits")
        ).count()
        medians = materialize_with_size(
            histogram.groupBy("lang").agg(F.percentile("bits", 0.5, F.col("count")))
        )
        return cls(model, medians, docs, scores)

    def judge(
        self, docs: DataFrame, lower_power: float = 0.2, upper_power: float = 1.25
    ) -> DataFrame:
        """Add quality metrics, per-language perplexity bounds, and the ``base_failed`` and ``kept`` flags.

        The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
        lines that duplicate an earlier line), ``n_repeat_words`` and ``perplexity``. ``base_failed`` flags documents
        that are too short or too repetitive. The rest are kept if their perplexity is between ``min_perplexity`` and
        ``max_perplexity``: the language's median raised to ``lower_power`` and ``upper_power``. The lower bound is
        lenient: duplication alone only pushes a text below it when its copies make up several percent of the language.

        Null or empty text has no words and a null perplexity, and fails. A null ``lang`` is treated as its own
        language, and languages not seen by ``fit`` have no bounds. Ids are not read, and duplicate rows get the same
        result. Scores are reused if ``docs`` is the DataFrame that was passed to ``fit``.
        """
        scores = (
            self.scores
            if docs is self.corpus
            else _score_distinct_texts(docs, self.model)
        )
        key_col, metrics_col, lang_col, median_col = (
            unique_column_name(docs, prefix)
            for prefix in ("_text", "_found", "_lang", "_median")
        )
        metrics_lookup = scores.part(
            lambda df: df.select(
                F.struct(*_TEXT_KEY_COLUMNS).alias(key_col),
                F.struct(*_METRIC_COLUMNS).alias(metrics_col),
            )
        )
        with_keys = docs.withColumns(
            {key_col: F.struct(*_text_key()), lang_col: text_or_empty("lang")}
        )
        with_medians = lookup_join(
            with_keys, self.medians.renamed(lang_col, median_col), [lang_col]
        )
        with_metrics = with_struct_fields(
            lookup_join(with_medians, metrics_lookup, [key_col], key_source=with_keys),
            F.col(metrics_col),
        )

        lower_bound, upper_bound = (
            F.pow(2, F.col(median_col) * power) for power in (lower_power, upper_power)
        )
        too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
            "n_words"
        )
        base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
        passes_filters = ~base_failed & F.coalesce(
            F.col("perplexity").between(lower_bound, upper_bound), F.lit(True)
        )
        result_columns = {
            "min_perplexity": lower_bound,
            "max_perplexity": upper_bound,
            "base_failed": base_failed,
            "kept": passes_filters,
        }
        return with_metrics.withColumns(result_columns).drop(
            key_col, metrics_col, lang_col, median_col
        )


def _text_key() -> list[Column]:
    """Return two hash columns that form a 96-bit key for a (text, language) pair."""
    return [
        hash_fn(text_or_empty("text"), text_or_empty("lang")).alias(name)
        for hash_fn, name in zip((F.xxhash64, F.hash), _TEXT_KEY_COLUMNS)
    ]


def _score_distinct_texts(docs: DataFrame, model: KneserNeyModel) -> Measured:
    """Compute quality metrics for each distinct text.

    Perplexity is normalized by the number of words that start or end with a letter or digit, so standalone pipes and
    bullets add bits without increasing the denominator. The training data includes low-quality text, so the model is
    not trusted on words containing ``SYMBOLS``.
    """
    texts = docs.select(*_text_key(), text_or_empty("text"), text_or_empty("lang"))
    metrics = map_batches(texts, _compute_text_metrics, _METRICS_SCHEMA).distinct()
    perplexity = F.when(
        F.col("n_words") > 0,
        F.pow(2, F.col("bits") / F.greatest("n_real_words", F.lit(1))),
    )
    with sparing_disk(docs.sparkSession):
        scored = metrics.join(model.bits(texts, SYMBOLS), "text_key")
        return materialize_with_size(
            scored.withColumn("perplexity", perplexity).select(
                *_TEXT_KEY_COLUMNS, "lang", "family", *_METRIC_COLUMNS
            )
        )


def _compute_text_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_batches(batches):
        words, texts = (
            TokenizedTexts(batch["text"]),
            batch["text"].cast(pa.large_binary()).to_pylist(),
        )
        is_wordlike = (
            _IS_WORDLIKE[words.data[words.starts]]
            | _IS_WORDLIKE[words.data[words.ends - 1]]
        )
        minhashes = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(
            minhashes, words.text_no, words.ngrams(_FAMILY_WORDS).view(np.int64)
        )
        yield {name: batch[name] for name in (*_TEXT_KEY_COLUMNS, "lang")} | {
            "family": minhashes,
            "n_real_words": np.bincount(
                words.text_no[is_wordlike], minlength=len(batch)
            ),
            "n_words": words.counts,
            "word_chars": [
                len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES))
                for text in texts
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": _count_repeated_words(words),
        }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    ngram_ends = np.flatnonzero(words.place >= REPEAT_WINDOW - 1)
    ngram_hashes = combine_hashes(
        words.text_no.view(np.uint64), words.ngrams(REPEAT_WINDOW)
    )[ngram_ends]
    sort_order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[sort_order]) == 0)
    repeated_ends = ngram_ends[
        sort_order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_ends - offset] = True
    return np.bincount(words.text_no[is_repeated], minlength=len(words.counts))
