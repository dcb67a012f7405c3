"""Unsupervised category discovery from a column's values, with no taxonomy or pretrained model.

A value such as 'Pembelian meja rapat 180 cm Desa Sukamaju' starts with an action, followed by an item name and then
details. Unigram and bigram counts over the whole column reveal this structure:

* a leading word often appears first and is not associated with any particular next word;
* the words of a name are collocated (they co-occur far more often than by chance), as are a number and its unit.

A value's head phrase is the sequence of collocated words starting at its first non-leading word. Head phrases shared
by several values become the categories. A ``PhraseModel`` trained on those values then classifies the rest, which are
mostly misspelled. Each item in a multi-item value is treated as a separate value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.binding import evaluate_once
from labelmill.functions.labels import MAX_LABEL_WORDS, OTHER_LABEL
from labelmill.functions.text import CONJUNCTION, extract_lowercase_words, pieces
from labelmill.operators.frames import (
    aggregate_by_row_key,
    repartition_if_small,
    explode_with_row_key,
)
from labelmill.operators.joins import lookup_join, materialize_with_size
from labelmill.operators.learning import PhraseModel
from labelmill.workspace import materialize, materialize_with_count

#: A leading word appears first in at least this share of its occurrences and is not collocated with the next word.
LEADING_WORD_SHARE = 0.4
#: A bigram is a collocation if its count in excess of chance is at least this share of its rarer word's count.
COLLOCATION_SHARE = 0.15
#: Minimum ratio of a head phrase's count to its rarest word's count. Filters out fragments of misspelled names.
WHOLE_NAME_SHARE = 0.08
#: Minimum confidence to assign an unmatched value to a category. It must also contain a word of the category name.
MIN_CONFIDENCE = 0.2


def discover_categories(values: DataFrame, min_values: int = 3) -> DataFrame:
    """Add ``categories`` to the output of ``count_column_values``, with one entry per item in the value, in order.

    ``category`` is the first entry and ``category_values`` is the number of values with that ``category``.
    ``placed_by`` records how it was assigned: 'head' (head phrase), 'similar' (phrase model) or 'nothing' (fallback to
    ``OTHER_LABEL``). A category requires at least ``min_values`` distinct items, regardless of the column's size.
    """
    value_items = F.transform(pieces("raw_value"), lambda item: F.lower(item))
    items = materialize(
        explode_with_row_key(values, value_items).withColumnRenamed("item", "thing")
    )
    assignments = _assign_categories(
        items.select(F.col("thing").alias("raw_value")).dropna().distinct(), min_values
    )
    joined = lookup_join(
        items, assignments.withColumnRenamed("raw_value", "thing"), ["thing"]
    )
    sorted_items = F.sort_array(
        F.collect_list(F.struct("offset", "category", "placed_by"))
    )
    per_value = aggregate_by_row_key(
        joined.fillna({"category": OTHER_LABEL, "placed_by": "nothing"}),
        sorted_items.alias("things"),
    )
    first_item = F.col("things")[0]
    categorized = materialize(
        per_value.select(
            "raw_value",
            "n_rows",
            first_item.category,
            first_item.placed_by,
            "things.category",
        ).toDF("raw_value", "n_rows", "category", "placed_by", "categories")
    )
    counts = categorized.groupBy("category").agg(F.count("*").alias("category_values"))
    return lookup_join(categorized, counts, ["category"], "inner").select(
        *categorized.columns, "category_values"
    )


def _assign_categories(items: DataFrame, min_values: int) -> DataFrame:
    """Add ``category`` and ``placed_by`` to each single-item ``raw_value``, dropping items that get no category."""
    items, n_items = materialize_with_count(items)
    with_heads = materialize(_with_head_phrases(items, n_items, min_values))
    category_names = (
        with_heads.groupBy("head")
        .agg(F.count("*").alias("n_values"), F.min("rarest_word").alias("rarest_word"))
        .filter(
            F.col("n_values")
            >= F.greatest(F.lit(min_values), WHOLE_NAME_SHARE * F.col("rarest_word"))
        )
        .select("head", _format_category_name(F.col("head")).alias("category"))
    )
    joined = lookup_join(with_heads, category_names, ["head"]).select(
        "raw_value", "category"
    )
    matched = joined.filter(F.col("category").isNotNull())
    unmatched = joined.filter(F.col("category").isNull())

    model = PhraseModel.train(matched.withColumn("labels", F.array("category")))
    label_words = F.filter(
        extract_lowercase_words("predicted_label"), lambda word: word.rlike(r"^\p{L}")
    )
    is_confident = (F.col("confidence_score") >= MIN_CONFIDENCE) & F.arrays_overlap(
        extract_lowercase_words("raw_value"), label_words
    )
    predictions = model.predict(unmatched.drop("category")).filter(is_confident)
    return matched.withColumn("placed_by", F.lit("head")).union(
        predictions.select("raw_value", "predicted_label", F.lit("similar"))
    )


def _format_category_name(head: Column) -> Column:
    """Title-case the head phrase up to its first digit, so that units stay lowercase."""
    return F.concat(
        F.initcap(F.regexp_extract(head, "^[^0-9]*", 0)),
        F.regexp_extract(head, "[0-9].*", 0),
    )


def _with_head_phrases(
    values: DataFrame, total_values: int, min_values: int
) -> DataFrame:
    """Add each value's ``head`` phrase and ``rarest_word``, the column-wide count of that phrase's rarest word."""

    def build_bigrams(words: Column) -> Column:
        previous_words = F.slice(F.array_prepend(words, ""), 1, F.array_size(words))
        return F.arrays_zip(previous_words, words).cast(
            "array<struct<before: string, word: string>>"
        )

    bigrams = evaluate_once(extract_lowercase_words("raw_value"), build_bigrams)
    tokens = (
        explode_with_row_key(repartition_if_small(values), bigrams)
        .select("*", "item.*")
        .drop("item")
    )
    tokenized_values = aggregate_by_row_key(
        lookup_join(
            tokens,
            _compute_bigram_stats(tokens, total_values, min_values),
            ["before", "word"],
        ),
        F.sort_array(
            F.collect_list(F.struct("offset", "word", "n_word", "sticks", "opens"))
        ).alias("line"),
    )
    token_array = F.col("line")

    def is_head_start(token: Column) -> Column:
        next_is_collocated = F.coalesce(
            F.get(token_array, token.offset + 1).sticks, F.lit(False)
        )
        return (
            token.word.rlike(r"^\p{L}{2}")
            & (token.word != CONJUNCTION)
            & (~token.opens | next_is_collocated)
        )

    continuation_flags = F.array_append(
        F.slice(token_array.sticks, F.col("start") + 2, MAX_LABEL_WORDS - 1), False
    )
    head_tokens = F.slice(
        token_array,
        F.col("start") + 1,
        F.array_position(continuation_flags, False).cast("int"),
    )
    return (
        tokenized_values.withColumn(
            "start", F.get(F.filter(token_array, is_head_start), 0).offset
        )
        .withColumns(
            {
                "head": F.array_join(head_tokens.word, " "),
                "rarest_word": F.array_min(head_tokens.n_word),
            }
        )
        .drop("line", "start")
    )


def _compute_bigram_stats(
    tokens: DataFrame, total_values: int, min_values: int
) -> DataFrame:
    """Compute statistics for each (``before``, ``word``) bigram.

    ``n_word`` is the word's count, ``sticks`` flags collocations, and ``opens`` flags words that often start a value.
    """
    bigrams = materialize(
        tokens.groupBy("before", "word").agg(F.count("*").alias("n_pair"))
    )
    n_first = F.sum(F.when(F.col("before") == "", F.col("n_pair"))).alias("n_first")
    word_counts = materialize_with_size(
        bigrams.groupBy("word").agg(F.sum("n_pair").alias("n_word"), n_first)
    )
    prev_counts = word_counts.part(lambda df: df.drop("n_first")).renamed(
        "before", "n_before"
    )
    # Discount the first few occurrences, or any two rare words would form a collocation. Common words co-occur by
    # chance more often, so they get a larger discount.
    expected_count = (
        min_values - 1 + F.col("n_word") / max(total_values, 1) * F.col("n_before")
    )
    is_collocation = F.col("n_pair") - expected_count >= COLLOCATION_SHARE * F.least(
        "n_word", "n_before"
    )
    is_boundary = F.col("before").isin("", CONJUNCTION) | (F.col("word") == CONJUNCTION)
    return lookup_join(
        lookup_join(bigrams, word_counts, ["word"]),
        prev_counts,
        ["before"],
        key_source=bigrams,
    ).select(
        "before",
        "word",
        "n_word",
        ((is_collocation | F.col("before").rlike("^[0-9]+$")) & ~is_boundary).alias(
            "sticks"
        ),
        (F.zeroifnull("n_first") >= LEADING_WORD_SHARE * F.col("n_word")).alias(
            "opens"
        ),
    )
