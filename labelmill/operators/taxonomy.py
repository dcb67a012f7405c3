"""Operators for a manually maintained category hierarchy, which may contain cycles and dangling references."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.labels import to_label_set
from labelmill.functions.text import has_text, extract_lowercase_words, strip
from labelmill.operators.joins import lookup_join
from labelmill.workspace import materialize_with_metrics


def compute_transitive_closure(taxonomy: DataFrame, edge_column: str) -> DataFrame:
    """Return every ``reached_no`` reachable via ``edge_column`` per category and label, with the minimum ``hops``.

    Each category reaches itself in 0 hops. Every iteration doubles the search depth, so even long chains need few
    iterations, and cycles terminate once they reach no new categories.
    """
    keys = ("category_no", "label")
    closure = taxonomy.select(
        *keys,
        F.posexplode(F.array("category_no", edge_column)).alias("hops", "reached_no")
    )
    closure = closure.filter(F.col("reached_no").isNotNull())
    depth = max_hops = 1
    while max_hops == depth:
        frontier = closure.filter(F.col("hops") == depth).select(
            *keys, F.col("reached_no").alias("via")
        )
        next_paths = closure.select(
            F.col("category_no").alias("via"),
            "reached_no",
            (F.col("hops") + depth).alias("hops"),
        )
        extended_paths = closure.unionByName(
            lookup_join(frontier, next_paths, ["via"], "inner").drop("via")
        )
        shortest_paths = extended_paths.groupBy(*keys, "reached_no").agg(
            F.min("hops").alias("hops")
        )
        closure, metrics = materialize_with_metrics(
            shortest_paths, farthest=F.max("hops")
        )
        depth, max_hops = 2 * depth, metrics["farthest"]
    return closure


def match_terms(values: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the active labels whose terms occur in each distinct value, with the match position as ``first_word``.

    Terms match whole lowercase words. A match nested in a longer one is dropped, so specific terms take precedence
    over broad ones. The join key is the term's first word; the remaining words are checked by a filter.
    """
    terms = (
        taxonomy.filter(F.col("replaced_by").isNull())
        .select("label", F.explode("terms").alias("term"))
        .select("label", extract_lowercase_words("term").alias("term"))
        .withColumn("word", F.get("term", 0))
    )
    tokenized = values.select(
        "raw_value", extract_lowercase_words("raw_value").alias("words")
    )
    word_positions = tokenized.select(
        "*", F.posexplode_outer("words").alias("offset", "word")
    )
    length = F.array_size("term")
    # When sorted by start, longest first, a match is nested if and only if an earlier one ends at or after its end.
    match = F.struct(
        "offset",
        (-length).alias("shortness"),
        (F.col("offset") + length).alias("end"),
        "label",
    )
    # As long as the terms can be broadcast, both aggregations reuse the partitioning from deduplicating the values.
    return (
        lookup_join(word_positions, terms, ["word"], "inner")
        .filter(F.slice("words", F.col("offset") + 1, length) == F.col("term"))
        .groupBy("raw_value")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
        .select("raw_value", F.inline(_drop_nested_matches(F.col("matches"))))
        .groupBy("raw_value", "label")
        .agg((F.min("offset") + 1).alias("first_word"))
    )


def _drop_nested_matches(matches: Column) -> Column:
    def append_unless_nested(acc: Column, match: Column) -> Column:
        last = F.element_at(acc, -1)
        is_same_span = (match["offset"] == last["offset"]) & (
            match["end"] == last["end"]
        )
        return F.when(
            is_same_span | (match["end"] > last["end"]), F.array_append(acc, match)
        ).otherwise(acc)

    return F.aggregate(
        F.slice(matches, 2, F.array_size(matches)),
        F.slice(matches, 1, 1),
        append_unless_nested,
    )


def resolve_labels(mappings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return one row per non-blank label of each mapping, with its active category and the ``hops`` to reach it.

    ``resolution`` is 'current', 'replaced', 'broken' if the replacement chain has a cycle or a dangling reference,
    or 'unknown' if no category has the label. Matching ignores case and surrounding whitespace.
    """
    active_categories = taxonomy.filter(F.col("replaced_by").isNull()).select(
        F.col("category_no").alias("reached_no"),
        F.col("label").alias("canonical_label"),
    )
    # For duplicate names, take the lowest category number, then the active category in its replacement chain, if any.
    final_hops = F.when(F.col("canonical_label").isNotNull(), F.col("hops")).alias(
        "hops"
    )
    candidate = F.struct(
        "category_no", F.isnull("canonical_label"), "canonical_label", final_hops
    )
    categories_by_name = (
        lookup_join(
            compute_transitive_closure(taxonomy, "replaced_by"),
            active_categories,
            ["reached_no"],
        )
        .groupBy(F.lower(strip("label")).alias("name"))
        .agg(F.min(candidate).alias("category"))
    )
    labels = mappings.select(
        "mapping_id", F.posexplode("labels").alias("offset", "label")
    ).filter(has_text("label"))
    hops = F.col("category.hops")
    resolution = (
        F.when(F.col("category").isNull(), "unknown")
        .when(hops == 0, "current")
        .when(hops > 0, "replaced")
    )
    return lookup_join(
        labels.withColumn("name", F.lower(strip("label"))), categories_by_name, ["name"]
    ).select(
        "mapping_id",
        (F.col("offset") + 1).alias("label_no"),
        "label",
        "category.canonical_label",
        "category.hops",
        resolution.otherwise("broken").alias("resolution"),
    )


def drop_ancestor_labels(mappings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Remove nulls from each mapping's ``labels``, along with any label that is a strict ancestor of another.

    Order and duplicates are preserved. Most mappings have a single label; only the rest are joined and shuffled.
    """
    names = taxonomy.select(
        F.col("category_no").alias("reached_no"), F.col("label").alias("broader")
    )
    ancestors = lookup_join(
        _get_label_ancestors(taxonomy), names, ["reached_no"], "inner"
    ).select("label", "broader")
    strict_ancestors = ancestors.subtract(ancestors.select("broader", "label"))
    ancestor_lookup = strict_ancestors.groupBy("label").agg(
        F.collect_list("broader").alias("broader")
    )

    label_lists = mappings.select("mapping_id", "labels")
    is_multi_label = F.array_size("labels") > 1
    multi_label = (
        lookup_join(
            label_lists.filter(is_multi_label).withColumn(
                "label", F.explode(F.array_distinct("labels"))
            ),
            ancestor_lookup,
            ["label"],
        )
        .groupBy("mapping_id", "labels")
        .agg(F.flatten(F.collect_list("broader")).alias("broad"))
    )
    specific_labels = F.filter(
        "labels", lambda label: label.isNotNull() & ~F.array_contains("broad", label)
    )
    pruned = multi_label.unionByName(
        label_lists.filter(~is_multi_label).withColumn("broad", F.array())
    ).withColumn("kept", specific_labels)
    n_removed = F.array_size("labels") - F.array_size("kept")
    return pruned.select(
        "mapping_id", F.col("kept").alias("labels"), n_removed.alias("n_removed")
    )


def roll_up_counts(label_counts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Roll up ``labels`` and their ``n_rows`` into each category's direct row count and total including descendants.

    A row counts once per category, even if several of its labels roll up to it. Rows are pre-aggregated by label set,
    so the hierarchy is traversed once per set.
    """
    label_sets = label_counts.groupBy(to_label_set("labels").alias("labels")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    counts = (
        lookup_join(
            label_sets.withColumn("label", F.explode_outer("labels")),
            _get_label_ancestors(taxonomy),
            ["label"],
            "inner",
        )
        .groupBy("labels", "n_rows", F.col("reached_no").alias("category_no"))
        .agg(F.min("hops").alias("hops"))
        .groupBy("category_no")
        .agg(
            F.sum(F.when(F.col("hops") == 0, F.col("n_rows"))).alias("direct"),
            F.sum("n_rows").alias("total"),
        )
    )
    return taxonomy.join(counts, "category_no", "left").select(
        "category_no",
        "label",
        F.zeroifnull("direct").alias("direct_rows"),
        F.zeroifnull("total").alias("total_rows"),
    )


def _get_label_ancestors(taxonomy: DataFrame) -> DataFrame:
    """Return each label's own categories and all of their ancestors."""
    return compute_transitive_closure(taxonomy, "parent_no").select(
        "label", "reached_no", "hops"
    )
