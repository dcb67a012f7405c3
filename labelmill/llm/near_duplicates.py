"""Group near-duplicate documents by their word shingles, using circulant MinHash, LSH banding and exact verification.

No step enumerates all pairs in a bucket, and bucket sizes are not capped:

1. Documents with identical shingle sets are linked to a single representative.
2. Each bucket picks its best-connected member as its pivot. Buckets with the same pivot form one candidate cluster, so
   every candidate pair shares a cluster, and a text is shuffled once per cluster instead of once per band.
3. A task compares a cluster's full shingle sets and returns only the edges needed to connect the matches. A large
   cluster is partitioned into blocks of bounded size, each including the pivot.
4. Members of a large cluster that are still disconnected from its pivot are then compared with all its other blocks,
   unless they have too many unique shingles to reach the similarity threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.errors import SettingsError, require_at_least
from labelmill.llm.batches import map_batches, slice_batches
from labelmill.llm.documents import text_or_empty, row_key, unique_column_name
from labelmill.llm.minhash import (
    CirculantMinHash,
    compute_num_bands,
    build_shingle_sets,
    find_spanning_edges,
)
from labelmill.operators.components import connected_components
from labelmill.operators.joins import (
    Measured,
    lookup_join,
    prefilter_by_keys,
    materialize_with_size,
)
from labelmill.workspace import materialize, materialize_with_count

# Added to each document's shingle count when sizing blocks, which also bounds the number of short texts per block.
_DOCUMENT_OVERHEAD = 250
_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_hash binary, buckets array<long>"
)


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose ``shingle_words``-word shingles have a Jaccard similarity of at least ``min_percent``.

    Words are split on ASCII whitespace, and ASCII letters are lower-cased. A text with too few words produces a single
    shingle. Null or blank texts have no shingles and never match; nor do rows with a null ``doc_id``. Rows with the
    same id are versions of one document, and their matches are combined. A task compares at most about twice
    ``block_shingles`` shingles at a time.
    """

    shingle_words: int = 5
    min_percent: int = 80
    block_shingles: int = 400_000

    def __post_init__(self):
        require_at_least(
            1, shingle_words=self.shingle_words, block_shingles=self.block_shingles
        )
        if not 50 <= self.min_percent <= 100:
            raise SettingsError(
                f"min_percent must be from 50 to 100, not {self.min_percent}"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

        ``component_id`` is the smallest id in the connected component, and ``kept`` is true for rows with that id.
        """
        return self._grouped(docs).drop("text_hash")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, keeping all columns of one row per group: the smallest id, once even if repeated."""
        key_col = unique_column_name(docs, "_row")
        components = self._grouped(docs).filter(F.col("doc_id").isNotNull())
        id_stats = components.groupBy("doc_id", "kept").agg(
            F.count("*").alias("n_rows"), F.min("text_hash").alias("text_hash")
        )
        duplicate_ids = materialize_with_size(
            id_stats.filter(~F.col("kept") | (F.col("n_rows") > 1))
        )
        single_row_docs = lookup_join(
            docs,
            duplicate_ids.part(lambda ids: ids.select("doc_id")),
            ["doc_id"],
            "anti",
        )
        keys_to_keep = materialize_with_size(
            duplicate_ids.rows.filter("kept").select(
                F.struct("doc_id", "text_hash").alias(key_col)
            )
        )
        if not keys_to_keep.n_rows:
            return single_row_docs
        multi_row_docs = lookup_join(
            docs.withColumn(key_col, row_key()), keys_to_keep, [key_col], "semi"
        ).drop(key_col)
        return single_row_docs.unionByName(multi_row_docs.dropDuplicates(["doc_id"]))

    def _grouped(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            F.col("doc_id").cast("long"),
            F.xxhash64("text").alias("text_hash"),
            text_or_empty("text"),
        )
        sketch_fn = partial(
            _compute_sketches,
            width=self.shingle_words,
            n_bands=compute_num_bands(self.min_percent),
        )
        sketches = materialize(map_batches(texts, sketch_fn, _SKETCH_SCHEMA))
        distinct_sketches, exact_edges = _deduplicate_sketches(
            sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
        )
        clusters = _find_pivot_candidates(distinct_sketches)
        candidates = materialize_with_size(
            lookup_join(
                texts.drop("text_hash"),
                _get_candidate_ids(clusters),
                ["doc_id"],
                "semi",
            ).distinct()
        )

        cluster_sizes = clusters.groupBy("pivot").agg(
            self._blocks_for(F.lit(True)).alias("n_blocks")
        )
        large_clusters = materialize_with_size(
            cluster_sizes.filter(F.col("n_blocks") > 1)
        )
        block_id = _assign_block(F.coalesce("n_blocks", F.lit(1)))
        tile_assignments = lookup_join(clusters, large_clusters, ["pivot"]).withColumns(
            {"tile": block_id, "group": F.col("doc_id")}
        )
        edges = materialize(
            exact_edges.union(self._compare(tile_assignments, candidates))
        )
        groups = _assign_duplicate_groups(edges)
        if large_clusters.n_rows:
            clusters = lookup_join(clusters, large_clusters, ["pivot"], "semi")
            candidates = prefilter_by_keys(candidates, _get_candidate_ids(clusters))
            members = self._within_reach(clusters, groups, candidates)
            new_edges, n_new_edges = materialize_with_count(
                self._compare(self._stray_seats(members), candidates)
            )
            groups = (
                _assign_duplicate_groups(edges.union(new_edges))
                if n_new_edges
                else groups
            )

        grouped_docs = lookup_join(
            sketches.select("doc_id", "text_hash", "n_shingles"), groups, ["doc_id"]
        )
        component_id = F.coalesce("group", "doc_id")
        result_columns = {
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("doc_id")),
        }
        return grouped_docs.withColumns(result_columns).drop("group")

    def _blocks_for(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by the rows matching ``condition``."""
        return F.ceil(
            F.sum(F.when(condition, F.col("n_shingles") + _DOCUMENT_OVERHEAD))
            / self.block_shingles
        )

    def _within_reach(
        self, clusters: DataFrame, groups: Measured, candidates: Measured
    ) -> DataFrame:
        """Return the cluster members that could still match across groups, with their ``group`` and ``is_stray``.

        ``is_stray`` marks members that are disconnected from the pivot. A cross-group match can only use shingles that
        occur in several groups, so counting those prunes, in linear time, the many texts that only share a template.
        """
        with_groups = lookup_join(
            lookup_join(clusters, groups, ["doc_id"]),
            groups.renamed("pivot", "pivot_group"),
            ["pivot"],
        )
        group = F.coalesce("group", "doc_id")
        is_disconnected = group != F.coalesce("pivot_group", "pivot")
        members = materialize(
            with_groups.select(
                *clusters.columns,
                group.alias("group"),
                is_disconnected.alias("is_stray"),
            )
        )
        cluster_stats = members.groupBy("pivot").agg(
            F.min("n_shingles").alias("fewest"), F.max("is_stray").alias("open")
        )
        members = lookup_join(
            members, cluster_stats.filter("open").drop("open"), ["pivot"], "inner"
        )

        texts = lookup_join(
            members.select("doc_id", "group").distinct(),
            candidates,
            ["doc_id"],
            "inner",
        )
        explode_fn = partial(_explode_shingles, width=self.shingle_words)
        shingles = materialize(
            map_batches(texts, explode_fn, "doc_id long, group long, shingle long")
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            (F.min("group") < F.max("group")).alias("several")
        )
        shared_counts = (
            lookup_join(shingles, shingle_stats.filter("several"), ["shingle"], "semi")
            .groupBy("doc_id")
            .count()
        )
        size = F.col("n_shingles")
        max_intersection = F.least("count", "n_shingles")
        min_union = F.greatest(size, size + F.col("fewest") - max_intersection)
        with_counts = lookup_join(members, shared_counts, ["doc_id"], "inner")
        return materialize(
            with_counts.filter(100 * max_intersection >= self.min_percent * min_union)
        )

    def _stray_seats(self, members: DataFrame) -> DataFrame:
        """Assign tiles that pair each block of disconnected members with every other block in the cluster."""
        is_disconnected = F.col("is_stray")
        n_disconnected_blocks = F.col("n_stray_blocks")
        n_connected_blocks = F.col("n_other_blocks")
        block_counts = members.groupBy("pivot").agg(
            self._blocks_for(is_disconnected).alias("n_stray_blocks"),
            F.coalesce(self._blocks_for(~is_disconnected), F.lit(1)).alias(
                "n_other_blocks"
            ),
        )
        # Disconnected blocks are numbered first. A tile is a pair of blocks whose lower-numbered one is disconnected.
        block_id = F.when(
            is_disconnected, _assign_block(n_disconnected_blocks)
        ).otherwise(n_disconnected_blocks + _assign_block(n_connected_blocks))
        n_paired_blocks = F.when(
            is_disconnected, n_disconnected_blocks + n_connected_blocks
        ).otherwise(n_disconnected_blocks)
        return (
            lookup_join(members, block_counts.dropna(), ["pivot"], "inner")
            .withColumn(
                "other",
                F.explode(
                    F.array_remove(F.sequence(F.lit(0), n_paired_blocks - 1), block_id)
                ),
            )
            .withColumn(
                "tile",
                F.least(block_id, "other")
                * (n_disconnected_blocks + n_connected_blocks)
                + F.greatest(block_id, "other"),
            )
            .withColumn(
                "group",
                F.when(is_disconnected, F.col("group")).otherwise(F.col("pivot")),
            )
        )

    def _compare(self, tile_assignments: DataFrame, candidates: Measured) -> DataFrame:
        """Return edges between similar documents whose ``group`` differs, within each ``pivot`` and ``tile``."""
        members = tile_assignments.select("pivot", "tile", "doc_id", "group")
        pivots = (
            tile_assignments.select("pivot", "tile")
            .distinct()
            .select("*", "pivot", "pivot")
        )
        tiles = lookup_join(
            members.union(pivots), candidates, ["doc_id"], "inner"
        ).groupBy("pivot", "tile")
        width = self.shingle_words
        min_percent = self.min_percent
        return tiles.applyInArrow(
            lambda tile: _find_tile_edges(tile, width, min_percent),
            "doc_id long, other long",
        )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, n_bands: int
) -> Iterator[dict]:
    minhash = CirculantMinHash(n_bands)
    for batch in slice_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], width)
        yield {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "set_hash": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "buckets": list(minhash.buckets(shingle_sets)),
        }


def _explode_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[dict]:
    for batch in slice_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], width)
        exploded = batch.drop_columns("text").take(
            np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
        )
        yield {
            "doc_id": exploded["doc_id"],
            "group": exploded["group"],
            "shingle": np.concatenate(shingle_sets).view(np.int64),
        }


def _find_tile_edges(tile: pa.Table, width: int, min_percent: int) -> pa.Table:
    pivot_first = tile.take(
        np.lexsort([tile["doc_id"], pc.not_equal(tile["doc_id"], tile["pivot"])])
    )
    shingle_sets = [
        shingles
        for batch in slice_batches(pivot_first.to_batches())
        for shingles in build_shingle_sets(batch["text"], width)
    ]
    index_pairs = list(
        find_spanning_edges(shingle_sets, pivot_first["group"].to_numpy(), min_percent)
    )
    edges = pivot_first["doc_id"].to_numpy()[np.array(index_pairs, int).reshape(-1, 2)]
    return pa.table({"doc_id": edges[:, 0], "other": edges[:, 1]})


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, with its smallest id, and edges from the duplicates to that id."""
    sketch_aggs = (F.any_value(name).alias(name) for name in ("n_shingles", "buckets"))
    per_set = sketches.groupBy("set_hash").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), *sketch_aggs
    )
    distinct_sketches = materialize(per_set)
    duplicated_sets = distinct_sketches.filter(F.col("doc_id") != F.col("last")).select(
        "set_hash", F.col("doc_id").alias("other")
    )
    return distinct_sketches, lookup_join(
        sketches.select("set_hash", "doc_id"), duplicated_sets, ["set_hash"], "inner"
    ).drop("set_hash")


def _find_pivot_candidates(sketches: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` and its ``n_shingles`` with the ``pivot`` of each of its buckets, excluding self-pairs.

    The pivot is the member whose shared buckets have the largest total size. Among variants of one text, that is the
    original or close to it.
    """
    doc_buckets = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = doc_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    members = materialize(
        lookup_join(doc_buckets, shared_buckets, ["bucket"], "inner").withColumn(
            "count", total_bucket_size
        )
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("count", "doc_id"))["doc_id"].alias("pivot")
    )
    candidate_pairs = lookup_join(members, pivots, ["bucket"], "inner").filter(
        F.col("doc_id") != F.col("pivot")
    )
    return materialize(
        candidate_pairs.select("pivot", "doc_id", "n_shingles").distinct()
    )


def _get_candidate_ids(clusters: DataFrame) -> DataFrame:
    return clusters.select(
        F.explode(F.array("pivot", "doc_id")).alias("doc_id")
    ).distinct()


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _assign_duplicate_groups(edges: DataFrame) -> Measured:
    """Map each linked ``doc_id`` to its ``group``, the smallest id in its connected component."""
    nodes = connected_components(edges)
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("group"))
    return materialize_with_size(
        lookup_join(nodes, min_ids, ["component"]).select(
            F.col("node").alias("doc_id"), "group"
        )
    )
