"""Distributed connected components for graphs whose edges don't fit on one machine.

Uses local contraction (Lacki, Mirrokni and Wlodarczyk, 2018): each iteration labels every node with the minimum id
within two hops, merges nodes with the same label, and drops the resulting self-loops. Ids are permuted before each
iteration, so the graph shrinks by a constant factor every time, even for long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.operators.joins import Measured, lookup_join, materialize_with_size
from labelmill.workspace import materialize_with_count

# This hash is bijective on a single bigint, so it permutes the ids without collisions.
_hash_node_id = F.xxhash64


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` id for each ``node`` connected to another. ``edges`` has two columns of bigint ids."""
    src, dst = (F.col(name).cast("bigint") for name in edges.columns)
    symmetric_edges = edges.select(
        F.inline(F.array(F.struct(src, dst), F.struct(dst, src))).alias(
            "node", "neighbour"
        )
    )
    active_edges, n_edges = _materialize_edges(symmetric_edges)
    if not n_edges:
        return active_edges.toDF("node", "component")

    node_mappings = []
    while n_edges:
        node_mappings.append(materialize_with_size(_min_within_two_hops(active_edges)))
        active_edges, n_edges = _materialize_edges(
            _contract_edges(active_edges, node_mappings[-1])
        )

    # Compose the mappings in reverse so each is joined with a smaller one. Components that converged early are
    # rehashed once per remaining iteration, like all other ids, so that component ids stay distinct.
    components = node_mappings.pop()
    converged_id = F.col("component")
    for node_mapping in reversed(node_mappings):
        converged_id = _hash_node_id(converged_id)
        joined = lookup_join(
            node_mapping.rows, components.renamed("component", "later"), ["component"]
        )
        components = materialize_with_size(
            joined.select("node", F.coalesce("later", converged_id).alias("component"))
        )
    return components.rows


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_count(
        edges.filter(F.col("node") != F.col("neighbour")).distinct()
    )


def _min_within_two_hops(edges: DataFrame) -> DataFrame:
    one_hop_min = edges.groupBy("neighbour").agg(
        F.min(F.least(_hash_node_id("node"), _hash_node_id("neighbour"))).alias(
            "lowest"
        )
    )
    return (
        lookup_join(edges, one_hop_min, ["neighbour"], "inner")
        .groupBy("node")
        .agg(F.min("lowest").alias("component"))
    )


def _contract_edges(edges: DataFrame, node_mapping: Measured) -> DataFrame:
    src_mapped = lookup_join(edges, node_mapping, ["node"], "inner")
    both_mapped = lookup_join(
        src_mapped,
        node_mapping.renamed("neighbour", "other"),
        ["neighbour"],
        "inner",
        key_source=edges,
    )
    return both_mapped.select(
        F.col("component").alias("node"), F.col("other").alias("neighbour")
    )
