"""Fingerprint texts with a Merkle tree of SHA-256 hashes, using only Spark expressions.

The leaves are a text's paragraphs, including trailing newlines; long paragraphs are split into several leaves. A
section ends at a blank line or after a leaf whose hash is in the lowest quarter of the range. These boundaries are
content-defined, so an insertion leaves later sections unchanged. Leaves, sections and the root are hashed with
different tags for domain separation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.binding import evaluate_once
from labelmill.llm.arrays import prefix_scan, split_after, total
from labelmill.llm.documents import text_or_empty
from labelmill.workspace import materialize

#: Maximum number of a paragraph's code points per leaf, which determines how precisely an edit can be located.
MAX_LEAF_CHARS = 200

_LEAF_PATTERN = rf"[^\n]{{1,{MAX_LEAF_CHARS}}}\n*|\n+"
_HASH_CHARS = 64


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add each text's Merkle ``tree`` and its root hash as ``fingerprint``, which matches exactly when the texts do.

    A null text is treated as empty and has no sections. Reads only the ``text`` column and requires no shuffle.
    """
    return docs.withColumn("tree", build_merkle_tree(text_or_empty("text"))).withColumn(
        "fingerprint", F.col("tree.root")
    )


def build_merkle_tree(text: Column) -> Column:
    """Build a struct of ``root`` and ``sections``. Sections and their ``leaves`` each have ``hash`` and ``n_chars``."""

    def build_leaf(paragraph: Column) -> Column:
        return F.struct(
            _tagged_hash("leaf", paragraph).alias("hash"),
            F.length(paragraph).cast("long").alias("n_chars"),
            paragraph.endswith("\n\n").alias("before_blank"),
        )

    def build_section(leaves: Column) -> Column:
        return F.struct(
            _tagged_hash("section", leaves["hash"]).alias("hash"),
            total(leaves["n_chars"]).alias("n_chars"),
            leaves.alias("leaves"),
        )

    def build_tree(sections: Column) -> Column:
        return F.struct(
            _tagged_hash("root", sections["hash"]).alias("root"),
            sections.alias("sections"),
        )

    leaves = F.transform(
        F.regexp_extract_all(text, F.lit(_LEAF_PATTERN), 0), build_leaf
    )
    leaf_groups = split_after(
        leaves, lambda leaf, _: leaf["before_blank"] | (leaf["hash"] < "4")
    )
    return evaluate_once(F.transform(leaf_groups, build_section), build_tree)


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of two trees' code points that are in shared leaves. Duplicate leaves count once."""

    def get_leaf_keys(tree: Column) -> Column:
        # Use string keys: Spark intersects string arrays by hashing, but compares struct arrays pairwise.
        leaves = F.flatten(tree["sections"]["leaves"])
        return F.array_distinct(
            F.transform(leaves, lambda leaf: F.concat(leaf["hash"], leaf["n_chars"]))
        )

    def count_chars(leaf_keys: Column) -> Column:
        return total(
            F.transform(
                leaf_keys,
                lambda key: F.substr(key, F.lit(_HASH_CHARS + 1)).cast("long"),
            )
        )

    def compute_overlap(key_sets: Column) -> Column:
        return (
            2
            * count_chars(F.array_intersect(key_sets[0], key_sets[1]))
            / count_chars(F.flatten(key_sets))
        )

    overlap = evaluate_once(
        F.array(get_leaf_keys(left), get_leaf_keys(right)), compute_overlap
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(overlap)


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start`` and exclusive ``end`` for each leaf a document has in ``after`` but not ``before``.

    Both inputs come from ``with_fingerprints`` and do not need the ``text`` column. The search descends from roots to
    sections to leaves, only where hashes differ. Swap the arguments to locate deletions. A new id is reported in full,
    moved paragraphs do not count as edits, rows with the same id are combined, and rows with a null id are skipped.
    """
    roots = [
        docs.filter(F.col("doc_id").isNotNull()).select(
            "doc_id",
            F.col("tree.root").alias("hash"),
            F.lit(0).alias("start"),
            "tree.sections",
        )
        for docs in (before, after)
    ]
    old, new = roots
    for children_col in ("sections", "leaves"):
        old, new = (
            materialize(
                _explode_children(_find_unmatched_nodes(left, right), children_col)
            )
            for left, right in ((old, new), (new, old))
        )
    return (
        _find_unmatched_nodes(new, old)
        .select("doc_id", "start", (F.col("start") + F.col("n_chars")).alias("end"))
        .distinct()
    )


def _tagged_hash(tag: str, content: Column) -> Column:
    return F.sha2(F.concat_ws("", F.lit(f"{tag}:"), content), 256)


def _find_unmatched_nodes(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.join(
        right.select("doc_id", "hash").distinct(), ["doc_id", "hash"], "anti"
    )


def _explode_children(nodes: DataFrame, children_col: str) -> DataFrame:
    children_with_offsets = F.zip_with(
        children_col,
        prefix_scan(F.col(children_col)["n_chars"]),
        lambda node, end: node.withField(
            "start", F.col("start") + end - node["n_chars"]
        ),
    )
    return nodes.select("doc_id", F.inline(children_with_offsets))
