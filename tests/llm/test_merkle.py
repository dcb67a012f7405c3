"""Tests for Merkle trees against a pure Python reference, and for locating edits."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from labelmill.llm.merkle import (
    tree_similarity,
    locate_edits,
    build_merkle_tree,
    with_fingerprints,
)
from labelmill.operators.frames import create_small_dataframe
from tests.helpers import physical_plan, collect_tuples
from tests.llm.corpus import collect_by_id, documents


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_merkle_root(text):
    sections = [""]
    for leaf in re.findall(r"[^\n]{1,200}\n*|\n+", text):
        sections[-1] += sha256_hex(f"leaf:{leaf}")
        if leaf.endswith("\n\n") or sha256_hex(f"leaf:{leaf}")[0] in "0123":
            sections.append("")
    return sha256_hex(
        "root:"
        + "".join(sha256_hex(f"section:{section}") for section in sections if section)
    )


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "\n",
        *(
            "".join(rng.choices(["a", "😀" * 70, "\n", "\r", " "], k=n))
            for n in range(200)
        ),
    ]
    fingerprinted = with_fingerprints(documents(spark, texts))
    rows = fingerprinted.collect()
    assert [row.fingerprint for row in rows] == [
        compute_merkle_root(text or "") for text in texts
    ]
    assert len({row.fingerprint for row in rows}) == len({text or "" for text in texts})
    assert all(
        sum(section.n_chars for section in row.tree.sections) == len(row.text or "")
        for row in rows
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(fingerprinted))


def test_insertion_preserves_other_section_hashes(spark):
    lines = [f"paragraph {n}\n" for n in range(400)]
    trees = collect_by_id(
        with_fingerprints(
            documents(
                spark, ["".join(lines), "".join([*lines[:9], "new\n", *lines[9:]])]
            )
        )
    )
    before, after = (
        {section.hash for section in trees[n].tree.sections} for n in (0, 1)
    )
    assert len(before) > 60 and len(before - after) <= 1


def test_similarity_is_fraction_of_code_points_in_shared_leaves(spark):
    cases = [
        ("", "", 1),
        ("a", "", 0),
        ("a\nb", "a\nb", 1),
        ("a\nb\n", "a\nc\n", 0.5),
        ("ab\nc", "ab\n", 6 / 7),
    ]
    pairs = create_small_dataframe(
        spark, [case[:2] for case in cases], "a string, b string"
    )
    actual = pairs.select(
        tree_similarity(build_merkle_tree(F.col("a")), build_merkle_tree(F.col("b")))
    ).collect()
    assert [row[0] for row in actual] == pytest.approx([case[2] for case in cases])


def test_locates_edits_at_leaf_granularity(spark):
    lines = [f"é paragraph {n}\n" for n in range(50)]
    old = "".join(lines)
    new = "".join([*lines[:7], "added\n", *lines[7:30], "changed\n", *lines[31:]])
    before = with_fingerprints(
        documents(spark, [(1, old), (2, old), (2, old), (4, None), (None, "x")])
    )
    after = with_fingerprints(
        documents(
            spark, [(1, new), (1, new), (2, old), (3, "fresh"), (4, ""), (None, "y")]
        )
    )
    added = new.index("added")
    changed = new.index("changed")
    assert sorted(collect_tuples(locate_edits(before, after))) == [
        (1, added, added + 6),
        (1, changed, changed + 8),
        (3, 0, 5),
    ]
    assert [
        old[start:end] for _, start, end in collect_tuples(locate_edits(after, before))
    ] == [lines[30]]
