"""Tests for boilerplate removal by distinct site count, which must be exact at the threshold."""

import pytest
from pyspark.sql import functions as F

from labelmill.llm.boilerplate import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import collect_by_id, documents

ROWS = [
    (1, "Menu\nfirst\n\nMenu", "en", "a"),
    (2, "  Menu\t\r\nsecond\n\nown footer", "en", "b"),
    (3, "Menu", "en", None),
    (3, "Menu", "en", None),
    (3, "other version\nMenu", "en", "b"),
    (None, "Menu\nno id\n\nown footer", None, "b"),
    (4, "own footer\nfirst", "en", "b"),
    (5, None, "en", "a"),
    (6, "", "en", "a"),
]


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_removes_only_lines_reaching_min_sites(spark, set_conf, threshold):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    cleaned = remove_boilerplate(documents(spark, ROWS), min_sites=3)
    expected = [
        (1, "first\n", 4, 2),
        (2, "second\n\nown footer", 4, 1),
        (3, "", 1, 1),
        (3, "", 1, 1),
        (3, "other version", 2, 1),
        (None, "no id\n\nown footer", 4, 1),
        (4, "own footer\nfirst", 2, 0),
        (5, None, 0, 0),
        (6, "", 0, 0),
    ]
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_lines", "n_removed_lines").collect(),
        expected,
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_keep_first_preserves_first_document_and_updates_n_chars(
    spark, set_conf, threshold
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    docs = documents(spark, ROWS).withColumn("n_chars", F.lit(-1))
    cleaned = collect_by_id(remove_boilerplate(docs, min_sites=3, keep_first=True))
    assert (cleaned[1].text, cleaned[1].n_chars) == ("Menu\nfirst\n\nMenu", 16)
    assert (cleaned[None].text, cleaned[None].n_chars) == ("no id\n\nown footer", 17)


def test_low_precision_sketches_find_exact_set_of_lines(spark):
    site_counts = [*range(250, 350), 10, 2000]
    rows = [
        (
            site,
            "\n".join(f"line {n}" for n in site_counts if site < n),
            "en",
            f"s{site}",
        )
        for site in range(2000)
    ]
    actual = find_boilerplate_lines(
        extract_line_occurrences(documents(spark, rows)), min_sites=300, sketch_bits=8
    ).collect()
    assert sorted(line.n_sites for line in actual if line.is_exact) == list(
        range(300, 350)
    )
    assert [line.n_sites for line in actual if not line.is_exact] == [
        pytest.approx(2000, rel=0.2)
    ]
