"""Test that WARC archives round-trip losslessly and that only the selected byte ranges are read."""

import gzip
import hashlib
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from labelmill.errors import SettingsError
from labelmill.llm import warc
from labelmill.llm.warc import (
    MAX_GAP_BYTES,
    MAX_READ_BYTES,
    WarcCollection,
    coalesce_ranges,
)
from labelmill.llm.warc_records import encode_record
from labelmill.operators.frames import create_small_dataframe
from tests.helpers import assert_same_rows

SCHEMA = "page_id long, url string, html string"
HUNDRED_BYTES, SMALL = "é" * 50, "x" * 99
# Synthetic pages. One payload mimics a record boundary, and one URL attempts header injection.
PAGES = [
    (5, "https://a.example/5", HUNDRED_BYTES),
    (2, "https://a.example/2", HUNDRED_BYTES),
    (2, "https://a.example/2", HUNDRED_BYTES),
    (None, None, HUNDRED_BYTES),
    (3, "https://a.example/é\r\nWARC-Type: revisit", SMALL),
    (4, None, SMALL),
    (6, "https://a.example/6", None),
    (7, "https://a.example/7", "\r\n\r\nWARC/1.1\r\n\0" * 200_000),
]


@pytest.fixture
def collection(spark, tmp_path):
    archives = WarcCollection(spark, str(tmp_path / "crawl é"))
    pages_df = create_small_dataframe(spark, PAGES, SCHEMA).withColumns(
        {"payload": F.lit(1), "refers_to": F.lit(2)}
    )
    archives.write(
        pages_df.coalesce(1),
        crawled_at=datetime(2025, 1, 2, tzinfo=UTC),
        max_archive_bytes=1000,
    )
    return archives


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_read_pages_returns_full_payloads(collection, set_conf, threshold):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    expected = [
        (
            page_id,
            *(("revisit", 2) if page_id in (5, None) else ("response", None)),
            (html or "").encode(),
        )
        for page_id, _, html in PAGES
    ]
    pages_df = collection.read_pages().select(
        "page_id", "record_type", "refers_to", "payload"
    )
    assert_same_rows(pages_df.collect(), expected)


def test_index_covers_archives_with_contiguous_valid_warc_records(collection):
    entries = collection.index().orderBy("offset").collect()
    end_offsets = {}
    for entry in entries:
        assert entry.offset == end_offsets.get(entry.archive, 0)
        end_offsets[entry.archive] = entry.offset + entry.length
        member = Path(collection.folder, "archives", entry.archive).read_bytes()[
            entry.offset : end_offsets[entry.archive]
        ]
        header, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert b"WARC-Date: 2025-01-02T00:00:00Z" in header and header.endswith(
            b"Length: %d" % (len(block) - 4)
        )
    assert len(end_offsets) > 1
    assert end_offsets == {
        path.name: path.stat().st_size
        for path in Path(collection.folder, "archives").iterdir()
    }
    digests = [
        (page_id, url, hashlib.sha256((html or "").encode()).hexdigest())
        for page_id, url, html in PAGES
    ]
    assert_same_rows(
        [(entry.page_id, entry.url, entry.payload_digest) for entry in entries], digests
    )


def test_filtered_read_succeeds_when_other_records_are_corrupt(collection):
    corrupt_entry = collection.index().filter("page_id = 7").first()
    # Deliberately corrupt the record by overwriting part of it.
    with Path(collection.folder, "archives", corrupt_entry.archive).open(
        "r+b"
    ) as archive:
        archive.seek(corrupt_entry.offset + 20)
        archive.write(b"damage")
    (page,) = collection.read_pages(F.col("url").endswith("/5")).collect()
    assert (page.target_uri, page.record_type, page.payload) == (
        PAGES[0][1],
        "revisit",
        HUNDRED_BYTES.encode(),
    )
    with pytest.raises(PythonException):
        collection.read_pages().collect()


def test_task_retry_indexes_each_page_exactly_once(spark, tmp_path, monkeypatch):
    def crash_on_first_attempt(page, **options):
        if page["page_id"] == 30 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return encode_record(page, **options)

    monkeypatch.setattr(warc, "encode_record", crash_on_first_attempt)
    archives = WarcCollection(spark, str(tmp_path))
    archives.write(
        spark.range(50).selectExpr(
            "id AS page_id", "'https://a.example' AS url", "string(id) AS html"
        )
    )
    assert sorted(
        int(page.payload) for page in archives.read_pages().collect()
    ) == list(range(50))
    assert len(list(tmp_path.glob("archives/*.open"))) == 1


def test_coalesces_only_nearby_ranges_in_same_archive():
    far_offset = 20 + 2 * MAX_GAP_BYTES + 1
    ranges = [
        ("a", 0, 10),
        ("a", 10 + MAX_GAP_BYTES, 10),
        ("a", far_offset, 10),
        ("a", far_offset + 10, MAX_READ_BYTES),
        ("b", 0, 1),
    ]
    groups = coalesce_ranges(
        dict(zip(("archive", "offset", "length"), byte_range)) for byte_range in ranges
    )
    assert [len(group) for group in groups] == [2, 1, 1, 1]


def test_empty_input_creates_empty_collection_that_rejects_overwrite(spark, tmp_path):
    empty_collection = WarcCollection(spark, str(tmp_path))
    empty_collection.write(create_small_dataframe(spark, [], SCHEMA))
    assert empty_collection.read_pages().collect() == []
    with pytest.raises(SettingsError, match="isn't empty"):
        empty_collection.write(create_small_dataframe(spark, PAGES, SCHEMA))
