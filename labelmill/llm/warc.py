"""Indexed WARC archives: select records from a Parquet index, then read only their byte ranges.

Tasks read and write the archives directly through PyArrow file systems: local or mounted directories, S3, GCS, HDFS.
"""

import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.errors import SettingsError
from labelmill.folders import list_folder, make_folder, to_pyarrow_uri
from labelmill.llm.batches import map_batches
from labelmill.llm.documents import text_or_empty
from labelmill.llm.warc_records import RESPONSE, REVISIT, decode_record, encode_record
from labelmill.operators.joins import lookup_join

INDEX_SCHEMA = "archive string, offset long, length long, page_id long, url string, payload_digest string, record_type string"
RECORD_SCHEMA = "page_id long, target_uri string, record_type string, refers_to long, payload_digest string, payload binary"

#: Selected records at most this many bytes apart are coalesced into one range read of up to ``MAX_READ_BYTES``.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 2 << 20
#: Archive split size. Each split is read by a single task.
READ_SPLIT_BYTES = 16 << 20

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class WarcCollection:
    """A directory containing gzipped WARC files in ``archives`` and a Parquet ``index`` with one row per record."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        crawled_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        max_archive_bytes: int = 1 << 30,
        compression_level: int = 3,
    ) -> None:
        """Archive pages (``page_id``, ``url``, ``html``) in ``folder``, which must be new or empty.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response
        record, and the others get revisit records that refer to it. Rows tied for that id are all responses, and a null
        id is never the smallest. Null html becomes an empty payload; a null URL stays null. Other columns are ignored.

        Each archive is renamed to drop its ``.open`` suffix once complete. A failed task may leave orphaned files, but
        the index only references files from task attempts that Spark committed.
        """
        if list_folder(self.spark, self.folder):
            raise SettingsError(
                f"{self.folder} isn't empty, so no archives are written there"
            )
        make_folder(self.spark, f"{self.folder}/archives")
        date = f"{(crawled_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        encode = partial(encode_record, date=date, compression_level=compression_level)
        write_partition = partial(
            _write_archives,
            uri=self._archives_uri(),
            encode=encode,
            max_bytes=max_archive_bytes,
        )
        index = map_batches(
            _with_revisit_references(pages, min_revisit_bytes),
            write_partition,
            INDEX_SCHEMA,
        )
        index.write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Read the index, which holds each record's location, page id, URL and payload digest."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read_records(self, entries: DataFrame) -> DataFrame:
        """Read the records for the given ``index`` rows as stored, so revisits have a null ``payload``."""
        split_id = F.floor(F.col("offset") / READ_SPLIT_BYTES)
        byte_ranges = entries.select("archive", "offset", "length")
        # An explicit partition count stops AQE from coalescing partitions: each small row represents a large read.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        sorted_ranges = byte_ranges.repartition(
            n_partitions, "archive", split_id
        ).sortWithinPartitions("archive", "offset")
        return map_batches(
            sorted_ranges,
            partial(_read_archives, uri=self._archives_uri()),
            RECORD_SCHEMA,
        )

    def read_pages(self, predicate: Column | None = None) -> DataFrame:
        """Read records, optionally filtering the index by ``predicate``, and resolve revisits to response payloads."""
        entries = self.index() if predicate is None else self.index().filter(predicate)
        is_response = F.col("record_type") == RESPONSE
        revisits = entries.filter(~is_response)
        revisit_digests = revisits.select("payload_digest").distinct()
        referenced_responses = lookup_join(
            self.index().filter(is_response),
            revisit_digests,
            ["payload_digest"],
            "semi",
        )
        payloads = self.read_records(
            referenced_responses.dropDuplicates(["payload_digest"])
        ).select("payload_digest", "payload")
        resolved_revisits = lookup_join(
            self.read_records(revisits).drop("payload"),
            payloads,
            ["payload_digest"],
            key_source=revisits,
        )
        return self.read_records(entries.filter(is_response)).unionByName(
            resolved_revisits
        )

    def _archives_uri(self) -> str:
        return to_pyarrow_uri(self.spark, f"{self.folder}/archives")


def coalesce_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group nearby index rows into single range reads. Rows must be sorted by ``archive`` and ``offset``."""
    group = []
    for entry in entries:
        if group and (
            entry["archive"] != group[0]["archive"]
            or entry["offset"] - _end_offset(group[-1]) > MAX_GAP_BYTES
            or _end_offset(entry) - group[0]["offset"] > MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's payload and digest. For duplicates, ``refers_to`` is the smallest id with the same payload."""
    payload = text_or_empty("html").cast("binary")
    hashed = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    duplicate_digests = (
        hashed.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") > 1)
        .drop("n_pages")
    )
    return lookup_join(hashed, duplicate_digests, ["payload_digest"]).withColumn(
        "refers_to", F.nullif("refers_to", "page_id")
    )


def _write_archives(
    batches: Iterator[pa.RecordBatch], uri: str, encode, max_bytes: int
) -> Iterator[dict]:
    file_system, folder = FileSystem.from_uri(uri)
    pages = _to_rows(batches)

    def write_and_index_pages() -> Iterator[dict]:
        for first_page in pages:
            name = f"{uuid.uuid4().hex}.warc.gz"
            with file_system.open_output_stream(
                f"{folder}/{name}.open", None, MAX_READ_BYTES
            ) as archive:
                for page in itertools.chain([first_page], pages):
                    yield {
                        "archive": name,
                        "offset": archive.tell(),
                        "length": archive.write(encode(page)),
                        "page_id": page["page_id"],
                        "url": page["url"],
                        "payload_digest": page["payload_digest"],
                        "record_type": (
                            RESPONSE if page["refers_to"] is None else REVISIT
                        ),
                    }
                    if archive.tell() >= max_bytes:
                        break
            file_system.move(f"{folder}/{name}.open", f"{folder}/{name}")

    return _to_column_batches(write_and_index_pages())


def _read_archives(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[dict]:
    file_system, folder = FileSystem.from_uri(uri)

    def iter_records() -> Iterator[dict]:
        for name, groups in itertools.groupby(
            coalesce_ranges(_to_rows(batches)), lambda group: group[0]["archive"]
        ):
            with file_system.open_input_file(f"{folder}/{name}") as archive:
                for group in groups:
                    start = group[0]["offset"]
                    buffer = archive.read_at(_end_offset(group[-1]) - start, start)
                    for entry in group:
                        yield decode_record(
                            buffer[entry["offset"] - start : _end_offset(entry) - start]
                        )

    return _to_column_batches(iter_records())


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_column_batches(rows: Iterator[dict]) -> Iterator[dict]:
    while batch := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield {name: [row[name] for row in batch] for name in batch[0]}
