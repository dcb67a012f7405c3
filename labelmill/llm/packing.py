"""Pack tokenized documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

A document that fits in one sequence is never split; longer ones are split into full sequences plus a remainder. Each
task packs its own partition in a single pass, so there is no shuffle. The algorithm leaves some bins partially filled,
so each task reserves a few full-length pieces and splits them to fill the remaining gaps.
"""

import bisect
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.errors import require_at_least
from labelmill.llm.batches import map_batches, slice_batches
from labelmill.llm.documents import text_or_empty
from labelmill.llm.json_tokenizer import JsonTokenizer
from labelmill.llm.token_ids import ENCODER_SLICE_BYTES, ID_TYPE, as_binary, read_file

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
#: Maximum number of tokens a task reserves for gap filling. Gaps smaller than ``MIN_GAP_TO_FILL`` are left as padding.
RESERVE_TOKENS = 1 << 20
MIN_GAP_TO_FILL = 32

# The low bits of a sequence id hold its index within the partition; the high bits hold the partition id.
_SEQUENCE_BITS = 32


class SumOfSquaresPacker:
    """Online bin packer that places each item to minimize the sum of squared bin counts over all partial fill levels.

    This keeps a few bins open at many fill levels, so most items find an exact fit.
    """

    def __init__(self, capacity: int):
        self._capacity, self._n_windows = capacity, 0
        self._at_level: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a bin leaves or enters each fill level. Empty and full bins are excluded.
        self._leaving = np.array([0] + [np.inf] * capacity)
        self._entering = np.array([1.0] * capacity + [0])

    def place(self, size: int) -> tuple[int, int]:
        """Place an item and return its bin index and offset within the bin. Ties go to the fullest bin."""
        max_level = self._capacity - size
        level = max_level - int(
            (self._leaving[: max_level + 1] + self._entering[size:])[::-1].argmin()
        )
        return self._put(size, level), level

    def open_gaps(self, min_size: int) -> list[int]:
        """Return the free space of each open bin with at least ``min_size`` remaining, in ascending order."""
        levels = range(self._capacity - min_size, 0, -1)
        return [
            self._capacity - level for level in levels for _ in self._at_level[level]
        ]

    def fill(self, size: int, gap: int) -> tuple[int, int]:
        """Place an item in a bin with exactly ``gap`` free space and return its bin index and offset."""
        return self._put(size, self._capacity - gap), self._capacity - gap

    def _put(self, size: int, level: int) -> int:
        if level:
            bin_index = self._at_level[level].pop()
            self._recount(level)
        else:
            bin_index, self._n_windows = self._n_windows, self._n_windows + 1
        if level + size < self._capacity:
            self._at_level[level + size].append(bin_index)
            self._recount(level + size)
        return bin_index

    def _recount(self, level: int) -> None:
        count = len(self._at_level[level])
        self._leaving[level] = 1 - 2 * count if count else np.inf
        self._entering[level] = 1 + 2 * count


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize documents with a ``tokenizers`` JSON file, append ``end_id`` to each, and pack them into sequences.

    Returns one row per document piece. A piece holds ``length`` of the document's ``doc_tokens`` tokens, beginning at
    ``start``, and is placed at ``offset`` in sequence ``sequence_id``. Its ``token_ids`` are little-endian unsigned
    32-bit integers. Pieces within a sequence are contiguous.

    Null or empty text encodes to just ``end_id``. Null ids and duplicate rows are packed normally, and other columns
    are ignored. Each partition is sorted first so that task retries are deterministic.
    """
    require_at_least(1, sequence_length=sequence_length)
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_file(spark, tokenizer_path).decode())
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text")
    ).sortWithinPartitions("doc_id", "text")
    pack = partial(
        _pack_partition,
        tokenizer=tokenizer,
        capacity=sequence_length,
        end=as_binary([end_id]),
    )
    return map_batches(
        texts.withColumn("partition", F.spark_partition_id()), pack, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``token_ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    piece = F.struct("offset", "doc_id", "length", "token_ids")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped.select(
        "sequence_id",
        F.rpad(
            ids, sequence_length * ID_TYPE.itemsize, F.lit(as_binary([pad_id]))
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes

    def part(self, offset: int, max_length: int) -> "_Piece":
        length = min(max_length, self.length - offset)
        ids = self.token_ids[
            offset * ID_TYPE.itemsize : (offset + length) * ID_TYPE.itemsize
        ]
        return self._replace(start=self.start + offset, length=length, token_ids=ids)


def _pack_partition(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, capacity: int, end: bytes
) -> Iterator[dict]:
    encode = JsonTokenizer(tokenizer.value).encode
    packer = SumOfSquaresPacker(capacity)
    reserved_pieces = []
    for batch in slice_batches(batches, ENCODER_SLICE_BYTES):
        partition_id = batch["partition"][0].as_py()
        placements = []
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
            n_tokens = len(ids) // ID_TYPE.itemsize + 1
            full_doc = _Piece(doc_id, 0, n_tokens, n_tokens, ids + end)
            for start in range(0, n_tokens, capacity):
                piece = full_doc.part(start, capacity)
                if (
                    piece.length == capacity < n_tokens
                    and len(reserved_pieces) < RESERVE_TOKENS // capacity
                ):
                    reserved_pieces.append(piece)
                else:
                    placements.append((piece, *packer.place(piece.length)))
        yield _to_columns(placements, partition_id)
    if reserved_pieces:
        yield _to_columns(list(_fill_gaps(packer, reserved_pieces)), partition_id)


def _fill_gaps(
    packer: SumOfSquaresPacker, reserved_pieces: list[_Piece]
) -> Iterator[tuple[_Piece, int, int]]:
    """Split reserved full-length pieces across the largest gaps, as long as doing so saves an entire bin."""
    gaps = packer.open_gaps(MIN_GAP_TO_FILL)
    for piece in reserved_pieces:
        if sum(gaps) < piece.length:
            yield piece, *packer.place(piece.length)
            continue
        tokens_placed = 0
        while tokens_placed < piece.length:
            part = piece.part(tokens_placed, gap := gaps.pop())
            yield part, *packer.fill(part.length, gap)
            tokens_placed += part.length
            if gap - part.length >= MIN_GAP_TO_FILL:
                bisect.insort(gaps, gap - part.length)


def _to_columns(placements: list[tuple[_Piece, int, int]], partition_id: int) -> dict:
    pieces, bin_indices, offsets = zip(*placements)
    sequence_ids = np.array(bin_indices) + (partition_id << _SEQUENCE_BITS)
    return dict(zip(_Piece._fields, zip(*pieces))) | {
        "sequence_id": sequence_ids,
        "offset": offsets,
    }
