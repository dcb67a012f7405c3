"""Compute corpus-wide word and n-gram counts for Kneser-Ney smoothing.

An n-gram is an array column of unsigned integer parts: the word id, the language id, then the ids of the preceding
words, nearest first. Lower-order n-grams are zero-padded, and a word id of 0 represents a whole context. The key is a
hash of all parts but the first, XORed with the word id.

Tasks pre-aggregate their entries and shuffle them as compressed blocks. Entries are sharded by a hash of the whole
key, so no word, context or language becomes a hot key.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.llm.batches import map_batches, find_run_starts, slice_batches
from labelmill.llm.blocks import partition_by_shard, pack_block, delta_encode, unpack
from labelmill.llm.words import combine_hashes, mix64
from labelmill.workspace import materialize_with_metrics

#: Number of words a task buffers before aggregating and flushing them.
WORDS_PER_FLUSH = 1_500_000
#: Bytes of input text per shard, which bounds how much one task merges at a time.
TEXT_BYTES_PER_SHARD = 16 << 20

_ENTRY_COLUMNS = ("context", "shorter_context", "word", "count", "uses")
# Each row is a block for the next lower order, an entry, or a histogram bin (the number of n-grams with a count).
_SHARD_SCHEMA = ", ".join(
    [
        "shard int, block binary",
        *(f"{name} long" for name in _ENTRY_COLUMNS),
        "n_grams long",
    ]
)


@dataclass(frozen=True)
class OrderCounts:
    """The materialized ``entries`` of one order, with statistics over all of its n-grams.

    Each entry has a ``word``, the hashes of its ``context`` and of the ``shorter_context`` it backs off to, the
    ``count`` used for smoothing, and its corpus frequency as ``uses``.
    """

    entries: DataFrame
    n_grams: int
    #: Number of n-grams with counts of 1, 2, 3 and 4.
    counts_of_counts: tuple[int, ...]


class NgramCounter:
    """Counts n-grams over every word of a non-null ``text`` column.

    All entries that occur at least ``min_uses`` times are saved, with no size limit. Pruned entries still contribute
    to all statistics.
    """

    def __init__(self, texts: DataFrame, min_uses: int):
        self._texts, self._min_uses = texts, min_uses
        n_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._n_shards = max(n_partitions, math.ceil(n_bytes / TEXT_BYTES_PER_SHARD))

    def count(
        self,
        to_parts: Callable[[pa.RecordBatch], np.ndarray],
        order: int,
        with_totals: bool = True,
    ) -> list[OrderCounts]:
        """Return the counts for each order from 1 to ``order``.

        The highest order uses raw occurrence counts. Lower orders use continuation counts: the number of distinct
        n-grams of the next higher order that end in the given n-gram.
        """
        aggregator = _ShardAggregator(self._n_shards, self._min_uses, with_totals)
        blocks = map_batches(
            self._texts,
            lambda batches: aggregator.count(map(to_parts, slice_batches(batches))),
            "shard int, block binary",
        )
        counts_by_order = []
        for width in range(order, 0, -1):
            counts, blocks = _merge_shards(blocks, aggregator, width)
            counts_by_order.insert(0, counts)
        return counts_by_order


def compute_ngram_keys(parts: np.ndarray) -> np.ndarray:
    """Return the key of each column. A context's key is its hash, and the keys of its frequent words sort near it."""
    context_hash = mix64(parts[1])
    for context_ids in parts[2:]:
        context_hash = combine_hashes(context_hash + np.uint64(1), context_ids)
    return context_hash ^ parts[0]


def mask_parts(parts: np.ndarray, index: int | slice) -> np.ndarray:
    """Return a copy with ``parts[index]`` zeroed: the first part for contexts, trailing parts for shorter n-grams."""
    parts = parts.copy()
    parts[index] = 0
    return parts


@dataclass(frozen=True)
class _ShardAggregator:
    """Map-side and reduce-side aggregation. ``sums`` are shuffled as two rows: counts, and uses minus counts."""

    n_shards: int
    min_uses: int
    with_totals: bool

    def count(self, part_batches: Iterator[np.ndarray]) -> Iterator[dict]:
        buffer = []

        def flush() -> dict:
            parts = np.hstack(buffer)
            buffer.clear()
            return self._to_blocks(
                parts, np.repeat(np.uint8([[1], [0]]), parts.shape[1], axis=1)
            )

        for parts in part_batches:
            buffer.append(parts)
            if sum(chunk.shape[1] for chunk in buffer) >= WORDS_PER_FLUSH:
                yield flush()
        if buffer:
            yield flush()

    def merge(self, blocks: pa.ChunkedArray, width: int) -> pa.Table:
        parts, sums = _sum_by_key(
            *np.vsplit(
                np.hstack([_unpack_entries(block.as_py()) for block in blocks]), [-2]
            )
        )
        sums[1] += sums[0]
        is_ngram = parts[0] != 0
        is_frequent = sums[1] >= self.min_uses
        contexts = mask_parts(parts[:, is_frequent], 0)
        columns = (
            compute_ngram_keys(contexts),
            compute_ngram_keys(mask_parts(contexts, width)),
            parts[0, is_frequent],
            *sums[:, is_frequent],
        )
        entries = pa.table(
            [column.view(np.int64) for column in columns], _ENTRY_COLUMNS
        )

        parts = parts.compress(is_ngram, axis=1)
        sums = sums.compress(is_ngram, axis=1)
        histogram = pa.table(
            list(np.unique(sums[0].view(np.int64), return_counts=True)),
            ["count", "n_grams"],
        )
        parts[width], sums[0], sums[1] = 0, 1, sums[1] - 1
        lower_order_blocks = (
            self._to_blocks(parts, sums) if width > 1 else {"shard": [], "block": []}
        )
        tables = [
            pa.table(
                lower_order_blocks,
                pa.schema({"shard": pa.int32(), "block": pa.binary()}),
            ),
            entries,
            histogram,
        ]
        return pa.concat_tables(tables, promote_options="default")

    def _to_blocks(self, parts: np.ndarray, sums: np.ndarray) -> dict:
        entries = np.vstack(_sum_by_key(parts, sums))
        if self.with_totals:
            entries = np.hstack(
                [
                    entries,
                    np.vstack(_sum_by_key(mask_parts(entries[:-2], 0), entries[-2:])),
                ]
            )
        sort_order = _argsort_by_context(entries)
        partitions = partition_by_shard(
            compute_ngram_keys(entries[:-2])[sort_order], self.n_shards
        )
        blocks = {
            shard: _pack_entries(entries.take(sort_order[indices], axis=1))
            for shard, indices in partitions
        }
        return {"shard": list(blocks), "block": list(blocks.values())}


def _merge_shards(
    blocks: DataFrame, aggregator: _ShardAggregator, width: int
) -> tuple[OrderCounts, DataFrame]:
    by_shard = blocks.repartitionById(aggregator.n_shards, "shard").groupBy("shard")
    merged = by_shard.applyInArrow(
        lambda shard: aggregator.merge(shard["block"], width), _SHARD_SCHEMA
    )
    counts_of_counts = F.array(
        *(
            F.zeroifnull(F.sum(F.when(F.col("count") == n, F.col("n_grams"))))
            for n in range(1, 5)
        )
    )
    materialized, metrics = materialize_with_metrics(
        merged, n_grams=F.sum("n_grams"), counts_of_counts=counts_of_counts
    )
    entries = materialized.filter(F.col("uses").isNotNull()).select(*_ENTRY_COLUMNS)
    counts = OrderCounts(
        entries, metrics["n_grams"] or 0, tuple(metrics["counts_of_counts"])
    )
    return counts, materialized.filter(F.col("block").isNotNull()).select(
        "shard", "block"
    )


def _argsort_by_context(entries: np.ndarray) -> np.ndarray:
    """Return indices that sort entries approximately by language, then by the previous word.

    The resulting runs of language ids and small deltas between word ids compress very well.
    """
    sort_keys = np.arange(entries.shape[1], dtype=np.uint64)
    sort_keys |= entries[1] << 56 | np.minimum(entries[2], (1 << 24) - 1) << 32
    sort_keys.sort()
    return (sort_keys & (1 << 32) - 1).view(np.int64)


def _pack_entries(entries: np.ndarray) -> bytes:
    return pack_block(np.vstack([entries[:2], delta_encode(entries[2]), entries[3:]]))


def _unpack_entries(block: bytes) -> np.ndarray:
    entries = unpack(block)
    entries[2] = np.cumsum(entries[2])
    return entries


def _sum_by_key(parts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of ``parts`` sorted by key, and ``sums`` aggregated per key."""
    keys = compute_ngram_keys(parts)
    sort_order = np.argsort(keys)
    run_starts = find_run_starts(keys[sort_order])
    totals = np.add.reduceat(
        sums.take(sort_order, axis=1), run_starts, axis=1, dtype=np.uint64
    )
    return parts.take(sort_order[run_starts], axis=1), totals
