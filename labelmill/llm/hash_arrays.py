"""Store weights for any number of n-grams in sorted hash arrays, and sum them per text.

The most frequent keys form the head, a size-bounded array broadcast to every task. The rest form the tail, which is
sharded in the shared folder. Only n-grams missing from the head are looked up in the shards, which avoids skew from
hot keys. Weights are integers, so sums are identical regardless of how the keys are partitioned.

Lookups are batched into bundles of texts. A bundle exchanges one request block and one response block per shard, with
texts identified by their index in the bundle. A lookup therefore costs a few bytes regardless of the shard count, and a
text is emitted as a row only once its sum is complete.
"""

import itertools
import math
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.llm.batches import map_batches, find_run_starts, slice_batches
from labelmill.llm.blocks import partition_by_shard, pack_block, delta_encode, unpack
from labelmill.llm.ngram_counts import compute_ngram_keys
from labelmill.operators.frames import union_all
from labelmill.workspace import materialize

#: Approximate per-shard limits on the number of keys and on their total use count.
KEYS_PER_SHARD = 1_000_000
USES_PER_SHARD = 16_000_000
#: A bundle is flushed once its combined count of texts and lookups reaches this size.
BUNDLE_SIZE = 500_000
#: Shard lookups run in this many rounds, so that only a fraction of them is on disk at once.
LOOKUP_ROUNDS = 3

_HEAD_SHARD = -1
# Added to each weight before packing so that negative weights also encode in few bytes.
_WEIGHT_OFFSET = 1 << 23
# Multiplying by this odd constant is a bijection that spreads keys with the same context over the whole range.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SCHEMA = "shard int, block binary"
# Each row holds a bundle's ``request`` to a shard, the shard's ``answer``, or the bundle's ``texts`` (keys, head sums).
_REQUEST_SCHEMA = "shard int, bundle long, texts binary, request binary"
_RESPONSE_SCHEMA = "bundle long, texts binary, answer binary"
_SUM_SCHEMA = "text_key long, weight double"

#: Maps a batch of texts to an initial weight per text and an iterable of (text indices, n-grams) array pairs.
NgramExtractor = Callable[
    [pa.RecordBatch], tuple[np.ndarray, Iterable[tuple[np.ndarray, np.ndarray]]]
]


class HashArray(namedtuple("HashArray", ["keys", "values"])):
    """Hashed keys in ascending order, with a parallel array of values."""

    @cached_property
    def directory(self) -> tuple[int, np.ndarray]:
        """The bucket index: a right shift that maps a key to its bucket (leading bits), and each bucket's offset."""
        n_bits = len(self.keys).bit_length()
        offsets = np.zeros((1 << n_bits) + 1, np.uint32)
        for chunk in np.array_split(self.keys, 16):
            np.add.at(offsets[1:], (chunk >> 64 - n_bits).view(np.int64), np.uint32(1))
        return 64 - n_bits, np.cumsum(offsets, dtype=np.uint32, out=offsets)


def lookup_keys(
    hash_array: HashArray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value for each query key (0 if missing) and a boolean mask of the keys that were found."""
    keys, values = hash_array
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype), np.zeros(len(query_keys), bool)
    (shift, offsets), query_keys = hash_array.directory, query_keys * _HASH_MULTIPLIER
    clamped_keys = np.minimum(query_keys, keys[-1])
    positions = offsets.take((clamped_keys >> shift).view(np.int64)).astype(np.int64)
    pending = np.flatnonzero(keys.take(positions) < clamped_keys)
    while len(pending):
        positions[pending] = next_positions = positions.take(pending) + 1
        pending = pending.compress(
            keys.take(next_positions) < clamped_keys.take(pending)
        )
    found = keys.take(positions) == query_keys
    return values.take(positions) * found, found


def collect_hash_array(entries: DataFrame) -> HashArray:
    """Collect a bounded number of rows, each with a unique ``key`` and a 32-bit ``weight``, via compressed blocks."""
    blocks = map_batches(
        entries.withColumn("in_head", F.lit(True)),
        partial(_to_blocks, n_shards=0),
        _BLOCK_SCHEMA,
    )
    return _collect_head(blocks)


def plan_head_and_shards(entries: DataFrame, max_head_keys: int) -> tuple[int, int]:
    """Return a ``uses`` threshold that at most ``max_head_keys`` entries exceed, and the shard count for the rest."""
    histogram = entries.groupBy(F.floor(8 * F.log2("uses"))).agg(
        F.max("uses"), F.count("*"), F.sum("uses")
    )
    tail_bins = sorted(histogram.collect())
    n_head_keys = 0
    while (
        tail_bins and (n_head_keys := n_head_keys + tail_bins[-1][2]) <= max_head_keys
    ):
        tail_bins.pop()
    if not tail_bins:
        return 0, 0
    _, max_uses, n_keys, n_uses = zip(*tail_bins)
    return max_uses[-1], math.ceil(
        max(sum(n_keys) / KEYS_PER_SHARD, sum(n_uses) / USES_PER_SHARD)
    )


@dataclass(frozen=True)
class ShardedWeights:
    """A broadcast ``head`` and a ``tail`` of blocks in ``n_shards`` shards (zero if all keys fit in the head)."""

    head: Broadcast
    tail: DataFrame
    n_shards: int

    @classmethod
    def save(
        cls, entries: DataFrame, folder: str, most_tail_uses: int, n_shards: int
    ) -> "ShardedWeights":
        """Save rows of ``key``, ``weight`` and ``uses`` to a new folder, split per ``plan_head_and_shards``."""
        spark = entries.sparkSession
        flagged = entries.select(
            "key", "weight", (F.col("uses") > most_tail_uses).alias("in_head")
        )
        blocks = map_batches(
            flagged, partial(_to_blocks, n_shards=n_shards), _BLOCK_SCHEMA
        )
        blocks.write.parquet(folder)
        saved = spark.read.schema(blocks.schema).parquet(folder)
        return cls(
            spark.sparkContext.broadcast(_collect_head(saved)),
            saved.filter(F.col("shard") != _HEAD_SHARD),
            n_shards,
        )

    def sums(self, texts: DataFrame, list_ngrams: NgramExtractor) -> DataFrame:
        """Return the total ``weight`` for each distinct ``text_key``. Rows with the same key must be identical."""
        search = partial(_search_head, list_ngrams=list_ngrams, head=self.head)
        if self.n_shards:
            subsets = (
                texts.filter(F.pmod("text_key", F.lit(LOOKUP_ROUNDS)) == i)
                for i in range(LOOKUP_ROUNDS)
            )
            sums = union_all(
                materialize(self._sums_with_tail(subset, search)) for subset in subsets
            )
        else:
            sums = map_batches(
                texts, partial(_sum_head_weights, search=search), _SUM_SCHEMA
            )
        return sums.groupBy("text_key").agg(F.max("weight").alias("weight"))

    def _sums_with_tail(self, texts: DataFrame, search: Callable) -> DataFrame:
        # Sort so that a retried task builds the same bundles and responses to its first attempt remain valid.
        ordered = texts.sortWithinPartitions("text_key").withColumn(
            "partition", F.spark_partition_id()
        )
        requests = map_batches(
            ordered,
            partial(_build_lookup_requests, search=search, n_shards=self.n_shards),
            _REQUEST_SCHEMA,
        )
        sharded = requests.unionByName(
            self.tail, allowMissingColumns=True
        ).repartitionById(self.n_shards, "shard")
        responses = map_batches(
            sharded.sortWithinPartitions(F.col("block").isNull()),
            _serve_lookup_requests,
            _RESPONSE_SCHEMA,
        )
        return responses.groupBy("bundle").applyInArrow(_sum_responses, _SUM_SCHEMA)


def _to_blocks(batches: Iterator[pa.RecordBatch], n_shards: int) -> Iterator[dict]:
    for batch in batches:
        keys, weights = (
            batch["key"].to_numpy().view(np.uint64),
            batch["weight"].to_numpy() + _WEIGHT_OFFSET,
        )
        order = np.argsort(keys)
        in_head = np.asarray(batch["in_head"])[order]
        head, tail = order[in_head], order[~in_head]
        groups = {_HEAD_SHARD: head} | {
            shard: tail[idx] for shard, idx in partition_by_shard(keys[tail], n_shards)
        }
        blocks = [
            pack_block(
                np.stack([delta_encode(keys[idx]), weights[idx].view(np.uint64)])
            )
            for idx in groups.values()
        ]
        yield {"shard": list(groups), "block": blocks}


def _collect_head(blocks: DataFrame) -> HashArray:
    return _build_hash_array(
        row.block
        for row in blocks.filter(F.col("shard") == _HEAD_SHARD).toLocalIterator()
    )


def _build_hash_array(blocks: Iterable[bytes]) -> HashArray:
    """Build a hash array from blocks. Growing and sorting in place keeps peak memory at about twice its size."""
    keys, weights = bytearray(), bytearray()
    for key_deltas, offset_weights in map(unpack, blocks):
        keys += (np.cumsum(key_deltas) * _HASH_MULTIPLIER).data
        weights += (offset_weights.astype(np.int32) - _WEIGHT_OFFSET).data
    keys = np.frombuffer(keys, np.uint64)
    weights = np.frombuffer(weights, np.int32)[np.argsort(keys)]
    keys.sort()
    return HashArray(keys, weights)


def _search_head(
    batch: pa.RecordBatch, list_ngrams: NgramExtractor, head: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sum over the head, and the n-grams missing from it with their text indices in row 0."""
    sums, ngram_chunks = list_ngrams(batch)
    misses = []
    for text_idx, ngrams in ngram_chunks:
        weights, found = lookup_keys(head.value, compute_ngram_keys(ngrams))
        sums = sums + np.bincount(text_idx, weights, len(batch))
        miss_idx = np.flatnonzero(~found)
        misses.append(
            np.vstack(
                [text_idx[miss_idx].view(np.uint64), ngrams.take(miss_idx, axis=1)]
            )
        )
    return sums, np.hstack(misses)


def _sum_head_weights(
    batches: Iterator[pa.RecordBatch], search: Callable
) -> Iterator[dict]:
    return (
        {"text_key": batch["text_key"], "weight": search(batch)[0]}
        for batch in slice_batches(batches)
    )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], search: Callable, n_shards: int
) -> Iterator[dict]:
    texts, lookups, bundle_ids = [], [], None
    for batch in slice_batches(batches):
        bundle_ids = bundle_ids or itertools.count(batch["partition"][0].as_py() << 32)
        sums, misses = search(batch)
        misses[0] += sum(chunk.shape[1] for chunk in texts)
        texts.append(np.stack([batch["text_key"].to_numpy(), sums.astype(np.int64)]))
        lookups.append(misses.take(np.argsort(misses[0], kind="stable"), axis=1))
        if sum(chunk.shape[1] for chunk in texts + lookups) >= BUNDLE_SIZE:
            yield _requests(next(bundle_ids), texts, lookups, n_shards)
            texts, lookups = [], []
    if texts:
        yield _requests(next(bundle_ids), texts, lookups, n_shards)


def _requests(
    bundle: int, texts: list[np.ndarray], lookups: list[np.ndarray], n_shards: int
) -> dict:
    """Build one request per shard, with delta-encoded text indices in row 0 and the n-grams in the remaining rows.

    The bundle's ``texts`` record is routed through an arbitrary shard.
    """
    keys, lookups = np.concatenate(
        [compute_ngram_keys(chunk[1:]) for chunk in lookups]
    ), np.hstack(lookups)
    shards = [int(texts[0][0, 0] // LOOKUP_ROUNDS % n_shards)]
    requests = [None]
    for shard, idx in partition_by_shard(keys, n_shards):
        shard_lookups = lookups.take(idx, axis=1)
        shard_lookups[0] = delta_encode(shard_lookups[0])
        shards.append(shard)
        requests.append(pack_block(shard_lookups))
    text_blocks = [pack_block(np.hstack(texts))] + [None] * (len(shards) - 1)
    return {
        "shard": shards,
        "bundle": [bundle] * len(shards),
        "texts": text_blocks,
        "request": requests,
    }


def _serve_lookup_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Build a shard's hash array and stream any number of requests against it. Blocks must precede requests."""
    blocks, hash_array = [], None
    for batch in batches:
        blocks += batch["block"].drop_null().to_pylist()
        if requests := batch.filter(batch["block"].is_null()):
            hash_array = hash_array or _build_hash_array(blocks)
            responses = [
                request and _lookup_request_weights(hash_array, request)
                for request in requests["request"].to_pylist()
            ]
            yield {
                "bundle": requests["bundle"],
                "texts": requests["texts"],
                "answer": responses,
            }


def _lookup_request_weights(hash_array: HashArray, request: bytes) -> bytes:
    """Return a block with the delta-encoded indices of texts with matches, and the sign and magnitude of each sum."""
    lookups = unpack(request)
    weights, found = lookup_keys(hash_array, compute_ngram_keys(lookups[1:]))
    text_idx = np.cumsum(lookups[0])[found]
    starts = find_run_starts(text_idx)
    sums = np.add.reduceat(weights[found], starts, dtype=np.int64)
    return pack_block(
        np.stack(
            [delta_encode(text_idx[starts]), sums < 0, np.abs(sums).view(np.uint64)]
        )
    )


def _sum_responses(bundle: pa.Table) -> pa.Table:
    (text_block,) = bundle["texts"].drop_null().to_pylist()
    text_keys, sums = unpack(text_block).view(np.int64)
    for response in bundle["answer"].drop_null().to_pylist():
        text_idx_deltas, is_negative, magnitudes = unpack(response).view(np.int64)
        sums[np.cumsum(text_idx_deltas)] += np.where(
            is_negative, -magnitudes, magnitudes
        )
    return pa.table({"text_key": text_keys, "weight": sums.astype(float)})
