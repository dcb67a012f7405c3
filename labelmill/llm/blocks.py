"""Serialize 2D arrays of unsigned integers as compressed blocks, which are much smaller to shuffle than rows."""

import itertools
import struct
from collections.abc import Iterator

import numpy as np
import zstandard

from labelmill.llm.batches import find_run_starts
from labelmill.llm.words import mix64

# The row count and the byte length of the first of two compressed sections (widths, then values).
_HEADER_FORMAT = "<BI"
# Bytes stored for a value below the first, second, third or fourth threshold, or below none of them.
_BYTE_WIDTHS = np.array([0, 1, 2, 3, 8])
_WIDTH_THRESHOLDS = (1, 1 << 8, 1 << 16, 1 << 24)
_BYTE_MASKS = (np.arange(8) < _BYTE_WIDTHS[:, None]).view("<u8").ravel()


def pack_block(array: np.ndarray) -> bytes:
    """Compress a 2D array as a width code per value, followed by the values truncated to those widths."""
    values = np.ascontiguousarray(array, "<u8").ravel()
    width_codes = sum(
        (values >= threshold).view(np.uint8) for threshold in _WIDTH_THRESHOLDS
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    width_data = compress(width_codes)
    value_data = compress(values.view(np.uint8)[_BYTE_MASKS[width_codes].view(bool)])
    return (
        struct.pack(_HEADER_FORMAT, len(array), len(width_data))
        + width_data
        + value_data
    )


def unpack(block: bytes) -> np.ndarray:
    """Decompress a block into a 2D array. Inverse of ``pack_block``."""
    n_rows, widths_size = struct.unpack_from(_HEADER_FORMAT, block)
    decompress = zstandard.ZstdDecompressor().decompress
    widths_end = struct.calcsize(_HEADER_FORMAT) + widths_size
    width_codes = np.frombuffer(
        decompress(block[struct.calcsize(_HEADER_FORMAT) : widths_end]), np.uint8
    )
    values = np.zeros(len(width_codes), "<u8")
    values.view(np.uint8)[_BYTE_MASKS[width_codes].view(bool)] = np.frombuffer(
        decompress(block[widths_end:]), np.uint8
    )
    return values.reshape(n_rows, -1)


def delta_encode(values: np.ndarray) -> np.ndarray:
    """Delta-encode unsigned values, which compresses well if they are mostly ascending. Decode with ``np.cumsum``."""
    return np.diff(values, prepend=np.uint64(0))


def partition_by_shard(
    keys: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition the keys, yielding each non-empty shard's id and the indices of its keys in ascending order."""
    shards = (mix64(keys) % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    for start, stop in itertools.pairwise([*find_run_starts(shards[order]), len(keys)]):
        yield int(shards[order[start]]), order[start:stop]
