"""Shared tokenization utilities. Token ids are serialized as little-endian unsigned 32-bit integers."""

import os
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from labelmill.errors import require_non_blank
from labelmill.llm.batches import to_binary_array, flatten_bytes

ID_TYPE = np.dtype("<u4")
#: Texts are encoded in slices of this size to amortize the cost of scanning the word cache for each slice.
ENCODER_SLICE_BYTES = 4 << 20
#: Approximate limit on the bytes of words that each task caches along with their token ids.
MAX_REMEMBERED_BYTES = 8 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    require_non_blank(TOKENIZER_DIR=folder)
    return f"{folder}/{name}"


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from the driver's file system, or through Spark if the path is a URL."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


class WordwiseEncoder:
    """Encodes and caches each distinct word, then assembles each text's token ids with vectorized operations.

    A word includes its leading whitespace and ends only where GPT-2's pre-tokenization pattern must also split, so the
    result is exact for tokenizers that use that pattern. ``encode_words`` returns each word's serialized token ids.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        # Frequent words tend to be cached first, so evict the newer half of the cache.
        while self._words.nbytes > MAX_REMEMBERED_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        new_words = [
            word.decode(errors="replace")
            for word in dict_encoded.dictionary[n_cached:].to_numpy(
                zero_copy_only=False
            )
        ]
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, self._encode_words(new_words)]
        )
        ids, id_offsets = flatten_bytes(self._ids.take(dict_encoded.indices[n_cached:]))
        return to_binary_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])


def as_binary(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets of text boundaries, ASCII letter-to-non-letter transitions, and spaces after non-whitespace.

    In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    space_offsets = np.flatnonzero((data[3:] == ord(" ")) & ~is_boundary[3:-1]) + 3
    prev_byte = data[space_offsets - 1]
    third_prev_byte = data[space_offsets - 3]
    may_follow_whitespace = (prev_byte >= 0x80) & (
        (data[space_offsets - 2] == 0xC2)
        | ((third_prev_byte >= 0xE1) & (third_prev_byte <= 0xE3))
    )
    is_boundary[space_offsets[(prev_byte > ord(" ")) & ~may_follow_whitespace]] = (
        is_boundary[offsets]
    ) = True
    return np.flatnonzero(is_boundary)
