"""Vectorized tokenization and 64-bit token hashing. Tokens are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa

from labelmill.llm.batches import flatten_bytes, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * _GOLDEN_GAMMA + second)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span by summing its 8-byte blocks, each mixed with its distance from the end of the span."""
    lengths = ends - starts
    n_blocks = (lengths + 7) >> 3
    block_offsets = concat_ranges(np.zeros_like(starts), n_blocks) << 3
    remaining = np.repeat(lengths, n_blocks) - block_offsets
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data), "<u8", padded, strides=1)
    blocks = (
        block_view[np.repeat(starts, n_blocks) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    prefix_sums = np.zeros(len(blocks) + 1, np.uint64)
    np.cumsum(
        combine_hashes(remaining.view(np.uint64), mix64(blocks)), out=prefix_sums[1:]
    )
    end_indices = np.cumsum(n_blocks)
    return prefix_sums[end_indices] - prefix_sums[end_indices - n_blocks]


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return one hash per text."""
    data, offsets = flatten_bytes(texts)
    return hash_spans(data, offsets[:-1], offsets[1:])


class TokenizedTexts:
    """The tokens of a batch of texts, stored in order as parallel arrays.

    Per token: ``starts`` and ``ends`` (offsets into ``data``), ``hashes``, ``text_no`` (index of its text) and
    ``place`` (position in that text).
    Per text: ``counts`` (number of tokens).
    """

    def __init__(self, texts: pa.Array):
        self.data, offsets = flatten_bytes(texts)
        is_token_byte = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        continues_token = np.zeros(len(is_token_byte) + 1, bool)
        continues_token[1:-1] = is_token_byte[1:] & is_token_byte[:-1]
        continues_token[offsets] = False
        self.starts = np.flatnonzero(is_token_byte & ~continues_token[:-1])
        self.ends = np.flatnonzero(is_token_byte & ~continues_token[1:]) + 1
        self.hashes = hash_spans(self.data, self.starts, self.ends)
        self.counts = np.diff(np.searchsorted(self.starts, offsets))
        self.text_no = np.repeat(np.arange(len(texts)), self.counts)
        self.place = concat_ranges(np.zeros_like(self.counts), self.counts)

    def earlier(self, values: np.ndarray, lag: int) -> np.ndarray:
        """Return each token's value from ``lag`` positions earlier in the same text, or 0 if there is none."""
        return np.where(self.place >= lag, np.roll(values, lag), values.dtype.type(0))

    def ngrams(self, width: int, values: np.ndarray | None = None) -> np.ndarray:
        """Hash the n-gram of ``width`` tokens, or per-token ``values``, ending at each token.

        N-grams are truncated at the start of a text.
        """
        values = self.hashes if values is None else values
        combined = values
        for lag in range(1, width):
            combined = combined * _GOLDEN_GAMMA + self.earlier(values, lag)
        return mix64(combined)

    def have_any(self, target_bytes: bytes) -> np.ndarray:
        """Return a mask of the tokens containing any of ``target_bytes``, which must not include whitespace."""
        is_target = np.zeros(256, bool)
        has_match = np.zeros(len(self.starts), bool)
        is_target[list(target_bytes)] = True
        has_match[
            np.searchsorted(self.ends, np.flatnonzero(is_target[self.data]), "right")
        ] = True
        return has_match
