"""Word shingling, circulant MinHash banding, and exact Jaccard comparison of a few thousand sets at a time."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from labelmill.llm.batches import concat_ranges, sorted_unique
from labelmill.llm.words import TokenizedTexts, combine_hashes

#: Shingle hashes are reduced modulo this size for the signature. Matches are verified on the full hashes.
UNIVERSE_SIZE = 1 << 20
ROWS_PER_BAND = 5
#: Maximum probability that a pair exactly at the threshold shares no band. Determines the number of bands.
MISS_PROBABILITY = 1e-6

_SHINGLE_BATCH_SIZE = 2048


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    ASCII letters are lower-cased. A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes = words.ngrams(width)
    bounds = itertools.pairwise([0, *np.cumsum(words.counts).tolist()])
    return [
        sorted_unique(hashes[start:end][min(width, end - start) - 1 :])
        for start, end in bounds
    ]


def compute_num_bands(min_percent: int) -> int:
    """Return the number of bands that keeps the miss rate at this Jaccard similarity below ``MISS_PROBABILITY``."""
    band_miss_prob = 1 - (min_percent / 100) ** ROWS_PER_BAND
    return (
        math.ceil(math.log(MISS_PROBABILITY, band_miss_prob)) if band_miss_prob else 1
    )


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022): one permutation randomises a set, and a second, shifted by k, gives hash value k.

    A shingle's values under all shifts are contiguous in the second permutation, so no further hashing is needed.
    """

    def __init__(self, n_bands: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._scatter, second_perm = (
            rng.permutation(UNIVERSE_SIZE).astype(np.uint32) for _ in range(2)
        )
        n_hashes = n_bands * ROWS_PER_BAND
        self._shifted = sliding_window_view(
            np.concatenate([second_perm, second_perm[: n_hashes - 1]]), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: the set's minimum value under each shift."""
        positions = self._scatter[shingles % np.uint64(UNIVERSE_SIZE)]
        min_hashes = np.full(self._shifted.shape[1], UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                self._shifted[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of LSH bucket keys per set, each a hash of a band's index and signature values."""
        bands = np.stack(
            [self.signature(shingles) for shingles in shingle_sets]
        ).reshape(len(shingle_sets), -1, ROWS_PER_BAND)
        keys = np.arange(bands.shape[1], dtype=np.uint64)
        for row in range(ROWS_PER_BAND):
            keys = combine_hashes(keys, bands[:, :, row])
        return keys.view(np.int64)


def find_spanning_edges(
    shingle_sets: list[np.ndarray], groups: np.ndarray, min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield the fewest index pairs that connect all similar sets, treating the known ``groups`` as already connected.

    Sets are compared through their symmetric differences with the first set, which are small for near duplicates. The
    outer loop skips sets already connected to the first, since each remaining set is compared with all others.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    groups = groups.copy()
    diffs = [
        np.setxor1d(shingles, shingle_sets[0], assume_unique=True)
        for shingles in shingle_sets
    ]
    diff_sizes = np.array([len(diff) for diff in diffs])
    diff_shingles = np.concatenate(diffs)
    sort_order = np.argsort(diff_shingles)
    diff_shingles = diff_shingles[sort_order]
    set_indices = np.repeat(np.arange(len(shingle_sets)), diff_sizes)[sort_order]

    for i, diff in enumerate(diffs):
        if i and groups[i] == groups[0]:
            continue
        starts = np.searchsorted(diff_shingles, diff, "left")
        ends = np.searchsorted(diff_shingles, diff, "right")
        n_differing = (
            diff_sizes[i]
            + diff_sizes
            - 2
            * np.bincount(
                set_indices[concat_ranges(starts, ends - starts)],
                minlength=len(shingle_sets),
            )
        )
        n_shared = (sizes[i] + sizes - n_differing) // 2
        matches = np.flatnonzero(
            (100 * n_shared >= min_percent * (n_shared + n_differing)) & (n_shared > 0)
        )
        for j in matches.tolist():
            if groups[j] != groups[i]:
                groups[groups == groups[j]] = groups[i]
                yield i, j
