"""Size bands, segments and signatures for a set-similarity join based on the pigeonhole principle.

The Hamming distance between two similar sets has an upper bound, ``reach``. The token universe is hash-partitioned
into segments. If two sets differ in at least ``v[i]`` tokens in each segment ``i``, and the sum of ``v[i]`` exceeds
that bound, they cannot be similar. So for any such *allocation* of 0, 1 or 2 per segment, similar sets must have
identical subsets in a segment allocated 1, or subsets that differ by at most one token in a segment allocated 2.
"""

import math
from typing import NamedTuple

import numpy as np

from vitalspark.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    lengths_to_row_indices,
    concat_ranges,
)
from vitalspark.llm.shingles import Sets

# Ratio between the lower bounds of consecutive size bands.
_BAND_GROWTH = 1.5

# Use more segments than required so an allocation can skip those whose signatures are shared by many sets.
_SEGMENT_COUNT_FACTOR = 1.1


class Signatures(NamedTuple):
    """A 64-bit hash per subset, with the index of its source set (``owners``) and its segment."""

    values: np.ndarray
    owners: np.ndarray
    segments: np.ndarray


class SizeBands:
    """Ranges of set sizes, each with its own segments. A pair is matched in the *home* band of its smaller set."""

    def __init__(self, percent: int):
        self.percent = percent
        lower_bounds = [0, 1]
        while lower_bounds[-1] < 1 << 31:
            lower_bounds.append(math.ceil(lower_bounds[-1] * _BAND_GROWTH))
        self.lows = np.array(lower_bounds[:-1])
        self.tops = np.array(lower_bounds[1:]) - 1
        self.segments = np.ceil(
            (self.reach(self.tops, np.arange(len(self.tops))) + 1)
            * _SEGMENT_COUNT_FACTOR
        ).astype(int)

    def home(self, sizes: np.ndarray) -> np.ndarray:
        """Return the index of the band that contains each size."""
        return np.searchsorted(self.lows, sizes, side="right") - 1

    def visits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (set, band) pairs to probe: each set's home band and any lower band that may hold a match."""
        min_bands = self.home(-(-sizes * self.percent // 100))
        band_counts = self.home(sizes) - min_bands + 1
        return lengths_to_row_indices(band_counts), concat_ranges(
            min_bands, band_counts
        )

    def reach(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance from each set to a similar set, for pairs in the given band."""
        return (
            np.minimum(sizes, self.tops[bands]) * (100 - self.percent) // self.percent
        )

    def spare(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the slack in the full allocation (2 per segment) when probing for sets of equal or smaller size."""
        size_sums = sizes + np.minimum(sizes, self.tops[bands])
        max_distance = np.minimum(
            self.reach(sizes, bands),
            size_sums * (100 - self.percent) // (100 + self.percent),
        )
        return 2 * self.segments[bands] - max_distance - 1

    def subsets(self, sets: Sets, bands: np.ndarray) -> tuple[Signatures, np.ndarray]:
        """Return a signature per set and segment of its band, including empty subsets, and each token's subset index.

        A signature is the sum of the subset's token hashes and a hash of the band and segment.
        """
        counts = self.segments[bands]
        set_indices = lengths_to_row_indices(counts)
        segments = concat_ranges(0, counts)
        high_bits = (sets.tokens >> np.uint64(36)).astype(np.int64)
        subset_indices = np.repeat(lengths_to_offsets(counts)[:-1], sets.sizes) + (
            high_bits * np.repeat(counts, sets.sizes) >> 28
        )
        hashes = splitmix64(segments << 8 | bands[set_indices])
        np.add.at(hashes, subset_indices, sets.tokens)
        return Signatures(hashes, set_indices, segments), subset_indices

    def neighbourhoods(
        self, sets: Sets, bands: np.ndarray
    ) -> tuple[Signatures, Signatures]:
        """Return the subset signatures and their 1-deletion neighbourhoods (each subset with one token removed)."""
        exact, indices = self.subsets(sets, bands)
        return exact, Signatures(
            exact.values[indices] - sets.tokens,
            exact.owners[indices],
            exact.segments[indices],
        )
