"""Build word shingle sets for a batch of texts."""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalspark.llm.arrays import (
    lengths_to_offsets,
    chain,
    splitmix64,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from vitalspark.llm.words import Words, split_words

_MAX_MATRIX_CELLS = 1 << 22


class Sets(NamedTuple):
    """Token sets in CSR layout: set ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``, sorted in ascending order."""

    tokens: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each set."""
        return np.diff(self.bounds)

    def take(self, rows: np.ndarray) -> "Sets":
        """Return the sets at the given row indices."""
        sizes = self.sizes[rows]
        return Sets(
            self.tokens[concat_ranges(self.bounds[rows], sizes)],
            lengths_to_offsets(sizes),
        )


def hashed_shingles(texts: pa.Array, shingle_words: int) -> Sets:
    """Return each text's shingles as 64-bit hashes that are stable across batches.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words yields
    one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    counts = _count_shingles(words, shingle_words)
    return _build_token_sets(
        splitmix64(
            reduce(
                chain,
                _iter_shingle_columns(words, words.hashes(), counts, shingle_words),
            )
        ),
        counts,
    )


def numbered_shingles(texts: pa.Array, shingle_words: int) -> Sets:
    """Return the same shingles as ``hashed_shingles``, as collision-free ids that are valid only within this batch."""
    words = split_words(pc.ascii_lower(texts))
    counts = _count_shingles(words, shingle_words)
    base = len(words.vocabulary) + 1
    shingle_ids = np.zeros(counts.sum(), np.int64)
    upper_bound = 1
    for column in _iter_shingle_columns(
        words, np.arange(1, base), counts, shingle_words
    ):
        if upper_bound * base >= 1 << 63:
            shingle_ids, upper_bound = np.unique(shingle_ids, return_inverse=True)[
                1
            ], len(shingle_ids)
        shingle_ids = shingle_ids * base + column
        upper_bound = upper_bound * base
    return _build_token_sets(shingle_ids, counts)


def _count_shingles(words: Words, shingle_words: int) -> np.ndarray:
    return np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)


def _iter_shingle_columns(
    words: Words, values: np.ndarray, counts: np.ndarray, shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield one array per word position with every shingle's value at that position, zero-padded for short texts."""
    padded = np.concatenate(
        (values[words.codes], np.zeros(shingle_words, values.dtype))
    )
    starts = concat_ranges(words.bounds[:-1], counts)
    shingle_offsets = lengths_to_offsets(counts)[:-1]
    lengths = words.lengths
    for position in range(shingle_words):
        column = padded[position:][starts]
        column[shingle_offsets[(lengths > 0) & (lengths <= position)]] = 0
        yield column


def _build_token_sets(tokens: np.ndarray, counts: np.ndarray) -> Sets:
    bounds = lengths_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        tokens[start:end].sort()
    is_first_occurrence = run_start_mask(tokens)
    is_first_occurrence[bounds[:-1][counts > 0]] = True
    return Sets(
        tokens[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[bounds]
    )


def intersection_sizes(sets: Sets, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the intersection size of each set in ``rows`` with each set in ``columns``. Not valid for self-pairs."""
    _, token_ids, doc_freqs = np.unique(
        sets.tokens, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[token_ids] > 1
    set_indices = lengths_to_row_indices(sets.sizes)[is_shared]
    shared_ids = lengths_to_offsets(doc_freqs > 1)[token_ids[is_shared]]
    n_shared = np.count_nonzero(doc_freqs > 1)
    block_size = _MAX_MATRIX_CELLS // len(sets.sizes) + 1
    intersections = np.zeros((len(rows), len(columns)), np.int64)
    for block_start in range(0, n_shared, block_size):
        in_block = (shared_ids >= block_start) & (shared_ids < block_start + block_size)
        incidence = np.zeros(
            (len(sets.sizes), min(block_size, n_shared - block_start)), np.float32
        )
        incidence[set_indices[in_block], shared_ids[in_block] - block_start] = 1
        intersections += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return intersections
