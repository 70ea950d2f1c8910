"""A BM25 inverted index that uses block-max WAND to find every document that reaches a score threshold.

Documents are grouped into blocks of consecutive IDs. Alongside its postings, each term stores its maximum weight
per block (Ding and Suel, 2011). Summing these maxima for a batch of queries identifies the *live* blocks, the only
ones in which a document can reach the threshold (Dimopoulos et al., 2013). Cursors skip all other blocks and run WAND
pivoting within each live block, using the block maxima as upper bounds. The pruning causes no false negatives.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from vitalspark.llm.arrays import (
    split_by_weight,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
)

K1, B = 1.2, 0.75

# The terms that occur in the most blocks store their maxima in a dense matrix, which is much faster to sum.
_DENSE_TERMS = 128

# Number of (query, block) upper bounds computed per batch.
_MAX_BOUNDS_PER_BATCH = 1 << 19

# Added to upper bounds so that floating-point error never prunes a match.
_SCORE_TOLERANCE = 1e-4


def term_weight(
    term_freq: str, doc_length: str, doc_freq: str, num_docs: int, avg_doc_length: float
) -> str:
    """Build the SQL expression for the BM25 weight of a term in a document."""
    idf = f"ln(1 + ({num_docs} - {doc_freq} + 0.5D) / ({doc_freq} + 0.5D))"
    return f"{idf} * {term_freq} * {K1 + 1}D / ({term_freq} + {K1}D * ({1 - B}D + {B}D * {doc_length} / {avg_doc_length}D))"


class BlockMaxIndex:
    """An inverted index of (term hash, document ID, weight) postings with per-block maximum weights."""

    def __init__(
        self,
        hashes: np.ndarray,
        doc_ids: np.ndarray,
        weights: np.ndarray,
        block_size: int = 4,
    ):
        order = np.lexsort((doc_ids, hashes))
        self.hashes, term_ids = np.unique(hashes[order], return_inverse=True)
        self.entries = doc_ids[order]
        self.weights = weights[order]
        self.blocks = int(doc_ids.max()) // block_size + 1

        # A run is the postings of one term in one block.
        keys = term_ids * self.blocks + self.entries // block_size
        starts = np.flatnonzero(run_start_mask(keys))
        self.run_keys = keys[starts]
        self.run_bounds = np.append(starts, len(keys))
        self.run_maxima = np.maximum.reduceat(self.weights, starts)
        self.run_blocks = self.run_keys % self.blocks
        self.term_runs = np.searchsorted(
            self.run_keys, np.arange(len(self.hashes) + 1) * self.blocks
        )

        block_counts = np.diff(self.term_runs)
        dense_terms = np.argsort(-block_counts, kind="stable")[:_DENSE_TERMS]
        self.dense_row = np.full(len(self.hashes), -1)
        self.dense_row[dense_terms] = np.arange(len(dense_terms))
        self.dense_maxima = np.zeros((len(dense_terms), self.blocks), np.float32)
        runs = concat_ranges(self.term_runs[dense_terms], block_counts[dense_terms])
        self.dense_maxima[
            lengths_to_row_indices(block_counts[dense_terms]), self.run_blocks[runs]
        ] = self.run_maxima[runs]

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the term ID for each hash, returning -1 for terms that are not in the index."""
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
        )
        return np.where(self.hashes[positions] == hashes, positions, -1)

    def search(
        self, term_ids: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, document ID, score) for scores of at least ``threshold``. A query is a row of distinct term IDs."""
        query_costs = np.full(len(offsets) - 1, max(self.blocks, _DENSE_TERMS))
        for start, end in split_by_weight(query_costs, _MAX_BOUNDS_PER_BATCH):
            upper_bounds = self._ceilings(
                term_ids[offsets[start] : offsets[end]],
                np.diff(offsets[start : end + 1]),
            )
            for query, block in (
                np.argwhere(upper_bounds + _SCORE_TOLERANCE >= threshold) + (start, 0)
            ).tolist():
                for doc_id, score in self._wand(
                    term_ids[offsets[query] : offsets[query + 1]], block, threshold
                ):
                    yield query, doc_id, score

    def _ceilings(self, term_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the score upper bound for each (query, block) pair by summing the query terms' block maxima."""
        query_ids = lengths_to_row_indices(lengths)
        dense_rows = self.dense_row[term_ids]
        has_dense_term = np.zeros((len(lengths), len(self.dense_maxima)), np.float32)
        has_dense_term[query_ids[dense_rows >= 0], dense_rows[dense_rows >= 0]] = 1
        sparse_terms = term_ids[dense_rows < 0]
        run_counts = self.term_runs[sparse_terms + 1] - self.term_runs[sparse_terms]
        runs = concat_ranges(self.term_runs[sparse_terms], run_counts)
        flat_indices = (
            np.repeat(query_ids[dense_rows < 0], run_counts) * self.blocks
            + self.run_blocks[runs]
        )
        sparse_bounds = np.bincount(
            flat_indices, self.run_maxima[runs], len(lengths) * self.blocks
        )
        return has_dense_term @ self.dense_maxima + sparse_bounds.reshape(
            len(lengths), self.blocks
        )

    def _wand(
        self, term_ids: np.ndarray, block: int, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Run WAND over one block. A cursor is (document ID, postings position, postings end, block maximum)."""
        keys = term_ids * self.blocks + block
        runs = np.minimum(np.searchsorted(self.run_keys, keys), len(self.run_keys) - 1)
        runs = runs[self.run_keys[runs] == keys]
        starts = self.run_bounds[runs]
        doc_ids = memoryview(self.entries)
        weights = memoryview(self.weights)
        cursor_fields = (
            self.entries[starts],
            starts,
            self.run_bounds[runs + 1],
            self.run_maxima[runs],
        )
        cursors = sorted(zip(*(field.tolist() for field in cursor_fields), strict=True))
        while (pivot := _find_pivot(cursors, threshold)) is not None:
            target = pivot
            if cursors[0][0] == pivot:
                score = sum(
                    weights[pos] for doc_id, pos, _, _ in cursors if doc_id == pivot
                )
                if round(score, 9) >= threshold:
                    yield pivot, score
                target += 1
            advanced = (
                (bisect_left(doc_ids, target, pos, end), end, block_max)
                for _, pos, end, block_max in cursors
            )
            cursors = sorted(
                (doc_ids[pos], pos, end, block_max)
                for pos, end, block_max in advanced
                if pos < end
            )


def _find_pivot(
    cursors: list[tuple[int, int, int, float]], threshold: float
) -> int | None:
    """Return the first document ID whose cumulative upper bound reaches the threshold. No earlier one can match."""
    upper_bound = _SCORE_TOLERANCE
    for doc_id, _, _, block_max in cursors:
        upper_bound += block_max
        if upper_bound >= threshold:
            return doc_id
    return None
