"""Dictionary-encoded text batches, so that expensive operations run once per distinct word."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from vitalspark.llm.arrays import lengths_to_offsets, split_by_weight, concat_ranges

# Approximate amount of text a task processes at a time, to bound memory usage. A longer text is never split.
CHUNK_BYTES = 2 << 20


def sanitize_text_sql(column: str) -> str:
    """Return SQL that makes a text column safe for Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return f"make_valid_utf8(coalesce({column}, ''))"


def iter_text_spans(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` row ranges that each hold about ``limit`` bytes of text."""
    return split_by_weight(pc.binary_length(texts).to_numpy(), limit)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        for start, end in iter_text_spans(batch["text"], limit):
            yield batch[start:end]
        # Workers are reused, and Arrow's memory pool would retain its peak allocation on top of NumPy's usage.
        pa.default_memory_pool().release_unused()


class Words(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, stable across batches."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.encoded()), np.uint64, len(self.vocabulary)
        )

    def encoded(self) -> np.ndarray:
        """Return the vocabulary as UTF-8 byte strings."""
        return self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)

    def rewritten(self, replacements: pa.Array) -> "Words":
        """Return the texts with each vocabulary word replaced by the words of its entry in ``replacements``."""
        replacement_words = split_words(replacements)
        counts = replacement_words.lengths[self.codes]
        codes = replacement_words.codes[
            concat_ranges(replacement_words.bounds[self.codes], counts)
        ]
        return Words(
            replacement_words.vocabulary, codes, lengths_to_offsets(counts)[self.bounds]
        )


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace, dropping empty tokens. The texts must not be null."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    if not is_non_empty.all():
        words = words.filter(is_non_empty)
        offsets = lengths_to_offsets(is_non_empty)[offsets]
    return dictionary_encode_words(words, offsets)


def dictionary_encode_words(words: pa.Array, offsets: np.ndarray) -> Words:
    """Dictionary-encode texts that are already tokenized."""
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class WordCache:
    """Memoize an expensive per-word function. The cache is cleared once it exceeds ``max_bytes``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ):
        self.compute = compute
        self.max_bytes = max_bytes
        self.words: pa.Array | None = None
        self.values: pa.Array | None = None

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        """Return the cached or newly computed value for each word. The words must be distinct."""
        if (
            self.words is None
            or self.words.nbytes + self.values.nbytes > self.max_bytes
        ):
            self.words, self.values = vocabulary, self.compute(vocabulary)
            return self.values
        # With this argument order, Arrow builds its hash table on the small vocabulary instead of the large cache.
        vocab_indices = pc.index_in(self.words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        cache_misses = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(cache_misses)
        )
        self.words = pa.concat_arrays([self.words, cache_misses])
        self.values = pa.concat_arrays([self.values, self.compute(cache_misses)])
        return self.values.take(cache_indices)
