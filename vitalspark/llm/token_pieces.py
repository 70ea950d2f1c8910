"""Tokenize documents and split them into pieces that fit the training context window."""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from vitalspark.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from vitalspark.llm.words import (
    WordCache,
    Words,
    dictionary_encode_words,
    sanitize_text_sql,
    iter_text_chunks,
    iter_text_spans,
)

ID_BYTES = 4

# The tokenizer uses hundreds of bytes of memory per token, so text is encoded in small chunks.
_ENCODE_CHUNK_BYTES = 1 << 16

# Every possible UTF-8 lead byte of a whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PUNCTUATION_BYTES = set(b".,;:!?")
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the token ids into full windows and a remainder.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids``, packed as little-endian uint32. Null or empty text yields only ``end_id``. Rows with null or duplicate
    ids are processed normally, and extra columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be positive")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{sanitize_text_sql('text')} AS text"
    )
    process_batches = partial(
        _tokenize_and_split_batches, definition=definition, window=window, end_id=end_id
    )
    return texts.mapInArrow(
        process_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


class BatchEncoder:
    """A caching tokenizer wrapper that produces the same ids while encoding each distinct word only once.

    A byte-level tokenizer never merges across a space followed by a visible character, or between a letter and
    a punctuation mark. Texts can therefore be split at those boundaries and the segments encoded independently.
    Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.after_space, self.after_letter = _build_safe_split_masks(
            json.loads(definition)
        )
        self.ids_of = WordCache(self._encode)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        segments = self._stretches(texts)
        ids = self.ids_of(segments.vocabulary).take(segments.codes)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[segments.bounds],
        )

    def _stretches(self, texts: pa.Array) -> Words:
        texts = pa.concat_arrays([texts.cast(pa.string())])
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
        data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self.after_space[data[1:]]
        # Do not split at a text's last byte, because the lookahead byte belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & self.after_letter[data[1:]]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(segment_offsets) - 1, pa.py_buffer(segment_offsets), data_buffer
        )
        return dictionary_encode_words(
            segments, np.searchsorted(segment_offsets, text_offsets)
        )

    def _encode(self, segments: pa.Array) -> pa.Array:
        ids_type = pa.list_(pa.uint32())
        encoded_chunks = [pa.array([], ids_type)]
        for start, end in iter_text_spans(segments, _ENCODE_CHUNK_BYTES):
            encodings = self.tokenizer.encode_batch_fast(
                segments[start:end].to_pylist(), add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], ids_type)
            )
        return pa.concat_arrays(encoded_chunks)


def _build_safe_split_masks(definition: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return two per-byte masks: safe to split before a space followed by the byte, and between a letter and the byte."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not definition.get("normalizer")
        and not any(
            " " in token["content"] or token["rstrip"] for token in added_tokens
        )
    )
    after_space = np.full(256, is_byte_level)
    after_letter = np.zeros(256, bool)
    after_space[
        _WHITESPACE_LEAD_BYTES
        + [token["content"].encode()[0] for token in added_tokens]
    ] = False
    safe_punctuation = _PUNCTUATION_BYTES.difference(
        *(token["content"].encode() for token in added_tokens)
    )
    after_letter[list(safe_punctuation)] = is_byte_level and not pre_tokenizer.get(
        "add_prefix_space"
    )
    return after_space, after_letter


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], definition: str, window: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for chunk in iter_text_chunks(batches):
        encoder = encoder or BatchEncoder(definition)
        ids, bounds = encoder.encode(chunk["text"])
        ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
        doc_tokens = np.diff(bounds) + 1
        piece_counts = -(-doc_tokens // window)
        doc_indices = lengths_to_row_indices(piece_counts)
        starts = concat_ranges(0, piece_counts) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        offsets = pa.py_buffer(
            (lengths_to_offsets(lengths) * ID_BYTES).astype(np.int32)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": pa.Array.from_buffers(
                    pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)]
                ),
            }
        )
