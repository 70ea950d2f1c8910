"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

WordPiece tokenization matches the longest piece at the start of a word, then repeatedly the longest continuation
piece. A naive implementation rescans the word after every piece. Here the vocabulary is a trie with failure links,
as in "Fast WordPiece Tokenization" (Song et al., 2021): each node stores how many pieces greedy matching emits
when no edge matches the next byte, and the node at which matching resumes, so each byte is read once.
"""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalspark.llm.arrays import row_sums
from vitalspark.llm.words import (
    WordCache,
    sanitize_text_sql,
    split_words,
    iter_text_chunks,
)

UNKNOWN = -1

_WORD_ROOT, _REST_ROOT, _NOWHERE = 0, 1, -1


class Vocabulary(NamedTuple):
    """Word-initial and continuation pieces as UTF-8 bytes. ``marker`` is prepended to each word before matching."""

    starting: frozenset[bytes]
    continuing: frozenset[bytes]
    marker: bytes = b""

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], continuation_prefix: str = "##"
    ) -> "Vocabulary":
        """Build a WordPiece vocabulary, in which ``continuation_prefix`` marks continuation pieces."""
        encoded = {piece.encode() for piece in pieces}
        prefix = continuation_prefix.encode()
        continuing = {
            piece for piece in encoded if piece.startswith(prefix) and piece != prefix
        }
        return cls(
            frozenset(encoded - continuing),
            frozenset(piece[len(prefix) :] for piece in continuing),
        )

    @classmethod
    def from_byte_level(cls, tokens: Iterable[str]) -> "Vocabulary":
        """Build a byte-level vocabulary, in which tokens with a leading space are word-initial."""
        # Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        codepoint_to_byte = dict(
            enumerate(
                (byte for byte in range(0x100) if byte not in printable_bytes),
                start=0x100,
            )
        )
        pieces = {
            token.translate(codepoint_to_byte).encode("latin-1") for token in tokens
        }
        starting = frozenset(piece for piece in pieces if piece.startswith(b" "))
        return cls(starting, frozenset(pieces - starting), b" ")

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a WordPiece or byte-level tokenizer JSON file, or a text file with one WordPiece token per line."""
        text = Path(path).read_text(encoding="utf-8")
        if not path.endswith(".json"):
            return cls.from_word_pieces(text.split("\n"))
        tokenizer = json.loads(text)
        model = tokenizer["model"]
        tokens = set(model["vocab"]) - {
            token["content"] for token in tokenizer.get("added_tokens", ())
        }
        if model["type"] == "WordPiece":
            return cls.from_word_pieces(tokens, model["continuing_subword_prefix"])
        if (tokenizer.get("pre_tokenizer") or {}).get("type") == "ByteLevel":
            return cls.from_byte_level(tokens)
        raise ValueError(
            f"{path} holds neither a word-piece nor a byte-level vocabulary"
        )


class LongestMatchAutomaton:
    """A trie with failure links that counts a word's pieces. Nodes are integers, and edges are keyed by ``node << 8 | byte``."""

    def __init__(self, vocabulary: Vocabulary):
        self.marker = vocabulary.marker
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_WORD_ROOT, vocabulary.starting),
            (_REST_ROOT, vocabulary.continuing),
        ):
            for piece in pieces:
                node = root
                for byte in piece:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)
        self.edges = {
            node << 8 | byte: child
            for node, transitions in enumerate(children)
            for byte, child in transitions.items()
        }
        self.failure = [_NOWHERE] * len(children)
        self.popped = [0] * len(children)
        self._link(children, terminal_nodes)

    def _link(self, children: list[dict[int, int]], terminal_nodes: set[int]) -> None:
        """Compute failure links and failure pop counts breadth-first, since each link points to a shallower node."""
        queue = deque((_WORD_ROOT, _REST_ROOT))
        while queue:
            node = queue.popleft()
            for byte, child in children[node].items():
                queue.append(child)
                if child in terminal_nodes:
                    self.failure[child], self.popped[child] = _REST_ROOT, 1
                    continue
                target = self.failure[node]
                popped = self.popped[node]
                while target != _NOWHERE and byte not in children[target]:
                    target, popped = self.failure[target], popped + self.popped[target]
                if target != _NOWHERE:
                    self.failure[child], self.popped[child] = (
                        children[target][byte],
                        popped,
                    )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a non-empty word, or ``UNKNOWN`` if greedy matching fails."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, n_pieces = _WORD_ROOT, 0
        for byte in self.marker + word:
            while (child := edges.get(node << 8 | byte)) is None:
                node, n_pieces = failure[node], n_pieces + popped[node]
                if node == _NOWHERE:
                    return UNKNOWN
            node = child
        while node not in (_REST_ROOT, _NOWHERE):
            node, n_pieces = failure[node], n_pieces + popped[node]
        return n_pieces if node == _REST_ROOT else UNKNOWN


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row of ``doc_id`` and ``text``.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be matched counts as one
    unknown token. Null or empty text has zero counts. Rows with null or duplicate ids are processed normally,
    and extra columns are ignored.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{sanitize_text_sql('text')} AS text"
    )
    process_batches = partial(
        _count_tokens_in_batches, automaton=LongestMatchAutomaton(vocabulary)
    )
    return texts.mapInArrow(
        process_batches,
        "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint",
    )


def _count_tokens_in_batches(
    batches: Iterator[pa.RecordBatch], automaton: LongestMatchAutomaton
) -> Iterator[pa.RecordBatch]:
    piece_count_cache = WordCache(
        lambda words: pa.array(
            map(automaton.count, words.cast(pa.binary()).to_pylist()), pa.int32()
        )
    )
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        piece_counts = piece_count_cache(words.vocabulary).to_numpy()[words.codes]
        is_unknown = piece_counts == UNKNOWN
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.lengths,
                "n_tokens": row_sums(
                    np.where(is_unknown, 1, piece_counts), words.bounds
                ),
                "n_unknown": row_sums(is_unknown, words.bounds),
            }
        )
