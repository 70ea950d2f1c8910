"""Tests for the longest-match automaton against naive greedy matching and a WordPiece tokenizer."""

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.helpers import values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose
from vitalspark.llm.queries import resolve_tokenizer_path
from vitalspark.llm.token_counts import (
    UNKNOWN,
    LongestMatchAutomaton,
    Vocabulary,
    count_tokens,
)

VOCABULARIES = st.frozensets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=25
)


def count_greedy_tokens(word: bytes, vocabulary: Vocabulary) -> int:
    word, pieces, start, count = vocabulary.marker + word, vocabulary.starting, 0, 0
    while start < len(word):
        match_ends = (
            end
            for end in range(min(len(word), start + 130), start, -1)
            if word[start:end] in pieces
        )
        if (start := next(match_ends, None)) is None:
            return UNKNOWN
        pieces, count = vocabulary.continuing, count + 1
    return count


@settings(max_examples=300, deadline=None)
@given(
    VOCABULARIES,
    VOCABULARIES,
    st.lists(st.text("abc", min_size=1, max_size=14).map(str.encode), max_size=20),
)
def test_automaton_agrees_with_greedy_matching(
    initial_pieces, continuation_pieces, words
):
    vocabulary = Vocabulary(initial_pieces, continuation_pieces)
    automaton = LongestMatchAutomaton(vocabulary)
    assert list(map(automaton.count, words)) == [
        count_greedy_tokens(word, vocabulary) for word in words
    ]


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    rng = Random(9)
    pieces = sorted(
        {"[UNK]", *prose(rng, 150), *(f"##{word}" for word in prose(rng, 60))}
    )
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: token_id for token_id, piece in enumerate(pieces)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(path := str(tmp_path / "pieces.json"))
    texts = [" ".join(prose(rng, length)) for length in range(40)]
    token_lists = [tokenizer.encode(text).tokens for text in texts]
    counts_df = count_tokens(make_documents(spark, texts), Vocabulary.from_file(path))
    expected = [
        (doc_id, doc_id, len(tokens), tokens.count("[UNK]"))
        for doc_id, tokens in enumerate(token_lists)
    ]
    assert values(counts_df, "doc_id", "n_words", "n_tokens", "n_unknown") == expected


def test_byte_level_vocabulary_handles_edge_case_rows(spark):
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path())
    assert count_greedy_tokens(b"tokenization", vocabulary) == 2
    word_lists = [(text or "").encode().split() for text in EDGE_CASE_TEXTS]
    expected = sorted(
        (
            None,
            len(words),
            sum(count_greedy_tokens(word, vocabulary) for word in words),
            0,
        )
        for words in word_lists
    )
    counts_df = count_tokens(
        make_documents(spark, EDGE_CASE_TEXTS, [None] * len(word_lists)), vocabulary
    )
    assert values(counts_df, "doc_id", "n_words", "n_tokens", "n_unknown") == expected


def test_empty_input(spark):
    assert (
        count_tokens(
            make_documents(spark, []), Vocabulary.from_word_pieces(["a"])
        ).count()
        == 0
    )
