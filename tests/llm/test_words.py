"""Tests for word splitting, batch chunking and the word cache."""

import pyarrow as pa
import pyarrow.compute as pc

from vitalspark.llm.words import WordCache, split_words, iter_text_chunks


def to_word_lists(words) -> list[list[str]]:
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


def test_chunking_preserves_all_words():
    texts = ["", " a  b ", "c\x0bd e", "long " * 50, "", "f"] * 3
    chunks = list(iter_text_chunks([pa.record_batch({"text": texts})], limit=20))
    assert len(chunks) > 3
    actual = [
        words for chunk in chunks for words in to_word_lists(split_words(chunk["text"]))
    ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


def test_rewriting_can_split_and_drop_words():
    words = split_words(pa.array(["a-b ? c", "?", "c"]))
    assert to_word_lists(words.rewritten(pa.array(["a b", "", "c"]))) == [
        ["a", "b", "c"],
        [],
        ["c"],
    ]


def test_cache_computes_each_word_once_until_full():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.append(words.to_pylist()) or pc.utf8_length(words),
        max_bytes=100,
    )
    batches = [["a", "bb"], ["ccc", "a"], ["bb"], ["d" * 100, "ccc"], ["a"]]
    assert [cache(pa.array(batch)).to_pylist() for batch in batches] == [
        list(map(len, batch)) for batch in batches
    ]
    assert cache_misses == [["a", "bb"], ["ccc"], [], ["d" * 100], ["a"]]
