"""Test retrieval against exhaustive BM25 scoring, and detection of injected benchmark leaks."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.helpers import get_physical_plan, rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    prose,
    table,
)
from vitalspark.llm.arrays import lengths_to_offsets
from vitalspark.llm.bm25 import BlockMaxIndex
from vitalspark.llm.decontamination import LeakSettings, drop_contaminated, find_leaks

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    term_probs = np.minimum(1, 3 / np.arange(1, 401))
    weights = (rng.random((150, 400)) < term_probs) * rng.random((150, 400))
    weights /= weights.sum(axis=1, keepdims=True)
    query_matrix = np.vstack(
        [
            rng.random((60, 400)) < 2 * term_probs,
            weights[:5] > 0,
            np.zeros((1, 400), bool),
        ]
    )
    entries, terms = np.nonzero(weights)
    index = BlockMaxIndex(terms * 7, entries, weights[entries, terms], block_size)
    queries = [
        term_ids[term_ids >= 0]
        for term_ids in (
            index.terms_of(np.flatnonzero(row) * 7) for row in query_matrix
        )
    ]
    hits = list(
        index.search(
            np.concatenate(queries),
            lengths_to_offsets(list(map(len, queries))),
            threshold,
        )
    )
    scores = query_matrix @ weights.T
    assert [[query, entry] for query, entry, _ in hits] == np.argwhere(
        scores.round(9) >= threshold
    ).tolist()
    assert [score for *_, score in hits] == pytest.approx(
        scores[scores.round(9) >= threshold]
    )


def test_scores_equal_normalized_bm25(spark):
    rng = Random(3)
    items = [prose(rng, rng.randint(15, 60)) for _ in range(30)]
    texts = [apply_random_edits(rng, item, 2) + prose(rng, 20) for item in items]
    doc_freq = Counter(word for item in items for word in set(item))
    avg_length = np.mean(list(map(len, items)))

    def compute_normalized_bm25(item: list[str], text: list[str]) -> float:
        weights = {
            word: math.log(1 + (30 - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(item) / avg_length))
            )
            for word, term_freq in Counter(item).items()
        }
        return sum(weight for word, weight in weights.items() if word in text) / sum(
            weights.values()
        )

    benchmark_df = table(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    settings = LeakSettings(min_overlap=0, index_words=500)
    actual = rows(
        find_leaks(
            make_documents(spark, [*map(" ".join, texts)]), benchmark_df, settings
        ),
        "doc_id",
    )
    assert [(row["doc_id"], row["item_id"]) for row in actual] == [
        (i, i) for i in range(30)
    ]
    assert [row["score"] for row in actual] == pytest.approx(
        list(map(compute_normalized_bm25, items, texts))
    )


def test_detects_injected_leaks_at_any_offset_without_false_positives(spark):
    rng = Random(4)
    items = [prose(rng, length) for length in (12, 40, 64, 300)]
    leaks = [
        (item_id, prose(rng, prefix_len) + items[item_id] + prose(rng, suffix_len))
        for item_id in range(4)
        for prefix_len, suffix_len in ((0, 0), (1, 500), (63, 9), (127, 0), (20_000, 3))
    ]
    leaks += [
        (1, [f"{word.upper()}!!" for word in items[1]]),
        (2, apply_random_edits(rng, items[2], 4)),
    ]
    clean_docs = [prose(rng, 400) for _ in range(20)] + [sorted(items[2]), items[2][:8]]
    texts = [
        *(" ".join(words) for _, words in leaks),
        *map(" ".join, clean_docs),
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [*enumerate(map(" ".join, items))] * 2 + [(7, None), (8, ""), (9, "?!")],
    )
    leaks_df = find_leaks(make_documents(spark, texts), benchmark_df)
    assert values(leaks_df, "doc_id", "item_id") == [
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(leaks)
    ]
    assert "Exchange" not in get_physical_plan(leaks_df)


def test_question_and_answer_overlap_are_computed_separately(spark):
    question = "Which made-up river flows past the nine grey towers of Velmora?"
    answer = "The slow green Ansk"
    source_df = make_documents(
        spark,
        [f"{question} {answer}.", f"{question} Nobody knows.", answer, question],
        [1, 2, 3, None],
    )
    qa_df = table(
        spark, "item_id bigint, question string, answer string", [(5, question, answer)]
    )
    for benchmark_df in (
        qa_df,
        table(spark, ITEMS_SCHEMA, [(5, f"{question} {answer}")]),
    ):
        actual = values(
            find_leaks(source_df, benchmark_df),
            "doc_id",
            "question_overlap",
            "answer_overlap",
        )
        assert actual == [(None, 1.0, 0.0), (1, 1.0, 1.0), (2, 1.0, 0.0)]
    clean_df = drop_contaminated(source_df, qa_df)
    assert (clean_df.columns, values(clean_df, "doc_id")) == (
        source_df.columns,
        [None, 3],
    )


def test_empty_tables(spark):
    assert (
        find_leaks(
            make_documents(spark, ["a b c"]), table(spark, ITEMS_SCHEMA, [])
        ).count()
        == 0
    )
    assert (
        find_leaks(
            make_documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a b c")])
        ).count()
        == 0
    )
