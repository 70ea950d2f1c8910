"""Round-trip tests for sequence packing, and optimality (KKT) checks for the NNLS solver."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, table
from vitalspark.llm.nnls import solve_nnls
from vitalspark.llm.packing import (
    assemble_sequences,
    find_exact_fit_patterns,
    pack_pieces,
    plan_packing_patterns,
)
from vitalspark.llm.queries import resolve_tokenizer_path
from vitalspark.llm.token_pieces import BatchEncoder, tokenize_and_split

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "a",
    "é",
    "1",
    "…",
    "<",
    "<|endoftext|>",
]
FRAGMENTS += ["the", ".", "...", ",", "?!"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request) -> BatchEncoder:
    return BatchEncoder(
        Path(resolve_tokenizer_path())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=2,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts)[1:])
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts[1:]
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("seed", range(6))
def test_nnls_solution_is_optimal(seed):
    rng = np.random.default_rng(seed)
    target = rng.integers(0, 10 ** (1 + seed), 64) * (rng.random(64) < 0.8)
    columns = find_exact_fit_patterns(
        np.append(target > 0, False) & (np.arange(65) > 0)
    )
    matrix = np.array([np.bincount(column, minlength=64) for column in columns]).T[1:]
    solution = solve_nnls(columns, target)
    gradient = (target[1:] - matrix @ solution) @ matrix / target.max()
    assert solution.min() >= 0
    assert gradient.max() < 1e-7 and np.abs(gradient[solution > 0]).max() < 1e-7


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**12) | st.integers(1, 9)))
def test_plan_packs_every_piece_exactly_once(histogram):
    packed_counts = Counter()
    for pattern, repeats in plan_packing_patterns(histogram, 24).items():
        assert sum(pattern) <= 24 and repeats > 0
        for size in pattern:
            packed_counts[size] += repeats
    assert packed_counts == histogram


@pytest.mark.parametrize("seed", range(3))
def test_rounded_plan_is_near_optimal_for_sparse_histogram(seed):
    lengths = np.random.default_rng(seed).lognormal(4.3, 1, 300).astype(int) % 256 + 1
    assert (
        plan_packing_patterns(Counter(lengths.tolist()), 256).total()
        <= -(-lengths.sum() // 256) + 1
    )


def test_plan_outperforms_greedy_packing():
    # First-fit decreasing would pair up the length-4 pieces and need 1,167 sequences.
    assert plan_packing_patterns({4: 1_000, 3: 2_000}, 10) == {(4, 3, 3): 1_000}
    lengths = np.random.default_rng(1).lognormal(5, 1, 200_000).astype(int) % 256 + 1
    assert (
        lengths.sum()
        / (256 * plan_packing_patterns(Counter(lengths.tolist()), 256).total())
        > 0.999
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = Random(10)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    texts = (
        [" ".join(prose(rng, rng.randint(1, 120))) for _ in range(200)]
        + ["a copy"] * 100
        + EDGE_CASE_TEXTS
    )
    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents(spark, texts), resolve_tokenizer_path(), 96, end_id=0
        ),
        96,
    )
    sequences = rows(assemble_sequences(packed_df, 96, 50_256), "sequence_id")
    pieces = rows(packed_df, "doc_id", "start")
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in sequences]
    restored = defaultdict(list)
    for piece in pieces:
        assert piece["start"] == len(restored[piece["doc_id"]])
        restored[piece["doc_id"]] += ids[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
    assert list(restored.values()) == [
        [*tokenizer.encode(text or "").ids, 0] for text in texts
    ]
    assert all(
        piece["doc_tokens"] == len(restored[piece["doc_id"]]) for piece in pieces
    )
    for row, tokens in zip(sequences, ids, strict=True):
        n_tokens = sum(row["lengths"])
        assert tokens[n_tokens:] == [50_256] * (
            0 if n_tokens.bit_count() == 1 else 96 - n_tokens
        )
    assert sum(map(len, restored.values())) / (96 * len(sequences)) > 0.99


def test_long_sequences_duplicate_rows_and_passthrough_columns(spark):
    records = [(None, 0, 2_999), (None, 0, 3_000), *[(1, 0, 1_499)] * 4, (2, 0, 1)]
    source_df = table(spark, PIECES_SCHEMA, records).selectExpr(
        "*", "'mine' AS size", "'old' AS offset"
    )
    packed_df = pack_pieces(source_df, 3_000)
    assert values(packed_df, "size") == ["mine"] * 7
    totals_df = (
        packed_df.groupBy("sequence_id")
        .agg({"length": "sum"})
        .toDF("sequence_id", "total")
    )
    assert values(totals_df, "total") == [1, 2_998, 2_998, 2_999, 3_000]
    assert values(packed_df, "offset") == [0] * 5 + [1_499] * 2


def test_empty_input_and_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                make_documents(spark, []), resolve_tokenizer_path(), 8, 0
            ),
            8,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(table(spark, PIECES_SCHEMA, [(1, 0, 9), (2, 0, None)]), 8)
