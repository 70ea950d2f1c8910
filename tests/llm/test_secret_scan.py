"""Tests for the secret scan against a Python regex reference implementation. All credentials here are fake."""

import math
import re
import string
from collections import Counter
from random import Random

import pytest

from tests.helpers import get_physical_plan, rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from vitalspark.llm.secret_scan import (
    CHARACTER_CLASSES,
    CharacterClass,
    ScanSettings,
    find_secrets,
    max_window_entropy_sql,
    redact_secrets,
)

KEY = "qZ3vK9tLw7XbR2mYc8HnD5sJf4GpA6uE"
HEX_KEY = "9f3c1be07a5d48c2e6b1f0a7d39c54e8"
ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def max_window_entropy(text: str, window: int) -> float:
    window_counts = (
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    )
    return max(
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in window_counts
    )


def expected_secrets(
    text: str, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    group = 0 if whole_matches else 2
    spans = [
        ("assign", *match.span(group))
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    for kind, alphabet, window, min_bits in CHARACTER_CLASSES:
        matches = re.finditer(f"[{re.escape(alphabet)}]{{{window},}}", text)
        spans += [
            (kind, *match.span())
            for match in matches
            if max_window_entropy(match[0], window) >= min_bits
        ]
    return sorted(spans, key=lambda span: span[1])


def make_texts_with_secrets() -> list[str | None]:
    rng = Random(6)

    def make_fragment() -> str:
        alphabet = rng.choice(
            ("0123456789abcdef", string.ascii_uppercase + "234567", KEY + "+/_-", "ab1")
        )
        token = "".join(
            rng.choices(alphabet, k=rng.choice((5, 6, 15, 16, 19, 20, 23, 24, 45)))
        )
        keyword = rng.choice(
            ("token", "PassWord", "api_key", "apikey", "secret'", "toKen", "ſecret")
        )
        return rng.choice(
            (
                token,
                token,
                f"AKIA{token}",
                f"{keyword} = '",
                f"{keyword}:",
                " ",
                "\n",
                "😀é",
                ". ",
            )
        )

    return [
        "".join(make_fragment() for _ in range(count))
        for count in (*range(60), *range(60), 4_000)
    ] + EDGE_CASE_TEXTS


def get_secret_spans(result_rows: list[dict]) -> list[list[tuple]]:
    return [
        [tuple(secret.values()) for secret in row["secrets"]] for row in result_rows
    ]


def test_spans_match_reference_scan(spark):
    texts = make_texts_with_secrets()
    settings = ScanSettings(allowed_values=(), allowed_leads=())
    result_df = find_secrets(make_documents(spark, texts).repartition(2), settings)
    assert get_secret_spans(rows(result_df, "doc_id")) == [
        expected_secrets(text or "") for text in texts
    ]
    assert "Python" not in get_physical_plan(result_df)


def test_whole_match_spans_match_reference_scan(spark):
    texts = make_texts_with_secrets()
    settings = ScanSettings(allowed_values=(), allowed_leads=(), whole_matches=True)
    result_df = find_secrets(make_documents(spark, texts), settings)
    assert get_secret_spans(rows(result_df, "doc_id")) == [
        expected_secrets(text or "", whole_matches=True) for text in texts
    ]


def test_redaction_masks_exactly_the_detected_spans(spark):
    def redact(text: str) -> str:
        parts, cursor = [], 0
        for _, start, end in expected_secrets(text):
            parts += [text[cursor:start], "#"] if start >= cursor else []
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    texts = make_texts_with_secrets()
    settings = ScanSettings(allowed_values=(), allowed_leads=())
    source_df = make_documents(spark, texts)
    redacted_df = redact_secrets(source_df, settings, "#")
    assert redacted_df.columns == source_df.columns
    assert [row["text"] for row in rows(redacted_df, "doc_id")] == [
        text and redact(text) for text in texts
    ]


def test_sliding_window_entropy_matches_brute_force(spark):
    texts = [
        "a" * 30,
        "abcdefgh",
        "aaaaaaaaaaabcdefghaaaaaaa",
        "abab" * 9,
        "hgfedcbaabcdefgh" * 40,
        "abc",
    ]
    entropy_sql = max_window_entropy_sql(
        "text", CharacterClass("letters", "abcdefgh", 8, 0)
    )
    actual = rows(
        make_documents(spark, texts).selectExpr("doc_id", f"{entropy_sql} AS bits"),
        "doc_id",
    )
    expected = [
        pytest.approx(max_window_entropy(text, 8), abs=1e-5) for text in texts[:-1]
    ]
    assert [row["bits"] for row in actual] == [*expected, None]


def test_allowlist_suppresses_false_positives_but_not_fixed_patterns(spark):
    benign_texts = [
        "id 3f2b8c1e-7a94-4d06-b5e2-9c81d0f7a6b3",
        f"data:image/png;base64,{KEY}",
        f"checksum: {KEY}",
        f"{KEY}EXAMPLE",
        "AbstractSingletonProxyFactoryBeanWithQuickJump",
        string.ascii_lowercase + string.digits,
    ]
    texts = [
        *benign_texts,
        f"use {'z' * 60}{KEY} here",
        f"commit {HEX_KEY}",
        "password=EXAMPLE",
    ]
    actual = get_secret_spans(
        rows(find_secrets(make_documents(spark, texts)), "doc_id")
    )
    assert actual == [[]] * len(benign_texts) + [
        [("entropy_base64", 4, 96)],
        [("hex", 7, 39)],
        [("assign", 9, 16)],
    ]


def test_detects_secret_at_end_of_very_long_text(spark):
    result_df = find_secrets(make_documents(spark, ["😀 word " * 300_000 + KEY]))
    assert get_secret_spans(rows(result_df)) == [
        [("entropy_base64", 2_100_000, 2_100_032)]
    ]


def test_duplicate_rows_null_ids_and_empty_input(spark):
    assert values(
        find_secrets(make_documents(spark, [KEY] * 3, [1, 1, None])), "doc_id"
    ) == [None, 1, 1]
    assert find_secrets(make_documents(spark, [])).count() == 0
