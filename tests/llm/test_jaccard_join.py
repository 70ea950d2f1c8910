"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import re
import string
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    prose,
    brute_force_components,
    table,
)
from vitalspark.llm import staging
from vitalspark.llm.components import connected_components, min_per_component
from vitalspark.llm.jaccard_join import (
    JaccardSettings,
    drop_similar_documents,
    group_similar_documents,
)
from vitalspark.llm.pigeonhole import SizeBands
from vitalspark.llm.shingles import (
    hashed_shingles,
    intersection_sizes,
    numbered_shingles,
)


def get_shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_groups(
    texts: list[str | None], settings: JaccardSettings
) -> list[tuple]:
    sets = [get_shingles(text, settings.shingle_words) for text in texts]
    edges = [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if sets[left]
        and 100 * len(sets[left] & sets[right])
        >= settings.percent * len(sets[left] | sets[right])
    ]
    degree = Counter(node for edge in edges for node in edge)
    components = brute_force_components(range(len(sets)), edges)
    return [
        (doc_id, len(sets[doc_id]), degree[doc_id], components[doc_id])
        for doc_id in range(len(sets))
    ]


def make_adversarial_texts() -> list[str | None]:
    """Generate near-duplicates around the similarity threshold at many lengths.

    Also includes two large clusters, a long chain of overlapping texts, nested prefixes and shared boilerplate.
    """
    rng, texts = Random(5), []
    for length in (*range(2, 40), 60, 90, 140, 210, 320, 2_000):
        original = prose(rng, length)
        texts += [original, original + prose(rng, 1 + length // 7)]
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 1 + length // 30))
            for _ in range(2)
        ]
    cluster_base = prose(rng, 150)
    boilerplate = prose(rng, 70)
    chain = prose(rng, 400)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 5)) for _ in range(130)
    ]
    texts += [[*chain[:200], f"stamp{i % 70}"] for i in range(80)]
    texts += [prose(rng, rng.randint(0, 40)) + boilerplate for _ in range(80)]
    texts += [chain[start : start + 100] for start in range(0, 300, 7)] + [
        chain[:end] for end in range(1, 60)
    ]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        "",
        "SAME\ttext\r\nTWICE ",
        "É",
        "é",
        "no break",
        "no break",
    ]


@pytest.mark.parametrize(
    ("settings", "broadcast_rows"),
    [(JaccardSettings(4, 85), 10_000), (JaccardSettings(5, 80, tile_rows=25), 0)],
)
def test_join_matches_brute_force(spark, monkeypatch, settings, broadcast_rows):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", broadcast_rows)
    texts = make_adversarial_texts()
    result_df = group_similar_documents(make_documents(spark, texts), settings)
    assert values(
        result_df, "doc_id", "n_shingles", "n_links", "component_id"
    ) == brute_force_groups(texts, settings)


def test_components_are_unchanged_without_link_counts(spark):
    texts = make_adversarial_texts()
    settings = JaccardSettings(tile_rows=12)
    result_df = group_similar_documents(
        make_documents(spark, texts), settings, count_links=False
    )
    assert result_df.columns == ["doc_id", "n_shingles", "component_id"]
    assert values(result_df, "doc_id", "component_id") == [
        (row[0], row[3]) for row in brute_force_groups(texts, settings)
    ]


def test_dedup_keeps_lowest_id_per_group_and_preserves_columns(spark):
    text = " ".join(prose(Random(1), 80))
    source_df = make_documents(
        spark,
        [text, text, text + " more", text, None, None, "other"],
        [3, 3, 8, None, 1, 2, 3],
    )
    deduped_df = drop_similar_documents(source_df)
    assert deduped_df.columns == source_df.columns
    assert values(deduped_df, "doc_id") == [None, 1, 2, 3, 3, 3]


def test_documents_larger_than_a_tile(spark):
    rng = Random(3)
    words = prose(rng, 40_000)
    texts = [
        " ".join(doc)
        for doc in (
            words,
            apply_random_edits(rng, words, 100),
            words[:30_000] + prose(rng, 10_000),
        )
    ]
    result_df = group_similar_documents(
        make_documents(spark, texts), JaccardSettings(tile_bytes=100)
    )
    assert values(result_df, "doc_id", "n_links", "component_id") == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 0, 2),
    ]


def test_empty_input(spark):
    assert group_similar_documents(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_size_bands_cover_every_similar_pair(percent):
    bands = SizeBands(percent)
    for larger in range(1, 150):
        size = np.array([larger])
        for smaller in range(-(-larger * percent // 100), larger + 1):
            min_overlap = -(-percent * (larger + smaller) // (100 + percent))
            max_distance = larger + smaller - 2 * min_overlap
            band = bands.home(np.array([smaller]))
            assert band in bands.visits(size)[1]
            assert max_distance <= min(
                bands.reach(size, band), bands.reach(np.array([smaller]), band)
            )
            assert (
                max_distance
                < 2 * bands.segments[band] - bands.spare(size, band)
                <= bands.segments[band]
            )


@pytest.mark.parametrize("size", [1, 4, 13])
@pytest.mark.parametrize("build", [hashed_shingles, numbered_shingles])
def test_shingle_intersection_sizes_match_python_sets(build, size):
    texts = [text or "" for text in make_adversarial_texts()[-60:]]
    expected = [get_shingles(text, size) for text in texts]
    sets = build(pa.array(texts), size)
    rows = np.arange(0, 60, 2)
    columns = np.arange(1, 60, 2)
    assert sets.sizes.tolist() == list(map(len, expected))
    expected_overlaps = [
        [len(expected[row] & expected[column]) for column in columns] for row in rows
    ]
    assert intersection_sizes(sets, rows, columns).tolist() == expected_overlaps


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(2)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    expected = brute_force_components(range(300), edges)
    result_df = connected_components(table(spark, "a bigint, b bigint", edges))
    assert values(result_df, "node", "component") == [
        (node, root) for node, root in expected.items() if node != root
    ]
    assert min_per_component(np.arange(300), *np.array(edges).T).tolist() == list(
        expected.values()
    )
