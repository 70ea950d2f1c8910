"""Test LSH near-duplicate search against a brute-force comparison of all vector pairs."""

import numpy as np
import pytest

from tests.helpers import values
from tests.llm.corpus import brute_force_components, table, with_conflicting_columns
from vitalspark.llm.embedding_dedup import (
    EmbeddingSettings,
    StableHasher,
    group_embeddings,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"
HIGH_RECALL_SETTINGS = EmbeddingSettings(
    recall=1 - 1e-7, tile_rows=20, tables_per_pass=10
)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit.shape)
    orthogonal -= unit * (orthogonal * unit).sum(axis=1, keepdims=True)
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 32))
    loose_cluster = base[0] + rng.normal(size=(150, 32)) * 0.25
    tight_cluster = base[1] + rng.normal(size=(150, 32)) * rng.choice(
        (0.02, 0.1, 0.4), (150, 1)
    )
    near_threshold = [
        make_vectors_at_cosine(rng, base, 0.9301) * 9,
        make_vectors_at_cosine(rng, base, 0.9299),
    ]
    vectors = np.vstack(
        [
            base,
            *near_threshold,
            loose_cluster,
            loose_cluster[:20],
            tight_cluster,
            tight_cluster[:9],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    components = brute_force_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    source_df = table(
        spark, SCHEMA, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    actual = values(
        group_embeddings(source_df, HIGH_RECALL_SETTINGS),
        "vec_id",
        "n_links",
        "component_id",
    )
    assert actual == [
        (vec_id, adjacency[vec_id].sum() - 1, components[vec_id])
        for vec_id in range(len(vectors))
    ]


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    records = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    records += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    duplicates = [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
    ]
    result_df = group_embeddings(
        with_conflicting_columns(table(spark, SCHEMA, records + duplicates))
    )
    singletons = [(vec_id, 0, vec_id) for vec_id in (None, *range(12), 20, 21, 22)]
    assert values(result_df, "vec_id", "n_links", "component_id") == singletons + [
        (row[0], 3, 30) for row in duplicates
    ]


def test_empty_input(spark):
    assert group_embeddings(table(spark, SCHEMA, [])).count() == 0


@pytest.mark.parametrize("rows", [100, 100_000, 10_000_000])
def test_recall_at_threshold_holds_across_row_counts(rows):
    rng = np.random.default_rng(2)
    settings = EmbeddingSettings()
    hasher = StableHasher.for_rows(rows, settings)
    vectors = rng.normal(size=(3_000, 64))
    neighbors = make_vectors_at_cosine(rng, vectors, settings.min_cosine)
    unrelated = rng.normal(size=vectors.shape)
    collisions = [
        hasher.buckets(vectors, i) == hasher.buckets(neighbors, i)
        for i in range(hasher.tables)
    ]
    assert np.any(collisions, axis=0).mean() >= 0.985
    random_collision_rate = np.mean(
        hasher.buckets(vectors, 0)[:, None] == hasher.buckets(unrelated, 0)
    )
    assert random_collision_rate * rows <= 3 * settings.bucket_rows
