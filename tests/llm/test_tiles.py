"""Tests for tiles, cliques and clusters, using 1-D points that are linked when their distance is at most 1."""

import numpy as np
import pytest

from tests.helpers import values
from tests.llm.corpus import table
from vitalspark.llm.tiles import Cells, assign_components


class LineFixture:
    """1-D points in a single cell, with IDs from 0 and accumulators that count compared pairs and oversized tiles."""

    def __init__(self, spark, points: np.ndarray):
        records = [
            (point_id.to_bytes(2), point_id, point)
            for point_id, point in enumerate(points.tolist())
        ]
        members_df = table(
            spark, "fingerprint binary, first_id bigint, point double", records
        )
        self.members = members_df.selectExpr(
            "*", "1L AS copies", "0 AS cell", "true AS asks", "true AS listed"
        )
        self.cells = Cells(self.members, ["cell"], "1 / 100")
        self.compared = spark.sparkContext.accumulator(0)
        self.oversized = spark.sparkContext.accumulator(0)

    def within(self, max_distance: float):
        compared_pairs = self.compared
        oversized_tiles = self.oversized

        def compare(tile, query_idx, candidate_idx):
            compared_pairs.add(len(query_idx) * len(candidate_idx))
            oversized_tiles.add(int(len(tile) > 300))
            return (
                np.abs(
                    tile["point"].to_numpy()[query_idx, None]
                    - tile["point"].to_numpy()[candidate_idx]
                )
                <= max_distance
            )

        return compare

    def groups(self, cliques):
        links = self.cells.verify(self.within(1), ["fingerprint"], cliques)
        return assign_components(
            self.members.selectExpr("first_id AS id", "fingerprint"),
            "id",
            links,
            cliques,
        )


def expected_components(points: np.ndarray) -> dict[int, int]:
    order = np.argsort(points)
    components = np.split(order, np.flatnonzero(np.diff(points[order]) > 1) + 1)
    return {
        point_id: int(component.min())
        for component in components
        for point_id in component.tolist()
    }


@pytest.mark.parametrize("outliers_first", [False, True])
def test_dense_clique_is_linked_without_all_pairs_comparison(spark, outliers_first):
    clique = np.linspace(0, 0.4, 3_000)
    outliers = [9, 0.8, 1.2, 1.9, 5, 5.5]
    points = np.concatenate(
        (outliers, clique) if outliers_first else (clique, outliers)
    )
    line = LineFixture(spark, points)
    result_df = line.groups(line.cells.find_cliques(line.within(0.5)))
    adjacency = np.abs(points[:, None] - points) <= 1
    component_ids = expected_components(points)
    expected = [
        (point_id, adjacency[point_id].sum() - 1, component_ids[point_id])
        for point_id in range(len(points))
    ]
    assert values(result_df, "id", "n_links", "component_id") == expected
    assert line.compared.value < 15 * len(points) and not line.oversized.value


def test_cluster_wider_than_threshold_is_grouped_without_all_pairs_comparison(spark):
    points = np.concatenate(
        (np.random.default_rng(0).uniform(0, 1.8, 3_000), [2.7, 3.6, 5, 5.5, 9])
    )
    line = LineFixture(spark, points)
    result_df = line.groups(line.cells.find_clusters(line.within(1)))
    assert values(result_df, "id", "component_id") == sorted(
        expected_components(points).items()
    )
    assert line.compared.value < 20 * len(points) and not line.oversized.value
