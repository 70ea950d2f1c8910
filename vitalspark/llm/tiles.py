"""Verify near-duplicate candidates without materializing candidate pairs.

Exact duplicates are first collapsed into one equivalence *class*, with a ``fingerprint``, the minimum id
``first_id`` and the number of ``copies``. Candidate classes are bucketed into *cells*, where the probe side
(``asks``) is compared with the index side (``listed``). Large cells are split into *tiles* of bounded size, which
are distributed across executors. A tile emits one row per linked class, with its link count and the minimum id
reachable within the tile.

Dense groups of nearly identical classes skip pairwise comparison. Classes within half the distance threshold of
a *pivot* form a *clique*: by the triangle inequality all its pairs are linked, so link counts follow from its
size. When only connected components are needed, the classes connected through pivots form a *cluster*, whose
internal pairs cannot change the components.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalspark.functions.sql import to_columns, listed
from vitalspark.llm.components import connected_components, min_per_component
from vitalspark.llm.staging import broadcast_if_small, stage

# Takes a tile and the row indices of its probe and index sides, and returns a boolean matrix of matching pairs.
Comparison = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]

# Oversized cells sample several pivots so that a dense group is still found if one pivot is an outlier.
MAX_PIVOTS = 8

_CLASS_COLUMNS = ("fingerprint", "first_id", "copies")


@dataclass(frozen=True)
class Cells:
    """Candidate buckets, with one ``members`` row per cell and class. ``share`` is SQL for a class's fraction of a tile side."""

    members: DataFrame
    keys: Sequence[str]
    share: str

    def find_cliques(self, within_half_threshold: Comparison) -> DataFrame | None:
        """Assign each class near a pivot to the largest ``clique`` it can join. Return None if no cell is oversized."""
        neighbors = self._near_pivots(within_half_threshold)
        if neighbors is None:
            return None
        clique_sizes = broadcast_if_small(
            stage(neighbors.groupBy("clique").count(), "clique-sizes")
        )
        assignments = (
            neighbors.join(clique_sizes, "clique")
            .groupBy(*_CLASS_COLUMNS)
            .agg(*to_columns("max_by(clique, (count, clique)) AS clique"))
        )
        return stage(assignments, "cliques")

    def find_clusters(self, within_threshold: Comparison) -> DataFrame | None:
        """Return clusters in the ``find_cliques`` schema. Used as cliques, they give exact components but not link counts."""
        neighbors = self._near_pivots(within_threshold)
        if neighbors is None:
            return None
        roots = connected_components(neighbors.select("fingerprint", "clique")).toDF(
            "fingerprint", "root"
        )
        classes = (
            neighbors.select(*_CLASS_COLUMNS)
            .distinct()
            .join(roots, "fingerprint", "left")
        )
        return stage(
            classes.selectExpr(
                *_CLASS_COLUMNS, "coalesce(root, fingerprint) AS clique"
            ),
            "clusters",
        )

    def verify(
        self, compare: Comparison, order_by: Sequence[str], cliques: DataFrame | None
    ) -> DataFrame:
        """Link each probe class to the matching index classes in its cell that sort before it by ``order_by``.

        The staged result has ``fingerprint``, ``first_id``, ``links`` (weighted by copies) and ``reached``. Pairs
        within a clique are excluded and counted by ``count_clique_links`` instead.
        """

        def link_tile(
            tile: pa.Table, probe_rows: np.ndarray, index_rows: np.ndarray
        ) -> pa.Table | None:
            probe_rows, index_rows = (
                probe_rows[probe_rows > index_rows[0]],
                index_rows[index_rows < probe_rows[-1]],
            )
            if not len(probe_rows):
                return None
            is_linked = compare(tile, probe_rows, index_rows) & (
                probe_rows[:, None] > index_rows
            )
            if "clique" in tile.column_names and is_linked.any():
                clique_ids = (
                    tile["clique"]
                    .combine_chunks()
                    .dictionary_encode()
                    .indices.to_numpy()
                )
                is_linked &= clique_ids[probe_rows, None] != clique_ids[index_rows]
            probe_pos, index_pos = np.nonzero(is_linked)
            return (
                _build_link_table(tile, probe_rows[probe_pos], index_rows[index_pos])
                if len(probe_pos)
                else None
            )

        cells = self if cliques is None else self._parted(cliques)
        schema = "fingerprint binary, first_id bigint, links bigint, reached bigint"
        return stage(cells._map_tiles(link_tile, schema, order_by), "links")

    def _near_pivots(self, compare: Comparison) -> DataFrame | None:
        """For cells larger than one tile, return a row per class and matching pivot, with the pivot as ``clique``.

        Pivots are replicated to every tile of their cell, so they are capped at a quarter of a tile side.
        """
        keys = list(self.keys)
        n_pivots_sql = (
            f"int(greatest(1, least({MAX_PIVOTS}, 0.25 / max({self.share})))) AS draws"
        )
        cell_stats = self.members.groupBy(keys).agg(
            *to_columns(n_pivots_sql, f"sum({self.share}) AS load")
        )
        oversized_cells = stage(
            cell_stats.filter("load > 1").drop("load"), "crowded-cells"
        )
        if oversized_cells.isEmpty():
            return None
        sampled_pivots = (
            self.members.join(broadcast_if_small(oversized_cells), keys)
            .groupBy(*keys, *to_columns("pmod(hash(fingerprint), draws) AS draw"))
            .agg(*to_columns("min(fingerprint) AS fingerprint"))
            .groupBy(keys)
            .agg(*to_columns("collect_list(fingerprint) AS pivots"))
        )
        oversized_members = self.members.join(
            broadcast_if_small(stage(sampled_pivots, "pivots")), keys
        ).selectExpr(
            "* EXCEPT (asks, listed, pivots)",
            "array_contains(pivots, fingerprint) AS asks",
            "true AS listed",
        )

        def find_pivot_neighbors(
            tile: pa.Table, pivot_rows: np.ndarray, member_rows: np.ndarray
        ) -> pa.Table:
            pivot_pos, member_pos = np.nonzero(
                compare(tile, pivot_rows, member_rows)
                | (pivot_rows[:, None] == member_rows)
            )
            classes = tile.select(_CLASS_COLUMNS).take(member_rows[member_pos])
            return classes.append_column(
                "clique", tile["fingerprint"].take(pivot_rows[pivot_pos])
            )

        schema = "fingerprint binary, first_id bigint, copies bigint, clique binary"
        return stage(
            Cells(oversized_members, keys, self.share)._map_tiles(
                find_pivot_neighbors, schema, ["fingerprint"]
            ),
            "near-pivots",
        )

    def _parted(self, cliques: DataFrame) -> "Cells":
        """Split each cell in two to avoid comparing its largest clique with itself.

        In the first part, classes outside that clique probe all classes. In the second, the clique probes the rest.
        """
        members = self.members.join(
            broadcast_if_small(cliques.select("fingerprint", "clique")),
            "fingerprint",
            "left",
        )
        clique_sizes = (
            members.filter("clique IS NOT NULL").groupBy(*self.keys, "clique").count()
        )
        largest_cliques = clique_sizes.groupBy(*self.keys).agg(
            *to_columns("max_by(clique, (count, clique)) AS largest")
        )
        split_members = (
            members.join(
                broadcast_if_small(stage(largest_cliques, "cell-cliques")),
                list(self.keys),
                "left",
            )
            .selectExpr("*", "(clique = largest) IS TRUE AS inside")
            .selectExpr(
                "*",
                "explode(IF(largest IS NULL, array(false), array(false, true))) AS second",
            )
            .selectExpr(
                "* EXCEPT (asks, listed, clique, largest, inside)",
                "asks AND inside = second AS asks",
                "listed AND NOT (inside AND second) AS listed",
                "coalesce(clique, fingerprint || X'00') AS clique",
            )
        )
        return Cells(split_members, [*self.keys, "second"], self.share)

    def _map_tiles(
        self,
        tile_func: Callable[..., pa.Table | None],
        schema: str,
        order_by: Sequence[str],
    ) -> DataFrame:
        """Call ``tile_func`` with each tile, sorted by ``order_by``, and the row indices of its probe and index sides."""
        block_counts = (
            f"int(ceil(sum(IF({side}, {self.share}, 0)))) AS {side}_blocks"
            for side in ("asks", "listed")
        )
        large_cells = (
            self.members.groupBy(*self.keys)
            .agg(*to_columns(*block_counts))
            .filter("asks_blocks > 1 OR listed_blocks > 1")
        )
        n_tile_rows, n_tile_columns = (
            f"greatest({side}_blocks, 1)" for side in ("asks", "listed")
        )
        tile_row, tile_column = (
            f"int(pmod(xxhash64(fingerprint), {n_blocks}))"
            for n_blocks in (n_tile_rows, n_tile_columns)
        )
        probe_tiles = f"transform(sequence(0, {n_tile_columns} - 1), c -> named_struct('tile_row', {tile_row}, 'tile_column', c))"
        index_tiles = f"transform(sequence(0, {n_tile_rows} - 1), r -> named_struct('tile_row', r, 'tile_column', {tile_column}))"
        tile_window = f"PARTITION BY {listed(self.keys)}, tile_row, tile_column ORDER BY {listed(order_by)}"

        # Most tiles are tiny, so packing many into each batch is much cheaper than one applyInArrow group per tile.
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in _reassemble_tiles(batches):
                probe_rows, index_rows = (
                    np.flatnonzero(tile[side].to_numpy()) for side in ("asks", "listed")
                )
                if (
                    len(probe_rows)
                    and len(index_rows)
                    and (result := tile_func(tile, probe_rows, index_rows)) is not None
                ):
                    yield from result.to_batches()

        return (
            self.members.join(
                broadcast_if_small(stage(large_cells, "large-cells")),
                list(self.keys),
                "left",
            )
            .selectExpr(
                "*",
                f"inline(array_union(IF(asks, {probe_tiles}, array()), IF(listed, {index_tiles}, array())))",
            )
            .selectExpr(
                "* EXCEPT (asks, listed, asks_blocks, listed_blocks)",
                f"asks AND tile_row = {tile_row} AS asks",
                f"listed AND tile_column = {tile_column} AS listed",
                f"row_number() OVER ({tile_window}) = 1 AS opens_tile",
            )
            .mapInArrow(process_batches, schema)
        )


def _reassemble_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield each tile with more than one row, reassembling tiles that span batch boundaries."""
    slices, n_rows = [], 0
    for batch in batches:
        tile_starts = np.flatnonzero(
            batch["opens_tile"].to_numpy(zero_copy_only=False)
        ).tolist()
        for start, end in pairwise([0, *tile_starts, len(batch)]):
            slices.append(batch[start:end])
            n_rows += end - start
            if end < len(batch):
                if n_rows > 1:
                    yield pa.Table.from_batches(slices)
                slices, n_rows = [], 0
    if n_rows > 1:
        yield pa.Table.from_batches(slices)


def _build_link_table(tile: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    min_reachable_ids = min_per_component(tile["first_id"].to_numpy(), src, dst)
    columns = [
        tile["fingerprint"],
        tile["first_id"],
        link_counts.astype(np.int64),
        min_reachable_ids,
    ]
    return pa.table(columns, ["fingerprint", "first_id", "links", "reached"]).filter(
        link_counts > 0
    )


def count_clique_links(cliques: DataFrame) -> DataFrame:
    """Count each class's links within its clique, using the output schema of ``Cells.verify``."""
    totals = cliques.groupBy("clique").agg(
        *to_columns("sum(copies) AS total", "min(first_id) AS reached")
    )
    joined = cliques.join(broadcast_if_small(stage(totals, "clique-totals")), "clique")
    return joined.selectExpr(
        "fingerprint", "first_id", "total - copies AS links", "reached"
    )


def assign_components(
    df: DataFrame, id_column: str, links: DataFrame, cliques: DataFrame | None
) -> DataFrame:
    """Replace each row's ``fingerprint`` with its ``n_links`` and ``component_id``.

    Exact duplicates are linked to each other. A row with a null fingerprint forms a singleton component.
    """
    links = links if cliques is None else links.union(count_clique_links(cliques))
    duplicate_links = df.filter("fingerprint IS NOT NULL").selectExpr(
        "fingerprint", f"{id_column} AS first_id", "1L AS links"
    )
    components = connected_components(links.select("first_id", "reached")).toDF(
        "first_id", "component"
    )
    linked_classes = (
        duplicate_links.union(links.select(duplicate_links.columns))
        .groupBy("fingerprint")
        .agg(*to_columns("min(first_id) AS first_id", "sum(links) - 1 AS links"))
        .filter("links > 0")
        .join(components, "first_id", "left")
    )
    return df.join(
        broadcast_if_small(stage(linked_classes, "linked-classes")),
        "fingerprint",
        "left",
    ).selectExpr(
        *(column for column in df.columns if column != "fingerprint"),
        "coalesce(links, 0) AS n_links",
        f"coalesce(component, first_id, {id_column}) AS component_id",
    )
