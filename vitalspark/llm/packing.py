"""Sequence packing: combine document pieces into training sequences with minimal padding.

The packing plan is computed from the length histogram, whose size is independent of the corpus size, following
"Efficient Sequence Packing without Cross-contamination" (Krell et al., 2021): enumerate every *pattern* of up to
three lengths that exactly fills the context window, solve for the repeat counts with non-negative least squares,
round them, and pack the remainder greedily. Spark then assigns row numbers to the pieces of each length, and each
row number maps to a sequence.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.sql import to_columns
from vitalspark.llm.nnls import solve_nnls
from vitalspark.llm.staging import stage
from vitalspark.llm.token_pieces import ID_BYTES

# Maximum number of size buckets in the plan. For longer windows, each bucket covers several adjacent lengths.
MAX_SIZES = 1024

# Maximum number of shards used to assign row numbers, excluding one extra shard per size.
MAX_SHARDS = 100_000

Pattern = tuple[int, ...]


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Return the repeat count of each pattern, such that every piece in the histogram is assigned exactly once.

    Rounding up can consume short pieces that are needed to fill gaps when packing the remainder. The fitted
    counts are therefore both rounded to the nearest integer and floored, and the plan with fewer sequences is used.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    patterns = find_exact_fit_patterns(counts > 0)
    # Exclude full-length pieces: they need no packing, and their count would dominate the fit.
    repeats = solve_nnls(patterns, counts[:-1]) if len(patterns) else np.zeros(0)
    selected = np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]
    plans = (
        _complete_plan(patterns[selected], np.floor(repeats[selected] + offset), counts)
        for offset in (0.5, 1e-6)
    )
    return min(plans, key=Counter.total)


def _complete_plan(
    patterns: np.ndarray, repeats: np.ndarray, counts: np.ndarray
) -> Counter[Pattern]:
    """Apply each pattern up to its repeat count, limited by the available pieces, then pack the rest greedily."""
    remaining, plan = counts.copy(), Counter()

    def apply_pattern(pattern: Pattern, max_repeats: float) -> None:
        num_repeats = int(
            min(
                max_repeats,
                *(remaining[size] // count for size, count in Counter(pattern).items()),
            )
        )
        np.subtract.at(remaining, list(pattern), num_repeats)
        plan[pattern] += num_repeats

    for sizes, max_repeats in zip(patterns.tolist(), repeats.tolist(), strict=True):
        apply_pattern(tuple(filter(None, sizes)), max(max_repeats, 0))
    while remaining.any():
        apply_pattern(tuple(_take_largest_fitting_sizes(remaining.copy())), np.inf)
    return +plan


def find_exact_fit_patterns(is_present: np.ndarray) -> np.ndarray:
    """Return all pairs and triples of present sizes that sum to ``len(is_present) - 1``.

    Sizes within a pattern are in descending order, and pairs are padded with a trailing 0.
    """
    capacity = len(is_present) - 1
    sizes = np.flatnonzero(is_present[:capacity])
    first, second = (grid.ravel() for grid in np.meshgrid(sizes, sizes, indexing="ij"))
    third = capacity - first - second
    candidates = np.column_stack((first, second, third))[
        (first >= second) & (second >= third) & (third >= 0)
    ]
    return candidates[(candidates[:, 2] == 0) | is_present[candidates[:, 2]]]


def _take_largest_fitting_sizes(remaining: np.ndarray) -> Iterator[int]:
    free_capacity = len(remaining) - 1
    while len(fitting_sizes := np.flatnonzero(remaining[: free_capacity + 1])):
        size = int(fitting_sizes[-1])
        remaining[size] -= 1
        free_capacity -= size
        yield size


def pack_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and a ``length`` from 1 to ``window``.

    Sequence ids start at 0, and each sequence holds at most ``window`` tokens in contiguous pieces. Every row is
    assigned exactly once, including duplicates and rows with null ids. All other columns pass through two
    shuffles, so drop unneeded ones first. Empty input returns no rows; a null or out-of-range length raises
    ``ValueError``.
    """
    bucket_width = -(-window // MAX_SIZES)
    capacity = window // bucket_width
    size_expr = f"IF(length BETWEEN 1 AND {window}, least(ceil(length / {bucket_width}), {capacity}), NULL)"
    sized = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS piece", f"{size_expr} AS size"
    )
    sized = stage(
        sized.selectExpr("*", "monotonically_increasing_id() AS row_id"), "pieces"
    )
    histogram = dict(sized.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces have no length from 1 to {window}")
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_packing_patterns(histogram, capacity))
    )
    window_spec = "PARTITION BY sequence_id ORDER BY size DESC, number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        _number_pieces_by_size(sized, histogram)
        .join(F.broadcast(slots), "size")
        .filter("number >= first_number AND number < end_number")
        .selectExpr(
            "piece",
            "size",
            "number",
            "first_sequence + (number - first_number) DIV each AS sequence_id",
        )
        .selectExpr(
            "piece.*",
            "sequence_id",
            f"coalesce(sum(piece.length) OVER ({window_spec}), 0) AS offset",
        )
    )


def _build_slot_table(plan: Mapping[Pattern, int]) -> pa.Table:
    """Build a lookup table of the piece number range for each (pattern, size), with ``each`` pieces per sequence.

    A plan has at most a few patterns per size, so this table does not grow with the corpus.
    """
    columns = ("size", "first_number", "end_number", "each", "first_sequence")
    rows = []
    assigned = Counter()
    next_sequence_id = 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        for size, count in Counter(pattern).items():
            rows.append(
                dict(
                    zip(
                        columns,
                        (
                            size,
                            assigned[size],
                            assigned[size] + count * repeats,
                            count,
                            next_sequence_id,
                        ),
                    )
                )
            )
            assigned[size] += count * repeats
        next_sequence_id += repeats
    return pa.Table.from_pylist(rows, pa.schema(dict.fromkeys(columns, pa.int64())))


def _number_pieces_by_size(sized: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign a zero-based ``number`` within each size, sharding sizes in proportion to their counts to avoid skew."""
    num_partitions = int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_shard = sum(histogram.values()) // min(8 * num_partitions, MAX_SHARDS) + 1
    shard_counts = (
        histogram.get(size, 0) // rows_per_shard + 1
        for size in range(max(histogram, default=0) + 1)
    )
    shard_key = "xxhash64(coalesce(piece.doc_id, row_id), piece.start)"
    sharded = sized.selectExpr(
        "*",
        f"pmod({shard_key}, array({', '.join(map(str, shard_counts))})[int(size)]) AS shard",
    )
    window_spec = "PARTITION BY size ORDER BY shard ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    shards = sharded.groupBy("size", "shard").count()
    shards = shards.selectExpr(
        "size", "shard", f"coalesce(sum(count) OVER ({window_spec}), 0) AS before"
    )
    shard_row_number = "row_number() OVER (PARTITION BY size, shard ORDER BY piece.doc_id, piece.start, row_id)"
    with_offsets = sharded.join(F.broadcast(shards), ["size", "shard"])
    return with_offsets.selectExpr(
        "piece", "size", f"before + {shard_row_number} - 1 AS number"
    )


def assemble_sequences(packed: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the piece ``lengths`` for the attention mask.

    Sequences are padded to ``window`` tokens unless their length is a power of two, as those can be batched as is.
    """
    padding = f"X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}'"
    return (
        packed.groupBy("sequence_id")
        .agg(
            *to_columns(
                "sort_array(collect_list(struct(offset, length, ids))) AS pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (a, b) -> a || b) AS ids",
        )
        .withColumn(
            "ids",
            F.expr(
                f"IF(bit_count(length(ids)) = 1, ids, rpad(ids, {window * ID_BYTES}, {padding}))"
            ),
        )
    )
