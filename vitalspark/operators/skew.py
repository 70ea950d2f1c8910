"""Exact joins, running aggregates and medians for skewed groups that are too large for one task."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.sql import to_columns, listed
from vitalspark.session import materialize, stage

# Maximum number of summary rows to broadcast.
MAX_HOT_KEYS = 2_000

# Maximum group size to process in a single task.
MAX_GROUP_ROWS = 100_000


def has_large_group(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> bool:
    """Return whether any key has more than approximately ``max_rows`` rows, ignoring null keys.

    The check uses a sample, so only use it to choose between plans that produce the same result.
    """
    fraction = min(1.0, 100 / max_rows)
    counts = df.select(*keys).sample(fraction, seed=1).dropna().groupBy(*keys).count()
    return not counts.filter(f"count > {max_rows * fraction}").isEmpty()


def get_distinct_users(df: DataFrame) -> DataFrame:
    """Return distinct user IDs, staged so a join can broadcast a small set or else split skewed partitions."""
    return stage(df.select("user_id").distinct(), "users")


def join_group_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left-join each row to its group's summary, salting hot keys to avoid skew.

    ``summary`` has one row per key, with the group size in the ``weight`` column. Summaries of the
    ``max_hot_keys`` largest groups are broadcast, and their rows are salted with ``spread_by`` in the shuffle
    join used for the remaining groups. No remaining group can exceed ``1 / max_hot_keys`` of the total weight.
    """
    summary_struct = (
        f"struct({listed(name for name in summary.columns if name not in keys)})"
    )
    key_hash = f"xxhash64({listed(keys)})"
    non_null_summary = summary.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    hot_summary = (
        non_null_summary.orderBy(F.desc("weight"))
        .limit(max_hot_keys)
        .selectExpr(*keys, f"{summary_struct} AS _heavy")
    )
    salted_summary = non_null_summary.selectExpr(
        *keys, f"{key_hash} AS _salt", f"{summary_struct} AS _light"
    )
    return (
        df.join(F.broadcast(hot_summary), list(keys), "left")
        .selectExpr(
            "*",
            f"IF(_heavy IS NULL, {key_hash}, xxhash64({listed(spread_by)})) AS _salt",
        )
        .join(salted_summary, [*keys, "_salt"], "left")
        .selectExpr(
            "* EXCEPT (_heavy, _light, _salt)", "coalesce(_heavy, _light) AS _summary"
        )
        .selectExpr("* EXCEPT (_summary)", "_summary.* EXCEPT (weight)")
    )


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the preceding or following rows in a group, excluding the current row."""

    function: Literal["sum", "min", "max"]
    value: str
    side: Literal["before", "after"] = "before"

    def over(self, column: str, keys: Sequence[str], order: Sequence[str]) -> str:
        """Return the SQL window expression that applies this aggregate to ``column``."""
        # Reverse the sort to aggregate following rows: an UNBOUNDED FOLLOWING frame takes quadratic time.
        direction = "ASC" if self.side == "before" else "DESC"
        window = f"PARTITION BY {listed(keys)} ORDER BY {listed(f'{term} {direction}' for term in order)}"
        return f"{self.function}({column}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def combine(self, left: str, right: str) -> str:
        """Return SQL that merges two partial aggregates. Empty input gives 0 for sum and null for min or max."""
        if self.function == "sum":
            return f"coalesce({left}, 0) + coalesce({right}, 0)"
        return f"{'least' if self.function == 'min' else 'greatest'}({left}, {right})"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    split: bool,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates sorted by ``order`` (ascending, nulls first), which must be unique within a key.

    A plain window sorts each group in one task, which is sufficient when ``has_large_group`` is false. With
    ``split``, rows are range-partitioned evenly, regardless of skew in their keys or values, and the
    partitions are scanned in parallel. A group that spans several partitions gets one extra row in each,
    holding its carry-over aggregates from the preceding or following partitions.
    """
    if not split:
        window_exprs = (
            f"{agg.combine(agg.over(agg.value, keys, order), 'NULL')} AS {name}"
            for name, agg in aggregates.items()
        )
        return df.selectExpr("*", *window_exprs)

    partition_keys = (*keys, "_slice")
    input_exprs = [f"{agg.value} AS _own_{name}" for name, agg in aggregates.items()]
    total_exprs = [
        f"{agg.function}(_own_{name}) AS _total_{name}"
        for name, agg in aggregates.items()
    ]
    carry_exprs = [
        f"{agg.over(f'_total_{name}', keys, ['_slice'])} AS _carry_{name}"
        for name, agg in aggregates.items()
    ]
    result_exprs = []
    for name, agg in aggregates.items():
        local_agg = agg.over(f"_own_{name}", partition_keys, order)
        carry_over = f"max(_carry_{name}) OVER (PARTITION BY {listed(partition_keys)})"
        result_exprs.append(f"{agg.combine(local_agg, carry_over)} AS {name}")

    # Range boundaries are sampled, so materialize the partitioning before it is used twice.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartitionByRange(num_partitions, *keys, *order)
    input_df = materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _slice")
    ).selectExpr("*", *input_exprs)
    carry_df = (
        input_df.groupBy(*partition_keys)
        .agg(*to_columns(*total_exprs))
        .selectExpr(*partition_keys, *carry_exprs, "true AS _carrier")
        .filter(" OR ".join(f"_carry_{name} IS NOT NULL" for name in aggregates))
    )
    return (
        input_df.unionByName(carry_df, allowMissingColumns=True)
        .repartitionById(num_partitions, "_slice")
        .selectExpr(*df.columns, *result_exprs, "_carrier")
        .filter("_carrier IS NULL")
        .drop("_carrier")
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, alias: str, *, split: bool
) -> DataFrame:
    """Compute the median of each key's non-null values, averaging the middle two for an even count.

    The built-in ``median`` holds a group's distinct values in the memory of one task, which ``split`` avoids.
    """
    non_null_df = df.filter(f"{column} IS NOT NULL")
    if not split:
        return non_null_df.groupBy(*keys).agg(F.expr(f"median({column}) AS {alias}"))
    histogram = non_null_df.groupBy(*keys, column).agg(F.expr("count(*) AS equal"))
    cumulative_counts = with_running_aggregates(
        histogram,
        keys,
        [column],
        split=True,
        below=RunningAggregate("sum", "equal"),
        above=RunningAggregate("sum", "equal", "after"),
    )
    middle_values = cumulative_counts.filter("abs(below - above) <= equal")
    return middle_values.groupBy(*keys).agg(
        F.expr(f"(min({column}) + max({column})) / 2 AS {alias}")
    )
