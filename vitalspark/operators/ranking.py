"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalspark.functions.sql import to_columns, listed


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order_by`` (descending, nulls last), numbered from 1 in ``rank_column``.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles at
    most ``n`` rows per partition.
    """
    order_clause = listed(f"{expr} DESC NULLS LAST" for expr in order_by)
    row_number_expr = f"row_number() OVER (PARTITION BY {listed(keys)} ORDER BY {order_clause}) AS {rank_column}"
    return df.selectExpr("*", row_number_expr).filter(f"{rank_column} <= {int(n)}")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top row per key by ``order_by`` (descending, nulls last), with all its columns."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_per_key_with_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count_column: str
) -> DataFrame:
    """Like ``top_per_key``, but adds each key's row count. ``order_by`` must be column names, not expressions."""
    return _select_row_with_count(df, keys, "max", order_by, count_column)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count_column: str
) -> DataFrame:
    """Return the first row per key by ``order_by`` (ascending), with all its columns and the key's row count."""
    return _select_row_with_count(df, keys, "min", order_by, count_column)


def _select_row_with_count(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    order_by: Sequence[str],
    count_column: str,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    struct_fields = listed(dict.fromkeys([*order_by, *value_columns]))
    grouped_df = df.groupBy(*keys).agg(
        *to_columns(
            f"{agg_func}(struct({struct_fields})) AS _row",
            f"count(*) AS {count_column}",
        )
    )
    return grouped_df.selectExpr(
        *keys, *(f"_row.{name}" for name in value_columns), count_column
    )
