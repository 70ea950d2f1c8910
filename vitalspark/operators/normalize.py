"""Schema-driven normalization: flattening, schema alignment, batch unions and time range filtering."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType, StringType, StructType

from vitalspark.functions.sql import identifier, string_literal
from vitalspark.functions.times import TimeLike, parse_time, timestamp_literal
from vitalspark.schemas import NESTED_SCORE_PREFIXES, SCORE_PREFIX


def expand_nested(
    df: DataFrame, column: str, prefix: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Flatten a nested column into one prefixed column per field. This is a no-op if the column is missing.

    All fields of a struct are extracted. A map has no fixed fields, so ``keys`` lists the ones to extract.
    """
    if column not in df.columns:
        return df
    data_type = df.schema[column].dataType
    quoted_column = identifier(column)
    if isinstance(data_type, StructType):
        field_exprs = {
            name: f"{quoted_column}.{identifier(name)}" for name in data_type.names
        }
    elif isinstance(data_type, MapType):
        field_exprs = {
            key: f"try_element_at({quoted_column}, {string_literal(key)})"
            for key in keys
        }
    else:
        field_exprs = {}
    flattened_columns = [
        f"{expr} AS {identifier(prefix + name)}" for name, expr in field_exprs.items()
    ]
    return df.selectExpr(f"* EXCEPT ({quoted_column})", *flattened_columns)


def flatten_score(df: DataFrame) -> DataFrame:
    """Flatten ``score`` into ``score_*``, ``sleep_needed_*`` and ``stage_*`` columns, keeping unscored rows."""
    flattened_df = expand_nested(df, "score", SCORE_PREFIX)
    for field, prefix in NESTED_SCORE_PREFIXES.items():
        flattened_df = expand_nested(flattened_df, SCORE_PREFIX + field, prefix)
    return flattened_df


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the columns of ``schema`` that ``df`` lacks, as typed nulls."""
    existing_columns = set(df.columns)
    missing_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {identifier(field.name)}"
        for field in schema
        if field.name not in existing_columns
    ]
    return df.selectExpr("*", *missing_columns) if missing_columns else df


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``, filling missing columns with nulls."""
    return add_missing_columns(df, schema).to(schema)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def in_range_sql(
    timestamp_expr: str, start: TimeLike | None, end: TimeLike | None
) -> str:
    """Build the SQL predicate ``start <= timestamp_expr < end``, omitting any bound that is None."""
    bounds = ((">=", start), ("<", end))
    predicates = [
        f"{timestamp_expr} {operator} {timestamp_literal(bound)}"
        for operator, bound in bounds
        if bound is not None
    ]
    return " AND ".join(predicates) or "true"


def filter_time_range(
    df: DataFrame,
    candidate_columns: Sequence[str],
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Filter to ``start <= time < end`` using the first of ``candidate_columns`` that exists.

    If either bound is set, rows with a null or unparseable timestamp are dropped. If there are no bounds
    or no candidate column exists, all rows are kept.
    """
    column = next((name for name in candidate_columns if name in df.columns), None)
    if column is None:
        return df
    timestamp_expr = identifier(column)
    if isinstance(df.schema[column].dataType, StringType):
        timestamp_expr = parse_time(timestamp_expr)
    return df.filter(in_range_sql(timestamp_expr, start, end))
