"""Test helpers for building small DataFrames and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.brute_force.basics import nulls_first_key


def utc_datetime(text: str) -> datetime:
    """Parse a timezone-naive ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(
    spark: SparkSession, schema: StructType, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect the rows as dicts, sorted by ``sort_columns``."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: nulls_first_key(*(row[name] for name in sort_columns)),
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as a sorted list of tuples, or of scalars if only one column is given."""
    row_tuples = [tuple(row.values()) for row in rows(df.select(*columns), *columns)]
    return row_tuples if len(columns) > 1 else [value for (value,) in row_tuples]


def exact_json(text: str):
    """Parse JSON for exact comparison: numbers keep full precision and ``true`` does not equal ``1``."""

    def parse_number(literal: str) -> tuple[Decimal]:
        return (Decimal(literal),)

    return json.loads(
        text,
        parse_int=parse_number,
        parse_float=parse_number,
        parse_constant=lambda name: (name,),
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without truncation."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _values_match(actual, expected) -> bool:
    if expected is ...:
        return bool(actual)
    if isinstance(expected, dict):
        return exact_json(actual) == exact_json(json.dumps(expected))
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance.

    An expected dict matches an equivalent JSON string, and an expected ``...`` matches any non-empty string.
    """
    actual, expected = list(actual), list(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    inexact_types = (float, dict, type(...))
    sort_columns = [
        name
        for name in actual[0]
        if not any(isinstance(row[name], inexact_types) for row in actual + expected)
    ]
    actual, expected = (
        sorted(records, key=lambda row: nulls_first_key(*map(row.get, sort_columns)))
        for records in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"(actual, expected) {differences} in {actual_row}"
