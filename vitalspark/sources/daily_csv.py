"""Permissive reader for daily CSV files: a malformed cell becomes null and its row is kept.

Spark's CSV reader applies a single header to all files by position. Per-user files differ in their columns and
column order, so each one is read whole and its cells are resolved against its own header.
Files published by this library share a header and can be large, so they use Spark's reader, which can split them.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark import schemas
from vitalspark.functions.numbers import finite_or_null, parse_number
from vitalspark.functions.sql import identifier, listed, eval_once, string_literal
from vitalspark.functions.times import parse_date
from vitalspark.session import configure
from vitalspark.sinks import csv
from vitalspark.sinks.table import Table
from vitalspark.sources.folders import read_files

# Matches one cell and its trailing comma. A quoted cell may contain commas and doubled quotes.
_CELL_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'


@dataclass(frozen=True)
class CsvColumns:
    """The columns to read: the date column, the numeric columns, and those whose missing values default to 0."""

    date: str = "date"
    numeric: tuple[str, ...] = (
        *schemas.DAY_METRICS,
        *schemas.WORKOUT_TOTALS.names,
        *schemas.WORKOUT_HEART_RATES.names,
    )
    zero_filled: tuple[str, ...] = tuple(schemas.WORKOUT_TOTALS.names)


DEFAULT_COLUMNS = CsvColumns()


def _split_cells_expr(line: str) -> str:
    unquote_expr = r"""IF(startswith(cell, '"'), replace(regexp_replace(cell, r'\A"(.*)"', '$1'), '""', '"'), cell)"""
    quoted_split_expr = f"transform(regexp_extract_all({line} || ',', r'{_CELL_PATTERN}'), cell -> {unquote_expr})"
    return f"""IF(contains({line}, '"'), {quoted_split_expr}, split({line}, ','))"""


def parse_daily_csv(
    files_df: DataFrame,
    columns: CsvColumns = DEFAULT_COLUMNS,
    user_column: bool = False,
) -> DataFrame:
    """Parse each file's ``body`` into one typed row per data line, with a 1-based ``line_no``.

    Rows inherit the file's ``user_id``. With ``user_column``, a row's own ``user_id`` cell takes precedence.
    """
    column_names = ("user_id", columns.date, *columns.numeric)
    header_indexes = listed(
        f"int(array_position(header, {string_literal(name)})) - 1"
        for name in column_names
    )
    cell_exprs = {
        name: f"get(cells, places[{index}])" for index, name in enumerate(column_names)
    }
    lines_expr = r"array_remove(split(replace(body, '\r\n', '\n'), '\n'), '')"
    cells_df = (
        files_df.selectExpr("user_id", f"{eval_once(lines_expr)} AS lines")
        .selectExpr("*", f"{eval_once(_split_cells_expr('get(lines, 0)'))} AS header")
        .selectExpr("user_id", "lines", f"array({header_indexes}) AS places")
        .selectExpr(
            "user_id",
            "places",
            "posexplode(slice(lines, 2, array_size(lines))) AS (line_index, line)",
        )
        .selectExpr("*", f"{eval_once(_split_cells_expr('line'))} AS cells")
    )
    user_id_expr = (
        f"coalesce(try_cast({cell_exprs['user_id']} AS BIGINT), user_id)"
        if user_column
        else "user_id"
    )
    return _select_typed_columns(
        cells_df, user_id_expr, "line_index + 1", cell_exprs, columns
    )


def _select_typed_columns(
    lines_df: DataFrame,
    user_id_expr: str,
    line_no_expr: str,
    cell_exprs: Mapping[str, str],
    columns: CsvColumns,
) -> DataFrame:
    """Select and parse the requested columns, given the SQL for each column's raw text in ``cell_exprs``."""
    numeric_identifiers = {name: identifier(name) for name in columns.numeric}
    cleaned_exprs = [
        (
            f"coalesce({finite_or_null(quoted)}, 0) AS {quoted}"
            if name in columns.zero_filled
            else f"{finite_or_null(quoted)} AS {quoted}"
        )
        for name, quoted in numeric_identifiers.items()
    ]
    return lines_df.selectExpr(
        f"{user_id_expr} AS user_id",
        f"{line_no_expr} AS line_no",
        f"{eval_once(parse_date(cell_exprs[columns.date]))} AS date",
        *(
            f"{parse_number(cell_exprs[name])} AS {quoted}"
            for name, quoted in numeric_identifiers.items()
        ),
    ).selectExpr("user_id", "line_no", "date", *cleaned_exprs)


def _read_published_days(table: Table, columns: CsvColumns) -> DataFrame:
    """Read the current rows of a published CSV. Each user's rows are stored by date, so ``line_no`` uses that order."""
    lines_df = table.read() if table.folders() else table.spark.range(0).toDF("user_id")
    column_names = (columns.date, *columns.numeric)
    cell_exprs = {
        name: identifier(name) if name in lines_df.columns else "string(NULL)"
        for name in column_names
    }
    typed_df = _select_typed_columns(
        lines_df, "bigint(user_id)", "0", cell_exprs, columns
    )
    return typed_df.withColumn(
        "line_no", F.expr("row_number() OVER (PARTITION BY user_id ORDER BY date)")
    )


def add_row_number_by_date(daily_df: DataFrame) -> DataFrame:
    """Add ``sort_no``, the row number per user ordered by date, with unparseable dates last."""
    row_number_expr = "row_number() OVER (PARTITION BY user_id ORDER BY date NULLS LAST, line_no) AS sort_no"
    return daily_df.selectExpr(
        "user_id", "line_no", row_number_expr, "* EXCEPT (user_id, line_no)"
    )


def read_daily_csv(
    spark: SparkSession,
    path: str,
    columns: CsvColumns = DEFAULT_COLUMNS,
    *,
    pattern: str = "*.csv",
    user_id: int = 1,
) -> DataFrame:
    """Read the current version of a published daily CSV, a single user's file, or a folder of per-user files.

    Raises an error if no input is found.
    """
    published_table = Table(
        configure(spark), path, file_format="csv", options=csv.CSV_OPTIONS
    )
    if published_table.exists():
        return _read_published_days(published_table, columns)
    files_df = read_files(spark, path, pattern, user_id)
    if files_df.isEmpty():
        raise FileNotFoundError(f"No {pattern} input at {path}")
    return parse_daily_csv(files_df, columns, user_column=True)
