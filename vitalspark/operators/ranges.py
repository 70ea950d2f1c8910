"""Resolve load requests to half-open time ranges and split those ranges into tumbling windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalspark import schemas
from vitalspark.functions.sql import to_columns, eval_once, string_list
from vitalspark.functions.times import (
    MICROS_PER_HOUR,
    TimeLike,
    micros_between,
    parse_time,
    timestamp_literal,
    to_instant,
)
from vitalspark.operators.normalize import add_missing_columns

PULL_COMMANDS = ("pull", "pull_and_build")
COMMANDS = (*PULL_COMMANDS, "backfill")

# Default load options. The default page size is also the maximum the API allows.
LOOK_BACK_HOURS = 48
BACKFILL_DAYS = 30
CHUNK_HOURS = 24
MAX_PAGE_SIZE = 25

_MIN_TIMESTAMP_MICROS = f"unix_micros({timestamp_literal('0001-01-01')})"
_MAX_TIMESTAMP_MICROS = (
    f"unix_micros({timestamp_literal('9999-12-31T23:59:59.999999')})"
)

# Longer than any valid range, but small enough not to overflow when converted to microseconds.
MAX_DURATION_HOURS = 100_000_000

# Generate windows in blocks of this size so that a very long range does not overload a single array or task.
_WINDOW_BLOCK_SIZE = 4_096


def resolve_ranges(requests: DataFrame) -> DataFrame:
    """Add ``range_start``, ``range_end``, ``page_size`` and ``error`` to load requests.

    Relative ranges are based on the request's ``requested_at``, never the current time. Invalid requests are
    kept with a null range and an ``error`` of ``bad_command``, ``bad_time``, ``empty_range`` or ``bad_chunk``.
    """
    normalized_df = add_missing_columns(requests, schemas.LOAD_REQUESTS)
    end_expr = f"IF(command = 'backfill' AND until_text != '', {parse_time('until_text')}, requested_at)"
    look_back_hours = (
        f"IF(command = 'backfill', coalesce(days_back, {BACKFILL_DAYS}) * 24L,"
        f" coalesce(since_hours, {LOOK_BACK_HOURS}))"
    )
    default_start_expr = (
        f"try_subtract(end_micros, try_multiply({look_back_hours}, {MICROS_PER_HOUR}))"
    )
    start_expr = f"IF(since_text != '', unix_micros({parse_time('since_text')}), {default_start_expr})"
    error_expr = f"""CASE
        WHEN (command IN ({string_list(COMMANDS)})) IS NOT TRUE THEN 'bad_command'
        WHEN end_micros IS NULL OR (start_micros BETWEEN {_MIN_TIMESTAMP_MICROS} AND {_MAX_TIMESTAMP_MICROS}) IS NOT TRUE THEN 'bad_time'
        WHEN start_micros >= end_micros THEN 'empty_range'
        WHEN command = 'backfill' AND chunk_hours <= 0 THEN 'bad_chunk' END"""
    return (
        normalized_df.selectExpr(
            "*", f"{eval_once(f'unix_micros({end_expr})')} AS end_micros"
        )
        .selectExpr("*", f"{eval_once(start_expr)} AS start_micros")
        .selectExpr("*", f"{error_expr} AS error")
        .selectExpr(
            *normalized_df.columns,
            "IF(error IS NULL, timestamp_micros(start_micros), NULL) AS range_start",
            "IF(error IS NULL, timestamp_micros(end_micros), NULL) AS range_end",
            f"{page_size('page_limit')} AS page_size",
            "error",
        )
    )


def page_size(requested_size: str) -> str:
    """Build a SQL expression that clamps the requested page size to between 1 and ``MAX_PAGE_SIZE``."""
    return f"greatest(1, least({requested_size}, {MAX_PAGE_SIZE}))"


def _chunk_micros_sql(chunk_hours: str) -> str:
    return f"(IF({chunk_hours} > 0, least({chunk_hours}, {MAX_DURATION_HOURS}), NULL) * {MICROS_PER_HOUR})"


def window_count_sql(start: str, end: str, chunk_hours: str) -> str:
    """Build a SQL expression for a range's window count; null unless its length and the chunk size are positive."""
    return f"IF({start} < {end}, ({micros_between(start, end)} - 1) DIV {_chunk_micros_sql(chunk_hours)} + 1, NULL)"


def split_windows(
    ranges: DataFrame, keys: Sequence[str], chunk_hours: str = "chunk_hours"
) -> DataFrame:
    """Explode each range into windows aligned to ``range_start``, truncating the last one at ``range_end``.

    Adds ``window_index`` (1-based), ``window_start``, ``window_end`` and ``windows_total``.
    ``keys`` identify a range and ``chunk_hours`` is a SQL expression.
    """
    last_block = f"(windows_total - 1) DIV {_WINDOW_BLOCK_SIZE}"
    window_indexes = f"sequence(block * {_WINDOW_BLOCK_SIZE} + 1, least((block + 1) * {_WINDOW_BLOCK_SIZE}, windows_total))"

    def boundary_sql(index: str) -> str:
        return f"timestamp_micros(unix_micros(range_start) + {index} * {_chunk_micros_sql(chunk_hours)})"

    return (
        ranges.selectExpr(
            "*",
            f"{window_count_sql('range_start', 'range_end', chunk_hours)} AS windows_total",
        )
        .selectExpr("*", f"explode(sequence(0L, {last_block})) AS block")
        .repartition(*keys, "block")
        .selectExpr("* EXCEPT (block)", f"explode({window_indexes}) AS window_index")
        .selectExpr(
            "*",
            f"{boundary_sql('(window_index - 1)')} AS window_start",
            f"least({boundary_sql('window_index')}, range_end) AS window_end",
        )
    )


def build_request_windows(resolved_requests: DataFrame) -> DataFrame:
    """Split valid requests into windows. A pull request always produces a single window."""
    chunk_hours = f"IF(command = 'backfill', coalesce(chunk_hours, {CHUNK_HOURS}), {MAX_DURATION_HOURS})"
    return split_windows(resolved_requests, ["request_id"], chunk_hours)


def assign_windows(
    records: DataFrame,
    users: DataFrame,
    start: TimeLike,
    end: TimeLike,
    chunk_hours: int = CHUNK_HOURS,
) -> DataFrame:
    """Aggregate workouts for each of ``users`` in every window of a range, including empty windows.

    Windows have a fixed size, so the window index is computed by integer division, avoiding a range join.
    """
    if chunk_hours <= 0 or to_instant(start) >= to_instant(end):
        raise ValueError("The range and chunk_hours must both be positive.")
    start_literal = timestamp_literal(start)
    end_literal = timestamp_literal(end)
    index_expr = f"{micros_between(start_literal, 'start_at')} DIV {_chunk_micros_sql(str(chunk_hours))} + 1 AS window_index"
    workout_stats = (
        records.filter(
            f"endpoint = 'workout' AND start_at >= {start_literal} AND start_at < {end_literal}"
        )
        .groupBy(*to_columns("user_id", index_expr))
        .agg(
            *to_columns(
                "count(*) AS workouts",
                "min(start_at) AS first_start",
                "max(start_at) AS last_start",
            )
        )
    )
    ranges = (
        users.select("user_id")
        .distinct()
        .selectExpr(
            "*", f"{start_literal} AS range_start", f"{end_literal} AS range_end"
        )
    )
    return (
        split_windows(ranges, ["user_id"], str(chunk_hours))
        .join(workout_stats, ["user_id", "window_index"], "left")
        .selectExpr(
            "user_id",
            "window_index",
            "window_start",
            "window_end",
            "coalesce(workouts, 0) AS workouts",
            "first_start",
            "last_start",
        )
    )
