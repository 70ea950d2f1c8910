"""Data quality checks on the fetch log that detect silent data loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalspark.functions.sql import to_columns, string_list, string_literal
from vitalspark.functions.times import MICROS_PER_HOUR, hours_between, micros_between
from vitalspark.operators.skew import (
    MAX_GROUP_ROWS,
    RunningAggregate,
    has_large_group,
    with_running_aggregates,
)
from vitalspark.schemas import RUN_KEY

# These endpoints produce records every day, so a long window without any suggests data loss.
REQUIRED_ENDPOINTS = ("cycle", "recovery")
EMPTY_WINDOW_HOURS = 6


class EmptyWindowsError(RuntimeError):
    """Raised when a run fetched no records for long windows that should have had some."""


def deduplicate_fetch_log(fetch_log: DataFrame) -> DataFrame:
    """Remove duplicate rows from the fetch log and drop the ``error`` column.

    An error can be an entire web page. Comparing its hash keeps it out of shuffles and streaming state.
    """
    return (
        fetch_log.selectExpr("* EXCEPT (error)", "sha2(error, 256) AS digest")
        .distinct()
        .drop("digest")
    )


def is_suspicious_fetch_sql(
    min_hours: float = EMPTY_WINDOW_HOURS, endpoints: Sequence[str] | None = None
) -> str:
    """Build a SQL predicate for successful fetches with no records in a window longer than ``min_hours``."""
    is_long_window = f"{micros_between('window_start', 'window_end')} > {round(min_hours * MICROS_PER_HOUR)}"
    endpoint_filter = (
        "true"
        if endpoints is None
        else f"array_contains(array({string_list(endpoints)}), endpoint)"
    )
    return f"(ok AND record_count = 0 AND {is_long_window} AND {endpoint_filter})"


def evaluate_empty_window_guardrail(
    fetch_log: DataFrame,
    min_hours: float = EMPTY_WINDOW_HOURS,
    required_endpoints: Sequence[str] = REQUIRED_ENDPOINTS,
) -> DataFrame:
    """Count suspicious fetches per run. ``passed`` is true if none of them is for a required endpoint."""
    # Only suspicious rows need to stay distinct; a run's other rows are deduplicated before the shuffle.
    flagged = fetch_log.selectExpr(
        *RUN_KEY,
        f"IF({is_suspicious_fetch_sql(min_hours)}, struct(*), NULL) AS suspect",
        f"{is_suspicious_fetch_sql(min_hours, required_endpoints)} AS required",
    )
    return (
        flagged.distinct()
        .groupBy(*RUN_KEY)
        .agg(
            *to_columns(
                "count(suspect) AS empty_any", "count_if(required) AS empty_required"
            )
        )
        .selectExpr("*", "empty_required = 0 AS passed")
    )


def check_run(
    fetch_log: DataFrame,
    user_id: int,
    run_id: str,
    min_hours: float = EMPTY_WINDOW_HOURS,
    required_endpoints: Sequence[str] = REQUIRED_ENDPOINTS,
) -> None:
    """Raise ``EmptyWindowsError`` if the given run fails the empty window guardrail."""
    run_fetches = fetch_log.filter(
        f"user_id = {int(user_id)} AND run_id = {string_literal(run_id)}"
    )
    result = evaluate_empty_window_guardrail(
        run_fetches, min_hours, required_endpoints
    ).first()
    if result and not result.passed:
        raise EmptyWindowsError(
            f"Run {run_id} of user {user_id} has {result.empty_required} empty fetches."
        )


def find_coverage_gaps(
    fetch_log: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return the uncovered time ranges between successful fetch windows, per user and endpoint."""
    keys = ("user_id", "endpoint")
    successful_fetches = fetch_log.filter("ok AND window_start < window_end")
    with_gap_start = with_running_aggregates(
        successful_fetches.groupBy(*keys, "window_start").agg(
            *to_columns("max(window_end) AS window_end")
        ),
        keys,
        order=["window_start"],
        split=has_large_group(successful_fetches, keys, max_group_rows),
        gap_start=RunningAggregate("max", "window_end"),
    )
    return with_gap_start.filter("gap_start < window_start").selectExpr(
        *keys,
        "gap_start",
        "window_start AS gap_end",
        f"{hours_between('gap_start', 'window_start')} AS gap_hours",
    )


def reconcile_files(fetch_log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Reconcile the snapshot files recorded in the fetch log with those listed in the manifest."""
    keys = ["user_id", "file_name"]
    logged_files = (
        deduplicate_fetch_log(fetch_log)
        .filter("ok AND raw_path IS NOT NULL")
        .groupBy(
            *to_columns("user_id", "substring_index(raw_path, '/', -1) AS file_name")
        )
        .agg(*to_columns("count(*) AS fetches", "sum(record_count) AS expected"))
    )
    status = """CASE WHEN endpoint IS NULL THEN 'missing' WHEN problem IS NOT NULL THEN 'invalid'
        WHEN fetches IS NULL THEN 'unlogged' WHEN fetches > 1 THEN 'overwritten'
        WHEN expected != records THEN 'count_differs' ELSE 'ok' END"""
    return logged_files.join(manifest, keys, "full").selectExpr(
        *keys,
        "coalesce(fetches, 0) AS logged_fetches",
        "coalesce(expected, 0) AS logged_records",
        "records AS file_records",
        f"{status} AS status",
    )


def fetch_health(fetch_log: DataFrame) -> DataFrame:
    """Aggregate fetch volume, failures and empty responses per endpoint and hour. Supports streaming input."""
    return (
        deduplicate_fetch_log(fetch_log)
        .groupBy(
            *to_columns("endpoint", "date_trunc('HOUR', fetched_at) AS hour_start")
        )
        .agg(
            *to_columns(
                "count(*) AS fetches",
                "count_if(NOT ok) AS failed_fetches",
                "count_if(ok AND record_count = 0) AS empty_fetches",
                "sum(IF(ok, record_count, 0)) AS records",
            )
        )
    )
