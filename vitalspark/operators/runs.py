"""Derive the state and metrics of load runs from their start and finish events and the fetch log.

Both logs are append-only and may contain duplicates, so identical rows are counted once.
"""

from pyspark.sql import DataFrame

from vitalspark.functions.json_text import parse_object, string_value
from vitalspark.functions.sql import double_literal, to_columns, listed, string_list
from vitalspark.functions.times import hours_between, micros_between, parse_time
from vitalspark.operators.fetch_audit import (
    REQUIRED_ENDPOINTS,
    deduplicate_fetch_log,
    is_suspicious_fetch_sql,
)
from vitalspark.operators.ranges import LOOK_BACK_HOURS, split_windows, window_count_sql
from vitalspark.operators.ranking import top_per_key
from vitalspark.operators.skew import join_group_summary
from vitalspark.schemas import ENDPOINTS, RUN_KEY
from vitalspark.session import materialize

_WINDOW_KEY = (*RUN_KEY, "window_start", "window_end")
_RECORD_COUNT_COLUMNS = tuple(f"{endpoint}_records" for endpoint in ENDPOINTS)

# A start event resets the run's state, so only the latest start and finish events matter.
_LAST_EVENT_AGGS = (
    "max(struct(event_id, logged_at, params_json)) FILTER (WHERE phase = 'start') AS last_start",
    "max(struct(event_id, logged_at, ok)) FILTER (WHERE phase = 'finish') AS last_finish",
)
_CLOSING_EVENT = "IF(last_finish.event_id > last_start.event_id, last_finish, NULL)"
_DURATION_EXPR = f"IF(finished_at < started_at, 0, {micros_between('started_at', 'finished_at')} / 1e6) AS duration_s"


def run_events(
    runs: DataFrame,
    phase: str,
    detail_expr: str,
    timestamp_expr: str = "current_timestamp()",
) -> DataFrame:
    """Build one event per run. ``detail_expr`` selects ``params_json`` for a start event or ``ok`` for a finish."""
    metadata_exprs = (
        f"unix_micros({timestamp_expr}) AS event_id",
        f"{timestamp_expr} AS logged_at",
    )
    return runs.selectExpr(
        *metadata_exprs, "run_id", "user_id", f"'{phase}' AS phase", detail_expr
    )


def _parse_run_log(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per started run and parse its parameters into columns."""
    params_expr = parse_object(
        "params_json",
        "cmd VARIANT, range_start STRING, range_end STRING, chunk_hours BIGINT",
    )
    return (
        events.groupBy("run_id", "user_id")
        .agg(*to_columns(*_LAST_EVENT_AGGS))
        .filter("last_start IS NOT NULL")
        .selectExpr(
            *RUN_KEY,
            "last_start.logged_at AS started_at",
            f"{_CLOSING_EVENT}.logged_at AS finished_at",
            f"{_CLOSING_EVENT}.ok AS ok",
            "last_start.params_json",
        )
        .selectExpr("*", f"{params_expr} AS params")
        .selectExpr(
            "* EXCEPT (params)",
            f"{string_value('params.cmd')} AS service",
            f"{parse_time('params.range_start')} AS range_start",
            f"{parse_time('params.range_end')} AS range_end",
            "params.chunk_hours",
        )
    )


def run_log(events: DataFrame) -> DataFrame:
    """Return the current state of every started run. ``finished_at`` and ``ok`` are null for open runs."""
    return _parse_run_log(events).selectExpr(
        *RUN_KEY, "service", "started_at", "finished_at", "ok", "params_json"
    )


def _summarize_logged_windows(fetch_log: DataFrame) -> DataFrame:
    """Aggregate completed endpoints, record counts and the first error per run and window."""
    endpoints_done_expr = " + ".join(
        f"int(bool_or(ok AND endpoint = '{endpoint}'))" for endpoint in ENDPOINTS
    )
    record_count_aggs = [
        f"sum(record_count) FILTER (WHERE ok AND endpoint = '{endpoint}') AS {endpoint}_records"
        for endpoint in ENDPOINTS
    ]
    failure_aggs = (
        "bool_or(NOT ok) AS failed",
        "min(error) FILTER (WHERE NOT ok) AS error",
    )
    return fetch_log.groupBy(*_WINDOW_KEY).agg(
        *to_columns(
            f"{endpoints_done_expr} AS endpoints_done",
            *record_count_aggs,
            *failure_aggs,
        )
    )


def summarize_runs(events: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Summarize each run's duration, planned and completed windows, records per endpoint and first failure."""
    fetch_stats = (
        _summarize_logged_windows(fetch_log.distinct())
        .groupBy("run_id", "user_id")
        .agg(
            *to_columns(
                f"count_if(endpoints_done = {len(ENDPOINTS)}) AS windows_ok",
                *(f"sum({name}) AS {name}" for name in _RECORD_COUNT_COLUMNS),
                "min(struct(window_start, error IS NULL, error)) FILTER (WHERE failed) AS failure",
            )
        )
    )
    planned_windows_expr = window_count_sql("range_start", "range_end", "chunk_hours")
    return (
        _parse_run_log(events)
        .join(fetch_stats, ["run_id", "user_id"], "left")
        .selectExpr(
            *RUN_KEY,
            "service",
            "ok",
            _DURATION_EXPR,
            f"IF(service = 'backfill', {planned_windows_expr}, NULL) AS windows_planned",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("windows_ok", *_RECORD_COUNT_COLUMNS)
            ),
            "failure.window_start AS failed_window_start",
            "failure.error",
        )
    )


def get_last_successful_runs(events: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Return the latest successful run per user and service. ``is_latest`` marks each user's latest overall."""
    order_by = ("finished_at", "run_id")
    successful_runs = _parse_run_log(events).filter("ok")
    successful_runs = successful_runs.selectExpr(
        *RUN_KEY,
        "coalesce(service, 'unknown') AS service",
        "finished_at",
        _DURATION_EXPR,
    )
    row_number_expr = f"row_number() OVER (PARTITION BY user_id ORDER BY {listed(f'{name} DESC' for name in order_by)})"
    latest_runs = top_per_key(
        successful_runs, ("user_id", "service"), order_by
    ).selectExpr("*", f"{row_number_expr} = 1 AS is_latest")
    successful_fetches = deduplicate_fetch_log(fetch_log).filter(
        f"ok AND endpoint IN ({string_list(ENDPOINTS)})"
    )
    record_counts = successful_fetches.groupBy(*RUN_KEY).agg(
        *to_columns("sum(record_count) AS records")
    )
    return latest_runs.join(record_counts, list(RUN_KEY), "left").selectExpr(
        "user_id",
        "service",
        "run_id",
        "finished_at",
        "duration_s",
        "coalesce(records, 0) AS records",
        "is_latest",
    )


def find_pending_backfill_windows(events: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Return the windows of failed or unfinished backfills that have not yet been fetched from all endpoints."""
    incomplete_backfills = _parse_run_log(events).filter(
        "ok IS NOT TRUE AND service = 'backfill'"
    )
    return (
        split_windows(
            incomplete_backfills.select(
                *RUN_KEY, "range_start", "range_end", "chunk_hours"
            ),
            RUN_KEY,
        )
        .join(_summarize_logged_windows(fetch_log), list(_WINDOW_KEY), "left")
        .selectExpr(
            *RUN_KEY,
            "window_index",
            "window_start",
            "window_end",
            "coalesce(endpoints_done, 0) AS endpoints_done",
            "failed IS TRUE AS failed",
        )
        .filter(f"endpoints_done < {len(ENDPOINTS)}")
    )


def find_stale_accounts(
    events: DataFrame, look_back_hours: float = LOOK_BACK_HOURS
) -> DataFrame:
    """Flag users as ``stale`` if they have no successful run within ``look_back_hours`` of the latest event."""
    runs = materialize(
        _parse_run_log(events).select(*RUN_KEY, "started_at", "finished_at", "ok")
    )
    user_stats = runs.groupBy("user_id").agg(
        *to_columns(
            "max(finished_at) FILTER (WHERE ok) AS last_success_at",
            "count(*) AS weight",
        )
    )
    is_after_last_success = "(started_at <= last_success_at) IS NOT TRUE"
    hours_since_success = hours_between("last_success_at", "now")
    return (
        join_group_summary(runs, user_stats, ["user_id"], spread_by=["run_id"])
        .groupBy("user_id", "last_success_at")
        .agg(
            *to_columns(
                f"count_if({is_after_last_success} AND NOT ok) AS failed_since",
                f"count_if({is_after_last_success} AND ok IS NULL) AS open_since",
            )
        )
        .withColumn("now", events.selectExpr("max(logged_at)").scalar())
        .selectExpr(
            "user_id",
            "last_success_at",
            f"{hours_since_success} AS hours_since",
            f"({hours_since_success} <= {double_literal(look_back_hours)}) IS NOT TRUE AS stale",
            "failed_since",
            "open_since",
        )
    )


def compute_run_status(events: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Compute the status of every run in either log. Both logs may be streams, with rows arriving out of order.

    ``state`` is ``no_start``, ``open``, ``failed``, ``suspect`` (succeeded with empty windows) or ``ok``.
    """
    fetches = deduplicate_fetch_log(fetch_log).selectExpr(
        *RUN_KEY,
        "ok AS fetch_ok",
        f"{is_suspicious_fetch_sql(endpoints=REQUIRED_ENDPOINTS)} AS is_suspicious",
    )
    state_expr = f"""CASE WHEN last_start IS NULL THEN 'no_start' WHEN {_CLOSING_EVENT}.ok IS NULL THEN 'open'
        WHEN NOT last_finish.ok THEN 'failed' WHEN empty_required > 0 THEN 'suspect' ELSE 'ok' END"""
    fetch_count_aggs = (
        "count(fetch_ok) AS fetches",
        "count_if(NOT fetch_ok) AS failed_fetches",
        "count_if(is_suspicious) AS empty_required",
    )
    return (
        events.unionByName(fetches, allowMissingColumns=True)
        .groupBy("run_id", "user_id")
        .agg(*to_columns(*_LAST_EVENT_AGGS, *fetch_count_aggs))
        .selectExpr(
            *RUN_KEY,
            f"{state_expr} AS state",
            "fetches",
            "failed_fetches",
            "empty_required",
        )
    )
