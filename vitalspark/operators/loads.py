"""Transformations for each stage of a load: planned fetches, fetched batches and run outcomes.

A *batch* is a completed fetch with its ``records`` as JSON strings, ``ok`` and ``error``, and its
``file_name`` in the landing zone. The page limit of a fetch bounds the size of its row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalspark import schemas
from vitalspark.functions.json_text import parse_json
from vitalspark.functions.sql import to_columns, let, string_list
from vitalspark.functions.times import iso_text, micros_between, parse_time
from vitalspark.operators.fetch_audit import REQUIRED_ENDPOINTS, is_suspicious_fetch_sql
from vitalspark.operators.ranges import (
    CHUNK_HOURS,
    PULL_COMMANDS,
    build_request_windows,
)
from vitalspark.operators.ranking import top_per_key
from vitalspark.operators.runs import run_events
from vitalspark.schemas import ENDPOINTS
from vitalspark.session import stage

RECORD_COUNT_COLUMNS = tuple(f"{endpoint}_records" for endpoint in ENDPOINTS)
OUTCOME_COLUMNS = (
    "request_id",
    "user_id",
    "status",
    "windows_total",
    "windows_ok",
    "failed_window",
    *RECORD_COUNT_COLUMNS,
    "empty_fetches",
)

_RUN_COLUMNS = ("request_id", "run_id", "user_id", "command", "requested_at")
_WINDOW_COLUMNS = ("window_index", "windows_total", "window_start", "window_end")
_LAST_PAGE_COLUMNS = ("outcome", "page_no", "page_token", "status_code", "service_text")
_ERROR_EXPR = "concat(endpoint, ' fetch: ', outcome, ', ', detail) AS error"
_FETCH_METRIC_AGGS = (
    *(
        f"sum(IF(endpoint = '{name}', record_count, 0)) AS {name}_records"
        for name in ENDPOINTS
    ),
    f"count_if({is_suspicious_fetch_sql(endpoints=REQUIRED_ENDPOINTS)}) AS empty_fetches",
    "sum(pages) AS pages",
    "sum(attempts) AS attempts",
    "sum(wait_seconds) AS wait_seconds",
)


def plan_fetches(runs: DataFrame) -> DataFrame:
    """Plan one fetch per endpoint for every window of the accepted runs.

    Pulls have no end bound. Neither do workout fetches, whose out-of-window records are filtered out later.
    """
    return (
        build_request_windows(runs)
        .selectExpr(
            *(name for name in _RUN_COLUMNS if name in runs.columns),
            *_WINDOW_COLUMNS,
            "page_size",
        )
        .selectExpr("*", f"explode(array({string_list(ENDPOINTS)})) AS endpoint")
        .selectExpr(
            "*",
            "IF(command = 'backfill' AND endpoint != 'workout', window_end, NULL) AS until",
        )
    )


def fetches_to_batches(
    fetched: DataFrame, window_filter_condition: str = "false"
) -> DataFrame:
    """Flatten each fetch's pages into an array of records, which is empty for a failed fetch.

    Where the SQL predicate ``window_filter_condition`` is true, only records that start within the window are kept.
    """
    start_time = let(
        "text", f"{parse_json('record', 'start STRING')}.start", parse_time("text")
    )
    in_window = let(
        "started", start_time, "started >= window_start AND started < window_end"
    )
    flattened_records = "array_compact(flatten(IF(outcome = 'ok', elements, array())))"
    return fetched.selectExpr(
        f"* EXCEPT ({', '.join(_LAST_PAGE_COLUMNS)}, detail, elements, records_seen)",
        "outcome = 'ok' AS ok",
        _ERROR_EXPR,
        f"filter({flattened_records}, record -> NOT ({window_filter_condition}) OR {in_window}) AS records",
    ).selectExpr("*", "bigint(array_size(records)) AS record_count")


def get_first_failures(fetched: DataFrame) -> DataFrame:
    """Return each run's first failed fetch, ordered by window and endpoint, with its last page and error."""
    earliest_rank = (
        "-window_index",
        f"-array_position(array({string_list(ENDPOINTS)}), endpoint)",
    )
    first_failures = top_per_key(
        fetched.filter("outcome != 'ok'"), ["request_id"], earliest_rank
    )
    return first_failures.selectExpr(
        "request_id",
        "user_id",
        "command",
        "window_start",
        "endpoint",
        *_LAST_PAGE_COLUMNS,
        _ERROR_EXPR,
    )


def stop_at_first_failure(batches: DataFrame) -> DataFrame:
    """Fail all four batches in a run's first failed window, and flag later windows as ``surplus``.

    Windows are fetched concurrently. Excluding the ``surplus`` rows gives the same result as a sequential fetch.
    """
    failures = (
        batches.filter("NOT ok")
        .groupBy("request_id")
        .agg(*to_columns("min(struct(window_index, error)) AS failure"))
    )
    is_failed_window = "window_index <=> failure.window_index"
    # Staging gives Spark the size of the failures table, so it can broadcast it when small
    # and otherwise split the skewed partitions of long runs.
    return batches.join(stage(failures, "failures"), "request_id", "left").selectExpr(
        "* EXCEPT (ok, error, records, record_count, failure)",
        f"NOT ({is_failed_window}) AS ok",
        f"IF({is_failed_window}, failure.error, NULL) AS error",
        f"IF({is_failed_window}, array(), records) AS records",
        f"IF({is_failed_window}, 0, record_count) AS record_count",
        "(window_index > failure.window_index) IS TRUE AS surplus",
    )


def batches_to_entries(batches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode successful batches, including empty ones, into snapshot entries."""
    return batches.filter("ok").selectExpr(
        "user_id",
        "file_name",
        "endpoint",
        "requested_at AS landed_at",
        "string(NULL) AS problem",
        "posexplode_outer(records) AS (pos, record_json)",
        *keep,
    )


def build_fetch_log_rows(batches: DataFrame) -> DataFrame:
    """Build one fetch log row per batch, with its ``request_id``. ``raw_path`` is its path in the landing zone.

    A failed pull has no window to resume from, so it appears only in the run log.
    """
    derived = {
        "status_code": "IF(ok, 200, 0)",
        "raw_path": "IF(ok, concat('endpoint=', endpoint, '/', file_name), NULL)",
    }
    columns = (
        f"{derived.get(name, name)} AS {name}" for name in schemas.FETCH_LOG.names
    )
    return batches.filter(
        f"ok OR command NOT IN ({string_list(PULL_COMMANDS)})"
    ).selectExpr("request_id", *columns)


def window_metrics(batches: DataFrame) -> DataFrame:
    """Aggregate record counts, request metrics and errors for each attempted window."""
    return batches.groupBy(*_RUN_COLUMNS, *_WINDOW_COLUMNS).agg(
        *to_columns("bool_and(ok) AS ok", "min(error) AS error", *_FETCH_METRIC_AGGS)
    )


def compute_run_outcomes(runs: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute each run's totals and ``status``: ``ok``, ``bad_request``, ``fetch_failed`` or ``empty_windows``.

    ``surplus_attempts`` counts the requests for windows that were already in flight when an earlier one failed.
    """
    surplus_attempts = batches.filter("surplus").selectExpr(
        "request_id", "attempts AS surplus_attempts"
    )
    combined = batches.filter("NOT surplus").unionByName(
        surplus_attempts, allowMissingColumns=True
    )
    totals = combined.groupBy("request_id").agg(
        *to_columns(
            "max(windows_total) AS windows_total",
            f"count_if(ok) DIV {len(ENDPOINTS)} AS windows_ok",
            *_FETCH_METRIC_AGGS,
            "min(window_index) FILTER (WHERE NOT ok) AS failed_window",
            "min(error) AS fetch_error",
            "sum(surplus_attempts) AS surplus_attempts",
        )
    )
    status = """CASE WHEN error IS NOT NULL THEN 'bad_request' WHEN failed_window IS NOT NULL THEN 'fetch_failed'
        WHEN command = 'backfill' AND empty_fetches > 0 THEN 'empty_windows' ELSE 'ok' END"""
    empty_fetch_error = "IF(status = 'ok', NULL, empty_fetches || ' long cycle or recovery fetches came back empty')"
    count_columns = (
        "windows_total",
        "windows_ok",
        *RECORD_COUNT_COLUMNS,
        "empty_fetches",
        "pages",
    )
    cost_columns = ("attempts", "wait_seconds", "surplus_attempts")
    return (
        runs.join(totals, "request_id", "left")
        .selectExpr("*", f"{status} AS status")
        .selectExpr(
            *(name for name in runs.columns if name != "error"),
            "status",
            f"coalesce(error, fetch_error, {empty_fetch_error}) AS error",
            "failed_window",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in (*count_columns, *cost_columns)
            ),
        )
    )


def build_run_metrics(outcomes: DataFrame) -> DataFrame:
    """Add ``ok``, ``finished_at`` (the current timestamp) and ``duration_s`` to run outcomes."""
    duration = (
        f"{micros_between('started_at', 'current_timestamp()')} / 1e6 AS duration_s"
    )
    return outcomes.selectExpr(
        "*", "status = 'ok' AS ok", "current_timestamp() AS finished_at", duration
    )


def build_start_events(runs: DataFrame) -> DataFrame:
    """Build a start event for each run, with the parameters needed to resume it."""
    params = f"""named_struct(
        'cmd', command,
        'since', IF(command = 'backfill', NULL, {iso_text("range_start")}),
        'range_start', IF(command = 'backfill', {iso_text("range_start")}, NULL),
        'range_end', IF(command = 'backfill', {iso_text("range_end")}, NULL),
        'chunk_hours', IF(command = 'backfill', coalesce(chunk_hours, {CHUNK_HOURS}), NULL),
        'limit', page_size)"""
    return run_events(
        runs,
        "start",
        f"to_json({params}, map('ignoreNullFields', 'true')) AS params_json",
    )


def build_finish_events(outcomes: DataFrame) -> DataFrame:
    """Build a finish event for each run."""
    return run_events(outcomes, "finish", "status = 'ok' AS ok")
