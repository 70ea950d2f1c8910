"""Streaming jobs that monitor the load logs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitalspark.operators.fetch_audit import fetch_health
from vitalspark.operators.runs import compute_run_status
from vitalspark.plans.workspace import Workspace
from vitalspark.schemas import BIGINT, RUN_KEY, STRING, TIMESTAMP, struct
from vitalspark.sinks.buckets import KeyedTable
from vitalspark.streaming.runner import start_aggregate

_RUN_STATUS_SCHEMA = struct(
    user_id=BIGINT,
    run_id=STRING,
    state=STRING,
    fetches=BIGINT,
    failed_fetches=BIGINT,
    empty_required=BIGINT,
)
_FETCH_HEALTH_SCHEMA = struct(
    endpoint=STRING,
    hour_start=TIMESTAMP,
    fetches=BIGINT,
    failed_fetches=BIGINT,
    empty_fetches=BIGINT,
    records=BIGINT,
)


def run_status_table(workspace: Workspace) -> KeyedTable:
    """Return the run status table maintained by ``start_run_monitor``."""
    return workspace.live_table("run_status", _RUN_STATUS_SCHEMA, RUN_KEY)


def start_run_monitor(
    events_df: DataFrame,
    fetch_log_df: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Track the status of every run, surfacing unfinished runs and successful runs with empty fetch windows."""
    run_status_df = compute_run_status(events_df, fetch_log_df)
    return start_aggregate(
        run_status_df, workspace, "run_monitor", run_status_table(workspace), interval
    )


def fetch_health_table(workspace: Workspace) -> KeyedTable:
    """Return the hourly metrics table maintained by ``start_fetch_health``."""
    return workspace.live_table(
        "fetch_health",
        _FETCH_HEALTH_SCHEMA,
        ["endpoint", "hour_start"],
        bucket_by="date(hour_start)",
    )


def start_fetch_health(
    fetch_log_df: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Track fetch volume, failures and empty responses per endpoint and hour."""
    return start_aggregate(
        fetch_health(fetch_log_df),
        workspace,
        "fetch_health",
        fetch_health_table(workspace),
        interval,
    )
