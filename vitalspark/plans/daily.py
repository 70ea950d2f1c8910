"""Build and publish the daily table.

Each build is logged as one ``build-daily`` service run per user. It writes to ``build_metrics`` and the run log,
so it appears in ``get_last_successful_runs`` like a load. If a user's run fails, their published rows are kept.
"""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from vitalspark.functions.sql import listed, string_list, string_literal
from vitalspark.functions.times import TimeLike, timestamp_literal
from vitalspark.operators.daily import build_daily_table, select_published_columns
from vitalspark.operators.dialects import SnapshotBuild, build_daily_from_snapshots
from vitalspark.operators.landed import filter_records_by_range
from vitalspark.operators.normalize import union_batches
from vitalspark.operators.payloads import stored_records
from vitalspark.operators.runs import run_events
from vitalspark.operators.snapshots import get_latest_snapshots, explode_snapshots
from vitalspark.plans.workspace import Workspace, format_error
from vitalspark.schemas import ENDPOINTS
from vitalspark.session import materialize, run_concurrently
from vitalspark.sinks.buckets import BucketedTable
from vitalspark.sinks.csv import format_numbers

SERVICE = "build-daily"


def write_daily(records: DataFrame, workspace: Workspace) -> DataFrame:
    """Build the daily table from current records, overwrite it in the workspace and return it."""
    return workspace.daily.replace(build_daily_table(records))


def write_daily_from_store(workspace: Workspace) -> DataFrame:
    """Rebuild the daily table from the workspace's record store."""
    return write_daily(stored_records(workspace.store.read()), workspace)


def publish_daily(
    daily: DataFrame, workspace: Workspace, users: DataFrame | None = None
) -> DataFrame:
    """Overwrite the daily table, the full CSV and the published CSV, and return the written rows.

    If ``users`` is given, only those users' rows are overwritten and only their buckets are rewritten. Every row
    in ``daily`` must then belong to one of those users.
    """
    affected_buckets = None
    if users is not None and workspace.daily.exists():
        tables = _output_tables(workspace)
        if (
            all(table.exists() for table in tables)
            and len({table.bucket_count() for table in tables}) == 1
        ):
            affected_buckets = workspace.daily.buckets_of(users)
        unchanged_rows = workspace.daily.scan(affected_buckets).join(
            users.select("user_id"), "user_id", "anti"
        )
        daily = union_batches([daily, unchanged_rows])

    def overwrite(table: BucketedTable, df: DataFrame) -> DataFrame:
        return (
            table.replace(df)
            if affected_buckets is None
            else table.replace_buckets(df, affected_buckets)
        )

    written = overwrite(workspace.daily, daily)
    run_concurrently(
        workspace.spark,
        lambda: overwrite(workspace.daily_full_csv, written),
        lambda: overwrite(
            workspace.daily_csv, format_numbers(select_published_columns(written))
        ),
    )
    return written


def publish_build(build: SnapshotBuild, workspace: Workspace) -> DataFrame:
    """Publish daily rows for a build's accepted users and write the rejected users to ``rejected_users``."""
    written, _ = run_concurrently(
        workspace.spark,
        lambda: publish_daily(
            build.daily, workspace, build.users.filter("reason IS NULL")
        ),
        lambda: workspace.rejected_users.replace(
            build.users.filter("reason IS NOT NULL")
        ),
    )
    return written


def rebuild_range(
    records: DataFrame,
    workspace: Workspace,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Build and publish daily rows from the current records in ``[start, end)``, and return the daily table.

    Raises ValueError if either bound is invalid.
    """
    users = materialize(
        records.selectExpr("user_id", "string(NULL) AS reason").distinct()
    )
    build = SnapshotBuild(
        build_daily_table(filter_records_by_range(records, start, end)), users
    )
    return _run_build(
        lambda: build, users, workspace, "rebuild", _range_bound_exprs(start, end)
    )


def build_daily(
    snapshots: DataFrame,
    workspace: Workspace,
    *,
    full_rebuild: bool = False,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Build and publish daily rows for every user with files in ``snapshots``, and return the daily table.

    By default, only the latest snapshot per user and endpoint is read. Setting ``full_rebuild`` or
    either bound of the range ``[start, end)`` reads all snapshots.
    """
    users, bound_exprs, ranges = (
        snapshots.select("user_id").distinct(),
        _range_bound_exprs(start, end),
        None,
    )
    if start is not None or end is not None:
        ranges = users.selectExpr("user_id", *bound_exprs).toDF(
            "user_id", "range_start", "range_end"
        )
    is_rebuild = full_rebuild or ranges is not None

    def create_build() -> SnapshotBuild:
        entries = explode_snapshots(
            snapshots if is_rebuild else get_latest_snapshots(snapshots)
        )
        build = build_daily_from_snapshots(entries, ranges=ranges)
        return (
            build
            if "record_json" in snapshots.columns
            else _reject_users_without_snapshots(build, users)
        )

    return _run_build(
        create_build,
        users,
        workspace,
        "rebuild" if is_rebuild else "latest",
        bound_exprs,
    )


def _reject_users_without_snapshots(
    build: SnapshotBuild, users: DataFrame
) -> SnapshotBuild:
    """Add users who have no snapshot files to the build as rejected."""
    reason_expr = (
        f"IF(has_snapshots, reason, 'no snapshot of {listed(ENDPOINTS)}') AS reason"
    )
    user_statuses = users.join(
        build.users.selectExpr("*", "true AS has_snapshots"), "user_id", "left"
    )
    return build._replace(users=user_statuses.selectExpr("user_id", reason_expr))


def _output_tables(workspace: Workspace) -> tuple[BucketedTable, ...]:
    return workspace.daily, workspace.daily_full_csv, workspace.daily_csv


def _range_bound_exprs(start: TimeLike | None, end: TimeLike | None) -> list[str]:
    bounds = {"rebuild_from": start, "rebuild_to": end}
    return [
        f"{'timestamp(NULL)' if bound is None else timestamp_literal(bound)} AS {name}"
        for name, bound in bounds.items()
    ]


def _run_build(
    build_fn: Callable[[], SnapshotBuild],
    users: DataFrame,
    workspace: Workspace,
    mode: str,
    bound_exprs: list[str],
) -> DataFrame:
    """Run and publish a build, logging one run per user. On error, log a failure for all ``users`` and re-raise."""
    started_at = datetime.now(UTC)
    metadata_exprs = (
        f"'build-{uuid.uuid4().hex[:12]}' AS run_id",
        f"'{SERVICE}' AS service",
        f"'{mode}' AS mode",
        *bound_exprs,
    )
    try:
        build = build_fn()
        row_counts = publish_build(build, workspace).groupBy("user_id").count()
    except Exception as exc:
        error = string_literal(format_error(exc))
        _log_build_runs(
            users.selectExpr(
                "user_id", *metadata_exprs, f"{error} AS error", "0L AS count"
            ),
            workspace,
            started_at,
        )
        raise
    runs = build.users.join(row_counts, "user_id", "left")
    _log_build_runs(
        runs.selectExpr("*", *metadata_exprs, "reason AS error"), workspace, started_at
    )
    return workspace.daily.read()


def _log_build_runs(
    runs: DataFrame, workspace: Workspace, started_at: datetime
) -> None:
    """Append metrics and events for runs that just finished, given each run's ``error`` and daily row ``count``."""
    finished_at = datetime.now(UTC)
    metrics = workspace.build_metrics.append(
        runs.selectExpr(
            "*",
            "error IS NULL AS ok",
            "IF(error IS NULL, coalesce(count, 0), NULL) AS row_count",
            f"{timestamp_literal(started_at)} AS started_at",
            f"{timestamp_literal(finished_at)} AS finished_at",
            f"double({(finished_at - started_at).total_seconds()}) AS duration_s",
            f"array({string_list(table.path for table in _output_tables(workspace))}) AS outputs",
        )
    )
    params_expr = "to_json(struct(service AS cmd, mode, rebuild_from, rebuild_to, outputs)) AS params_json"
    events = run_events(metrics, "start", params_expr, "started_at"), run_events(
        metrics, "finish", "ok", "finished_at"
    )
    workspace.run_events.append(union_batches(events))
