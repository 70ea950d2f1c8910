"""Start streaming jobs by name on an *inbox*: a directory with a subfolder of incoming Parquet files per input table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitalspark.plans.workspace import Workspace
from vitalspark.schemas import INPUT_TABLES, RECORD_TABLES
from vitalspark.streaming import daily, ingest, monitoring, trends
from vitalspark.streaming.feeds import read_feed

JOBS = (
    "ingest",
    "new-records",
    "daily",
    "alerts",
    "weekly",
    "run-monitor",
    "fetch-health",
)


def start_job(
    job: str, inbox: str, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start or resume one of the ``JOBS``."""

    def read_stream(table: str) -> DataFrame:
        return read_feed(workspace.spark, f"{inbox}/{table}", INPUT_TABLES[table])

    match job:
        case "ingest":
            return ingest.start_ingest(
                read_stream("snapshot_files"), workspace, interval
            )
        case "new-records":
            return ingest.start_new_records(
                read_stream("snapshot_files"),
                workspace.store.read(),
                workspace,
                interval,
            )
        case "daily":
            tables = {
                endpoint: read_stream(table)
                for endpoint, table in RECORD_TABLES.items()
            }
            return daily.start_daily_refresh(tables, workspace, interval)
        case "alerts":
            return trends.start_fatigue_alerts(
                read_stream("daily_history"), workspace, interval=interval
            )
        case "weekly":
            return trends.start_weekly_rollup(
                read_stream("daily_history"), workspace, interval
            )
        case "run-monitor":
            return monitoring.start_run_monitor(
                read_stream("run_events"), read_stream("fetch_log"), workspace, interval
            )
        case "fetch-health":
            return monitoring.start_fetch_health(
                read_stream("fetch_log"), workspace, interval
            )
    raise ValueError(f"job must be one of {JOBS}, not {job!r}")
