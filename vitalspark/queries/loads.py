"""Load and pagination queries that replay recorded service responses from ``api_responses``."""

from pyspark.sql import DataFrame, SparkSession

from vitalspark import schemas
from vitalspark.operators import pages, ranges
from vitalspark.operators.daily import select_published_columns
from vitalspark.operators.loads import OUTCOME_COLUMNS, get_first_failures, plan_fetches
from vitalspark.operators.weekly import REPORT_COLUMNS
from vitalspark.plans import loads
from vitalspark.plans.workspace import Workspace
from vitalspark.schemas import FETCH_KEY
from vitalspark.sources.service import RecordedService
from vitalspark.sources.tables import read_records, read_snapshot_files, read_table


def _create_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    return RecordedService(read_table(spark, data_dir, "api_responses"))


def _read_requests(
    spark: SparkSession, data_dir: str, command: str | None = None
) -> DataFrame:
    requests = read_table(spark, data_dir, "load_requests")
    return requests.filter(f"command = '{command}'") if command else requests


def _create_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.scratch(spark, "load", read_table(spark, data_dir, "raw_records"))


def pull_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all requested pulls and return the record store, with each payload's source request id."""
    workspace = _create_workspace(spark, data_dir)
    loads.pull(
        _read_requests(spark, data_dir),
        _create_recorded_service(spark, data_dir),
        workspace,
    )
    return workspace.store.read().select(*schemas.RAW_RECORDS.names, "request_id")


def pull_and_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``pull_and_build`` requests and return the resulting daily table."""
    workspace = _create_workspace(spark, data_dir)
    requests = _read_requests(spark, data_dir, "pull_and_build")
    loads.pull(
        requests, _create_recorded_service(spark, data_dir), workspace, build_daily=True
    )
    return select_published_columns(workspace.daily.read())


def pull_to_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all requested pulls and build the weekly report for all users from the record store."""
    refresh_result = loads.refresh(
        _read_requests(spark, data_dir),
        _create_recorded_service(spark, data_dir),
        _create_workspace(spark, data_dir),
    )
    return refresh_result.report.select(*REPORT_COLUMNS)


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all requested backfills and return their outcomes."""
    outcomes = loads.backfill(
        _read_requests(spark, data_dir),
        _create_recorded_service(spark, data_dir),
        _create_workspace(spark, data_dir),
    )
    return outcomes.select(*OUTCOME_COLUMNS)


def backfill_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table rebuilt from existing and newly landed snapshots after successful backfills."""
    workspace = Workspace.scratch(spark, "load")
    requests = _read_requests(spark, data_dir).filter("build_daily")
    history = read_snapshot_files(spark, data_dir)
    loads.backfill(
        requests,
        _create_recorded_service(spark, data_dir),
        workspace,
        build_daily=True,
        history=history,
    )
    return select_published_columns(workspace.daily.read())


def persist_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist each recorded fetch as a standalone batch and return its inserted record count."""
    service = _create_recorded_service(spark, data_dir)
    request_metadata = _read_requests(spark, data_dir).select(
        "request_id", "user_id", "requested_at"
    )
    fetches = service.fetches().join(request_metadata, "request_id")
    return loads.persist_batches(
        fetches,
        service,
        _create_workspace(spark, data_dir),
        order_by="first_response_id",
    )


def log_fetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch log for the requested backfills, with four rows per attempted window."""
    requests = _read_requests(spark, data_dir, "backfill")
    workspace = Workspace.scratch(spark, "load")
    return loads.log_fetches(
        requests,
        _create_recorded_service(spark, data_dir),
        workspace,
        load_id="backfill",
    ).select(
        *FETCH_KEY,
        "window_end",
        "user_id",
        "status_code",
        "ok",
        "record_count",
        "raw_path",
        "error",
    )


def load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failed fetch and page of each failed load, with the service's status and error message."""
    fetches = plan_fetches(ranges.resolve_ranges(_read_requests(spark, data_dir)))
    return get_first_failures(_create_recorded_service(spark, data_dir).audit(fetches))


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every recorded fetch whose pagination completes."""
    service = _create_recorded_service(spark, data_dir)
    return loads.read_collections(
        service.fetches(), service, Workspace.scratch(spark, "pages")
    )


def pagination_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination outcome, page count and record count of each recorded fetch."""
    service = _create_recorded_service(spark, data_dir)
    return service.audit(service.fetches()).selectExpr(
        *FETCH_KEY, "outcome", "pages", "records_seen AS records"
    )


def unnest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all valid pages, including pages of fetches that later failed."""
    return pages.unnest_pages(read_table(spark, data_dir, "api_responses"))


def retry_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the attempts and backoff time caused by service overload, per request and endpoint."""
    return pages.summarize_retry_waits(read_table(spark, data_dir, "api_responses"))


def resolve_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's resolved time range and page size, or its validation error."""
    resolved_requests = ranges.resolve_ranges(_read_requests(spark, data_dir))
    return resolved_requests.select(
        "request_id", "user_id", "range_start", "range_end", "page_size", "error"
    )


def split_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid backfill request into fetch windows."""
    windows = ranges.build_request_windows(
        ranges.resolve_ranges(_read_requests(spark, data_dir, "backfill"))
    )
    return windows.select(
        "request_id",
        "window_index",
        "user_id",
        "window_start",
        "window_end",
        "windows_total",
    )


def assign_windows(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-06-01T06:00:00Z",
    end: str = "2025-09-30T12:00:00Z",
) -> DataFrame:
    """Group each user's workouts into the 24-hour windows of a time range."""
    users = read_table(spark, data_dir, "workouts")
    return ranges.assign_windows(
        read_records(spark, data_dir, "workout"), users, start, end
    )
