"""Audit queries over the run and fetch logs of past loads."""

from pyspark.sql import DataFrame, SparkSession

from vitalspark.operators import fetch_audit, runs
from vitalspark.operators.snapshots import build_snapshot_manifest
from vitalspark.plans.workspace import Workspace
from vitalspark.sources.tables import read_snapshot_files, read_table


def _read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "run_events"), read_table(
        spark, data_dir, "fetch_log"
    )


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current state of each run to the run log table and return it."""
    return Workspace.scratch(spark, "audit").run_log.replace(
        runs.run_log(read_table(spark, data_dir, "run_events"))
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON metrics record per run and return the records."""
    return Workspace.scratch(spark, "audit").run_summaries.replace(
        runs.summarize_runs(*_read_logs(spark, data_dir))
    )


def last_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful run per user and service."""
    return runs.get_last_successful_runs(*_read_logs(spark, data_dir))


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending windows of failed or killed backfills."""
    return runs.find_pending_backfill_windows(*_read_logs(spark, data_dir))


def stale_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with no successful load within the default pull lookback period."""
    return runs.find_stale_accounts(read_table(spark, data_dir, "run_events"))


def empty_window_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's successful but empty fetches over long windows. Enforced by ``fetch_audit.check_run``."""
    return fetch_audit.evaluate_empty_window_guardrail(
        read_table(spark, data_dir, "fetch_log")
    )


def fetch_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges not covered by any successful fetch."""
    return fetch_audit.find_coverage_gaps(read_table(spark, data_dir, "fetch_log"))


def fetch_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fetch log with the manifest to find missing, overwritten, corrupt and unlogged snapshots."""
    manifest = build_snapshot_manifest(read_snapshot_files(spark, data_dir))
    return fetch_audit.reconcile_files(
        read_table(spark, data_dir, "fetch_log"), manifest
    )
