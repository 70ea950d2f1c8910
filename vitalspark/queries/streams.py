"""Queries that run a streaming job to completion over replayed input tables and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitalspark import schemas
from vitalspark.operators.daily import select_published_columns
from vitalspark.plans.workspace import Workspace
from vitalspark.session import run_concurrently
from vitalspark.sources.tables import read_table
from vitalspark.streaming import daily, ingest, monitoring, trends
from vitalspark.streaming.feeds import replay_in_order, replay_table


def _replay_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return run_concurrently(
        spark, *(partial(replay_table, spark, data_dir, name) for name in tables)
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots into the record store and return its contents."""
    workspace = Workspace.scratch(
        spark, "stream", read_table(spark, data_dir, "raw_records")
    )
    ingest.start_ingest(
        *_replay_tables(spark, data_dir, "snapshot_files"), workspace
    ).awaitTermination()
    return workspace.store.read().to(schemas.FILE_ENVELOPE)


def stream_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots and return the first-seen version of each record not already in the store."""
    workspace = Workspace.scratch(spark, "stream")
    existing_records = read_table(spark, data_dir, "raw_records")
    for files in replay_in_order(
        read_table(spark, data_dir, "snapshot_files"), "landed_at"
    ):
        ingest.start_new_records(files, existing_records, workspace).awaitTermination()
    return ingest.new_records_table(workspace).read().to(schemas.FILE_ENVELOPE)


def stream_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records and corrections and return the resulting daily table."""
    workspace = Workspace.scratch(spark, "stream")
    streams = _replay_tables(spark, data_dir, *schemas.RECORD_TABLES.values())
    daily.start_daily_refresh(
        dict(zip(schemas.RECORD_TABLES, streams, strict=True)), workspace
    ).awaitTermination()
    return select_published_columns(daily.live_daily_table(workspace).read())


def stream_fatigue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily history and return all fatigue and high-strain days."""
    workspace = Workspace.scratch(spark, "stream")
    trends.start_fatigue_alerts(
        *_replay_tables(spark, data_dir, "daily_history"), workspace
    ).awaitTermination()
    return trends.alert_table(workspace).read()


def stream_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily history and return weekly means and totals."""
    workspace = Workspace.scratch(spark, "stream")
    trends.start_weekly_rollup(
        *_replay_tables(spark, data_dir, "daily_history"), workspace
    ).awaitTermination()
    return trends.weekly_table(workspace).read()


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run events and fetch log and return the status of each run."""
    workspace = Workspace.scratch(spark, "stream")
    monitoring.start_run_monitor(
        *_replay_tables(spark, data_dir, "run_events", "fetch_log"), workspace
    ).awaitTermination()
    return monitoring.run_status_table(workspace).read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log and return hourly fetch metrics."""
    workspace = Workspace.scratch(spark, "stream")
    monitoring.start_fetch_health(
        *_replay_tables(spark, data_dir, "fetch_log"), workspace
    ).awaitTermination()
    return monitoring.fetch_health_table(workspace).read()
