"""Queries that read, validate and write JSON snapshots."""

from pyspark.sql import DataFrame, SparkSession

from vitalspark.operators import dialects, snapshots
from vitalspark.plans import ingest
from vitalspark.plans.workspace import Workspace
from vitalspark.sources.tables import (
    read_record_tables,
    read_snapshot_files,
    read_table,
)


def _read_snapshot_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.explode_snapshots(read_snapshot_files(spark, data_dir))


def scan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all valid snapshots, each with its source file and position."""
    return ingest.scan_snapshots(
        read_snapshot_files(spark, data_dir), Workspace.scratch(spark, "scan")
    )


def scan_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the latest snapshot per user and endpoint."""
    latest_snapshots = snapshots.get_latest_snapshots(
        read_table(spark, data_dir, "snapshot_files")
    )
    return snapshots.build_record_index(
        snapshots.extract_index_fields(snapshots.explode_snapshots(latest_snapshots))
    )


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether snapshots exist and are all valid for each user and endpoint."""
    return ingest.validate_snapshots(
        read_snapshot_files(spark, data_dir), Workspace.scratch(spark, "validate")
    )


def snapshot_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all snapshot fields to detect schema drift."""
    return snapshots.profile_fields(_read_snapshot_entries(spark, data_dir))


def coerce_cycle_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the cycle join key of each recovery and sleep across its source representations."""
    return dialects.coerce_cycle_key(_read_snapshot_entries(spark, data_dir))


def derive_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date of each recovery and sleep from its collection's preferred timestamp field."""
    return dialects.derive_date(_read_snapshot_entries(spark, data_dir))


def write_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the record tables to the landing zone as JSON snapshots and return the manifest."""
    landing = Workspace.scratch(spark, "landing").landing
    landing.land_tables(read_record_tables(spark, data_dir))
    return landing.manifest()
