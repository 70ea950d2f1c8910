"""Readers for the input tables, stored as ``<name>.parquet`` files or folders in a single data directory.

Tables written to ``<name>`` by this library are also supported.
"""

from pyspark.sql import DataFrame, SparkSession

from vitalspark import filesystem, schemas
from vitalspark.operators.landed import get_current_records, union_landed_tables
from vitalspark.operators.trends import clean_daily
from vitalspark.session import configure, repartition_small_scan
from vitalspark.sinks.table import POINTER_FILE, Table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = f"{data_dir}/{name}"
    schema = schemas.INPUT_TABLES[name]
    if filesystem.exists(configure(spark), f"{path}/{POINTER_FILE}"):
        return Table(spark, path, schema).read()
    return spark.read.schema(schema).parquet(f"{path}.parquet")


def read_record_tables(
    spark: SparkSession, data_dir: str, *endpoints: str
) -> dict[str, DataFrame]:
    """Read the record tables for the given endpoints (all four by default), keyed by endpoint."""
    return {
        name: read_table(spark, data_dir, schemas.RECORD_TABLES[name])
        for name in endpoints or schemas.ENDPOINTS
    }


def read_landed(spark: SparkSession, data_dir: str, *endpoints: str) -> DataFrame:
    """Read all landed record versions for the given endpoints (all four by default)."""
    return union_landed_tables(read_record_tables(spark, data_dir, *endpoints))


def read_records(spark: SparkSession, data_dir: str, *endpoints: str) -> DataFrame:
    """Read the current records for the given endpoints (all four by default)."""
    return get_current_records(read_landed(spark, data_dir, *endpoints))


def read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot files of all raw folders, partitioned for parsing."""
    return repartition_small_scan(
        read_table(spark, data_dir, "snapshot_files"), "user_id", "file_name"
    )


def read_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily history, replacing NaN and infinite metrics with null."""
    return clean_daily(read_table(spark, data_dir, "daily_history"))
