"""Publish sleep details as a wide table with one column per detail field."""

from pyspark.sql import DataFrame

from vitalspark.operators.sleep import (
    CYCLE_ROW_COLUMNS,
    join_sleep_details,
    collect_detail_names,
    get_records_with_details,
    expand_detail_columns,
)
from vitalspark.operators.snapshots import explode_snapshots
from vitalspark.plans.workspace import Workspace
from vitalspark.session import configure, stage
from vitalspark.sinks.table import Table


def write_sleep_details(snapshots: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite ``sleep_details`` with one row per cycle and one column per sleep stage or sleep need key.

    Keys may differ only by case, so the table is written and returned through a case-sensitive session.
    """
    records = get_records_with_details(explode_snapshots(snapshots))
    case_sensitive_spark = configure(workspace.spark.newSession())
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    cycles = stage(
        join_sleep_details(records), "cycle-details", reader=case_sensitive_spark
    )
    return Table(case_sensitive_spark, workspace.path("sleep_details")).replace(
        expand_detail_columns(cycles, collect_detail_names(records))
    )


def unpivot_sleep_details(wide_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Unpivot ``sleep_details`` into ``field`` and ``value`` rows, including nulls, in the workspace's session."""
    if len(wide_df.columns) > len(CYCLE_ROW_COLUMNS):
        long_df = wide_df.unpivot(list(CYCLE_ROW_COLUMNS), None, "field", "value")
    else:
        long_df = wide_df.selectExpr("*", "'' AS field", "0D AS value").limit(0)
    return stage(long_df, "detail-cells", reader=workspace.spark)
