"""Publish the weekly report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalspark.operators.trends import DATE_ORDER
from vitalspark.operators.weekly import (
    DEFAULT_REPORT_SETTINGS,
    REPORT_COLUMNS,
    ReportSettings,
    build_weekly_report,
)
from vitalspark.plans.workspace import Workspace
from vitalspark.session import materialize
from vitalspark.sinks.csv import format_numbers


def publish_weekly(
    daily: DataFrame,
    workspace: Workspace,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
    order: Sequence[str] = DATE_ORDER,
) -> DataFrame:
    """Overwrite the weekly CSV from a daily table and return the unrounded report, including each week's days."""
    report = materialize(build_weekly_report(daily, settings, order))
    # The report is already partitioned by user.
    workspace.weekly_csv.replace(
        format_numbers(report.select(*REPORT_COLUMNS)).sortWithinPartitions(
            "user_id", "week"
        )
    )
    return report


def publish_weekly_from_csv(
    csv_rows: DataFrame,
    workspace: Workspace,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
) -> DataFrame:
    """Publish the weekly report from parsed daily CSV rows. Duplicate dates count once per row, in file order."""
    return publish_weekly(csv_rows, workspace, settings, order=("date", "line_no"))
