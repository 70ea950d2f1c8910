"""Queries for baselines, fatigue flags, weekly reports and population statistics."""

from pyspark.sql import DataFrame, SparkSession

from vitalspark.functions.times import timestamp_literal
from vitalspark.operators import history, population, trends, weekly
from vitalspark.operators.daily import build_daily_table
from vitalspark.operators.skew import get_distinct_users
from vitalspark.plans.daily import build_daily
from vitalspark.plans.weekly import publish_weekly, publish_weekly_from_csv
from vitalspark.plans.workspace import Workspace
from vitalspark.session import repartition_small_scan
from vitalspark.sources.daily_csv import (
    add_row_number_by_date,
    parse_daily_csv,
    read_daily_csv,
)
from vitalspark.sources.tables import (
    read_daily_history,
    read_records,
    read_snapshot_files,
    read_table,
)


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_daily_csv(
        repartition_small_scan(read_table(spark, data_dir, "daily_files"), "user_id")
    )


def _build_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.build_weekly_report(read_table(spark, data_dir, "daily_history"))


def weekly_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's weekly training load and fatigue day counts directly from landed records."""
    report = publish_weekly(
        build_daily_table(read_records(spark, data_dir)),
        Workspace.scratch(spark, "weekly"),
    )
    return report.select(*weekly.REPORT_COLUMNS)


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    settings: weekly.ReportSettings = weekly.DEFAULT_REPORT_SETTINGS,
) -> DataFrame:
    """Build the weekly report from each user's daily CSV file."""
    report = publish_weekly_from_csv(
        _read_csv_lines(spark, data_dir), Workspace.scratch(spark, "weekly"), settings
    )
    return report.select(*weekly.REPORT_COLUMNS)


def republish_and_report(
    spark: SparkSession, data_dir: str, first_published_at: str = "2025-12-07"
) -> DataFrame:
    """Publish the daily CSV, republish it for users with newer snapshots, and build the weekly report from it."""
    files = read_snapshot_files(spark, data_dir)
    workspace = Workspace.scratch(spark, "weekly")
    is_new = f"landed_at >= {timestamp_literal(first_published_at)}"
    build_daily(files.filter(f"NOT {is_new}"), workspace, full_rebuild=True)
    changed_users = get_distinct_users(files.filter(is_new))
    build_daily(
        files.join(changed_users, "user_id", "semi"), workspace, full_rebuild=True
    )
    report = publish_weekly_from_csv(
        read_daily_csv(spark, workspace.daily_csv.path), workspace
    )
    typed_report = report.withColumn(
        "sum_workout_count", report["sum_workout_count"].cast("bigint")
    )
    return typed_report.select("user_id", "week", "day_count", *weekly.WEEK_METRICS)


def scan_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the daily CSV files into typed rows."""
    return add_row_number_by_date(_read_csv_lines(spark, data_dir))


def trailing_days(
    spark: SparkSession, data_dir: str, days_back: int = trends.DAYS_BACK
) -> DataFrame:
    """Return the daily rows in each user's lookback window."""
    return trends.filter_trailing_days(read_daily_history(spark, data_dir), days_back)


def rolling_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user rolling baselines and deviations for each day in the lookback window."""
    return trends.compute_rolling_baselines(trailing_days(spark, data_dir))


def calendar_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baselines over calendar-day windows for the full history."""
    return trends.compute_calendar_baselines(read_daily_history(spark, data_dir))


def fatigue_flags(
    spark: SparkSession,
    data_dir: str,
    days_back: int = trends.DAYS_BACK,
    thresholds: trends.Thresholds = trends.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute fatigue and strain flags for each day in the lookback window."""
    return trends.compute_fatigue_flags(
        read_daily_history(spark, data_dir), days_back, thresholds
    )


def recent_days(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Return each user's most recent daily rows with their flags."""
    return trends.get_last_n_rows(fatigue_flags(spark, data_dir), days)


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 20 most recent fatigue or high-strain days."""
    return trends.get_recent_alerts(fatigue_flags(spark, data_dir))


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data coverage of each user's report."""
    return trends.profile_coverage(read_daily_history(spark, data_dir))


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's full history by week and publish it as the weekly CSV."""
    daily = read_table(spark, data_dir, "daily_history")
    workspace = Workspace.scratch(spark, "weekly")
    return publish_weekly(
        daily, workspace, weekly.ReportSettings(days_back=None)
    ).select(*weekly.REPORT_COLUMNS)


def recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's eight most recent weeks."""
    return weekly.get_recent_weeks(_build_weekly_report(spark, data_dir))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's latest week with the previous week."""
    return weekly.compare_week_over_week(_build_weekly_report(spark, data_dir))


def week_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each user's latest week as a text summary."""
    return weekly.format_week_summary(_build_weekly_report(spark, data_dir))


def fatigue_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's streaks of consecutive fatigue days."""
    return history.find_fatigue_streaks(
        trends.flag_days(read_daily_history(spark, data_dir))
    )


def wear_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no recovery reading, which are candidates for a backfill."""
    return history.find_wear_gaps(read_daily_history(spark, data_dir))


def recovery_after_high_strain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's recovery in the three days after high-strain and lower-strain days."""
    return history.compare_recovery_by_strain(read_daily_history(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recent days and users that each combination of fatigue thresholds would flag."""
    return population.sweep_thresholds(trailing_days(spark, data_dir))


def population_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recovery, training load and fatigue across all users by week."""
    return population.aggregate_population_weekly(
        trends.flag_days(read_daily_history(spark, data_dir))
    )


def metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly population percentiles of the trend metrics."""
    return population.estimate_metric_percentiles(read_daily_history(spark, data_dir))


def wearer_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population percentile ranks of each user's weekly means."""
    return population.estimate_user_percentile_ranks(
        read_daily_history(spark, data_dir)
    )


def active_wearers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users."""
    return population.estimate_active_users(read_table(spark, data_dir, "cycles"))
