"""Aggregate and format weekly training load, wellness averages and fatigue day counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitalspark.functions.numbers import format_fixed_point
from vitalspark.functions.sql import to_columns, listed
from vitalspark.functions.times import DEFAULT_WEEK_END, week_end_date, week_label
from vitalspark.operators import trends
from vitalspark.schemas import WEEK_FLAGS, WEEK_MEANS, WEEK_SUMS

WEEK_METRICS = (*WEEK_MEANS, *WEEK_SUMS, *WEEK_FLAGS)
REPORT_COLUMNS = ("user_id", "week", *WEEK_METRICS)

# (label, column, decimal places) for each line of the text summary.
SUMMARY_LINES = (
    ("Avg recovery", "avg_recovery", 1),
    ("Avg HRV (RMSSD milli)", "avg_hrv_rmssd_milli", 1),
    ("Avg resting HR", "avg_resting_hr", 1),
    ("Avg sleep (hours est)", "avg_sleep_hours", 2),
    ("Total strain", "sum_cycle_strain", 1),
    ("Workouts", "sum_workout_count", 0),
    ("Workout minutes", "sum_workout_minutes", 0),
    ("Red fatigue days", "flag_fatigue_red", 0),
    ("Yellow fatigue days", "flag_fatigue_yellow", 0),
)


@dataclass(frozen=True)
class ReportSettings:
    """Weekly report settings: lookback window, flag thresholds and last day of the week."""

    days_back: int | None = trends.DAYS_BACK
    thresholds: trends.Thresholds = trends.DEFAULT_THRESHOLDS
    week_end: str = DEFAULT_WEEK_END


DEFAULT_REPORT_SETTINGS = ReportSettings()


def aggregate_weekly(daily: DataFrame, week_end: str = DEFAULT_WEEK_END) -> DataFrame:
    """Compute means and totals per user and week, plus a count for each flag column present in ``daily``.

    This is a plain aggregation, so ``daily`` may be a streaming DataFrame.
    """
    flag_columns = [name for name in WEEK_FLAGS if name in daily.columns]
    agg_exprs = (
        "count(*) AS day_count",
        *(f"avg({metric}) AS {name}" for name, metric in WEEK_MEANS.items()),
        *(
            f"coalesce(sum({metric}), 0) AS {name}"
            for name, metric in WEEK_SUMS.items()
        ),
        *(f"count_if({name}) AS {name}" for name in flag_columns),
    )
    weekly = daily.groupBy(
        *to_columns("user_id", f"{week_end_date('date', week_end)} AS week_end")
    ).agg(*to_columns(*agg_exprs))
    return weekly.selectExpr(
        "user_id",
        f"{week_label('week_end')} AS week",
        "day_count",
        *WEEK_MEANS,
        *WEEK_SUMS,
        *flag_columns,
        "date_sub(week_end, 6) AS week_start",
        "week_end",
    )


def build_weekly_report(
    daily: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
    order: Sequence[str] = trends.DATE_ORDER,
) -> DataFrame:
    """Filter a daily table to the lookback window, add flags and aggregate by week, using a single shuffle."""
    recent_days = trends.filter_trailing_days(
        trends.clean_daily(daily), settings.days_back, order
    )
    return aggregate_weekly(
        trends.flag_days(recent_days, settings.thresholds, order), settings.week_end
    )


def get_recent_weeks(weekly: DataFrame, n: int = 8) -> DataFrame:
    """Return each user's last ``n`` weeks with data, including partial weeks."""
    return trends.get_last_n_rows(weekly, n, ["week_end"]).selectExpr(
        *REPORT_COLUMNS, "week_start", "week_end", "recency"
    )


def compare_week_over_week(weekly: DataFrame) -> DataFrame:
    """Compare each user's last two weeks, with one row per metric. The weeks need not be consecutive."""
    metrics_struct = (
        f"struct(week, {listed(f'double({name}) AS {name}' for name in WEEK_METRICS)})"
    )
    stack_args = listed(
        f"'{name}', latest.{name}, earlier.{name}" for name in WEEK_METRICS
    )
    previous_week_expr = (
        "lead(latest) OVER (PARTITION BY user_id ORDER BY week_end DESC) AS earlier"
    )
    return (
        get_recent_weeks(weekly, 2)
        .selectExpr("user_id", "week_end", f"{metrics_struct} AS latest")
        .selectExpr("*", previous_week_expr)
        .filter("earlier IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(WEEK_METRICS)}, {stack_args}) AS (metric, this_week, last_week)",
        )
        .selectExpr(
            "user_id",
            "metric",
            "latest.week AS this_week_label",
            "earlier.week AS last_week_label",
            "this_week",
            "last_week",
            "this_week - last_week AS delta",
        )
    )


def format_week_summary(weekly: DataFrame) -> DataFrame:
    """Format each user's latest week as a multiline text summary, omitting null metrics."""
    line_exprs = [
        f"'- {label}: ' || {format_fixed_point(column, decimals)}"
        for label, column, decimals in SUMMARY_LINES
    ]
    summary_expr = (
        f"concat_ws('\\n', 'Week: ' || week, {listed(line_exprs)}) AS summary"
    )
    return get_recent_weeks(weekly, 1).selectExpr("user_id", "week", summary_expr)
