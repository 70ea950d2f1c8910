"""Analyze each user's full daily history: fatigue streaks, wear gaps and recovery after high-strain days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalspark.functions.sql import double_literal, to_columns, listed
from vitalspark.operators.trends import (
    DEFAULT_THRESHOLDS,
    date_range_window_sql,
    rows_window_sql,
)

_CUMULATIVE_WINDOW = rows_window_sql("UNBOUNDED PRECEDING AND CURRENT ROW")


def find_fatigue_streaks(flagged: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive dates with the yellow fatigue flag set."""
    # Gaps and islands: the date minus the running count of yellow days is constant within a streak.
    return (
        flagged.filter("flag_fatigue_yellow")
        .selectExpr("*", f"unix_date(date) - count(*) {_CUMULATIVE_WINDOW} AS streak")
        .groupBy("user_id", "streak")
        .agg(
            *to_columns(
                "min(date) AS first_date",
                "max(date) AS last_date",
                "count(*) AS streak_days",
                "count_if(flag_fatigue_red) AS red_days",
                "min(recovery_score) AS min_recovery",
            )
        )
        .drop("streak")
    )


def find_wear_gaps(daily: DataFrame) -> DataFrame:
    """Return one row per range of dates without a recovery score, between a user's first and last date.

    Missing dates are never generated: each score starts a segment that extends until the next score.
    """
    row_end_date = "coalesce(date_sub(lead(date) OVER (PARTITION BY user_id ORDER BY date), 1), date)"
    segments = (
        daily.selectExpr(
            "user_id",
            "recovery_score IS NULL AS blank",
            "date",
            f"count(recovery_score) {_CUMULATIVE_WINDOW} AS stretch",
            f"{row_end_date} AS reach",
        )
        .groupBy("user_id", "stretch")
        .agg(
            *to_columns(
                "min(IF(blank, date, date_add(date, 1))) AS first_date",
                "max(reach) AS last_date",
                "count_if(blank) AS blank_rows",
            )
        )
    )
    gap_days = "datediff(last_date, first_date) + 1L"
    return segments.filter("first_date <= last_date").selectExpr(
        "user_id",
        "first_date",
        "last_date",
        f"{gap_days} AS gap_days",
        f"{gap_days} - blank_rows AS absent_days",
    )


def compare_recovery_by_strain(
    daily: DataFrame,
    lags: Sequence[int] = (1, 2, 3),
    strain_high: float = DEFAULT_THRESHOLDS.strain_high,
) -> DataFrame:
    """Compare each user's mean recovery after high-strain and low-strain days, for each lag in days."""
    lead_columns = [
        f"max(recovery_score) {date_range_window_sql(f'{lag} FOLLOWING AND {lag} FOLLOWING')} AS after_{lag}"
        for lag in lags
    ]
    stack_args = listed(f"{lag}, after_{lag}" for lag in lags)
    return (
        daily.selectExpr(
            "user_id",
            f"cycle_strain >= {double_literal(strain_high)} AS hard",
            *lead_columns,
        )
        .selectExpr(
            "user_id",
            "hard",
            f"stack({len(lags)}, {stack_args}) AS (lag_days, recovery)",
        )
        .filter("hard IS NOT NULL AND recovery IS NOT NULL")
        .groupBy("user_id", "lag_days")
        .agg(
            *to_columns(
                "count_if(hard) AS hard_days",
                "count_if(NOT hard) AS easy_days",
                "avg(recovery) FILTER (WHERE hard) AS recovery_after_hard",
                "avg(recovery) FILTER (WHERE NOT hard) AS recovery_after_easy",
            )
        )
    )
