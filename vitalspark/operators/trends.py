"""Per-user baselines, fatigue flags and alerts over a daily table.

A daily table has one row per user and date, so each user's partition is bounded by the number of days.
All windows in this module share one shuffle by user and one sort, which the weekly rollup then reuses.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitalspark import schemas
from vitalspark.functions.numbers import finite_or_null
from vitalspark.functions.sql import double_literal, to_columns, identifier, listed
from vitalspark.operators.normalize import add_missing_columns
from vitalspark.operators.ranking import top_n_per_key

DAYS_BACK = 90
DATE_ORDER = ("date",)

# Baseline window size -> minimum number of non-null values. Flags use the medium baseline.
BASELINE_SPANS = {7: 3, 14: 5, 30: 10}
MEDIUM_SPAN = 14

BASELINE_METRICS = (
    "hrv_rmssd_milli",
    "resting_hr",
    "sleep_asleep_hours_est",
    "cycle_strain",
    "recovery_score",
)
CALENDAR_METRICS = ("hrv_rmssd_milli", "resting_hr", "cycle_strain")

IS_ALERT = "flag_fatigue_yellow OR flag_high_strain"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for flagging low HRV, high resting heart rate, low sleep and high strain."""

    hrv_drop_pct: float = 10.0
    rhr_rise_bpm: float = 3.0
    sleep_low_hours: float = 6.5
    strain_high: float = 14.0


DEFAULT_THRESHOLDS = Thresholds()


def rows_window_sql(frame: str, order: Sequence[str] = DATE_ORDER) -> str:
    """Return a per-user window clause with a ROWS frame, ordered by date by default."""
    return f"OVER (PARTITION BY user_id ORDER BY {listed(order)} ROWS BETWEEN {frame})"


def date_range_window_sql(frame: str) -> str:
    """Return a per-user window clause with a RANGE frame in calendar days."""
    return f"OVER (PARTITION BY user_id ORDER BY date RANGE BETWEEN {frame})"


def clean_daily(daily: DataFrame) -> DataFrame:
    """Add missing metric columns to a daily table and replace NaN and infinite values with null."""
    padded = add_missing_columns(daily, schemas.PUBLISHED_DAILY)
    column_types = {identifier(name): dtype for name, dtype in padded.dtypes}
    return padded.selectExpr(
        *(
            f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
            for name, dtype in column_types.items()
        )
    )


def filter_trailing_days(
    daily: DataFrame,
    days_back: int | None = DAYS_BACK,
    order: Sequence[str] = DATE_ORDER,
) -> DataFrame:
    """Keep rows at most ``days_back`` days before each user's latest date, or all dated rows if it is None."""
    if days_back is None:
        return daily.filter("date IS NOT NULL")
    last_date = f"max(date) {rows_window_sql('UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING', order)}"
    with_age = daily.selectExpr("*", f"datediff({last_date}, date) AS _age")
    return with_age.filter(f"_age <= {int(days_back)}").drop("_age")


def _rolling_mean_sql(metric: str, span: int, window: str) -> str:
    count = f"count({metric}) {window}"
    return f"IF({count} >= {BASELINE_SPANS[span]}, try_divide(sum({metric}) {window}, {count}), NULL)"


def baseline_sql(
    metric: str, span: int = MEDIUM_SPAN, order: Sequence[str] = DATE_ORDER
) -> str:
    """Return SQL for a per-user rolling mean of ``span`` rows, including the current row; null if too few values."""
    return _rolling_mean_sql(
        metric, span, rows_window_sql(f"{span - 1} PRECEDING AND CURRENT ROW", order)
    )


def compute_rolling_baselines(
    daily: DataFrame, metrics: Sequence[str] = BASELINE_METRICS
) -> DataFrame:
    """Compute each day's short, medium and long baselines, and its deviation from the medium baseline."""
    mean_exprs = [
        f"{baseline_sql(metric, span)} AS {metric}_{span}d_avg"
        for metric in metrics
        for span in BASELINE_SPANS
    ]
    columns = []
    for metric in metrics:
        medium_baseline = f"{metric}_{MEDIUM_SPAN}d_avg"
        columns += [
            *(f"{metric}_{span}d_avg" for span in BASELINE_SPANS),
            f"{metric} - {medium_baseline} AS {metric}_delta_vs_{MEDIUM_SPAN}d",
            f"(try_divide({metric}, {medium_baseline}) - 1) * 100 AS {metric}_pct_vs_{MEDIUM_SPAN}d",
        ]
    return daily.selectExpr("user_id", "date", *metrics, *mean_exprs).selectExpr(
        "user_id", "date", *columns
    )


def compute_calendar_baselines(daily: DataFrame) -> DataFrame:
    """Compute baselines over calendar days rather than rows, and the ratio of 7-day to 30-day mean strain."""
    mean_exprs = [
        f"{_rolling_mean_sql(metric, span, date_range_window_sql(f'{span - 1} PRECEDING AND CURRENT ROW'))} AS {metric}_{span}d_avg"
        for metric in CALENDAR_METRICS
        for span in BASELINE_SPANS
    ]
    ratio_expr = "try_divide(cycle_strain_7d_avg, cycle_strain_30d_avg) AS load_ratio"
    return daily.selectExpr("user_id", "date", *mean_exprs).selectExpr("*", ratio_expr)


def with_flag_baselines(
    daily: DataFrame, order: Sequence[str] = DATE_ORDER
) -> DataFrame:
    """Add the ``hrv_baseline`` and ``rhr_baseline`` columns used by the fatigue conditions."""
    return daily.selectExpr(
        "*",
        f"{baseline_sql('hrv_rmssd_milli', order=order)} AS hrv_baseline",
        f"{baseline_sql('resting_hr', order=order)} AS rhr_baseline",
    )


def build_fatigue_conditions(
    hrv_drop_pct: str, rhr_rise_bpm: str, sleep_low_hours: str
) -> dict[str, str]:
    """Return the three SQL fatigue conditions, keyed by flag name. Null inputs evaluate to false."""
    return {
        "flag_low_hrv": f"(hrv_rmssd_milli < hrv_baseline * (1 - {hrv_drop_pct} / 100)) IS TRUE",
        "flag_high_rhr": f"(resting_hr > rhr_baseline + {rhr_rise_bpm}) IS TRUE",
        "flag_low_sleep": f"(sleep_asleep_hours_est < {sleep_low_hours}) IS TRUE",
    }


def flag_days(
    daily: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    order: Sequence[str] = DATE_ORDER,
) -> DataFrame:
    """Add the six flag columns. One fatigue condition sets the yellow flag; two or more also set the red flag."""
    conditions = build_fatigue_conditions(
        *map(
            double_literal,
            (
                thresholds.hrv_drop_pct,
                thresholds.rhr_rise_bpm,
                thresholds.sleep_low_hours,
            ),
        )
    )
    fatigue_count = " + ".join(f"int({condition})" for condition in conditions.values())
    return with_flag_baselines(daily, order).selectExpr(
        "*",
        *(f"{condition} AS {name}" for name, condition in conditions.items()),
        f"(cycle_strain >= {double_literal(thresholds.strain_high)}) IS TRUE AS flag_high_strain",
        f"{fatigue_count} >= 2 AS flag_fatigue_red",
        f"{fatigue_count} >= 1 AS flag_fatigue_yellow",
    )


def compute_fatigue_flags(
    daily: DataFrame,
    days_back: int | None = DAYS_BACK,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return trend metrics and flags for each day in the lookback window. Baselines exclude earlier days."""
    return flag_days(filter_trailing_days(daily, days_back), thresholds).selectExpr(
        *schemas.FLAGGED_DAY.names
    )


def get_last_n_rows(
    df: DataFrame, n: int, order: Sequence[str] = DATE_ORDER
) -> DataFrame:
    """Return each user's last ``n`` rows, ranked in ``recency`` with 1 as the latest."""
    return top_n_per_key(df, ["user_id"], order, n, "recency")


def get_recent_alerts(flagged_days: DataFrame, n: int = 20) -> DataFrame:
    """Return each user's ``n`` most recent days flagged for fatigue or high strain."""
    latest = get_last_n_rows(flagged_days.filter(IS_ALERT), n)
    return latest.selectExpr(
        "user_id", "date", "recency", *schemas.TREND_METRICS, *schemas.DAY_FLAGS
    )


def profile_coverage(daily: DataFrame, days_back: int = DAYS_BACK) -> DataFrame:
    """Return each user's report window, with counts of days present and days missing a sleep estimate."""
    return (
        filter_trailing_days(daily, days_back)
        .groupBy("user_id")
        .agg(
            *to_columns(
                f"date_sub(max(date), {int(days_back)}) AS window_start",
                "max(date) AS window_end",
                "count(*) AS day_count",
                "count_if(sleep_asleep_hours_est IS NULL) AS missing_sleep_days",
            )
        )
    )
