"""Next-day forecasts from each user's history.

A single global model covers all users. Its features are relative to the user's historical baseline, so it
adapts to each user without per-user training, and a missing value is treated as zero deviation.
"""

from pyspark.sql import DataFrame

from vitalspark.functions.times import TimeLike, timestamp_literal
from vitalspark.models import linear
from vitalspark.operators.trends import flag_days, rows_window_sql
from vitalspark.schemas import TREND_METRICS
from vitalspark.session import materialize

_CUMULATIVE_WINDOW = rows_window_sql("UNBOUNDED PRECEDING AND CURRENT ROW")


def _clip_sql(value: str, limit: float) -> str:
    return f"coalesce(sign({value}) * least(abs({value}), {limit}), 0D)"


def _clipped_deviation_sql(metric: str, limit: float) -> str:
    return _clip_sql(f"{metric} - usual_{metric}", limit)


# Deviations are clipped to limit the effect of sensor spikes on training and prediction.
_FEATURES = {
    "recovery_level": _clip_sql("usual_recovery_score - 60", 60),
    "sleep_level": _clip_sql("usual_sleep_asleep_hours_est - 7", 4),
    "recovery_shift": _clipped_deviation_sql("recovery_score", 100),
    "hrv_shift": _clip_sql(
        "try_divide(hrv_rmssd_milli, usual_hrv_rmssd_milli) - 1", 0.5
    ),
    "resting_hr_shift": _clipped_deviation_sql("resting_hr", 20),
    "sleep_shift": _clipped_deviation_sql("sleep_asleep_hours_est", 5),
    "strain_shift": _clipped_deviation_sql("cycle_strain", 21),
    "no_night_data": "double(usual_resting_hr IS NULL)",
    "before_weekend": "double(weekday(date) IN (4, 5))",
}


def _build_examples(days: DataFrame, target: str) -> DataFrame:
    """Build one example per day whose previous day is present, with its ``target`` and features from earlier days only."""
    baselines = [
        f"avg({metric}) {_CUMULATIVE_WINDOW} AS usual_{metric}"
        for metric in TREND_METRICS
    ]
    next_row = f"lead(struct(date, {target} AS target)) OVER (PARTITION BY user_id ORDER BY date) AS next"
    return (
        days.selectExpr("*", *baselines, next_row)
        .filter("datediff(next.date, date) = 1")
        .selectExpr(
            "user_id",
            *(f"{expression} AS {name}" for name, expression in _FEATURES.items()),
            "recovery_score AS previous",
            "next.date",
            "next.target",
        )
    )


def forecast_recovery(days: DataFrame, predict_from: TimeLike) -> DataFrame:
    """Train on the days before ``predict_from`` and predict the recovery score for each remaining day."""
    examples = materialize(
        _build_examples(days, "recovery_score").filter(
            "previous IS NOT NULL AND target IS NOT NULL"
        )
    )
    is_training = f"date < date({timestamp_literal(predict_from)})"
    score = linear.fit(
        examples.filter(is_training),
        "target",
        list(_FEATURES),
        logistic=False,
        fallback=50,
    ).prediction
    return examples.filter(f"NOT {is_training}").selectExpr(
        "user_id",
        "date",
        "previous",
        "target AS actual",
        f"greatest(0, least({score}, 100)) AS predicted",
    )


def red_day_risk(days: DataFrame, predict_from: TimeLike) -> DataFrame:
    """Train on the days before ``predict_from`` and predict the probability that each remaining day is flagged red."""
    examples = materialize(_build_examples(flag_days(days), "flag_fatigue_red"))
    is_training = f"date < date({timestamp_literal(predict_from)})"
    risk = linear.fit(
        examples.filter(is_training),
        "target",
        list(_FEATURES),
        logistic=True,
        fallback=0,
    ).prediction
    return examples.filter(f"NOT {is_training}").selectExpr(
        "user_id", "date", "target AS is_red", f"{risk} AS risk"
    )
