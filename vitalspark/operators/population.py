"""Statistics across all users. There are few, very large groups, so these use mergeable partial aggregates."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from vitalspark.functions.sql import double_literal, to_columns, listed, eval_once
from vitalspark.functions.times import parse_date, week_end_date, week_label
from vitalspark.operators.skew import (
    MAX_GROUP_ROWS,
    join_group_summary,
    exact_median,
    has_large_group,
)
from vitalspark.operators.trends import build_fatigue_conditions, with_flag_baselines
from vitalspark.schemas import TREND_METRICS

RANKED_METRICS = (
    "recovery_score",
    "resting_hr",
    "sleep_asleep_hours_est",
    "cycle_strain",
)

# Relative error is about 1 / accuracy in rank for quantile sketches, and about 2 ** (-bits / 2) for HyperLogLog.
QUANTILE_ACCURACY = 5_000
DISTINCT_SKETCH_BITS = 14

_WEEK_END_EXPR = f"{week_end_date('date')} AS week_end"
_WEEK_LABEL_EXPR = f"{week_label('week_end')} AS week"


def approx_quantiles_sql(value_expr: str, probabilities: Sequence[float]) -> str:
    """Build a SQL aggregate for multiple approximate quantiles. Each result is an input value, not interpolated."""
    return f"percentile_approx({value_expr}, array({listed(map(double_literal, probabilities))}), {QUANTILE_ACCURACY})"


def _unpivot_metrics(
    df: DataFrame, id_columns: Sequence[str], metrics: Sequence[str], value_column: str
) -> DataFrame:
    stack_args = listed(f"'{name}', {name}" for name in metrics)
    unpivoted_df = df.selectExpr(
        *id_columns, f"stack({len(metrics)}, {stack_args}) AS (metric, {value_column})"
    )
    return unpivoted_df.filter(f"{value_column} IS NOT NULL")


def sweep_thresholds(
    daily_df: DataFrame,
    hrv_drops_pct: Sequence[int] = (5, 10, 15),
    rhr_rises_bpm: Sequence[int] = (2, 3, 5),
    sleep_lows_minutes: Sequence[int] = (360, 390, 420),
) -> DataFrame:
    """Count the days and users flagged by each combination of thresholds. Baselines are computed once."""
    threshold_columns = ("hrv_drop_pct", "rhr_rise_bpm", "sleep_low_minutes")
    grid_structs = listed(
        f"struct{values}"
        for values in product(hrv_drops_pct, rhr_rises_bpm, sleep_lows_minutes)
    )
    grid_expr = f"inline(array({grid_structs})) AS ({listed(threshold_columns)})"
    conditions = build_fatigue_conditions(
        "hrv_drop_pct", "rhr_rise_bpm", "sleep_low_minutes / 60"
    )
    per_user = (
        with_flag_baselines(daily_df)
        .selectExpr("*", grid_expr)
        .selectExpr(
            "user_id",
            *threshold_columns,
            f"{' + '.join(f'int({condition})' for condition in conditions.values())} AS signs",
        )
        .groupBy("user_id", *threshold_columns)
        .agg(
            *to_columns(
                "count(*) AS day_count",
                "count_if(signs >= 1) AS yellow_days",
                "count_if(signs >= 2) AS red_days",
            )
        )
    )
    grid_df = daily_df.sparkSession.sql(f"SELECT {grid_expr}")
    total_aggs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("day_count", "yellow_days", "red_days")
    ]
    return (
        per_user.unionByName(grid_df, allowMissingColumns=True)
        .groupBy(*threshold_columns)
        .agg(*to_columns(*total_aggs, "count_if(red_days > 0) AS red_users"))
    )


def aggregate_population_weekly(
    flagged_df: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Aggregate recovery, fatigue and median per-user strain by week across all users."""
    per_user = flagged_df.groupBy(*to_columns("user_id", _WEEK_END_EXPR)).agg(
        *to_columns(
            "count(*) AS days",
            "count_if(flag_fatigue_yellow) AS yellow",
            "count_if(flag_fatigue_red) AS red",
            "sum(recovery_score) AS recovery_total",
            "count(recovery_score) AS readings",
            "coalesce(sum(cycle_strain), 0) AS strain",
        )
    )
    weekly_df = per_user.groupBy("week_end").agg(
        *to_columns(
            "count(*) AS users",
            "sum(days) AS day_count",
            "count_if(red > 0) AS red_users",
            "sum(yellow) / sum(days) AS yellow_share",
            "sum(red) / sum(days) AS red_share",
            "try_divide(sum(recovery_total), sum(readings)) AS avg_recovery",
        )
    )
    should_split = has_large_group(
        flagged_df.selectExpr(_WEEK_END_EXPR), ["week_end"], max_group_rows
    )
    medians = exact_median(
        per_user, ["week_end"], "strain", "median_user_strain", split=should_split
    )
    return weekly_df.join(medians, "week_end").selectExpr(
        _WEEK_LABEL_EXPR, "* EXCEPT (week_end)"
    )


def estimate_metric_percentiles(
    daily_df: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate weekly percentiles of the trend metrics, for use as reference ranges for individual users."""
    return (
        _unpivot_metrics(daily_df, [_WEEK_END_EXPR], TREND_METRICS, "value")
        .groupBy("week_end", "metric")
        .agg(
            *to_columns(
                "count(*) AS value_count",
                f"{approx_quantiles_sql('value', [p / 100 for p in percentiles])} AS found",
            )
        )
        .selectExpr(
            _WEEK_LABEL_EXPR,
            "metric",
            "value_count",
            *(f"found[{i}] AS p{p:02d}" for i, p in enumerate(percentiles)),
        )
    )


def estimate_user_percentile_ranks(daily_df: DataFrame) -> DataFrame:
    """Estimate the percentile rank of each user's weekly means among all users, to within one percentile.

    To avoid sorting users, a quantile sketch provides 100 cut points per week and metric. The percentile
    rank of a mean is the number of cut points less than or equal to it.
    """
    group_keys = ("week_end", "metric")
    weekly_df = daily_df.groupBy(*to_columns("user_id", _WEEK_END_EXPR)).agg(
        *to_columns(*(f"avg({name}) AS {name}" for name in RANKED_METRICS))
    )
    means = _unpivot_metrics(
        weekly_df, ["user_id", "week_end"], RANKED_METRICS, "mean_value"
    )
    probabilities = [(percentile + 0.5) / 100 for percentile in range(100)]
    cut_points = means.groupBy(*group_keys).agg(
        *to_columns(
            f"{approx_quantiles_sql('mean_value', probabilities)} AS cuts",
            "count(*) AS weight",
        )
    )
    return join_group_summary(
        means, cut_points, group_keys, spread_by=["user_id"]
    ).selectExpr(
        "user_id",
        _WEEK_LABEL_EXPR,
        "metric",
        "mean_value",
        "double(size(filter(cuts, cut -> cut <= mean_value))) AS percentile",
    )


def estimate_active_users(
    cycles: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users with a cycle in each trailing window, using one HyperLogLog sketch per date."""
    user_count_aggs = [
        f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days})) AS users_{days}d"
        for days in window_days
    ]
    return (
        cycles.selectExpr(
            "user_id", f"{eval_once(parse_date('start_at'))} AS active_on"
        )
        .filter("active_on IS NOT NULL")
        .groupBy("active_on")
        .agg(*to_columns(f"hll_sketch_agg(user_id, {DISTINCT_SKETCH_BITS}) AS sketch"))
        .selectExpr("*", f"explode(sequence(0, {max(window_days) - 1})) AS age")
        .groupBy(*to_columns("date_add(active_on, age) AS date"))
        .agg(*to_columns(*user_count_aggs, "min(age) AS days_idle"))
        .filter("days_idle = 0")
        .drop("days_idle")
    )
