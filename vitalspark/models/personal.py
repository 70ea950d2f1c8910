"""Lightweight per-user models, fitted for all users in a single aggregation."""

from pyspark.sql import DataFrame

from vitalspark.functions.sql import double_literal, to_columns, let
from vitalspark.operators.trends import date_range_window_sql

# Features whose squared correlation exceeds this are treated as collinear.
_COLLINEARITY_THRESHOLD = 0.999999

# Prevents floating-point error from removing a value that lies exactly on the outlier threshold.
_TOLERANCE_FACTOR = 1 + 1e-12


def _array_mean_sql(values: str) -> str:
    return f"aggregate({values}, 0D, (total, x) -> total + x) / size({values})"


def _array_stddev_sql(values: str, mean: str) -> str:
    return f"sqrt(aggregate({values}, 0D, (total, x) -> total + (x - {mean}) * (x - {mean})) / size({values}))"


def compute_robust_baselines(days: DataFrame, max_deviations: float = 3.0) -> DataFrame:
    """Compute each user's baseline HRV by iterative sigma clipping, repeated until no outliers remain.

    A user has at most one value per day, so the values fit in one array and iterating needs no further shuffle.
    """
    threshold = f"{double_literal(max_deviations * _TOLERANCE_FACTOR)} * {_array_stddev_sql('state.kept', 'mean')}"
    inliers = let(
        "mean",
        _array_mean_sql("state.kept"),
        let("reach", threshold, "filter(state.kept, x -> abs(x - mean) <= reach)"),
    )
    converged = "size(inliers) = size(state.kept)"
    next_state = f"struct(inliers AS kept, state.passes + int(NOT {converged}) AS passes, {converged} AS settled)"
    step = let("inliers", inliers, next_state)
    # Every iteration but the last removes a value, so one iteration per value guarantees convergence.
    initial_state = "struct(readings AS kept, 0 AS passes, false AS settled)"
    final_state = f"aggregate(readings, {initial_state}, (state, unused) -> IF(state.settled, state, {step}))"
    return (
        days.filter("hrv_rmssd_milli IS NOT NULL")
        .groupBy("user_id")
        .agg(*to_columns("sort_array(collect_list(hrv_rmssd_milli)) AS readings"))
        .selectExpr(
            "user_id", "size(readings) AS total", f"inline(array({final_state}))"
        )
        .selectExpr("*", f"{_array_mean_sql('kept')} AS hrv_mean")
        .selectExpr(
            "user_id",
            "hrv_mean",
            f"IF(array_min(kept) = array_max(kept), 0, {_array_stddev_sql('kept', 'hrv_mean')}) AS hrv_sd",
            "bigint(size(kept)) AS kept",
            "bigint(total - size(kept)) AS removed",
            "passes AS rounds",
        )
    )


def fit_strain_response(days: DataFrame, min_examples: int = 10) -> DataFrame:
    """Fit a per-user least-squares regression of recovery on the previous day's strain and night's sleep.

    The fit is null if either feature is constant or the two are collinear.
    """
    examples = days.selectExpr(
        "user_id",
        f"max(cycle_strain) {date_range_window_sql('1 PRECEDING AND 1 PRECEDING')} AS strain",
        "sleep_asleep_hours_est AS sleep",
        "recovery_score AS recovery",
    ).dropna()
    moments = examples.groupBy("user_id").agg(
        *to_columns(
            "count(*) AS examples",
            "min(strain) < max(strain) AND min(sleep) < max(sleep) AS inputs_vary",
            *(
                f"avg({name}) AS mean_{name}"
                for name in ("strain", "sleep", "recovery")
            ),
            *(
                f"var_pop({name}) AS var_{name}"
                for name in ("strain", "sleep", "recovery")
            ),
            "covar_pop(strain, sleep) AS strain_sleep",
            "covar_pop(strain, recovery) AS strain_recovery",
            "covar_pop(sleep, recovery) AS sleep_recovery",
        )
    )
    is_solvable = f"inputs_vary AND pow(strain_sleep, 2) <= {double_literal(_COLLINEARITY_THRESHOLD)} * var_strain * var_sleep"
    residual_variance = (
        "var_recovery - strain_coef * strain_recovery - sleep_coef * sleep_recovery"
    )
    return (
        moments.filter(f"examples >= {int(min_examples)}")
        .selectExpr(
            "*",
            f"IF({is_solvable}, var_strain * var_sleep - pow(strain_sleep, 2), NULL) AS determinant",
        )
        .selectExpr(
            "*",
            "try_divide(strain_recovery * var_sleep - sleep_recovery * strain_sleep, determinant) AS strain_coef",
            "try_divide(sleep_recovery * var_strain - strain_recovery * strain_sleep, determinant) AS sleep_coef",
        )
        .selectExpr(
            "user_id",
            "examples",
            "mean_recovery - strain_coef * mean_strain - sleep_coef * mean_sleep AS intercept",
            "strain_coef",
            "sleep_coef",
            f"sqrt(IF({residual_variance} < 0, 0, {residual_variance})) AS rmse",
        )
    )
