"""Imputation of missing nightly metrics, so that a data gap is not mistaken for a day without fatigue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.sql import double_literal, to_columns, listed
from vitalspark.session import materialize

NIGHT_METRICS = (
    "recovery_score",
    "hrv_rmssd_milli",
    "resting_hr",
    "sleep_asleep_hours_est",
    "resp_rate",
)

# Peers are bucketed by average heart rate, which is available even for users with no nightly data.
# Clamping gives at most 33 bands, including one for a null heart rate.
_PEER_BAND = "IF(usual_hr IS NULL, 0, floor(least(greatest(usual_hr, 36), 129) / 3))"

# Prior weight of the peer mean: the user's own mean has equal weight at this many observations.
_PEER_WEIGHT = 1

# Offsets of the neighbouring rows used to impute a day. Their weight halves with each day of distance.
_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)

_USER_WINDOW = "OVER (PARTITION BY user_id)"


def impute_vitals(days: DataFrame, metrics: Sequence[str] = NIGHT_METRICS) -> DataFrame:
    """Impute missing ``metrics`` in ``days`` and add a ``<metric>_imputed`` flag for each.

    An estimate is the user's baseline plus a fraction of the neighbouring days' deviation from it. The baseline
    is shrunk towards the peer mean for users with few or no observations. The fraction is fitted per metric
    by regressing observed values on their neighbours, so it is near 0 when autocorrelation is weak.
    Observed values never change, and a metric that is null for all users stays null.
    """
    days_with_stats = materialize(_add_user_stats(days, metrics))
    peer_stats = F.broadcast(_compute_peer_stats(days_with_stats, metrics))
    columns = {name: name for name in days.columns}
    for name in metrics:
        pooled_sum = (
            f"coalesce(mean_{name} * count_{name}, 0) + peer_{name} * {_PEER_WEIGHT}"
        )
        baseline = f"({pooled_sum}) / (count_{name} + {_PEER_WEIGHT})"
        estimate = (
            f"{baseline} + coalesce(share_{name} * (near_{name} - {baseline}), 0)"
        )
        columns[name] = f"coalesce({name}, {estimate})"
        columns[f"{name}_imputed"] = f"{name} IS NULL AND peer_{name} IS NOT NULL"
    return days_with_stats.join(peer_stats, "band").selectExpr(
        *(f"{value} AS {name}" for name, value in columns.items())
    )


def _add_user_stats(days: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add the peer band and, per metric, the user's count and mean and the weighted mean of neighbouring days."""
    neighbours = [
        f"lead(struct(date, {listed(metrics)}), {offset}) OVER (PARTITION BY user_id ORDER BY date) AS near{i}"
        for i, offset in enumerate(_NEIGHBOUR_OFFSETS)
    ]
    weights = [
        f"pow(0.5D, abs(datediff(near{i}.date, date))) AS weight{i}"
        for i in range(len(neighbours))
    ]
    user_stats = [f"avg(cycle_avg_hr) {_USER_WINDOW} AS usual_hr"]
    columns = [f"{_PEER_BAND} AS band"]
    for name in metrics:
        weighted_sum = " + ".join(
            f"coalesce(near{i}.{name} * weight{i}, 0)" for i in range(len(neighbours))
        )
        total_weight = " + ".join(
            f"IF(near{i}.{name} IS NULL, 0, weight{i})" for i in range(len(neighbours))
        )
        user_stats += [
            f"count({name}) {_USER_WINDOW} AS count_{name}",
            f"avg({name}) {_USER_WINDOW} AS mean_{name}",
        ]
        columns += [
            f"count_{name}",
            f"mean_{name}",
            f"try_divide({weighted_sum}, {total_weight}) AS near_{name}",
        ]
    return (
        days.selectExpr("*", *neighbours, *user_stats)
        .selectExpr("*", *weights)
        .selectExpr(*days.columns, *columns)
    )


def _compute_peer_stats(
    days_with_stats: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return one row per band with each metric's mean (falling back to the global mean) and global regression slope."""
    aggregations = []
    for name in metrics:
        slope = f"regr_slope({name} - mean_{name}, near_{name} - mean_{name})"
        aggregations += [
            f"avg({name}) AS peer_{name}",
            f"least(greatest({slope}, 0), 1) AS share_{name}",
        ]
    global_stats = days_with_stats.selectExpr(*aggregations).first()
    global_literals = {
        name: double_literal(value) for name, value in global_stats.asDict().items()
    }
    return days_with_stats.groupBy("band").agg(
        *to_columns(
            *(
                f"coalesce(avg({name}), {global_literals[f'peer_{name}']}) AS peer_{name}"
                for name in metrics
            ),
            *(
                f"{global_literals[f'share_{name}']} AS share_{name}"
                for name in metrics
            ),
        )
    )
