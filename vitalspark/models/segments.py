"""K-means segmentation of users with similar vitals and habits."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.sql import double_literal, to_columns, listed
from vitalspark.session import materialize, run_concurrently

# Maps each user profile column to the daily metric it averages.
PROFILE_FEATURES = {
    "avg_hrv_rmssd_milli": "hrv_rmssd_milli",
    "avg_resting_hr": "resting_hr",
    "avg_sleep_hours": "sleep_asleep_hours_est",
    "avg_strain": "cycle_strain",
}


def cluster_users(
    days: DataFrame, num_segments: int = 4, restarts: int = 4
) -> DataFrame:
    """Assign each user with a complete profile to a k-means ``segment``, numbered from 1 by ascending HRV.

    Each feature is scaled by its standard deviation across users, so that none dominates the distance.
    A single run can converge to a poor local optimum, so the lowest-cost model of several restarts is used.
    """
    means = days.groupBy("user_id").agg(
        *to_columns(
            *(f"avg({metric}) AS {name}" for name, metric in PROFILE_FEATURES.items())
        )
    )
    profiles = materialize(means.dropna())
    stddev_exprs = (
        f"IF(min({name}) < max({name}), stddev_pop({name}), 0)"
        for name in PROFILE_FEATURES
    )
    stddevs = profiles.selectExpr(*stddev_exprs).first()
    scaled_features = [
        f"{name} / {double_literal(stddev)}"
        for name, stddev in zip(PROFILE_FEATURES, stddevs, strict=True)
        if stddev
    ]
    if not scaled_features:
        return profiles.selectExpr("*", "1 AS segment")

    features_df = profiles.select(
        array_to_vector(F.expr(f"array({listed(scaled_features)})")).alias("features")
    )
    fit_jobs = (
        partial(
            KMeans(k=num_segments, seed=seed, maxIter=100, tol=5e-3).fit, features_df
        )
        for seed in range(restarts)
    )
    model = min(
        run_concurrently(days.sparkSession, *fit_jobs),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    distances = [
        " + ".join(
            f"pow({feature} - {double_literal(coord)}, 2)"
            for feature, coord in zip(scaled_features, centroid, strict=True)
        )
        for centroid in sorted(map(tuple, model.clusterCenters()))
    ]
    candidates = listed(
        f"struct({distance} AS distance, {n} AS segment)"
        for n, distance in enumerate(distances, 1)
    )
    return profiles.selectExpr(
        "*", f"array_min(array({candidates})).segment AS segment"
    )
