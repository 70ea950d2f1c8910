"""Multivariate anomaly detection on nightly vitals, for outliers that no single metric reveals."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from vitalspark.functions.sql import double_literal
from vitalspark.session import materialize

VITALS = ("hrv_rmssd_milli", "resting_hr", "resp_rate", "skin_temp_c")

# The 99th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 13.28

# A correlation matrix with an eigenvalue below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-10


def detect_vitals_anomalies(days: DataFrame, min_days: int = 10) -> DataFrame:
    """Score each day with complete vitals by its squared Mahalanobis distance from the user's mean.

    Vitals are standardised per user, while their correlation matrix is estimated across all users.
    """
    user_window = "OVER (PARTITION BY user_id)"
    has_variance = " AND ".join(
        f"min({name}) {user_window} < max({name}) {user_window}" for name in VITALS
    )
    z_scores = [
        f"try_divide({name} - avg({name}) {user_window}, stddev_pop({name}) {user_window}) AS {name}"
        for name in VITALS
    ]
    standardised = materialize(
        days.dropna(subset=list(VITALS))
        .selectExpr(
            "user_id",
            "date",
            f"count(*) {user_window} >= {int(min_days)} AND {has_variance} AS usable",
            *z_scores,
        )
        .filter("usable")
    )
    products = [f"{left} * {right}" for left, right in product(VITALS, repeat=2)]
    means = standardised.selectExpr(
        *(f"coalesce(avg({term}), 0)" for term in products)
    ).first()
    correlations = np.reshape(means, (len(VITALS), len(VITALS)))
    score = "double(NULL)"
    if np.linalg.eigvalsh(correlations)[0] > _SINGULARITY_TOLERANCE:
        weights = np.linalg.inv(correlations).flat
        score = " + ".join(
            f"{double_literal(weight)} * {term}"
            for weight, term in zip(weights, products, strict=True)
        )
    scored = standardised.selectExpr("user_id", "date", f"{score} AS score")
    return scored.selectExpr(
        "*", f"(score > {double_literal(ANOMALY_THRESHOLD)}) IS TRUE AS unusual"
    )
