"""Tests that models outperform simple baselines on held-out data and handle insufficient data."""

from datetime import date

import numpy as np
import pytest

from tests.brute_force import daily as slow_daily
from tests.brute_force import trends as slow_trends
from tests.brute_force.basics import DAY, parse_timestamp
from tests.helpers import make_df, rows, values
from tests.hostile_tables import read_tables
from vitalspark.models import anomalies, forecast, imputation, personal, segments
from vitalspark.queries import models
from vitalspark.schemas import PUBLISHED_DAILY, TREND_METRICS
from vitalspark.sources.tables import read_daily_history

CUTOFF_DATE = date(2025, 3, 1)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def make_daily_df(spark, **series):
    """Build a DataFrame of consecutive days for one user from a list of values per metric."""
    daily_rows = [
        dict(zip(series, day_values, strict=True))
        for day_values in zip(*series.values(), strict=True)
    ]
    return make_df(
        spark,
        PUBLISHED_DAILY,
        [
            {"user_id": 1, "date": CUTOFF_DATE + n * DAY, **row}
            for n, row in enumerate(daily_rows)
        ],
    )


def test_recovery_forecast_beats_previous_day_and_constant_baselines(spark, large_dir):
    result = models.recovery_forecast(spark, large_dir).toArrow().to_pandas()
    assert result.predicted.between(0, 100).all()
    assert rmse(result.predicted - result.actual) < 0.9 * min(
        rmse(result.previous - result.actual), result.actual.std()
    )


def test_red_day_risk_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    result = models.red_day_risk(spark, large_dir).toArrow().to_pandas()
    red_count = result.is_red.sum()
    area_under_curve = (
        result.risk.rank()[result.is_red].mean() - (red_count + 1) / 2
    ) / (len(result) - red_count)
    assert area_under_curve > 0.7
    assert result.risk.mean() == pytest.approx(result.is_red.mean(), abs=0.01)


def test_predicts_every_day_with_previous_day_data(spark, hostile_dir):
    flagged_rows = slow_trends.add_fatigue_flags(
        slow_trends.history(read_tables(hostile_dir)), cut=False
    )
    rows_by_key = {(row["user_id"], row["date"]): row for row in flagged_rows}
    pairs = {
        key: (rows_by_key.get((key[0], key[1] - DAY)), row)
        for key, row in rows_by_key.items()
        if key[1] >= CUTOFF_DATE
    }
    pairs = {key: pair for key, pair in pairs.items() if pair[0]}
    scores = [
        (*key, previous["recovery_score"], row["recovery_score"])
        for key, (previous, row) in pairs.items()
    ]

    risk_df = models.red_day_risk(spark, hostile_dir).where("risk BETWEEN 0 AND 1")
    expected = sorted(
        (*key, row["flag_fatigue_red"]) for key, (_, row) in pairs.items()
    )
    assert values(risk_df, "user_id", "date", "is_red") == expected
    forecast_df = models.recovery_forecast(spark, hostile_dir).where(
        "predicted BETWEEN 0 AND 100"
    )
    assert values(forecast_df, "user_id", "date", "previous", "actual") == sorted(
        s for s in scores if None not in s
    )


@pytest.mark.parametrize(
    ("predict", "column"),
    [(forecast.forecast_recovery, "predicted"), (forecast.red_day_risk, "risk")],
)
def test_predictions_do_not_leak_same_day_or_future_data(
    spark, data_root, predict, column
):
    daily_df = read_daily_history(spark, f"{data_root}/sf0.01")
    halved_exprs = (
        f"IF(date >= '{CUTOFF_DATE}', {name} / 2, {name}) AS {name}"
        for name in TREND_METRICS
    )
    original, altered = (
        values(predict(source_df, CUTOFF_DATE).where(f"date = '{CUTOFF_DATE}'"), column)
        for source_df in (
            daily_df,
            daily_df.selectExpr("user_id", "date", *halved_exprs),
        )
    )
    assert original
    assert altered == pytest.approx(original)


def test_forecast_is_constant_without_training_data(spark):
    assert values(
        forecast.forecast_recovery(
            make_daily_df(spark, recovery_score=[10, 90]), CUTOFF_DATE
        ),
        "predicted",
    ) == [50]


def test_nap_classifier_has_high_recall_for_both_classes(spark, large_dir):
    predictions = values(
        models.nap_classifier(spark, large_dir), "nap", "predicted_nap"
    )
    for label in (True, False):
        assert (
            np.mean(
                [predicted == label for nap, predicted in predictions if nap is label]
            )
            > 0.93
        )


def test_classifies_every_sleep_outside_training_set(spark, hostile_dir):
    sleeps = slow_daily.of(
        slow_daily.current(slow_daily.get_landed_records(read_tables(hostile_dir))),
        "sleep",
    )
    valid_sleeps = [
        sleep
        for sleep in sleeps
        if parse_timestamp(sleep["start"]) and parse_timestamp(sleep["end"])
    ]
    expected = [
        s["seq"]
        for s in valid_sleeps
        if s["nap"] is None
        or parse_timestamp(s["start"]) >= parse_timestamp("2025-09-22")
    ]
    result_df = models.nap_classifier(spark, hostile_dir, learn_before="2025-09-22")
    assert values(result_df.where("predicted_nap IS NOT NULL"), "seq") == sorted(
        expected
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_clusters_have_lower_inertia_than_resting_hr_quartiles(spark, data_root, size):
    result = models.wearer_segments(spark, f"{data_root}/{size}").toArrow().to_pandas()
    result = result.sort_values(["avg_resting_hr", "user_id"])
    points = result[list(segments.PROFILE_FEATURES)].to_numpy()
    points = points / points.std(axis=0)
    clusters = [points[result.segment == segment_id] for segment_id in (1, 2, 3, 4)]

    def compute_inertia(groups):
        return sum(np.square(group - group.mean(axis=0)).sum() for group in groups)

    nearest_segment = (
        np.argmin(
            [
                np.square(points - cluster.mean(axis=0)).sum(axis=1)
                for cluster in clusters
            ],
            axis=0,
        )
        + 1
    )
    assert np.mean(nearest_segment == result.segment) >= 0.98
    assert compute_inertia(clusters) <= 0.8 * compute_inertia(np.array_split(points, 4))


def test_single_user_forms_one_segment(spark):
    daily_df = make_daily_df(
        spark, **{metric: [50] for metric in segments.PROFILE_FEATURES.values()}
    )
    assert values(segments.cluster_users(daily_df), "segment") == [1]


def test_baselines_remove_outliers_iteratively_and_keep_boundary_values(spark):
    [baseline] = rows(
        personal.compute_robust_baselines(
            make_daily_df(spark, hrv_rmssd_milli=[50.1] * 20 + [200, 5000])
        )
    )
    assert baseline == pytest.approx(
        dict(user_id=1, hrv_mean=50.1, hrv_sd=0, kept=20, removed=2, rounds=2)
    )
    assert values(
        personal.compute_robust_baselines(
            make_daily_df(spark, hrv_rmssd_milli=[0] * 9 + [47.3])
        ),
        "removed",
    ) == [0]


def test_collinear_features_yield_null_fit(spark):
    linear_series = list(range(12))
    daily_df = make_daily_df(
        spark,
        cycle_strain=linear_series,
        sleep_asleep_hours_est=linear_series,
        recovery_score=linear_series,
    )
    assert values(
        personal.fit_strain_response(daily_df), "examples", "intercept", "rmse"
    ) == [(11, None, None)]


def test_collinear_vitals_yield_null_anomaly_score(spark):
    daily_df = make_daily_df(
        spark, **{name: [n * 0.1 for n in range(10)] for name in anomalies.VITALS}
    )
    assert (
        values(anomalies.detect_vitals_anomalies(daily_df), "score", "unusual")
        == [(None, False)] * 10
    )


def test_imputation_beats_mean_baselines_on_masked_values(spark, large_dir):
    daily_df = read_daily_history(spark, large_dir)
    mask_condition = (
        "pmod(xxhash64(user_id, date), 10) = 0 OR pmod(xxhash64(user_id), 10) = 0"
    )
    metrics = ["resting_hr", "recovery_score"]
    masked_df = daily_df.selectExpr(
        "user_id",
        "date",
        "cycle_avg_hr",
        *(f"{name} AS true_{name}" for name in metrics),
        *(f"IF({mask_condition}, NULL, {name}) AS {name}" for name in metrics),
    )
    result = imputation.impute_vitals(masked_df, metrics).toArrow().to_pandas()
    assert len(result) == daily_df.count()
    for name in metrics:
        true_values = result[f"true_{name}"]
        is_imputed = result[f"{name}_imputed"]
        assert result[name].notna().all()
        assert (result[name] == true_values)[~is_imputed].all()
        user_mean = (
            true_values.mask(is_imputed).groupby(result.user_id).transform("mean")
        )
        eval_mask = is_imputed & true_values.notna() & user_mean.notna()
        assert rmse((result[name] - true_values)[eval_mask]) < 0.97 * rmse(
            (user_mean - true_values)[eval_mask]
        )

    fully_imputed = result[
        result.groupby("user_id").resting_hr_imputed.transform("all")
    ].dropna()
    assert (
        rmse(fully_imputed.resting_hr - fully_imputed.true_resting_hr)
        < 0.7 * fully_imputed.true_resting_hr.std()
    )


def test_all_null_metric_is_not_imputed(spark):
    imputed_df = imputation.impute_vitals(
        make_daily_df(spark, resting_hr=[50, None, 60])
    )
    assert values(imputed_df, "resting_hr", "resting_hr_imputed") == [
        (50, False),
        (55, True),
        (60, False),
    ]
    assert values(imputed_df, "resp_rate", "resp_rate_imputed") == [(None, False)] * 3
