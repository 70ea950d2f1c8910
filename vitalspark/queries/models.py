"""Queries that apply statistical and machine learning models to user data."""

from pyspark.sql import DataFrame, SparkSession

from vitalspark.models import anomalies, forecast, imputation, naps, personal, segments
from vitalspark.operators.trends import flag_days
from vitalspark.sources.tables import read_daily_history, read_records


def robust_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's baseline HRV, excluding sensor spikes."""
    return personal.compute_robust_baselines(read_daily_history(spark, data_dir))


def personal_strain_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of the previous day's strain and the previous night's sleep on each user's recovery."""
    return personal.fit_strain_response(read_daily_history(spark, data_dir))


def wearer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments."""
    return segments.cluster_users(read_daily_history(spark, data_dir))


def recovery_forecast(
    spark: SparkSession, data_dir: str, predict_from: str = "2025-03-01"
) -> DataFrame:
    """Predict next-day recovery scores with a model trained on earlier days."""
    return forecast.forecast_recovery(read_daily_history(spark, data_dir), predict_from)


def red_day_risk(
    spark: SparkSession, data_dir: str, predict_from: str = "2025-03-01"
) -> DataFrame:
    """Predict the risk that the next day is a red day with a model trained on earlier days."""
    return forecast.red_day_risk(read_daily_history(spark, data_dir), predict_from)


def nap_classifier(
    spark: SparkSession, data_dir: str, learn_before: str = "2025-09-01"
) -> DataFrame:
    """Classify each sleep outside the training set as a nap or a main sleep."""
    return naps.classify_naps(read_records(spark, data_dir, "sleep"), learn_before)


def vitals_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each night's vitals."""
    return anomalies.detect_vitals_anomalies(read_daily_history(spark, data_dir))


def impute_missing_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing nightly metrics and return each day with its imputation indicators and resulting fatigue flags."""
    indicator_columns = (f"{name}_imputed" for name in imputation.NIGHT_METRICS)
    input_columns = (
        "user_id",
        "date",
        *imputation.NIGHT_METRICS,
        "cycle_avg_hr",
        "cycle_strain",
    )
    return flag_days(
        imputation.impute_vitals(
            read_daily_history(spark, data_dir).select(*input_columns)
        )
    ).select(
        "user_id",
        "date",
        *imputation.NIGHT_METRICS,
        *indicator_columns,
        "flag_fatigue_yellow",
        "flag_fatigue_red",
    )
