"""Tests that sketch-based distinct counts and quantiles are within tolerance of the exact values."""

import pytest
from tests.brute_force import trends as slow_trends
from tests.brute_force.basics import day, groups, drop_nulls, mean
from tests.helpers import rows
from tests.hostile_tables import read_tables
from vitalspark.queries import trends


@pytest.fixture(scope="module", params=["hostile", "sf0.1"])
def data_dir(request, data_root, hostile_dir):
    return hostile_dir if request.param == "hostile" else f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def tables(data_dir):
    return read_tables(data_dir)


def assert_is_quantile(value, population, quantile, tolerance):
    assert (
        sum(x < value - 1e-9 for x in population) / len(population)
        <= quantile + tolerance
    )
    assert (
        sum(x <= value + 1e-9 for x in population) / len(population)
        >= quantile - tolerance
    )


def test_metric_percentiles_within_tolerance(spark, data_dir, tables):
    weeks = groups(slow_trends.add_week_label(slow_trends.history(tables)), "week")
    exact = {
        (week, m): drop_nulls(row[m] for row in days)
        for week, days in weeks.items()
        for m in slow_trends.TREND_METRICS
    }
    actual = rows(trends.metric_percentiles(spark, data_dir))
    assert len(actual) == sum(map(bool, exact.values()))
    for row in actual:
        population = exact[row["week"], row["metric"]]
        assert row["value_count"] == len(population)
        for percentile in (5, 25, 50, 75, 95):
            assert row[f"p{percentile:02d}"] in population
            assert_is_quantile(
                row[f"p{percentile:02d}"], population, percentile / 100, 0.01
            )


def test_user_percentile_ranks_within_tolerance(spark, data_dir, tables):
    user_weeks = groups(
        slow_trends.add_week_label(slow_trends.history(tables)), "user_id", "week"
    )
    metrics = set(slow_trends.TREND_METRICS) - {"hrv_rmssd_milli"}
    exact = {
        (*key, m): mean(row[m] for row in days)
        for key, days in user_weeks.items()
        for m in metrics
    }
    actual = rows(trends.wearer_percentile_ranks(spark, data_dir), "mean_value")
    assert len(actual) == len(drop_nulls(exact.values()))
    for ranked in groups(actual, "week", "metric").values():
        population = [row["mean_value"] for row in ranked]
        assert [row["percentile"] for row in ranked] == sorted(
            row["percentile"] for row in ranked
        )
        assert population == pytest.approx(
            [exact[row["user_id"], row["week"], row["metric"]] for row in ranked]
        )
        for row in ranked:
            assert_is_quantile(
                row["mean_value"], population, row["percentile"] / 100, 0.01
            )


def test_active_user_counts_within_tolerance(spark, data_dir, tables):
    active_user_days = {
        (day(row["start_at"]), row["user_id"])
        for row in tables["cycles"]
        if day(row["start_at"])
    }
    actual = rows(trends.active_wearers(spark, data_dir), "date")
    assert [row["date"] for row in actual] == sorted(
        {date for date, _ in active_user_days}
    )
    for row in actual:
        for window_days in (1, 7, 30):
            users = {
                user_id
                for date, user_id in active_user_days
                if 0 <= (row["date"] - date).days < window_days
            }
            assert row[f"users_{window_days}d"] == pytest.approx(
                len(users), rel=0.05, abs=2
            )
