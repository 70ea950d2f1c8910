"""Tests for the shared directory and concurrent Spark actions."""

from types import SimpleNamespace

import pytest

from vitalspark.session import (
    materialize,
    run_concurrently,
    new_scratch_dir,
    get_shared_dir,
)


def make_stub_session(master: str, settings: dict) -> SimpleNamespace:
    """Return a stub SparkSession with no checkpoint directory set."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first = new_scratch_dir(spark, "test")
    second = new_scratch_dir(spark, "test")
    assert first != second
    assert first.startswith(get_shared_dir(spark))


def test_materialized_rows_are_not_recomputed(spark):
    timestamp_df = materialize(
        spark.range(1).selectExpr("unix_micros(current_timestamp())")
    )
    assert timestamp_df.first() == timestamp_df.first()


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
