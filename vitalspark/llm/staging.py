"""Session configuration, staging of intermediate tables in shared storage, and size-checked broadcast joins."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark import session

# Maximum row count for broadcasting a narrow table.
MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and cap the size of Arrow batches sent to Python, unless the session already sets it."""
    for key, value in session.get_unset_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
    ).items():
        spark.conf.set(key, value)
    return session.configure(spark)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet, which survives executor loss and lets each reader prune its scan.

    The upstream shuffle files are no longer needed after the write, so Spark is told to clean them up immediately.
    """
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return session.stage(df, purpose)


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow staged table if it has at most ``MAX_BROADCAST_ROWS`` rows.

    Otherwise the join shuffles both sides, and adaptive query execution splits skewed partitions.
    """
    return (
        F.broadcast(staged_df) if staged_df.count() <= MAX_BROADCAST_ROWS else staged_df
    )


def exclude_doc_ids(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded_df`` on ``doc_id``, keeping all columns. Rows with a null id are always kept."""
    excluded_ids = broadcast_if_small(stage(excluded_df.select("doc_id"), "dropped"))
    return documents.join(
        excluded_ids, documents["doc_id"] == excluded_ids["doc_id"], "anti"
    )


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
