"""Helpers for starting Structured Streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalspark.plans.workspace import Workspace
from vitalspark.session import get_unset_settings
from vitalspark.sinks.buckets import KeyedTable

_ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    stream_df: DataFrame,
    workspace: Workspace,
    job_name: str,
    process_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the job's checkpoint in the workspace.

    ``process_batch`` also receives an idempotency key for its writes, which stays the same if the batch is
    replayed after a restart. With a trigger ``interval`` such as ``"5 minutes"`` the query keeps running;
    without one it stops after processing all available data.
    """
    spark = workspace.spark

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        process_batch(batch_df, f"{query_id}.{batch_id}")

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", workspace.path(f"checkpoints/{job_name}"))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    # There is no watermark, so state never expires and must be stored off-heap. The number of state
    # partitions is fixed when the query first starts, and they are not coalesced as in a batch job.
    state_settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    with _temporary_default_settings(spark, state_settings):
        return writer.start()


def start_aggregate(
    aggregate_df: DataFrame,
    workspace: Workspace,
    job_name: str,
    table: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Materialize a streaming aggregation in a table by upserting the groups updated in each micro-batch."""
    # A replayed batch must be written again, because Spark only rebuilds its state when the rows are consumed.
    return start(
        aggregate_df,
        workspace,
        job_name,
        lambda updates_df, _: table.upsert(updates_df),
        interval,
    )


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session. A streaming query copies them at startup."""
    applied_settings = get_unset_settings(spark, settings)
    for key, value in applied_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied_settings:
            spark.conf.unset(key)
