"""Session configuration, the shared scratch directory, and helpers for running Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings required for correct results and skew handling.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Tuning defaults, applied unless already set on the session. Rows are expensive to process relative to
# their size, and wide projections generate methods too large for the JVM to JIT-compile.
TUNING_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Defaults for sessions created by this library.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session configured for this library. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("vitalspark").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and tuning defaults to a session, including one created externally."""
    for key, value in {
        **get_unset_settings(spark, TUNING_SETTINGS),
        **REQUIRED_SETTINGS,
    }.items():
        spark.conf.set(key, value)
    return spark


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not already set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="vitalspark-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/vitalspark/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for reuse by multiple consumers, in storage that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame,
    prefix: str,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
) -> DataFrame:
    """Materialize ``df`` as Parquet, so that consumers benefit from column and partition pruning.

    Pass ``reader`` to read the result back in a different session.
    """
    path = new_scratch_dir(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=list(partition_by))
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with too few input files to use all cores, so that expensive parsing runs in parallel."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    # Splits can outnumber a file's row groups, so use the file count when there are few splits.
    if num_splits <= 2 * cores and (len(df.inputFiles()) or num_splits) < cores:
        return df.repartition(cores, *keys)
    return df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
