"""Streaming sources that read newly arriving files from a folder or replay an existing table."""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalspark import filesystem
from vitalspark.functions.sql import listed
from vitalspark.session import configure, new_scratch_dir
from vitalspark.sources.tables import read_table


def read_feed(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files in a folder, oldest first, regardless of file age."""
    reader = configure(spark).readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def replay(df: DataFrame, batches: int = 3) -> DataFrame:
    """Replay a DataFrame's rows unchanged as a stream over several micro-batches, in no guaranteed order.

    Use this to backfill a streaming job with historical data.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_dir(spark, "replay")
    target_file_count = batches * max(1, df.rdd.getNumPartitions())
    df.write.option("maxRecordsPerFile", ceil(df.count() / target_file_count)).parquet(
        scratch_dir
    )
    written_file_count = filesystem.count(spark, f"{scratch_dir}/part-*")
    return read_feed(
        spark, scratch_dir, df.schema, max(1, ceil(written_file_count / batches))
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, batches: int = 3
) -> DataFrame:
    """Like ``replay``, for an input table. A plain Parquet folder with enough files for ``batches`` is read in place."""
    df = read_table(spark, data_dir, name)
    files = df.inputFiles()
    files_per_batch = ceil(len(files) / batches)
    is_plain_folder = all(
        path.rpartition("/")[0].endswith(f"/{name}.parquet") for path in files
    )
    if is_plain_folder and len(files) > files_per_batch * (batches - 1):
        return read_feed(
            spark, f"{data_dir}/{name}.parquet", df.schema, files_per_batch
        )
    return replay(df, batches)


def replay_in_order(
    df: DataFrame, time_column: str, batches: int = 3
) -> Iterator[DataFrame]:
    """Append a DataFrame to a stream in time slices, oldest first, and yield the same stream after each slice.

    Let the job catch up after each yield; its checkpoint tracks progress across slices. Null timestamps come first.
    """
    spark = configure(df.sparkSession)
    scratch_dir = new_scratch_dir(spark, "replay")
    micros_expr = f"unix_micros({time_column})"
    probabilities = listed(f"{index / batches}D" for index in range(batches))
    (quantiles,) = df.selectExpr(
        f"percentile_approx({micros_expr}, array({probabilities}))"
    ).first()
    boundary_conditions = [
        "true",
        *(
            f"coalesce({micros_expr} > {cutoff}, false)"
            for cutoff in (quantiles or [])[1:]
        ),
        "false",
    ]
    for after_start, after_end in pairwise(boundary_conditions):
        df.filter(f"{after_start} AND NOT {after_end}").write.mode("append").parquet(
            scratch_dir
        )
        yield spark.readStream.schema(df.schema).parquet(scratch_dir)
