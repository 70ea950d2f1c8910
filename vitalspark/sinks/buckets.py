"""Tables hash-partitioned by user, so that an operation on a few users reads and rewrites only their buckets."""

from collections import Counter
from collections.abc import Collection, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalspark import filesystem, schemas
from vitalspark.functions.sql import string_list
from vitalspark.operators.ranking import top_per_key
from vitalspark.sinks.table import Table, parse_partition_value


class BucketedTable(Table):
    """A table hash-partitioned on ``bucket_by``, with partition names such as ``bucket=3of8``.

    The bucket count is fixed when the table is first populated: ``buckets``, or one per core by default. With
    ``sort_by``, a write produces one sorted file per bucket; otherwise Spark splits large buckets across tasks.
    Buckets are compacted after ``compact_after`` appends, a few buckets at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        bucket_by: str = "bigint(user_id)",
        buckets: int | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        compact_after: int = 24,
        **table_options,
    ):
        super().__init__(
            spark, path, schema, partition_by=["bucket", *partition_by], **table_options
        )
        self.bucket_by = bucket_by
        self.initial_buckets = buckets or spark.sparkContext.defaultParallelism
        self.sort_by = sort_by
        self.compact_after = compact_after

    def bucket_count(self) -> int:
        """Return the number of buckets."""
        folders = self.version().folders
        return (
            int(parse_partition_value(folders[0], "bucket").partition("of")[2])
            if folders
            else self.initial_buckets
        )

    def buckets_of(self, df: DataFrame) -> set[str]:
        """Return the buckets that the rows of ``df`` hash to."""
        return {
            bucket for (bucket,) in df.selectExpr(self._bucket()).distinct().collect()
        }

    def scan(self, buckets: Collection[str] | None = None) -> DataFrame:
        """Read ``buckets`` (default: all) with the ``commit`` column. Other buckets are pruned before file listing."""
        if buckets is None:
            return self.load(self.folders())
        folders = [
            folder
            for folder in self.folders()
            if parse_partition_value(folder, "bucket") in buckets
        ]
        return self.load(folders, condition=f"bucket IN ({string_list(buckets)})")

    def replace_buckets(self, df: DataFrame, buckets: Collection[str]) -> DataFrame:
        """Overwrite only the given buckets with ``df``. Every row of ``df`` must hash to one of them."""
        return self._write(
            df,
            None,
            stays=lambda folder: parse_partition_value(folder, "bucket") not in buckets,
        )

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` and return the appended rows, read back from storage."""
        write_counts = Counter(
            parse_partition_value(folder, "bucket") for folder in self.version().folders
        )
        candidates = write_counts.most_common(
            ceil(len(write_counts) / self.compact_after)
        )
        buckets_to_compact = {
            bucket for bucket, count in candidates if count > self.compact_after
        }
        # Skip compaction on a retried write: the job may still need the rows that the write superseded.
        if buckets_to_compact and (label is None or self.written(label) is None):
            self.replace_buckets(
                self._current(self.scan(buckets_to_compact)), buckets_to_compact
            )
        return super().append(df, label)

    def _current(self, df: DataFrame) -> DataFrame:
        return df.drop("commit")

    def _bucket(self) -> str:
        num_buckets = self.bucket_count()
        return f"pmod(xxhash64({self.bucket_by}), {num_buckets}) || 'of{num_buckets}' AS bucket"

    def _save(self, df: DataFrame, folder: str) -> list[str]:
        df = df.selectExpr("*", self._bucket())
        if self.sort_by:
            df = df.repartition("bucket").sortWithinPartitions("bucket", *self.sort_by)
        else:
            df = df.hint("rebalance", *self.partition_by)
        super()._save(df, folder)
        return [
            path[path.rindex("/") :]
            for path in filesystem.glob(self.spark, f"{folder}/bucket=*")
        ]


class KeyedTable(BucketedTable):
    """A bucketed merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Changes are appended, and reads select the row with the highest ``rank`` for each key: by default, the
    latest commit. A row with ``removed`` set is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        rank: Sequence[str] = ("commit",),
        **table_options,
    ):
        super().__init__(
            spark,
            path,
            schemas.struct(schema, removed=schemas.BOOLEAN),
            **table_options,
        )
        self.columns = schema.names
        self.keys = keys
        self.rank = rank

    def upsert(self, changes: DataFrame, label: str | None = None) -> DataFrame:
        """Insert, update or delete one row per key and return the changes, read back from storage."""
        return self.append(changes, label)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``matching``, which must include the bucket key."""
        if matching is not None:
            return self._current(self.history(matching))
        if (
            len(
                {
                    parse_partition_value(folder, "commit")
                    for folder in self.version().folders
                }
            )
            > 1
        ):
            return self._current(self.history())
        return self._present(self.history())

    def history(self, matching: DataFrame | None = None) -> DataFrame:
        """Scan current rows and superseded rows not yet compacted. Unlike ``read``, this does not deduplicate."""
        if matching is None:
            return self.scan()
        return self.scan(self.buckets_of(matching)).join(
            matching, matching.columns, "semi"
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return self._present(top_per_key(df, self.keys, self.rank))

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter("removed IS NOT TRUE").selectExpr(*self.columns)
