"""The workspace directory that holds all job output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalspark import schemas
from vitalspark.operators.weekly import REPORT_COLUMNS
from vitalspark.session import configure, new_scratch_dir
from vitalspark.sinks.buckets import BucketedTable, KeyedTable
from vitalspark.sinks.csv import csv_table, daily_csv_table
from vitalspark.sinks.landing import LandingZone
from vitalspark.sinks.store import RecordStore
from vitalspark.sinks.table import Table

_LOG_APPENDS = 100


def format_error(exc: Exception) -> str:
    """Format an exception for the metrics as its type and message, without any JVM stack trace."""
    message = str(exc).partition("\n\tat ")[0]
    return f"{type(exc).__name__}: {message}"


class Workspace:
    """The output tables under ``root``, which must be accessible to all executors.

    ``initial_records`` seeds the record store until its first write, for migrating an existing store.
    ``csv_per_user`` writes separate CSV files for each user. New tables are bucketed by user into
    ``buckets`` buckets, one per core by default; more buckets make jobs that touch few users cheaper.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        initial_records: DataFrame | None = None,
        csv_per_user: bool = False,
        buckets: int | None = None,
    ):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.buckets = buckets

        self.batches = Table(spark, self.path("batches"))
        self.landing = LandingZone(spark, self.path("raw"))
        self.store = RecordStore(spark, self.path("records"), initial_records, buckets)

        daily_sort_columns = ("user_id", "date")
        self.daily = BucketedTable(
            spark,
            self.path("daily"),
            schemas.FULL_DAILY,
            buckets=buckets,
            sort_by=daily_sort_columns,
        )
        self.daily_full_csv, self.daily_csv = (
            daily_csv_table(spark, self.path(name), schema.names, csv_per_user, buckets)
            for name, schema in (
                ("daily_full_csv", schemas.FULL_DAILY),
                ("daily_csv", schemas.PUBLISHED_DAILY),
            )
        )
        self.weekly_csv = csv_table(
            spark, self.path("weekly_csv"), REPORT_COLUMNS, csv_per_user
        )

        fetch_log_schema = schemas.struct(schemas.FETCH_LOG, request_id=schemas.BIGINT)
        self.fetch_log = Table(
            spark, self.path("fetch_log"), fetch_log_schema, merge_after=_LOG_APPENDS
        )
        self.run_events = Table(
            spark, self.path("run_events"), schemas.RUN_EVENTS, merge_after=_LOG_APPENDS
        )
        self.run_log = Table(spark, self.path("run_log"))
        self.rejected_snapshots = Table(
            spark, self.path("rejected_snapshots"), merge_after=_LOG_APPENDS
        )
        self.rejected_users = Table(spark, self.path("rejected_users"))
        self.failed_fetches = Table(
            spark, self.path("failed_fetches"), merge_after=_LOG_APPENDS
        )

        self.load_metrics = self._metrics("loads")
        self.window_metrics = self._metrics("windows")
        self.build_metrics = self._metrics("builds", schemas.BUILD_RUNS)
        self.run_summaries = self._metrics("runs")

    @classmethod
    def scratch(
        cls, spark: SparkSession, purpose: str, initial_records: DataFrame | None = None
    ) -> "Workspace":
        """Create a scratch workspace in the cluster's shared directory."""
        return cls(
            spark, new_scratch_dir(spark, purpose), initial_records=initial_records
        )

    def path(self, name: str) -> str:
        """Return the path of a table or directory in this workspace."""
        return f"{self.root}/{name}"

    def live_table(
        self, name: str, schema: StructType, keys: Sequence[str], **options
    ) -> KeyedTable:
        """Return a keyed table maintained by a streaming job."""
        return KeyedTable(
            self.spark,
            self.path(f"live/{name}"),
            schema,
            keys,
            buckets=self.buckets,
            **options,
        )

    def _metrics(self, name: str, schema: StructType | None = None) -> Table:
        json_options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
        path = self.path(f"metrics/{name}")
        return Table(
            self.spark,
            path,
            schema,
            file_format="json",
            options=json_options,
            merge_after=_LOG_APPENDS,
        )
