"""The persistent record store, which holds the current version of every record with its full payload."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vitalspark.functions.sql import to_columns
from vitalspark.operators import merge
from vitalspark.operators.normalize import conform_schema, union_batches
from vitalspark.operators.payloads import typed_tables
from vitalspark.schemas import BOOLEAN, ENDPOINTS, STORE_KEY, struct
from vitalspark.sinks.buckets import KeyedTable


@dataclass
class IngestResult:
    """The rows written by an ingest, each with its ``action``."""

    rows: DataFrame

    @cached_property
    def inserted(self) -> int:
        """The number of new keys inserted into the store."""
        return self.rows.filter("action = 'inserted'").count()


def register_latest_views(records: DataFrame) -> None:
    """Register a store's latest records as ``<endpoint>_latest`` temp views, with the payload as a JSON string."""
    for endpoint in ENDPOINTS:
        records.filter(f"endpoint = '{endpoint}'").createOrReplaceTempView(
            f"{endpoint}_latest"
        )


def register_typed_views(records: DataFrame) -> None:
    """Register a store's latest records as ``<endpoint>_records`` temp views, with the payload parsed."""
    for endpoint, table in typed_tables(records).items():
        table.createOrReplaceTempView(f"{endpoint}_records")


class RecordStore:
    """A record store at ``path``, seeded with the latest version of each record in ``initial``.

    The first ingest writes the entire store. Later ingests look up the stored versions of the incoming keys,
    reading only the affected buckets and skipping payloads, and append the versions that take precedence.
    Out-of-order merges must retain a ``last_undated`` version for a few keys; it is stored in a separate row
    flagged ``aside``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: DataFrame | None = None,
        buckets: int | None = None,
    ):
        schema = struct(merge.MERGED_SCHEMA, aside=BOOLEAN)
        keys = (*STORE_KEY, "aside")
        self.table = KeyedTable(
            spark, path, schema, keys, buckets=buckets, partition_by=["endpoint"]
        )
        self.initial = initial

    def versions(self, keys: DataFrame) -> DataFrame:
        """Return the version metadata that a merge needs for ``keys``, excluding ``payload_json``."""
        metadata_cols = (
            "updated_at",
            "ingested_at",
            "file_name",
            "pos",
            "request_id",
            "last_undated",
        )
        rows = self.table.read(matching=keys.select(*STORE_KEY).distinct())
        return rows.groupBy(*STORE_KEY).agg(
            *to_columns(*(f"max({name}) AS {name}" for name in metadata_cols))
        )

    def read(self) -> DataFrame:
        """Return one row per key. ``file_name``, ``pos`` and ``request_id`` identify the source of its payload."""
        if self.initial is None or self.table.exists():
            return self.table.read().filter("NOT aside").drop("aside")
        return conform_schema(
            merge.get_latest_records(self.initial), merge.MERGED_SCHEMA
        )

    def upsert(
        self,
        incoming: DataFrame,
        batch_order: Sequence[str] = (),
        label: str | None = None,
    ) -> IngestResult:
        """Upsert one batch of envelopes, or several ordered by ``batch_order``, as arriving after all stored rows."""
        return self._ingest(
            incoming,
            lambda stored, batch: merge.upsert_records(stored, batch, batch_order),
            label,
        )

    def upsert_out_of_order(
        self, incoming: DataFrame, label: str | None = None
    ) -> IngestResult:
        """Upsert envelopes as if all snapshots, including those already ingested, were processed in landing order."""
        return self._ingest(incoming, merge.upsert_out_of_order, label)

    def insert_new(self, incoming: DataFrame, label: str | None = None) -> IngestResult:
        """Insert records with new keys and leave existing records unchanged."""

        def add_new_records(stored: DataFrame, batch: DataFrame) -> DataFrame:
            new_records = merge.get_new_records(stored, batch).selectExpr(
                "*", "'inserted' AS action"
            )
            return union_batches(
                [
                    stored.drop("action").selectExpr("*", "'untouched' AS action"),
                    new_records,
                ]
            )

        return self._ingest(incoming, add_new_records, label)

    def _ingest(
        self,
        incoming: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None,
    ) -> IngestResult:
        stored = self.versions(incoming) if self.table.exists() else self.read()
        merged = conform_schema(merge_fn(stored, incoming), merge.MERGED_SCHEMA)
        value_cols = [
            name
            for name in merge.MERGED_SCHEMA.names
            if name not in (*STORE_KEY, "last_undated")
        ]
        # If the stored version is retained, the merged row has a null payload and does not need to be written.
        changes = (
            merged.selectExpr(
                "*",
                "explode(IF(last_undated IS NULL, array(false), array(false, true))) AS aside",
            )
            .filter("aside OR payload_json IS NOT NULL")
            .selectExpr(
                *STORE_KEY,
                "aside",
                *(f"IF(aside, NULL, {name}) AS {name}" for name in value_cols),
                "IF(aside, last_undated, NULL) AS last_undated",
            )
        )
        return IngestResult(self.table.upsert(changes, label).filter("NOT aside"))
