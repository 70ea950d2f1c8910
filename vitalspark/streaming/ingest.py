"""Streaming jobs that ingest incoming snapshot files.

Corrections can arrive arbitrarily late, so no watermark could safely evict a record's state. These jobs store
their state in tables instead, and look up only the keys present in each micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitalspark import schemas
from vitalspark.operators.merge import LANDING_ORDER, build_record_envelopes
from vitalspark.operators.ranking import first_row_per_key
from vitalspark.operators.snapshots import explode_snapshots
from vitalspark.plans.ingest import store_snapshots
from vitalspark.plans.workspace import Workspace
from vitalspark.schemas import STORE_KEY
from vitalspark.session import materialize, repartition_small_scan
from vitalspark.sinks.buckets import BucketedTable
from vitalspark.streaming.runner import start


def start_ingest(
    files_df: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Upsert snapshots into the record store. The result follows landing order even if files arrive out of order."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        store_snapshots(
            repartition_small_scan(batch_df, "user_id", "file_name"),
            workspace,
            workspace.store.upsert_out_of_order,
            label,
        )

    return start(files_df, workspace, "ingest", process_batch, interval)


def new_records_table(workspace: Workspace) -> BucketedTable:
    """Return the table that ``start_new_records`` appends to."""
    path = workspace.path("live/new_records")
    return BucketedTable(
        workspace.spark, path, schemas.ENVELOPE, buckets=workspace.buckets
    )


def start_new_records(
    files_df: DataFrame,
    existing_df: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each record to the new records table, skipping keys in ``existing_df``."""
    target_table = new_records_table(workspace)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        envelopes_df = build_record_envelopes(
            explode_snapshots(repartition_small_scan(batch_df, "user_id", "file_name"))
        )
        deduplicated_df = materialize(
            first_row_per_key(
                envelopes_df, STORE_KEY, (*LANDING_ORDER, "pos"), "copies"
            )
        )
        seen_keys_df = existing_df.select(*STORE_KEY).union(
            target_table.scan(target_table.buckets_of(deduplicated_df)).select(
                *STORE_KEY
            )
        )
        # Filter to the batch's keys first so that a small batch avoids shuffling every previously seen key.
        duplicate_keys_df = seen_keys_df.join(
            deduplicated_df, list(STORE_KEY), "semi"
        ).distinct()
        target_table.append(
            deduplicated_df.join(duplicate_keys_df, list(STORE_KEY), "anti"), label
        )

    return start(files_df, workspace, "new_records", process_batch, interval)
