"""Jobs that ingest, validate and compact landed records."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from vitalspark.operators import snapshots as snapshot_ops
from vitalspark.operators.landed import compact_table
from vitalspark.operators.merge import wrap_entries
from vitalspark.plans.workspace import Workspace
from vitalspark.schemas import RECORD_TABLES
from vitalspark.session import materialize, run_concurrently, stage
from vitalspark.sinks.store import IngestResult
from vitalspark.sinks.table import Table

log = logging.getLogger(__name__)


def quarantine_invalid_snapshots(
    entries: DataFrame, workspace: Workspace, label: str | None = None
) -> DataFrame:
    """Append invalid snapshots from entries or manifest rows to ``rejected_snapshots``, and return them."""
    return workspace.rejected_snapshots.append(
        snapshot_ops.find_invalid_snapshots(entries), label
    )


def scan_snapshots(snapshots: DataFrame, workspace: Workspace) -> DataFrame:
    """Return an index of all records in valid snapshots, and quarantine invalid snapshots."""
    entries = stage(
        snapshot_ops.extract_index_fields(snapshot_ops.explode_snapshots(snapshots)),
        "index",
    )
    quarantine_invalid_snapshots(entries, workspace)
    return snapshot_ops.build_record_index(entries)


def validate_snapshots(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Report whether each user's folder is valid input for a build, and quarantine invalid snapshots."""
    manifest = materialize(snapshot_ops.build_snapshot_manifest(files))
    quarantine_invalid_snapshots(manifest, workspace)
    return snapshot_ops.validate_folders(manifest, users=files)


def store_snapshots(
    snapshots: DataFrame,
    workspace: Workspace,
    write_fn: Callable[..., IngestResult],
    label: str | None = None,
) -> IngestResult:
    """Parse snapshots once, write their records with the store method ``write_fn``, and quarantine invalid files."""
    batch = stage(
        wrap_entries(
            snapshot_ops.explode_snapshots(snapshots), keep=["landed_at", "problem"]
        ),
        "batch",
    )
    result, _ = run_concurrently(
        workspace.spark,
        lambda: write_fn(batch.filter("record_id IS NOT NULL"), label=label),
        lambda: quarantine_invalid_snapshots(batch, workspace, label),
    )
    return result


def ingest_snapshots(
    snapshots: DataFrame, workspace: Workspace, *, update_existing: bool = True
) -> IngestResult:
    """Upsert records from all valid snapshots into the store as one batch, and log the number inserted.

    If ``update_existing`` is false, only new keys are inserted, even if a stored record has a newer version.
    """
    store = workspace.store
    result = store_snapshots(
        snapshots, workspace, store.upsert if update_existing else store.insert_new
    )
    log.info("Inserted %d new records", result.inserted)
    return result


def compact_records(
    tables: Mapping[str, DataFrame], workspace: Workspace
) -> dict[str, DataFrame]:
    """Write each table's current records to ``compacted/<table>``, and return the results keyed by endpoint.

    The ``compacted`` directory is then a drop-in replacement for the original table directory.
    """

    def compact_endpoint(endpoint: str) -> DataFrame:
        target = Table(
            workspace.spark, workspace.path(f"compacted/{RECORD_TABLES[endpoint]}")
        )
        return target.replace(compact_table(tables[endpoint], endpoint))

    written = run_concurrently(
        workspace.spark, *(partial(compact_endpoint, endpoint) for endpoint in tables)
    )
    return dict(zip(tables, written, strict=True))
