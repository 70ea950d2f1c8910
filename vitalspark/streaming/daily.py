"""Incremental refresh of the daily table from streaming records and their corrections.

Each micro-batch is appended to a store of record versions. Its users' history determines which days are affected,
and only those days are rewritten. A small batch first filters that history to the records contributing to those days.
A bulk batch needs too many records for this to pay off, so it reads each endpoint's columns directly from the store.
The first batch, usually the largest, skips the history lookup.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalspark import schemas
from vitalspark.operators.daily import (
    CYCLE_KEY,
    DAILY_INPUT_COLUMNS,
    DAY_KEY,
    IS_RECOVERY_OR_SLEEP,
    build_daily_table,
)
from vitalspark.operators.landed import (
    deduplicate_landed_rows,
    union_landed_tables,
    parse_landed_rows,
)
from vitalspark.operators.ranking import top_per_key
from vitalspark.operators.skew import get_distinct_users
from vitalspark.plans.workspace import Workspace
from vitalspark.session import stage
from vitalspark.sinks.buckets import KeyedTable
from vitalspark.streaming.runner import start

_VERSION_KEY = ("record_key", "user_id", "endpoint")
_VERSION_ORDER = ("updated_at", "seq")

# A batch is bulk if it accounts for at least this fraction of its buckets' rows. Affects the plan, not the result.
_BULK_REFRESH_RATIO = 0.1

# Maximum number of user IDs to broadcast.
_MAX_BROADCAST_USERS = 1_000_000


def live_daily_table(workspace: Workspace) -> KeyedTable:
    """Return the daily table maintained by ``start_daily_refresh``."""
    return workspace.live_table("daily", schemas.FULL_DAILY, DAY_KEY)


def start_daily_refresh(
    tables: Mapping[str, DataFrame], workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest record versions from the streaming tables and rebuild only the affected days.

    Rows may arrive out of order. The table always matches a batch build over all rows received so far.
    """
    # Spark does not prune columns across foreachBatch, so drop unused columns up front to avoid reading them.
    stream_df = union_landed_tables(tables).drop(
        "snapshot_at", *schemas.FLAT_DETAIL.names
    )
    schema = _to_stored_records(stream_df).schema.toNullable()
    copies = workspace.live_table(
        "current_copies", schema, _VERSION_KEY, rank=_VERSION_ORDER
    )
    daily_table = live_daily_table(workspace)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        updates_df = copies.upsert(
            _to_stored_records(deduplicate_landed_rows(batch_df)), label
        )
        if not daily_table.exists():
            daily_table.upsert(build_daily_table(updates_df), label)
            return
        days, versions_df = _get_days_to_refresh(copies, updates_df)
        rebuilt_df = days.join(
            build_daily_table(_newest(versions_df)), list(DAY_KEY), "left"
        )
        daily_table.upsert(
            rebuilt_df.selectExpr("*", "workout_count IS NULL AS removed"), label
        )

    return start(stream_df, workspace, "daily_refresh", process_batch, interval)


def _to_stored_records(landed_df: DataFrame) -> DataFrame:
    key_expr = "coalesce(record_id || '/id', seq || '/row') AS record_key"
    return parse_landed_rows(landed_df).selectExpr(
        key_expr, "updated_at", *DAILY_INPUT_COLUMNS
    )


def _get_days_to_refresh(
    copies: KeyedTable, updates_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the days affected by a batch, and all stored versions of at least the records contributing to them."""
    users_df = get_distinct_users(updates_df)
    stored_df = copies.scan(copies.buckets_of(users_df))
    can_broadcast = users_df.count() <= _MAX_BROADCAST_USERS
    history = stored_df.join(
        F.broadcast(users_df) if can_broadcast else users_df, "user_id", "semi"
    )
    if updates_df.count() >= _BULK_REFRESH_RATIO * stored_df.count():
        history = history if can_broadcast else stored_df
        return stage(_get_affected_days(history, updates_df), "days"), history
    history = stage(history, "history")
    days = stage(_get_affected_days(history, updates_df), "days")
    return days, stage(
        _semi_join_on_key_hash(
            history, _get_contributing_keys(history, days), _VERSION_KEY
        ),
        "needed",
    )


def _newest(versions_df: DataFrame) -> DataFrame:
    """Return each record's latest version. A batch stores at most one, so no pre-shuffle deduplication is needed."""
    repartitioned_df = versions_df.withColumn(
        "_hash", F.xxhash64(*_VERSION_KEY)
    ).repartition("_hash")
    return top_per_key(repartitioned_df, ("_hash", *_VERSION_KEY), _VERSION_ORDER).drop(
        "_hash"
    )


def _semi_join_on_key_hash(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join on a hash of ``keys``, which is much cheaper to sort than the IDs themselves.

    There are no false negatives, and a hash collision only causes an unnecessary day refresh or record read.
    """
    hashes_df = right_df.select(F.xxhash64(*keys).alias("_hash"))
    return (
        left_df.withColumn("_hash", F.xxhash64(*keys))
        .join(hashes_df, "_hash", "semi")
        .drop("_hash")
    )


def _get_affected_days(history: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the days that any version of an updated record contributes to. Recovery and sleep use the cycle's date."""
    affected_df = _semi_join_on_key_hash(history, updates_df, _VERSION_KEY)
    cycle_keys_df = (
        affected_df.filter(f"{IS_RECOVERY_OR_SLEEP} AND cycle_id IS NOT NULL")
        .select(*CYCLE_KEY)
        .distinct()
    )
    cycles_df = _semi_join_on_key_hash(
        history.filter("endpoint = 'cycle' AND cycle_id IS NOT NULL"),
        cycle_keys_df,
        CYCLE_KEY,
    )
    dated_df = affected_df.filter(f"NOT {IS_RECOVERY_OR_SLEEP}").unionByName(cycles_df)
    return dated_df.select(*DAY_KEY).filter("date IS NOT NULL").distinct()


def _get_contributing_keys(history: DataFrame, days: DataFrame) -> DataFrame:
    """Return the keys of records with any version that contributes to one of the given days."""
    dated_df = _semi_join_on_key_hash(
        history.filter(f"NOT {IS_RECOVERY_OR_SLEEP} AND date IS NOT NULL"),
        days,
        DAY_KEY,
    )
    recovery_sleep_df = history.filter(
        f"{IS_RECOVERY_OR_SLEEP} AND cycle_id IS NOT NULL"
    )
    cycles_df = dated_df.filter("endpoint = 'cycle' AND cycle_id IS NOT NULL")
    return dated_df.unionByName(
        _semi_join_on_key_hash(recovery_sleep_df, cycles_df, CYCLE_KEY)
    ).select(*_VERSION_KEY)
