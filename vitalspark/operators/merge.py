"""Upsert logic for the record store, which has one row per user, endpoint and record id, with an opaque payload.

An incoming record replaces the stored one unless both have a version (``updated_at``) and the incoming one
is older. Batches do not need to be applied sequentially: the final version is the maximum version seen, and
the payload comes from either the last record with that version or the last unversioned record, whichever
arrived later. Both are max aggregations, so any number of batches can be merged in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalspark import schemas
from vitalspark.functions.json_text import id_value, parse_json
from vitalspark.functions.records import record_id
from vitalspark.functions.sql import to_columns, identifier, listed, eval_once
from vitalspark.functions.times import parse_time
from vitalspark.operators.normalize import add_missing_columns
from vitalspark.operators.ranking import top_per_key_with_count, top_per_key
from vitalspark.schemas import BIGINT, STORE_KEY, STRING, TIMESTAMP

LANDING_ORDER = ("ingested_at", "file_name")

# Deduplication order within a batch: the row with the highest values is kept for each key.
_BATCH_RANK = ("updated_at", "file_name", "pos")

# A payload and its lineage metadata.
_RECORD_COPY_SCHEMA = schemas.struct(
    ingested_at=TIMESTAMP,
    file_name=STRING,
    pos=BIGINT,
    request_id=BIGINT,
    payload_json=STRING,
)

MERGED_SCHEMA = schemas.struct(
    schemas.ENVELOPE,
    request_id=BIGINT,
    action=STRING,
    last_undated=schemas.struct(
        schemas.struct(turn=schemas.struct(ingested_at=TIMESTAMP, file_name=STRING)),
        _RECORD_COPY_SCHEMA,
    ),
)


def wrap_entries(
    entries: DataFrame,
    *,
    id_field: str = "id",
    version_field: str = "updated_at",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert snapshot entries to store rows, passing through the ``keep`` columns. ``record_id`` may be null."""
    id_fields = (id_field, "cycle_id", "sleep_id")
    field_types = {version_field: "STRING", **dict.fromkeys(id_fields, "VARIANT")}
    record_expr = parse_json(
        "record_json",
        listed(
            f"{identifier(name)} {data_type}" for name, data_type in field_types.items()
        ),
    )
    id_expr = record_id(
        "endpoint",
        *(
            id_value(f"record.{identifier(name)}", "record_json", name)
            for name in id_fields
        ),
    )
    return entries.selectExpr("*", f"{eval_once(record_expr)} AS record").selectExpr(
        "user_id",
        "endpoint",
        f"{eval_once(id_expr)} AS record_id",
        f"{parse_time(f'string(record.{identifier(version_field)})')} AS updated_at",
        "landed_at AS ingested_at",
        "record_json AS payload_json",
        "file_name",
        "pos",
        *keep,
    )


def build_record_envelopes(
    entries: DataFrame,
    *,
    id_field: str = "id",
    version_field: str = "updated_at",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert snapshot records to store rows (id, version, ingestion time, full payload), dropping null ids."""
    envelopes = wrap_entries(
        entries, id_field=id_field, version_field=version_field, keep=keep
    )
    return envelopes.filter("record_id IS NOT NULL")


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record for each key, ranked by ``updated_at`` (nulls lowest), then ingestion time."""
    order_by = ("updated_at", "ingested_at", "payload_json")
    return top_per_key_with_count(
        df.select(*STORE_KEY, *order_by), STORE_KEY, order_by, "stored_rows"
    )


def get_new_records(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest incoming record for each key that is not yet in the store."""
    new_records = top_per_key(incoming, STORE_KEY, _BATCH_RANK).join(
        stored.select(*STORE_KEY), list(STORE_KEY), "anti"
    )
    return new_records.select(*incoming.columns)


def upsert_records(
    stored: DataFrame, incoming: DataFrame, batch_order: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``incoming`` into the store and report the ``action`` taken for each key.

    ``incoming`` is a single batch, or multiple batches applied in the order of the ``batch_order`` columns.
    The actions are ``inserted``, ``updated``, ``stale`` (the incoming record is outdated) and ``untouched``.
    """
    return _merge(
        stored, incoming, batch_order, stored_turn="NULL", stored_undated="NULL"
    ).drop("last_undated")


def upsert_out_of_order(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert snapshots with the same result as if all files, across all calls, were processed in landing order.

    A late-arriving file can change which record takes precedence, so each row also tracks the last
    unversioned record for its key in ``last_undated``.
    """
    arrival_order = f"IF(file_name IS NULL, NULL, struct({listed(LANDING_ORDER)}))"
    return _merge(
        stored,
        incoming,
        LANDING_ORDER,
        stored_turn=arrival_order,
        stored_undated="last_undated",
    )


def _merge(
    stored: DataFrame,
    incoming: DataFrame,
    batch_order: Sequence[str],
    stored_turn: str,
    stored_undated: str,
) -> DataFrame:
    """Merge incoming and stored records. Payload structs sort primarily by arrival order (``turn``), nulls first."""

    def payload_struct_sql(arrival_order: str) -> str:
        return f"struct({arrival_order} AS turn, {listed(_RECORD_COPY_SCHEMA.names)})"

    incoming_payload = payload_struct_sql(
        f"struct({listed(batch_order)})" if batch_order else "1"
    )
    source_df = (
        top_per_key(
            add_missing_columns(incoming, _RECORD_COPY_SCHEMA),
            (*STORE_KEY, *batch_order),
            _BATCH_RANK,
        )
        .groupBy(*STORE_KEY)
        .agg(
            *to_columns(
                f"max(struct(updated_at, {incoming_payload} AS copy)) AS offered",
                f"max({incoming_payload}) FILTER (WHERE updated_at IS NULL) AS offered_undated",
            )
        )
    )
    target_df = add_missing_columns(stored, MERGED_SCHEMA).selectExpr(
        *STORE_KEY,
        f"struct(updated_at, {payload_struct_sql(stored_turn)} AS copy) AS held",
        f"{stored_undated} AS held_undated",
    )
    action_expr = """CASE WHEN held IS NULL THEN 'inserted' WHEN offered IS NULL THEN 'untouched'
        WHEN winner.turn <=> held.copy.turn THEN 'stale' ELSE 'updated' END"""
    return (
        target_df.join(source_df, list(STORE_KEY), "full")
        .selectExpr(
            "*",
            "greatest(held, offered) AS newest",
            "greatest(held_undated, offered_undated) AS last_undated",
        )
        .selectExpr("*", "greatest(newest.copy, last_undated) AS winner")
        .selectExpr(
            *STORE_KEY,
            "newest.updated_at",
            *(
                f"winner.{name}"
                for name in (
                    "ingested_at",
                    "payload_json",
                    "file_name",
                    "pos",
                    "request_id",
                )
            ),
            f"{action_expr} AS action",
            "last_undated",
        )
    )
