"""Read snapshots whose field names vary between users.

Clients use different names for the cycle key, or omit it, and store timestamps in different fields.
One field is resolved per *collection* (the records of one user and endpoint): the highest-priority
candidate found in any of its records. Each record stores its own highest-priority candidate, and that
value is used only if it comes from the resolved field. This way the JSON is parsed only once.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from vitalspark.functions.json_text import id_value, parse_json
from vitalspark.functions.sql import (
    to_columns,
    identifier,
    listed,
    eval_once,
    string_list,
)
from vitalspark.functions.times import parse_date, parse_time
from vitalspark.operators.daily import (
    DAILY_INPUT_COLUMNS,
    IS_RECOVERY_OR_SLEEP,
    build_daily_table,
)
from vitalspark.operators.landed import (
    deduplicate_landed_rows,
    get_current_records,
    add_record_id_and_version,
    parse_landed_rows,
)
from vitalspark.operators.normalize import flatten_score
from vitalspark.operators.payloads import TIME_FIELDS, RecordReader
from vitalspark.operators.skew import join_group_summary
from vitalspark.operators.snapshots import (
    COLLECTION_KEY,
    ENTRY_KEY,
    parse_entry_records,
)
from vitalspark.schemas import ENDPOINTS, CORE_RECORD, drop_fields
from vitalspark.session import materialize, stage

# Candidate fields in priority order: for the cycle key, for the date of a record without a cycle key,
# and for the timestamp used to filter a rebuild to a time range.
CYCLE_KEY_FIELDS = ("cycle_id", "cycleId", "cycle", "cycle.id")
RECOVERY_DATE_FIELDS = ("date", "created_at", "updated_at", "timestamp", "start", "end")
SLEEP_DATE_FIELDS = ("date", "start", "end", "created_at", "updated_at", "timestamp")
RECOVERY_RANGE_FIELDS = ("created_at", "updated_at", "timestamp")
OTHER_RANGE_FIELDS = ("start", "end")


def _record_field_sql(name: str) -> str:
    return f"record.{identifier(name)}"


def _date_field_sql(name: str) -> str:
    return parse_date(f"string({_record_field_sql(name)})")


def _first_candidate_sql(candidates: Iterable[tuple[str, str]]) -> str:
    """Build SQL for the ``rank`` and ``value`` of the first (indicator, value) pair with a non-null indicator."""
    cases = " ".join(
        f"WHEN {indicator} IS NOT NULL THEN struct({rank} AS rank, {value} AS value)"
        for rank, (indicator, value) in enumerate(candidates)
    )
    return f"CASE {cases} END"


def _key_candidate_sql() -> str:
    """Build SQL for the first cycle key field present, even if null. ``cycle`` may be an object holding the id."""
    values = {
        name: id_value(_record_field_sql(name), "record_json", name)
        for name in CYCLE_KEY_FIELDS
    }
    nested_id = id_value(
        f"try_variant_get({_record_field_sql('cycle')}, '$.id')",
        "record_json",
        "cycle",
        "id",
    )
    values["cycle"] = f"coalesce({nested_id}, {values['cycle']})"
    return _first_candidate_sql(
        (_record_field_sql(name), value) for name, value in values.items()
    )


def _date_candidate_sql() -> str:
    """Build SQL for the first usable date field. ``date`` only has to be present; other fields must parse."""
    recovery, sleep = (
        _first_candidate_sql(
            (
                _record_field_sql(name) if name == "date" else _date_field_sql(name),
                _date_field_sql(name),
            )
            for name in names
        )
        for names in (RECOVERY_DATE_FIELDS, SLEEP_DATE_FIELDS)
    )
    return f"IF(endpoint = 'recovery', {recovery}, {sleep})"


def _range_candidate_sql() -> str:
    """Build SQL for the first range filter field present, even if null."""
    recovery, other = (
        _first_candidate_sql(
            (_record_field_sql(name), f"string({_record_field_sql(name)})")
            for name in names
        )
        for names in (RECOVERY_RANGE_FIELDS, OTHER_RANGE_FIELDS)
    )
    return f"IF(endpoint = 'recovery', {recovery}, {other})"


def _resolve_collection_field(
    entries: DataFrame, fields: Sequence[str], candidate_sql: str
) -> DataFrame:
    """Return recoveries and sleeps with the rank (``choice``) and ``value`` of their collection's resolved field."""
    parsed = parse_entry_records(
        entries.filter(IS_RECOVERY_OR_SLEEP),
        listed(f"{identifier(name)} VARIANT" for name in fields),
    )
    candidates = materialize(
        parsed.selectExpr(*ENTRY_KEY, "endpoint", f"{candidate_sql} AS offer")
    )
    resolved_ranks = candidates.groupBy(*COLLECTION_KEY).agg(
        *to_columns("min(offer.rank) AS choice", "count(*) AS weight")
    )
    joined = join_group_summary(
        candidates, resolved_ranks, COLLECTION_KEY, spread_by=ENTRY_KEY
    )
    return joined.selectExpr("*", "IF(offer.rank = choice, offer.value, NULL) AS value")


def _resolved_field_name_sql(fields: Sequence[str]) -> str:
    return f"get(array({string_list(fields)}), choice)"


def coerce_cycle_key(entries: DataFrame) -> DataFrame:
    """Return recoveries and sleeps with a string ``cycle_id``, read from their collection's ``key_field``."""
    return _resolve_collection_field(
        entries, CYCLE_KEY_FIELDS, _key_candidate_sql()
    ).selectExpr(
        *ENTRY_KEY,
        "endpoint",
        f"{_resolved_field_name_sql(CYCLE_KEY_FIELDS)} AS key_field",
        "value AS cycle_id",
    )


def derive_date(entries: DataFrame) -> DataFrame:
    """Return recoveries and sleeps with a ``date``, read from their collection's highest-priority ``date_field``."""
    recovery = _resolved_field_name_sql(RECOVERY_DATE_FIELDS)
    sleep = _resolved_field_name_sql(SLEEP_DATE_FIELDS)
    return _resolve_collection_field(
        entries, SLEEP_DATE_FIELDS, _date_candidate_sql()
    ).selectExpr(
        *ENTRY_KEY,
        "endpoint",
        f"IF(endpoint = 'recovery', {recovery}, {sleep}) AS date_field",
        "value AS date",
    )


class SnapshotBuild(NamedTuple):
    """A daily table built from snapshots, plus all users with snapshots and their rejection ``reason``, if any."""

    daily: DataFrame
    users: DataFrame


def get_current_snapshot_records(
    entries: DataFrame, order: Sequence[str] = ("file_name", "pos")
) -> DataFrame:
    """Return current records, with the same user validation and join keys as the daily build.

    ``seq`` is a struct of the ``order`` columns.
    """
    decoded = _decode_entries(entries, order, with_range=False)
    collections = materialize(_summarize_collections(decoded))
    resolved = _apply_resolved_fields(decoded.filter("is_record"), collections)
    return get_current_records(
        add_record_id_and_version(resolved.filter("reason IS NULL"))
    )


def build_daily_from_snapshots(
    entries: DataFrame,
    order: Sequence[str] = ("file_name", "pos"),
    ranges: DataFrame | None = None,
) -> SnapshotBuild:
    """Build the daily table from snapshot entries. The ``order`` columns define their ingestion order.

    Users with an invalid snapshot, or with no snapshot for some endpoint, are rejected. A collection with
    no cycle key at all is joined by date. ``ranges`` (``user_id``, ``range_start``, ``range_end``; a null
    bound is unbounded) filters each user's records to a time range, after deduplicating to the latest version.
    """
    decoded = _decode_entries(entries, order, with_range=ranges is not None)
    collections = _summarize_collections(decoded)
    if ranges is not None:
        collections = collections.join(
            ranges.select("user_id", "range_start", "range_end"), "user_id", "left"
        )
    collections = materialize(collections)

    rows = decoded.filter("is_record")
    resolved = add_record_id_and_version(_apply_resolved_fields(rows, collections))
    if ranges is None:
        # Only recoveries and sleeps need their collection's resolved fields, so other records skip that join.
        daily = build_daily_table(
            get_current_records(add_record_id_and_version(rows)),
            nights=get_current_records(resolved),
        )
    else:
        in_range = parse_landed_rows(
            _filter_to_range(deduplicate_landed_rows(resolved))
        )
        daily = build_daily_table(
            stage(
                in_range.selectExpr(*DAILY_INPUT_COLUMNS),
                "in-range",
                partition_by=["endpoint"],
            )
        )
    users = collections.filter("is_first").select("user_id", "reason")
    return SnapshotBuild(
        daily.join(users.filter("reason IS NOT NULL"), "user_id", "anti"), users
    )


def _decode_entries(
    entries: DataFrame, order: Sequence[str], with_range: bool
) -> DataFrame:
    """Parse entries into flat rows with cycle key, date and range candidates, staged for pruning by endpoint."""
    fields = (
        *CYCLE_KEY_FIELDS,
        "date",
        "timestamp",
        *(TIME_FIELDS if with_range else ()),
    )
    reader = RecordReader(drop_fields(CORE_RECORD, "cycle_id"), fields)
    has_no_cycle_key = " AND ".join(
        f"{_record_field_sql(name)} IS NULL" for name in CYCLE_KEY_FIELDS
    )
    parsed = entries.selectExpr(
        "*", f"{eval_once(parse_json('record_json', reader.ddl()))} AS record"
    )
    projected = parsed.selectExpr(
        *COLLECTION_KEY,
        f"struct({listed(order)}) AS seq",
        "record_json IS NOT NULL AS is_record",
        "concat(file_name, ': ', problem) AS problem",
        f"IF({IS_RECOVERY_OR_SLEEP}, {_key_candidate_sql()}, NULL) AS key_offer",
        f"IF({IS_RECOVERY_OR_SLEEP} AND {has_no_cycle_key}, {_date_candidate_sql()}, NULL) AS date_offer",
        f"IF({with_range}, {_range_candidate_sql()}, NULL) AS range_offer",
        *reader.columns(),
    )
    return stage(flatten_score(projected), "decoded", partition_by=["endpoint"])


def _apply_resolved_fields(rows: DataFrame, collections: DataFrame) -> DataFrame:
    return join_group_summary(
        rows, collections, COLLECTION_KEY, spread_by=["seq"]
    ).selectExpr(
        "*",
        "IF(key_offer.rank = key_rank, key_offer.value, NULL) AS cycle_id",
        "IF(key_rank IS NULL AND date_offer.rank = date_rank, date_offer.value, NULL) AS match_date",
    )


def _filter_to_range(rows: DataFrame) -> DataFrame:
    """Filter rows to their user's time range. Collections without a timestamp field are not filtered."""
    event_time = parse_time(
        "IF(range_offer.rank = range_rank, range_offer.value, NULL)"
    )
    in_range = "(range_start IS NULL OR own_time >= range_start) AND (range_end IS NULL OR own_time < range_end)"
    return rows.selectExpr("*", f"{eval_once(event_time)} AS own_time").filter(
        f"range_rank IS NULL OR {in_range}"
    )


def _summarize_collections(decoded: DataFrame) -> DataFrame:
    """Return each collection's resolved field ranks and its user's rejection ``reason``, if any.

    ``is_first`` marks one collection per user.
    """
    rank_aggs = [
        f"min({kind}_offer.rank) AS {kind}_rank" for kind in ("key", "date", "range")
    ]
    collections = decoded.groupBy(*COLLECTION_KEY).agg(
        *to_columns(*rank_aggs, "min(problem) AS problem", "count(*) AS weight")
    )
    user_window = "OVER (PARTITION BY user_id)"
    missing_endpoints = f"array_except(array({string_list(ENDPOINTS)}), collect_list(endpoint) {user_window})"
    reasons = (
        f"'invalid snapshot ' || min(problem) {user_window}",
        f"'no snapshot of ' || nullif(array_join({missing_endpoints}, ', '), '')",
    )
    status_columns = (
        f"coalesce({listed(reasons)}) AS reason",
        f"endpoint = min(endpoint) {user_window} AS is_first",
    )
    return collections.selectExpr("* EXCEPT (problem)", *status_columns)
