"""Brute-force reference implementations for JSON snapshot ingestion and the record store."""

import re

from tests.brute_force.basics import (
    ENDPOINTS,
    day,
    get_nested,
    groups,
    as_id_string,
    parse_timestamp,
    nulls_first_key,
    as_finite_float,
    enumerate_objects,
    try_parse_json,
    select_fields,
    record_id,
    filter_by_type,
    as_integer,
)
from tests.brute_force.daily import find_best_match, current, build_daily_table, of

RECORD_KEY = ("user_id", "endpoint", "record_id")
STORED_COLUMNS = (*RECORD_KEY, "updated_at", "ingested_at", "payload_json")
POSITION_COLUMNS = ("user_id", "file_name", "pos", "endpoint")
DATE_FIELDS = {
    "recovery": ["created_at", "updated_at", "timestamp", "start", "end"],
    "sleep": ["start", "end", "created_at", "updated_at", "timestamp"],
}


def parse_snapshots(tables):
    """Return the snapshots sorted by file name, each with its parsed ``elements`` (None if the file is invalid)."""
    snapshots = []
    for file in sorted(tables["snapshot_files"], key=lambda file: file["file_name"]):
        if match := re.fullmatch(
            r"(cycle|recovery|sleep|workout)_.*\.json", file["file_name"], re.DOTALL
        ):
            snapshots.append(
                {
                    **file,
                    "endpoint": match[1],
                    "elements": try_parse_json(file["body"], list),
                }
            )
    return snapshots


def entries(files):
    return [
        {**file, "pos": pos, "record": record}
        for file in files
        for pos, record in enumerate_objects(file["elements"])
    ]


def newest(files):
    return [
        endpoint_files[-1]
        for endpoint_files in groups(files, "user_id", "endpoint").values()
    ]


def index(files):
    for entry in entries(files):
        record = entry["record"]
        yield {
            **select_fields(entry, *POSITION_COLUMNS),
            "id": as_id_string(record.get("id")),
            "cycle_id": as_id_string(record.get("cycle_id")),
            "updated_at": filter_by_type(record.get("updated_at"), str),
            "start_at": filter_by_type(record.get("start"), str),
            "has_score": isinstance(record.get("score"), dict),
        }


def scan_snapshots(tables):
    return index(parse_snapshots(tables))


def scan_latest_snapshot(tables):
    return index(newest(parse_snapshots(tables)))


def validate_snapshots(tables):
    files_by_user_endpoint = groups(parse_snapshots(tables), "user_id", "endpoint")
    for user_id in groups(tables["snapshot_files"], "user_id"):
        for endpoint in ENDPOINTS:
            files = files_by_user_endpoint[user_id, endpoint]
            invalid_names = [
                file["file_name"] for file in files if file["elements"] is None
            ]
            yield {
                "user_id": user_id,
                "endpoint": endpoint,
                "files": len(files),
                "invalid_files": len(invalid_names),
                "empty_files": sum(file["elements"] == [] for file in files),
                "records": len(entries(files)),
                "latest_file": files[-1]["file_name"] if files else None,
                "first_invalid_file": min(invalid_names, default=None),
                "status": (
                    "missing" if not files else "invalid" if invalid_names else "ok"
                ),
            }


def snapshot_field_census(tables):
    for endpoint, rows in groups(entries(parse_snapshots(tables)), "endpoint").items():
        occurrences = []
        for row in rows:
            fields = [
                (name, value)
                for name, value in row["record"].items()
                if name != "score"
            ]
            score = filter_by_type(row["record"].get("score"), dict) or {}
            fields += [(f"score_{key}", value) for key, value in score.items()]
            for name in dict(fields):
                has_value = any(
                    value is not None
                    for field_name, value in fields
                    if field_name == name
                )
                occurrences.append({**row, "field": name, "filled": has_value})
        for field, field_rows in groups(occurrences, "field").items():
            yield {
                "endpoint": endpoint,
                "field": field,
                "present": len(field_rows),
                "filled": sum(row["filled"] for row in field_rows),
                "absent": len(rows) - len(field_rows),
                "users": len({row["user_id"] for row in field_rows}),
                "first_landed_at": min(row["landed_at"] for row in field_rows),
            }


def find_first_present_field(field_names, records):
    return next(
        (name for name in field_names if any(name in record for record in records)),
        None,
    )


def resolve_entry_keys_and_dates(files):
    """Yield the entries of ``files``, adding the cycle join key and date to recovery and sleep entries."""
    for (_, endpoint), rows in groups(entries(files), "user_id", "endpoint").items():
        if endpoint not in DATE_FIELDS:
            yield from rows
            continue
        records = [row["record"] for row in rows]
        key_field = find_first_present_field(
            ["cycle_id", "cycleId", "cycle", "cycle.id"], records
        )
        parseable_fields = (
            name
            for name in DATE_FIELDS[endpoint]
            if any(parse_timestamp(record.get(name)) for record in records)
        )
        date_field = find_first_present_field(["date"], records) or next(
            parseable_fields, None
        )
        for row in rows:
            key = row["record"].get(key_field)
            if key_field == "cycle" and isinstance(key, dict):
                key = key.get("id")
            date = day(row["record"].get(date_field))
            yield {
                **row,
                "key_field": key_field,
                "cycle_id": as_id_string(key),
                "date_field": date_field,
                "date": date,
            }


def coerce_cycle_key(tables):
    return [
        select_fields(row, *POSITION_COLUMNS, "key_field", "cycle_id")
        for row in resolve_entry_keys_and_dates(parse_snapshots(tables))
        if "date" in row
    ]


def derive_date(tables):
    return [
        select_fields(row, *POSITION_COLUMNS, "date_field", "date")
        for row in resolve_entry_keys_and_dates(parse_snapshots(tables))
        if "date" in row
    ]


def is_buildable(user_files):
    return len({file["endpoint"] for file in user_files}) == 4 and all(
        file["elements"] is not None for file in user_files
    )


def records_from_files(files, time_range=None):
    """Return the latest version of each record in ``files``, which must be in landing order."""
    rows = []
    for user_files in filter(is_buildable, groups(files, "user_id").values()):
        for seq, entry in enumerate(resolve_entry_keys_and_dates(user_files)):
            row = {
                **entry["record"],
                **select_fields(entry, *POSITION_COLUMNS),
                "seq": seq,
            }
            if "key_field" in entry:
                row.update(
                    {"cycle_id": entry["cycle_id"]}
                    if entry["key_field"]
                    else {"by_date": entry["date"]}
                )
            rows.append(row)
    latest_rows = []
    for (_, endpoint), endpoint_rows in groups(rows, "user_id", "endpoint").items():
        candidate_fields = (
            ["created_at", "updated_at", "timestamp"]
            if endpoint == "recovery"
            else ["start", "end"]
        )
        time_field = time_range and find_first_present_field(
            candidate_fields, endpoint_rows
        )
        for row in current(endpoint_rows):
            timestamp = parse_timestamp(row.get(time_field))
            if not time_field or (
                timestamp and time_range[0] <= timestamp < time_range[1]
            ):
                latest_rows.append(row)
    return latest_rows


def daily_from_files(files, time_range=None):
    return build_daily_table(records_from_files(files, time_range))


def build_runs(tables):
    files_by_user = groups(parse_snapshots(tables), "user_id")
    time_range = (parse_timestamp("2025-11-15"), parse_timestamp("2025-12-05"))
    for user_id in groups(tables["snapshot_files"], "user_id"):
        user_files = files_by_user[user_id]
        builds = [
            ("latest", newest(user_files), None),
            ("rebuild", user_files, None),
            ("rebuild", user_files, time_range),
        ]
        successful_runs = [
            run_no
            for run_no, (_, input_files, _) in enumerate(builds, 1)
            if is_buildable(input_files)
        ]
        for run_no, (mode, input_files, bounds) in enumerate(builds, 1):
            ok = run_no in successful_runs
            yield {
                **dict(
                    user_id=user_id,
                    run_no=run_no,
                    service="build-daily",
                    mode=mode,
                    ok=ok,
                ),
                **dict(
                    zip(
                        ("rebuild_from", "rebuild_to"),
                        bounds or (None, None),
                        strict=True,
                    )
                ),
                "row_count": len(daily_from_files(input_files, bounds)) if ok else None,
                "error": None if ok else ...,
                "is_last_success": [run_no] == successful_runs[-1:],
            }


def sleep_detail_columns(tables):
    def flatten_sleep_details(sleep):
        return {
            prefix
            + key: float(value) if isinstance(value, bool) else as_finite_float(value)
            for field, prefix in (
                ("stage_summary", "stage_"),
                ("sleep_needed", "sleep_needed_"),
            )
            for key, value in (
                filter_by_type(get_nested(sleep, "score", field), dict) or {}
            ).items()
        }

    records = records_from_files(parse_snapshots(tables))
    fields = {
        field
        for sleep in of(records, "sleep")
        for field in flatten_sleep_details(sleep)
    }
    for user_records in groups(records, "user_id").values():
        sleeps = of(user_records, "sleep")
        for cycle in of(user_records, "cycle"):
            details = flatten_sleep_details(find_best_match(cycle, sleeps))
            position = select_fields(cycle, "user_id", "file_name", "pos")
            for field in fields:
                yield dict(
                    position,
                    field=field,
                    date=day(cycle.get("start")),
                    value=details.get(field),
                )


def daily_rebuild(tables):
    return daily_from_files(parse_snapshots(tables))


def daily_latest(tables):
    return daily_from_files(newest(parse_snapshots(tables)))


def build_envelopes(files):
    rows = [
        {
            **select_fields(entry, *POSITION_COLUMNS),
            "record_id": record_id(entry["endpoint"], entry["record"]),
            "updated_at": parse_timestamp(entry["record"].get("updated_at")),
            "ingested_at": entry["landed_at"],
            "payload_json": entry["record"],
        }
        for entry in entries(files)
    ]
    return [row for row in rows if row["record_id"] is not None]


def record_envelope(tables):
    return build_envelopes(parse_snapshots(tables))


def latest_records(tables):
    for versions in groups(tables["raw_records"], *RECORD_KEY).values():
        latest = max(
            versions,
            key=lambda row: nulls_first_key(
                row["updated_at"], row["ingested_at"], row["payload_json"]
            ),
        )
        yield {**latest, "stored_rows": len(versions)}


def build_initial_store(tables):
    default_metadata = {
        "file_name": None,
        "pos": None,
        "request_id": None,
        "action": "untouched",
    }
    return {
        key: {**rows[0], **default_metadata}
        for key, rows in groups(latest_records(tables), *RECORD_KEY).items()
    }


def merge(store, batch):
    """Upsert an ordered batch of records into ``store`` in place."""
    for key, versions in groups(batch, *RECORD_KEY).items():
        row = max(
            reversed(versions),
            key=lambda version: nulls_first_key(version["updated_at"]),
        )
        if key not in store:
            store[key] = {**row, "action": "inserted"}
        elif (
            None in (row["updated_at"], store[key]["updated_at"])
            or row["updated_at"] >= store[key]["updated_at"]
        ):
            store[key] = {
                **row,
                "updated_at": row["updated_at"] or store[key]["updated_at"],
                "action": "updated",
            }
        else:
            store[key]["action"] = "stale"


def upsert_records(tables):
    store = build_initial_store(tables)
    merge(store, record_envelope(tables))
    return [
        select_fields(row, *STORED_COLUMNS, "action", "file_name", "pos")
        for row in store.values()
    ]


def new_records(tables):
    return [
        select_fields(row, *STORED_COLUMNS, "file_name", "pos")
        for row in upsert_records(tables)
        if row["action"] == "inserted"
    ]


def get_snapshots_in_landing_order(tables):
    return sorted(
        parse_snapshots(tables), key=lambda file: (file["landed_at"], file["file_name"])
    )


def stream_ingest(tables):
    store = build_initial_store(tables)
    for file in get_snapshots_in_landing_order(tables):
        merge(store, build_envelopes([file]))
    return [
        select_fields(row, *STORED_COLUMNS, "file_name", "pos")
        for row in store.values()
    ]


def stream_new_records(tables):
    store = build_initial_store(tables)
    return [
        rows[0]
        for key, rows in groups(
            build_envelopes(get_snapshots_in_landing_order(tables)), *RECORD_KEY
        ).items()
        if key not in store
    ]


def payload(row):
    value = row["payload_json"]
    return value if isinstance(value, dict) else try_parse_json(value, dict) or {}


def decode_payloads(tables):
    metrics = (
        "strain",
        "kilojoule",
        "recovery_score",
        "hrv_rmssd_milli",
        "respiratory_rate",
    )
    for row in latest_records(tables):
        record = payload(row)
        if row["endpoint"] in ENDPOINTS:
            yield {
                **select_fields(row, *RECORD_KEY),
                "cycle_id": as_id_string(record.get("cycle_id")),
                "start_at": parse_timestamp(record.get("start")),
                "end_at": parse_timestamp(record.get("end")),
                "score_state": filter_by_type(record.get("score_state"), str),
                "nap": filter_by_type(record.get("nap"), bool),
                **{
                    name: as_finite_float(get_nested(record, "score", name))
                    for name in metrics
                },
                "in_bed_milli": as_integer(
                    get_nested(
                        record, "score", "stage_summary", "total_in_bed_time_milli"
                    )
                ),
            }


def flatten_scores(tables):
    nested_prefixes = {"sleep_needed": "sleep_needed_", "stage_summary": "stage_"}
    for row in latest_records(tables):
        fields = {}
        for key, value in (
            filter_by_type(payload(row).get("score"), dict) or {}
        ).items():
            if key in nested_prefixes:
                fields.update(
                    {
                        nested_prefixes[key] + name: nested_value
                        for name, nested_value in (
                            filter_by_type(value, dict) or {}
                        ).items()
                    }
                )
            else:
                fields[f"score_{key}"] = value
        for field, value in fields.items():
            if isinstance(value, bool) or as_finite_float(value) is not None:
                yield {
                    **select_fields(row, *RECORD_KEY),
                    "field": field,
                    "value": float(value),
                }


def daily_from_stored(rows):
    return build_daily_table(
        [
            {
                **payload(row),
                **select_fields(row, "user_id", "endpoint"),
                "seq": row["record_id"],
            }
            for row in rows
        ]
    )


def daily_from_store(tables):
    return daily_from_stored(latest_records(tables))
