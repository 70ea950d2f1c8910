"""Shared helpers for parsing timestamps, numbers, IDs and JSON, and for working with rows."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta

ENDPOINT_TABLES = {
    "cycle": "cycles",
    "recovery": "recoveries",
    "sleep": "sleeps",
    "workout": "workouts",
}
ENDPOINTS = tuple(ENDPOINT_TABLES)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?", re.ASCII
)


def parse_timestamp(text):
    if not isinstance(text, str) or not TIMESTAMP_PATTERN.fullmatch(text.strip(" ")):
        return None
    try:
        timestamp = datetime.fromisoformat(text.strip(" "))
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def day(text):
    timestamp = parse_timestamp(text)
    return timestamp and timestamp.date()


def filter_by_type(value, *allowed_types):
    return value if type(value) in allowed_types else None


def as_finite_float(value):
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def as_integer(value):
    return (
        int(value)
        if as_finite_float(value) is not None and value == int(value)
        else None
    )


def as_id_string(value):
    return str(value) if type(value) in (str, int) else None


def get_nested(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def try_parse_json(text, expected_type):
    try:
        return filter_by_type(json.loads(text), expected_type)
    except (TypeError, ValueError):
        return None


def enumerate_objects(elements):
    return [
        (pos, item)
        for pos, item in enumerate(filter_by_type(elements, list) or [])
        if isinstance(item, dict)
    ]


def record_id(endpoint, record):
    if endpoint != "recovery":
        return as_id_string(record.get("id"))
    cycle_id = as_id_string(record.get("cycle_id"))
    sleep_id = as_id_string(record.get("sleep_id"))
    return (
        cycle_id if cycle_id is None or sleep_id is None else f"{cycle_id}:{sleep_id}"
    )


def nulls_first_key(*values):
    """Return a sort key that orders None before all other values."""
    return tuple((value is not None, value) for value in values)


def groups(rows, *keys):
    grouped = defaultdict(list)
    for row in rows:
        grouped[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return grouped


def distinct(rows):
    return list({tuple(row.items()): row for row in rows}.values())


def select_fields(row, *names):
    return {name: row[name] for name in names}


def drop_nulls(values):
    return [value for value in values if value is not None]


def first_non_null(values):
    return next(iter(drop_nulls(values)), None)


def mean(values, min_count=1):
    values = drop_nulls(values)
    return sum(values) / len(values) if len(values) >= min_count else None
