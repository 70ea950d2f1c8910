"""Deduplicate and parse landed records, which overlapping pulls can ingest more than once.

All endpoints share one DataFrame with an ``endpoint`` column, in one of two forms:

* *landed rows* are flattened but otherwise raw, and ``seq`` gives their ingestion order;
* *records* are the latest versions, with parsed timestamps, cleaned numbers and the daily table's metric names.

Filters on ``endpoint`` are pushed down to the scans, so a query on one endpoint reads only that table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from vitalspark import schemas
from vitalspark.functions.numbers import finite_or_null
from vitalspark.functions.records import (
    asleep_hours,
    millis_to_hours,
    record_id,
    workout_minutes,
)
from vitalspark.functions.sql import to_columns, eval_once
from vitalspark.functions.times import TimeLike, parse_time
from vitalspark.operators.normalize import (
    add_missing_columns,
    filter_time_range,
    flatten_score,
    union_batches,
)
from vitalspark.operators.ranking import top_per_key_with_count, top_per_key
from vitalspark.operators.skew import (
    MAX_GROUP_ROWS,
    RunningAggregate,
    has_large_group,
    with_running_aggregates,
)

SLEEP_NEED_COLUMNS = tuple(
    name for name in schemas.FLAT_RECORD.names if name.startswith("sleep_needed_")
)
STAGE_HOURS = {
    f"stage_{stage}_hours": f"stage_{stage}_milli" for stage in schemas.SLEEP_STAGES
}

# Among duplicates of a record, the row that ranks highest on these columns is the current one.
LATEST_VERSION_RANK = ("version", "seq")

# Gives each row with a null id its own key, so that such rows are not treated as duplicates.
NULL_ID_SURROGATE_KEY = "IF(record_id IS NULL, seq, NULL)"

# The id comes first because sorting is fastest when the leading column has high cardinality.
_RECORD_KEY = ("record_id", "user_id", "endpoint")
_ID_SCHEMA = schemas.struct(
    **dict.fromkeys(("id", "cycle_id", "sleep_id", "updated_at"), schemas.STRING)
)


def union_landed_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union record tables, keyed by endpoint, into landed rows. Missing tables and fields are allowed."""
    tagged = (
        flatten_score(df).selectExpr("*", f"'{name}' AS endpoint")
        for name, df in tables.items()
    )
    return add_record_id_and_version(union_batches(tagged))


def add_record_id_and_version(rows: DataFrame) -> DataFrame:
    """Add ``record_id`` and ``version``, the parsed ``updated_at`` timestamp."""
    return add_missing_columns(
        rows.drop("record_id", "version"), _ID_SCHEMA
    ).selectExpr(
        "*",
        f"{record_id('endpoint', 'id', 'cycle_id', 'sleep_id')} AS record_id",
        f"{parse_time('updated_at')} AS version",
    )


def deduplicate_landed_rows(landed: DataFrame) -> DataFrame:
    """Keep the latest version of each record. Null versions rank last, and ties go to the last row ingested."""
    return top_per_key(
        landed, (*_RECORD_KEY, NULL_ID_SURROGATE_KEY), LATEST_VERSION_RANK
    )


def _metrics() -> dict[str, dict[str, str]]:
    """Return each endpoint's metric expressions, based on the flat fields and the parsed ``started`` timestamp."""

    def score_exprs(fields: Mapping[str, str]) -> dict[str, str]:
        return {
            name: finite_or_null(schemas.SCORE_PREFIX + field)
            for name, field in fields.items()
        }

    return {
        "cycle": score_exprs(schemas.CYCLE_METRICS),
        "recovery": score_exprs(schemas.RECOVERY_METRICS),
        "sleep": {
            **score_exprs(schemas.SLEEP_METRICS),
            **{name: millis_to_hours(millis) for name, millis in STAGE_HOURS.items()},
            "sleep_asleep_hours_est": asleep_hours(
                "stage_total_in_bed_time_milli", "stage_total_awake_time_milli"
            ),
        },
        "workout": {
            "workout_minutes": workout_minutes(
                "duration_milli", "started", parse_time("end_at")
            ),
            "workout_strain": f"coalesce({finite_or_null('strain')}, {finite_or_null('score_strain')})",
            "workout_kj": f"coalesce({finite_or_null('kilojoule')}, {finite_or_null('score_kilojoule')})",
            **score_exprs(
                {
                    "workout_avg_hr": "average_heart_rate",
                    "workout_max_hr": "max_heart_rate",
                }
            ),
        },
    }


def parse_landed_rows(rows: DataFrame) -> DataFrame:
    """Parse landed rows into records.

    ``date`` is the record's UTC start date. For cycles, ``cycle_id`` is the record's own id.
    """
    metrics = [
        f"IF(endpoint = '{endpoint}', {value}, NULL) AS {name}"
        for endpoint, columns in _metrics().items()
        for name, value in columns.items()
    ]
    conformed = add_missing_columns(
        rows, schemas.struct(schemas.FLAT_RECORD, match_date=schemas.DATE)
    )
    return conformed.selectExpr(
        "*", f"{eval_once(parse_time('start_at'))} AS started"
    ).selectExpr(
        "user_id",
        "endpoint",
        "record_id",
        "seq",
        "IF(endpoint = 'cycle', id, cycle_id) AS cycle_id",
        "match_date",
        "date(started) AS date",
        "started AS start_at",
        *(
            f"{parse_time(name)} AS {name}"
            for name in ("end_at", "created_at", "updated_at")
        ),
        "timezone_offset",
        "score_state",
        "nap",
        "score_user_calibrating",
        *SLEEP_NEED_COLUMNS,
        *metrics,
    )


def get_current_records(landed: DataFrame) -> DataFrame:
    """Return the latest version of each record. Deduplication runs first, so stale rows are never parsed."""
    return parse_landed_rows(deduplicate_landed_rows(landed))


def filter_records_by_range(
    records: DataFrame, start: TimeLike | None, end: TimeLike | None
) -> DataFrame:
    """Filter records to a time range, using ``created_at`` for recoveries and ``start_at`` for other endpoints."""
    if start is None and end is None:
        return records
    event_time = "IF(endpoint = 'recovery', created_at, start_at)"
    with_event_time = records.selectExpr("*", f"{eval_once(event_time)} AS own_time")
    return filter_time_range(with_event_time, ["own_time"], start, end).drop("own_time")


def compact_table(table: DataFrame, endpoint: str) -> DataFrame:
    """Deduplicate one record table, keeping raw values and adding ``record_id``, ``version`` and ``copies``."""
    source_columns = [
        name for name in table.columns if name not in ("record_id", "version", "copies")
    ]
    rows = add_record_id_and_version(
        table.selectExpr(*source_columns, f"'{endpoint}' AS endpoint")
    )
    keyed = rows.selectExpr(
        *source_columns, "record_id", "version", f"{NULL_ID_SURROGATE_KEY} AS lone_seq"
    )
    deduplicated = top_per_key_with_count(
        keyed, ("record_id", "user_id", "lone_seq"), LATEST_VERSION_RANK, "copies"
    )
    return deduplicated.selectExpr(*source_columns, "record_id", "version", "copies")


def _get_versioned_rows(landed: DataFrame) -> DataFrame:
    rows = landed.selectExpr(
        *_RECORD_KEY, "seq", "snapshot_at", f"{eval_once('version')} AS updated_at"
    )
    return rows.filter("record_id IS NOT NULL AND updated_at IS NOT NULL")


def get_first_seen_versions(landed: DataFrame) -> DataFrame:
    """Return one row per record version, with the time of the first pull that ingested it."""
    versions = _get_versioned_rows(landed).groupBy(*_RECORD_KEY, "updated_at")
    return versions.agg(*to_columns("min(snapshot_at) AS first_seen_at"))


def build_version_history(
    landed: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build each record's version history, with version numbers and validity intervals (SCD Type 2).

    ``late_copies`` counts the rows of a version that arrived after a newer version. All steps share
    one shuffle, unless a skewed record key has so many duplicates that its rows must be split.
    """
    is_skewed = has_large_group(landed, _RECORD_KEY, max_group_rows)
    with_running_max = with_running_aggregates(
        _get_versioned_rows(landed),
        _RECORD_KEY,
        ["seq"],
        split=is_skewed,
        newest_so_far=RunningAggregate("max", "updated_at"),
    )
    count_aggs = (
        "count(*) AS copies",
        "count_if(newest_so_far > updated_at) AS late_copies",
    )
    versions = with_running_max.groupBy(*_RECORD_KEY, "updated_at").agg(
        *to_columns("min(snapshot_at) AS first_seen_at", *count_aggs)
    )
    return with_running_aggregates(
        versions,
        _RECORD_KEY,
        order=["updated_at"],
        split=is_skewed,
        older=RunningAggregate("sum", "1"),
        valid_to=RunningAggregate("min", "updated_at", "after"),
    ).selectExpr(
        "endpoint",
        "user_id",
        "record_id",
        "updated_at",
        "int(older + 1) AS version_no",
        "valid_to",
        "first_seen_at",
        "copies",
        "late_copies",
    )
