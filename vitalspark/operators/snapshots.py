"""Parse and validate JSON snapshots: files named ``<endpoint>_*.json`` that contain one array of records.

Operators take *files* (``user_id``, ``file_name``, ``landed_at``, ``body``) or *entries*, which have
one row per record in ``record_json``. An empty or invalid snapshot produces one entry with a null record,
so the file is still counted. For an invalid snapshot, ``problem`` holds the parse error.
"""

from pyspark.sql import DataFrame

from vitalspark import schemas
from vitalspark.functions.json_text import (
    array_objects,
    exceeded_limit,
    is_object,
    object_entries,
    parse_json,
)
from vitalspark.functions.sql import to_columns, listed, eval_once, string_list
from vitalspark.operators.payloads import RecordReader
from vitalspark.operators.ranking import top_per_key
from vitalspark.schemas import ENDPOINTS

COLLECTION_KEY = ("user_id", "endpoint")
ENTRY_KEY = ("user_id", "file_name", "pos")

_FILE_COLUMNS = ("user_id", "file_name", "endpoint", "landed_at")
_ENDPOINT_EXPR = "substring_index(file_name, '_', 1)"
_IS_SNAPSHOT = (
    f"{_ENDPOINT_EXPR} IN ({string_list(ENDPOINTS)}) AND endswith(file_name, '.json')"
)
_PARSE_ERROR_EXPR = f"""CASE
    WHEN elements IS NOT NULL THEN NULL
    WHEN body IS NULL OR NOT body RLIKE r'\\S' THEN 'empty file'
    WHEN {is_object("body")} THEN 'a JSON object, not a list'
    WHEN body RLIKE r'\\A\\s*\\[' THEN coalesce({exceeded_limit("body")}, 'a list that is cut off or malformed')
    ELSE 'not a JSON list' END"""


def _parse_snapshot_files(files: DataFrame) -> DataFrame:
    return (
        files.filter(_IS_SNAPSHOT)
        .selectExpr(
            "*",
            f"{_ENDPOINT_EXPR} AS endpoint",
            f"{eval_once(array_objects('body'))} AS elements",
        )
        .selectExpr(*_FILE_COLUMNS, "elements", f"{_PARSE_ERROR_EXPR} AS problem")
    )


def explode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Explode files into entries, with the zero-based array index in ``pos``. Entries are returned unchanged."""
    if "record_json" in snapshots.columns:
        return snapshots
    return _parse_snapshot_files(snapshots).selectExpr(
        *_FILE_COLUMNS, "problem", "posexplode_outer(elements) AS (pos, record_json)"
    )


def build_snapshot_manifest(files: DataFrame) -> DataFrame:
    """Return one row per snapshot with its element and record counts, or its parse error."""
    return _parse_snapshot_files(files).selectExpr(
        *_FILE_COLUMNS,
        "problem",
        "array_size(elements) AS elements",
        "bigint(array_size(array_compact(elements))) AS records",
    )


def find_invalid_snapshots(entries: DataFrame) -> DataFrame:
    """Return the invalid snapshots and their parse errors from entries or manifest rows."""
    return entries.filter("problem IS NOT NULL").select(*_FILE_COLUMNS, "problem")


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Filter files or entries to the latest snapshot per user and endpoint, ordered by file name.

    Older files are never parsed, and each task discards locally superseded files before the shuffle.
    For a landing zone, prefer ``latest_entries``, which avoids reading old snapshots at all.
    """
    snapshot_rows = snapshots.filter(_IS_SNAPSHOT)
    if "record_json" not in snapshots.columns:
        return top_per_key(snapshot_rows, ("user_id", _ENDPOINT_EXPR), ["file_name"])
    file_names = snapshot_rows.selectExpr(
        "user_id", f"{_ENDPOINT_EXPR} AS endpoint", "file_name"
    )
    latest_files = file_names.groupBy(*COLLECTION_KEY).agg(
        *to_columns("max(file_name) AS file_name")
    )
    return snapshots.join(
        latest_files.drop("endpoint"), ["user_id", "file_name"], "semi"
    )


def parse_entry_records(entries: DataFrame, schema_ddl: str) -> DataFrame:
    """Parse ``record_json`` into a ``record`` column using ``schema_ddl``, dropping entries without a record."""
    return entries.filter("record_json IS NOT NULL").selectExpr(
        "*", f"{eval_once(parse_json('record_json', schema_ddl))} AS record"
    )


def extract_index_fields(entries: DataFrame) -> DataFrame:
    """Replace each entry's JSON with a ``fields`` struct of the record's IDs and unparsed timestamps."""
    string_fields = dict.fromkeys(
        ("id", "cycle_id", "updated_at", "start_at"), schemas.STRING
    )
    reader = RecordReader(
        schemas.struct(**string_fields, score=schemas.struct(strain=schemas.DOUBLE)),
        ("start", "updated_at"),
    )
    metadata_columns = (*_FILE_COLUMNS, "pos", "problem")
    fields_expr = f"struct({listed(string_fields)}, score IS NOT NULL AS has_score)"
    return (
        entries.selectExpr(
            "*", f"{eval_once(parse_json('record_json', reader.ddl()))} AS record"
        )
        .selectExpr(*metadata_columns, "record_json", *reader.columns())
        .selectExpr(
            *metadata_columns, f"IF(record_json IS NULL, NULL, {fields_expr}) AS fields"
        )
    )


def build_record_index(indexed_entries: DataFrame) -> DataFrame:
    """Return one row per record with its file, position and index fields. Duplicates are kept."""
    return indexed_entries.filter("fields IS NOT NULL").selectExpr(
        *ENTRY_KEY, "endpoint", "fields.*"
    )


def validate_folders(manifest: DataFrame, users: DataFrame) -> DataFrame:
    """Report whether snapshots exist and are all valid for each endpoint of each user in ``users``."""
    file_stats = manifest.groupBy(*COLLECTION_KEY).agg(
        *to_columns(
            "count(*) AS files",
            "count(problem) AS invalid_files",
            "count_if(elements = 0) AS empty_files",
            "sum(records) AS records",
            "max(file_name) AS latest_file",
            "min(file_name) FILTER (WHERE problem IS NOT NULL) AS first_invalid_file",
        )
    )
    expected_keys = (
        users.select("user_id")
        .distinct()
        .selectExpr("user_id", f"explode(array({string_list(ENDPOINTS)})) AS endpoint")
    )
    return expected_keys.join(file_stats, list(COLLECTION_KEY), "left").selectExpr(
        *COLLECTION_KEY,
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("files", "invalid_files", "empty_files", "records")
        ),
        "latest_file",
        "first_invalid_file",
        "CASE WHEN files IS NULL THEN 'missing' WHEN invalid_files > 0 THEN 'invalid' ELSE 'ok' END AS status",
    )


def profile_fields(entries: DataFrame) -> DataFrame:
    """Profile each endpoint's fields, including score fields: record counts, user count and first landing time."""
    top_level_fields = "filter(map_entries(record), entry -> entry.key != 'score')"
    score_fields = object_entries("record['score']")
    all_fields = f"concat({top_level_fields}, transform({score_fields}, entry -> struct('score_' || entry.key AS key, entry.value)))"
    non_null_names = "filter(fields, entry -> NOT is_variant_null(entry.value)).key"
    # Append a null sentinel field to each record to get the endpoint's total record count in the same pass.
    field_counts = (
        parse_entry_records(entries, "MAP<STRING, VARIANT>")
        .selectExpr(*_FILE_COLUMNS, f"{eval_once(all_fields)} AS fields")
        .selectExpr(
            *_FILE_COLUMNS, "fields.key AS names", f"{non_null_names} AS filled_names"
        )
        .groupBy("endpoint", "user_id", "names", "filled_names")
        .agg(*to_columns("count(*) AS records", "min(landed_at) AS landed_at"))
        .selectExpr(
            "*", "explode(array_append(array_distinct(names), string(NULL))) AS field"
        )
        .groupBy("endpoint", "field")
        .agg(
            *to_columns(
                "sum(records) AS present",
                "sum(IF(array_contains(filled_names, field), records, 0)) AS filled",
                "count(DISTINCT user_id) AS users",
                "min(landed_at) AS first_landed_at",
            )
        )
    )
    absent_expr = "max(present) OVER (PARTITION BY endpoint) - present AS absent"
    return field_counts.selectExpr(
        "endpoint",
        "field",
        "present",
        "filled",
        absent_expr,
        "users",
        "first_landed_at",
    ).filter("field IS NOT NULL")
