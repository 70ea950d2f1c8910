"""Schemas, keys and column mappings for all input and output tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(*schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by ``fields``."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def merge_schemas(*schemas: StructType) -> StructType:
    """Merge schemas by field name, recursing into nested structs."""
    fields: dict[str, DataType] = {}
    for field in struct(*schemas):
        existing_type = fields.get(field.name)
        is_struct = isinstance(existing_type, StructType)
        fields[field.name] = (
            merge_schemas(existing_type, field.dataType)
            if is_struct
            else field.dataType
        )
    return struct(**fields)


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields, including those in nested structs."""
    fields = {field.name: field.dataType for field in schema if field.name not in names}
    nested = {
        name: drop_fields(dtype, *names)
        for name, dtype in fields.items()
        if isinstance(dtype, StructType)
    }
    return struct(**{**fields, **nested})


# Records

ENDPOINTS = ("cycle", "recovery", "sleep", "workout")

SLEEP_STAGES = (
    "total_in_bed_time",
    "total_awake_time",
    "total_light_sleep_time",
    "total_slow_wave_sleep_time",
    "total_rem_sleep_time",
)

_EFFORT_SCORE = struct(
    strain=DOUBLE, kilojoule=DOUBLE, average_heart_rate=DOUBLE, max_heart_rate=DOUBLE
)

# Raw record schema for each endpoint. Every ``*_at`` field is an unparsed timestamp string.
RECORD_SCHEMAS = {
    "cycle": struct(
        id=STRING,
        updated_at=STRING,
        start_at=STRING,
        end_at=STRING,
        timezone_offset=STRING,
        score_state=STRING,
        score=_EFFORT_SCORE,
    ),
    "recovery": struct(
        cycle_id=STRING,
        sleep_id=STRING,
        created_at=STRING,
        updated_at=STRING,
        score_state=STRING,
        score=struct(
            recovery_score=DOUBLE,
            hrv_rmssd_milli=DOUBLE,
            resting_heart_rate=DOUBLE,
            spo2_percentage=DOUBLE,
            skin_temp_celsius=DOUBLE,
            user_calibrating=BOOLEAN,
        ),
    ),
    "sleep": struct(
        id=STRING,
        cycle_id=STRING,
        created_at=STRING,
        updated_at=STRING,
        start_at=STRING,
        end_at=STRING,
        nap=BOOLEAN,
        score_state=STRING,
        score=struct(
            sleep_performance_percentage=DOUBLE,
            sleep_efficiency_percentage=DOUBLE,
            sleep_consistency_percentage=DOUBLE,
            respiratory_rate=DOUBLE,
            sleep_needed=struct(baseline_milli=BIGINT, from_strain_milli=BIGINT),
            stage_summary=struct(
                **{f"{stage}_milli": BIGINT for stage in SLEEP_STAGES}
            ),
        ),
    ),
    "workout": struct(
        id=STRING,
        updated_at=STRING,
        start_at=STRING,
        end_at=STRING,
        strain=DOUBLE,
        kilojoule=DOUBLE,
        duration_milli=BIGINT,
        score_state=STRING,
        score=_EFFORT_SCORE,
    ),
}
MERGED_RECORD = merge_schemas(*RECORD_SCHEMAS.values())

# The fields required by the daily build.
CORE_RECORD = drop_fields(
    MERGED_RECORD,
    "timezone_offset",
    "score_state",
    "sleep_needed",
    *(f"{stage}_milli" for stage in SLEEP_STAGES[2:]),
)

# Column name -> JSON field name, where the two differ.
JSON_FIELD_NAMES = {"start_at": "start", "end_at": "end"}

# Column prefixes for the flattened ``score`` struct. Its two nested structs use their own prefixes.
SCORE_PREFIX = "score_"
NESTED_SCORE_PREFIXES = {"sleep_needed": "sleep_needed_", "stage_summary": "stage_"}


def _flatten_schema(schema: StructType, prefix: str = "") -> StructType:
    prefixes = {"score": SCORE_PREFIX, **NESTED_SCORE_PREFIXES}
    leaf_fields = {
        prefix + field.name: field.dataType
        for field in schema
        if field.name not in prefixes
    }
    nested = [
        _flatten_schema(field.dataType, prefixes[field.name])
        for field in schema
        if field.name in prefixes
    ]
    return struct(struct(**leaf_fields), *nested)


FLAT_RECORD = _flatten_schema(MERGED_RECORD)
FLAT_DETAIL = drop_fields(FLAT_RECORD, *_flatten_schema(CORE_RECORD).names)

LANDING = struct(seq=BIGINT, user_id=BIGINT, snapshot_at=TIMESTAMP)
RECORD_TABLES = {
    "cycle": "cycles",
    "recovery": "recoveries",
    "sleep": "sleeps",
    "workout": "workouts",
}

# Daily table

# Daily column name -> source score field.
RECOVERY_METRICS = {
    "recovery_score": "recovery_score",
    "hrv_rmssd_milli": "hrv_rmssd_milli",
    "resting_hr": "resting_heart_rate",
    "spo2_pct": "spo2_percentage",
    "skin_temp_c": "skin_temp_celsius",
}
SLEEP_METRICS = {
    "sleep_perf_pct": "sleep_performance_percentage",
    "sleep_eff_pct": "sleep_efficiency_percentage",
    "sleep_consistency_pct": "sleep_consistency_percentage",
    "resp_rate": "respiratory_rate",
}
CYCLE_METRICS = {
    "cycle_strain": "strain",
    "cycle_kilojoule": "kilojoule",
    "cycle_avg_hr": "average_heart_rate",
    "cycle_max_hr": "max_heart_rate",
}
DAY_METRICS = (
    *RECOVERY_METRICS,
    *SLEEP_METRICS,
    "sleep_asleep_hours_est",
    *CYCLE_METRICS,
)
WORKOUT_TOTALS = struct(
    workout_count=BIGINT,
    workout_minutes=DOUBLE,
    workout_strain_sum=DOUBLE,
    workout_kj_sum=DOUBLE,
)
WORKOUT_HEART_RATES = struct(workout_avg_hr_mean=DOUBLE, workout_max_hr_max=DOUBLE)

PUBLISHED_DAILY = struct(
    struct(user_id=BIGINT, date=DATE, **dict.fromkeys(DAY_METRICS, DOUBLE)),
    WORKOUT_TOTALS,
)
FULL_DAILY = struct(
    PUBLISHED_DAILY, WORKOUT_HEART_RATES, score_user_calibrating=BOOLEAN
)

# Trends

TREND_METRICS = (
    "recovery_score",
    "hrv_rmssd_milli",
    "resting_hr",
    "sleep_asleep_hours_est",
    "cycle_strain",
)
DAY_FLAGS = (
    "flag_low_hrv",
    "flag_high_rhr",
    "flag_low_sleep",
    "flag_high_strain",
    "flag_fatigue_red",
    "flag_fatigue_yellow",
)
FLAGGED_DAY = struct(
    user_id=BIGINT,
    date=DATE,
    **dict.fromkeys(TREND_METRICS, DOUBLE),
    **dict.fromkeys(DAY_FLAGS, BOOLEAN),
)

# Weekly column name -> daily column it aggregates.
WEEK_MEANS = {
    "avg_recovery": "recovery_score",
    "avg_hrv_rmssd_milli": "hrv_rmssd_milli",
    "avg_resting_hr": "resting_hr",
    "avg_sleep_hours": "sleep_asleep_hours_est",
    "avg_resp_rate": "resp_rate",
}
WEEK_SUMS = {
    "sum_cycle_strain": "cycle_strain",
    "sum_cycle_kj": "cycle_kilojoule",
    "sum_workout_count": "workout_count",
    "sum_workout_minutes": "workout_minutes",
    "sum_workout_strain": "workout_strain_sum",
    "sum_workout_kj": "workout_kj_sum",
}
WEEK_FLAGS = (
    "flag_fatigue_red",
    "flag_fatigue_yellow",
    "flag_high_strain",
    "flag_low_sleep",
    "flag_low_hrv",
    "flag_high_rhr",
)

# Ingestion

SNAPSHOT_FILES = struct(
    file_id=BIGINT, user_id=BIGINT, file_name=STRING, landed_at=TIMESTAMP, body=STRING
)
DAILY_FILES = struct(user_id=BIGINT, written_at=TIMESTAMP, body=STRING)

STORE_KEY = ("user_id", "endpoint", "record_id")
RAW_RECORDS = struct(
    user_id=BIGINT,
    endpoint=STRING,
    record_id=STRING,
    updated_at=TIMESTAMP,
    ingested_at=TIMESTAMP,
    payload_json=STRING,
)
ENVELOPE = struct(RAW_RECORDS, file_name=STRING, pos=BIGINT)

# In a file, ``pos`` is an array index. Only the landing zone needs BIGINT, as it also stores ``seq`` values there.
FILE_ENVELOPE = struct(RAW_RECORDS, file_name=STRING, pos=INT)

LOAD_REQUESTS = struct(
    request_id=BIGINT,
    user_id=BIGINT,
    command=STRING,
    requested_at=TIMESTAMP,
    since_text=STRING,
    since_hours=INT,
    days_back=INT,
    until_text=STRING,
    chunk_hours=INT,
    page_limit=INT,
    build_daily=BOOLEAN,
)

FETCH_KEY = ("request_id", "endpoint", "window_start")
API_RESPONSES = struct(
    response_id=BIGINT,
    request_id=BIGINT,
    endpoint=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    page_token=STRING,
    received_at=TIMESTAMP,
    status_code=INT,
    retry_after=STRING,
    body=STRING,
)

RUN_KEY = ("user_id", "run_id")
FETCH_LOG = struct(
    run_id=STRING,
    user_id=BIGINT,
    endpoint=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    fetched_at=TIMESTAMP,
    status_code=INT,
    ok=BOOLEAN,
    record_count=BIGINT,
    raw_path=STRING,
    error=STRING,
)
RUN_EVENTS = struct(
    event_id=BIGINT,
    run_id=STRING,
    user_id=BIGINT,
    phase=STRING,
    logged_at=TIMESTAMP,
    ok=BOOLEAN,
    params_json=STRING,
)
BUILD_RUNS = struct(
    user_id=BIGINT,
    run_id=STRING,
    service=STRING,
    mode=STRING,
    rebuild_from=TIMESTAMP,
    rebuild_to=TIMESTAMP,
    ok=BOOLEAN,
    row_count=BIGINT,
    error=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    duration_s=DOUBLE,
    outputs=ArrayType(STRING),
)

INPUT_TABLES = {
    **{
        table: struct(LANDING, RECORD_SCHEMAS[endpoint])
        for endpoint, table in RECORD_TABLES.items()
    },
    "snapshot_files": SNAPSHOT_FILES,
    "raw_records": RAW_RECORDS,
    "load_requests": LOAD_REQUESTS,
    "api_responses": API_RESPONSES,
    "fetch_log": FETCH_LOG,
    "run_events": RUN_EVENTS,
    "daily_history": PUBLISHED_DAILY,
    "daily_files": DAILY_FILES,
}
