"""Queries that build the daily table from each input type, plus its intermediate steps and related views."""

from pyspark.sql import DataFrame, SparkSession

from vitalspark.functions.numbers import finite_or_null
from vitalspark.functions.sql import eval_once
from vitalspark.functions.times import file_stamp, iso_text, parse_date, parse_time
from vitalspark.operators import daily, matching, ranking, runs, sleep
from vitalspark.operators.daily import select_published_columns
from vitalspark.operators.landed import filter_records_by_range
from vitalspark.plans import daily as jobs
from vitalspark.plans.sleep import unpivot_sleep_details, write_sleep_details
from vitalspark.plans.workspace import Workspace
from vitalspark.sinks.csv import read_published_lines
from vitalspark.sources.tables import (
    read_daily_history,
    read_landed,
    read_records,
    read_snapshot_files,
    read_table,
)


def daily_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table from all landed records."""
    return select_published_columns(
        jobs.write_daily(
            read_records(spark, data_dir), Workspace.scratch(spark, "daily")
        )
    )


def daily_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily table from all JSON snapshots."""
    files = read_snapshot_files(spark, data_dir)
    workspace = Workspace.scratch(spark, "daily")
    return select_published_columns(
        jobs.build_daily(files, workspace, full_rebuild=True)
    )


def daily_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table from each user's latest snapshots."""
    files = read_table(spark, data_dir, "snapshot_files")
    workspace = Workspace.scratch(spark, "daily")
    return select_published_columns(jobs.build_daily(files, workspace))


def daily_rebuild_range(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2025-07-01",
    end: str | None = "2025-09-25",
) -> DataFrame:
    """Rebuild the daily table from the landed records in a time range."""
    records = read_records(spark, data_dir)
    workspace = Workspace.scratch(spark, "daily")
    return select_published_columns(jobs.rebuild_range(records, workspace, start, end))


def build_runs(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-11-15",
    end: str = "2025-12-05",
) -> DataFrame:
    """Run a latest-snapshot build, a full rebuild and a range rebuild in order, and return each user's logged runs."""
    files = read_snapshot_files(spark, data_dir)
    workspace = Workspace.scratch(spark, "daily")
    for options in ({}, {"full_rebuild": True}, {"start": start, "end": end}):
        jobs.build_daily(files, workspace, **options)
    last_successful_runs = runs.get_last_successful_runs(
        workspace.run_events.read(), workspace.fetch_log.read()
    )
    last_success_flags = last_successful_runs.selectExpr(
        "user_id", "run_id", "true AS is_last"
    )
    return (
        workspace.build_metrics.read()
        .join(last_success_flags, ["user_id", "run_id"], "left")
        .selectExpr(
            "user_id",
            "row_number() OVER (PARTITION BY user_id ORDER BY started_at) AS run_no",
            *(
                "service",
                "mode",
                "rebuild_from",
                "rebuild_to",
                "ok",
                "row_count",
                "error",
            ),
            "is_last IS TRUE AS is_last_success",
        )
    )


def daily_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table from the record store."""
    workspace = Workspace.scratch(
        spark, "daily", read_table(spark, data_dir, "raw_records")
    )
    return select_published_columns(jobs.write_daily_from_store(workspace))


def daily_local_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table using each user's local dates."""
    return select_published_columns(
        matching.build_local_daily_table(read_landed(spark, data_dir))
    )


def daily_restatements(
    spark: SparkSession, data_dir: str, published_at: str = "2025-09-20"
) -> DataFrame:
    """Find daily values that have changed since they were published."""
    return daily.find_restatements(read_landed(spark, data_dir), published_at)


def write_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily history as CSV and return the written lines."""
    workspace = Workspace.scratch(spark, "daily")
    jobs.publish_daily(read_daily_history(spark, data_dir), workspace)
    return read_published_lines(workspace.daily_csv)


def cycle_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cycle to its recovery, main sleep and sleep stages."""
    return daily.build_wide_cycles(
        read_records(spark, data_dir, "cycle", "recovery", "sleep")
    )


def sleep_detail_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide sleep details table and return it unpivoted, with one row per cycle and sleep stage or need key."""
    workspace = Workspace.scratch(spark, "sleep")
    long_df = unpivot_sleep_details(
        write_sleep_details(read_snapshot_files(spark, data_dir), workspace), workspace
    )
    return long_df.select("user_id", "file_name", "pos", "field", "date", "value")


def sleep_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's weekly sleep with their sleep need, including naps and the shares of deep and REM sleep."""
    return sleep.compute_sleep_shortfall(read_landed(spark, data_dir, "cycle", "sleep"))


def project_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current records of all endpoints as one flat table with parsed timestamps and cleaned metric columns."""
    return read_records(spark, data_dir).drop("match_date")


def filter_time_range(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2025-07-01",
    end: str | None = "2025-09-25",
) -> DataFrame:
    """Return the current records that a rebuild of the given time range would use."""
    records_in_range = filter_records_by_range(
        read_records(spark, data_dir), start, end
    )
    return records_in_range.select(
        "endpoint", "seq", "user_id", "record_id", "start_at", "created_at"
    )


def join_sleep_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cycle to its main sleep."""
    wide_cycles = daily.build_wide_cycles(
        read_records(spark, data_dir, "cycle", "sleep")
    )
    return wide_cycles.select(
        "cycle_seq",
        "user_id",
        "cycle_id",
        "date",
        "sleep_start",
        "nap",
        *daily.SLEEP_COLUMNS,
    )


def collapse_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cycles to one row per user and date, before workouts are joined."""
    return daily.aggregate_cycles_by_day(cycle_wide(spark, data_dir))


def join_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full daily table: the published columns, workout heart rates and the calibration flag."""
    return daily.build_daily_table(read_records(spark, data_dir))


def cycle_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current cycle with its date, parsed timestamps and metrics."""
    return daily.build_cycle_spine(read_records(spark, data_dir, "cycle"))


def latest_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest recovery for each cycle id."""
    return matching.get_latest_recoveries(read_records(spark, data_dir, "recovery"))


def main_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main sleep for each cycle id."""
    return matching.get_main_sleeps(read_records(spark, data_dir, "sleep"))


def join_recovery_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cycle to all of its recoveries and rank them."""
    return matching.join_recovery_by_cycle(
        read_landed(spark, data_dir, "cycle", "recovery")
    )


def join_recovery_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cycle to the recovery for the same date."""
    return matching.join_recovery_by_date(
        read_records(spark, data_dir, "cycle", "recovery")
    )


def join_sleep_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cycle to the main sleep for the same date."""
    return matching.join_sleep_by_date(read_records(spark, data_dir, "cycle", "sleep"))


def workout_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate workout totals per user and day."""
    return daily.aggregate_workouts_by_day(read_records(spark, data_dir, "workout"))


def workouts_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each workout to the cycle during which it started."""
    return matching.assign_workouts_to_cycles(
        read_landed(spark, data_dir, "cycle", "workout")
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records excluded from the daily table, with the reason for each."""
    return matching.find_orphan_records(read_records(spark, data_dir))


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first landed cycle row per user and date."""
    cycles_with_date = read_table(spark, data_dir, "cycles").selectExpr(
        "user_id",
        f"{eval_once(parse_date('start_at'))} AS date",
        "seq",
        "id",
        "snapshot_at",
        "score_state",
        f"{finite_or_null('score.strain')} AS cycle_strain",
    )
    return ranking.first_row_per_key(
        cycles_with_date.filter("date IS NOT NULL"), daily.DAY_KEY, ["seq"], "rows_seen"
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of each landed sleep as a UTC timestamp, a date, an ISO string and a file name timestamp."""
    start_times = read_table(spark, data_dir, "sleeps").selectExpr(
        "seq", f"{parse_time('start_at')} AS start_utc"
    )
    return start_times.selectExpr(
        "*",
        "date(start_utc) AS date",
        f"{iso_text('start_utc')} AS iso_text",
        f"{file_stamp('start_utc')} AS file_stamp",
    )
