"""Aggregate records to one row per cycle, then to one row per user and day.

No step groups by user alone. Cycles are sorted within each user and date, and every other ranking or total is
partially aggregated before the shuffle, so an account shared by many installations does not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalspark import schemas
from vitalspark.functions.sql import double_literal, to_columns, listed
from vitalspark.functions.times import TimeLike, timestamp_literal
from vitalspark.operators.landed import (
    SLEEP_NEED_COLUMNS,
    STAGE_HOURS,
    get_current_records,
)

DAY_KEY = ("user_id", "date")
CYCLE_KEY = ("user_id", "cycle_id")

# Recovery and sleep records join to cycles by cycle id, whereas workouts join by date.
IS_RECOVERY_OR_SLEEP = "(endpoint IN ('recovery', 'sleep'))"

# Sort keys for deduplication: the highest-ranked record is kept, and nulls rank lowest. This selects the newest
# recovery, and prefers a main sleep to a nap, then the latest sleep (not the longest).
RECOVERY_RANK = ("created_at", "seq")
SLEEP_RANK = ("(NOT nap)", "start_at", "seq")

RECOVERY_COLUMNS = (*schemas.RECOVERY_METRICS, "score_user_calibrating")
SLEEP_COLUMNS = (*schemas.SLEEP_METRICS, "sleep_asleep_hours_est")
CYCLE_DETAIL_COLUMNS = (
    "end_at AS cycle_end",
    "timezone_offset",
    "score_state AS cycle_score_state",
)
SLEEP_DETAIL_COLUMNS = (
    "start_at AS sleep_start",
    "end_at AS sleep_end",
    "nap",
    "score_state AS sleep_score_state",
    *schemas.SLEEP_METRICS,
    *SLEEP_NEED_COLUMNS,
    *STAGE_HOURS,
    "sleep_asleep_hours_est",
)
WORKOUT_COLUMNS = (
    "workout_minutes",
    "workout_strain",
    "workout_kj",
    "workout_avg_hr",
    "workout_max_hr",
)

# The record columns required to build the daily table.
DAILY_INPUT_COLUMNS = (
    *(
        "user_id",
        "endpoint",
        "seq",
        "cycle_id",
        "match_date",
        "date",
        "start_at",
        "created_at",
        "nap",
    ),
    *schemas.CYCLE_METRICS,
    *RECOVERY_COLUMNS,
    *SLEEP_COLUMNS,
    *WORKOUT_COLUMNS,
)

RESTATED_METRICS = (*schemas.TREND_METRICS, "workout_count")


def join_key_sql(cycle_id: str = "NULL", day: str = "NULL", seq: str = "NULL") -> str:
    """Return SQL for a join key that uses the cycle id and falls back to the date.

    Rows with neither get a unique key from ``seq``, so they match nothing and avoid null-key skew.
    """
    return f"coalesce({cycle_id} || '/cycle', string({day}) || '/date', string({seq}) || '/row')"


def build_cycle_spine(
    records: DataFrame, detail: Sequence[str] = CYCLE_DETAIL_COLUMNS
) -> DataFrame:
    """Return one row per cycle with its own fields, as the base table for subsequent joins."""
    base_columns = (
        "seq AS cycle_seq",
        "user_id",
        "cycle_id",
        "date",
        "start_at AS cycle_start",
    )
    return records.filter("endpoint = 'cycle'").selectExpr(
        *base_columns, *detail, *schemas.CYCLE_METRICS
    )


def _ranked_struct_sql(
    endpoint: str, rank_columns: Sequence[str], value_columns: Sequence[str]
) -> str:
    """Return SQL for a struct that sorts by ``rank_columns`` and holds ``value_columns``, or null for other endpoints."""
    return f"IF(endpoint = '{endpoint}', struct({listed(rank_columns)}, struct({listed(value_columns)}) AS shown), NULL) AS {endpoint}"


def _join_recovery_and_sleep(
    cycles: DataFrame, records: DataFrame, sleep_columns: Sequence[str], how: str
) -> DataFrame:
    """Join cycles to the top-ranked recovery and sleep per cycle id, or per match date if the id is null."""
    joinable_records = records.filter(
        f"{IS_RECOVERY_OR_SLEEP} AND (cycle_id IS NOT NULL OR match_date IS NOT NULL)"
    )
    candidates = joinable_records.selectExpr(
        "user_id",
        "match_date",
        f"{join_key_sql('cycle_id', 'match_date')} AS slot",
        _ranked_struct_sql("recovery", RECOVERY_RANK, RECOVERY_COLUMNS),
        _ranked_struct_sql("sleep", SLEEP_RANK, sleep_columns),
    )
    nights = candidates.groupBy("slot", "user_id").agg(
        *to_columns(
            "max(match_date) AS match_date",
            "max(recovery).shown AS recovery",
            "max(sleep).shown AS sleep",
        )
    )
    return (
        cycles.selectExpr("*", f"{join_key_sql('cycle_id', seq='cycle_seq')} AS slot")
        .join(nights.hint("merge"), ["slot", "user_id"], how)
        .selectExpr(*cycles.columns, "recovery.*", "sleep.*", "match_date")
    )


def build_wide_cycles(records: DataFrame) -> DataFrame:
    """Return one row per cycle with its latest recovery, its main sleep and that sleep's stage hours."""
    return _join_recovery_and_sleep(
        build_cycle_spine(records), records, SLEEP_DETAIL_COLUMNS, "left"
    ).drop("match_date")


def aggregate_cycles_by_day(cycles: DataFrame) -> DataFrame:
    """Aggregate cycles to one row per user and cycle start date.

    Each metric independently takes its first non-null value, ordered by cycle start, id and ingestion sequence.
    """
    # min_by buffers an ordering value per metric, so a row number is much cheaper than the full sort key.
    sort_key = "cycle_start, cycle_id NULLS LAST, cycle_seq"
    row_number = f"row_number() OVER (PARTITION BY {listed(DAY_KEY)} ORDER BY {sort_key}) AS turn"
    ranked_cycles = cycles.filter("date IS NOT NULL").selectExpr("*", row_number)
    first_values = [
        f"min_by({name}, turn) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in (*schemas.DAY_METRICS, "score_user_calibrating")
    ]
    days = ranked_cycles.groupBy(*DAY_KEY).agg(
        *to_columns(*first_values, "count(cycle_start) AS cycles")
    )
    return days.filter("cycles > 0").drop("cycles")


def aggregate_workouts_by_day(records: DataFrame) -> DataFrame:
    """Aggregate workout totals and heart rates by user and workout start date."""
    return (
        records.filter("endpoint = 'workout' AND date IS NOT NULL")
        .groupBy(*DAY_KEY)
        .agg(
            *to_columns(
                "count(*) AS workout_count",
                "sum(workout_minutes) AS workout_minutes",
                "coalesce(sum(workout_strain), 0) AS workout_strain_sum",
                "coalesce(sum(workout_kj), 0) AS workout_kj_sum",
                "avg(workout_avg_hr) AS workout_avg_hr_mean",
                "max(workout_max_hr) AS workout_max_hr_max",
            )
        )
    )


def join_workouts(days: DataFrame, workouts: DataFrame) -> DataFrame:
    """Left join daily workout totals to the aggregated days. Rest days get totals of 0 and null heart rates."""
    total_columns = schemas.WORKOUT_TOTALS.names
    columns = [
        f"coalesce({name}, 0) AS {name}" if name in total_columns else name
        for name in schemas.FULL_DAILY.names
    ]
    return days.join(workouts.hint("merge"), list(DAY_KEY), "left").selectExpr(*columns)


def build_daily_table(
    records: DataFrame,
    nights: DataFrame | None = None,
    workouts: DataFrame | None = None,
) -> DataFrame:
    """Build the full daily table. Its schema is fixed regardless of which data is missing.

    If given, ``nights`` (recoveries and sleeps) and ``workouts`` override the corresponding rows in ``records``.
    Nights with a ``match_date`` instead of a cycle id remain unmatched in the full outer join and are merged
    with their cycles in the daily aggregation.
    """
    nights, workouts = (
        records if override is None else override for override in (nights, workouts)
    )
    cycles = _join_recovery_and_sleep(
        build_cycle_spine(records, detail=()), nights, SLEEP_COLUMNS, "full"
    )
    days = aggregate_cycles_by_day(
        cycles.selectExpr("* EXCEPT (date)", "coalesce(date, match_date) AS date")
    )
    return join_workouts(days, aggregate_workouts_by_day(workouts))


def select_published_columns(daily: DataFrame) -> DataFrame:
    """Select the user id and the 19 published columns of a daily table, in their fixed order."""
    return daily.selectExpr(*schemas.PUBLISHED_DAILY.names)


def find_restatements(
    landed: DataFrame, published_at: TimeLike, tolerance: float = 1e-9
) -> DataFrame:
    """Return the daily values for dates before ``published_at`` that were changed by rows ingested since then."""
    cutoff = timestamp_literal(published_at)
    metrics_sql = listed(f"double({name}) AS {name}" for name in RESTATED_METRICS)

    def build_version(landed_df: DataFrame, alias: str) -> DataFrame:
        days = build_daily_table(get_current_records(landed_df)).filter(
            f"date < date({cutoff})"
        )
        return days.selectExpr(*DAY_KEY, f"struct({metrics_sql}) AS {alias}")

    old_df = build_version(landed.filter(f"snapshot_at < {cutoff}"), "old")
    new_df = build_version(landed, "new")
    stack_args = listed(
        f"'{name}', old.{name}, new.{name}" for name in RESTATED_METRICS
    )
    return (
        old_df.join(new_df, list(DAY_KEY), "full")
        .selectExpr(
            *DAY_KEY,
            f"stack({len(RESTATED_METRICS)}, {stack_args}) AS (metric, old_value, new_value)",
            "CASE WHEN old IS NULL THEN 'day_added' WHEN new IS NULL THEN 'day_removed'"
            " ELSE 'revised' END AS change",
        )
        .filter(
            "(old_value IS NULL) != (new_value IS NULL)"
            f" OR abs(old_value - new_value) > {double_literal(tolerance)}"
        )
    )
