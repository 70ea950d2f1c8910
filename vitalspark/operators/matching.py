"""Alternative joins between records and cycles: one-to-many, by date, by time interval and by local date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalspark import schemas
from vitalspark.functions.sql import to_columns, listed, eval_once
from vitalspark.functions.times import hours_between, local_date
from vitalspark.operators.daily import (
    CYCLE_KEY,
    DAY_KEY,
    IS_RECOVERY_OR_SLEEP,
    RECOVERY_RANK,
    SLEEP_COLUMNS,
    SLEEP_RANK,
    WORKOUT_COLUMNS,
    build_cycle_spine,
    build_daily_table,
    join_key_sql,
)
from vitalspark.operators.landed import get_current_records
from vitalspark.operators.ranking import top_per_key
from vitalspark.operators.skew import (
    MAX_GROUP_ROWS,
    RunningAggregate,
    join_group_summary,
    has_large_group,
    with_running_aggregates,
)
from vitalspark.session import materialize

_RECOVERY_OUTPUT = ("seq AS recovery_seq", *schemas.RECOVERY_METRICS)
_SLEEP_OUTPUT = ("seq AS sleep_seq", "start_at AS sleep_start", "nap", *SLEEP_COLUMNS)


def get_latest_recoveries(records: DataFrame) -> DataFrame:
    """Return the latest recovery for each cycle id, even if that cycle has not been ingested."""
    recoveries = records.filter("endpoint = 'recovery' AND cycle_id IS NOT NULL")
    latest = top_per_key(recoveries, CYCLE_KEY, RECOVERY_RANK)
    return latest.selectExpr(*CYCLE_KEY, "created_at", *_RECOVERY_OUTPUT)


def get_main_sleeps(records: DataFrame) -> DataFrame:
    """Return the main sleep for each cycle id, even if that cycle has not been ingested. Falls back to a nap."""
    sleeps = records.filter("endpoint = 'sleep' AND cycle_id IS NOT NULL")
    return top_per_key(sleeps, CYCLE_KEY, SLEEP_RANK).selectExpr(
        *CYCLE_KEY, *_SLEEP_OUTPUT
    )


def join_recovery_by_cycle(
    landed: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Left join current cycles to their current recoveries, ranked latest first. Unmatched cycles get rank 0.

    Uses running aggregates instead of a join, with each cycle sorted after its recoveries, so that a
    skewed cycle key can be split.
    """
    is_skewed = has_large_group(
        landed.filter("endpoint = 'recovery'"), CYCLE_KEY, max_group_rows
    )
    cycles_and_recoveries = get_current_records(landed).filter(
        "endpoint = 'cycle' OR endpoint = 'recovery' AND cycle_id IS NOT NULL"
    )
    keyed = cycles_and_recoveries.selectExpr(
        *CYCLE_KEY,
        "IF(cycle_id IS NULL, seq, NULL) AS lone_seq",
        "endpoint = 'cycle' AS is_cycle",
        "date",
        *RECOVERY_RANK,
        *schemas.RECOVERY_METRICS,
    )
    ranked = with_running_aggregates(
        keyed,
        ("cycle_id", "user_id", "lone_seq"),
        order=("is_cycle", *RECOVERY_RANK),
        split=is_skewed,
        rows_before=RunningAggregate("sum", "1"),
        rows_after=RunningAggregate("sum", "1", "after"),
        cycle_seq=RunningAggregate("max", "IF(is_cycle, seq, NULL)", "after"),
        cycle_date=RunningAggregate("max", "IF(is_cycle, date, NULL)", "after"),
    )
    return ranked.filter(
        "IF(is_cycle, rows_before = 0, cycle_seq IS NOT NULL)"
    ).selectExpr(
        "IF(is_cycle, seq, cycle_seq) AS cycle_seq",
        "int(rows_after) AS recovery_rank",
        *CYCLE_KEY,
        "IF(is_cycle, date, cycle_date) AS date",
        "IF(is_cycle, NULL, seq) AS recovery_seq",
        *schemas.RECOVERY_METRICS,
    )


def _join_by_date(
    records: DataFrame,
    endpoint: str,
    time_columns: Sequence[str],
    rank_by: Sequence[str],
    output_columns: Sequence[str],
) -> DataFrame:
    """Left join each cycle to the top-ranked record for its date, using one of ``time_columns`` per user.

    That column is the first that is non-null in any of the user's records. Records are first ranked within
    their own first non-null column, which leaves few enough rows per user to choose between the columns.
    """
    date_candidates = listed(
        f"IF({name} IS NULL, NULL, struct({priority} AS choice, date({name}) AS date))"
        for priority, name in enumerate(time_columns)
    )
    dated = (
        records.filter(f"endpoint = '{endpoint}'")
        .selectExpr(
            "* EXCEPT (date)", f"{eval_once(f'coalesce({date_candidates})')} AS dating"
        )
        .filter("dating IS NOT NULL")
        .selectExpr("* EXCEPT (dating)", "dating.*")
    )
    top_records = (
        top_per_key(dated, (*DAY_KEY, "choice"), rank_by)
        .selectExpr("*", "min(choice) OVER (PARTITION BY user_id) AS user_choice")
        .filter("choice = user_choice")
        .selectExpr(*DAY_KEY, *output_columns)
    )
    cycles = build_cycle_spine(records).selectExpr(
        "*", f"{join_key_sql(day='date', seq='cycle_seq')} AS slot"
    )
    keyed_records = top_records.selectExpr(
        "* EXCEPT (date)", f"{join_key_sql(day='date')} AS slot"
    )
    return cycles.join(keyed_records, ["slot", "user_id"], "left").selectExpr(
        "cycle_seq", *top_records.columns
    )


def join_recovery_by_date(records: DataFrame) -> DataFrame:
    """Join each cycle to the latest recovery for its date, for data without usable cycle keys."""
    return _join_by_date(
        records,
        "recovery",
        ("created_at", "updated_at"),
        RECOVERY_RANK,
        _RECOVERY_OUTPUT,
    )


def join_sleep_by_date(records: DataFrame) -> DataFrame:
    """Join each cycle to the main sleep for its date, for data without usable cycle keys."""
    time_columns = ("start_at", "end_at", "created_at", "updated_at")
    return _join_by_date(records, "sleep", time_columns, SLEEP_RANK, _SLEEP_OUTPUT)


def _asof_join_workouts_to_cycles(
    landed: DataFrame,
    workout_columns: Sequence[str],
    cycle_columns: Sequence[str],
    max_group_rows: int,
) -> DataFrame:
    """As-of join each current workout to the user's latest ``cycle`` that started at or before it.

    Cycles and workouts are sorted into one timeline, with cycles first when timestamps tie.
    """
    rows = landed.filter("endpoint IN ('cycle', 'workout')")
    cycle_struct = f"IF(endpoint = 'cycle', struct(start_at, seq, {listed(cycle_columns)}), NULL) AS own_cycle"
    timeline = get_current_records(rows).filter("start_at IS NOT NULL")
    return with_running_aggregates(
        timeline.selectExpr(
            "user_id", "start_at", "endpoint", "seq", cycle_struct, *workout_columns
        ),
        ["user_id"],
        order=["start_at", "endpoint", "seq"],
        split=has_large_group(rows, ["user_id"], max_group_rows),
        cycle=RunningAggregate("max", "own_cycle"),
    ).filter("endpoint = 'workout'")


def assign_workouts_to_cycles(
    landed: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Assign each current workout to the latest cycle started by its start time, unless that cycle had ended."""
    return (
        _asof_join_workouts_to_cycles(
            landed, [], ["cycle_id", "end_at"], max_group_rows
        )
        .selectExpr("*", "IF(cycle.end_at <= start_at, NULL, cycle) AS during")
        .selectExpr(
            "seq AS workout_seq",
            "user_id",
            "date(start_at) AS workout_date",
            "during.seq AS cycle_seq",
            "during.cycle_id",
            "date(during.start_at) AS cycle_date",
            f"{hours_between('during.start_at', 'start_at')} AS hours_into_cycle",
        )
    )


def build_local_daily_table(
    landed: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build the daily table by each user's local date. Workouts use the preceding cycle's time zone offset."""
    local_date_expr = f"{local_date('start_at', 'timezone_offset')} AS date"
    local_records = get_current_records(landed).selectExpr(
        "* EXCEPT (date)", local_date_expr
    )
    workouts = _asof_join_workouts_to_cycles(
        landed, WORKOUT_COLUMNS, ["timezone_offset"], max_group_rows
    ).selectExpr("*", f"{local_date('start_at', 'cycle.timezone_offset')} AS date")
    return build_daily_table(local_records, workouts=workouts)


def find_orphan_records(records: DataFrame) -> DataFrame:
    """Return the records that cannot be joined into the daily table, each with a ``reason``."""
    keyed = materialize(records.select("endpoint", "seq", *CYCLE_KEY, "date"))
    cycle_keys = (
        keyed.filter("endpoint = 'cycle' AND date IS NOT NULL")
        .selectExpr(
            "user_id",
            f"explode(array({join_key_sql('cycle_id')}, {join_key_sql(day='date')})) AS slot",
        )
        .groupBy("user_id", "slot")
        .agg(*to_columns("count(*) AS weight", "count(*) AS cycles"))
    )
    join_key = f"IF({IS_RECOVERY_OR_SLEEP}, {join_key_sql('cycle_id', seq='seq')}, {join_key_sql(day='date', seq='seq')})"
    candidates = keyed.filter("endpoint != 'cycle' OR date IS NULL").selectExpr(
        "*", f"{join_key} AS slot"
    )
    reason = f"""CASE
        WHEN {IS_RECOVERY_OR_SLEEP} THEN IF(cycle_id IS NULL, 'no_cycle_key', 'no_cycle')
        ELSE IF(date IS NULL, 'no_start', 'no_cycle_on_date') END"""
    return (
        join_group_summary(
            candidates, cycle_keys, ["user_id", "slot"], spread_by=["seq"]
        )
        .filter("cycles IS NULL")
        .selectExpr("endpoint", "seq", "user_id", f"{reason} AS reason")
    )
