"""Sleep metrics not in the daily table: all stage and sleep need fields, naps, and sleep shortfall."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.json_text import number_value, object_entries
from vitalspark.functions.numbers import finite_or_null
from vitalspark.functions.sql import to_columns, let, listed
from vitalspark.functions.times import (
    DEFAULT_WEEK_END,
    parse_time,
    week_end_date,
    week_label,
)
from vitalspark.operators.daily import (
    CYCLE_KEY,
    SLEEP_RANK,
    build_cycle_spine,
    join_key_sql,
)
from vitalspark.operators.dialects import get_current_snapshot_records
from vitalspark.operators.landed import deduplicate_landed_rows, get_current_records
from vitalspark.operators.ranking import top_per_key
from vitalspark.operators.snapshots import parse_entry_records
from vitalspark.schemas import NESTED_SCORE_PREFIXES
from vitalspark.session import stage

CYCLE_ROW_COLUMNS = ("user_id", "file_name", "pos", "date")

# Above this cardinality, keys are data rather than schema and belong in long format, as in ``payloads.score_values``.
MAX_DETAIL_COLUMNS = 10_000

_MILLIS_PER_HOUR = 3_600_000


def get_records_with_details(entries: DataFrame) -> DataFrame:
    """Return the current cycles and sleeps of users who pass build validation, with a ``details`` map per sleep.

    The map holds each stage summary and sleep need field, keyed by column name, with its numeric value or null.
    """
    value_expr = let("number", number_value("entry.value"), finite_or_null("number"))
    map_entry_exprs = (
        f"transform({object_entries(f'record.score.{field}')}, entry -> struct('{prefix}' || entry.key, {value_expr}))"
        for field, prefix in NESTED_SCORE_PREFIXES.items()
    )
    score_ddl = f"score STRUCT<{listed(f'{field}: VARIANT' for field in NESTED_SCORE_PREFIXES)}>"
    details = parse_entry_records(
        entries.filter("endpoint = 'sleep'"), score_ddl
    ).selectExpr(
        "user_id",
        "file_name",
        "pos",
        f"map_from_entries(concat({listed(map_entry_exprs)})) AS details",
    )
    records = get_current_snapshot_records(entries).filter(
        "endpoint IN ('cycle', 'sleep')"
    )
    keyed_records = records.selectExpr(
        "seq.*", "seq", "endpoint", *CYCLE_KEY, "match_date", "date", "start_at", "nap"
    )
    return stage(
        keyed_records.join(details, ["user_id", "file_name", "pos"], "left"),
        "details",
        partition_by=["endpoint"],
    )


def collect_detail_names(records: DataFrame) -> list[str]:
    """Collect the sorted distinct keys of ``details``, including keys whose values are all null."""
    names = (
        records.selectExpr("explode(map_keys(details))")
        .distinct()
        .take(MAX_DETAIL_COLUMNS + 1)
    )
    if len(names) > MAX_DETAIL_COLUMNS:
        raise ValueError(
            f"The sleeps have over {MAX_DETAIL_COLUMNS} distinct keys, too many for a column each"
        )
    return sorted(name for (name,) in names)


def join_sleep_details(records: DataFrame) -> DataFrame:
    """Join each cycle to its main sleep's ``details`` by cycle ID, or by date if the sleeps have no cycle ID."""
    sleeps = records.filter(
        "endpoint = 'sleep' AND (cycle_id IS NOT NULL OR match_date IS NOT NULL)"
    )
    keyed_sleeps = sleeps.selectExpr(
        "*", f"{join_key_sql('cycle_id', 'match_date')} AS slot"
    )
    main_sleeps = top_per_key(keyed_sleeps, ("slot", "user_id"), SLEEP_RANK)
    # All of a user's sleeps use the same type of join key, so at most one of a cycle's two keys matches.
    join_keys_expr = f"explode(array({join_key_sql('cycle_id', seq='seq')}, {join_key_sql(day='date', seq='seq')})) AS slot"
    return (
        records.filter("endpoint = 'cycle'")
        .selectExpr(*CYCLE_ROW_COLUMNS, join_keys_expr)
        .join(
            main_sleeps.select("slot", "user_id", "details"),
            ["slot", "user_id"],
            "left",
        )
        .groupBy(*CYCLE_ROW_COLUMNS)
        .agg(*to_columns("any_value(details, true) AS details"))
    )


def expand_detail_columns(cycles: DataFrame, names: Sequence[str]) -> DataFrame:
    """Flatten the ``details`` map into one column per key in ``names``."""
    return cycles.select(
        *CYCLE_ROW_COLUMNS,
        *(F.try_element_at("details", F.lit(name)).alias(name) for name in names),
    )


def compute_sleep_shortfall(
    landed: DataFrame, week_end: str = DEFAULT_WEEK_END
) -> DataFrame:
    """Compare each user's weekly sleep, including naps and secondary sleeps, with the need on their main sleeps.

    Only cycles with a date, a sleep need and a main sleep of known duration are included.
    """

    def millis_sql(field: str) -> str:
        return f"CAST({field}_milli AS DECIMAL(20))"

    light, deep, rem = (
        millis_sql(f"stage_total_{name}_sleep_time")
        for name in ("light", "slow_wave", "rem")
    )
    sleeps = deduplicate_landed_rows(landed.filter("endpoint = 'sleep'")).selectExpr(
        *CYCLE_KEY,
        "nap",
        "seq",
        f"{parse_time('start_at')} AS start_at",
        f"{millis_sql('stage_total_in_bed_time')} - {millis_sql('stage_total_awake_time')} AS length",
        f"{millis_sql('sleep_needed_baseline')} + {millis_sql('sleep_needed_from_strain')} AS need",
        f"{deep} AS deep",
        f"{rem} AS rem",
        f"{light} + {deep} + {rem} AS staged",
    )
    sleep_per_cycle = sleeps.groupBy("cycle_id", "user_id").agg(
        *to_columns(
            f"max(struct({listed(SLEEP_RANK)}, length, need, deep, rem, staged)) AS main",
            "sum(length) AS slept",
            "coalesce(sum(length) FILTER (WHERE nap), 0) AS napped",
        )
    )
    avg_columns = {"need": "main.need", "slept": "slept", "nap": "napped"}
    share_exprs = (
        f"try_divide(double(sum(main.{sleep_stage}) FILTER (WHERE main.staged IS NOT NULL)), sum(main.staged)) AS {name}"
        for sleep_stage, name in (("deep", "slow_wave_share"), ("rem", "rem_share"))
    )
    return (
        build_cycle_spine(get_current_records(landed), detail=())
        .join(sleep_per_cycle, ["cycle_id", "user_id"])
        .filter(
            "date IS NOT NULL AND main.need IS NOT NULL AND main.length IS NOT NULL"
        )
        .groupBy(
            *to_columns(
                "user_id", f"{week_label(week_end_date('date', week_end))} AS week"
            )
        )
        .agg(
            *to_columns(
                "count(*) AS cycle_count",
                *(
                    f"avg(double({column})) / {_MILLIS_PER_HOUR} AS avg_{name}_hours"
                    for name, column in avg_columns.items()
                ),
                "count_if(slept < main.need) AS short_cycles",
                f"double(sum(greatest(main.need - slept, 0))) / {_MILLIS_PER_HOUR} AS shortfall_hours",
                *share_exprs,
            )
        )
    )
