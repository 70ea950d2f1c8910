"""Ingestion volume, heavy-hitter and lag metrics for sizing the store and tuning the polling schedule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.sql import double_literal, to_columns
from vitalspark.functions.times import hours_between
from vitalspark.operators.landed import get_first_seen_versions
from vitalspark.operators.population import approx_quantiles_sql
from vitalspark.operators.ranges import LOOK_BACK_HOURS

_RECORD_SKETCH_BITS = 16


def estimate_landing_lag_percentiles(
    landed: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-endpoint percentiles of the lag, in hours, from a record's update to its first ingestion."""
    lags = get_first_seen_versions(landed).selectExpr(
        "endpoint", f"{hours_between('updated_at', 'first_seen_at')} AS lag"
    )
    return (
        lags.groupBy("endpoint")
        .agg(
            *to_columns(
                "count(*) AS versions",
                f"count_if(lag > {LOOK_BACK_HOURS}) AS over_{LOOK_BACK_HOURS}h",
                f"{approx_quantiles_sql('lag', [p / 100 for p in percentiles])} AS found",
            )
        )
        .selectExpr(
            "* EXCEPT (found)",
            *(f"found[{i}] AS p{p}_hours" for i, p in enumerate(percentiles)),
        )
    )


def find_heavy_hitters(landed: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return users who account for at least ``min_percent`` of an endpoint's rows, using exact counts."""
    user_counts = landed.groupBy("endpoint", "user_id").agg(
        *to_columns("count(*) AS est_rows")
    )
    endpoint_totals = user_counts.groupBy("endpoint").agg(
        *to_columns("sum(est_rows) AS total_rows")
    )
    counts_with_totals = user_counts.join(F.broadcast(endpoint_totals), "endpoint")
    return counts_with_totals.filter(
        f"est_rows * 100 >= total_rows * {double_literal(min_percent)}"
    )


def estimate_distinct_records(landed: DataFrame) -> DataFrame:
    """Count landed rows and estimate distinct records per endpoint, by month and overall (period ``all``)."""
    sketch_expr = f"hll_sketch_agg(xxhash64(user_id, record_id), {_RECORD_SKETCH_BITS})"
    return (
        landed.filter("record_id IS NOT NULL")
        .groupBy(*to_columns("endpoint", "trunc(date(snapshot_at), 'MONTH') AS month"))
        .agg(*to_columns("count(*) AS landed_rows", f"{sketch_expr} AS sketch"))
        .selectExpr(
            "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
        )
        .groupBy("endpoint", "period")
        .agg(
            *to_columns(
                "sum(landed_rows) AS landed_rows",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS est_records",
            )
        )
    )
