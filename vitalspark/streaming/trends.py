"""Streaming jobs over daily records. Each (user, date) record arrives once, possibly late or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitalspark import schemas
from vitalspark.functions.sql import to_columns
from vitalspark.operators.daily import DAY_KEY
from vitalspark.operators.trends import (
    DEFAULT_THRESHOLDS,
    IS_ALERT,
    Thresholds,
    clean_daily,
    flag_days,
)
from vitalspark.operators.weekly import aggregate_weekly
from vitalspark.plans.workspace import Workspace
from vitalspark.schemas import BIGINT, DOUBLE, PUBLISHED_DAILY, STRING
from vitalspark.sinks.buckets import KeyedTable
from vitalspark.streaming.runner import start, start_aggregate

_WEEKLY_ROLLUP_SCHEMA = schemas.struct(
    user_id=BIGINT,
    week=STRING,
    day_count=BIGINT,
    **dict.fromkeys(schemas.WEEK_MEANS, DOUBLE),
    **{
        name: PUBLISHED_DAILY[metric].dataType
        for name, metric in schemas.WEEK_SUMS.items()
    },
)


def alert_table(workspace: Workspace) -> KeyedTable:
    """Return the alerts table maintained by ``start_fatigue_alerts``."""
    return workspace.live_table("alerts", schemas.FLAGGED_DAY, DAY_KEY)


def start_fatigue_alerts(
    daily_df: DataFrame,
    workspace: Workspace,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that maintains a table of all fatigue and high-strain days.

    A late record changes the baselines of subsequent days, so they are re-evaluated and their alerts may be deleted.
    """
    stream_df = clean_daily(daily_df).select(*DAY_KEY, *schemas.TREND_METRICS)
    history = workspace.live_table("alert_history", stream_df.schema, DAY_KEY)
    alerts = alert_table(workspace)

    def upsert_alerts(batch_df: DataFrame, batch_key: str) -> None:
        users_df = (
            history.append(batch_df, batch_key)
            .groupBy("user_id")
            .agg(*to_columns("min(date) AS first_arrival"))
        )
        user_history_df = (
            history.scan(history.buckets_of(users_df))
            .drop("removed")
            .join(users_df, "user_id")
        )
        flagged_df = flag_days(user_history_df, thresholds).filter(
            "date >= first_arrival"
        )
        alerts.upsert(
            flagged_df.selectExpr("*", f"NOT ({IS_ALERT}) AS removed"), batch_key
        )

    return start(stream_df, workspace, "fatigue_alerts", upsert_alerts, interval)


def weekly_table(workspace: Workspace) -> KeyedTable:
    """Return the weekly rollup table maintained by ``start_weekly_rollup``."""
    return workspace.live_table("weekly", _WEEKLY_ROLLUP_SCHEMA, ["user_id", "week"])


def start_weekly_rollup(
    daily_df: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming aggregation that maintains each user's weekly means and totals."""
    weekly_df = aggregate_weekly(clean_daily(daily_df))
    return start_aggregate(
        weekly_df, workspace, "weekly_rollup", weekly_table(workspace), interval
    )
