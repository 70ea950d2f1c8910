"""Classification of sleeps as naps or main sleeps, for records that lack the ``nap`` flag."""

from pyspark.sql import DataFrame

from vitalspark.functions.sql import double_literal
from vitalspark.functions.times import TimeLike, hours_between, timestamp_literal
from vitalspark.models import linear
from vitalspark.session import materialize

# Durations are capped here, since additional hours do not change the likelihood of a nap.
_LONG_SLEEP_HOURS = 8


def classify_naps(records: DataFrame, learn_before: TimeLike) -> DataFrame:
    """Train on the labelled sleeps that start before ``learn_before`` and classify all other sleeps.

    The features are the elapsed time from start to end and the scored time in bed. If either is
    missing or invalid, it falls back to the other.
    """
    elapsed = f"IF(end_at > start_at, {hours_between('start_at', 'end_at')}, NULL)"
    in_bed = (
        "IF(stage_total_in_bed_time_hours > 0, stage_total_in_bed_time_hours, NULL)"
    )
    sleeps = materialize(
        records.filter(
            "endpoint = 'sleep' AND start_at IS NOT NULL AND end_at IS NOT NULL"
        ).selectExpr(
            "seq",
            "user_id",
            "nap",
            f"nap IS NOT NULL AND start_at < {timestamp_literal(learn_before)} AS is_example",
            f"least(coalesce({elapsed}, {in_bed}), {_LONG_SLEEP_HOURS}) AS hours",
            f"least(coalesce({in_bed}, {elapsed}), {_LONG_SLEEP_HOURS}) AS hours_in_bed",
        )
    )
    model = linear.fit(
        sleeps.filter("is_example"),
        "nap",
        ["hours", "hours_in_bed"],
        logistic=True,
        fallback=0,
    )
    # Naps are the minority class. Using their base rate as the threshold keeps both classes' error rates low.
    predicted_nap = f"{model.prediction} > {double_literal(min(model.base_rate, 0.5))} AS predicted_nap"
    return sleeps.filter("NOT is_example").selectExpr(
        "seq", "user_id", "nap", predicted_nap
    )
