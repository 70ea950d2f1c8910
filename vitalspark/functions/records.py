"""SQL expressions for values derived from the fields of a single record."""

from vitalspark.functions.times import MICROS_PER_MINUTE, micros_between

MILLIS_PER_MINUTE = 60_000
MILLIS_PER_HOUR = 3_600_000


def record_id(endpoint: str, source_id: str, cycle_id: str, sleep_id: str) -> str:
    """Return the record ID. Recoveries have no source ID and use the composite key ``cycle_id[:sleep_id]``."""
    composite_key = f"concat({cycle_id}, coalesce(concat(':', {sleep_id}), ''))"
    return f"IF({endpoint} = 'recovery', {composite_key}, {source_id})"


def millis_to_hours(millis: str) -> str:
    """Convert milliseconds to fractional hours."""
    return f"({millis} / {MILLIS_PER_HOUR})"


def asleep_hours(in_bed_millis: str, awake_millis: str) -> str:
    """Return hours in bed minus hours awake, which can exceed the sum of the recorded sleep stages."""
    return f"({millis_to_hours(in_bed_millis)} - {millis_to_hours(awake_millis)})"


def workout_minutes(duration_millis: str, start: str, end: str) -> str:
    """Return a workout's reported duration in minutes, falling back to ``end - start`` and then to 0."""
    elapsed_minutes = f"{micros_between(start, end)} / {MICROS_PER_MINUTE}"
    return f"coalesce({duration_millis} / {MILLIS_PER_MINUTE}, {elapsed_minutes}, 0)"
