"""ISO-8601 parsing and formatting, and date and week arithmetic. The session time zone must be UTC."""

from datetime import UTC, date, datetime, timedelta

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")
DEFAULT_WEEK_END = "MON"

# A date with an optional time, up to six fractional digits and a UTC offset. A plain cast is far more lenient.
_TIMESTAMP_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)? *\z"
_ZONE_OFFSET_PATTERN = r"\A[+-]\d\d:\d\d\z"

TimeLike = str | date | datetime


def parse_time(text: str) -> str:
    """Parse an ISO-8601 string as a TIMESTAMP, or null if invalid. The zone defaults to UTC, the time to midnight."""
    return (
        f"IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP), NULL)"
    )


def parse_date(text: str) -> str:
    """Parse an ISO-8601 string and return its UTC date."""
    return f"date({parse_time(text)})"


def iso_text(timestamp: str) -> str:
    """Text like ``2025-06-01T08:05:09+00:00``, with six decimals if there is a fraction."""
    return f"""replace(date_format({timestamp}, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"), '.000000', '')"""


def file_stamp(timestamp: str) -> str:
    """Format a timestamp as ``2025-06-01T08-05-09Z``, which sorts chronologically and is safe in file names."""
    return f"""date_format({timestamp}, "yyyy-MM-dd'T'HH-mm-ss'Z'")"""


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def hours_between(start: str, end: str) -> str:
    """Return the fractional hours from ``start`` to ``end``."""
    return f"({micros_between(start, end)} / {MICROS_PER_HOUR})"


def local_date(timestamp: str, offset: str) -> str:
    """Return the date of a timestamp at a UTC offset such as ``-06:00``. Malformed offsets are treated as UTC."""
    abs_minutes = f"int(substr({offset}, 2, 2)) * 60L + int(substr({offset}, 5, 2))"
    minutes = f"IF({offset} RLIKE r'{_ZONE_OFFSET_PATTERN}', IF(startswith({offset}, '-'), -1, 1) * ({abs_minutes}), 0)"
    return f"date(timestamp_micros(unix_micros({timestamp}) + {minutes} * {MICROS_PER_MINUTE}))"


def week_end_date(day: str, week_end: str = DEFAULT_WEEK_END) -> str:
    """Return the last date of the week containing ``day``, for weeks ending on the weekday ``week_end``."""
    if week_end.upper() not in WEEKDAYS:
        raise ValueError(f"week_end must be one of {WEEKDAYS}, not {week_end!r}")
    return f"next_day(date_sub({day}, 1), '{week_end}')"


def week_label(last_day: str) -> str:
    """Format the first and last dates of the week ending on ``last_day`` as ``YYYY-MM-DD/YYYY-MM-DD``."""
    return f"concat(string(date_sub({last_day}, 6)), '/', string({last_day}))"


def to_instant(value: TimeLike) -> datetime:
    """Convert an argument to a timezone-aware UTC datetime. Unlike invalid data, invalid arguments raise ValueError."""
    parsed = datetime.fromisoformat(
        value.strip() if isinstance(value, str) else value.isoformat()
    )
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def timestamp_literal(value: TimeLike) -> str:
    """Convert a date, datetime or ISO-8601 string to a TIMESTAMP expression."""
    micros = (to_instant(value) - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )
    return f"timestamp_micros({micros}L)"
