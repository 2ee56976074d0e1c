"""UTC calendar arithmetic that ignores the session's time zone."""

from guildbook.functions.expressions import floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def period_number(timestamp: str, period_seconds: int) -> str:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor_div(f"unix_seconds({timestamp})", period_seconds)


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds({period_number(timestamp, SECONDS_PER_HOUR)} * {SECONDS_PER_HOUR})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_number(timestamp, SECONDS_PER_DAY)}))"


def utc_week(timestamp: str) -> str:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return f"trunc({utc_day(timestamp)}, 'week')"


def utc_month(timestamp: str) -> str:
    """Return the first date of the timestamp's UTC month."""
    return f"trunc({utc_day(timestamp)}, 'month')"


def nearest_second(timestamp: str) -> str:
    """Round a timestamp to the nearest second, with ties going to the later second."""
    shifted_micros = f"(unix_micros({timestamp}) + {MICROS_PER_SECOND // 2})"
    return f"timestamp_seconds({floor_div(shifted_micros, MICROS_PER_SECOND)})"
