"""SQL expressions for wall-clock timestamp arithmetic, independent of the session time zone."""

from datetime import datetime

# Reports are scheduled at this time of day, Monday to Friday.
_REPORT_TIME = "INTERVAL '11:30' HOUR TO MINUTE"


def time_literal(timestamp: datetime) -> str:
    """Format a wall-clock time as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"


def hours_between(start: str, end: str) -> str:
    """Return fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"((({end} - {start}) DIV INTERVAL 1 MICROSECOND) / 3.6e9)"


def hour_number(timestamp: str) -> str:
    """Return a timestamp's hourly bucket, as whole wall-clock hours since 1970-01-01."""
    return f"(unix_date(CAST({timestamp} AS DATE)) * 24L + hour({timestamp}))"


def parse_log_timestamp(text: str) -> str:
    """Parse a timestamp in the change log's format; null for other formats or invalid dates."""
    pattern = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{6})?\z"
    return f"IF({text} RLIKE r'{pattern}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def is_report_day(day: str) -> str:
    """Test whether a date is a weekday (Monday to Friday)."""
    return f"weekday({day}) < 5"


def report_time_on(day: str) -> str:
    """Return the scheduled report timestamp for a date."""
    return f"(CAST({day} AS TIMESTAMP_NTZ) + {_REPORT_TIME})"


def next_report_time(timestamp: str) -> str:
    """Return the first scheduled report time at or after a timestamp."""
    day = f"date_add(CAST({timestamp} - {_REPORT_TIME} - INTERVAL 1 MICROSECOND AS DATE), 1)"
    return report_time_on(f"IF({is_report_day(day)}, {day}, next_day({day}, 'Monday'))")
