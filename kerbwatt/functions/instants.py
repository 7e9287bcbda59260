"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import date, timedelta


def end_of_day(day: date) -> str:
    """Return the exclusive end of the given UTC day as a timestamp literal."""
    return f"TIMESTAMP_LTZ '{day + timedelta(days=1)} 00:00:00Z'"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), 3600))"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_year(timestamp: str) -> str:
    """Return the UTC year of a timestamp."""
    return f"year({utc_day(timestamp)})"
