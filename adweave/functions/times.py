"""Expressions for parsing and formatting log timestamps.

Log timestamps have no time zone. They are represented as integer epoch seconds, so results are
independent of the session time zone and daylight saving time.
"""

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
UNKNOWN_DAY = "unknown"

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_date(text: str) -> str:
    """Parse a strict ``yyyy-MM-dd`` date, or return null if invalid."""
    return rf"CASE WHEN {text} RLIKE r'^{_DATE_PATTERN}\z' THEN try_cast({text} AS DATE) END"


def parse_epoch_seconds(text: str) -> str:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp to epoch seconds, or return null if invalid."""
    return (
        rf"CASE WHEN {text} RLIKE r'^{_TIMESTAMP_PATTERN}\z' "
        f"THEN CAST(try_cast({text} AS TIMESTAMP_NTZ) - {_EPOCH} AS BIGINT) END"
    )


def format_epoch_seconds(seconds: str) -> str:
    """Format epoch seconds as a timestamp string; the inverse of :func:`parse_epoch_seconds`."""
    return f"CAST(timestampadd(SECOND, {seconds}, {_EPOCH}) AS STRING)"


def extract_log_day(text: str) -> str:
    """Extract the ``yyyy-MM-dd`` part of a timestamp, or return ``unknown`` if it is invalid."""
    return f"IF({parse_epoch_seconds(text)} IS NULL, '{UNKNOWN_DAY}', left({text}, 10))"
