"""ISO 8601 timestamp formatting and parsing, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_SECONDS_LENGTH = len("2025-01-01 00:00:00")
_MICROSECONDS_LENGTH = len("2025-01-01 00:00:00.000000")
_ZONED_TIMESTAMP_PATTERN = (
    r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
    r"(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])\z"
)


def format_iso_timestamp(local_time: Column, separator: str = "T") -> Column:
    """Format a ``timestamp_ntz`` as YYYY-MM-DDTHH:MM:SS, adding six fractional digits if microseconds are nonzero."""
    text = F.replace(local_time.cast("string"), F.lit(" "), F.lit(separator))
    return F.when(
        F.length(text) > _WHOLE_SECONDS_LENGTH, F.rpad(text, _MICROSECONDS_LENGTH, "0")
    ).otherwise(text)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def timestamp_literal(run_time: datetime | None = None) -> Column:
    """Return ``run_time`` (default: now) as a constant ``timestamp`` for a run. Naive datetimes are treated as UTC."""
    run_time = run_time or datetime.now(UTC)
    return F.lit(run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC))


def parse_zoned_time(text: Column) -> Column:
    """Parse an ISO timestamp ending in Z or an offset into a ``timestamp_ntz`` in UTC. Other input returns null."""
    local_time = F.regexp_extract(text, _ZONED_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    utc_offset = F.replace(
        F.regexp_extract(text, _ZONED_TIMESTAMP_PATTERN, 2), F.lit("Z"), F.lit("+00:00")
    )
    return local_time - utc_offset.try_cast("interval hour to minute")
