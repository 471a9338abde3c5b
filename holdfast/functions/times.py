"""Timestamp helpers. Values are stored as timezone-naive UTC and do not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
_ZONE_SUFFIX = r"(?:Z|[+-]\d\d:\d\d)\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would interpret the datetime in the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def as_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), time_literal(_EPOCH)
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC, assuming UTC if it has no offset; null if it is invalid."""
    utc_timestamp = as_utc(text.try_cast("timestamp"))
    return F.when(text.rlike(_ZONE_SUFFIX), utc_timestamp).otherwise(
        text.try_cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(20,6)")
