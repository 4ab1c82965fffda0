"""UTC timestamp functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

# Timestamp formats used in published records and reports.
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ssXXX"
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_LOCAL_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"


def parse_event_time(text: Column) -> Column:
    """Parse a full ISO-8601 timestamp, assuming UTC if it has no offset. Return null for any other input.

    Spark's cast alone would also accept ``2026``, ``10:00:00`` and padded text.
    """
    with_offset = F.when(text.rlike(_LOCAL_TIME + _OFFSET + r"\z"), text)
    return with_offset.when(
        text.rlike(_LOCAL_TIME + r"\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period of length ``seconds``."""
    return F.timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def start_of_date(date: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(date).cast("long") * DAY)


def hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(period_number(timestamp, HOUR), 24).cast("int")


def truncate_to_millis(timestamp: Column | str) -> Column:
    return F.timestamp_millis(F.unix_millis(timestamp))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format a non-null timestamp in UTC. ``date_format`` would use the session time zone."""
    return F.to_csv(
        F.struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"}
    )


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 with microsecond precision, omitting the fraction for whole seconds."""
    is_whole_second = F.unix_micros(timestamp) % MICROS == 0
    return F.when(is_whole_second, format_utc(timestamp, ISO_SECONDS)).otherwise(
        format_utc(timestamp, ISO_MICROS)
    )
