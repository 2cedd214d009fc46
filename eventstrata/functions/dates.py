"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    regexp_replace,
    split,
    timestamp_micros,
    trunc,
    try_make_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from eventstrata.functions.values import evaluate_once

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# An ISO 8601 timestamp in basic or extended format, with optional minutes and seconds.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d)(?::?(\d\d)(?::?([0-5]\d)(?:[.,](\d{1,6})\d*)?)?)?"
    r"(Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?)?\z"
)

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the `seconds`-wide, epoch-aligned bucket containing `timestamp`."""
    return floor(unix_seconds(timestamp) / seconds)


def to_local_date(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the local date of `timestamp` in `zone`."""
    local_ts = timestamp if zone == "UTC" else from_utc_timestamp(timestamp, zone)
    return date_from_unix_date(time_bucket(local_ts, DAY).cast("int"))


def date_literal(day: date | None) -> Column:
    """Return `day` as a literal, cast from a string since PySpark can't pass years before 1000."""
    return lit(day and day.isoformat()).cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")


def is_within_seconds(
    seconds: int, start_ts: Column | str, end_ts: Column | str
) -> Column:
    """Check whether `end_ts` is at most `seconds` after `start_ts`, with microsecond precision."""
    return unix_micros(end_ts) - unix_micros(start_ts) <= seconds * MICROS_PER_SECOND


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact `duration` to `timestamp`; an interval would depend on the session time zone."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def parse_strict_date(text: Column) -> Column:
    """Parse `text` strictly as a yyyy-MM-dd date, returning null if it is invalid."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column, zone: str = "UTC") -> Column:
    """Parse an ISO 8601 timestamp, assuming `zone` if it has no offset. Return null if invalid."""

    def build_timestamp(parts: Column) -> Column:
        int_parts = (concat(lit("0"), parts[i]).cast("int") for i in range(5))
        seconds = concat(lit("0"), parts[5], lit("."), parts[6]).cast("decimal(8, 6)")
        offset = when(parts[7] == "", zone).otherwise(parts[7])
        return try_make_timestamp(*int_parts, seconds, offset)

    parts = split(
        regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1 $2 $3 $4 $5 $6 $7 $8"), " "
    )
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), evaluate_once(parts, build_timestamp)
    )


def is_in_supported_range(timestamp: Column, zone: str = "UTC") -> Column:
    """Check whether `timestamp` falls within the years 1 to 9999 in both UTC and `zone`."""
    in_utc_range = unix_seconds(timestamp).between(_FIRST_SECOND, _LAST_SECOND)
    return (
        in_utc_range
        if zone == "UTC"
        else in_utc_range & is_in_supported_range(from_utc_timestamp(timestamp, zone))
    )
