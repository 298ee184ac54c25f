"""Date and timestamp helpers. Timestamps are UTC ``timestamp_ntz``, and nothing depends on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    date_sub,
    expr,
    extract,
    lit,
    make_dt_interval,
    month,
    replace,
    substring,
    substring_index,
    timestamp_add,
    trunc,
    unix_micros,
    when,
    year,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def as_utc(value: str | datetime) -> datetime:
    """Convert a datetime or ISO string to a naive UTC datetime. Values with no offset are assumed to be UTC."""
    parsed = datetime.fromisoformat(str(value))
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def timestamp_literal(value: str | datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal."""
    return lit(str(as_utc(value))).cast("timestamp_ntz")


def date_literal(value: str | date) -> Column:
    """Return a date literal."""
    return lit(str(as_utc(str(value)).date())).cast("date")


def min_timestamp() -> Column:
    """Return a sentinel midnight timestamp that precedes all valid timestamps."""
    return timestamp_literal(datetime.min) - interval_literal(days=1)


def interval_literal(**kwargs: int) -> Column:
    """Return a fixed-length interval literal from ``timedelta`` keyword arguments."""
    return expr(f"INTERVAL '{int(timedelta(**kwargs).total_seconds())}' SECOND")


def month_start(date_col: Column) -> Column:
    return trunc(date_col.cast("date"), "month")


def format_month(date_col: Column) -> Column:
    return date_format(date_col.cast("date"), "yyyy-MM")


def month_index(date_col: Column) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return year(date_col.cast("date")) * 12 + month(date_col.cast("date")) - 1


def ceil_to_date(timestamp: Column) -> Column:
    """Return the first date whose midnight is at or after ``timestamp``."""
    floor_date = timestamp.cast("date")
    return when(floor_date.cast("timestamp_ntz") == timestamp, floor_date).otherwise(
        date_add(floor_date, 1)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def microseconds_between(start: Column, end: Column) -> Column:
    return (seconds_between(start, end) * 1_000_000).cast("bigint")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_literal("1970-01-01")
    )


def truncate_to_second(timestamp: Column) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return timestamp - make_dt_interval(secs=extract(lit("second"), timestamp) % 1)


def stamp_text(timestamp: Column) -> Column:
    """Format a UTC timestamp as ISO 8601, e.g. ``2025-03-02T20:00:24+00:00``."""
    truncated = substring_index(timestamp.cast("string"), ".", 1)
    return concat(replace(truncated, lit(" "), lit("T")), lit("+00:00"))


def parse_stamp(text: Column) -> Column:
    """Parse an ISO 8601 string into a UTC timestamp truncated to seconds.

    Return null unless the string is valid and ends in ``Z``, ``+HH:MM`` or ``-HH:MM``.
    """
    local_time = substring(text, 1, 19).try_cast("timestamp_ntz")
    minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    offset = (
        when(text.endswith("Z"), 0)
        .when(substring(text, -6, 1) == "-", -minutes)
        .otherwise(minutes)
    )
    return when(
        text.rlike(_TIMESTAMP_PATTERN), local_time - make_dt_interval(mins=offset)
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string. Return null for invalid dates or other formats."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def is_recent(date_col: Column, as_of: str | date, days: int) -> Column:
    """Check whether a date falls between ``as_of - days`` and ``as_of``, inclusive."""
    return date_col.between(date_sub(date_literal(as_of), days), date_literal(as_of))
