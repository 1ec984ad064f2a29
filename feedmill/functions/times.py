"""Timestamp parsing and bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.numbers import floor_div
from feedmill.functions.text import matches_whole

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

RFC_3339_PATTERN = r"\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(?:\.\d+)?(?:[Zz]|[+-]\d\d:\d\d)"
HTTP_DATE_PATTERN = r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d\d [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d GMT)\z"


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp such as `2025-05-13T20:00:00.5+02:00`; null if invalid."""
    normalized = F.translate(text, "tz", "TZ")
    return F.when(
        matches_whole(text, RFC_3339_PATTERN), normalized.try_cast("timestamp")
    )


def parse_http_date(text: Column) -> Column:
    """A header date such as `Tue, 13 May 2025 18:00:00 GMT`; null for anything else."""
    return F.try_to_timestamp(
        F.regexp_extract(text, HTTP_DATE_PATTERN, 1), F.lit("dd MMM yyyy HH:mm:ss z")
    )


def period_number(timestamp: Column, period_micros: Column | int) -> Column:
    """Return the index of the epoch-aligned period that contains the timestamp."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def period_start(timestamp: Column, period_micros: Column | int) -> Column:
    """Return the start of the epoch-aligned period that contains the timestamp."""
    return F.timestamp_micros(period_number(timestamp, period_micros) * period_micros)


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def format_utc(timestamp: Column, pattern: str) -> Column:
    """Format the timestamp in UTC using the given pattern."""
    return F.date_format(F.to_utc_timestamp(timestamp, F.current_timezone()), pattern)
