"""Trimming, strict number parsing, masking and truncation of text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]+"
PLAIN_DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"

MAX_PAYLOAD_LENGTH = 10_240
TRUNCATION_SUFFIX = "...[truncated]"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return F.regexp_extract(text, r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?", 0)


def is_blank(text: Column) -> Column:
    """Return whether the text is null or empty after trimming."""
    return ~F.coalesce(F.rlike(text, F.lit(r"[^\x00-\x20]")), F.lit(False))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def non_blank(text: Column) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return null_if_empty(trimmed(text))


def matches_whole(text: Column, pattern: str) -> Column:
    """Return whether a regex matches the entire text, including any trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the substrings; false for null."""
    return F.coalesce(
        F.rlike(text, F.lit("|".join(map(re.escape, substrings)))), F.lit(False)
    )


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as a bigint; null for anything else, including padded text."""
    return F.when(matches_whole(text, INTEGER_PATTERN), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse a plain decimal as a double; null for exponents, padded text, 'NaN' and the like."""
    return F.when(matches_whole(text, PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def masked(secret: Column) -> Column:
    """Mask all but a secret's first and last four characters, or return `***` if too short."""
    hidden_length = F.length(secret) - 8
    mask = F.repeat(F.lit("*"), F.least(hidden_length, F.lit(10)))
    masked_secret = F.concat(F.left(secret, F.lit(4)), mask, F.right(secret, F.lit(4)))
    return F.when(hidden_length > 0, masked_secret).otherwise("***")


def truncate_payload(payload: Column, limit: int = MAX_PAYLOAD_LENGTH) -> Column:
    """Truncate a dead-letter payload to `limit` characters, appending a marker if truncated."""
    truncated = F.concat(F.left(payload, F.lit(limit)), F.lit(TRUNCATION_SUFFIX))
    return F.when(F.length(payload) > limit, truncated).otherwise(payload)
