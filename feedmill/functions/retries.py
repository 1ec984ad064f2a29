"""Retry policy expressions: retryable failure classification, backoff and jitter."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.text import matches_whole, non_blank, trimmed

# HTTP statuses that are retried under every policy, and non-I/O exceptions, which are not retried.
ALWAYS_RETRYABLE_STATUSES = (401, 408, 429, 502, 503, 504)
NON_RETRYABLE_ERRORS = (
    "RuntimeException",
    "IllegalArgumentException",
    "IllegalStateException",
    "CertificateException",
)
DEFAULT_RETRY_STATUSES = "400-"
CONSTANT_POLICY = "CONSTANT_VALUE"
MAX_BACKOFF_MS = 60_000
_JITTER_STEPS = 1_000_000


def parse_status_ranges(setting: Column) -> Column:
    """Parse a setting like `404, 500-` into an array of `(low, high)`, skipping invalid entries."""
    entries = F.split(
        F.coalesce(non_blank(setting), F.lit(DEFAULT_RETRY_STATUSES)), ","
    )
    valid_entries = F.filter(
        F.transform(entries, trimmed), lambda e: matches_whole(e, r"\d+(?:-\d*)?")
    )

    def parse_bounds(entry: Column) -> Column:
        low, high = (
            F.substring_index(entry, "-", side).try_cast("double") for side in (1, -1)
        )
        return F.struct(
            low.alias("low"), F.coalesce(high, F.lit(float("inf"))).alias("high")
        )

    return F.transform(valid_entries, parse_bounds)


def is_retryable(status: Column, error_class: Column, ranges: Column) -> Column:
    """Return whether a failed attempt should be retried; never null."""
    in_range = F.exists(
        ranges, lambda bounds: status.between(bounds["low"], bounds["high"])
    )
    is_io_error = F.coalesce(~error_class.isin(*NON_RETRYABLE_ERRORS), F.lit(True))
    return F.when(status.isNull(), is_io_error).otherwise(
        status.isin(*ALWAYS_RETRYABLE_STATUSES) | in_range
    )


def base_delay(policy: Column, backoff_ms: Column, attempt: Column) -> Column:
    """Return the backoff in ms: constant, or doubled per attempt and capped at one minute."""
    exponent = F.least(F.greatest(attempt, F.lit(0)), F.lit(31))
    exponential_ms = F.least(
        backoff_ms * F.pow(F.lit(2), exponent), F.lit(MAX_BACKOFF_MS)
    )
    return (
        F.when(policy == CONSTANT_POLICY, backoff_ms)
        .otherwise(exponential_ms)
        .cast("bigint")
    )


def apply_jitter(policy: Column, delay_ms: Column, seed: Column) -> Column:
    """Scale an exponential delay by a factor of 0.5 to 1.5; constant delays are unchanged.

    The factor is derived from a hash of `seed`, so reruns are deterministic.
    """
    factor = F.pmod(F.xxhash64(seed), F.lit(_JITTER_STEPS)) / _JITTER_STEPS + 0.5
    return F.when(policy == CONSTANT_POLICY, delay_ms).otherwise(
        F.floor(delay_ms * factor)
    )
