"""Jobs that audit the request log against each API's rate limits."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.operators import throttling
from feedmill.sources.tables import CONFIGS, REQUESTS


def throttle_fixed_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request against its API's fixed-window rate limit."""
    return throttling.fixed_window(
        REQUESTS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def throttle_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request against a sliding-window limit over the current and previous windows."""
    return throttling.sliding_window(
        REQUESTS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def throttle_token_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request against its API's token bucket; HTTP 429 responses cost extra tokens."""
    return throttling.token_bucket(
        REQUESTS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def throttle_leaky_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request against its API's leaky bucket capacity."""
    return throttling.leaky_bucket(
        REQUESTS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def throttle_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request against the shared task-level and connector-level rate limits."""
    request_log = REQUESTS.read(spark, data_dir)
    configs = CONFIGS.read(spark, data_dir)
    return throttling.apply_shared_window_limits(
        request_log, configs, ["task", "connector"]
    )


def throttle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token bucket throttling statistics for each API."""
    return throttling.compute_token_bucket_stats(
        REQUESTS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )
