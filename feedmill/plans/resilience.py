"""Jobs that replay circuit breakers and retry policies over the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators import breaker, retrying
from feedmill.sources.tables import CONFIGS, OPTIONS, REQUESTS


def circuit_breaker_states(
    spark: SparkSession,
    data_dir: str,
    threshold: int = breaker.FAILURE_THRESHOLD,
    recovery_seconds: int = breaker.RECOVERY_SECONDS,
) -> DataFrame:
    """Label each request with its API's breaker state and whether it would have been blocked."""
    breaker_states = breaker.replay_breaker(
        REQUESTS.read(spark, data_dir), None, threshold, recovery_seconds
    )
    return breaker_states.select(
        "request_id",
        "api_id",
        breaker.was_blocked().alias("blocked"),
        breaker.breaker_state_name().alias("state_after"),
        F.col("breaker.failures").cast("int").alias("failure_count"),
    )


def breaker_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when a circuit breaker blocks its API, using per-API breaker settings."""
    return breaker.find_outages(
        REQUESTS.read(spark, data_dir), OPTIONS.read(spark, data_dir)
    )


def retry_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry decision and delay for each failed attempt under its API's policy."""
    return retrying.compute_retry_decisions(
        REQUESTS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per API that succeed on the first attempt, succeed on retry or are abandoned."""
    return retrying.count_call_outcomes(
        REQUESTS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )
