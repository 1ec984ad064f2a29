"""Compute retry decisions and call outcomes from the request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions import retries
from feedmill.operators.traffic import REQUEST_ORDER, deduplicate_requests, failed

DEFAULT_MAX_RETRIES = 5


def compute_retry_decisions(request_log: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the retry decision and backoff delay for each failed attempt of a configured API."""
    attempt = F.col("attempt")
    policy = F.col("retry_policy")
    retry_configs = configs.withColumn(
        "ranges", retries.parse_status_ranges(F.col("retry_on_status"))
    )
    base_delay_ms = retries.base_delay(policy, F.col("retry_backoff_ms"), attempt)
    retryable = retries.is_retryable(
        F.col("status_code"), F.col("error_class"), F.col("ranges")
    )
    return (
        deduplicate_requests(
            request_log.filter(failed()),
            "api_id",
            attempt,
            "status_code",
            "error_class",
        )
        .join(retry_configs, "api_id")
        .withColumn("retryable", retryable)
        .withColumn("will_retry", F.col("retryable") & (attempt < F.col("max_retries")))
        .withColumn("base_delay_ms", F.when(F.col("will_retry"), base_delay_ms))
        .withColumn(
            "delay_ms",
            retries.apply_jitter(policy, F.col("base_delay_ms"), F.col("request_id")),
        )
        .select(
            "request_id",
            "api_id",
            "retryable",
            "will_retry",
            "base_delay_ms",
            "delay_ms",
        )
    )


def count_call_outcomes(request_log: DataFrame, configs: DataFrame) -> DataFrame:
    """Count each API's calls by outcome: first-try success, recovered, exhausted or abandoned."""
    last_attempt = F.col("last.attempt")
    last_failed = F.col("last.failed")
    retries_exhausted = last_attempt >= F.coalesce(
        "max_retries", F.lit(DEFAULT_MAX_RETRIES)
    )
    recovered = ~last_failed & (last_attempt != 0)
    recovery_micros = F.unix_micros("last.ts") - F.unix_micros("started_at")
    return (
        deduplicate_requests(
            request_log, "api_id", "call_id", "attempt", "ts", failed()
        )
        .groupBy("api_id", "call_id")
        .agg(
            F.max(F.struct("attempt", *REQUEST_ORDER, "failed")).alias("last"),
            F.min("ts").alias("started_at"),
            F.count_if(F.col("attempt") > 0).alias("retries"),
        )
        .join(configs.select("api_id", "max_retries"), "api_id", "left")
        .groupBy("api_id")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~last_failed & (last_attempt == 0)).alias("first_try"),
            F.count_if(recovered).alias("recovered"),
            F.count_if(last_failed & retries_exhausted).alias("exhausted"),
            F.count_if(last_failed & ~retries_exhausted).alias("abandoned"),
            F.sum("retries").alias("retries"),
            (F.avg(F.when(recovered, recovery_micros)) / 1000).alias(
                "mean_recovery_ms"
            ),
        )
    )
