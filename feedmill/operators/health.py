"""Health grades for APIs and connectors, computed from the request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.numbers import floor_div, percent
from feedmill.functions.times import MICROS_PER_SECOND
from feedmill.operators import alerts, breaker, machines
from feedmill.operators.timeline import get_latest_rows
from feedmill.operators.traffic import REQUEST_ORDER, deduplicate_requests, failed

# Minimum success rates for UP and DEGRADED, and exclusive limits on the age of the last success
# for HEALTHY and DEGRADED.
UP_PERCENT = 95
DEGRADED_PERCENT = 85
HEALTHY_SECONDS = 300
DEGRADED_SECONDS = 600

GRADES = ("UP", "DEGRADED", "DOWN", "UNKNOWN")


def grade_apis(
    log: DataFrame, configs: DataFrame, options: DataFrame | None = None
) -> DataFrame:
    """Grade each configured API by success rate, or as DOWN if its circuit breaker ends up open."""
    metrics = (
        breaker.replay_breaker(log, options=options)
        .groupBy("api_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("outcome") == machines.SUCCESS).alias("successes"),
            F.max_by(breaker.breaker_state_name(), F.struct(*REQUEST_ORDER)).alias(
                "breaker_state"
            ),
        )
    )
    health = F.when(F.col("breaker_state") == "OPEN", "DOWN").otherwise(
        _success_rate_grade()
    )
    return (
        configs.select("api_id")
        .join(metrics, "api_id", "left")
        .fillna({"requests": 0, "successes": 0, "breaker_state": "CLOSED"})
        .withColumn("success_pct", percent(F.col("successes"), F.col("requests")))
        .select(
            "api_id", "requests", "success_pct", "breaker_state", health.alias("health")
        )
    )


def grade_connectors(log: DataFrame, configs: DataFrame) -> DataFrame:
    """Assign each connector the worst grade among its APIs that have requests."""
    metrics = (
        deduplicate_requests(log, "api_id", failed())
        .groupBy("api_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~F.col("failed")).alias("successes"),
        )
    )
    api_counts = {grade: F.count_if(F.col("grade") == grade) for grade in GRADES}
    worst_grade = F.coalesce(
        *(
            F.when(api_counts[grade] > 0, grade)
            for grade in ("DOWN", "DEGRADED", "UP", "UNKNOWN")
        )
    )
    return (
        configs.select("api_id", "connector_id")
        .join(metrics, "api_id", "left")
        .fillna(0)
        .withColumn("grade", _success_rate_grade())
        .groupBy("connector_id")
        .agg(
            worst_grade.alias("health"),
            *(
                count.alias(f"apis_{grade.lower()}")
                for grade, count in api_counts.items()
            ),
            F.sum("requests").alias("requests"),
            percent(F.sum("successes"), F.sum("requests")).alias("success_pct"),
        )
    )


def grade_connectors_by_vote(log: DataFrame, configs: DataFrame) -> DataFrame:
    """Grade each connector by majority vote of its APIs. A tie is UNHEALTHY."""
    timed_count = F.col("timed")
    is_healthy = F.col("well")
    within_thresholds = (
        (F.col("failures") * alerts.FAILURE_RATE_DENOMINATOR < F.col("requests"))
        & (
            (timed_count == 0)
            | (F.col("total_ms") < timed_count * alerts.MEAN_LATENCY_THRESHOLD_MS)
        )
        & (F.col("streak") < alerts.FAILURE_STREAK_THRESHOLD)
    )
    healthy_count = F.count_if(is_healthy)
    unhealthy_count = F.count_if(~is_healthy)
    health = (
        F.when(unhealthy_count == 0, "HEALTHY")
        .when(unhealthy_count < healthy_count, "DEGRADED")
        .otherwise("UNHEALTHY")
    )
    return (
        get_latest_rows(alerts.compute_running_metrics(log), ["api_id"], REQUEST_ORDER)
        .select("api_id", within_thresholds.alias("well"))
        .join(configs.select("api_id", "connector_id"), "api_id")
        .groupBy("connector_id")
        .agg(
            healthy_count.alias("healthy"),
            unhealthy_count.alias("unhealthy"),
            F.sort_array(F.collect_list(F.when(~is_healthy, F.col("api_id")))).alias(
                "unhealthy_api_ids"
            ),
            health.alias("verdict"),
        )
    )


def grade_freshness(
    log: DataFrame, configs: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Grade each configured API by the age of its last successful request.

    `as_of` defaults to the latest timestamp in the log.
    """
    as_of = log.agg(F.max("ts")).scalar() if as_of is None else as_of
    successes = log.filter(F.col("status_code").between(200, 299))
    last_successes = successes.groupBy("api_id").agg(
        F.max("ts").alias("last_success_at")
    )
    age = F.col("age_seconds")
    health = (
        F.when(F.isnull(age), "UNKNOWN")
        .when(age < HEALTHY_SECONDS, "HEALTHY")
        .when(age < DEGRADED_SECONDS, "DEGRADED")
        .otherwise("UNHEALTHY")
    )
    age_micros = F.unix_micros(as_of) - F.unix_micros("last_success_at")
    return (
        configs.select("api_id")
        .join(last_successes, "api_id", "left")
        .withColumn("age_seconds", floor_div(age_micros, MICROS_PER_SECOND))
        .withColumn("health", health)
    )


def _success_rate_grade() -> Column:
    requests = F.col("requests")
    scaled_successes = F.col("successes") * 100
    return (
        F.when(requests == 0, "UNKNOWN")
        .when(scaled_successes >= requests * UP_PERCENT, "UP")
        .when(scaled_successes >= requests * DEGRADED_PERCENT, "DEGRADED")
        .otherwise("DOWN")
    )
