"""Jobs that grade API and connector health, detect outages and raise alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators import alerts, health, streaks
from feedmill.session import materialize, resolve_output_dir
from feedmill.sinks.tables import publish
from feedmill.sources.tables import CONFIGS, OPTIONS, REQUESTS


def api_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    own_breakers: bool = False,
) -> DataFrame:
    """Grade each API by its circuit breaker state and success rate.

    Publishes the grades as `health` and the number of APIs per breaker state as `breaker_counts`.
    If `own_breakers` is set, each breaker uses its API's options instead of the global defaults.
    """
    out_dir = resolve_output_dir(spark, output_dir)
    log = REQUESTS.read(spark, data_dir)
    configs = CONFIGS.read(spark, data_dir)
    grades = health.grade_apis(
        log, configs, OPTIONS.read(spark, data_dir) if own_breakers else None
    )
    grades = publish(grades, f"{out_dir}/health")
    publish(
        grades.groupBy("breaker_state").agg(F.count("*").alias("apis")),
        f"{out_dir}/breaker_counts",
    )
    return grades


def connector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate API success rates into one health grade per connector."""
    return health.grade_connectors(
        REQUESTS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def service_health_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each connector by a vote of its APIs, based on errors, latency and failure streaks."""
    return health.grade_connectors_by_vote(
        REQUESTS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def freshness_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each API by the time from its last success to the end of the log."""
    return health.grade_freshness(
        REQUESTS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each API's outages (runs of consecutive failures) and their time to recovery."""
    return streaks.find_outages(REQUESTS.read(spark, data_dir))


def alert_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests where an API's error rate, mean latency or failure streak breaches a threshold."""
    return alerts.conditions(
        alerts.compute_running_metrics(REQUESTS.read(spark, data_dir))
    )


def alert_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `alerts`, throttled to one per API and type every 15 minutes, in batches of ten."""
    log = REQUESTS.read(spark, data_dir)
    candidates = materialize(alerts.conditions(alerts.compute_running_metrics(log)))
    throttled = materialize(alerts.throttle_alerts(candidates))
    batched = alerts.assign_alert_batches(throttled, CONFIGS.read(spark, data_dir))
    return publish(batched, f"{resolve_output_dir(spark, output_dir)}/alerts")


def sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a connector's latency or error rate stays high for several minutes."""
    return alerts.find_sustained_alerts(
        REQUESTS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )
