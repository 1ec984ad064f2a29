"""Threshold alerts on running API metrics, alert suppression, and sustained-breach alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.arrays import as_struct, switch_case, matching_labels
from feedmill.functions.numbers import ceil_div, floor_div
from feedmill.functions.times import MICROS_PER_MINUTE, period_number
from feedmill.operators.skew import HotKeys
from feedmill.operators.thinning import debounce
from feedmill.operators.timeline import LastValue, Timeline, RunningSum, position
from feedmill.operators.traffic import REQUEST_ORDER, deduplicate_requests, failed

# Alert when an API exceeds a 10% failure rate, a 5-second mean latency or 5 consecutive failures.
FAILURE_RATE_DENOMINATOR = 10
MEAN_LATENCY_THRESHOLD_MS = 5000
FAILURE_STREAK_THRESHOLD = 5
SUPPRESSION_WINDOW = timedelta(minutes=15)
ALERTS_PER_BATCH = 10

# Per-minute connector thresholds, and the consecutive minutes in breach that trigger an alert.
MINUTE_LATENCY_THRESHOLD_MS = 2000
MINUTE_FAILURE_RATE_DENOMINATOR = 20
SUSTAINED_MINUTES = {"LATENCY_HIGH": 3, "ERROR_RATE_HIGH": 2}


def compute_running_metrics(
    request_log: DataFrame, checkpoint: DataFrame | None = None
) -> DataFrame:
    """Return each distinct request with the running metrics of its API.

    The metrics are `requests`, `failures`, `total_ms` over the `timed` requests, and the current
    failure `streak`. `checkpoint` holds the last row per API from a previous call. That row sorts
    first for its key, so its values seed the running totals.
    """
    failure_flag = failed().cast("bigint")
    increments = request_log.select(
        "api_id",
        *REQUEST_ORDER,
        F.lit(1).alias("requests"),
        failure_flag.alias("failures"),
        F.col("duration_ms").alias("total_ms"),
        F.isnotnull("duration_ms").cast("int").alias("timed"),
        F.when(failure_flag == 0, 0).alias("streak"),
    )
    if checkpoint is not None:
        increments = increments.unionByName(checkpoint, allowMissingColumns=True)
    failures = F.col("failures")
    return (
        Timeline.of(
            increments, ["api_id"], REQUEST_ORDER, HotKeys.find(request_log, ["api_id"])
        )
        .running(
            **{
                name: RunningSum(F.col(name))
                for name in ("requests", "failures", "total_ms", "timed")
            }
        )
        .running(before_streak=LastValue(failures - F.col("streak")))
        .rows.withColumn("streak", failures - F.coalesce("before_streak", F.lit(0)))
        .drop("before_streak")
    )


def conditions(metrics: DataFrame) -> DataFrame:
    """Return one candidate alert per `compute_running_metrics` row and threshold it exceeds."""
    requests, failures, timed, streak = map(
        F.col, ("requests", "failures", "timed", "streak")
    )
    mean_ms = F.when(timed > 0, floor_div(F.col("total_ms"), timed))

    def alert_when(
        condition: Column, alert_type: str, severity: str, observed: Column
    ) -> Column:
        fields = {
            "alert_type": F.lit(alert_type),
            "severity": F.lit(severity),
            "observed": observed,
        }
        return F.when(condition, as_struct(fields))

    alerts = F.array(
        alert_when(
            failures * FAILURE_RATE_DENOMINATOR > requests,
            "HIGH_ERROR_RATE",
            "WARNING",
            failures / requests,
        ),
        alert_when(
            mean_ms > MEAN_LATENCY_THRESHOLD_MS,
            "HIGH_RESPONSE_TIME",
            "WARNING",
            mean_ms.cast("double"),
        ),
        alert_when(
            streak > FAILURE_STREAK_THRESHOLD,
            "CONSECUTIVE_FAILURES",
            "CRITICAL",
            streak.cast("double"),
        ),
    )
    return (
        metrics.select("request_id", "api_id", "ts", F.inline(alerts))
        .filter(F.isnotnull("alert_type"))
        .select("request_id", "alert_type", "api_id", "ts", "severity", "observed")
    )


def throttle_alerts(
    candidates: DataFrame, cooldown: timedelta = SUPPRESSION_WINDOW
) -> DataFrame:
    """Raise alerts from `conditions`, suppressing repeats per API and type during `cooldown`."""
    debounced = debounce(
        candidates.drop("observed"), ["api_id", "alert_type"], *REQUEST_ORDER, cooldown
    )
    return debounced.filter(F.col("kept_id") == F.col("request_id")).drop("kept_id")


def assign_alert_batches(
    alerts: DataFrame, configs: DataFrame, batch_size: int = ALERTS_PER_BATCH
) -> DataFrame:
    """Assign a 1-based `batch_no` per connector to the raised alerts of configured APIs."""
    connector_alerts = alerts.join(configs.select("api_id", "connector_id"), "api_id")
    return (
        Timeline.of(connector_alerts, ["connector_id"], [*REQUEST_ORDER, "alert_type"])
        .running(rank=position())
        .rows.select(
            "request_id",
            "alert_type",
            "api_id",
            "connector_id",
            F.col("ts").alias("raised_at"),
            "severity",
            ceil_div(F.col("rank"), batch_size).alias("batch_no"),
        )
    )


def find_sustained_alerts(request_log: DataFrame, configs: DataFrame) -> DataFrame:
    """Find connector latency or error-rate breaches lasting at least `SUSTAINED_MINUTES` in a row.

    Requests are pre-aggregated, so the window processes one row per connector and minute
    regardless of request volume.
    """
    minute = F.col("minute")
    alert_type = F.col("alert_type")
    breaches = {
        "LATENCY_HIGH": F.sum("duration_ms")
        > F.count("duration_ms") * MINUTE_LATENCY_THRESHOLD_MS,
        "ERROR_RATE_HIGH": F.count_if("failed") * MINUTE_FAILURE_RATE_DENOMINATOR
        > F.count("*"),
    }
    run_id = minute - F.row_number().over(
        Window.partitionBy("connector_id", alert_type).orderBy(minute)
    )
    min_minutes = switch_case(
        alert_type,
        {name: F.lit(n) for name, n in SUSTAINED_MINUTES.items()},
        F.lit(None),
    )
    request_minute = period_number(F.col("ts"), MICROS_PER_MINUTE).alias("minute")
    return (
        deduplicate_requests(
            request_log, "api_id", request_minute, "duration_ms", failed()
        )
        .join(configs.select("api_id", "connector_id"), "api_id")
        .groupBy("connector_id", minute)
        .agg(
            F.count("*").alias("requests"), matching_labels(breaches).alias("breaches")
        )
        .withColumn("alert_type", F.explode("breaches"))
        .withColumn("run", run_id)
        .groupBy("connector_id", alert_type, "run")
        .agg(
            F.timestamp_micros(F.min(minute) * MICROS_PER_MINUTE).alias("started_at"),
            F.timestamp_micros((F.max(minute) + 1) * MICROS_PER_MINUTE).alias(
                "ended_at"
            ),
            F.count("*").alias("minutes"),
            F.sum("requests").alias("requests"),
        )
        .filter(F.col("minutes") >= min_minutes)
        .drop("run")
    )
