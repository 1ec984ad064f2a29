"""Gaps-and-islands detection of outages and idle periods in each API's requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.times import MICROS_PER_SECOND
from feedmill.operators.timeline import PreviousValue, Timeline, RunningSum
from feedmill.operators.traffic import REQUEST_ORDER, failed

IDLE_AFTER_EMPTY_POLLS = 3


def find_streaks(log_df: DataFrame, condition: Column) -> DataFrame:
    """Return one row per streak of consecutive requests to an API that match `condition`.

    `broken_at` is the timestamp of the next non-matching request, or null for an ongoing streak.
    """
    is_match, ts = F.col("met"), F.col("ts")
    is_streak_start = ~F.col("follows_one").eqNullSafe(True)
    break_flag = (~is_match).cast("int")
    return (
        Timeline.of(
            log_df.select("api_id", *REQUEST_ORDER, condition.alias("met")),
            ["api_id"],
            REQUEST_ORDER,
        )
        .running(breaks=RunningSum(break_flag), follows_one=PreviousValue(is_match))
        .rows.filter(is_match | F.col("follows_one"))
        .groupBy("api_id", (F.col("breaks") - break_flag).alias("run"))
        .agg(
            F.max(F.when(is_streak_start, F.col("request_id"))).alias(
                "first_request_id"
            ),
            F.count_if(is_match).alias("length"),
            F.min(ts).alias("started_at"),
            F.max(F.when(is_match, ts)).alias("last_at"),
            F.max(F.when(~is_match, ts)).alias("broken_at"),
        )
        .drop("run")
    )


def find_outages(log_df: DataFrame) -> DataFrame:
    """Return each streak of failed requests with its time to recovery."""
    recovery_micros = F.unix_micros("broken_at") - F.unix_micros("started_at")
    return find_streaks(log_df, failed()).select(
        "api_id",
        "first_request_id",
        F.col("length").alias("failures"),
        "started_at",
        F.col("last_at").alias("last_failure_at"),
        F.col("broken_at").alias("recovered_at"),
        (recovery_micros / MICROS_PER_SECOND).alias("recovery_seconds"),
    )


def polls(log_df: DataFrame) -> DataFrame:
    """Return the successful requests with a non-null record count."""
    return log_df.filter(
        F.col("status_code").between(200, 299) & F.isnotnull("record_count")
    )


def find_idle_periods(log_df: DataFrame) -> DataFrame:
    """Return each streak of empty polls. Failed requests do not interrupt a streak."""
    return find_streaks(polls(log_df), F.col("record_count") == 0).select(
        "api_id",
        "first_request_id",
        F.col("length").alias("empty_polls"),
        "started_at",
        F.col("last_at").alias("ended_at"),
        (F.col("length") >= IDLE_AFTER_EMPTY_POLLS).alias("idle"),
        F.isnull("broken_at").alias("ongoing"),
    )
