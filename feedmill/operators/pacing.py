"""Adaptive polling intervals and next-poll scheduling for APIs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.numbers import positive_or_default
from feedmill.operators import paging
from feedmill.operators.extraction import PAGE_ORDER, pages, record_count
from feedmill.operators.folds import fold
from feedmill.operators.machines import BoundedSum
from feedmill.operators.skew import prepare_lookup_join, join_aggregate
from feedmill.operators.streaks import IDLE_AFTER_EMPTY_POLLS, polls
from feedmill.operators.timeline import LastValue, Timeline, position
from feedmill.operators.traffic import REQUEST_ORDER

DEFAULT_INTERVAL_MS = 60_000

# Interval multipliers for a poll that returns data and a poll of an idle API, and the maximum
# factor by which the interval may differ from its base value.
SPEED_UP_FACTOR = 0.8
SLOW_DOWN_FACTOR = 1.5
MAX_FACTOR = 4

_LOG_SCALE = 10**12


def compute_adaptive_intervals(
    log: DataFrame, options: DataFrame, interval_ms: int = DEFAULT_INTERVAL_MS
) -> DataFrame:
    """Compute the consecutive `empty_polls` count and the adjusted `interval_ms` after each poll.

    Each API starts from its configured interval, which stays fixed if adaptive polling is disabled.
    Multipliers are summed in log space, giving a bounded sum that can be folded in slices.
    """
    had_data = F.col("had_data")
    poll_results = polls(log).select(
        "api_id", *REQUEST_ORDER, (F.col("record_count") > 0).alias("had_data")
    )
    empty_polls = F.col("poll_no") - F.coalesce("fruitful_no", F.lit(0))
    log_delta = (
        F.when(had_data, _fixed_point_log(SPEED_UP_FACTOR))
        .when(empty_polls >= IDLE_AFTER_EMPTY_POLLS, _fixed_point_log(SLOW_DOWN_FACTOR))
        .otherwise(0)
    )
    timeline = (
        Timeline.of(poll_results, ["api_id"], REQUEST_ORDER)
        .running(poll_no=position())
        .running(fruitful_no=LastValue(F.when(had_data, F.col("poll_no"))))
        .with_columns(empty_polls=empty_polls, change=log_delta)
    )
    bounded_sum = BoundedSum(
        ("change",), -_fixed_point_log(MAX_FACTOR), _fixed_point_log(MAX_FACTOR)
    )
    base_interval = positive_or_default(F.col("request_interval_ms"), interval_ms)
    adaptive_interval = F.round(
        F.exp(F.col("pace.level") / _LOG_SCALE) * base_interval
    ).try_cast("bigint")
    interval = F.when(~F.col("adaptive_polling"), base_interval).otherwise(
        adaptive_interval
    )
    return (
        fold(timeline, pace=bounded_sum)
        .rows.join(options, "api_id", "left")
        .select(
            "request_id",
            "api_id",
            had_data,
            "empty_polls",
            interval.alias("interval_ms"),
        )
    )


def compute_due_times(
    responses: DataFrame, configs: DataFrame, interval_ms: int
) -> DataFrame:
    """Compute each configured API's next poll time, `due_at`, and whether it is `ready` to poll.

    `configs` must include the API options. The OData next-link or delta-link interval takes
    precedence where it applies, followed by the API's own interval, then `interval_ms`. An API that
    has never been polled has a null `due_at` and is due immediately. A child API is ready once its
    parent has returned a record.
    """
    last_polls = responses.groupBy("api_id").agg(
        F.max("requested_at").alias("last_polled_at")
    )
    latest_links = (
        paging.with_odata_links(pages(responses, paging.filter_odata_apis(configs)))
        .groupBy("api_id")
        .agg(F.max_by("link_type", F.struct(*PAGE_ORDER)).alias("link_type"))
    )
    parent_configs = configs.join(
        configs.select(F.col("parent_api_id").alias("api_id")), "api_id", "left_semi"
    )
    parent_status = (
        pages(responses, prepare_lookup_join(parent_configs))
        .groupBy(F.col("api_id").alias("parent_api_id"))
        .agg(F.bool_or(record_count() > 0).alias("delivered"))
    )
    due_micros = F.try_add(
        F.unix_micros("last_polled_at"), F.try_multiply("interval_ms", F.lit(1000))
    )
    link_type = F.col("link_type")
    link_interval = F.when(
        link_type == "NEXTLINK", F.col("next_link_interval_ms")
    ).when(link_type == "DELTALINK", F.col("delta_link_interval_ms"))
    interval = positive_or_default(
        link_interval, positive_or_default(F.col("request_interval_ms"), interval_ms)
    )
    return (
        join_aggregate(configs, parent_status, ["parent_api_id"], "left")
        .join(last_polls, "api_id", "left")
        .join(latest_links, "api_id", "left")
        .withColumn("interval_ms", interval.cast("bigint"))
        .select(
            "api_id",
            "link_type",
            "interval_ms",
            "last_polled_at",
            F.timestamp_micros(due_micros).alias("due_at"),
            F.coalesce("delivered", F.isnull("parent_api_id")).alias("ready"),
        )
    )


def _fixed_point_log(factor: float) -> int:
    return round(math.log(factor) * _LOG_SCALE)
