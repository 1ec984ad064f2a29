"""Streaming jobs for the request log. All but `measure` process each API in event-time order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions.times import MICROS_PER_MINUTE, period_start
from feedmill.operators import alerts, breaker, throttling
from feedmill.operators.timeline import get_latest_rows
from feedmill.operators.traffic import REQUEST_ORDER, failed
from feedmill.session import materialize
from feedmill.streaming.batches import Batch, StreamRun

WINDOW_MICROS = 5 * MICROS_PER_MINUTE
LATE_AFTER_MICROS = 10 * MICROS_PER_MINUTE
API_KEY_COLUMNS = ("api_id",)
ALERT_KEY_COLUMNS = (*API_KEY_COLUMNS, "alert_type")

# Spark cannot prune columns through a batch handler, so each stream selects the ones it needs.
THROTTLE_COLUMNS = (*API_KEY_COLUMNS, *REQUEST_ORDER, "status_code")
BREAKER_COLUMNS = (*THROTTLE_COLUMNS, "error_class", "error_message")
ALERT_COLUMNS = (*THROTTLE_COLUMNS, "duration_ms")
METRIC_COLUMNS = (*ALERT_COLUMNS, "logged_at")


def throttle(log: DataFrame, configs: DataFrame, run: StreamRun) -> StreamingQuery:
    """Append the decisions of all four rate limiters to `verdicts`.

    `limiters` stores the state of all four after each API's latest request.
    """
    bucket_limiters = list(throttling.LIMITERS)
    window_limiters = list(throttling.WINDOWS)
    key_cols = [*API_KEY_COLUMNS, *REQUEST_ORDER]
    window_cols = ["window_no", "quota", *window_limiters]
    decisions = {
        f"{name}_allowed": throttling.is_allowed_by(name) for name in bucket_limiters
    }
    decisions |= {
        f"{name}_allowed": F.col(f"{name}_allowed") for name in window_limiters
    }

    def process_batch(batch: Batch) -> None:
        previous_state = _load_previous_state(batch, "limiters")
        hot_keys = batch.hot_apis()
        previous_levels = previous_state and previous_state.select(
            *key_cols, *bucket_limiters, "resumed"
        )
        bucket_states = throttling.compute_limiter_states(
            batch.rows, configs, bucket_limiters, previous_levels, hot_keys
        )
        bucket_states = materialize(
            _drop_state_rows(bucket_states).select(*key_cols, *bucket_limiters)
        )
        window_states = throttling.compute_window_states(
            bucket_states,
            configs,
            previous_state and previous_state.select(*API_KEY_COLUMNS, *window_cols),
            hot_keys,
        )
        rows = throttling.compute_window_decisions(
            bucket_states, configs, window_states, *bucket_limiters, hot=hot_keys
        )
        rows = throttling.with_request_states(rows).withColumns(decisions)
        rows = rows.select(*key_cols, *bucket_limiters, *window_cols, *decisions)
        history = batch.remember("limiters", _union_with_state(rows, previous_state))
        batch.append(
            "verdicts",
            _drop_state_rows(history).select(
                "request_id", *API_KEY_COLUMNS, *decisions
            ),
            ["request_id"],
        )
        batch.save_state("limiters", _get_latest_state(history.drop(*decisions)))

    return run.start_ordered(
        log.select(*THROTTLE_COLUMNS), *REQUEST_ORDER, process_batch
    )


def track_breakers(
    log: DataFrame, run: StreamRun, options: DataFrame | None = None
) -> StreamingQuery:
    """Maintain each API's circuit breaker state and its open and blocked counts in `breakers`.

    If `options` is given, each breaker uses its API's own settings.
    """

    def process_batch(batch: Batch) -> None:
        previous_state = _load_previous_state(batch, "breakers")
        states = breaker.compute_breaker_states(
            batch.rows, previous_state, options, batch.hot_apis()
        )
        batch.save_state(
            "breakers", _get_latest_state(batch.remember("breakers", states))
        )

    return run.start_ordered(
        log.select(*BREAKER_COLUMNS), *REQUEST_ORDER, process_batch
    )


def raise_alerts(log: DataFrame, run: StreamRun) -> StreamingQuery:
    """Append at most one alert per API and type to `alerts` every 15 minutes of event time.

    The `figures` state stores each API's running metrics, and `last_alerts` its latest alerts.
    """

    def process_batch(batch: Batch) -> None:
        metrics = alerts.compute_running_metrics(
            batch.rows, _load_previous_state(batch, "figures")
        )
        metrics = batch.remember("figures", metrics)
        previous_alerts = _load_previous_state(batch, "last_alerts", ALERT_KEY_COLUMNS)
        candidates = _union_with_state(
            alerts.conditions(_drop_state_rows(metrics)), previous_alerts
        )
        raised_alerts = batch.remember(
            "last_alerts", alerts.throttle_alerts(candidates)
        )
        batch.append(
            "alerts", _drop_state_rows(raised_alerts), ["request_id", "alert_type"]
        )
        batch.save_state(
            "last_alerts", _get_latest_state(raised_alerts, ALERT_KEY_COLUMNS)
        )
        batch.save_state("figures", _get_latest_state(metrics))

    return run.start_ordered(log.select(*ALERT_COLUMNS), *REQUEST_ORDER, process_batch)


def measure(log: DataFrame, run: StreamRun) -> StreamingQuery:
    """Append each batch's partial aggregates per API and five-minute window to `metrics`.

    `get_window_totals` combines them. Partial aggregates need no state to wait for late rows, so a
    late row is counted as late however long it is delayed.
    """
    is_late = F.unix_micros("logged_at") - F.unix_micros("ts") > LATE_AFTER_MICROS
    window_start = period_start(F.col("ts"), WINDOW_MICROS).alias("window_start")
    duration = F.when(~is_late, F.col("duration_ms"))

    def process_batch(batch: Batch) -> None:
        partial_aggregates = batch.rows.groupBy("api_id", window_start).agg(
            F.count_if(~is_late).alias("requests"),
            F.count_if(~is_late & failed()).alias("failures"),
            F.sum(duration).alias("total_ms"),
            F.count(duration).alias("timed"),
            F.max(duration).alias("max_ms"),
            F.count_if(is_late).alias("late_rows"),
        )
        batch.append("metrics", partial_aggregates, ["api_id", "window_start"])

    return run.start_distinct(
        log.select(*METRIC_COLUMNS), "logged_at", "request_id", process_batch
    )


def get_window_totals(metrics: DataFrame) -> DataFrame:
    """Combine the partial aggregates written by `measure` into current totals per API and window."""
    return metrics.groupBy("api_id", "window_start").agg(
        F.sum("requests").alias("requests"),
        F.sum("failures").alias("failures"),
        F.try_divide(F.sum("total_ms"), F.sum("timed")).alias("mean_ms"),
        F.max("max_ms").alias("max_ms"),
        F.sum("late_rows").alias("late_rows"),
    )


def _get_latest_state(
    history: DataFrame, keys: Sequence[str] = API_KEY_COLUMNS
) -> DataFrame:
    return get_latest_rows(history.drop("resumed"), keys, REQUEST_ORDER)


def _get_latest_per_batch(history: DataFrame) -> DataFrame:
    """Return the latest history row per API and batch, which are the states an API can resume from.

    The history must have a row for every request. Reprocessing a request then writes a new row, so
    a superseded row never hides one that is needed. This does not hold for alerts, because a
    reprocessed request may no longer raise one.
    """
    return _get_latest_state(history.drop("since"), (*API_KEY_COLUMNS, "batch"))


def _load_previous_state(
    batch: Batch, name: str, keys: Sequence[str] = API_KEY_COLUMNS
) -> DataFrame | None:
    """Load the state a batch resumes from, flagged so that `_drop_state_rows` can remove it later."""
    state = (
        batch.recall(name, _get_latest_per_batch)
        if keys == API_KEY_COLUMNS
        else batch.recall(name)
    )
    if batch.rewind:
        # Saved state already has one row per key. Rewound state needs a pass over the history.
        state = materialize(_get_latest_state(state, keys))
    return None if state is None else state.withColumn("resumed", F.lit(True))


def _union_with_state(df: DataFrame, previous_state: DataFrame | None) -> DataFrame:
    return (
        df
        if previous_state is None
        else df.unionByName(previous_state, allowMissingColumns=True)
    )


def _drop_state_rows(df: DataFrame) -> DataFrame:
    return (
        df.filter(F.isnull("resumed")).drop("resumed")
        if "resumed" in df.columns
        else df
    )
