"""Replay each API's circuit breaker over its request log.

The breaker opens on the fifth counted failure since it last closed and blocks all requests for
30 seconds. The next request probes the API: a success closes the breaker, a counted failure
reopens it, and any other failure leaves it half-open.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.errors import is_success, trips_circuit_breaker
from feedmill.operators import machines
from feedmill.operators.folds import fold
from feedmill.operators.skew import HotKeys
from feedmill.operators.timeline import LastValue, PreviousValue, Timeline, RunningSum
from feedmill.operators.traffic import REQUEST_ORDER

FAILURE_THRESHOLD = 5
RECOVERY_SECONDS = 30

# Allowed ranges for connector overrides of the defaults above.
THRESHOLD_RANGE = (1, 100)
RECOVERY_MS_RANGE = (5000, 300_000)


def replay_breaker(
    log: DataFrame,
    resume_from: DataFrame | None = None,
    threshold: int = FAILURE_THRESHOLD,
    recovery_seconds: int = RECOVERY_SECONDS,
    options: DataFrame | None = None,
) -> DataFrame:
    """Return each distinct request with its `outcome` and the resulting `breaker` state.

    `resume_from` holds the last row per API from a previous call; those rows are also returned.
    Per-API settings in `options` take precedence if they are within the allowed ranges.
    """
    return _build_breaker_timeline(
        log, resume_from, threshold, recovery_seconds, options
    ).rows


def find_outages(log: DataFrame, options: DataFrame) -> DataFrame:
    """Return the intervals from a breaker opening until it closes, using per-API settings."""
    is_closed = F.col("breaker.phase") == machines.CLOSED
    order_key = F.struct(*REQUEST_ORDER)
    was_closed = F.coalesce("was_closed", F.lit(True))
    return (
        _build_breaker_timeline(
            log, None, FAILURE_THRESHOLD, RECOVERY_SECONDS, options, "record_count"
        )
        .running(was_closed=PreviousValue(is_closed))
        .running(opening=LastValue(F.when(was_closed & ~is_closed, order_key)))
        .rows.filter(~(was_closed & is_closed))
        .groupBy(
            "api_id",
            F.col("opening.request_id").alias("first_request_id"),
            F.col("opening.ts").alias("opened_at"),
        )
        .agg(
            F.max(F.when(is_closed, F.col("ts"))).alias("closed_at"),
            (F.count_if(has_opened()) - 1).alias("reopenings"),
            F.count_if(was_blocked()).alias("blocked_requests"),
            F.sum(F.when(was_blocked(), F.col("record_count"))).alias(
                "blocked_records"
            ),
        )
        .fillna({"blocked_records": 0})
    )


def _build_breaker_timeline(
    log: DataFrame,
    resume_from: DataFrame | None,
    threshold: int,
    recovery_seconds: int,
    options: DataFrame | None,
    *extra_columns: str,
    hot: HotKeys | None = None,
) -> Timeline:
    status = F.col("status_code")
    outcome = (
        F.when(is_success(status), machines.SUCCESS)
        .when(
            trips_circuit_breaker(status, F.col("error_class"), F.col("error_message")),
            machines.COUNTED_FAILURE,
        )
        .otherwise(machines.OTHER_FAILURE)
    )
    rows = log
    recovery_micros = recovery_seconds * machines.MICROS_PER_SECOND
    inputs = {"at": F.unix_micros("ts"), "outcome": outcome}
    if options is not None:
        api_threshold = F.col("breaker_threshold")
        api_recovery_ms = F.col("breaker_recovery_ms")
        rows = log.join(
            options.select("api_id", api_threshold, api_recovery_ms), "api_id", "left"
        )
        inputs["threshold"] = F.when(
            api_threshold.between(*THRESHOLD_RANGE), api_threshold
        ).otherwise(threshold)
        inputs["pause"] = F.when(
            api_recovery_ms.between(*RECOVERY_MS_RANGE), api_recovery_ms * 1000
        ).otherwise(recovery_micros)
    rows = rows.withColumns(inputs).select(
        "api_id", *REQUEST_ORDER, *inputs, *extra_columns
    )
    if resume_from is not None:
        rows = rows.unionByName(resume_from, allowMissingColumns=True)
    timeline = Timeline.of(
        rows, ["api_id"], REQUEST_ORDER, hot or HotKeys.find(log, ["api_id"])
    )
    return fold(
        timeline,
        breaker=machines.CircuitBreaker(tuple(inputs), threshold, recovery_micros),
    )


def compute_breaker_states(
    log: DataFrame,
    resume_from: DataFrame | None = None,
    options: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return `replay_breaker` rows with `breaker_state` and running opened and blocked counts.

    `resume_from` holds the last row per API from a previous call; those rows are also returned.
    Pass the log's `hot` APIs to skip the hot key detection scan.
    """

    def resume_aggregate(name: str, row_value: Column) -> Column:
        if resume_from is None:
            return row_value
        # A resumed row already holds the cumulative value up to and including itself.
        return F.when(F.isnull("breaker_state"), row_value).otherwise(F.col(name))

    return (
        _build_breaker_timeline(
            log, resume_from, FAILURE_THRESHOLD, RECOVERY_SECONDS, options, hot=hot
        )
        .running(
            times_opened=RunningSum(
                resume_aggregate("times_opened", has_opened().cast("int"))
            ),
            blocked_requests=RunningSum(
                resume_aggregate("blocked_requests", was_blocked().cast("int"))
            ),
            opened_at=LastValue(
                resume_aggregate("opened_at", F.when(has_opened(), F.col("ts")))
            ),
        )
        .rows.withColumn("breaker_state", breaker_state_name())
    )


def breaker_state_name() -> Column:
    """Return the state after the request in a `replay_breaker` row: CLOSED, OPEN or HALF_OPEN."""
    return F.get(
        F.lit(list(machines.BREAKER_STATES)), F.col("breaker.phase").cast("int")
    )


def was_blocked() -> Column:
    """Return whether the request in a `replay_breaker` row was blocked by an open breaker."""
    return F.col("breaker.blocked") == 1


def has_opened() -> Column:
    """Return whether the request in a `replay_breaker` row opened the breaker."""
    return (F.col("breaker.phase") == machines.OPEN) & ~was_blocked()
