"""Replay logged requests through rate limiters to audit which ones would have been allowed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.numbers import floor_div, percent, positive_or_default
from feedmill.operators.folds import fold
from feedmill.operators.machines import TokenBucket, WindowQuota
from feedmill.operators.skew import HotKeys, join_aggregate
from feedmill.operators.timeline import Timeline, position
from feedmill.operators.traffic import REQUEST_ORDER

# Defaults for APIs without configured limits, and the extra token cost of an HTTP 429 response.
DEFAULT_RATE_PER_SECOND = 100
DEFAULT_BURST_SIZE = 200
DEFAULT_WINDOW_MS = 60_000
OVERLOAD_PENALTY = 5

WINDOW_ORDER = ("window_no", "fresh")
WINDOWS = {
    "fixed": WindowQuota(("window_no", "quota", "demand"), sliding=False),
    "sliding": WindowQuota(("window_no", "quota", "demand"), sliding=True),
}

# A leaky bucket is equivalent to a token bucket, with level = capacity - remaining tokens.
LIMITERS = {
    "token": TokenBucket(("at", "rate", "burst", "cost")),
    "leaky": TokenBucket(("at", "rate", "burst", "unit_cost")),
}

# Grouping keys for the APIs that share a rate limit at each scope.
SCOPES = {
    "api": ("api_id",),
    "task": ("connector_id", "task_no"),
    "connector": ("connector_id",),
}


def compute_limiter_states(
    log_df: DataFrame,
    configs: DataFrame,
    limiter_names: Sequence[str],
    previous_state_df: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute the state of the named limiters after each distinct request, in a single pass.

    `previous_state_df` holds the last row per API from a prior call and is included in the output.
    Pass the log's hot API keys as `hot` to skip the detection scan.
    """
    cost = F.when(F.col("status_code") == 429, 1 + OVERLOAD_PENALTY).otherwise(1)
    inputs = {"at": F.unix_micros("ts"), "cost": cost, "unit_cost": F.lit(1)}
    required_cols = dict.fromkeys(
        column for name in limiter_names for column in LIMITERS[name].inputs
    )
    df = (
        _with_limits(log_df, configs)
        .withColumns(inputs)
        .select("api_id", *REQUEST_ORDER, *required_cols)
    )
    if previous_state_df is not None:
        df = df.unionByName(previous_state_df, allowMissingColumns=True)
    timeline = Timeline.of(
        df, ["api_id"], REQUEST_ORDER, hot or HotKeys.find(log_df, ["api_id"])
    )
    return fold(timeline, **{name: LIMITERS[name] for name in limiter_names}).rows


def is_allowed_by(name: str) -> Column:
    """Return whether the named limiter allowed a request in `compute_limiter_states` output."""
    return F.col(name)["allowed"] == 1


def fixed_window(log_df: DataFrame, configs: DataFrame) -> DataFrame:
    """Allow the first `quota` requests per window. Denials use no quota, so ranking is enough."""
    ranked_df = _rank_within_windows(log_df, configs)
    window_start = F.timestamp_millis(F.col("window_no") * F.col("window_ms")).alias(
        "window_start"
    )
    allowed = F.col("rank") <= F.col("quota")
    return ranked_df.select(
        "request_id",
        "api_id",
        window_start,
        allowed.alias("allowed"),
        _window_wait_ms(allowed),
    )


def sliding_window(log_df: DataFrame, configs: DataFrame) -> DataFrame:
    """Allow a request if the total admitted in the current and previous windows is under quota."""
    allowed = F.col("sliding_allowed")
    return compute_window_decisions(
        log_df, configs, compute_window_states(log_df, configs)
    ).select("request_id", "api_id", allowed.alias("allowed"), _window_wait_ms(allowed))


def compute_window_states(
    log_df: DataFrame,
    configs: DataFrame,
    previous_state_df: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute the fixed and sliding limiter states after each non-empty window.

    The number of admitted requests depends only on per-window counts, so only those are folded.
    `previous_state_df` holds the last row per API from a prior call; these get `fresh` = false.
    Pass the log's hot API keys as `hot` to skip the detection scan.
    """
    by_window = _with_limits(log_df, configs).groupBy("api_id", "window_no", "quota")
    df = by_window.agg(
        F.count_distinct("request_id").alias("demand"), F.lit(True).alias("fresh")
    )
    if previous_state_df is not None:
        initial_state_df = previous_state_df.withColumn("fresh", F.lit(False))
        df = df.unionByName(initial_state_df, allowMissingColumns=True)
    hot = hot or HotKeys.find(log_df, ["api_id"])
    return fold(Timeline.of(df, ["api_id"], WINDOW_ORDER, hot), **WINDOWS).rows


def compute_window_decisions(
    log_df: DataFrame,
    configs: DataFrame,
    states_df: DataFrame,
    *kept: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add `fixed_allowed` and `sliding_allowed` to each distinct request, based on its rank.

    If `hot` is provided and contains no hot APIs, the scan for hot windows is skipped.
    """
    new_states_df = states_df.filter("fresh").select("api_id", "window_no", *WINDOWS)
    decisions = {
        f"{name}_allowed": F.col("rank") <= F.col(name)["allowed"] for name in WINDOWS
    }
    ranked_df = _rank_within_windows(log_df, configs, *kept, hot=hot)
    return join_aggregate(
        ranked_df, new_states_df, ["api_id", "window_no"]
    ).withColumns(decisions)


def with_request_states(decisions_df: DataFrame) -> DataFrame:
    """Convert end-of-window states from `compute_window_decisions` to post-request states."""

    def to_request_state(state: Column) -> Column:
        admitted_later = F.greatest(state["allowed"] - F.col("rank"), F.lit(0))
        return state.withField("admitted", state["admitted"] - admitted_later)

    return decisions_df.withColumns(
        {name: to_request_state(F.col(name)) for name in WINDOWS}
    )


def token_bucket(log_df: DataFrame, configs: DataFrame) -> DataFrame:
    """Allow a request if a token is available. HTTP 429 responses consume extra tokens."""
    allowed = is_allowed_by("token")
    tokens = F.col("token.tokens").alias("tokens_left")
    return compute_limiter_states(log_df, configs, ["token"]).select(
        "request_id",
        "api_id",
        allowed.alias("allowed"),
        tokens,
        _refill_wait_ms(allowed),
    )


def leaky_bucket(log_df: DataFrame, configs: DataFrame) -> DataFrame:
    """Allow a request if the bucket, which drains at the API's rate, has spare capacity."""
    allowed = is_allowed_by("leaky")
    level = (F.col("burst") - F.col("leaky.tokens")).alias("level_after")
    return compute_limiter_states(log_df, configs, ["leaky"]).select(
        "request_id",
        "api_id",
        allowed.alias("allowed"),
        level,
        _refill_wait_ms(allowed),
    )


def compute_token_bucket_stats(log_df: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute allowed and denied counts, denial rate and final bucket utilization per API."""
    allowed = is_allowed_by("token")
    capacity_used_pct = percent(F.col("burst") - F.col("token.tokens"), F.col("burst"))
    return (
        compute_limiter_states(log_df, configs, ["token"])
        .groupBy("api_id")
        .agg(
            F.count_if(allowed).alias("allowed"),
            F.count_if(~allowed).alias("denied"),
            percent(F.count_if(~allowed), F.count("*")).alias("denial_pct"),
            F.max_by(capacity_used_pct, F.struct(*REQUEST_ORDER)).alias(
                "capacity_used_pct"
            ),
        )
    )


def apply_shared_window_limits(
    log_df: DataFrame, configs: DataFrame, scopes: Sequence[str]
) -> DataFrame:
    """Compute `<scope>_allowed` per scope. Its APIs share their strictest fixed-window limit."""
    limits_df = configs.withColumns(_limit_columns())
    apis_df = configs.select("api_id", "connector_id", "task_no")
    for scope in scopes:
        window_ms = F.min("window_ms")
        scope_limits_df = limits_df.groupBy(*SCOPES[scope]).agg(
            window_ms.alias(f"{scope}_ms"),
            _quota(F.min("rate"), window_ms).alias(f"{scope}_quota"),
        )
        apis_df = join_aggregate(apis_df, scope_limits_df, SCOPES[scope])
    window_cols = {
        f"{scope}_window": _window_index(F.col(f"{scope}_ms")) for scope in scopes
    }
    ranked_df = requests_df = (
        log_df.select("api_id", *REQUEST_ORDER)
        .join(apis_df, "api_id")
        .withColumns(window_cols)
    )
    for scope in scopes:
        keys = [*SCOPES[scope], f"{scope}_window"]
        timeline = Timeline.of(
            ranked_df, keys, REQUEST_ORDER, HotKeys.find(requests_df, keys)
        )
        ranked_df = timeline.running(rank=position()).rows.withColumn(
            f"{scope}_allowed", F.col("rank") <= F.col(f"{scope}_quota")
        )
    return ranked_df.select(
        "request_id",
        "connector_id",
        "task_no",
        *(f"{scope}_allowed" for scope in scopes),
    )


def _rank_within_windows(
    log_df: DataFrame, configs: DataFrame, *kept: str, hot: HotKeys | None = None
) -> DataFrame:
    df = _with_limits(log_df, configs).select(
        "api_id", *REQUEST_ORDER, "window_ms", "window_no", "quota", *kept
    )
    # Only hot APIs can have hot windows, so skip detection if there are known to be none.
    hot_windows = HotKeys() if hot and hot.is_hot is None else None
    timeline = Timeline.of(df, ["api_id", "window_no"], REQUEST_ORDER, hot_windows)
    return timeline.running(rank=position()).rows


def _limit_columns() -> dict[str, Column]:
    return {
        "rate": positive_or_default(F.col("rate_per_second"), DEFAULT_RATE_PER_SECOND),
        "burst": positive_or_default(F.col("burst_size"), DEFAULT_BURST_SIZE),
        "window_ms": positive_or_default(F.col("rate_window_ms"), DEFAULT_WINDOW_MS),
    }


def _with_limits(log_df: DataFrame, configs: DataFrame) -> DataFrame:
    window_ms = F.col("window_ms")
    return (
        log_df.join(
            configs.select("api_id", "rate_per_second", "burst_size", "rate_window_ms"),
            "api_id",
            "left",
        )
        .withColumns(_limit_columns())
        .withColumns(
            {
                "window_no": _window_index(window_ms),
                "quota": _quota(F.col("rate"), window_ms),
            }
        )
    )


def _window_index(window_ms: Column) -> Column:
    return floor_div(F.unix_millis("ts"), window_ms)


def _quota(rate: Column, window_ms: Column) -> Column:
    """Return the request quota for a window, rounding its duration down to whole seconds."""
    return rate * floor_div(window_ms, 1000)


def _window_wait_ms(allowed: Column) -> Column:
    remaining_ms = (F.col("window_no") + 1) * F.col("window_ms") - F.unix_millis("ts")
    return F.when(allowed, 0).otherwise(remaining_ms).alias("wait_ms")


def _refill_wait_ms(allowed: Column) -> Column:
    return (
        F.when(allowed, 0)
        .otherwise(floor_div(F.lit(1000), F.col("rate")))
        .alias("wait_ms")
    )
