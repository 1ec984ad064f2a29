"""Volume, error and latency metrics for logged requests and the records they returned."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions import errors
from feedmill.functions.arrays import matching_labels
from feedmill.functions.numbers import ceil_div, percent
from feedmill.functions.times import MICROS_PER_SECOND, period_start, utc_date
from feedmill.operators.extraction import parse_payloads, payload
from feedmill.operators.skew import join_aggregate
from feedmill.operators.timeline import Timeline, RunningSum
from feedmill.session import materialize

REQUEST_ORDER = ("ts", "request_id")

# SLO targets: at most 1 in 1,000 calls or requests fails, and p95 latency is under 5 seconds.
ERROR_BUDGET_ONE_IN = 1000
P95_TARGET_MS = 5000

_PERCENTILE_ACCURACY = 1000
_SKETCH_BUCKET_BITS = 14


def failed() -> Column:
    """Return whether a logged request failed."""
    return (~errors.is_success(F.col("status_code"))).alias("failed")


def deduplicate_requests(log_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `request_id` and the given columns, dropping duplicate rows."""
    return log_df.select("request_id", *columns).distinct()


def compute_request_totals(log_df: DataFrame) -> DataFrame:
    """Aggregate request counts and latency per API, plus a grand total with a null `api_id`."""
    request_count = F.count("request_id")
    failure_count = F.count_if("failed")
    duration = F.col("duration_ms")
    # A rollup of empty input has no grand total. An all-null row forces one without being counted.
    placeholder_df = log_df.sparkSession.range(0, 1, 1, 1).select()
    return (
        deduplicate_requests(log_df, "api_id", duration, failed())
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("api_id")
        .agg(
            F.when(F.grouping("api_id") == 1, "all").otherwise("api").alias("scope"),
            request_count.alias("requests"),
            (request_count - failure_count).alias("successes"),
            failure_count.alias("failures"),
            percent(request_count - failure_count, request_count).alias("success_pct"),
            F.avg(duration).alias("mean_ms"),
            F.min(duration).alias("min_ms"),
            F.max(duration).alias("max_ms"),
        )
        .filter((F.col("scope") == "all") | (F.col("requests") > 0))
        .fillna(0, ["mean_ms", "min_ms", "max_ms"])
        .select(
            "scope",
            "api_id",
            "requests",
            "successes",
            "failures",
            "success_pct",
            "mean_ms",
            "min_ms",
            "max_ms",
        )
    )


def count_errors_by_category(log_df: DataFrame) -> DataFrame:
    """Return the error count, last occurrence and error rate per API and error category."""
    category = errors.error_category(
        *map(F.col, ("status_code", "error_class", "error_message"))
    )
    api_window = Window.partitionBy("api_id")
    category_count = F.col("errors")
    request_count = F.sum(category_count).over(api_window)
    failure_count = F.sum(F.when(F.isnotnull("error_category"), category_count)).over(
        api_window
    )
    return (
        deduplicate_requests(
            log_df, "api_id", "ts", F.when(failed(), category).alias("error_category")
        )
        .groupBy("api_id", "error_category")
        .agg(F.count("*").alias("errors"), F.max("ts").alias("last_error_at"))
        .withColumns(
            {
                "error_rate": category_count / request_count,
                "api_error_rate": failure_count / request_count,
            }
        )
        .filter(F.isnotnull("error_category"))
    )


def diagnose_connection_errors(log_df: DataFrame) -> DataFrame:
    """Classify the failure cause and severity for each request with no status code."""
    error_class = F.col("error_class")
    return deduplicate_requests(
        log_df.filter(F.isnull("status_code")),
        "api_id",
        errors.classify_connection_error(error_class, F.col("error_message")).alias(
            "diagnosis"
        ),
        errors.connection_severity(error_class).alias("severity"),
    ).withColumn("description", errors.diagnosis_description(F.col("diagnosis")))


def compute_throughput(log_df: DataFrame, period_seconds: int) -> DataFrame:
    """Compute request, record and byte totals and per-second rates for each API and period."""
    start = period_start(F.col("ts"), period_seconds * MICROS_PER_SECOND).alias(
        "period_start"
    )
    totals = {
        "requests": F.count("*"),
        "records": F.coalesce(F.sum("record_count"), F.lit(0)),
        "bytes": F.coalesce(F.sum("response_bytes"), F.lit(0)),
    }
    return (
        deduplicate_requests(log_df, "api_id", start, "record_count", "response_bytes")
        .groupBy("api_id", "period_start")
        .agg(*(total.alias(name) for name, total in totals.items()))
        .withColumns(
            {f"{name}_per_second": F.col(name) / period_seconds for name in totals}
        )
    )


def estimate_latency_quantiles(log_df: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per API, with a relative rank error of at most 0.1%."""
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "duration_ms", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        deduplicate_requests(
            log_df.filter(F.isnotnull("duration_ms")), "api_id", "duration_ms"
        )
        .groupBy("api_id")
        .agg(
            F.count("*").alias("measured"),
            *(quantiles[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)),
        )
    )


def compute_service_levels(log_df: DataFrame) -> DataFrame:
    """Compute error rate, call availability, p95 latency and missed SLOs per API and UTC date.

    The p95 is exact. It is derived from a histogram to avoid collecting every duration.
    """
    keys = ["api_id", "report_date"]
    duration = F.col("duration_ms")
    dated_df = log_df.withColumn("report_date", utc_date(F.col("ts")))
    histogram_df = materialize(
        deduplicate_requests(dated_df, *keys, duration, failed())
        .groupBy(*keys, duration)
        .agg(
            F.count("*").alias("requests"),
            F.count_if("failed").alias("failures"),
            F.count(duration).alias("timed"),
        )
    )
    ranked_df = (
        Timeline.of(histogram_df, keys, ["duration_ms"])
        .running(rank=RunningSum(F.col("timed")))
        .rows
    )
    p95_rank_df = histogram_df.groupBy(*keys).agg(
        ceil_div(F.sum("timed") * 95, 100).alias("p95_rank")
    )
    totals_df = (
        join_aggregate(ranked_df, p95_rank_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("failures").alias("failures"),
            F.min(F.when(F.col("rank") >= F.col("p95_rank"), duration)).alias("p95_ms"),
        )
    )
    availability_df = (
        dated_df.groupBy(*keys, "call_id")
        .agg(F.bool_or(~failed()).alias("served"))
        .groupBy(*keys)
        .agg(F.count("*").alias("calls"), F.count_if("served").alias("served"))
    )
    requests, failures, calls, successful_calls = map(
        F.col, ("requests", "failures", "calls", "served")
    )
    slo_violations = {
        "AVAILABILITY": (calls - successful_calls) * ERROR_BUDGET_ONE_IN > calls,
        "ERROR_RATE": failures * ERROR_BUDGET_ONE_IN >= requests,
        "LATENCY": F.col("p95_ms") >= P95_TARGET_MS,
    }
    return totals_df.join(availability_df, keys).select(
        *keys,
        requests,
        percent(failures, requests).alias("error_pct"),
        percent(successful_calls, calls).alias("availability_pct"),
        "p95_ms",
        matching_labels(slo_violations).alias("missed_targets"),
    )


def count_produced_records(records_df: DataFrame, configs: DataFrame) -> DataFrame:
    """Count records and payload bytes for every API that is configured or has records."""
    payload_bytes = F.coalesce(F.octet_length("payload"), F.lit(0)).cast("bigint")
    totals_df = (
        records_df.select(
            "record_id", "api_id", "emitted_at", payload_bytes.alias("size")
        )
        .distinct()
        .groupBy("api_id")
        .agg(
            F.count("*").alias("records"),
            F.sum("size").alias("bytes"),
            F.max("size").alias("max_record_bytes"),
            F.max("emitted_at").alias("last_emitted_at"),
        )
    )
    return configs.select("api_id", "topic").join(totals_df, "api_id", "full").fillna(0)


def estimate_distinct_entities(records_df: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the delivery count and a HyperLogLog estimate of distinct entities per topic."""
    entity_id = payload()["id"]
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg("entity_hash", _SKETCH_BUCKET_BITS)
    )
    return (
        parse_payloads(records_df)
        .filter(entity_id.has_value)
        .select(
            "record_id",
            "api_id",
            F.xxhash64("api_id", entity_id.text).alias("entity_hash"),
        )
        .distinct()
        .join(configs.select("api_id", "topic"), "api_id")
        .groupBy("topic")
        .agg(
            F.count("*").alias("deliveries"),
            F.least(estimate, F.count("*")).alias("estimated_entities"),
        )
    )
