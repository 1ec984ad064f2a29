"""Dead-letter redrive: identify requests that later succeeded and those eligible for retry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.errors import error_category, is_success
from feedmill.functions.retries import is_retryable, parse_status_ranges
from feedmill.operators.extraction import PAGE_ORDER, classify_responses
from feedmill.operators.skew import HotKeys, join_aggregate
from feedmill.operators.timeline import Timeline, RunningSum, position
from feedmill.session import materialize

# Responses that match on these columns belong to the same request.
REQUEST_KEY = ("api_id", "http_method", "request_url", "parent_value")
_FAILURE_COLUMNS = ("status_code", "error_class", "error_message")


def classify_dead_letters(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Assign a redrive outcome to each failed or unparseable response of a configured API.

    `outcome` is RECOVERED if the request later returned a valid page; `recovered_by` identifies the
    first such response. Otherwise it is SUPERSEDED if the request failed again, and the latest
    failure is RETRY or PARKED according to the API's retry policy. Unparseable bodies are always
    retryable. `failures` counts the request's consecutive dead letters, including this one.

    Response bodies are parsed but never shuffled, and hot request keys are spread across tasks.
    """
    status = F.col("status_code")
    is_valid_page = ~F.col("rejected")
    retry_configs = configs.withColumn(
        "retried", parse_status_ranges(F.col("retry_on_status"))
    )
    retryable = is_success(status) | is_retryable(
        status, F.col("error_class"), F.col("retried")
    )
    category = F.when(is_success(status), "DATA_FORMAT").otherwise(
        error_category(*map(F.col, _FAILURE_COLUMNS))
    )
    events = (
        classify_responses(responses, retry_configs)
        .filter(F.col("rejected") | F.isnotnull("document"))
        .withColumns({"retryable": retryable, "error_category": category})
        .select(
            *REQUEST_KEY,
            *PAGE_ORDER,
            *_FAILURE_COLUMNS,
            "rejected",
            "retryable",
            "error_category",
        )
    )
    # `spell` identifies a streak: a request's consecutive failures and the page that ends them.
    ranked_events = materialize(
        Timeline.of(
            events, REQUEST_KEY, PAGE_ORDER, HotKeys.find(responses, REQUEST_KEY)
        )
        .running(rank=position(), pages=RunningSum(is_valid_page.cast("int")))
        .rows.withColumn(
            "spell", F.struct(*REQUEST_KEY, F.col("pages") - is_valid_page.cast("int"))
        )
    )
    streaks = ranked_events.groupBy("spell").agg(
        F.min("rank").alias("first"),
        F.max("rank").alias("last"),
        F.max(F.when(is_valid_page, F.col("response_id"))).alias("recovered_by"),
    )
    outcome = (
        F.when(F.isnotnull("recovered_by"), "RECOVERED")
        .when(F.col("rank") < F.col("last"), "SUPERSEDED")
        .when(F.col("retryable"), "RETRY")
        .otherwise("PARKED")
    )
    failure_streaks = streaks.filter("first < last OR recovered_by IS NULL")
    return join_aggregate(
        ranked_events.filter("rejected"), failure_streaks, ["spell"]
    ).select(
        *PAGE_ORDER,
        *REQUEST_KEY,
        *_FAILURE_COLUMNS,
        "error_category",
        outcome.alias("outcome"),
        "recovered_by",
        (F.col("rank") - F.col("first") + 1).alias("failures"),
    )
