"""Failure handling: dead-letter queue (DLQ) messages and the error policy that halts a task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.errors import error_category, is_success
from feedmill.functions.headers import mask_headers
from feedmill.functions.text import truncate_payload
from feedmill.operators.extraction import (
    PAGE_ORDER,
    classify_responses,
    parse_payloads,
    payload,
    with_config,
)
from feedmill.operators.protection import seal_whole
from feedmill.operators.skew import join_aggregate

TASK_KEY = ("connector_id", "task_no")
DEAD_LETTER_SUFFIX = "-dlq"

# Columns concatenated to form the DLQ message key, by strategy.
KEY_STRATEGIES = {
    "connector_task_timestamp": ("connector_name", "task_no", "timestamp_ms"),
    "connector_task": ("connector_name", "task_no"),
    "endpoint": ("api_endpoint",),
    "error_category": ("error_category",),
    "original_key": ("original_key",),
    "timestamp": ("timestamp_ms",),
}
DEFAULT_KEY_STRATEGY = "connector_task_timestamp"

# Maps each DLQ message header to its source column.
MESSAGE_HEADERS = {
    "dlq.connector.name": "connector_name",
    "dlq.task.id": "task_no",
    "dlq.error.category": "error_category",
    "dlq.timestamp": "timestamp_ms",
    "http.endpoint": "api_endpoint",
    "http.status": "status_code",
}


def get_failed_responses(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Return configured APIs' failed or unparseable responses, deduplicated, for `dead_letters`."""
    status = F.col("status_code")
    is_malformed = F.col("outcome") == "DATA_FORMAT"
    category = error_category(status, F.col("error_class"), F.col("error_message"))
    code = F.coalesce(
        F.concat(F.lit("HTTP_"), status.cast("string")),
        "error_class",
        F.lit("NO_ANSWER"),
    )
    message = F.when(is_malformed, "The body is not valid JSON.").otherwise(
        "The request failed."
    )
    return (
        classify_responses(responses, configs)
        .filter(F.col("rejected") & F.col("configured"))
        .drop("document")
        .dropDuplicates(["response_id"])
        .withColumns(
            {
                "error_category": F.when(is_malformed, "DATA_FORMAT").otherwise(
                    category
                ),
                "error_code": F.when(is_malformed, "INVALID_JSON").otherwise(code),
                "error_message": F.coalesce("error_message", message),
                "record_seq": F.lit(None).cast("int"),
                "record_key": F.lit(None).cast("string"),
                "source_offset": F.lit(None).cast("string"),
            }
        )
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return rows rejected by `messages.validate_messages`, with details for `dead_letters`."""
    null_headers = F.lit(None).cast("array<struct<name: string, value: string>>")
    return validated.filter("rejected").withColumns(
        {
            "error_category": F.lit("DATA_FORMAT"),
            "error_code": F.lit("SCHEMA_VIOLATION"),
            "error_message": F.concat(
                F.lit("Bad fields: "), F.array_join("bad_fields", ", ")
            ),
            "body": F.col("value"),
            "request_headers": null_headers,
            "response_headers": null_headers,
        }
    )


def dead_letters(
    failures: DataFrame, key_strategy: str = DEFAULT_KEY_STRATEGY, *extra_cols: str
) -> DataFrame:
    """Convert failures to messages for their connector's DLQ topic, masking credentials."""
    if key_strategy not in KEY_STRATEGIES:
        raise ValueError(
            f"Unknown key strategy {key_strategy!r}; choose from {sorted(KEY_STRATEGIES)}."
        )
    key_parts = [
        F.coalesce(F.col(name).cast("string"), F.lit("null"))
        for name in KEY_STRATEGIES[key_strategy]
    ]
    headers = F.map_from_arrays(
        F.lit(list(MESSAGE_HEADERS)),
        F.array(*(F.col(name).cast("string") for name in MESSAGE_HEADERS.values())),
    )
    return failures.select(
        "response_id",
        "record_seq",
        "api_id",
        "connector_name",
        "task_no",
        "error_category",
        "error_code",
        "error_message",
        "status_code",
        dead_letter_topic().alias("dlq_topic"),
        F.col("topic").alias("original_topic"),
        F.lit(None).cast("int").alias("original_partition"),
        F.col("source_offset").alias("original_offset"),
        F.col("record_key").alias("original_key"),
        F.col("request_url").alias("api_endpoint"),
        mask_headers(F.col("request_headers")).alias("request_headers"),
        mask_headers(F.col("response_headers")).alias("response_headers"),
        F.lit(None).cast("string").alias("request_payload"),
        truncate_payload(F.col("body")).alias("response_payload"),
        F.unix_millis("requested_at").alias("timestamp_ms"),
        F.coalesce("retry_count", F.lit(0)).alias("retry_count"),
        *extra_cols,
    ).withColumns(
        {
            "dlq_key": F.concat_ws("_", *key_parts),
            "message_headers": F.map_filter(
                headers, lambda _, value: F.isnotnull(value)
            ),
        }
    )


def build_protected_dead_letters(
    responses: DataFrame,
    validated: DataFrame,
    configs: DataFrame,
    encryption_key: Column,
) -> DataFrame:
    """Build DLQ messages for failed responses and rejected records, encrypting sensitive data."""
    record_dlq = dead_letters(get_rejected_records(validated)).withColumn(
        "sealed", F.lit(False)
    )
    response_dlq = with_config(
        dead_letters(get_failed_responses(responses, configs)), configs
    )
    encrypted_dlq = seal_whole(response_dlq, "response_payload", encryption_key)
    return record_dlq.unionByName(encrypted_dlq.select(*record_dlq.columns))


def dead_letter_topic() -> Column:
    """Return the DLQ topic name for each row's connector."""
    return F.concat(
        F.coalesce("connector_name", F.lit("unknown")), F.lit(DEAD_LETTER_SUFFIX)
    )


def route_records(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Route valid records to their topic and the rest to a DLQ topic with an `error_category`.

    A null payload is a valid empty message.
    """
    raw_payload = F.col("payload")
    has_error = F.isnotnull("error_category")
    category = F.when(~F.col("configured"), "CONFIGURATION").when(
        F.isnotnull(raw_payload) & ~payload().exists, "DATA_FORMAT"
    )
    return (
        parse_payloads(with_config(records, configs, "left"))
        .withColumn("error_category", category)
        .select(
            "record_id",
            F.when(has_error, "dead_letters").otherwise("records").alias("sink"),
            F.when(has_error, dead_letter_topic())
            .otherwise(F.col("topic"))
            .alias("destination"),
            "error_category",
            F.when(has_error, truncate_payload(raw_payload))
            .otherwise(raw_payload)
            .alias("payload"),
        )
    )


def find_task_halts(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Return each API with its task's `halt`: the first failure of the task's APIs set to FAIL."""
    failures = responses.filter(~is_success(F.col("status_code")))
    halts = (
        with_config(failures, configs.filter(F.col("on_error") == "FAIL"))
        .groupBy(*TASK_KEY)
        .agg(F.min(F.struct(*PAGE_ORDER)).alias("halt"))
    )
    return join_aggregate(configs.select("api_id", *TASK_KEY), halts, TASK_KEY, "left")


def with_delivery_status(responses: DataFrame, halts: DataFrame) -> DataFrame:
    """Label responses as delivered, ignored, fatal or halted in `fate`, and deduplicate them.

    Only APIs present in `halts`, the output of `find_task_halts`, are included.
    """
    sort_key = F.struct(*PAGE_ORDER)
    delivery_status = (
        F.when(sort_key > F.col("halt"), "halted")
        .when(sort_key == F.col("halt"), "fatal")
        .when(is_success(F.col("status_code")), "delivered")
        .otherwise("ignored")
    )
    labeled = (
        responses.join(halts, "api_id").withColumn("fate", delivery_status).drop("halt")
    )
    return labeled.dropDuplicates(["response_id", "fate"])


def count_delivery_statuses(responses: DataFrame, halts: DataFrame) -> DataFrame:
    """Count each API's responses by delivery status and report when its task halted."""
    statuses = ["delivered", "ignored", "fatal", "halted"]
    counts = responses.groupBy("api_id").agg(
        *(F.count_if(F.col("fate") == s).alias(s) for s in statuses)
    )
    return (
        halts.join(counts, "api_id", "left")
        .fillna(0, statuses)
        .select(
            "api_id",
            *TASK_KEY,
            *statuses,
            F.col("halt.requested_at").alias("task_halted_at"),
        )
    )
