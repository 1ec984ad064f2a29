"""Compute corrections to already delivered messages after a config change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import json_values
from feedmill.operators.extraction import RECORD_IDENTITY, record

# Two messages are considered equal if these columns match.
COMPARED_COLUMNS = ("topic", "fingerprint", "source_offset")
_SENT_COLUMNS = (
    "topic",
    "key",
    "value",
    "source_url",
    "source_offset",
    "record_key",
    "key_sealed",
)


def fingerprint(key: Column) -> Column:
    """Return a digest of a record's plaintext that is stable across formatting and re-encryption.

    The hash is keyed so that it cannot be used to verify guesses about an encrypted field.
    """
    item = record()
    string_value = F.when(item.source.startswith('"'), item.value.cast("string"))
    text = string_value.when(item.source != "null", json_values.minify(item.source))
    return F.unhex(F.sha2(F.concat(key, F.unhex(F.sha2(text, 256))), 256)).alias(
        "fingerprint"
    )


def compute_corrections(
    stored_messages: DataFrame, changed_apis: DataFrame
) -> DataFrame:
    """Return the messages ADDED, REPLACED or WITHDRAWN by the new editions of `changed_apis`.

    `stored_messages` covers all editions. Each correction holds the new message, if any, its
    `change_type` and the `old_topic` from which the old message must be retracted.
    """
    affected = stored_messages.join(changed_apis.toDF("api_id", "new", "old"), "api_id")
    join_keys = [*RECORD_IDENTITY, "api_id"]
    compared_fields = F.struct(*COMPARED_COLUMNS)
    old_messages = affected.filter("edition = old").select(
        *join_keys, compared_fields.alias("before")
    )
    new_messages = affected.filter("edition = new").select(
        *join_keys, compared_fields.alias("after"), *_SENT_COLUMNS
    )
    change_type = (
        F.when(F.isnull("before"), "ADDED")
        .when(F.isnull("after"), "WITHDRAWN")
        .otherwise("REPLACED")
    )
    return (
        new_messages.join(old_messages, join_keys, "full")
        .filter("NOT before <=> after")
        .select(
            *join_keys,
            change_type.alias("change_type"),
            F.expr("before.topic AS old_topic"),
            *_SENT_COLUMNS
        )
    )


def with_change_types(current_messages: DataFrame, corrections: DataFrame) -> DataFrame:
    """Union the corrections with the remaining current messages, marked as UNCHANGED."""
    unchanged = current_messages.join(corrections, list(RECORD_IDENTITY), "left_anti")
    return corrections.unionByName(
        unchanged.withColumn("change_type", F.lit("UNCHANGED")),
        allowMissingColumns=True,
    )
