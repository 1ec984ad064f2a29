"""Convert messages and dead letters to the schema that Spark's Kafka sink expects.

Write the result with `format("kafka")`, which requires Spark's Kafka package on the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_kafka_messages(messages: DataFrame) -> DataFrame:
    """Convert `topics` rows to Kafka records with the source URL and offset as headers."""
    headers = F.create_map(
        F.lit("source.url"),
        F.col("source_url"),
        F.lit("source.offset"),
        F.col("source_offset"),
    )
    return _rows(messages, F.col("topic"), F.col("key"), F.col("value"), headers)


def to_kafka_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Convert `dead_letters` rows to Kafka records, serializing each as a JSON object."""
    fields = dead_letters.drop("dlq_topic", "dlq_key", "message_headers").columns
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return _rows(
        dead_letters,
        F.col("dlq_topic"),
        F.col("dlq_key"),
        value,
        F.col("message_headers"),
    )


def _rows(
    df: DataFrame, topic: Column, key: Column, value: Column, headers: Column
) -> DataFrame:
    non_null_headers = F.map_filter(
        headers, lambda _, header_value: F.isnotnull(header_value)
    )
    return df.select(
        topic.alias("topic"),
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.map_entries(non_null_headers.cast("map<string, binary>")).alias("headers"),
    )
