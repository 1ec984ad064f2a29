"""Single-entity feeds, each populating an output table from a rule or a message schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.functions.rules import Condition, Enrichment, FieldMapping, Rule
from feedmill.functions.wire import AvroMessage, Field, ProtobufMessage, field_type
from feedmill.operators import extraction, messages
from feedmill.operators.extraction import RECORD_IDENTITY, payload, record
from feedmill.operators.transform import apply_rule
from feedmill.session import resolve_output_dir
from feedmill.sinks.editions import ConfigVersions
from feedmill.sinks.tables import append_new, pin, publish, write_text_if_absent
from feedmill.sources.intake import IncrementalLoad
from feedmill.sources.tables import CONFIGS, RECORDS

PAID_ORDERS_RULE = Rule(
    mappings=[
        FieldMapping("id", "order_id", "long"),
        FieldMapping("updated_at", "order_date", "timestamp"),
        FieldMapping("total_price", "amount", "double"),
        FieldMapping("currency", "currency_code"),
        FieldMapping("customer.email", "customer_email"),
    ],
    conditions=[Condition("status", "EQUALS", ["paid"])],
    enrichments=[
        Enrichment("source_system", "CONSTANT", "shop"),
        Enrichment("ingested_at", "TIMESTAMP"),
    ],
)

VALID_READINGS_RULE = Rule(
    mappings=[
        FieldMapping("sensor_id", "device_id"),
        FieldMapping("updated_at", "reading_time", "timestamp"),
        FieldMapping("temperature", "temp_celsius", "double"),
        FieldMapping("humidity", "humidity_percent", "double"),
        FieldMapping("pressure", "pressure_hpa", "double"),
    ],
    conditions=[
        Condition("status", "EQUALS", ["active"]),
        Condition("temperature", "BETWEEN", ["-50", "80"]),
        Condition("humidity", "BETWEEN", ["0", "100"]),
    ],
    enrichments=[
        Enrichment(
            "data_quality",
            "TEMPLATE",
            "${if(temp_celsius > -20 && temp_celsius < 60, 'good', 'questionable')}",
        ),
        Enrichment("location_type", "CONSTANT", "outdoor"),
    ],
)

OPEN_LEADS_RULE = Rule(
    mappings=[
        FieldMapping("id", "lead_id"),
        FieldMapping("status", "lead_status"),
        FieldMapping("first_name", "person.name.given"),
        FieldMapping("last_name", "person.name.family"),
        FieldMapping("email", "person.contact.email"),
        FieldMapping("phone", "person.contact.phone", default="unknown"),
    ],
    conditions=[
        Condition("email", "IS_NOT_NULL"),
        Condition("status", "IN", ["New", "Working", "Qualified"]),
    ],
    enrichments=[
        Enrichment("data_classification", "CONSTANT", "customer_data"),
        Enrichment("synced_at", "TIMESTAMP"),
    ],
)

READING_MESSAGE = AvroMessage(
    "Reading",
    [
        Field("id", "long"),
        Field("sensor_id", "string"),
        Field("temperature", "double"),
        Field("status", "string"),
    ],
)

LEAD_MESSAGE = ProtobufMessage(
    "Lead",
    [
        Field("id", "string"),
        Field("email", "string"),
        Field("score", "double"),
        Field("tags", "string", repeated=True),
    ],
)

ORDER_SCHEMA = """id BIGINT, status STRING, total_price DOUBLE, gift BOOLEAN,
    customer STRUCT<id: BIGINT, name: STRING, email: STRING,
        address: STRUCT<street: STRING, city: STRING>>,
    lines ARRAY<STRUCT<sku: STRING, quantity: DOUBLE, price: DOUBLE>>"""


def order_feed_transform(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[str] | None = None,
) -> DataFrame:
    """Load paid orders from order pages into the typed `orders` table.

    A value that fails conversion becomes null, and its raw text is kept in the `problems` column.
    Invalid responses go to `quarantine`, and records that are not JSON objects to `stray_records`.
    """
    run = IncrementalLoad(
        spark, data_dir, output_dir, dates, ["entity", "data_pointer"]
    )
    document = record()
    apis = run.configs.filter(F.col("entity") == "order")
    id_cols = [*RECORD_IDENTITY, "api_id"]
    classified = extraction.classify_responses(
        run.responses(), apis, busy=run.busy_apis()
    )
    classified = messages.with_receipts(classified, None)
    records, receipts = messages.split_receipts(
        extraction.explode_records(classified),
        *id_cols,
        "requested_at",
        "record",
        "record_source",
    )

    def write_non_objects() -> None:
        non_objects = records.filter(~document.is_object)
        non_objects = non_objects.select(
            *id_cols, "requested_at", document.source.alias("record_json")
        )
        run.append("stray_records", non_objects, RECORD_IDENTITY)

    with run.settling(receipts, write_non_objects):
        orders = apply_rule(
            records, PAID_ORDERS_RULE, document, [*id_cols, "requested_at"]
        )
        written = run.append("orders", orders, RECORD_IDENTITY)
    return written.select(
        *id_cols,
        *(mapping.target for mapping in PAID_ORDERS_RULE.mappings),
        F.col("problems.target").alias("conversion_errors"),
        "source_system",
        "ingested_at",
    )


def sensor_feed_transform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write in-range readings from active sensors to `readings`, typed and with a quality label.

    `counts` reports how many records were read, filtered out, quarantined and written.
    """
    out_dir = resolve_output_dir(spark, output_dir)
    records = _read_entity_records(spark, data_dir, "reading")
    quarantined = _quarantine_non_objects(records, out_dir)
    readings = append_new(
        _transform_records(records, VALID_READINGS_RULE),
        f"{out_dir}/readings",
        ["record_id"],
    )
    counts = (
        records.select("record_id")
        .distinct()
        .join(quarantined.select("record_id", "reason"), "record_id", "left")
        .join(readings.select("record_id", "data_quality"), "record_id", "left")
        .agg(
            F.count("*").alias("read"),
            F.count_if(F.isnull("reason") & F.isnull("data_quality")).alias(
                "filtered_out"
            ),
            F.count("reason").alias("quarantined"),
            F.count("data_quality").alias("written"),
        )
    )
    publish(counts, f"{out_dir}/counts")
    return readings


def lead_feed_transform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the open sales leads to `leads` as nested JSON lines."""
    out_dir = resolve_output_dir(spark, output_dir)
    records = _read_entity_records(spark, data_dir, "lead")
    _quarantine_non_objects(records, out_dir)
    return append_new(
        _transform_records(records, OPEN_LEADS_RULE),
        f"{out_dir}/leads",
        ["record_id"],
        file_format="json",
    )


def avro_record_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sensor readings to their topics as Avro messages, along with the schema file."""
    value = READING_MESSAGE.encode(payload()).alias("value")
    return _write_encoded(
        spark, data_dir, output_dir, "reading", [READING_MESSAGE], value
    )


def protobuf_record_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write leads to their topics as Protobuf messages, along with the schema file."""
    value = LEAD_MESSAGE.encode(payload()).alias("value")
    return _write_encoded(spark, data_dir, output_dir, "lead", [LEAD_MESSAGE], value)


def nested_binary_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    entity: str = "order",
    schema: str = ORDER_SCHEMA,
) -> DataFrame:
    """Write orders as both Avro and Protobuf messages, preserving nested struct and array types.

    `schema` is a DDL string of BIGINT, DOUBLE, STRING and BOOLEAN fields, nested in structs and
    arrays to any depth. `topics` is partitioned by topic and `format`, and both schema files are
    written next to it. Payloads that are not JSON objects go to `quarantine`. Returns one row per
    record, with a column for each encoding.
    """
    fields = field_type(StructType.fromDDL(schema))
    formats = {
        "avro": AvroMessage(entity.title(), fields),
        "protobuf": ProtobufMessage(entity.title(), fields),
    }
    values = F.array(*(message.encode(payload()) for message in formats.values()))
    encoded = F.explode(F.map_from_arrays(F.lit(list(formats)), values)).alias(
        "format", "value"
    )
    written = _write_encoded(
        spark, data_dir, output_dir, entity, [*formats.values()], encoded, "format"
    )
    return written.groupBy("record_id", "topic").agg(
        *(
            F.max(F.when(written.format == fmt, written.value)).alias(f"{fmt}_value")
            for fmt in formats
        )
    )


def _read_entity_records(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return RECORDS.read(spark, data_dir).filter(F.col("entity") == entity)


def _quarantine_non_objects(records: DataFrame, out_dir: str) -> DataFrame:
    return append_new(
        extraction.filter_non_object_records(records),
        f"{out_dir}/quarantine",
        ["record_id"],
    )


def _transform_records(records: DataFrame, rule: Rule) -> DataFrame:
    transformed = apply_rule(
        extraction.filter_object_records(records),
        rule,
        payload(),
        ["record_id", "api_id"],
    )
    return transformed.drop("problems").distinct()


def _write_encoded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    entity: str,
    message_schemas: Sequence[AvroMessage | ProtobufMessage],
    encoded: Column,
    *partition_cols: str,
) -> DataFrame:
    out_dir = resolve_output_dir(spark, output_dir)
    records = _read_entity_records(spark, data_dir, entity)
    config_versions = ConfigVersions(CONFIGS.read(spark, data_dir), out_dir, ["topic"])
    pin(spark, out_dir, schemas=message_schemas)
    _quarantine_non_objects(records, out_dir)
    for message in message_schemas:
        write_text_if_absent(
            spark,
            f"{out_dir}/{message.name}.{message.file_suffix}",
            message.schema_text(),
        )
    routed = extraction.with_config(
        extraction.deduplicate_wide_rows(records, "record_id"), config_versions.configs
    )
    encoded_records = extraction.filter_object_records(routed).select(
        "record_id", "api_id", "edition", "topic", encoded
    )
    with config_versions.taking_effect():
        written = config_versions.append(
            "topics",
            encoded_records,
            ["record_id", *partition_cols],
            ["topic", *partition_cols],
        )
    return written.drop("api_id", "edition")
