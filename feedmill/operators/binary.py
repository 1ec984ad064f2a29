"""Serialization of records to Avro or Protobuf using their entity's declared fields.

A fully encrypted field becomes a string, so the schema depends on each API's encryption rules. The
fields are therefore stored in a per-API column, and one expression handles every entity and format.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import json_values, wire
from feedmill.functions.arrays import as_struct, bind_once
from feedmill.functions.json_values import Json
from feedmill.functions.text import is_blank
from feedmill.operators.extraction import RECORD_IDENTITY, record
from feedmill.operators.skew import join_aggregate
from feedmill.sources.rule_tables import collect_bounded

FORMATS = {"AVRO": wire.AvroMessage, "PROTOBUF": wire.ProtobufMessage}


def with_message_fields(configs: DataFrame, declared_fields: DataFrame) -> DataFrame:
    """Return the APIs with a binary output format, adding `fields` and `schema_file` if known."""
    sorted_fields = F.sort_array(
        F.collect_list(F.struct("field_id", "field_name", "json_type"))
    )
    entities = declared_fields.groupBy("entity").agg(sorted_fields.alias("fields"))

    def to_message_field(field: Column) -> Column:
        name = field["field_name"]
        json_type = field["json_type"]
        is_encrypted = F.array_contains(
            "field_rules.field_path", name
        ) & ~name.contains(".")
        wire_type = F.when(is_encrypted, "string").when(json_type == "number", "double")
        return as_struct(
            {
                "name": name,
                "json_type": json_type,
                "type": wire_type.when(json_type == "boolean", "boolean").otherwise(
                    "string"
                ),
            }
        )

    schema_json = F.to_json(F.struct("entity", "fields.name", "fields.type"))
    suffix = F.when(F.col("output_format") == "AVRO", ".avsc").otherwise(".proto")
    file_name = F.when(
        F.isnotnull("fields"),
        F.concat(F.left(F.sha2(schema_json, 256), F.lit(16)), suffix),
    )
    apis = configs.filter(F.col("output_format").isin(*FORMATS))
    return (
        join_aggregate(apis, entities, ["entity"], "left")
        .withColumn("fields", F.transform("fields", to_message_field))
        .withColumn("schema_file", file_name)
    )


def collect_schema_files(apis: DataFrame) -> dict[str, str]:
    """Return the schema text for each `schema_file` produced by `with_message_fields`."""
    schemas = apis.select(
        "schema_file", "output_format", "entity", "fields.name", "fields.type"
    )
    files = {}
    for file_name, output_format, entity, names, types in collect_bounded(
        schemas.dropna().distinct(), "schema_file"
    ):
        fields = [wire.Field(*pair) for pair in zip(names, types)]
        files[file_name] = FORMATS[output_format](entity.title(), fields).schema_text()
    return files


def encode_messages(messages: DataFrame) -> DataFrame:
    """Serialize each message's JSON `value` to bytes, or set `reason` and `record_json` on failure.

    A member is encoded only if it matched its declared type before encryption. For OData messages,
    `source_offset` is the page link; `record_offset` is always the record's own offset.
    """
    original = record()
    reason = F.when(~original.is_object, "NOT_AN_OBJECT").when(
        F.isnull("fields"), "NO_SCHEMA"
    )
    cells = bind_once(
        bind_once(original.members, _parse_member_maps), _build_field_cells
    )
    value = wire.encode_cells(cells, F.col("output_format") == "AVRO")
    record_json = F.when(original.is_object, F.col("value")).otherwise(original.source)
    is_odata = F.col("offset_mode") == "ODATA_PAGINATION"
    offset = F.col("source_offset")
    return messages.select(
        *RECORD_IDENTITY,
        *("api_id", "topic", "output_format", "schema_file", "key", "source_url"),
        *("requested_at", "processed_at", "edition", "receipt"),
        F.when(is_odata, F.col("page_offset")).otherwise(offset).alias("source_offset"),
        offset.alias("record_offset"),
        (~is_blank(F.col("encryption_rules"))).alias("has_rules"),
        reason.alias("reason"),
        F.when(F.isnotnull(reason), record_json).alias("record_json"),
        value.alias("value"),
    )


def _parse_member_maps(members: Column) -> Column:
    """Build maps of a record's `original` and `protected` members, and the latter's raw `sources`.

    Spark re-parses a non-literal path on every lookup, which costs far more than the lookup
    itself. Fields are therefore looked up by name in maps built once per record.
    """
    value_json = F.col("value")
    protected = Json.parsed(json_values.parse(value_json), value_json)
    needs_raw_json = F.exists(
        "fields",
        lambda field: (field["type"] == "string") & (field["json_type"] != "string"),
    )
    return as_struct(
        {
            "original": members,
            "protected": F.when(value_json == record().source, members).otherwise(
                protected.members
            ),
            "sources": F.when(
                F.isnotnull(members) & needs_raw_json, protected.member_sources
            ),
        }
    )


def _build_field_cells(maps: Column) -> Column:
    """Build a typed cell for each of a record's `fields` from the `_parse_member_maps` output."""

    def build_cell(field: Column) -> Column:
        original, value = (
            Json(maps[version][field["name"]]) for version in ("original", "protected")
        )
        text = json_values.member_text(value, maps["sources"][field["name"]])
        values_by_type = {
            "string": text,
            "double": value.number,
            "boolean": value.boolean,
        }
        cell_fields = {
            name: F.when(field["type"] == name, column)
            for name, column in values_by_type.items()
        }
        return F.when(original.kind == field["json_type"], as_struct(cell_fields))

    return F.transform("fields", build_cell)
