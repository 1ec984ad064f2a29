"""Tests for nested Avro and Protobuf encoding and for nested schema evolution.

Encoded messages are verified against the official libraries.
"""

import json
import re
from datetime import timedelta

import pytest
from pyspark.sql.types import StructType

from feedmill.functions.wire import AvroMessage, ProtobufMessage, field_type
from feedmill.plans.feeds import nested_binary_sink
from feedmill.plans.quality import schema_evolution
from feedmill.sinks.tables import SnapshotTable
from tests.awkward import START_TIME
from tests.support import copy_tables, collect_rows, replace_columns
from tests.test_sinks import encode_messages

SCHEMA = """grid ARRAY<ARRAY<BIGINT>>,
    string STRUCT<string: STRUCT<rows: ARRAY<STRUCT<ok: BOOLEAN, tags: ARRAY<STRING>>>>>"""
ROWS = [{"ok": False, "tags": ["é" * 200, 7, ""]}, None, {}, {"ok": "true", "tags": []}]
MESSAGE = {"grid": [[-1, 1.5, 2], 3, []], "string": {"string": {"rows": ROWS}}}


def decode_avro(spark, schema_text, encoded):
    avro = spark._jvm.org.apache.avro
    decoder = avro.io.DecoderFactory.get().binaryDecoder(encoded, None)
    value = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(schema_text)
    ).read(None, decoder)
    assert decoder.isEnd()
    return json.loads(value.toString())


def build_protobuf_class(schema_text):
    """Build a message class from generated .proto text using the Protobuf library."""
    descriptors = pytest.importorskip("google.protobuf.descriptor_pb2")
    factory = pytest.importorskip("google.protobuf.message_factory")
    file_proto = descriptors.FileDescriptorProto(name="written.proto")
    message_stack = []
    for line in map(str.strip, schema_text.splitlines()[2:]):
        if message_match := re.fullmatch(r"message (\w+) \{", line):
            message_stack.append(
                (
                    message_stack[-1].nested_type
                    if message_stack
                    else file_proto.message_type
                ).add(name=message_match[1])
            )
        elif line == "}":
            message_stack.pop()
        else:
            label, type_name, name, number = re.fullmatch(
                r"(\w+) (\w+) (\w+) = (\d+);", line
            ).groups()
            type_kwargs = (
                {"type": f"TYPE_{type_name.upper()}"}
                if type_name.islower()
                else {"type_name": type_name}
            )
            message_stack[-1].field.add(
                name=name,
                number=int(number),
                label=f"LABEL_{label.upper()}",
                **type_kwargs,
            )
    return factory.GetMessages([file_proto])[file_proto.message_type[0].name]


def test_nested_avro_decodes_with_avro_library(spark):
    message = AvroMessage("Sample", field_type(StructType.fromDDL(SCHEMA)))
    expected_rows = [
        {"ok": False, "tags": ["é" * 200, ""]},
        {"ok": None, "tags": None},
        {"ok": None, "tags": []},
    ]
    assert decode_avro(
        spark, message.schema_text(), *encode_messages(spark, message, [MESSAGE])
    ) == {
        "grid": [[-1, 2], []],
        "string": {"string": {"rows": expected_rows}},
    }


def test_nested_protobuf_encoding_matches_protobuf_library(spark):
    message = ProtobufMessage("Sample", field_type(StructType.fromDDL(SCHEMA)))
    expected = build_protobuf_class(message.schema_text())(
        grid=[{"items": [-1, 2]}, {}],
        string={"string": {"rows": [{"ok": False, "tags": ["é" * 200, ""]}, {}, {}]}},
    )
    assert encode_messages(spark, message, [MESSAGE]) == [expected.SerializeToString()]


def test_rejects_unsupported_field_type(spark):
    with pytest.raises(ValueError, match="cannot hold"):
        field_type(StructType.fromDDL("a ARRAY<DATE>"))


def test_avro_and_protobuf_orders_decode_consistently_with_exported_schemas(
    spark, awkward, tmp_path
):
    rows = collect_rows(nested_binary_sink(spark, awkward.folder, str(tmp_path)))
    order_class = build_protobuf_class((tmp_path / "Order.proto").read_text())
    avro_schema_path = tmp_path / "Order.avsc"
    for _, _, avro_value, protobuf_value in rows[:40]:
        avro_order = decode_avro(spark, avro_schema_path.read_text(), avro_value)
        protobuf_order = order_class.FromString(protobuf_value)
        assert [line["sku"] or "" for line in avro_order["lines"] or ()] == [
            line.sku for line in protobuf_order.lines
        ]
        assert (avro_order["customer"] is not None) == protobuf_order.HasField(
            "customer"
        )
        assert protobuf_order.SerializeToString() == protobuf_value
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("topics/topic=*/*")
    } == {"format=avro", "format=protobuf"}
    invalid_count = sum(row.entity == "order" for row in awkward.records) - len(
        awkward.objects("order")
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == invalid_count > 0


def test_schema_evolution_deduplicates_schemas_and_reports_backward_compatibility(
    spark, sample, tmp_path
):
    nested_array = "[" * 1100 + "{}" + "]" * 1100
    payloads = [
        '{"id": 1, "box": {"w": 1}}',
        '{"box": {"w": 7}, "id": 2}',
        '{"id": 1e0, "box": {}, "lid": null}',
        '{"id": 1, "box": {"w": 1}}',
        f'{{"id": 1, "box": {nested_array}}}',
    ]
    record_columns = {
        "record_id": range(5),
        "api_id": [1] * 5,
        "payload": payloads,
        "emitted_at": [START_TIME + timedelta(hours=2 * i) for i in range(5)],
    }
    input_dir = copy_tables(
        sample.folder,
        tmp_path / "in",
        api_configs=lambda rows: replace_columns(rows[:1], api_id=[1]),
        api_records=lambda rows: replace_columns(rows[:5], **record_columns),
    )
    changes = sorted(
        collect_rows(schema_evolution(spark, str(input_dir), f"{tmp_path}/out"))
    )
    assert [change[2:4] for change in changes if change[6]] == [
        ("/box/w", "ADDITION"),
        ("/id", "MODIFICATION"),
        ("/box", "MODIFICATION"),
    ]
    assert ("/box" + "/*" * 1100, "ADDITION", [], ["object"]) in [
        change[2:6] for change in changes
    ]

    versions_df = (
        SnapshotTable(spark, f"{tmp_path}/out/versions").latest().orderBy("version_at")
    )
    schema_ids, backward_compatible = zip(
        *collect_rows(versions_df.select("schema_id", "reads_previous"))
    )
    assert backward_compatible == (None, True, True, False, False)
    assert [*map(schema_ids.index, schema_ids)] == [0, 0, 2, 0, 4]
    schemas_df = spark.read.parquet(f"{tmp_path}/out/schemas")
    assert schemas_df.filter(schemas_df.schema_id == schema_ids[0]).count() == 4
