"""Tests for idempotent table writes, binary message encoding and Kafka sink rows."""

import json
from pathlib import Path

import pytest

from feedmill.functions import json_values
from feedmill.functions.json_values import Json
from feedmill.functions.wire import AvroMessage, Field, ProtobufMessage
from feedmill.operators import failures
from feedmill.operators.timeline import get_latest_rows
from feedmill.sinks import deltas, kafka
from feedmill.sinks.tables import SnapshotTable, append_new, upsert
from feedmill.sources.tables import CONFIGS, RESPONSES
from tests.support import evaluate, collect_rows, table

FIELDS = [
    Field("count", "long"),
    Field("ratio", "double"),
    Field("label", "string"),
    Field("flag", "boolean"),
    Field("steps", "long", repeated=True),
]
MESSAGES = [
    {
        "count": -(2**63),
        "ratio": -1.5e-300,
        "label": "é" * 10_000,
        "flag": True,
        "steps": [0, 127, 128, -1],
    },
    {"count": 2**63 - 1, "ratio": 0.0, "label": "", "flag": False, "steps": []},
    {"count": 16384, "ratio": 22.1, "label": "📦", "flag": False, "steps": [64]},
]


def encode_messages(spark, message, values):
    return evaluate(
        spark,
        lambda x: message.encode(Json.parsed(json_values.parse(x), x)),
        map(json.dumps, values),
    )


def test_append_new_inserts_only_missing_keys(spark, tmp_path):
    def append(*rows):
        df = table(spark, rows, "id int, topic string, value string")
        return set(collect_rows(append_new(df, str(tmp_path / "t"), ["id"], ["topic"])))

    assert append() == set()
    assert append((1, "007", "a"), (None, "x/y", "b")) == {
        (1, "007", "a"),
        (None, "x/y", "b"),
    }
    result = append((1, "007", "changed"), (None, "x/y", "b"), (2, "007", "c"))
    assert result == {(1, "007", "a"), (None, "x/y", "b"), (2, "007", "c")}
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3


def test_incomplete_snapshot_is_ignored(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path))
    assert snapshots.latest() is None
    snapshots.publish(spark.range(1))
    snapshots.publish(spark.range(2))
    Path(next(snapshots.complete()), "_SUCCESS").unlink()
    assert snapshots.latest().count() == 1
    assert snapshots.publish(spark.range(3), version=1).count() == 3
    assert snapshots.publish(spark.range(4), version=1).count() == 3
    assert snapshots.latest(before=1).count() == 1


def test_upsert_ignores_stale_updates(spark, tmp_path):
    for rows in ([(1, 5, "new")], [(1, 4, "late"), (2, 1, None)], [(1, 5, "new")]):
        stored_df = upsert(
            table(spark, rows, "id int, at int, value string"),
            str(tmp_path),
            ["id"],
            ["at"],
        )
    assert set(collect_rows(stored_df)) == {(1, 5, "new"), (2, 1, None)}


def test_merge_on_read_writes_only_updated_keys_and_compacts_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deltas, "FAN_IN", 2)
    state = deltas.MergeOnReadTable(
        spark, str(tmp_path), lambda df: get_latest_rows(df, ["id"], ["at"])
    )
    state.append(base_df := spark.range(100).selectExpr("id", "3 AS at"))
    for event_time in range(1, 7):
        state.append(
            spark.range(event_time, event_time + 2).selectExpr(
                "id", f"{event_time} AS at"
            )
        )
    assert spark.read.parquet(state.runs()[0]).count() == 2 and len(state.runs()) == 3

    def read_state(**options):
        return dict(collect_rows(state.read(base_df.schema, **options)))

    expected = dict.fromkeys(range(100), 3) | {4: 4, 5: 5, 6: 6, 7: 6}
    assert read_state() == expected
    assert read_state(before=5, only=spark.range(5, 7)) == {5: 4, 6: 3}
    state.append(base_df.selectExpr("id", "9 AS at"), version=6)
    Path(state.runs()[-1], "_SUCCESS").unlink()
    assert read_state() == expected and len(state.runs()) == 4


def test_avro_messages_decode_with_avro_library(spark):
    message = AvroMessage("Sample", FIELDS)
    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(message.schema_text())
    )
    values = [*MESSAGES, dict.fromkeys(MESSAGES[0])]
    decoders = (
        avro.io.DecoderFactory.get().binaryDecoder(encoded, None)
        for encoded in encode_messages(spark, message, values)
    )
    assert [
        json.loads(reader.read(None, decoder).toString()) for decoder in decoders
    ] == values


def test_protobuf_encoding_matches_protobuf_library(spark):
    descriptors = pytest.importorskip("google.protobuf.descriptor_pb2")
    factory = pytest.importorskip("google.protobuf.message_factory")
    file_proto = descriptors.FileDescriptorProto(name="sample.proto")
    message_proto = file_proto.message_type.add(name="Sample")
    for number, (field, field_type) in enumerate(
        zip(FIELDS, ("INT64", "DOUBLE", "STRING", "BOOL", "INT64")), 1
    ):
        label = "LABEL_REPEATED" if field.repeated else "LABEL_OPTIONAL"
        message_proto.field.add(
            name=field.name, number=number, type=f"TYPE_{field_type}", label=label
        )
    message_class = factory.GetMessages([file_proto])["Sample"]
    values = [*MESSAGES, {}]
    expected = [message_class(**value).SerializeToString() for value in values]
    assert encode_messages(spark, ProtobufMessage("Sample", FIELDS), values) == expected


def test_formats_rows_as_kafka_messages(spark):
    schema = "topic string, key string, value string, source_url string, source_offset string"
    messages_df = kafka.to_kafka_messages(
        table(spark, [("t", None, '{"fax":null}', "https://h.example", None)], schema)
    )
    assert collect_rows(messages_df) == [
        (
            "t",
            None,
            b'{"fax":null}',
            [{"key": "source.url", "value": b"https://h.example"}],
        )
    ]


def test_formats_dead_letters_as_kafka_messages(spark, sample):
    failed_df = failures.get_failed_responses(
        RESPONSES.read(spark, sample.folder), CONFIGS.read(spark, sample.folder)
    )
    rows = collect_rows(
        kafka.to_kafka_dead_letters(failures.dead_letters(failed_df, "error_category"))
    )
    assert rows
    for topic, key, value, headers in rows:
        payload = json.loads(value)
        assert (topic, key.decode()) == (
            payload["connector_name"] + "-dlq",
            payload["error_category"],
        )
        assert {"key": "dlq.error.category", "value": key} in headers
