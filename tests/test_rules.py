"""Tests for end-to-end rule evaluation, rule-based jobs and user-defined processing steps."""

import json
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedmill.functions import json_values
from feedmill.functions.json_values import Json
from feedmill.functions.rules import (
    Condition,
    Enrichment,
    FieldMapping,
    Rule,
    Validation,
)
from feedmill.operators import custom, extraction, quality, transform
from feedmill.plans.transform import (
    ENTITY_FILTERS,
    custom_record_step,
    rename_fields,
    transform_records,
)
from feedmill.sinks.tables import SnapshotTable
from feedmill.sources import rule_tables
from tests.models import MODELS
from tests.models import common as c
from tests.models.pages import same_json
from tests.support import assert_cases, copy_tables, evaluate, collect_rows, table


def records(spark, *payloads):
    rows = [
        (record_id, 1, "thing", payload) for record_id, payload in enumerate(payloads)
    ]
    return table(
        spark, rows, "record_id bigint, api_id bigint, entity string, payload string"
    )


def evaluate_rule(spark, rule, *payloads):
    result_df = transform.apply_entity_rules(
        records(spark, *payloads), {"thing": rule} if rule else {}
    )
    return [row[3:] for row in sorted(collect_rows(result_df))]


def test_rule_maps_fields_filters_on_input_and_enriches(spark):
    rule = Rule(
        [
            FieldMapping(
                "n", "out.count", "int", validation=Validation(min_value=1), default=1
            ),
            FieldMapping("at", "out.when.utc", "timestamp"),
            FieldMapping("tags", "tags", "array"),
            FieldMapping("note", "note", default="none", default_on_null=True),
        ],
        [Condition("hidden", "NOT_EXISTS")],
        [Enrichment("out.label", "TEMPLATE", "${out.count * 2} of ${kind}")],
    )
    valid_payload = '{"n": -2.9, "at": "2025-01-01T02:00:00+02:00", "tags": [1], "note": null, "kind": "k"}'
    (outcome, value, _), *other_results = evaluate_rule(
        spark, rule, valid_payload, '{"hidden": null}', '{"n": "2.5"}', "["
    )
    assert outcome == "TRANSFORMED"
    assert json.loads(value) == {
        "out": {
            "count": 1,
            "when": {"utc": "2025-01-01T00:00:00.000Z"},
            "label": "2 of k",
        },
        "tags": [1],
        "note": "none",
    }
    problem = {"target": "out.count", "outcome": "UNCONVERTIBLE", "failed_text": "2.5"}
    assert other_results == [
        ("FILTERED", None, []),
        ("REJECTED", '{"n": "2.5"}', [problem]),
        ("UNREADABLE", "[", []),
    ]


def test_records_without_a_rule_are_unchanged(spark):
    assert evaluate_rule(spark, None, '{"b": 1, "a": 2}') == [
        ("UNCHANGED", '{"b": 1, "a": 2}', [])
    ]


def test_filter_only_rule_passes_matching_records_unchanged(spark):
    rule = Rule(conditions=[Condition("a", "GREATER_THAN", ["1"])])
    assert evaluate_rule(spark, rule, '{"a": 2}', '{"a": 1}') == [
        ("UNCHANGED", '{"a": 2}', []),
        ("FILTERED", None, []),
    ]


def test_unknown_types_are_rejected():
    with pytest.raises(ValueError, match="money"):
        FieldMapping("a", "b", "money")


def test_oversized_rule_tables_are_rejected(spark):
    with pytest.raises(ValueError, match="cannot be built into a plan"):
        rule_tables.collect_bounded(spark.range(rule_tables.MAX_RULE_ROWS + 1), "id")


def test_invalid_values_are_replaced_with_defaults(spark):
    validations = {
        "a.b": Validation(max_length=2),
        "c": Validation(required=True),
        "d": Validation(pattern="x"),
    }
    parsed_df = extraction.filter_object_records(
        records(spark, '{"a": {"b": "long", "z": 1}, "d": "y"}', '{"c": 1.0}')
    )
    cleaned_df = (
        quality.validate_fields(parsed_df, validations, {"d": "x"})
        .orderBy("record_id")
        .select("payload")
    )
    assert collect_rows(cleaned_df) == [
        ('{"a": {"b": null, "z": 1}, "d": "x"}',),
        ('{"c": 1.0}',),
    ]


def test_stored_rules_match_per_step_reference_models(spark, awkward):
    results = {
        row[0]: row[2:]
        for row in collect_rows(transform_records(spark, awkward.folder))
    }
    assert results.keys() == {row.record_id for row in awkward.records}

    filter_matches = {
        (name, record_id) for name, record_id, _ in MODELS["filter_records"](awkward)
    }
    for row in awkward.objects():
        is_filtered = (
            row.entity in ENTITY_FILTERS
            and (ENTITY_FILTERS[row.entity], row.record_id) not in filter_matches
        )
        assert (results[row.record_id][1] == "FILTERED") == is_filtered

    compared_count = 0
    for record_id, _, target, _, mapped_value in MODELS["map_fields"](awkward):
        _, outcome, value, _ = results[record_id]
        if outcome == "TRANSFORMED":
            assert c.get_by_path(json.loads(value), target) == mapped_value
            compared_count += 1
    assert compared_count > 100
    for record_id, *_, failed_text in MODELS["convert_types"](awkward):
        assert failed_text is None or results[record_id][1] in ("REJECTED", "FILTERED")


def test_rename_fields_preserves_values_and_skips_missing_fields(spark, awkward):
    renamed = {
        row[0]: row[4] for row in collect_rows(rename_fields(spark, awkward.folder))
    }
    assert renamed.keys() == {row.record_id for row in awkward.records}
    assert all(
        renamed[row.record_id] == row.payload for row in awkward.objects("company")
    )
    for row in awkward.objects("employee"):
        actual = c.parse(renamed[row.record_id])
        assert actual.pop("processed_timestamp") and actual.pop("processed_id")
        contact = {
            name: row.json[name]
            for name in ("name", "email", "address")
            if name in row.json
        }
        expected = {"source_id": row.json["id"]} if "id" in row.json else {}
        assert same_json(actual, expected | ({"contact": contact} if contact else {}))


def test_unknown_filter_is_rejected_and_filters_apply_without_mappings(
    spark, sample, tmp_path
):
    with pytest.raises(ValueError, match="piad"):
        transform_records(spark, sample.folder, filters={"order": "piad"})
    unmapped_folder = copy_tables(
        sample.folder, tmp_path / "in", field_mappings=lambda rows: rows[:0]
    )
    orders_df = transform_records(spark, str(unmapped_folder)).filter(
        "entity = 'order'"
    )
    assert {"FILTERED", "UNCHANGED"} <= {row.outcome for row in orders_df.collect()}


def test_numeric_comparison_uses_full_precision(spark):
    def exceeds_thresholds(x):
        document = Json.parsed(json_values.parse(x), x)
        thresholds = ("9007199254740992", "-0.1", "0")
        return F.array(
            *(
                Condition("v", "GREATER_THAN", [threshold]).holds(document)
                for threshold in thresholds
            )
        )

    cases = {
        '{"v": 9007199254740993}': [True, True, True],
        '{"v": "9007199254740992.0"}': [False, True, True],
        f'{{"v": -0.0{"9" * 50}}}': [False, True, False],
        '{"v": 1e-400}': [False, True, True],
    }
    assert_cases(spark, exceeds_thresholds, cases)


def test_processor_errors_are_isolated_to_failing_records(spark):
    def double_values(payloads):
        return (payloads.astype(int) * 2).astype(str)

    results = evaluate(
        spark,
        lambda x: custom.run_processor(double_values, x),
        ["1", "two", None, "3"] * 10,
    )
    assert [result["output"] for result in results] == [b"2", None, None, b"6"] * 10
    assert [bool(result["error"]) for result in results] == [
        False,
        True,
        False,
        False,
    ] * 10


def test_custom_step_output_reconciles_with_input(spark, awkward, tmp_path):
    totals_df = custom_record_step(spark, awkward.folder, str(tmp_path))
    assert dict(collect_rows(totals_df.select("api_id", "records"))) == Counter(
        row.api_id for row in awkward.records
    )
    invalid_ts_count = sum(
        c.instant(c.get_member(row.json, "updated_at")) is None
        for row in awkward.records
    )
    input_bytes = sum(len((row.payload or "").encode()) for row in awkward.records)
    assert collect_rows(
        totals_df.agg(F.sum("rule_violations"), F.sum("bytes_in"), F.sum("failed"))
    ) == [(invalid_ts_count, input_bytes, 0)]

    outputs = dict(
        collect_rows(
            SnapshotTable(spark, f"{tmp_path}/processed")
            .latest()
            .select("record_id", "output")
        )
    )
    for row in awkward.records:
        assert (
            outputs[row.record_id] and zlib.decompress(outputs[row.record_id]).decode()
        ) == row.payload
