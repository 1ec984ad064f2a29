"""Tests for rules that are compiled to expressions once and reused across batches."""

import json
from unittest.mock import patch

from feedmill.functions.rules import Enrichment, FieldMapping, Rule
from feedmill.operators.transform import validate_and_filter
from tests.support import table


def written(spark, rule):
    """Apply a rule to a single-record batch and return the parsed JSON output."""
    schema = "record_id BIGINT, api_id BIGINT, entity STRING, payload STRING"
    batch_df = table(spark, [(1, 1, "thing", '{"a": 1.50, "b": "x"}')], schema)
    return json.loads(validate_and_filter(batch_df, {"thing": rule}).collect()[0].value)


def test_equal_rules_are_compiled_once(spark):
    with patch.object(
        Rule, "results", autospec=True, side_effect=Rule.results
    ) as results_spy:
        values = [written(spark, Rule([FieldMapping("a", "once")])) for _ in range(3)]
    assert values == [{"once": "1.50"}] * 3 and results_spy.call_count == 1


def test_uuids_random_values_and_timestamps_are_regenerated_per_batch(spark):
    enrichments = [
        Enrichment(kind, kind) for kind in ("UUID", "RANDOM", "EPOCH_MILLIS")
    ]
    rule = Rule(
        [FieldMapping("a", "in_template", template="${uuid()}")],
        enrichments=enrichments,
    )
    first = written(spark, rule)
    second = written(spark, rule)
    assert len(first) == 4 and all(first[name] != second[name] for name in first)


def test_changed_rules_take_effect(spark):
    rule = Rule([FieldMapping("a", "a")])
    assert written(spark, rule) == {"a": "1.50"}
    rule.mappings.append(FieldMapping("c", "c", default=1))
    assert written(spark, rule) == {"a": "1.50", "c": "1"}
    rule.mappings[1] = FieldMapping("c", "c", default=True)
    assert written(spark, rule) == {"a": "1.50", "c": "true"}


def test_changed_environment_variable_takes_effect(spark, monkeypatch):
    rule = Rule([FieldMapping("b", "b", template="${env.REGION}-${value}")])
    for region in ("north", "south"):
        monkeypatch.setenv("FEEDMILL_VAR_REGION", region)
        assert written(spark, rule) == {"b": f"{region}-x"}
