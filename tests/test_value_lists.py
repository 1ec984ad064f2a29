"""Tests for filters that use value lists stored in lookup tables."""

import json

import pytest
from pyspark.sql import functions as F

from feedmill.functions.rules import Condition, ListCondition
from feedmill.operators.transform import find_filter_matches
from feedmill.operators.value_lists import find_list_filter_matches
from tests.support import collect_rows, setting, table
from tests.test_rules import records
from tests.test_scaling import get_query_plan

PAYLOADS = [
    {"a": "x", "b": "y", "n": 1},
    {"a": "X", "b": "x", "n": 5},
    {"a": "", "n": 5},
    {"a": None, "b": "z"},
    {"a": 1.5},
    ["x"],
]
VALUE_LIST_ROWS = [
    ("one", "x"),
    ("one", "x"),
    ("one", ""),
    ("one", None),
    ("two", "y"),
    ("two", "1.5"),
]


def test_list_conditions_combine_with_other_conditions(spark):
    cases = {
        "in": ([ListCondition("a", "IN", ["one"])], [0, 2]),
        "in either": ([ListCondition("a", "IN", ["one", "two"])], [0, 2, 4]),
        "not in": ([ListCondition("a", "NOT_IN", ["one"])], [1, 4]),
        "not in none": ([ListCondition("a", "NOT_IN", ["unlisted"])], [0, 1, 2, 4]),
        "two paths": (
            [ListCondition("a", "IN", ["one"]), ListCondition("b", "IN", ["two"])],
            [0],
        ),
        "mixed": (
            [
                Condition("n", "NOT_EXISTS", and_next=False),
                ListCondition("b", "IN", ["one"]),
                Condition("a", "IS_NOT_NULL"),
            ],
            [1, 4],
        ),
        "plain": ([Condition("n", "GREATER_THAN", ["2"])], [1, 2]),
    }
    records_df = records(spark, *map(json.dumps, PAYLOADS))
    filters = {"thing": {name: conditions for name, (conditions, _) in cases.items()}}
    matches_df = find_list_filter_matches(
        records_df.union(records_df),
        filters,
        table(spark, VALUE_LIST_ROWS, "list_name string, value string"),
    )
    assert sorted(row[:2] for row in collect_rows(matches_df)) == sorted(
        (name, record_id)
        for name, (_, expected_ids) in cases.items()
        for record_id in expected_ids
    )


def test_large_value_list_is_joined_without_broadcast(spark):
    value_lists_df = spark.range(0, 2_000_000, 2).select(
        F.lit("even").alias("list_name"), F.expr("id AS value")
    )
    records_df = records(
        spark, *(json.dumps({"n": n}) for n in (0, 7, 1_999_998, 2_000_000))
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        matches_df = find_list_filter_matches(
            records_df,
            {"thing": {"odd": [ListCondition("n", "NOT_IN", ["even"])]}},
            value_lists_df,
        )
        assert sorted(row[3] for row in collect_rows(matches_df)) == ["2000000", "7"]
        assert "Broadcast" not in get_query_plan(matches_df)


def test_list_condition_raises_on_missing_lists_or_invalid_operator(spark):
    with pytest.raises(ValueError, match="needs its lists"):
        find_filter_matches(
            records(spark, "{}"), {"thing": {"f": [ListCondition("a", "IN", ["one"])]}}
        )
    with pytest.raises(ValueError, match="IN or NOT_IN"):
        ListCondition("a", "EQUALS", ["one"])
