"""Load stored mappings, filters and schemas into rule objects.

These tables are maintained by hand and do not grow with traffic. They are compiled into query plan
expressions, so they are collected to the driver in full, subject to a row limit.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedmill.functions.rules import (
    CONVERSIONS,
    Condition,
    Enrichment,
    FieldMapping,
    Rule,
    Validation,
)
from feedmill.functions.templates import simple_placeholders

MAX_RULE_ROWS = 10_000
_NEVER_MATCH_PATTERN = "(?!)"

# Placeholder for an undefined filter. Like any condition without operands, it matches no rows.
MISSING_FILTER = (Condition("", "IN"),)


class StoredMapping(NamedTuple):
    """A mapping with its id and entity. `declared_type` is the target type as it was stored."""

    mapping_id: int
    entity: str
    declared_type: str
    mapping: FieldMapping


class DeclaredField(NamedTuple):
    """A top-level field in an entity's expected record schema."""

    name: str
    json_type: str
    required: bool


def load_mappings(df: DataFrame) -> list[StoredMapping]:
    """Load the stored mappings in id order. Unknown target types copy the value unconverted."""
    stored_mappings = []
    for row in collect_bounded(
        df.withColumn("match_pattern", _sanitize_pattern(F.col("match_pattern"))),
        "mapping_id",
    ):
        declared_type = "string" if row.target_type is None else row.target_type
        mapping = FieldMapping(
            row.source_path,
            row.target_path,
            declared_type if declared_type in CONVERSIONS else "json",
            row.value_template and simple_placeholders(row.value_template),
            row.default_value,
            validation=Validation(
                row.is_required, row.match_pattern, row.min_length, row.max_length
            ),
        )
        stored_mappings.append(
            StoredMapping(row.mapping_id, row.entity, declared_type, mapping)
        )
    return stored_mappings


def load_filters(df: DataFrame) -> dict[str, dict[str, list[Condition]]]:
    """Load each filter's conditions, keyed by entity and filter name."""
    pattern = F.array(_sanitize_pattern(F.get("operands", 0)))
    operands = F.when(F.col("filter_op") == "REGEX_MATCH", pattern).otherwise(
        F.col("operands")
    )
    filters = defaultdict(dict)
    for row in collect_bounded(df.withColumn("operands", operands), "rule_id"):
        condition = Condition(
            row.field_path, row.filter_op, row.operands or (), row.and_next
        )
        filters[row.entity].setdefault(row.filter_name, []).append(condition)
    return dict(filters)


def load_rules(
    mappings: DataFrame,
    filter_rules: DataFrame,
    filter_names: Mapping[str, str],
    enrichments: Sequence[Enrichment] = (),
) -> dict[str, Rule]:
    """Build each entity's rule from its mappings, its filter in `filter_names` and the enrichments.

    Entities without mappings are not enriched.
    """
    stored_mappings = load_mappings(mappings)
    conditions = load_filters(filter_rules)
    selected_filters = {
        e: conditions.get(e, {}).get(name, MISSING_FILTER)
        for e, name in filter_names.items()
    }
    return {
        entity: Rule(
            entity_mappings := [
                item.mapping for item in stored_mappings if item.entity == entity
            ],
            selected_filters.get(entity, ()),
            enrichments if entity_mappings else (),
        )
        for entity in dict.fromkeys(
            [*(item.entity for item in stored_mappings), *filter_names]
        )
    }


def load_schemas(df: DataFrame) -> dict[str, list[DeclaredField]]:
    """Load the declared fields of each entity."""
    schemas = defaultdict(list)
    for row in collect_bounded(df, "field_id"):
        schemas[row.entity].append(
            DeclaredField(row.field_name, row.json_type, row.is_required)
        )
    return dict(schemas)


def collect_bounded(df: DataFrame, order_col: str) -> list[Row]:
    """Collect all rows in order, raising if there are too many to embed in a query plan."""
    rows = df.orderBy(order_col).take(MAX_RULE_ROWS + 1)
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(
            f"More than {MAX_RULE_ROWS} values of {order_col} cannot be built into a plan."
        )
    return rows


def _sanitize_pattern(pattern: Column) -> Column:
    """Return the regex, or one that never matches if Java cannot compile it."""
    match_result = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("matches"), pattern, F.lit("")
    )
    return F.when(
        F.isnotnull(pattern) & F.isnull(match_result), _NEVER_MATCH_PATTERN
    ).otherwise(pattern)
