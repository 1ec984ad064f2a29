"""Apply mappings, filters, templates and complete rules to records in a single pass."""

import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.arrays import as_struct, bind_once, switch_case, matching_labels
from feedmill.functions.json_values import Json, restore_numbers
from feedmill.functions.numbers import percent
from feedmill.functions.rules import (
    Condition,
    Enrichment,
    FieldMapping,
    Rule,
    evaluate_conditions,
)
from feedmill.functions.templates import Scope, render
from feedmill.operators.compiled import Transform, compiled
from feedmill.operators.extraction import (
    with_non_inlined_column,
    non_object_reason,
    filter_object_records,
    parse_payloads,
    payload,
    deduplicate_wide_rows,
)
from feedmill.operators.timeline import Timeline, position
from feedmill.session import repartition_small_input
from feedmill.sources.rule_tables import StoredMapping

VALIDATION_OUTCOMES = ("rejected", "filtered_out", "written")
COUNTER_COLUMNS = ("records_in", "bytes_in", *VALIDATION_OUTCOMES)

# Output column of `apply_typed_mappings` for each target type.
_TYPED_COLUMNS = {
    "int": "long_value",
    "integer": "long_value",
    "long": "long_value",
    "double": "double_value",
    "boolean": "boolean_value",
}


def apply_rule(
    df: DataFrame, rule: Rule, document: Json, keep: Sequence[str]
) -> DataFrame:
    """Filter rows by the rule and return the `keep` columns, its typed output and `problems`."""
    return df.transform(_build_rule_step(document, rule, keep))


@compiled
def _build_rule_step(document: Json, rule: Rule, keep: Sequence[str]) -> Transform:
    with_paths, document = document.project({})
    passes_filter = evaluate_conditions(rule.conditions, document)
    results = rule.results(document)
    output = rule.output(F.col("_results"), document)
    columns = [
        *keep,
        *(value.alias(name) for name, value in output.items()),
        rule.problems(F.col("_results")).alias("problems"),
    ]

    def step(df: DataFrame) -> DataFrame:
        return with_non_inlined_column(
            with_paths(df).filter(passes_filter), "_results", results
        ).select(columns)

    return step


def apply_entity_rules(
    records: DataFrame, rules: Mapping[str, Rule], lacking_filter: Collection[str] = ()
) -> DataFrame:
    """Deduplicate records and apply entity rules, returning `outcome`, JSON `value` and `problems`.

    `value` is the rule's output for TRANSFORMED records, the payload for UNCHANGED records (no
    mappings or enrichments) and null for FILTERED records. UNREADABLE records (not JSON objects)
    and REJECTED records (with problems) keep their payload for inspection. Records of entities in
    `lacking_filter` are marked NO_FILTER and also keep their payload.
    """
    parsed = parse_payloads(deduplicate_wide_rows(records, "record_id"))
    return parsed.transform(
        _build_entity_rules_step(payload(), dict(rules), list(lacking_filter))
    )


@compiled
def _build_entity_rules_step(
    document: Json, rules: Mapping[str, Rule], lacking_filter: Collection[str]
) -> Transform:
    with_paths, document = _extract_rule_paths(document, rules)
    no_problems = Rule().problems(F.lit(None))

    def build_outcome(
        outcome: str, value: Column, problems: Column = no_problems
    ) -> Column:
        return as_struct(
            {"outcome": F.lit(outcome), "value": value, "problems": problems}
        )

    results = {}
    outcomes = {}
    unchanged = build_outcome("UNCHANGED", F.col("payload"))
    for i, (entity, rule) in enumerate(rules.items()):
        matches_rule = (
            (F.col("entity") == entity)
            & document.is_object
            & evaluate_conditions(rule.conditions, document)
        )
        results[f"r{i}"] = F.when(matches_rule, rule.results(document, for_json=True))
        rule_results = F.col(f"_results.r{i}")
        problems = rule.problems(rule_results)
        value = _rule_output_to_json(rule, rule_results, document)
        success_outcome = (
            build_outcome("TRANSFORMED", value)
            if rule.mappings or rule.enrichments
            else unchanged
        )
        outcomes[entity] = (
            F.when(F.isnull(rule_results), build_outcome("FILTERED", F.lit(None)))
            .when(
                F.size(problems) > 0,
                build_outcome("REJECTED", F.col("payload"), problems),
            )
            .otherwise(success_outcome)
        )
    outcomes |= dict.fromkeys(
        lacking_filter, build_outcome("NO_FILTER", F.col("payload"))
    )
    record_outcome = F.when(
        ~document.is_object, build_outcome("UNREADABLE", F.col("payload"))
    ).otherwise(switch_case(F.col("entity"), outcomes, unchanged))
    results_struct = as_struct(results)
    outcome_columns = F.inline(F.array(record_outcome))
    return lambda parsed: with_non_inlined_column(
        with_paths(parsed), "_results", results_struct
    ).select("record_id", "api_id", "entity", outcome_columns)


def validate_and_filter(records: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Apply entity rules without deduplicating, and return each record's `outcome` and `bytes_in`.

    A record that is not a JSON object or is missing a required field is `rejected`, with a `reason`
    and its payload as `value`. The rest are `filtered_out` or `written`. Written records hold the
    rule's nested JSON, or the original payload if the rule has no mappings or enrichments. A failed
    type conversion yields null and does not reject the record.
    """
    return parse_payloads(records).transform(
        _build_validation_step(payload(), dict(rules))
    )


@compiled
def _build_validation_step(document: Json, rules: Mapping[str, Rule]) -> Transform:
    with_paths, document = _extract_rule_paths(document, rules)
    entity = F.col("entity")
    raw_payload = F.col("payload")

    def find_missing_fields(rule: Rule) -> Column:
        required = [mapping for mapping in rule.mappings if mapping.validation.required]
        return matching_labels(
            {
                mapping.source: _is_field_missing(mapping, document)
                for mapping in required
            }
        )

    def build_output(rule: Rule) -> Column:
        if not (rule.mappings or rule.enrichments):
            return raw_payload
        return bind_once(
            rule.results(document, True),
            lambda results: _rule_output_to_json(rule, results, document),
        )

    missing_fields = switch_case(
        entity,
        {name: find_missing_fields(rule) for name, rule in rules.items()},
        matching_labels({}),
    )
    reason = F.when(~document.is_object, non_object_reason()).when(
        F.size("missing_fields") > 0, "MISSING_FIELD"
    )
    predicates = {
        name: evaluate_conditions(rule.conditions, document)
        for name, rule in rules.items()
    }
    outcome = (
        F.when(F.isnotnull("reason"), "rejected")
        .when(switch_case(entity, predicates, F.lit(True)), "written")
        .otherwise("filtered_out")
    )
    mapped = switch_case(
        entity, {name: build_output(rule) for name, rule in rules.items()}, raw_payload
    )
    value = switch_case(
        F.col("outcome"), {"written": mapped, "rejected": raw_payload}, F.lit(None)
    )
    return lambda parsed: (
        with_paths(parsed)
        .withColumn("missing_fields", F.when(document.is_object, missing_fields))
        .withColumn("reason", reason)
        .withColumn("outcome", outcome)
        .select(
            *("record_id", "api_id", "entity", "outcome", "reason", "missing_fields"),
            value.alias("value"),
            F.coalesce(F.octet_length(raw_payload), F.lit(0)).alias("bytes_in"),
        )
    )


def validation_counters() -> list[Column]:
    """Return aggregates that count the records, bytes and outcomes from `validate_and_filter`."""
    return [
        F.count("*").alias("records_in"),
        F.coalesce(F.sum("bytes_in"), F.lit(0)).alias("bytes_in"),
        *(
            F.count_if(F.col("outcome") == name).alias(name)
            for name in VALIDATION_OUTCOMES
        ),
    ]


def sum_validation_counters(counters: DataFrame) -> DataFrame:
    """Sum stored `validation_counters` per API and add the percentage of records not rejected."""
    totals = counters.groupBy("api_id").agg(
        *(F.sum(name).alias(name) for name in COUNTER_COLUMNS)
    )
    accepted = F.col("records_in") - F.col("rejected")
    return totals.withColumn("success_pct", percent(accepted, F.col("records_in")))


def apply_text_mappings(
    records: DataFrame, stored_mappings: Sequence[StoredMapping]
) -> DataFrame:
    """Return the outcome and mapped value for each record and string mapping of its entity."""
    document = payload()

    def build_result(stored: StoredMapping) -> Column:
        return F.struct(
            F.lit(stored.mapping_id),
            F.lit(stored.mapping.target),
            stored.mapping.apply(document),
        )

    results = _evaluate_mappings(
        records,
        [stored for stored in stored_mappings if stored.declared_type == "string"],
        build_result,
        "mapping_id: bigint, target_path: string,"
        " result: struct<outcome: string, mapped_value: string, failed_text: string>",
    )
    return results.select(
        "record_id",
        "mapping_id",
        "target_path",
        "result.outcome",
        "result.mapped_value",
    )


def apply_typed_mappings(
    records: DataFrame, stored_mappings: Sequence[StoredMapping]
) -> DataFrame:
    """Return one row per value found by a typed mapping: converted, or as text if that fails."""
    document = payload()

    def build_result(stored: StoredMapping) -> Column:
        source_value = document[stored.mapping.source]
        converted = stored.mapping.convert(document)
        columns = dict.fromkeys(_TYPED_COLUMNS.values(), F.lit(None))
        columns[_TYPED_COLUMNS[stored.declared_type]] = converted
        columns["failed_text"] = F.when(F.isnull(converted), source_value.text)
        return F.when(
            source_value.has_value,
            as_struct({"mapping_id": F.lit(stored.mapping_id)} | columns),
        )

    results = _evaluate_mappings(
        records,
        [
            stored
            for stored in stored_mappings
            if stored.declared_type in _TYPED_COLUMNS
        ],
        build_result,
        "mapping_id: bigint, long_value: bigint, double_value: double, boolean_value: boolean,"
        " failed_text: string",
    )
    return results.filter(F.isnotnull("mapping_id"))


def find_filter_matches(
    records: DataFrame, filters: Mapping[str, Mapping[str, Sequence[Condition]]]
) -> DataFrame:
    """Return one row per record and matching filter of its entity."""
    objects = filter_object_records(
        repartition_small_input(records).filter(F.col("entity").isin(*filters))
    )
    filters_by_entity = {
        entity: dict(entity_filters) for entity, entity_filters in filters.items()
    }
    return objects.transform(
        _build_filter_step(payload(), filters_by_entity)
    ).distinct()


@compiled
def _build_filter_step(
    document: Json, filters: Mapping[str, Mapping[str, Sequence[Condition]]]
) -> Transform:
    with_paths, document = _extract_entity_paths(
        document,
        {
            entity: [
                cond.path
                for conditions in entity_filters.values()
                for cond in conditions
            ]
            for entity, entity_filters in filters.items()
        },
    )
    matches = {
        entity: matching_labels(
            {
                name: evaluate_conditions(conditions, document)
                for name, conditions in entity_filters.items()
            }
        )
        for entity, entity_filters in filters.items()
    }
    filter_name = F.explode(
        switch_case(F.col("entity"), matches, matching_labels({}))
    ).alias("filter_name")
    return lambda objects: with_paths(objects).select(
        filter_name, "record_id", "api_id"
    )


def render_template_fields(
    records: DataFrame, templates: Mapping[str, str], now: Column | None = None
) -> DataFrame:
    """Render one string column per template for every record that is a JSON object."""
    scope = Scope(payload(), now=now)
    fields = [
        render(template, scope).alias(name) for name, template in templates.items()
    ]
    return (
        filter_object_records(records)
        .select("record_id", *fields)
        .dropDuplicates(["record_id"])
    )


def add_sequence_numbers(records: DataFrame) -> DataFrame:
    """Deduplicate records and add a gapless `sequence_no` per API, starting at 1."""
    return (
        Timeline.of(records, ["api_id"], ["emitted_at", "record_id"])
        .running(sequence_no=position())
        .rows
    )


def enrich(df: DataFrame, enrichments: Sequence[Enrichment]) -> DataFrame:
    """Add one column per enrichment. Templates can reference the columns of `df`."""
    scope = Scope(variables={name: F.col(name) for name in df.columns})
    return df.withColumns(
        {enrichment.target: enrichment.column(scope) for enrichment in enrichments}
    )


def compute_rule_coverage(
    records: DataFrame, configs: DataFrame, stored_mappings: Sequence[StoredMapping]
) -> DataFrame:
    """Count the records that are unreadable or missing a required field, per configured API."""
    document = payload()

    def is_missing(stored: StoredMapping) -> Column:
        return F.col("entity").eqNullSafe(stored.entity) & _is_field_missing(
            stored.mapping, document
        )

    required = [
        stored for stored in stored_mappings if stored.mapping.validation.required
    ]
    is_incomplete = document.is_object & reduce(
        operator.or_, map(is_missing, required), F.lit(False)
    )
    counts = (
        parse_payloads(records)
        .select(
            "record_id",
            "api_id",
            document.is_object.alias("readable"),
            is_incomplete.alias("lacking"),
        )
        .distinct()
        .groupBy("api_id")
        .agg(
            F.count("*").alias("records_in"),
            F.count_if(~F.col("readable")).alias("unreadable"),
            F.count_if("lacking").alias("incomplete"),
        )
    )
    total = F.col("records_in")
    return (
        configs.select("api_id")
        .join(counts, "api_id", "left")
        .fillna(0)
        .withColumn("errors", F.col("unreadable") + F.col("incomplete"))
        .withColumn(
            "success_pct", percent(total - F.col("errors"), total, if_empty=100.0)
        )
    )


def _is_field_missing(mapping: FieldMapping, document: Json) -> Column:
    source_value = document[mapping.source]
    return ~source_value.has_value | source_value.string.eqNullSafe("")


def _rule_output_to_json(rule: Rule, results: Column, document: Json) -> Column:
    options = {"ignoreNullFields": str(rule.sparse), "timeZone": "UTC"}
    return restore_numbers(
        F.to_json(as_struct(rule.output(results, document)), options)
    )


def _extract_rule_paths(
    document: Json, rules: Mapping[str, Rule]
) -> tuple[Transform, Json]:
    paths_by_entity = {
        entity: [
            *(mapping.source for mapping in rule.mappings),
            *(cond.path for cond in rule.conditions),
        ]
        for entity, rule in rules.items()
    }
    return _extract_entity_paths(document, paths_by_entity)


def _extract_entity_paths(
    document: Json, paths_by_entity: Mapping[str, Sequence[str]]
) -> tuple[Transform, Json]:
    """Extract each path once, and only for records of the entities that use it."""
    entities_by_path = {}
    for entity, paths in paths_by_entity.items():
        for path in paths:
            entities_by_path.setdefault(path, {})[entity] = None
    return document.project(
        {
            path: F.col("entity").isin(*entities_by_path[path])
            for path in entities_by_path
        }
    )


def _evaluate_mappings(
    records: DataFrame,
    stored_mappings: Sequence[StoredMapping],
    build_result: Callable[[StoredMapping], Column],
    fields_ddl: str,
) -> DataFrame:
    """Evaluate only the mappings for each record's entity, with one output row per mapping."""
    results = {}
    for stored in stored_mappings:
        results.setdefault(stored.entity, []).append(
            build_result(stored).cast(f"struct<{fields_ddl}>")
        )
    arrays = {entity: F.array(*columns) for entity, columns in results.items()}
    entity_results = switch_case(
        F.col("entity"), arrays, F.lit(None).cast(f"array<struct<{fields_ddl}>>")
    )
    entity_records = records.filter(F.col("entity").isin(*arrays)).dropDuplicates(
        ["record_id"]
    )
    return filter_object_records(entity_records).select(
        "record_id", F.inline(entity_results)
    )
