"""Jobs that apply stored mappings and filters, templates and user-defined code to records."""

import zlib
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.json_values import Json
from feedmill.functions.rules import (
    Condition,
    Enrichment,
    ListCondition,
    Rule,
    build_rename_rule,
)
from feedmill.functions.times import parse_rfc3339
from feedmill.operators import custom, extraction, schemas, transform, value_lists
from feedmill.session import resolve_output_dir
from feedmill.sinks.tables import append_new, pin, publish
from feedmill.sources.rule_tables import (
    MISSING_FILTER,
    DeclaredField,
    load_filters,
    load_mappings,
    load_rules,
)
from feedmill.sources.tables import CONFIGS, FIELD_MAPPINGS, FILTER_RULES, RECORDS

ENTITIES = ("order", "reading", "lead", "company", "employee", "account")

# The stored filter that each entity's rule applies.
ENTITY_FILTERS = {"order": "paid", "lead": "open_lead", "employee": "sound_tax_id"}

# Source-to-target paths that map each entity's contact fields to a common schema.
CONTACT_FIELDS = {
    "lead": {"id": "source_id", "last_name": "contact.name", "email": "contact.email"},
    "employee": {
        "id": "source_id",
        "name": "contact.name",
        "email": "contact.email",
        "address": "contact.address",
    },
    "order": {
        "customer.id": "source_id",
        "customer.name": "contact.name",
        "customer.email": "contact.email",
        "customer.address": "contact.address",
    },
}

# The source entity and field path for each email address list.
ADDRESS_LISTS = {
    "buyers": ("order", "customer.email"),
    "leads": ("lead", "email"),
    "staff": ("employee", "email"),
}
ADDRESS_FILTERS = {
    "order": {
        "known_buyer": [
            ListCondition("customer.email", "IN", ["leads"], and_next=False),
            ListCondition("customer.email", "IN", ["staff"]),
        ]
    },
    "lead": {
        "fresh_lead": [
            ListCondition("email", "NOT_IN", ["buyers"]),
            ListCondition("email", "NOT_IN", ["staff"]),
        ]
    },
}

ORDER_TEMPLATES = {
    "label": "${upper(currency)}-${id}: ${lower(customer.name)} (${length(notes)})${unknown}",
    "handling": "${if (status == 'paid') {ship} else {hold}}",
    "wrapping": "${if (gift) {wrap} else {plain}}",
    "per_unit": "${if (type(lines) == 'array') {${total_price / lines[0].quantity}}}",
    "period": "${yesterday()}..${tomorrow()}",
}

RECORD_ENRICHMENTS = (
    Enrichment("source_system", "CONSTANT", "api"),
    Enrichment("origin", "TEMPLATE", "${connector_name}/${api_name}/${topic}"),
    Enrichment("sequence_no", "COLUMN", "sequence_no"),
    Enrichment("processed_id", "UUID"),
    Enrichment("random_value", "RANDOM"),
    Enrichment("processed_timestamp", "EPOCH_MILLIS"),
)

LINEAGE_ENRICHMENTS = (
    Enrichment("source.record_id", "COLUMN", "record_id"),
    Enrichment("source.api_id", "COLUMN", "api_id"),
    Enrichment("processed_timestamp", "EPOCH_MILLIS"),
)


def transform_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    filters: Mapping[str, str] = ENTITY_FILTERS,
    rules: Mapping[str, Rule] | None = None,
) -> DataFrame:
    """Apply each entity's rule and write the results to `records`, partitioned by outcome.

    A rule combines the entity's stored mappings, the stored filter named in `filters`, and
    lineage fields. `rules` adds or overrides rules. An unknown filter name raises ValueError.
    If a default filter is missing, that entity's records are instead written untransformed with
    outcome NO_FILTER, so that none bypass filtering.
    """
    rule_tables = FIELD_MAPPINGS.read(spark, data_dir), FILTER_RULES.read(
        spark, data_dir
    )
    rules = load_rules(*rule_tables, filters, LINEAGE_ENRICHMENTS) | dict(rules or {})
    skipped_entities = [
        entity for entity, rule in rules.items() if rule.conditions is MISSING_FILTER
    ]
    if skipped_entities and filters is not ENTITY_FILTERS:
        raise ValueError(
            f"There is no filter {filters[skipped_entities[0]]!r} for the entity {skipped_entities[0]!r}."
        )
    pin(spark, output_path := resolve_output_dir(spark, output_dir), rules=rules)
    results = transform.apply_entity_rules(
        RECORDS.read(spark, data_dir), rules, skipped_entities
    )
    return append_new(results, f"{output_path}/records", ["record_id"], ["outcome"])


def rename_fields(
    spark: SparkSession,
    data_dir: str,
    fields: Mapping[str, Mapping[str, str]] = CONTACT_FIELDS,
) -> DataFrame:
    """Copy each entity's fields, of any type, to new paths and return the records as JSON.

    Missing fields are omitted. Records of other entities pass through unchanged.
    """
    records = RECORDS.read(spark, data_dir)
    rules = {
        entity: build_rename_rule(path_mapping)
        for entity, path_mapping in fields.items()
    }
    return transform.apply_entity_rules(records, rules).drop("problems")


def map_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored text mappings: extract, render and validate, falling back to the default."""
    mappings = load_mappings(FIELD_MAPPINGS.read(spark, data_dir))
    return transform.apply_text_mappings(RECORDS.read(spark, data_dir), mappings)


def convert_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast values to the types in the stored mappings, keeping the original text on failure."""
    mappings = load_mappings(FIELD_MAPPINGS.read(spark, data_dir))
    return transform.apply_typed_mappings(RECORDS.read(spark, data_dir), mappings)


def filter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that match each stored filter."""
    filters = load_filters(FILTER_RULES.read(spark, data_dir))
    return transform.find_filter_matches(RECORDS.read(spark, data_dir), filters)


def value_list_filter(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, Mapping[str, Sequence[Condition]]] = ADDRESS_FILTERS,
    lists: DataFrame | str | Mapping[str, Sequence[str]] = ADDRESS_LISTS,
) -> DataFrame:
    """Filter records by membership in value lists of any size.

    `filters` maps each entity to its named filters, which can combine a `ListCondition` with any
    other condition. `lists` is a DataFrame of `list_name` and `value`, a Parquet path to such a
    table, or a mapping from list name to source entity and field path. The defaults match orders
    placed by leads or staff, and leads who are neither buyers nor staff.
    """
    records = RECORDS.read(spark, data_dir)
    if isinstance(lists, str):
        lists = spark.read.parquet(lists)
    elif isinstance(lists, Mapping):
        lists = value_lists.extract_value_lists(records, lists)
    return value_lists.find_list_filter_matches(records, filters, lists)


def render_templates(
    spark: SparkSession,
    data_dir: str,
    entity: str = "order",
    templates: Mapping[str, str] = ORDER_TEMPLATES,
    numeric_columns: Sequence[str] = ("per_unit",),
) -> DataFrame:
    """Render one column per template for an entity's records, casting `numeric_columns` to double.

    Relative dates are resolved against each record's `emitted_at`, so reruns are deterministic.
    """
    records = RECORDS.read(spark, data_dir).where(F.col("entity") == entity)
    rendered = transform.render_template_fields(
        records, templates, now=F.col("emitted_at")
    )
    return rendered.withColumns(
        {
            name: F.col(name).try_cast("double")
            for name in numeric_columns
            if name in templates
        }
    )


def enrich_records(
    spark: SparkSession,
    data_dir: str,
    enrichments: Sequence[Enrichment] = RECORD_ENRICHMENTS,
) -> DataFrame:
    """Enrich each record with its origin, per-API sequence number, UUID and processing time."""
    records = RECORDS.read(spark, data_dir).select("record_id", "api_id", "emitted_at")
    records_with_config = extraction.with_config(
        transform.add_sequence_numbers(records), CONFIGS.read(spark, data_dir), "left"
    )
    return transform.enrich(records_with_config, enrichments).select(
        "record_id", "api_id", *(e.target for e in enrichments)
    )


def transform_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per API how many records have the fields required by their entity's mappings."""
    mappings = load_mappings(FIELD_MAPPINGS.read(spark, data_dir))
    return transform.compute_rule_coverage(
        RECORDS.read(spark, data_dir), CONFIGS.read(spark, data_dir), mappings
    )


def _deflate(payloads: pd.Series) -> pd.Series:
    return payloads.str.encode("utf-8").map(zlib.compress)


def _has_update_time(record: Json) -> Column:
    return F.isnotnull(parse_rfc3339(record["updated_at"].string))


def _common_fields(entity: str) -> Sequence[DeclaredField]:
    id_type = "number" if entity in ("order", "reading", "employee") else "string"
    return [
        DeclaredField("id", id_type, True),
        DeclaredField("updated_at", "string", False),
    ]


def custom_record_step(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processor: custom.BatchProcessor = _deflate,
    quality_rule: Callable[[Json], Column] = _has_update_time,
    schema_provider: custom.SchemaProvider = _common_fields,
    entities: Sequence[str] = ENTITIES,
) -> DataFrame:
    """Run a batch processor, a data quality rule and a schema provider over all records.

    Publishes per-record results to `processed` and returns the totals per API. The table is a full
    snapshot because changes to user-defined code cannot be detected. The defaults compress each
    payload, require a parseable `updated_at` and declare the fields common to all entities. The
    provider is called for each of `entities`; other entities skip schema validation.
    """
    records = RECORDS.read(spark, data_dir)
    record = extraction.payload()
    entity_schemas = {
        entity: fields for entity in entities if (fields := schema_provider(entity))
    }
    results = (
        extraction.parse_payloads(records.dropDuplicates(["record_id"]))
        .select(
            "record_id",
            "api_id",
            "payload",
            F.coalesce(quality_rule(record), F.lit(False)).alias("passed"),
            schemas.bad_fields(record, F.col("entity"), entity_schemas).alias(
                "bad_fields"
            ),
        )
        .withColumn("result", custom.run_processor(processor, F.col("payload")))
        .select(
            "record_id",
            "api_id",
            "passed",
            "bad_fields",
            F.octet_length("payload").alias("size"),
            "result.*",
        )
    )
    return (
        publish(results, f"{resolve_output_dir(spark, output_dir)}/processed")
        .groupBy("api_id")
        .agg(
            F.count("*").alias("records"),
            F.count("output").alias("processed"),
            F.count("error").alias("failed"),
            F.sum("size").alias("bytes_in"),
            F.sum(F.octet_length("output")).alias("bytes_out"),
            F.count_if(~F.col("passed")).alias("rule_violations"),
            F.count_if(F.size("bad_fields") > 0).alias("schema_misfits"),
        )
        .fillna(0)
    )
