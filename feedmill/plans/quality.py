"""Data quality jobs for field validation, schema enforcement and schema inference."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.rules import Validation
from feedmill.operators import evolution, extraction, quality, schemas
from feedmill.session import materialize, resolve_output_dir, repartition_small_input
from feedmill.sinks.tables import append_new, pin, pin_settings_by_key, publish
from feedmill.sources.rule_tables import load_schemas
from feedmill.sources.tables import CONFIGS, RECORD_SCHEMAS, RECORDS

EMPLOYEE_VALIDATIONS = {
    "name": Validation(required=True),
    "email": Validation(required=True, pattern="[a-z0-9.]+@[a-z0-9.]+"),
    "tax_id": Validation(required=True, pattern="TX-[0-9]{7}"),
    "notes": Validation(min_length=2, max_length=200),
    "salary": Validation(min_value=30_000, max_value=140_000),
}


def validate_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    entity: str = "employee",
    limits: Mapping[str, Validation] = EMPLOYEE_VALIDATIONS,
) -> DataFrame:
    """Return the field-level rule violations in an entity's records.

    Writes the records to `cleaned` with invalid values set to null, and totals to `counts`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    pin(spark, output_path, limits=(entity, dict(limits)))
    records = (
        RECORDS.read(spark, data_dir)
        .filter(F.col("entity") == entity)
        .dropDuplicates(["record_id"])
    )
    validated = quality.validate_fields(
        extraction.filter_object_records(records), limits
    )
    violations = quality.list_failures(
        append_new(validated, f"{output_path}/cleaned", ["record_id"])
    )
    publish(
        quality.count_violations_by(violations, "field_name", "rule"),
        f"{output_path}/counts",
    )
    return violations


def schema_enforce(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate records against their entity's schema, rejecting invalid ones from strict APIs.

    Writes `records/area=accepted` and `records/area=quarantine` in a single pass.
    """
    declared_schemas = load_schemas(RECORD_SCHEMAS.read(spark, data_dir))
    output_path = resolve_output_dir(spark, output_dir)
    configs = CONFIGS.read(spark, data_dir)
    pin(spark, output_path, schemas=declared_schemas)
    pin_settings_by_key(
        configs.select("api_id", "schema_enforce"), output_path, "api_id"
    )()
    validated = schemas.enforce(
        RECORDS.read(spark, data_dir), configs, declared_schemas
    )
    routed = validated.withColumn(
        "area", F.when(F.col("accepted"), "accepted").otherwise("quarantine")
    )
    written = append_new(routed, f"{output_path}/records", ["record_id"], ["area"])
    return written.select("record_id", "api_id", "bad_fields", "accepted")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct record schemas each API has returned and when they were observed."""
    return schemas.find_distinct_shapes(RECORDS.read(spark, data_dir))


def schema_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer one merged nested schema per topic and publish to `schemas`, partitioned by topic."""
    merged_schemas = schemas.infer_merged_schemas(
        RECORDS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )
    return publish(
        merged_schemas, f"{resolve_output_dir(spark, output_dir)}/schemas", ["topic"]
    )


def schema_evolution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period_minutes: int = 60,
) -> DataFrame:
    """Version each topic's nested schema per period, and classify changes as breaking or not.

    `schemas` stores the field paths and types of each distinct schema once, keyed by `schema_id`.
    `versions` maps each topic and period (hourly by default) to its schema, and flags whether it is
    backward compatible with the previous one. `versions` and `changes` are snapshots, because a
    late-arriving record may alter an earlier period.
    """
    output_path = resolve_output_dir(spark, output_dir)
    records = repartition_small_input(RECORDS.read(spark, data_dir))
    configs = CONFIGS.read(spark, data_dir)
    period = timedelta(minutes=period_minutes)
    fields = materialize(evolution.infer_versioned_schemas(records, configs, period))
    versions = materialize(evolution.versions(fields))
    key_columns = ["schema_id", "field_path"]
    versioned_fields = fields.join(versions, list(evolution.SCHEMA_VERSION_KEY))
    append_new(
        versioned_fields.select(*key_columns, "types").distinct(),
        f"{output_path}/schemas",
        key_columns,
    )
    changes = publish(
        evolution.classify_schema_changes(fields, versions), f"{output_path}/changes"
    )
    publish(evolution.with_compatibility(versions, changes), f"{output_path}/versions")
    return changes
