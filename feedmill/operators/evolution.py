"""Track versions of each topic's nested schema and check their backward compatibility."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions import json_values
from feedmill.functions.json_values import Json
from feedmill.functions.times import period_start
from feedmill.operators.extraction import (
    filter_object_records,
    parse_payloads,
    payload,
    with_config,
)
from feedmill.operators.schemas import flatten_typed_paths
from feedmill.operators.skew import join_aggregate
from feedmill.session import materialize

SCHEMA_VERSION_KEY = ("topic", "version_at")

# Maps a reader type to the narrower type that it can also read.
TYPE_PROMOTIONS = {"double": "long"}


def infer_versioned_schemas(
    records: DataFrame, configs: DataFrame, period: timedelta
) -> DataFrame:
    """Infer the sorted `types` at each `field_path`, per topic and non-empty period.

    '' is the root path and `*` is any array index. A field missing from any object at its parent
    path also gets the type `null`. Only distinct record structures are traversed, so duplicates
    and high-volume topics add only parsing cost.
    """
    version_at = period_start(F.col("emitted_at"), period // timedelta(microseconds=1))
    record_structures = (
        filter_object_records(with_config(records, configs))
        .withColumns(
            {
                "version_at": version_at,
                "payload": json_values.skeleton(F.col("payload")),
            }
        )
        .select(*SCHEMA_VERSION_KEY, "payload")
        .distinct()
    )
    fields = materialize(
        parse_payloads(record_structures)
        .select(
            *SCHEMA_VERSION_KEY, F.inline(flatten_typed_paths(payload(), _type_name))
        )
        .groupBy(*SCHEMA_VERSION_KEY, "field_path")
        .agg(
            F.collect_set("json_type").alias("types"),
            F.count("*").alias("occurrences"),
            F.count_if(F.col("json_type") == "object").alias("objects"),
        )
    )
    is_optional = _is_object_member() & (F.col("occurrences") < F.col("of_parent"))
    types = F.when(is_optional, F.array_union("types", F.lit(["null"]))).otherwise(
        F.col("types")
    )
    return _join_parent_field(fields, fields, "objects").select(
        *SCHEMA_VERSION_KEY, "field_path", F.sort_array(types).alias("types")
    )


def versions(schemas: DataFrame) -> DataFrame:
    """List each topic's versions with `previous_at` and a `schema_id` shared by equal schemas."""
    hash_sums = (
        F.sum(
            F.xxhash64(F.lit(seed), "field_path", "types").cast("decimal(20, 0)")
        ).cast("string")
        for seed in range(2)
    )
    previous_at = F.lag("version_at").over(
        Window.partitionBy("topic").orderBy("version_at")
    )
    return (
        schemas.groupBy(*SCHEMA_VERSION_KEY)
        .agg(F.md5(F.concat_ws(" ", *hash_sums)).alias("schema_id"))
        .withColumn("previous_at", previous_at)
    )


def classify_schema_changes(
    schemas: DataFrame, schema_versions: DataFrame
) -> DataFrame:
    """For each of `schema_versions`, return the paths whose types differ from the previous version.

    A change `is_breaking` if a reader using the new schema fails on old records: a type is removed
    and not covered by `TYPE_PROMOTIONS`, or an existing object gains a required field.
    """
    version_pairs = schema_versions.filter(F.isnotnull("previous_at"))
    field_key = [*SCHEMA_VERSION_KEY, "field_path"]
    previous_schemas = schemas.withColumnRenamed("version_at", "previous_at")
    old_fields = previous_schemas.join(
        version_pairs, ["topic", "previous_at"]
    ).selectExpr(*field_key, "types AS old_types")
    new_fields = schemas.join(version_pairs, list(SCHEMA_VERSION_KEY)).selectExpr(
        *field_key, "types AS new_types"
    )
    changed_fields = old_fields.join(new_fields, field_key, "full").filter(
        "NOT old_types <=> new_types"
    )

    old_types = F.col("old_types")
    new_types = F.col("new_types")
    promotable_types = (
        F.when(F.array_contains(new_types, wide), narrow)
        for wide, narrow in TYPE_PROMOTIONS.items()
    )
    removes_type = (
        F.size(
            F.array_except(old_types, F.concat(new_types, F.array(*promotable_types)))
        )
        > 0
    )
    is_required = _is_object_member() & ~F.array_contains(new_types, "null")
    is_breaking = F.when(
        F.isnull(old_types), is_required & F.array_contains("of_parent", "object")
    )
    change_type = F.when(F.isnull(old_types), "ADDITION").when(
        F.isnull(new_types), "REMOVAL"
    )
    return _join_parent_field(changed_fields, old_fields, "old_types").select(
        *field_key,
        change_type.otherwise("MODIFICATION").alias("change_type"),
        F.coalesce(old_types, F.array()).alias("old_types"),
        F.coalesce(new_types, F.array()).alias("new_types"),
        F.coalesce(
            is_breaking.when(F.isnotnull(new_types), removes_type), F.lit(False)
        ).alias("is_breaking"),
    )


def with_compatibility(schema_versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Add change counts and the `reads_previous` flag, which is null for a first version."""
    change_counts = changes.groupBy(*SCHEMA_VERSION_KEY).agg(
        F.count("*").alias("changes"),
        F.count_if("is_breaking").alias("breaking_changes"),
    )
    is_compatible = F.when(F.isnotnull("previous_at"), F.col("breaking_changes") == 0)
    with_counts = schema_versions.join(
        change_counts, list(SCHEMA_VERSION_KEY), "left"
    ).fillna(0)
    return with_counts.withColumn("reads_previous", is_compatible)


def _type_name(value: Json) -> Column:
    return F.nvl2(
        value.integer, F.lit("long"), F.regexp_replace(value.kind, "number", "double")
    )


def _is_object_member() -> Column:
    return ~F.col("field_path").endswith("/*")


def _join_parent_field(rows: DataFrame, fields: DataFrame, column: str) -> DataFrame:
    """Look up each row's parent path in `fields` and add its `column` value as `of_parent`."""
    path = F.col("field_path")
    parent_path = F.when(path != "", F.regexp_replace(path, r"/[^/]*+\z", ""))
    parents = fields.select(
        *SCHEMA_VERSION_KEY, path.alias("parent"), F.col(column).alias("of_parent")
    )
    return join_aggregate(
        rows.withColumn("parent", parent_path),
        parents,
        [*SCHEMA_VERSION_KEY, "parent"],
        "left",
    )
