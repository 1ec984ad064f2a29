"""Schema drift detection, schema inference and schema enforcement for schemaless records."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import json_values, paths
from feedmill.functions.arrays import as_struct, switch_case
from feedmill.functions.json_values import Json
from feedmill.operators.extraction import (
    with_non_inlined_column,
    filter_object_records,
    parse_payloads,
    payload,
    with_config,
)
from feedmill.operators.skew import join_aggregate
from feedmill.operators.timeline import Timeline, position
from feedmill.session import materialize
from feedmill.sources.rule_tables import DeclaredField


def find_distinct_shapes(records: DataFrame) -> DataFrame:
    """Return each API's distinct sets of top-level `name:type`, versioned by first appearance."""
    field_types = F.map_entries(
        F.transform_values(payload().members, lambda _, member: Json(member).kind)
    )
    name_type_pairs = F.transform(
        F.sort_array(field_types),
        lambda entry: F.concat_ws(":", entry["key"], entry["value"]),
    )
    shape = F.array_join(name_type_pairs, ",")
    shape_stats = materialize(
        filter_object_records(records)
        .select("record_id", "api_id", "emitted_at", shape.alias("shape"))
        .distinct()
        .groupBy("api_id", "shape")
        .agg(
            F.count("*").alias("records"),
            F.min("emitted_at").alias("first_seen"),
            F.max("emitted_at").alias("last_seen"),
        )
    )
    return (
        Timeline.of(shape_stats, ["api_id"], ["first_seen", "shape"])
        .running(version=position())
        .rows.select(
            "api_id",
            "shape",
            F.col("version").cast("int"),
            "records",
            "first_seen",
            "last_seen",
        )
    )


def infer_merged_schemas(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Return observed types and counts per topic and path, at any depth. `*` is any array index.

    Records are first grouped by JSON skeleton so that each structure is traversed only once.
    The root is counted like any other path, which yields each topic's record count.
    """
    skeleton_counts = (
        filter_object_records(with_config(records, configs))
        .select(
            "record_id",
            "topic",
            json_values.skeleton(F.col("payload")).alias("payload"),
        )
        .distinct()
        .groupBy("topic", "payload")
        .count()
    )
    typed_paths = F.col("values")
    null_type = F.lit(None).cast("string")
    presence_markers = F.transform(
        F.array_distinct(typed_paths["field_path"]),
        lambda path: _typed_path(path, null_type),
    )
    field_stats = materialize(
        with_non_inlined_column(
            parse_payloads(skeleton_counts), "values", flatten_typed_paths(payload())
        )
        .select("topic", "count", F.inline(F.concat(typed_paths, presence_markers)))
        .groupBy("topic", "field_path", "json_type")
        .agg(F.sum("count").alias("count"))
        .groupBy("topic", "field_path")
        .agg(
            F.sort_array(F.collect_list("json_type")).alias("json_types"),
            F.sum(F.when(F.isnotnull("json_type"), F.col("count"))).alias(
                "occurrences"
            ),
            F.sum(F.when(F.isnull("json_type"), F.col("count"))).alias("records"),
        )
    )
    is_root = F.col("field_path") == ""
    topic_totals = field_stats.filter(is_root).select(
        "topic", F.col("records").alias("total")
    )
    return (
        join_aggregate(field_stats.filter(~is_root), topic_totals, ["topic"])
        .withColumn("always_present", F.col("records") == F.col("total"))
        .drop("total")
    )


def bad_fields(
    document: Json, entity: Column, schemas: Mapping[str, Sequence[DeclaredField]]
) -> Column:
    """Return the sorted names of fields that violate the schema, or `['$']` for a non-object."""

    def get_name_if_invalid(field: DeclaredField) -> Column:
        actual_type = document.at((paths.PathStep(field.name),)).kind
        allowed_types = (
            {field.json_type} - {"null"}
            if field.required
            else {field.json_type, "null"}
        )
        return F.when(
            ~F.coalesce(actual_type, F.lit("null")).isin(*sorted(allowed_types)),
            field.name,
        )

    violations_by_entity = {
        name: F.array(*map(get_name_if_invalid, sorted(fields)))
        for name, fields in schemas.items()
    }
    invalid_fields = F.array_compact(
        switch_case(entity, violations_by_entity, F.array().cast("array<string>"))
    )
    return F.when(document.is_object, invalid_fields).otherwise(F.array(F.lit("$")))


def enforce(
    records: DataFrame,
    configs: DataFrame,
    schemas: Mapping[str, Sequence[DeclaredField]],
) -> DataFrame:
    """Deduplicate and add `bad_fields` and `accepted`. Only STRICT APIs reject invalid records."""
    parsed_df = parse_payloads(
        with_config(records.dropDuplicates(["record_id"]), configs, "left")
    )
    is_rejected = (F.size("bad_fields") > 0) & F.col("schema_enforce").eqNullSafe(
        "STRICT"
    )
    validated_df = with_non_inlined_column(
        parsed_df, "bad_fields", bad_fields(payload(), F.col("entity"), schemas)
    )
    return validated_df.select(
        *records.columns, "bad_fields", (~is_rejected).alias("accepted")
    )


def flatten_typed_paths(
    document: Json, get_type: Callable[[Json], Column] = lambda value: value.kind
) -> Column:
    """Return `(field_path, json_type)` for a document and every nested value, breadth-first."""

    def make_node(path: Column, value: Column) -> Column:
        return as_struct({"path": path, "value": value})

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        members = F.transform_values(
            Json(value).members,
            lambda name, member: make_node(
                F.concat(path, F.lit("/"), paths.escape_token(name)), member
            ),
        )
        elements = F.transform(
            Json(value).elements,
            lambda element: make_node(F.concat(path, F.lit("/*")), element),
        )
        return F.coalesce(F.map_values(members), elements, F.array())

    def visit_level(state: Column, _: Column) -> Column:
        nodes = state["level"]
        typed_paths = F.transform(
            nodes, lambda n: _typed_path(n["path"], get_type(Json(n["value"])))
        )
        children = F.flatten(F.transform(nodes, get_children))
        next_state = {
            "found": F.concat(state["found"], typed_paths),
            "level": F.transform(
                children, lambda n: make_node(n["path"], Json(n["value"]).unfolded)
            ),
        }
        return F.when(F.size(nodes) > 0, as_struct(next_state)).otherwise(state)

    initial_state = {
        "found": F.array().cast("array<struct<field_path: string, json_type: string>>"),
        "level": F.array(make_node(F.lit(""), document.value)),
    }
    levels = F.sequence(F.lit(0), json_values.depth(document.source))
    return F.aggregate(levels, as_struct(initial_state), visit_level)["found"]


def _typed_path(path: Column, json_type: Column) -> Column:
    return as_struct({"field_path": path, "json_type": json_type})
