"""Membership filters for lists of any size. Lists are joined as tables, not inlined in the plan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.arrays import as_struct, switch_case
from feedmill.functions.rules import Condition, ListCondition, combine_conditions
from feedmill.operators.extraction import filter_object_records, payload
from feedmill.operators.skew import join_aggregate
from feedmill.session import repartition_small_input

_CANDIDATE_SCHEMA = "struct<number: int, filter_name: string, plain: array<boolean>, texts: array<string>>"


def extract_value_lists(
    records: DataFrame, sources: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract `list_name` and string `value` rows from each list's `(entity, dotted path)`."""
    entity = F.col("entity")
    entities = [source_entity for source_entity, _ in sources.values()]
    values = [
        as_struct(
            {
                "list_name": F.lit(name),
                "value": F.when(entity == source_entity, payload()[path].text),
            }
        )
        for name, (source_entity, path) in sources.items()
    ]
    entries = F.array(*values).cast("array<struct<list_name: string, value: string>>")
    source_records = repartition_small_input(records).filter(entity.isin(entities))
    return filter_object_records(source_records).select(F.inline(entries)).dropna()


def find_list_filter_matches(
    records: DataFrame,
    filters: Mapping[str, Mapping[str, Sequence[Condition]]],
    lists: DataFrame,
) -> DataFrame:
    """Return one row per distinct record and matching filter of its entity.

    `field_text` is the filter's first lookup key. Non-list conditions are evaluated first, so the
    joins carry only their results and the lookup keys. The number of joins is the maximum number of
    lookup paths in any one filter, regardless of how many lists and filters there are. Duplicate
    list values match only once.
    """
    filter_specs = [
        (entity, *item)
        for entity, by_name in filters.items()
        for item in by_name.items()
    ]
    lookup_paths = [
        list(
            dict.fromkeys(
                cond.path for cond in conditions if isinstance(cond, ListCondition)
            )
        )
        for _, _, conditions in filter_specs
    ]

    def build_candidate(filter_index: int) -> Column:
        (entity, name, conditions), document = filter_specs[filter_index], payload()
        non_list_results = [
            F.lit(None) if isinstance(c, ListCondition) else c.holds(document)
            for c in conditions
        ]
        lookup_keys = [document[path].text for path in lookup_paths[filter_index]]
        fields = F.struct(
            F.lit(filter_index),
            F.lit(name),
            F.array(*non_list_results),
            F.array(*lookup_keys),
        )
        return F.when(F.col("entity") == entity, fields.cast(_CANDIDATE_SCHEMA))

    def evaluate_filter(filter_index: int) -> Column:
        def evaluate_condition(cond_index: int, cond: Condition) -> Column:
            if not isinstance(cond, ListCondition):
                return F.col("plain")[cond_index]
            path_index = lookup_paths[filter_index].index(cond.path)
            return cond.holds_for(
                F.col("texts")[path_index], F.col(f"lists{path_index}")
            )

        conditions = filter_specs[filter_index][2]
        return combine_conditions(
            conditions,
            [evaluate_condition(i, cond) for i, cond in enumerate(conditions)],
        )

    candidates = F.array(*map(build_candidate, range(len(filter_specs)))).cast(
        f"array<{_CANDIDATE_SCHEMA}>"
    )
    df = filter_object_records(
        repartition_small_input(records).filter(F.col("entity").isin(list(filters)))
    ).select("record_id", "api_id", F.inline(F.array_compact(candidates)))
    lists_by_value = _group_lists_by_value(
        lists, [cond for _, _, conditions in filter_specs for cond in conditions]
    )
    for path_index in range(max(map(len, lookup_paths), default=0)):
        keyed = df.withColumn("value", F.get("texts", path_index))
        df = join_aggregate(
            keyed, lists_by_value.toDF("value", f"lists{path_index}"), ["value"], "left"
        )
    is_match = switch_case(
        F.col("number"),
        {i: evaluate_filter(i) for i in range(len(filter_specs))},
        F.lit(False),
    )
    first_key = F.get("texts", 0).alias("field_text")
    return (
        df.filter(is_match)
        .select("filter_name", "record_id", "api_id", first_key)
        .distinct()
    )


def _group_lists_by_value(
    lists: DataFrame, conditions: Sequence[Condition]
) -> DataFrame:
    """Collect the list names for each value, limited to the lists referenced by `conditions`."""
    names = {
        name
        for cond in conditions
        if isinstance(cond, ListCondition)
        for name in cond.operands
    }
    return (
        lists.filter(F.col("list_name").isin(sorted(names)))
        .groupBy(F.col("value").cast("string"))
        .agg(F.collect_set("list_name"))
    )
