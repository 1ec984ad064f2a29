"""Transformation rules: field mappings, filter conditions and enrichments as column expressions.

Rules are declarative. They are compiled to expressions once, when the query plan is built, rather
than interpreted for each record.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions import paths
from feedmill.functions.arrays import as_struct, bind_once, constant
from feedmill.functions.json_values import Json
from feedmill.functions.numbers import compare_exactly
from feedmill.functions.templates import Scope, random_id, render
from feedmill.functions.text import PLAIN_DECIMAL_PATTERN, matches_whole
from feedmill.functions.times import parse_rfc3339

# Maps each target type to its Spark type and a converter that returns null on failure.
CONVERSIONS = {
    "string": ("string", lambda value: value.text),
    "int": ("int", lambda value: value.loose_integer.try_cast("int")),
    "integer": ("int", lambda value: value.loose_integer.try_cast("int")),
    "long": ("bigint", lambda value: value.loose_integer),
    "double": ("double", lambda value: value.loose_number),
    "boolean": (
        "boolean",
        lambda value: F.coalesce(
            value.boolean, matches_whole(value.string, "(?i)true"), F.lit(False)
        ),
    ),
    "timestamp": ("timestamp", lambda value: bind_once(value.string, parse_rfc3339)),
    "object": ("variant", lambda value: F.when(value.is_object, value.value)),
    "array": ("variant", lambda value: F.when(F.isnotnull(value.length), value.value)),
    "json": ("variant", lambda value: value.value),
}

_PRESENCE_TESTS = {
    "EXISTS": lambda value: value.exists,
    "NOT_EXISTS": lambda value: ~value.exists,
    "IS_NOT_NULL": lambda value: value.has_value,
}
_TEXT_TESTS = {
    "EQUALS": operator.eq,
    "NOT_EQUALS": operator.ne,
    "CONTAINS": lambda text, substring: text.contains(substring),
    "NOT_CONTAINS": lambda text, substring: ~text.contains(substring),
    "REGEX_MATCH": matches_whole,
}
# Maps each numeric operator to its comparisons, one per operand.
_NUMBER_TESTS = {
    "GREATER_THAN": [operator.gt],
    "GREATER_EQUAL": [operator.ge],
    "LESS_THAN": [operator.lt],
    "LESS_EQUAL": [operator.le],
    "BETWEEN": [operator.ge, operator.le],
}


@dataclass(frozen=True)
class Validation:
    """Constraints on a single value. Non-positive length limits are ignored."""

    required: bool = False
    pattern: str | None = None
    min_length: int = 0
    max_length: int = 0
    min_value: float | None = None
    max_value: float | None = None

    def violations(self, text: Column, number: Column) -> dict[str, Column]:
        """Return a violation flag per configured constraint. Null text can only violate REQUIRED."""
        flags = {}
        if self.required:
            flags["REQUIRED"] = F.coalesce(text, F.lit("")) == ""
        if self.pattern is not None:
            flags["PATTERN"] = ~matches_whole(text, self.pattern)
        if self.min_length > 0 or self.max_length > 0:
            max_length = self.max_length if self.max_length > 0 else float("inf")
            flags["LENGTH"] = ~F.length(text).between(self.min_length, max_length)
        if self.min_value is not None or self.max_value is not None:
            low = float("-inf") if self.min_value is None else self.min_value
            high = float("inf") if self.max_value is None else self.max_value
            flags["RANGE"] = F.coalesce(~number.between(low, high), F.isnotnull(text))
        return flags


@dataclass(frozen=True)
class FieldMapping:
    """Extract the value at a dotted path, convert it, apply an optional template and validate it.

    The default replaces missing or invalid values, and JSON nulls only if `default_on_null` is set.
    """

    source: str
    target: str
    type: str = "string"
    template: str | None = None
    default: object = None
    default_on_null: bool = False
    validation: Validation = Validation()

    def __post_init__(self):
        if self.type not in CONVERSIONS:
            raise ValueError(f"Unknown target type {self.type!r} for {self.target}.")

    def convert(self, document: Json) -> Column:
        """Convert the source value to the target type."""
        return CONVERSIONS[self.type][1](document[self.source])

    def apply(self, document: Json, for_json: bool = False) -> Column:
        """Return a struct of `outcome`, `value` and `failed_text` (set if the conversion failed).

        The outcome is MAPPED, MISSING, JSON_NULL, UNCONVERTIBLE or INVALID. With `for_json`,
        VARIANT values use `Json.verbatim` and preserve JSON nulls.
        """
        source = document[self.source]
        null = constant(None)
        spark_type = CONVERSIONS[self.type][0] if self.template is None else "string"
        default = (
            null if self.default is None else F.lit(self.default).try_cast(spark_type)
        )

        def build_result(
            outcome: str, value: Column, failed_text: Column = null
        ) -> Column:
            fields = {
                "outcome": constant(outcome),
                "value": value,
                "failed_text": failed_text,
            }
            return as_struct(fields)

        def evaluate_mapping(converted: Column) -> Column:
            value = converted
            if self.template is not None:
                value = render(self.template, Scope(variables={"value": converted}))
            is_verbatim = for_json and spark_type == "variant"
            on_null = (
                source.value if is_verbatim and not self.validation.required else null
            )
            on_null = default if self.default_on_null else on_null
            result = F.when(F.isnull(source.value), build_result("MISSING", default))
            result = result.when(
                F.is_variant_null(source.value), build_result("JSON_NULL", on_null)
            )
            if self.type not in ("string", "boolean", "json"):
                failure = build_result("UNCONVERTIBLE", null, source.text)
                result = result.when(F.isnull(converted), failure)
            if self.validation != Validation():
                text = value.cast("string")
                invalid = build_result("INVALID", default)
                for violated in self.validation.violations(
                    text, text.try_cast("double")
                ).values():
                    result = result.when(violated, invalid)
            return result.otherwise(
                build_result("MAPPED", source.verbatim if is_verbatim else value)
            )

        result_schema = (
            f"struct<outcome: string, value: {spark_type}, failed_text: string>"
        )
        return bind_once(self.convert(document), evaluate_mapping).cast(result_schema)


@dataclass(frozen=True)
class Condition:
    """A predicate on the value at a dotted path; `and_next` selects AND or OR with the next one.

    Except for presence checks, predicates are false for missing or null values. Unknown operators
    and missing or invalid operands also evaluate to false.
    """

    path: str
    operator: str
    operands: Sequence[str | None] = ()
    and_next: bool = True

    @property
    def reads_text(self) -> bool:
        """Whether the condition compares the value as text."""
        return self.operator in (*_TEXT_TESTS, "IN", "NOT_IN")

    def holds(self, document: Json) -> Column:
        """Return whether a record satisfies the condition; never null."""
        value = document[self.path]
        op_name = self.operator
        non_null_operands = [
            operand for operand in self.operands if operand is not None
        ]
        predicate = constant(False)
        if op_name in _PRESENCE_TESTS:
            predicate = _PRESENCE_TESTS[op_name](value)
        elif op_name in _TEXT_TESTS and self.operands and self.operands[0] is not None:
            predicate = _TEXT_TESTS[op_name](value.text, self.operands[0])
        elif op_name in ("IN", "NOT_IN") and non_null_operands:
            predicate = value.text.isin(non_null_operands) == (op_name == "IN")
        elif op_name in _NUMBER_TESTS:
            comparisons = [
                compare(_compare_to_number(value, Decimal(operand)), 0)
                for compare, operand in zip(_NUMBER_TESTS[op_name], self.operands)
                if re.fullmatch(PLAIN_DECIMAL_PATTERN, operand or "")
            ]
            if len(comparisons) == len(_NUMBER_TESTS[op_name]):
                predicate = reduce(operator.and_, comparisons)
        return F.coalesce(predicate, constant(False))


@dataclass(frozen=True)
class ListCondition(Condition):
    """IN or NOT_IN, where each operand names a list in a table; see `operators.value_lists`.

    Strings must match exactly. Both operators are false for missing or null values, and a list
    with no rows is treated as empty.
    """

    def __post_init__(self):
        if self.operator not in ("IN", "NOT_IN") or not self.operands:
            raise ValueError(
                f"The list test of {self.path} must be IN or NOT_IN some lists."
            )

    def holds(self, document: Json) -> Column:
        raise ValueError(
            f"The test of {self.path} needs its lists, which this job does not take."
        )

    def holds_for(self, text: Column, list_names: Column) -> Column:
        """Evaluate the condition given the names of the lists that contain `text`; never null."""
        is_listed = F.coalesce(
            F.arrays_overlap(list_names, F.lit(list(self.operands))), F.lit(False)
        )
        return F.isnotnull(text) & (is_listed == (self.operator == "IN"))


def _compare_to_number(value: Json, other: Decimal) -> Column:
    """Return -1, 0 or 1 if `value` is less than, equal to or greater than `other`.

    Values that are equal as doubles fall back to an exact decimal comparison.
    """

    def compare(rounded: Column) -> Column:
        comparison = F.when(rounded < float(other), -1).when(rounded > float(other), 1)
        return comparison.when(F.isnotnull(rounded), compare_exactly(value.text, other))

    return bind_once(value.loose_number, compare)


def evaluate_conditions(conditions: Sequence[Condition], document: Json) -> Column:
    """Return whether a record satisfies the conditions, as combined by `combine_conditions`."""
    return combine_conditions(
        conditions, [condition.holds(document) for condition in conditions]
    )


def combine_conditions(
    conditions: Sequence[Condition], predicates: Sequence[Column]
) -> Column:
    """Combine predicates left to right, without operator precedence; true if there are none."""
    result, use_and = constant(True), True
    for condition, predicate in zip(conditions, predicates, strict=True):
        result = result & predicate if use_and else result | predicate
        use_and = condition.and_next
    return result


@dataclass(frozen=True)
class Enrichment:
    """An additional output field that is not mapped from the source record.

    The kinds are CONSTANT and TEMPLATE, which take a `value`; TIMESTAMP and EPOCH_MILLIS, the
    processing time; UUID; RANDOM, in [0, 1); and COLUMN, which takes the name of an input column,
    such as the `sequence_no` added by `transform.add_sequence_numbers`.
    """

    target: str
    kind: str
    value: object = None

    def column(self, scope: Scope) -> Column:
        """Build the column expression for the field's value."""
        builders = {
            "CONSTANT": lambda: F.lit(self.value),
            "TEMPLATE": lambda: render(self.value, scope),
            "COLUMN": lambda: F.col(self.value),
            "TIMESTAMP": F.current_timestamp,
            "EPOCH_MILLIS": lambda: F.unix_millis(F.current_timestamp()),
            "UUID": random_id,
            "RANDOM": lambda: F.expr("rand()"),
        }
        if self.kind not in builders:
            raise ValueError(f"Unknown enrichment {self.kind!r} for {self.target}.")
        return builders[self.kind]()


@dataclass(frozen=True)
class Rule:
    """Field mappings, input filter conditions and enrichments. Dotted targets build nested objects.

    Targets without a value are written as null, or omitted if the rule is `sparse`.
    """

    mappings: Sequence[FieldMapping] = ()
    conditions: Sequence[Condition] = ()
    enrichments: Sequence[Enrichment] = ()
    sparse: bool = False

    @property
    def text_paths(self) -> list[paths.Path]:
        """The distinct paths that the rule maps to strings or compares as text."""
        source_paths = [
            mapping.source for mapping in self.mappings if mapping.type == "string"
        ]
        filter_paths = [
            condition.path for condition in self.conditions if condition.reads_text
        ]
        return [
            paths.parse_dotted_path(path)
            for path in dict.fromkeys(source_paths + filter_paths)
        ]

    def results(self, document: Json, for_json: bool = False) -> Column:
        """Return a struct of all mapping results, shared by `output` and `problems`."""
        return as_struct(
            {f"m{i}": m.apply(document, for_json) for i, m in enumerate(self.mappings)}
        )

    def output(self, results: Column, document: Json) -> dict[str, Column]:
        """Build the top-level output fields. Templates can reference targets and source paths."""
        targets = {
            m.target: results[f"m{i}"]["value"] for i, m in enumerate(self.mappings)
        }
        scope = Scope(document, dict(targets))
        enrichment_fields = {
            item.target: item.column(scope) for item in self.enrichments
        }
        return nest_fields(targets | enrichment_fields, self.sparse)

    def problems(self, results: Column) -> Column:
        """Return a sorted array of `(target, outcome, failed_text)` for failed conversions and
        required fields that have no value."""
        errors = []
        for i, mapping in enumerate(self.mappings):
            result = results[f"m{i}"]
            required = mapping.validation.required
            has_error = (
                F.isnull(result["value"])
                if required
                else F.isnotnull(result["failed_text"])
            )
            errors.append(
                F.when(
                    has_error,
                    F.struct(
                        F.lit(mapping.target), result["outcome"], result["failed_text"]
                    ),
                )
            )
        error_schema = "struct<target: string, outcome: string, failed_text: string>"
        return F.sort_array(
            F.array_compact(F.array(*errors).cast(f"array<{error_schema}>"))
        )


def build_rename_rule(targets: Mapping[str, str]) -> Rule:
    """Build a rule that copies existing sources to their targets unchanged.

    The rule also adds `processed_timestamp` and `processed_id`.
    """
    return Rule(
        [FieldMapping(source, target, "json") for source, target in targets.items()],
        enrichments=[
            Enrichment("processed_timestamp", "EPOCH_MILLIS"),
            Enrichment("processed_id", "UUID"),
        ],
        sparse=True,
    )


def nest_fields(
    targets: Mapping[str, Column], sparse: bool = False
) -> dict[str, Column]:
    """Nest dotted targets into top-level columns and structs. On conflict, the later target wins.

    With `sparse`, a struct whose fields are all null becomes null.
    """

    def build_struct(fields: dict[str, Column]) -> Column:
        has_value = reduce(operator.or_, map(F.isnotnull, fields.values()))
        return F.when(has_value, as_struct(fields)) if sparse else as_struct(fields)

    tree = {}
    for target, value in targets.items():
        head, dot, rest = target.partition(".")
        if dot:
            subtree = tree.get(head)
            tree[head] = (subtree if isinstance(subtree, dict) else {}) | {rest: value}
        else:
            tree[head] = value
    return {
        name: (
            build_struct(nest_fields(node, sparse)) if isinstance(node, dict) else node
        )
        for name, node in tree.items()
    }
