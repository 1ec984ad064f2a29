"""Helpers for building array and struct expressions."""

from collections.abc import Callable, Mapping
from functools import lru_cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=4096, typed=True)
def constant(value: str | int | bool | None) -> Column:
    """Return a literal column, cached because creating one takes four JVM calls."""
    return F.lit(value)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), func)[0]


def first_match(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies `predicate`, or null if there is none."""
    return F.get(F.filter(items, predicate), constant(0))


def as_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct from a mapping of field names to columns."""
    return F.named_struct(
        *chain.from_iterable((constant(name), fields[name]) for name in fields)
    )


def name_value_struct(name: Column, value: Column) -> Column:
    """Build a `(name, value)` struct, as used for headers, URL parameters and similar pairs."""
    return as_struct({"name": name, "value": value})


def deduplicate_by_name(entries: Column) -> Column:
    """Keep the last `(name, value)` entry for each name, sorted by name."""
    sorted_entries = F.sort_array(
        F.transform(
            entries, lambda item, i: F.struct(item["name"], i, item.alias("item"))
        )
    )
    return bind_once(
        sorted_entries["item"],
        lambda items: F.filter(
            items,
            lambda item, i: ~F.equal_null(item["name"], F.get(items, i + 1)["name"]),
        ),
    )


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the labels whose condition is true; empty (not null) if none is."""
    labels = [F.when(conditions[label], label) for label in sorted(conditions)]
    return F.array_compact(F.array(*labels).cast("array<string>"))


def switch_case(
    selector: Column, branches: Mapping[object, Column], default: Column
) -> Column:
    """Return the branch keyed by `selector`, or `default`. Only that branch is evaluated."""
    case_expr = None
    for key, branch in branches.items():
        case_expr = (F if case_expr is None else case_expr).when(
            selector == key, branch
        )
    return default if case_expr is None else case_expr.otherwise(default)
