"""Validation of each API in a revision, mirroring the checks its task runs before polling."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.arrays import (
    as_struct,
    bind_once,
    name_value_struct,
    deduplicate_by_name,
)
from feedmill.functions.text import (
    is_blank,
    matches_whole,
    null_if_empty,
    to_integer,
    trimmed,
)
from feedmill.operators.breaker import RECOVERY_MS_RANGE, THRESHOLD_RANGE
from feedmill.operators.settings import (
    MAX_APIS,
    REVISION_KEY,
    group_by_revision,
    setting,
)

Constraint = tuple[str, Callable[[Column], Column]]

_INT, _BIGINT = 2**31 - 1, 2**63 - 1


def _one_of(*choices: str) -> Constraint:
    return f"must be one of {', '.join(choices)}", lambda value: value.isin(*choices)


def _int_in_range(low: int, high: int) -> Constraint:
    return (
        f"must be an integer from {low} to {high}",
        lambda value: to_integer(value).between(low, high),
    )


_BOOLEAN_CONSTRAINT = "must be true or false", lambda value: matches_whole(
    value, "(?i)true|false"
)

# Allowed values for connector-level settings and for per-API settings (prefixed with `apiN.`).
CONNECTOR_CONSTRAINTS = {
    "behavior.on.error": _one_of("FAIL", "IGNORE"),
    "output.data.format": _one_of("JSON_SR", "AVRO", "PROTOBUF"),
    "field.encryption.enabled": _BOOLEAN_CONSTRAINT,
    "adaptive.polling.enabled": _BOOLEAN_CONSTRAINT,
    "circuit.breaker.failure.threshold": _int_in_range(*THRESHOLD_RANGE),
    "circuit.breaker.recovery.time.ms": _int_in_range(*RECOVERY_MS_RANGE),
}
API_CONSTRAINTS = {
    "http.request.method": _one_of("GET", "POST"),
    "http.offset.mode": _one_of(
        "SIMPLE_INCREMENTING",
        "CHAINING",
        "CURSOR_PAGINATION",
        "SNAPSHOT_PAGINATION",
        "ODATA_PAGINATION",
    ),
    "odata.token.mode": _one_of("FULL_URL", "TOKEN_ONLY"),
    "http.response.schema.enforce": _one_of("STRICT", "NONE"),
    "max.retries": _int_in_range(0, _INT),
    "retry.backoff.ms": _int_in_range(1, _INT),
    "retry.backoff.policy": _one_of("CONSTANT_VALUE", "EXPONENTIAL_WITH_JITTER"),
    "http.connect.timeout.ms": _int_in_range(1, _INT),
    "http.request.timeout.ms": _int_in_range(1, _INT),
    "request.interval.ms": _int_in_range(1, _BIGINT),
    "odata.nextlink.poll.interval.ms": _int_in_range(-_BIGINT - 1, _BIGINT),
    "odata.deltalink.poll.interval.ms": _int_in_range(-_BIGINT - 1, _BIGINT),
}

# Settings required for every API, and JSON pointers required by specific offset modes.
REQUIRED = ("http.api.path", "topics")
OFFSET_MODES_BY_POINTER = {
    "http.offset.json.pointer": ("CHAINING", "SNAPSHOT_PAGINATION"),
    "http.next.page.json.pointer": ("CURSOR_PAGINATION",),
}
NEXT_LINK_KEY = "odata.nextlink.field"
PARENT_CHILD_KEY = "api.chaining.parent.child.relationship"


def merge_settings(settings: DataFrame, fallbacks: DataFrame) -> DataFrame:
    """Fill in missing values from `fallbacks` for each revision present in `settings`."""
    matched = fallbacks.join(
        settings.select(*REVISION_KEY).distinct(), list(REVISION_KEY), "left_semi"
    )
    combined = settings.unionByName(
        matched.withColumnRenamed("setting_value", "extra"), allowMissingColumns=True
    )
    value = F.coalesce(F.max("setting_value"), F.max("extra")).alias("setting_value")
    return combined.groupBy(*REVISION_KEY, "setting_key").agg(value)


def validate_api_settings(settings: DataFrame) -> DataFrame:
    """Return one row per revision and API with `faults`: sorted (`setting_key`, `reason`) structs.

    A revision with an invalid API count produces no rows.
    """
    key_suffixes = [
        *API_CONSTRAINTS,
        *REQUIRED,
        *OFFSET_MODES_BY_POINTER,
        NEXT_LINK_KEY,
    ]
    keys = [f"api{n}.{key}" for n in range(1, MAX_APIS + 1) for key in key_suffixes]

    def qualify(key: str) -> Column:
        return F.concat("api_name", F.lit(f".{key}"))

    mode = setting(qualify("http.offset.mode"))
    mode_reason = "is required by the offset mode"
    connector_faults = _check_constraints(CONNECTOR_CONSTRAINTS, F.lit) + [
        _fault_when(
            F.lit(PARENT_CHILD_KEY),
            _is_broken_chain(),
            "has a cycle or names an unknown API",
        )
    ]
    api_faults = [
        *_check_constraints(API_CONSTRAINTS, qualify),
        *(
            _fault_when(qualify(key), is_blank(setting(qualify(key))), "is required")
            for key in REQUIRED
        ),
        *(
            _fault_when(
                qualify(key),
                mode.isin(*modes) & F.isnull(null_if_empty(setting(qualify(key)))),
                mode_reason,
            )
            for key, modes in OFFSET_MODES_BY_POINTER.items()
        ),
        _fault_when(
            qualify(NEXT_LINK_KEY),
            (mode == "ODATA_PAGINATION") & F.isnull(setting(qualify(NEXT_LINK_KEY))),
            mode_reason,
        ),
    ]
    api_count = to_integer(F.coalesce(setting("apis.num"), F.lit("1")))
    api_numbers = F.sequence(
        F.lit(1), F.when(api_count.between(1, MAX_APIS), api_count)
    )
    all_faults = F.sort_array(F.array_compact(F.concat("shared", F.array(*api_faults))))
    return (
        group_by_revision(
            settings, [*keys, *CONNECTOR_CONSTRAINTS, PARENT_CHILD_KEY, "apis.num"]
        )
        .withColumn(
            "names", F.transform(api_numbers, lambda n: F.format_string("api%d", n))
        )
        .withColumn("shared", F.array(*connector_faults))
        .withColumn("api_name", F.explode("names"))
        .select(*REVISION_KEY, "api_name", all_faults.alias("faults"))
    )


def parse_chaining_pairs() -> Column:
    """Parse pairs like `api2:api1, api3:api1` into structs of child `name` and parent `value`."""
    entries = F.transform(
        F.split(setting(PARENT_CHILD_KEY), ","), lambda entry: F.split(entry, ":", 2)
    )
    pairs = F.filter(entries, lambda parts: F.size(parts) == 2)
    return deduplicate_by_name(
        F.transform(
            pairs, lambda pair: name_value_struct(trimmed(pair[0]), trimmed(pair[1]))
        )
    )


def _is_broken_chain() -> Column:
    def has_cycle_or_unknown_api(pairs: Column) -> Column:
        # Repeatedly removing the children of root nodes leaves pairs only if there is a cycle.
        def prune_root_edges(remaining: Column, _: Column) -> Column:
            return F.filter(
                remaining,
                lambda pair: F.array_contains(remaining["name"], pair["value"]),
            )

        unknown_apis = F.array_except(F.concat(pairs["name"], pairs["value"]), "names")
        return (
            F.array_size(unknown_apis)
            + F.array_size(F.aggregate("names", pairs, prune_root_edges))
            > 0
        )

    return bind_once(parse_chaining_pairs(), has_cycle_or_unknown_api)


def _fault_when(key: Column, condition: Column, reason: str) -> Column:
    return F.when(condition, as_struct({"setting_key": key, "reason": F.lit(reason)}))


def _check_constraints(
    constraints: Mapping[str, Constraint], qualify: Callable[[str], Column]
) -> list[Column]:
    faults = []
    for key, (reason, is_valid) in constraints.items():
        value = setting(qualify(key))
        faults.append(
            _fault_when(
                qualify(key), F.coalesce(~is_valid(value), F.isnotnull(value)), reason
            )
        )
    return faults
