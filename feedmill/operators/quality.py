"""Data quality checks for any DataFrame, and field-level validation of records."""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.arrays import as_struct, bind_once, switch_case, matching_labels
from feedmill.functions.json_values import replace_member
from feedmill.functions.rules import Validation
from feedmill.operators.extraction import with_non_inlined_column, payload


class QualityCheck(NamedTuple):
    """A data quality rule that a row violates when `broken` is true."""

    code: str
    broken: Column
    severity: str = "ERROR"


def violations(
    df: DataFrame, checks: Sequence[QualityCheck], keep_columns: Sequence[str]
) -> DataFrame:
    """Return `keep_columns`, `code` and `severity` for each check that each row violates."""
    check_results = F.array(
        *(
            F.when(
                check.broken,
                as_struct(
                    {"code": F.lit(check.code), "severity": F.lit(check.severity)}
                ),
            )
            for check in checks
        )
    )
    return df.select(*keep_columns, F.inline(F.array_compact(check_results)))


def violated_codes(checks: Sequence[QualityCheck], severity: str) -> Column:
    """Return the sorted codes of a row's violated checks with the given severity."""
    return matching_labels(
        {check.code: check.broken for check in checks if check.severity == severity}
    )


def count_violations_by(violations_df: DataFrame, *columns: str) -> DataFrame:
    """Count violations grouped by the given columns."""
    return violations_df.groupBy(*columns).agg(F.count("*").alias("violations"))


def validate_fields(
    records: DataFrame,
    validations: Mapping[str, Validation],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Validate parsed records against rules keyed by dotted field path.

    Returns `failures`, an array of `(field_name, rules, found)`, and the `payload` with each
    invalid value replaced by its default, or by null if it has no default.
    """
    document = payload()

    def validate_field(path: str, validation: Validation) -> Column:
        value = document[path]
        return bind_once(
            value.text,
            lambda text: as_struct(
                {
                    "field_name": F.lit(path),
                    "rules": matching_labels(
                        validation.violations(text, value.loose_number)
                    ),
                    "found": text,
                }
            ),
        )

    replacements = {
        path: F.lit(json.dumps(value)) for path, value in (defaults or {}).items()
    }
    exists_by_path = {path: document[path].exists for path in validations}

    def replace_invalid_value(payload_json: Column, failure: Column) -> Column:
        path = failure["field_name"]
        updated_json = replace_member(
            payload_json,
            F.split(path, r"\."),
            switch_case(path, replacements, F.lit("null")),
        )
        return F.when(
            switch_case(path, exists_by_path, F.lit(False)), updated_json
        ).otherwise(payload_json)

    failures = F.filter("_checked", lambda result: F.size(result["rules"]) > 0)
    field_results = F.array(
        *(validate_field(path, validation) for path, validation in validations.items())
    )
    return with_non_inlined_column(records, "_checked", field_results).select(
        "record_id",
        "api_id",
        F.aggregate(failures, F.col("payload"), replace_invalid_value).alias("payload"),
        failures.alias("failures"),
    )


def list_failures(validated_df: DataFrame) -> DataFrame:
    """Explode the output of `validate_fields` into one row per record, field and violated rule."""
    failed_fields = validated_df.select("record_id", F.inline("failures"))
    return failed_fields.select(
        "record_id", "field_name", F.explode("rules").alias("rule"), "found"
    )
