"""Parse responses into pages, explode pages into records, and extract values from payloads.

A page is a successful response whose body is valid JSON. Its records are the elements of the
array at its API's data pointer, including nulls, or the single value at that pointer.

Duplicate rows pass through. Callers deduplicate where their rows are narrowest, so a job that
only needs a few values from each body never shuffles the bodies.

Building a large expression takes thousands of JVM calls, which a stream would repeat for every
batch. Parameterless expressions are therefore cached, here and in other operators.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import json_text, json_values, paths
from feedmill.functions.arrays import bind_once
from feedmill.functions.errors import is_success
from feedmill.functions.json_values import Json
from feedmill.functions.text import is_blank
from feedmill.operators.skew import HotKeys
from feedmill.session import count_idle_cores

PAGE_ORDER = ("requested_at", "response_id")
RECORD_IDENTITY = ("response_id", "record_seq")
ID_PATH = paths.parse_dotted_path("id")

# Maximum number of ids to broadcast (32 MB).
MAX_LISTED_COPIES = 4_000_000


def with_config(
    rows: DataFrame, configs: DataFrame, how: str = "inner", busy: HotKeys | None = None
) -> DataFrame:
    """Join rows to their API's config and add `configured`. Row columns win on name conflicts.

    Responses for the hot keys in `busy` are spread across tasks even if the join needs a shuffle.
    """
    row_columns = set(rows.columns) - {"api_id"}
    settings = configs.drop(*row_columns).withColumn("configured", F.lit(True))
    joined = (busy or HotKeys()).join(rows, settings, ["api_id"], "response_id", how)
    return joined.withColumn("configured", F.isnotnull("configured"))


def with_non_inlined_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting Spark inline it into every filter that uses it."""
    return rows.withColumn(name, F.explode(F.array(value)))


def deduplicate_wide_rows(
    rows: DataFrame, id_column: str, ids: DataFrame | None = None
) -> DataFrame:
    """Deduplicate wide rows by `id_column`. `ids` can supply their ids from a narrower table.

    Only rows with duplicate ids are shuffled, unless there are too many such ids to broadcast.
    A table that needs repartitioning across cores anyway is deduplicated in that shuffle.
    """
    counts = (rows if ids is None else ids).groupBy(id_column).count()
    if (
        count_idle_cores(rows)
        or (
            duplicate_ids := _get_broadcastable_ids(
                counts.filter("count > 1").select(id_column)
            )
        )
        is None
    ):
        return rows.dropDuplicates([id_column])
    unique_rows, duplicate_rows = (
        rows.join(duplicate_ids, id_column, how) for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(duplicate_rows.dropDuplicates([id_column])).select(
        *rows.columns
    )


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join wide rows to ids, avoiding a shuffle if the ids can be broadcast."""
    broadcast_ids = None if count_idle_cores(rows) else _get_broadcastable_ids(ids)
    return rows.join(
        ids if broadcast_ids is None else broadcast_ids, ids.columns, how
    ).select(*rows.columns)


def _get_broadcastable_ids(ids: DataFrame) -> DataFrame | None:
    """Collect the ids into a broadcast DataFrame, or return None if there are too many."""
    collected_ids = ids.limit(MAX_LISTED_COPIES + 1).toArrow()
    if len(collected_ids) > MAX_LISTED_COPIES:
        return None
    return F.broadcast(ids.sparkSession.createDataFrame(collected_ids))


def parse_bodies(
    responses: DataFrame,
    configs: DataFrame,
    how: str = "inner",
    busy: HotKeys | None = None,
) -> DataFrame:
    """Add each response's API config and parsed `document`, which is null for non-pages."""
    rows = with_config(
        responses, configs.withColumn("data_path", _data_path()), how, busy
    )
    return with_non_inlined_column(rows, "document", _parse_page_body())


@cache
def _parse_page_body() -> Column:
    return json_values.parse(
        F.when(F.col("status_code").between(200, 299), F.col("body"))
    )


@cache
def _data_path() -> Column:
    return paths.parse_pointer_column(F.col("data_pointer"), empty_is_root=True)


def pages(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the pages of the APIs in `configs`, joined with their config."""
    successful_responses = responses.filter(F.col("status_code").between(200, 299))
    return parse_bodies(successful_responses, configs).filter(F.isnotnull("document"))


@cache
def body() -> Json:
    """Return the parsed body of a page."""
    return Json.parsed(F.col("document"), F.col("body"))


@cache
def page_data() -> Json:
    """Return the value at a page's data pointer."""
    return body().at(F.col("data_path"))


@cache
def record_count() -> Column:
    """Return the number of records in a response, or 0 if it is not a page of a configured API."""
    data = page_data()
    return F.coalesce(data.length, data.has_value.cast("int"))


def records_with_sources(text_paths: Sequence[paths.Path] | None = None) -> Column:
    """Return a page's records as `(record, record_source)` pairs of VARIANT and raw JSON text.

    Callers that only read text at certain paths can pass them as `text_paths`. The raw body is then
    split only if a record has a value at one of those paths that its VARIANT does not preserve.
    """
    data = page_data()

    def is_lossy(value: Column) -> Column:
        lossy = F.lit(False)
        for path in text_paths:
            lossy |= Json(value).at(path).needs_source
        return lossy

    def zip_with_sources(values: Column) -> Column:
        needs_sources = (
            F.array_size(values) > 0
            if text_paths is None
            else F.exists(values, is_lossy)
        )
        sources = F.when(needs_sources, data.element_sources).otherwise(F.array())
        return F.arrays_zip(values.alias("record"), sources.alias("record_source"))

    return bind_once(
        F.coalesce(data.elements, F.when(data.has_value, F.array(data.value))),
        zip_with_sources,
    )


@cache
def whole_records() -> Column:
    """Return `records_with_sources` with the raw text of every record."""
    return records_with_sources()


def explode_records(
    page_rows: DataFrame, text_paths: Sequence[paths.Path] | None = None
) -> DataFrame:
    """Explode pages into one row per record, with a zero-based `record_seq` per page. See `record`.

    If there is a `receipt` column, responses without records yield a row with a null `record_seq`.
    """
    explode = F.posexplode_outer if "receipt" in page_rows.columns else F.posexplode
    items = whole_records() if text_paths is None else records_with_sources(text_paths)
    records = explode(items).alias("record_seq", "_item")
    return (
        page_rows.select("*", records)
        .select("*", "_item.*")
        .drop("_item", "document", "body")
    )


def estimate_record_count() -> Column:
    """Estimate the number of records in a response without parsing it."""
    separator_count = F.regexp_count(F.col("body"), F.lit(r"\}\s*+,\s*+\{"))
    return F.greatest(separator_count + 1, F.octet_length("body") / 256, F.lit(1))


@cache
def unreadable_reason(column: str) -> Column:
    """Return why a column's text failed to parse: it is invalid JSON or exceeds VARIANT limits."""
    return F.when(json_text.is_valid(F.col(column)), "PARSER_LIMIT").otherwise(
        "DATA_FORMAT"
    )


@cache
def record() -> Json:
    """Return the record in an `explode_records` row."""
    return Json(F.col("record"), F.col("record_source"))


def classify_responses(
    responses: DataFrame,
    configs: DataFrame,
    how: str = "inner",
    busy: HotKeys | None = None,
) -> DataFrame:
    """Add an `outcome`, a `rejected` flag and a `records` count to each response.

    A left join also keeps responses from APIs missing from `configs`, marked as UNCONFIGURED.
    """
    parsed = parse_bodies(responses, configs, how, busy)
    return parsed.withColumn("records", record_count()).withColumns(
        _classification_columns()
    )


@cache
def _classification_columns() -> dict[str, Column]:
    outcome = (
        F.when(~F.col("configured"), "UNCONFIGURED")
        .when(~is_success(F.col("status_code")), "REQUEST_FAILED")
        .when(is_blank(F.col("body")), "NO_BODY")
        .when(F.isnull("document"), "DATA_FORMAT")
        .when(F.col("records") == 0, "NO_DATA")
        .otherwise("DATA")
    )
    is_malformed = F.isnull("document") & ~is_blank(F.col("body"))
    is_rejected = (
        ~F.col("configured") | ~is_success(F.col("status_code")) | is_malformed
    )
    return {"outcome": outcome, "rejected": is_rejected}


def parse_payloads(records: DataFrame) -> DataFrame:
    """Parse each record's payload into `document`, which is null unless it is valid JSON."""
    return with_non_inlined_column(
        records, "document", json_values.parse(F.col("payload"))
    )


@cache
def payload() -> Json:
    """Return the payload in a `parse_payloads` row."""
    return Json.parsed(F.col("document"), F.col("payload"))


def filter_object_records(records: DataFrame) -> DataFrame:
    """Parse the records and keep those whose payload is a JSON object."""
    return parse_payloads(records).filter(payload().is_object)


@cache
def non_object_reason() -> Column:
    """Return why the payload in a `parse_payloads` row is not a JSON object."""
    return (
        F.when(F.isnull("payload"), "NO_PAYLOAD")
        .when(F.isnull("document"), unreadable_reason("payload"))
        .otherwise("NOT_AN_OBJECT")
    )


def filter_non_object_records(records: DataFrame) -> DataFrame:
    """Return the distinct records excluded by `filter_object_records`, with a `reason`."""
    return (
        parse_payloads(records)
        .filter(~payload().is_object)
        .select(*records.columns, non_object_reason().alias("reason"))
        .dropDuplicates(["record_id"])
    )


def extract_pointers(records: DataFrame, pointers: Sequence[str]) -> DataFrame:
    """Return one row per record and JSON pointer that resolves to a value, including JSON null."""
    values = F.array(
        *(
            F.struct(
                F.lit(pointer).alias("pointer"),
                payload().at(paths.pointer(pointer)).value.alias("found"),
            )
            for pointer in pointers
        )
    )
    extracted = Json(F.col("found"))
    return (
        parse_payloads(records)
        .select("record_id", F.inline(values))
        .filter(extracted.exists)
        .select(
            "record_id",
            "pointer",
            extracted.kind.alias("json_type"),
            extracted.string.alias("string_value"),
            extracted.number.alias("number_value"),
        )
        .distinct()
    )


def typed_columns(value: Json, fields: Mapping[str, tuple[str, str]]) -> list[Column]:
    """Build typed columns from a declared schema of `name: (dotted path, type)` entries.

    Supported types are `string`, `integer`, `number` and `boolean`. Values are not coerced: a type
    mismatch yields null in that column and does not affect the rest of the row.
    """
    unknown_types = {field_type for _, field_type in fields.values()} - {
        "string",
        "integer",
        "number",
        "boolean",
    }
    if unknown_types:
        raise ValueError(f"Unknown field types: {sorted(unknown_types)}")
    return [
        getattr(value[path], field_type).alias(name)
        for name, (path, field_type) in fields.items()
    ]


def flatten_array(
    records: DataFrame,
    array_path: str,
    position_column: str,
    record_fields: Mapping[str, tuple[str, str]],
    element_fields: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Explode a nested array in parsed records into one typed row per element."""
    element = Json(F.col("_element"))
    elements = F.posexplode(payload()[array_path].elements).alias(
        position_column, "_element"
    )
    return (
        records.select(
            "record_id", *typed_columns(payload(), record_fields), "document"
        )
        .select("record_id", *record_fields, elements)
        .select(
            "record_id",
            position_column,
            *record_fields,
            *typed_columns(element, element_fields),
        )
        .distinct()
    )
