"""Jobs that parse JSON response bodies into records, and records into values and typed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.headers import mask_headers
from feedmill.operators import extraction
from feedmill.session import resolve_output_dir
from feedmill.sinks.editions import ConfigVersions
from feedmill.sources.tables import CONFIGS, RECORDS, RESPONSES

WATCHED_POINTERS = (
    "/id",
    "customer/email",
    "/customer/address",
    "/lines/0/sku",
    "/meta/wind m~1s",
    "/meta/fw.rev",
    "/meta/~0drift",
    "/meta/samples/1",
    "/@odata.etag",
)

ORDER_FIELDS = {
    "order_id": ("id", "integer"),
    "customer_id": ("customer.id", "integer"),
    "city": ("customer.address.city", "string"),
    "is_gift": ("gift", "boolean"),
}
LINE_FIELDS = {
    "sku": ("sku", "string"),
    "quantity": ("quantity", "number"),
    "price": ("price", "number"),
}


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page into records, using its API's data pointer."""
    responses = RESPONSES.read(spark, data_dir)
    configs = CONFIGS.read(spark, data_dir)
    record = extraction.record()
    pages = extraction.pages(
        extraction.deduplicate_wide_rows(responses, "response_id"), configs
    )
    return extraction.explode_records(pages).select(
        *extraction.RECORD_IDENTITY,
        "api_id",
        record.kind.alias("json_type"),
        F.array_size(record.names).alias("member_count"),
        record["id"].text.alias("record_key"),
        record.source.alias("record_json"),
    )


def json_pointer_extract(
    spark: SparkSession, data_dir: str, pointers: Sequence[str] = WATCHED_POINTERS
) -> DataFrame:
    """Extract the type and value at each JSON pointer from every record."""
    return extraction.extract_pointers(RECORDS.read(spark, data_dir), pointers)


def typed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten orders into one typed row per line. A value of the wrong type becomes null."""
    orders = extraction.filter_object_records(
        RECORDS.read(spark, data_dir).filter(F.col("entity") == "order")
    )
    return extraction.flatten_array(
        orders, "lines", "line_no", ORDER_FIELDS, LINE_FIELDS
    )


def split_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every response to either `accepted` or `rejects`, and return the outcome of each.

    Credentials in the headers are masked; bodies are unchanged. If an API's data pointer has
    changed, its responses are reclassified; see `sinks.editions`.
    """
    out_dir = resolve_output_dir(spark, output_dir)
    responses = RESPONSES.read(spark, data_dir)
    config_versions = ConfigVersions(
        CONFIGS.read(spark, data_dir), out_dir, ["data_pointer"]
    )
    classified = (
        extraction.classify_responses(responses, config_versions.configs, "left")
        .select(*responses.columns, "outcome", "rejected", "records", "edition")
        .withColumns(
            {
                name: mask_headers(F.col(name))
                for name in ("request_headers", "response_headers")
            }
        )
    )
    key_cols = ["response_id"]
    table_filters = {"accepted": "NOT rejected", "rejects": "rejected"}
    with config_versions.taking_effect():
        accepted, rejects = (
            config_versions.append(
                name, classified.filter(predicate).dropDuplicates(key_cols), key_cols
            )
            for name, predicate in table_filters.items()
        )
    return accepted.union(rejects).select(
        "response_id", "api_id", "outcome", "rejected", "records"
    )
