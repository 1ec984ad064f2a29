"""Landed source tables, their declared schemas, and their batch and streaming readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedmill.operators.skew import prepare_lookup_join
from feedmill.session import prepare
from feedmill.sinks.tables import exists, get_file_signature

_HEADERS_TYPE = "ARRAY<STRUCT<name: STRING, value: STRING>>"

# By default, a file stream skips files with a modification time over a week older than the newest.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named `<name>.parquet` in a data directory.

    An `optional` table is read as empty if it does not exist.
    """

    name: str
    schema: str
    optional: bool = False

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, data_dir: str, files: list[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given `files`."""
        path = self.path(data_dir)
        reader = prepare(spark).read.schema(self.schema)
        if files is None:
            files = [] if self.optional and not exists(spark, path) else [path]
        elif not get_file_signature(spark, path):
            reader = reader.option("basePath", path)
        return reader.parquet(*files)

    def follow(self, spark: SparkSession, data_dir: str, max_bytes: int) -> DataFrame:
        """Read the table's own files as a stream, oldest first.

        Each micro-batch reads at most `max_bytes`, or a single file that exceeds the limit.
        """
        path = self.path(data_dir)
        # Braces turn the path into a glob, which the file source accepts even for a single file.
        path = (
            f"{data_dir}/{{{self.name}.parquet}}"
            if get_file_signature(spark, path)
            else path
        )
        reader = prepare(spark).readStream.schema(self.schema)
        return reader.options(
            maxBytesPerTrigger=max_bytes, **_NO_FILE_AGE_LIMIT
        ).parquet(path)

    def stream(
        self, spark: SparkSession, inbox: str, max_bytes: int | None = None
    ) -> DataFrame:
        """Stream Parquet files that arrive in `inbox` or its subdirectories; see `follow`."""
        reader = (
            prepare(spark)
            .readStream.schema(self.schema)
            .option("recursiveFileLookup", True)
        )
        limit_options = {} if max_bytes is None else {"maxBytesPerTrigger": max_bytes}
        return reader.options(**limit_options, **_NO_FILE_AGE_LIMIT).parquet(inbox)


# One row per API. It grows with the number of APIs, so joins rely on Spark's broadcast threshold.
CONFIGS = Table(
    "api_configs",
    """api_id BIGINT, connector_id BIGINT, connector_name STRING, api_name STRING, task_no INT,
    entity STRING, topic STRING, base_url STRING, api_path STRING, http_method STRING,
    request_params STRING, offset_mode STRING, initial_offset STRING, data_pointer STRING,
    offset_pointer STRING, pagination_type STRING, page_size INT, max_pages INT,
    next_page_pointer STRING, token_mode STRING, next_link_field STRING, delta_link_field STRING,
    skip_token_param STRING, delta_token_param STRING, parent_api_id BIGINT,
    chaining_pointer STRING, encryption_rules STRING, schema_enforce STRING, on_error STRING,
    max_retries INT, retry_backoff_ms INT, retry_policy STRING, retry_on_status STRING,
    rate_per_second INT, burst_size INT, rate_window_ms INT""",
)

# Additional options, at most one row per API. Null means that an option is not set.
OPTIONS = Table(
    "api_options",
    """api_id BIGINT, request_interval_ms BIGINT, next_link_interval_ms BIGINT,
    delta_link_interval_ms BIGINT, header_template STRING, header_separator STRING,
    body_template STRING, offset_param STRING, limit_param STRING, page_param STRING,
    size_param STRING, cursor_param STRING, adaptive_polling BOOLEAN, output_format STRING,
    breaker_threshold INT, breaker_recovery_ms BIGINT""",
    optional=True,
)

# One row per landed response. Rows with the same response_id are duplicates.
RESPONSES = Table(
    "api_responses",
    f"""response_id BIGINT, api_id BIGINT, run_id BIGINT, requested_at TIMESTAMP,
    http_method STRING, request_url STRING, parent_value STRING, request_headers {_HEADERS_TYPE},
    status_code INT, response_headers {_HEADERS_TYPE}, body STRING, duration_ms BIGINT,
    retry_count INT, error_class STRING, error_message STRING, landed_at TIMESTAMP""",
)

# One row per call attempt. Rows with the same request_id are duplicates.
REQUESTS = Table(
    "request_log",
    """request_id BIGINT, api_id BIGINT, call_id BIGINT, attempt INT, ts TIMESTAMP,
    http_method STRING, request_url STRING, status_code INT, duration_ms BIGINT,
    response_bytes BIGINT, record_count INT, error_class STRING, error_message STRING,
    logged_at TIMESTAMP""",
)

# One row per JSON record. Rows with the same record_id are duplicates.
RECORDS = Table(
    "api_records",
    """record_id BIGINT, api_id BIGINT, entity STRING, parent_value STRING, payload STRING,
    emitted_at TIMESTAMP""",
)

COMMITS = Table(
    "offset_commits",
    "commit_id BIGINT, api_id BIGINT, offset_value STRING, committed_at TIMESTAMP",
)

SETTINGS = Table(
    "connector_settings",
    "connector_id BIGINT, revision BIGINT, setting_key STRING, setting_value STRING",
)

# Each revision's setting keys that are not in `SETTINGS`.
EXTRA_SETTINGS = Table("extra_settings", SETTINGS.schema, optional=True)

SEALED_VALUES = Table(
    "sealed_values",
    """value_id BIGINT, api_id BIGINT, field_path STRING, cipher_type STRING, ciphertext STRING,
    sealed_at TIMESTAMP""",
)

FIELD_MAPPINGS = Table(
    "field_mappings",
    """mapping_id BIGINT, entity STRING, source_path STRING, target_path STRING,
    target_type STRING, value_template STRING, default_value STRING, is_required BOOLEAN,
    match_pattern STRING, min_length INT, max_length INT""",
)

FILTER_RULES = Table(
    "filter_rules",
    """rule_id BIGINT, filter_name STRING, entity STRING, field_path STRING, filter_op STRING,
    operands ARRAY<STRING>, and_next BOOLEAN""",
)

RECORD_SCHEMAS = Table(
    "record_schemas",
    "field_id BIGINT, entity STRING, field_name STRING, json_type STRING, is_required BOOLEAN",
)


def read_configs_with_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read API configs with their options, prepared for a lookup join with rows skewed by API."""
    options = OPTIONS.read(spark, data_dir)
    return prepare_lookup_join(
        CONFIGS.read(spark, data_dir).join(options, "api_id", "left")
    )
