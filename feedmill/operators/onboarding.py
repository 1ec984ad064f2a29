"""Build the API config table, which all other jobs read, from flat connector settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.functions.text import to_integer, trimmed
from feedmill.operators.api_checks import (
    PARENT_CHILD_KEY,
    validate_api_settings,
    parse_chaining_pairs,
)
from feedmill.operators.settings import (
    BASE_URL,
    MAX_APIS,
    REVISION_KEY,
    group_by_revision,
    setting,
    validate_for_startup,
)
from feedmill.sources.tables import CONFIGS

# Maps each API table column to its setting key (without the `apiN.` prefix) and default value.
API_SETTINGS = {
    "entity": ("entity", None),
    "topic": ("topics", None),
    "api_path": ("http.api.path", None),
    "http_method": ("http.request.method", "GET"),
    "request_params": ("http.request.parameters", None),
    "offset_mode": ("http.offset.mode", "SIMPLE_INCREMENTING"),
    "initial_offset": ("http.initial.offset", ""),
    "data_pointer": ("http.response.data.json.pointer", None),
    "offset_pointer": ("http.offset.json.pointer", None),
    "next_page_pointer": ("http.next.page.json.pointer", None),
    "chaining_pointer": ("http.chaining.json.pointer", None),
    "schema_enforce": ("http.response.schema.enforce", "NONE"),
    "token_mode": ("odata.token.mode", "FULL_URL"),
    "next_link_field": ("odata.nextlink.field", "@odata.nextLink"),
    "delta_link_field": ("odata.deltalink.field", "@odata.deltaLink"),
    "skip_token_param": ("odata.skiptoken.param", "$skiptoken"),
    "delta_token_param": ("odata.deltatoken.param", "$deltatoken"),
    "max_retries": ("max.retries", 5),
    "retry_backoff_ms": ("retry.backoff.ms", 3000),
    "retry_policy": ("retry.backoff.policy", "EXPONENTIAL_WITH_JITTER"),
    "retry_on_status": ("retry.on.status.codes", "400-"),
}

# The same mapping for connector-level settings, shared by all of a connector's APIs.
CONNECTOR_SETTINGS = {
    "connector_name": ("name", None),
    "base_url": (BASE_URL, None),
    "on_error": ("behavior.on.error", "FAIL"),
    "page_size": ("pagination.page.size", 100),
    "max_pages": ("pagination.max.pages", 1000),
    "rate_per_second": ("rate.limit.requests.per.second", None),
    "burst_size": ("rate.limit.burst.capacity", None),
    "rate_window_ms": ("rate.limit.window.size.ms", None),
}

PAGINATION_TYPES = {
    "offset": "OFFSET_LIMIT",
    "page": "PAGE_SIZE",
    "custom": "PAGE_SIZE",
    "cursor": "CURSOR",
    "link_header": "LINK_HEADER",
}
_EXTRA_SETTING_KEYS = (
    "apis.num",
    "tasks.max",
    "pagination.type",
    "field.encryption.enabled",
    "field.encryption.rules",
    PARENT_CHILD_KEY,
)
_IDS_PER_CONNECTOR = 100


def build_api_table(settings: DataFrame) -> DataFrame:
    """Return one row per API from each connector's latest revision that passes startup validation.

    Missing settings use their defaults. APIs with invalid settings are excluded;
    `validate_api_settings` reports the reasons. API N of a connector gets the id
    `connector_id * 100 + N`, which is stable across revisions. APIs are assigned to the
    connector's tasks round-robin.
    """
    latest_revisions = (
        validate_for_startup(settings)
        .filter("can_start")
        .groupBy("connector_id")
        .agg(F.max("revision").alias("revision"))
    )
    keys = [
        f"api{n}.{key}"
        for n in range(1, MAX_APIS + 1)
        for key, _ in API_SETTINGS.values()
    ]
    keys += [*(key for key, _ in CONNECTOR_SETTINGS.values()), *_EXTRA_SETTING_KEYS]

    api_number = F.col("number")
    api_name = F.format_string("api%d", "number")
    columns = {
        c: _setting_or_default(F.concat(api_name, F.lit(f".{key}")), default)
        for c, (key, default) in API_SETTINGS.items()
    }
    columns |= {
        c: _setting_or_default(key, default)
        for c, (key, default) in CONNECTOR_SETTINGS.items()
    }
    pagination_map = F.map_from_arrays(
        F.lit(list(PAGINATION_TYPES)), F.lit(list(PAGINATION_TYPES.values()))
    )
    encryption_enabled = F.lower(trimmed(setting("field.encryption.enabled"))) == "true"
    columns |= {
        "api_id": _api_id(api_number),
        "connector_id": F.col("connector_id"),
        "connector_name": F.coalesce(
            columns["connector_name"], F.format_string("connector-%d", "connector_id")
        ),
        "api_name": api_name,
        "task_no": (api_number - 1)
        % F.greatest(_setting_or_default("tasks.max", 1), F.lit(1)),
        "pagination_type": F.try_element_at(pagination_map, setting("pagination.type")),
        "parent_api_id": _api_id(_parent_number(api_name)),
        "encryption_rules": F.when(
            encryption_enabled, setting("field.encryption.rules")
        ),
    }
    settings = settings.join(latest_revisions, list(REVISION_KEY), "left_semi")
    return (
        group_by_revision(settings, keys)
        .join(
            validate_api_settings(settings).filter(F.size("faults") == 0),
            list(REVISION_KEY),
        )
        .withColumn("number", F.substring("api_name", 4, 2).cast("int"))
        .select(
            *(
                columns[f.name].try_cast(f.dataType).alias(f.name)
                for f in StructType.fromDDL(CONFIGS.schema)
            )
        )
    )


def _setting_or_default(key: Column | str, default: int | str | None) -> Column:
    """Return a setting, or `default` if it is missing or an integer setting fails to parse."""
    value = to_integer(setting(key)) if isinstance(default, int) else setting(key)
    return F.coalesce(value, F.lit(default))


def _parent_number(child_name: Column) -> Column:
    parent_name = F.try_element_at(
        F.map_from_entries(parse_chaining_pairs()), child_name
    )
    return F.substring(parent_name, 4, 2).try_cast("int")


def _api_id(api_number: Column) -> Column:
    return F.col("connector_id") * _IDS_PER_CONNECTOR + api_number
