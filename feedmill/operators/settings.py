"""Validate and compare the submitted settings of a fleet of connectors.

A revision is a full snapshot of `(setting_key, setting_value)` rows. Nulls are treated as missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.arrays import as_struct
from feedmill.functions.paths import is_malformed_pointer
from feedmill.functions.text import (
    contains_any,
    is_blank,
    masked,
    matches_whole,
    to_integer,
)
from feedmill.operators.quality import QualityCheck, violated_codes, violations
from feedmill.operators.skew import HotKeys, join_aggregate
from feedmill.operators.timeline import PreviousValue, Timeline

REVISION_KEY = ("connector_id", "revision")

# Valid URL format, allowed values and limits for numeric settings.
URL_PATTERN = r"https?://[-a-zA-Z0-9+&@#/%?=~_|!:,.;]*[-a-zA-Z0-9+&@#/%=~_|]"
PAGINATION_TYPES = ("offset", "cursor", "page", "link_header", "custom")
VALIDATION_LEVELS = ("STRICT", "RELAXED", "DISABLED")
LIMITER_ALGORITHMS = ("TOKEN_BUCKET", "SLIDING_WINDOW", "FIXED_WINDOW", "LEAKY_BUCKET")
MAX_APIS = 15
MAX_TIMEOUT_MS = 86_400_000
RECOMMENDED_MAX_TASKS = 16
RECOMMENDED_MIN_POLL_MS = 1000
RECOMMENDED_MAX_RATE = 10_000
RECOMMENDED_MAX_CACHE_SIZE = 10_000

# Key substrings that identify numeric or secret settings, and the syntax of secret references.
NUMERIC_KEYWORDS = ("timeout", "interval", "max", "port")
SECRET_KEYWORDS = ("password", "secret", "token", "key", "credential")
SECRET_REFERENCE_PATTERN = r"\A\$\{(?:env|file|vault):"

BASE_URL = "http.api.base.url"
AUTH_TYPE_KEY = "http.auth.type"
POLL_INTERVAL_KEY = "http.source.poll.interval.ms"
TIMEOUT_KEYS = (
    "http.client.connection.timeout.ms",
    "http.client.read.timeout.ms",
    POLL_INTERVAL_KEY,
)
OAUTH2_SETTINGS = (
    "http.auth.oauth2.client.id",
    "http.auth.oauth2.client.secret",
    "http.auth.oauth2.token.url",
)


def find_value_violations(settings: DataFrame) -> DataFrame:
    """Return violations for individual setting values, using rules inferred from their keys."""
    key = F.col("setting_key")
    value = F.col("setting_value")
    int_value = to_integer(value)
    is_unusual_rate = (key == "rate.limit.requests.per.second") & ~int_value.between(
        1, RECOMMENDED_MAX_RATE
    )
    is_oversized_cache = (key == "cache.response.max.size") & (
        int_value > RECOMMENDED_MAX_CACHE_SIZE
    )
    checks = [
        QualityCheck("URL", key.contains("url") & ~matches_whole(value, URL_PATTERN)),
        QualityCheck(
            "NUMBER", contains_any(key, NUMERIC_KEYWORDS) & F.isnull(int_value)
        ),
        QualityCheck("SWITCH", key.contains("enabled") & ~value.isin("true", "false")),
        QualityCheck(
            "POINTER", key.endswith("json.pointer") & is_malformed_pointer(value)
        ),
        QualityCheck(
            "CHOICE", (key == "pagination.type") & ~value.isin(*PAGINATION_TYPES)
        ),
        QualityCheck("UNUSUAL", is_unusual_rate | is_oversized_cache, "WARNING"),
    ]
    return violations(
        settings.filter(F.isnotnull(value)), checks, [*REVISION_KEY, "setting_key"]
    )


def find_dependency_violations(settings: DataFrame) -> DataFrame:
    """Return blank, missing or invalid settings that another setting in the revision requires."""

    def is_enabled(key: str) -> Column:
        return setting(key) == "true"

    def check_not_blank(key: str, condition: Column) -> tuple[str, Column]:
        return key, condition & is_blank(setting(key))

    def check_allowed_values(
        key: str, allowed_values: tuple[str, ...], condition: Column
    ) -> tuple[str, Column]:
        return key, condition & ~setting(key).isin(*allowed_values)

    has_keystore = is_enabled("ssl.enabled") & ~is_blank(
        setting("ssl.keystore.location")
    )
    is_cursor_param_missing = (setting("pagination.type") == "cursor") & F.isnull(
        setting("pagination.cursor.param")
    )
    checks_by_code = {
        "OAUTH2_CONFIG_ERROR": [
            check_not_blank(key, setting(AUTH_TYPE_KEY) == "oauth2")
            for key in OAUTH2_SETTINGS
        ],
        "SSL_CONFIG_ERROR": [
            check_allowed_values(
                "ssl.validation.level", VALIDATION_LEVELS, is_enabled("ssl.enabled")
            ),
            check_not_blank("ssl.keystore.password", has_keystore),
            check_not_blank(
                "ssl.certificate.pins", is_enabled("ssl.certificate.pinning.enabled")
            ),
        ],
        "PAGINATION_CONFIG_ERROR": [
            ("pagination.cursor.param", is_cursor_param_missing)
        ],
        "RATE_LIMIT_CONFIG_ERROR": [
            check_allowed_values(
                "rate.limit.algorithm",
                LIMITER_ALGORITHMS,
                is_enabled("rate.limit.enabled"),
            )
        ],
    }
    check_results = F.array(
        *(
            F.when(
                is_violated, as_struct({"setting_key": F.lit(key), "code": F.lit(code)})
            )
            for code, checks in checks_by_code.items()
            for key, is_violated in checks
        )
    )
    controlling_keys = (
        AUTH_TYPE_KEY,
        "pagination.type",
        "rate.limit.enabled",
        "ssl.enabled",
        "ssl.keystore.location",
        "ssl.certificate.pinning.enabled",
    )
    keys = [
        *controlling_keys,
        *(key for checks in checks_by_code.values() for key, _ in checks),
    ]
    return group_by_revision(settings, keys).select(
        *REVISION_KEY, F.inline(F.array_compact(check_results))
    )


def validate_for_startup(settings: DataFrame) -> DataFrame:
    """Return each revision's `errors` and `warnings`, and whether its connector `can_start`."""

    def is_invalid_integer(text: Column, min_value: int, max_value: int) -> Column:
        return F.coalesce(
            ~to_integer(text).between(min_value, max_value), F.isnotnull(text)
        )

    api_count = F.coalesce(setting("apis.num"), F.lit("1"))
    is_invalid_count = is_invalid_integer(api_count, 1, MAX_APIS)

    def is_missing_for_any_api(suffix: str) -> Column:
        api_numbers = F.sequence(
            F.lit(1), F.when(~is_invalid_count, to_integer(api_count))
        )
        return F.exists(
            api_numbers,
            lambda n: is_blank(setting(F.format_string(f"api%d.{suffix}", n))),
        )

    max_tasks = setting("tasks.max")
    timeouts = F.array(*map(setting, TIMEOUT_KEYS))
    checks = [
        QualityCheck(
            "BASE_URL",
            ~matches_whole(F.coalesce(setting(BASE_URL), F.lit("")), URL_PATTERN),
        ),
        QualityCheck("API_COUNT", is_invalid_count),
        QualityCheck("API_PATH", is_missing_for_any_api("http.api.path")),
        QualityCheck("API_TOPIC", is_missing_for_any_api("topics")),
        QualityCheck("TASKS", F.isnotnull(max_tasks) & F.isnull(to_integer(max_tasks))),
        QualityCheck(
            "TIMEOUT",
            F.exists(
                timeouts, lambda text: is_invalid_integer(text, 0, MAX_TIMEOUT_MS)
            ),
        ),
        QualityCheck(
            "MANY_TASKS", to_integer(max_tasks) > RECOMMENDED_MAX_TASKS, "WARNING"
        ),
        QualityCheck(
            "SHORT_POLL",
            to_integer(setting(POLL_INTERVAL_KEY)) < RECOMMENDED_MIN_POLL_MS,
            "WARNING",
        ),
        QualityCheck("SSL_OFF", setting("ssl.enabled") == "false", "WARNING"),
        QualityCheck("NO_AUTH", setting(AUTH_TYPE_KEY) == "none", "WARNING"),
    ]
    per_api_keys = [
        f"api{n}.{suffix}"
        for n in range(1, MAX_APIS + 1)
        for suffix in ("http.api.path", "topics")
    ]
    keys = [
        BASE_URL,
        AUTH_TYPE_KEY,
        "apis.num",
        "tasks.max",
        "ssl.enabled",
        *TIMEOUT_KEYS,
        *per_api_keys,
    ]
    return (
        group_by_revision(settings, keys)
        .select(
            *REVISION_KEY,
            violated_codes(checks, "ERROR").alias("errors"),
            violated_codes(checks, "WARNING").alias("warnings"),
        )
        .withColumn("can_start", F.size("errors") == 0)
    )


def diff_revisions(settings: DataFrame) -> DataFrame:
    """Return the settings each revision adds, removes or modifies, flagging breaking changes."""
    revisions = settings.select(*REVISION_KEY).distinct()
    hot_keys = HotKeys.find(settings, ["connector_id"])
    revision_pairs = (
        Timeline.of(revisions, ["connector_id"], ["revision"], hot_keys)
        .running(previous_revision=PreviousValue(F.col("revision")))
        .rows.filter(F.isnotnull("previous_revision"))
    )
    non_null_settings = settings.filter(F.isnotnull("setting_value"))
    new_settings = non_null_settings.withColumnRenamed(
        "setting_value", "new_value"
    ).join(revision_pairs, list(REVISION_KEY))
    column_renames = {"setting_value": "old_value", "revision": "previous_revision"}
    old_settings = non_null_settings.withColumnsRenamed(column_renames).join(
        revision_pairs, ["connector_id", "previous_revision"]
    )

    key = F.col("setting_key")
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_type = (
        F.when(F.isnull(old_value), "ADDITION")
        .when(F.isnull(new_value), "REMOVAL")
        .otherwise("MODIFICATION")
    )
    weakens_tls = (
        key.startswith("ssl.") & (old_value == "true") & (new_value == "false")
    )
    is_breaking = (change_type == "MODIFICATION") & (
        key.isin(AUTH_TYPE_KEY, BASE_URL) | weakens_tls
    )
    join_keys = [*REVISION_KEY, "setting_key", "previous_revision"]
    return (
        old_settings.join(new_settings, join_keys, "full")
        .filter(~old_value.eqNullSafe(new_value))
        .select(
            *join_keys,
            change_type.alias("change_type"),
            old_value,
            new_value,
            is_breaking.alias("is_breaking"),
        )
    )


def find_plaintext_secrets(settings: DataFrame) -> DataFrame:
    """Return sensitive settings stored in plaintext instead of by reference, with values masked."""
    value = F.col("setting_value")
    is_plaintext_secret = contains_any(
        F.lower("setting_key"), SECRET_KEYWORDS
    ) & ~value.rlike(SECRET_REFERENCE_PATTERN)
    plaintext_secrets = settings.filter(is_plaintext_secret).withColumn(
        "masked_value", masked(value)
    )
    latest_revisions = settings.groupBy("connector_id").agg(
        F.max("revision").alias("latest")
    )
    return join_aggregate(plaintext_secrets, latest_revisions, ["connector_id"]).select(
        *REVISION_KEY,
        "setting_key",
        "masked_value",
        (F.col("revision") == F.col("latest")).alias("in_latest"),
    )


def group_by_revision(settings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the given settings into one `values` map per revision, for lookup with `setting`."""
    selected_entry = F.when(
        F.col("setting_key").isin(*keys), F.struct("setting_key", "setting_value")
    )
    return settings.groupBy(*REVISION_KEY).agg(
        F.map_from_entries(F.collect_set(selected_entry)).alias("values")
    )


def setting(key: Column | str) -> Column:
    """Look up a setting's value in a row returned by `group_by_revision`."""
    return F.try_element_at("values", F.lit(key))
