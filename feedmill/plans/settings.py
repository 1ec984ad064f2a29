"""Jobs that audit the settings submitted for a fleet of connectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators import api_checks, onboarding, quality, settings
from feedmill.session import materialize, resolve_output_dir
from feedmill.sinks.tables import append_new, publish
from feedmill.sources.tables import EXTRA_SETTINGS, SETTINGS


def connector_start_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each revision for connector startup. Writes `accepted`, `refused` and `counts`."""
    output_path = resolve_output_dir(spark, output_dir)
    validated = materialize(
        settings.validate_for_startup(SETTINGS.read(spark, data_dir))
    )
    accepted = append_new(
        validated.filter("can_start"), f"{output_path}/accepted", settings.REVISION_KEY
    )
    rejected = append_new(
        validated.filter(~F.col("can_start")),
        f"{output_path}/refused",
        settings.REVISION_KEY,
    )
    revisions = accepted.union(rejected)
    codes_by_severity = F.create_map(
        F.lit("ERROR"), F.col("errors"), F.lit("WARNING"), F.col("warnings")
    )
    codes = revisions.select(F.explode(codes_by_severity).alias("severity", "codes"))
    publish(
        quality.count_violations_by(
            codes.withColumn("code", F.explode("codes")), "code", "severity"
        ),
        f"{output_path}/counts",
    )
    return revisions


def api_start_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the invalid settings that prevent each API from running, per revision.

    Publishes `refused`, with one row per invalid setting and its rejection reason.
    """
    apis = materialize(
        api_checks.validate_api_settings(_load_merged_settings(spark, data_dir))
    )
    key_columns = [*settings.REVISION_KEY, "api_name"]
    publish(
        apis.select(*key_columns, F.inline("faults")),
        f"{resolve_output_dir(spark, output_dir)}/refused",
    )
    is_valid = (F.size("faults") == 0).alias("api_valid")
    return apis.select(
        *key_columns, F.col("faults.setting_key").alias("bad_keys"), is_valid
    )


def apis_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the API table from each connector's latest revision that passes startup validation."""
    return onboarding.build_api_table(
        materialize(_load_merged_settings(spark, data_dir))
    )


def setting_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find settings that fail format, allowed-value or range checks. Writes totals to `counts`."""
    violations = settings.find_value_violations(SETTINGS.read(spark, data_dir))
    publish(
        quality.count_violations_by(violations, "code", "severity"),
        f"{resolve_output_dir(spark, output_dir)}/counts",
    )
    return violations


def cross_setting_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions where a setting depends on another that is missing or invalid."""
    return settings.find_dependency_violations(SETTINGS.read(spark, data_dir))


def settings_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each revision with its connector's previous one, and flag breaking changes."""
    return settings.diff_revisions(SETTINGS.read(spark, data_dir))


def plaintext_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag secrets stored in plaintext without exposing their values."""
    return settings.find_plaintext_secrets(SETTINGS.read(spark, data_dir))


def _load_merged_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (table.read(spark, data_dir) for table in (SETTINGS, EXTRA_SETTINGS))
    return api_checks.merge_settings(*tables)
