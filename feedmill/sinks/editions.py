"""Config versioning for tables whose rows are superseded when their API's settings change.

Each row carries a config version in `edition`, a hash of the settings that produced it. A change
creates a new version for that API only. Existing files are never modified: the `settings` table
tracks the current versions, and readers filter out all others. A version is never reused, even if
the settings are reverted, so superseded rows may be expired.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.session import alongside
from feedmill.sinks.tables import (
    SnapshotTable,
    append_new,
    exists,
    list_folder,
    read_files,
    write_text_if_absent,
)

# `settings` and `edition` are null for an API that is not configured.
_SETTINGS_SCHEMA = (
    "api_id BIGINT, settings STRING, edition BIGINT, previous_edition BIGINT"
)
_IN_EFFECT = "_IN_EFFECT"


def read_current(
    spark: SparkSession, output_dir: str, table: str, schema: str | None = None
) -> DataFrame:
    """Read an output table, filtered to the config versions of the last completed run."""
    settings = _read_active_settings(SnapshotTable(spark, f"{output_dir}/settings"))
    if settings is None:
        raise FileNotFoundError(f"No run has finished in {output_dir}.")
    return _filter_by_version(
        read_files(spark, f"{output_dir}/{table}", schema), settings
    ).drop("edition")


class ConfigVersions:
    """Per-API config versions for one run, based on the config `columns` that affect its output.

    The `configs` attribute adds an `edition` column. `is_first` is true if the output directory has
    no tables yet, and `is_changing` if any API's rows are being superseded. `version` is the number
    of config changes so far.
    """

    def __init__(self, configs: DataFrame, output_dir: str, columns: Sequence[str]):
        self.spark = configs.sparkSession
        self.folder = output_dir
        self._snapshots = SnapshotTable(self.spark, f"{output_dir}/settings")
        settings_json = F.to_json(F.struct(*columns))
        stored = self._snapshots.latest(_SETTINGS_SCHEMA)
        self.is_first = all(
            path.startswith(f"{output_dir}/_")
            for path in list_folder(self.spark, output_dir)
        )
        if self.is_first:
            self.configs = configs.withColumn(
                "edition", F.xxhash64(settings_json, F.lit(0))
            )
            self._table = self.configs.select(
                "api_id",
                settings_json.alias("settings"),
                "edition",
                F.expr("edition AS previous_edition"),
            )
            self.version, self.is_changing = 0, False
            return

        # Persist new versions before any row uses them, so a failed run leaves no orphaned rows.
        self._table = self._revised(
            configs.withColumn("settings", settings_json), stored
        )
        self.configs = configs.join(self._table.select("api_id", "edition"), "api_id")
        self.version = self._snapshots.next_version() - 1
        self.is_changing = not (
            exists(self.spark, self._marker()) or self.changed_apis().isEmpty()
        )

    def changed_apis(self) -> DataFrame:
        """Return `api_id`, `edition` and `previous_edition` for the APIs in the latest change."""
        return self._table.filter("NOT edition <=> previous_edition").drop("settings")

    def current(self, df: DataFrame) -> DataFrame:
        """Filter out stored rows whose config version has been superseded."""
        return df if self.is_first else _filter_by_version(df, self._table)

    def append(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        within: Column | None = None,
    ) -> DataFrame:
        """Run `append_new` under the current config versions; return the table's current rows."""
        if "edition" not in df.columns:
            versioned = df.join(
                self._table.select("api_id", "edition"), "api_id", "left"
            )
            df = versioned.select(*df.columns, "edition")
        path = f"{self.folder}/{table}"
        return self.current(
            append_new(df, path, [*keys, "edition"], partition_by, within=within)
        )

    @contextmanager
    def taking_effect(self) -> Iterator[None]:
        """Wrap table writes, atomically switching readers to the new config versions on success."""
        with alongside(
            self.spark, lambda: self._snapshots.publish(self._table, self.version)
        ):
            yield
        write_text_if_absent(self.spark, self._marker(), "")

    def _marker(self) -> str:
        return f"{self._snapshots.folder(self.version)}/{_IN_EFFECT}"

    def _revised(self, configs: DataFrame, stored: DataFrame | None) -> DataFrame:
        """Return the stored settings if unchanged, otherwise publish and return a new snapshot."""
        empty = self.spark.read.schema(_SETTINGS_SCHEMA).parquet()
        existing = (stored or empty).select(
            "api_id", F.col("settings").alias("noted"), "edition"
        )
        joined = configs.select("api_id", "settings").join(existing, "api_id", "full")
        is_unchanged = F.col("settings").eqNullSafe(F.col("noted"))
        if stored is not None and joined.filter(~is_unchanged).isEmpty():
            return stored
        digest = F.xxhash64("settings", F.lit(self._snapshots.next_version()))
        config_version = F.when(is_unchanged, F.col("edition")).when(
            F.isnotnull("settings"), digest
        )
        updated = joined.select("api_id", "settings", config_version.alias("edition"))
        active = _read_active_settings(self._snapshots) or updated
        previous = active.select("api_id", F.col("edition").alias("previous_edition"))
        return self._snapshots.publish(updated.join(previous, "api_id", "left"))


def _read_active_settings(snapshots: SnapshotTable) -> DataFrame | None:
    for snapshot_dir in snapshots.complete():
        if exists(snapshots.spark, f"{snapshot_dir}/{_IN_EFFECT}"):
            return read_files(snapshots.spark, snapshot_dir, _SETTINGS_SCHEMA)
    return None


def _filter_by_version(df: DataFrame, settings: DataFrame) -> DataFrame:
    versions = settings.select("api_id", F.col("edition").alias("_wanted"))
    return (
        df.join(versions, "api_id", "left")
        .filter("edition <=> _wanted")
        .select(*df.columns)
    )
