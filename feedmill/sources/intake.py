"""Idempotent incremental ingestion: each response is processed once per API config version."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators.extraction import filter_by_ids, deduplicate_wide_rows
from feedmill.operators.messages import MESSAGE_SETTINGS, quarantined
from feedmill.operators.protection import RULE_COLUMNS
from feedmill.operators.skew import HotKeys
from feedmill.session import alongside, resolve_output_dir
from feedmill.sinks.editions import ConfigVersions
from feedmill.sinks.tables import exists, pin, pin_settings_by_key, read_files, upsert
from feedmill.sources.tables import CONFIGS, RESPONSES

_LEDGER_SCHEMA = (
    "response_id BIGINT, api_id BIGINT, requested_at TIMESTAMP, edition BIGINT"
)
_DAY_SECONDS = 86_400

# A single task takes a few seconds to convert this many responses into messages.
_HOT_API_MIN_RESPONSES = 10_000


class IncrementalLoad:
    """A single job run over the responses not yet ingested into its output directory.

    The `ledger` table tracks processed responses so that their bodies are not parsed again. It is
    written last, so a run that fails earlier is completed by the next. An entry is valid only for
    its API's config version: if any `settings` column changes, that API's responses are reprocessed
    and supersede its old rows, giving the same result as a full refresh. See `ConfigVersions`.

    `dates` is an inclusive range of UTC request dates, used to prune both the responses and the
    ledger. An API whose settings have changed is still reprocessed for all dates.

    If `key` is given, the run fails when the directory was written with a different encryption key
    or different encryption rules, because the files of superseded rows would remain readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        dates: Sequence[str] | None = None,
        settings: Sequence[str] = MESSAGE_SETTINGS,
        configs: DataFrame | None = None,
        key: bytes | None = None,
    ):
        self.spark = spark
        self.out = resolve_output_dir(spark, output_dir)
        configs = CONFIGS.read(spark, data_dir) if configs is None else configs
        self._period, self._side_writes = None, []
        if key is not None:
            pin(spark, self.out, keys=key)
            self._side_writes.append(
                pin_settings_by_key(configs.select(RULE_COLUMNS), self.out, "api_id")
            )
        self.editions = ConfigVersions(configs, self.out, settings)
        self.configs = self.editions.configs

        self._landed = responses = RESPONSES.read(spark, data_dir)
        self._seen = None
        if exists(spark, ledger_path := f"{self.out}/ledger"):
            self._seen = self.editions.current(
                read_files(spark, ledger_path, _LEDGER_SCHEMA)
            )
        if dates is not None:
            self._landed = responses.filter(_request_date_filter(responses, dates))
            if self.editions.is_changing:
                backfill_apis = self.editions.changed_apis().filter(
                    F.isnotnull("previous_edition")
                )
                out_of_range = responses.filter(~_request_date_filter(responses, dates))
                self._landed = self._landed.unionByName(
                    out_of_range.join(backfill_apis, "api_id", "left_semi")
                )
            elif self._seen is not None:
                self._seen = self._seen.filter(_request_date_filter(self._seen, dates))

    def responses(self) -> DataFrame:
        """Return the unprocessed responses, deduplicated by `response_id`."""
        df = self._landed
        if self._seen is not None:
            new_ids = df.select("response_id").join(
                self._seen, "response_id", "left_anti"
            )
            df = filter_by_ids(df, new_ids, "left_semi")
        return deduplicate_wide_rows(df, "response_id")

    def busy_apis(self) -> HotKeys:
        """Find hot keys: APIs with too many responses for a single task to process."""
        return HotKeys.find(self._landed, ["api_id"], at_most=_HOT_API_MIN_RESPONSES)

    @contextmanager
    def settling(
        self,
        outcomes: DataFrame,
        *side_writes: Callable[[], object],
        quarantine: bool = True,
    ) -> Iterator[None]:
        """Quarantine rejected responses during the block; on success, commit all to the ledger."""
        if not self.editions.is_first:
            micros = F.unix_micros("requested_at")
            bounds = outcomes.agg(F.min(micros), F.max(micros)).first()
            self._period = F.col("requested_at").between(
                *(F.timestamp_micros(F.lit(bound or 0)) for bound in bounds)
            )

        def write_quarantine() -> None:
            if quarantine:
                self.append("quarantine", quarantined(outcomes), ["response_id"])

        with self.editions.taking_effect():
            with alongside(
                self.spark, write_quarantine, *self._side_writes, *side_writes
            ):
                yield
            ledger_entries = outcomes.select(
                "response_id", "api_id", "requested_at", "edition"
            )
            self.append("ledger", ledger_entries, ["response_id"])

    def append(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append new rows to `table` and return its current rows.

        Call inside `settling`. `df` must have a `requested_at` column.
        """
        return self.editions.append(table, df, keys, partition_by, self._period)

    def upsert(self, table: str, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Upsert `df` into the current rows, keeping the latest per API. Call inside `settling`."""
        return upsert(
            df, f"{self.out}/{table}", ["api_id"], order_by, self.editions.current
        )


def _request_date_filter(df: DataFrame, dates: Sequence[str]) -> Column:
    start_date, end_date = (F.lit(date).cast("date") for date in dates)
    start_ts, end_ts = (
        F.timestamp_seconds(F.unix_date(day).cast("bigint") * _DAY_SECONDS)
        for day in (start_date, end_date + 1)
    )
    in_range = (F.col("requested_at") >= start_ts) & (F.col("requested_at") < end_ts)
    if "request_date" in df.columns:
        in_range &= F.col("request_date").between(start_date, end_date)
    return in_range
