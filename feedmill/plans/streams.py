"""Streaming jobs. Each processes all available input and returns the contents of its sinks.

A directory table is read in place, oldest files first. Each micro-batch reads at most `max_bytes`,
unless a single file is larger; the default limit yields at least `batches` micro-batches and at
most 256 MB per core. A single-file table cannot be read incrementally, so it is copied into the
equivalent number of time-ordered increments. In both cases the query is stopped and restarted
partway through, so all state must be recovered from its checkpoint. With `batches=0`, nothing is
copied and the query runs without a restart.

A later run processes newly arrived data, including duplicates and late rows. It fails if settings
that affect the output have changed, because a stream cannot retract appended rows, or if a file in
an input directory was rewritten after being read. For a long-running stream, call the function in
`feedmill.streaming` with a trigger interval.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.keys import load_key_bytes, key_column
from feedmill.operators import transform
from feedmill.operators.chaining import FEED
from feedmill.operators.messages import MESSAGE_SETTINGS, decrypt_record_key
from feedmill.operators.protection import RULE_COLUMNS
from feedmill.session import materialize, resolve_output_dir, get_input_size_bytes
from feedmill.sinks.tables import (
    SnapshotTable,
    get_file_signature,
    pin,
    pin_settings_by_key,
)
from feedmill.sources.files import list_files, refuse_changes
from feedmill.sources.replay import DEFAULT_INCREMENTS, replay_increments
from feedmill.sources.rule_tables import load_rules
from feedmill.sources.tables import (
    COMMITS,
    CONFIGS,
    FIELD_MAPPINGS,
    FILTER_RULES,
    OPTIONS,
    RECORDS,
    REQUESTS,
    RESPONSES,
    Table,
)
from feedmill.streaming import records, requests, responses
from feedmill.streaming.batches import StreamRun

MAX_BYTES_PER_CORE = 256 << 20

# Name of the stored filter applied to each entity's streaming records.
STREAM_FILTERS = {"order": "paid", "reading": "mild", "lead": "open_lead"}

_QueryStarter = Callable[[DataFrame, StreamRun], StreamingQuery]


def stream_ingest_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    key: bytes | None = None,
    batches: int = DEFAULT_INCREMENTS,
    max_bytes: int | None = None,
) -> DataFrame:
    """Ingest a response stream across restarts, and return the records written to the topics."""
    configs = CONFIGS.read(spark, data_dir)
    replay = _StreamReplay(
        spark, data_dir, output_dir, batches, max_bytes, progress_dir=progress_dir
    )
    pin(spark, replay.run.output_dir, keys=load_key_bytes(key))
    replay.pin(configs.select(*RULE_COLUMNS, *MESSAGE_SETTINGS))
    replay.play(
        RESPONSES,
        "landed_at",
        lambda stream, run: responses.ingest(stream, configs, run, key),
    )
    written = replay.sink(
        "topics",
        "response_id BIGINT, record_seq INT, api_id BIGINT, topic STRING, requested_at TIMESTAMP,"
        " record_key STRING, value STRING, key_sealed BOOLEAN",
    )
    return written.withColumn(
        "record_key", decrypt_record_key(key_column(spark, key))
    ).drop("key_sealed")


def stream_paged_offsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_INCREMENTS,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream each cursor-paginated API's pages since its last commit, and return the offsets."""
    configs = CONFIGS.read(spark, data_dir)
    commits = COMMITS.read(spark, data_dir)
    replay = _StreamReplay(spark, data_dir, output_dir, batches, max_bytes)
    replay.pin(configs.select("api_id", "offset_mode", "next_page_pointer"))
    replay.play(
        RESPONSES,
        "landed_at",
        lambda stream, run: responses.track_cursors(stream, configs, commits, run),
    )
    last_response_id = F.col("response_id").alias("last_response_id")
    return replay.state("offsets").select(
        "api_id", "new_pages", last_response_id, "current_offset"
    )


def stream_dead_letter_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_INCREMENTS,
    max_bytes: int | None = None,
) -> DataFrame:
    """Route each streaming record exactly once to its topic or a dead-letter topic."""
    configs = CONFIGS.read(spark, data_dir)
    replay = _StreamReplay(spark, data_dir, output_dir, batches, max_bytes)
    replay.pin(configs.select("api_id", "topic", "connector_name"))
    replay.play(
        RECORDS,
        "emitted_at",
        lambda stream, run: records.split_dead_letters(stream, configs, run),
    )
    return replay.sink(
        "messages",
        "record_id BIGINT, sink STRING, destination STRING, error_category STRING, payload STRING",
    )


def stream_transform(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    filters: Mapping[str, str] = STREAM_FILTERS,
    batches: int = DEFAULT_INCREMENTS,
    max_bytes: int | None = None,
) -> DataFrame:
    """Map and filter a backlog of records in bounded micro-batches, and return counters per API.

    In `records`, accepted records are stored as nested JSON under `outcome=written`, and rejected
    ones are quarantined with their payload and reason under `outcome=rejected`. `filters` maps each
    entity to a stored filter name; an unknown filter matches no records.
    """
    rule_tables = FIELD_MAPPINGS.read(spark, data_dir), FILTER_RULES.read(
        spark, data_dir
    )
    replay = _StreamReplay(
        spark, data_dir, output_dir, batches, max_bytes, progress_dir=progress_dir
    )
    pin(
        spark, replay.run.output_dir, rules=(rules := load_rules(*rule_tables, filters))
    )
    replay.play(
        RECORDS, "emitted_at", lambda stream, run: records.transform(stream, rules, run)
    )
    schema = ", ".join(
        f"{name} BIGINT" for name in ("api_id", *transform.COUNTER_COLUMNS)
    )
    return transform.sum_validation_counters(replay.sink("counters", schema))


def stream_record_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_INCREMENTS,
    max_bytes: int | None = None,
    lateness_minutes: float = 0,
) -> DataFrame:
    """Deduplicate streaming records redelivered within an hour, and return the remaining ones."""
    replay = _StreamReplay(
        spark, data_dir, output_dir, batches, max_bytes, lateness_minutes
    )
    replay.play(RECORDS, "emitted_at", records.drop_redeliveries)
    return replay.sink(
        "kept",
        "record_id BIGINT, api_id BIGINT, record_key STRING, emitted_at TIMESTAMP",
    )


def stream_chain_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_INCREMENTS,
    max_bytes: int | None = None,
) -> DataFrame:
    """Buffer streaming child records until their parent arrives, and return the matched ones."""
    configs = CONFIGS.read(spark, data_dir)
    replay = _StreamReplay(spark, data_dir, output_dir, batches, max_bytes)
    replay.pin(configs.select("api_id", *FEED))
    replay.play(
        RECORDS,
        "emitted_at",
        lambda stream, run: records.release_children(stream, configs, run),
    )
    join_key_schema = (
        "parent_api_id BIGINT, chaining_pointer STRING, parent_value STRING"
    )
    parent_schema = f"{join_key_schema}, first_record STRUCT<emitted_at: TIMESTAMP, record_id: BIGINT>"
    matched_children = replay.sink(
        "released",
        f"record_id BIGINT, api_id BIGINT, emitted_at TIMESTAMP, {parent_schema}",
    )
    return records.with_first_parents(
        matched_children, replay.sink("older_parents", parent_schema)
    ).select("record_id", "api_id", "parent_value", "parent_record_id", "released_at")


def stream_throttle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_INCREMENTS,
    max_bytes: int | None = None,
    lateness_minutes: float = 0,
) -> DataFrame:
    """Apply all four rate limiters to a request stream, and return their allow/deny decisions."""
    configs = CONFIGS.read(spark, data_dir)
    replay = _StreamReplay(
        spark, data_dir, output_dir, batches, max_bytes, lateness_minutes
    )
    replay.pin(
        configs.select("api_id", "rate_per_second", "burst_size", "rate_window_ms")
    )
    replay.play(
        REQUESTS,
        "ts",
        lambda stream, run: requests.throttle(stream, configs, run),
        requests.THROTTLE_COLUMNS,
    )
    return replay.sink(
        "verdicts",
        "request_id BIGINT, api_id BIGINT, fixed_allowed BOOLEAN, sliding_allowed BOOLEAN,"
        " token_allowed BOOLEAN, leaky_allowed BOOLEAN",
    )


def stream_breaker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_INCREMENTS,
    max_bytes: int | None = None,
    own_breakers: bool = False,
    lateness_minutes: float = 0,
) -> DataFrame:
    """Track each API's circuit breaker over a request stream, and return the final states.

    If `own_breakers` is set, each breaker uses its API's options instead of the global defaults.
    """
    options = OPTIONS.read(spark, data_dir) if own_breakers else None
    replay = _StreamReplay(
        spark, data_dir, output_dir, batches, max_bytes, lateness_minutes
    )
    pin(spark, replay.run.output_dir, own_breakers=own_breakers)
    if own_breakers:
        replay.pin(options.select("api_id", "breaker_threshold", "breaker_recovery_ms"))
    start_query = partial(requests.track_breakers, options=options)
    replay.play(REQUESTS, "ts", start_query, requests.BREAKER_COLUMNS)
    return replay.state("breakers").select(
        "api_id",
        "breaker_state",
        "times_opened",
        "blocked_requests",
        F.col("opened_at").alias("last_opened_at"),
    )


def stream_alert_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_INCREMENTS,
    max_bytes: int | None = None,
    lateness_minutes: float = 0,
) -> DataFrame:
    """Raise alerts from a request stream, at most one per API and type every 15 minutes."""
    replay = _StreamReplay(
        spark, data_dir, output_dir, batches, max_bytes, lateness_minutes
    )
    replay.play(REQUESTS, "ts", requests.raise_alerts, requests.ALERT_COLUMNS)
    schema = "request_id BIGINT, alert_type STRING, api_id BIGINT, ts TIMESTAMP, severity STRING"
    return replay.sink("alerts", schema).withColumnRenamed("ts", "raised_at")


def stream_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_INCREMENTS,
    max_bytes: int | None = None,
) -> DataFrame:
    """Aggregate a request stream per API in five-minute windows, counting late rows separately."""
    replay = _StreamReplay(spark, data_dir, output_dir, batches, max_bytes)
    replay.play(REQUESTS, "logged_at", requests.measure, requests.METRIC_COLUMNS)
    return requests.get_window_totals(
        spark.read.parquet(f"{replay.run.output_dir}/metrics")
    )


class _StreamReplay:
    """Manages a streaming job's output and checkpoint directories and replays its input."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        batches: int,
        max_bytes: int | None,
        lateness_minutes: float = 0,
        progress_dir: str | None = None,
    ):
        output_path = resolve_output_dir(spark, output_dir)
        lateness = timedelta(minutes=lateness_minutes)
        self.spark, self.data_dir = spark, data_dir
        self.batches, self.max_bytes = batches, max_bytes
        self.run = StreamRun(
            output_path, progress_dir or f"{output_path}/progress", lateness=lateness
        )

    def pin(self, settings: DataFrame) -> None:
        """Fail if any API's settings differ from those used in an earlier run of the stream."""
        pin_settings_by_key(settings, self.run.output_dir, "api_id")()

    def play(
        self,
        table: Table,
        order_by: str,
        start_query: _QueryStarter,
        columns: Sequence[str] = ("*",),
    ) -> None:
        """Stream the table to completion, splitting a single file into increments by `order_by`."""
        df = table.read(self.spark, self.data_dir).select(*columns)
        size_bytes = max(get_input_size_bytes(df), 1)
        num_cores = self.spark.sparkContext.defaultParallelism
        max_batch_bytes = self.max_bytes or min(
            -(-size_bytes // max(self.batches, 1)), num_cores * MAX_BYTES_PER_CORE
        )
        if self.batches and (
            file_signature := get_file_signature(self.spark, table.path(self.data_dir))
        ):
            staging_dir = f"{self.run.progress_dir}/inbox"
            num_increments = max(self.batches, -(-size_bytes // max_batch_bytes))
            for _ in replay_increments(
                df, file_signature, order_by, staging_dir, num_increments
            ):
                stream = table.stream(self.spark, staging_dir, self.max_bytes)
                start_query(stream, self.run).awaitTermination()
        else:
            self._drain(table, max_batch_bytes, start_query)

    def _drain(self, table: Table, max_bytes: int, start_query: _QueryStarter) -> None:
        files = materialize(list_files(self.spark, table.path(self.data_dir)))
        file_manifest = SnapshotTable(self.spark, f"{self.run.output_dir}/files")
        if processed_files := file_manifest.latest(files.schema):
            refuse_changes(files, processed_files)
        elif files.isEmpty():
            raise FileNotFoundError(
                f"No file has landed in {table.path(self.data_dir)} yet."
            )
        stream = table.follow(self.spark, self.data_dir, max_bytes)
        initial_run = replace(self.run, max_batches=1 if self.batches else None)
        if not StreamRun.finish(start_query(stream, initial_run)):
            start_query(stream, self.run).awaitTermination()
        file_manifest.publish(files)

    def sink(self, name: str, schema: str) -> DataFrame:
        """Read the columns in `schema` from a sink, across all micro-batches."""
        return self.run.sink(self.spark, name, schema)

    def state(self, name: str) -> DataFrame:
        """Read a state table as of the latest micro-batch."""
        return SnapshotTable(self.spark, f"{self.run.output_dir}/{name}").latest()
