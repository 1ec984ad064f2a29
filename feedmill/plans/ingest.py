"""Ingestion jobs that turn raw responses into protected records, partitioned by topic.

Every job is idempotent and incremental: a rerun parses only new responses. `dates` restricts the
input to a start and end request date. If an API's settings change, its responses are reprocessed
and supersede its earlier rows; `sinks.editions.read_current` reads the tables without the
superseded rows. The encryption key comes from the `key` argument, falling back to the
`FEEDMILL_KEY` environment variable. A run fails if its key or encryption rules differ from those
used to write the output directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.text import is_blank, trimmed
from feedmill.functions.times import utc_date
from feedmill.keys import load_key_bytes, key_column
from feedmill.operators import (
    binary,
    chaining,
    corrections,
    failures,
    messages,
    offsets,
    paging,
    protection,
    redrive,
)
from feedmill.operators.extraction import (
    PAGE_ORDER,
    RECORD_IDENTITY,
    classify_responses,
    with_non_inlined_column,
    pages,
)
from feedmill.operators.messages import (
    MESSAGE_COLUMNS,
    split_receipts,
    to_messages,
    with_receipts,
)
from feedmill.session import materialize, resolve_output_dir
from feedmill.sinks.editions import ConfigVersions
from feedmill.sinks.tables import (
    append_new,
    pin,
    publish,
    read_files,
    write_text_if_absent,
)
from feedmill.sources.dumps import read_dumps
from feedmill.sources.intake import IncrementalLoad
from feedmill.sources.rule_tables import load_schemas
from feedmill.sources.tables import (
    COMMITS,
    CONFIGS,
    RECORD_SCHEMAS,
    RESPONSES,
    read_configs_with_options,
)


def ingest_to_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: bytes | None = None,
    dates: Sequence[str] | None = None,
) -> DataFrame:
    """Write records from non-OData APIs to their topics, each tagged with its offset.

    Responses that yield no records go to `quarantine` with a reason and do not fail the job.
    """
    run, key_col = _start(spark, data_dir, output_dir, key, dates)
    is_non_odata = ~F.col("offset_mode").eqNullSafe("ODATA_PAGINATION")
    responses = with_receipts(
        _classify_run_responses(run, run.configs, "left").filter(is_non_odata), key_col
    )
    columns = [
        name for name in MESSAGE_COLUMNS if name not in ("record_key", "key_sealed")
    ]
    records, receipts = split_receipts(to_messages(responses, key_col), *columns)
    with run.settling(receipts):
        written = run.append("topics", records, RECORD_IDENTITY, ["topic"])
    return written.select(
        *RECORD_IDENTITY, "api_id", "topic", "source_url", "source_offset", "value"
    )


def replay_changed_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: bytes | None = None,
    configs: DataFrame | None = None,
) -> DataFrame:
    """Ingest all APIs and emit corrections for those whose topic or pointer has changed.

    Only changed APIs are reprocessed. Their added, replaced and withdrawn messages are written to
    `corrections`, partitioned by config version, for consumers that already read the old messages.
    Returns each message's change type for the latest config change. An API with a blank topic
    produces no messages. `configs` overrides the API table, to test or roll back settings.
    """
    run, key_col = _start(spark, data_dir, output_dir, key, None, configs=configs)
    messages_df = to_messages(
        with_receipts(_classify_run_responses(run, run.configs, "left"), key_col),
        key_col,
    )
    records, receipts = split_receipts(
        messages_df, *MESSAGE_COLUMNS, corrections.fingerprint(key_col)
    )
    records = records.filter(~is_blank(F.col("topic")))
    config_versions = run.editions
    with run.settling(receipts):
        current_records = run.append("topics", records, RECORD_IDENTITY, ["topic"])
        stored_records = read_files(spark, f"{run.out}/topics", records.schema)
        pending_corrections = corrections.compute_corrections(
            stored_records, config_versions.changed_apis()
        )
        written_corrections = append_new(
            (
                pending_corrections
                if config_versions.is_changing
                else pending_corrections.limit(0)
            ),
            f"{run.out}/corrections/change={config_versions.version}",
            RECORD_IDENTITY,
        )
    return corrections.with_change_types(current_records, written_corrections).select(
        *RECORD_IDENTITY,
        "api_id",
        "change_type",
        "topic",
        F.col("source_offset").alias("record_offset"),
        messages.decrypt_record_key(key_col),
    )


def odata_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: bytes | None = None,
    dates: Sequence[str] | None = None,
) -> DataFrame:
    """Write records from OData APIs to their topics, tagged with their page's next or delta link.

    Then upsert each API's latest link and its type into `offsets`, even if that page was empty.
    """
    run, key_col = _start(
        spark, data_dir, output_dir, key, dates, *messages.LINK_SETTINGS
    )
    responses_with_links = paging.with_odata_links(
        _classify_run_responses(run, paging.filter_odata_apis(run.configs))
    )
    offset = F.col("page_offset")
    messages_df = to_messages(
        with_receipts(responses_with_links, key_col, "page_offset", "link_type"),
        key_col,
        offset,
    )
    records, receipts = split_receipts(messages_df, *MESSAGE_COLUMNS)
    offset_updates = receipts.filter(F.col("reason").isin("DATA", "NO_DATA")).select(
        "api_id", *PAGE_ORDER, offset.alias("offset_value"), "link_type", "edition"
    )
    with run.settling(receipts):
        written = run.append("topics", records, RECORD_IDENTITY, ["topic"])
        run.upsert("offsets", offset_updates, PAGE_ORDER)
    return written.select(
        *RECORD_IDENTITY,
        "api_id",
        "topic",
        messages.decrypt_record_key(key_col),
        "source_offset",
        "value",
    )


def snapshot_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: bytes | None = None,
    dates: Sequence[str] | None = None,
) -> DataFrame:
    """Load only the records past the committed offset from APIs that return full snapshots.

    Each API's latest offset is upserted into `offsets` only after the records are written.
    """
    run, key_col = _start(spark, data_dir, output_dir, key, dates, "initial_offset")
    apis = run.configs.filter(F.col("offset_mode") == "SNAPSHOT_PAGINATION")
    apis_with_offsets = offsets.with_latest_commit(
        apis, COMMITS.read(spark, data_dir)
    ).withColumn("stored_offset", F.coalesce("offset_value", "initial_offset"))
    offset = F.col("source_offset")
    is_new = offsets.is_beyond(offset, F.col("stored_offset"))
    df = messages.extract_keyed_records(
        with_receipts(_classify_run_responses(run, apis_with_offsets), key_col)
    )
    df = with_non_inlined_column(df, "source_offset", trimmed(offset))
    df = messages.with_message_values(
        df.filter(is_new | messages.carries_receipt()), key_col
    )
    records, receipts = split_receipts(df, *MESSAGE_COLUMNS, "stored_offset")
    records = records.filter(is_new)
    order_columns = [*PAGE_ORDER, "record_seq"]
    offset_updates = records.filter(offset != "").select(
        "api_id", *order_columns, offset.alias("offset_value"), "edition"
    )
    with run.settling(receipts):
        written = run.append("topics", records, RECORD_IDENTITY, ["topic"])
        run.upsert("offsets", offset_updates, order_columns)
    return written.select(
        *RECORD_IDENTITY, "api_id", offset.alias("record_offset"), "stored_offset"
    )


def binary_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: bytes | None = None,
    dates: Sequence[str] | None = None,
) -> DataFrame:
    """Serialize and write the declared record fields of APIs configured for Avro or Protobuf.

    Each message references a schema file in `schemas`. Records that are not objects or whose entity
    declares no fields go to `stray_records`; invalid responses go to `quarantine`.
    """
    configs = read_configs_with_options(spark, data_dir)
    declared_schemas = RECORD_SCHEMAS.read(spark, data_dir)
    settings = ("entity", "output_format", *messages.LINK_SETTINGS)
    run, key_col = _start(
        spark, data_dir, output_dir, key, dates, *settings, configs=configs
    )
    pin(spark, run.out, schemas=load_schemas(declared_schemas))
    apis = materialize(
        binary.with_message_fields(
            messages.with_message_settings(run.configs), declared_schemas
        )
    )
    for file_name, schema_text in binary.collect_schema_files(apis).items():
        write_text_if_absent(spark, f"{run.out}/schemas/{file_name}", schema_text)

    classified = classify_responses(run.responses(), apis, busy=run.busy_apis())
    responses_with_links = paging.with_odata_links(classified)
    messages_df = binary.encode_messages(
        to_messages(with_receipts(responses_with_links, key_col), key_col)
    )
    records, receipts = split_receipts(
        messages_df, *messages_df.drop("receipt", "edition").columns
    )
    metadata_columns = (*RECORD_IDENTITY, "api_id", "requested_at")
    is_invalid = F.isnotnull("reason")

    def write_invalid_records() -> None:
        invalid_records = records.filter(is_invalid).select(
            *metadata_columns, "reason", "record_json"
        )
        run.append("stray_records", invalid_records, RECORD_IDENTITY)

    with run.settling(receipts, write_invalid_records):
        valid_records = records.filter(~is_invalid).drop("reason", "record_json")
        written = run.append(
            "topics", valid_records, RECORD_IDENTITY, ["topic", "output_format"]
        )
    stable_value = F.when(~F.col("has_rules"), F.col("value")).alias("stable_value")
    return written.select(
        *RECORD_IDENTITY,
        "api_id",
        "topic",
        "output_format",
        "record_offset",
        "value",
        stable_value,
    )


def chained_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: bytes | None = None,
    dates: Sequence[str] | None = None,
) -> DataFrame:
    """Write parent and child records to their topics, and return the children with their parents.

    A child page stays in `held_pages` and is retried on each run until its parent value appears in
    `parent_values`. `broken_chains` lists APIs with unknown parents or circular dependencies. A
    child's earliest parent page is resolved at read time, because an earlier page may still arrive
    late.
    """
    configs = materialize(chaining.with_chain_settings(CONFIGS.read(spark, data_dir)))
    run, key_col = _start(
        spark,
        data_dir,
        output_dir,
        key,
        dates,
        *chaining.CHAIN_SETTINGS,
        configs=configs,
    )
    responses, apis = run.responses(), messages.with_message_settings(
        chaining.chained_apis(run.configs)
    )
    parent_values = chaining.values_in_pages(responses, configs)
    parent_values = run.editions.append(
        "parent_values",
        parent_values.withColumn("api_id", F.col("parent_api_id")),
        parent_values.columns,
    )
    responses = chaining.with_parent_page(responses, apis, parent_values)
    has_parent_page = F.isnotnull("parent_response_id")
    is_ready = F.isnull("parent_api_id") | has_parent_page

    def report_broken_chains() -> None:
        broken_chains = chaining.dependencies(run.configs).filter(
            F.col("verdict") != "OK"
        )
        publish(broken_chains, f"{run.out}/broken_chains")

    def write_pending_pages() -> None:
        pending_pages = protection.seal_whole(
            pages(responses.filter(~is_ready), apis), "body", key_col
        )
        publish(
            pending_pages.select(
                "api_id", *PAGE_ORDER, "parent_api_id", "parent_value", "body", "sealed"
            ),
            f"{run.out}/held_pages",
        )

    classified = classify_responses(
        responses.filter(is_ready), apis, busy=run.busy_apis()
    )
    classified = with_receipts(classified, key_col)
    records, receipts = split_receipts(
        to_messages(classified, key_col),
        *MESSAGE_COLUMNS,
        "parent_api_id",
        "parent_value",
    )
    with run.settling(receipts, report_broken_chains, write_pending_pages):
        written = run.append("topics", records, RECORD_IDENTITY, ["topic"])
    children = chaining.with_parent_page(
        written.drop("parent_api_id"), configs, parent_values
    )
    parent_columns = ("parent_api_id", "parent_value", "parent_response_id")
    return children.filter(has_parent_page).select(
        *RECORD_IDENTITY,
        "api_id",
        "topic",
        messages.decrypt_record_key(key_col),
        *parent_columns,
    )


def checked_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: bytes | None = None,
    dates: Sequence[str] | None = None,
) -> DataFrame:
    """Extract, validate, deduplicate, encrypt and route records, and return counts per API.

    `examined` is an audit table of each record's validation result. The job fails if its other
    output tables do not reconcile with it.
    """
    settings = ("entity", "schema_enforce", "connector_name", "task_no")
    run, key_col = _start(spark, data_dir, output_dir, key, dates, *settings)
    schemas = load_schemas(RECORD_SCHEMAS.read(spark, data_dir))
    output_path = run.out
    pin(spark, output_path, schemas=schemas)
    classified = with_receipts(_classify_run_responses(run, run.configs), key_col)
    validated, receipts = messages.validate_messages(classified, schemas, key_col)
    failed_responses = run.responses().join(
        receipts.filter("rejected"), "response_id", "left_semi"
    )
    dead_letters = failures.build_protected_dead_letters(
        failed_responses, validated, run.configs, key_col
    )
    validation_results = validated.select(
        *RECORD_IDENTITY, "requested_at", *messages.DELIVERY_KEY, "rejected"
    )

    with run.settling(receipts, quarantine=False):
        deduplicated = messages.deduplicate_deliveries(validated)
        delivered = run.editions.append(
            "topics", deduplicated, messages.DELIVERY_KEY, ["topic"]
        )
        dead_letters = run.editions.append(
            "dead_letters", dead_letters, RECORD_IDENTITY
        )
        audit_records = run.append("examined", validation_results, RECORD_IDENTITY)

    counts = publish(
        messages.reconcile(audit_records, delivered, dead_letters, run.configs),
        f"{output_path}/counts",
    )
    if mismatch := counts.filter(~F.col("reconciled")).first():
        raise RuntimeError(
            f"The written tables differ from the counts: {mismatch.asDict()}"
        )
    return counts.drop("reconciled")


def multi_api_error_policy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each task's API responses into one sequence where a failure is skipped or halts it.

    Returns delivery status counts per API. A late-arriving failure changes the status of subsequent
    responses, so `delivered` and `errors` are published as snapshots.
    """
    output_path = resolve_output_dir(spark, output_dir)
    responses = RESPONSES.read(spark, data_dir).drop(
        "request_headers", "response_headers"
    )
    task_halts = materialize(
        failures.find_task_halts(responses, CONFIGS.read(spark, data_dir))
    )
    responses_with_status = failures.with_delivery_status(responses, task_halts)
    status = F.col("fate")
    publish(
        responses_with_status.filter(status == "delivered"), f"{output_path}/delivered"
    )
    publish(
        responses_with_status.filter(status.isin("ignored", "fatal")),
        f"{output_path}/errors",
    )
    return failures.count_delivery_statuses(responses_with_status, task_halts)


def dead_letter_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key_strategy: str = failures.DEFAULT_KEY_STRATEGY,
) -> DataFrame:
    """Write every failed or malformed response to `dead_letters`, with its error context."""
    settings = ("topic", "connector_name", "task_no")
    config_versions = ConfigVersions(
        CONFIGS.read(spark, data_dir), resolve_output_dir(spark, output_dir), settings
    )
    failed_responses = failures.get_failed_responses(
        RESPONSES.read(spark, data_dir), config_versions.configs
    )
    dead_letters = failures.dead_letters(failed_responses, key_strategy, "edition")
    pin(spark, config_versions.folder, key_strategy=key_strategy)
    with config_versions.taking_effect():
        written = config_versions.append("dead_letters", dead_letters, ["response_id"])
    return written.select(
        "response_id",
        "dlq_topic",
        "dlq_key",
        "original_topic",
        "error_category",
        "error_code",
        "error_message",
        "status_code",
        "api_endpoint",
        "response_payload",
        "timestamp_ms",
        "retry_count",
        "connector_name",
        "task_no",
    )


def dead_letter_redrive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve dead letters recovered by a later fetch, and plan retries for the rest.

    `requests` has one row per retryable request; `parked` has the dead letters that need manual
    review. Both are snapshots, so a later run drops entries that have since recovered.
    """
    output_path = resolve_output_dir(spark, output_dir)
    outcome = F.col("outcome")
    responses = RESPONSES.read(spark, data_dir)
    configs = CONFIGS.read(spark, data_dir)
    classified = publish(
        redrive.classify_dead_letters(responses, configs), f"{output_path}/outcomes"
    )
    retry_requests = classified.filter(outcome == "RETRY").select(
        *redrive.REQUEST_KEY, "response_id", "failures"
    )
    publish(retry_requests, f"{output_path}/requests")
    publish(
        classified.filter(outcome == "PARKED").drop("outcome", "recovered_by"),
        f"{output_path}/parked",
    )
    return classified.select(
        "response_id", "api_id", "outcome", "recovered_by", "failures"
    )


def land_dumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON Lines dumps in `data_dir` into a response table partitioned by date.

    The output directory can be used as input to the other jobs. Malformed lines are written to
    `unreadable_lines`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    responses, malformed_lines = read_dumps(spark, data_dir)
    append_new(
        malformed_lines.distinct(), f"{output_path}/unreadable_lines", ["file", "line"]
    )
    responses_with_date = responses.dropDuplicates(["response_id"]).withColumn(
        "request_date", utc_date(F.col("requested_at"))
    )
    return append_new(
        responses_with_date,
        f"{output_path}/{RESPONSES.name}.parquet",
        ["response_id"],
        ["request_date"],
    )


def _start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    key: bytes | None,
    dates: Sequence[str] | None,
    *more_settings: str,
    configs: DataFrame | None = None,
) -> tuple[IncrementalLoad, Column]:
    settings = (*messages.MESSAGE_SETTINGS, *more_settings)
    run = IncrementalLoad(
        spark, data_dir, output_dir, dates, settings, configs, load_key_bytes(key)
    )
    return run, key_column(spark, key)


def _classify_run_responses(
    run: IncrementalLoad, apis: DataFrame, how: str = "inner"
) -> DataFrame:
    settings = messages.with_message_settings(apis)
    return classify_responses(run.responses(), settings, how, run.busy_apis())
