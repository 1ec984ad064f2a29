"""Jobs for deduplication and change data capture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators import changes, messages
from feedmill.operators.extraction import RECORD_IDENTITY, classify_responses
from feedmill.operators.paging import filter_odata_apis
from feedmill.session import materialize, resolve_output_dir, repartition_small_input
from feedmill.sinks.deltas import MergeOnReadTable
from feedmill.sinks.tables import publish
from feedmill.sources.intake import IncrementalLoad
from feedmill.sources.replay import DEFAULT_INCREMENTS, split_into_increments
from feedmill.sources.tables import CONFIGS, RECORDS, RESPONSES


def record_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark records redelivered within an hour as duplicates, and publish the rest as `kept`.

    `kept` is a full snapshot, because late-arriving data can turn a kept record into a duplicate.
    """
    records = RECORDS.read(spark, data_dir)
    identities = materialize(
        changes.extract_record_identities(repartition_small_input(records))
    )
    marked = materialize(changes.mark_redeliveries(identities))
    first_deliveries = marked.filter(F.isnull("duplicate_of"))
    deduplicated = records.dropDuplicates(["record_id"]).join(
        first_deliveries, "record_id", "left_semi"
    )
    publish(deduplicated, f"{resolve_output_dir(spark, output_dir)}/kept")
    return marked.select("record_id", "api_id", "duplicate_of")


def snapshot_record_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each API's consecutive full snapshots to find added, removed and modified records."""
    return changes.diff_snapshots(
        RESPONSES.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def odata_delta_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Incrementally upsert OData pages, in arrival order, into the current-state table `entities`.

    Deletes are kept as tombstones marked `removed`, so a late-arriving page cannot restore a
    deleted entity. Records without an id go to `quarantine`. The table is a `MergeOnReadTable`, so
    an increment writes only changed entities and reads none. Later runs parse only new pages.
    """
    run = IncrementalLoad(
        spark, data_dir, output_dir, settings=["offset_mode", "data_pointer"]
    )
    classified = classify_responses(
        run.responses(), filter_odata_apis(run.configs), busy=run.busy_apis()
    )
    change_rows = changes.extract_entity_changes(
        messages.with_receipts(classified, None)
    )
    records, receipts = messages.split_receipts(
        change_rows, *change_rows.drop("receipt", "edition").columns
    )
    entities = MergeOnReadTable(spark, f"{run.out}/entities", changes.last_changes)
    with run.settling(receipts, quarantine=False):
        run.append(
            "quarantine", records.filter(F.isnull("record_key")), RECORD_IDENTITY
        )
        for increment in split_into_increments(
            records.filter(F.isnotnull("record_key")), "landed_at", batches
        ):
            entities.append(increment)
    return (
        run.editions.current(entities.read(records.schema))
        .filter(~F.col("removed"))
        .select(
            *changes.ENTITY_KEY,
            "name",
            "revenue",
            "response_id",
            F.col("requested_at").alias("changed_at"),
        )
    )
