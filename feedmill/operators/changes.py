"""Change detection: redelivered records, snapshot diffs and the latest state of each entity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.arrays import name_value_struct, deduplicate_by_name
from feedmill.functions.json_values import Json, canonical
from feedmill.operators.extraction import (
    ID_PATH,
    PAGE_ORDER,
    estimate_record_count,
    explode_records,
    pages,
    parse_payloads,
    payload,
    record,
    whole_records,
)
from feedmill.operators.skew import HotKeys
from feedmill.operators.thinning import debounce
from feedmill.operators.timeline import PreviousValue, Timeline, get_latest_rows

REDELIVERY_WINDOW = timedelta(minutes=60)
RECORD_VERSION = ("api_id", "record_key", "version")
RECORD_ORDER = ("emitted_at", "record_id")
ENTITY_KEY = ("api_id", "record_key")


def extract_record_identities(records: DataFrame) -> DataFrame:
    """Extract `record_key` and `version` from each record's payload, then drop the payload.

    These are the payload's id and update time as text. A record without a key uses its
    `record_id` as the version, so it only matches duplicates of the same row.
    """
    document = payload()
    version = F.when(F.isnull("record_key"), F.col("record_id").cast("string"))
    return (
        parse_payloads(records)
        .withColumn("record_key", document["id"].text)
        .withColumn("version", version.otherwise(document["updated_at"].text))
        .select(*RECORD_VERSION, *RECORD_ORDER)
    )


def mark_redeliveries(
    identities: DataFrame, window: timedelta = REDELIVERY_WINDOW
) -> DataFrame:
    """Return the distinct rows of `extract_record_identities` with `duplicate_of` added.

    For a redelivery, `duplicate_of` is the id of the retained record that it duplicates.
    """
    retained_id = F.col("kept_id")
    return (
        debounce(identities, RECORD_VERSION, *RECORD_ORDER, window)
        .withColumn(
            "duplicate_of", F.when(retained_id != F.col("record_id"), retained_id)
        )
        .drop("kept_id")
    )


def diff_snapshots(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the records added, removed or modified between consecutive snapshot API pages.

    Only each record's key and digest are shuffled, as one array per page.
    """

    def build_digest_entry(item: Column) -> Column:
        value = Json(item["record"], item["record_source"])
        return name_value_struct(
            value.at(ID_PATH).text, F.unhex(F.sha2(canonical(value.source), 256))
        )

    def classify_change(_: Column, old: Column, new: Column) -> Column:
        addition = F.when(F.isnull(old), "ADDITION")
        return addition.when(F.isnull(new), "REMOVAL").when(old != new, "MODIFICATION")

    keyed_digests = F.filter(
        F.transform(whole_records(), build_digest_entry),
        lambda e: F.isnotnull(e["name"]),
    )
    hot_keys = HotKeys.find(responses, ["api_id"], weight=estimate_record_count())
    snapshot_configs = configs.filter(F.col("offset_mode") == "SNAPSHOT_PAGINATION")
    snapshots = pages(responses, snapshot_configs).select(
        "api_id",
        *PAGE_ORDER,
        F.coalesce(deduplicate_by_name(keyed_digests), F.array()).alias("digests"),
    )
    changes = F.map_zip_with(
        F.map_from_entries("previous.digests"),
        F.map_from_entries("digests"),
        classify_change,
    )
    return (
        Timeline.of(snapshots, ["api_id"], PAGE_ORDER, hot_keys)
        .running(previous=PreviousValue(F.struct("response_id", "digests")))
        .rows.select("*", F.explode(changes).alias("record_key", "change_type"))
        .filter(F.isnotnull("change_type"))
        .select(
            "response_id",
            "record_key",
            "api_id",
            F.col("previous.response_id").alias("previous_response_id"),
            "change_type",
        )
    )


def extract_entity_changes(page_rows: DataFrame) -> DataFrame:
    """Extract change records from OData pages with receipts. `record_key` is null without an id."""
    item = record()
    name = item["name"]
    return explode_records(page_rows).select(
        "api_id",
        *PAGE_ORDER,
        "record_seq",
        "landed_at",
        "edition",
        "receipt",
        item.source.alias("record_json"),
        item.at(ID_PATH).text.alias("record_key"),
        item["@removed"].exists.alias("removed"),
        name.text.alias("name"),
        item["revenue"].loose_number.alias("revenue"),
    )


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest `extract_entity_changes` row for each entity and edition."""
    return get_latest_rows(
        changes, [*ENTITY_KEY, "edition"], [*PAGE_ORDER, "record_seq"]
    )
