"""Streaming jobs for API records."""

import time
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions.rules import Rule
from feedmill.operators import chaining, changes, failures
from feedmill.operators.chaining import LINK
from feedmill.operators.changes import RECORD_ORDER
from feedmill.operators.skew import prepare_lookup_join, join_aggregate
from feedmill.operators.transform import (
    COUNTER_COLUMNS,
    validate_and_filter,
    validation_counters,
)
from feedmill.session import alongside, materialize
from feedmill.streaming.batches import Batch, StreamRun


def transform(
    records: DataFrame, rules: Mapping[str, Rule], run: StreamRun
) -> StreamingQuery:
    """Append each record to `records` once, partitioned by its `validate_and_filter` outcome.

    Batch totals are observed in the same pass and exposed by `StreamRun.figures` along with the
    batch duration. Per-API totals go to `counters`, computed from the output's narrow columns.
    """

    def process_batch(batch: Batch) -> None:
        start_time = time.monotonic()
        observation = Observation()
        validated = validate_and_filter(batch.rows, rules).observe(
            observation, *validation_counters()
        )
        written = batch.append("records", validated, ["record_id"], ["outcome"])
        api_counters = written.groupBy("api_id").agg(*validation_counters())
        # If a batch contains only duplicates, Spark prunes its plan, including the observation.
        is_empty = batch.append("counters", api_counters, ["api_id"]).isEmpty()
        metrics = dict.fromkeys(COUNTER_COLUMNS, 0) if is_empty else observation.get
        batch.note(**metrics, seconds=time.monotonic() - start_time)

    return run.start_distinct(records, *RECORD_ORDER, process_batch, wide=True)


def split_dead_letters(
    records: DataFrame, configs: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Append each record to `messages` once, in partition `sink=records` or `sink=dead_letters`.

    A single write covers both partitions, so a batch cannot reach one without the other.
    """

    def process_batch(batch: Batch) -> None:
        batch.append(
            "messages",
            failures.route_records(batch.rows, configs),
            ["record_id"],
            ["sink"],
        )

    return run.start_distinct(records, *RECORD_ORDER, process_batch, wide=True)


def drop_redeliveries(
    records: DataFrame, run: StreamRun, window: timedelta = changes.REDELIVERY_WINDOW
) -> StreamingQuery:
    """Append records to `kept`, dropping duplicates of any record retained within `window`.

    The `recent` state holds only the identities of retained records whose window has not expired.
    """
    event_micros = F.unix_micros("emitted_at")
    window_micros = window // timedelta(microseconds=1)

    def drop_expired(history: DataFrame) -> DataFrame:
        """Drop windows that expired before the API's late record, as they can no longer match."""
        return history.filter(
            event_micros > F.unix_micros("since.emitted_at") - window_micros
        )

    def process_batch(batch: Batch) -> None:
        recent_identities = batch.recall("recent", drop_expired)
        new_identities = changes.extract_record_identities(batch.rows)
        identities = materialize(
            new_identities
            if recent_identities is None
            else new_identities.unionByName(recent_identities)
        )
        marked = changes.mark_redeliveries(identities, window)
        deduplicated = batch.remember(
            "recent", marked.filter(F.isnull("duplicate_of")).drop("duplicate_of")
        )
        rows = batch.rows.join(
            deduplicated.select("record_id", "record_key"), "record_id"
        )
        batch.append("kept", rows, ["record_id"])
        expiry_cutoff = deduplicated.agg(F.max(event_micros)).scalar() - window_micros
        batch.save_state("recent", deduplicated.filter(event_micros > expiry_cutoff))

    return run.start_ordered(
        records, *RECORD_ORDER, process_batch, wide=True, forgets=True
    )


def release_children(
    records: DataFrame, configs: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Append each child record to `released` as soon as both it and a parent have arrived.

    `parent_values` stores the earliest parent per join key, and `held` buffers unmatched children.
    Each is a `MergeOnReadTable`: a batch merges only the rows for its own keys and writes only what
    it adds or releases. A late parent that predates the known one is recorded in `older_parents`;
    see `with_first_parents`.
    """
    child_feeds = chaining.child_apis(configs).select("api_id", *chaining.FEED)
    join_keys = list(LINK)

    def process_batch(batch: Batch) -> None:
        values = batch.deltas("parent_values", _get_first_parents)
        held = batch.deltas("held", _get_pending_children)
        new_parents = materialize(chaining.values_in_records(batch.rows, configs))
        children = materialize(batch.rows.join(child_feeds, "api_id"))
        lookup_keys = prepare_lookup_join(
            new_parents.select(join_keys).union(children.select(join_keys)).distinct()
        )

        known_parents = materialize(
            values.read(new_parents.schema, batch.number, only=lookup_keys)
        )
        unblocked_children = materialize(
            held.read(children.schema, batch.number, only=new_parents.select(join_keys))
        )
        first_parents = _get_first_parents(new_parents.union(known_parents))
        is_unmatched = F.isnull("first_record")
        joined = join_aggregate(
            children.unionByName(unblocked_children), first_parents, join_keys, "left"
        )

        def write_older_parents() -> None:
            parent_pairs = new_parents.join(
                known_parents.withColumnRenamed("first_record", "known"), join_keys
            )
            batch.append(
                "older_parents",
                parent_pairs.filter("first_record < known").drop("known"),
                join_keys,
            )

        with alongside(records.sparkSession, write_older_parents):
            batch.append(
                "released",
                _with_parent_columns(joined.filter(~is_unmatched)),
                ["record_id"],
            )
        tombstones = unblocked_children.withColumn("payload", F.lit(None))
        with alongside(
            records.sparkSession, lambda: values.append(new_parents, batch.number)
        ):
            held.append(
                joined.filter(is_unmatched)
                .drop("first_record")
                .unionByName(tombstones),
                batch.number,
            )

    return run.start_distinct(records, *RECORD_ORDER, process_batch, wide=True)


def with_first_parents(released: DataFrame, older_parents: DataFrame) -> DataFrame:
    """Assign each released child the earliest parent for its join key, even one that arrived late."""
    earliest_parents = older_parents.groupBy(*LINK).agg(
        F.min("first_record").alias("older")
    )
    joined = join_aggregate(released, earliest_parents, LINK, "left")
    return _with_parent_columns(
        joined.withColumn("first_record", F.least("first_record", "older"))
    )


def _get_first_parents(values: DataFrame) -> DataFrame:
    return values.groupBy(*LINK).agg(F.min("first_record").alias("first_record"))


def _get_pending_children(held: DataFrame) -> DataFrame:
    """Return children with a single entry. Released children have a second one, their tombstone."""
    entry_counts = held.groupBy("record_id").agg(
        F.first(F.struct(*held.columns)), F.count("*")
    )
    return (
        entry_counts.toDF("id", "row", "entries").filter("entries = 1").select("row.*")
    )


def _with_parent_columns(children: DataFrame) -> DataFrame:
    return children.withColumns(
        {
            "parent_record_id": F.col("first_record.record_id"),
            "released_at": F.greatest("emitted_at", "first_record.emitted_at"),
        }
    )
