"""Micro-batch stream processing with idempotent sinks and state.

Spark retries an interrupted batch with the same batch id. Sinks keep one directory per batch and
append only the rows missing from it. State is stored as one snapshot per batch, and a batch reads
only the snapshots of earlier batches.

Watermarks are not used because they would drop late rows. Neither is `applyInPandasWithState`,
which would sort all of a hot API's rows for a batch in one worker's memory. Each micro-batch runs
the batch operators instead, which distribute hot keys across the cluster.
"""

import itertools
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from feedmill.functions.times import MICROS_PER_MINUTE, period_number
from feedmill.operators.extraction import filter_by_ids, deduplicate_wide_rows
from feedmill.operators.skew import HotKeys
from feedmill.session import alongside, materialize, get_input_size_bytes
from feedmill.sinks.deltas import MergeOnReadTable
from feedmill.sinks.tables import (
    SnapshotTable,
    append_new,
    exists,
    write_text_if_absent,
)

# Batches of wide rows up to this size are deduplicated with a plain shuffle, which takes fewer jobs.
SHUFFLED_BYTES = 32 << 20

_BATCH_LIMIT_MESSAGE = "The stream has handled as many batches as it was asked to."

BatchHandler = Callable[["Batch"], None]


@dataclass(frozen=True)
class StreamRun:
    """The output location, checkpoint location and trigger settings of a stream.

    Without an `interval`, such as '1 minute', the stream processes the available data and stops.
    An ordered stream buffers each row until one at least `lateness` newer arrives. If `max_batches`
    is set, the stream also stops after that many batches and resumes from there on its next start.
    """

    output_dir: str
    progress_dir: str
    interval: str | None = None
    lateness: timedelta = timedelta(0)
    max_batches: int | None = None

    def start(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start or resume the stream, calling `handler` for each micro-batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # The stream's own session may have AQE, and therefore skew join handling, disabled.
        # A union onto an empty DataFrame moves each batch back into the caller's session.
        empty_df = stream.sparkSession.range(1).limit(0).select()
        batch_counter = itertools.count()

        def process_batch(rows: DataFrame, number: int) -> None:
            if next(batch_counter) == self.max_batches:
                raise InterruptedError(_BATCH_LIMIT_MESSAGE)
            handler(
                Batch(
                    empty_df.unionByName(rows, allowMissingColumns=True), number, self
                )
            )

        return (
            stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.progress_dir}/stream")
            .trigger(**trigger)
            .start()
        )

    @staticmethod
    def finish(query: StreamingQuery) -> bool:
        """Await termination. Return True if the stream caught up, False if it hit `max_batches`."""
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            if _BATCH_LIMIT_MESSAGE not in str(error):
                raise
            return False
        return True

    def start_distinct(
        self,
        stream: DataFrame,
        time_col: str,
        id_col: str,
        handler: BatchHandler,
        wide: bool = False,
    ) -> StreamingQuery:
        """Like `start`, but process each row once, however late it or its duplicates arrive.

        The `seen` table stores ids partitioned by the hour of `time_col`. Duplicates share that
        hour, so a batch reads only the partitions it has rows for. For `wide` rows, only duplicates
        are shuffled.
        """
        hour = period_number(F.col(time_col), 60 * MICROS_PER_MINUTE)
        seen_path = f"{self.output_dir}/seen"

        def process_distinct_batch(batch: Batch) -> None:
            spark = batch.rows.sparkSession
            number = F.lit(batch.number).cast("bigint")
            ids = batch.rows.select(id_col, number.alias("batch"), hour.alias("hour"))
            if (
                use_id_filter := wide
                and get_input_size_bytes(batch.rows) > SHUFFLED_BYTES
            ):
                rows = deduplicate_wide_rows(
                    batch.rows, id_col, ids := materialize(ids)
                )
            else:
                rows = batch.rows.dropDuplicates([id_col])
            hours = ids.select("hour").distinct().collect() if batch.number else []
            partition_paths = [
                f"{seen_path}/hour={hour_value}" for (hour_value,) in hours
            ]
            if partition_paths := [
                path for path in partition_paths if exists(spark, path)
            ]:
                seen_ids = spark.read.schema(f"{id_col} BIGINT, batch BIGINT").parquet(
                    *partition_paths
                )
                seen_ids = seen_ids.where(F.col("batch") < batch.number).select(id_col)
                if use_id_filter:
                    rows = filter_by_ids(
                        rows, seen_ids.join(ids, id_col, "left_semi"), "left_anti"
                    )
                else:
                    rows = rows.join(seen_ids, id_col, "left_anti")

            with alongside(
                spark,
                lambda: ids.write.partitionBy("hour").parquet(seen_path, "append"),
            ):
                handler(replace(batch, rows=rows.select(*batch.rows.columns)))

        return self.start(stream, process_distinct_batch)

    def start_ordered(
        self,
        stream: DataFrame,
        time_col: str,
        id_col: str,
        handler: BatchHandler,
        wide: bool = False,
        forgets: bool = False,
    ) -> StreamingQuery:
        """Like `start_distinct`, but process each API's rows ordered by event time, then id.

        Each API has its own event-time clock: the position of its latest row so far. A row that
        arrives later than `lateness` allows rewinds only that API, and only as far as that row. The
        batch then also includes the API's subsequent rows from the `journal` table, and
        `Batch.recall` returns the state before the late row. Earlier output for the reprocessed
        rows is superseded, so read an ordered stream's sinks with `sink`.

        Set `forgets` if the handler evicts state based on the event time across all APIs. State is
        then restored from history for every API that lags behind that time.
        """

        def process_ordered_batch(batch: Batch) -> None:
            rows = batch.append("journal", self._ripe(batch, time_col), [id_col])
            clocks = _EventTimeClocks(
                replace(batch, rows=rows), (time_col, id_col), forgets
            )
            with alongside(rows.sparkSession, clocks.advance):
                handler(clocks.rewound())

        return self.start_distinct(
            stream, time_col, id_col, process_ordered_batch, wide
        )

    def sink(self, spark: SparkSession, name: str, columns: str) -> DataFrame:
        """Read the given columns of a sink across all batches, excluding rows superseded by a rewind.

        For an ordered stream, `columns` must include the row id.
        """
        schema = StructType.fromDDL(f"{columns}, batch BIGINT")
        path = f"{self.output_dir}/{name}"
        rows = spark.read.schema(schema).parquet(*[path] * exists(spark, path))
        if exists(spark, reprocessed_path := f"{self.output_dir}/redone"):
            rows = _drop_superseded_rows(rows, spark.read.parquet(reprocessed_path))
        return rows.select(*schema.names[:-1])

    def figures(self, spark: SparkSession) -> DataFrame:
        """Read the metrics of completed batches from `Batch.note`. Safe while the stream runs."""
        return spark.read.json(f"{self.output_dir}/batches", pathGlobFilter="*.json")

    def _ripe(self, batch: "Batch", time_col: str) -> DataFrame:
        """Return the rows whose `lateness` delay has passed; buffer the rest in the `waiting` state."""
        if not self.lateness:
            return batch.rows
        buffered = batch.state("waiting")
        event_micros = F.unix_micros(time_col)
        rows = batch.rows if buffered is None else batch.rows.unionByName(buffered)
        max_event_micros = rows.agg(F.max(event_micros)).first()[0] or 0
        cutoff = max_event_micros - self.lateness // timedelta(microseconds=1)
        batch.save_state("waiting", rows.where(event_micros > cutoff))
        return rows.where(event_micros <= cutoff)


@dataclass(frozen=True)
class Rewind:
    """The `apis` to reprocess, each from its late row `since`, by the time and id columns in `order`.

    Batches before `first_batch` contain no rows after `since` for these APIs.
    """

    apis: DataFrame
    order: tuple[str, str]
    first_batch: int


@dataclass(frozen=True)
class Batch:
    """A micro-batch, with access to its part of the stream's sinks and state.

    In an ordered stream, `sizes` holds partial counts in a `rows` column that sum to each API's
    row count.
    """

    rows: DataFrame
    number: int
    run: StreamRun
    rewind: Rewind | None = None
    sizes: DataFrame | None = None

    def hot_apis(self) -> HotKeys:
        """Find the APIs with too many rows for one task in this batch of an ordered stream."""
        return HotKeys.find(self.sizes, ["api_id"], weight=F.col("rows"))

    def append(
        self,
        sink: str,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write this batch's partition of a sink and return the partition as written."""
        return append_new(
            rows,
            f"{self.run.output_dir}/{sink}/batch={self.number}",
            keys,
            partition_by,
        )

    def earlier(self, sink: str, template_df: DataFrame, first_batch: int) -> DataFrame:
        """Read what earlier batches, from `first_batch` on, appended to a sink, with `batch`."""
        schema = StructType(list(template_df.schema)).add("batch", LongType())
        spark = self.rows.sparkSession
        sink_path = f"{self.run.output_dir}/{sink}"
        partition_paths = (
            f"{sink_path}/batch={number}" for number in range(first_batch, self.number)
        )
        existing_paths = [path for path in partition_paths if exists(spark, path)]
        return (
            spark.read.schema(schema)
            .option("basePath", sink_path)
            .parquet(*existing_paths)
        )

    def note(self, **metrics: float) -> None:
        """Record metrics for this batch. A retry does not overwrite those already recorded."""
        metrics_json = json.dumps({"batch": self.number} | metrics)
        path = f"{self.run.output_dir}/batches/{self.number}.json"
        write_text_if_absent(self.rows.sparkSession, path, metrics_json)

    def state(self, name: str) -> DataFrame | None:
        """Return a state table as of the previous batch, or None if there is no state yet."""
        return self.snapshots(name).latest(before=self.number)

    def save_state(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish a state snapshot. Call this last so that state is never ahead of the sinks."""
        return self.snapshots(name).publish(rows, version=self.number)

    def remember(self, name: str, rows: DataFrame) -> DataFrame:
        """Save the state history for this batch of an ordered stream and return it as written.

        The history holds the state after each row in this batch, plus the state rows the batch
        resumed from. Each entry has the API, time and id of its source row.
        """
        history = rows.withColumn("batch", F.lit(self.number))
        return self.save_state(f"{name}_history", history).drop("batch")

    def recall(
        self,
        name: str,
        history_filter: Callable[[DataFrame], DataFrame] = lambda history: history,
    ) -> DataFrame | None:
        """Like `state`, but for each rewound API, return the history rows before its late row.

        These cover the full state at that point and may also include older rows and duplicates.
        `history_filter` prunes them before superseded rows are dropped, which may need a shuffle.
        Its input includes each row's `batch` and the position of its API's late row, `since`.
        """
        if self.rewind is None:
            return self.state(name)
        apis = self.rewind.apis
        order = self.rewind.order
        first_batch = self.rewind.first_batch
        history_paths = map(
            self.snapshots(f"{name}_history").folder, range(first_batch, self.number)
        )
        latest_state = self.state(name)
        history = self.rows.sparkSession.read.parquet(*history_paths)
        history = history.select(*latest_state.columns, "batch")
        if first_batch:
            initial_state = self.snapshots(name).latest(
                latest_state.schema, before=first_batch
            )
            history = history.union(
                initial_state.withColumn("batch", F.lit(first_batch - 1))
            )
        prior_history = history_filter(
            history.join(apis, "api_id").where(F.struct(*order) < F.col("since"))
        )
        valid_history = _drop_superseded_rows(
            prior_history,
            self.earlier("redone", self.rows.select(order[1]), first_batch),
        )
        return latest_state.join(apis, "api_id", "left_anti").unionByName(
            valid_history.select(*latest_state.columns)
        )

    def deltas(
        self, name: str, merge: Callable[[DataFrame], DataFrame]
    ) -> MergeOnReadTable:
        """Return a merge-on-read table, versioned by batch, for state too large to rewrite in full."""
        return MergeOnReadTable(
            self.rows.sparkSession, f"{self.run.output_dir}/{name}", merge
        )

    def snapshots(self, name: str) -> SnapshotTable:
        """Return the snapshot table that holds all versions of the named state."""
        return SnapshotTable(self.rows.sparkSession, f"{self.run.output_dir}/{name}")


class _EventTimeClocks:
    """Each API's event-time clock before and after one batch; see `StreamRun.start_ordered`."""

    def __init__(self, batch: Batch, order: tuple[str, str], is_shared: bool):
        self.batch = batch
        self.order = order
        self.is_shared = is_shared
        self.summary = materialize(self._per_api())

    def advance(self) -> None:
        """Publish the `clocks` state as of the end of this batch."""
        self.batch.save_state(
            "clocks", self.summary.selectExpr("api_id", "next_clock AS clock")
        )

    def rewound(self) -> Batch:
        """Return the batch plus the journal rows after its late rows, logging their ids in `redone`."""
        sizes = self.summary.select("api_id", "rows")
        position = F.struct(*self.order)
        batch = replace(self.batch, sizes=sizes)
        if batch.number == 0:
            return batch
        if (
            late_apis := self._late(self.summary, batch.number).select(
                "api_id", "since"
            )
        ).isEmpty():
            return batch
        apis = batch.append("rewinds", late_apis, ["api_id"])
        first_batch = batch.number - 1
        while first_batch > 0 and not self._late(apis, first_batch).isEmpty():
            first_batch = max(0, 2 * first_batch - batch.number)
        journal = batch.earlier("journal", batch.rows, first_batch).join(apis, "api_id")
        rows_to_reprocess = materialize(
            journal.where(position > F.col("since")).select(*batch.rows.columns)
        )
        batch.append("redone", rows_to_reprocess.select(self.order[1]), self.order[1:])
        return replace(
            batch,
            rows=batch.rows.union(rows_to_reprocess),
            rewind=Rewind(apis, self.order, first_batch),
            sizes=sizes.union(rows_to_reprocess.select("api_id", F.lit(1))),
        )

    def _per_api(self) -> DataFrame:
        """Compute each API's clock before and after the batch, earliest new row and new row count."""
        batch = self.batch
        position = F.struct(*self.order)
        is_new = F.col("is_new")
        rows = batch.rows.select("api_id", *self.order, F.lit(True).alias("is_new"))
        if batch.number:
            rows = rows.union(
                self._before(batch.number).select("api_id", "clock.*", F.lit(False))
            )
        return rows.groupBy("api_id").agg(
            F.max(F.when(~is_new, position)).alias("clock"),
            F.max(position).alias("next_clock"),
            F.min(F.when(is_new, position)).alias("since"),
            F.count_if(is_new).alias("rows"),
        )

    def _late(self, apis: DataFrame, number: int) -> DataFrame:
        """Return the APIs whose clock was already past `since` at the start of batch `number`."""
        clocks = self._before(number)
        if self.is_shared:
            return apis.where(F.col("since") < clocks.agg(F.max("clock")).scalar())
        apis_with_clock = (
            apis if "clock" in apis.columns else apis.join(clocks, "api_id")
        )
        return apis_with_clock.where("api_id IS NOT NULL AND since < clock")

    def _before(self, number: int) -> DataFrame:
        schema = "api_id BIGINT, clock STRUCT<{}: TIMESTAMP, {}: BIGINT>".format(
            *self.order
        )
        return self.batch.snapshots("clocks").latest(schema, before=number)


def _drop_superseded_rows(rows: DataFrame, reprocessed_ids: DataFrame) -> DataFrame:
    """Drop rows whose id was reprocessed in a later `batch`."""
    (id_col, _), aliased_ids = reprocessed_ids.columns, reprocessed_ids.toDF(
        "_id", "_batch"
    )
    return rows.join(
        aliased_ids, F.expr(f"{id_col} = _id AND batch < _batch"), "left_anti"
    )
