"""Streaming jobs for landed API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions import paths
from feedmill.functions.arrays import bind_once
from feedmill.functions.text import non_blank
from feedmill.keys import key_column
from feedmill.operators import messages
from feedmill.operators.extraction import (
    PAGE_ORDER,
    RECORD_IDENTITY,
    body,
    classify_responses,
    pages,
)
from feedmill.operators.offsets import with_latest_commit
from feedmill.operators.skew import prepare_lookup_join
from feedmill.session import alongside
from feedmill.streaming.batches import Batch, StreamRun


def ingest(
    responses: DataFrame,
    configs: DataFrame,
    run: StreamRun,
    encryption_key: bytes | None,
) -> StreamingQuery:
    """Append each page's protected records to `topics` once, and bad responses to `quarantine`."""
    encryption_key_col = key_column(responses.sparkSession, encryption_key)
    apis = messages.with_message_settings(configs)

    def process_batch(batch: Batch) -> None:
        classified = messages.with_receipts(
            classify_responses(batch.rows, apis, "left"), encryption_key_col
        )
        records, receipts = messages.split_receipts(
            messages.to_messages(classified, encryption_key_col),
            *messages.MESSAGE_COLUMNS
        )

        def write_quarantine() -> None:
            batch.append("quarantine", messages.quarantined(receipts), ["response_id"])

        with alongside(batch.rows.sparkSession, write_quarantine):
            batch.append("topics", records, RECORD_IDENTITY, ["topic"])

    return run.start_distinct(
        responses, "landed_at", "response_id", process_batch, wide=True
    )


def track_cursors(
    responses: DataFrame, configs: DataFrame, commits: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Append pages requested after each cursor-paginated API's last commit, and update `offsets`.

    Commits are read once, in the first batch. Late pages are counted but never move an offset back.
    """
    cursor_apis = configs.filter(
        F.col("offset_mode") == "CURSOR_PAGINATION"
    ).withColumn("cursor_path", paths.parse_pointer_column(F.col("next_page_pointer")))
    cursor = bind_once(body().at(F.col("cursor_path")).text, non_blank)
    initial_offsets = with_latest_commit(cursor_apis, commits).select(
        "api_id",
        "committed_at",
        F.lit(0).alias("new_pages"),
        F.col("offset_value").alias("current_offset"),
    )

    def process_batch(batch: Batch) -> None:
        previous_offsets = batch.state("offsets")
        previous_offsets = (
            initial_offsets if previous_offsets is None else previous_offsets
        )
        apis_with_commit = cursor_apis.join(
            previous_offsets.select("api_id", "committed_at"), "api_id", "left"
        )
        new_pages = (
            pages(batch.rows, prepare_lookup_join(apis_with_commit))
            .filter(
                F.isnull("committed_at")
                | (F.col("requested_at") > F.col("committed_at"))
            )
            .select(
                "api_id",
                *PAGE_ORDER,
                "request_url",
                "body",
                cursor.alias("current_offset")
            )
        )
        written = batch.append("pages", new_pages, ["response_id"])
        offsets = (
            previous_offsets.unionByName(
                written.withColumn("new_pages", F.lit(1)), allowMissingColumns=True
            )
            .groupBy("api_id")
            .agg(
                F.max("committed_at").alias("committed_at"),
                F.sum("new_pages").alias("new_pages"),
                F.max(F.struct(*PAGE_ORDER, "current_offset")).alias("last"),
            )
        )
        batch.save_state(
            "offsets", offsets.select("api_id", "committed_at", "new_pages", "last.*")
        )

    successful_responses = responses.filter(
        F.col("status_code").between(200, 299)
    ).join(cursor_apis, "api_id", "left_semi")
    projected_responses = successful_responses.select(
        "api_id", *PAGE_ORDER, "landed_at", "request_url", "status_code", "body"
    )
    return run.start_distinct(
        projected_responses, "landed_at", "response_id", process_batch, wide=True
    )
