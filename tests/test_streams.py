"""Streaming tests for crash recovery, cross-batch duplicates and out-of-order rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedmill.catalog import jobs
from feedmill.sinks.tables import SnapshotTable
from feedmill.sources.tables import CONFIGS, RECORDS, REQUESTS
from feedmill.streaming import requests
from feedmill.streaming.batches import Batch, StreamRun
from tests.awkward import START_TIME
from tests.models import MODELS
from tests.support import assert_same_rows, copy_tables, collect_rows, run_job


def run_stream_incrementally(spark, table, batches, start_query, base_dir, **options):
    """Append each batch to the input directory and run the stream until it has caught up."""
    run = StreamRun(f"{base_dir}/out", f"{base_dir}/progress", **options)
    input_dir = f"{base_dir}/inbox"
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        start_query(table.stream(spark, input_dir), run).awaitTermination()
    return run


@pytest.mark.parametrize(
    "name, step",
    [
        ("stream_ingest_restart", "append"),
        ("stream_paged_offsets", "save_state"),
        ("stream_alert_dedup", "save_state"),
        ("stream_chain_join", "append"),
        ("stream_dead_letter_split", "append"),
        ("stream_transform", "append"),
    ],
)
def test_output_is_exactly_once_after_mid_batch_crash(
    spark, awkward, tmp_path, monkeypatch, name, step
):
    original_step = getattr(Batch, step)

    def crash_after_step(batch, *args):
        result = original_step(batch, *args)
        if batch.number > 0:
            raise OSError("A power cut, made up for the test.")
        return result

    def run_stream():
        return run_job(
            jobs()[name], spark, awkward.folder, output_dir=str(tmp_path), batches=2
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Batch, step, crash_after_step)
        run_stream()
    assert_same_rows(collect_rows(run_stream()), MODELS[name](awkward))


# Each stream's source table and the event-time column used to split it into two loads.
STREAMS = {
    "stream_ingest_restart": ("api_responses", "requested_at"),
    "stream_paged_offsets": ("api_responses", "requested_at"),
    "stream_dead_letter_split": ("api_records", "emitted_at"),
    "stream_transform": ("api_records", "emitted_at"),
    "stream_record_dedup": ("api_records", "emitted_at"),
    "stream_chain_join": ("api_records", "emitted_at"),
    "stream_throttle": ("request_log", "ts"),
    "stream_breaker": ("request_log", "ts"),
    "stream_alert_dedup": ("request_log", "ts"),
    "stream_metrics": ("request_log", "ts"),
}


@pytest.fixture(scope="module")
def resumed_streams(request, spark, awkward, tmp_path_factory):
    """Run each selected stream on a subset of its source table, then resume on the full table.

    The second load contains new rows, duplicates, and rows that are up to three hours late.
    """

    def run_and_resume(name, base_dir):
        table_name, time_col = STREAMS[name]

        def filter_initial_load(arrow_table):
            is_early = pc.less(
                arrow_table[time_col], START_TIME + timedelta(minutes=160)
            )
            is_on_time = [
                index % 5 > 0 or api_id % 2 == 0
                for index, api_id in enumerate(arrow_table["api_id"].to_pylist())
            ]
            return arrow_table.filter(pc.and_(is_early, is_on_time))

        input_dir = copy_tables(
            awkward.folder, base_dir / "in", **{table_name: filter_initial_load}
        )
        run_job(jobs()[name], spark, input_dir, output_dir=str(base_dir / "out"))
        copy_tables(awkward.folder, input_dir)
        return collect_rows(
            run_job(jobs()[name], spark, input_dir, output_dir=str(base_dir / "out"))
        )

    selected_tests = [
        item for item in request.session.items if "resumed_streams" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        job_names = [item.callspec.params["name"] for item in selected_tests]
        yield {
            name: pool.submit(run_and_resume, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


def test_late_row_replays_only_subsequent_rows_of_same_api(spark, awkward, tmp_path):
    log_df = REQUESTS.read(spark, awkward.folder)
    configs_df = CONFIGS.read(spark, awkward.folder)
    is_early = F.col("ts") < START_TIME + timedelta(hours=1)
    is_late = ~is_early & (F.col("api_id") == 1) & (F.col("request_id") % 2 == 0)
    batches = [
        log_df.filter(is_early),
        log_df.filter(~is_early & ~is_late),
        log_df.filter(is_late),
    ]
    run = run_stream_incrementally(
        spark,
        REQUESTS,
        batches,
        lambda df, run: requests.throttle(df, configs_df, run),
        tmp_path,
    )
    replay_start = min(collect_rows(batches[2].select("ts", "request_id")))
    subsequent_rows = [
        row
        for row in awkward.requests
        if row.api_id == 1 and (row.ts, row.request_id) > replay_start
    ]
    expected_replayed = [
        (row.request_id, 2) for row in subsequent_rows if row.request_id % 2
    ]
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/out/redone")), expected_replayed
    )
    actual_df = run.sink(
        spark, "verdicts", "request_id BIGINT, api_id BIGINT, token_allowed BOOLEAN"
    )
    assert_same_rows(
        collect_rows(actual_df),
        [row[:3] for row in MODELS["throttle_token_bucket"](awkward)],
    )


def test_rows_within_allowed_lateness_do_not_trigger_replay(spark, awkward, tmp_path):
    log_df = REQUESTS.read(spark, awkward.folder)
    minutes = timedelta(minutes=1)
    in_first_batch = F.col("ts") < START_TIME + 60 * minutes
    in_first_batch |= (F.col("ts") < START_TIME + 90 * minutes) & (
        F.col("request_id") % 2 == 0
    )
    run_stream_incrementally(
        spark,
        REQUESTS,
        [log_df.filter(in_first_batch), log_df],
        requests.track_breakers,
        tmp_path,
        lateness=30 * minutes,
    )
    assert not (tmp_path / "out" / "rewinds").exists()
    ready_count = sum(
        row.ts <= awkward.requests[-1].ts - 30 * minutes for row in awkward.requests
    )
    assert spark.read.parquet(f"{tmp_path}/out/journal").count() == ready_count
    assert (
        SnapshotTable(spark, f"{tmp_path}/out/waiting").latest().count()
        == len(awkward.requests) - ready_count
    )


def test_ingest_stream_quarantines_rejects_and_cleans_up_staged_input(
    spark, awkward, tmp_path
):
    run_job(
        jobs()["stream_ingest_restart"],
        spark,
        awkward.folder,
        output_dir=str(tmp_path),
        batches=1,
    )
    expected_rejects = [
        (row[0], row[2]) for row in MODELS["split_rejects"](awkward) if row[3]
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "response_id", "reason"
    )
    assert_same_rows(collect_rows(quarantine_df), expected_rejects)
    assert not list((tmp_path / "progress" / "inbox").rglob("*.parquet"))


def test_dedup_keys_are_evicted_after_window_expires(spark, sample, tmp_path):
    jobs()["stream_record_dedup"](spark, sample.folder, str(tmp_path), batches=2)
    timestamps = [
        ts
        for (ts,) in collect_rows(
            SnapshotTable(spark, f"{tmp_path}/recent").latest().select("emitted_at")
        )
    ]
    assert (
        max(timestamps) - min(timestamps)
        < timedelta(hours=1)
        < max(timestamps) - sample.records[0].emitted_at
    )


def test_job_processes_new_source_files_incrementally(spark, sample, tmp_path):
    log_df = REQUESTS.read(spark, sample.folder)
    input_dir = f"{tmp_path}/in"
    for batch_df in (log_df.filter("request_id % 2 = 0"), log_df):
        batch_df.write.mode("append").parquet(f"{input_dir}/request_log.parquet")
        metrics_df = jobs()["stream_metrics"](
            spark, input_dir, f"{tmp_path}/out", batches=0
        )
    assert_same_rows(
        collect_rows(metrics_df),
        collect_rows(jobs()["stream_metrics"](spark, sample.folder, batches=0)),
    )
    assert metrics_df.agg(F.sum(F.col("requests") + F.col("late_rows"))).first()[
        0
    ] == len(sample.requests)


def test_micro_batches_enable_aqe_for_skewed_joins(spark, sample, tmp_path):
    aqe_settings = []

    def capture_aqe_setting(batch):
        aqe_settings.append(
            batch.rows.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    def start_query(stream_df, run):
        return run.start_distinct(
            stream_df, "emitted_at", "record_id", capture_aqe_setting
        )

    run_stream_incrementally(
        spark, RECORDS, [RECORDS.read(spark, sample.folder)], start_query, tmp_path
    )
    assert aqe_settings == ["true"]
