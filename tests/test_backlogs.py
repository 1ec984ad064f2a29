"""Streaming tests for multi-file backlogs that are read in place and may be out of order."""

import json
import os
import random
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedmill.catalog import jobs
from feedmill.sources.tables import RECORDS
from feedmill.streaming import batches
from feedmill.streaming.batches import StreamRun
from tests.models import MODELS
from tests.models import common as c
from tests.models.records import validation_outcomes
from tests.support import assert_same_rows, collect_rows, run_job
from tests.test_scaling import get_query_plan

ORDERED_STREAMS = {
    "stream_throttle": ("request_log", "ts"),
    "stream_breaker": ("request_log", "ts"),
    "stream_alert_dedup": ("request_log", "ts"),
    "stream_record_dedup": ("api_records", "emitted_at"),
}


def write_input_files(tables, input_dir, table_name, time_col, count):
    """Split a table into `count` Parquet files and return their paths.

    About half of the rows are delayed by up to two files to simulate late-arriving data.
    """
    input_dir.mkdir()
    for filename in os.listdir(tables.folder):
        if filename != f"{table_name}.parquet":
            (input_dir / filename).symlink_to(f"{tables.folder}/{filename}")
    rows = pq.read_table(f"{tables.folder}/{table_name}.parquet").sort_by(time_col)
    rng = random.Random(0)
    delays = [rng.choice([0, rng.uniform(0, 2)]) for _ in range(len(rows))]
    file_indices = [
        min(int(i * count / len(rows) + delay), count - 1)
        for i, delay in enumerate(delays)
    ]
    (input_dir / f"{table_name}.parquet").mkdir()
    files = [
        input_dir / f"{table_name}.parquet" / f"{file_index}.parquet"
        for file_index in range(count)
    ]
    for file_index, file in enumerate(files):
        pq.write_table(
            rows.filter([index == file_index for index in file_indices]), file
        )
        os.utime(file, (10**9 + file_index,) * 2)
    return files


@pytest.fixture(scope="module")
def drained(request, spark, awkward, tmp_path_factory):
    """Run the selected ordered streams concurrently, with one micro-batch per file.

    Yields a dict mapping each stream name to a future of (rows, input files, output directory).
    """

    def run_stream(name, base_dir):
        files = write_input_files(
            awkward, base_dir / "in", *ORDERED_STREAMS[name], count=5
        )
        output_dir = base_dir / "out"
        result_df = run_job(
            jobs()[name],
            spark,
            base_dir / "in",
            output_dir=str(output_dir),
            max_bytes=1,
        )
        return collect_rows(result_df), files, output_dir

    selected_tests = [
        item for item in request.session.items if "drained" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        names = {item.callspec.params["name"] for item in selected_tests}
        yield {
            name: pool.submit(run_stream, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", ORDERED_STREAMS)
def test_late_arriving_rows_do_not_change_results(drained, awkward, name):
    assert_same_rows(drained[name].result()[0], MODELS[name](awkward))


@pytest.mark.parametrize("name", ["stream_breaker"])
def test_batch_reprocesses_only_rows_after_earliest_late_row_per_api(
    spark, drained, name
):
    _, files, output_dir = drained[name].result()
    seen_rows, expected = set(), []
    for batch_id, file in enumerate(files):
        new_rows = (
            set(
                collect_rows(
                    pq.read_table(file, columns=["api_id", "ts", "request_id"])
                )
            )
            - seen_rows
        )
        earliest_by_api = {
            api_id: min(rows)
            for api_id, rows in c.group_by(new_rows, lambda row: row[0]).items()
        }
        expected += [
            (row[2], batch_id)
            for row in seen_rows
            if row > earliest_by_api.get(row[0], row)
        ]
        seen_rows |= new_rows
    assert (
        sorted(collect_rows(spark.read.parquet(f"{output_dir}/redone")))
        == sorted(expected)
        != []
    )


def test_backlog_is_processed_exactly_once_in_bounded_batches(spark, awkward, tmp_path):
    files = write_input_files(awkward, tmp_path / "in", "api_records", "emitted_at", 4)
    output_dir = tmp_path / "out"
    sizes = {file.name: file.stat().st_size for file in files}
    max_bytes = sizes["0.parquet"] + sizes["1.parquet"]

    def run_stream():
        input_dir = str(tmp_path / "in")
        return collect_rows(
            jobs()["stream_transform"](
                spark, input_dir, str(output_dir), max_bytes=max_bytes
            )
        )

    run_stream()
    files[0].with_name("copies.parquet").write_bytes(files[0].read_bytes())
    assert_same_rows(totals := run_stream(), MODELS["stream_transform"](awkward))

    source_logs = sorted(
        (output_dir / "progress" / "stream" / "sources" / "0").glob("[0-9]")
    )
    files_by_batch = [
        [name for name in sizes if f"/{name}" in log.read_text()] for log in source_logs
    ]
    assert len(files_by_batch[0]) == 2 and sum(map(len, files_by_batch)) == 4
    assert all(
        len(names) == 1 or sum(map(sizes.get, names)) <= max_bytes
        for names in files_by_batch
    )
    assert not list((output_dir / "progress").rglob("*.parquet"))

    stream = StreamRun(str(output_dir), f"{output_dir}/progress")
    metrics_df = stream.figures(spark)
    counters = "records_in bytes_in rejected filtered_out written"
    assert metrics_df.filter("seconds > 0").count() == len(files_by_batch)
    assert collect_rows(metrics_df.agg(*map(F.sum, counters.split()))) == [
        tuple(sum(row[i] for row in totals) for i in range(1, 6))
    ]

    schema = "record_id BIGINT, outcome STRING, reason STRING, value STRING"
    stored_by_id = {
        row[0]: row[1:] for row in collect_rows(stream.sink(spark, "records", schema))
    }
    mappings_by_entity = c.group_by(awkward.mappings, lambda mapping: mapping.entity)
    for row, expected in validation_outcomes(awkward):
        outcome, reason, value = stored_by_id[row.record_id]
        assert (outcome, reason is not None) == (expected, expected == "rejected")
        if outcome == "written" and mappings_by_entity[row.entity]:
            expected_keys = {
                mapping.target_path.split(".")[0]
                for mapping in mappings_by_entity[row.entity]
            }
            assert json.loads(value).keys() == expected_keys
        else:
            assert value == (None if outcome == "filtered_out" else row.payload)

    files[0].write_bytes(files[1].read_bytes())
    with pytest.raises(ValueError, match="has changed"):
        run_stream()


def test_large_batch_shuffles_only_duplicated_payloads(spark, sample, tmp_path):
    files = write_input_files(sample, tmp_path / "in", "api_records", "emitted_at", 2)
    processed_rows = []
    plans = []
    files[0].with_name("copies.parquet").write_bytes(files[0].read_bytes())

    def process_batch(batch):
        processed_rows.extend(collect_rows(batch.rows.select("record_id", "payload")))
        plans.append(get_query_plan(batch.rows))

    with patch.object(batches, "SHUFFLED_BYTES", 1000):
        run = StreamRun(f"{tmp_path}/out", f"{tmp_path}/progress")
        stream = RECORDS.follow(spark, f"{tmp_path}/in", max_bytes=1)
        assert run.finish(
            run.start_distinct(
                stream, "emitted_at", "record_id", process_batch, wide=True
            )
        )
    assert_same_rows(
        processed_rows, [(row.record_id, row.payload) for row in sample.records]
    )
    assert "BroadcastHashJoin LeftSemi" in plans[1] and "SortMergeJoin" not in plans[1]
