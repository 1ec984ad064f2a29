"""Tests that evaluate the predictive models on held-out data."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from feedmill.plans.caching import predictive_cache_warming
from feedmill.plans.polling import poll_yield_model
from feedmill.sinks.tables import SnapshotTable
from tests.awkward import START_TIME
from tests.models import Tables
from tests.models import common as c
from tests.support import copy_tables, collect_rows


@pytest.fixture(scope="module")
def fleet(data_root):
    return Tables(data_root / "sf0.01")


def split_polls_by_time(tables):
    """Split polls at the time midpoint into lists of `(request_id, prev_had_data, had_data)`."""
    polls = [
        row for row in tables.requests if c.ok(row) and row.record_count is not None
    ]
    midpoint = polls[0].ts + (polls[-1].ts - polls[0].ts) / 2
    prev_had_data = {}
    splits = ([], [])
    for poll in polls:
        splits[poll.ts >= midpoint].append(
            (poll.request_id, prev_had_data.get(poll.api_id), poll.record_count > 0)
        )
        prev_had_data[poll.api_id] = poll.record_count > 0
    return splits


def test_yield_model_outperforms_previous_poll_baseline(spark, fleet, tmp_path):
    training, held_out = split_polls_by_time(fleet)
    baseline_probs = {}
    for condition in (True, False, None):
        labels = [
            had_data
            for _, previous, had_data in training
            if condition in (previous, None)
        ]
        baseline_probs[condition] = sum(labels) / len(labels)
    baseline_mse = sum(
        (baseline_probs[previous] - had_data) ** 2 for _, previous, had_data in held_out
    ) / len(held_out)

    predictions = dict(
        collect_rows(
            poll_yield_model(spark, fleet.folder, str(tmp_path)).select(
                "request_id", "probability"
            )
        )
    )
    assert predictions.keys() == {request_id for request_id, _, _ in held_out}
    model_mse = sum(
        (predictions[request_id] - had_data) ** 2
        for request_id, _, had_data in held_out
    ) / len(held_out)
    assert model_mse < 0.97 * baseline_mse
    report_df = SnapshotTable(spark, f"{tmp_path}/errors").latest()
    assert collect_rows(report_df) == [
        (len(held_out), pytest.approx(model_mse), pytest.approx(baseline_mse))
    ]


def test_yield_model_has_no_target_leakage(spark, awkward, tmp_path):
    held_out_ids = {request_id for request_id, _, _ in split_polls_by_time(awkward)[1]}
    last_polls = {
        row.api_id: row.request_id
        for row in awkward.requests
        if row.request_id in held_out_ids
    }

    def flip_last_labels(log):
        is_last = pc.is_in(log["request_id"], pa.array(last_polls.values()))
        flipped_counts = pc.equal(log["record_count"], 0).cast("int32")
        counts = pc.if_else(is_last, flipped_counts, log["record_count"])
        return log.drop_columns("record_count").append_column("record_count", counts)

    flipped_folder = copy_tables(awkward.folder, tmp_path, request_log=flip_last_labels)
    before, after = (
        dict(
            collect_rows(
                poll_yield_model(spark, str(folder)).select("request_id", "probability")
            )
        )
        for folder in (awkward.folder, flipped_folder)
    )
    assert before == after


def test_cache_warming_prefers_recurring_url_to_recent_one_off(
    spark, awkward, tmp_path
):
    def build_request_log(log):
        requests = [(slot, "/regular") for slot in range(100) if slot != 98] + [
            (s, f"/a-stray/{s}") for s in range(100)
        ]
        rows = [
            {
                "request_id": request_id,
                "api_id": 1,
                "ts": START_TIME + timedelta(minutes=5 * slot),
                "request_url": url,
            }
            for request_id, (slot, url) in enumerate(requests)
        ]
        return pa.Table.from_pylist(rows, log.schema)

    folder = copy_tables(awkward.folder, tmp_path / "in", request_log=build_request_log)
    [selected] = collect_rows(
        predictive_cache_warming(
            spark, str(folder), str(tmp_path / "out"), per_connector=1
        )
    )
    assert selected[3:] == (
        "/regular",
        pytest.approx(0.95, abs=0.05),
        START_TIME + timedelta(minutes=500),
    )
    backtest_df = SnapshotTable(spark, f"{tmp_path}/out/backtest").latest()
    assert sorted(collect_rows(backtest_df)) == [("model", 1, 1), ("most_recent", 1, 0)]
