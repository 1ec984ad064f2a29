"""Tests for table scan counts in ordered streams and correctness with edge-case and late rows."""

from collections import Counter
from contextlib import contextmanager
from datetime import timedelta

import pytest

from feedmill.operators import breaker, throttling
from feedmill.operators.skew import HOT_KEY_ROWS_CONF
from feedmill.sinks.tables import SnapshotTable
from feedmill.sources.tables import RECORDS, REQUESTS
from feedmill.streaming import records, requests
from tests.awkward import START_TIME
from tests.support import assert_same_rows, collect_rows, setting, table
from tests.test_streams import run_stream_incrementally

REQUEST_LOG_SCHEMA = (
    "request_id BIGINT, api_id BIGINT, ts TIMESTAMP, status_code INT, error_class STRING,"
    " error_message STRING"
)
RATE_LIMITS_SCHEMA = (
    "api_id BIGINT, rate_per_second INT, burst_size INT, rate_window_ms INT"
)
THROTTLE_DECISIONS_SCHEMA = (
    "request_id BIGINT, fixed_allowed BOOLEAN, sliding_allowed BOOLEAN, token_allowed BOOLEAN,"
    " leaky_allowed BOOLEAN"
)


@contextmanager
def counted_reads(spark):
    """Count the actions that read each part of a stream's output, such as `journal/batch=0`."""
    df_class = type(spark.range(0))
    read_counts = Counter()

    def with_read_count(action):
        def wrapper(df, *args):
            paths = (file.partition("/out/")[2] for file in df.inputFiles())
            read_counts.update(
                {path.rpartition("/")[0].partition("-")[0] for path in paths}
            )
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "isEmpty"):
            patch.setattr(df_class, name, with_read_count(getattr(df_class, name)))
        patch.setattr(df_class, "write", property(with_read_count(df_class.write.fget)))
        yield read_counts


def make_request_log(spark, request_ids):
    """Build a synthetic request log for two APIs, with duplicates, nulls and missing API IDs."""
    responses = [
        (500, None),
        (429, None),
        (None, "Read timeout"),
        (200, None),
        (None, None),
    ]
    rows = []
    for request_id in request_ids:
        status, message = responses[request_id % 5]
        api_id = None if request_id < 4 else 2 if request_id % 7 == 0 else 1
        ts = START_TIME + timedelta(
            seconds=request_id // 20 * 40, milliseconds=request_id * 300
        )
        rows.append((request_id, api_id, ts, status, None, message))
    return table(spark, rows + rows[::3], REQUEST_LOG_SCHEMA).coalesce(1)


@pytest.fixture(scope="module")
def late_log(spark):
    """Return four batches: on-time, late, empty, and more late rows within the replayed range."""
    first_late_ids = {21, 22, 30}
    second_late_ids = {45, 49, 50}
    ids_per_batch = [
        set(range(60)) - first_late_ids - second_late_ids,
        first_late_ids | {5, 6},
        set(),
        second_late_ids | {21, 60, 61},
    ]
    return [
        make_request_log(spark, sorted(request_ids)) for request_ids in ids_per_batch
    ]


@pytest.mark.parametrize("hot_rows, passes", [(1000, 2), (12, 3)])
def test_rate_limiters_share_scans_of_replayed_batch(
    spark, late_log, tmp_path, hot_rows, passes
):
    configs_df = table(
        spark,
        [(1, 1, 3, 2000), (1, 1, 3, 2000), (2, None, 0, None)],
        RATE_LIMITS_SCHEMA,
    )
    with setting(spark, HOT_KEY_ROWS_CONF, hot_rows), counted_reads(
        spark
    ) as read_counts:
        run = run_stream_incrementally(
            spark,
            REQUESTS,
            late_log,
            lambda df, r: requests.throttle(df, configs_df, r),
            tmp_path,
        )
    log_df = make_request_log(spark, range(4, 62))
    algorithms = ("fixed_window", "sliding_window", "token_bucket", "leaky_bucket")
    decisions = [
        dict(
            collect_rows(
                getattr(throttling, name)(log_df, configs_df).select(
                    "request_id", "allowed"
                )
            )
        )
        for name in algorithms
    ]
    expected = [
        (request_id, *(allowed[request_id] for allowed in decisions))
        for request_id in range(4, 62)
    ]
    assert_same_rows(
        collect_rows(run.sink(spark, "verdicts", THROTTLE_DECISIONS_SCHEMA)), expected
    )
    assert read_counts["limiters/v0000000002"] == 1
    assert read_counts["journal/batch=3"] == passes


@pytest.mark.parametrize("hot_rows, passes", [(1000, 2), (12, 3)])
def test_breaker_state_is_restored_from_single_summary(
    spark, late_log, tmp_path, hot_rows, passes
):
    with setting(spark, HOT_KEY_ROWS_CONF, hot_rows), counted_reads(
        spark
    ) as read_counts:
        run_stream_incrementally(
            spark, REQUESTS, late_log, requests.track_breakers, tmp_path
        )
    expected_df = breaker.compute_breaker_states(
        make_request_log(spark, range(62))
    ).filter("request_id IN (3, 56, 61)")
    actual_df = (
        SnapshotTable(spark, f"{tmp_path}/out/breakers")
        .latest()
        .select(*expected_df.columns)
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    assert read_counts["journal/batch=3"] == passes
    # Each of the two replays adds one scan of the first batch.
    assert read_counts["journal/batch=0"] == passes + 2


def test_late_request_with_null_api_id_does_not_trigger_replay(spark, tmp_path):
    batches = [make_request_log(spark, [0, 2, 3]), make_request_log(spark, [1])]
    run_stream_incrementally(
        spark, REQUESTS, batches, requests.track_breakers, tmp_path
    )
    assert not (tmp_path / "out" / "rewinds").exists()
    watermarks_df = SnapshotTable(spark, f"{tmp_path}/out/clocks").latest()
    assert collect_rows(watermarks_df.select("api_id", "clock.request_id")) == [
        (None, 3)
    ]


def test_dedup_replay_restores_only_open_windows_and_reads_state_once(spark, tmp_path):
    def make_batch(*rows):
        rows = [
            (
                record_id,
                api_id,
                None,
                None,
                payload,
                START_TIME + timedelta(minutes=minute),
            )
            for record_id, api_id, payload, minute in rows
        ]
        return table(spark, rows + rows[:1], RECORDS.schema).coalesce(1)

    # All payloads are synthetic, including the malformed one.
    a = '{"id": "a"}'
    b = '{"id": "b"}'
    c = '{"id": "c"}'
    malformed = '{"id": '
    batches = [
        make_batch(
            (1, 1, a, 0),
            (2, 1, b, 140),
            (3, 1, c, 141),
            (4, 1, b, 230),
            (5, None, a, 225),
        ),
        make_batch(
            (6, 1, b, 200), (7, 1, c, 200), (8, None, a, 226), (9, 1, None, 201)
        ),
        make_batch(),
        # These rows fall in an earlier window that the previous replay did not need.
        make_batch(
            (10, 1, a, 59), (11, 1, a, 60), (12, 1, malformed, 61), (6, 1, b, 200)
        ),
    ]
    with counted_reads(spark) as read_counts:
        run = run_stream_incrementally(
            spark, RECORDS, batches, records.drop_redeliveries, tmp_path
        )
    expected = [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (5, "a"),
        (6, "b"),
        (9, None),
        (11, "a"),
        (12, None),
    ]
    assert_same_rows(
        collect_rows(run.sink(spark, "kept", "record_id BIGINT, record_key STRING")),
        expected,
    )
    history_df = SnapshotTable(spark, f"{tmp_path}/out/recent_history").latest(before=2)
    assert sorted(collect_rows(history_df.select("record_id"))) == [
        (3,),
        (5,),
        (6,),
        (9,),
    ]
    assert read_counts["recent/v0000000002"] == 1
