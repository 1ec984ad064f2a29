"""Tests that reruns after late-arriving data or config changes match a fresh run or raise."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pytest

from feedmill.catalog import jobs
from feedmill.sinks.editions import read_current
from feedmill.sinks.tables import SnapshotTable
from feedmill.sources.intake import IncrementalLoad
from feedmill.sources.tables import CONFIGS
from tests.support import copy_tables, collect_rows, run_job, replace_columns

JOBS = jobs()

# Jobs that update existing output, mapped to the tables that must match a fresh run afterwards.
UPSERTED_TABLES_BY_JOB = {
    "ingest_to_topics": ["topics", "quarantine"],
    "odata_ingest": ["topics", "offsets"],
    "snapshot_incremental_load": ["topics", "offsets"],
    "binary_ingest": ["topics", "stray_records"],
    "chained_ingest": ["topics", "held_pages"],
    "checked_ingest": ["examined", "dead_letters", "counts"],
    "order_feed_transform": ["orders", "stray_records"],
    "odata_delta_upsert": ["quarantine"],
    "split_rejects": ["accepted", "rejects"],
    "dead_letter_export": ["dead_letters"],
    "dead_letter_redrive": ["requests", "parked"],
    "avro_record_sink": ["topics"],
    "record_dedup": ["kept"],
    "schema_evolution": ["versions"],
}

# These columns differ between runs because they hold processing times or randomized ciphertext.
NONDETERMINISTIC_COLUMNS = (
    "value",
    "body",
    "record_json",
    "response_payload",
    "processed_at",
    "ingested_at",
)


def normalize_rows(rows):
    return sorted(
        collect_rows(
            rows.select(sorted(set(rows.columns) - set(NONDETERMINISTIC_COLUMNS)))
        ),
        key=repr,
    )


def read_output_table(spark, folder, name):
    return SnapshotTable(spark, f"{folder}/{name}").latest() or read_current(
        spark, str(folder), name
    )


def misconfigured(configs):
    """Give every other API a wrong data pointer or topic, and drop the second API's config."""
    pointers = configs["data_pointer"].to_pylist()
    topics = configs["topic"].to_pylist()
    pointers[::4], topics[2::4] = ["/wrong"] * len(pointers[::4]), ["old"] * len(
        topics[2::4]
    )
    modified_configs = replace_columns(configs, data_pointer=pointers, topic=topics)
    return modified_configs.filter([i != 1 for i in range(len(configs))])


def without_late_rows(rows):
    return rows.filter(pc.not_equal(pc.bit_wise_and(rows[0], 3), 1))


@pytest.fixture(scope="module")
def earlier(awkward, tmp_path_factory):
    """Copy the edge-case tables with incorrect configs and a quarter of the rows yet to arrive."""
    return copy_tables(
        awkward.folder,
        tmp_path_factory.mktemp("earlier"),
        api_configs=misconfigured,
        api_responses=without_late_rows,
        api_records=without_late_rows,
    )


@pytest.fixture(scope="module")
def outputs(request, spark, awkward, earlier, tmp_path_factory):
    """Yield futures for each selected job's result and tables after a rerun and a fresh run."""

    def run_and_collect(name, output_dir, *folders):
        for folder in folders:
            result_df = run_job(JOBS[name], spark, folder, output_dir=str(output_dir))
        return [
            normalize_rows(rows)
            for rows in (
                result_df,
                *(
                    read_output_table(spark, output_dir, table)
                    for table in UPSERTED_TABLES_BY_JOB[name]
                ),
            )
        ]

    selected_tests = [
        item for item in request.session.items if "outputs" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: [
                pool.submit(
                    run_and_collect,
                    name,
                    tmp_path_factory.mktemp(name) / "out",
                    *folders,
                )
                for folders in ([earlier, awkward.folder], [awkward.folder])
            ]
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


@pytest.mark.parametrize("name", UPSERTED_TABLES_BY_JOB)
def test_rerun_matches_fresh_run(outputs, name):
    rerun, fresh = (future.result() for future in outputs[name])
    assert rerun == fresh and all(fresh)


@pytest.mark.parametrize("name", ["stream_ingest_restart", "stream_dead_letter_split"])
def test_stream_restart_rejects_changed_config(spark, awkward, earlier, tmp_path, name):
    empty_input = copy_tables(
        earlier,
        tmp_path / "in",
        api_responses=lambda t: t[:0],
        api_records=lambda t: t[:0],
    )
    run_job(JOBS[name], spark, empty_input, output_dir=f"{tmp_path}/out", batches=0)
    with pytest.raises(ValueError, match="different settings for api_id"):
        run_job(
            JOBS[name], spark, awkward.folder, output_dir=f"{tmp_path}/out", batches=0
        )


def test_config_change_reprocesses_only_affected_apis(
    spark, sample, tmp_path, monkeypatch
):
    body = """{"a": [{"id": 1, "n": "\\u0078"}, {"id": 2}, {"id": 3}],
        "b": [{"id":1,"n":"x"}, {"id":5}]}"""
    settings = {
        "topic": ["t"] * 2,
        "data_pointer": ["/a"] * 2,
        "offset_pointer": ["/id"] * 2,
    }
    settings |= {"api_id": [1, 2], "encryption_rules": ["n:AES_GCM"] * 2}
    pages = {"response_id": [1, 2], "api_id": [1, 2], "status_code": [200] * 2}
    output_dir = tmp_path / "out"

    def replay(bodies=(body, body), **overrides):
        folder = copy_tables(
            sample.folder,
            tmp_path / "in",
            api_configs=lambda rows: replace_columns(rows[:2], **settings | overrides),
            api_responses=lambda rows: replace_columns(rows[:2], **pages, body=bodies),
        )
        rows = sorted(
            collect_rows(
                run_job(
                    JOBS["replay_changed_settings"],
                    spark,
                    folder,
                    output_dir=output_dir,
                )
            )
        )
        assert [row[3] for row in rows if row[0] == 2] == ["UNCHANGED"] * 3
        return [(row[3], row[6]) for row in rows if row[0] == 1]

    def read_delivered_keys():
        topics_df = read_current(spark, str(output_dir), "topics").filter("api_id = 1")
        return sorted(collect_rows(topics_df.select("topic", "record_key")))

    assert replay() == [("UNCHANGED", key) for key in "123"]
    # Corrupt the unchanged API's page to verify that it is not read again.
    expected = [("UNCHANGED", "1"), ("REPLACED", "5"), ("WITHDRAWN", None)]
    for _ in range(2):
        assert replay([body, "{"], data_pointer=["/b", "/a"]) == expected
    assert read_delivered_keys() == [("t", "1"), ("t", "5")]
    corrections_df = spark.read.parquet(f"{output_dir}/corrections").select(
        "change", "change_type", "value"
    )
    assert sorted(collect_rows(corrections_df)) == [
        (1, "REPLACED", '{"id":5}'),
        (1, "WITHDRAWN", None),
    ]

    original_append = IncrementalLoad.append

    def fail_on_ledger_write(load, table, *args):
        if table == "ledger":
            raise OSError("A power cut, made up for the test.")
        return original_append(load, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(IncrementalLoad, "append", fail_on_ledger_write)
        replay(topic=["other", "t"])
    assert read_delivered_keys() == [("t", "1"), ("t", "5")]
    assert replay() == [("UNCHANGED", "1"), ("REPLACED", "2"), ("ADDED", "3")]
    assert read_delivered_keys() == [("t", key) for key in "123"]


def test_changed_api_is_reprocessed_for_all_dates(spark, awkward, tmp_path):
    def load_response_ids(configs, dates):
        load = IncrementalLoad(
            spark, awkward.folder, f"{tmp_path}/out", dates, configs=configs
        )
        rows = load.responses().join(
            load.configs.select("api_id", "edition"), "api_id", "left"
        )
        with load.settling(rows, quarantine=False):
            return {
                response_id
                for (response_id,) in collect_rows(rows.select("response_id"))
            }

    configs = CONFIGS.read(spark, awkward.folder)
    assert len(load_response_ids(configs, None)) == len(awkward.responses)
    modified_configs = configs.replace(awkward.apis[1].topic, "moved", "topic")
    assert load_response_ids(modified_configs, ["2025-05-14", "2025-05-14"]) == {
        row.response_id
        for row in awkward.responses
        if row.api and row.api.topic == awkward.apis[1].topic
    }


def test_missing_default_filter_blocks_all_records(spark, sample, tmp_path):
    folder = copy_tables(
        sample.folder,
        tmp_path,
        filter_rules=lambda t: t.filter(pc.field("filter_name") != "paid"),
    )
    orders_df = JOBS["transform_records"](spark, str(folder)).filter("entity = 'order'")
    assert set(collect_rows(orders_df.select("outcome"))) - {("UNREADABLE",)} == {
        ("NO_FILTER",)
    }


def test_custom_step_rerun_uses_updated_processor(spark, sample, tmp_path):
    for size in (3, 1):
        totals_df = JOBS["custom_record_step"](
            spark,
            sample.folder,
            str(tmp_path),
            lambda payloads, size=size: ["x" * size] * len(payloads),
        )
        assert all(row.bytes_out == size * row.processed for row in totals_df.collect())
