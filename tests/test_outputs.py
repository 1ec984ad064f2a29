"""Tests for the jobs' side outputs and rerun behavior."""

import base64
import json
from collections import Counter
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from feedmill import keys
from feedmill.catalog import get_reference_sql, jobs
from feedmill.operators import failures
from feedmill.sinks.tables import SnapshotTable
from feedmill.sources.intake import IncrementalLoad
from tests.models import MODELS, aes
from tests.models import common as c
from tests.models.pages import items, get_record_key, parse_odata_link, same_json
from tests.support import assert_same_rows, copy_tables, collect_rows, run_job

JOBS = jobs()


@pytest.fixture
def run(spark, awkward, tmp_path):
    """Run jobs into one shared output folder, using the edge-case tables by default."""

    def run_by_name(name, folder=awkward.folder, **options):
        return run_job(
            JOBS[name], spark, folder, output_dir=str(tmp_path / "out"), **options
        )

    return run_by_name


@pytest.fixture
def written(spark, tmp_path):
    """Read selected columns from an output table, using its latest snapshot if it has one."""

    def read_output(name, *columns):
        path = str(tmp_path / "out" / name)
        return collect_rows(
            (SnapshotTable(spark, path).latest() or spark.read.parquet(path)).select(
                *columns
            )
        )

    return read_output


def first_half(rows):
    return rows.slice(0, len(rows) // 2)


def test_incremental_ingest_does_not_duplicate_records(run, written, awkward, tmp_path):
    run(
        "ingest_to_topics",
        copy_tables(awkward.folder, tmp_path / "half", api_responses=first_half),
    )
    assert_same_rows(
        collect_rows(run("ingest_to_topics")), MODELS["ingest_to_topics"](awkward)
    )

    responses = {row.response_id: row for row in awkward.responses}
    non_odata_ids = {
        i
        for i, row in responses.items()
        if not row.api or row.api.offset_mode != "ODATA_PAGINATION"
    }
    rejected = [
        (i, outcome)
        for i, _, outcome, is_rejected, _ in MODELS["split_rejects"](awkward)
        if is_rejected and i in non_odata_ids
    ]
    assert_same_rows(written("quarantine", "response_id", "reason"), rejected)
    for response_id, body, encrypted in written(
        "quarantine", "response_id", "body", "sealed"
    ):
        row = responses[response_id]
        assert encrypted == (not row.api or bool(row.api.encryption_rules))
        assert (
            len(body or "") > 5000
            or (aes.decrypt_text(body) if encrypted else body) == row.body
        )


def test_odata_offsets_come_from_last_page_even_if_empty(run, written, awkward):
    run("odata_ingest")
    last_pages = {
        page.api_id: page
        for page in awkward.pages_where("offset_mode", "ODATA_PAGINATION")
    }
    expected = [
        (api_id, page.response_id, parse_odata_link(page)[1])
        for api_id, page in last_pages.items()
    ]
    assert_same_rows(written("offsets", "api_id", "response_id", "link_type"), expected)


def test_incremental_load_stores_latest_offsets(run, written, awkward):
    run("snapshot_incremental_load")
    expected_rows = MODELS["snapshot_incremental_load"](awkward)
    assert dict(written("offsets", "api_id", "offset_value")) == {
        row[2]: row[3] for row in expected_rows if row[3]
    }
    rejected = rejects(awkward, "offset_mode", "SNAPSHOT_PAGINATION")
    assert_same_rows(written("quarantine", "response_id", "reason"), rejected)


def test_orphaned_child_pages_are_held(run, written, awkward):
    matched_ids = {row[0] for row in collect_rows(run("chained_ingest"))}
    held_ids = {response_id for (response_id,) in written("held_pages", "response_id")}
    child_ids = {
        page.response_id
        for page in awkward.pages
        if page.api.parent_api_id is not None and page.items
    }
    assert held_ids & child_ids == child_ids - matched_ids
    broken_chains = [
        row[:2] for row in MODELS["chain_dependency_check"](awkward) if row[1] != "OK"
    ]
    assert_same_rows(written("broken_chains", "api_id", "verdict"), broken_chains)


def test_checked_ingest_detects_row_count_mismatch(
    spark, run, written, sample, tmp_path
):
    run("checked_ingest", sample.folder)
    counts_df = run("checked_ingest", sample.folder)
    assert (
        len(written("topics", "value")) == counts_df.agg(F.sum("delivered")).first()[0]
    )

    path = str(tmp_path / "out" / "topics")
    spark.read.parquet(path).limit(1).write.mode("append").partitionBy("topic").parquet(
        path
    )
    with pytest.raises(RuntimeError, match="differ from the counts"):
        run("checked_ingest", sample.folder)


def test_error_policy_outputs_match_counts_after_late_arriving_failures(
    run, written, awkward, tmp_path
):
    def filter_successful(rows):
        return rows.filter(pc.field("status_code") == 200)

    run(
        "multi_api_error_policy",
        copy_tables(awkward.folder, tmp_path / "in", api_responses=filter_successful),
    )
    delivered_count, failed_count = (
        run("multi_api_error_policy")
        .selectExpr("sum(delivered)", "sum(ignored + fatal)")
        .first()
    )
    assert (len(written("delivered", "api_id")), len(written("errors", "api_id"))) == (
        delivered_count,
        failed_count,
    )


def test_dead_letters_mask_headers_and_use_key_strategy(run, written):
    run("dead_letter_export", key_strategy="connector_task")
    for key, connector, task, headers in written(
        "dead_letters", "dlq_key", "connector_name", "task_no", "request_headers"
    ):
        assert key == f"{connector}_{task}"
        assert all(
            "*" in h["value"]
            for h in headers or ()
            if (h["name"] or "").lower() == "x-api-key"
        )
    with pytest.raises(ValueError, match="strategy"):
        failures.dead_letters(None, "unheard of")


@pytest.mark.parametrize(
    "name", ["odata_delta_upsert", "lead_feed_transform", "split_rejects"]
)
def test_job_is_idempotent(run, name):
    first_run_rows = collect_rows(run(name))
    assert_same_rows(collect_rows(run(name)), first_run_rows)


def test_rerunning_a_date_overwrites_only_that_date(run, awkward, tmp_path):
    before = collect_rows(run("service_level_report"))
    single_api_folder = copy_tables(
        awkward.folder,
        tmp_path / "in",
        request_log=lambda t: t.filter(pc.field("api_id") == 1),
    )
    after = collect_rows(
        run("service_level_report", single_api_folder, date="2025-05-14")
    )
    assert_same_rows(
        after, [row for row in before if row[0] == 1 or row[1] != date(2025, 5, 14)]
    )


def test_land_dumps_deduplicates_and_quarantines_malformed_lines(
    run, written, tmp_path
):
    # Both the responses and the corruption of their lines are synthetic.
    def make_line(response_id, **fields):
        return json.dumps(
            {
                "response_id": response_id,
                "api_id": 1,
                "requested_at": "2025-05-13T23:59:59.999999Z",
            }
            | fields
        )

    valid_lines = [
        make_line(1, body='{"cut\r\n 📦'),
        make_line(2, body="", response_headers=[]),
        make_line(3),
    ]
    malformed_lines = [
        make_line(4)[:30],
        make_line(5) + make_line(6),
        make_line(7, status_code="fine"),
        make_line(None),
        "[]",
        "null",
        "plain text",
    ]
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps" / "a.jsonl").write_text(
        "\n".join(valid_lines + malformed_lines + valid_lines)
    )
    for _ in range(2):
        landed_df = run("land_dumps", tmp_path / "dumps")
    actual_df = landed_df.select(
        "response_id",
        "body",
        "response_headers",
        "request_date",
        F.unix_micros("requested_at") % 10,
    )
    day = date(2025, 5, 13)
    assert_same_rows(
        collect_rows(actual_df),
        [
            (1, '{"cut\r\n 📦', None, day, 9),
            (2, "", [], day, 9),
            (3, None, None, day, 9),
        ],
    )
    assert sorted(written("unreadable_lines", "line")) == sorted(
        (line,) for line in malformed_lines
    )


def test_sensor_feed_counts_reconcile_with_input(run, written, awkward):
    output_count = run("sensor_feed_transform").count()
    input_count = sum(row.entity == "reading" for row in awkward.records)
    object_count = len(awkward.objects("reading"))
    assert written("counts", "*") == [
        (
            input_count,
            object_count - output_count,
            input_count - object_count,
            output_count,
        )
    ]


def test_order_feed_retains_invalid_records_and_values(run, written, awkward):
    run("order_feed_transform")
    pages = {page.response_id: page for page in awkward.pages_where("entity", "order")}
    non_object_keys = [
        (i, n)
        for i in pages
        for n, item in enumerate(pages[i].items)
        if not isinstance(item, dict)
    ]
    assert_same_rows(
        written("stray_records", "response_id", "record_seq"), non_object_keys
    )
    source_fields = {
        "order_id": "id",
        "order_date": "updated_at",
        "amount": "total_price",
    }
    problems = written("orders", "response_id", "record_seq", F.inline("problems"))
    assert problems
    for response_id, seq, target, _, failed_text in problems:
        assert same_json(
            c.parse(failed_text),
            c.parse(c.text(pages[response_id].items[seq][source_fields[target]])),
        )


def test_lead_feed_writes_nested_json_and_preserves_nulls(
    run, written, awkward, tmp_path
):
    run("lead_feed_transform")
    lead_count = sum(row.entity == "lead" for row in awkward.records)
    assert (
        len(written("quarantine", "reason"))
        == lead_count - len(awkward.objects("lead"))
        > 0
    )
    files = (tmp_path / "out" / "leads").glob("*.json")
    people = [
        json.loads(line)["person"]
        for file in files
        for line in file.read_text().splitlines()
    ]
    assert {tuple(person["name"]) for person in people} == {("given", "family")}
    assert None in {person["name"]["family"] for person in people}


def test_avro_sink_writes_schema_file(run, written, awkward, tmp_path):
    run("avro_record_sink")
    schema = json.loads((tmp_path / "out" / "Reading.avsc").read_text())
    assert [field["name"] for field in schema["fields"]] == [
        "id",
        "sensor_id",
        "temperature",
        "status",
    ]
    assert set(written("quarantine", "reason")) <= {
        ("NO_PAYLOAD",),
        ("DATA_FORMAT",),
        ("NOT_AN_OBJECT",),
    }


def test_start_check_writes_rejected_revisions_and_violation_counts(run, written):
    revisions = collect_rows(run("connector_start_check"))
    assert len(written("refused", "revision")) == sum(not row[4] for row in revisions)
    code_counts = Counter(
        code for _, _, errors, warnings, _ in revisions for code in errors + warnings
    )
    assert dict(written("counts", "code", "violations")) == code_counts


def copy_tables_with_body(tables, folder, body, encryption_rules):
    """Copy the tables, giving every row the same body, payload or encryption rules."""

    def set_constant_columns(**values):
        def transform(rows):
            for name, value in values.items():
                column = pa.array([value] * len(rows), pa.string())
                rows = rows.set_column(rows.schema.get_field_index(name), name, column)
            return rows[:40]

        return transform

    return copy_tables(
        tables.folder,
        folder,
        api_responses=set_constant_columns(body=f"[{body}]"),
        api_records=set_constant_columns(payload=body),
        api_configs=set_constant_columns(
            encryption_rules=encryption_rules, data_pointer=None
        ),
    )


@pytest.mark.parametrize(
    "name, table, column",
    [
        ("ingest_to_topics", "topics", "value"),
        ("odata_ingest", "topics", "value"),
    ],
)
def test_ingest_preserves_raw_json_without_leaking_plaintext_id(
    run, written, awkward, tmp_path, name, table, column
):
    body = (
        f'{{"z": {"1234567890" * 4}123, "id": "made-up-id", "a": [1e400, 1.50, 10.0]}}'
    )
    run(name, copy_tables_with_body(awkward, tmp_path / "in", body, "id:DETERMINISTIC"))
    assert set(written(table, column)) == {
        (body.replace("made-up-id", aes.encrypt_text("made-up-id")),)
    }
    assert "made-up-id" not in str(
        written(table, F.struct("*").dropFields("source_offset"))
    )

    with pytest.raises(ValueError, match="different settings for api_id"):
        run(
            name,
            copy_tables_with_body(
                awkward, tmp_path / "in", body, "id:DETERMINISTIC,z:AES_GCM"
            ),
        )
    with pytest.raises(ValueError, match="different keys"):
        run(name, tmp_path / "in", key=aes.NEW_KEY)


def test_changed_validation_rules_require_new_output_folder(run, written, awkward):
    failure_counts = Counter(row[1:3] for row in collect_rows(run("validate_values")))
    assert {row[:2]: row[2] for row in written("counts", "*")} == failure_counts
    with pytest.raises(ValueError, match="different limits"):
        run("validate_values", entity="lead")


def test_run_parses_only_new_responses_in_date_range(run, written, awkward, tmp_path):
    run("odata_ingest", dates=["2025-05-13", "2025-05-13"])
    assert {ts.astimezone(UTC).day for (ts,) in written("ledger", "requested_at")} == {
        13
    }

    def corrupt_processed_bodies(rows):
        is_processed = pc.less(rows["requested_at"], datetime(2025, 5, 14, tzinfo=UTC))
        return rows.set_column(
            rows.schema.get_field_index("body"),
            "body",
            pc.if_else(is_processed, "{", rows["body"]),
        )

    actual_df = run(
        "odata_ingest",
        copy_tables(
            awkward.folder, tmp_path / "in", api_responses=corrupt_processed_bodies
        ),
    )
    assert_same_rows(collect_rows(actual_df), MODELS["odata_ingest"](awkward))
    assert_same_rows(
        written("quarantine", "response_id", "reason"),
        rejects(awkward, "offset_mode", "ODATA_PAGINATION"),
    )


def rejects(tables, setting, value):
    api_ids = {
        api_id for api_id, api in tables.apis.items() if getattr(api, setting) == value
    }
    return [
        (row[0], row[2])
        for row in MODELS["split_rejects"](tables)
        if row[3] and row[1] in api_ids
    ]


def test_rerun_recovers_from_crash_before_ledger_write(
    run, written, awkward, monkeypatch
):
    original_append = IncrementalLoad.append

    def fail_on_ledger_write(load, table, *args):
        if table == "ledger":
            raise OSError("A power cut, made up for the test.")
        return original_append(load, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(IncrementalLoad, "append", fail_on_ledger_write)
        run("order_feed_transform")
    assert_same_rows(
        collect_rows(run("order_feed_transform")),
        MODELS["order_feed_transform"](awkward),
    )
    assert_same_rows(
        written("quarantine", "response_id", "reason"),
        rejects(awkward, "entity", "order"),
    )


def test_api_health_counts_circuit_breaker_states(run, written):
    state_counts = Counter(row[3] for row in collect_rows(run("api_health")))
    assert dict(written("breaker_counts", "*")) == state_counts
    assert (
        Counter(row[3] for row in collect_rows(run("api_health", own_breakers=True)))
        != state_counts
    )


def test_odata_records_without_an_id_are_quarantined(run, written, awkward):
    run("odata_delta_upsert")
    records = items(awkward.pages_where("offset_mode", "ODATA_PAGINATION"))
    expected = [
        (page.response_id, seq)
        for page, seq, item in records
        if get_record_key(item) is None
    ]
    assert_same_rows(written("quarantine", "response_id", "record_seq"), expected)


def test_binary_messages_decode_with_referenced_schema(
    spark, run, written, awkward, tmp_path
):
    ingested_keys = {row[:2] for row in collect_rows(run("binary_ingest"))}
    avro = spark._jvm.org.apache.avro
    for schema_file, value in dict(written("topics", "schema_file", "value")).items():
        schema_text = (tmp_path / "out" / "schemas" / schema_file).read_text()
        if schema_file.endswith(".avsc"):
            decoder = avro.io.DecoderFactory.get().binaryDecoder(value, None)
            avro.generic.GenericDatumReader(
                avro.Schema.Parser().parse(schema_text)
            ).read(None, decoder)
            assert decoder.isEnd()

    binary_pages = [
        page
        for page in awkward.pages
        if awkward.option(page.api_id, "output_format") in ("AVRO", "PROTOBUF")
    ]
    all_keys = {(page.response_id, seq) for page, seq, _ in items(binary_pages)}
    assert (
        set(written("stray_records", "response_id", "record_seq"))
        == all_keys - ingested_keys
    )
    links = {
        row[:2]: row[5]
        for row in MODELS["odata_ingest"](awkward)
        if row[:2] in ingested_keys
    }
    offsets = {
        row[:2]: row[2]
        for row in written("topics", "response_id", "record_seq", "source_offset")
    }
    assert (
        links and links.items() <= offsets.items() and written("quarantine", "reason")
    )


def test_each_invalid_api_config_key_has_a_reason(run, written):
    invalid_keys = [
        (*row[:3], key)
        for row in collect_rows(run("api_start_check"))
        for key in row[3]
    ]
    assert sorted(row[:4] for row in written("refused", "*") if row[4]) == sorted(
        invalid_keys
    )


def test_deduplication_keeps_first_delivery_with_payload(run, written, awkward):
    first_ids = {row[0] for row in collect_rows(run("record_dedup")) if row[2] is None}
    expected = [
        (row.record_id, row.payload)
        for row in awkward.records
        if row.record_id in first_ids
    ]
    assert_same_rows(written("kept", "record_id", "payload"), expected)


def test_setting_violations_are_counted(run, written):
    violation_counts = Counter(
        row[3:] for row in collect_rows(run("setting_violations"))
    )
    assert {row[:2]: row[2] for row in written("counts", "*")} == violation_counts
