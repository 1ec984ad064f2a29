"""Tests for the command-line interface and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from feedmill import __main__ as command_line
from feedmill.session import shared_folder
from feedmill.sinks.tables import SnapshotTable
from feedmill.sources.replay import replay_numbered_pages
from tests.models import MODELS
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)


def test_publishes_report_with_given_parameters(spark, sample, tmp_path, capsys):
    command_line.main(
        [
            "least_recent_keys",
            "--input",
            sample.folder,
            "--output",
            str(tmp_path),
            "--set",
            "cache_entries=8",
        ]
    )
    assert "eviction_rank" in capsys.readouterr().out
    ranks_df = (
        SnapshotTable(spark, f"{tmp_path}/result").latest().select("eviction_rank")
    )
    assert set(collect_rows(ranks_df)) == {(1,), (2,)}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_numbered_pages_can_be_replayed_as_a_source(spark, awkward):
    bodies_by_id = {row.response_id: row.body for row in awkward.responses}
    expected = [
        (row[3], row[2], bodies_by_id[row[3]])
        for row in MODELS["counted_page_read"](awkward)
    ]
    actual_df = replay_numbered_pages(spark, awkward.folder).select(
        "response_id", "page_no", "body"
    )
    assert_same_rows(collect_rows(actual_df), expected)
