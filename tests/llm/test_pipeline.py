"""End-to-end pipeline tests on injected dirty documents and edge-case rows."""

from unittest.mock import patch

import pytest

import corpus_pipeline
from feedmill.llm import corpus
from feedmill.sources.tables import Table
from tests.llm.samples import (
    replace_random_words,
    make_documents_df,
    make_multilingual_rows,
    make_edge_case_rows,
    generate_text,
    row,
)
from tests.llm.test_tokens import WORDS, expected_token_ids

LEAK = generate_text("leak", 14)
PASSAGE = generate_text("passage", 60)
CLEAN_ROWS = [
    row(n, generate_text(n, 300, lang), lang)
    for n, lang in enumerate(["north", "south"] * 10)
]
DIRTY_ROWS = [
    row(100, "ภาษาไทย", lang=None),
    row(101, CLEAN_ROWS[0][1]),
    row(102, replace_random_words(CLEAN_ROWS[2][1], 0, 3)),
    row(103, f"{generate_text(103, 80)}\n{PASSAGE}"),
    row(104, f"{generate_text(104, 80)}.{PASSAGE}"),
    row(105, f"{generate_text(105, 80)} [{LEAK}]"),
]


def run(spark, data_dir, rows):
    """Run the pipeline and return the output rows of each stage."""
    benchmark_df = spark.createDataFrame([(1, LEAK)], "item_id BIGINT, text STRING")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    # The declared schema would drop the extra columns that test for name collisions.
    with patch.object(corpus, "DOCUMENTS", Table("documents", docs_df.schema.toDDL())):
        corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    return run(
        spark,
        tmp_path_factory.mktemp("pipeline"),
        CLEAN_ROWS + DIRTY_ROWS + make_edge_case_rows(),
    )


def test_each_stage_cleans_its_target_rows(stages):
    identified, doc_deduped, substring_deduped, decontaminated = (
        {r.doc_id: r.text for r in rows if r.doc_id in range(100, 106)}
        for rows in stages[:4]
    )
    assert identified.keys() == {101, 102, 103, 104, 105}
    assert doc_deduped == {doc_id: identified[doc_id] for doc_id in (103, 104, 105)}
    assert substring_deduped == doc_deduped | {104: f"{generate_text(104, 80)}."}
    assert decontaminated == substring_deduped | {105: f"{generate_text(105, 80)} []"}


def test_clean_documents_are_unchanged(stages):
    assert set(CLEAN_ROWS) <= {r[:5] for r in stages[3]}


def test_packs_all_remaining_tokens(stages):
    assert sum(p.length for p in stages[4]) == sum(
        len(expected_token_ids(WORDS, r.text, 1)) for r in stages[3]
    )


def test_thousand_languages_pass_all_stages(spark, tmp_path):
    rows = make_multilingual_rows(1000, words=3)
    *_, decontaminated, pieces = run(spark, tmp_path, rows)
    assert {r[:5] for r in decontaminated} == set(rows)
    assert {piece.doc_id for piece in pieces} == set(range(1000))


def test_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, []) == [[]] * 5
