"""Test the report queries on the sample tables against brute-force reference implementations."""

import hashlib
import itertools
import shutil
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedmill.llm import queries
from tests.llm import (
    test_collocations,
    test_decontamination,
    test_divergence,
    test_jaccard,
    test_languages,
    test_licenses,
    test_ngram_model,
    test_periodic,
    test_repeats,
    test_secret_scan,
)
from tests.llm.samples import make_documents_df, row
from tests.llm.test_tokens import BYTES, WORDS, expected_token_ids


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def table(folder, name):
    columns = pq.read_table(f"{folder}/{name}.parquet").to_pydict()
    return sorted(zip(*columns.values()))


@pytest.fixture(scope="module")
def docs(folder):
    return table(folder, "documents")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def is_held_out(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2


def test_benchmark_overlap(spark, folder, docs):
    phrase_index = test_decontamination.build_phrase_index(table(folder, "benchmark"))
    expected = [
        test_decontamination.brute_force(*doc[:2], phrase_index) for doc in docs
    ]
    assert sorted(
        r[:6] for r in queries.benchmark_overlap(spark, folder).collect()
    ) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in expected
    ]


def test_near_duplicate_groups(spark, folder, docs):
    actual = queries.near_duplicate_groups(spark, folder).collect()
    assert sorted(map(tuple, actual)) == test_jaccard.brute_force(docs, 3, 0.9)


def test_quality_verdicts(spark, folder, docs):
    actual = sorted(queries.quality_verdicts(spark, folder).collect())
    assert [r[:7] for r in actual] == [test_divergence.counts(*doc[:2]) for doc in docs]
    assert [r.kept for r in actual] == list(test_divergence.verdicts(docs))
    high_quality_ids = {
        doc_id for doc_id, quality, _ in table(folder, "labels") if quality
    }
    assert all(r.kept != r.base_failed for r in actual if r.doc_id in high_quality_ids)


def test_packed_pieces(spark, folder, docs):
    token_ids = {doc[0]: expected_token_ids(WORDS, doc[1], 1) for doc in docs}
    pieces = queries.packed_pieces(spark, folder).collect()
    assert sum(p.length for p in pieces) == sum(map(len, token_ids.values()))
    assert all(
        p.ids_crc32 == crc32(token_ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )


def test_predicted_languages(spark, folder, docs):
    actual = sorted(queries.predicted_languages(spark, folder).collect())
    assert [r.held_out for r in actual] == [is_held_out(doc[0], 4) for doc in docs]
    assert (
        np.mean([r.lang_pred == doc[2] for r, doc in zip(actual, docs) if r.held_out])
        > 0.95
    )


def test_predicted_languages_match_brute_force(spark, folder, docs):
    training_rows = [r for r in docs if not is_held_out(r[0], 4)]
    actual = {r.doc_id: r for r in queries.predicted_languages(spark, folder).collect()}
    assert len(actual) == len(docs)
    for doc_id, language, score in test_languages.brute_force(training_rows, docs):
        assert actual[doc_id].lang_pred == language
        assert actual[doc_id].score == pytest.approx(score, abs=1e-4)


def test_token_file_digests(spark, folder, docs):
    token_ids = [expected_token_ids(BYTES, doc[1], 2) for doc in docs]
    starts = itertools.accumulate(map(len, token_ids), initial=0)
    assert sorted(map(tuple, queries.token_file_digests(spark, folder).collect())) == [
        (doc[0], start, len(ids), crc32(ids))
        for doc, ids, start in zip(docs, token_ids, starts)
    ]


def test_license_findings(spark, folder, docs):
    rows = sorted(queries.license_findings(spark, folder).collect())
    assert [r.licenses for r in rows] == [
        ",".join(test_licenses.brute_force(doc[1])) for doc in docs
    ]
    licensed_ids = {r.doc_id for r in rows if r.has_license}
    assert licensed_ids == {
        doc[0] for doc in docs if "Licen" in doc[1] or "rights reserved" in doc[1]
    }


def test_repeated_strings(spark, folder, docs):
    assert sorted(map(tuple, queries.repeated_strings(spark, folder).collect())) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, n_bytes, spans, retained_bytes in test_repeats.brute_force(
            docs, 100
        )
    ]


def test_language_model_scores(spark, folder, docs):
    training_rows = [doc for doc in docs if not is_held_out(doc[0], 7)]
    actual = sorted(queries.language_model_scores(spark, folder).collect())
    for r, expected in zip(
        actual, test_ngram_model.brute_force(training_rows, docs), strict=True
    ):
        assert (
            r.doc_id,
            r.n_tokens,
            r.n_known,
            pytest.approx(r.base_score),
        ) == expected[:4]
    assert actual[0].train_tokens == sum(r.n_tokens for r in actual if not r.held_out)
    assert sum(r.score - r.base_score for r in actual if r.held_out) > 0


def test_periodic_runs(spark, folder, docs):
    actual = sorted(map(tuple, queries.periodic_runs(spark, folder).collect()))
    assert actual == [test_periodic.brute_force(*doc[:2]) for doc in docs]


def test_top_collocations(spark, folder, docs):
    actual = sorted(map(tuple, queries.top_collocations(spark, folder).collect()))
    assert actual and actual == test_collocations.brute_force(docs)


def test_secret_findings(spark, folder, docs):
    def build_expected_row(doc_id, text):
        base_kinds = ("assign", "access", "hex")
        findings = [
            "{}:{}:{}".format(*match) for match in test_secret_scan.brute_force(text)
        ]
        counts = (
            sum(finding.startswith(kind) for finding in findings) for kind in base_kinds
        )
        digest = sha256(
            ",".join(
                finding for finding in findings if finding.startswith(base_kinds)
            ).encode()
        )
        return doc_id, *counts, digest, ",".join(findings)

    actual = sorted(map(tuple, queries.secret_findings(spark, folder).collect()))
    assert actual == [build_expected_row(*doc[:2]) for doc in docs]


@pytest.mark.parametrize(
    "report, results",
    [
        (queries.benchmark_overlap, (0, 0, 0, sha256(b""), False)),
        (queries.near_duplicate_groups, (0, 1)),
        (queries.quality_verdicts, (0, 0, 0, 0, 0, True, False)),
        (queries.packed_pieces, (0, 1, crc32([1]), 1, 0, 0)),
        (queries.predicted_languages, (False, "und", 0)),
        (queries.token_file_digests, (0, 1, crc32([2]))),
        (queries.license_findings, (False, "", 0)),
        (queries.repeated_strings, (0, 0, 0, sha256(b""))),
        (queries.language_model_scores, (True, 1, 0, 0, 0, 0)),
        (queries.periodic_runs, (0, None, None, None, None, sha256(b""), sha256(b""))),
        (queries.secret_findings, (0, 0, 0, sha256(b""), "")),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_table_with_only_null_text(spark, folder, tmp_path, report, results):
    shutil.copy(f"{folder}/benchmark.parquet", tmp_path)
    make_documents_df(spark, [row(1, None)], 1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (actual,) = report(spark, str(tmp_path)).collect()
    assert actual[1:][: len(results)] == results
