"""Test benchmark decontamination against a brute-force n-gram search."""

import re
from collections import defaultdict

import numpy as np
import pytest

from feedmill.llm.decontamination import decontaminate, find_contamination
from feedmill.llm.fm_index import FmIndex, suffix_array
from tests.llm.samples import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    row,
    to_sorted_tuples,
)

BENCHMARK_ITEMS = [
    (2, generate_text("a", 30)),
    (10, f"{generate_text('a', 14)} {generate_text('b', 12, 'south')}"),
    (3, "Tiny item!"),
    (3, generate_text("c", 11, "east")),
    (None, generate_text("d", 10)),
    (4, None),
    (5, " ... "),
    (6, "og " * 12),
]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def build_phrase_index(items):
    phrase_index = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - 9, 1) if tokens else 0):
            phrase_index[tuple(tokens[start : start + 10])].add(item_id)
    return phrase_index


def brute_force(doc_id, text, phrase_index=build_phrase_index(BENCHMARK_ITEMS)):
    tokens = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for width in set(map(len, phrase_index)):
        for start in range(len(tokens) - width + 1):
            if item_ids := phrase_index.get(tuple(tokens[start : start + width])):
                matched_positions |= set(range(start, start + width))
                matched_item_ids |= item_ids - {None}
    return (
        doc_id,
        len(tokens),
        len(matched_positions),
        sorted(map(str, matched_item_ids)),
    )


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1], "item_id BIGINT, text STRING"
    )


@pytest.mark.parametrize("benchmark_bytes", [1 << 20, 300])
def test_find_contamination_matches_brute_force(spark, benchmark, benchmark_bytes):
    item_words = generate_text("a", 30).split()
    texts = [
        f"{generate_text(1, 9)} {', '.join(item_words).upper()}. {generate_text(2, 9)} {' '.join(item_words[3:13])}",
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        f"TINY-item tiny {generate_text('c', 11, 'east')}\n{generate_text('d', 10)}",
        "og " * 500,
        f"{generate_text(3, 200_000)} tiny item",
    ]
    rows = [row(n, text) for n, text in enumerate(texts)] + make_edge_case_rows()
    result_df = find_contamination(
        make_documents_df(spark, rows, 1), benchmark, 10, benchmark_bytes
    ).drop("spans")
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force(*r[:2]) for r in rows
    )


def test_removes_contaminated_spans_and_preserves_clean_documents(spark, benchmark):
    leaked_text = generate_text("a", 30)
    rows = [
        row(1, "clean"),
        row(2, f"é before ({leaked_text}) after"),
        row(3, leaked_text),
        row(4, None),
    ]
    docs_df = make_documents_df(spark, rows, 1)
    clean_df = decontaminate(docs_df, benchmark)
    assert clean_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(clean_df.select("doc_id", "text", "n_chars").collect()) == [
        (1, "clean", 5),
        (2, "é before () after", 17),
        (4, None, None),
    ]


def test_handles_empty_inputs(spark, benchmark):
    assert find_contamination(make_documents_df(spark, []), benchmark).collect() == []
    result_df = find_contamination(
        make_documents_df(spark, [row(1, "a b")]), benchmark.limit(0)
    )
    assert to_sorted_tuples(result_df.collect()) == [(1, 2, 0, [], [])]


@pytest.mark.parametrize("alphabet", [1, 2, 5, 40])
def test_fm_index_locates_all_occurrences(alphabet):
    text = np.append(np.random.default_rng(alphabet).integers(1, alphabet + 1, 300), 0)
    symbols = text.tolist()
    assert suffix_array(text).tolist() == sorted(range(301), key=lambda i: symbols[i:])
    index = FmIndex(text)
    starts = np.arange(0, 290, 7)
    lengths = np.arange(42) % 6 + 1
    for start, length, first, count in zip(
        starts, lengths, *index.search(text, starts, lengths)
    ):
        expected = [
            i for i in range(301) if symbols[i : i + length] == symbols[start:][:length]
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_sharded_benchmark_leaves_no_intermediate_files(
    spark, benchmark, tmp_path, monkeypatch
):
    monkeypatch.setattr("feedmill.session.shared_folder", lambda _: str(tmp_path))
    clean_df = decontaminate(
        make_documents_df(spark, [row(1, f"é ({generate_text('a', 30)})")]),
        benchmark,
        10,
        200,
    )
    assert [r.text for r in clean_df.collect()] == ["é ()"]
    assert [path.name in clean_df.inputFiles()[0] for path in tmp_path.iterdir()] == [
        True
    ]
