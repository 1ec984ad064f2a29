"""Test substring deduplication against a brute-force scan that tracks every window seen."""

import random

import pytest

from feedmill.llm import buckets, doubling
from feedmill.llm.repeats import remove_repeats, deduplicate_substrings
from tests.llm.samples import (
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    row,
    to_sorted_tuples,
)
from tests.support import setting, table


def brute_force(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {r[:2] for r in rows}, key=lambda r: (r[0] is None, r[0] or 0)
    ):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + min_length))
            seen.add(window)
        bounds = [0, *(offset for span in spans for offset in span), len(data)]
        retained_bytes = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        results[doc_id, text] = (doc_id, len(data), spans, retained_bytes)
    return [results[r[:2]] for r in rows]


def assert_matches_brute_force(spark, rows, min_length=100, seed_length=32):
    actual = remove_repeats(
        make_documents_df(spark, rows), min_length, seed_length
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept))
        for r in actual
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force(rows, min_length))


def test_duplicates_shared_passages_and_edge_case_rows(spark):
    base = generate_text(1, 400, "south")
    passage = generate_text(2, 60, "east")
    rows = [row(5, base), row(3, base), row(7, "ab" * 200), row(8, passage * 3)]
    rows += [row(10 + n, replace_random_words(base, n, 12)) for n in range(20)]
    rows += [
        row(100 + n, f"{generate_text(n, 20)} {passage} {generate_text(-n, 9)}")
        for n in range(600)
    ]
    rows += [
        row(800, "y" * 100),
        row(801, "z" * 101),
        row(802, "short"),
        row(803, "short"),
    ]
    rows += [row(804, "Q" + generate_text("long", 40_000)[50:])]
    assert_matches_brute_force(spark, rows + make_edge_case_rows())


def test_length_threshold_is_exact_and_matches_do_not_span_documents(spark):
    text = generate_text(3, 100)
    excerpts = [
        text,
        f"<{text[:99]}>",
        f"[{text[100:200]}]",
        f"{'-' * 60}{text[300:360]}",
        text[360:420],
    ]
    assert_matches_brute_force(
        spark, [row(n, excerpt) for n, excerpt in enumerate(excerpts)]
    )


@pytest.mark.parametrize("length, seed", [(1, 1), (13, 2), (21, 9)])
def test_two_letter_alphabet(spark, length, seed):
    rng = random.Random(length)
    rows = [row(n, "".join(rng.choices("ab", k=rng.randrange(300)))) for n in range(60)]
    assert_matches_brute_force(spark, rows, length, seed)


def test_multi_stage_shuffle_of_fingerprints_and_seeds(spark, monkeypatch):
    monkeypatch.setattr(buckets, "FAN_OUT_BITS", 3)
    base = generate_text(1, 400, "south")
    assert_matches_brute_force(
        spark,
        [row(n, replace_random_words(base, n, 12)) for n in range(20)]
        + [row(99, "ab" * 200)],
    )


def test_overlapping_runs_across_blocks_and_batches(spark):
    rng = random.Random(0)
    base = generate_text(1, 300)

    def sample_excerpt():
        start = rng.randrange(len(base))
        return base[start : start + rng.randrange(400)] * rng.choice([1, 1, 3])

    rows = [
        row(n, f"{sample_excerpt()}{'=' * rng.randrange(130)}{sample_excerpt()}")
        for n in range(150)
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert_matches_brute_force(spark, rows)


def test_task_emits_one_rank_row_per_block_regardless_of_bucket_count(spark):
    text = generate_text(1, 400).encode()
    blocks_df = table(
        spark,
        [(block_id, text, [0], [len(text)]) for block_id in range(40)],
        "block BIGINT, data BINARY, offsets ARRAY<BIGINT>, sizes ARRAY<BIGINT>",
    )
    with setting(spark, "spark.sql.shuffle.partitions", 1):
        ranks = doubling._compute_initial_ranks(blocks_df, 32).toArrow()
    assert sorted(ranks["bucket"].to_pylist()) == list(range(40))


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0


def test_deduplication_preserves_columns_and_character_boundaries(spark):
    shared = generate_text(4, 40)
    rows = [
        row(1, f"é{shared}é"),
        row(2, f"own ũ{shared}è end"),
        row(3, shared),
        row(4, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = deduplicate_substrings(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text", "n_chars", "spans").collect()
    ) == [
        (1, rows[0][1], rows[0][4], "extra"),
        (2, "own  end", 8, "extra"),
        (4, None, None, "extra"),
    ]
