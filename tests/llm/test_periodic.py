"""Test periodic run detection against a brute-force scan of every period."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from feedmill.llm.periodic import (
    find_runs,
    find_periodic_runs,
    summarize_runs,
    collapse_runs,
)
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    row,
    to_sorted_tuples,
)


def brute_force_runs(words, min_words=12):
    """Return each run's start, length and smallest period, sorted by start and period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        is_match = np.pad(word_ids[period:] == word_ids[:-period], 1)
        starts, ends = np.flatnonzero(np.diff(is_match)).reshape(-1, 2).T
        is_long_enough = ends - starts + period >= max(min_words, 2 * period)
        for start, end in zip(
            starts[is_long_enough].tolist(), ends[is_long_enough].tolist()
        ):
            period_by_span.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def brute_force(doc_id, text):
    """Return the expected `summarize_runs` row for a document."""
    words = re.findall("[^ \t-\r]+", text or "")
    runs = brute_force_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    return (
        doc_id,
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4),
        *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_runs, collapsed_text)
        ),
        len(words),
    )


def detect_runs(symbols, min_words=12):
    starts, ends, periods = find_periodic_runs(
        np.array(symbols, np.uint64), len(symbols), min_words
    ).tolist()
    return [
        (start, end - start, period)
        for start, end, period in zip(starts, ends, periods)
    ]


def make_nested_repeats(rng, depth):
    """Generate a random sequence of nested repeats, some of them truncated."""
    if depth == 0:
        return rng.choices(range(3), k=rng.randint(1, 6))
    unit = [
        symbol
        for _ in range(rng.randint(1, 3))
        for symbol in make_nested_repeats(rng, depth - 1)
    ]
    return (unit * 4)[: rng.randint(len(unit), 4 * len(unit))]


def fibonacci(min_length):
    previous, current = [0], [0, 1]
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


HARD_CASES = {
    "fibonacci": fibonacci(4000),
    "thue-morse": [i.bit_count() % 2 for i in range(9000)],
    "squares around a seam": ([0, 1, 2] * 300 + [0, 1]) * 2,
    "one flaw": [0] * 700 + [1] + [0] * 700,
    "regular flaws": ([0] * 299 + [1]) * 5,
}


@pytest.mark.parametrize("name", HARD_CASES)
def test_highly_repetitive_sequences(name):
    assert detect_runs(HARD_CASES[name]) == brute_force_runs(HARD_CASES[name])


def test_random_nested_repeats():
    for seed in range(150):
        symbols = make_nested_repeats(random.Random(seed), 1 + seed % 4)
        min_words = (2, 12, 40)[seed % 3]
        assert detect_runs(symbols, min_words) == brute_force_runs(symbols, min_words)


def test_detects_exactly_two_repetitions_at_every_period_and_alignment():
    periods = [*range(6, 70), 255, 256, 257, 1023, 1024]
    for period, start in itertools.product(periods, range(0, 40, 3)):
        unit = list(range(period))
        prefix = list(range(2000, 2000 + start))
        assert detect_runs(prefix + 2 * unit) == [(start, 2 * period, period)]
        assert detect_runs(prefix + (2 * unit)[:-1] + [3000]) == []


def test_edge_case_rows_and_ties(spark):
    line = generate_text("line", 40)
    rows = make_edge_case_rows() + [
        row(1, "a " * 12 + "b c " * 6),
        row(2, "a " * 11),
        row(3, "a"),
        row(4, f"{line}\n{line}\t\t{line}"),
        row(5, f"{line} {line.upper()}"),
        row(6, line),
        row(7, line),
    ]
    actual = summarize_runs(find_runs(make_documents_df(spark, rows, 1))).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force(*r[:2]) for r in rows
    )
    assert [r[1:5] for r in actual if r.doc_id == 1] == [(2, 0, 12, 1)]


def test_collapsing_runs_preserves_surrounding_whitespace(spark):
    line = generate_text("line", 20, "south")
    docs_df = make_documents_df(
        spark, [row(1, f"Title\n\n{line}\n{line}\n{line}\n\nEnd "), row(2, None)]
    )
    collapsed_df = collapse_runs(docs_df)
    assert collapsed_df.columns == docs_df.columns
    assert sorted(r[:5] for r in collapsed_df.collect()) == [
        row(1, f"Title\n\n{line}\n\nEnd "),
        row(2, None),
    ]


def test_very_large_document(spark):
    unit = " ".join(f"word{i}" for i in range(700_000))
    (actual,) = find_runs(
        make_documents_df(spark, [row(1, f"{unit} {unit} {unit}{' na' * 10**6}")])
    ).collect()
    assert [*map(tuple, actual.runs)] == [
        (0, 2_100_000, 700_000),
        (2_100_000, 10**6, 1),
    ]
    assert actual.collapsed == f"{unit} na"


def test_empty_table(spark):
    assert summarize_runs(find_runs(make_documents_df(spark, []))).collect() == []
