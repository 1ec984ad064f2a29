"""Test phrase counts and collocation mining against brute-force n-gram counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedmill.llm.collocations import mine_collocations, rank_collocations
from feedmill.llm.suffix_groups import count_phrases, plan_groups
from tests.llm.samples import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    row,
)

ROWS = [
    *make_edge_case_rows(),
    *(
        row(n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(["north", "south", "east"] * 8)
    ),
    row(100, "New  York\tCity. " * 9 + "new york, " * 2 + "york\ncity; of new", None),
    row(
        101,
        "Ad hoc! É é? ad hoc: vice versa\rAD HOC\x0bvice versa\x0cvice versa",
        "und",
    ),
    row(102, "na " * 3000, "with space"),
    *[row(103, "all rights reserved by its owner", "")] * 500,
]


def count_all_ngrams(rows, max_words=4):
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split("[.,;:!?\n-\r]", lower_ascii(text)):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def brute_force(rows, min_count=30, top_k=2000):
    counts = count_all_ngrams(rows)
    max_enclosing_counts = Counter()
    phrases_by_lang = {}
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    for (lang, words), count in candidates.items():
        for subphrase in {
            words[i:j] for j in range(len(words) + 1) for i in range(j)
        } - {words}:
            max_enclosing_counts[lang, subphrase] = max(
                max_enclosing_counts[lang, subphrase], count
            )
    for (lang, words), count in candidates.items():
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, part_counts = min(
            (2_000_000 * count // sum(pair), k, pair)
            for k, pair in enumerate(split_counts)
        )
        if 100 * max_enclosing_counts[lang, words] < 80 * count:
            phrases_by_lang.setdefault(lang, []).append(
                (" ".join(words), count, *part_counts, counts[lang, ()], score)
            )
    return sorted(
        (lang, rank, *collocation)
        for lang, phrases in phrases_by_lang.items()
        for rank, collocation in enumerate(
            sorted(phrases, key=lambda p: (-p[5], -p[1], p[0]))[:top_k], 1
        )
    )


@pytest.mark.parametrize(
    "depth, min_count, budget", [(4, 3, 1 << 20), (4, 3, 200), (2, 1, 500), (1, 5, 500)]
)
def test_counts_are_exact_under_any_budget(spark, depth, min_count, budget):
    actual = count_phrases(
        make_documents_df(spark, ROWS), depth, min_count, budget
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in count_all_ngrams(ROWS, depth).items()
        if count >= min_count or not words
    )


def test_plan_groups_respects_budget():
    loads = np.random.default_rng(0).zipf(1.5, (3, 1000))
    groups = plan_groups(loads, 100)
    assert ((groups < 0) == ((loads > 100) & [[True], [True], [False]])).all()
    for group in range(groups.max() + 1):
        group_loads = loads[groups == group]
        assert group_loads.sum() <= 100 or len(group_loads) == 1
        assert (groups == group).any(axis=1).sum() == 1


def test_collocations_match_brute_force_with_ties_and_edge_cases(spark):
    actual = sorted(
        map(
            tuple,
            mine_collocations(
                make_documents_df(spark, ROWS), min_count=3, top=50, budget=2000
            ).collect(),
        )
    )
    assert actual == brute_force(ROWS, 3, 50)
    assert [r[2] for r in actual if r[0] == "und"] == [
        "ad hoc",
        "vice versa",
        "new york city",
    ]


def test_handles_many_languages(spark):
    rng = random.Random(0)
    rows = [row(n, " ".join(rng.choices("ab", k=12)), f"lang{n}") for n in range(1000)]
    assert sorted(
        map(
            tuple,
            mine_collocations(make_documents_df(spark, rows), min_count=2).collect(),
        )
    ) == brute_force(rows, 2)


def test_scores_are_exact_when_intermediates_exceed_int64(spark):
    count, left, right = 2**62 - 1, 2**62, 2**63 - 1
    rows = [
        ("x", "", 0, right),
        ("x", "a", 1, left),
        ("x", "b", 1, right),
        ("x", "a b", 2, count),
    ]
    counts_df = spark.createDataFrame(
        rows, "lang STRING, phrase STRING, words INT, count BIGINT"
    )
    assert rank_collocations(counts_df).first().score == 2_000_000 * count // (
        left + right
    )


def test_handles_very_large_document(spark):
    (actual,) = mine_collocations(
        make_documents_df(
            spark, [row(1, "electroencephalography laboratories. " * 10**6)]
        )
    ).collect()
    assert actual[2:] == (
        "electroencephalography laboratories",
        *[10**6] * 3,
        2 * 10**6,
        10**6,
    )


@pytest.mark.parametrize(
    "rows", [[], [row(1, None), row(2, " . ")]], ids=["empty", "wordless"]
)
def test_input_without_words_returns_no_collocations(spark, rows):
    assert mine_collocations(make_documents_df(spark, rows)).collect() == []
