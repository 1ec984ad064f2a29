"""Test the trigram model against a dictionary-based Kneser-Ney reference implementation."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedmill.llm import buckets
from feedmill.llm.elias_fano import EliasFano
from feedmill.llm.ngram_model import NgramModel, shard_size
from feedmill.llm.ngram_records import ANY, ID_BITS
from feedmill.llm.ngram_trie import COST_STEPS, DISCOUNT, Trie, quantize_costs
from tests.llm.samples import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    row,
)

TRAINING_ROWS = [row(n, generate_text(n % 25, 80, "south")) for n in range(40)]


def trigrams(text):
    tokens = [
        "<s>",
        "<s>",
        *re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)),
        "</s>",
    ]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def brute_force(training_rows, rows):
    trigram_counts = defaultdict(Counter)
    continuation_counts = defaultdict(Counter)
    grams = [gram for r in training_rows for gram in trigrams(r[1])]
    word_counts = Counter(word for _, _, word in grams)
    for first, middle, word in grams:
        continuation_counts[middle][word] += word not in trigram_counts[first, middle]
        trigram_counts[first, middle][word] += 1

    def unigram_prob(word):
        return (word_counts[word] + 1) / (len(grams) + len(word_counts) + 1)

    def smooth(counts, word, backoff_prob):
        smoothed_count = (
            max(counts[word] - DISCOUNT, 0) + DISCOUNT * len(counts) * backoff_prob
        )
        return smoothed_count / counts.total() if counts else backoff_prob

    for doc_id, text, *_ in rows:
        doc_grams = trigrams(text)
        probs = [
            smooth(
                trigram_counts[a, b],
                c,
                smooth(continuation_counts[b], c, unigram_prob(c)),
            )
            for a, b, c in doc_grams
        ]
        unigram_score = sum(math.log10(unigram_prob(c)) for *_, c in doc_grams)
        yield doc_id, len(doc_grams), sum(
            c in word_counts for *_, c in doc_grams
        ), unigram_score, sum(map(math.log10, probs))


def zip_sorted(actual, expected):
    sort_key = lambda r: (repr(r[0]), r[1], r[3])
    return zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    )


def test_scores_match_kneser_ney(spark, tmp_path):
    rows = (
        TRAINING_ROWS
        + [row(100 + n, generate_text(100 + n, 30, "south").upper()) for n in range(9)]
        + make_edge_case_rows()
    )
    NgramModel.fit(
        make_documents_df(spark, TRAINING_ROWS + make_edge_case_rows()[:5]),
        str(tmp_path / "a model"),
    )
    scored_rows = (
        NgramModel.load(spark, str(tmp_path / "a model"))
        .score(make_documents_df(spark, rows))
        .collect()
    )
    for actual, expected in zip_sorted(
        scored_rows, brute_force(TRAINING_ROWS + make_edge_case_rows()[:5], rows)
    ):
        assert actual[:3] == expected[:3] and actual.unigram_score == pytest.approx(
            expected[3]
        )
        assert actual.score == pytest.approx(
            expected[4], abs=0.025 + 0.008 * actual.n_tokens
        )


def test_rare_word_counts_are_exact_and_split_shards_favor_training_texts(spark):
    rows = TRAINING_ROWS + [
        row(100 + n, generate_text(100 + n, 80, "south")) for n in range(9)
    ]
    model = NgramModel.fit(
        make_documents_df(spark, TRAINING_ROWS), word_ids=150, shard_tokens=100
    )
    assert spark.read.parquet(f"{model.path}/shards").count() > 20
    scored_rows = model.score(make_documents_df(spark, rows)).collect()
    for actual, expected in zip_sorted(scored_rows, brute_force(TRAINING_ROWS, rows)):
        assert actual[:3] == expected[:3] and actual.unigram_score == pytest.approx(
            expected[3]
        )
    sorted_by_gain = sorted(scored_rows, key=lambda r: r.unigram_score - r.score)
    assert {r.doc_id for r in sorted_by_gain[: len(TRAINING_ROWS)]} == {
        r[0] for r in TRAINING_ROWS
    }


def score_and_verify(spark, **fit_kwargs):
    """Score seen and unseen texts, assert they match brute force and return scores by doc ID."""
    training_rows = TRAINING_ROWS + make_edge_case_rows()[:5]
    rows = training_rows + [
        row(100 + n, generate_text(100 + n, 80, "south")) for n in range(9)
    ]
    scored_rows = (
        NgramModel.fit(make_documents_df(spark, training_rows), **fit_kwargs)
        .score(make_documents_df(spark, rows))
        .collect()
    )
    for actual, expected in zip_sorted(scored_rows, brute_force(training_rows, rows)):
        assert actual[:3] == expected[:3] and actual.unigram_score == pytest.approx(
            expected[3]
        )
        assert actual.score == pytest.approx(
            expected[4], abs=0.025 + 0.008 * actual.n_tokens
        )
    return {r.doc_id: r.score for r in scored_rows}


@pytest.mark.parametrize("word_ids", [0, 150])
def test_words_without_ids_keep_distinct_contexts(spark, word_ids):
    score_and_verify(spark, word_ids=word_ids)


def test_scores_are_independent_of_middle_word_sharding(spark):
    assert score_and_verify(spark, shard_tokens=3) == score_and_verify(spark)


def test_words_split_across_shards_back_off_to_words_without_ids(spark):
    score_and_verify(spark, word_ids=150, shard_tokens=40)


def test_scores_are_unchanged_by_multi_stage_shuffle(spark, monkeypatch):
    expected = score_and_verify(spark, word_ids=150, shard_tokens=40)
    monkeypatch.setattr(buckets, "FAN_OUT_BITS", 4)
    assert score_and_verify(spark, word_ids=150, shard_tokens=40) == pytest.approx(
        expected
    )


def test_shard_size_scales_with_corpus_up_to_task_limit():
    assert [shard_size(n) for n in (0, 10**9, 2**35 - 1, 10**13)] == [
        2**18,
        2**18,
        2**20,
        2**22,
    ]


def test_shard_distinguishes_more_words_than_available_ids():
    first_words = np.arange(1, 2**ID_BITS + 10) << 32
    grams = np.stack(
        [np.full_like(first_words, 2), first_words, 2 + np.arange(len(first_words)) % 3]
    )
    unigrams = np.full(5, 1 / 5)
    trie = Trie.estimate(grams, np.ones_like(first_words), unigrams)
    word = grams[2, -1]
    queries = np.array(
        [[2, first_words[-1], word], [2, first_words[-2], word], [2, ANY, word]]
    ).T
    costs = trie.costs(queries, quantize_costs(unigrams))
    assert 10 ** (-costs / COST_STEPS) == pytest.approx([1 / 2, 1 / 4, 1 / 3], rel=0.04)


def test_empty_tables(spark):
    model = NgramModel.fit(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert tuple(model.score(make_documents_df(spark, [row(1, "a b")])).first()) == (
        1,
        3,
        0,
        0,
        0,
    )


def test_memory_mapped_trie_probabilities_sum_to_one(tmp_path):
    ids = np.random.default_rng(0).zipf(1.5, (3, 5000)) % 30
    grams, counts = np.unique(ids, axis=1, return_counts=True)
    unigrams = np.full(32, 1 / 32)
    assert Trie.estimate(grams, counts, unigrams).save(
        uri := (tmp_path / "trie").as_uri()
    ) < 4 * len(counts)
    costs = Trie.open(uri).costs(
        np.indices((32, 32, 32)).reshape(3, -1), quantize_costs(unigrams)
    )
    assert np.allclose(
        (10 ** (-costs / COST_STEPS)).reshape(-1, 32).sum(axis=1), 1, atol=0.06
    )


@given(
    st.lists(st.integers(0, 2**40) | st.integers(0, 50), min_size=1),
    st.integers(0, 2**41),
)
def test_elias_fano_access_and_successor(values, extra_query):
    values = np.sort(values)
    sequence = EliasFano.of(values)
    queries = np.concatenate([values, values + 1, [0, extra_query]])
    assert (sequence.get(np.arange(len(values))) == values).all()
    indices, is_match = sequence.successor(queries)
    assert (indices == np.searchsorted(values, queries)).all() and (
        is_match == np.isin(queries, values)
    ).all()
