"""Language ID tests using held-out texts, a pure-Python reference and exhaustive search."""

import itertools
import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from feedmill.llm import languages
from feedmill.llm.languages import (
    LanguageModel,
    identify_languages,
    filter_identified,
    viterbi,
)
from feedmill.llm.vectors import lengths_to_bounds
from tests.llm.samples import (
    SYLLABLES,
    make_documents_df,
    make_multilingual_rows,
    make_edge_case_rows,
    generate_text,
    row,
)


def make_labelled_rows(doc_ids, n_words):
    labels = itertools.cycle(SYLLABLES)
    return [
        row(n, generate_text(n, n_words, lang), lang)
        for n, lang in zip(doc_ids, labels)
    ]


@cache
def letter(character):
    """Pack a letter's script ID (high bits) and lowercase code point; return 0 for non-letters."""
    in_script = (
        any(a <= ord(character) <= b for a, b in ranges)
        for ranges in languages.SCRIPTS.values()
    )
    script = [*in_script, True].index(True) + 1
    return (script << 24 | ord(character.lower()[0])) * character.isalpha()


@cache
def trigram(first, middle, last):
    hashed = (first * 0x9E3779B1 + middle) % 2**32
    hashed = ((hashed ^ hashed >> 15) * 0x85EBCA6B + last) % 2**32
    return (hashed ^ hashed >> 13) * 0xC2B2AE35 % 2**32


def extract_word_features(text):
    """Yield each word's script, character trigram features and whole-word feature."""
    letters = [0, *map(letter, text or ""), 0]
    for script, positions in itertools.groupby(
        range(len(letters)), lambda i: letters[i] >> 24
    ):
        if script:
            grams = [trigram(*letters[i - 1 : i + 2]) for i in positions]
            yield script, tuple(gram >> 15 for gram in grams), sum(
                grams
            ) * 0x9E3779B1 % 2**32 >> 15


def brute_force(training_rows, rows, penalty=20):
    """Yield each row's ID, language and score using counters and a full-path Viterbi search."""
    doc_counts = Counter(r[2] for r in training_rows if r[2] is not None)
    langs = sorted(doc_counts, key=lambda lang: (-doc_counts[lang], lang))
    feature_counts = defaultdict(Counter)
    script_counts = defaultdict(Counter)
    for _, text, lang, *_ in training_rows:
        for script, grams, word in extract_word_features(text):
            feature_counts[lang].update([*grams, word])
            script_counts[lang][script] += len(grams)
    smoothed_totals = {
        lang: feature_counts[lang].total() + 0.1 * 2**17 for lang in langs
    }

    def get_candidate_langs(script):
        return [
            lang
            for lang in langs
            if script_counts[lang][script] > script_counts[lang].total() / 100
        ]

    def log_prob(lang, feature):
        return math.log(
            0.99 * (feature_counts[lang][feature] + 0.1) / smoothed_totals[lang]
            + 0.01 / 2**17
        )

    @cache
    def score_word(script, grams, word):
        scores = {
            lang: sum(log_prob(lang, g) for g in grams) / 3 + log_prob(lang, word)
            for lang in get_candidate_langs(script)
        }
        default_scores = dict.fromkeys(langs, -2 * penalty - 1 if scores else 0)
        return default_scores | {
            lang: max(scores[lang] - max(scores.values()), -6) for lang in scores
        }

    for doc_id, text, *_ in rows:
        words, paths = list(extract_word_features(text)), dict.fromkeys(
            langs, (0, None)
        )
        for word in words:
            best_score, best_path = max(paths.values(), key=lambda path: path[0])
            for lang, current in paths.items():
                total, path = max(
                    current, (best_score - penalty, best_path), key=lambda path: path[0]
                )
                paths[lang] = total + score_word(*word)[lang], (lang, path)
        letter_counts, evidence = Counter(), defaultdict(Counter)
        _, path = max(paths.values(), key=lambda path: path[0])
        for word in reversed(words):
            lang, path = path
            letter_counts[lang] += len(word[1]) * bool(get_candidate_langs(word[0]))
            evidence[lang].update(score_word(*word))
        main_lang = max(langs, key=letter_counts.__getitem__)
        normalizer = sum(
            math.exp(evidence[main_lang][lang] - evidence[main_lang][main_lang])
            for lang in langs
        )
        coverage = letter_counts[main_lang] / max(
            sum(len(word[1]) for word in words), 1
        )
        yield doc_id, main_lang if words else "und", coverage / normalizer


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        make_documents_df(
            spark, make_labelled_rows(range(90), 150) + make_edge_case_rows()
        )
    )


def test_identifies_held_out_texts_ignoring_input_labels(spark, model):
    rows = make_labelled_rows(range(100, 400), 12)
    actual = identify_languages(
        make_documents_df(spark, [row(*r[:2], lang="wrong") for r in rows]), model
    ).collect()
    assert {r.doc_id: r.lang_pred for r in actual} == {r[0]: r[2] for r in rows}
    assert all(0.9 < r.score <= 1 for r in actual)


def test_spans_track_language_switches_but_ignore_isolated_words(spark, model):
    parts = [
        f"{generate_text(1, 40)} queñaés {generate_text(2, 40)}",
        generate_text(3, 20, "south").upper(),
        "кали",
        generate_text(4, 9),
    ]
    (actual,) = identify_languages(
        make_documents_df(spark, [row(1, text := ". ".join(parts))]), model
    ).collect()
    spans = [(text.encode()[s.start : s.end].decode(), s.lang) for s in actual.spans]
    assert spans == list(zip(parts, ["north", "south", "east", "north"]))
    assert actual.lang_pred == "north" and 0.7 < actual.score < 0.9


def test_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), row(1, "ภาษาไทย")]
    docs_df = make_documents_df(spark, rows)
    actual = identify_languages(docs_df, model).collect()
    has_letters = lambda r: any(character.isalpha() for character in r[1] or "")
    assert sorted(repr((r.doc_id, r.lang_pred != "und")) for r in actual) == sorted(
        repr((r[0], has_letters(r))) for r in rows
    )
    assert all(r.score == 0 for r in actual if r.lang_pred == "und" or r.doc_id == 1)
    filtered_df = filter_identified(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    ids = [r.doc_id for r in filtered_df.collect()]
    assert ids.count(9001) == 2 and {None, 9004, 9005} <= set(ids)
    assert not {1, 9000, 9002, 9003, 2**62} & set(ids)


def test_drops_unknown_language_in_known_script(spark, model):
    # These sentences are synthetic test data.
    unknown_texts = [
        "Wczoraj wieczorem poszliśmy z przyjaciółmi nad rzekę, żeby popatrzeć na zachód słońca.",
        "The weather was fine, so we walked through the woods and watched the birds by the river.",
    ]
    known_rows = make_labelled_rows(range(100, 400), 12) + [
        row(400, f"{generate_text(1, 30)} {generate_text(2, 30, 'south')}")
    ]
    docs_df = make_documents_df(
        spark,
        known_rows + [row(n, text, lang=None) for n, text in enumerate(unknown_texts)],
    )
    assert all(r.score > 0.3 for r in identify_languages(docs_df, model).collect())
    assert {r.doc_id for r in filter_identified(docs_df, model).collect()} == {
        r[0] for r in known_rows
    }


def test_empty_tables(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    (actual,) = identify_languages(
        make_documents_df(spark, [row(1, "word")]),
        LanguageModel.fit(make_documents_df(spark, [])),
    ).collect()
    assert (actual.lang_pred, actual.score) == ("und", 0)


def test_viterbi_finds_optimal_labelling():
    rng = np.random.default_rng(0)
    bounds = lengths_to_bounds(rng.integers(0, 8, 80))
    scores = rng.integers(-6, 1, (bounds[-1], 3)).astype(np.float32)
    labels = viterbi(scores, bounds, 3.0)

    def score_path(doc_scores, path):
        n_switches = sum(a != b for a, b in itertools.pairwise(path))
        return (
            sum(word_scores[label] for word_scores, label in zip(doc_scores, path))
            - 3 * n_switches
        )

    for start, end in itertools.pairwise(bounds):
        doc_scores, paths = scores[start:end], itertools.product(
            range(3), repeat=end - start
        )
        assert score_path(doc_scores, labels[start:end]) == max(
            score_path(doc_scores, path) for path in paths
        )


@pytest.mark.parametrize("count, most_features", [(1000, 1 << 24), (3, 1000)])
def test_fits_any_number_of_languages(spark, monkeypatch, count, most_features):
    monkeypatch.setattr(languages, "MAX_MODEL_FEATURES", most_features)
    docs_df = make_documents_df(
        spark, rows := make_multilingual_rows(count, words=3000 // count)
    )
    model = LanguageModel.fit(docs_df)
    assert len(model.features) <= most_features and (model.shift > 0) == (count == 3)
    assert sorted(r[:2] for r in identify_languages(docs_df, model).collect()) == [
        r[:3:2] for r in rows
    ]


def test_ties_resolve_to_most_frequent_language(spark):
    rows = [row(1, "same words", "a"), row(2, "same words", "b"), row(3, None, "b")]
    actual = identify_languages(
        make_documents_df(spark, rows[:1]),
        LanguageModel.fit(make_documents_df(spark, rows)),
    ).first()
    assert (actual.lang_pred, actual.score) == ("b", 0.5)


@pytest.mark.parametrize("lane", [1, 7, 100])
@pytest.mark.parametrize("evidence", [0.0, 0.05, 6.0])
def test_labels_are_independent_of_lane_size(lane, evidence):
    """Each lane's speculative start state is correct with strong evidence and wrong with weak."""
    rng = np.random.default_rng(lane)
    bounds = np.array([0, 0, 1, 101, 301, 301, 3000])
    true_lang_mask = np.repeat(rng.integers(3, size=30), 100)[:, None] == np.arange(3)
    scores = (evidence * (true_lang_mask - 2 * rng.random((3000, 3)))).astype(
        np.float32
    )
    expected = viterbi(scores, bounds, 4.0, lane=len(scores))
    assert viterbi(scores, bounds, 4.0, lane).tolist() == expected.tolist()
