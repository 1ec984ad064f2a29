"""Test quality metrics and distances against a pure Python reference implementation."""

import math
import re
from collections import Counter

import pytest

from feedmill.llm.divergence import (
    CHARACTER_CLASSES,
    QualityThresholds,
    evaluate_quality,
    build_references,
)
from tests.llm.samples import (
    STOPWORDS,
    make_documents_df,
    lower_ascii,
    make_multilingual_rows,
    make_edge_case_rows,
    generate_text,
    row,
    to_sorted_tuples,
)

CLEAN_ROWS = [
    row(n, generate_text(n, 60 + 5 * n, lang), lang)
    for n, lang in enumerate([*STOPWORDS] * 20)
]


@pytest.fixture(scope="module")
def known(spark):
    return build_references(make_documents_df(spark, CLEAN_ROWS), common_words=5)


def counts(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols, base_failed = (
        len(re.findall(r"[#*$%&|<>]", text)),
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def histograms(text):
    """Return character class and term counts, with standalone punctuation counted under None."""
    classes = Counter()
    for character, count in Counter(text or "").items():
        matching_classes = (
            members for members in CHARACTER_CLASSES if character in members
        )
        classes[next(matching_classes, len(character.encode()))] += count
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    terms_per_word = (
        re.findall("[0-9a-z\x80-\U0010ffff]+", word) or [None] for word in words
    )
    return classes, Counter(term for terms in terms_per_word for term in terms)


def jensen_shannon_distance(left, right):
    p, q = (
        {key: hist[key] / max(hist.total(), 1) for key in left | right}
        for hist in (left, right)
    )
    kl_terms = (
        x * math.log2(2 * x / (p[key] + q[key]))
        for dist in (p, q)
        for key, x in dist.items()
        if x
    )
    return math.sqrt(max(sum(kl_terms) / 2, 0))


def verdicts(docs):
    """Yield whether each document passes the filter, using `docs` as the reference corpus."""
    doc_histograms = [histograms(doc[1]) for doc in docs]
    lang_histograms = {}
    for doc, hists in zip(docs, doc_histograms):
        for total, hist in zip(
            lang_histograms.setdefault(doc[2], (Counter(), Counter())), hists
        ):
            total.update(hist)

    def bin_terms(terms, top_terms):
        counts = Counter({term: terms[term] for term in [*top_terms, None]})
        return counts + Counter({"other terms": terms.total() - counts.total()})

    references = []
    for classes, terms in lang_histograms.values():
        top_terms = [term for term, _ in terms.most_common(25) if term][:24]
        references.append((classes, bin_terms(terms, top_terms), top_terms))
    for doc, (classes, terms) in zip(docs, doc_histograms):
        character_distance, word_distance = min(
            (
                (
                    jensen_shannon_distance(classes, ref_classes),
                    jensen_shannon_distance(bin_terms(terms, top_terms), ref_terms),
                )
                for ref_classes, ref_terms, top_terms in references
            ),
            key=sum,
        )
        sampling_bias = 24 / (8 * max(terms.total(), 1) * math.log(2))
        yield not (
            counts(*doc[:2])[-1]
            or (classes.total() >= 200 and character_distance > 0.33)
            or (terms.total() >= 50 and word_distance**2 - sampling_bias > 0.36**2)
        )


def test_quality_metrics_match_reference_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        row(1, "a b c\n \na b c\r\n \n<a> B c\na b c"),
        row(2, "a b c\n"),
        row(3, "x " * 60),
    ]
    docs_df = make_documents_df(spark, rows, 1)
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    result_df = evaluate_quality(docs_df, build_references(docs_df))
    assert to_sorted_tuples(result_df.select(columns).collect()) == to_sorted_tuples(
        counts(*r[:2]) for r in rows
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").count() == 0


def test_distance_filter_rejects_low_quality_text_and_keeps_prose(spark, known):
    words = generate_text("junk", 300).split()
    low_quality_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " / ".join(dict.fromkeys(words)),
        " ".join(word for word in words if word not in STOPWORDS["north"]),
        " ".join(str(n * n) for n in range(200)),
    ]
    rows = [row(*r[:2], lang=None) for r in CLEAN_ROWS] + [
        row(-1 - n, text) for n, text in enumerate(low_quality_texts)
    ]
    actual = evaluate_quality(make_documents_df(spark, rows), known).collect()
    assert not any(r.base_failed for r in actual)
    assert {r.doc_id: r.reference_lang for r in actual if r.kept} == {
        r[0]: r[2] for r in CLEAN_ROWS
    }


def test_standalone_punctuation_counts_toward_word_histogram_total(spark, known):
    entries = [
        word
        for word in dict.fromkeys(generate_text("menu", 300).split())
        if len(word) > 8
    ]
    (actual,) = evaluate_quality(
        make_documents_df(spark, [row(1, " | ".join(entries[:30]))]), known
    ).collect()
    assert (actual.n_words, actual.n_terms, actual.base_failed) == (59, 30, False)
    assert (
        actual.character_distance < QualityThresholds().max_character_distance
        and not actual.kept
    )


def test_word_distance_equals_jensen_shannon_distance(spark, known):
    def compute_distribution(text):
        words = [
            word if word in STOPWORDS["north"] else None
            for word in lower_ascii(text).split()
        ]
        return {word: n / len(words) for word, n in Counter(words).items()}

    p, q = compute_distribution(text := "og OG til sk sktr"), compute_distribution(
        " ".join(r[1] for r in CLEAN_ROWS[::3])
    )
    mixture = {word: (p.get(word, 0) + q[word]) / 2 for word in q}
    divergence = (
        sum(
            x * math.log2(x / mixture[word])
            for dist in (p, q)
            for word, x in dist.items()
        )
        / 2
    )
    north_references = [reference for reference in known if reference.lang == "north"]
    (actual,) = evaluate_quality(
        make_documents_df(spark, [row(1, text)]), north_references
    ).collect()
    assert actual.word_distance == pytest.approx(math.sqrt(divergence))


def test_handles_empty_inputs(spark, known):
    assert evaluate_quality(make_documents_df(spark, []), known).collect() == []
    (actual,) = evaluate_quality(
        make_documents_df(spark, CLEAN_ROWS[:1]),
        build_references(make_documents_df(spark, [])),
    ).collect()
    assert actual.kept and actual.word_distance is None


def test_selects_reference_language_with_many_languages_and_ties(spark):
    rows = make_multilingual_rows(1000, words=3)
    docs_df = make_documents_df(
        spark, [*rows, row(1000, rows[7][1], "twin"), row(1001, "no label", None)]
    )
    actual = sorted(
        evaluate_quality(docs_df, build_references(docs_df))
        .select("doc_id", "reference_lang")
        .collect()
    )
    assert [lang for _, lang in actual] == [*(r[2] for r in rows), "lang7", None]
