"""Test license scanning against brute-force containment of every template in every window."""

import math
import random
import re

import pytest

from feedmill.llm.license_notices import NOTICES, DISTINGUISHING_PHRASES
from feedmill.llm.licenses import BAND_ROWS, bands_needed, scan_licenses
from tests.llm.samples import (
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    row,
)


def test_identifies_and_locates_each_notice(spark):
    notices = [(name, text) for name, texts in NOTICES.items() for text in texts]
    texts = [
        f"{generate_text(n, n, 'south')}\n{template.upper()}\n{generate_text(n, 30)}"
        for n, (_, template) in enumerate(notices)
    ]
    for actual in scan_licenses(
        make_documents_df(spark, [row(n, text) for n, text in enumerate(texts)])
    ).collect():
        (name, notice), (match,) = notices[actual.doc_id], actual.matches
        assert actual.licenses == [name] and match.containment == 1
        assert (
            texts[actual.doc_id].encode()[match.start : match.end].decode()
            == notice.upper()
        )


BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
   conditions and the following disclaimer in the documentation and/or other materials provided
   with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_matches_span_full_license_texts(spark):
    format_clause = (
        "3. {} be used to endorse or promote products derived from this software without specific "
        "prior written permission."
    ).format
    holder_phrase = (
        "Neither the name of the copyright holder nor the names of its contributors may"
    )
    third_clauses = [
        "",
        format_clause(holder_phrase),
        format_clause("The name of the author may not"),
    ]
    rows = [
        row(n, BSD_LICENSE_TEXT.format(clause))
        for n, clause in enumerate(third_clauses)
    ]
    actual = sorted(scan_licenses(make_documents_df(spark, rows)).collect())
    assert [r.licenses for r in actual] == [
        ["BSD-2-Clause"],
        ["BSD-3-Clause"],
        ["BSD-3-Clause"],
    ]
    assert [r.matches[0][1:] for r in actual[:2]] == [
        (0, len(r[1]) - 1, 1) for r in rows[:2]
    ]
    assert all(
        max(NOTICES[name], key=len).endswith(" SOFTWARE") for name in ("MIT", "ISC")
    )


def word_bigrams(text):
    words = re.findall(r"\w+", text)
    return list(zip(words, words[1:]))


def brute_force(text):
    """Return licenses with a template that matches a window of the text.

    The template's distinguishing phrases must also appear in the text.
    """

    def normalize(phrase):
        return " ".join(
            ["", *re.findall("[0-9a-z\x80-\U0010ffff]+", phrase.lower()), ""]
        )

    text_bigrams = word_bigrams(normalize(text))
    matched = set()
    for name, template in (
        (name, normalize(notice)) for name in NOTICES for notice in NOTICES[name]
    ):
        template_bigrams, required_phrases = set(word_bigrams(template)), map(
            normalize, DISTINGUISHING_PHRASES.get(name, ())
        )
        starts = (
            i for i, bigram in enumerate(text_bigrams) if bigram in template_bigrams
        )
        windows = (set(text_bigrams[i : i + 2 * len(template_bigrams)]) for i in starts)
        if any(
            5 * len(template_bigrams & window) >= 4 * len(template_bigrams)
            for window in windows
        ):
            if all(
                phrase in normalize(text)
                for phrase in required_phrases
                if phrase in template
            ):
                matched.add(name)
    return sorted(matched)


def test_distinguishes_licenses_by_name_or_version(spark):
    fsf_phrase = "as published by the Free Software Foundation; either version"
    cases = {
        f"the GNU General Public License {fsf_phrase} 1, or any later version": [
            "GPL-1.0"
        ],
        f"the GNU General Public License {fsf_phrase} 7": [],
        f"the GNU Library General Public License {fsf_phrase} 2 of the License": [
            "LGPL-2.0"
        ],
        "GNU General Public License as published by the Free Software Foundation, version 2": [
            "GPL-2.0"
        ],
        "subject to the terms of the Mozilla Public License, v. 1.1": ["MPL-1.1"],
        "SPDX-License-Identifier: LGPL-2.0-only": ["LGPL-2.0"],
        "a work licensed under version 3 of the GNU Affero General Public License": [],
        "Creative Commons Attribution-ShareAlike 3.0 (CC BY-SA 3.0)": ["CC-BY-SA-3.0"],
        "so that they refer to the ordinary GNU General Public License, version 2, instead": [],
    }
    actual = sorted(
        scan_licenses(
            make_documents_df(spark, [row(*case) for case in enumerate(cases)])
        ).collect()
    )
    assert dict(zip(cases, (r.licenses for r in actual))) == cases


def test_ties_resolve_to_alphabetically_first_name(spark):
    notices = dict.fromkeys(["made-up-b", "made-up-a"], ["one and the same notice"])
    actual = scan_licenses(
        make_documents_df(spark, [row(1, "One and the same notice")]), notices
    ).first()
    assert actual.licenses == ["made-up-a"]


def test_retrieves_all_windows_meeting_containment_threshold(spark):
    notices = {
        f"made-up-{n}": [" ".join(f"t{n}w{k}" for k in range(4 + 3 * n))]
        for n in range(25)
    }
    rng, rows, expected = random.Random(0), [], {}
    for n in range(400):
        name = rng.choice(list(notices))
        template_bigrams = set(word_bigrams(template := notices[name][0]))
        notice = replace_random_words(
            template, n, rng.randrange(len(template_bigrams) // 6 + 2)
        )
        text = f"{generate_text(n, n % 37)} {notice} {generate_text(n, 9)}"
        text_bigrams, stride = word_bigrams(text), 2 ** math.ceil(
            math.log2(1.25 * len(template_bigrams))
        )
        max_overlap = max(
            len(template_bigrams & set(text_bigrams[i : i + 2 * stride]))
            for i in range(0, len(text_bigrams), stride)
        )
        expected[n] = (
            [(name, max_overlap / len(template_bigrams))]
            if 5 * max_overlap >= 4 * len(template_bigrams)
            else []
        )
        rows.append(row(n, text))
    actual = scan_licenses(make_documents_df(spark, rows), notices).collect()
    assert {
        r.doc_id: [(m.license, m.containment) for m in r.matches] for r in actual
    } == expected
    assert 100 < sum(map(bool, expected.values())) < 350


def test_edge_case_rows_and_repeated_notices(spark):
    rows = [
        *make_edge_case_rows(),
        row(1, "All rights reserved. " * 50),
        row(2, "All rights"),
        row(3, "reserved"),
    ]
    actual = scan_licenses(make_documents_df(spark, rows, 1)).collect()
    assert len(actual) == len(rows)
    assert {r.doc_id: r.licenses for r in actual if r.matches} == {
        1: ["LicenseRef-All-Rights-Reserved"]
    }
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("similarity", [0.1, 0.3, 0.9])
def test_band_count_is_minimal_for_target_miss_rate(similarity):
    bands = bands_needed(similarity, 1e-6)
    band_miss_prob = 1 - similarity**BAND_ROWS
    assert band_miss_prob**bands <= 1e-6 < band_miss_prob ** (bands - 1)
