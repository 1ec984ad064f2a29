"""Test the automata and secret scanner against Python's regular expressions.

All credentials in this file are fake test values.
"""

import itertools
import random
import re

import pyarrow as pa
import pytest

from feedmill.llm import secret_scan
from feedmill.llm.automata import Automaton
from feedmill.llm.secret_scan import (
    RULES,
    SecretRule,
    SecretScanner,
    compiled,
    find_secrets,
    remove_secrets,
)
from feedmill.llm.texts import Block
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    row,
    to_sorted_tuples,
)

HEX = "0123456789abcdef"
PEM_MARKER_TEMPLATE = "-----{} TEST PRIVATE KEY-----"
EXAMPLES = {
    "assign": "Api_Key\" : 'not-a-real-key'",
    "access": "AKIA" + "TEST" * 4,
    "hex": HEX,
    "github": "ghp_" + "test" * 9,
    "slack": "xoxb-" + "test-" * 4,
    "stripe": "sk_test_" + "test" * 4,
    "google": "AIza" + "test_" * 7,
    "jwt": ".".join(["eyJ" + "test" * 3] * 3),
    "authorization": "Authorization: Bearer not-a-real-one",
    "url_password": "://nobody:nothing@",
    "private_key": "\n".join(
        [
            PEM_MARKER_TEMPLATE.format("BEGIN"),
            "test" * 400,
            PEM_MARKER_TEMPLATE.format("END"),
        ]
    ),
}


def brute_force(text, rules=RULES):
    """Return the expected (kind, start, end, secret start) of each finding, using `re`."""
    matches = [
        (match.start(), rule_index, rule.kind, match.end(), match.start("secret"))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f"(?a)(?:{rule.context})(?P<secret>{rule.secret})", text or ""
        )
        if len(match["secret"].encode()) >= rule.min_length
    ]
    return [
        (kind, start, end, secret_start)
        for start, _, kind, end, secret_start in sorted(matches)
    ]


def jumble(seed):
    """Concatenate a random mix of complete secrets, truncated secrets and filler."""
    rng = random.Random(seed)
    fragments = [
        *EXAMPLES.values(),
        "token",
        "PASSWD",
        "toKen",
        "=",
        " = ",
        '"',
        "é",
        "😀",
        " ",
        "\n",
    ]
    sampled = rng.choices(fragments, k=rng.randint(0, 30))
    return "".join(fragment[: rng.choice([None, None, -1, 9])] for fragment in sampled)


def random_pattern(rng, depth=3):
    if depth == 0:
        return rng.choice(["a", "b", "[ab]", "[^a]", ".", "(?i:A)", r"\x63"])
    left = random_pattern(rng, depth - 1)
    right = random_pattern(rng, depth - 1)
    quantifier = rng.choice(["*", "+", "?", "{2}", "{0,2}", "{2,}"])
    return rng.choice(
        [left + right, f"({left}|{right})", f"(?:{left}){quantifier}", f"({left}|)"]
    )


def accepted(automaton, text):
    state = 0
    for byte in text.encode():
        state = automaton.moves[state, automaton.classes[byte]]
    return [
        bool(int(automaton.accepts[state]) >> pattern_index & 1)
        for pattern_index in range(3)
    ]


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_python_regex(seed):
    rng = random.Random(seed)
    patterns = [random_pattern(rng) for _ in range(3)]
    fullmatch_dfa = Automaton.of(patterns)
    backward_dfa = Automaton.of(patterns, search_backward=True)
    for length in range(6):
        for text in map("".join, itertools.product("abc", repeat=length)):
            assert accepted(fullmatch_dfa, text) == [
                bool(re.fullmatch(pattern, text)) for pattern in patterns
            ]
            assert accepted(backward_dfa, text[::-1]) == [
                bool(re.match(pattern, text)) for pattern in patterns
            ]


def test_automata_are_minimal():
    # Four states track the matched prefix of "abb", and one dead state handles all other bytes.
    assert len(Automaton.of(["(a|b)*abb"]).moves) == 5
    assert len(Automaton.of(["(a*b*)*(abb|babb)"]).moves) == 5


@pytest.mark.parametrize(
    "pattern", ["^a", r"a\b", "(?=a)", r"(a)\1", "a*?", "(a", "a)", "*a", "é"]
)
def test_rejects_unsupported_or_malformed_patterns(pattern):
    with pytest.raises(ValueError, match="No automaton"):
        Automaton.of([pattern])


def test_rejects_rule_matching_empty_string():
    with pytest.raises(ValueError, match="empty text"):
        compiled((SecretRule("any", "a*"),))


def test_matches_span_lanes_and_passes_but_not_documents(monkeypatch):
    monkeypatch.setattr(secret_scan, "_PASS_BYTES", 97)
    monkeypatch.setattr(secret_scan, "_LANE_BYTES", 7)
    texts = [HEX[:9], "", HEX[:9], *(jumble(seed) for seed in range(60))]
    result = secret_scan._scan_block(
        SecretScanner(RULES, *compiled(RULES)), Block.of(pa.array(texts))
    )
    for text, findings in zip(texts, result.field("findings").to_pylist()):
        assert [tuple(finding.values()) for finding in findings] == brute_force(text)


def test_findings_match_brute_force_on_edge_cases(spark):
    texts = [
        *(
            f"{generate_text(kind, 30, 'east')} {example} end"
            for kind, example in EXAMPLES.items()
        ),
        *map(jumble, range(100)),
        "token=token = " + "x" * 12,
    ]
    rows = make_edge_case_rows() + [
        row(doc_id, text) for doc_id, text in enumerate(texts)
    ]
    actual = [
        (r.doc_id, [*map(tuple, r.findings)])
        for r in find_secrets(make_documents_df(spark, rows)).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc[0], brute_force(doc[1])) for doc in rows
    )
    assert [[finding[0] for finding in dict(actual)[n]] for n in range(len(RULES))] == [
        [rule.kind] for rule in RULES
    ]


def test_findings_with_same_start_follow_rule_order(spark):
    rules = [SecretRule("long", "ab+"), SecretRule("any", "a")]
    (result,) = find_secrets(
        make_documents_df(spark, [row(1, "éabb")]), rules
    ).collect()
    assert [finding[:3] for finding in result.findings] == [
        ("long", 1, 4),
        ("any", 1, 2),
    ]


def test_remove_secrets_preserves_context(spark):
    docs_df = make_documents_df(
        spark, [row(1, f'é token = "{HEX}" rest'), row(2, HEX), row(3, None)]
    )
    redacted_df = remove_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert sorted(doc[:5] for doc in redacted_df.collect()) == [
        row(1, 'é token = "" rest'),
        row(3, None),
    ]


def test_scans_very_large_document(spark):
    filler = generate_text("filler", 1000, "south") * 4000
    (result,) = find_secrets(
        make_documents_df(spark, [row(1, f"{filler} {HEX * 100_000}")])
    ).collect()
    start = len(filler) + 1
    assert [finding[:3] for finding in result.findings] == [
        ("hex", start, start + 1_600_000)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []
