"""Tests for JSON parsing and value extraction."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedmill.functions import json_values, paths
from feedmill.functions.json_values import Json
from feedmill.functions.numbers import compare_exactly
from tests.support import assert_cases, evaluate, collect_rows, table

# The example from RFC 6901, section 5, plus an object whose keys look like array indexes.
DOCUMENT = r"""{"foo": ["bar", "baz"], "": 0, "a/b": 1, "c%d": 2, "e^f": 3, "g|h": 4, "i\\j": 5,
    "k\"l": 6, " ": 7, "m~n": 8, "n": {"0": "zero", "01": "padded", "~1": 9}}"""
EXPECTED_BY_POINTER = {
    "/foo": '["bar","baz"]',
    "/foo/0": "bar",
    "foo/1": "baz",
    "/foo/2": None,
    "/foo/01": None,
    "/foo/0/x": None,
    "/": "0",
    "/a~1b": "1",
    "/c%d": "2",
    "/i\\j": "5",
    '/k"l': "6",
    "/ ": "7",
    "/m~0n": "8",
    "/n/0": "zero",
    "/n/01": "padded",
    "/n/~01": "9",
    "/FOO": None,
}


def parsed(text):
    return Json.parsed(json_values.parse(text), text)


def test_accepts_only_a_single_well_formed_json_value(spark):
    valid = ["null", " 1 ", '"a"', "\n[]\t", '{"a": 1, "a": 2}', "1e5"]
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "1, 2",
        "1] [2",
        "[1,]",
        "01",
        "NaN",
        "{'a': 1}",
        '"a\nb"',
        '{"id":1},"\uffff"] junk',
    ]
    assert_cases(
        spark,
        lambda x: parsed(x).exists,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_resolves_json_pointers_from_column(spark):
    assert_cases(
        spark,
        lambda x: parsed(F.lit(DOCUMENT)).at(paths.parse_pointer_column(x)).text,
        EXPECTED_BY_POINTER | {"": None},
    )


def test_resolves_literal_json_pointers(spark):
    def resolve_pointers(x):
        return F.array(
            *(
                parsed(x).at(paths.pointer(pointer)).text
                for pointer in EXPECTED_BY_POINTER
            )
        )

    assert evaluate(spark, resolve_pointers, [DOCUMENT]) == [
        list(EXPECTED_BY_POINTER.values())
    ]


@pytest.mark.parametrize(
    "path, text",
    [
        ("a[1].b", "2.0"),
        ("a[2].b", None),
        ("a[x].b", None),
        ("a.1.b", None),
        ("c[3]", "1.10"),
        ("d[0][1]", "6"),
    ],
)
def test_resolves_dotted_paths(spark, path, text):
    document = '{"a": [{"b": 1}, {"b": 2.0}], "c": 1.10, "d": [[5, 6]]}'
    assert evaluate(spark, lambda x: parsed(x)[path].text, [document]) == [text]


def test_text_preserves_number_format_and_key_order(spark):
    cases = {
        "1.50": "1.50",
        "-1E+3": "-1E+3",
        "1e400": "1e400",
        "1" * 50: "1" * 50,
        '"caf\\u00e9"': "café",
        "null": None,
        '{ "z": 0.10, "a": [ "1.0", "\\ud83d\\udce6", "\\\\uD83D\\n" ] }': (
            '{"z":0.10,"a":["1.0","📦","\\\\uD83D\\n"]}'
        ),
    }
    assert_cases(
        spark, lambda x: parsed(F.format_string('{"v": %s}', x))["v"].text, cases
    )


def test_extracts_text_from_large_document(spark):
    value = {"z": ['a"\\' * 100_000, *range(50_000)], "a": 0.5}
    actual = evaluate(
        spark, lambda x: parsed(x)["v"].text, [json.dumps({"v": value}, indent=1)]
    )
    assert actual == [json.dumps(value, separators=(",", ":"))]


def test_typed_accessors_do_not_coerce(spark):
    def format_typed_values(x):
        value = parsed(x)
        typed_columns = (
            value.kind,
            value.string,
            value.number,
            value.integer,
            value.boolean,
            value.loose_integer,
        )
        return F.concat_ws(
            "|",
            *(F.coalesce(column.cast("string"), F.lit("")) for column in typed_columns),
        )

    cases = {
        "7": "number||7.0|7||7",
        "-7.9": "number||-7.9|||-7",
        '"7"': "string|7||||7",
        '"7.9"': "string|7.9||||",
        "true": "boolean||||true|",
        "null": "null|||||",
        "[7]": "array|||||",
        "{}": "object|||||",
    }
    assert_cases(spark, format_typed_values, cases)


@pytest.mark.parametrize(
    "left, right, equal",
    [
        ('{"a": 1.50, "b": "\\u0041"}', '{"b":"A","a":15e-1}', True),
        ("[1e10, 100.0]", "[10000000000, 1e2]", True),
        (
            "[-0.00120, 0e9, 1e400, 1e-40]",
            f"[-12e-4, -0, 10E+399, 0.{'0' * 39}1]",
            True,
        ),
        (f"[1{'0' * 37}, 1{'0' * 38}, 1.{'0' * 60}]", "[1e37, 1e38, 1]", True),
        ("1" * 42 + "1", "1" * 42 + "2", False),
        ("1e400", "1e401", False),
        ('["1.0"]', '["1"]', False),
        ("[1, 2]", "[2, 1]", False),
        ('{"a": null}', "{}", False),
    ],
)
def test_canonical_text(spark, left, right, equal):
    first, second = evaluate(spark, json_values.canonical, [left, right])
    assert (first == second) == equal


@pytest.mark.parametrize(
    "other", ["0", "-0.0", "1.50", "-1.5", "0.001", "100", "9" * 43]
)
def test_arbitrary_precision_comparison_matches_decimal(spark, other):
    texts = [
        "0",
        "-0",
        "+1.5",
        "15e-1",
        "-1.50",
        "-2",
        "0.0010",
        "1E2",
        "1e400",
        "9" * 42 + "8",
    ]
    cases = {text: int(Decimal(text).compare(Decimal(other))) for text in texts}
    assert_cases(spark, lambda x: compare_exactly(x, Decimal(other)), cases)


def test_replace_member_preserves_surrounding_text(spark):
    nested_array = "[" * 990 + '"]",1.50' + "]" * 990
    cases = {
        ' {"z": 1.50, "a" :{"b": [1, {"b": 2}] , "c":1e400}} ': (
            ' {"z": 1.50, "a" :{"b": 0 , "c":1e400}} '
        ),
        '{"x":"\\"a\\":","\\u0061":{"b":"}","b":true}}': '{"x":"\\"a\\":","\\u0061":{"b":0,"b":0}}',
        f'{{"a":{{"b":{nested_array}}},"d":{nested_array}}}': f'{{"a":{{"b":0}},"d":{nested_array}}}',
    }
    member_path = F.lit(["a", "b"])
    df = table(spark, [(text,) for text in cases], "x string").repartition(1)
    assert (
        dict(
            collect_rows(
                df.select(
                    "x", json_values.replace_member(df.x, member_path, F.lit("0"))
                )
            )
        )
        == cases
    )


def test_element_sources_preserve_raw_text(spark):
    cases = {
        '{"d": [0], "d": [ {"b": 1.0, "a": "],"} ,\n1e400, null ] }': [
            '{"b": 1.0, "a": "],"}',
            "1e400",
            "null",
        ],
        '{"e": {"d": 1}, "d": 10.0 }': ["10.0"],
        '\r\n\t{"d":\r\n\t [1.0]\n}\n': ["1.0"],
        '{"d": [1.0,'
        + "[" * 99
        + "1e400"
        + "]" * 99
        + ",2]}": ["1.0", "[" * 99 + "1e400" + "]" * 99, "2"],
    }
    assert_cases(spark, lambda x: parsed(x)["d"].element_sources, cases)


def test_distinguishes_json_exceeding_parser_limits_from_malformed_json(spark):
    cases = {
        "[" * 1000 + "]" * 1000: True,
        "1" * 1200: True,
        "[[]," * 900: False,
        "{": False,
    }
    assert_cases(spark, lambda x: parsed(x).exists, cases)


def test_skeleton_preserves_keys_and_types(spark):
    cases = {
        '{"a1": "x:\\"y", "b" : [-1.25e3, true, null]}': '{"a1": "", "b" : [0.2, true, null]}',
        f"[-17, 4E+21, {2**63}, 5]": f"[0, 0E2, {2**63}, 0]",
    }
    assert_cases(spark, json_values.skeleton, cases)


def test_depth_ignores_brackets_in_strings(spark):
    cases = {"1": 0, "{}": 1, '{"[[": [{}, {}, ["]"]], "b": {}}': 3}
    assert_cases(spark, json_values.depth, cases)


def test_pointer_token_escaping_round_trips(spark):
    assert_cases(spark, paths.escape_token, {"a/b~1": "a~1b~01"})
    assert_cases(spark, paths.unescape_token, {"a~1b~01": "a/b~1"})
