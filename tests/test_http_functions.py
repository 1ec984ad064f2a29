"""Tests for URL, header and link parsing, and for error classification."""

from pyspark.sql import functions as F

from feedmill.functions import errors, headers, paging, retries, text, urls
from feedmill.functions.arrays import name_value_struct
from tests.support import assert_cases, evaluate

STRING_PAIR_SCHEMA = "x string, y string"


def single_header_array(name, value):
    return F.array(name_value_struct(F.lit(name), value))


def test_joins_base_url_and_path(spark):
    cases = {
        ("h", "p"): "h/p",
        ("h/", "p"): "h/p",
        ("h", "/p"): "h/p",
        ("h/", "/p"): "h/p",
        ("h//", "/p"): "h//p",
    }
    assert_cases(spark, urls.join_url, cases, STRING_PAIR_SCHEMA)


def test_extracts_url_components(spark):
    cases = {
        "https://user@Shop.example:8443/a%20b?x=/y#z": [
            "Shop.example",
            "/a%20b",
            "/a%20b?x=/y",
        ],
        "http://[::1]:80": ["[::1]", "", ""],
        "/relative?x=1": [None, None, "/relative?x=1"],
    }
    assert_cases(
        spark,
        lambda x: F.array(urls.url_host(x), urls.url_path(x), urls.path_and_query(x)),
        cases,
    )


def test_query_param_returns_last_decodable_value(spark):
    cases = {
        "p?a=1&a=2": "2",
        "p?a=1&a=%zz": "1",
        "p?%61=x+y%3D": "x y=",
        "p?a": None,
        "p#?a=1": None,
    }
    assert_cases(spark, lambda x: urls.query_param(x, "a"), cases)


def test_sets_query_params(spark):
    cases = {"p": "p?page=2", "p?z=a%20b&page=1&flag#top": "p?page=2&z=a+b"}
    assert_cases(
        spark, lambda x: urls.with_query_params(x, [("page", F.lit(2))]), cases
    )


def test_pagination_tokens_are_decoded_once(spark):
    cases = {
        ("/a?$select=name&$skiptoken=abc123&$top=5", "$skiptoken"): "abc123",
        ("/a?$skiptoken=%253Ccookie%2520/%253E", "$skiptoken"): "%3Ccookie%20/%3E",
        ("/a?$skiptoken=50%", "$skiptoken"): "50%",
        ("/a?$deltatoken=1", "$skiptoken"): None,
        ("/a?page[token]=x&pagetoken=y", "page[token]"): "x",
    }
    assert_cases(spark, paging.link_token, cases, STRING_PAIR_SCHEMA)


def test_extracts_next_url_from_link_header(spark):
    cases = {
        '<a>; rel="prev", <b,c>; rel="next"': "b,c",
        "<a> ; rel = 'next'": "a",
        "<a>;rel=next,<b>;rel=last": "a",
        "<a>; rel=next-archive": None,
        '<a>; rel="NEXT"': None,
    }
    assert_cases(
        spark, lambda x: headers.get_link_url(single_header_array("LINK", x)), cases
    )


def test_cache_ttl_uses_max_age_or_default(spark):
    cases = {
        "Max-Age=5": 5,
        "s-maxage=1, max-age=x, max-age=7": 7,
        "public": 3600,
        None: 3600,
    }
    assert_cases(
        spark,
        lambda x: headers.cache_ttl(single_header_array("cache-control", x)),
        cases,
    )


def test_masks_secrets(spark):
    # These are dummy secrets for testing.
    cases = {
        None: "***",
        "12345678": "***",
        "123456789": "1234*6789",
        "x" * 40: "xxxx**********xxxx",
    }
    assert_cases(spark, text.masked, cases)


def test_error_categories(spark):
    cases = {
        (401, None, "timeout"): "AUTHENTICATION",
        (429, None, None): "RATE_LIMIT",
        (404, None, None): "CLIENT_ERROR",
        (500, None, "bad JSON"): "TRANSIENT",
        (None, "ConnectException", None): "TRANSIENT",
        (None, "IllegalArgumentException", "Invalid JSON"): "DATA_FORMAT",
        (None, "IllegalArgumentException", None): "CONFIGURATION",
        (304, None, None): "UNKNOWN",
    }
    assert_cases(
        spark, errors.error_category, cases, "status int, class string, message string"
    )


def test_jitter_is_well_distributed_and_deterministic(spark):
    def compute_delay(seed):
        return retries.apply_jitter(F.lit("EXPONENTIAL_WITH_JITTER"), F.lit(1000), seed)

    delays = evaluate(spark, compute_delay, range(2000), "seed bigint")
    assert delays == evaluate(spark, compute_delay, range(2000), "seed bigint")
    assert 500 <= min(delays) < 520 and 1480 < max(delays) < 1500
    assert abs(sum(delays) / len(delays) - 1000) < 30
