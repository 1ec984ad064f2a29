"""Validate and rewrite JSON that Spark's parser rejects, using a depth-aware scanner.

Spark's parser is limited to 1,000 nesting levels, 1,000-digit numbers, 50,000-character field names
and 20-million-character strings, although larger values are valid JSON. The scanner has none of
these limits. It is built from regular expressions and array functions, so it runs in the JVM, and
it is only a fallback for text that the parser has rejected.

The expressions are written in SQL so that each takes a single JVM call to build, since most query
plans contain several.
"""

import secrets
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns from RFC 8259.
WHITESPACE_PATTERN = r"[ \t\r\n]*+"
STRING_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+'
SCALAR_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|true|false|null"
)

# Matches the rest of a string after its opening quote. Assumes the JSON is valid.
STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'

# Marks content that this library inserts into JSON text. Randomly generated per process so that it
# cannot collide with input data.
SENTINEL = f"#{secrets.token_urlsafe(9)}"
COLLAPSE_SENTINEL = f"{SENTINEL}<"
NAME_SENTINEL_PATTERN = f'"{SENTINEL}:":|,"{SENTINEL}="'

# Disable the two parser limits that are configurable through `from_json` options.
UNLIMITED_LENGTH_OPTIONS = (
    "map('maxStringLen', '2147483647', 'maxNumLen', '2147483647')"
)

_SAFE_PARSE_BYTES = 990
_MAX_PARSE_DEPTH = 500
_MAX_PARSE_NAME_LENGTH = 50_000

fixed = cache(F.expr)


# Tokens are reduced to k (field name), s (string) and v (other scalar), so a single regex can check
# their order. Each comma is then treated as closing and reopening the container type it must belong
# to, so the text is valid if its brackets are balanced.
_ITEM_PATTERN = r"(?:\[(?!\])|\{k)*+(?:[sv]|\[\]|\{\})[\]}]*+"
_TOKENS_PATTERN = (
    rf'\A(?:[ \t\r\n\[\]{{}},:]++|"{STRING_CONTENT_PATTERN}"|{SCALAR_PATTERN})*+\z'
)
_SHAPE_SQL = rf"""if(text RLIKE r'{_TOKENS_PATTERN}', replace(regexp_replace(regexp_replace(regexp_replace(
    text, r'"{STRING_TAIL_PATTERN}', 's'), r'{SCALAR_PATTERN}', 'v'), r'\s++', ''), 's:', 'k'), '')"""
_IS_VALID_SQL = rf"""exists(array({_SHAPE_SQL}), shape -> shape RLIKE r'\A{_ITEM_PATTERN}(?:,k?+{_ITEM_PATTERN})*+\z'
    AND '' <=> aggregate(
        regexp_extract_all(
            replace(replace(shape, ',k', '}}{{'), ',', ']['), r'[\[{{]++|[\]}}]++', 0),
        '',
        (owed, run) -> CASE
            WHEN left(run, 1) IN ('[', '{{') THEN reverse(translate(run, '[{{', ']}}')) || owed
            WHEN startswith(owed, run) THEN substr(owed, length(run) + 1) END))"""


def collapse_part_sql(fragment: str) -> str:
    """Build SQL that encodes a JSON fragment as the content of a placeholder string."""
    escaped = (
        rf"""replace(replace({fragment}, '\\', '{SENTINEL}/'), '"', '{SENTINEL}!')"""
    )
    return f"'{COLLAPSE_SENTINEL}' || {escaped} || '{SENTINEL}>'"


def expand_collapsed_sql(text: str) -> str:
    """Build the SQL for `unfolded`, which restores collapsed JSON fragments."""
    unwrapped = f"""replace(replace({text}, '"{COLLAPSE_SENTINEL}'), '{SENTINEL}>"')"""
    return (
        rf"""replace(replace({unwrapped}, '{SENTINEL}!', '"'), '{SENTINEL}/', '\\')"""
    )


def _collapse_nesting_sql(text: str, max_depth: int) -> str:
    """Build the SQL for `collapse_nesting`.

    Each token ends in a bracket. Its depth is derived from its rank among brackets of the same kind
    (opening or closing), which avoids a running sum. The text is split wherever the depth crosses
    `max_depth`.
    """
    tokens = rf"""transform(
        regexp_extract_all({text} || ']', r'(?:[^"\[\]{{}}]++|"{STRING_TAIL_PATTERN})*+.', 0),
        (token, at) -> named_struct('at', at, 'text', token))"""
    delimited = f"""array_join(sort_array(flatten(transform(array(1, 0), opens -> transform(
        filter({tokens}, t -> int(endswith(t.text, '[') OR endswith(t.text, '{{')) = opens),
        (t, rank) -> named_struct('at', t.at, 'text',
            if(abs(2 * rank + 1 - t.at) = {max_depth} + opens, t.text || chr(1), t.text))
        )))).text, '')"""
    return rf"""array_join(transform(
        split(regexp_replace({delimited}, r'([\[{{])(\x01)|\]\z', '$2$1'), chr(1)),
        (part, n) -> if(n % 2 = 0, part, '"' || {collapse_part_sql("part")} || '"')), '')"""


def _fit_parser_limits_sql(long_name_replacement: str) -> str:
    """Build SQL that minifies `text`, replaces each oversized `name` and collapses deep nesting."""
    minified = rf"""regexp_replace(text, r'("{STRING_TAIL_PATTERN})|\s++', '$1')"""
    renamed = f"""array_join(transform(
        regexp_extract_all({minified}, r'"{STRING_TAIL_PATTERN}:?|[^"]++', 0),
        name -> if(endswith(name, ':') AND length(name) > {_MAX_PARSE_NAME_LENGTH},
            {long_name_replacement}, name)), '')"""
    return _collapse_nesting_sql(renamed, _MAX_PARSE_DEPTH)


_HASH_LONG_NAMES_SQL = _fit_parser_limits_sql(
    """'"sha256:' || sha2(name, 256) || '":'"""
)
_FALLBACK_PARSE_SQL = f"""if(octet_length(text) > {_SAFE_PARSE_BYTES} AND {_IS_VALID_SQL},
    from_json({_HASH_LONG_NAMES_SQL}, 'VARIANT', {UNLIMITED_LENGTH_OPTIONS}), NULL)"""

_NAMES_AS_VALUES_SQL = _fit_parser_limits_sql(
    f"""'"{SENTINEL}:":' || btrim(name, ':') || ',"{SENTINEL}=":'"""
)
_PARSEABLE_SQL = f"""if(octet_length(text) <= {_SAFE_PARSE_BYTES} OR try_parse_json(text) IS NOT NULL,
    text, {_NAMES_AS_VALUES_SQL})"""

EXPAND_COLLAPSED_LAMBDA = f"""text -> if(contains(text, '{COLLAPSE_SENTINEL}'), {expand_collapsed_sql("text")}, text)"""


def is_valid(text: Column) -> Column:
    """Return whether the entire text is one JSON value, of any size or depth; false for null."""
    return _apply_sql(_IS_VALID_SQL, text)


def parsed(text: Column) -> Column:
    """Parse the first JSON value in `text` as a VARIANT, even if Spark's parser rejects it.

    The fallback never truncates strings. It replaces field names over 50,000 characters with a hash
    and collapses containers nested deeper than 500 levels (see `collapse_nesting`). Returns null if
    the text is invalid or would exceed the 128 MiB VARIANT size limit.
    """
    return F.coalesce(F.try_parse_json(text), _apply_sql(_FALLBACK_PARSE_SQL, text))


def make_parseable(text: Column) -> Column:
    """Rewrite valid JSON into a form that `from_json` accepts.

    To reverse the rewrite, remove matches of `NAME_SENTINEL_PATTERN` and apply `unfolded`.
    """
    return _apply_sql(_PARSEABLE_SQL, text)


def collapse_nesting(text: Column, max_depth: int) -> Column:
    """Limit valid JSON to `max_depth` levels of nesting, which must be at least 2.

    Deeper containers are encoded as strings, preserving their whitespace.
    """
    return _apply_sql(_collapse_nesting_sql("text", max_depth), text)


def unfolded(text: Column) -> Column:
    """Restore a fragment of `collapse_nesting` output to its original text, byte for byte."""
    return F.call_function("transform", F.array(text), fixed(EXPAND_COLLAPSED_LAMBDA))[
        0
    ]


def _apply_sql(sql: str, text: Column) -> Column:
    return F.call_function("transform", F.array(text), fixed(f"text -> {sql}"))[0]
