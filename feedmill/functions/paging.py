"""Extract pagination metadata from responses: cursors, has-more flags, totals and OData links."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions import paths
from feedmill.functions.arrays import bind_once
from feedmill.functions.json_values import Json
from feedmill.functions.text import non_blank, null_if_empty
from feedmill.functions.urls import form_decode

# Common top-level field names, in lookup order.
CURSOR_NAMES = ("next_cursor", "nextCursor", "cursor", "next", "continuation_token")
MORE_FLAG_NAMES = ("has_more", "hasMore", "more", "has_next", "hasNext")
ROW_ARRAY_NAMES = ("data", "items", "results", "records", "content")
TOTAL_NAMES = ("total", "totalCount", "total_count", "totalElements", "total_elements")

DEFAULT_PAGE_SIZE = 100


def next_cursor(body: Json) -> Column:
    """Return the first non-null cursor field as text, or null if it is empty or not a scalar."""
    candidate_paths = (
        F.when(body[name].has_value, paths.as_column(paths.parse_dotted_path(name)))
        for name in CURSOR_NAMES
    )
    return bind_once(
        F.coalesce(*candidate_paths), lambda path: _scalar_text(body.at(path))
    )


def page_rows(body: Json) -> Column:
    """Return the page's row count, taken from the first array field in `ROW_ARRAY_NAMES`."""
    return F.coalesce(*(body[name].length for name in ROW_ARRAY_NAMES))


def has_more(body: Json, page_size: Column) -> Column:
    """Return the has-more flag, falling back to whether the page is full, then to true."""
    flags = [body[name].boolean for name in MORE_FLAG_NAMES]
    return F.coalesce(*flags, page_rows(body) >= page_size, F.lit(True))


def extract_total_as_long(body: Json) -> Column:
    """Return the first numeric total that fits in 64 bits, truncated to an integer."""
    return F.coalesce(*(body[name].whole_part for name in TOTAL_NAMES))


def extract_total_as_double(body: Json) -> Column:
    """Return the first numeric total, of any magnitude, as a double."""
    return F.coalesce(*(body[name].number for name in TOTAL_NAMES))


def extract_link(body: Json, name: Column) -> Column:
    """Return the trimmed link in a top-level field, or null unless it is a non-blank string."""
    return bind_once(body.at(paths.member_path_column(F.array(name))).string, non_blank)


def link_token(link: Column, parameter: Column) -> Column:
    """Return the first non-empty value of a link parameter, URL-decoded once if possible."""
    escaped_name = F.regexp_replace(parameter, r"\p{Punct}", r"\\$0")
    tokens = F.regexp_extract_all(link, F.concat(escaped_name, F.lit("=([^&]+)")), 1)
    return bind_once(
        F.get(tokens, 0), lambda token: F.coalesce(form_decode(token), token)
    )


def _scalar_text(value: Json) -> Column:
    return F.when(~value.kind.isin("object", "array"), null_if_empty(value.text))
