"""URL parsing and construction. Malformed URLs never raise."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.arrays import name_value_struct, deduplicate_by_name

_ORIGIN_PATTERN = r"(?i)\Ahttps?://[^/?#]*"
_HOST_PATTERN = r"(?i)\Ahttps?://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"
_INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"


def join_url(base: Column, path: Column) -> Column:
    """Join a base URL and a path, adding a slash if neither has one and dropping one if both do."""
    return F.concat(
        F.regexp_replace(base, r"/\z", ""),
        F.lit("/"),
        F.regexp_replace(path, r"\A/", ""),
    )


def is_http_url(url: Column) -> Column:
    """Return whether the URL is absolute and uses the http or https scheme."""
    return url.rlike(_ORIGIN_PATTERN)


def url_host(url: Column) -> Column:
    """Extract the raw host of an http(s) URL, without user info or port."""
    return F.when(is_http_url(url), F.regexp_extract(url, _HOST_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the raw path of an http(s) URL."""
    return F.when(
        is_http_url(url), F.regexp_extract(url, _ORIGIN_PATTERN + "([^?#]*)", 1)
    )


def path_and_query(link: Column) -> Column:
    """Extract the path and query of an http(s) URL without decoding; other links are unchanged."""
    return F.when(
        is_http_url(link), F.regexp_extract(link, _ORIGIN_PATTERN + "([^#]*)", 1)
    ).otherwise(link)


def strip_query(url: Column) -> Column:
    """Remove the query string and fragment from a URL."""
    return F.regexp_extract(url, r"\A[^?#]*", 0)


def resolve_link(link: Column, request_url: Column) -> Column:
    """Resolve a relative link against the request URL.

    `/...` replaces the path and query, `?...` replaces the query, and other links are unchanged.
    """
    origin = F.regexp_extract(request_url, r"\A(?:[^:/?#]+://[^/?#]*)?", 0)
    return (
        F.when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(strip_query(request_url), link))
        .otherwise(link)
    )


def append_param(path: Column, name: Column, value: Column) -> Column:
    """Append `name=value` to the path's query string without encoding it."""
    separator = F.when(path.contains("?"), "&").otherwise("?")
    return F.concat(path, separator, name, F.lit("="), value)


def form_decode(text: Column) -> Column:
    """Decode form-encoded text, treating `+` as a space; null if an escape is malformed."""
    return F.when(~text.rlike(_INVALID_ESCAPE_PATTERN), F.try_url_decode(text))


def split_pairs(query: Column, separator: str = "&") -> Column:
    """Split a query into ordered, undecoded `(name, value)` pairs, skipping entries without `=`."""
    entries = F.transform(
        F.split(query, rf"\Q{separator}\E"), lambda entry: F.split(entry, "=", 2)
    )
    pairs = F.filter(entries, lambda parts: F.size(parts) == 2)
    return F.transform(
        pairs, lambda parts: name_value_struct(F.get(parts, 0), F.get(parts, 1))
    )


def query_params(url: Column) -> Column:
    """Return the decoded query parameters sorted by name, keeping the last value for each name."""
    return deduplicate_by_name(_decode_query_pairs(url))


def query_param(url: Column, name: Column | str) -> Column:
    """Return the last decoded value of a query parameter, or null if it is absent."""
    matches = F.filter(_decode_query_pairs(url), lambda pair: pair["name"] == name)
    return F.try_element_at(matches, F.lit(-1))["value"]


def with_query_params(
    url: Column,
    params: Sequence[tuple[Column | str, Column]],
    drop_names: Sequence[str] = (),
) -> Column:
    """Remove `drop_names` from the URL's query and set `params`.

    The query is sorted and re-encoded, keeping the last value for each name.
    """
    retained = F.filter(
        _decode_query_pairs(url), lambda pair: ~pair["name"].isin(*drop_names)
    )
    overrides = F.array(
        *(
            name_value_struct(F.lit(name), value.cast("string"))
            for name, value in params
        )
    )
    encoded = F.transform(
        deduplicate_by_name(F.concat(retained, overrides)),
        lambda pair: F.concat(
            F.url_encode(pair["name"]), F.lit("="), F.url_encode(pair["value"])
        ),
    )
    return F.concat(strip_query(url), F.lit("?"), F.array_join(encoded, "&"))


def request_key(method: Column, url: Column) -> Column:
    """Build a canonical request key that ignores parameter order, encoding and method case."""
    pairs = F.transform(
        query_params(url),
        lambda pair, i: F.concat(
            F.when(i == 0, "?").otherwise(""),
            pair["name"],
            F.lit("="),
            pair["value"],
            F.lit("&"),
        ),
    )
    query = F.when(url.contains("?"), F.array_join(pairs, "")).otherwise("")
    return F.concat(
        F.upper(F.coalesce(method, F.lit("GET"))), F.lit(":"), strip_query(url), query
    )


def _decode_query_pairs(url: Column) -> Column:
    decoded = F.transform(
        split_pairs(F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)),
        lambda pair: name_value_struct(
            form_decode(pair["name"]), form_decode(pair["value"])
        ),
    )
    return F.filter(
        decoded, lambda pair: F.isnotnull(pair["name"]) & F.isnotnull(pair["value"])
    )
