"""Expressions for HTTP headers, stored as an array of `(name, value)` structs in wire order."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.arrays import name_value_struct, first_match
from feedmill.functions.text import contains_any, masked, to_integer, trimmed

# A header is sensitive if its name contains one of these keywords.
SENSITIVE_HEADER_KEYWORDS = (
    "authorization",
    "token",
    "key",
    "secret",
    "password",
    "credential",
)

# Cache-Control directives that prevent caching, and the response cache's size and TTL settings.
UNCACHEABLE_DIRECTIVES = ("no-cache", "no-store", "private")
MAX_CACHED_BODY_LENGTH = 1_048_576
DEFAULT_TTL_SECONDS = 3600


def header_values(headers: Column, name: str) -> Column:
    """Return the values of all headers with the given name (case-insensitive)."""
    return F.filter(headers, lambda header: F.lower(header["name"]) == name.lower())[
        "value"
    ]


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header with the given name (case-insensitive)."""
    return F.get(header_values(headers, name), 0)


def is_sensitive(name: Column) -> Column:
    """Return whether a header with this name is likely to contain a credential."""
    return contains_any(F.lower(name), SENSITIVE_HEADER_KEYWORDS)


def mask_if_sensitive(name: Column, value: Column) -> Column:
    """Return the header value, masked if the header is sensitive."""
    return F.when(is_sensitive(name), masked(value)).otherwise(value)


def mask_headers(headers: Column) -> Column:
    """Mask the values of all sensitive headers."""
    return F.transform(
        headers,
        lambda header: name_value_struct(
            header["name"], mask_if_sensitive(header["name"], header["value"])
        ),
    )


def get_link_url(headers: Column, relation: str = "next") -> Column:
    """Return the first URL in the Link headers with the given `rel` value."""
    escaped_rel = re.escape(relation)
    link_pattern = rf"""<([^<>]+)>\s*;\s*rel\s*=\s*(?:"{escaped_rel}"|'{escaped_rel}'|{escaped_rel}(?![^\s,;]))"""
    urls = F.transform(
        header_values(headers, "link"),
        lambda text: F.regexp_extract(text, link_pattern, 1),
    )
    return first_match(urls, lambda url: url != "")


def is_cacheable(status: Column, headers: Column, body: Column) -> Column:
    """Return whether a shared cache may store the response; never null."""
    within_size_limit = F.coalesce(F.length(body), F.lit(0)) <= MAX_CACHED_BODY_LENGTH
    forbids_caching = contains_any(_cache_control(headers), UNCACHEABLE_DIRECTIVES)
    return F.coalesce(status < 400, F.lit(False)) & ~forbids_caching & within_size_limit


def cache_ttl(headers: Column, default_seconds: int = DEFAULT_TTL_SECONDS) -> Column:
    """Return the cache TTL in seconds: the first parseable `max-age`, or the default."""
    max_ages = F.transform(
        F.split(_cache_control(headers), ","),
        lambda directive: F.regexp_extract(
            trimmed(directive), r"(?s)\Amax-age=(.*)", 1
        ),
    )
    ttl_seconds = F.get(F.array_compact(F.transform(max_ages, to_integer)), 0)
    return F.coalesce(ttl_seconds, F.lit(default_seconds))


def _cache_control(headers: Column) -> Column:
    return F.lower(header_value(headers, "cache-control"))
