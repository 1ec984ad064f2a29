"""Simulate a response cache over ingested traffic and analyze cache key usage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions import headers, urls
from feedmill.functions.errors import is_success
from feedmill.functions.numbers import ceil_div
from feedmill.functions.times import MICROS_PER_SECOND, parse_http_date
from feedmill.operators.extraction import PAGE_ORDER
from feedmill.operators.skew import HotKeys
from feedmill.operators.timeline import PreviousValue, Timeline
from feedmill.operators.traffic import REQUEST_ORDER, deduplicate_requests

CACHE_KEY = ("api_id", "method", "request_url")


def classify_cache_lookups(responses: DataFrame) -> DataFrame:
    """Classify responses as HIT or STALE against the key's last cacheable response, else MISS."""
    response_headers = F.col("response_headers")
    timeline = _build_cache_key_timeline(
        responses,
        cacheable=headers.is_cacheable(
            F.col("status_code"), response_headers, F.col("body")
        ),
        ttl=headers.cache_ttl(response_headers),
    )
    age_micros = F.unix_micros("requested_at") - F.unix_micros("cached.requested_at")
    outcome = (
        F.when(F.isnull("cached"), "MISS")
        .when(ceil_div(age_micros, MICROS_PER_SECOND) <= F.col("cached.ttl"), "HIT")
        .otherwise("STALE")
    )
    cache_entry = F.when(F.col("cacheable"), F.struct(*PAGE_ORDER, "ttl"))
    return timeline.running(cached=PreviousValue(cache_entry)).rows.select(
        "response_id",
        "api_id",
        "cacheable",
        outcome.alias("outcome"),
        F.col("cached.response_id").alias("cached_response_id"),
        F.col("cached.ttl").alias("ttl_seconds"),
    )


def summarize_cache_lookups(lookups: DataFrame) -> DataFrame:
    """Count `classify_cache_lookups` hits and misses per API. Expired entries count as misses."""
    is_hit = F.col("outcome") == "HIT"
    return lookups.groupBy("api_id").agg(
        F.count_if(is_hit).alias("hits"),
        F.count_if(~is_hit).alias("misses"),
        F.count_if(F.col("outcome") == "STALE").alias("expired"),
        (F.count_if(is_hit) / F.count("*")).alias("hit_ratio"),
        F.count_if("cacheable").alias("cacheable"),
        F.count_if(~F.col("cacheable")).alias("not_cacheable"),
    )


def evaluate_conditional_requests(responses: DataFrame) -> DataFrame:
    """Check each conditional request's ETag or date against its key's last successful response."""
    request_headers = F.col("request_headers")
    response_headers = F.col("response_headers")
    timeline = _build_cache_key_timeline(
        responses,
        succeeded=is_success(F.col("status_code")),
        etag=headers.header_value(response_headers, "ETag"),
        modified=headers.header_value(response_headers, "Last-Modified"),
        if_etag=headers.header_value(request_headers, "If-None-Match"),
        if_since=headers.header_value(request_headers, "If-Modified-Since"),
    )
    verdict = (
        F.when(F.isnull("stored"), "NO_ENTRY")
        .when(F.col("if_etag") == F.col("stored.etag"), "ETAG_MATCH")
        .when(
            parse_http_date(F.col("stored.modified"))
            <= parse_http_date(F.col("if_since")),
            "NOT_MODIFIED",
        )
        .otherwise("MODIFIED")
    )
    cache_entry = F.when(
        F.col("succeeded"), F.struct("response_id", "etag", "modified")
    )
    return (
        timeline.running(stored=PreviousValue(cache_entry))
        .rows.filter(F.isnotnull("if_etag") | F.isnotnull("if_since"))
        .select(
            "response_id",
            "api_id",
            F.col("stored.response_id").alias("stored_response_id"),
            verdict.alias("verdict"),
        )
    )


def filter_changed_responses(responses: DataFrame) -> DataFrame:
    """Keep successful responses whose ETag and body both differ from the key's previous success."""
    timeline = _build_cache_key_timeline(
        responses,
        where=F.col("status_code").between(200, 299) & F.isnotnull("body"),
        etag=headers.header_value(F.col("response_headers"), "ETag"),
        digest=F.unhex(F.sha2("body", 256)),
    )
    is_unchanged = (F.col("etag") == F.col("previous.etag")) | (
        F.col("digest") == F.col("previous.digest")
    )
    return (
        timeline.running(
            previous=PreviousValue(F.struct("response_id", "etag", "digest"))
        )
        .rows.filter(~F.coalesce(is_unchanged, F.lit(False)))
        .select(
            "response_id",
            "api_id",
            "etag",
            F.col("previous.response_id").alias("previous_response_id"),
        )
    )


def canonicalize_requests(log: DataFrame) -> DataFrame:
    """Return one row per API and canonical request, ignoring parameter order and encoding.

    Identical URLs are pre-aggregated so that each is parsed only once.
    """
    request_key = urls.request_key(F.col("http_method"), F.col("request_url"))
    return (
        deduplicate_requests(log, "api_id", "ts", "http_method", "request_url")
        .groupBy("api_id", "http_method", "request_url")
        .agg(
            F.count("*").alias("requests"),
            F.min(F.struct(*REQUEST_ORDER)).alias("first"),
            F.max("ts").alias("ts"),
        )
        .groupBy("api_id", request_key.alias("request_key"))
        .agg(
            F.sum("requests").alias("requests"),
            F.min("first")["request_id"].alias("first_request_id"),
            F.max("ts").alias("last_ts"),
        )
    )


def find_lru_keys(
    log: DataFrame, configs: DataFrame, limit_per_connector: int
) -> DataFrame:
    """Return each connector's least recently used URLs. Tasks shuffle only their local top N."""
    lru_window = Window.partitionBy("connector_id").orderBy(
        "last_used", "api_id", "request_url"
    )
    return (
        deduplicate_requests(log, "api_id", "request_url", "ts")
        .groupBy("api_id", "request_url")
        .agg(
            F.count("*").alias("uses"),
            F.min("ts").alias("first_used"),
            F.max("ts").alias("last_used"),
        )
        .join(configs.select("api_id", "connector_id"), "api_id")
        .select(
            "connector_id",
            F.row_number().over(lru_window).alias("eviction_rank"),
            "api_id",
            "request_url",
            "uses",
            "first_used",
            "last_used",
        )
        .filter(F.col("eviction_rank") <= limit_per_connector)
    )


def find_frequent_urls(log: DataFrame, share_denominator: int) -> DataFrame:
    """Return the URLs that account for at least `1 / share_denominator` of all requests.

    Deduplication already requires a shuffle, so exact counts cost little more than a sketch.
    """
    url = F.col("request_url")
    count = F.col("estimated_requests")
    counts = (
        deduplicate_requests(log, url)
        .groupBy(url)
        .agg(F.count("*").alias("estimated_requests"))
    )
    frequent_urls = counts.filter(
        count * share_denominator >= counts.agg(F.sum(count)).scalar()
    )
    return frequent_urls.select(
        url, urls.url_host(url).alias("host"), urls.url_path(url).alias("path"), count
    )


def _build_cache_key_timeline(
    responses: DataFrame, where: Column | None = None, **columns: Column
) -> Timeline:
    """Build an ordered timeline of `columns` per cache key, dropping bodies and headers."""
    rows = (responses if where is None else responses.filter(where)).select(
        "api_id",
        "request_url",
        *PAGE_ORDER,
        F.upper("http_method").alias("method"),
        *(column.alias(name) for name, column in columns.items()),
    )
    return Timeline.of(
        rows, CACHE_KEY, PAGE_ORDER, HotKeys.find(responses, ["api_id", "request_url"])
    )
