"""Jobs that size and tune a response cache from historical traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators import caching, warming
from feedmill.session import materialize, resolve_output_dir
from feedmill.sinks.tables import publish
from feedmill.sources.tables import CONFIGS, REQUESTS, RESPONSES


def cache_ttl_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest cacheable response before each request and check if it was still fresh."""
    return caching.classify_cache_lookups(RESPONSES.read(spark, data_dir))


def cache_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per API how many requests a response cache could have saved."""
    return caching.summarize_cache_lookups(
        caching.classify_cache_lookups(RESPONSES.read(spark, data_dir))
    )


def conditional_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each conditional request's ETag or date matches the cached response."""
    return caching.evaluate_conditional_requests(RESPONSES.read(spark, data_dir))


def changed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that differ from the previous response to the same request."""
    return caching.filter_changed_responses(RESPONSES.read(spark, data_dir))


def dedup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the request log to one row per API and canonical request."""
    return caching.canonicalize_requests(REQUESTS.read(spark, data_dir))


def least_recent_keys(
    spark: SparkSession, data_dir: str, cache_entries: int = 1000
) -> DataFrame:
    """Select the least recently used 25% of keys to evict from each connector's full cache."""
    return caching.find_lru_keys(
        REQUESTS.read(spark, data_dir),
        CONFIGS.read(spark, data_dir),
        cache_entries // 4,
    )


def hot_request_keys(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the URLs that account for at least `1 / one_in` of the requests across all APIs."""
    return caching.find_frequent_urls(REQUESTS.read(spark, data_dir), one_in)


def predictive_cache_warming(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_connector: int = 10,
) -> DataFrame:
    """Select the URLs that each connector should preload for the five minutes after the log ends.

    Publishes the `model` and a `backtest` against a recency baseline on the last five minutes.
    """
    out_dir = resolve_output_dir(spark, output_dir)
    url_slots = materialize(
        warming.aggregate_url_slots(
            REQUESTS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
        )
    )
    publish(warming.backtest(url_slots, per_connector), f"{out_dir}/backtest")
    history = warming.build_usage_history(
        url_slots, url_slots.agg(F.max("slot")).scalar()
    )
    scored = warming.score_candidates(
        history, publish(warming.train(history), f"{out_dir}/model")
    )
    return warming.select_top_candidates(
        scored, per_connector, "probability", "connector_id"
    ).select(
        "connector_id", "warm_rank", "api_id", "request_url", "probability", "warm_from"
    )
