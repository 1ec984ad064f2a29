"""Predict which URLs will be requested in the next time slot, so that a cache can preload them.

The model is a life table, as in survival analysis. A URL is at risk of being requested in every
slot after its last use. Its request probability is estimated from all slots in which a URL had a
similar idle time (`idleness`) and a similar historical usage rate (`rarity`). Where data is sparse,
the estimate is smoothed toward the URL's own usage rate, decayed by its idle time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.numbers import bit_length
from feedmill.functions.times import MICROS_PER_MINUTE, period_number

SLOT_MICROS = 5 * MICROS_PER_MINUTE
URL_KEY = ("connector_id", "api_id", "request_url")

# Assume this many idle slots before a URL's first use, so a single use does not inflate its rate.
_UNSEEN_SLOTS = 12


def aggregate_url_slots(log: DataFrame, configs: DataFrame) -> DataFrame:
    """Return one row per URL and slot in which it was requested, for configured APIs only."""
    slots = log.select(
        "api_id", "request_url", period_number(F.col("ts"), SLOT_MICROS).alias("slot")
    )
    return slots.distinct().join(configs.select("api_id", "connector_id"), "api_id")


def build_usage_history(url_slots: DataFrame, last_slot: Column) -> DataFrame:
    """Return the URL slots up to `last_slot` with a running `rate` and `rarity`, plus `next_slot`.

    The window processes one row per URL and slot, regardless of the number of requests.
    """
    url_window = Window.partitionBy(*URL_KEY).orderBy("slot")
    total_slots = F.col("slot") - F.first("slot").over(url_window) + _UNSEEN_SLOTS
    return (
        url_slots.withColumn("last_slot", last_slot)
        .filter(F.col("slot") <= F.col("last_slot"))
        .withColumn("rate", F.row_number().over(url_window) / total_slots)
        .withColumn("next_slot", F.lead("slot").over(url_window))
        .withColumn("rarity", F.floor(-2 * F.log2("rate")))
    )


def train(history: DataFrame) -> DataFrame:
    """Count `at_risk` slots and `returns` per rarity and idleness, yielding under 10,000 rows.

    Idle slots between two uses are counted in power-of-two buckets, not exploded individually.
    """
    idle_slots = F.coalesce("next_slot", "last_slot") - F.col("slot")
    bucket_start = F.pow(F.lit(2), F.col("idleness") - 1).cast("bigint")
    at_risk = F.least(idle_slots, bucket_start * 2 - 1) - bucket_start + 1
    reused_in_bucket = F.isnotnull("next_slot") & (idle_slots < bucket_start * 2)
    return (
        history.filter(idle_slots > 0)
        .withColumn("idleness", F.explode(F.sequence(F.lit(1), bit_length(idle_slots))))
        .groupBy("rarity", "idleness")
        .agg(
            F.sum(at_risk).alias("at_risk"),
            F.count_if(reused_in_bucket).alias("returns"),
        )
    )


def score_candidates(history: DataFrame, model: DataFrame) -> DataFrame:
    """Return each URL's last `slot` and its request `probability` in the slot after the history."""
    idle_slots = F.col("last_slot") + 1 - F.col("slot")
    returns, at_risk = (F.coalesce(name, F.lit(0)) for name in ("returns", "at_risk"))
    return (
        history.filter(F.isnull("next_slot"))
        .withColumn("idleness", bit_length(idle_slots))
        .join(F.broadcast(model), ["rarity", "idleness"], "left")
        .select(
            *URL_KEY,
            "slot",
            ((returns + F.col("rate") / idle_slots) / (at_risk + 1)).alias(
                "probability"
            ),
            F.timestamp_micros((F.col("last_slot") + 1) * SLOT_MICROS).alias(
                "warm_from"
            ),
        )
    )


def select_top_candidates(
    scored: DataFrame, top_n: int, score_col: str, *group_cols: str
) -> DataFrame:
    """Return each group's `top_n` candidates by `score_col`, with a 1-based `warm_rank`."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc(score_col), F.desc("slot"), "api_id", "request_url"
    )
    return scored.withColumn("warm_rank", F.row_number().over(rank_window)).filter(
        F.col("warm_rank") <= top_n
    )


def backtest(url_slots: DataFrame, per_connector: int) -> DataFrame:
    """Hold out the last slot and count its cache hits for the model and a recency baseline."""
    last_slot = url_slots.agg(F.max("slot")).scalar()
    history = build_usage_history(url_slots, last_slot - 1)
    scored = score_candidates(history, train(history))
    strategies = F.create_map(
        F.lit("model"), F.col("probability"), F.lit("most_recent"), F.col("slot")
    )
    strategy_scores = scored.select(
        "*", F.explode(strategies).alias("strategy", "score")
    )
    holdout = url_slots.filter(F.col("slot") == last_slot).select(
        *URL_KEY, F.lit(True).alias("hit")
    )
    return (
        select_top_candidates(
            strategy_scores, per_connector, "score", "connector_id", "strategy"
        )
        .join(holdout, list(URL_KEY), "left")
        .groupBy("strategy")
        .agg(F.count("*").alias("preloaded"), F.count("hit").alias("hits"))
    )
