"""Estimate the probability that an API's next poll returns data, for use in adaptive polling.

The model is a frequency table keyed by features: the previous poll's result and the time since it.
Each feature combination's observed hit rate is smoothed toward a baseline that uses only whether
the previous poll had data, so rare combinations cannot perform much worse than the baseline.
Training is a single count aggregation, which makes it deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.numbers import bit_length, floor_div
from feedmill.functions.times import MICROS_PER_SECOND
from feedmill.operators.streaks import polls
from feedmill.operators.timeline import PreviousValue, Timeline
from feedmill.operators.traffic import REQUEST_ORDER

FEATURE_COLUMNS = ("previous_had_data", "previous_size", "pause")

# Smoothing weight of the baseline, as a pseudocount of polls added to each feature combination.
BASELINE_WEIGHT = 30


def build_poll_features(request_log: DataFrame) -> DataFrame:
    """Return distinct polls with `had_data` and `FEATURE_COLUMNS` (-1 for an API's first poll)."""
    polls_df = polls(request_log).select("api_id", *REQUEST_ORDER, "record_count")
    previous_count = F.col("previous.record_count")
    elapsed_seconds = floor_div(
        F.unix_micros("ts") - F.unix_micros("previous.ts"), MICROS_PER_SECOND
    )
    return (
        Timeline.of(polls_df, ["api_id"], REQUEST_ORDER)
        .running(previous=PreviousValue(F.struct("ts", "record_count")))
        .rows.select(
            "request_id",
            "api_id",
            "ts",
            (F.col("record_count") > 0).alias("had_data"),
            (previous_count > 0).cast("int").alias("previous_had_data"),
            bit_length(previous_count).alias("previous_size"),
            floor_div(bit_length(elapsed_seconds), 2).alias("pause"),
        )
        .fillna(-1, list(FEATURE_COLUMNS))
    )


def in_first_half(df: DataFrame) -> Column:
    """Return whether a poll precedes the midpoint of the time range covered by `df`."""
    micros = F.unix_micros("ts")
    return micros * 2 < df.agg(F.min(micros) + F.max(micros)).scalar()


def train(training_df: DataFrame) -> DataFrame:
    """Fit the model by counting total and non-empty polls per feature combination (< 10,000)."""
    return training_df.groupBy(*FEATURE_COLUMNS).agg(
        F.count("*").alias("polls"), F.count_if("had_data").alias("fruitful")
    )


def predict(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Score each poll with the model's `probability` of data and the `baseline` probability."""
    hit_rate = F.sum("fruitful") / F.sum("polls")
    baselines = (
        model.filter(F.col("previous_had_data") >= 0)
        .groupBy("previous_had_data")
        .agg(hit_rate.alias("baseline"))
    )
    hit_count, poll_count = (
        F.coalesce(name, F.lit(0)) for name in ("fruitful", "polls")
    )
    return (
        features_df.join(F.broadcast(baselines), "previous_had_data", "left")
        .join(F.broadcast(model), list(FEATURE_COLUMNS), "left")
        .withColumn(
            "baseline", F.coalesce("baseline", model.agg(hit_rate).scalar(), F.lit(0.5))
        )
        .withColumn(
            "probability",
            (hit_count + F.col("baseline") * BASELINE_WEIGHT)
            / (poll_count + BASELINE_WEIGHT),
        )
        .select("request_id", "api_id", "had_data", "probability", "baseline")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return the poll count and the mean squared error (Brier score) of the model and baseline."""
    label = F.col("had_data").cast("int")
    return predictions.agg(
        F.count("*").alias("polls"),
        F.avg((F.col("probability") - label) ** 2).alias("model_error"),
        F.avg((F.col("baseline") - label) ** 2).alias("baseline_error"),
    )
