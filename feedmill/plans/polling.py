"""Jobs that determine how often to poll each API."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.operators import pacing, poll_yield, streaks
from feedmill.session import materialize, resolve_output_dir
from feedmill.sinks.tables import publish
from feedmill.sources.tables import (
    OPTIONS,
    REQUESTS,
    RESPONSES,
    read_configs_with_options,
)


def empty_poll_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive empty polls per API; three or more mark the API as idle."""
    return streaks.find_idle_periods(REQUESTS.read(spark, data_dir))


def adaptive_poll_intervals(
    spark: SparkSession, data_dir: str, interval_ms: int = pacing.DEFAULT_INTERVAL_MS
) -> DataFrame:
    """Compute the interval after each poll, shortening it on data and backing off when idle."""
    request_log = REQUESTS.read(spark, data_dir)
    options = OPTIONS.read(spark, data_dir)
    return pacing.compute_adaptive_intervals(request_log, options, interval_ms)


def next_poll_times(
    spark: SparkSession, data_dir: str, interval_ms: int = pacing.DEFAULT_INTERVAL_MS
) -> DataFrame:
    """Compute each API's next poll time from its own interval or that of its latest OData link."""
    configs = read_configs_with_options(spark, data_dir)
    return pacing.compute_due_times(
        RESPONSES.read(spark, data_dir), configs, interval_ms
    )


def poll_yield_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the first half of the log to predict which polls in the second half return data.

    Publishes `model`, reads it back for scoring, and publishes the evaluation to `errors`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    features = materialize(
        poll_yield.build_poll_features(REQUESTS.read(spark, data_dir))
    )
    is_training = poll_yield.in_first_half(features)
    model = publish(
        poll_yield.train(features.filter(is_training)), f"{output_path}/model"
    )
    predictions = poll_yield.predict(features.filter(~is_training), model)
    publish(poll_yield.evaluate_predictions(predictions), f"{output_path}/errors")
    return predictions.drop("baseline")
