"""Jobs for chained APIs, where a child is called once per value that its parent returned."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.operators import chaining
from feedmill.session import resolve_output_dir
from feedmill.sinks.tables import publish
from feedmill.sources.tables import CONFIGS, RECORDS


def chain_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the `requests` table, with one request per child API and parent value."""
    requests = chaining.child_requests(
        RECORDS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )
    return publish(requests, f"{resolve_output_dir(spark, output_dir)}/requests")


def chain_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which child APIs are ready to run and how many parent values each has pending."""
    return chaining.pending_values(
        RECORDS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def chain_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the child records that have no matching parent record."""
    return chaining.orphans(
        RECORDS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def chain_dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each API's dependency chain to its root, detecting missing parents and cycles."""
    return chaining.dependencies(CONFIGS.read(spark, data_dir))
