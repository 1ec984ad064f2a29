"""Reports on requests and records: volumes, errors, latencies and service levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.times import MICROS_PER_DAY
from feedmill.operators import traffic
from feedmill.session import resolve_output_dir
from feedmill.sinks.tables import SnapshotTable
from feedmill.sources.tables import CONFIGS, RECORDS, REQUESTS


def request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts, success counts and latency, per API and across all APIs."""
    return traffic.compute_request_totals(REQUESTS.read(spark, data_dir))


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error count, error rate and last occurrence per API and error category."""
    return traffic.count_errors_by_category(REQUESTS.read(spark, data_dir))


def connection_error_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify requests with no response as TLS, connection, timeout, DNS or credential errors."""
    return traffic.diagnose_connection_errors(REQUESTS.read(spark, data_dir))


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests, records and bytes per second for each API in one-minute windows."""
    return traffic.compute_throughput(
        REQUESTS.read(spark, data_dir), 60
    ).withColumnRenamed("period_start", "minute_start")


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency for each API."""
    return traffic.estimate_latency_quantiles(REQUESTS.read(spark, data_dir))


def records_produced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and bytes that each API has sent to its topic."""
    return traffic.count_produced_records(
        RECORDS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def distinct_records_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct entity count per topic, to assess the cost of redelivery."""
    return traffic.estimate_distinct_entities(
        RECORDS.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def service_level_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str | None = None,
) -> DataFrame:
    """Report whether each API met its availability, error and latency targets per UTC date.

    Processes one `date` (`yyyy-MM-dd`), or all dates in the request log by default. Only those
    partitions of `report` are superseded. Returns the latest report for all dates.
    """
    requests = REQUESTS.read(spark, data_dir)
    if date is not None:
        day_start = F.lit(f"{date}T00:00:00Z").cast("timestamp")
        day_end = F.timestamp_micros(F.unix_micros(day_start) + MICROS_PER_DAY - 1)
        requests = requests.filter(F.col("ts").between(day_start, day_end))
    report = traffic.compute_service_levels(requests)
    table = SnapshotTable(spark, f"{resolve_output_dir(spark, output_dir)}/report")
    table.publish(report, partition_by=["report_date"])
    return table.latest_partitions(report.schema).select(*report.columns)
