"""Replay landed data as increments, as a file stream, or as a paginated source."""

import itertools
import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from feedmill.operators.paging import get_contiguous_pages
from feedmill.sinks.tables import SnapshotTable, exists, read_text, write_text_if_absent
from feedmill.sources.tables import CONFIGS, RESPONSES

DEFAULT_INCREMENTS = 3


def split_into_increments(
    df: DataFrame, split_col: str, num_increments: int = DEFAULT_INCREMENTS
) -> list[DataFrame]:
    """Split rows into similar-sized consecutive ranges of a non-null timestamp or integer column."""
    return _split_at_boundaries(
        df, split_col, _compute_boundaries(df, split_col, num_increments)
    )


def replay_increments(
    df: DataFrame,
    file_signature: list[int],
    split_col: str,
    inbox: str,
    num_increments: int = DEFAULT_INCREMENTS,
) -> Iterator[int]:
    """Replay a single file into `inbox`, yielding after each increment so a stream can read it.

    The replay plan is persisted first: the `file_signature` and the split boundaries, which are
    approximate. A restarted replay therefore writes only the missing increments, with no gaps. If
    the file has changed, it is replayed from the start. Increments written by this function are
    deleted once they have been read.
    """
    spark = df.sparkSession
    inbox_table = SnapshotTable(df.sparkSession, inbox)
    increment_ids, plan = itertools.count(), {}
    for replay_id in itertools.count():
        if not exists(spark, plan_file := f"{inbox}/_play-{replay_id}.json"):
            if plan.get("stamp") == file_signature:
                return
            plan = {
                "stamp": file_signature,
                "borders": _compute_boundaries(df, split_col, num_increments),
            }
            write_text_if_absent(spark, plan_file, json.dumps(plan))
        plan = json.loads(read_text(spark, plan_file))
        for increment, increment_id in zip(
            _split_at_boundaries(df, split_col, plan["borders"]), increment_ids
        ):
            if not exists(spark, read_marker := f"{inbox}/_read-{increment_id}"):
                with inbox_table.lent(increment, increment_id):
                    yield increment_id
                    write_text_if_absent(spark, read_marker, "")


def replay_numbered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed responses that page-number pagination would read, with `page_no` and body."""
    responses = RESPONSES.read(spark, data_dir)
    contiguous_pages = get_contiguous_pages(responses, CONFIGS.read(spark, data_dir))
    return contiguous_pages.join(
        responses.drop("api_id", "run_id").dropDuplicates(["response_id"]),
        "response_id",
    )


def _compute_boundaries(
    df: DataFrame, split_col: str, num_increments: int
) -> list[int]:
    if num_increments < 2:
        return []
    numeric_value = (
        F.unix_micros(split_col)
        if _is_timestamp_column(df, split_col)
        else F.col(split_col)
    )
    quantiles = [i / num_increments for i in range(1, num_increments)]
    return sorted(
        set(df.agg(F.percentile_approx(numeric_value, quantiles)).first()[0] or ())
    )


def _split_at_boundaries(
    df: DataFrame, split_col: str, boundaries: list[int]
) -> list[DataFrame]:
    cutoffs = [
        (
            F.timestamp_micros(F.lit(value))
            if _is_timestamp_column(df, split_col)
            else F.lit(value)
        )
        for value in boundaries
    ]
    lower_filters = [F.lit(True), *(F.col(split_col) > cutoff for cutoff in cutoffs)]
    upper_filters = [*(F.col(split_col) <= cutoff for cutoff in cutoffs), F.lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def _is_timestamp_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, TimestampType)
