"""Reader for raw response dumps in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions import json_values
from feedmill.operators.extraction import with_non_inlined_column
from feedmill.session import prepare
from feedmill.sources.tables import RESPONSES


def read_dumps(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the dumps at `path` and return the parsed responses and malformed `(file, line)` rows.

    A line is malformed if it is not a single JSON object, has a type mismatch, or is missing
    `response_id`, `api_id` or `requested_at`. The response body's content is not validated.
    """
    lines = (
        prepare(spark)
        .read.text(path)
        .select(
            F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
        )
    )
    # Validate the whole line: given two objects on one line, from_json would accept the first.
    valid_json = F.when(F.isnotnull(json_values.parse(F.col("line"))), F.col("line"))
    response = F.from_json(
        valid_json,
        f"{RESPONSES.schema}, misfit STRING",
        {"columnNameOfCorruptRecord": "misfit"},
    )
    parsed = with_non_inlined_column(lines, "response", response)
    is_valid = F.isnull("response.misfit")
    for name in ("response_id", "api_id", "requested_at"):
        is_valid &= F.isnotnull(f"response.{name}")
    return (
        parsed.filter(is_valid).select("response.*").drop("misfit"),
        parsed.filter(~is_valid).drop("response"),
    )
