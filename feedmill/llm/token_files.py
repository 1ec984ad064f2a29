"""Token ids stored as Parquet list columns, laid out for predicate pushdown and column pruning.

A dataset has two tables. `tokens` has one row per document, sorted by `doc_id` within and across
files. Row groups and pages are small and carry statistics and page indexes, so a filter on `doc_id`
skips nearly all of them, and token counts can be read without scanning the token ids. `index` has
one row per file, with its `doc_id` range and the total number of tokens in the preceding files.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.llm import corpus
from feedmill.llm.buckets import Batches
from feedmill.llm.tokens import TokenEncoder
from feedmill.session import get_input_size_bytes

_TOKENS_SCHEMA = (
    "doc_id BIGINT, file INT, file_start BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)

# Caps the size of the index, which is cumulatively summed in one task and broadcast on read.
MAX_FILES = 1 << 20

_PARQUET_ENCODING_OPTIONS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.writer.version": "v1"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}


@dataclass(frozen=True)
class TokenFileLayout:
    """Partitioning and Parquet encoding settings for token files.

    Unless `files` sets the file count, there is one file per `input_bytes` of stored documents,
    with a minimum of two per core.
    """

    encoding: str = "dictionary"
    files: int | None = None
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    input_bytes: int = 32 << 20

    def file_count(self, docs: DataFrame) -> int:
        """Return the number of output files, scanning `docs` if its size is unknown."""
        if self.files:
            return min(self.files, MAX_FILES)
        size = (
            get_input_size_bytes(docs)
            or docs.agg(F.sum(F.octet_length("text"))).first()[0]
            or 0
        )
        cores = docs.sparkSession.sparkContext.defaultParallelism
        return min(max(size // self.input_bytes + 1, 2 * cores), MAX_FILES)

    def options(self) -> dict[str, str | int]:
        """Return the Parquet writer options."""
        if self.encoding not in _PARQUET_ENCODING_OPTIONS:
            raise ValueError(
                f"The encoding must be one of {', '.join(_PARQUET_ENCODING_OPTIONS)}."
            )
        return _PARQUET_ENCODING_OPTIONS[self.encoding] | {
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Each row holds a whole document, so check page sizes more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 64,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: TokenEncoder,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize all documents and write them to a new dataset at `path`.

    Null or empty text encodes to just the end token id. Rows are not deduplicated. Rows with the
    same `doc_id` are ordered by text hash, and null ids sort last. Empty input produces an empty
    dataset. Columns other than `doc_id` and `text` are ignored. Each document is encoded into a
    single row without truncation.
    """

    def encode_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch, ids, bounds in encoder.encode(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": np.full(len(batch), partition_id, np.int32),
                    "file_start": tokens_written + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids),
                }
            )
            tokens_written += len(ids)

    spark = docs.sparkSession
    sort_keys = (corpus.doc_id(), corpus.text_hash())
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.repartitionByRange(
        layout.file_count(texts), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with corpus.releasing_shuffles(spark):
        sorted_texts.mapInArrow(encode_partition, _TOKENS_SCHEMA).write.options(
            **layout.options()
        ).parquet(f"{path}/tokens")

    index = (
        _read_token_files(spark, path)
        .groupBy("file")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("documents"),
            F.sum("n_tokens").alias("tokens"),
        )
    )
    tokens_before = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    corpus.materialize(
        index.withColumn("tokens_before", tokens_before), f"{path}/index"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` and column pruning are pushed down to the Parquet scan.
    """
    index = spark.read.parquet(f"{path}/index").select("file", "tokens_before")
    start = F.col("tokens_before") + F.col("file_start")
    tokens = _read_token_files(spark, path).join(F.broadcast(index), "file")
    return tokens.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
