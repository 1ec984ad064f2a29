"""Input tables, document keys, and helpers for materializing DataFrames in shared storage."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import session
from feedmill.session import resolve_output_dir, prepare
from feedmill.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)

# Replaces a null doc_id so that these documents can be joined and sort last.
NULL_ID_SENTINEL = 2**63 - 1

# Each row is a full document, so Spark's default batch sizes would use tens of MB per worker.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items in `data_dir`, with columns `item_id` (any type) and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def doc_id() -> Column:
    """Return the document ID, replacing null with `NULL_ID_SENTINEL`."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))


def text_hash() -> Column:
    """Return a 64-bit hash of the text, used to distinguish documents that share an ID."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def held_out(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the document ID string, modulo `folds`, equals `fold`."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Return `id`, `key`, `digest` (the text's SHA-256) and `n_bytes` for each document."""
    return docs_df.select(
        doc_id().alias("id"),
        text_hash().alias("key"),
        F.unhex(F.sha2(text_bytes(), 256)).alias("digest"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
    )


def join_to_documents(
    docs_df: DataFrame, metadata_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join metadata to documents on `id` and `key`, nesting document columns in the `doc` struct.

    Uses a shuffle hash join with the metadata as the build side to avoid sorting document text.
    """
    keyed_df = docs_df.select(
        doc_id().alias("id"), text_hash().alias("key"), F.struct("*").alias("doc")
    )
    return keyed_df.join(metadata_df.hint("shuffle_hash"), ["id", "key"], how)


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure small batch sizes, unless the cluster or the caller has already set them."""
    for key, value in _SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return prepare(spark)


def ensure_parallelism(docs_df: DataFrame) -> DataFrame:
    """Apply `configure_session` and repartition small inputs so that Python UDFs use all cores."""
    configure_session(docs_df.sparkSession)
    return session.repartition_small_input(docs_df)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up each write's shuffle files as soon as the write finishes."""
    previous_value = configure_session(spark).conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to a new Parquet table, in shared storage by default, and read it back."""
    spark = rows.sparkSession
    path = resolve_output_dir(spark, path)
    with releasing_shuffles(spark):
        rows.write.option("parquet.block.size", 16 << 20).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize` function that writes to a temporary directory, deleted on exit."""
    temp_dir = resolve_output_dir(spark, None)
    table_ids = itertools.count()
    try:
        yield lambda rows: materialize(rows, f"{temp_dir}/{next(table_ids)}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve a path to the fully qualified URI Spark uses, so that tasks can open it directly."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()
