"""Spark session settings and the shared directory for checkpoints and temporary tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

REQUIRED_SETTINGS = {
    # A JSON object with duplicate keys is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed partitions from high-volume APIs, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site per expression dominates the time to build a rule's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming jobs checkpoint in every micro-batch, so the files need cleaning up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A few jobs or batches fill the default 100-entry codegen cache. With artifact isolation, a
    # streaming query's session would also recompile everything under its own class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that the cluster or the caller can override.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A megabyte of JSON takes seconds to process, so small shuffles should still use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Listing a few hundred topic partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Spark regenerates the plan description at every AQE step, and JSON jobs have large plans.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("feedmill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return prepare(spark)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings required by the operators to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedmill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    return str(output_dir or f"{shared_folder(spark)}/feedmill-{uuid.uuid4().hex}")


def get_input_size_bytes(df: DataFrame) -> int:
    """Estimate the input size in bytes from plan statistics, ignoring sources of unknown size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < 1 << 62)


def count_idle_cores(df: DataFrame) -> int:
    """Return how many cores `df` could use if its input is too small for Spark to split, else 0."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = get_input_size_bytes(df)
    return min(cores, size_bytes >> 18) if 1 << 19 <= size_bytes < cores << 22 else 0


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition `df` into `count_idle_cores` partitions, or return it unchanged if that is 0."""
    return df.repartition(cores) if (cores := count_idle_cores(df)) else df


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def alongside(spark: SparkSession, *writes: Callable[[], object]) -> Iterator[None]:
    """Run `writes` concurrently with the `with` block to use idle cores, then wait for them."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        yield
        for future in futures:
            future.result()
