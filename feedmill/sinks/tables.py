"""File-based tables with retry-safe writes.

Table files are never deleted or overwritten. Fact tables append only rows with new keys;
current-state tables are published as versioned snapshots.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.operators.timeline import get_latest_rows


def append_new(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    within: Column | None = None,
) -> DataFrame:
    """Append rows whose keys are not already in the table, and return the full table.

    The write is idempotent, and a rerun completes a partial write. `within` limits the scan for
    existing keys; it must be a predicate that every row of `df` satisfies.
    """
    spark = df.sparkSession
    new_rows = df
    if exists(spark, path):
        existing = read_files(spark, path, df.schema, file_format)
        existing = existing if within is None else existing.filter(within)
        join_conditions = [df[key].eqNullSafe(existing[key]) for key in keys]
        new_rows = df.join(existing, join_conditions, "left_anti")
    _write(new_rows, path, partition_by, file_format)
    return read_files(spark, path, df.schema, file_format).select(*df.columns)


def pin(spark: SparkSession, output_dir: str, **settings: object) -> None:
    """Store a hash of each setting used to write `output_dir`, and raise if any has changed.

    This prevents existing rows from being mistaken for the output of the new settings.
    """
    for name, value in settings.items():
        path = f"{output_dir}/_made_by/{name}"
        digest = hashlib.sha256(repr(value).encode()).hexdigest()
        write_text_if_absent(spark, path, digest)
        if read_text(spark, path) != digest:
            raise ValueError(
                f"{output_dir} was written with different {name}; choose a new folder."
            )


def pin_settings_by_key(
    settings: DataFrame, output_dir: str, key: str
) -> Callable[[], object]:
    """Like `pin`, but per `key`. Allow new keys and return a callback that writes their hashes."""
    spark = settings.sparkSession
    path = f"{output_dir}/_made_by/{key}"
    digests = settings.select(
        key, F.sha2(F.to_json(F.struct("*")), 256).alias("digest")
    )
    if exists(spark, path):
        existing = read_files(spark, path, digests.schema).withColumnRenamed(
            "digest", "stored"
        )
        if mismatch := digests.join(existing, key).filter("digest != stored").first():
            raise ValueError(
                f"{output_dir} was written with different settings for {key} {mismatch[key]};"
                " choose a new folder."
            )
    return lambda: append_new(digests, path, [key])


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as the next snapshot of the table at `path`, and return that snapshot."""
    return SnapshotTable(df.sparkSession, path).publish(df, partition_by=partition_by)


def upsert(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    filter_existing: Callable[[DataFrame], DataFrame] = lambda existing: existing,
) -> DataFrame:
    """Upsert `df` into a new snapshot with the latest row per key, and return that snapshot.

    `filter_existing` is applied to the stored rows before merging. The latest row is determined by
    `order_by`, not arrival order, so stale or duplicate rows have no effect.
    """
    existing = SnapshotTable(df.sparkSession, path).latest(df.schema)
    combined = df if existing is None else df.unionByName(filter_existing(existing))
    return publish(get_latest_rows(combined, keys, order_by), path)


@dataclass(frozen=True)
class SnapshotTable:
    """A table stored as versioned full snapshots, each visible only once completely written."""

    spark: SparkSession
    path: str

    def complete(self, before: int | None = None) -> Iterator[str]:
        """Yield committed snapshot paths, newest first, optionally below version `before`."""
        return (
            path for _, path in self._complete(lambda v: before is None or v < before)
        )

    def folder(self, version: int) -> str | None:
        """Return the snapshot directory for `version`, or None if it is not committed."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        if not fs.exists(hadoop_path):
            return None
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"v{version:010d}-*"
        )
        names = sorted(
            status.getPath().getName()
            for status in fs.listStatus(hadoop_path, glob_filter)
        )
        attempts = (f"{self.path}/{name}" for name in reversed(names))
        return next(
            (path for path in attempts if exists(self.spark, f"{path}/_SUCCESS")), None
        )

    def latest(
        self, schema: StructType | str | None = None, before: int | None = None
    ) -> DataFrame | None:
        """Return the latest snapshot, optionally below version `before`, or None if none exists."""
        snapshot_dir = (
            before and self.folder(before - 1) or next(self.complete(before), None)
        )
        return (
            None
            if snapshot_dir is None
            else read_files(self.spark, snapshot_dir, schema)
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no snapshots."""
        return next((version + 1 for version, _ in self._complete(lambda _: True)), 0)

    def latest_partitions(self, schema: StructType | str) -> DataFrame:
        """Read each partition from the latest snapshot that contains it."""
        seen, result = set(), None
        for snapshot_dir in self.complete():
            partitions = {
                p.rpartition("/")[2] for p in list_folder(self.spark, snapshot_dir)
            }
            paths = [
                f"{snapshot_dir}/{name}"
                for name in sorted(partitions - seen)
                if "=" in name
            ]
            seen |= partitions
            if paths:
                df = (
                    self.spark.read.schema(schema)
                    .option("basePath", snapshot_dir)
                    .parquet(*paths)
                )
                result = df if result is None else result.unionByName(df)
        return self.spark.createDataFrame([], schema) if result is None else result

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write and return the given or next version. An existing version is left unchanged."""
        version = self.next_version() if version is None else version
        snapshot_dir = self.folder(version) or self._write_version(
            df, version, partition_by
        )
        return read_files(self.spark, snapshot_dir, df.schema).select(*df.columns)

    @contextmanager
    def lent(self, df: DataFrame, version: int) -> Iterator[None]:
        """Publish a version temporarily for the duration of a `with` block.

        The snapshot is deleted only if this call wrote it and the block succeeds.
        """
        snapshot_dir = (
            None if self.folder(version) else self._write_version(df, version, ())
        )
        yield
        if snapshot_dir is not None:
            fs, hadoop_path = _resolve_hadoop_path(self.spark, snapshot_dir)
            fs.delete(hadoop_path, True)

    def _write_version(
        self, df: DataFrame, version: int, partition_by: Sequence[str]
    ) -> str:
        snapshot_dir = f"{self.path}/v{version:010d}-{uuid.uuid4().hex[:8]}"
        _write(df, snapshot_dir, partition_by, "parquet")
        return snapshot_dir

    def _complete(self, predicate: Callable[[int], bool]) -> Iterator[tuple[int, str]]:
        for path in sorted(list_folder(self.spark, self.path), reverse=True):
            match = re.search(r"/v(\d+)-\w+\Z", path)
            if (
                match
                and predicate(int(match[1]))
                and exists(self.spark, f"{path}/_SUCCESS")
            ):
                yield int(match[1]), path


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the table at `path`. `schema` is required if the table may have no data files."""
    return spark.read.load(path, format=file_format, schema=schema)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any Hadoop-compatible file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_signature(spark: SparkSession, path: str) -> list[int] | None:
    """Return a file's size and modification time, or None for a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        None
        if status.isDirectory()
        else [status.getLen(), status.getModificationTime()]
    )


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the paths directly under a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [
        f"{path}/{status.getPath().getName()}" for status in fs.listStatus(hadoop_path)
    ]


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a schema, unless it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
        stream = fs.create(temp_path)
        stream.write(bytearray(text.encode()))
        stream.close()
        fs.rename(temp_path, hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _write(
    df: DataFrame, path: str, partition_by: Sequence[str], file_format: str
) -> None:
    if "topic" in partition_by:
        # One file per task and topic would create too many small files. Rebalancing writes one
        # file for a small topic while still splitting a skewed topic across tasks.
        df = df.hint("rebalance", "topic")
    writer = df.write.mode("append").format(file_format).partitionBy(*partition_by)
    if file_format == "json":
        writer.options(
            ignoreNullFields=False, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        )
    writer.save(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
