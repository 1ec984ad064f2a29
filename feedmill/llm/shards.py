"""Store a corpus in size-balanced shards and reshard it with minimal data movement.

Documents are hashed into blocks, blocks are grouped into files, and files into shards. A manifest
records each block's location. Resharding solves a minimum-cost flow for the bytes to transfer from
each old shard to each new one. Blocks for those transfers are taken from as few files as possible,
and only those files are rewritten. The new manifest is published atomically; files are immutable.

A group of identical texts larger than a block gets dedicated blocks. These may span many files, but
they move together and stay in one shard unless the group is larger than a shard.

The number of blocks is a parameter and does not grow with the corpus, so planning stays cheap.
"""

import heapq
import uuid
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.llm import corpus
from feedmill.llm.transport import solve_min_cost_flow
from feedmill.sinks.tables import SnapshotTable

MAX_BLOCKS = 1 << 20

# Split even small shards into this many files so that resharding can leave most files untouched.
_MIN_FILES = 4

# `unit` is the group's first block for an oversized group, and the block itself otherwise.
_MANIFEST_SCHEMA = """block BIGINT, unit BIGINT, shard INT, file INT, generation STRING, bytes BIGINT,
    rows BIGINT"""


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    blocks_per_shard: int = 1024,
    file_bytes: int = 256 << 20,
) -> None:
    """Write all documents, with all their columns, as a new set of shards at `path`.

    A document's size is the UTF-8 length of its text plus one; null text has length zero. Identical
    texts share a shard unless their total size exceeds it. Every row is written, including
    duplicates and rows without an ID, and texts are never split. Empty input produces empty shards.
    """
    num_blocks = shards * blocks_per_shard
    if not 0 < num_blocks <= MAX_BLOCKS:
        raise ValueError(f"There must be from 1 to {MAX_BLOCKS} blocks in all.")
    spark = docs.sparkSession
    size = (F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1).alias(
        "size"
    )
    df = docs.select(
        corpus.doc_id().alias("id"),
        corpus.text_hash().alias("key"),
        size,
        F.struct("*").alias("doc"),
    )
    with corpus.scratch(spark) as materialize:
        sizes_df = materialize(df.drop("doc"))
        total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
        oversized_groups = _find_oversized_groups(
            sizes_df, total_bytes // num_blocks + 1, num_blocks
        )
        block_stats = _assign_blocks(sizes_df, oversized_groups, num_blocks).groupBy(
            "block", "unit"
        )
        block_stats = block_stats.agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")
        )
        manifest = block_stats.toArrow().sort_by("block").to_pandas()
    manifest["shard"] = _assign_initial_shards(
        manifest, shards, -(-total_bytes // shards)
    )
    byte_offsets = manifest.groupby("shard").bytes.cumsum() - manifest.bytes
    file_indices = byte_offsets // min(
        file_bytes, total_bytes // (_MIN_FILES * shards) + 1
    )
    manifest["file"] = (
        manifest.groupby(["shard", file_indices]).ngroup().astype("int32")
    )

    locations = F.broadcast(
        _manifest_to_dataframe(spark, manifest.assign(generation="")).select(
            "block", "shard", "file"
        )
    )
    df = _assign_blocks(df, oversized_groups, num_blocks).join(locations, "block")
    df = df.repartitionById(max(manifest.file.nunique(), 1), "file")
    block_window = Window.partitionBy("shard", "file", "block").orderBy("id", "key")
    generation = _write_generation(
        df.withColumn("position", F.row_number().over(block_window) - 1), path
    )
    corpus.materialize(
        _select_stored_columns(df.withColumn("position", F.lit(0))).limit(0),
        f"{path}/columns",
    )
    _publish_manifest(spark, path, manifest.assign(generation=generation))


def reshard(
    spark: SparkSession,
    path: str,
    capacities: int | Sequence[int],
    cost: Callable[[int, int], int] = lambda old, new: int(old != new),
) -> DataFrame:
    """Reshard `path` and return each moved `block` with its `bytes`, `old_shard` and new `shard`.

    `capacities` is either the number of equal-sized new shards or each shard's capacity in bytes.
    Capacities are met to within about one block, unless keeping groups together requires more.
    `cost` gives the per-byte transfer cost between two shards, for when some moves cost more.
    """
    manifest = _read_manifest(spark, path)
    shard_sizes = np.zeros(manifest.shard.to_numpy().max(initial=0) + 1, np.int64)
    np.add.at(shard_sizes, manifest.shard, manifest.bytes)
    if isinstance(capacities, int):
        capacities = [-(-shard_sizes.sum() // capacities)] * capacities
    if shard_sizes.sum() > sum(capacities):
        raise ValueError(
            f"{shard_sizes.sum()} bytes do not fit into capacities of {sum(capacities)}."
        )
    cost_matrix = np.array(
        [
            [cost(old, new) for new in range(len(capacities))]
            for old in range(len(shard_sizes))
        ]
    )
    old_shards = manifest.shard.to_numpy()
    free_bytes = np.array(capacities)
    targets = _assign_groups_to_shards(manifest, free_bytes, cost_matrix)
    np.subtract.at(shard_sizes, old_shards[targets >= 0], manifest.bytes[targets >= 0])
    flow = solve_min_cost_flow(shard_sizes, free_bytes.clip(min=0), cost_matrix)
    targets[targets < 0] = _assign_blocks_to_shards(manifest[targets < 0], flow)

    manifest = manifest.assign(shard=targets)
    is_moved = manifest.shard != old_shards
    needs_rewrite = manifest.file.isin(manifest.file[is_moved])
    if needs_rewrite.any():
        df = _read(
            spark,
            path,
            _folders(path, manifest.assign(shard=old_shards)[needs_rewrite]),
        )
        file_indices = manifest[needs_rewrite].groupby(["file", "shard"]).ngroup()
        manifest.loc[needs_rewrite, "file"] = (
            manifest.file.max() + 1 + file_indices
        ).astype("int32")
        locations = _manifest_to_dataframe(spark, manifest[needs_rewrite]).select(
            "block", "shard", "file"
        )
        manifest.loc[needs_rewrite, "generation"] = _write_generation(
            df.join(F.broadcast(locations), "block"), path
        )
        _publish_manifest(spark, path, manifest)
    moved_blocks = _manifest_to_dataframe(
        spark, manifest.assign(old_shard=old_shards)[is_moved]
    )
    return moved_blocks.select("block", "bytes", "old_shard", "shard")


def read_shards(
    spark: SparkSession, path: str, shards: Sequence[int] | None = None
) -> DataFrame:
    """Read all or selected shards as `shard`, zero-based `slot`, `size` and the `doc` struct."""
    manifest = _read_manifest(spark, path)
    if shards is not None:
        manifest = manifest[manifest.shard.isin(shards)]
    manifest = manifest.assign(
        first_slot=manifest.groupby("shard").rows.cumsum() - manifest.rows
    )
    locations = _manifest_to_dataframe(spark, manifest).select(
        "block", "shard", "first_slot"
    )
    df = _read(spark, path, _folders(path, manifest)).join(
        F.broadcast(locations), "block"
    )
    return df.select(
        "shard", (F.col("first_slot") + F.col("position")).alias("slot"), "size", "doc"
    )


def _find_oversized_groups(
    sizes_df: DataFrame, block_bytes: int, first_block: int
) -> DataFrame:
    """Return each `key` larger than a block, with its `unit` and its block count, `own_blocks`.

    There are fewer such groups than blocks, so the result is small enough to broadcast.
    """
    groups = sizes_df.groupBy("key").agg(F.sum("size").alias("bytes"))
    keys, group_bytes = (
        groups.where(F.col("bytes") > block_bytes).toArrow().sort_by("key").columns
    )
    block_counts = -(-group_bytes.to_numpy() // block_bytes)
    table = pa.table(
        {
            "key": keys,
            "unit": first_block + block_counts.cumsum() - block_counts,
            "own_blocks": block_counts,
        }
    )
    return F.broadcast(sizes_df.sparkSession.createDataFrame(table))


def _assign_blocks(
    df: DataFrame, oversized_groups: DataFrame, num_blocks: int
) -> DataFrame:
    unit = F.coalesce("unit", F.pmod("key", num_blocks))
    salt = F.pmod(F.xxhash64("id"), "own_blocks")
    block = unit + F.coalesce(salt, F.lit(0))
    return df.join(oversized_groups, "key", "left").withColumns(
        {"unit": unit, "block": block}
    )


def _assign_initial_shards(
    manifest: pd.DataFrame, shards: int, capacity: int
) -> pd.Series:
    """Assign units, largest first, to the least-loaded shard; split any over capacity by block."""
    fits_in_shard = manifest.groupby("unit").bytes.transform("sum") <= capacity
    units = manifest.unit.where(fits_in_shard, manifest.block)
    shard_by_unit = {}
    load_heap = [(0, shard) for shard in range(shards)]
    unit_sizes = (
        manifest.bytes.groupby(units).sum().sort_values(ascending=False, kind="stable")
    )
    for unit, size in unit_sizes.items():
        load, shard_by_unit[unit] = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, shard_by_unit[unit]))
    return units.map(shard_by_unit).astype("int32")


def _assign_groups_to_shards(
    manifest: pd.DataFrame, free_bytes: np.ndarray, cost_matrix: np.ndarray
) -> np.ndarray:
    """Return the target shard for blocks of multi-block groups that fit in a shard, else -1.

    Groups are assigned largest first to the cheapest shard with enough capacity, falling back to
    the shard with the most free space. Decrements `free_bytes` in place.
    """
    targets = np.full(len(manifest), -1, np.int32)
    by_unit = manifest.groupby("unit")
    groups = by_unit.bytes.agg(["sum", "size"]).sort_values(
        "sum", ascending=False, kind="stable"
    )
    old_shards = manifest.shard.to_numpy()
    block_sizes = manifest.bytes.to_numpy()
    for unit, group_bytes in groups["sum"][
        (groups["size"] > 1) & (groups["sum"] <= free_bytes.max())
    ].items():
        indices = by_unit.indices[unit]
        costs = np.where(
            free_bytes >= group_bytes,
            block_sizes[indices] @ cost_matrix[old_shards[indices]],
            np.inf,
        )
        targets[indices] = target = np.lexsort((-free_bytes, costs))[0]
        free_bytes[target] -= group_bytes
    return targets


def _assign_blocks_to_shards(manifest: pd.DataFrame, flow: np.ndarray) -> np.ndarray:
    """Return a target shard for each block such that the transfers approximate `flow`.

    Blocks are moved in file order. A large block that would overshoot the planned transfer stays
    in place, unless its current shard has even less capacity for it.
    """
    targets = manifest.shard.to_numpy().copy()
    remaining = flow.copy()
    tolerance = manifest.bytes.median()
    for row, (source, size) in enumerate(
        zip(targets.tolist(), manifest.bytes.tolist())
    ):
        outflow = np.where(
            np.arange(flow.shape[1]) == source, -np.inf, remaining[source]
        )
        if size <= min(2 * outflow.max(), outflow.max() + tolerance):
            targets[row] = outflow.argmax()
        elif (
            source >= flow.shape[1]
            or flow[source, source] == 0
            or remaining[source, source] < outflow.max() - tolerance
        ):
            targets[row] = remaining[source].argmax()
        remaining[source, targets[row]] -= size
    return targets


def _read_manifest(spark: SparkSession, path: str) -> pd.DataFrame:
    snapshot = SnapshotTable(spark, f"{path}/manifest").latest(_MANIFEST_SCHEMA)
    if snapshot is None:
        raise FileNotFoundError(f"There are no shards at {path}.")
    sort_keys = [
        ("shard", "ascending"),
        ("file", "ascending"),
        ("bytes", "descending"),
        ("block", "ascending"),
    ]
    return snapshot.toArrow().sort_by(sort_keys).to_pandas()


def _publish_manifest(spark: SparkSession, path: str, manifest: pd.DataFrame) -> None:
    fields = (field.split() for field in _MANIFEST_SCHEMA.split(","))
    df = _manifest_to_dataframe(spark, manifest).select(
        *(F.col(name).cast(dtype) for name, dtype in fields)
    )
    SnapshotTable(spark, f"{path}/manifest").publish(df.coalesce(1))


def _manifest_to_dataframe(spark: SparkSession, manifest: pd.DataFrame) -> DataFrame:
    typed_manifest = manifest.astype({"generation": "string"})
    return spark.createDataFrame(
        pa.Table.from_pandas(typed_manifest, preserve_index=False)
    )


def _folders(path: str, manifest: pd.DataFrame) -> list[str]:
    files = (
        manifest[["generation", "shard", "file"]]
        .drop_duplicates()
        .itertuples(index=False)
    )
    return [
        f"{path}/{generation}/shard={shard}/file={file}"
        for generation, shard, file in files
    ]


def _select_stored_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select("block", "position", "size", "doc", *extra_cols)


def _write_generation(df: DataFrame, path: str) -> str:
    """Write a new generation partitioned by `shard` and `file`, and return its name."""
    generation = f"files-{uuid.uuid4().hex[:12]}"
    with corpus.releasing_shuffles(df.sparkSession):
        writer = _select_stored_columns(df, "shard", "file").write.partitionBy(
            "shard", "file"
        )
        writer.option("parquet.block.size", 32 << 20).parquet(f"{path}/{generation}")
    return generation


def _read(spark: SparkSession, path: str, partition_dirs: list[str]) -> DataFrame:
    empty_df = spark.read.parquet(f"{path}/columns")
    return (
        spark.read.schema(empty_df.schema).parquet(*partition_dirs)
        if partition_dirs
        else empty_df
    )
