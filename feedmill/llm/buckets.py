"""Shuffle many small records by packing each task's records for a bucket into a few Spark rows."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.llm.texts import Block
from feedmill.llm.vectors import (
    find_first_occurrences,
    mix64,
    reuse_freed_memory,
    runs,
    stable_argsort,
    sum_by_key,
)

PACKED_SCHEMA = "bucket BIGINT, records BINARY"
COUNT_DTYPE = np.dtype([("key", "<i8"), ("count", "<i8")])

# Number of records a task processes per chunk, on both the map and reduce sides of a shuffle.
RECORDS = 1 << 19

# Rows with at least this many records are byte-shuffled (stored by byte plane) to compress better.
# Smaller rows are left as is to avoid per-row Python overhead.
_BYTE_SHUFFLE_MIN_RECORDS = 64

# Number of bucket ID bits resolved per shuffle, which leaves 16 records per packed row.
FAN_OUT_BITS = 15

Batches = Iterable[pa.RecordBatch]


def bucket_count(records: float) -> int:
    """Return the number of buckets to use. The minimum is cheap and parallelizes small inputs."""
    return max(64, int(records) // RECORDS + 1)


def assign_buckets(keys: np.ndarray, count: int) -> np.ndarray:
    """Hash-partition 64-bit keys evenly into `count` buckets."""
    return (mix64(keys.astype(np.uint64, copy=False)) % np.uint64(count)).view(np.int64)


def build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def pack(bucket_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per bucket, preserving their order within each bucket."""
    order = stable_argsort(bucket_ids)
    bucket_ids = bucket_ids[order]
    byte_matrix = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
    )
    bounds = np.append(runs(bucket_ids)[0], len(bucket_ids))
    for segment in _byte_shuffle(byte_matrix, bounds):
        segment[:] = segment.T.reshape(segment.shape)
    buffers = [
        None,
        pa.py_buffer(bounds * records.itemsize),
        pa.py_buffer(byte_matrix.ravel()),
    ]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
    return pa.record_batch(
        {"bucket": pa.array(bucket_ids[bounds[:-1]], pa.int64()), "records": payloads}
    )


def _byte_shuffle(byte_matrix: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    large_rows = np.flatnonzero(np.diff(bounds) >= _BYTE_SHUFFLE_MIN_RECORDS)
    return (
        byte_matrix[start:end]
        for start, end in zip(
            bounds[large_rows].tolist(), bounds[large_rows + 1].tolist()
        )
    )


def gathered(rows: DataFrame) -> DataFrame:
    """Repartition and sort by bucket so that each bucket's rows are contiguous."""
    return rows.repartition("bucket").sortWithinPartitions("bucket")


def payloads_by_bucket(batches: Batches) -> Iterator[tuple[int, Iterator[pa.Array]]]:
    """Yield each bucket ID with an iterator of its payload batches. Expects `gathered` rows."""
    reuse_freed_memory()
    slices = (
        (batch["bucket"][start].as_py(), batch["records"].slice(start, length))
        for batch in batches
        for start, length in zip(*runs(batch["bucket"].to_numpy()))
    )
    for bucket_id, group in itertools.groupby(slices, lambda pair: pair[0]):
        yield bucket_id, (payloads for _, payloads in group)


def decode(payloads: Iterable[pa.Array], dtype: np.dtype) -> np.ndarray:
    """Deserialize packed payloads into a structured array."""
    block = Block.of(
        pa.concat_arrays([array.cast(pa.large_binary()) for array in payloads])
    )
    byte_matrix = block.data.reshape(-1, dtype.itemsize).copy()
    for segment in _byte_shuffle(byte_matrix, block.bounds // dtype.itemsize):
        segment[:] = segment.reshape(dtype.itemsize, -1).T
    return byte_matrix.view(dtype).ravel()


def unpack(batches: Batches, dtype: np.dtype) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bucket ID with all of its decoded records. Expects `gathered` rows."""
    for bucket_id, payloads in payloads_by_bucket(batches):
        yield bucket_id, decode(payloads, dtype)


def decode_chunks(
    payloads: Iterable[pa.Array], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Deserialize a stream of packed payloads in chunks of about `RECORDS` records."""
    for chunk in _chunk_by_size(
        payloads, lambda array: array.total_values_length // dtype.itemsize
    ):
        yield decode(chunk, dtype)


def coalesce_chunks(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate small columnar chunks into chunks of about `RECORDS` rows."""
    for group in _chunk_by_size(chunks, lambda columns: len(columns[0])):
        yield tuple(np.concatenate(column) for column in zip(*group))


def _chunk_by_size(items: Iterable, size: Callable[..., int]) -> Iterator[list]:
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size(item)
        if chunk_size >= RECORDS:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk_size:
        yield chunk


@dataclass(frozen=True)
class Route:
    """A multi-stage shuffle plan that limits fan-out to keep packed rows large.

    Partitioning a chunk directly into a million buckets would produce one Spark row per record.
    Instead, records are first partitioned into coarse bucket ranges. Each intermediate stage merges
    all tasks' output for a range and repartitions it into finer ranges. A stage's ranges are
    `1 << shift` buckets wide.

    Records packed together for the same bucket arrive in a single row, in their original order.
    """

    layout: np.dtype
    shifts: tuple[int, ...]

    @classmethod
    def to(cls, count: int, dtype: np.dtype = COUNT_DTYPE) -> "Route":
        """Plan a route to `count` buckets and as many negative IDs; one stage up to 32,768."""
        bits = int(count - 1).bit_length()
        num_stages = -(-bits // FAN_OUT_BITS)
        return cls(
            dtype,
            tuple(
                bits * remaining // num_stages
                for remaining in range(num_stages - 1, 0, -1)
            ),
        )

    def pack(self, bucket_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        """Pack records for the first stage, tagged with their bucket ID if more stages follow."""
        if not self.shifts:
            return pack(bucket_ids, records)
        return pack(
            bucket_ids >> self.shifts[0],
            build_records(self._addressed(), bucket_ids, records),
        )

    def relayed(self, rows: DataFrame, others_below_zero: bool = False) -> DataFrame:
        """Run the intermediate stages, turning `pack` output into per-bucket rows for `gathered`.

        If `others_below_zero` is set, rows with a negative bucket ID are assumed to have been
        packed outside this route and pass through unchanged.
        """
        if not self.shifts:
            return rows
        next_route = Route(self.layout, self.shifts[1:])

        def repack(batches: Batches) -> Batches:
            for range_id, payloads in payloads_by_bucket(batches):
                if others_below_zero and range_id < 0:
                    for array in payloads:
                        yield pa.record_batch(
                            {"bucket": np.full(len(array), range_id), "records": array}
                        )
                    continue
                for chunk in decode_chunks(payloads, self._addressed()):
                    yield next_route.pack(
                        chunk["bucket"].copy(), chunk["record"].copy()
                    )

        # Repacking does not need a whole range in one task, so let Spark split skewed partitions.
        rebalanced_df = rows.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        return next_route.relayed(
            rebalanced_df.mapInArrow(repack, PACKED_SCHEMA), others_below_zero
        )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Run all shuffle stages on the output of `pack` to co-locate records by bucket."""
        return gathered(self.relayed(rows))

    def _addressed(self) -> np.dtype:
        return np.dtype([("bucket", "<i8"), ("record", self.layout)])


def filter_shared_fingerprints(
    rows: DataFrame,
    fingerprint_fn: Callable[[Batches], Iterator[tuple[np.ndarray, ...]]],
    dtype: np.dtype,
    estimated_records: float,
) -> DataFrame:
    """Drop records with a unique fingerprint and partition the rest by owner.

    `fingerprint_fn` maps batches of `rows` to the columns of `dtype`: a 64-bit fingerprint (the
    `print` field stores 31 of its bits), then `owner`, then any extra fields. Identical records
    count once. False positives are possible, but false negatives are not.

    A fingerprint that repeats within a task is already known to be shared. One representative goes
    to the fingerprint's bucket and the others are salted, so that hot keys do not cause skew.
    """
    num_buckets = bucket_count(estimated_records)
    route = Route.to(num_buckets, dtype)
    # A retried task must route its records identically, so its input order must be deterministic.
    if "Exchange" in rows._jdf.queryExecution().executedPlan().toString():
        rows = rows.sortWithinPartitions(*rows.columns)

    def compute_masks(columns: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Return masks for distinct rows, each fingerprint's first row, and shared fingerprints."""
        first_idx = find_first_occurrences(columns[:1])
        repeated_idx = np.flatnonzero(np.bincount(first_idx)[first_idx] > 1)
        is_distinct = np.ones(len(first_idx), bool)
        is_distinct[repeated_idx] = find_first_occurrences(
            [field[repeated_idx] for field in columns]
        ) == np.arange(len(repeated_idx))
        return (
            is_distinct,
            first_idx == np.arange(len(first_idx)),
            np.bincount(first_idx[is_distinct])[first_idx] > 1,
        )

    def pack_fingerprints(batches: Batches) -> Batches:
        for hashes, owners, *extra_fields in coalesce_chunks(fingerprint_fn(batches)):
            is_distinct, is_first, is_shared = compute_masks(
                [hashes, owners, *extra_fields]
            )
            flagged_hashes = hashes.astype(np.uint32) & ~np.uint32(1) | is_shared
            bucket_ids = assign_buckets(
                np.where(is_first, hashes, hashes + owners.view(np.uint64)), num_buckets
            )
            records = build_records(dtype, flagged_hashes, owners, *extra_fields)
            yield route.pack(bucket_ids[is_distinct], records[is_distinct])

    def filter_and_repack(batches: Batches) -> Batches:
        def iter_shared_records() -> Iterator[tuple[np.ndarray]]:
            for _, records in unpack(batches, dtype):
                flagged_hashes, *other_fields = (records[name] for name in dtype.names)
                is_distinct, _, is_shared = compute_masks(
                    [flagged_hashes >> 1, *other_fields]
                )
                yield (records[is_distinct & is_shared | (flagged_hashes & 1 == 1)],)

        for (records,) in coalesce_chunks(iter_shared_records()):
            yield route.pack(assign_buckets(records["owner"], num_buckets), records)

    return route.gathered(
        route.gathered(rows.mapInArrow(pack_fingerprints, PACKED_SCHEMA)).mapInArrow(
            filter_and_repack, PACKED_SCHEMA
        )
    )


def partial_counts(
    keys: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pre-aggregate 64-bit keys within a task, yielding chunks of distinct keys and counts."""
    chunk_counts = (
        tuple(np.unique_counts(chunk))
        for (chunk,) in coalesce_chunks((array,) for array in keys)
    )
    return (
        sum_by_key(chunk.view(np.int64), counts)
        for chunk, counts in coalesce_chunks(chunk_counts)
    )


def merge_counts(payloads: Iterable[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Merge a stream of packed `COUNT_DTYPE` records into distinct keys and total counts."""
    keys = np.zeros(0, np.int64)
    counts = np.zeros(0, np.int64)
    for chunk in decode_chunks(payloads, COUNT_DTYPE):
        keys, counts = sum_by_key(
            np.append(keys, chunk["key"]), np.append(counts, chunk["count"])
        )
    return keys, counts


def aggregate_packed_counts(rows: DataFrame) -> DataFrame:
    """Sum `count` by `key` over packed rows of `COUNT_DTYPE` records."""

    def sum_counts(batches: Batches) -> Batches:
        for _, payloads in payloads_by_bucket(batches):
            yield pa.record_batch(list(merge_counts(payloads)), COUNT_DTYPE.names)

    return gathered(rows).mapInArrow(sum_counts, "key BIGINT, count BIGINT")


def count_keys(
    rows: DataFrame, keys: Callable[[Batches], Iterable[tuple]], estimated_keys: float
) -> DataFrame:
    """Return the total `count` per 64-bit `key`; `keys` maps batches of `rows` to `partial_counts`.

    `estimated_keys` is an upper estimate of the number of distinct keys.
    """
    num_buckets = bucket_count(estimated_keys)
    route = Route.to(num_buckets)

    def pack_counts(batches: Batches) -> Batches:
        for chunk_keys, counts in keys(batches):
            yield route.pack(
                assign_buckets(chunk_keys, num_buckets),
                build_records(COUNT_DTYPE, chunk_keys, counts),
            )

    return aggregate_packed_counts(
        route.relayed(rows.mapInArrow(pack_counts, PACKED_SCHEMA))
    )
