"""Round-trip tests for packing records into bucketed rows."""

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm import buckets


@pytest.mark.parametrize("count", [1, 40, 10**6])
def test_round_trip_preserves_bucket_and_order_for_any_row_size(count):
    rng = np.random.default_rng(0)
    bucket_ids = rng.zipf(1.2, 6000) % count
    records = buckets.build_records(
        buckets.COUNT_DTYPE, rng.integers(-(2**62), 2**62, 6000), np.arange(6000)
    )
    slices = (slice(0, 0), slice(0, 5000), slice(5000, None))
    packed = pa.Table.from_batches(
        buckets.pack(bucket_ids[s], records[s]) for s in slices
    )
    actual = dict(
        buckets.unpack(packed.sort_by("bucket").to_batches(3), buckets.COUNT_DTYPE)
    )
    assert actual.keys() == set(bucket_ids.tolist())
    assert all(
        np.array_equal(group, records[bucket_ids == bucket])
        for bucket, group in actual.items()
    )


@pytest.mark.parametrize("count", [1, 1 << 15, 10**6, 10**8, 10**11])
def test_packed_row_count_and_fan_out_are_bounded_for_any_bucket_count(count):
    keys = np.arange(buckets.RECORDS)
    route = buckets.Route.to(count)
    packed = route.pack(
        buckets.assign_buckets(keys, count),
        buckets.build_records(buckets.COUNT_DTYPE, keys, keys),
    )
    assert len(packed) <= len(keys) // 16
    bits_per_stage = -np.diff([(count - 1).bit_length(), *route.shifts, 0])
    assert bits_per_stage.max() <= buckets.FAN_OUT_BITS


def test_multi_stage_shuffle_preserves_records_and_per_batch_order(spark, monkeypatch):
    monkeypatch.setattr(buckets, "FAN_OUT_BITS", 3)
    route = buckets.Route.to(500)
    assert len(route.shifts) == 2

    def assign_skewed_buckets(ids):
        """Assign a third of the records to one bucket and half of the rest to negative buckets."""
        return np.where(ids % 3 == 0, 7, ids * 31 % 1000 - 500)

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            batch_ids = np.full(len(ids), ids[0])
            yield route.pack(
                assign_skewed_buckets(ids),
                buckets.build_records(buckets.COUNT_DTYPE, ids, batch_ids),
            )

    packed_df = spark.range(20_000, numPartitions=4).mapInArrow(
        pack_batches, buckets.PACKED_SCHEMA
    )
    actual = list(
        buckets.unpack(
            route.gathered(packed_df).toArrow().to_batches(), buckets.COUNT_DTYPE
        )
    )
    assert len(actual) == len(dict(actual))
    assert sorted(np.concatenate([records["key"] for _, records in actual])) == list(
        range(20_000)
    )
    for bucket, records in actual:
        assert (assign_skewed_buckets(records["key"]) == bucket).all()
        assert (
            np.diff(records["key"][np.argsort(records["count"], kind="stable")]) > 0
        ).all()
