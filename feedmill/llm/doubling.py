"""Distributed prefix doubling over text blocks, with run-length encoded ranks.

At a given depth, the rank of a position is the first position that starts with the same `depth`
bytes. Two positions share `depth + offset` bytes if and only if they have the same pair of ranks at
0 and at `offset`, so each round sorts those pairs in Spark and reranks them. Positions with a
unique pair cannot be part of a repeat and are dropped.

Within a repeat, consecutive positions have consecutive ranks. Ranks and pairs are therefore
shuffled and processed as runs, so the cost of a round scales with repeats rather than bytes. Each
block also deduplicates locally and shuffles only first occurrences, so even the most frequent
string is sent once per block. String equality is never decided by a hash.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm import buckets
from feedmill.llm.buckets import PACKED_SCHEMA, Batches
from feedmill.llm.corpus import Materializer
from feedmill.llm.vectors import (
    HASH_MULTIPLIER,
    lengths_to_bounds,
    find,
    find_first_occurrences,
    flag_group_starts,
    sliding_uint64_view,
    mix64,
    bounds_to_segment_ids,
    iter_batch_slices,
    ranges,
    reuse_freed_memory,
    runs,
    stable_argsort,
)

# A position packs the block ID into its high bits and the offset into this many low bits.
OFFSET_BITS = 20

_RANK_RUN_DTYPE = np.dtype([("position", "<i8"), ("rank", "<i8"), ("length", "<i4")])
_PAIR_COLUMNS = ("position", "left", "right", "length")
_ROUND_SCHEMA = (
    f"position BIGINT, left BIGINT, right BIGINT, length BIGINT, {PACKED_SCHEMA}"
)

# Split pair runs where the left rank crosses a cell boundary, so overlapping runs are co-located.
_CELL_BITS = 7
_CHUNK_SIZE = 1 << 15
_MAX_HOT_KEYS = 4096


def compute_minimizers(
    data: np.ndarray, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum byte n-gram hash of the window at each position, and new-minimizer flags.

    Equal windows have equal minimizers. A minimizer is new when its value changes or its n-gram
    re-enters the window, so there is always a new minimizer between two equal windows.
    """
    padded = np.concatenate([data, np.zeros(window_size + 8, np.uint8)])
    minimizers = np.empty(len(data), np.uint64)
    enters_window = np.empty(len(data), bool)
    num_ngrams = window_size - ngram_size + 1
    for start in range(0, len(data), _CHUNK_SIZE):
        span = min(ngram_size, 8)
        hashes = sliding_uint64_view(
            padded[start : start + _CHUNK_SIZE + window_size + 8]
        ) << np.uint64(64 - 8 * span)
        while span < ngram_size:
            step = min(span, ngram_size - span)
            prefix_hashes = hashes[:-step] * (HASH_MULTIPLIER + np.uint64(2 * span))
            prefix_hashes ^= prefix_hashes >> np.uint64(31)
            hashes = np.add(prefix_hashes, hashes[step:], out=prefix_hashes)
            span = span + step
        hashes *= HASH_MULTIPLIER
        min_hashes, span = hashes, 1
        while span < num_ngrams:
            step = min(span, num_ngrams - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        size = min(_CHUNK_SIZE, len(data) - start)
        minimizers[start : start + size] = min_hashes[:size]
        enters_window[start : start + size] = (
            min_hashes[:size] == hashes[num_ngrams - 1 : num_ngrams - 1 + size]
        )
    return minimizers, enters_window | flag_group_starts(minimizers)


def find_repeated_starts(
    blocks_df: DataFrame, length: int, seed_length: int, materialize: Materializer
) -> DataFrame:
    """Find offsets whose next `length` bytes occur earlier, as ranges `lows` to `highs` per `block`.

    Each row of `blocks_df` has a `block` ID, its `data`, and the `offsets` and `sizes` of its texts,
    which must be at least one byte apart. Initial ranks are computed from `seed_length` bytes.
    """
    depth = min(seed_length, length)
    ranks_df = _compute_initial_ranks(blocks_df, depth)
    while depth < length:
        offset = min(depth, length - depth)
        pairs_df = materialize(_build_pairs(ranks_df, offset))
        ranks_df = pairs_df.filter("bucket IS NOT NULL").select("bucket", "records")
        if pairs_df.isEmpty():
            break
        ranks_df = ranks_df.unionByName(
            _rerank_pairs(pairs_df.filter("bucket IS NULL"))
        )
        depth += offset

    def emit_repeated_ranges(batches: Batches) -> Batches:
        for block_id, rank_runs in buckets.unpack(batches, _RANK_RUN_DTYPE):
            bounds, lags = _block_lags(block_id, rank_runs)
            starts, counts = runs(lags > 0)
            starts, counts = starts[lags[starts] > 0], counts[lags[starts] > 0]
            lows = bounds[starts] - bounds[0]
            highs = bounds[starts + counts] - bounds[0]
            yield pa.record_batch(
                {"block": [block_id], "lows": [lows], "highs": [highs]}
            )

    schema = "block BIGINT, lows ARRAY<BIGINT>, highs ARRAY<BIGINT>"
    return buckets.gathered(ranks_df).mapInArrow(emit_repeated_ranges, schema)


def _merge_adjacent_runs(
    positions: np.ndarray, lengths: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group adjacent runs with equal keys and return each group's first index and total length."""
    bounds = lengths_to_bounds(lengths)
    first_idx, counts = runs(positions - bounds[:-1], keys)
    return first_idx, bounds[first_idx + counts] - bounds[first_idx]


def _distinct_boundaries(*arrays: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values across all arrays."""
    bounds = np.sort(np.concatenate(arrays))
    return bounds[flag_group_starts(bounds)]


def _split_runs(
    bounds: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split runs at `bounds` and return each segment's run ID, interval ID, start and length."""
    ends = starts + lengths
    first_intervals = np.searchsorted(bounds, starts, "right") - 1
    counts = np.searchsorted(bounds, ends) - first_intervals
    run_ids = bounds_to_segment_ids(lengths_to_bounds(counts))
    interval_ids = ranges(first_intervals, counts)
    segment_starts = np.maximum(bounds[interval_ids], starts[run_ids])
    return (
        run_ids,
        interval_ids,
        segment_starts,
        np.minimum(bounds[interval_ids + 1], ends[run_ids]) - segment_starts,
    )


def _build_rank_runs(
    positions: np.ndarray, ranks: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build rank run records, merging runs that are contiguous in both position and rank."""
    first_idx, lengths = _merge_adjacent_runs(positions, lengths, positions - ranks)
    return buckets.build_records(
        _RANK_RUN_DTYPE, positions[first_idx], ranks[first_idx], lengths
    )


def _pack_by_block(chunks: Iterable[np.ndarray]) -> Batches:
    """Pack rank runs by block, coalescing chunks first to avoid producing many small rows."""
    for (rank_runs,) in buckets.coalesce_chunks((chunk,) for chunk in chunks):
        yield buckets.pack(rank_runs["position"] >> OFFSET_BITS, rank_runs)


def _block_lags(block_id: int, rank_runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split a block's positions into intervals and return their boundaries and lags.

    The lag is the position minus its rank, or -1 if the position is unique.
    """
    block_start = block_id << OFFSET_BITS
    # The upper bound leaves room to look ahead from any position.
    outer_bounds = np.array([block_start, block_start + (2 << OFFSET_BITS)])

    def compute_max_lags(starts, lengths, lags) -> tuple[np.ndarray, np.ndarray]:
        bounds = _distinct_boundaries(outer_bounds, starts, starts + lengths)
        run_ids, interval_ids, _, _ = _split_runs(bounds, starts, lengths)
        max_lags = np.full(len(bounds) - 1, -1)
        np.maximum.at(max_lags, interval_ids, lags[run_ids])
        lag_changed = flag_group_starts(max_lags)
        return bounds[np.append(lag_changed, True)], max_lags[lag_changed]

    order = stable_argsort(rank_runs["position"])
    rank_runs = _build_rank_runs(
        *(rank_runs[name][order] for name in _RANK_RUN_DTYPE.names)
    )
    positions, ranks, lengths = (rank_runs[name] for name in _RANK_RUN_DTYPE.names)
    lags = positions - ranks
    # A locally deduplicated position inherits the rank of its first occurrence in the block.
    is_local = (ranks >= block_start) & (lags > 0)
    bounds, global_lags = compute_max_lags(
        np.where(is_local, ranks, positions), lengths, np.where(is_local, 0, lags)
    )
    run_ids, interval_ids, first_positions, sizes = _split_runs(
        bounds, ranks[is_local], lengths[is_local]
    )
    local_lags = lags[is_local][run_ids]
    return compute_max_lags(
        np.append(bounds[:-1], first_positions + local_lags),
        np.append(np.diff(bounds), sizes),
        np.append(global_lags, global_lags[interval_ids] + local_lags),
    )


def _build_pair_runs(bounds: np.ndarray, lags: np.ndarray, offset: int) -> np.ndarray:
    """Build a block's pair runs as `_PAIR_COLUMNS`, split so that no run crosses a cell boundary."""
    ranked_idx = np.flatnonzero(lags >= 0)
    segments = _split_runs(
        bounds, bounds[ranked_idx] + offset, np.diff(bounds)[ranked_idx]
    )
    run_ids, interval_ids, right_starts, lengths = (
        column[lags[segments[1]] >= 0] for column in segments
    )
    left = right_starts - offset - lags[ranked_idx[run_ids]]
    pairs = np.stack(
        [right_starts - offset, left, right_starts - lags[interval_ids], lengths]
    )

    counts = (left + lengths - 1 >> _CELL_BITS) - (left >> _CELL_BITS) + 1
    run_ids = bounds_to_segment_ids(lengths_to_bounds(counts))
    cells = ranges(left >> _CELL_BITS, counts)
    starts = np.maximum(cells << _CELL_BITS, left[run_ids])
    ends = np.minimum(cells + 1 << _CELL_BITS, (left + lengths)[run_ids])
    return _slice_pair_runs(
        pairs, run_ids, pairs[0, run_ids] + starts - left[run_ids], ends - starts
    )


def _slice_pair_runs(
    pairs: np.ndarray, run_ids: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the given segments of pair runs as `_PAIR_COLUMNS`."""
    return np.vstack([pairs[:3, run_ids] + (positions - pairs[0, run_ids]), lengths])


def _rank_pairs(pairs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split pair runs into segments that are either identical or disjoint, and rank them.

    Return each segment's run ID, position, rank, length, and whether it has a duplicate.
    """
    positions, left, right, lengths = pairs
    group_ids = find_first_occurrences([left >> _CELL_BITS, right - left])
    starts = group_ids << _CELL_BITS | left & (1 << _CELL_BITS) - 1
    bounds = _distinct_boundaries(starts, starts + lengths)
    run_ids, interval_ids, segment_starts, lengths = _split_runs(
        bounds, starts, lengths
    )
    positions = segment_starts + (positions - starts)[run_ids]
    ranks = np.full(len(bounds), np.iinfo(np.int64).max)
    np.minimum.at(ranks, interval_ids, positions)
    return (
        run_ids,
        positions,
        ranks[interval_ids],
        lengths,
        np.bincount(interval_ids)[interval_ids] > 1,
    )


def _build_pairs(ranks_df: DataFrame, offset: int) -> DataFrame:
    """Return pair runs for first occurrences in each block, and local ranks for their duplicates."""

    def build_block_pairs(batches: Batches) -> Batches:
        for block_id, rank_runs in buckets.unpack(batches, _RANK_RUN_DTYPE):
            pairs = _build_pair_runs(*_block_lags(block_id, rank_runs), offset)
            run_ids, positions, ranks, lengths, _ = _rank_pairs(pairs)
            is_first = ranks == positions
            local_runs = _build_rank_runs(
                positions[~is_first], ranks[~is_first], lengths[~is_first]
            )
            local_batch = buckets.pack(np.full(len(local_runs), block_id), local_runs)
            run_ids = run_ids[is_first]
            positions = positions[is_first]
            starts, lengths = _merge_adjacent_runs(
                positions, lengths[is_first], run_ids
            )
            pairs = _slice_pair_runs(pairs, run_ids[starts], positions[starts], lengths)
            pairs_table = pa.table(list(pairs), _PAIR_COLUMNS)
            combined = pa.concat_tables(
                [pairs_table, pa.table(local_batch)], promote_options="default"
            )
            yield from combined.combine_chunks().to_batches()

    return buckets.gathered(ranks_df).mapInArrow(build_block_pairs, _ROUND_SCHEMA)


def _rerank_pairs(pairs_df: DataFrame) -> DataFrame:
    """Shuffle pair runs to co-locate equal pairs in position order, and rank the repeated ones."""

    def rerank_partition(batches: Batches) -> Iterator[np.ndarray]:
        # First occurrences in the current cell, which may continue into the next chunk.
        carryover = np.zeros((len(_PAIR_COLUMNS), 0), np.int64)
        for batch in batches:
            columns = np.stack([batch[name].to_numpy() for name in _PAIR_COLUMNS])
            for row_slice in iter_batch_slices(
                lengths_to_bounds(columns[-1]), buckets.RECORDS
            ):
                pairs = np.hstack([carryover, columns[:, row_slice]])
                run_ids, positions, ranks, lengths, is_repeated = _rank_pairs(pairs)
                yield _build_rank_runs(
                    positions[is_repeated], ranks[is_repeated], lengths[is_repeated]
                )
                cell_starts, _ = runs(pairs[1] >> _CELL_BITS, pairs[2] - pairs[1])
                carry_mask = (run_ids >= cell_starts[-1]) & (ranks == positions)
                carryover = _slice_pair_runs(
                    pairs,
                    run_ids[carry_mask],
                    positions[carry_mask],
                    lengths[carry_mask],
                )

    partition_keys = [F.shiftright("left", _CELL_BITS), F.col("right") - F.col("left")]
    sorted_df = (
        pairs_df.select(*_PAIR_COLUMNS)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, "position")
    )
    return sorted_df.mapInArrow(
        lambda batches: _pack_by_block(rerank_partition(batches)), PACKED_SCHEMA
    )


def _seed_columns(
    data: np.ndarray, offsets: np.ndarray, seed_length: int
) -> list[np.ndarray]:
    """Encode the `seed_length` bytes at each offset as uint64 columns."""
    uint64_view = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    steps = [min(step, max(seed_length - 8, 0)) for step in range(0, seed_length, 8)]
    return [
        uint64_view[step:][offsets] << np.uint64(64 - 8 * min(seed_length, 8))
        for step in steps
    ]


def _iter_block_seeds(batches: Batches, seed_length: int) -> Iterator[tuple]:
    """Yield each block's start position and bytes, with the offset and seed count of each text."""
    for batch in batches:
        for block_id, data, offsets, sizes in zip(*batch.columns):
            counts = sizes.values.to_numpy() - seed_length + 1
            seed_ranges = offsets.values.to_numpy()[counts > 0], counts[counts > 0]
            yield block_id.as_py() << OFFSET_BITS, np.frombuffer(
                data.as_buffer(), np.uint8
            ), *seed_ranges


def _rank_seeds(fragments: np.ndarray, seed_length: int) -> tuple[np.ndarray, ...]:
    """Rank the seeds of fragments sorted by position, returning segments like `_rank_pairs`.

    Duplicate fragments inherit the ranks of their first occurrence. Equal seeds share a routing key
    and never occur in the same fragment, so only distinct fragments with the same key are compared
    seed by seed.
    """
    indices = np.arange(len(fragments))
    seed_counts = fragments["seeds"].astype(np.int64)
    data = fragments["data"].ravel()
    width = fragments["data"].shape[1]
    canonical_ids = find_first_occurrences(
        [seed_counts, *_seed_columns(data, indices * width, width)]
    )
    distinct_ids = np.flatnonzero(canonical_ids == indices)
    key_groups = find_first_occurrences([fragments["route"][distinct_ids]])
    counts = np.where(
        np.bincount(key_groups)[key_groups] > 1, seed_counts[distinct_ids], 1
    )

    fragment_ids = np.repeat(distinct_ids, counts)
    offsets = ranges(np.zeros_like(counts), counts)
    first_idx = find_first_occurrences(
        _seed_columns(data, fragment_ids * width + offsets, seed_length)
    )
    positions = ranges(fragments["position"][distinct_ids], counts)
    ranks = positions[first_idx]
    is_repeated = np.bincount(first_idx)[first_idx] > 1
    starts, lengths = runs(fragment_ids, positions - ranks, is_repeated)
    # If a fragment's routing key is unique, its first seed represents all of its seeds.
    lengths *= np.repeat(seed_counts[distinct_ids] // counts, counts)[starts]

    segment_counts = np.bincount(fragment_ids[starts])
    segment_idx = ranges(
        lengths_to_bounds(segment_counts)[canonical_ids], segment_counts[canonical_ids]
    )
    fragment_ids = np.repeat(indices, segment_counts[canonical_ids])
    starts = starts[segment_idx]
    is_repeated = (
        is_repeated[starts]
        | (np.bincount(canonical_ids)[canonical_ids] > 1)[fragment_ids]
    )
    positions = fragments["position"][fragment_ids] + offsets[starts]
    return fragment_ids, positions, ranks[starts], lengths[segment_idx], is_repeated


def _find_hot_keys(
    blocks_df: DataFrame, seed_length: int, ngram_size: int
) -> np.ndarray:
    """Find minimizers shared by many distinct seeds by sampling each partition's first block."""

    def sample_hot_keys(batches: Batches) -> Batches:
        for block_idx, (_, data, offsets, counts) in enumerate(
            _iter_block_seeds(batches, seed_length)
        ):
            if block_idx == 0:
                starts = ranges(offsets, counts)
                starts = starts[
                    find_first_occurrences(_seed_columns(data, starts, seed_length))
                    == np.arange(len(starts))
                ]
                routing_keys, seed_counts = np.unique(
                    compute_minimizers(data, ngram_size, seed_length)[0][starts],
                    return_counts=True,
                )
                is_hot = seed_counts > 8 * seed_length
                yield pa.record_batch(
                    {
                        "route": routing_keys[is_hot].view(np.int64),
                        "seeds": seed_counts[is_hot],
                    }
                )

    grouped = blocks_df.mapInArrow(
        sample_hot_keys, "route BIGINT, seeds BIGINT"
    ).groupBy("route")
    hot_keys_df = (
        grouped.agg(F.sum("seeds").alias("seeds"))
        .orderBy(F.desc("seeds"))
        .limit(_MAX_HOT_KEYS)
    )
    return np.sort(
        np.array([row.route for row in hot_keys_df.collect()], np.int64).view(np.uint64)
    )


def _compute_initial_ranks(blocks_df: DataFrame, seed_length: int) -> DataFrame:
    """Rank all positions by their first `seed_length` bytes.

    Seeds are partitioned by minimizer. Adjacent seeds usually share one and are shuffled together
    as a single text fragment. To avoid skew, seeds with a hot minimizer are partitioned by a hash
    of the full seed instead.
    """
    ngram_size = (3 * seed_length + 7) // 8
    width = 2 * seed_length - ngram_size
    fragment_dtype = np.dtype(
        [
            ("position", "<i8"),
            ("seeds", "<u2"),
            ("route", "<u4"),
            ("data", np.uint8, (width,)),
        ]
    )
    num_buckets = buckets.bucket_count(blocks_df.count() << OFFSET_BITS - 1)
    route = buckets.Route.to(num_buckets, fragment_dtype)
    blocks_df = blocks_df.select("block", "data", "offsets", "sizes")
    hot_keys = _find_hot_keys(blocks_df, seed_length, ngram_size)

    def extract_fragments(
        block_start, data, starts, seed_counts, routing_keys
    ) -> np.ndarray:
        windows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        # Zero the bytes after the last seed so that duplicate fragments compare equal.
        masks = sliding_window_view(np.repeat(np.uint8([255, 0]), width), width)
        windows &= masks[width - (seed_counts + seed_length - 1)]
        return buckets.build_records(
            fragment_dtype,
            block_start + starts,
            seed_counts,
            routing_keys.astype(np.uint32),
            windows,
        )

    def bucket_fragments(batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
        for block_start, data, offsets, counts in _iter_block_seeds(
            batches, seed_length
        ):
            minimizers, is_new = compute_minimizers(data, ngram_size, seed_length)
            _, _, starts, seed_counts = _split_runs(
                np.append(np.flatnonzero(is_new), len(is_new)), offsets, counts
            )
            fragments = extract_fragments(
                block_start, data, starts, seed_counts, minimizers[starts]
            )
            _, positions, ranks, seed_counts, _ = _rank_seeds(fragments, seed_length)
            is_first = ranks == positions
            local_runs = _build_rank_runs(
                positions[~is_first], ranks[~is_first], seed_counts[~is_first]
            )

            starts = positions[is_first] - block_start
            seed_counts = seed_counts[is_first]
            is_hot = find(hot_keys, minimizers[starts]) >= 0
            hot_starts = ranges(starts[is_hot], seed_counts[is_hot])
            seed_hashes = np.zeros(len(hot_starts), np.uint64)
            for column in _seed_columns(data, hot_starts, seed_length):
                seed_hashes = mix64(seed_hashes ^ column)
            routing_keys = np.append(minimizers[starts[~is_hot]], seed_hashes)
            starts = np.append(starts[~is_hot], hot_starts)
            seed_counts = np.append(seed_counts[~is_hot], np.ones_like(hot_starts))
            # Block-local ranks go through the same shuffle, using negative bucket IDs.
            local_bucket_ids = ~(local_runs["position"] >> OFFSET_BITS)
            bucket_ids = np.append(
                buckets.assign_buckets(routing_keys, num_buckets), local_bucket_ids
            )
            yield bucket_ids, extract_fragments(
                block_start, data, starts, seed_counts, routing_keys
            ), local_runs

    def pack_partition(batches: Batches) -> Batches:
        reuse_freed_memory()
        for bucket_ids, fragments, local_runs in buckets.coalesce_chunks(
            bucket_fragments(batches)
        ):
            yield route.pack(bucket_ids[bucket_ids >= 0], fragments)
            yield buckets.pack(bucket_ids[bucket_ids < 0], local_runs)

    def rank_partition(batches: Batches) -> Iterator[np.ndarray]:
        for bucket_id, payloads in buckets.payloads_by_bucket(batches):
            if bucket_id < 0:
                yield buckets.decode(payloads, _RANK_RUN_DTYPE)
                continue
            fragments = buckets.decode(payloads, fragment_dtype)
            fragments = fragments.take(stable_argsort(fragments["position"]))
            _, positions, ranks, lengths, is_repeated = _rank_seeds(
                fragments, seed_length
            )
            yield _build_rank_runs(
                positions[is_repeated], ranks[is_repeated], lengths[is_repeated]
            )

    packed_df = route.relayed(
        blocks_df.mapInArrow(pack_partition, PACKED_SCHEMA), others_below_zero=True
    )
    return buckets.gathered(packed_df).mapInArrow(
        lambda batches: _pack_by_block(rank_partition(batches)), PACKED_SCHEMA
    )
