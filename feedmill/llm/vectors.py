"""NumPy helpers shared by the operators' tasks: hashing, grouping and run detection."""

from collections.abc import Iterator, Sequence

import numpy as np

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def reuse_freed_memory() -> None:
    """Avoid an mmap and munmap for every short-lived array, which can double the work.

    The C allocator serves blocks from its heap up to the size of the largest block freed so far.
    """
    np.empty(24 << 20, np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end of the last one."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element covered by `bounds`."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Segments may be empty."""
    return np.diff(lengths_to_bounds(values)[bounds])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def flag_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(flag_group_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort signed integers, via a much faster plain sort if key and index fit 63 bits."""
    if len(keys) == 0:
        return np.zeros(0, np.int64)
    index_bits = len(keys).bit_length()
    min_key = int(keys.min())
    if (int(keys.max()) - min_key).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64)
    packed -= min_key
    packed <<= index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def find_first_occurrences(columns: Sequence[np.ndarray], salt: int = 0) -> np.ndarray:
    """Return the index of the first occurrence of each row of the given integer columns.

    Rows are grouped by hash and then compared. Hash collisions are regrouped with a new salt.
    """
    num_rows = len(columns[0])
    packed = np.full(num_rows, salt, np.uint64)
    for column in columns:
        packed ^= column.astype(np.uint64, copy=False)
        packed *= HASH_MULTIPLIER
        packed ^= packed >> np.uint64(29)
    packed *= HASH_MULTIPLIER
    index_mask = np.uint64((1 << num_rows.bit_length()) - 1)
    packed &= ~index_mask
    packed |= np.arange(num_rows, dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    starts, lengths = runs(packed & ~index_mask)
    first_idx = np.empty(num_rows, np.int64)
    first_idx[order] = np.repeat(order[starts], lengths)

    candidate_idx = np.flatnonzero(first_idx != np.arange(num_rows))
    match_idx = first_idx[candidate_idx]
    differs = np.zeros(len(candidate_idx), bool)
    for column in columns:
        differs |= column[candidate_idx] != column[match_idx]
    if len(collisions := candidate_idx[differs]):
        first_idx[collisions] = collisions[
            find_first_occurrences([column[collisions] for column in columns], salt + 1)
        ]
    return first_idx


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value and the integer code of each element."""
    first_idx = find_first_occurrences([values])
    is_first = first_idx == np.arange(len(first_idx))
    return np.flatnonzero(is_first), (np.cumsum(is_first) - 1)[first_idx]


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in order of appearance and the sum of the integer values per key."""
    first_idx, codes = factorize(keys)
    sums = np.zeros(len(first_idx), np.int64)
    np.add.at(sums, codes, values.astype(np.int64))
    return keys[first_idx], sums


def find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is missing."""
    if len(sorted_values) == 0:
        return np.full(np.shape(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each group and return them sorted."""
    if len(starts) == 0:
        return group_ids, starts, ends
    stride = int(ends.max()) + 1
    order = stable_argsort(group_ids * stride + starts)
    group_ids = group_ids[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(group_ids * stride + ends[order])
    first_idx = np.flatnonzero(
        np.append(True, (group_ids * stride + starts)[1:] > max_ends[:-1])
    )
    last_idx = np.append(first_idx[1:], len(starts)) - 1
    return group_ids[first_idx], starts[first_idx], max_ends[last_idx] % stride


def iter_batch_slices(bounds: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of whole segments with at most `max_size` elements, or one oversized segment."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 that starts at each byte offset."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
