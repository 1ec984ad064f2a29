"""Arrow strings as a contiguous byte buffer, with vectorized word and shingle hashing."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmill.llm.vectors import (
    HASH_MULTIPLIER,
    lengths_to_bounds,
    sliding_uint64_view,
    mix64,
    bounds_to_segment_ids,
    iter_batch_slices,
    ranges,
    reuse_freed_memory,
)

# Small enough that the arrays derived from a block fit in the CPU cache.
BLOCK_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab to carriage return)."""
    return (data != 32) & (data - np.uint8(9) > 4)


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all non-ASCII bytes."""
    return (data > 127) | (data - np.uint8(48) < 10) | ((data | 32) - np.uint8(97) < 26)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range. `data` must extend eight bytes past the last one."""
    chunks = sliding_uint64_view(data)
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    if len(long_idx := np.flatnonzero(lengths > 8)):
        tail_counts = (lengths[long_idx] - 1) >> 3
        offsets = ranges(np.ones_like(tail_counts), tail_counts) << 3
        widths = np.minimum(np.repeat(lengths[long_idx], tail_counts) - offsets, 8)
        tails = (
            chunks[np.repeat(starts[long_idx], tail_counts) + offsets]
            & _LOW_BYTE_MASKS[widths]
        )
        tails = mix64(tails + offsets.view(np.uint64) * HASH_MULTIPLIER)
        hashes[long_idx] += np.add.reduceat(tails, lengths_to_bounds(tail_counts)[:-1])
    hashes += lengths.astype(np.uint64) * HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class BlockWords:
    """Word offsets and hashes for a block. Text i contains words `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def shingles(self, width: int, short: bool = False) -> tuple[np.ndarray, ...]:
        """Return the text index, first word index and hash of every shingle of `width` words.

        With `short`, a text with at least one but fewer than `width` words yields one shingle.
        """
        word_counts = np.diff(self.bounds)
        total_words = len(self.hashes)
        hashes = self.hashes.copy()
        short_texts = np.flatnonzero((word_counts > 0) & (word_counts < width) & short)
        for step in range(1, min(width, total_words)):
            complete_idx = self.bounds[short_texts[word_counts[short_texts] <= step]]
            complete_hashes = hashes[complete_idx]
            hashes ^= hashes >> np.uint64(29)
            hashes *= HASH_MULTIPLIER
            hashes[:-step] += self.hashes[step:]
            hashes[complete_idx] = complete_hashes
        shingle_counts = np.maximum(word_counts - width + 1, 0)
        shingle_counts[short_texts] = 1
        first_idx = ranges(self.bounds[:-1], shingle_counts)
        return (
            bounds_to_segment_ids(lengths_to_bounds(shingle_counts)),
            first_idx,
            mix64(hashes[first_idx]),
        )


@dataclass(frozen=True)
class Block:
    """Concatenated texts. Text i is `data[bounds[i]:bounds[i + 1]]`; nulls are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Block":
        """Create a block as a view of an Arrow string or binary array."""
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def split(self, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[slice, "Block"]]:
        """Yield (row slice, block) pairs of up to `max_bytes`; a larger text gets its own block."""
        reuse_freed_memory()
        for row_slice in iter_batch_slices(self.bounds, max_bytes):
            bounds = self.bounds[row_slice.start : row_slice.stop + 1]
            yield row_slice, Block(
                self.data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )

    def padded(self) -> np.ndarray:
        """Return a copy of the data with eight trailing zero bytes."""
        return np.concatenate([self.data, np.zeros(8, np.uint8)])

    def lowered(self) -> np.ndarray:
        """Return the `padded` bytes with ASCII letters lowercased."""
        data = self.padded()
        data |= (data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32)
        return data

    def word_edges(
        self, is_word_byte: Callable = not_space
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of maximal runs of bytes matching `is_word_byte`."""
        in_word = is_word_byte(self.data)
        continues = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues[1:-1])
        continues[self.bounds] = False
        return (
            np.flatnonzero(in_word > continues[:-1]),
            np.flatnonzero(in_word > continues[1:]) + 1,
        )

    def words(
        self, is_word_byte: Callable = not_space, lower: bool = True
    ) -> BlockWords:
        """Hash the words found by `word_edges`. With `lower`, lowercase ASCII letters first."""
        starts, ends = self.word_edges(is_word_byte)
        hashes = hash_byte_ranges(
            self.lowered() if lower else self.padded(), starts, ends - starts
        )
        return BlockWords(starts, ends, hashes, np.searchsorted(starts, self.bounds))


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    """Extract byte ranges from `data`. The ranges must be sorted and must not overlap."""
    offsets = np.append(np.column_stack([starts, ends]), len(data)).astype(
        np.int64, copy=False
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def join_by_bounds(
    values: pa.LargeBinaryArray, bounds: np.ndarray, separator: bytes
) -> pa.LargeBinaryArray:
    """Concatenate the values between each pair of consecutive bounds, using `separator`."""
    separator_scalar = pa.scalar(separator, pa.large_binary())
    return pc.binary_join(
        pa.LargeListArray.from_arrays(bounds, values), separator_scalar
    )


def blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Split record batches into smaller ones, yielding each with a block of its `text` column."""
    for batch in batches:
        for row_slice, block in Block.of(batch["text"]).split(max_bytes):
            yield batch[row_slice], block


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists(
    list_ids: np.ndarray, num_lists: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group `values` into `num_lists` lists by `list_ids`, which must be in ascending order."""
    bounds = np.searchsorted(list_ids, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, values)
