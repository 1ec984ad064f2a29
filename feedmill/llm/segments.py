"""Pigeonhole filter for a Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Sets are grouped into size bands, and each band hash-partitions the token universe into segments.
Two similar sets differ in at most H tokens. If each segment is assigned a level of 0, 1 or 2 and
the levels sum to more than H, then in some segment the sets differ in fewer tokens than its level.
At level 1 their subsets are equal, and at level 2 they may differ by one token. Each set can
allocate its levels independently to minimize its number of candidates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from feedmill.llm.texts import Block
from feedmill.llm.vectors import (
    lengths_to_bounds,
    flag_group_starts,
    mix64,
    bounds_to_segment_ids,
    ranges,
    stable_argsort,
)

# Having more segments than allowed differences lets a set skip empty or unselective segments.
_SEGMENT_HEADROOM_FACTOR = 1.3
_BAND_RATIO = Fraction(3, 2)

# Smaller subsets are shared by more unrelated sets. Indexed by subset size, these are the estimated
# posting list entries beyond the known ones, in sixteenths of an entry.
_CHANCE_ENTRIES = np.array([1 << 16, 256, 16, 4, 2, 1, 0])


@dataclass(frozen=True)
class Sets:
    """Sorted sets of 64-bit tokens: set i is `tokens[bounds[i]:bounds[i + 1]]`."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, block: Block, width: int) -> "Sets":
        """Build the set of distinct shingles for each text."""
        text_indices, _, tokens = block.words().shingles(width, short=True)
        bound_indices = np.arange(len(block) + 1)
        bounds = np.searchsorted(text_indices, bound_indices).tolist()
        for start, end in zip(bounds, bounds[1:]):
            tokens[start:end].sort()
        is_first = flag_group_starts(text_indices, tokens)
        return cls(
            tokens[is_first], np.searchsorted(text_indices[is_first], bound_indices)
        )

    @classmethod
    def of_bytes(cls, block: Block) -> "Sets":
        """Deserialize sets from the raw bytes of their tokens."""
        return cls(block.data.view(np.uint64), block.bounds // 8)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


@dataclass(frozen=True)
class SegmentedSets:
    """The sets at `rows`, each partitioned into one band's segments, delimited by `bounds`."""

    own_band: bool
    rows: np.ndarray
    differences: np.ndarray
    bounds: np.ndarray
    # Per segment: a hash of its band and index, its subset key, and its subset size.
    places: np.ndarray
    subsets: np.ndarray
    sizes: np.ndarray
    # Per token: its segment index and its value.
    segments: np.ndarray
    tokens: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return, for each token, the key of its segment's subset with that token removed."""
        return self.subsets[self.segments] - self.tokens

    def allocate(
        self, posting_list_length: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return each segment's level, picking the `differences + 1` cheapest increments per set.

        An increment costs its lookups plus the lengths of the posting lists they return. Subsets
        are indexed by their key, and one-token deletions by the bitwise complement of theirs.
        """

        def estimate_cost(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return 16 * (1 + posting_list_length(keys)) + _CHANCE_ENTRIES.take(
                sizes, mode="clip"
            )

        level1_costs = estimate_cost(self.subsets, self.sizes)
        near_match_costs = estimate_cost(~self.subsets, self.sizes)
        np.add.at(
            near_match_costs,
            self.segments,
            estimate_cost(self.deletions(), self.sizes[self.segments] - 1),
        )
        level2_costs = np.maximum(level1_costs, near_match_costs)
        costs = np.minimum(
            np.column_stack([level1_costs, level2_costs]).ravel(), (1 << 24) - 1
        )
        order = stable_argsort(bounds_to_segment_ids(2 * self.bounds) << 24 | costs)
        increments = order[ranges(2 * self.bounds[:-1], self.differences + 1)]
        return np.bincount(increments >> 1, minlength=len(level1_costs))


class SizeBands:
    """Size bands for a Jaccard threshold. A set's smaller matches are in its band or one below."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        ratio = Fraction(threshold).limit_denominator(10**6)
        self.common = ratio.numerator
        self.union = ratio.denominator
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                int((upper_bounds[-1] + 1) * max(_BAND_RATIO, 1 / ratio))
            )
        self.tops = np.array(upper_bounds)
        self.segments = (
            _SEGMENT_HEADROOM_FACTOR * self._differences(self.tops)
        ).astype(np.int64) + 3

    def similar(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check which pairs meet the threshold, given their overlaps and summed set sizes."""
        return self.union * overlaps >= self.common * (size_sums - overlaps)

    def cuts(self, sets: Sets) -> Iterator[SegmentedSets]:
        """Segment non-empty sets in their own band, then one band lower if they can match there."""
        sizes = sets.sizes
        own_bands = np.searchsorted(self.tops, sizes)
        min_bands = np.searchsorted(self.tops, -(-sizes * self.common // self.union))
        for is_own_band, rows in (True, np.flatnonzero(sizes)), (
            False,
            np.flatnonzero(min_bands < own_bands),
        ):
            bands = (own_bands if is_own_band else min_bands)[rows]
            token_counts = sizes[rows]
            tokens = (
                sets.tokens
                if is_own_band
                else sets.tokens[ranges(sets.bounds[rows], token_counts)]
            )
            segment_counts = self.segments[bands]
            bounds = lengths_to_bounds(segment_counts)
            segments = (tokens >> np.uint64(34)).view(np.int64) * np.repeat(
                segment_counts, token_counts
            ) >> 30
            segments += np.repeat(bounds[:-1], token_counts)
            segment_hashes = mix64(
                ranges((bands + 1) << 40, segment_counts).view(np.uint64)
            )
            subset_keys = segment_hashes.copy()
            np.add.at(subset_keys, segments, tokens)
            max_diffs = self._differences(np.minimum(token_counts, self.tops[bands]))
            subset_sizes = np.bincount(segments, minlength=bounds[-1])
            yield SegmentedSets(
                is_own_band,
                rows,
                max_diffs,
                bounds,
                segment_hashes,
                subset_keys,
                subset_sizes,
                segments,
                tokens,
            )

    def _differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of similar sets if one has at most this size."""
        return sizes * (self.union - self.common) // self.common
