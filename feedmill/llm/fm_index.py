"""An FM-index over a sequence of word IDs, with batched phrase search."""

import numpy as np

from feedmill.llm.vectors import lengths_to_bounds, runs, stable_argsort

# Store the suffix array entry for every Nth text position.
SAMPLE_RATE = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array. Symbols must be less than the length and end with a unique zero."""
    length = len(symbols)
    rank = symbols.astype(np.int64)
    order = np.arange(length)
    tied = np.arange(length)
    depth = 1
    while len(tied):
        positions = order[tied]
        pairs = rank[positions] * length + rank.take(positions + depth, mode="clip")
        pair_order = stable_argsort(pairs)
        order[tied] = positions = positions[pair_order]
        starts, lengths = runs(pairs[pair_order])
        rank[positions] = np.repeat(tied[starts], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        depth = 2 * depth
    return order


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, flags: np.ndarray):
        packed = np.packbits(flags, bitorder="little")
        self.words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        self.before = lengths_to_bounds(np.bitwise_count(self.words))

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self.before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )


class FmIndex:
    """A Burrows-Wheeler transform (BWT) in a level-wise wavelet tree, with a sampled suffix array.

    Each level stores one bit of every symbol, and the next level is stably sorted by that bit.
    Tracing a position through all levels therefore counts the earlier occurrences of its symbol.
    """

    def __init__(self, symbols: np.ndarray):
        suffixes = suffix_array(symbols)
        self.length = len(symbols)
        self.sampled = RankBitVector(is_sample := suffixes % SAMPLE_RATE == 0)
        self.samples = suffixes[is_sample]

        level = symbols.astype(np.uint32)[suffixes - 1]
        self.levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = level & np.uint32(1 << bit) != 0
            unset_symbols = level.compress(~is_set)
            self.levels.append((RankBitVector(is_set), len(unset_symbols)))
            level = np.concatenate([unset_symbols, level.compress(is_set)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple:
        """Backward-search each range of `symbols` and return its first row and match count."""
        bounds = np.tile([[0], [self.length]], len(starts))
        active = np.arange(len(starts))
        for step in range(int(lengths.max(initial=0))):
            active = active[
                (lengths[active] > step) & (bounds[0, active] < bounds[1, active])
            ]
            query_symbols = symbols[starts[active] + lengths[active] - 1 - step]
            bounds[:, active] = self._step_back(bounds[:, active], query_symbols)
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sample = self.sampled.get(rows)
            positions[active[is_sample]] = (
                self.samples[self.sampled.rank(rows[is_sample])] + steps
            )
            active = active[~is_sample]
            rows = self._step_back(rows[~is_sample])
        return positions

    def _step_back(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to `rows`, prepending `symbols` (by default, each row's BWT symbol).

        Levels start at the least significant bit, so the symbols are sorted after the last level.
        A position there is the number of smaller symbols plus the rank among equal symbols.
        """
        for bit, (bit_vector, num_zeros) in enumerate(self.levels if rows.size else ()):
            is_set = bit_vector.get(rows) if symbols is None else symbols >> bit & 1
            ones_before = bit_vector.rank(rows)
            rows = np.where(is_set, num_zeros + ones_before, rows - ones_before)
        return rows
