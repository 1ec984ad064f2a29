"""Detect periodic runs (tandem repeats) in text, such as the output of a looping generator.

A run of period q matches itself at lag q over at least q words. Short periods are found by
comparing the text with itself at each such lag. Longer periods are searched scale by scale:

1. For periods of at least P, split the text into chunks of P / 2 words. The self-matching part of
   every run contains a whole chunk.
2. That chunk and its repeat have the same minimizer (the minimum hash of P / 4 consecutive words)
   at the same offset. It therefore recurs exactly q words later among all window minimizers.
3. Extend each such seed pair in both directions, using binary search on fingerprints.

No run is missed, and a text of n words takes O(n log^2 n) time however repetitive it is. Words are
compared exactly and word sequences by 62-bit fingerprints. Documents are processed independently,
so the search needs no shuffle.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm import corpus
from feedmill.llm.spans import SPANS_SCHEMA, cut_documents
from feedmill.llm.texts import (
    Block,
    extract_byte_ranges,
    join_by_bounds,
    lists,
    make_struct_array,
)
from feedmill.llm.vectors import (
    HASH_MULTIPLIER,
    lengths_to_bounds,
    flag_group_starts,
    merge_spans,
    mix64,
    bounds_to_segment_ids,
    iter_batch_slices,
    ranges,
)

# Periods below the first scale are scanned directly. Each scale ends where the next begins.
_INITIAL_SCALE = 16
_SCALE_GROWTH = 4
_SEED_BATCH_SIZE = 1 << 18

# (prime modulus, base) for each of the two Karp-Rabin fingerprints.
_FINGERPRINT_PARAMS = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 1_566_083_941))

_RUNS_RESULT_SCHEMA = f"""STRUCT<n_words: BIGINT,
    runs: ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>,
    spans: {SPANS_SCHEMA}, collapsed: BINARY>"""


def find_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Return `doc_id`, `n_words`, `runs`, `spans` and `collapsed` for each row of `docs`.

    Words are split on ASCII whitespace and are case-sensitive. A run has at least `min_words` words
    and two full periods, and cannot be extended in either direction. Each run is listed once with
    its smallest period, sorted by `start` and then `period`, both measured in words. Runs may
    overlap and nest. A word is a repeat if it lies in any run after that run's first period.
    `spans` holds the byte ranges of the repeats, including preceding whitespace, and `collapsed` is
    the remaining words joined by spaces.

    A null or blank text has no words, no runs and an empty `collapsed`. Empty input produces no
    rows. Each row is searched independently, regardless of its id, and other columns are ignored.
    Texts of any length are searched in full, using about 150 bytes of memory per word.
    """
    result = _make_run_search_udf(min_words)("text").alias("found")
    df = (
        corpus.ensure_parallelism(docs)
        .select("doc_id", result)
        .select("doc_id", "found.*")
    )
    return df.withColumn("collapsed", F.col("collapsed").cast("string"))


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Remove the `spans` found by `find_runs` from each document, preserving all other layout."""
    spans = _make_run_search_udf(min_words)("text")["spans"].alias("spans")
    return cut_documents(
        corpus.ensure_parallelism(docs).select(F.struct("*").alias("doc"), spans)
    )


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each `find_runs` row with its longest run and digests of `runs` and `collapsed`.

    Ties are broken by earliest start, then shortest period. The longest run's columns are null if
    there are no runs. `exponent_milli` is its length divided by its period, in thousandths.
    """
    sortable_runs = F.transform(
        "runs", lambda run: F.struct(-run["length"], run.alias("run"))
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return runs_df.withColumn("longest", F.array_min(sortable_runs)["run"]).select(
        "doc_id",
        F.array_size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )


def find_periodic_runs(
    symbols: np.ndarray, max_length: int, min_length: int
) -> np.ndarray:
    """Return a (3, n) array of run starts, ends and periods, sorted by start and then period.

    Periods that would need a run longer than `max_length` are not searched for.
    """
    periods = range(1, min(_INITIAL_SCALE, max_length // 2 + 1))
    runs = _deduplicate_runs(
        [_find_runs_with_period(symbols, period, min_length) for period in periods]
    )
    matcher, hashes, width, scale = (
        _SubstringMatcher(symbols),
        mix64(symbols + HASH_MULTIPLIER),
        1,
        _INITIAL_SCALE,
    )
    while 2 * scale <= max_length:
        while width < scale // 4:
            hashes, width = (
                mix64(hashes[:-width] * HASH_MULTIPLIER + hashes[width:]),
                2 * width,
            )
        new_runs = [
            matcher.extend(chunk_starts, lags, scale // 2, min_length)
            for chunk_starts, lags in _generate_seeds(hashes, scale, runs)
        ]
        runs, scale = _deduplicate_runs([runs, *new_runs]), scale * _SCALE_GROWTH
    return runs


def _find_runs_with_period(
    symbols: np.ndarray, period: int, min_length: int
) -> np.ndarray:
    matches = np.flatnonzero(symbols[period:] == symbols[:-period])
    first_idx = np.flatnonzero(flag_group_starts(matches - np.arange(len(matches))))
    lengths = np.diff(first_idx, append=len(matches)) + period
    runs = np.stack(
        [
            matches[first_idx],
            matches[first_idx] + lengths,
            np.full(len(first_idx), period),
        ]
    )
    return runs[:, lengths >= max(min_length, 2 * period)]


def _deduplicate_runs(run_arrays: list[np.ndarray]) -> np.ndarray:
    """Deduplicate runs by span, keeping the smallest period; its multiples give the same span."""
    runs = np.concatenate([np.zeros((3, 0), np.int64), *run_arrays], axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    # For runs with the same start, a longer period implies a later end, so periods are sorted too.
    return runs[:, flag_group_starts(runs[0], runs[1])]


def _generate_seeds(
    hashes: np.ndarray, scale: int, known_runs: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of chunk start offsets and the lags at which their minimizers recur."""
    width = scale // 4
    position_bits = (len(hashes) + _SCALE_GROWTH * scale).bit_length()
    # Pack the hash into the high bits and its position into the low bits, so that the leftmost
    # minimum is selected and equal hashes sort by position.
    minima = (hashes >> np.uint64(position_bits + 1)).view(np.int64) << position_bits
    minima |= np.arange(len(hashes))
    for step in 1 << np.arange(width.bit_length() - 1):
        minima = np.minimum(minima[:-step], minima[step:])
    minimizers = np.sort(minima[flag_group_starts(minima)])
    chunk_keys = minima[:: scale // 2]

    # Skip pairs inside a known short-period run, since they would only find that run again.
    positions, (starts, ends, _) = (
        chunk_keys & (1 << position_bits) - 1,
        known_runs[:, known_runs[2] <= width],
    )
    max_ends = np.maximum.accumulate(np.append(0, ends))[
        np.searchsorted(starts, positions, "right")
    ]
    min_lags = np.clip(max_ends - width + 1 - positions, scale, _SCALE_GROWTH * scale)
    first_idx = np.searchsorted(minimizers, chunk_keys + min_lags)
    counts = np.searchsorted(minimizers, chunk_keys + _SCALE_GROWTH * scale) - first_idx

    for batch in iter_batch_slices(lengths_to_bounds(counts), _SEED_BATCH_SIZE):
        if len(
            chunk_idx := np.repeat(np.arange(batch.start, batch.stop), counts[batch])
        ):
            yield chunk_idx * (scale // 2), minimizers[
                ranges(first_idx[batch], counts[batch])
            ] - chunk_keys[chunk_idx]


class _SubstringMatcher:
    """Checks in constant time whether a substring of symbols recurs at a given lag."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols

    def extend(
        self, chunk_starts: np.ndarray, lags: np.ndarray, size: int, min_length: int
    ) -> np.ndarray:
        """Extend chunks of `size` symbols into runs, using only each run's first matching chunk."""
        remaining = len(self.symbols) - chunk_starts - lags
        is_first = (remaining >= size) & self._recur(
            chunk_starts, lags, np.minimum(remaining, size)
        )
        is_first &= (chunk_starts == 0) | ~self._recur(
            np.maximum(chunk_starts - size, 0), lags, size * (chunk_starts > 0)
        )
        chunk_starts, lags, remaining = (
            chunk_starts[is_first],
            lags[is_first],
            remaining[is_first],
        )
        starts = chunk_starts - _binary_search_max(
            lambda n: self._recur(chunk_starts - n, lags, n),
            chunk_starts.clip(max=size),
        )
        ends = (
            chunk_starts
            + lags
            + _binary_search_max(
                lambda n: self._recur(chunk_starts, lags, n), remaining
            )
        )
        return np.stack([starts, ends, lags])[
            :, ends - starts >= np.maximum(min_length, 2 * lags)
        ]

    def _recur(
        self, starts: np.ndarray, lags: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        is_match = np.ones(len(starts), bool)
        lagged_starts = starts + lags
        for prime, powers, sums in self._tables:
            shifted = (sums[starts + lengths] - sums[starts]) % prime * powers[lags]
            is_match &= (
                sums[lagged_starts + lengths] - sums[lagged_starts] - shifted
            ) % prime == 0
        return is_match

    @cached_property
    def _tables(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        tables = []
        for prime, base in _FINGERPRINT_PARAMS:
            powers = np.ones(1, np.int64)
            while (missing := len(self.symbols) - len(powers)) > 0:
                powers = np.append(
                    powers, powers[:missing] * pow(base, len(powers), prime) % prime
                )
            digits = (mix64(self.symbols + np.uint64(base)) >> np.uint64(33)).view(
                np.int64
            )
            tables.append(
                (
                    prime,
                    powers.astype(np.int32),
                    lengths_to_bounds(digits * powers % prime),
                )
            )
        return tables


def _binary_search_max(predicate, upper_bounds: np.ndarray) -> np.ndarray:
    """Return the largest values up to `upper_bounds` that satisfy `predicate`, element-wise.

    The predicate must be monotonic: if it is true for a value, it is true for all smaller ones.
    """
    best = np.zeros_like(upper_bounds)
    for bit in reversed(range(int(upper_bounds.max(initial=0)).bit_length())):
        candidates = np.minimum(best + (1 << bit), upper_bounds)
        best = np.where(predicate(candidates), candidates, best)
    return best


def _make_run_search_udf(min_words: int):
    if min_words < 2:
        raise ValueError("A run has at least two words.")

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _find_runs_in_block(block, min_words)
                    for _, block in Block.of(texts).split()
                ]
            )

    return F.arrow_udf(search, _RUNS_RESULT_SCHEMA)


def _find_runs_in_block(block: Block, min_words: int) -> pa.Array:
    word_starts, word_ends = block.word_edges()
    words = extract_byte_ranges(block.data, word_starts, word_ends)
    bounds = np.searchsorted(word_starts, block.bounds)
    word_rows = bounds_to_segment_ids(bounds)
    counts = np.diff(bounds)
    # Include the row index in each symbol so that runs cannot cross document boundaries.
    symbols = (word_rows << 32 | words.dictionary_encode().indices.to_numpy()).view(
        np.uint64
    )
    starts, ends, periods = find_periodic_runs(symbols, int(counts.max()), min_words)
    run_rows = word_rows[starts]
    runs = make_struct_array(
        start=starts - bounds[run_rows], length=ends - starts, period=periods
    )

    span_rows, span_starts, span_ends = merge_spans(run_rows, starts + periods, ends)
    doc_offsets = block.bounds[span_rows]
    keep_mask = np.ones(len(words), bool)
    spans = make_struct_array(
        start=word_ends[span_starts - 1] - doc_offsets,
        end=word_ends[span_ends - 1] - doc_offsets,
    )
    keep_mask[ranges(span_starts, span_ends - span_starts)] = False
    return make_struct_array(
        n_words=counts,
        runs=lists(run_rows, len(block), runs),
        spans=lists(span_rows, len(block), spans),
        collapsed=join_by_bounds(
            words.filter(keep_mask), lengths_to_bounds(keep_mask)[bounds], b" "
        ).cast(pa.binary()),
    )
