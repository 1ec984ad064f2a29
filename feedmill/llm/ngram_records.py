"""Serialise trigrams for shuffling, each with one integer value such as a count.

Trigrams are the columns of an array whose rows hold the middle, preceding and following word.
Frequent words are encoded as ids, and all others as 64-bit hash keys.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from feedmill.llm import buckets
from feedmill.llm.vectors import find_first_occurrences

# Three ids are bit-packed into one 64-bit integer.
ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1

# Reserved ids: a placeholder for a hash key, and a wildcard for a position that was summed over.
KEYED, ANY = 1, ID_MASK


def is_hash_key(tokens: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that are hash keys rather than ids."""
    return tokens.view(np.uint64) > ID_MASK


def to_word_ids(tokens: np.ndarray) -> np.ndarray:
    """Return the tokens with every hash key replaced by `KEYED`."""
    return np.where(is_hash_key(tokens), KEYED, tokens)


def tallied(
    grams: np.ndarray, counts: np.ndarray | int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams and the total count of each."""
    first_indices = find_first_occurrences(grams)
    sums = np.zeros(grams.shape[1], np.int64)
    np.add.at(sums, first_indices, counts)
    unique_indices = np.flatnonzero(first_indices == np.arange(len(first_indices)))
    return grams.take(unique_indices, axis=1), sums[unique_indices]


def pack(
    route: buckets.Route,
    target_buckets: np.ndarray,
    grams: np.ndarray,
    values: np.ndarray,
) -> pa.RecordBatch:
    """Pack trigrams for `route`. Hash keys follow a bucket's trigrams as records marked by -1."""
    middles, preceding, words = to_word_ids(grams)
    gram_indices, positions = np.divmod(
        np.flatnonzero(np.column_stack(is_hash_key(grams))), 3
    )
    packed_ids = np.append(
        (middles << ID_BITS | preceding) << ID_BITS | words,
        np.full(len(gram_indices), -1),
    )
    records = buckets.build_records(
        buckets.COUNT_DTYPE,
        packed_ids,
        np.append(values, grams[positions, gram_indices]),
    )
    return route.pack(np.append(target_buckets, target_buckets[gram_indices]), records)


def unpack(payloads: Iterable[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode any number of packed rows, yielding trigrams and their values in chunks."""
    for records in buckets.decode_chunks(payloads, buckets.COUNT_DTYPE):
        is_gram = records["key"] >= 0
        grams = records["key"][is_gram] >> np.array([[2 * ID_BITS], [ID_BITS], [0]])
        grams &= ID_MASK
        gram_indices, positions = np.divmod(
            np.flatnonzero(np.column_stack(grams == KEYED)), 3
        )
        grams[positions, gram_indices] = records["count"][~is_gram]
        yield grams, records["count"][is_gram]


def summed(payloads: Iterable[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate any number of packed rows into distinct trigrams and their total counts."""
    grams = np.zeros((3, 0), np.int64)
    counts = np.zeros(0, np.int64)
    for chunk_grams, chunk_counts in unpack(payloads):
        grams, counts = tallied(
            np.hstack([grams, chunk_grams]), np.append(counts, chunk_counts)
        )
    return grams, counts
