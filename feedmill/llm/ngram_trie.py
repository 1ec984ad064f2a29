"""One shard of a trigram model: Kneser-Ney estimates in an Elias-Fano trie.

The layout follows Pibiri and Venturini (2017). Trigrams are indexed by middle word, so most of the
counts needed for estimation are local to the shard; the rest are shuffled to it:

    middle word -> following word                      P(next | middle)
                -> preceding word -> following word    P(next | preceding, middle)

In the last level a word is stored relative to its context, as its rank among the successors of the
middle word, which is a much smaller number than its id.

Words encoded as hash keys get shard-local ids, after those of the frequent words. Their
probabilities are stored divided by (count + 1). A shard with no entry for such a word can therefore
score it as an unseen word, and the caller multiplies by (count + 1) in either case.
"""

import tempfile
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from feedmill.llm.elias_fano import EliasFano, Packed
from feedmill.llm.ngram_records import ANY, KEYED, to_word_ids, is_hash_key
from feedmill.llm.vectors import lengths_to_bounds, find, runs, stable_argsort

DISCOUNT = 0.75

# Probabilities are stored as costs: -log10(p), quantised in steps of 1 / COST_STEPS.
COST_STEPS = 64
_COST_FRACTION_BITS = 10


def quantize_costs(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to quantised negative log10 costs."""
    return (
        np.rint(-COST_STEPS * np.log10(probabilities))
        .astype(np.int64)
        .clip(0, 2**_COST_FRACTION_BITS - 1)
    )


def _to_local_word_ids(
    grams: np.ndarray, keys: np.ndarray, first_id: int
) -> np.ndarray:
    """Map `keys` to ids starting at `first_id`; unknown keys and `ANY` get the next unused id."""
    ids = grams.flatten()
    indices = np.flatnonzero(grams.view(np.uint64) >= ANY)
    ids[indices] = first_id + find(keys, ids[indices]) % (len(keys) + 1)
    return ids.reshape(grams.shape)


class Level(NamedTuple):
    """One trie level, with `pointers` delimiting the children of each node in the level above.

    Each sibling group's labels are offset past the previous group's, so all labels are ascending.
    """

    pointers: EliasFano
    labels: EliasFano
    costs: Packed

    @classmethod
    def of(
        cls, child_counts: np.ndarray, labels: np.ndarray, probabilities: np.ndarray
    ) -> "Level":
        pointers = lengths_to_bounds(child_counts)
        sizes = child_counts[child_counts > 0]
        offset_labels = labels + np.repeat(
            lengths_to_bounds(labels[np.cumsum(sizes) - 1] + 1)[:-1], sizes
        )
        costs = Packed.of(quantize_costs(probabilities), _COST_FRACTION_BITS)
        return cls(EliasFano.of(pointers), EliasFano.of(offset_labels), costs)

    def find(self, parents: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Look up (parent, label) pairs; return matching indices, child nodes and sibling ranks."""
        run_starts, run_lengths = runs(parents, labels)
        parents = parents[run_starts]
        labels = labels[run_starts]
        parent_starts, lookup_counts = runs(parents)
        begin = self.pointers.get(parents[parent_starts])
        end = self.pointers.get(parents[parent_starts] + 1)
        label_offsets = np.zeros_like(begin)
        label_offsets[begin > 0] = self.labels.get(begin[begin > 0] - 1) + 1
        nodes, is_exact = self.labels.successor(
            np.repeat(label_offsets, lookup_counts) + labels
        )
        found = is_exact & (nodes < np.repeat(end, lookup_counts))
        ranks = nodes - np.repeat(begin, lookup_counts)
        match_counts = run_lengths * found
        return (
            np.flatnonzero(np.repeat(found, run_lengths)),
            np.repeat(nodes, match_counts),
            np.repeat(ranks, match_counts),
        )


class SplitWordStats(NamedTuple):
    """Middle words split across shards, ascending, with their global trigram and bigram counts."""

    middles: np.ndarray
    trigrams: np.ndarray
    bigrams: np.ndarray

    def back_off_costs(self, middles: np.ndarray) -> np.ndarray:
        indices = find(self.middles, middles)
        return quantize_costs(DISCOUNT * self.bigrams[indices] / self.trigrams[indices])


class Trie(NamedTuple):
    """A shard's trie. `middles` and `contexts` hold back-off weights, other levels probabilities."""

    middles: Level
    bigrams: Level
    contexts: Level
    trigrams: Level
    keys: np.ndarray

    @classmethod
    def estimate(
        cls,
        grams: np.ndarray,
        counts: np.ndarray,
        unigram_probs: np.ndarray,
        split_stats: SplitWordStats | None = None,
    ) -> "Trie":
        """Build a trie by interpolating distinct trigrams with their bigrams and `unigram_probs`.

        `unigram_probs[KEYED]` is the probability of an unseen word. For each hash key that ends a
        trigram, `grams` must also contain (ANY, ANY, key), with that word's corpus-wide count. For
        each bigram of a middle word in `split_stats`, it must contain (middle, ANY, word), with its
        continuation count: the number of distinct words that precede it in the whole corpus.
        """
        keys = np.unique_counts(grams[is_hash_key(grams)]).values
        num_global_ids = len(unigram_probs)
        ids = _to_local_word_ids(grams, keys, num_global_ids)
        num_ids = num_global_ids + len(keys) + 1
        is_unigram = grams[0] == ANY
        scale_factors = np.ones(len(keys) + 1)
        scale_factors[ids[2, is_unigram] - num_global_ids] += counts[is_unigram]

        bigrams = ids[0] * num_ids + ids[2]
        rows = np.flatnonzero(~is_unigram)
        rows = rows[stable_argsort(bigrams[rows])]
        starts, continuation_counts = runs(bigrams[rows])
        bigrams = bigrams[rows[starts]]
        bigram_indices = np.empty(len(counts), np.int64)
        bigram_indices[rows] = np.repeat(np.arange(len(bigrams)), continuation_counts)

        is_bigram = ~is_unigram & (grams[1] == ANY)
        continuation_counts[bigram_indices[is_bigram]] = counts[is_bigram]

        def smooth(
            contexts: np.ndarray,
            counts: np.ndarray,
            lower_order_probs: np.ndarray,
            global_stats: SplitWordStats | None = None,
        ) -> tuple:
            starts, sizes = runs(contexts)
            totals = np.add.reduceat(counts, starts)
            distinct_counts = sizes.copy()
            if global_stats:
                indices = find(global_stats.middles, contexts[starts])
                is_split = indices >= 0
                indices = indices[indices >= 0]
                totals[is_split], distinct_counts[is_split] = (
                    global_stats.trigrams[indices],
                    global_stats.bigrams[indices],
                )
            weights = DISCOUNT * distinct_counts / totals
            probs = (counts - DISCOUNT) / np.repeat(totals, sizes) + np.repeat(
                weights, sizes
            ) * lower_order_probs
            return contexts[starts], sizes, weights, probs

        middles, words = np.divmod(bigrams, num_ids)
        scale_factors = scale_factors[np.maximum(words - num_global_ids, -1)]
        lower_order_probs = (
            unigram_probs[np.where(words < num_global_ids, words, KEYED)]
            * scale_factors
        )
        middles, bigrams_per_middle, middle_weights, bigram_probs = smooth(
            middles, continuation_counts, lower_order_probs, split_stats
        )

        contexts, rows = ids[0] * num_ids + ids[1], rows[~is_bigram[rows]]
        rows = rows[stable_argsort(contexts[rows])]
        bigram_indices = bigram_indices[rows]
        contexts, trigrams_per_context, context_weights, trigram_probs = smooth(
            contexts[rows], counts[rows], bigram_probs[bigram_indices]
        )
        ranks = np.arange(len(bigrams)) - np.repeat(
            lengths_to_bounds(bigrams_per_middle)[:-1], bigrams_per_middle
        )
        contexts_per_middle = np.diff(
            np.searchsorted(contexts, middles * num_ids), append=len(contexts)
        )
        return cls(
            Level.of(np.array([len(middles)]), middles, middle_weights),
            Level.of(bigrams_per_middle, words, bigram_probs / scale_factors),
            Level.of(contexts_per_middle, contexts % num_ids, context_weights),
            Level.of(
                trigrams_per_context,
                ranks[bigram_indices],
                trigram_probs / scale_factors[bigram_indices],
            ),
            keys,
        )

    def costs(self, grams: np.ndarray, unigram_costs: np.ndarray) -> np.ndarray:
        """Return the cost of each trigram's last word, assuming no middle word is split."""
        costs, missing_bigram, fallback_costs = self.partial_costs(grams, unigram_costs)
        return costs + missing_bigram * fallback_costs

    def partial_costs(
        self, grams: np.ndarray, unigram_costs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each trigram's partial cost, a missing-bigram mask, and the unseen-bigram cost.

        The caller must add the cost of any bigram missing from this shard. If the middle word is
        split, another shard may have that bigram.
        """
        costs = np.zeros(grams.shape[1], np.int64)
        missing_bigram = np.ones(grams.shape[1], bool)
        fallback_costs = unigram_costs[to_word_ids(grams[2])]
        num_ids = len(unigram_costs) + len(self.keys) + 1
        middles, preceding, words = _to_local_word_ids(
            grams, self.keys, len(unigram_costs)
        )
        rows = stable_argsort(middles * num_ids + words)
        found, middles, _ = self.middles.find(np.zeros_like(rows), middles[rows])
        rows = rows[found]
        fallback_costs[rows] += self.middles.costs.get(middles)

        ranks = np.full(len(rows), -1)
        found, nodes, bigram_ranks = self.bigrams.find(middles, words[rows])
        costs[rows[found]], ranks[found] = self.bigrams.costs.get(nodes), bigram_ranks
        missing_bigram[rows[found]] = False

        preceding = preceding[rows]
        order = stable_argsort(middles * num_ids + preceding)
        found, contexts, _ = self.contexts.find(middles, preceding[order])
        rows = rows[order[found]]
        ranks = ranks[order[found]]
        costs[rows] += self.contexts.costs.get(contexts)

        bigram_hits = np.flatnonzero(ranks >= 0)
        found, nodes, _ = self.trigrams.find(contexts[bigram_hits], ranks[bigram_hits])
        costs[rows[bigram_hits[found]]] = self.trigrams.costs.get(nodes)
        return costs, missing_bigram, fallback_costs

    def save(self, uri: str) -> int:
        """Write the file atomically and return its size in bytes. Safe if a task runs twice."""
        *levels, keys = self
        arrays = [
            Packed(len(keys), 64, np.append(keys, 0).astype("<i8").view(np.uint8))
        ] + [
            array
            for pointers, labels, costs in levels
            for array in (pointers.low, pointers.high, labels.low, labels.high, costs)
        ]
        filesystem, path = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(
            temp_path := f"{path}.{uuid.uuid4().hex}"
        ) as stream:
            stream.write(np.array([array[:2] for array in arrays], "<i8"))
            for array in arrays:
                stream.write(array.data)
            size_bytes = stream.tell()
        filesystem.move(temp_path, path)
        return size_bytes

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Memory-map a trie file. Remote files are first copied to a local temporary file."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        if isinstance(filesystem, fs.LocalFileSystem):
            data = np.asarray(np.memmap(path, np.uint8, "r"))
        else:
            with tempfile.TemporaryFile() as local_copy, filesystem.open_input_stream(
                path
            ) as stream:
                local_copy.write(stream.read())
                local_copy.flush()
                data = np.asarray(np.memmap(local_copy, np.uint8, "r"))

        def read_arrays(count: int) -> Iterator[Packed]:
            offset = 16 * count
            for size, width in data[:offset].view("<i8").reshape(-1, 2).tolist():
                yield Packed(
                    size,
                    width,
                    data[offset : (offset := offset + Packed.bytes_for(size, width))],
                )

        keys, *level_arrays = read_arrays(1 + 5 * (len(cls._fields) - 1))
        arrays_by_level = zip(*[iter(level_arrays)] * 5)
        levels = (
            Level(EliasFano(ptr_low, ptr_high), EliasFano(label_low, label_high), costs)
            for ptr_low, ptr_high, label_low, label_high, costs in arrays_by_level
        )
        return cls(*levels, keys.data.view("<i8")[: keys.size])
