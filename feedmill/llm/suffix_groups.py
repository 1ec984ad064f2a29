"""Count frequent phrases using a suffix tree built in independent, memory-bounded partitions.

This applies the vertical partitioning of ERA (Mansour et al., 2011) to words, with a maximum depth:

1. The first pass counts the suffixes under each prefix of one, two or more words. Prefixes are
   hashed into cells, so the count table stays small regardless of vocabulary size.
2. A prefix whose suffixes exceed the memory budget is extended one word at a time until they fit.
   Cells that fit are packed into groups up to the budget.
3. The second pass shuffles each suffix to its prefix's group, pre-aggregating identical suffixes
   into one leaf with a count.
4. Each group builds its subtrees top-down. A node's count is the sum over its leaves, and subtrees
   below the minimum count are pruned.

Only the few nodes above an extended prefix span multiple groups; Spark sums their partial counts.
Hashes are used only for partitioning and the actual words are shuffled, so all counts are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm import buckets, corpus
from feedmill.llm.buckets import Batches
from feedmill.llm.texts import (
    Block,
    blocks,
    extract_byte_ranges,
    hash_byte_ranges,
    join_by_bounds,
)
from feedmill.llm.vectors import (
    HASH_MULTIPLIER,
    lengths_to_bounds,
    find_first_occurrences,
    mix64,
    factorize,
    iter_batch_slices,
    ranges,
    runs,
    stable_argsort,
)
from feedmill.session import get_input_size_bytes

UNKNOWN_LANGUAGE = "und"

# Phrases never cross a delimiter. Spaces and tabs only separate words within a phrase.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"

# A task needs about 200 bytes of memory per suffix in the group it builds.
DEFAULT_BUDGET = 1 << 20

# Number of hash cells per prefix length. The upper bound keeps the plan within 16 MB per length.
MIN_CELLS, MAX_CELLS = 1 << 12, 1 << 22
_CELLS_PER_GROUP = 16

_EMIT_BATCH_SIZE = 2 << 20
_LEAVES_SCHEMA = "part BIGINT, lang STRING, leaves BINARY, counts BINARY"
_NODES_SCHEMA = "lang STRING, phrase BINARY, words INT, count BIGINT"

_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(PHRASE_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(PHRASE_DELIMITERS + WORD_SEPARATORS))


def count_phrases(
    docs: DataFrame, depth: int = 4, min_count: int = 30, budget: int = DEFAULT_BUDGET
) -> DataFrame:
    """Count phrases of up to `depth` words that occur at least `min_count` times per language.

    Returns `lang`, `phrase`, `words` and `count`. ASCII letters are lowercased, words are joined by
    a space, and occurrences may overlap. Each language with at least one word also gets an empty
    phrase holding its total word count. `budget` is the number of suffixes per group and does not
    affect the result.

    A null `lang` becomes "und". Null or empty text has no words, and empty input returns no rows.
    Duplicate rows are each counted, and IDs and other columns are ignored. Texts of any length are
    counted in full, using about 200 bytes of memory per word.
    """
    if min(depth, min_count, budget) < 1:
        raise ValueError("The depth, the least count and the budget must be positive.")
    spark = docs.sparkSession
    lang = F.col("lang").cast("string")
    texts = corpus.ensure_parallelism(docs).select(
        F.ifnull(lang, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text"
    )
    target_cells = _CELLS_PER_GROUP * (get_input_size_bytes(docs) // 2) // budget
    loads = _count_prefix_loads(
        texts, depth, min(max(MIN_CELLS, 1 << target_cells.bit_length()), MAX_CELLS)
    )
    # Use smaller groups for a small corpus so that every core gets work.
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    groups = plan_groups(
        loads, min(budget, max(loads[0].sum() // num_tasks, MIN_CELLS))
    )
    groups_broadcast = spark.sparkContext.broadcast(groups)

    def emit_leaves(batches: Batches) -> Batches:
        for batch, block in blocks(batches, _EMIT_BATCH_SIZE):
            yield _BlockSuffixes(batch["lang"], block, depth).as_leaves(
                groups_broadcast.value
            )

    def build_subtrees(batches: Batches) -> Batches:
        for part, part_batches in groupby(
            _split_batches_by_part(batches), lambda pair: pair[0]
        ):
            leaves = _Leaves.of((batch for _, batch in part_batches), budget)
            yield from leaves.nodes(depth, part % depth + 1, min_count)

    leaves_df = texts.mapInArrow(emit_leaves, _LEAVES_SCHEMA)
    group_id = F.floor(F.col("part") / depth).cast("int")
    return (
        leaves_df.repartitionById(max(num_tasks, int(groups.max()) // 4), group_id)
        .sortWithinPartitions("part")
        .mapInArrow(build_subtrees, _NODES_SCHEMA)
        .groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words")
        .agg(F.sum("count").alias("count"))
        .filter((F.col("count") >= min_count) | (F.col("words") == 0))
    )


def plan_groups(loads: np.ndarray, budget: int) -> np.ndarray:
    """Return the group ID for each prefix length and cell, or -1 if the prefixes must be extended.

    Full-depth prefixes cannot be extended. One that exceeds the budget gets its own group, which
    still stays small because all its suffixes aggregate into a single leaf.
    """
    groups = np.full(loads.shape, -1, np.int32)
    group_id = 0
    for prefix_length, (cell_groups, cell_loads) in enumerate(zip(groups, loads), 1):
        cells = np.flatnonzero((cell_loads <= budget) | (prefix_length == len(loads)))
        for group_slice in iter_batch_slices(
            lengths_to_bounds(cell_loads[cells]), budget
        ):
            cell_groups[cells[group_slice]], group_id = group_id, group_id + 1
    return groups


class _BlockSuffixes:
    """The suffixes of a block, each truncated at the next delimiter or after `depth` words."""

    def __init__(self, langs: pa.Array, block: Block, depth: int):
        self.depth, self.data = depth, block.lowered()
        self.starts, self.ends = block.word_edges(_IS_WORD_BYTE.take)
        break_offsets = np.append(
            np.flatnonzero(_IS_PHRASE_DELIMITER.take(block.data)), block.bounds
        )
        clause_bounds = np.sort(np.searchsorted(self.starts, break_offsets))
        remaining_words = np.repeat(
            clause_bounds[1:], np.diff(clause_bounds)
        ) - np.arange(len(self.starts))
        self.lengths = np.minimum(remaining_words, depth)
        encoded_langs = langs.dictionary_encode()
        self.lang_names = encoded_langs.dictionary
        self.langs = np.repeat(
            encoded_langs.indices.to_numpy(),
            np.diff(np.searchsorted(self.starts, block.bounds)),
        )

    def cells(self, num_cells: int) -> Iterator[np.ndarray]:
        """Yield every suffix's hash cell per prefix length. `num_cells` must be a power of two."""
        lang_block = Block.of(self.lang_names)
        hashes = hash_byte_ranges(
            lang_block.padded(), lang_block.bounds[:-1], np.diff(lang_block.bounds)
        )[self.langs]
        for word_hashes in self._columns(
            hash_byte_ranges(self.data, self.starts, self.ends - self.starts)
        ):
            hashes = mix64(hashes * HASH_MULTIPLIER + word_hashes)
            yield hashes.view(np.int64) & num_cells - 1

    def as_leaves(self, groups: np.ndarray) -> pa.RecordBatch:
        """Pack distinct suffixes and their counts into one row per `part` and language.

        Suffixes are newline-delimited. `part` encodes both the group ID and its prefix length.
        """
        words = extract_byte_ranges(self.data, self.starts, self.ends)
        word_ids = words.dictionary_encode().indices.to_numpy() + 1
        counts = np.bincount(
            find_first_occurrences([self.langs, *self._columns(word_ids)])
        )
        first_indices = np.flatnonzero(counts)
        parts = np.full(len(first_indices), -1)
        for level, (cell_groups, cells) in enumerate(
            zip(groups, self.cells(groups.shape[1]))
        ):
            unassigned = np.flatnonzero(parts < 0)
            parts[unassigned] = (
                cell_groups[cells[first_indices[unassigned]]].astype(np.int64)
                * self.depth
                + level
            )

        order = stable_argsort(parts * len(self.lang_names) + self.langs[first_indices])
        first_indices = first_indices[order]
        parts = parts[order]
        lengths, (run_starts, run_lengths) = self.lengths[first_indices], runs(
            parts, self.langs[first_indices]
        )
        leaves = join_by_bounds(
            words.take(ranges(first_indices, lengths)), lengths_to_bounds(lengths), b" "
        )
        packed_counts = counts[first_indices].astype("<u4").view(np.uint8)
        return pa.record_batch(
            {
                "part": parts[run_starts],
                "lang": self.lang_names.take(self.langs[first_indices[run_starts]]),
                "leaves": join_by_bounds(
                    leaves, lengths_to_bounds(run_lengths), b"\n"
                ).cast(pa.binary()),
                "counts": extract_byte_ranges(
                    packed_counts, 4 * run_starts, 4 * (run_starts + run_lengths)
                ).cast(pa.binary()),
            }
        )

    def _columns(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every suffix's word at each position, using 0 past the end of a suffix."""
        padded = np.pad(words, (0, self.depth))
        for offset in range(self.depth):
            yield padded[offset : offset + len(words)] * (self.lengths > offset)


def _count_prefix_loads(texts: DataFrame, depth: int, num_cells: int) -> np.ndarray:
    """Count the suffixes in each hash cell for each prefix length."""

    def count_partition(batches: Batches) -> Batches:
        loads = np.zeros((depth, num_cells), np.int64)
        for batch, block in blocks(batches):
            for cell_loads, cells in zip(
                loads, _BlockSuffixes(batch["lang"], block, depth).cells(num_cells)
            ):
                np.add.at(cell_loads, cells, 1)
        nonzero = np.flatnonzero(loads)
        yield buckets.pack(
            nonzero >> 8,
            buckets.build_records(buckets.COUNT_DTYPE, nonzero, loads.ravel()[nonzero]),
        )

    cell_counts = buckets.aggregate_packed_counts(
        texts.mapInArrow(count_partition, buckets.PACKED_SCHEMA)
    ).toArrow()
    loads = np.zeros((depth, num_cells), np.int64)
    loads.ravel()[cell_counts["key"].to_numpy()] = cell_counts["count"].to_numpy()
    return loads


def _split_batches_by_part(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        parts = batch["part"].to_numpy()
        for start, length in zip(*runs(parts)):
            yield int(parts[start]), batch.slice(start, length)


@dataclass(frozen=True)
class _Leaves:
    """One group's suffixes, as a table with `lang`, `leaf` and `count` columns."""

    table: pa.Table

    @classmethod
    def of(cls, batches: Batches, budget: int) -> "_Leaves":
        """Unpack a group's rows, merging duplicate leaves whenever the buffer exceeds `budget`."""
        tables, num_rows = [], 0
        for batch in batches:
            lines = pc.split_pattern(batch["leaves"].cast(pa.large_binary()), "\n")
            counts = Block.of(batch["counts"]).data.view("<u4").astype(np.int64)
            langs = batch["lang"].take(lines.value_parent_indices())
            tables.append(
                pa.table({"lang": langs, "leaf": lines.flatten(), "count": counts})
            )
            if (num_rows := num_rows + len(counts)) > budget:
                by_leaf = pa.concat_tables(tables).group_by(
                    ["lang", "leaf"], use_threads=False
                )
                merged = by_leaf.aggregate([("count", "sum")])
                tables = [merged.rename_columns({"count_sum": "count"})]
                num_rows = len(tables[0])
                budget = max(budget, 2 * len(tables[0]))
        return cls(pa.concat_tables(tables))

    def nodes(self, depth: int, prefix_length: int, min_count: int) -> Batches:
        """Yield subtree nodes by level, including this group's partial counts for ancestors."""
        langs = self.table["lang"].combine_chunks().dictionary_encode()
        block = Block.of(self.table["leaf"].combine_chunks())
        counts = self.table["count"].to_numpy()
        space_offsets = np.append(
            np.flatnonzero(block.data == ord(" ")), len(block.data)
        )
        first_spaces = np.searchsorted(space_offsets, block.bounds)
        leaf_langs = langs.indices.to_numpy()

        leaf_ids = np.arange(len(block))
        keys = leaf_langs
        ends = block.bounds[:-1]
        for level in range(depth + 1):
            representatives, node_ids = factorize(keys)
            node_counts = np.zeros(len(representatives), np.int64)
            np.add.at(node_counts, node_ids, counts[leaf_ids])
            should_emit = (node_counts >= min_count) | (level < prefix_length)
            emit_indices = representatives[should_emit]
            phrases = extract_byte_ranges(
                block.data, block.bounds[leaf_ids[emit_indices]], ends[emit_indices]
            )
            yield pa.record_batch(
                {
                    "lang": langs.dictionary.take(leaf_langs[leaf_ids[emit_indices]]),
                    "phrase": phrases.cast(pa.binary()),
                    "words": np.full(len(emit_indices), level, np.int32),
                    "count": node_counts[should_emit],
                }
            )
            can_extend = should_emit[node_ids] & (ends < block.bounds[leaf_ids + 1])
            leaf_ids = leaf_ids[can_extend]
            starts = ends[can_extend]
            ends = np.minimum(
                space_offsets[first_spaces[leaf_ids] + level],
                block.bounds[leaf_ids + 1],
            )
            words = extract_byte_ranges(block.data, starts, ends).dictionary_encode()
            keys = node_ids[can_extend] << 32 | words.indices.to_numpy()
