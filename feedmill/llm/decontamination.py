"""Detect and remove document passages that overlap with a benchmark.

Each task splits its documents into shards, builds a word-level FM-index per shard, and uses it to
locate all occurrences of the benchmark phrases. The corpus is never shuffled.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm import corpus, spans
from feedmill.llm.fm_index import FmIndex
from feedmill.llm.texts import Block, alphanumeric, lists, make_struct_array
from feedmill.llm.vectors import (
    lengths_to_bounds,
    find,
    merge_spans,
    factorize,
    ranges,
    stable_argsort,
)

_MATCHES_TYPE = f"STRUCT<n_words: BIGINT, items: ARRAY<STRING>, words: {spans.SPANS_SCHEMA}, spans: {spans.SPANS_SCHEMA}>"

SHARD_BYTES = 1 << 20
BENCHMARK_BYTES = 8 << 20


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, matched `items` and `spans` to remove for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    benchmark phrase is any `window` consecutive words of a benchmark `text`, or all words of a
    shorter text. `n_hit` counts the words covered by a phrase match. `items` holds the distinct
    `item_id`s of the matched phrases as sorted strings, and `spans` their merged byte ranges.

    A benchmark smaller than `benchmark_bytes` is broadcast. Otherwise it is written to shared
    storage in partitions of about that size; each shard is indexed once and searched for them all.

    Null text has no words in either input. Items with a null ID still match but are not listed.
    Rows are processed independently, regardless of ID, and other columns are ignored. Empty input
    returns no rows, and a text larger than the shard size is indexed unsplit as its own shard.
    """

    def summarize_matches(matches_df: DataFrame) -> DataFrame:
        n_hit = spans.total_span_length(F.col("words")).alias("n_hit")
        items = F.sort_array(F.array_distinct(F.array_compact("items"))).alias("items")
        return matches_df.select("doc.doc_id", "n_words", n_hit, items, "spans")

    texts_df = corpus.ensure_parallelism(docs_df).select("doc_id", "text")
    return _search_documents(
        texts_df, benchmark_df, window, benchmark_bytes, summarize_matches
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Remove contaminated spans from documents using `cut_documents`, keeping all columns."""
    return _search_documents(
        corpus.ensure_parallelism(docs_df),
        benchmark_df,
        window,
        benchmark_bytes,
        spans.cut_documents,
    )


def _search_documents(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int,
    partition_bytes: int,
    postprocess: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find benchmark matches and pass them to `postprocess`, with documents in the `doc` struct."""

    def run_search(load_partitions: Callable[[], Iterable[dict]]) -> DataFrame:
        def search(texts: pa.Array) -> pa.Array:
            shards = [_Shard(block) for _, block in Block.of(texts).split(SHARD_BYTES)]
            for phrases in load_partitions():
                for shard in shards:
                    shard.search(**phrases)
            return pa.concat_arrays([shard.found() for shard in shards])

        matches = F.arrow_udf(search, _MATCHES_TYPE)("text").alias("found")
        return postprocess(
            docs_df.select(F.struct("*").alias("doc"), matches).select("doc", "found.*")
        )

    items_df = (
        benchmark_df.select(F.col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    num_partitions = (
        items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // partition_bytes + 1
    if num_partitions == 1:
        broadcast_phrases = docs_df.sparkSession.sparkContext.broadcast(
            _extract_phrases(items_df.toArrow(), window)
        )
        return run_search(lambda: [broadcast_phrases.value])

    def serialize_phrases(partition: pa.Table) -> pa.Table:
        return pa.table(
            {"phrases": [pickle.dumps(_extract_phrases(partition, window))]}
        )

    def read_partitions() -> Iterator[dict]:
        for file in files:
            yield from map(pickle.loads, pq.read_table(file)["phrases"].to_pylist())

    partition_id = F.pmod(F.xxhash64("item_id", "text"), num_partitions).cast("int")
    grouped_items = (
        items_df.withColumn("part", partition_id)
        .repartitionById(num_partitions, "part")
        .groupBy("part")
    )
    with corpus.scratch(docs_df.sparkSession) as materialize_temp:
        files = materialize_temp(
            grouped_items.applyInArrow(serialize_phrases, "phrases BINARY")
        ).inputFiles()
        return corpus.materialize(run_search(read_partitions))


def _extract_phrases(items: pa.Table, window: int) -> dict:
    """Return distinct benchmark phrases as word ranges, with a phrase-to-item inverted index."""
    words = Block.of(items["text"].combine_chunks()).words(alphanumeric)
    item_idx, starts, hashes = words.shingles(window, short=True)
    first_idx, phrase_ids = factorize(hashes)
    vocabulary, word_ids = np.unique(words.hashes, return_inverse=True)
    return {
        "vocabulary": vocabulary,
        "spelling": word_ids,
        "starts": starts[first_idx],
        "lengths": np.minimum(np.diff(words.bounds), window)[item_idx[first_idx]],
        "holders": item_idx[stable_argsort(phrase_ids)],
        "holder_bounds": lengths_to_bounds(np.bincount(phrase_ids)),
        "item_ids": items["item_id"].combine_chunks().cast(pa.string()),
    }


class _Shard:
    """A word-level FM-index over a block of documents, with the matches accumulated so far."""

    def __init__(self, block: Block):
        self.block = block
        self.words = block.words(alphanumeric)
        first_idx, word_ids = factorize(self.words.hashes)
        # Symbol 0 terminates the shard, 1 terminates a document, and the rest are distinct words.
        self.index = FmIndex(
            np.append(np.insert(word_ids + 2, self.words.bounds[1:], 1), 0)
        )
        self.distinct = self.words.hashes[first_idx]
        self.hits = []
        self.item_docs = []
        self.items = []

    def search(
        self, *, vocabulary, spelling, starts, lengths, holders, holder_bounds, item_ids
    ) -> None:
        """Search the index for the phrases from `_extract_phrases` and record the matches."""
        symbols = np.zeros(len(vocabulary) + 1, np.int64)
        symbols[find(vocabulary, self.distinct)] = np.arange(len(self.distinct)) + 2
        symbols = symbols[spelling]
        missing_cumsum = lengths_to_bounds(symbols == 0)
        phrase_ids = np.flatnonzero(
            missing_cumsum[starts + lengths] == missing_cumsum[starts]
        )
        first_rows, counts = self.index.search(
            symbols, starts[phrase_ids], lengths[phrase_ids]
        )
        positions = self.index.locate(ranges(first_rows, counts))
        phrase_ids = np.repeat(phrase_ids, counts)

        doc_bounds = self.words.bounds + np.arange(len(self.block) + 1)
        doc_idx = np.searchsorted(doc_bounds, positions, "right") - 1
        self.hits.append(
            np.stack(
                [
                    doc_idx,
                    positions - doc_idx,
                    positions - doc_idx + lengths[phrase_ids],
                ]
            )
        )

        matched_docs, matched_phrases = np.divmod(
            np.unique(doc_idx * len(starts) + phrase_ids), max(len(starts), 1)
        )
        item_counts = (
            holder_bounds[matched_phrases + 1] - holder_bounds[matched_phrases]
        )
        self.item_docs.append(np.repeat(matched_docs, item_counts))
        self.items.append(
            item_ids.take(holders[ranges(holder_bounds[matched_phrases], item_counts)])
        )

    def found(self) -> pa.StructArray:
        """Return each document's matched items and merged word and byte spans from all searches."""
        words, num_docs, (doc_idx, starts, ends) = (
            self.words,
            len(self.block),
            np.hstack(self.hits),
        )
        doc_offsets = self.block.bounds[doc_idx]
        order = stable_argsort(item_docs := np.hstack(self.item_docs))

        def merge_doc_spans(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
            span_docs, starts, ends = merge_spans(doc_idx, starts, ends)
            return lists(span_docs, num_docs, make_struct_array(start=starts, end=ends))

        return make_struct_array(
            n_words=np.diff(words.bounds),
            items=lists(
                item_docs[order], num_docs, pa.concat_arrays(self.items).take(order)
            ),
            words=merge_doc_spans(
                starts - words.bounds[doc_idx], ends - words.bounds[doc_idx]
            ),
            spans=merge_doc_spans(
                words.starts[starts] - doc_offsets, words.ends[ends - 1] - doc_offsets
            ),
        )
