"""Deduplicate long substrings using suffix ranking, removing occurrences after the first.

Most of a corpus has no repeats, so two lossless prefilters reduce the input to the ranking. Exact
duplicates of an earlier text are marked as repeats in full. Equal substrings also have the same
minimizer, so only spans whose minimizer occurs more than once can contain a repeat. These candidate
spans are concatenated in corpus order and their suffixes are ranked by prefix doubling.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm import buckets, corpus, doubling, spans
from feedmill.llm.buckets import Batches
from feedmill.llm.texts import blocks, lists, make_struct_array
from feedmill.llm.vectors import merge_spans, factorize, ranges

_FINGERPRINT_DTYPE = np.dtype(
    [("print", "<u4"), ("owner", "<i8"), ("start", "<u4"), ("windows", "<u2")]
)
_BLOCKS_SCHEMA = """block BIGINT, data BINARY, offsets ARRAY<BIGINT>, sizes ARRAY<BIGINT>,
    ids ARRAY<BIGINT>, keys ARRAY<BIGINT>, starts ARRAY<BIGINT>"""

# Longer spans are split into overlapping chunks so that texts of any length fit into blocks.
_CHUNK_SIZE = 1 << 15
_BLOCKS_PER_PARTITION = 1 << 22


def remove_repeats(
    docs: DataFrame, length: int = 100, initial_depth: int = 32
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each row of `docs`.

    A byte is removed if it lies in a substring of `length` bytes that also starts earlier, either
    in a document with a smaller id or in the same document. Substrings never cross document
    boundaries, may overlap their earlier occurrence, and are matched against the original input.
    `initial_depth` is the depth at which prefix doubling starts; it does not affect the result.

    Null texts are treated as empty and null ids sort last. Rows with the same id and text count as
    one document and get the same result. Different texts with the same id are ordered by hash.
    Columns other than `doc_id` and `text` are ignored. Empty input produces no rows. Each text is
    read in full by a single task, regardless of its length.
    """
    joined = corpus.join_to_documents(
        docs.select("doc_id", "text"), find_repeated_spans(docs, length, initial_depth)
    )
    return joined.select(
        "doc.doc_id",
        F.coalesce(F.octet_length("doc.text"), F.lit(0))
        .cast("bigint")
        .alias("n_bytes"),
        F.coalesce("spans", F.array().cast(spans.SPANS_SCHEMA)).alias("spans"),
        spans.remove_spans(F.col("doc.text"), F.col("spans")).alias("kept"),
    )


def deduplicate_substrings(
    docs: DataFrame, length: int = 100, initial_depth: int = 32
) -> DataFrame:
    """Remove repeated substrings from documents using `cut_documents`, preserving all columns."""
    return spans.cut_documents(
        corpus.join_to_documents(docs, find_repeated_spans(docs, length, initial_depth))
    )


def find_repeated_spans(
    docs: DataFrame, length: int = 100, initial_depth: int = 32
) -> DataFrame:
    """Return the `id`, `key` and maximal repeated `spans` of each document that has repeats."""
    if not 0 < length <= _CHUNK_SIZE or initial_depth < 1:
        raise ValueError(
            f"The length must be from 1 to {_CHUNK_SIZE} and the seed positive."
        )
    with corpus.scratch(docs.sparkSession) as materialize:
        fingerprints = materialize(
            corpus.fingerprint_documents(docs).filter(F.col("n_bytes") >= length)
        )
        unique_texts = materialize(
            fingerprints.groupBy("digest", "key").agg(
                F.min("id").alias("first_id"), F.count("*").alias("n")
            )
        )
        duplicates = fingerprints.join(
            unique_texts.filter("n > 1"), ["digest", "key"]
        ).filter("id > first_id")
        full_doc_spans = duplicates.select(
            "id", "key", F.lit(0).alias("start"), F.col("n_bytes").alias("end")
        )

        total_bytes = fingerprints.agg(F.sum("n_bytes")).first()[0] or 0
        candidates = unique_texts.join(
            _find_candidate_spans(docs, length, total_bytes), "key"
        )
        candidates = candidates.select(F.col("first_id").alias("id"), "key", "spans")
        blocks_df = materialize(
            _laid_out(materialize(_extract_candidate_text(docs, candidates)))
        )
        repeated_starts = doubling.find_repeated_starts(
            blocks_df, length, initial_depth, materialize
        )
        substring_spans = _to_document_spans(repeated_starts, blocks_df, length)

        grouped = substring_spans.unionByName(full_doc_spans.distinct()).groupBy(
            "id", "key"
        )
        doc_spans = grouped.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        return corpus.materialize(
            doc_spans.withColumn("spans", spans.merge_overlapping_spans(F.col("spans")))
        )


def _find_candidate_spans(docs: DataFrame, length: int, total_bytes: int) -> DataFrame:
    """Return `spans` per text `key` that cover each potentially repeated substring exactly once."""
    ngram_size = (length + 1) // 2

    def compute_fingerprints(batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
        for batch, block in blocks(batches):
            minimizers, is_start = doubling.compute_minimizers(
                block.data, ngram_size, length
            )
            is_start[block.bounds[block.bounds < len(is_start)]] = True
            starts = np.flatnonzero(is_start)
            rows = np.searchsorted(block.bounds, starts, "right") - 1
            n_windows = np.minimum(
                np.diff(starts, append=len(is_start)),
                block.bounds[rows + 1] - length + 1 - starts,
            )
            starts, rows, n_windows = (
                column[n_windows > 0] for column in (starts, rows, n_windows)
            )
            keys = batch["key"].to_numpy()[rows]
            yield minimizers[starts], keys, starts - block.bounds[rows], n_windows

    def merge_candidates(batches: Batches) -> Batches:
        for _, records in buckets.unpack(batches, _FINGERPRINT_DTYPE):
            first_idx, text_idx = factorize(records["owner"])
            starts = records["start"].astype(np.int64)
            text_idx, starts, ends = merge_spans(
                text_idx, starts, starts + records["windows"]
            )
            n_chunks = (ends - starts - 1) // _CHUNK_SIZE + 1
            starts = np.repeat(starts, n_chunks) + _CHUNK_SIZE * ranges(
                np.zeros_like(n_chunks), n_chunks
            )
            ends = (
                np.minimum(np.repeat(ends, n_chunks), starts + _CHUNK_SIZE) + length - 1
            )
            span_lists = lists(
                np.repeat(text_idx, n_chunks),
                len(first_idx),
                make_struct_array(start=starts, end=ends),
            )
            yield pa.record_batch(
                {"key": records["owner"][first_idx], "spans": span_lists}
            )

    texts = corpus.ensure_parallelism(docs).select(
        corpus.text_hash().alias("key"), "text"
    )
    shared = buckets.filter_shared_fingerprints(
        texts,
        compute_fingerprints,
        _FINGERPRINT_DTYPE,
        2 * total_bytes / (length - ngram_size + 2),
    )
    return shared.mapInArrow(
        merge_candidates, f"key BIGINT, spans {spans.SPANS_SCHEMA}"
    )


def _extract_candidate_text(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the `id`, `key`, `start` and binary `text` of each candidate span."""
    texts = docs.select(
        corpus.doc_id().alias("id"),
        corpus.text_hash().alias("key"),
        corpus.text_bytes().alias("data"),
    )
    df = texts.join(candidates.hint("shuffle_hash"), ["id", "key"])
    df = df.select("id", "key", "data", F.inline("spans"))
    text = F.substring("data", F.col("start") + 1, F.col("end") - F.col("start"))
    return df.select("id", "key", "start", text.alias("text")).distinct()


def _laid_out(candidates: DataFrame) -> DataFrame:
    """Concatenate candidate spans into blocks, numbered in document and offset order."""

    def build_blocks(batches: Batches) -> Batches:
        first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION
        for idx, (batch, block) in enumerate(
            blocks(batches, 1 << doubling.OFFSET_BITS - 1)
        ):
            yield pa.record_batch(
                {
                    "block": [first_block_id + idx],
                    "data": [np.insert(block.data, block.bounds[1:], 0).tobytes()],
                    "offsets": [block.bounds[:-1] + np.arange(len(block))],
                    "sizes": [np.diff(block.bounds)],
                    **{
                        f"{name}s": [batch[name].to_numpy()]
                        for name in ("id", "key", "start")
                    },
                }
            )

    sort_cols = ("id", "key", "start")
    ordered = candidates.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return ordered.mapInArrow(build_blocks, _BLOCKS_SCHEMA)


def _to_document_spans(
    repeated_starts: DataFrame, blocks_df: DataFrame, length: int
) -> DataFrame:
    """Convert each block's ranges of repeated start offsets into document-relative spans."""

    def convert_offsets(batches: Batches) -> Batches:
        for batch in batches:
            for row in zip(*batch.columns):
                lows, highs, offsets, ids, keys, starts = (
                    cell.values.to_numpy() for cell in row
                )
                idx = np.searchsorted(offsets, lows, "right") - 1
                shift = starts[idx] - offsets[idx]
                columns = [
                    ids[idx],
                    keys[idx],
                    lows + shift,
                    highs + shift + length - 1,
                ]
                yield pa.record_batch(columns, ["id", "key", "start", "end"])

    joined = repeated_starts.join(blocks_df, "block").select(
        "lows", "highs", "offsets", "ids", "keys", "starts"
    )
    return joined.mapInArrow(
        convert_offsets, "id BIGINT, key BIGINT, start BIGINT, end BIGINT"
    )
