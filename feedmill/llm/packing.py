"""Pack documents into fixed-length sequences that each match the target source mixture.

Each source is a token queue scheduled by deficit round-robin. In every round a queue is credited
its quantum, which is its share of one sequence. It emits as many whole tokens as its credit allows
and carries the remainder over as its deficit. The resulting stream is split into sequences, so only
the last one needs padding.

After r rounds a queue has emitted floor(r * quantum) tokens, capped at its length. Every task can
therefore compute the deficits at any stream position, and the combined output of all partitions
matches a single scheduler exactly. This costs one step per source and piece, so with many sources
the quanta stay in a DataFrame instead, and Spark sorts all queues' turns into the same stream.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.llm import corpus
from feedmill.llm.buckets import Batches
from feedmill.llm.texts import blocks
from feedmill.llm.tokens import TokenEncoder
from feedmill.llm.vectors import lengths_to_bounds, bounds_to_segment_ids, ranges, runs
from feedmill.operators.skew import join_aggregate

_PIECES_SCHEMA = """doc_id BIGINT, source STRING, start BIGINT, length BIGINT, doc_tokens BIGINT,
    sequence_id BIGINT, offset BIGINT, ids BINARY"""
_TURNS_SCHEMA = """doc_id BIGINT, source STRING, ahead BIGINT, n BIGINT, round BIGINT, start BIGINT,
    length BIGINT, text BINARY"""

# Fixed-point scale for quanta and deficits, in units per token.
UNIT = 1 << 16

# Compute queue offsets in slices of about this many tokens to spread each source across tasks.
_SLICE_TOKENS = 1 << 18
_MAX_SLICES = 1 << 20

# Stream slice totals are aggregated in bands of this many slices (about four billion tokens).
_BAND_SLICES = 1 << 14


@dataclass(frozen=True)
class Schedule:
    """Deficit round-robin over queues of `lengths` tokens, credited `quanta` units per round."""

    lengths: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(cls, lengths: list[int], weights: list[float], window: int) -> "Schedule":
        """Build a schedule that allocates `window` tokens per round in proportion to `weights`."""
        shares = np.array(weights, float) / (sum(weights) or 1)
        return cls(
            np.array(lengths, np.int64),
            np.ceil(shares * window * UNIT).astype(np.int64),
        )

    def given(self, queues: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted after `rounds` rounds."""
        lengths = self.lengths[queues]
        quanta = self.quanta[queues]
        return np.minimum(
            np.minimum(rounds, lengths * UNIT // quanta + 1) * quanta // UNIT, lengths
        )

    def round_of(self, queues: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which each queue emits the token at the given offset."""
        return ((token_offsets + 1) * UNIT - 1) // self.quanta[queues]

    def turns(
        self, queues: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> tuple:
        """Split token ranges of the queues into turns, the tokens emitted in a single round.

        Returns each turn's input range index, its round, and its start and end queue offsets.
        """
        first_rounds = self.round_of(queues, offsets)
        n_turns = np.minimum(
            self.round_of(queues, offsets + counts - 1) - first_rounds + 1, counts
        )
        rows = bounds_to_segment_ids(lengths_to_bounds(n_turns))
        turn_idx = ranges(np.zeros_like(n_turns), n_turns)
        queues, offsets = queues[rows], offsets[rows]
        # A queue whose quantum is less than one token skips some rounds.
        rounds = np.maximum(
            first_rounds[rows] + turn_idx, self.round_of(queues, offsets + turn_idx)
        )
        starts = np.maximum(self.given(queues, rounds), offsets)
        ends = np.minimum(self.given(queues, rounds + 1), offsets + counts[rows])
        return rows, rounds, starts, ends

    def place(
        self, queues: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> tuple:
        """Split token ranges of the queues into pieces that are contiguous in the stream.

        Returns each piece's input range index, offset in that range, length and stream position.
        """
        rows, rounds, starts, ends = self.turns(queues, offsets, counts)
        queues, offsets = queues[rows], offsets[rows]
        positions = starts - self.given(queues, rounds)
        for queue in range(len(self.lengths)):
            positions += self.given(queue, rounds + (queue < queues))
        idx, _ = runs(rows, positions - starts)
        return (
            rows[idx],
            (starts - offsets)[idx],
            np.add.reduceat(ends - starts, idx),
            positions[idx],
        )


def pack(
    docs: DataFrame,
    encoder: TokenEncoder,
    window: int = 2048,
    weights: Mapping[str, float] | None = None,
    max_sources: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces and assign each a `sequence_id` and an `offset` within it.

    A piece also has `doc_id`, `source`, its `start` and `length` among the document's `doc_tokens`,
    and its `ids` as little-endian 32-bit integers. Every token is in exactly one piece.

    A source's target proportion is its share of all tokens times its entry in `weights` (default
    1). Without weights the mixture is constant throughout; otherwise the remaining sources continue
    when one is exhausted. Each source has its own queue, with documents randomly ordered by `seed`.
    With up to `max_sources` sources the schedule is sent to every task. More sources require an
    extra shuffle, but token placement is the same.

    A null or empty text encodes to just the end id, and a null source is treated as "". Every row
    is packed, including duplicates and rows with a null id. Empty input produces no pieces. Columns
    other than `doc_id`, `text` and `source` are ignored. Texts of any length are encoded in full.
    """
    weights = dict(weights or {})
    if window < 1 or any(weight <= 0 for weight in weights.values()):
        raise ValueError("The window and all weights must be positive.")
    encoded = corpus.materialize(_encoded(docs, encoder, seed))

    source_name = F.coalesce("source", F.lit(""))
    sources = corpus.materialize(
        encoded.groupBy(source_name.alias("name")).agg(F.sum("n").alias("n"))
    )
    token_counts = dict(sorted(sources.head(max_sources + 1)))
    if len(token_counts) > max_sources:
        queues = _build_source_queues(sources, weights, window)
        queued = join_aggregate(
            encoded.withColumn("queue", source_name), queues, ["queue"]
        )
        turns = corpus.materialize(
            _split_into_turns(_add_queue_offsets(queued), encoder.dtype)
        )
        return _split_at_sequence_boundaries(
            _add_stream_positions(turns, window),
            _identity_placement,
            window,
            encoder.dtype,
        )

    lengths = list(token_counts.values())
    targets = [n * weights.get(key, 1) for key, n in token_counts.items()]
    schedule = Schedule.of(lengths, targets, window)

    def place_batch(batch: pa.RecordBatch) -> tuple:
        return schedule.place(
            *(batch[column].to_numpy() for column in ("queue", "ahead", "n"))
        )

    queue = (
        F.array_position(F.lit(list(token_counts)).cast("array<string>"), source_name)
        - 1
    )
    queued = encoded.withColumns(
        {"queue": queue, "queue_tokens": F.lit(lengths).cast("array<bigint>")[queue]}
    )
    with_offsets = _add_queue_offsets(queued).select(
        "doc_id", "source", "queue", "ahead", "n", "text"
    )
    return _split_at_sequence_boundaries(
        with_offsets, place_batch, window, encoder.dtype
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to `window` and its piece `offsets`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts["ids"], F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded = F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        parts["offset"].alias("offsets"),
        padded.alias("ids"),
    )


def _encoded(docs: DataFrame, encoder: TokenEncoder, seed: int) -> DataFrame:
    """Tokenize each document into `n` ids, stored as binary `text`, with random sort key `draw`."""

    def encode(batches: Batches) -> Batches:
        for batch, ids, bounds in encoder.encode(batches):
            batch = batch.drop_columns("text").append_column("n", np.diff(bounds))
            yield batch.append_column(
                "text", _to_binary_array(ids.astype(encoder.dtype), bounds)
            )

    sort_key = F.xxhash64(F.lit(seed), corpus.doc_id(), corpus.text_hash()).alias(
        "draw"
    )
    texts = corpus.ensure_parallelism(docs).select(
        F.col("doc_id").cast("bigint"), F.col("source").cast("string"), sort_key, "text"
    )
    return texts.mapInArrow(
        encode, "doc_id BIGINT, source STRING, draw BIGINT, n BIGINT, text BINARY"
    )


def _build_source_queues(
    sources: DataFrame, weights: dict[str, float], window: int
) -> DataFrame:
    """Return one `queue` per source, with `queue_tokens` and a `quantum` as in `Schedule.of`."""
    weights_df = sources.sparkSession.createDataFrame(
        [(name, float(weight)) for name, weight in weights.items()],
        "name STRING, weight DOUBLE",
    )
    df = sources.join(F.broadcast(weights_df), "name", "left")
    target = F.expr("n * nvl(weight, 1)")
    quantum = F.ceil(target / df.agg(F.sum(target)).first()[0] * window * UNIT)
    return df.select("name", "n", quantum).toDF("queue", "queue_tokens", "quantum")


def _add_queue_offsets(queued: DataFrame) -> DataFrame:
    """Add `ahead`, the number of tokens that precede each document in its queue."""
    n_slices = F.expr(f"least(queue_tokens DIV {_SLICE_TOKENS} + 8, {_MAX_SLICES})")
    df = queued.withColumn(
        "slice", F.shiftright(F.shiftright("draw", 32) * n_slices, 32)
    )

    slice_offset = F.sum("n").over(
        Window.partitionBy("queue").orderBy("slice")
    ) - F.col("n")
    totals = df.groupBy("queue", "slice").agg(F.sum("n").alias("n"))
    df = df.join(
        totals.select("queue", "slice", slice_offset.alias("earlier")),
        ["queue", "slice"],
    )
    slice_window = Window.partitionBy("queue", "slice").orderBy(
        "draw", "doc_id", "source"
    )
    running_total = F.sum("n").over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn("ahead", F.col("earlier") + running_total - F.col("n"))


def _split_into_turns(queued: DataFrame, dtype: np.dtype) -> DataFrame:
    """Split each document into one row per `round`, with `length` ids from `start` in `text`."""

    def split_batches(batches: Batches) -> Batches:
        for batch, block in blocks(batches):
            lengths, quanta, offsets, counts = (
                batch[name].to_numpy()
                for name in ("queue_tokens", "quantum", "ahead", "n")
            )
            queues = np.arange(len(block))
            rows, rounds, starts, ends = Schedule(lengths, quanta).turns(
                queues, offsets, counts
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(rows)
                        for name in ("doc_id", "source", "ahead", "n")
                    },
                    "round": rounds,
                    "start": starts - offsets[rows],
                    "length": ends - starts,
                    "text": _to_binary_array(
                        block.data.view(dtype), lengths_to_bounds(ends - starts)
                    ),
                }
            )

    return queued.mapInArrow(split_batches, _TURNS_SCHEMA)


def _add_stream_positions(turns: DataFrame, window: int) -> DataFrame:
    """Add each turn's stream `position`, computed over slices of whole rounds."""
    df = turns.withColumn("slice", F.expr(f"round DIV {_SLICE_TOKENS // window + 1}"))
    df = df.join(_compute_slice_offsets(df), "slice")
    slice_window = Window.partitionBy("slice").orderBy(
        "round", F.coalesce("source", F.lit("")), "ahead"
    )
    running_total = F.sum("length").over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn("position", F.col("earlier") + running_total - F.col("length"))


def _compute_slice_offsets(turns: DataFrame) -> DataFrame:
    """Return the number of tokens that precede each `slice`, as `earlier`.

    The unpartitioned window runs in a single task but reads only one row per band.
    """
    length = F.col("length")
    slices = turns.groupBy("slice").agg(F.sum(length).alias("length"))
    slices = slices.withColumn("band", F.expr(f"slice DIV {_BAND_SLICES}"))
    band_offset = F.sum(length).over(Window.orderBy("band")) - length
    bands = slices.groupBy("band").agg(F.sum(length).alias("length"))
    slices = slices.join(bands.select("band", band_offset.alias("before_band")), "band")
    offset_in_band = (
        F.sum(length).over(Window.partitionBy("band").orderBy("slice")) - length
    )
    return slices.select(
        "slice", (F.col("before_band") + offset_in_band).alias("earlier")
    )


def _identity_placement(turns: pa.RecordBatch) -> tuple:
    columns = (turns[name].to_numpy() for name in ("start", "length", "position"))
    return np.arange(len(turns)), *columns


def _split_at_sequence_boundaries(
    token_ranges: DataFrame, placement_fn: Callable, window: int, dtype: np.dtype
) -> DataFrame:
    """Split token ranges into pieces that do not cross sequence boundaries.

    `placement_fn` takes a batch and returns a tuple in the format of `Schedule.place`.
    """

    def split_batches(batches: Batches) -> Batches:
        for batch, block in blocks(batches, 1 << 20):
            counts = batch["n"].to_numpy()
            rows, starts, lengths, positions = placement_fn(batch)
            n_sequences = (positions + lengths - 1) // window - positions // window + 1
            idx = bounds_to_segment_ids(lengths_to_bounds(n_sequences))
            sequence_ids = ranges(positions // window, n_sequences)
            stream_starts = np.maximum(positions[idx], sequence_ids * window)
            lengths = (
                np.minimum((positions + lengths)[idx], (sequence_ids + 1) * window)
                - stream_starts
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows[idx]),
                    "source": batch["source"].take(rows[idx]),
                    "start": (starts - positions)[idx] + stream_starts,
                    "length": lengths,
                    "doc_tokens": counts[rows[idx]],
                    "sequence_id": sequence_ids,
                    "offset": stream_starts % window,
                    "ids": _to_binary_array(
                        block.data.view(dtype).astype("<u4"), lengths_to_bounds(lengths)
                    ),
                }
            )

    return token_ranges.mapInArrow(split_batches, _PIECES_SCHEMA)


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of `values`, split at `bounds`."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )
