"""Span-level language identification.

Each word's script determines its candidate languages, which are scored with Naive Bayes over the
word and its character trigrams. Viterbi decoding then finds the best label sequence, applying a
penalty to each language switch.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm import buckets, corpus
from feedmill.llm.buckets import Batches
from feedmill.llm.texts import BLOCK_BYTES, Block, blocks, lists, make_struct_array
from feedmill.llm.vectors import (
    lengths_to_bounds,
    bounds_to_segment_ids,
    ranges,
    runs,
    sum_by_key,
)

UNDETERMINED = "und"

# Unicode ranges of the major scripts. All other letters share one catch-all script.
SCRIPTS = {
    "Latin": [(0x41, 0x2AF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_SCRIPT_SLOTS = len(SCRIPTS) + 2

# A language is considered to use a script that accounts for more than this share of its letters.
_SCRIPT_SHARE = 0.01

# Each language's count vector holds its hashed features, followed by a letter count per script.
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_NUM_CELLS = _NUM_FEATURES + _SCRIPT_SLOTS

# Model size limit. Only the features observed for each language are stored, at 8 bytes each.
MAX_MODEL_FEATURES = 1 << 24

# Number of languages for which each task caches dense weight vectors.
_DENSE_LANGUAGES = 64

# Cap on one word's evidence against a language, so a name or loanword cannot flip the label.
_WORD_EVIDENCE = 6.0

# Number of preceding words used to estimate the initial scores for a chunk of a long text.
_WARMUP_WORDS = 64

_PREDICTION_TYPE = """STRUCT<lang_pred: STRING, score: DOUBLE,
    spans: ARRAY<STRUCT<start: BIGINT, end: BIGINT, lang: STRING>>>"""


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table: `script_id << 24 | lowercase` for letters, otherwise 0."""
    code_points = np.arange(0x32400, dtype="<u4")
    scripts = np.full(len(code_points), _SCRIPT_SLOTS - 1, np.uint32)
    for script_id, script_ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in script_ranges:
            scripts[first : last + 1] = script_id
    lower = code_points.copy()
    upper = np.flatnonzero(np.strings.isupper(code_points.view("<U1")))
    lower[upper] = [ord(chr(code_point).lower()[0]) for code_point in upper]
    return np.where(
        np.strings.isalpha(code_points.view("<U1")), scripts << 24 | lower, 0
    )


class _WordFeatures:
    """The words of a block (runs of letters in the same script) and their hashed features."""

    def __init__(self, block: Block, letter_table: np.ndarray):
        # Separate texts with a zero byte so that words and trigrams never cross a text boundary.
        data = np.insert(block.padded(), block.bounds[:-1], 0)
        offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = data[offsets].astype(np.int32)
        multibyte = np.flatnonzero(code_points > 127)
        lead, *continuation = (
            data[offsets[multibyte] + n].astype(np.int32) for n in range(4)
        )
        unused_bytes = 2 - (lead >= 0xE0) - (lead >= 0xF0)
        high_bits = (
            (lead & 0x1F >> 2 - unused_bytes) << 18
            | (continuation[0] & 63) << 12
            | (continuation[1] & 63) << 6
        )
        code_points[multibyte] = (high_bits | continuation[2] & 63) >> 6 * unused_bytes

        letters = letter_table.take(code_points, mode="clip")
        run_starts, lengths = runs(letters >> 24)
        is_word = letters[run_starts] != 0
        run_starts = run_starts[is_word]
        self.lengths = lengths[is_word]
        self.scripts = (letters[run_starts] >> 24).astype(np.int64)
        text_starts = block.bounds + np.arange(1, len(block) + 2)
        self.bounds = np.searchsorted(offsets[run_starts], text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(self.bounds))
        self.starts, self.ends = (
            offsets[run_starts] - base_offsets,
            offsets[run_starts + self.lengths] - base_offsets,
        )

        trigrams = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1]
        trigrams = (trigrams ^ trigrams >> 15) * np.uint32(0x85EBCA6B) + letters[2:]
        trigrams = ((trigrams ^ trigrams >> 13) * np.uint32(0xC2B2AE35)).compress(
            letters[1:-1] != 0
        )
        self.letter_starts = lengths_to_bounds(self.lengths)[:-1]
        word_hashes = np.add.reduceat(
            trigrams, self.letter_starts, dtype=np.uint32
        ) * np.uint32(0x9E3779B1)
        self.grams = trigrams >> 32 - _FEATURE_BITS
        self.words = word_hashes >> 32 - _FEATURE_BITS


@dataclass(frozen=True)
class LanguageModel:
    """Feature log probabilities and scripts for each language, most frequent language first.

    Storage is sparse: the observed `features` of language i and their `weights` span `bounds[i]` to
    `bounds[i + 1]`, and all its other features have weight `unseen[i]`. `shift` is the number of
    low bits ignored in each feature hash.
    """

    languages: list[str]
    writes: np.ndarray
    bounds: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    unseen: np.ndarray
    shift: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Train on all rows where both `text` and `lang` are non-null.

        Any number of languages is supported. If their observed features exceed `MAX_MODEL_FEATURES`
        in total, which requires over 128 large languages, the hash space is reduced and no language
        is dropped.
        """
        labelled = (
            corpus.ensure_parallelism(docs)
            .select(F.col("lang").cast("string"), "text")
            .dropna()
        )
        lang_counts = (
            docs.groupBy(F.col("lang").cast("string").alias("lang"))
            .count()
            .dropna()
            .toArrow()
        )
        languages = lang_counts.sort_by(
            [("count", "descending"), ("lang", "ascending")]
        )["lang"]
        letter_table = _build_letter_table()

        def count_features(batches: Batches) -> Batches:
            # Use a dense accumulator for the most frequent languages and sparse counts for the rest.
            dense_counts = np.zeros(
                min(len(languages), _DENSE_LANGUAGES) * _NUM_CELLS, np.int64
            )

            def iter_sparse_counts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for batch, block in blocks(batches):
                    features = _WordFeatures(block, letter_table)
                    lang_offsets = pc.index_in(batch["lang"], languages)
                    lang_offsets = np.repeat(
                        lang_offsets.to_numpy().astype(np.int64) * _NUM_CELLS,
                        np.diff(features.bounds),
                    )
                    for cells, increments in (
                        (np.repeat(lang_offsets, features.lengths) + features.grams, 1),
                        (lang_offsets + features.words, 1),
                        (
                            lang_offsets + _NUM_FEATURES + features.scripts,
                            features.lengths,
                        ),
                    ):
                        if lang_offsets.max(initial=0) < len(dense_counts):
                            np.add.at(dense_counts, cells, increments)
                        else:
                            yield sum_by_key(
                                cells, np.broadcast_to(increments, cells.shape)
                            )
                yield np.flatnonzero(dense_counts), dense_counts[dense_counts > 0]

            for cells, counts in (
                sum_by_key(*chunk)
                for chunk in buckets.coalesce_chunks(iter_sparse_counts())
            ):
                yield buckets.pack(
                    cells >> 10,
                    buckets.build_records(buckets.COUNT_DTYPE, cells, counts),
                )

        counts_df = buckets.aggregate_packed_counts(
            labelled.mapInArrow(count_features, buckets.PACKED_SCHEMA)
        )
        shift = 0
        if (
            len(languages) * _NUM_FEATURES > MAX_MODEL_FEATURES
            and counts_df.count() > MAX_MODEL_FEATURES
        ):
            shift = min(
                (
                    (len(languages) * _NUM_FEATURES - 1) // MAX_MODEL_FEATURES
                ).bit_length(),
                _FEATURE_BITS,
            )
            feature_id = F.col("key") % _NUM_CELLS
            key = F.col("key") - F.when(
                feature_id < _NUM_FEATURES, feature_id % (1 << shift)
            ).otherwise(0)
            counts_df = counts_df.groupBy(key.alias("key")).agg(
                F.sum("count").alias("count")
            )
        cells = counts_df.toArrow().sort_by("key")
        return cls._of(
            languages.to_pylist(),
            cells["key"].to_numpy(),
            cells["count"].to_numpy(),
            shift,
        )

    @classmethod
    def _of(
        cls, languages: list[str], cells: np.ndarray, counts: np.ndarray, shift: int
    ) -> "LanguageModel":
        lang_ids, features = np.divmod(cells, _NUM_CELLS)
        letter_counts = np.zeros((len(languages), _SCRIPT_SLOTS))
        is_script = features >= _NUM_FEATURES
        letter_counts[lang_ids[is_script], features[is_script] - _NUM_FEATURES] = (
            counts[is_script]
        )
        uses_script = letter_counts > _SCRIPT_SHARE * letter_counts.sum(
            axis=1, keepdims=True
        )

        lang_ids = lang_ids[~is_script]
        features = features[~is_script]
        counts = counts[~is_script]
        n_features = _NUM_FEATURES >> shift
        totals = np.bincount(lang_ids, counts, len(languages)) + 0.1 * n_features

        def log_prob(count: np.ndarray | int, total: np.ndarray) -> np.ndarray:
            # A shared probability floor keeps unseen features from favouring low-resource languages.
            return np.log(0.99 * (count + 0.1) / total + 0.01 / n_features).astype(
                np.float32
            )

        bounds = np.searchsorted(lang_ids, np.arange(len(languages) + 1))
        feature_ids = features.astype(np.int32)
        return cls(
            languages,
            uses_script,
            bounds,
            feature_ids,
            log_prob(counts, totals[lang_ids]),
            log_prob(0, totals),
            shift,
        )

    def _all_weights(self) -> Iterator[np.ndarray]:
        """Iterate over each language's dense weight vector."""
        return chain(
            self._dense,
            map(self._laid_out, range(len(self._dense), len(self.languages))),
        )

    @cached_property
    def _dense(self) -> list[np.ndarray]:
        return [*map(self._laid_out, range(min(len(self.languages), _DENSE_LANGUAGES)))]

    def _laid_out(self, lang_id: int) -> np.ndarray:
        lang_slice = slice(*self.bounds[lang_id : lang_id + 2])
        weights = np.full(_NUM_FEATURES, self.unseen[lang_id])
        bucket_view = weights.reshape(-1, 1 << self.shift)
        bucket_view[self.features[lang_slice] >> self.shift] = self.weights[
            lang_slice, None
        ]
        return weights

    def word_scores(self, words: _WordFeatures, penalty: float) -> np.ndarray:
        """Return each language's log score for each word, relative to the word's best language."""
        scores = np.empty((len(self.languages), len(words.lengths)), np.float32)
        candidates = self.writes.take(words.scripts, axis=1)
        for lang_scores, weights, is_candidate in zip(
            scores, self._all_weights(), candidates
        ):
            lang_scores[:] = -1e30
            if is_candidate.any():
                # Divide by 3 because each letter appears in three trigrams.
                trigram_scores = (
                    np.add.reduceat(weights.take(words.grams), words.letter_starts) / 3
                )
                np.copyto(
                    lang_scores,
                    trigram_scores + weights.take(words.words),
                    where=is_candidate,
                )
        scores = np.maximum(scores - scores.max(axis=0), -_WORD_EVIDENCE)
        # Make a word in the wrong script cost more than switching language and back.
        scores[candidates < candidates.any(axis=0)] = -2 * penalty - 1
        return scores

    def familiarity(self, words: _WordFeatures) -> np.ndarray:
        """Return each text's trigram log odds of the trained languages versus an unknown language.

        The unknown language is modelled as a uniform trigram distribution. Each word uses its
        best-scoring language, and words in a script that no trained language uses are ignored.
        """
        best_scores = np.full(len(words.lengths), -np.inf, np.float32)
        for weights in self._all_weights():
            np.maximum(
                best_scores,
                np.add.reduceat(weights.take(words.grams), words.letter_starts),
                best_scores,
            )
        log_odds = best_scores + words.lengths * np.log(_NUM_FEATURES >> self.shift)
        log_odds *= self.writes.any(axis=0)[words.scripts]
        return np.bincount(
            bounds_to_segment_ids(words.bounds), log_odds, len(words.bounds) - 1
        )


def _advance_lanes(
    scores: np.ndarray, counts: np.ndarray, initial_deficits: np.ndarray, penalty: float
) -> np.ndarray:
    """Run the Viterbi forward pass over lanes of `counts` words, starting from `initial_deficits`.

    Lanes are sorted longest first and advance in lockstep, one word per step. See
    `_compute_score_deficits` for the meaning of the result.
    """
    by_length = np.argsort(-counts, kind="stable")
    active_counts = np.searchsorted(
        -counts[by_length], -np.arange(counts.max(initial=0))
    )
    step_offsets = lengths_to_bounds(active_counts)
    positions = step_offsets[ranges(np.zeros_like(counts), counts)] + np.repeat(
        np.argsort(by_length), counts
    )
    deficits = np.empty_like(scores)
    previous = initial_deficits[by_length]
    deficits[positions] = scores
    for start, count in zip(step_offsets.tolist(), active_counts.tolist()):
        current = deficits[start : start + count]
        current += np.maximum(previous[:count], -penalty)
        current -= np.maximum.reduce(current, axis=1, keepdims=True)
        previous = current
    return deficits.take(positions, axis=0)


def _compute_score_deficits(
    scores: np.ndarray, bounds: np.ndarray, penalty: float, lane: int
) -> np.ndarray:
    """Return the best path score ending at each word and label, relative to that word's maximum.

    Texts are split into chunks (lanes) that are processed together, so a long text does not need
    one iteration per word. Deficits carried forward are capped at the penalty, so a short warm-up
    window almost always determines a lane's initial state. Each estimate is verified, and the lane
    is recomputed if it was wrong.
    """
    n_lanes = -(-np.diff(bounds) // lane)
    lane_indices = ranges(np.zeros_like(n_lanes), n_lanes)
    lane_starts = np.repeat(bounds[:-1], n_lanes) + lane_indices * lane
    counts = np.diff(lane_starts, append=len(scores))
    later_lanes = np.flatnonzero(lane_indices)

    initial_deficits = np.zeros((len(lane_starts), scores.shape[1]), scores.dtype)
    warmup_lengths = np.full(len(later_lanes), min(lane, _WARMUP_WORDS))
    warmup_scores = scores[
        ranges(lane_starts[later_lanes] - warmup_lengths, warmup_lengths)
    ]
    estimates = _advance_lanes(
        warmup_scores, warmup_lengths, initial_deficits[later_lanes], penalty
    )[warmup_lengths.cumsum() - 1]
    initial_deficits[later_lanes] = np.maximum(estimates, -penalty)

    deficits = _advance_lanes(scores, counts, initial_deficits, penalty)
    for start, count, estimate in zip(
        lane_starts[later_lanes], counts[later_lanes], initial_deficits[later_lanes]
    ):
        actual = np.maximum(deficits[start - 1], -penalty)
        lane_slice = slice(start, start + count)
        if not np.array_equal(actual, estimate):
            deficits[lane_slice] = _advance_lanes(
                scores[lane_slice], np.array([count]), actual[None], penalty
            )
    return deficits


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, penalty: float, lane: int = 512
) -> np.ndarray:
    """Return the labels maximizing the sum of `scores` (word by label) minus `penalty` per switch.

    Text i spans words `bounds[i]` to `bounds[i + 1]`. The computation is vectorized across chunks
    of `lane` words, which does not affect the result.
    """
    deficits = _compute_score_deficits(scores, bounds, penalty, lane)

    # Backtrack, keeping each label until reaching a word where its deficit exceeds the penalty.
    starts, labels = [], []
    switch_points = [
        np.append(-1, np.flatnonzero(label_deficits < -penalty))
        for label_deficits in deficits.T
    ]
    for text_start, end in zip(bounds[-2::-1].tolist(), bounds[:0:-1].tolist()):
        while end > text_start:
            label = deficits[end - 1].argmax()
            end = max(
                text_start,
                switch_points[label][switch_points[label].searchsorted(end - 1) - 1]
                + 1,
            )
            starts.append(end)
            labels.append(label)
    lengths = np.diff(np.array(starts[::-1], np.int64), append=len(scores))
    return np.repeat(np.array(labels[::-1], np.int64), lengths)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 20.0
) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, `score` and language `spans` (as byte offsets).

    `lang_pred` is the language with the most letters, with ties broken by training frequency.
    `score` is its share of the letters times its posterior probability on those letters. Letters in
    a script that no trained language uses count towards none. A text that is null or has no letters
    gets "und" and a score of 0, as does every text if the model is empty. Each row is classified
    independently, using only `text`.

    Empty input returns no rows. Texts are never truncated, and need about 13 bytes of memory per
    word per language.
    """
    prediction = _prediction_column(docs, model, penalty).alias("verdict")
    return (
        corpus.ensure_parallelism(docs)
        .select("doc_id", prediction)
        .select("doc_id", "verdict.*")
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3, penalty: float = 20.0
) -> DataFrame:
    """Keep the documents that `identify_languages` assigns a language with at least `min_score`.

    Rows are returned unchanged. The score only compares trained languages, so a text's trigrams
    must also be more likely under those than under an unknown language. A language closely related
    to a trained one may still pass.
    """
    score = _prediction_column(docs, model, penalty, strict=True)["score"]
    return corpus.ensure_parallelism(docs).filter(
        score >= max(min_score, np.finfo(float).tiny.item())
    )


def _prediction_column(
    docs: DataFrame, model: LanguageModel, penalty: float, strict: bool = False
) -> Column:
    if not model.languages:
        model = LanguageModel._of([UNDETERMINED], *np.zeros((2, 0), np.int64), shift=0)
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (asdict(model), _build_letter_table())
    )

    def predict(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields, letter_table = model_bc.value
        local_model = LanguageModel(**fields)
        for texts in text_batches:
            chunks = Block.of(texts).split(
                (16 << 20) // max(len(local_model.languages), 4)
            )
            yield pa.concat_arrays(
                [
                    _predict_batch(chunk, local_model, letter_table, penalty, strict)
                    for _, chunk in chunks
                ]
            )

    return F.arrow_udf(predict, _PREDICTION_TYPE)(F.col("text"))


def _predict_batch(
    texts: Block,
    model: LanguageModel,
    letter_table: np.ndarray,
    penalty: float,
    strict: bool,
) -> pa.Array:
    def score_blocks() -> Iterator[tuple[np.ndarray, ...]]:
        for _, block in texts.split(BLOCK_BYTES):
            words = _WordFeatures(block, letter_table)
            scores = model.word_scores(words, penalty).T
            word_counts = np.diff(words.bounds)
            is_known_lang = (
                model.familiarity(words) > 0 if strict else np.ones(len(block), bool)
            )
            yield is_known_lang, scores, word_counts, words.starts, words.ends, words.lengths, words.scripts

    is_known_lang, scores, word_counts, starts, ends, lengths, scripts = map(
        np.concatenate, zip(*score_blocks())
    )
    scores, bounds, n_langs = (
        np.ascontiguousarray(scores),
        lengths_to_bounds(word_counts),
        len(model.languages),
    )
    labels = viterbi(scores, bounds, penalty)
    text_ids = bounds_to_segment_ids(bounds)

    supported_lengths = lengths * model.writes.any(axis=0)[scripts]
    letter_counts = np.bincount(
        text_ids * n_langs + labels, supported_lengths, len(texts) * n_langs
    ).reshape(-1, n_langs)
    dominant_lang = letter_counts.argmax(axis=1)
    letter_share = letter_counts.max(axis=1) / np.maximum(
        np.bincount(text_ids, lengths, len(texts)), 1
    )

    run_starts, run_lengths = runs(text_ids, labels)
    text_ids = text_ids[run_starts]
    labels = labels[run_starts]
    log_scores = np.zeros((len(texts), n_langs))
    is_dominant = labels == dominant_lang[text_ids]
    np.add.at(
        log_scores,
        text_ids[is_dominant],
        np.add.reduceat(scores, run_starts, dtype=float)[is_dominant],
    )
    odds = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    posterior = odds[np.arange(len(texts)), dominant_lang] / odds.sum(axis=1)

    languages = pa.array([*model.languages, UNDETERMINED])
    spans = make_struct_array(
        start=starts[run_starts],
        end=ends[run_starts + run_lengths - 1],
        lang=languages.take(labels),
    )
    return make_struct_array(
        lang_pred=languages.take(np.where(word_counts > 0, dominant_lang, n_langs)),
        score=is_known_lang * letter_share * posterior,
        spans=lists(text_ids, len(texts), spans),
    )
