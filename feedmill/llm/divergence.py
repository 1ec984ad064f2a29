"""Score document quality by comparing its histograms with per-language reference distributions.

All-caps text, symbol-heavy text and tables have unusual character distributions. Keyword lists and
menus have separators where prose has common words. Both result in a large Jensen-Shannon distance
from the reference.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.llm import buckets, corpus
from feedmill.llm.buckets import Batches
from feedmill.llm.texts import (
    Block,
    BlockWords,
    alphanumeric,
    blocks,
    hash_byte_ranges,
    make_struct_array,
)
from feedmill.llm.vectors import (
    find,
    find_first_occurrences,
    bounds_to_segment_ids,
    stable_argsort,
    segment_sums,
)
from feedmill.session import get_input_size_bytes

SYMBOLS = "#*$%&|<>"

# ASCII character classes. Four more classes cover control characters and 2-, 3- and 4-byte UTF-8.
CHARACTER_CLASSES = (
    SYMBOLS,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    "!?",
    "'\"()-:;",
    "+/=@[\\]^_`{}~",
)
_NUM_CLASSES = len(CHARACTER_CLASSES) + 4

_METRICS_TYPE = """STRUCT<n_words: BIGINT, word_chars: BIGINT, n_symbols: BIGINT, n_dup_lines: BIGINT,
    n_repeat_words: BIGINT, n_characters: BIGINT, n_terms: BIGINT, n_marks: BIGINT,
    reference_lang: STRING, character_distance: DOUBLE, word_distance: DOUBLE>"""


def _build_byte_classes() -> np.ndarray:
    """Map each UTF-8 leading byte to its character class; continuation bytes get an extra class."""
    table = np.full(256, _NUM_CLASSES - 4, np.int64)
    for class_id, chars in enumerate(CHARACTER_CLASSES):
        table[list(chars.encode())] = class_id
    table[0x80:], table[0xC0:], table[0xE0:], table[0xF0:] = _NUM_CLASSES - np.array(
        [0, 3, 2, 1]
    )
    return table


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. Distance checks are skipped below their minimum length."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_characters: int = 200
    max_character_distance: float = 0.33
    min_terms: int = 50
    max_word_distance: float = 0.36


@dataclass(frozen=True)
class ReferenceDistribution:
    """Relative frequencies of a language's character classes and most common `words`.

    `word_shares` ends with two extra bins: all other words, and standalone punctuation tokens.
    Words are stored as hashes with the lowest `spare_bits` cleared, because those bits hold the
    language ID during counting.
    """

    lang: str | None
    characters: np.ndarray
    words: np.ndarray
    word_shares: np.ndarray
    spare_bits: int


def build_references(
    docs: DataFrame, common_words: int = 24
) -> list[ReferenceDistribution]:
    """Build a reference per `lang` from exact counts, for any number of languages, including null."""
    lang = F.col("lang").cast("string")
    languages = (
        docs.select(lang).distinct().toArrow()["lang"].sort(null_placement="at_start")
    )
    # Each key packs the language ID into its low bits and a class ID or word hash into the rest.
    lang_bits = max(8, len(languages).bit_length())

    def count_partition(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # One column per character class, then the total word and punctuation token counts.
        totals = np.zeros((len(languages), _NUM_CLASSES + 2), np.int64)

        def iter_term_keys() -> Iterator[np.ndarray]:
            for batch, block in blocks(batches):
                words = block.words(alphanumeric)
                lang_ids = pc.index_in(batch["lang"], languages).to_numpy()
                term_counts = np.diff(words.bounds)
                punct_counts = _count_punctuation_tokens(block.words(), words)
                np.add.at(
                    totals,
                    lang_ids,
                    np.column_stack(
                        [_character_counts(block), term_counts, punct_counts]
                    ),
                )
                yield _term_keys(words, lang_bits) | np.repeat(lang_ids, term_counts)

        yield from buckets.partial_counts(iter_term_keys())
        lang_ids, class_ids = np.nonzero(totals)
        yield class_ids << lang_bits | lang_ids, totals[lang_ids, class_ids]

    texts_df = corpus.ensure_parallelism(docs).select(lang, "text")
    counts_df = buckets.count_keys(
        texts_df, count_partition, get_input_size_bytes(docs) / 16
    )
    # Word keys are negative. Spark takes the top-k keys in each task before the global ranking.
    window = Window.partitionBy(
        F.col("key").bitwiseAND((1 << lang_bits) - 1), F.col("key") < 0
    )
    rank = F.row_number().over(window.orderBy(F.desc("count"), "key"))
    top_df = counts_df.withColumn("place", rank).filter(
        F.col("place") <= max(common_words, _NUM_CLASSES + 2)
    )
    table = top_df.toArrow().sort_by("key")
    rows = np.column_stack(
        [table[name].to_numpy() for name in ("key", "count", "place")]
    )
    rows = rows[stable_argsort(lang_ids := rows[:, 0] % (1 << lang_bits))]

    references = []
    for language, lang_rows in zip(
        languages.to_pylist(), np.split(rows, np.cumsum(np.bincount(lang_ids)))
    ):
        key, count, rank = lang_rows.T
        is_total = key >= 0
        is_word = (key < 0) & (rank <= common_words)
        *char_counts, num_terms, num_punct = np.bincount(
            key[is_total] >> lang_bits, count[is_total], _NUM_CLASSES + 2
        )
        if num_terms:
            word_freqs = _normalize_counts(
                np.append(count[is_word], [num_terms - count[is_word].sum(), num_punct])
            )
            word_hashes = key[is_word] >> lang_bits << lang_bits
            references.append(
                ReferenceDistribution(
                    language,
                    _normalize_counts(np.array(char_counts)),
                    word_hashes,
                    word_freqs,
                    lang_bits,
                )
            )
    return references


def jensen_shannon(distributions: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) from each row of `distributions` to `reference`."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    divergence = (
        entropy((distributions + reference) / 2)
        - (entropy(distributions) + entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def evaluate_quality(
    docs: DataFrame,
    references: list[ReferenceDistribution],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return `doc_id`, counts, distances and the `base_failed` and `kept` flags for each document.

    `n_words`, `word_chars`, `n_dup_lines` and `n_repeat_words` (words in repeated trigrams)
    tokenize on ASCII whitespace. `base_failed` flags documents with too few words or too many
    repeated words. The word histogram covers `n_terms` lowercased words without punctuation and
    `n_marks` standalone punctuation tokens; their sum is the sample size checked by `min_terms`.

    Each document is compared with its nearest reference, `reference_lang`, so a null or incorrect
    language label is not penalized. The word distance threshold is relaxed to allow for sampling
    noise in short texts. Null or empty texts get zero counts and null distances, and are rejected.
    With no references, all distances are null and only the count checks apply. Rows are evaluated
    independently and other columns are ignored.

    Ties go to the first reference; `build_references` sorts them by language name. Empty input
    returns no rows. Each text is processed in full by a single task, regardless of its length.
    """
    if len({reference.spare_bits for reference in references}) > 1:
        raise ValueError(
            "These references were counted apart and hash their words differently."
        )

    def compute_batch_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _compute_metrics(block, references)
                    for _, block in Block.of(texts).split()
                ]
            )

    metrics_col = F.arrow_udf(compute_batch_metrics, _METRICS_TYPE)("text").alias(
        "measures"
    )
    metrics_df = (
        corpus.ensure_parallelism(docs)
        .select("doc_id", metrics_col)
        .select("doc_id", "measures.*")
    )
    base_failed = (metrics_df.n_words < thresholds.min_words) | (
        100 * metrics_df.n_repeat_words
        > thresholds.max_repeat_percent * metrics_df.n_words
    )
    is_char_outlier = (metrics_df.n_characters >= thresholds.min_characters) & (
        metrics_df.character_distance > thresholds.max_character_distance
    )
    # The expected divergence of a sample of size n over k + 1 bins is k / (8 n ln 2).
    num_bins = max((len(reference.words) for reference in references), default=0)
    sample_size = metrics_df.n_terms + metrics_df.n_marks
    sampling_bias = F.try_divide(F.lit(num_bins / 8), sample_size * F.ln(F.lit(2)))
    is_word_outlier = (sample_size >= thresholds.min_terms) & (
        metrics_df.word_distance**2 - sampling_bias > thresholds.max_word_distance**2
    )
    passes_checks = ~base_failed & ~(is_char_outlier | is_word_outlier).eqNullSafe(True)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_checks})


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _histograms(bin_ids: np.ndarray, bounds: np.ndarray, num_bins: int) -> np.ndarray:
    flat_idx = np.repeat(np.arange(len(bounds) - 1) * num_bins, np.diff(bounds))
    flat_idx += bin_ids
    return np.bincount(flat_idx, minlength=(len(bounds) - 1) * num_bins).reshape(
        -1, num_bins
    )


def _character_counts(block: Block) -> np.ndarray:
    return _histograms(_BYTE_CLASSES.take(block.data), block.bounds, _NUM_CLASSES + 1)[
        :, :-1
    ]


def _term_keys(words: BlockWords, spare_bits: int) -> np.ndarray:
    return words.hashes.view(np.int64) & -(1 << spare_bits) | -(1 << 63)


def _count_punctuation_tokens(words: BlockWords, terms: BlockWords) -> np.ndarray:
    """Count the whitespace-delimited tokens in each text that contain no letters or digits."""
    terms_per_word = np.diff(
        np.searchsorted(terms.starts, words.starts), append=len(terms.starts)
    )
    return segment_sums(terms_per_word == 0, words.bounds)


def _count_duplicate_lines(block: Block, words: BlockWords) -> np.ndarray:
    line_bounds = np.union1d(np.flatnonzero(block.data == 10) + 1, block.bounds)
    nonblank_lines = np.flatnonzero(np.diff(np.searchsorted(words.starts, line_bounds)))
    starts = line_bounds[nonblank_lines]
    ends = line_bounds[nonblank_lines + 1]
    hashes = hash_byte_ranges(
        block.padded(), starts, ends - (block.data[ends - 1] == 10) - starts
    )
    doc_bounds = np.searchsorted(starts, block.bounds)
    return segment_sums(
        find_first_occurrences([bounds_to_segment_ids(doc_bounds), hashes])
        < np.arange(len(starts)),
        doc_bounds,
    )


def _count_repeated_words(words: BlockWords) -> np.ndarray:
    doc_idx, starts, hashes = words.shingles(3)
    first_idx = find_first_occurrences([doc_idx, hashes])
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[starts[np.bincount(first_idx)[first_idx] > 1, None] + np.arange(3)] = (
        True
    )
    return segment_sums(is_repeated, words.bounds)


def _compute_metrics(block: Block, references: list[ReferenceDistribution]) -> pa.Array:
    words = block.words(lower=False)
    terms = block.words(alphanumeric)
    char_counts = _character_counts(block)
    punct_counts = _count_punctuation_tokens(words, terms)
    keys = _term_keys(terms, references[0].spare_bits if references else 0)

    vocabulary = np.unique(
        np.concatenate([[0], *(reference.words for reference in references)])
    )
    vocab_ids = (
        pc.index_in(keys, pa.array(vocabulary))
        .fill_null(len(vocabulary) - 1)
        .to_numpy()
    )
    distances = np.ones((len(references) + 1, 2, len(block)))
    for reference, ref_distances in zip(references, distances):
        num_bins = len(reference.words) + 1
        word_counts = _histograms(
            (find(reference.words, vocabulary) % num_bins)[vocab_ids],
            terms.bounds,
            num_bins,
        )
        ref_distances[0] = jensen_shannon(
            _normalize_counts(char_counts), reference.characters
        )
        ref_distances[1] = jensen_shannon(
            _normalize_counts(np.column_stack([word_counts, punct_counts])),
            reference.word_shares,
        )
    nearest = np.where(
        np.diff(block.bounds) > 0, distances.sum(axis=1).argmin(axis=0), len(references)
    )
    char_distances, word_distances = distances[nearest, :, np.arange(len(block))].T

    whitespace_counts = char_counts[:, CHARACTER_CLASSES.index(string.whitespace)]
    return make_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=char_counts.sum(axis=1) - whitespace_counts,
        n_symbols=char_counts[:, CHARACTER_CLASSES.index(SYMBOLS)],
        n_dup_lines=_count_duplicate_lines(block, words),
        n_repeat_words=_count_repeated_words(words),
        n_characters=char_counts.sum(axis=1),
        n_terms=np.diff(terms.bounds),
        n_marks=punct_counts,
        reference_lang=pa.array(
            [*(reference.lang for reference in references), None], pa.string()
        ).take(nearest),
        character_distance=pa.array(char_distances, mask=nearest == len(references)),
        word_distance=pa.array(word_distances, mask=nearest == len(references)),
    )
