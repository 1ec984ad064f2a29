"""Detect licence notices in documents, including slightly reworded ones.

Texts are split into sliding windows with 50% overlap, in a few sizes chosen from the template
lengths. MinHash LSH retrieves candidate templates for each window, and candidates are verified by
exact containment: the fraction of the template's shingles found in the window. Shingles that occur
in no template don't affect containment, so they are dropped before windows are hashed. This raises
the similarity of true matches and leaves nearly all other windows empty.
"""

import bisect
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm import corpus
from feedmill.llm.license_notices import MENTIONS, NOTICES, DISTINGUISHING_PHRASES
from feedmill.llm.texts import Block, BlockWords, alphanumeric
from feedmill.llm.vectors import (
    lengths_to_bounds,
    find,
    mix64,
    iter_batch_slices,
    ranges,
    runs,
    segment_sums,
)

_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "containment": pa.float64(),
    }
)
_MATCHES_TYPE = (
    "ARRAY<STRUCT<license: STRING, start: BIGINT, end: BIGINT, containment: DOUBLE>>"
)

# Limits the size of the template index, which is shipped to every task.
MAX_TEMPLATE_CHARACTERS = 8 << 20

BAND_ROWS = 2

_NO_LICENSE = ""


def bands_needed(similarity: float, miss_rate: float) -> int:
    """Return the fewest LSH bands that miss at most `miss_rate` at this Jaccard similarity."""
    collision_prob = similarity**BAND_ROWS
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


def _band_keys(shingles: np.ndarray, bounds: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute the LSH band keys of each shingle set. All sets must be non-empty."""
    multipliers = mix64(
        np.arange(1, BAND_ROWS * num_bands + 1, dtype=np.uint64)
    ) | np.uint64(1)
    signatures = np.minimum.reduceat(shingles[:, None] * multipliers, bounds[:-1])
    return (
        (signatures * multipliers)
        .reshape(-1, BAND_ROWS, num_bands)
        .sum(axis=1, dtype=np.uint64)
    )


@dataclass(frozen=True)
class _Shelf:
    """LSH index of the templates that fit in a window of `2 * stride` shingles at any offset."""

    stride: int
    licenses: list[str]
    # Per template, the word hashes of each phrase that a match must contain verbatim.
    telling: list[list[bytes]]
    sizes: np.ndarray
    needed: np.ndarray
    vocabulary: np.ndarray
    # Sorted (template, shingle) pairs, encoded as template * len(vocabulary) + shingle.
    members: np.ndarray
    bands: int
    band_keys: np.ndarray
    band_templates: np.ndarray

    @classmethod
    def of(
        cls, stride: int, templates: list[tuple], containment: float, miss_rate: float
    ) -> "_Shelf":
        licenses, required_phrases, shingle_sets = zip(*templates)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        min_overlaps = np.ceil(containment * sizes - 1e-9).astype(np.int64)
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        members = (
            np.repeat(np.arange(len(shingle_sets)), sizes) * len(vocabulary)
            + shingle_ids
        )
        # Worst case: a match at the threshold, in a window filled with other templates' shingles.
        num_bands = bands_needed(
            (min_overlaps / (2 * stride + sizes - min_overlaps)).min(), miss_rate
        )
        keys = np.concatenate(
            [
                _band_keys(shingles, np.array([0, len(shingles)]), num_bands)[0]
                for shingles in shingle_sets
            ]
        )
        order = np.argsort(keys)
        return cls(
            stride,
            list(licenses),
            list(required_phrases),
            sizes,
            min_overlaps,
            vocabulary,
            members,
            num_bands,
            keys[order],
            order // num_bands,
        )

    def matches(
        self, text_ids: np.ndarray, positions: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (text id, template id, first position, last position, containment) per match."""
        shingle_ids = find(self.vocabulary, hashes)
        indices = np.tile(np.flatnonzero(shingle_ids >= 0), 2)
        window_ids = positions[indices] // self.stride + (
            np.arange(len(indices)) >= len(indices) // 2
        )
        order = np.lexsort((shingle_ids[indices], window_ids, text_ids[indices]))
        indices = indices[order]
        window_ids = window_ids[order]
        starts, lengths = runs(text_ids[indices], window_ids)
        starts, lengths = (
            column[lengths >= self.needed.min()] for column in (starts, lengths)
        )

        for batch in iter_batch_slices(
            lengths_to_bounds(lengths), (1 << 19) // self.bands
        ):
            batch_indices = indices[ranges(starts[batch], lengths[batch])]
            bounds = lengths_to_bounds(lengths[batch])
            candidate_windows, template_ids = self._retrieve(
                _band_keys(hashes[batch_indices], bounds, self.bands)
            )
            counts = lengths[batch][candidate_windows]
            batch_indices = batch_indices[ranges(bounds[candidate_windows], counts)]
            bounds = lengths_to_bounds(counts)
            lookup_keys = (
                np.repeat(template_ids, counts) * len(self.vocabulary)
                + shingle_ids[batch_indices]
            )
            in_template = find(self.members, lookup_keys) >= 0
            is_duplicate = np.append(False, lookup_keys[1:] == lookup_keys[:-1])[
                : len(lookup_keys)
            ]
            is_duplicate[bounds[:-1]] = False
            overlaps = segment_sums(in_template & ~is_duplicate, bounds)
            for pair in np.flatnonzero(overlaps >= self.needed[template_ids]):
                segment = slice(bounds[pair], bounds[pair + 1])
                template_id = template_ids[pair]
                hits = batch_indices[segment][in_template[segment]]
                containment = overlaps[pair] / self.sizes[template_id]
                yield text_ids[hits[0]], template_id, positions[hits].min(), positions[
                    hits
                ].max(), containment

    def _retrieve(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (window, template) pairs that collide in at least one band."""
        starts = find(self.band_keys, keys.ravel())
        collisions = np.flatnonzero(starts >= 0)
        counts = (
            np.searchsorted(self.band_keys, keys.ravel()[collisions], "right")
            - starts[collisions]
        )
        template_ids = self.band_templates[ranges(starts[collisions], counts)]
        pairs = (
            np.repeat(collisions // self.bands, counts) * len(self.sizes) + template_ids
        )
        return np.divmod(np.unique(pairs), len(self.sizes))


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    containment: float = 0.8,
    width: int = 2,
    miss_rate: float = 1e-6,
    distinguishing_phrases: Mapping[str, Sequence[str]] = DISTINGUISHING_PHRASES,
) -> DataFrame:
    """Return `doc_id`, sorted `licenses`, and `matches` with byte spans for each row of `docs`.

    `notices` maps each licence to its templates. Tokenisation ignores ASCII case and punctuation,
    and a shingle is `width` words. A template matches if a single window contains at least the
    fraction `containment` of its shingles; a notice still fits in one window if it is 25% longer
    than its template. The false negative probability is at most `miss_rate`. Related licences
    differ in a name or version, so a match must also contain, verbatim, each of its licence's
    `distinguishing_phrases` that appears in the template.

    Among matches that mostly overlap, the one with the highest containment is kept. Ties are broken
    by longer template, shorter span, earlier position, then licence name. A null or empty text has
    no matches, and an empty input returns no rows. Each row is scanned independently and in full,
    regardless of its id and length. Other columns are ignored.
    """
    template_indexes = _build_template_indexes(
        {**notices, _NO_LICENSE: MENTIONS},
        distinguishing_phrases,
        containment,
        width,
        miss_rate,
    )
    prefilter = np.zeros(1 << 20, bool)
    for index in template_indexes:
        prefilter[index.vocabulary >> np.uint64(44)] = True

    def scan_block(block: Block) -> list[list[dict]]:
        words = block.words(alphanumeric)
        text_ids, shingle_starts, hashes = words.shingles(width)
        candidates = np.flatnonzero(prefilter[(hashes >> np.uint64(44)).view(np.int64)])
        text_ids = text_ids[candidates]
        hashes = hashes[candidates]
        positions = shingle_starts[candidates] - words.bounds[text_ids]
        matches_by_text = [[] for _ in range(len(block))]
        for index in template_indexes:
            for text_id, template_id, first, last, score in index.matches(
                text_ids, positions, hashes
            ):
                span = slice(
                    words.bounds[text_id] + first, words.bounds[text_id] + last + width
                )
                if all(
                    phrase in words.hashes[span].tobytes()
                    for phrase in index.telling[template_id]
                ):
                    start, end = (
                        words.starts[span][0],
                        words.ends[span][-1],
                    ) - block.bounds[text_id]
                    matches_by_text[text_id].append(
                        (
                            score,
                            index.sizes[template_id],
                            start,
                            end,
                            index.licenses[template_id],
                        )
                    )
        return [_suppress_overlapping_matches(matches) for matches in matches_by_text]

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            matches_by_text = [
                matches
                for _, block in Block.of(texts).split()
                for matches in scan_block(block)
            ]
            yield pa.array(matches_by_text, pa.list_(_MATCH_ARROW_TYPE))

    matches_df = corpus.ensure_parallelism(docs).select(
        "doc_id", F.arrow_udf(scan_batches, _MATCHES_TYPE)("text").alias("matches")
    )
    license_names = F.sort_array(F.array_distinct("matches.license"))
    return matches_df.select("doc_id", license_names.alias("licenses"), "matches")


def _build_template_indexes(
    notices: Mapping,
    distinguishing_phrases: Mapping,
    containment: float,
    width: int,
    miss_rate: float,
) -> list[_Shelf]:
    def tokenize(text: str) -> BlockWords:
        return Block.of(pa.array([text])).words(alphanumeric)

    templates = [(name, text) for name, texts in notices.items() for text in texts]
    if not (0 < containment <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "The containment and the chance of a miss must be shares above 0."
        )
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates may have {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    by_stride = {}
    for name, text in templates:
        _, _, hashes = (words := tokenize(text)).shingles(width)
        if len(hashes) == 0:
            raise ValueError(f"A template of {name} has fewer than {width} words.")
        stride = 1 << math.ceil(math.log2(1.25 * len(hashes)))
        phrases = (
            tokenize(phrase).hashes.tobytes()
            for phrase in distinguishing_phrases.get(name, ())
        )
        required_phrases = [
            phrase for phrase in phrases if phrase in words.hashes.tobytes()
        ]
        by_stride.setdefault(stride, []).append(
            (name, required_phrases, np.sort(np.unique(hashes)))
        )
    return [
        _Shelf.of(stride, group, containment, miss_rate)
        for stride, group in by_stride.items()
    ]


def _suppress_overlapping_matches(matches: list[tuple]) -> list[dict]:
    """Drop matches that overlap a higher-ranked match by at least half of the shorter span."""
    selected = []
    for score, _, start, end, name in sorted(
        matches, key=lambda m: (-m[0], -m[1], m[3] - m[2], m[2:])
    ):
        position = bisect.bisect(selected, (start,))
        if all(
            2 * (min(end, other_end) - max(start, other_start))
            < min(end - start, other_end - other_start)
            for other_start, other_end, *_ in selected[
                max(position - 1, 0) : position + 1
            ]
        ):
            selected.insert(position, (start, end, name, score))
    license_matches = (match for match in selected if match[2] != _NO_LICENSE)
    return [
        dict(license=name, start=a, end=b, containment=score)
        for a, b, name, score in license_matches
    ]
