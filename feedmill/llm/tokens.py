"""Tokenization from a `tokenizers` file, with a per-worker cache of encoded words.

Most tokenizers split on whitespace first. For those, a text's token ids are the concatenation of
its words' ids, so a word cache saves about 90% of the work. If word-by-word encoding changes the
result for a probe text, the encoder falls back to tokenizing whole texts.
"""

import os
import re
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedmill.llm.buckets import Batches
from feedmill.llm.texts import Block, blocks, hash_byte_ranges
from feedmill.llm.vectors import lengths_to_bounds, factorize, ranges

_PROBE_TEXT = (
    "It's  a probe, e.g. 1,234.5 ...\n\n Two\nlines.\n\tÉté, İ ΟΔΟΣ. é  \n x.'s,y !\n"
)

_CACHE_SLOTS = 1 << 22
_CACHE_IDS = 1 << 23
_WORDS_PER_CALL = 64

# End of the Latin, Greek and Cyrillic code points. No two of these letters compose into one.
_SIMPLE_LETTERS_END = 0x530
_NON_SIMPLE_SENTINEL = "\uffff"
_is_simple_word = re.compile(f" ?[A-{chr(_SIMPLE_LETTERS_END - 1)}]+").fullmatch

_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&)*,.:;?'))
# UTF-8 lead bytes of most accented Latin and Cyrillic letters, and of the signs × and ÷.
_IS_LETTER_LEAD_BYTE = np.isin(np.arange(256), [0xC3, 0xC5, 0xD0, 0xD1])
# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Tokenizes texts on executors, appending `end_id` to each. Only the driver needs the file.

    With `plain_specials`, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, plain_specials: bool = False
    ):
        settings = Path(path).read_text(encoding="utf-8"), plain_specials
        cache = _WordCache(*settings)
        added_tokens = (
            token.content
            for token in cache.tokenizer.get_added_tokens_decoder().values()
        )
        punctuation_samples = (f"a{char}b" for char in string.punctuation)
        letter_samples = (f"{chr(code)}," for code in range(0xC0, _SIMPLE_LETTERS_END))
        probe = " ".join(
            [_PROBE_TEXT, *punctuation_samples, *letter_samples, *added_tokens]
        )
        by_word_ids, _ = cache.encode(Block.of(pa.array([probe])))
        self.by_word = by_word_ids.tolist() == cache.whole([probe])[0]
        self.end_id = end_id
        max_token_id = max(end_id, *cache.tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._shared = spark.sparkContext.broadcast({"settings": settings})

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize the `text` column, yielding (sub-batch, token ids, per-text bounds) tuples."""
        # Workers keep broadcast values between tasks, so a cache stored in one is reused.
        state = self._shared.value
        if "cache" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["cache"] = _WordCache(*state["settings"])
        for batch, block in blocks(batches):
            if self.by_word:
                ids, bounds = state["cache"].encode(block)
            else:
                ids_per_text = state["cache"].whole(
                    batch["text"].fill_null("").to_pylist()
                )
                ids = np.array(
                    [token for text_ids in ids_per_text for token in text_ids], np.int32
                )
                bounds = lengths_to_bounds([len(text_ids) for text_ids in ids_per_text])
            yield batch, np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(
                len(bounds)
            )


def _find_word_starts(block: Block) -> np.ndarray:
    """Return split offsets at text bounds and between words and spaces, newlines or punctuation."""
    data = block.data
    is_boundary = np.zeros(len(data) + 1, bool)
    np.logical_and(data[1:] == 32, data[:-1] - np.uint8(33) < 94, out=is_boundary[1:-1])

    candidates = np.flatnonzero((data[2:] < 64) > is_boundary[2:-1]) + 2
    curr = data[candidates]
    prev = data[candidates - 1]
    prev2 = data[candidates - 2]
    after_letter = _IS_ASCII_LETTER[prev] | _IS_LETTER_LEAD_BYTE[prev2] & (
        prev | 32 != 0xB7
    )
    after_word = (prev > 32) & ((prev < 128) | ~_IS_UNICODE_SPACE_BYTE[prev2])
    is_boundary[candidates] = (
        _IS_PUNCTUATION[curr] & after_letter
        | ((curr == 32) | (curr == 10)) & after_word
    )

    line_starts = (
        candidates[
            is_boundary[candidates] & (curr == 10) & (candidates < len(data) - 1)
        ]
        + 1
    )
    is_boundary[line_starts] |= (
        _IS_ASCII_LETTER[data[line_starts]] | _IS_LETTER_LEAD_BYTE[data[line_starts]]
    )
    is_boundary[block.bounds] = True
    return np.flatnonzero(is_boundary)


class _WordCache:
    """A tokenizer with a fixed-size cache that maps 64-bit word hashes to token ids."""

    def __init__(self, description: str, plain_specials: bool):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = plain_specials
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spelling = self._letter_spellings()
        # Each slot holds a word hash and its span in `ids`, packed as `start << 32 | length`.
        self.slots = np.zeros((_CACHE_SLOTS, 2), np.int64)
        self.ids = np.zeros(_CACHE_IDS, np.int32)
        self.used = 0

    def whole(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, bypassing the cache."""
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of a block and the bounds of each text within them."""
        if self.used > _CACHE_IDS * 7 // 8:
            self.slots[:], self.used = 0, 0
        word_bounds = _find_word_starts(block)
        hashes = hash_byte_ranges(
            block.padded(), word_bounds[:-1], np.diff(word_bounds)
        ).view(np.int64)
        slots = hashes & _CACHE_SLOTS - 1
        entries = self.slots.take(slots, axis=0)
        misses = np.flatnonzero(entries[:, 0] != hashes)
        # On a collision, fall back to a secondary slot, where the word may evict another entry.
        collisions = misses[entries[misses, 0] != 0]
        slots[collisions] = hashes[collisions] >> 32 & _CACHE_SLOTS - 1
        entries[collisions] = self.slots.take(slots[collisions], axis=0)

        spans = entries[:, 1]
        if len(misses := misses[entries[misses, 0] != hashes[misses]]):
            first_idx, codes = factorize(hashes[misses])
            new_idx = misses[first_idx]
            raw = block.data.tobytes()
            byte_ranges = zip(
                word_bounds[new_idx].tolist(), word_bounds[new_idx + 1].tolist()
            )
            new_spans = self._learn(
                [raw[start:end].decode(errors="replace") for start, end in byte_ranges]
            )
            self.slots[slots[new_idx]] = np.column_stack([hashes[new_idx], new_spans])
            spans[misses] = new_spans[codes]
        lengths = spans & 0xFFFFFFFF
        ids = self.ids.take(ranges(spans >> 32, lengths))
        return (
            ids,
            lengths_to_bounds(lengths)[np.searchsorted(word_bounds, block.bounds)],
        )

    def _letter_spellings(self) -> list[str]:
        """Map each simple letter, and a leading space, to its normalized, pre-tokenized form.

        Words made up of these characters can be passed directly to the model, which takes a third
        of the time. Every entry is `_NON_SIMPLE_SENTINEL` if the tokenizer's preprocessing is more
        than a per-character translation.
        """
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        table, fallback = (
            [_NON_SIMPLE_SENTINEL] * _SIMPLE_LETTERS_END for _ in range(2)
        )
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.content.strip().isalpha() for token in added_tokens
        ):
            return fallback

        def preprocess(text: str) -> list[str]:
            text = text if normalizer is None else normalizer.normalize_str(text)
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]

        for code in range(_SIMPLE_LETTERS_END):
            if chr(code).isalpha() and len(pieces := preprocess(f"a{chr(code)}a")) == 1:
                table[code] = pieces[0][1:-1]
        letters = "".join(
            chr(code)
            for code, mapped in enumerate(table)
            if mapped != _NON_SIMPLE_SENTINEL
        )
        table[32] = "".join(preprocess(" a"))[:-1]
        words = (letters, f" {letters[::-1]}")
        return (
            table
            if all(preprocess(word) == [word.translate(table)] for word in words)
            else fallback
        )

    def _learn(self, words: list[str]) -> np.ndarray:
        """Tokenize words, append their token ids to `self.ids` and return their packed spans."""
        ids = []
        ends = []
        simple_idx = []
        tokenize = self.tokenizer.model.tokenize
        for i, word in enumerate(words):
            if _is_simple_word(word) and _NON_SIMPLE_SENTINEL not in (
                translated := word.translate(self.spelling)
            ):
                ids += [token.id for token in tokenize(translated)]
                ends.append(len(ids))
                simple_idx.append(i)
        non_simple_idx = np.delete(np.arange(len(words)), simple_idx).tolist()
        for start in range(0, len(non_simple_idx), _WORDS_PER_CALL):
            batch = [words[i] for i in non_simple_idx[start : start + _WORDS_PER_CALL]]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ends += list(
                len(ids)
                + np.searchsorted(encoding.word_ids, range(len(batch)), "right")
            )
            ids += encoding.ids

        if self.used + len(ids) > len(self.ids):
            self.ids = np.pad(self.ids, (0, len(ids)))
        self.ids[self.used : self.used + len(ids)] = ids
        bounds = self.used + np.array([0, *ends])
        spans = np.empty(len(words), np.int64)
        spans[simple_idx + non_simple_idx] = bounds[:-1] << 32 | np.diff(bounds)
        self.used += len(ids)
        return spans
