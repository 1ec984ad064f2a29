"""Tests on a synthetic text of over 2^24 bytes and 2^21 words, with all matches at the end."""

import hashlib
import math
import random
import string
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmill.llm import jaccard, languages, queries, shards
from feedmill.llm.corpus import DOCUMENTS
from feedmill.llm.tokens import resolve_tokenizer_path
from tests.llm.samples import make_documents_df, generate_text, row

BENCHMARK_ITEM = "which of these twelve rivers flows north through the old salt marsh"
LICENSE_NOTICE = "SPDX-License-Identifier: MIT"
REPEATED_WORDS = 30

# This ID puts the document in the language model's training split.
ID = 0


@pytest.fixture(scope="module")
def words():
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(60)]
    body = rng.choices(vocabulary, k=2_100_000)
    return [
        *body,
        *BENCHMARK_ITEM.split(),
        *body[:REPEATED_WORDS],
        *LICENSE_NOTICE.split(),
    ]


@pytest.fixture(scope="module")
def text(words):
    return " " + " ".join(words)


@pytest.fixture(scope="module")
def folder(text, tmp_path_factory):
    path = tmp_path_factory.mktemp("long")
    columns = {"doc_id": [ID], "text": [text], "lang": ["north"], "source": ["web"]}
    pq.write_table(pa.table(columns), path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": ["q"], "text": [BENCHMARK_ITEM]}),
        path / "benchmark.parquet",
    )
    return str(path)


def encode_words(words, tokenizer_file, eos_id):
    """Return the token IDs of the words, each encoded with a leading space, followed by EOS."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    ids_by_word = {
        word: tokenizer.encode(f" {word}", add_special_tokens=False).ids
        for word in set(words)
    }
    return np.fromiter(
        chain(chain.from_iterable(map(ids_by_word.get, words)), [eos_id]), "<u4"
    )


def test_detects_benchmark_item(spark, folder, words):
    [actual] = queries.benchmark_overlap(spark, folder).collect()
    assert (actual.n_words, actual.n_hit) == (
        len(words) + LICENSE_NOTICE.count("-"),
        len(BENCHMARK_ITEM.split()),
    )


def test_clusters_near_duplicates(spark, folder, words):
    docs_df = DOCUMENTS.read(spark, folder).select("doc_id", "text")
    combined_df = docs_df.union(
        docs_df.select(F.lit(ID + 1), F.concat("text", F.lit(" more")))
    )
    clusters_df = jaccard.cluster_near_duplicates(combined_df, width=3, threshold=0.9)
    n_shingles = len(set(zip(words, words[1:], words[2:])))
    rows = clusters_df.select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(rows) == [(ID, n_shingles, ID), (ID + 1, n_shingles + 1, ID)]


def test_quality_metrics_count_all_words(spark, folder, words):
    [actual] = queries.quality_verdicts(spark, folder).collect()
    assert (actual.n_words, actual.word_chars) == (len(words), sum(map(len, words)))


def test_packs_all_tokens(spark, folder, words):
    ids = encode_words(words, "word_bpe_49k.json", 1)
    offset = 0
    for piece in sorted(queries.packed_pieces(spark, folder).collect()):
        piece_ids = ids[offset : offset + piece.length]
        assert (piece.start, piece.ids_crc32) == (offset, zlib.crc32(piece_ids))
        offset += piece.length
    assert offset == len(ids)


def test_writes_all_tokens(spark, folder, words):
    ids = encode_words(words, "byte_bpe_50k.json", 2)
    actual = queries.token_file_digests(spark, folder).collect()
    assert actual == [(ID, 0, len(ids), zlib.crc32(ids))]


def test_resharding_preserves_full_text(spark, folder, text, tmp_path):
    shards.write_shards(DOCUMENTS.read(spark, folder), str(tmp_path), shards=2)
    [actual] = queries.rebalance_shards(spark, str(tmp_path), count=3).collect()
    assert (actual.size, actual.text_crc32) == (
        len(text) + 1,
        zlib.crc32(text.encode()),
    )


def test_detects_language_switch(spark, folder, text):
    suffix = generate_text("tail", 200, "east")
    model = languages.LanguageModel.fit(
        make_documents_df(spark, [row(1, text[:9000]), row(2, suffix, "east")])
    )
    docs_df = DOCUMENTS.read(spark, folder).withColumn(
        "text", F.concat("text", F.lit(f" {suffix}"))
    )
    [actual] = languages.identify_languages(docs_df, model).collect()
    end = len(f"{text} {suffix}".encode())
    assert actual.spans == [(1, len(text), "north"), (len(text) + 1, end, "east")]


def test_detects_license(spark, folder):
    [actual] = queries.license_findings(spark, folder).collect()
    assert actual.licenses == "MIT"


def test_removes_repeat_of_opening_passage(spark, folder, text, words):
    passage = f" {' '.join(words[:REPEATED_WORDS])} "
    before, _, after = text.rpartition(passage)
    expected_digest = hashlib.sha256((before + after).encode()).hexdigest()
    actual = queries.repeated_strings(spark, folder).collect()
    assert actual == [(ID, len(text), len(passage), 1, expected_digest)]


def test_scores_all_words(spark, folder, words):
    counts = [*Counter(words).values(), 1]
    total = len(words) + 1
    unigram_score = sum(
        count * math.log10((count + 1) / (total + len(counts) + 1)) for count in counts
    )
    [actual] = queries.language_model_scores(spark, folder).collect()
    assert (actual.n_tokens, actual.n_known, actual.train_tokens) == (
        total,
        total,
        total,
    )
    assert actual.base_score == pytest.approx(unigram_score)
    assert unigram_score < actual.score < 0
