"""Test encoding, token files and sequence packing against direct full-text tokenization."""

import itertools
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from feedmill.llm import packing, token_files, tokens
from feedmill.llm.tokens import TokenEncoder, resolve_tokenizer_path
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_text, row

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


@cache
def tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def expected_token_ids(name, text, end_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def encode_texts(encoder, texts):
    batches = [
        pa.record_batch({"text": texts[start : start + 50]})
        for start in range(0, len(texts), 50)
    ]
    return [
        token_ids.tolist()
        for _, ids, offsets in encoder.encode(batches)
        for token_ids in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_cached_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 256)
    monkeypatch.setattr(tokens, "_CACHE_IDS", 4096)
    fragments = [*" \n\t\r,.'!-1aAzZéÀİΣß́\x1c\x85\xa0    　日😀\x00", "'s"]
    fragments += [*"×÷яł#?  \n", " the", "ing", "<|endoftext|>"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [None, generate_text(1, 500, "south"), generate_text(2, 500, "east")]
    encoder = TokenEncoder(spark, resolve_tokenizer_path(name), 1)
    assert encoder.by_word
    assert encode_texts(encoder, texts) == [
        expected_token_ids(name, text, 1) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    prefix_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(path := str(tmp_path / "prefixing.json"))
    text = "One, two.\nThree"
    assert encode_texts(TokenEncoder(spark, path, 2), [text]) == [
        [*prefix_tokenizer.encode(text).ids, 2]
    ]


@pytest.mark.parametrize(
    "encoding, used",
    [("dictionary", "PLAIN_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_in_order(spark, tmp_path, encoding, used):
    rows = [
        row(n * 37 % 400, generate_text(n, 40)) for n in range(400)
    ] + make_edge_case_rows()
    layout = token_files.TokenFileLayout(
        encoding, files=3, row_group_bytes=16_000, page_bytes=2000
    )
    encoder = TokenEncoder(spark, resolve_tokenizer_path(BYTES), 2)
    token_files.write_tokens(
        make_documents_df(spark, rows), str(tmp_path), encoder, layout
    )

    token_rows = (
        token_files.read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    )
    assert [r.doc_id for r in token_rows] == sorted(
        (r[0] for r in rows), key=lambda i: (i is None, i or 0)
    )
    assert [r.start for r in token_rows[1:]] == list(
        itertools.accumulate(len(r.ids) for r in token_rows[:-1])
    )
    assert Counter((r.doc_id, r.n_tokens, *r.ids) for r in token_rows) == Counter(
        (r[0], len(ids := expected_token_ids(BYTES, r[1], 2)), *ids) for r in rows
    )

    files = sorted((tmp_path / "tokens").glob("*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == [r.doc_id for r in token_rows]
    footer = pq.read_metadata(files[0])
    ids = footer.row_group(0).column(4)
    assert footer.num_row_groups > 1 and used in ids.encodings
    assert ids.has_offset_index and footer.row_group(0).column(0).has_column_index
    filtered_df = (
        token_files.read_tokens(spark, str(tmp_path))
        .filter("doc_id = 7")
        .select("n_tokens")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan and "ids" not in plan


def test_file_count_scales_with_input_size(spark, tmp_path):
    in_memory_df = make_documents_df(
        spark, rows := [row(n, generate_text(n, 200)) for n in range(200)], partitions=1
    )
    in_memory_df.write.parquet(path := str(tmp_path / "docs"))
    (file,) = (tmp_path / "docs").glob("*.parquet")
    layout = token_files.TokenFileLayout(input_bytes=100)
    parquet_df = spark.read.parquet(path)
    assert layout.file_count(parquet_df) == file.stat().st_size // 100 + 1
    assert layout.file_count(in_memory_df) == sum(len(r[1]) for r in rows) // 100 + 1
    assert (
        token_files.TokenFileLayout().file_count(parquet_df)
        == 2 * spark.sparkContext.defaultParallelism
    )


def round_robin(lengths, quanta):
    """Simulate deficit round-robin and return (queue, token index) pairs in stream order."""
    deficits = [0] * len(lengths)
    served = [0] * len(lengths)
    stream = []
    while served != lengths:
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while deficits[queue] >= packing.UNIT and served[queue] < lengths[queue]:
                stream.append((queue, served[queue]))
                deficits[queue], served[queue] = (
                    deficits[queue] - packing.UNIT,
                    served[queue] + 1,
                )
    return stream


@pytest.mark.parametrize("weights", [[500, 33, 70, 1], [1, 1, 1, 1], [0.01, 9, 0.3, 2]])
def test_schedule_matches_sequential_deficit_round_robin(weights):
    lengths = [500, 33, 70, 1]
    schedule = packing.Schedule.of(lengths, weights, window=16)
    docs = [
        (q, offset, min(23, n - offset))
        for q, n in enumerate(lengths)
        for offset in range(0, n, 23)
    ]
    stream = {}
    for doc_index, start, length, position in zip(*schedule.place(*np.array(docs).T)):
        queue, doc_offset, _ = docs[doc_index]
        stream |= {position + n: (queue, doc_offset + start + n) for n in range(length)}
    assert stream == dict(enumerate(round_robin(lengths, schedule.quanta.tolist())))


def test_packing_emits_each_token_once_and_preserves_source_mixture(spark):
    rows = [
        row(n, generate_text(n, 5 + n % 90), source=f"s{n % 7 % 4}") for n in range(300)
    ] + make_edge_case_rows()
    encoder = TokenEncoder(spark, resolve_tokenizer_path(WORDS), 1)
    packed_df = packing.pack(make_documents_df(spark, rows), encoder, window=256)
    segments = sorted(
        packed_df.collect(), key=lambda seg: (seg.sequence_id, seg.offset)
    )

    positions = [256 * seg.sequence_id + seg.offset for seg in segments]
    assert positions == [0, *itertools.accumulate(seg.length for seg in segments[:-1])]
    docs_by_source = defaultdict(list)
    window_counts = defaultdict(Counter)
    source_totals = Counter()
    for segment in segments:
        if segment.start == 0:
            docs_by_source[segment.source].append([segment.doc_id, segment.doc_tokens])
        assert (
            segment.start == len(docs_by_source[segment.source][-1]) - 2
            and segment.offset + segment.length <= 256
        )
        docs_by_source[segment.source][-1] += np.frombuffer(segment.ids, "<u4").tolist()
        window_counts[segment.sequence_id][segment.source] += segment.length
        source_totals[segment.source] += segment.length
    assert Counter(
        tuple(doc) for docs in docs_by_source.values() for doc in docs
    ) == Counter(
        (r[0], len(ids := expected_token_ids(WORDS, r[1], 1)), *ids) for r in rows
    )
    for counts in list(window_counts.values())[:-1]:
        assert all(
            abs(counts[s] - 256 * n / source_totals.total()) < 4
            for s, n in source_totals.items()
        )

    repacked = packing.pack(
        make_documents_df(spark, rows[::-1], 5), encoder, window=256
    ).collect()
    assert sorted(repacked, key=lambda seg: (seg.sequence_id, seg.offset)) == segments
    sequence_bytes = b"".join(
        r.ids
        for r in packing.assemble_sequences(packed_df, 256, 7)
        .orderBy("sequence_id")
        .collect()
    )
    assert sequence_bytes == b"".join(seg.ids for seg in segments) + b"\x07\0\0\0" * (
        -source_totals.total() % 256
    )


def test_weights_adjust_mixture_across_all_sources(spark):
    rows = [
        row(n, generate_text(n % 10, 50), source="abcd"[n // 10]) for n in range(40)
    ]
    encoder = TokenEncoder(spark, resolve_tokenizer_path(WORDS), 1)
    segments = packing.pack(
        make_documents_df(spark, rows), encoder, 64, {"d": 5}, max_sources=1
    ).collect()
    first_window = Counter(
        {seg.source: seg.length for seg in segments if seg.sequence_id == 0}
    )
    assert (
        first_window["a"],
        first_window["d"],
        first_window["b"],
        first_window["c"],
    ) == (8, 40, 8, 8)
    assert sum(seg.length for seg in segments) == sum(
        len(expected_token_ids(WORDS, r[1], 1)) for r in rows
    )


def test_packing_preserves_per_window_mixture_with_many_sources(spark, monkeypatch):
    monkeypatch.setattr(packing, "_SLICE_TOKENS", 512)
    monkeypatch.setattr(packing, "_BAND_SLICES", 3)
    rows = [
        row(n, generate_text(n, 10 + n % 30), source=f"s{n % 100}") for n in range(200)
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows()[:8])
    encoder = TokenEncoder(spark, resolve_tokenizer_path(WORDS), 1)

    def collect_token_stream(**pack_options):
        return sorted(
            (
                1024 * seg.sequence_id + seg.offset + n,
                seg.source,
                seg.doc_id,
                seg.start + n,
                token,
            )
            for seg in packing.pack(docs_df, encoder, 1024, **pack_options).collect()
            for n, token in enumerate(np.frombuffer(seg.ids, "<u4").tolist())
        )

    token_stream = collect_token_stream()
    sources = [source for _, source, *_ in token_stream]
    targets = {
        source: 1024 * n / len(token_stream) for source, n in Counter(sources).items()
    }
    for start in range(0, len(token_stream) - 1024, 1024):
        counts = Counter(sources[start : start + 1024])
        assert all(
            abs(counts[source] - target) < 12 for source, target in targets.items()
        )
    assert token_stream == collect_token_stream(max_sources=200)


def test_empty_input_returns_no_rows(spark, tmp_path):
    encoder = TokenEncoder(spark, resolve_tokenizer_path(BYTES), 2)
    token_files.write_tokens(make_documents_df(spark, []), str(tmp_path), encoder)
    assert token_files.read_tokens(spark, str(tmp_path)).collect() == []
    assert packing.pack(make_documents_df(spark, []), encoder).collect() == []
