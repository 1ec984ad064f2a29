"""Queries that apply each operator to a full documents table and return compact result rows."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import (
    collocations,
    corpus,
    decontamination,
    divergence,
    jaccard,
    languages,
    licenses,
    packing,
    periodic,
    repeats,
    secret_scan,
    shards,
    spans,
    token_files,
)
from feedmill.llm.corpus import DOCUMENTS
from feedmill.llm.ngram_model import NgramModel
from feedmill.llm.tokens import TokenEncoder, resolve_tokenizer_path
from feedmill.session import resolve_output_dir


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by a 10-gram shared with a benchmark item."""
    docs = DOCUMENTS.read(spark, data_dir)
    benchmark = corpus.read_benchmark(spark, data_dir)
    return decontamination.find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_size("spans").cast("bigint").alias("n_spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 0.9 Jaccard similarity of three-word shingles and count links."""
    docs = DOCUMENTS.read(spark, data_dir)
    return jaccard.cluster_near_duplicates(
        docs, width=3, threshold=0.9, count_links=True
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality from text statistics and distance to the corpus's languages."""
    docs = DOCUMENTS.read(spark, data_dir)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return divergence.evaluate_quality(docs, divergence.build_references(docs)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "reference_lang",
        "character_distance",
        "word_distance",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences that each preserve the source mixture."""
    encoder = TokenEncoder(
        spark, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    pieces = packing.pack(DOCUMENTS.read(spark, data_dir), encoder, window=2048)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def rebalance_shards(spark: SparkSession, path: str, count: int = 8) -> DataFrame:
    """Reshard the data at `path` into `count` equal-sized shards and list document locations."""
    shards.reshard(spark, path, count)
    return shards.read_shards(spark, path).select(
        "doc.doc_id",
        "size",
        F.crc32(F.coalesce("doc.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the corpus."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = corpus.held_out(folds=4, fold=2)
    predictions = languages.identify_languages(
        docs, languages.LanguageModel.fit(docs.filter(~held_out))
    )
    n_spans = F.array_size("spans").cast("bigint").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to Parquet, then read them back and compute a checksum per document."""

    def compute_checksums(column: pa.Array) -> pa.Array:
        ids = column.values.to_numpy().astype("<u4")
        bounds = column.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64()
        )

    path = resolve_output_dir(spark, output_dir)
    encoder = TokenEncoder(
        spark, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    token_files.write_tokens(DOCUMENTS.read(spark, data_dir), path, encoder)
    checksum = F.arrow_udf(compute_checksums, "BIGINT")("ids").alias("ids_crc32")
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses whose notices appear in each document."""
    return licenses.scan_licenses(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        (F.array_size("matches") > 0).alias("has_license"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_size("matches").cast("bigint").alias("n_matches"),
        F.array_max("matches.containment").alias("best_containment"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplicating substrings of 100 bytes or more removes from each document."""
    return repeats.remove_repeats(DOCUMENTS.read(spark, data_dir), length=100).select(
        "doc_id",
        "n_bytes",
        spans.total_span_length(F.col("spans")).alias("n_removed"),
        F.array_size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = corpus.held_out(folds=7, fold=2)
    model = NgramModel.fit(docs.filter(~held_out), output_dir)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's periodic runs (tandem repeats) of at least twelve words."""
    return periodic.summarize_runs(
        periodic.find_runs(DOCUMENTS.read(spark, data_dir), min_words=12)
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's top 2,000 collocations of two to four words."""
    docs = DOCUMENTS.read(spark, data_dir)
    return collocations.mine_collocations(
        docs, max_words=4, min_count=30, subsumed_percent=80, top=2000
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations of suspected credentials in each document without exposing the values."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        entries = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(entries, ",")

    return secret_scan.find_secrets(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *(
            F.array_size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )
