"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves the input schema. Null text is treated as empty, empty input produces
empty output, and other null or unrecognized columns pass through unchanged. Text is never
truncated. Duplicate rows are reduced to one, and ties are broken by the lowest id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import corpus, decontamination, jaccard, languages, packing, repeats
from feedmill.llm.tokens import TokenEncoder, resolve_tokenizer_path
from feedmill.session import resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in the `lang` column or contain no letters.

    Detection is based on script and spelling, so closely related languages may pass the filter.
    If no document is labelled, there is no training data and all documents are kept.
    """
    model = languages.LanguageModel.fit(docs)
    return languages.filter_identified(docs, model) if model.languages else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row for the first document in each cluster."""
    return jaccard.deduplicate_documents(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 100-byte substring and drop documents left blank."""
    return repeats.deduplicate_substrings(docs, length=100)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove word 10-grams that appear in a benchmark item and drop documents left blank."""
    return decontamination.decontaminate(
        docs, corpus.read_benchmark(spark, sf_dir), window=10
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into segments of 2048-token sequences, with token ids and a checksum."""
    encoder = TokenEncoder(spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1)
    return packing.pack(docs, encoder, window=2048).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to its own subdirectory."""
    docs = corpus.DOCUMENTS.read(spark, sf_dir)
    output_root = resolve_output_dir(spark, output_dir)
    for name, stage in STAGES:
        docs = corpus.materialize(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
