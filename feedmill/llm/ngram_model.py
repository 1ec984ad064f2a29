"""Train a trigram language model on a corpus and score documents with it.

The model grows with the corpus and is never held on a single machine. It is sharded by the middle
word of each trigram. Scoring routes each trigram to its shard and sums the costs by document.

All words and trigrams are counted without pruning. The most frequent words are encoded as ids and
the rest as hash keys, so each word keeps its own contexts. To handle skew, a middle word that is
too frequent for one shard is split across shards by preceding word. Its bigrams are counted
globally, and each is stored in the shards that use it and in a home shard, which serves lookups
from the others. Scores are therefore independent of the sharding.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import buckets, corpus, ngram_records
from feedmill.llm.buckets import PACKED_SCHEMA, Batches, Route
from feedmill.llm.ngram_records import (
    ANY,
    ID_BITS,
    KEYED,
    to_word_ids,
    is_hash_key,
    tallied,
)
from feedmill.llm.ngram_trie import COST_STEPS, SplitWordStats, Trie, quantize_costs
from feedmill.llm.texts import Block, blocks, lists
from feedmill.llm.vectors import (
    lengths_to_bounds,
    find_first_occurrences,
    factorize,
    bounds_to_segment_ids,
    segment_sums,
    sum_by_key,
)
from feedmill.session import resolve_output_dir, get_input_size_bytes

# The key of the end-of-document token and the id of the beginning-of-document token.
_END_TOKEN = -1
_BEGIN_TOKEN = 0

# Shard size grows with the corpus to limit the file count, up to what a task can build in memory.
_SHARD_FILES = 1 << 15
_LEAST_SHARD_TOKENS = 1 << 18
_MOST_SHARD_TOKENS = 1 << 22

_UNIGRAMS_SCHEMA = "doc_id BIGINT, owner BIGINT, n BIGINT, known BIGINT, logs DOUBLE, rare ARRAY<BIGINT>"


def shard_size(num_tokens: int) -> int:
    """Return the number of tokens per shard for a training corpus of `num_tokens` tokens."""
    return min(
        max(num_tokens // _SHARD_FILES + 1, _LEAST_SHARD_TOKENS), _MOST_SHARD_TOKENS
    )


def _tokenize(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hash keys, with an end token after each text, and each text's bounds."""
    words = block.words()
    keys = np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN)
    return keys, words.bounds + np.arange(len(words.bounds))


@dataclass(frozen=True)
class _Vocabulary:
    """The words that have ids, most frequent first, with per-id statistics and shard offsets."""

    keys: pd.Index
    counts: np.ndarray
    unigrams: np.ndarray
    # The global offset of each word's trigrams, and the number of slots they are spread over.
    starts: np.ndarray
    spreads: np.ndarray
    shard_tokens: int

    def ids(self, keys: np.ndarray) -> np.ndarray:
        return self.keys.get_indexer(keys) + (KEYED + 1)

    def grams(self, block: Block) -> tuple[np.ndarray, ...]:
        """Return each trigram's middle, preceding and last word, and each text's token bounds."""
        keys, bounds = _tokenize(block)
        words = self.ids(keys)
        np.copyto(words, keys, where=words == KEYED)
        middles = np.roll(words, 1)
        middles[bounds[:-1]] = _BEGIN_TOKEN
        preceding = np.roll(middles, 1)
        preceding[bounds[:-1]] = _BEGIN_TOKEN
        return middles, preceding, words, bounds

    def pooled_grams(self, batches: Batches) -> Iterator[np.ndarray]:
        """Iterate over the trigrams of all texts in coalesced chunks."""
        return map(
            np.stack,
            buckets.coalesce_chunks(
                self.grams(block)[:3] for _, block in blocks(batches)
            ),
        )

    def is_split(self, middles: np.ndarray) -> np.ndarray:
        ids = to_word_ids(middles)
        return (ids != KEYED) & (self.spreads[ids] > 1)

    def split_words(self) -> np.ndarray:
        return np.flatnonzero(self.is_split(np.arange(len(self.counts))))

    def shard_count(self) -> int:
        return int(self.starts[-1]) // self.shard_tokens + 1

    def shards(self, middles: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return the shard for each middle word.

        Split words are salted with `neighbours`: the preceding word selects a trigram's shard, and
        the following word selects a bigram's home shard.
        """
        ids = to_word_ids(middles)
        salt = (
            np.where(ids == KEYED, middles, neighbours)
            * 0x9E3779B97F
            % self.spreads[ids]
        )
        return (self.starts[ids] + salt) // self.shard_tokens


@dataclass(frozen=True)
class NgramModel:
    """A model directory with `words` and `splits` counts, `settings`, `shards` and `trie` files."""

    path: str
    words: DataFrame
    train_tokens: int
    distinct_tokens: int
    least_count: int
    _vocabulary: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        path: str | None = None,
        word_ids: int = 1 << 20,
        shard_tokens: int | None = None,
    ) -> "NgramModel":
        """Train on the `text` of `docs` and write to a new directory accessible to all executors.

        At most `word_ids` words get an id, which limits the broadcast size; the rest are shuffled
        as hash keys. Each shard covers about `shard_tokens` tokens and is built in memory. By
        default, `shard_size` derives this from the corpus size.
        """
        if not 0 <= word_ids < ANY - KEYED:
            raise ValueError(f"There must be fewer than {ANY - KEYED} word ids.")
        spark = docs.sparkSession
        texts = corpus.ensure_parallelism(docs).select("text")
        path = resolve_output_dir(spark, path)

        def count_words(batches: Batches) -> Iterator[tuple]:
            return buckets.partial_counts(
                _tokenize(block)[0] for _, block in blocks(batches)
            )

        counts_df = buckets.count_keys(
            texts, count_words, get_input_size_bytes(docs) / 16
        )
        words_df = corpus.materialize(counts_df, f"{path}/words")
        # Safe to collect: N tokens have at most sqrt(2 N) distinct counts.
        histogram = (
            words_df.groupBy("count")
            .agg(F.count("*").alias("words"))
            .toArrow()
            .sort_by("count")
        )
        frequencies, num_words = (
            column.to_numpy()[::-1] for column in histogram.columns
        )
        settings = {
            "train_tokens": frequencies @ num_words,
            "distinct_tokens": num_words.sum(),
            "least_count": frequencies[np.cumsum(num_words) > word_ids].max(initial=0)
            + 1,
            "shard_tokens": shard_tokens or shard_size(frequencies @ num_words),
        }
        settings_columns = (
            F.lit(int(value)).cast("bigint").alias(name)
            for name, value in settings.items()
        )
        corpus.materialize(
            spark.range(1, numPartitions=1).select(*settings_columns),
            f"{path}/settings",
        )
        model = cls.load(spark, path)
        with corpus.scratch(spark) as materialize_temp:
            cross_shard_df = materialize_temp(
                _merge_cross_shard_counts(texts, model._vocabulary)
            )
            corpus.materialize(
                buckets.aggregate_packed_counts(cross_shard_df.where("bucket < 0")),
                f"{path}/splits",
            )
            corpus.materialize(
                _build_shards(texts, cross_shard_df, path, model._vocabulary),
                f"{path}/shards",
            )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load the model that `fit` wrote to `path`."""
        train_tokens, distinct_tokens, min_count, shard_tokens = spark.read.parquet(
            f"{path}/settings"
        ).first()
        words_df = spark.read.parquet(f"{path}/words")
        frequent_words = words_df.where(F.col("count") >= min_count).toArrow()
        frequent_words = frequent_words.sort_by(
            [("count", "descending"), ("key", "ascending")]
        )
        word_counts = frequent_words["count"].to_numpy()
        # The begin token has the same count as the end token: one per document.
        counts = np.append(
            [
                word_counts[frequent_words["key"].to_numpy() == _END_TOKEN].sum(),
                train_tokens - word_counts.sum(),
            ],
            word_counts,
        )
        # Add-one smoothing, with one extra vocabulary entry shared by all unseen words.
        smoothed_counts = np.append([1, 1], word_counts + 1)
        vocabulary = _Vocabulary(
            pd.Index(frequent_words["key"].to_numpy()),
            counts,
            smoothed_counts / (train_tokens + distinct_tokens + 1),
            lengths_to_bounds(counts),
            np.where(counts > shard_tokens, counts, 1),
            shard_tokens,
        )
        return cls(
            path,
            words_df,
            train_tokens,
            distinct_tokens,
            min_count,
            spark.sparkContext.broadcast(vars(vocabulary)),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and two log10 probabilities per row of `docs`.

        Texts are split on ASCII whitespace, A to Z are lower-cased, and an end token is appended.
        `n_known` counts the tokens seen in training. `unigram_score` uses add-one smoothed
        unigrams, and `score` uses the trigram model, accurate to within 0.025 per token.

        A null text is treated as empty and has only the end token. Every row is scored, regardless
        of its id. A model trained on an empty corpus scores every text 0. Other columns are
        ignored. An empty input returns no rows, and each text is read in full by a single task,
        regardless of its length.
        """
        # Ids compress far better than hashes, so use them as the document key when they are unique.
        id_counts_df = docs.groupBy(corpus.doc_id()).count()
        ids_are_unique = id_counts_df.where("count > 1").count() == 0
        doc_key = (
            corpus.doc_id()
            if ids_are_unique
            else F.xxhash64(corpus.doc_id(), corpus.text_hash())
        )
        texts = corpus.ensure_parallelism(docs).select(
            F.col("doc_id").cast("bigint"), doc_key.alias("owner"), "text"
        )

        with corpus.scratch(docs.sparkSession) as materialize_temp:
            costs_df, stats_df = materialize_temp(
                self._trigram_costs(texts)
            ), materialize_temp(self._unigrams(texts))
            rare_df = stats_df.select("owner", F.explode("rare").alias("key"))
            rare_df = rare_df.join(
                self.words.where(F.col("count") < self.least_count), "key"
            )
            rare_df = rare_df.groupBy("owner").agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
            )
            # Totals per `owner` include all duplicate rows, so they are divided by `copies` below.
            totals_df = stats_df.groupBy("owner").agg(F.count("*").alias("copies"))
            totals_df = (
                totals_df.join(costs_df, "owner")
                .join(rare_df, "owner", "left")
                .fillna(0)
            )
            stats_df = stats_df.join(totals_df, "owner")

            smoothed_total = self.train_tokens + self.distinct_tokens + 1
            rare_log_sum = stats_df.rare_logs / stats_df.copies
            scored_df = stats_df.select(
                "doc_id",
                stats_df.n.alias("n_tokens"),
                F.expr("known + rare_known DIV copies AS n_known"),
                (
                    stats_df.logs
                    + rare_log_sum
                    - stats_df.n * F.log10(F.lit(smoothed_total))
                ).alias("unigram_score"),
                (rare_log_sum - stats_df.cost / stats_df.copies / COST_STEPS).alias(
                    "score"
                ),
            )
            return corpus.materialize(scored_df)

    def _unigrams(self, texts: DataFrame) -> DataFrame:
        """Return each text's token counts, frequent-word sum of log10(count + 1), and rare keys."""
        vocabulary_bc = self._vocabulary

        def compute_unigram_stats(batches: Batches) -> Batches:
            vocabulary = _Vocabulary(**vocabulary_bc.value)
            log_counts = np.append([0, 0], np.log10(vocabulary.counts[KEYED + 1 :] + 1))
            for batch, block in blocks(batches):
                keys, bounds = _tokenize(block)
                ids = vocabulary.ids(keys)
                columns = {
                    "n": np.diff(bounds),
                    "known": segment_sums(ids != KEYED, bounds),
                    "logs": np.add.reduceat(log_counts[ids], bounds[:-1]),
                    "rare": lists(
                        bounds_to_segment_ids(bounds)[ids == KEYED],
                        len(block),
                        keys[ids == KEYED],
                    ),
                }
                yield pa.record_batch(
                    {name: batch[name] for name in ("doc_id", "owner")} | columns
                )

        return texts.mapInArrow(compute_unigram_stats, _UNIGRAMS_SCHEMA)

    def _trigram_costs(self, texts: DataFrame) -> DataFrame:
        """Return the total trigram `cost` for each document key (`owner`)."""
        spark = texts.sparkSession
        path = self.path
        vocabulary_bc = self._vocabulary
        uri = corpus.qualify_path(spark, path)
        splits_bc = _broadcast_splits(spark, path)
        num_doc_buckets = buckets.bucket_count(get_input_size_bytes(texts) / 100)
        driver_vocabulary = _Vocabulary(**vocabulary_bc.value)
        route = Route.to(max(driver_vocabulary.shard_count(), num_doc_buckets))

        def emit_lookups(batches: Batches) -> Batches:
            vocabulary = _Vocabulary(**vocabulary_bc.value)

            def iter_lookups() -> Iterator[tuple[np.ndarray, ...]]:
                for batch, block in blocks(batches):
                    *grams, bounds = vocabulary.grams(block)
                    yield *grams, np.repeat(batch["owner"].to_numpy(), np.diff(bounds))

            for *grams, doc_keys in buckets.coalesce_chunks(iter_lookups()):
                shards = vocabulary.shards(*grams[:2])
                yield ngram_records.pack(route, shards, np.stack(grams), doc_keys)

        def resolve_lookups(batches: Batches) -> Batches:
            """Yield partial cost sums in negative buckets, and bigram lookups for home shards."""
            vocabulary = _Vocabulary(**vocabulary_bc.value)
            unigram_costs = quantize_costs(vocabulary.unigrams)
            split_stats = SplitWordStats(*splits_bc.value)
            empty_lookups = np.zeros((3, 0), np.int64)

            def iter_costs() -> Iterator[tuple[np.ndarray, ...]]:
                for shard, payloads in buckets.payloads_by_bucket(batches):
                    if shard < 0:
                        yield *buckets.merge_counts(payloads), *empty_lookups
                        continue
                    trie = Trie.open(_shard_file(uri, shard))
                    for grams, doc_keys in ngram_records.unpack(payloads):
                        costs, missing_bigram, fallback_costs = trie.partial_costs(
                            grams, unigram_costs
                        )
                        missing_split = missing_bigram & vocabulary.is_split(grams[0])
                        is_forwarded = missing_split & (grams[1] != ANY)
                        is_unseen = missing_split & (grams[1] == ANY)
                        # An unseen bigram's home shard may have no entry for its middle word.
                        middles, _, words = grams.compress(is_unseen, axis=1)
                        fallback_costs[is_unseen] = (
                            split_stats.back_off_costs(middles)
                            + unigram_costs[to_word_ids(words)]
                        )
                        costs += (missing_bigram & ~is_forwarded) * fallback_costs
                        yield doc_keys, costs, doc_keys[is_forwarded], grams[0][
                            is_forwarded
                        ], grams[2][is_forwarded]

            for (
                doc_keys,
                costs,
                forwarded_doc_keys,
                middles,
                words,
            ) in buckets.coalesce_chunks(iter_costs()):
                sums = buckets.build_records(
                    buckets.COUNT_DTYPE, *sum_by_key(doc_keys, costs)
                )
                yield route.pack(
                    ~buckets.assign_buckets(sums["key"], num_doc_buckets), sums
                )
                home_shards = vocabulary.shards(middles, words)
                yield ngram_records.pack(
                    route,
                    home_shards,
                    _stack_ngrams(middles, ANY, words),
                    forwarded_doc_keys,
                )

        def run_lookup_round(lookups_df: DataFrame) -> DataFrame:
            # Any task can open any shard, so Spark is free to split a skewed shard's lookups.
            lookups_df = (
                route.relayed(lookups_df)
                .hint("rebalance", "bucket")
                .sortWithinPartitions("bucket")
            )
            return lookups_df.mapInArrow(resolve_lookups, PACKED_SCHEMA)

        results_df = run_lookup_round(
            texts.select("owner", "text").mapInArrow(emit_lookups, PACKED_SCHEMA)
        )
        if len(driver_vocabulary.split_words()):
            results_df = run_lookup_round(results_df)
        return buckets.aggregate_packed_counts(route.relayed(results_df)).toDF(
            "owner", "cost"
        )


def _stack_ngrams(*tokens: np.ndarray | int) -> np.ndarray:
    return np.stack(np.broadcast_arrays(*tokens))


def _shard_file(uri: str, shard: int) -> str:
    return f"{uri}/trie/{shard // 1000}/{shard}.bin"


def _merge_cross_shard_counts(texts: DataFrame, vocabulary_bc: Broadcast) -> DataFrame:
    """Aggregate the counts that a shard cannot derive from its own trigrams, packed by shard.

    Negative buckets hold each split word's trigram count under key `2 * id` and its bigram count
    under key `2 * id + 1`.
    """
    driver_vocabulary = _Vocabulary(**vocabulary_bc.value)
    num_tokens = (
        driver_vocabulary.counts[KEYED]
        + driver_vocabulary.counts[driver_vocabulary.split_words()].sum()
    )
    num_buckets = buckets.bucket_count(2 * num_tokens)
    route = Route.to(max(num_buckets, driver_vocabulary.shard_count()))

    def emit_partial_counts(batches: Batches) -> Batches:
        vocabulary = _Vocabulary(**vocabulary_bc.value)
        for grams in vocabulary.pooled_grams(batches):
            is_cross_shard = is_hash_key(grams[2]) | vocabulary.is_split(grams[0])
            grams, counts = tallied(grams.compress(is_cross_shard, axis=1))
            # Partition by the last word if it is a hash key, otherwise by the last two words.
            partition_keys = np.where(
                is_hash_key(grams[2]), grams[2], grams[0] << ID_BITS | grams[2]
            )
            yield ngram_records.pack(
                route,
                buckets.assign_buckets(partition_keys, num_buckets),
                grams,
                counts,
            )

    def merge_partial_counts(batches: Batches) -> Batches:
        vocabulary = _Vocabulary(**vocabulary_bc.value)
        for _, payloads in buckets.payloads_by_bucket(batches):
            grams, counts = ngram_records.summed(payloads)
            is_rare = is_hash_key(grams[2])
            is_split = vocabulary.is_split(grams[0])
            yield _word_counts(
                route, vocabulary, grams.compress(is_rare, axis=1), counts[is_rare]
            )
            yield from _bigram_counts(
                route, vocabulary, grams.compress(is_split, axis=1)
            )

    partial_counts_df = (texts if num_tokens else texts.limit(0)).mapInArrow(
        emit_partial_counts, PACKED_SCHEMA
    )
    return route.relayed(
        route.gathered(partial_counts_df).mapInArrow(
            merge_partial_counts, PACKED_SCHEMA
        )
    )


def _word_counts(
    route: Route, vocabulary: _Vocabulary, grams: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Pack global word counts by shard, given all trigrams that end in those words."""
    shards, (_, word_codes) = vocabulary.shards(*grams[:2]), factorize(grams[2])
    unique_indices, _ = factorize(shards * len(word_codes) + word_codes)
    unigrams = _stack_ngrams(ANY, ANY, grams[2, unique_indices])
    return ngram_records.pack(
        route,
        shards[unique_indices],
        unigrams,
        sum_by_key(word_codes, counts)[1][word_codes[unique_indices]],
    )


def _bigram_counts(route: Route, vocabulary: _Vocabulary, grams: np.ndarray) -> Batches:
    """Yield each bigram's continuation count for the shards that use it and its home shard.

    `grams` must contain all trigrams that end in those bigrams.
    """
    middles, preceding, words = grams
    first_indices = find_first_occurrences([middles, words])
    continuation_counts = np.bincount(first_indices)
    bigram_rows = np.flatnonzero(continuation_counts)
    rows = np.append(first_indices, bigram_rows)
    shards = vocabulary.shards(middles[rows], np.append(preceding, words[bigram_rows]))
    unique_indices, _ = factorize(shards * len(first_indices) + rows)
    rows = rows[unique_indices]
    bigrams = _stack_ngrams(middles[rows], ANY, words[rows])
    yield ngram_records.pack(
        route, shards[unique_indices], bigrams, continuation_counts[rows]
    )

    keys, counts = np.unique_counts(
        np.append(2 * middles, 2 * middles[bigram_rows] + 1)
    )
    yield route.pack(
        ~(keys % 256), buckets.build_records(buckets.COUNT_DTYPE, keys, counts)
    )


def _broadcast_splits(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the fields of a model's `SplitWordStats`. Only words with an id are split."""
    split_counts = spark.read.parquet(f"{path}/splits").toArrow().sort_by("key")
    keys, counts = (column.to_numpy() for column in split_counts.columns)
    return spark.sparkContext.broadcast((keys[::2] // 2, counts[::2], counts[1::2]))


def _build_shards(
    texts: DataFrame, cross_shard_df: DataFrame, path: str, vocabulary_bc: Broadcast
) -> DataFrame:
    """Count all trigrams, write each shard's trie, and return one row per `shard` with its size.

    Empty shards are written too, so readers can tell them from missing ones without a manifest.
    """
    uri = corpus.qualify_path(texts.sparkSession, path)
    splits_bc = _broadcast_splits(texts.sparkSession, path)
    shard_count = _Vocabulary(**vocabulary_bc.value).shard_count()
    route = Route.to(shard_count)

    def count_trigrams(batches: Batches) -> Batches:
        vocabulary = _Vocabulary(**vocabulary_bc.value)
        for grams, counts in map(tallied, vocabulary.pooled_grams(batches)):
            yield ngram_records.pack(
                route, vocabulary.shards(*grams[:2]), grams, counts
            )

    def build_tries(batches: Batches) -> Batches:
        for shard, payloads in buckets.payloads_by_bucket(batches):
            grams, counts = ngram_records.summed(payloads)
            trie = Trie.estimate(
                grams,
                counts,
                vocabulary_bc.value["unigrams"],
                SplitWordStats(*splits_bc.value),
            )
            size_bytes = trie.save(_shard_file(uri, shard))
            num_trigrams = trie.trigrams.costs.size
            yield pa.record_batch(
                {"shard": [shard], "trigrams": [num_trigrams], "bytes": [size_bytes]}
            )

    trigram_counts_df = route.relayed(texts.mapInArrow(count_trigrams, PACKED_SCHEMA))
    all_shards_df = texts.sparkSession.range(shard_count).select("id", F.lit(b""))
    counts_df = buckets.gathered(
        trigram_counts_df.union(cross_shard_df.where("bucket >= 0")).union(
            all_shards_df
        )
    )
    return counts_df.mapInArrow(
        build_tries, "shard BIGINT, trigrams BIGINT, bytes BIGINT"
    )
