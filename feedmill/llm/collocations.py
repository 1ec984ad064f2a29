"""Extract and rank collocations for vocabulary building and boilerplate detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.llm import corpus
from feedmill.llm.suffix_groups import DEFAULT_BUDGET, count_phrases

# Scores are Dice coefficients multiplied by this factor.
SCALE = 1_000_000

# Number of hash buckets per language. Only each bucket's top N phrases reach the final ranking.
_SLICES = 256

_EXACT_DECIMAL_TYPE = "decimal(30, 0)"


def mine_collocations(
    docs_df: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    subsumed_percent: int = 80,
    top: int = 2000,
    budget: int = DEFAULT_BUDGET,
) -> DataFrame:
    """Return the `top` collocations per language.

    Phrase counts are materialized in shared storage, then scored by `rank_collocations`. See
    `count_phrases` for the definition of a phrase and the handling of edge cases.
    """
    counts_df = corpus.materialize(count_phrases(docs_df, max_words, min_count, budget))
    return rank_collocations(counts_df, subsumed_percent, top)


def rank_collocations(
    counts_df: DataFrame, subsumed_percent: int = 80, top: int = 2000
) -> DataFrame:
    """Score the multi-word phrases from `count_phrases` and assign a `rank` within each `lang`.

    A phrase with count `a` is split into two parts with counts `l` and `r`. Its `score` is the
    minimum over all splits, rounded down; ties go to the first split. A phrase is dropped if a
    longer phrase containing it accounts for at least `subsumed_percent` of its occurrences. Equal
    scores are ranked by count, then by the phrase's bytes. `n` is the language's total word count.
    """
    words = F.split("phrase", " ")
    count = F.col("count")
    phrases_df = counts_df.filter(F.col("words") > 1).select(
        "lang", "phrase", words.alias("list"), count.alias("a")
    )

    def join_counts(df: DataFrame, phrase_col: str, count_col: str) -> DataFrame:
        lookup_df = counts_df.select(
            "lang", F.col("phrase").alias(phrase_col), count.alias(count_col)
        )
        return df.join(lookup_df, ["lang", phrase_col])

    split_pos = F.col("cut")
    num_words = F.size("list")
    splits_df = phrases_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), num_words - 1))
    ).withColumns(
        {
            "left": _subphrase(F.lit(1), split_pos),
            "right": _subphrase(split_pos + 1, num_words),
        }
    )
    score = F.expr(
        f"{2 * SCALE} * cast(a AS {_EXACT_DECIMAL_TYPE}) DIV (cast(l AS {_EXACT_DECIMAL_TYPE}) + r)"
    )
    min_score_split = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias(
        "weakest"
    )
    scored_df = (
        join_counts(join_counts(splits_df, "left", "l"), "right", "r")
        .groupBy("lang", "phrase", "a")
        .agg(min_score_split)
        .select("lang", "phrase", "a", "weakest.*")
    )

    superphrase_count = F.col("around").cast(_EXACT_DECIMAL_TYPE)
    filtered_df = scored_df.join(
        _max_superphrase_counts(phrases_df), ["lang", "phrase"], "left"
    ).filter(
        superphrase_count.isNull()
        | (
            100 * superphrase_count
            < subsumed_percent * F.col("a").cast(_EXACT_DECIMAL_TYPE)
        )
    )
    ranked_df = _top_n_per_group(
        _top_n_per_group(filtered_df, top, F.pmod(F.xxhash64("phrase"), _SLICES)), top
    )
    totals_df = counts_df.filter(F.col("words") == 0).select("lang", count.alias("n"))
    return ranked_df.join(totals_df, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _subphrase(start: Column, end: Column) -> Column:
    """Return the subphrase from word `start` to word `end` (1-based, inclusive)."""
    return F.array_join(F.slice("list", start, end - start + 1), " ")


def _max_superphrase_counts(phrases_df: DataFrame) -> DataFrame:
    """For each subphrase, return the highest count of any longer phrase containing it as `around`.

    A phrase is never more frequent than its parts, so only phrases one word longer need checking.
    """
    num_words = F.size("list")
    subphrases = F.explode(
        F.array(_subphrase(F.lit(1), num_words - 1), _subphrase(F.lit(2), num_words))
    ).alias("phrase")
    return (
        phrases_df.filter(num_words > 2)
        .select("lang", subphrases, "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("around"))
    )


def _top_n_per_group(df: DataFrame, top: int, *partition_cols: Column) -> DataFrame:
    window = Window.partitionBy("lang", *partition_cols).orderBy(
        F.desc("score"), F.desc("a"), "phrase"
    )
    ranked_df = df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= top
    )
    return ranked_df.withColumn("rank", F.col("rank").cast("bigint"))
