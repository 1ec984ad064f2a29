"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config for the row count above which a key is split across multiple tasks.
HOT_KEY_ROWS_CONF = "spark.feedmill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

MAX_LISTED_KEYS = 10_000
MAX_SLICES = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 200

# Slices are hash-partitioned, so each task needs several of them for the load to balance.
_SLICES_PER_CORE = 4


@dataclass(frozen=True, eq=False)
class HotKeys:
    """A predicate matching rows with hot keys, and the number of slices to split them into.

    The choice of hot keys affects performance, not results. They can therefore be detected from a
    sample, which may come from a cheaper DataFrame than the one being split.
    """

    is_hot: Column | None = None
    slices: int = 0

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        weight: Column | None = None,
        at_most: int | None = None,
    ) -> "HotKeys":
        """Detect hot keys in one scan. If there are too many to list, treat every key as hot.

        `weight` is the number of output rows per input row. Setting it disables sampling, which
        could miss rare rows with a large weight. `at_most` caps the row count threshold set in
        the session config.
        """
        spark = rows.sparkSession
        threshold = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
        threshold = min(threshold, at_most or threshold)
        fraction = (
            min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold) if weight is None else 1.0
        )
        key_hash = F.xxhash64(*keys)
        row_count = F.count("*") if weight is None else F.sum(weight)
        hot_key_counts = (
            rows.sample(fraction, seed=0)
            .groupBy(key_hash.alias("key_hash"))
            .agg(row_count.alias("count"))
            .filter(F.col("count") > threshold * fraction)
            .orderBy(F.desc("count"))
            .take(MAX_LISTED_KEYS + 1)
        )
        if not hot_key_counts:
            return cls()
        if len(hot_key_counts) > MAX_LISTED_KEYS:
            is_hot = F.lit(True)
            hot_row_count = rows.agg(row_count).first()[0]
        else:
            is_hot = key_hash.isin([row["key_hash"] for row in hot_key_counts])
            hot_row_count = sum(row["count"] for row in hot_key_counts) / fraction
        num_slices = max(
            spark.sparkContext.defaultParallelism * _SLICES_PER_CORE,
            int(hot_row_count / threshold),
        )
        return cls(is_hot, min(num_slices, MAX_SLICES))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return (non-hot rows, hot rows). The latter is None if there are no hot keys."""
        if self.is_hot is None:
            return rows, None
        return rows.filter(~self.is_hot), rows.filter(self.is_hot)

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        id_col: str,
        how: str,
    ) -> DataFrame:
        """Perform an inner or left join, salting hot keys with a hash of `id_col`.

        Spark only splits skewed keys at hundreds of megabytes, too high for compute-heavy rows.
        """
        if self.is_hot is None:
            return rows.join(lookup_df, list(keys), how)
        num_salts = F.when(self.is_hot, self.slices).otherwise(1)
        rows = rows.withColumn("_join_slice", F.pmod(F.hash(id_col), num_salts))
        lookup_df = lookup_df.withColumn(
            "_join_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return rows.join(lookup_df, [*keys, "_join_slice"], how).drop("_join_slice")


def prepare_lookup_join(lookup_df: DataFrame) -> DataFrame:
    """Rebalance a lookup table that was just grouped or joined on the upcoming join keys.

    Spark broadcasts the table if it is small enough. Otherwise, skew join optimization requires
    both sides to come directly from a shuffle, which this table would skip without the hint.
    """
    return lookup_df.hint("rebalance")


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate with one row per key, allowing Spark to split skewed keys."""
    return rows.join(prepare_lookup_join(agg_df), list(keys), how)
