"""Skew-aware running aggregates per key.

Each non-hot key uses a single window partition. Hot keys are range-partitioned into slices. Each
slice is aggregated independently, then merged with the partial aggregates of preceding slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedmill.functions.arrays import as_struct
from feedmill.operators.skew import HotKeys
from feedmill.session import materialize

# Holds the hot key and slice number in one struct so that windows and joins share a shuffle.
SLICE_COLUMN = "_slice"


class RunningAggregate(Protocol):
    """A running aggregate that can be computed slice by slice."""

    def within(self, window: WindowSpec) -> Column:
        """Return the local running value within a single key or slice."""

    def summary(self, order_cols: Sequence[str]) -> Column:
        """Return a slice's partial aggregate, to be carried over to later slices."""

    def carried(self, summary_col: str, window: WindowSpec) -> Column:
        """Combine the partial aggregates of a key's preceding slices."""

    def merge(self, local_value: Column, carry: Column) -> Column:
        """Merge the local and carried values into the running value across all of a key's slices."""


@dataclass(frozen=True, eq=False)
class RunningSum:
    """The cumulative sum through the current row, or 0 until the first non-null value."""

    value: Column

    def within(self, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(self.value).over(_cumulative_frame(window, 0)), F.lit(0)
        )

    def summary(self, order_cols: Sequence[str]) -> Column:
        return F.sum(self.value)

    def carried(self, summary_col: str, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(summary_col).over(_cumulative_frame(window, -1)), F.lit(0)
        )

    def merge(self, local_value: Column, carry: Column) -> Column:
        return local_value + carry


@dataclass(frozen=True, eq=False)
class LastValue:
    """The last non-null value up to and including the current row (forward fill)."""

    value: Column
    last_row = 0

    def within(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            _cumulative_frame(window, self.last_row)
        )

    def summary(self, order_cols: Sequence[str]) -> Column:
        return F.max_by(
            self.value, F.when(F.isnotnull(self.value), F.struct(*order_cols))
        )

    def carried(self, summary_col: str, window: WindowSpec) -> Column:
        return F.last(summary_col, ignorenulls=True).over(_cumulative_frame(window, -1))

    def merge(self, local_value: Column, carry: Column) -> Column:
        return F.coalesce(local_value, carry)


class PreviousValue(LastValue):
    """The last non-null value before the current row."""

    last_row = -1


def position() -> RunningSum:
    """Return a running aggregate for the 1-based row number within each key."""
    return RunningSum(F.lit(1))


@dataclass(frozen=True, eq=False)
class Timeline:
    """Ordered rows per key. `whole` holds non-hot keys and `sliced` holds hot keys."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> "Timeline":
        """Partition rows by key and deduplicate on the key and ordering columns.

        Deduplication and all later steps share one shuffle. Pass `hot_keys` if `df` is expensive
        to compute, since detecting them requires an extra scan.
        """
        dedup_cols = [*keys, *order_cols]
        hot_keys = hot_keys or HotKeys.find(df, keys)
        non_hot_df, hot_df = hot_keys.split(df)
        if hot_df is not None:
            # Every job resamples the range boundaries, so materialize to keep the slices stable.
            partitioned_df = hot_df.dropDuplicates(dedup_cols).repartitionByRange(
                hot_keys.slices, *dedup_cols
            )
            hot_df = materialize(
                partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
            )
            hot_df = hot_df.withColumn(SLICE_COLUMN, F.struct(*keys, SLICE_COLUMN))
        return cls(
            tuple(keys),
            tuple(order_cols),
            non_hot_df.repartition(*keys).dropDuplicates(dedup_cols),
            hot_df,
        )

    @property
    def rows(self) -> DataFrame:
        """The union of hot and non-hot rows, including any added columns."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(SLICE_COLUMN))
        )

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add columns computed from row-level expressions."""
        hot_df = None if self.sliced is None else self.sliced.withColumns(columns)
        return replace(self, whole=self.whole.withColumns(columns), sliced=hot_df)

    def running(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add one column per running aggregate."""
        non_hot_df = self._windowed(self.whole, self.keys, aggregates)
        if self.sliced is None:
            return replace(self, whole=non_hot_df)

        carry_window = Window.partitionBy(
            *(F.col(SLICE_COLUMN)[key] for key in self.keys)
        ).orderBy(SLICE_COLUMN)
        carry = as_struct(
            {name: agg.carried(name, carry_window) for name, agg in aggregates.items()}
        )
        carry_df = (
            self.sliced.groupBy(SLICE_COLUMN)
            .agg(
                *(
                    agg.summary(self.order).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .select(SLICE_COLUMN, carry.alias("_carried"))
        )
        merged_cols = {
            name: agg.merge(F.col(name), F.col("_carried")[name])
            for name, agg in aggregates.items()
        }
        local_agg_df = self._windowed(self.sliced, [SLICE_COLUMN], aggregates)
        hot_df = (
            local_agg_df.join(carry_df, SLICE_COLUMN)
            .withColumns(merged_cols)
            .drop("_carried")
        )
        return replace(self, whole=non_hot_df, sliced=hot_df)

    def _windowed(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        aggregates: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return df.withColumns(
            {name: agg.within(window) for name, agg in aggregates.items()}
        )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    latest_row = F.max_by(F.struct(*df.columns), F.struct(*order_cols))
    return df.groupBy(*keys).agg(latest_row.alias("last")).select("last.*")


def _cumulative_frame(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)
