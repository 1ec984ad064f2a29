"""Keyed state stored as append-only deltas, with merge-on-read and tiered compaction."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmill.sinks.tables import SnapshotTable

# Number of runs in one tier that are compacted into a single run in the next.
FAN_IN = 8


@dataclass(frozen=True)
class MergeOnReadTable:
    """A merge-on-read table where a delta of k keys appends k rows, regardless of table size.

    `merge` reduces rows to at most one per key and must be commutative and associative. Tier 0
    has one run per delta, and run r of each higher tier compacts runs `FAN_IN * r` to
    `FAN_IN * (r + 1) - 1` of the tier below. After n deltas, write amplification is O(log n), and
    a read opens fewer than `FAN_IN` runs per tier.

    Runs are immutable, so every earlier version stays readable. A run that has been compacted may
    be expired once no stream will resume from before the end of the compacted range.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]

    def next_version(self) -> int:
        """Return the next version, which equals the number of deltas written so far."""
        return self._tier(0).next_version()

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append a delta as the given or next version. An existing version is left unchanged."""
        version = self.next_version() if version is None else version
        schema = self._tier(0).publish(self.merge(rows), version).schema
        tier = 1
        # Exclude the latest delta, so that replaying it never needs a run superseded by compaction.
        while version and version % FAN_IN**tier == 0:
            run = version // FAN_IN**tier - 1
            self._tier(tier).publish(
                self.merge(self._rows(self._folders(tier, run), schema)), run
            )
            tier += 1

    def read(
        self,
        schema: StructType | str | None = None,
        before: int | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read and merge all deltas, or only those below version `before`.

        `schema` is required if the table may be empty. `only` holds the values to keep for a subset
        of the key columns. Other rows are filtered out during the scan, before the merge.
        """
        df = self._rows(self.runs(before), schema)
        return self.merge(
            df if only is None else df.join(only, only.columns, "left_semi")
        )

    def runs(self, before: int | None = None) -> list[str]:
        """Return the paths of the fewest runs covering all deltas, or those below `before`."""
        run_count = self.next_version() if before is None else before
        tier = 0
        paths = []
        while run_count:
            for run in range(run_count - run_count % FAN_IN, run_count):
                paths += self._folders(tier, run)
            run_count, tier = run_count // FAN_IN, tier + 1
        return paths

    def _folders(self, tier: int, run: int) -> list[str]:
        """Return a run's path, or the paths of its source runs if compaction is incomplete."""
        if run_dir := self._tier(tier).folder(run):
            return [run_dir]
        if tier == 0:
            raise FileNotFoundError(f"Increment {run} of {self.path} is missing.")
        source_runs = range(FAN_IN * run, FAN_IN * (run + 1))
        return [
            run_dir
            for source in source_runs
            for run_dir in self._folders(tier - 1, source)
        ]

    def _rows(self, paths: list[str], schema: StructType | str | None) -> DataFrame:
        return self.spark.read.load(paths, "parquet", schema)

    def _tier(self, number: int) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/tier-{number}")
