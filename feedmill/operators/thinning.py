"""Per-key debouncing: keep one row per cooldown, where only kept rows start a new cooldown."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.operators.chains import find_reachable_nodes
from feedmill.operators.folds import fold
from feedmill.operators.machines import Cooldown
from feedmill.operators.skew import HotKeys, join_aggregate
from feedmill.operators.timeline import LastValue, Timeline
from feedmill.session import materialize


def debounce(
    df: DataFrame, keys: Sequence[str], time_col: str, id_col: str, cooldown: timedelta
) -> DataFrame:
    """Add `kept_id`: the row's own ID if kept, otherwise the ID of the row that suppresses it.

    Rows are ordered by time, then ID, within each key. The first row is kept, as is any row at
    least `cooldown` after the last kept row. Duplicate rows are dropped.
    """
    cooldown_micros = cooldown // timedelta(microseconds=1)
    if cooldown_micros <= 0:
        raise ValueError("The pause must be positive.")
    hot_keys = HotKeys.find(df, keys)
    non_hot_df, hot_df = hot_keys.split(df.withColumn("_at", F.unix_micros(time_col)))
    timeline = Timeline.of(non_hot_df, keys, ["_at", id_col], HotKeys())
    # Fast path: most keys span less than one cooldown, so only their first row is kept.
    window = Window.partitionBy(*keys).orderBy("_at", id_col)
    last_at = F.last("_at").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    spans_df = timeline.whole.withColumns(
        {
            "kept_id": F.first(id_col).over(window),
            "_brief": last_at - F.first("_at").over(window) < cooldown_micros,
        }
    )
    long_span_timeline = replace(timeline, whole=spans_df.filter(~F.col("_brief")))
    debounced_df = (
        fold(long_span_timeline, _cooldown=Cooldown(("_at", id_col), cooldown_micros))
        .rows.withColumn("kept_id", F.col("_cooldown.kept_id"))
        .drop("_cooldown")
        .unionByName(spans_df.filter("_brief"))
        .drop("_brief")
    )
    if hot_df is not None:
        debounced_df = debounced_df.unionByName(
            _debounce_hot_keys(hot_df, keys, id_col, cooldown_micros, hot_keys.slices)
        )
    return debounced_df.drop("_at")


def _debounce_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    cooldown_micros: int,
    num_slices: int,
) -> DataFrame:
    """Debounce hot keys using graph reachability.

    Each timestamp links to the first one at least a cooldown later, and the kept rows are those
    reachable from the key's earliest timestamp. A fold is unsuitable because a long cooldown can
    span many slices, so there is no compact per-slice summary.
    """
    all_hot = HotKeys(F.lit(True), num_slices)
    df = materialize(df.withColumn("_key", F.struct(*keys)))
    nodes_df = materialize(
        df.groupBy("_key", F.col("_at").alias("node")).agg(
            F.min(id_col).alias("kept_id")
        )
    )
    # In reverse time order, the last node seen at a cooldown's end is the first at or after it.
    markers = F.array(
        F.struct((-F.col("node")).alias("_back"), F.lit(False).alias("_pause_end")),
        F.struct(
            (-F.col("node") - cooldown_micros).alias("_back"),
            F.lit(True).alias("_pause_end"),
        ),
    )
    markers_df = nodes_df.select("_key", "node", F.inline(markers))
    edges_df = (
        Timeline.of(markers_df, ["_key"], ["_back", "_pause_end"], all_hot)
        .running(successor=LastValue(F.when(~F.col("_pause_end"), F.col("node"))))
        .rows.filter("_pause_end")
    )
    start_nodes_df = nodes_df.groupBy("_key").agg(F.min("node").alias("node"))
    reachable_df = nodes_df.join(
        find_reachable_nodes(start_nodes_df, edges_df, ["_key"]),
        ["_key", "node"],
        "left_semi",
    )
    flagged_df = join_aggregate(
        df, reachable_df.withColumnRenamed("node", "_at"), ["_key", "_at"], "left"
    )
    timeline = Timeline.of(flagged_df, ["_key"], ["_at", id_col], all_hot)
    return timeline.running(kept_id=LastValue(F.col("kept_id"))).rows.drop("_key")
