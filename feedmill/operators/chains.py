"""Traverse chains of rows that each reference one successor, e.g. linked pages or parent APIs."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.skew import HotKeys, join_aggregate
from feedmill.session import materialize

# A non-hot chain is collected into one array, so no setting may let it grow much beyond this.
MAX_IN_MEMORY_CHAIN_LENGTH = 100_000


def walk_chains(links: DataFrame, keys: Sequence[str], hot_keys: HotKeys) -> DataFrame:
    """Traverse each key's chain from its start until it ends, hits a missing node or cycles.

    `links` has one row per key and `node`, with its `successor` and a `start_rank`; traversal
    starts at the lowest non-null rank. Visited rows are returned with a zero-based `hop` and an
    `ending`, which is null except on the last row: END if it has no successor, GAP if the
    successor does not exist, LOOP if the successor was already visited.
    """
    short_chains, long_chains = hot_keys.split(links)
    visited = _walk_in_memory(short_chains, keys)
    return (
        visited
        if long_chains is None
        else visited.unionByName(_walk_by_doubling(long_chains, keys))
    )


def find_reachable_nodes(
    start_nodes: DataFrame, links: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each `node` reachable from the start nodes and its `hop`, for chains of any length.

    Uses pointer doubling: each iteration doubles both the visited range and the jump length, so a
    chain of n rows takes log2(n) joins and is never collected into a single task.
    """
    node_key = [*keys, "node"]
    visited = materialize(
        start_nodes.select(*node_key, F.lit(0).cast("bigint").alias("hop"))
    )
    jumps = links.where(F.isnotnull("successor")).select(*node_key, "successor")
    stride = 1
    while not visited.where(F.col("hop") == stride - 1).isEmpty():
        jumps = materialize(jumps)
        next_nodes = visited.join(jumps, node_key).select(
            *keys, "successor", F.col("hop") + stride
        )
        visited = materialize(
            visited.union(next_nodes).groupBy(*node_key).agg(F.min("hop").alias("hop"))
        )
        midpoints = jumps.withColumnsRenamed({"node": "origin", "successor": "node"})
        jumps = midpoints.join(jumps, node_key).select(
            *keys, F.col("origin").alias("node"), "successor"
        )
        stride *= 2
    return visited


def find_roots(parents: DataFrame) -> DataFrame:
    """Follow `parent` references to compute the `verdict`, `root` and `depth` of each `node`.

    The verdict is OK if a node without a parent is reached, MISSING_PARENT if a referenced parent
    does not exist, and CYCLE otherwise. Each iteration doubles the distance covered. Once an
    iteration resolves no nodes, the remaining ones are in a cycle or lead into one.
    """
    is_root = F.isnull("parent")
    state = materialize(
        parents.select(
            "node",
            F.coalesce("parent", "node").alias("top"),
            F.when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
            F.when(is_root, "OK").alias("verdict"),
        )
    )
    unresolved_count = state.where(F.isnull("verdict")).count()
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        ancestors = state.select(
            F.col("node").alias("top"), F.struct("top", "depth", "verdict").alias("up")
        )
        updates = (
            state.where(F.isnull("verdict"))
            .join(ancestors, "top", "left")
            .select(
                "node",
                "up.top",
                F.col("depth") + F.col("up.depth"),
                F.when(F.isnull("up"), "MISSING_PARENT").otherwise(F.col("up.verdict")),
            )
        )
        state = materialize(
            state.where(F.isnotnull("verdict")).union(updates).hint("rebalance")
        )
        unresolved_count, previous_count = (
            state.where(F.isnull("verdict")).count(),
            unresolved_count,
        )
    has_root = F.col("verdict") == "OK"
    return state.select(
        "node",
        F.coalesce("verdict", F.lit("CYCLE")).alias("verdict"),
        F.when(has_root, F.col("top")).alias("root"),
        F.when(has_root, F.col("depth")).alias("depth"),
    )


def _walk_in_memory(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Traverse chains that are known to be short by collecting each into one array."""
    value_columns = [
        "start_rank",
        *(name for name in links.columns if name not in (*keys, "start_rank")),
    ]
    sorted_links = F.sort_array(
        F.collect_list(F.struct(F.isnull("start_rank"), *value_columns))
    )
    chain, path = F.col("_chain"), F.col("_path")
    traverse_udf = F.pandas_udf(_traverse_chains, "array<int>")

    def build_hop(index: Column, hop: Column) -> Column:
        link = F.get(chain, index)
        successor_exists = F.array_contains(chain["node"], link["successor"])
        ending = _classify_chain_end(
            hop == F.size(path) - 1, link["successor"], successor_exists
        )
        return F.struct(
            link.alias("link"), hop.cast("bigint").alias("hop"), ending.alias("ending")
        )

    return (
        links.groupBy(*keys)
        .agg(sorted_links.alias("_chain"))
        .where(F.isnotnull(F.get(chain, 0)["start_rank"]))
        .withColumn("_path", traverse_udf(chain["node"], chain["successor"]))
        .select(*keys, F.inline(F.transform(path, build_hop)))
        .select(*keys, *(f"link.{name}" for name in value_columns), "hop", "ending")
    )


def _traverse_chains(nodes: pd.Series, successors: pd.Series) -> pd.Series:
    def traverse(
        node_ids: Sequence[str], successor_ids: Sequence[str | None]
    ) -> list[int]:
        unvisited = {node_id: index for index, node_id in enumerate(node_ids)}
        visited, node_id = [], node_ids[0]
        while node_id in unvisited:
            visited.append(unvisited.pop(node_id))
            node_id = successor_ids[visited[-1]]
        return visited

    return pd.Series(
        [traverse(*chain) for chain in zip(nodes, successors)], dtype=object
    )


def _walk_by_doubling(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    links = materialize(links)
    start_nodes = (
        links.groupBy(*keys).agg(F.min_by("node", "start_rank").alias("node")).dropna()
    )
    visited = materialize(
        links.join(find_reachable_nodes(start_nodes, links, keys), [*keys, "node"])
    )
    known_nodes = links.select(
        *keys, F.col("node").alias("successor"), F.lit(True).alias("_known")
    )
    chain_ends = (
        visited.groupBy(*keys)
        .agg(
            F.max("hop").alias("_last_hop"),
            F.max_by("successor", "hop").alias("successor"),
        )
        .join(known_nodes, [*keys, "successor"], "left")
        .drop("successor")
    )
    ending = _classify_chain_end(
        F.col("hop") == F.col("_last_hop"), F.col("successor"), F.col("_known")
    )
    return (
        join_aggregate(visited, chain_ends, keys)
        .withColumn("ending", ending)
        .drop("_last_hop", "_known")
    )


def _classify_chain_end(
    is_last: Column, successor: Column, successor_exists: Column
) -> Column:
    return F.when(
        is_last,
        F.when(F.isnull(successor), "END")
        .when(successor_exists, "LOOP")
        .otherwise("GAP"),
    )
