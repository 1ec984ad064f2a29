"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm import buckets
from feedmill.llm.buckets import Batches
from feedmill.llm.corpus import Materializer
from feedmill.operators.skew import prepare_lookup_join


def connected_components(pairs_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each `node` to its smallest reachable node ID as `component`. Root nodes are omitted.

    `pairs_df` is an edge list with two columns of node IDs. Each step is a min aggregation and a
    join, so nodes may have any degree, and a path of n nodes takes about log n iterations. Before
    each iteration, tasks contract their edges locally in bounded chunks, which saves many of them.
    """
    edges_df = materialize(pairs_df.toDF("node", "component"))
    while True:
        num_partitions = edges_df.count() // buckets.RECORDS + 1
        edges_df = materialize(
            edges_df.coalesce(num_partitions).mapInArrow(
                _contract, "node BIGINT, component BIGINT"
            )
        )
        if num_partitions == 1:
            return edges_df
        edges_df = edges_df.distinct()
        if _is_star_forest(edges_df):
            return materialize(edges_df)
        min_neighbors_df = _min_neighbors(edges_df).withColumnRenamed(
            "node", "component"
        )
        large_star_df = edges_df.join(min_neighbors_df, "component", "left").select(
            "node", F.coalesce("lowest", "component").alias("component")
        )
        min_neighbors_df = _min_neighbors(large_star_df)
        small_star_df = min_neighbors_df.union(
            large_star_df.join(min_neighbors_df, "node").select("component", "lowest")
        )
        edges_df = materialize(
            small_star_df.toDF("node", "component")
            .filter("node != component")
            .distinct()
        )


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of an in-memory edge list and each one's smallest reachable ID."""
    nodes, endpoints = np.unique(np.append(src, dst), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract(batches: Batches) -> Batches:
    for endpoints in buckets.coalesce_chunks(
        tuple(column.to_numpy() for column in batch.columns) for batch in batches
    ):
        yield pa.record_batch(list(local_components(*endpoints)), ["node", "component"])


def _min_neighbors(edges_df: DataFrame) -> DataFrame:
    return prepare_lookup_join(
        edges_df.groupBy("node").agg(F.min("component").alias("lowest"))
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, component, false) AS (node, points)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees_df.filter("points AND edges > 1").count() == 0
