"""Minimum-cost flow solver for moving bytes from old shards to new ones."""

import numpy as np


def solve_min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the source-to-sink flow matrix that ships all supply at minimum total cost.

    `cost` holds a non-negative integer per (source, sink) pair. The flow is augmented along
    shortest paths in the residual network, found with Bellman-Ford, so every intermediate flow
    has the minimum cost for its value.
    """
    excess = np.array(supply, np.int64)
    spare_capacity = np.array(capacity, np.int64)
    if excess.sum() > spare_capacity.sum():
        raise ValueError(
            f"{excess.sum()} bytes do not fit into capacities of {spare_capacity.sum()}."
        )
    flow = np.zeros(cost.shape, np.int64)

    def augment(path: list[tuple[int, int]]) -> None:
        """Saturate a path of alternating forward and backward edges, listed from sink to source."""
        (_, sink), (source, _) = path[0], path[-1]
        amount = min(
            excess[source], spare_capacity[sink], *(flow[edge] for edge in path[1::2])
        )
        excess[source], spare_capacity[sink] = (
            excess[source] - amount,
            spare_capacity[sink] - amount,
        )
        for i, edge in enumerate(path):
            flow[edge] += -amount if i % 2 else amount

    for edge in zip(*np.nonzero(cost == 0)):
        augment([edge])
    while excess.any():
        source_dist = np.where(excess > 0, 0, np.inf)
        sink_dist = np.full(len(spare_capacity), np.inf)
        prev_sink = np.full(len(excess), -1)
        prev_source = np.full(len(spare_capacity), -1)
        while (
            improved := (forward := source_dist[:, None] + cost).min(axis=0) < sink_dist
        ).any():
            prev_source[improved], sink_dist = forward.argmin(axis=0)[
                improved
            ], forward.min(axis=0)
            backward = np.where(flow > 0, sink_dist - cost, np.inf)
            improved = backward.min(axis=1) < source_dist
            prev_sink[improved] = backward.argmin(axis=1)[improved]
            source_dist = np.minimum(source_dist, backward.min(axis=1))

        sink, path = np.where(spare_capacity > 0, sink_dist, np.inf).argmin(), []
        while sink >= 0:
            source = prev_source[sink]
            path += [(source, sink), (source, prev_sink[source])]
            sink = prev_sink[source]
        augment(path[:-1])
    return flow
