"""Minimum-cost flow solver for the transportation problem, using successive shortest paths."""

import numpy as np

_INFINITE_COST = np.iinfo(np.int64).max // 4


def solve_min_cost_flow(
    supplies: np.ndarray, demands: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the source-to-sink flow matrix that routes all supply at minimum total cost.

    ``costs[i, j]`` is the non-negative integer cost per unit from source ``i`` to sink ``j``. No sink receives more
    than its demand. Ties between equal-cost edges are broken by index.
    """
    if supplies.sum() > demands.sum() or (costs < 0).any():
        raise ValueError(
            "the demands must cover the supplies, and no cost may be negative"
        )
    flow = np.zeros(costs.shape, np.int64)
    excess = supplies.astype(np.int64)
    deficit = demands.astype(np.int64)

    def augment_flow(
        forward_edges: list[tuple[int, int]], reverse_edges: list[tuple[int, int]]
    ) -> None:
        (_, sink), (source, _) = forward_edges[0], forward_edges[-1]
        amount = min(
            excess[source], deficit[sink], *(flow[edge] for edge in reverse_edges)
        )
        excess[source] -= amount
        deficit[sink] -= amount
        for edge in forward_edges:
            flow[edge] += amount
        for edge in reverse_edges:
            flow[edge] -= amount

    for source, sink in np.argwhere(costs == 0):
        augment_flow([(source, sink)], [])
    while excess.any():
        augment_flow(*_shortest_path(costs, flow, excess > 0, deficit > 0))
    return flow


def _shortest_path(
    costs: np.ndarray, flow: np.ndarray, has_excess: np.ndarray, has_deficit: np.ndarray
) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Return the forward and reverse edges of the shortest augmenting path, from sink to source (Bellman-Ford)."""
    source_dist = np.where(has_excess, 0, _INFINITE_COST)
    sink_dist = np.full(len(has_deficit), _INFINITE_COST)
    source_pred = np.full(len(has_excess), -1)
    sink_pred = np.full(len(has_deficit), -1)

    def relax(dist: np.ndarray, pred: np.ndarray, candidates: np.ndarray) -> bool:
        improved = candidates.min(axis=1) < dist
        dist[improved], pred[improved] = candidates[improved].min(axis=1), candidates[
            improved
        ].argmin(axis=1)
        return bool(improved.any())

    while relax(sink_dist, sink_pred, source_dist + costs.T):
        relax(
            source_dist,
            source_pred,
            np.where(flow > 0, sink_dist - costs, _INFINITE_COST),
        )

    forward_edges = []
    reverse_edges = []
    sink = np.where(has_deficit, sink_dist, _INFINITE_COST).argmin()
    while True:
        source = sink_pred[sink]
        forward_edges.append((source, sink))
        sink = source_pred[source]
        if sink < 0:
            return forward_edges, reverse_edges
        reverse_edges.append((source, sink))
