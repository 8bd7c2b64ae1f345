"""Minimum-cost binary labelling of a small graph, solved as a minimum s-t cut."""

from collections import deque
from collections.abc import Iterable, Sequence
from itertools import pairwise


class _ResidualNetwork:
    """Residual graph. A node's ``excess`` is its source capacity minus its sink capacity."""

    def __init__(
        self, preferences: Sequence[int], edges: Iterable[tuple[int, int, int]]
    ):
        self.excess = list(preferences)
        self.capacity: list[dict[int, int]] = [{} for _ in preferences]
        for a, b, weight in edges:
            self.capacity[a][b] = self.capacity[b][a] = (
                self.capacity[a].get(b, 0) + weight
            )

    def levels(self) -> list[int]:
        """Return each node's BFS distance from the source, or 0 if it is unreachable."""
        levels = [int(excess > 0) for excess in self.excess]
        queue = deque(node for node, level in enumerate(levels) if level)
        while queue:
            node = queue.popleft()
            for neighbor, capacity in self.capacity[node].items():
                if capacity and not levels[neighbor]:
                    levels[neighbor] = levels[node] + 1
                    queue.append(neighbor)
        return levels

    def drain(self, start: int, levels: list[int]) -> None:
        """Push flow from ``start`` through the level graph until no augmenting path remains."""
        path = [start]
        while path and self.excess[start]:
            node = path[-1]
            if self.excess[node] < 0:
                self._augment(path)
                continue
            for neighbor, capacity in self.capacity[node].items():
                if capacity and levels[neighbor] == len(path) + 1:
                    path.append(neighbor)
                    break
            else:
                levels[path.pop()] = 0

    def _augment(self, path: list[int]) -> None:
        """Push the bottleneck flow along ``path`` and truncate it at the first saturated edge."""
        path_edges = list(pairwise(path))
        capacities = [self.capacity[a][b] for a, b in path_edges]
        flow = min(self.excess[path[0]], -self.excess[path[-1]], *capacities)
        self.excess[path[0]] -= flow
        self.excess[path[-1]] += flow
        for a, b in path_edges:
            self.capacity[a][b] -= flow
            self.capacity[b][a] += flow
        if flow in capacities:
            del path[capacities.index(flow) + 1 :]


def minimum_cut(
    preferences: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the node labels that minimize total cost, using Dinic's max-flow algorithm.

    A positive preference is the cost of labelling a node False, and the magnitude of a negative
    one is the cost of labelling it True. An edge ``(a, b, weight)`` costs its weight if the two
    labels differ. Ties resolve to False.
    """
    network = _ResidualNetwork(preferences, edges)
    while True:
        levels = network.levels()
        if not any(
            levels[node] for node, excess in enumerate(network.excess) if excess < 0
        ):
            return list(map(bool, levels))
        for node, level in enumerate(levels):
            if level == 1:
                network.drain(node, levels)
