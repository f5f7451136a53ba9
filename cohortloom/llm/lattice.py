"""Shortest paths through a layered lattice, using bidirectional Dijkstra search.

A layer is a set of edges from the states before it to the states after it. Costs may be zero. The
labels of each state's outgoing edges are prefix-free, so concatenating the labels along a path
identifies it uniquely. This concatenation is the path's audit string.
"""

import math
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple


class Edge(NamedTuple):
    """A weighted, labelled state transition in a layer."""

    source: int
    target: int
    cost: int
    label: str


Layer = Sequence[Edge]


class _SearchFrontier:
    """One direction of the search, tracking the minimum (cost, audit string) per reached node.

    A node is a (depth, state) pair, with depth counted in layers from this direction's start. Nodes
    of equal cost are settled in depth order, so all their predecessors are settled before them.
    """

    def __init__(self, layers: Sequence[Layer], state: int, backward: bool) -> None:
        self.layers = layers[::-1] if backward else layers
        self.backward = backward
        self.reached = {(0, state): (0, "")}
        self.heap = [(0, 0, state)]

    def settle_next(self) -> Iterator[tuple[int, int]]:
        """Settle the lowest-cost open node and yield the neighbours whose best path improved."""
        cost, depth, state = heappop(self.heap)
        best_cost, audit = self.reached[depth, state]
        if cost > best_cost or depth == len(self.layers):
            return
        for source, target, edge_cost, label in self.layers[depth]:
            if state != (target if self.backward else source):
                continue
            node = (depth + 1, source if self.backward else target)
            candidate = (
                cost + edge_cost,
                label + audit if self.backward else audit + label,
            )
            current_best = self.reached.get(node, (math.inf, ""))
            if candidate < current_best:
                self.reached[node] = candidate
                if candidate[0] < current_best[0]:
                    heappush(self.heap, (candidate[0], *node))
                yield node


def find_shortest_path(
    layers: Sequence[Layer], start: int, end: int
) -> tuple[int, str] | None:
    """Return the cost and audit string of the shortest path from state ``start`` to ``end``.

    Ties go to the lexicographically smallest audit string. The first path where the two searches
    meet may not win that tie-break, so they continue until no remaining path can match the best
    cost. ``layers`` must not be empty. Returns None if there is no path.
    """
    fwd = _SearchFrontier(layers, start, False)
    bwd = _SearchFrontier(layers, end, True)
    best = (math.inf, "")
    while fwd.heap and bwd.heap and fwd.heap[0][0] + bwd.heap[0][0] <= best[0]:
        frontier = fwd if fwd.heap[0] <= bwd.heap[0] else bwd
        for depth, state in frontier.settle_next():
            fwd_depth = len(layers) - depth if frontier.backward else depth
            prefix = fwd.reached.get((fwd_depth, state))
            suffix = bwd.reached.get((len(layers) - fwd_depth, state))
            if prefix and suffix:
                best = min(best, (prefix[0] + suffix[0], prefix[1] + suffix[1]))
    return None if best[0] == math.inf else best


def trace_path(layers: Sequence[Layer], state: int, audit: str) -> Iterator[Edge]:
    """Reconstruct a path from its audit string, yielding one edge per layer."""
    offset = 0
    for layer in layers:
        outgoing = (edge for edge in layer if edge.source == state)
        (edge,) = (edge for edge in outgoing if audit.startswith(edge.label, offset))
        state, offset = edge.target, offset + len(edge.label)
        yield edge


def contract_layers(layers: Sequence[Layer]) -> Layer:
    """Contract ``layers`` into one layer, with an edge for each source-target shortest path.

    Each label is one character encoding the rank of the path's audit string, which preserves the
    sort order of all audit strings.
    """
    sources = {edge.source for edge in layers[0]}
    targets = {edge.target for edge in layers[-1]}
    paths = sorted(
        (path[1], source, target, path[0])
        for source in sources
        for target in targets
        if (path := find_shortest_path(layers, source, target))
    )
    return [Edge(*path[1:], chr(rank)) for rank, path in enumerate(paths, ord("A"))]
