"""Shortest paths in small graphs using bidirectional Dijkstra, with ties broken by edge label."""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple


class Edge(NamedTuple):
    """A weighted, directed edge. Labels are unique among a node's outgoing edges."""

    label: str
    cost: int
    source: int
    target: int


class _Search:
    """The state of one direction, forward or backward, of the bidirectional search."""

    def __init__(self, edges: Iterable[Edge], origin: int, is_forward: bool) -> None:
        self.neighbours: dict[int, list[tuple[int, Edge]]] = defaultdict(list)
        for edge in edges:
            node, neighbour = (
                (edge.source, edge.target) if is_forward else (edge.target, edge.source)
            )
            self.neighbours[node].append((neighbour, edge))
        self.heap = [(0, origin)]
        self.costs = {origin: 0}
        self.settled: set[int] = set()
        # For each node, all (predecessor, edge) pairs that reach it at minimum cost.
        self.arrivals: dict[int, list[tuple[int, Edge]]] = {origin: []}

    def radius(self) -> float:
        """Return the minimum cost in the heap. Every node with a lower cost is already settled."""
        return self.heap[0][0] if self.heap else math.inf

    def advance(self, opposite: "_Search") -> list[Edge]:
        """Settle the nearest node, and return its edges to nodes that the opposite search has settled."""
        cost, node = heapq.heappop(self.heap)
        if node in self.settled:
            return []
        self.settled.add(node)
        for neighbour, edge in self.neighbours[node]:
            new_cost = cost + edge.cost
            if new_cost < self.costs.get(neighbour, math.inf):
                self.costs[neighbour], self.arrivals[neighbour] = new_cost, []
                heapq.heappush(self.heap, (new_cost, neighbour))
            if new_cost == self.costs[neighbour]:
                self.arrivals[neighbour].append((node, edge))
        return [
            edge
            for neighbour, edge in self.neighbours[node]
            if neighbour in opposite.settled
        ]

    def edges_towards(self, nodes: set[int]) -> set[Edge]:
        """Return the edges on all shortest paths between the origin and the given settled nodes."""
        edges = set()
        visited = set(nodes)
        stack = list(nodes)
        while stack:
            for predecessor, edge in self.arrivals[stack.pop()]:
                edges.add(edge)
                if predecessor not in visited:
                    visited.add(predecessor)
                    stack.append(predecessor)
        return edges


def find_shortest_path(
    edges: list[Edge], source: int, target: int
) -> list[Edge] | None:
    """Return the shortest path between two distinct nodes, or None if there is no path.

    Ties are broken lexicographically by label. Zero-cost edges are allowed, but zero-cost cycles are not.
    The searches continue after they first meet, until the sum of their radii exceeds the best cost.
    By then, an edge connecting the two searches has been found on every shortest path.
    """
    forward = _Search(edges, source, True)
    backward = _Search(edges, target, False)
    forward.advance(backward)
    best_cost, meeting_edges = math.inf, []
    search, opposite = backward, forward
    while search.heap and forward.radius() + backward.radius() <= best_cost:
        for edge in search.advance(opposite):
            cost = forward.costs[edge.source] + edge.cost + backward.costs[edge.target]
            if cost < best_cost:
                best_cost, meeting_edges = cost, []
            if cost == best_cost:
                meeting_edges.append(edge)
        search, opposite = opposite, search
    if not meeting_edges:
        return None

    # Reconstructing the full path through each meeting edge would take quadratic memory. Instead, find the
    # lexicographically smallest path by greedily following the smallest label among the shortest-path edges.
    shortest_path_edges = {
        *forward.edges_towards({edge.source for edge in meeting_edges}),
        *meeting_edges,
        *backward.edges_towards({edge.target for edge in meeting_edges}),
    }
    min_edge_by_source = {
        edge.source: edge for edge in sorted(shortest_path_edges, reverse=True)
    }
    path = [min_edge_by_source[source]]
    while path[-1].target != target:
        path.append(min_edge_by_source[path[-1].target])
    return path
