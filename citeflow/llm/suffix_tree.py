"""Longest common extension (LCE) queries within one document, backed by a suffix tree.

The tree is built in linear time (Ukkonen, 1995). The longest common prefix of two suffixes is the
string depth of their leaves' lowest common ancestor (LCA). That is a range minimum query over an
Euler tour, which a sparse table answers in constant time (Bender and Farach-Colton, 2000).
"""

import numpy as np

END = -1


class LongestCommonExtensions:
    """Index for the longest common prefix of any two distinct suffixes, including the empty suffix.

    Symbols must be non-negative.
    """

    def __init__(self, symbols: list[int]) -> None:
        parents, depths, leaf_parents = _build_suffix_tree([*symbols, END])
        tour, first_visits = _euler_tour(parents, depths)
        # Two leaves have the same LCA as their parents, so the tour can skip leaves.
        self._visits = np.array(first_visits)[leaf_parents]
        self._minima = np.empty((len(tour).bit_length(), len(tour)), np.int32)
        self._minima[:] = tour
        for level in range(1, len(self._minima)):
            prev_level = self._minima[level - 1]
            half = 1 << (level - 1)
            np.minimum(
                prev_level[:-half], prev_level[half:], out=self._minima[level, :-half]
            )

    def length(self, left_pos: int, right_pos: int) -> int:
        """Return the length of the longest common prefix of the suffixes at the two positions."""
        low, high = sorted((self._visits.item(left_pos), self._visits.item(right_pos)))
        level = (high - low + 1).bit_length() - 1
        return min(
            self._minima.item(level, low),
            self._minima.item(level, high + 1 - (1 << level)),
        )

    def lengths(
        self, left_positions: np.ndarray, right_positions: np.ndarray
    ) -> np.ndarray:
        """Compute ``length`` for arrays of positions in one vectorised call."""
        left_visits = self._visits[left_positions]
        right_visits = self._visits[right_positions]
        low = np.minimum(left_visits, right_visits)
        end = np.maximum(left_visits, right_visits) + 1
        level = np.frexp(end - low)[1] - 1
        return np.minimum(
            self._minima[level, low], self._minima[level, end - (1 << level)]
        )


def _build_suffix_tree(text: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Return the parent and string depth of each internal node, and the parent of each suffix's leaf.

    Node 0 is the root. A node's path label is ``text[start : start + depth]``. In ``children``, the
    leaf of suffix ``i`` is encoded as ``~i``. ``suffix`` is the start of the longest suffix that has
    no leaf yet, and ``active_node`` lies on its path.
    """
    children: list[dict[int, int]] = [{}]
    parents = [0]
    depths = [0]
    starts = [0]
    suffix_links = [0]
    leaf_parents = [0] * len(text)
    active_node = suffix = 0
    for position, symbol in enumerate(text):
        pending_link_node = 0
        while suffix <= position:
            match_length = position - suffix
            edge_symbol = text[suffix + depths[active_node]]
            child = children[active_node].get(edge_symbol)
            branch_node = active_node
            if child is not None:
                if child > 0 and depths[child] <= match_length:
                    active_node = child
                    continue
                expected_symbol = text[
                    (starts[child] if child > 0 else ~child) + match_length
                ]
                if expected_symbol == symbol:
                    if pending_link_node:
                        suffix_links[pending_link_node] = active_node
                    break
                branch_node = children[active_node][edge_symbol] = len(children)
                children.append({expected_symbol: child})
                parents.append(active_node)
                depths.append(match_length)
                starts.append(suffix)
                suffix_links.append(0)
                if child > 0:
                    parents[child] = branch_node
                else:
                    leaf_parents[~child] = branch_node
            children[branch_node][symbol] = ~suffix
            leaf_parents[suffix] = branch_node
            if pending_link_node:
                suffix_links[pending_link_node] = branch_node
            pending_link_node = branch_node
            active_node = suffix_links[active_node]
            suffix += 1
    return parents, depths, leaf_parents


def _euler_tour(parents: list[int], depths: list[int]) -> tuple[list[int], list[int]]:
    """Return the node depths along an Euler tour of the tree, and the index of each node's first visit."""
    unvisited_children: list[list[int]] = [[] for _ in parents]
    for node in range(1, len(parents)):
        unvisited_children[parents[node]].append(node)
    node = 0
    tour = [0]
    first_visits = [0] * len(parents)
    for step in range(1, 2 * len(parents) - 1):
        if unvisited_children[node]:
            node = unvisited_children[node].pop()
            first_visits[node] = step
        else:
            node = parents[node]
        tour.append(depths[node])
    return tour, first_visits
