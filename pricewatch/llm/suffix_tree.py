"""Constant-time longest common extension (LCE) queries using a suffix tree.

The tree is built online (Ukkonen, "On-line construction of suffix trees", 1995). The longest common prefix length of
two suffixes is the string depth of their leaves' lowest common ancestor, found by a range minimum query over an Euler
tour (Bender and Farach-Colton, "The LCA Problem Revisited", 2000).
"""

from array import array

import numpy as np


class SuffixTree:
    """Suffix tree over positive integer symbols, terminated by a sentinel that sorts before all of them.

    ``ranks`` holds the lexicographic rank of each suffix; its last entry is for the sentinel-only suffix.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        num_leaves = len(symbols) + 1
        first_visits, tour_depths = _euler_tour(
            *_build_tree(array("i", np.append(symbols, 0).astype(np.int32).tobytes()))
        )
        suffix_array = np.argsort(first_visits[:num_leaves])
        self.ranks = np.empty(num_leaves, np.int32)
        self.ranks[suffix_array] = np.arange(num_leaves)
        self._least_depths = _sparse_table(
            np.minimum.reduceat(tour_depths, first_visits[suffix_array])
        )

    def common_extensions(
        self, left_positions: np.ndarray, right_positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at each pair of distinct positions."""
        left_ranks = self.ranks[left_positions]
        right_ranks = self.ranks[right_positions]
        low = np.minimum(left_ranks, right_ranks)
        high = np.maximum(left_ranks, right_ranks)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._least_depths[level, low],
            self._least_depths[level, high - (1 << level)],
        )


def _build_tree(text: array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each edge's parent and child, sorted by parent and label, and each internal node's string depth.

    Leaves are numbered by suffix position, followed by the root and the other internal nodes. A node's path label is
    the ``depth`` symbols from its ``start``; a leaf's grows with the text. The two initial edges of an internal node
    are adjacent in the edge arrays. Only additional edges, which are rare in repetitive text, need a dictionary.
    """
    root, alphabet_size = len(text), max(text) + 1
    start = array("i", range(root + 1))
    suffix_link = array("i", [root]) * (root + 1)
    depth = suffix_link[:root] + array("i", [0])
    first_edge = array("i", [0]) * (root + 1)
    # The root's two initial edges are placeholders whose label never matches.
    parents, labels, children = (array("i", [-1, -1]) for _ in range(3))
    overflow_edges, node, suffix = {}, root, 0
    for end, symbol in enumerate(text):
        # Internal node that still needs a suffix link. Leaf 0 means none, since leaf links are never followed.
        pending_node = 0
        while suffix <= end:
            match_len = end - suffix
            label = text[suffix + depth[node]]
            edge = first_edge[node]
            if labels[edge] != label and labels[edge := edge + 1] != label:
                edge = overflow_edges.setdefault(
                    node * alphabet_size + label, len(labels)
                )
            if edge == len(labels):
                parent, suffix_link[pending_node], pending_node = node, node, 0
            elif depth[child := children[edge]] <= match_len:
                node = child
                continue
            elif (expected := text[start[child] + match_len]) == symbol:
                suffix_link[pending_node] = node
                break
            else:
                parent = children[edge] = suffix_link[pending_node] = pending_node = (
                    len(depth)
                )
                start.append(suffix)
                depth.append(match_len)
                suffix_link.append(root)
                first_edge.append(len(labels))
                parents.append(parent)
                labels.append(expected)
                children.append(child)
            parents.append(parent)
            labels.append(symbol)
            children.append(suffix)
            node, suffix = suffix_link[node], suffix + 1

    edge_order = np.lexsort((labels, parents))[2:]
    return (
        np.asarray(parents)[edge_order],
        np.asarray(children)[edge_order],
        np.asarray(depth),
    )


def _euler_tour(
    parents: np.ndarray, children: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the step at which the Euler tour first visits each node, and the depth at each step.

    Arc ``v`` enters node ``v``, and arc ``num_nodes + v`` returns to its parent. The arcs form a linked list that is
    ranked by pointer jumping, which avoids recursing to the depth of the tree.
    """
    num_nodes, root = len(depths), parents[0]
    is_first_child = np.diff(parents, prepend=-1) != 0
    successors = np.tile(np.arange(num_nodes, 2 * num_nodes, dtype=np.int32), 2)
    successors[parents[is_first_child]] = children[is_first_child]
    successors[num_nodes + children] = np.where(
        np.roll(is_first_child, -1), num_nodes + parents, np.roll(children, -1)
    )

    distance_to_end = np.ones(2 * num_nodes, np.int32)
    distance_to_end[num_nodes + root] = 0
    while successors[root] != num_nodes + root:
        distance_to_end += distance_to_end[successors]
        successors = successors[successors]
    steps = distance_to_end[root] - distance_to_end
    tour_depths = np.zeros(2 * num_nodes, np.int32)
    tour_depths[steps[:num_nodes]] = depths
    tour_depths[steps[num_nodes + children]] = depths[parents]
    return steps[:num_nodes], tour_depths


def _sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table where entry ``[k, i]`` is the minimum of the ``2^k`` values starting at index ``i``."""
    table = np.tile(values, (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
