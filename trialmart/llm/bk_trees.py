"""Vectorized Burkhard-Keller trees (1973) over 64-bit fingerprints.

A node has at most one child per Hamming distance, and that child's whole subtree lies at that distance from the
node. By the triangle inequality, a probe at distance d from a node can find matches within radius r only along
edges d - r to d + r. All trees and probes in a task are processed together, one level at a time.
"""

from collections.abc import Iterator

import numpy as np

from trialmart.llm.arrays import expand_ranges

_EDGE_BITS = 7
_PROBES_PER_BATCH = 2**15


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between arrays of signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a tree per segment of `values`, rooted at its first. Return segment-relative parents, -1 for roots."""
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    parents = roots - 1
    pending = np.flatnonzero(np.arange(len(values)) != roots)
    current_nodes = roots[pending]
    while len(pending):
        edges = current_nodes << _EDGE_BITS | hamming(
            values[pending], values[current_nodes]
        )
        _, first_indices, edge_indices = np.unique(
            edges, return_index=True, return_inverse=True
        )
        parents[pending[first_indices]] = current_nodes[first_indices]
        children = pending[first_indices][edge_indices]
        pending, current_nodes = (
            pending[children != pending],
            children[children != pending],
        )
    return parents - roots


class BKForest:
    """A search index over the trees returned by `build_trees`."""

    def __init__(self, values: np.ndarray, parents: np.ndarray, offsets: np.ndarray):
        children = np.flatnonzero(parents >= 0)
        parents = (parents + np.repeat(offsets[:-1], np.diff(offsets)))[children]
        edges = parents << _EDGE_BITS | hamming(values[children], values[parents])
        order = np.argsort(edges)
        self._values = values
        self._edges = edges[order]
        self._children = children[order]

    def search(
        self, probes: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (probe indices, node indices) for matches within `radius` in each probe's tree."""
        stack = [(np.arange(len(probes)), roots)]
        while stack:
            probe_indices, nodes = stack.pop()
            if len(probe_indices) > _PROBES_PER_BATCH:
                stack.extend(
                    zip(np.array_split(probe_indices, 2), np.array_split(nodes, 2))
                )
            elif len(probe_indices):
                distances = hamming(probes[probe_indices], self._values[nodes])
                yield probe_indices[distances <= radius], nodes[distances <= radius]
                starts = np.searchsorted(
                    self._edges, nodes << _EDGE_BITS | np.maximum(distances - radius, 0)
                )
                stops = np.searchsorted(
                    self._edges,
                    nodes << _EDGE_BITS | np.minimum(distances + radius, 64),
                    "right",
                )
                range_indices, edge_indices = expand_ranges(starts, stops)
                stack.append(
                    (probe_indices[range_indices], self._children[edge_indices])
                )
