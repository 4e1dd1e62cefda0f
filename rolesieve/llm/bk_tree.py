"""Array-based BK-tree for Hamming search over 64-bit fingerprints (Burkhard and Keller, 1973)."""

from collections.abc import Iterator

import numpy as np

# One slot per distance from 0 to 64, plus a sentinel marking the end of a node's edges.
_N_EDGES = 66
_PROBE_BATCH_SIZE = 512


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between arrays of signed 64-bit integers."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


class BKTree:
    """BK-tree of distinct ``nodes`` and their ``parents``, with edges keyed by Hamming distance."""

    def __init__(self, nodes: np.ndarray, parents: np.ndarray):
        self.nodes = nodes
        edges = parents[1:].astype(np.int64) * _N_EDGES + hamming_distance(
            nodes[1:], nodes[parents[1:]]
        )
        self._children = np.argsort(edges) + 1
        self._first_child = np.bincount(
            edges + 1, minlength=len(nodes) * _N_EDGES
        ).cumsum()

    @staticmethod
    def parents_of(nodes: np.ndarray) -> np.ndarray:
        """Return each node's parent index as if inserted sequentially, vectorised per level."""
        parents = np.zeros(len(nodes), dtype=np.int32)
        pending = np.arange(1, len(nodes))
        while len(pending):
            parent_idx = parents[pending].astype(np.int64)
            edges = parent_idx * _N_EDGES + hamming_distance(
                nodes[pending], nodes[parent_idx]
            )
            _, first_idx, inverse_idx = np.unique(
                edges, return_index=True, return_inverse=True
            )
            child_idx = pending[first_idx][inverse_idx]
            must_descend = child_idx != pending
            parents[pending := pending[must_descend]] = child_idx[must_descend]
        return parents

    def visits(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse breadth-first, yielding arrays of (probes, visited nodes, distances) per level.

        By the triangle inequality, only edges within ``radius`` of the probe-to-node distance can
        lead to a match, so all others are pruned.
        """
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            queries = probes[start : start + _PROBE_BATCH_SIZE]
            frontier = np.zeros(len(queries), dtype=np.int64)
            while len(frontier):
                yield queries, self.nodes[frontier], (
                    distances := hamming_distance(queries, self.nodes[frontier])
                )
                first, end = (
                    self._first_child[frontier * _N_EDGES + edge.clip(0, _N_EDGES - 1)]
                    for edge in (distances - radius, distances + radius + 1)
                )
                counts = end - first
                child_offsets = np.arange(counts.sum()) + np.repeat(
                    end - counts.cumsum(), counts
                )
                queries, frontier = (
                    np.repeat(queries, counts),
                    self._children[child_offsets],
                )

    def within(self, probes: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
        """Yield all (probe, node) pairs within ``radius``, excluding exact matches."""
        for queries, candidates, distances in self.visits(probes, radius):
            matches = np.flatnonzero((distances <= radius) & (distances > 0))
            yield from zip(
                queries[matches].tolist(), candidates[matches].tolist(), strict=True
            )
