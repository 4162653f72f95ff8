"""Task-local union-find that reduces edges to at most one per node before the task emits them."""

import numpy as np

EDGES_SCHEMA = "node long, parent long"


class UnionFind:
    """Vectorised union-find over the nodes ``0..size-1``."""

    def __init__(self, size: int) -> None:
        self._roots = np.arange(size)

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Union the sets containing ``src[i]`` and ``dst[i]`` for each index ``i``."""
        roots = self._roots
        while (is_disjoint := roots[src] != roots[dst]).any():
            src = roots[src[is_disjoint]]
            dst = roots[dst[is_disjoint]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := roots[roots]) != roots).any():
                roots[:] = grandparents

    def edges(self, node_ids: np.ndarray) -> dict[str, np.ndarray]:
        """Return a ``node, parent`` edge from each non-root node to its root.

        ``node_ids`` must be sorted.
        """
        is_non_root = node_ids != node_ids[self._roots]
        return {
            "node": node_ids[is_non_root],
            "parent": node_ids[self._roots[is_non_root]],
        }
