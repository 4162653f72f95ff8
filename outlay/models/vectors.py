"""NumPy operations on batches of spending mix vectors, run inside Spark tasks.

This module imports nothing from its package and is pickled by value with the tasks.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances are computed for this many pairs at a time, which bounds a task's working memory.
_MAX_PAIRS_PER_BLOCK = 1 << 20

# Exceeds the rounding error of a squared distance between mix vectors computed from dot products.
_FLOAT_TOLERANCE = 1e-13


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def squared_distances(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row blocks of the squared distance matrix from ``points`` to ``targets``."""
    squared_norms = (targets**2).sum(axis=1)
    scaled_targets = -2 * targets.T
    block_size = max(1, _MAX_PAIRS_PER_BLOCK // len(targets))
    for start in range(0, len(points), block_size):
        rows = slice(start, start + block_size)
        block = points[rows] @ scaled_targets
        block += squared_norms
        block += (points[rows] ** 2).sum(axis=1, keepdims=True)
        yield rows, block


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    return np.concatenate(
        [block.argmin(axis=1) for _, block in squared_distances(points, centres)]
    )


def sample_by_squared_distance(
    points: np.ndarray, point_seeds: np.ndarray, restart: int, centres: np.ndarray
) -> tuple[int, float]:
    """Sample a point weighted by squared distance to its nearest centre; return its index and priority.

    A point's priority is its weight divided by an exponential variate hashed from its seed, so the
    maximum across batches is a weighted sample of all points. The hash is SplitMix64's finaliser.
    """
    bits = point_seeds.view(np.uint64) + (
        restart << 32 | len(centres)
    ) * 0x9E3779B97F4A7C15 % (1 << 64)
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    exponentials = -np.log(((bits >> 12) + 0.5) / (1 << 52))
    sq_distances = [((points - centre) ** 2).sum(axis=1) for centre in centres]
    priorities = (np.min(sq_distances, axis=0) if sq_distances else 1.0) / exponentials
    return int(priorities.argmax()), float(priorities.max())


def find_k_nearest(
    points: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return point indices, target indices and exact distances for each point's ``k`` nearest targets.

    Results are sorted by point and distance, with ties broken by the lower target index.
    """
    kth = min(k, len(targets)) - 1
    results = []
    for rows, block in squared_distances(points, targets):
        bound = np.partition(block, kth, axis=1)[:, [kth]]
        point_idx, target_idx = np.nonzero(block <= bound + _FLOAT_TOLERANCE)
        point_idx += rows.start
        distances = np.linalg.norm(points[point_idx] - targets[target_idx], axis=1)
        order = np.lexsort((target_idx, distances, point_idx))
        order = order[
            np.arange(len(point_idx)) - np.searchsorted(point_idx, point_idx) <= kth
        ]
        results.append((point_idx[order], target_idx[order], distances[order]))
    point_idx, target_idx, distances = map(np.concatenate, zip(*results, strict=True))
    return point_idx, target_idx, distances


def find_candidate_cells(
    points: np.ndarray,
    radii: np.ndarray,
    pivots: np.ndarray,
    own_cell: int,
    num_probes: int,
) -> pa.ListArray:
    """Return the cells to search for each point in ``own_cell``.

    These are those of its ``num_probes`` nearest cells whose boundary is within its search radius.
    """
    pivot_distances = np.linalg.norm(pivots - pivots[own_cell], axis=1)
    cells, counts = [], [np.zeros(1, dtype=np.int64)]
    for rows, block in squared_distances(points, pivots):
        mask = (
            block - block[:, [own_cell]]
            <= 2 * pivot_distances * radii[rows, None] + _FLOAT_TOLERANCE
        )
        if num_probes < len(pivots):
            mask &= (
                block
                <= np.partition(block, num_probes - 1, axis=1)[:, [num_probes - 1]]
                + _FLOAT_TOLERANCE
            )
        cells.append(np.nonzero(mask)[1])
        counts.append(mask.sum(axis=1))
    offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(cells))
