"""An inverted index for exact top-k dot-product search with block-level pruning.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

import numpy as np

# Allow for rounding error: bounds and scores sum the same products in different orders.
_FLOAT_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Posting lists over sparse vectors with positive weights, partitioned into blocks of vectors.

    Storing each term's maximum weight per block gives an upper bound on query scores in that block.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        vocabulary_size: int,
        block_size: int = 128,
    ) -> None:
        """Index vectors in COO format: row ``rows[i]`` has ``weights[i]`` for term ``terms[i]``."""
        num_blocks = int(rows.max(initial=0)) // block_size + 1
        order = np.lexsort((rows, terms))
        term_block_ids = (terms.astype(np.int64) * num_blocks + rows // block_size)[
            order
        ]
        self._block_size = block_size
        self._blocks = num_blocks
        self._slots = (rows % block_size)[order].astype(np.int32)
        self._weights = weights[order]
        self._starts = np.searchsorted(
            term_block_ids, np.arange(vocabulary_size * num_blocks + 1)
        )
        self._maxima = np.zeros((vocabulary_size, num_blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, self._weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(rows, scores)`` for the top ``k`` positive scores, breaking ties by lowest row.

        Blocks are scored by descending upper bound, stopping once a bound is below the k-th score.
        """
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        upper_bounds = weights @ self._maxima[terms]
        for block in np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]:
            if len(scores) == k and upper_bounds[block] + _FLOAT_TOLERANCE < scores[-1]:
                break
            block_scores = self._score_block(block, terms, weights)
            slots = np.flatnonzero(block_scores)
            rows = np.concatenate([rows, block * self._block_size + slots])
            scores = np.concatenate([scores, block_scores[slots]])
            top_k_indices = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k_indices]
            scores = scores[top_k_indices]
        return rows, scores

    def _score_block(
        self, block: int, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        term_block_ids = terms.astype(np.int64) * self._blocks + block
        starts = self._starts[term_block_ids]
        sizes = self._starts[term_block_ids + 1] - self._starts[term_block_ids]
        postings = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
            sizes.sum()
        )
        products = np.repeat(weights, sizes) * self._weights[postings]
        return np.bincount(self._slots[postings], products)
