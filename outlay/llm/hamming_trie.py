"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

Pairs of trie nodes are traversed together, one bit at a time. Taking different branches adds one to
a pair's distance, and a pair whose distance exceeds ``budget`` is pruned with its descendants.

Partitioning directly on the top of the trie would replicate each subtrie hundreds of times. By the
pigeonhole principle, however, two close fingerprints agree in at least one of ``budget + 1`` blocks
of bits. The trie is therefore built once per block, with that block as the prefix. Each subtrie
then only needs a self-join, so Spark can partition by subtrie. A subtrie that is too large for one
task is split again on its remaining bits.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, lit
from pyspark.sql.types import StructType

from outlay.llm.forests import EDGES_SCHEMA, UnionFind
from outlay.llm.tasks import (
    Columns,
    map_arrow_partitions,
    find_run_starts,
    rebatch_by_group,
)
from outlay.lookup import Lookup
from outlay.runtime import literal_table, materialise, union_by_name

BITS = 64

_SUBTRIE_KEYS = ["mask", "path"]
_PAIRS_PER_STEP = 1 << 15


def find_close_leaf_pairs(
    leaves: np.ndarray, trie_starts: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Self-join each trie and yield the indices of leaf pairs within Hamming distance ``budget``.

    ``trie_starts`` holds each trie's start index in ``leaves``, which are distinct and sorted within
    a trie. A node is therefore a range of leaves, and its zero branch is a prefix of that range.
    Pairs are processed in vectorised batches, depth first, to limit memory use.
    """
    zeros_before = np.zeros((BITS, len(leaves) + 1), np.int32)
    for bit in range(BITS):
        np.cumsum(leaves >> bit & 1 == 0, out=zeros_before[bit, 1:])

    trie_ends = np.r_[trie_starts[1:], len(leaves)]
    stack = [
        (
            BITS - 1,
            np.array(
                [
                    trie_starts,
                    trie_ends,
                    trie_starts,
                    trie_ends,
                    np.zeros_like(trie_starts),
                ],
                np.int32,
            ),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        left, left_end, right, right_end, _ = pairs
        # Two single-leaf nodes have no further branches, so compare them directly.
        is_leaf_pair = (left_end - left == 1) & (right_end - right == 1)
        is_close = (
            is_leaf_pair
            & (left != right)
            & (np.bitwise_count(leaves[left] ^ leaves[right]) <= budget)
        )
        yield left[is_close], right[is_close]

        left, left_end, right, right_end, distances = pairs[:, ~is_leaf_pair]
        left_mid = left + zeros_before[bit, left_end] - zeros_before[bit, left]
        right_mid = right + zeros_before[bit, right_end] - zeros_before[bit, right]
        pairs = np.hstack(
            [
                [left, left_mid, right, right_mid, distances],
                [left_mid, left_end, right_mid, right_end, distances],
                [left, left_mid, right_mid, right_end, distances + 1],
                np.array([left_mid, left_end, right, right_mid, distances + 1])[
                    :, left != right
                ],
            ]
        )
        left, left_end, right, right_end, distances = pairs
        pairs = pairs[
            :, (left < left_end) & (right < right_end) & (distances <= budget)
        ]
        batch_starts = range(0, pairs.shape[1], _PAIRS_PER_STEP)
        stack += [
            (bit - 1, pairs[:, start : start + _PAIRS_PER_STEP])
            for start in batch_starts
        ]


def _traverse(budget: int, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for subtries in rebatch_by_group(batches, _SUBTRIE_KEYS):
        fingerprints = subtries["fingerprint"].to_numpy()
        node_ids, node_indices = np.unique(fingerprints, return_inverse=True)
        # Spark sorted these as signed integers, which is unsigned order with the top bit flipped.
        leaves = fingerprints.view(np.uint64) ^ (1 << BITS - 1)
        union_find = UnionFind(len(node_ids))
        for left, right in find_close_leaf_pairs(
            leaves, find_run_starts(subtries, _SUBTRIE_KEYS), budget
        ):
            union_find.link(node_indices[left], node_indices[right])
        yield union_find.edges(node_ids)


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits of ``mask`` evenly into blocks and return the mask extended by each."""
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-1 << BITS - 1]
    unset_bits = [value for value in bit_values if not mask & value]
    return [mask + sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def _split_into_subtries(
    rows: DataFrame, masks: Iterable[int], budget: int
) -> DataFrame:
    """Assign each fingerprint to one subtrie per block, keyed by ``mask`` and masked bits ``path``."""
    mask_pairs = {
        (mask, extended)
        for mask in masks
        for extended in _extend_mask(mask, budget + 1)
    }
    mask_lookup = literal_table(
        rows.sparkSession, mask_pairs, StructType.fromDDL("mask long, longer long")
    )
    path = col("fingerprint").bitwiseAND(col("longer"))
    return rows.join(broadcast(mask_lookup), "mask").select(
        col("longer").alias("mask"), path.alias("path"), "fingerprint"
    )


def _partition_fingerprints(
    fingerprints: DataFrame, budget: int, max_leaves: int
) -> DataFrame:
    initial_masks = array(
        *(lit(mask).cast("long") for mask in _extend_mask(0, budget + 1))
    )
    rows = fingerprints.select(
        explode(initial_masks).alias("mask"), "fingerprint"
    ).withColumn("path", col("fingerprint").bitwiseAND(col("mask")))
    small_subtries = []
    while True:
        # A subtrie with fewer unmasked bits than blocks cannot be split and has at most 2^budget leaves.
        sizes = rows.groupBy(*_SUBTRIE_KEYS).count()
        oversized = Lookup(sizes.filter(col("count") > max(max_leaves, 2**budget)))
        if oversized.is_empty:
            return union_by_name(rows, *small_subtries)
        masks = [
            row["mask"] for row in oversized.table.select("mask").distinct().collect()
        ]
        small_subtries.append(oversized.excluding(rows, _SUBTRIE_KEYS))
        rows = materialise(
            _split_into_subtries(
                oversized.matching(rows, _SUBTRIE_KEYS), masks, budget
            ).distinct()
        )


def find_hamming_edges(
    fingerprints: DataFrame, budget: int, max_leaves: int = 50_000
) -> DataFrame:
    """Find edges between distinct ``fingerprint`` values that differ in at most ``budget`` bits.

    Returns ``node, parent`` edges, where the parent is the smaller value. Each task emits only a
    spanning forest of the pairs it finds, which gives the same connected components as all pairs.
    ``max_leaves`` limits the size of a subtrie held by a task and does not affect the result.
    """
    if not 0 <= budget < BITS // 2:
        raise ValueError(f"the distance must be between 0 and {BITS // 2 - 1}")
    subtries = _partition_fingerprints(fingerprints, budget, max_leaves)
    partitioned = subtries.repartition(*_SUBTRIE_KEYS).sortWithinPartitions(
        *_SUBTRIE_KEYS, "fingerprint"
    )
    return map_arrow_partitions(
        partitioned, partial(_traverse, budget), EDGES_SCHEMA
    ).distinct()
