"""Test SimHash fingerprints and the trie self-join against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from outlay.llm import hamming_trie, queries
from outlay.llm.hamming_trie import find_close_leaf_pairs, find_hamming_edges
from outlay.llm.simhash import drop_near_duplicates, simhash_groups
from outlay.operators.lineage import connected_components
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    find_connected_components,
    get_min_id,
    read_stored_rows,
    make_df,
)
from tests.support import assert_same_rows, values


def reference_simhash(text, shingle_size=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[start : start + shingle_size]), seed=42).intdigest()
        for start in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def within_hamming_distance(max_distance):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_distance


def generate_fingerprint_chains(seed):
    """Generate chains of distinct fingerprints, with steps above and below the 3-bit threshold."""
    rng = random.Random(seed)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 6)))
            fingerprints.add(value)
    return sorted(fingerprints | {rng.getrandbits(12) << 52 for _ in range(60)})


def test_query_matches_brute_force(spark, sample):
    rows = read_stored_rows(sample, "documents", "doc_id", "text")
    fingerprints = [reference_simhash(text) for _, text in rows]
    clusters = find_connected_components(fingerprints, within_hamming_distance(3))
    expected = [
        (
            doc_id,
            f"{value:016x}",
            get_min_id(rows, cluster),
            doc_id == get_min_id(rows, cluster),
        )
        for (doc_id, _), value, cluster in zip(
            rows, fingerprints, clusters, strict=True
        )
    ]
    assert_same_rows(queries.simhash_components(spark, sample), expected)


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_traversal_finds_each_close_pair_once(monkeypatch, budget):
    monkeypatch.setattr(hamming_trie, "_PAIRS_PER_STEP", 50)
    tries = [generate_fingerprint_chains(1), [5], generate_fingerprint_chains(2)]
    leaves = np.array([leaf for trie in tries for leaf in trie], np.uint64)
    roots = np.array([0, len(tries[0]), len(tries[0]) + 1])
    pair_counts = Counter()
    for left_indices, right_indices in find_close_leaf_pairs(leaves, roots, budget):
        pair_counts.update(
            zip(
                leaves[left_indices].tolist(),
                leaves[right_indices].tolist(),
                strict=True,
            )
        )
    pairs = (pair for trie in tries for pair in combinations(trie, 2))
    assert pair_counts == Counter(
        pair for pair in pairs if within_hamming_distance(budget)(*pair)
    )


@pytest.mark.parametrize("most_leaves", [40, 50_000])
def test_splitting_oversized_subtries_preserves_clusters(
    spark, in_tiny_batches, most_leaves
):
    signed_rows = [(value - 2**63,) for value in generate_fingerprint_chains(3)]
    fingerprints_df = make_df(spark, signed_rows, "fingerprint long").coalesce(2)
    sizes_df = (
        hamming_trie._partition_fingerprints(fingerprints_df, 3, most_leaves)
        .groupBy("mask", "path")
        .count()
    )
    assert max(values(sizes_df, "count"))[0] <= most_leaves

    roots = dict(
        values(
            connected_components(find_hamming_edges(fingerprints_df, 3, most_leaves))
        )
    )
    clusters = find_connected_components(
        [value for (value,) in signed_rows], within_hamming_distance(3)
    )
    expected = [get_min_id(signed_rows, cluster) for cluster in clusters]
    assert [roots.get(value, value) for (value,) in signed_rows] == expected


def test_clusters_edge_case_documents_and_keeps_one_per_cluster(awkward, at_any_size):
    fingerprints = [reference_simhash(row[1]) for row in EDGE_CASE_DOCUMENTS]
    clusters = find_connected_components(fingerprints, within_hamming_distance(3))
    expected = [
        (row[0], value, get_min_id(EDGE_CASE_DOCUMENTS, cluster))
        for row, value, cluster in zip(
            EDGE_CASE_DOCUMENTS, fingerprints, clusters, strict=True
        )
    ]
    actual = values(simhash_groups(awkward))
    assert_same_rows([(row[0], row[1] % 2**64, row[2]) for row in actual], expected)

    keep_ids = [
        (get_min_id(EDGE_CASE_DOCUMENTS, cluster),)
        for cluster in set(map(frozenset, clusters))
    ]
    assert_same_rows([row[:1] for row in actual if row[3]], keep_ids)
    assert_same_rows(
        [row[:1] for row in drop_near_duplicates(awkward).collect()], keep_ids
    )


def test_empty_input_returns_no_rows(no_documents):
    assert simhash_groups(no_documents).isEmpty()
