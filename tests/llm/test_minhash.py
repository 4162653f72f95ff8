"""Test MinHash estimates and near-duplicate clusters against exact Jaccard similarities."""

import random

import numpy as np
import pytest

from outlay.llm import minhash
from outlay.llm.minhash import MinHash, fingerprint_texts, find_near_duplicate_classes
from outlay.llm.queries import read_input_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    find_connected_components,
    make_documents_df,
    generate_text,
    replace_words,
    get_min_id,
    read_stored_rows,
    make_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_records


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_clusters(rows):
    clusters = find_connected_components(
        [shingles(row[1]) for row in rows], lambda *pair: jaccard(*pair) >= 0.8
    )
    return [
        (row[0], get_min_id(rows, cluster))
        for row, cluster in zip(rows, clusters, strict=True)
    ]


def make_text_pairs_df(spark, pairs):
    rows = [(None, *pair) for pair in pairs]
    return with_clashing_columns(
        make_df(spark, rows, "doc_id long, text string, copy string")
    )


def test_minhash_approximates_jaccard_similarity(spark):
    pairs = [
        (
            generate_text(n, 600),
            replace_words(generate_text(n, 600), *range(0, 15 * n, 5)),
        )
        for n in range(40)
    ]
    actual = collect_records(
        fingerprint_texts(make_text_pairs_df(spark, pairs), ["copy"])
    )
    errors = [
        row["near_copy"] - jaccard(*map(shingles, pair))
        for row, pair in zip(actual, pairs, strict=True)
    ]
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.15


def test_fingerprints_edge_case_texts(spark):
    extended_text = f"{LONG_TEXT} {generate_text(9, 30_000)}"
    pairs = [
        (None, ""),
        ("", "a"),
        ("A  b", "a b"),
        ("A  b", "a b"),
        (LONG_TEXT, extended_text),
    ]
    actual = collect_records(
        fingerprint_texts(make_text_pairs_df(spark, pairs), ["copy"])
    )
    assert [row["near_copy"] for row in actual] == [
        1,
        0,
        1,
        1,
        pytest.approx(0.5, abs=0.15),
    ]
    assert actual[2] == actual[3] and len(actual[0]["fingerprint"]) == 4 * 128
    assert fingerprint_texts(make_text_pairs_df(spark, [])).isEmpty()


def test_selects_widest_band_within_false_negative_rate():
    assert [MinHash().band_width(0.8, rate) for rate in (1e-2, 1e-4, 1e-7)] == [6, 5, 4]


def test_pairwise_jaccard_is_exact(monkeypatch):
    monkeypatch.setattr(minhash, "_SHARED_PER_STEP", 7)
    sets = [set(random.Random(n).sample(range(90), 10 * n + 1)) for n in range(6)] + [
        {99}
    ]
    similarities = minhash._pairwise_jaccard(
        [np.array(sorted(members), np.uint64) for members in sets]
    )
    for i, j in zip(*np.triu_indices(len(sets), 1), strict=True):
        assert similarities[i, j] == jaccard(sets[i], sets[j])


def test_sample_clusters_match_brute_force(spark, sample):
    result_df = find_near_duplicate_classes(
        read_input_table(spark, sample, "documents")
    )
    assert_same_rows(
        result_df,
        brute_force_clusters(read_stored_rows(sample, "documents", "doc_id", "text")),
    )


def test_splitting_oversized_buckets_preserves_clusters(spark):
    rng = random.Random(1)
    base_text = generate_text(0, 90)
    variants = [
        replace_words(base_text, *rng.sample(range(90), 2), word=f"w{n}")
        for n in range(40)
    ]
    near_duplicates = [replace_words(text, rng.randrange(90)) for text in variants]
    boundary_texts = [
        generate_text(1, 44),
        generate_text(1, 54),
        generate_text(2, 43),
        generate_text(2, 54),
    ]
    rows = list(
        enumerate([*variants, *near_duplicates, *near_duplicates[:9], *boundary_texts])
    )
    result_df = find_near_duplicate_classes(
        make_documents_df(spark, rows), block_documents=4
    )
    assert_same_rows(result_df, brute_force_clusters(rows))


def test_clusters_edge_case_documents(awkward, at_any_size):
    cluster_ids = {2: 1, 3: 1, 5: 4, 7: 6, 2**63 - 1: -(2**63)}
    expected = [
        (row[0], cluster_ids.get(row[0], row[0])) for row in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(find_near_duplicate_classes(awkward), expected)


def test_empty_input_returns_no_clusters(no_documents):
    assert find_near_duplicate_classes(no_documents).isEmpty()
