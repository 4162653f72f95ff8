"""Test the index against brute-force search and toxicity scores against held-out labels.

Toxic examples are synthetic text with invented words standing in for insults.
"""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from outlay.llm import queries
from outlay.llm.block_max import BlockMaxIndex
from outlay.llm.terms import count_terms
from outlay.llm.toxicity import KnnConfig, drop_toxic, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    make_documents_df,
    generate_text,
    read_stored_rows,
    make_df,
)
from tests.support import assert_same_rows, collect_records, values

INSULTS = ("zorg", "blat", "fnip")


def make_example_text(doc_id):
    insults = [INSULTS[doc_id % 3]] * (1 + doc_id % 7) + [INSULTS[doc_id % 2]]
    return (
        f"{generate_text(doc_id)} {' '.join(insults)}"
        if doc_id % 5 == 0
        else generate_text(doc_id)
    )


EXAMPLES = [(doc_id, make_example_text(doc_id)) for doc_id in range(100, 300)]
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in EXAMPLES]


def make_labels_df(spark, rows=LABELS):
    return make_df(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize("k", [1, 7, 500])
def test_index_returns_exact_top_k_with_ties(k):
    rng = np.random.default_rng(k)
    vectors = rng.integers(1, 4, (400, 30)) * (rng.random((400, 30)) < 0.1) / 4
    rows, terms = np.nonzero(vectors)
    index = BlockMaxIndex(rows, terms, vectors[rows, terms], 30, block_size=16)
    for query in vectors[:60]:
        scores = vectors @ query
        top_k = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row] > 0
        ]
        actual_rows, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert (
            actual_rows.tolist() == top_k
            and actual_scores.tolist() == scores[top_k].tolist()
        )


def test_index_prunes_blocks_below_top_k_threshold(monkeypatch):
    index = BlockMaxIndex(
        np.arange(1_000), np.zeros(1_000, int), np.arange(1.0, 1_001), 1, 10
    )
    scored_blocks = []
    score_block = index._score_block
    monkeypatch.setattr(
        index,
        "_score_block",
        lambda *args: scored_blocks.append(args[0]) or score_block(*args),
    )
    assert index.nearest(np.array([0]), np.ones(1), 12)[0].tolist() == list(
        range(999, 987, -1)
    )
    assert scored_blocks == [99, 98]


def test_count_terms_counts_words_and_stems():
    result = count_terms(pa.array(["", "Écoute—écoute, a1\u00a0x", " !"]))
    terms = result.vocabulary.take(result.terms).to_pylist()
    expected = {"écoute": 2, "écou*": 2, "écout*": 2, "a1": 1, "x": 1}
    assert dict(zip(terms, result.counts, strict=True)) == expected and set(
        result.rows
    ) == {1}


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = collect_records(queries.toxicity_scores(spark, data_dir))
    held_out_ids = {row["doc_id"] for row in rows if row["held_out"]}
    assert not held_out_ids & {
        neighbour["doc_id"] for row in rows for neighbour in row["neighbours"]
    }
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )

    eval_ids = held_out_ids & labels.keys()
    eval_rows = [
        (labels[row["doc_id"]], row) for row in rows if row["doc_id"] in eval_ids
    ]
    confusion_matrix = Counter((toxic, row["predicted"]) for toxic, row in eval_rows)
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )
    assert abs(np.mean([row["score"] - toxic for toxic, row in eval_rows])) < 0.02


def test_neighbours_are_nearest_examples_by_tf_idf_cosine(spark):
    rows = [*EXAMPLES, (1, "Zorg, fnip! fnip"), (2, "blat")]
    term_counts = {
        doc_id: Counter(re.findall("|".join(INSULTS), text.lower()))
        for doc_id, text in rows
    }
    doc_frequencies = Counter(
        term for counts in term_counts.values() for term in counts
    )

    def vectorize(doc_id):
        idf = [
            math.log((1 + len(rows)) / (1 + doc_frequencies[term])) + 1
            for term in INSULTS
        ]
        tf = [
            (
                1 + math.log(term_counts[doc_id][term])
                if term in term_counts[doc_id]
                else 0
            )
            for term in INSULTS
        ]
        return np.multiply(tf, idf) / np.linalg.norm(np.multiply(tf, idf))

    for row in collect_records(
        score_toxicity(make_documents_df(spark, rows), make_labels_df(spark)).filter(
            "doc_id < 3"
        )
    ):
        cosines = {
            doc_id: vectorize(doc_id) @ vectorize(row["doc_id"])
            for doc_id, toxic in LABELS
            if toxic
        }
        actual = [neighbour["cosine"] for neighbour in row["neighbours"]]
        assert actual == pytest.approx(sorted(cosines.values(), reverse=True)[:15])
        assert actual == pytest.approx(
            [cosines[neighbour["doc_id"]] for neighbour in row["neighbours"]]
        )
        assert (
            sorted(row["terms"]) == sorted(term_counts[row["doc_id"]])
            and row["score"] > 0.9
        )


def test_drop_toxic_removes_only_toxic_rows_on_edge_cases(spark):
    toxic_rows = [
        (None, "zorg"),
        (4, "blat blat"),
        (20, f"{LONG_TEXT} fnip"),
        (21, "zorg"),
        (21, "zorg"),
    ]
    noisy_labels = [
        *LABELS,
        *LABELS[:9],
        (None, 1),
        (8, None),
        (100, 0),
        (1, 0),
        (999, 1),
    ]
    docs_df = make_documents_df(spark, [*EXAMPLES, *EDGE_CASE_DOCUMENTS, *toxic_rows])
    filtered_df = drop_toxic(
        docs_df, make_labels_df(spark, noisy_labels), voting=KnnConfig(max_examples=150)
    )
    expected = [row[:2] for row in EDGE_CASE_DOCUMENTS] + [
        row for row in EXAMPLES if row[0] % 5
    ]
    assert filtered_df.columns == docs_df.columns
    assert_same_rows([row[:2] for row in filtered_df.collect()], expected)


@pytest.mark.parametrize("known", [[], [(100, 1)], [(101, 0)]])
def test_scores_are_zero_when_a_label_class_is_missing(spark, known):
    scored_df = score_toxicity(
        make_documents_df(spark, EXAMPLES[:9]), make_labels_df(spark, known)
    )
    assert values(scored_df, "score", "neighbours") == [(0.0, [])] * 9


def test_empty_input_returns_no_rows(spark, no_documents):
    assert score_toxicity(no_documents, make_labels_df(spark)).isEmpty()
