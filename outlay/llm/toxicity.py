"""Toxicity scoring by k-nearest neighbours (kNN), using exact TF-IDF cosine similarity.

Over the full vocabulary, similarity is dominated by topic and language, and a few insults make no
difference. The labels are therefore used first to select the terms that discriminate toxic from
clean examples, and vectors are built from those terms only. A block-max inverted index finds each
document's nearest examples, their votes are weighted by distance, and Platt scaling converts the
vote into a probability.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, posexplode, xxhash64

from outlay.llm.block_max import BlockMaxIndex
from outlay.llm.documents import (
    replicate_by_verdict,
    select_and_cast,
    select_text_columns,
)
from outlay.llm.minhash import MinHash
from outlay.llm.tasks import Columns, WorkerSingleton, map_arrow_batches, replace_column
from outlay.llm.terms import count_terms, lists_by_row
from outlay.runtime import materialise_with_count, materialise, shuffle_partitions

_DEDUP_MINHASH = MinHash(permutations=4)

# Minimum (toxic share of a term's examples, log-likelihood ratio against the base rate) per pass.
# The second, looser pass counts only the toxic examples that have no term selected by the first.
_TERM_SELECTION_THRESHOLDS = ((0.75, 10.0), (0.4, 4.5))

_MIN_DISTANCE = 0.05
_NEWTON_STEPS = 50
_RIDGE_PENALTY = 1e-3

_SCORES_SCHEMA = "score double, neighbours array<struct<doc_id: long, toxic: boolean, cosine: double>>"


@dataclass(frozen=True)
class KnnConfig:
    """Size limits for the kNN model.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id, and at
    most ``max_terms`` terms. The product of the two bounds the number of postings in the broadcast
    index. ``neighbours`` is the number of nearest examples that vote.
    """

    max_examples: int = 20_000
    max_terms: int = 1024
    neighbours: int = 15


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts, one per document id."""
    valid_labels = select_and_cast(labels, doc_id="long", toxic="boolean").dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.join(broadcast(sampled_labels), "doc_id")
    repartitioned = labelled.repartition(
        shuffle_partitions(docs.sparkSession), "doc_id"
    )
    return materialise(
        repartitioned.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that share a MinHash value with a lower-id example of the same label.

    Otherwise every rare word in a heavily duplicated toxic text would look like a toxicity signal.
    """

    def compute_signatures(texts: pa.Array) -> Columns:
        return {
            "signature": [_DEDUP_MINHASH.signature(text) for text in texts.to_pylist()]
        }

    bucket_min_ids = (
        replace_column(examples, "text", compute_signatures, "signature array<long>")
        .select(
            "doc_id", "toxic", posexplode("signature").alias("permutation", "value")
        )
        .groupBy("toxic", "permutation", "value")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    canonical_ids = bucket_min_ids.groupBy("doc_id").count()
    canonical_ids = canonical_ids.filter(col("count") == _DEDUP_MINHASH.permutations)
    return materialise(examples.join(broadcast(canonical_ids), "doc_id", "left_semi"))


def _count_term_margins(batch: pa.RecordBatch) -> Columns:
    term_counts = count_terms(batch["text"])
    signs = np.where(batch["toxic"].to_numpy(zero_copy_only=False), 1, -1)[
        term_counts.rows
    ]
    margins = np.bincount(term_counts.terms, signs, len(term_counts.vocabulary))
    return {"term": term_counts.vocabulary, "lead": margins.astype(np.int32)}


def _select_candidate_terms(examples: DataFrame, top_n: int) -> list[str]:
    """Return the terms with the largest positive margin of toxic over clean examples."""
    margins = map_arrow_batches(examples, _count_term_margins, "term string, lead int")
    totals = (
        margins.groupBy("term").agg(F.sum("lead").alias("lead")).filter(col("lead") > 0)
    )
    return [
        row["term"]
        for row in totals.orderBy(desc("lead"), "term").limit(top_n).collect()
    ]


def _with_term_counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Replace ``text`` with its ``terms``, as vocabulary indices, and their ``counts``."""

    def vectorise(texts: pa.Array) -> Columns:
        term_counts = count_terms(texts, pa.array(vocabulary, pa.string()))
        by_row = partial(lists_by_row, term_counts.rows, size=len(texts))
        return {
            "terms": by_row(term_counts.terms),
            "counts": by_row(term_counts.counts),
        }

    return replace_column(
        docs, "text", vectorise, "terms array<int>, counts array<int>"
    )


def _select_discriminative_terms(
    rows: np.ndarray, terms: np.ndarray, toxic: np.ndarray
) -> np.ndarray:
    """Return terms that meet either threshold pair. Example ``rows[i]`` contains ``terms[i]``."""
    if toxic.all() or not len(terms):
        return np.zeros(0, np.int64)
    base_rate = toxic.mean()
    n_clean = np.bincount(terms, ~toxic[rows])
    uncovered_toxic = toxic.copy()
    selected = np.zeros(len(n_clean), bool)
    for min_share, min_llr in _TERM_SELECTION_THRESHOLDS:
        n_toxic = np.bincount(terms, uncovered_toxic[rows])
        share = np.clip(n_toxic / np.maximum(n_toxic + n_clean, 1), 1e-9, 1 - 1e-9)
        llr = n_toxic * np.log(share / base_rate) + n_clean * np.log(
            (1 - share) / (1 - base_rate)
        )
        selected |= (share > max(min_share, base_rate)) & (llr >= min_llr)
        uncovered_toxic[rows[selected[terms]]] = False
    return np.flatnonzero(selected)


def _learn(
    docs: DataFrame, labels: DataFrame, voting: KnnConfig
) -> tuple[list[str], dict]:
    """Return the selected vocabulary and the examples' ids, labels and sparse term counts."""
    examples = _deduplicate_examples(
        _sample_training_examples(docs, labels, voting.max_examples)
    )
    candidates = _select_candidate_terms(examples, voting.max_terms)
    table = _with_term_counts(examples, candidates).toArrow().sort_by("doc_id")
    terms, counts = (table[name].combine_chunks() for name in ("terms", "counts"))
    row_indices = terms.value_parent_indices().to_numpy()
    toxic = table["toxic"].to_numpy()
    terms = terms.flatten().to_numpy()
    counts = counts.flatten().to_numpy()

    selected_terms = _select_discriminative_terms(row_indices, terms, toxic)
    is_selected = np.isin(terms, selected_terms)
    return [candidates[term] for term in selected_terms], {
        "doc_ids": table["doc_id"].to_numpy(),
        "toxic": toxic,
        "rows": row_indices[is_selected],
        "terms": np.searchsorted(selected_terms, terms[is_selected]),
        "counts": counts[is_selected],
    }


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class _KnnClassifier:
    """Distance-weighted kNN classifier backed by a block-max index of the training examples."""

    def __init__(self, examples: dict, idf: np.ndarray, neighbours: int) -> None:
        self._examples = examples
        self._idf = idf
        self._neighbours = neighbours
        rows, terms = examples["rows"], examples["terms"]
        weights = self._unit_weights(rows, terms, examples["counts"])
        # Group examples into blocks by their top-weighted term to keep other terms' bounds low.
        by_weight_desc = np.lexsort((-weights, rows))
        unique_rows, first_indices = np.unique(rows[by_weight_desc], return_index=True)
        top_postings = by_weight_desc[first_indices]
        order = np.lexsort((unique_rows, -weights[top_postings], terms[top_postings]))
        self._members = unique_rows[order]
        positions = np.argsort(order)[np.searchsorted(unique_rows, rows)]
        self._index = BlockMaxIndex(positions, terms, weights, len(idf))

    def _unit_weights(
        self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        weights = (1 + np.log(counts)) * self._idf[terms]
        return weights / np.sqrt(np.bincount(rows, weights**2))[rows]

    def vote(
        self, terms: np.ndarray, counts: np.ndarray, absent: int | None = None
    ) -> tuple[float, list[tuple]]:
        """Return the toxic share of the weighted vote and the neighbours that voted.

        The denominator is smoothed by adding one, so few or distant neighbours give a low share.
        ``absent`` is the row index of an example to exclude, for leave-one-out scoring.
        """
        if not len(terms):
            return 0.0, []
        weights = self._unit_weights(np.zeros_like(terms), terms, counts)
        positions, cosines = self._index.nearest(terms, weights, self._neighbours + 1)
        top_k = np.flatnonzero(self._members[positions] != absent)[: self._neighbours]
        neighbour_rows = self._members[positions[top_k]]
        cosines = np.minimum(cosines[top_k], 1.0)
        doc_ids, toxic = (
            self._examples[name][neighbour_rows] for name in ("doc_ids", "toxic")
        )
        votes = cosines / (1 - cosines + _MIN_DISTANCE)
        neighbours = zip(
            doc_ids.tolist(), toxic.tolist(), cosines.tolist(), strict=True
        )
        return float(votes @ toxic / (votes.sum() + 1)), list(neighbours)

    def calibration(self) -> tuple[float, float]:
        """Fit Platt scaling to leave-one-out votes and return the slope and intercept."""
        toxic, rows, terms, counts = map(
            self._examples.get, ("toxic", "rows", "terms", "counts")
        )
        if toxic.all() or not toxic.any():
            return 0.0, -np.inf
        row_offsets = np.searchsorted(rows, np.arange(1, len(toxic)))
        vectors = zip(
            np.split(terms, row_offsets), np.split(counts, row_offsets), strict=True
        )
        shares = [
            self.vote(*vector, absent=row)[0] for row, vector in enumerate(vectors)
        ]

        inputs = np.column_stack([shares, np.ones(len(shares))])
        targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
        coef = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            fitted = _logistic(inputs @ coef)
            hessian = inputs.T * (
                fitted * (1 - fitted)
            ) @ inputs + _RIDGE_PENALTY * np.eye(2)
            coef -= np.linalg.solve(
                hessian, inputs.T @ (fitted - targets) + _RIDGE_PENALTY * coef
            )
        return float(coef[0]), float(coef[1])


def _compute_idf(vectors: DataFrame, num_docs: int, size: int) -> np.ndarray:
    doc_frequencies = np.zeros(size)
    doc_counts = vectors.select(explode("terms").alias("term")).groupBy("term").count()
    for term, frequency in doc_counts.collect():
        doc_frequencies[term] = frequency
    return np.log((1 + num_docs) / (1 + doc_frequencies)) + 1


def score_toxicity(
    docs: DataFrame, labels: DataFrame, voting: KnnConfig = KnnConfig()
) -> DataFrame:
    """Score the full text of every document, training on those listed in ``labels``.

    ``labels`` has ``doc_id`` and ``toxic``. Document frequencies are computed over all documents.
    Returns one row per input row: ``doc_id``, ``text_hash``, ``score`` from 0 to 1, and as evidence
    the ``neighbours`` that voted, nearest first, and the matched ``terms``. A score depends only on
    the text, so duplicate rows and rows with a null id are scored like any other.

    A text with no vocabulary terms, including a null or empty one, has no neighbours and is scored
    with a vote share of zero. Ties between neighbours are broken deterministically. Null labels are
    ignored, and an id with conflicting labels is toxic. If either class has no examples, all scores
    are 0. Empty input returns no rows, and extra columns are ignored.
    """
    texts = select_text_columns(docs)
    vocabulary, examples = _learn(texts, labels, voting)
    vectors, num_docs = materialise_with_count(_with_term_counts(texts, vocabulary))
    idf = _compute_idf(vectors, num_docs, len(vocabulary))
    build_classifier = partial(_KnnClassifier, idf=idf, neighbours=voting.neighbours)
    slope, intercept = build_classifier(examples).calibration()
    classifier = WorkerSingleton(docs.sparkSession, build_classifier, examples)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        terms, counts = (
            map(tuple, batch[name].to_pylist()) for name in ("terms", "counts")
        )
        queries = list(zip(terms, counts, strict=True))
        votes = {
            query: classifier.get().vote(*map(np.array, query))
            for query in set(queries)
        }
        shares, neighbours = zip(*map(votes.get, queries), strict=True)
        return {
            **{name: batch[name] for name in ("doc_id", "text_hash")},
            "score": _logistic(slope * np.array(shares) + intercept),
            "neighbours": neighbours,
            "terms": [
                [vocabulary[term] for term in query_terms] for query_terms, _ in queries
            ],
        }

    schema = f"doc_id long, text_hash long, {_SCORES_SCHEMA}, terms array<string>"
    return map_arrow_batches(vectors, score_batch, schema)


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    voting: KnnConfig = KnnConfig(),
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, with all columns."""
    return replicate_by_verdict(
        docs, score_toxicity(docs, labels, voting), col("score") < threshold
    )
