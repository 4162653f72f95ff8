"""K-means clustering of entities by spending mix.

Spark's built-in k-means gives partition-dependent results, and a single run often converges to a
poor local optimum. This module initialises multiple runs with deterministic k-means++ sampling.
All runs share one Spark pass over the entities per iteration, and the lowest-cost run is selected.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, map_from_arrays, size, struct, xxhash64
from pyspark.sql.types import ArrayType, DoubleType

from outlay.models import vectors
from outlay.models.mixes import compute_spending_mixes
from outlay.runtime import literal_table, materialise_with_metrics
from outlay.schema import INTEGER, TEXT, columns
from outlay.scope import DEFAULT_SCOPE, Scope

NUM_INITIALISATIONS = 32

# A run has converged once at most this share of entities would be reassigned to another centre.
MAX_REASSIGNED_SHARE = 0.005

# The trailing digits of a floating-point sum depend on row order and must not affect the result.
_ROUNDING_DECIMALS = 9

_MEMBERS_SCHEMA = columns(entity_id=TEXT, cluster_no=INTEGER, distance=DoubleType())
_CENTRES_SCHEMA = columns(
    cluster_no=INTEGER, entities=INTEGER, centre=ArrayType(DoubleType())
)


@dataclass(frozen=True)
class Clustering:
    """Each entity's cluster and distance to its centre, and each cluster's size and mean mix."""

    members: DataFrame
    centres: DataFrame


@dataclass(frozen=True)
class _AssignmentStep:
    """The result of assigning every entity to its nearest centre."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    moved: int
    cost: float


def cluster_entities_by_spending(
    figures: DataFrame, scope: Scope = DEFAULT_SCOPE, k: int = 5
) -> Clustering:
    """Group entities into ``k`` clusters by spending mix, numbered by descending size.

    Each centre is a map from function code to the members' mean share.
    """
    mixes = compute_spending_mixes(figures, scope)
    clustering = cluster_mixes(mixes.table, k)
    share_by_code = map_from_arrays(lit(mixes.codes).cast("array<string>"), "centre")
    return Clustering(
        clustering.members, clustering.centres.withColumn("centre", share_by_code)
    )


def cluster_mixes(mixes: DataFrame, k: int) -> Clustering:
    """Group ``entity_id, mix`` rows into ``k`` clusters, capped by the number of distinct mixes."""
    spark = mixes.sparkSession
    mixes, metrics = materialise_with_metrics(
        mixes, size=count("*"), width=F.max(size("mix"))
    )
    if not metrics["size"]:
        return Clustering(
            literal_table(spark, [], _MEMBERS_SCHEMA),
            literal_table(spark, [], _CENTRES_SCHEMA),
        )

    initial_centres = _initialise_centres(mixes, k, metrics["width"])
    active, finished = _assign_to_centres(mixes, initial_centres, initial_centres), []
    while active:
        means = np.array([step.means for step in active]).round(_ROUNDING_DECIMALS)
        next_steps = _assign_to_centres(
            mixes, means, np.array([step.centres for step in active])
        )
        should_continue = []
        for step, next_step in zip(active, next_steps, strict=True):
            is_unconverged = next_step.moved > MAX_REASSIGNED_SHARE * metrics["size"]
            should_continue.append(
                is_unconverged and next_step.cost < step.cost and next_step.sizes.all()
            )
            if not should_continue[-1]:
                finished.append(
                    (is_unconverged, round(next_step.cost / metrics["size"], 12), step)
                )
        active = list(compress(next_steps, should_continue))
    return _build_clustering(mixes, min(finished, key=lambda result: result[:2])[2])


def _initialise_centres(mixes: DataFrame, k: int, num_features: int) -> np.ndarray:
    """Sample each run's initial centres with k-means++, one per pass, weighted by squared distance.

    Every entity is a candidate in every run, so small but distant clusters are not missed.
    """
    candidates = mixes.select(xxhash64("entity_id").alias("lot"), "mix")
    centres = np.zeros((NUM_INITIALISATIONS, 0, num_features))

    def sample_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, hashes = vectors.as_matrix(batch["mix"]), batch["lot"].to_numpy()
            samples = [
                vectors.sample_by_squared_distance(points, hashes, *run)
                for run in enumerate(centres)
            ]
            indices, priorities = zip(*samples, strict=True)
            sampled_mixes = batch["mix"].take(list(indices))
            yield pa.record_batch(
                {
                    "start": range(NUM_INITIALISATIONS),
                    "speed": priorities,
                    "mix": sampled_mixes,
                }
            )

    for _ in range(k):
        batch_samples = candidates.mapInArrow(
            sample_candidates, "start bigint, speed double, mix array<double>"
        )
        best_per_run = sorted(
            batch_samples.groupBy("start").agg(F.max(struct("speed", "mix"))).collect()
        )
        if not all(priority for _, (priority, _) in best_per_run):
            break
        centres = np.concatenate(
            [centres, [[mix] for _, (_, mix) in best_per_run]], axis=1
        )
    return centres


def _assign_to_centres(
    mixes: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> list[_AssignmentStep]:
    """Assign entities to centres for all runs in one pass, aggregating per-task partial sums."""
    num_runs, k, num_features = centres.shape

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_runs, k, 3 + num_features))
        for batch in batches:
            points = vectors.as_matrix(batch["mix"])
            for run in range(num_runs):
                labels = vectors.nearest(points, centres[run])
                is_reassigned = labels != vectors.nearest(points, previous_centres[run])
                cost = ((points - centres[run, labels]) ** 2).sum(axis=1)
                terms = np.column_stack(
                    [np.ones(len(points)), is_reassigned, cost, points]
                )
                sums[run] += np.eye(k)[labels].T @ terms
        yield pa.record_batch({"place": np.arange(sums.size), "total": sums.ravel()})

    def build_step(run_centres: np.ndarray, sums: np.ndarray) -> _AssignmentStep:
        sizes = sums[:, 0].astype(np.int64)
        means = sums[:, 3:] / np.maximum(sizes, 1)[:, None]
        return _AssignmentStep(
            run_centres, sizes, means, int(sums[:, 1].sum()), float(sums[:, 2].sum())
        )

    partial_sums = mixes.select("mix").mapInArrow(
        compute_partial_sums, "place bigint, total double"
    )
    totals = (
        partial_sums.groupBy("place")
        .sum("total")
        .toArrow()
        .sort_by("place")[1]
        .to_numpy()
    )
    return list(map(build_step, centres, totals.reshape(num_runs, k, -1)))


def _build_clustering(mixes: DataFrame, step: _AssignmentStep) -> Clustering:
    """Label entities using ``step.centres`` and compute their distances to ``step.means``."""
    centres, means = step.centres, step.means
    cluster_numbers = np.argsort(np.argsort(-step.sizes, kind="stable")) + 1

    def assign_labels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = vectors.as_matrix(batch["mix"])
            labels = vectors.nearest(points, centres)
            distance = np.linalg.norm(points - means[labels], axis=1)
            yield pa.record_batch(
                [batch["entity_id"], cluster_numbers[labels], distance],
                _MEMBERS_SCHEMA.names,
            )

    centre_rows = sorted(
        zip(cluster_numbers.tolist(), step.sizes.tolist(), means.tolist(), strict=True)
    )
    return Clustering(
        mixes.mapInArrow(assign_labels, _MEMBERS_SCHEMA),
        literal_table(mixes.sparkSession, centre_rows, _CENTRES_SCHEMA),
    )
