"""K-nearest-neighbour search over spending mixes, to build more comparable peer groups.

The vector space is partitioned into Voronoi cells around sampled pivots. Each query first searches
its own cell for a radius that contains enough neighbours, then probes the cells that intersect that
radius. Probing them all is exact, but their number grows with the data. By default, a query probes
only the nearest cells needed to meet the target recall, estimated by brute force on a sample.

Identical mixes are deduplicated into one query. To handle skew, large cells are salted: candidates
by ``shard`` and queries by ``turn``, so no task gets more than about ``GROUP_ROWS`` of either.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from outlay.lookup import Lookup
from outlay.models import vectors
from outlay.models.mixes import hash_to_uniform, compute_spending_mixes
from outlay.runtime import materialise_with_count, materialise
from outlay.scope import DEFAULT_SCOPE, Scope

MIN_CELL_SIZE = 32
MAX_CELLS = 50_000
GROUP_ROWS = 20_000
RECALL_SAMPLE_SIZE = 500

# Upper bound: the distance between two mixes is at most sqrt(2).
_MAX_DISTANCE = 2.0


def find_similar_entities(
    figures: DataFrame, scope: Scope = DEFAULT_SCOPE, k: int = 5, recall: float = 0.97
) -> DataFrame:
    """Find each entity's ``k`` nearest neighbours by Euclidean distance between spending mixes.

    ``recall`` is the approximate fraction of true neighbours returned; at 1 the search is exact.
    """
    return find_nearest_mixes(
        compute_spending_mixes(figures, scope).table, k, recall=recall
    )


def find_nearest_mixes(
    mixes: DataFrame,
    k: int,
    radius_factor: float = 1.0,
    *,
    recall: float = 1.0,
    smallest_cell: int = MIN_CELL_SIZE,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``entity_id, mix`` row, breaking ties by id.

    A ``radius_factor`` below 1 probes only the cells within that fraction of the radius. This is
    faster but approximate: a returned distance is at most ``1 / radius_factor`` times the true one.
    """
    mixes = materialise(mixes)
    k_with_self = k + 1
    duplicate_rank = row_number().over(Window.partitionBy("mix").orderBy("entity_id"))
    # Among entities with identical mixes, only the first k + 1 by id can be returned as neighbours.
    candidates, size = materialise_with_count(
        mixes.withColumn("twin_no", duplicate_rank).filter(
            col("twin_no") <= k_with_self
        )
    )
    pivots = _sample_pivots(candidates, size, smallest_cell)

    candidates = materialise(_with_cells(candidates, pivots))
    shard_counts = _count_salts_per_cell(candidates, "shards", group_rows)
    candidates = candidates.join(shard_counts, "cell").withColumn(
        "shard", _entity_salt("shards")
    )
    num_probes = len(pivots.value)
    if recall < 1 and size:
        num_probes = max(
            _estimate_probe_count(mixes, candidates, pivots, k_with_self, recall),
            k_with_self,
        )
    queries = materialise(
        _plan_searches(candidates, pivots, k_with_self, radius_factor, num_probes)
    )
    probes = queries.select(
        "entity_id", "mix", "radius", explode("cells").alias("cell")
    )
    query_salt_counts = _count_salts_per_cell(probes, "turns", group_rows)

    cogroup_keys = ["cell", "shard", "turn"]
    salted_queries = (
        probes.join(query_salt_counts, "cell")
        .join(shard_counts, "cell")
        .withColumns({"turn": _entity_salt("turns"), "shard": _explode_salts("shards")})
    )
    salted_candidates = candidates.join(query_salt_counts, "cell").withColumn(
        "turn", _explode_salts("turns")
    )
    matches = _search_cells(
        salted_queries.select(*cogroup_keys, "entity_id", "mix", "radius"),
        salted_candidates.select(*cogroup_keys, "entity_id", "mix"),
        cogroup_keys,
        k_with_self,
    )
    return _rank_neighbours_per_entity(mixes, queries, matches, k)


def _sample_pivots(candidates: DataFrame, size: int, smallest_cell: int) -> Broadcast:
    """Sample about ``3 * sqrt(size)`` distinct mixes, balancing cell lookup and search costs.

    The pivot count is capped at ``MAX_CELLS``, which bounds every broadcast in this module.
    """
    num_cells = min(
        math.ceil(size / max(smallest_cell, math.sqrt(size) / 3)), MAX_CELLS
    )
    sample_key = hash_to_uniform(col("entity_id"))
    sampled = candidates.filter(
        (col("twin_no") == 1) & (sample_key * size <= 100 * num_cells)
    )
    rows = sampled.orderBy(sample_key).limit(num_cells).select(
        "mix"
    ).collect() or candidates.take(1)
    return candidates.sparkSession.sparkContext.broadcast(
        np.array([row["mix"] for row in rows])
    )


def _with_cells(candidates: DataFrame, pivots: Broadcast) -> DataFrame:
    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = vectors.nearest(vectors.as_matrix(batch["mix"]), pivots.value)
            yield batch.append_column("cell", pa.array(cells))

    schema = "entity_id string, mix array<double>, twin_no int, cell bigint"
    return candidates.mapInArrow(assign_cells, schema)


def _count_salts_per_cell(df: DataFrame, output_col: str, group_rows: int) -> DataFrame:
    return broadcast(
        df.groupBy("cell").agg(ceil(count("*") / group_rows).alias(output_col))
    )


def _entity_salt(salt_count_col: str) -> Column:
    return pmod(xxhash64("entity_id"), salt_count_col)


def _explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), col(salt_count_col) - 1))


def _estimate_probe_count(
    mixes: DataFrame,
    candidates: DataFrame,
    pivots: Broadcast,
    k_with_self: int,
    recall: float,
) -> int:
    """Estimate how many of its nearest cells a query must probe to meet the target ``recall``.

    The ground truth comes from a brute-force search for ``RECALL_SAMPLE_SIZE`` sampled entities.
    """
    sampled = mixes.orderBy(desc(hash_to_uniform(col("entity_id")))).limit(
        RECALL_SAMPLE_SIZE
    )
    query_points = vectors.as_matrix(sampled.toArrow()["mix"])

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidate_points = vectors.as_matrix(batch["mix"])
            query_idx, candidate_idx, distance = vectors.find_k_nearest(
                query_points, candidate_points, k_with_self
            )
            yield pa.record_batch(
                {
                    "trial": query_idx,
                    "cell": batch["cell"].take(candidate_idx),
                    "gap": distance,
                }
            )

    rank = row_number().over(Window.partitionBy("trial").orderBy("gap", "cell"))
    nearest = candidates.mapInArrow(
        search_brute_force, "trial bigint, cell bigint, gap double"
    )
    nearest = nearest.withColumn("place", rank).filter(
        col("place").between(2, k_with_self)
    )
    sq_distances = np.vstack(
        [block for _, block in vectors.squared_distances(query_points, pivots.value)]
    )
    required_probes = [
        (sq_distances[row.trial] <= sq_distances[row.trial, row.cell]).sum()
        for row in nearest.collect()
    ]
    return int(np.quantile(required_probes or [1], recall, method="higher"))


def _plan_searches(
    candidates: DataFrame,
    pivots: Broadcast,
    k_with_self: int,
    radius_factor: float,
    num_probes: int,
) -> DataFrame:
    """Compute the search ``radius`` and the ``cells`` to probe for each distinct mix."""

    def plan_shard(shard: pa.Table) -> pa.Table:
        queries = shard.filter(shard["twin_no"].to_numpy() == 1).select(
            ["entity_id", "mix"]
        )
        radius = np.full(len(queries), _MAX_DISTANCE)
        cells = pa.array([], pa.list_(pa.int64()))
        if len(queries):
            query_points = vectors.as_matrix(queries["mix"])
            # Pivots are also candidates, so use them if the shard is too small to give a radius.
            candidate_points = (
                vectors.as_matrix(shard["mix"])
                if len(shard) >= k_with_self
                else pivots.value
            )
            if len(candidate_points) >= k_with_self:
                radius = vectors.find_k_nearest(
                    query_points, candidate_points, k_with_self
                )[2][k_with_self - 1 :: k_with_self]
            query_cell = shard["cell"][0].as_py()
            cells = vectors.find_candidate_cells(
                query_points,
                radius * radius_factor,
                pivots.value,
                query_cell,
                num_probes,
            )
        return queries.append_column("radius", pa.array(radius)).append_column(
            "cells", cells
        )

    return candidates.groupBy("cell", "shard").applyInArrow(
        plan_shard,
        "entity_id string, mix array<double>, radius double, cells array<bigint>",
    )


def _search_cells(
    queries: DataFrame, candidates: DataFrame, cogroup_keys: list[str], k_with_self: int
) -> DataFrame:
    """Find the nearest candidates within each query's radius in every probed cell and shard."""
    schema = pa.schema(
        {
            "entity_id": pa.string(),
            "neighbour_id": pa.string(),
            "distance": pa.float64(),
        }
    )

    def search_group(query_group: pa.Table, candidate_group: pa.Table) -> pa.Table:
        if not len(query_group) or not len(candidate_group):
            return schema.empty_table()
        candidate_group = candidate_group.sort_by("entity_id")
        query_idx, candidate_idx, distance = vectors.find_k_nearest(
            vectors.as_matrix(query_group["mix"]),
            vectors.as_matrix(candidate_group["mix"]),
            k_with_self,
        )
        in_radius = distance <= query_group["radius"].to_numpy()[query_idx] * (1 + 1e-9)
        ids = [
            query_group["entity_id"].take(query_idx[in_radius]),
            candidate_group["entity_id"].take(candidate_idx[in_radius]),
        ]
        return pa.table([*ids, distance[in_radius]], schema=schema)

    return (
        queries.groupBy(*cogroup_keys)
        .cogroup(candidates.groupBy(*cogroup_keys))
        .applyInArrow(
            search_group, "entity_id string, neighbour_id string, distance double"
        )
    )


def _rank_neighbours_per_entity(
    mixes: DataFrame, queries: DataFrame, matches: DataFrame, k: int
) -> DataFrame:
    """Join each mix's ranked neighbours to all entities with that mix, excluding self-matches."""
    distance_window = Window.partitionBy("entity_id").orderBy(
        "distance", "neighbour_id"
    )
    top_matches = (
        matches.withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= k + 1)
        .groupBy("entity_id")
        .agg(
            sort_array(collect_list(struct("distance", "neighbour_id"))).alias(
                "closest"
            )
        )
    )
    neighbours_by_mix = Lookup(
        queries.join(top_matches, "entity_id").select("mix", "closest")
    )
    neighbours = F.filter(
        "closest", lambda neighbour: neighbour["neighbour_id"] != col("entity_id")
    )
    return (
        neighbours_by_mix.attach(mixes, ["mix"])
        .select(
            "entity_id", posexplode(F.slice(neighbours, 1, k)).alias("index", "other")
        )
        .select(
            "entity_id",
            (col("index") + 1).cast("long").alias("neighbour_rank"),
            "other.neighbour_id",
            "other.distance",
        )
    )
