"""Peer comparisons between an entity and the other entities in the same year and function.

Peer statistics weight all cells equally and exclude the compared entity. Ranks and cohort sizes
include it. Values are not rounded, since rounding first would change both ranks and gaps.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from outlay.functions.measures import positive_ratio
from outlay.operators.execution import (
    EXECUTION_KEYS,
    in_reference_year,
    in_years,
    is_focus,
    is_priority,
    aggregate_execution,
)
from outlay.operators.leave_out import add_leave_one_out_medians
from outlay.operators.ordering import Cohorts
from outlay.operators.rankings import COHORT_RANKS, with_cohort_ranks
from outlay.runtime import ROWS_PER_TASK_SETTING, limit, literal_table
from outlay.schema import INTEGER, columns, concat_schemas
from outlay.scope import DEFAULT_SCOPE, Scope

COHORT_KEYS = ["fiscal_year", "function_name"]

# Maximum number of focus cells, in total and per cohort, for count-based ranking.
_MOST_COUNTED = 2_000
_MOST_COUNTED_PER_COHORT = 16

# Inclusive upper population bound of each size band. The last band is unbounded.
SIZE_BAND_LIMITS = (5_000, 20_000, 100_000, 500_000)

_PEER_MEDIANS = {
    "peer_median_pct": "execution_pct",
    "peer_median_per_capita": "paid_per_capita",
}
_GAP_COLUMNS = (
    "execution_pct",
    "peer_median_pct",
    "rate_gap_points",
    "paid_per_capita",
    "peer_median_per_capita",
    "per_capita_gap",
)
_COMPARISON_COLUMNS = (
    "fiscal_year",
    "entity_name",
    "state",
    "function_name",
    "committed",
    "paid",
    *_GAP_COLUMNS,
)
_POSITION_COLUMNS = (
    "execution_pct",
    "rate_rank",
    "paid_per_capita",
    "per_capita_rank",
    "cohort_size",
)


def _with_gaps(comparison_df: DataFrame) -> DataFrame:
    return comparison_df.withColumns(
        {
            "rate_gap_points": col("execution_pct") - col("peer_median_pct"),
            "per_capita_gap": col("paid_per_capita") - col("peer_median_per_capita"),
        }
    )


def _filter_to_scope(cells: DataFrame, scope: Scope) -> DataFrame:
    return cells.filter(in_years(scope.complete_years) & is_priority(scope))


def _build_focus_cohorts(cells: DataFrame, scope: Scope) -> Cohorts:
    """Build cohorts with a ``peer_`` copy of each measure that is null for the focus entity."""
    peer_measures = {
        f"peer_{measure}": when(~is_focus(scope), col(measure))
        for measure in _PEER_MEDIANS.values()
    }
    return Cohorts(cells.withColumns(peer_measures), *COHORT_KEYS)


def _compare_focus_to_peers(
    cells: DataFrame, cohorts: Cohorts, scope: Scope
) -> DataFrame:
    medians = cohorts.medians(
        **{name: f"peer_{measure}" for name, measure in _PEER_MEDIANS.items()}
    )
    return _with_gaps(cohorts.attach(cells.filter(is_focus(scope)), medians))


def _rank_focus_entity(year_df: DataFrame, scope: Scope) -> DataFrame:
    """Return the focus entity's cells for one year, with both ranks and the cohort size.

    A rank is 1 plus the number of cells with a higher value, so it takes one aggregation and no
    sort. Falls back to ranking all entities if the focus entity has too many cells.
    """
    spark = year_df.sparkSession
    max_rows = min(_MOST_COUNTED, limit(spark, ROWS_PER_TASK_SETTING))
    focus_rows = year_df.filter(is_focus(scope)).take(max_rows + 1)
    rows_per_cohort = Counter(row["function_name"] for row in focus_rows)
    if (
        len(focus_rows) > max_rows
        or max(rows_per_cohort.values(), default=0) > _MOST_COUNTED_PER_COHORT
    ):
        return with_cohort_ranks(Cohorts(year_df, "function_name")).filter(
            is_focus(scope)
        )

    schema = concat_schemas(columns(cell_no=INTEGER), year_df.schema)
    focus_df = broadcast(
        literal_table(spark, [(i, *row) for i, row in enumerate(focus_rows)], schema)
    )
    rank_aggs = [
        (count_if(col(f"other.{value}") > col(f"own.{value}")) + 1).alias(rank)
        for rank, value in COHORT_RANKS.items()
    ]
    ranks_df = (
        year_df.alias("other")
        .join(focus_df.alias("own"), "function_name")
        .groupBy("cell_no")
        .agg(*rank_aggs, count_distinct("other.entity_id").alias("cohort_size"))
    )
    # Coalesce the small result to one partition so reports can sort it without a shuffle.
    return (
        ranks_df.coalesce(1)
        .join(focus_df, "cell_no")
        .withColumns(
            {
                rank: when(isnotnull(value), col(rank))
                for rank, value in COHORT_RANKS.items()
            }
        )
    )


def compute_peer_statistics(
    cells: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the median and mean rate and per-capita spending of the focus entity's peers."""
    peers_df = _filter_to_scope(cells, scope).filter(~is_focus(scope))
    cohorts = Cohorts(
        peers_df.select(*EXECUTION_KEYS, "execution_rate", "paid_per_capita"),
        *COHORT_KEYS,
    )
    return cohorts.medians(
        count("*").alias("peer_cells"),
        avg("execution_rate").alias("mean_rate"),
        avg("paid_per_capita").alias("mean_per_capita"),
        median_rate="execution_rate",
        median_per_capita="paid_per_capita",
    ).select(
        *COHORT_KEYS,
        "peer_cells",
        "median_rate",
        "mean_rate",
        "median_per_capita",
        "mean_per_capita",
    )


def peer_comparison(cells: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compare the focus entity with its peer medians per complete year and priority function."""
    cohorts = _build_focus_cohorts(_filter_to_scope(cells, scope), scope)
    comparison_df = _compare_focus_to_peers(cohorts.table, cohorts, scope)
    return comparison_df.select(*_COMPARISON_COLUMNS).orderBy(
        "function_name", "fiscal_year"
    )


def focus_functions(cells: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rank the focus entity among all entities in each function that it reports."""
    return (
        _rank_focus_entity(cells.filter(in_reference_year(scope)), scope)
        .select(
            "fiscal_year",
            "entity_name",
            "state",
            "entity_id",
            "function_code",
            "function_name",
            "committed",
            "paid",
            *_POSITION_COLUMNS,
        )
        .orderBy("function_code")
    )


def focus_positions(cells: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the focus entity's ranks for priority functions only, without the amounts."""
    return (
        focus_functions(cells.filter(is_priority(scope)), scope)
        .select("fiscal_year", "entity_name", "function_name", *_POSITION_COLUMNS)
        .orderBy("function_name")
    )


def focus_scorecard(cells: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the focus entity's measures, peer medians and ranks, in priority function order."""
    cohorts = _build_focus_cohorts(
        cells.filter(in_reference_year(scope) & is_priority(scope)), scope
    )
    display_order = array_position(
        lit(list(scope.priority_functions)), col("function_name")
    )
    return (
        _compare_focus_to_peers(
            _rank_focus_entity(cohorts.table, scope), cohorts, scope
        )
        .select(
            display_order.alias("display_order"),
            *_COMPARISON_COLUMNS,
            "rate_rank",
            "per_capita_rank",
            "cohort_size",
        )
        .orderBy("display_order")
    )


def peer_comparison_all(cells: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compare every cell in the complete years with the exact medians of all other entities."""
    df = cells.filter(in_years(scope.complete_years)).select(
        *EXECUTION_KEYS, *_PEER_MEDIANS.values()
    )
    comparison_df = add_leave_one_out_medians(
        Cohorts(df, *COHORT_KEYS), "entity_id", _PEER_MEDIANS
    )
    return _with_gaps(comparison_df).select(*EXECUTION_KEYS, *_GAP_COLUMNS)


def size_band(
    population: Column, upper_bounds: Sequence[int] = SIZE_BAND_LIMITS
) -> Column:
    """Return the 1-based size band for a population. Upper bounds are inclusive."""
    return sum(
        ((population > bound).cast("long") for bound in upper_bounds),
        lit(1).cast("long"),
    )


def size_band_benchmark(
    df: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    upper_bounds: Sequence[int] = SIZE_BAND_LIMITS,
) -> DataFrame:
    """Benchmark each entity against those of similar population, since rates vary with size."""
    entities = aggregate_execution(
        df.filter(in_reference_year(scope)), "entity_id"
    ).select(
        "entity_id",
        "population",
        size_band(col("population"), upper_bounds).alias("size_band"),
        "execution_rate",
        positive_ratio("paid", "population").alias("paid_per_capita"),
    )
    bands = Cohorts(entities, "size_band")
    band_stats = bands.medians(
        count("*").alias("band_entities"),
        band_median_rate="execution_rate",
        band_median_per_capita="paid_per_capita",
    )
    ranked_df = bands.attach(bands.ranked(band_rank="execution_rate"), band_stats)
    return ranked_df.select(*entities.columns, *band_stats.columns[1:], "band_rank")
