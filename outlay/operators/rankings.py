"""Rankings of entities and budget functions by execution rate (paid / committed)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    posexplode,
    sort_array,
    struct,
)

from outlay.functions import display, labels
from outlay.functions.measures import ratio, stage_sums
from outlay.operators.execution import (
    EXECUTION_KEYS,
    in_reference_year,
    is_focus,
    is_priority,
    aggregate_execution,
)
from outlay.operators.ordering import Cohorts, add_global_position, add_row_number
from outlay.runtime import union_by_name
from outlay.scope import DEFAULT_SCOPE, Scope

ENTITY_KEYS = ("entity_name", "state", "entity_id")
COHORT_RANKS = {"rate_rank": "execution_rate", "per_capita_rank": "paid_per_capita"}
_ENTITY_TIEBREAKERS = ("entity_id", "state", "entity_name")
_FUNCTION_KEYS = ("function_code", "function_name")


def _rate_sort_order(
    tiebreakers: tuple[str, ...], *, highest_first: bool
) -> list[Column]:
    direction = desc_nulls_last if highest_first else asc_nulls_last
    return [direction("execution_rate"), *map(asc, tiebreakers)]


def _with_group_indicators(totals: DataFrame, population_col: str) -> DataFrame:
    """Add execution rate and per capita spending columns to aggregated totals.

    The rate is a ratio of sums, so larger budgets carry more weight.
    """
    rate = ratio("paid", "committed")
    return totals.withColumns(
        {
            "execution_rate": rate,
            "execution_pct": rate * 100,
            "paid_per_capita": ratio("paid", population_col),
        }
    )


def aggregate_by_entity(figures: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Aggregate reference-year amounts by entity across all functions.

    If an entity declares multiple populations, use the one with the lowest function code.
    """
    subtotals = (
        figures.filter(in_reference_year(scope))
        .groupBy("institution", "state", "entity_id", "population")
        .agg(F.min(col("function_code").cast("int")).alias("first_code"), *stage_sums())
    )
    totals = (
        subtotals.withColumn("entity_name", labels.entity_name(col("institution")))
        .groupBy(*ENTITY_KEYS)
        .agg(
            F.min(struct("first_code", "population"))["population"].alias("population"),
            *stage_sums(),
        )
    )
    return _with_group_indicators(totals, "population")


def aggregate_by_keys(cells: DataFrame, *keys: str) -> DataFrame:
    """Aggregate execution metrics by the given keys.

    A function's population base includes only the entities that report it.
    """
    totals = cells.groupBy(*keys).agg(
        count_distinct("entity_id").alias("entities"),
        F.sum("population").alias("population_base"),
        *stage_sums(),
    )
    return _with_group_indicators(totals, "population_base")


def aggregate_by_function(cells: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Aggregate reference-year amounts by function across all entities."""
    return aggregate_by_keys(cells.filter(in_reference_year(scope)), *_FUNCTION_KEYS)


def entity_ranking(figures: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rank entities by descending execution rate, breaking ties by entity ID."""
    sort_order = _rate_sort_order(_ENTITY_TIEBREAKERS, highest_first=True)
    return add_row_number(aggregate_by_entity(figures, scope), sort_order, "rate_rank")


def function_ranking(cells: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rank functions by ascending execution rate to show where payments lag."""
    sort_order = _rate_sort_order(_FUNCTION_KEYS, highest_first=False)
    return add_row_number(
        aggregate_by_function(cells, scope), sort_order, "lowest_rate_rank"
    )


def build_localized_ranking(
    figures: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the entity ranking formatted in the Brazilian locale for reports and charts."""
    ranking = add_global_position(
        aggregate_by_entity(figures, scope),
        _rate_sort_order(_ENTITY_TIEBREAKERS, highest_first=True),
    )
    return ranking.select(
        *ENTITY_KEYS,
        display.format_rank(col("position"), col("positions")).alias("rank_text"),
        display.percent_text(col("execution_pct")).alias("pct_text"),
        display.currency_text(col("paid_per_capita")).alias("per_capita_text"),
        display.format_grouped_number(col("committed"), 2).alias("committed_text"),
        display.format_grouped_number(col("paid"), 2).alias("paid_text"),
    )


def ranking_baseline(figures: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compare each entity's rate to the overall median and minimum, and flag the focus entity."""
    return compare_totals_to_baseline(aggregate_by_entity(figures, scope), scope)


def compare_totals_to_baseline(
    entity_totals: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the baseline comparison from precomputed :func:`aggregate_by_entity` output."""
    global_cohort = Cohorts(entity_totals.select(*ENTITY_KEYS, "execution_pct"))
    baseline = global_cohort.medians(
        F.min("execution_pct").alias("min_pct"), median_pct="execution_pct"
    ).first()
    return global_cohort.table.withColumns(
        {
            "median_pct": lit(baseline["median_pct"]).cast("double"),
            "min_pct": lit(baseline["min_pct"]).cast("double"),
            "is_focus": is_focus(scope),
        }
    )


def _top_n_by_rate(
    totals: DataFrame,
    list_name: str,
    tiebreakers: tuple[str, ...],
    top_n: int,
    *,
    highest_first: bool,
) -> DataFrame:
    """Return the ``top_n`` rows with the highest or lowest execution rates.

    ``tiebreakers`` must start with the subject's ID column and end with its name column.
    """
    rate = col("execution_rate")
    entry = struct(
        rate.isNull().alias("unrated"),
        (-rate if highest_first else rate).alias("sort_rate"),
        *tiebreakers,
        rate,
    )
    return (
        totals.orderBy(*_rate_sort_order(tiebreakers, highest_first=highest_first))
        .limit(top_n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("index", "entry"))
        .select(
            lit(list_name).alias("list_name"),
            (col("index") + 1).cast("long").alias("place"),
            col("entry")[tiebreakers[0]].alias("subject_id"),
            col("entry")[tiebreakers[-1]].alias("subject_name"),
            "entry.execution_rate",
        )
    )


def rate_extremes(
    cells: DataFrame, scope: Scope = DEFAULT_SCOPE, top_n: int = 10
) -> DataFrame:
    """Return the top entities, bottom entities and bottom functions by execution rate."""
    return find_extremes_from_totals(
        aggregate_by_entity(cells, scope), aggregate_by_function(cells, scope), top_n
    )


def find_extremes_from_totals(
    entity_totals: DataFrame, function_totals: DataFrame, top_n: int = 10
) -> DataFrame:
    """Build the :func:`rate_extremes` lists from precomputed totals.

    The inputs come from :func:`aggregate_by_entity` and :func:`aggregate_by_function`.
    """
    return union_by_name(
        _top_n_by_rate(
            entity_totals,
            "highest_entities",
            _ENTITY_TIEBREAKERS,
            top_n,
            highest_first=True,
        ),
        _top_n_by_rate(
            entity_totals,
            "lowest_entities",
            _ENTITY_TIEBREAKERS,
            top_n,
            highest_first=False,
        ),
        _top_n_by_rate(
            function_totals,
            "lowest_functions",
            _FUNCTION_KEYS,
            top_n,
            highest_first=False,
        ),
    )


def with_cohort_ranks(cohorts: Cohorts) -> DataFrame:
    """Add each row's rate and per capita ranks in its cohort, and the cohort's entity count."""
    cohort_sizes = cohorts.table.groupBy(*cohorts.keys).agg(
        count_distinct("entity_id").alias("cohort_size")
    )
    return cohorts.attach(cohorts.ranked(**COHORT_RANKS), cohort_sizes)


def rank_within_cohorts(cells: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rank entities within each function by execution rate and by per capita spending."""
    reference_year_df = cells.filter(in_reference_year(scope))
    cohorts = Cohorts(
        reference_year_df.select(*EXECUTION_KEYS, "execution_rate", "paid_per_capita"),
        "function_name",
    )
    return with_cohort_ranks(cohorts).select(
        *EXECUTION_KEYS,
        "execution_rate",
        "rate_rank",
        "paid_per_capita",
        "per_capita_rank",
        "cohort_size",
    )


def build_state_scorecards(
    figures: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank entities by execution rate per priority function, at state and national level."""
    priority_df = figures.filter(in_reference_year(scope) & is_priority(scope))
    scorecards = aggregate_execution(priority_df, "state", "entity_id", "function_name")
    for geo_level, keys in {
        "state": ["state", "function_name"],
        "national": ["function_name"],
    }.items():
        cohorts = Cohorts(scorecards, *keys)
        cohort_sizes = cohorts.table.groupBy(*keys).agg(
            count("*").alias(f"{geo_level}_cohort")
        )
        scorecards = cohorts.attach(
            cohorts.ranked(**{f"{geo_level}_rank": "execution_rate"}), cohort_sizes
        )
    return scorecards.select(
        "state",
        "entity_id",
        "function_name",
        "committed",
        "paid",
        "state_rank",
        "state_cohort",
        "national_rank",
        "national_cohort",
    )
