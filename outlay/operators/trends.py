"""Year-over-year trends in budget execution.

Windows run over a single entity's yearly totals, so each partition has at most one row per
complete year.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, when

from outlay.functions.measures import (
    money_sum,
    money_sum_where,
    positive_ratio,
    unpaid_amount,
)
from outlay.operators.execution import in_years, is_priority, aggregate_execution
from outlay.operators.ordering import Cohorts
from outlay.operators.rankings import aggregate_by_keys
from outlay.scope import DEFAULT_SCOPE, Scope

_TREND_METRICS = ("committed", "paid", "execution_rate")


def _previous_year_value(col_name: str, year_window: WindowSpec) -> Column:
    """Return the column's value for the previous fiscal year, or null if that year is missing."""
    is_consecutive = lag("fiscal_year").over(year_window) == col("fiscal_year") - 1
    return when(is_consecutive, lag(col_name).over(year_window))


def function_trend(execution_df: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Aggregate execution metrics for each priority function and complete year."""
    priority_df = execution_df.filter(
        in_years(scope.complete_years) & is_priority(scope)
    )
    return aggregate_by_keys(priority_df, "fiscal_year", "function_name")


def year_over_year(amounts_df: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute payment growth, prior-year rate and cumulative unpaid per entity and function."""
    keys = ("entity_id", "function_code", "fiscal_year")
    year_window = Window.partitionBy("entity_id", "function_code").orderBy(
        "fiscal_year"
    )
    previous_paid = _previous_year_value("paid", year_window)
    return aggregate_execution(
        amounts_df.filter(in_years(scope.complete_years)), *keys
    ).select(
        *keys,
        *_TREND_METRICS,
        previous_paid.alias("previous_paid"),
        _previous_year_value("execution_rate", year_window).alias("previous_rate"),
        (positive_ratio(col("paid") - previous_paid, previous_paid) * 100).alias(
            "paid_growth_pct"
        ),
        F.sum(unpaid_amount()).over(year_window).alias("cumulative_unpaid"),
    )


def entity_rank_history(
    amounts_df: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank entities in each complete year and compute the year-over-year change in rank."""
    keys = ("fiscal_year", "entity_id")
    totals = aggregate_execution(
        amounts_df.filter(in_years(scope.complete_years)), *keys
    )
    year_cohorts = Cohorts(totals.select(*keys, *_TREND_METRICS), "fiscal_year")
    previous_rank = _previous_year_value(
        "rate_rank", Window.partitionBy("entity_id").orderBy("fiscal_year")
    )
    return year_cohorts.ranked(rate_rank="execution_rate").select(
        *keys,
        *_TREND_METRICS,
        "rate_rank",
        previous_rank.alias("previous_rank"),
        (previous_rank - col("rate_rank")).alias("places_gained"),
    )


def persistent_low_execution(
    amounts_df: DataFrame, scope: Scope = DEFAULT_SCOPE, min_years: int = 3
) -> DataFrame:
    """Find runs of consecutive years in which an entity stayed below a function's median rate."""
    keys = ["entity_id", "function_code"]
    totals = aggregate_execution(
        amounts_df.filter(in_years(scope.complete_years)), "fiscal_year", *keys
    )
    cohorts = Cohorts(
        totals.select(
            "fiscal_year", *keys, "execution_rate", unpaid_amount().alias("unpaid")
        ),
        "fiscal_year",
        "function_code",
    )
    with_medians_df = cohorts.with_medians(median_rate="execution_rate")
    below_median_df = with_medians_df.filter(col("execution_rate") < col("median_rate"))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("fiscal_year"))
    return (
        below_median_df.withColumn("run", col("fiscal_year") - row_number)
        .groupBy(*keys, "run")
        .agg(
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("last_year"),
            count("*").alias("low_years"),
            money_sum("unpaid").alias("unpaid"),
        )
        .filter(col("low_years") >= min_years)
        .drop("run")
    )


def partial_year_comparison(
    amounts_df: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare the partial year with the reference year for entities that reported in both.

    Totals across all entities would mostly reflect missing filings. Per-year columns are suffixed
    with the year.
    """
    years = (scope.reference_year, scope.partial_year)
    entity_totals = (
        amounts_df.filter(in_years(years))
        .groupBy("function_code", "entity_id")
        .agg(
            *[
                money_sum_where(col("fiscal_year") == year, col(stage)).alias(
                    f"{stage}_{year}"
                )
                for year in years
                for stage in ("committed", "paid")
            ]
        )
    )
    in_panel = col(f"paid_{years[0]}").isNotNull() & col(f"paid_{years[1]}").isNotNull()

    def sum_over_panel(stage: str, year: int) -> Column:
        return money_sum(when(in_panel, col(f"{stage}_{year}")))

    return entity_totals.groupBy("function_code").agg(
        *[count(f"paid_{year}").alias(f"entities_{year}") for year in years],
        count_if(in_panel).alias("panel_entities"),
        *[sum_over_panel("paid", year).alias(f"paid_{year}") for year in years],
        *[
            positive_ratio(
                sum_over_panel("paid", year), sum_over_panel("committed", year)
            ).alias(f"rate_{year}")
            for year in years
        ],
    )
