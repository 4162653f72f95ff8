"""Budget execution (paid vs. committed) queries: rankings, comparisons, trends and reports."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import (
    breakdowns,
    execution,
    peers,
    rankings,
    sketches,
    subfunctions,
    trends,
)
from outlay.plans import publish, studies
from outlay.runtime import new_run_folder
from outlay.sources.reports import read_report_lines
from outlay.sources.tables import Tables


def _load_execution_lines(spark: SparkSession, folder: str) -> DataFrame:
    return execution.select_execution_lines(Tables(spark, folder).raw_ledger)


def function_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Return committed and paid amounts per year, entity and function."""
    return execution.function_execution(Tables(spark, folder).raw_ledger)


def over_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Find each year, entity and function where the paid amount exceeds the committed amount."""
    return execution.find_over_execution(function_execution(spark, folder))


def entity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank entities by execution rate (paid / committed) in the reference year."""
    return rankings.entity_ranking(_load_execution_lines(spark, folder))


def function_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank functions by execution rate in ascending order."""
    return rankings.function_ranking(function_execution(spark, folder))


def ranking_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each entity's execution percentage with the overall median and minimum."""
    return rankings.ranking_baseline(_load_execution_lines(spark, folder))


def localized_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entity ranking formatted for display in the Brazilian locale."""
    return rankings.build_localized_ranking(_load_execution_lines(spark, folder))


def rate_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top and bottom ten entities and the bottom ten functions by execution rate."""
    return rankings.rate_extremes(function_execution(spark, folder))


def cohort_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's two ranks within each function."""
    return rankings.rank_within_cohorts(function_execution(spark, folder))


def peer_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute medians and means for the focus entity's peers in the priority functions."""
    return peers.compute_peer_statistics(function_execution(spark, folder))


def peer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the focus entity with its peer medians in the priority functions."""
    return peers.peer_comparison(function_execution(spark, folder))


def peer_comparison_all(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each entity with the median of all other entities, per function and complete year."""
    return peers.peer_comparison_all(function_execution(spark, folder))


def focus_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the focus entity's amounts and ranks in each of its functions."""
    return peers.focus_functions(function_execution(spark, folder))


def focus_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the focus entity's ranks in the priority functions."""
    return peers.focus_positions(function_execution(spark, folder))


def focus_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the focus entity's metrics, peer medians and ranks in the priority functions."""
    return peers.focus_scorecard(function_execution(spark, folder))


def size_band_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark each entity against entities in the same population band."""
    return peers.size_band_benchmark(_load_execution_lines(spark, folder))


def approx_peer_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of rates and per capita spending by function and year."""
    return sketches.approx_peer_quantiles(function_execution(spark, folder))


def subfunction_share(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the focus entity's priority functions by subfunction."""
    tables = Tables(spark, folder)
    return subfunctions.subfunction_share(tables.raw_ledger, tables.function_names)


def subfunction_share_all(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each entity's functions by subfunction for all years."""
    tables = Tables(spark, folder)
    return subfunctions.compute_subfunction_shares(
        tables.raw_ledger, tables.function_names
    )


def subfunction_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the subfunctions that lower each function's execution rate."""
    return subfunctions.subfunction_ranking(Tables(spark, folder).raw_ledger)


def function_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the overall execution trend of the priority functions across complete years."""
    return trends.function_trend(function_execution(spark, folder))


def year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-over-year changes and cumulative unpaid amounts per entity and function."""
    return trends.year_over_year(_load_execution_lines(spark, folder))


def entity_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's rank and rank change for every complete year."""
    return trends.entity_rank_history(_load_execution_lines(spark, folder))


def persistent_low_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Find entities below a function's median rate for at least three consecutive years."""
    return trends.persistent_low_execution(_load_execution_lines(spark, folder))


def partial_year_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the partial year with the reference year for entities that reported in both."""
    return trends.partial_year_comparison(_load_execution_lines(spark, folder))


def state_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up execution by state and function, with subtotals and a national total per year."""
    return breakdowns.state_rollup(_load_execution_lines(spark, folder))


def stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return each function's amount per spending stage as a share of the committed amount."""
    return breakdowns.stage_funnel(Tables(spark, folder).raw_ledger)


def rate_gap_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each entity's gap from the overall rate into mix and execution effects."""
    return breakdowns.rate_gap_decomposition(_load_execution_lines(spark, folder))


def unpaid_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank unpaid balances by size and compute their cumulative share."""
    return breakdowns.unpaid_concentration(_load_execution_lines(spark, folder))


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the five reports and return their text, one row per line."""
    tables = Tables(spark, folder)
    run_dir = new_run_folder(spark, "reports")
    ledger_path = tables.path("raw_ledger")
    function_names = tables.function_names
    return read_report_lines(
        spark, publish.publish_reports(spark, ledger_path, run_dir, function_names)
    )


def publish_state_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a scorecard per state and return their combined rows."""
    ledger_path = Tables(spark, folder).path("raw_ledger")
    return publish.publish_state_scorecards(
        spark, ledger_path, new_run_folder(spark, "scorecards")
    )


def analyse_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full execution analysis and return its four summary counts."""
    tables = Tables(spark, folder)
    run_dir = new_run_folder(spark, "analyse")
    ledger_path = tables.path("raw_ledger")
    function_names = tables.function_names
    return studies.analyse_execution(spark, ledger_path, run_dir, function_names)[
        "overview"
    ]
