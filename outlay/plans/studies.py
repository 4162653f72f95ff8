"""Data profiling and budget execution analysis jobs for a ledger."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import profiling
from outlay.operators.classification import classify_accounts, filter_ledger
from outlay.operators.execution import function_execution
from outlay.operators.peers import focus_scorecard
from outlay.operators.rankings import (
    compare_totals_to_baseline,
    find_extremes_from_totals,
)
from outlay.operators.trends import function_trend
from outlay.plans.publish import Rankings, write_reports
from outlay.runtime import materialise, run_concurrently
from outlay.scope import DEFAULT_SCOPE, Scope
from outlay.sources.ledgers import read_ledger
from outlay.sources.tables import write_table, write_tables

# Default subfunction to profile in detail: legislative action, which every entity has.
SAMPLE_SUBFUNCTION = "031"

_ACCOUNT_KEYS = ("fiscal_year", "stage", "account")


def diagnose_ledger(
    spark: SparkSession,
    ledger_path: str,
    output_dir: str,
    function_names: DataFrame,
    subfunction_code: str = SAMPLE_SUBFUNCTION,
) -> dict[str, DataFrame]:
    """Write previews and profiles of a raw or consolidated ledger, and return them by name."""
    ledger = read_ledger(spark, ledger_path)
    classified = classify_accounts(ledger, function_names)
    sample = filter_ledger(ledger, function_names, subfunction_codes=[subfunction_code])
    entity_counts, account_counts = run_concurrently(
        spark,
        [
            lambda: materialise(
                profiling.aggregate_counts(ledger, *profiling.ROSTER_KEYS)
            ),
            lambda: materialise(
                profiling.aggregate_non_null_counts(ledger, *_ACCOUNT_KEYS)
            ),
        ],
    )
    tables = {
        "overview": lambda: profiling.summarise_ledger(entity_counts),
        "ledger_preview": lambda: classified.limit(profiling.PREVIEW_ROWS),
        "slice_preview": lambda: sample.limit(profiling.PREVIEW_ROWS),
        "column_profile": lambda: profiling.profile_columns(
            account_counts, function_names, subfunction_code
        ),
        "year_coverage": lambda: profiling.compute_year_coverage(entity_counts),
        "entity_roster": lambda: profiling.entity_roster(entity_counts),
        "stage_profile": lambda: profiling.stage_profile(account_counts),
        "level_profile": lambda: profiling.level_profile(account_counts),
        "account_examples": lambda: profiling.get_account_examples(
            account_counts, function_names
        ),
        "function_catalog": lambda: profiling.function_catalog(account_counts),
    }
    return write_tables(spark, output_dir, tables)


def analyse_execution(
    spark: SparkSession,
    ledger_path: str,
    output_dir: str,
    function_names: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> dict[str, DataFrame]:
    """Write the execution table, the tables derived from it, and the five reports.

    Downstream outputs read the saved execution table, so they are consistent with each other.
    Returns the tables by name; the reports are written to the ``reports`` subfolder.
    """
    ledger = read_ledger(spark, ledger_path)
    execution = write_table(
        function_execution(ledger, scope),
        f"{output_dir}/function_execution",
        ["fiscal_year"],
    )
    rankings = Rankings(execution, scope)
    reports_dir = f"{output_dir}/reports"
    tables = {
        "overview": lambda: profiling.summarise_execution(execution, scope),
        "rate_extremes": lambda: find_extremes_from_totals(
            rankings.entities(), rankings.functions()
        ),
        "function_trend": lambda: function_trend(execution, scope),
        "focus_scorecard": lambda: focus_scorecard(execution, scope),
        "ranking_baseline": lambda: compare_totals_to_baseline(
            rankings.entities(), scope
        ),
    }
    derived_tables, _ = run_concurrently(
        spark,
        [
            lambda: write_tables(spark, output_dir, tables),
            lambda: write_reports(
                ledger, execution, reports_dir, function_names, scope, rankings
            ),
        ],
    )
    return {"function_execution": execution, **derived_tables}
