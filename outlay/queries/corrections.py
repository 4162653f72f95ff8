"""Queries that apply year reloads and corrected declarations to stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import filings
from outlay.operators.profiling import compute_declaration_checksums
from outlay.plans import refresh, reload, repair
from outlay.plans.refilings import ExecutionStore, FilingHistory, MergedLedger
from outlay.runtime import new_run_folder
from outlay.schema import RAW_LEDGER_SCHEMA
from outlay.scope import DEFAULT_SCOPE
from outlay.sources.landing import open_landing
from outlay.sources.tables import Tables, read_table
from outlay.sources.tracked_ledger import TrackedLedger

# Track a year's ranking for six quarters from the following April, when declarations are due.
RANKING_DATES = filings.quarter_starts(date(DEFAULT_SCOPE.reference_year + 1, 4, 1), 6)


def reload_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger, reload its partial year from landed files and return its checksums."""
    tables = Tables(spark, folder)
    ledger_path = f"{new_run_folder(spark, 'reload')}/ledger.parquet"
    reload.write_partitioned_by_year(tables.raw_ledger, ledger_path)
    reload.reload_year(
        spark, ledger_path, tables.path("landed_files"), DEFAULT_SCOPE.partial_year
    )
    return compute_declaration_checksums(
        read_table(spark, ledger_path, RAW_LEDGER_SCHEMA)
    )


def refresh_changed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate and refresh the branch's landed files, and return a summary per folder."""
    tables = Tables(spark, folder)
    run_dir = new_run_folder(spark, "refresh")
    ledger_path = f"{run_dir}/ledger.parquet"
    function_names = tables.function_names
    landing = open_landing(
        spark, f"{run_dir}/landed.parquet", tables.path("branch_landings")
    )
    refresh.consolidate_changes(
        TrackedLedger(spark, ledger_path), landing, function_names
    )
    deliveries_path = tables.path("branch_archives")
    return refresh.refresh(
        spark, deliveries_path, landing, ledger_path, run_dir, function_names
    ).folders


def repair_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger with misspellings and conflicts fixed; return it with each row's repairs."""
    tables = Tables(spark, folder)
    output_path = f"{new_run_folder(spark, 'repair')}/ledger.parquet"
    source_path = tables.path("raw_ledger")
    return repair.repair_ledger(
        spark, source_path, output_path, tables.function_names
    ).ledger


def merge_refilings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger, merge all filings into it, and return the merged table."""
    tables = Tables(spark, folder)
    merged = MergedLedger(spark, new_run_folder(spark, "merge"))
    merged.load(tables.raw_ledger)
    merged.merge(tables.filing_lines)
    return merged.read()


def upsert_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Write the execution totals, upsert all filings, and return the restatements."""
    tables = Tables(spark, folder)
    store = ExecutionStore(spark, new_run_folder(spark, "restate"))
    store.load(tables.raw_ledger)
    return store.update(tables.filing_lines)


def filing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every version of each declaration with its validity period."""
    history = FilingHistory(spark, new_run_folder(spark, "history"))
    history.update(Tables(spark, folder).filing_lines)
    return history.table.read()


def ranking_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reference year's ranking as of each quarter start, with corrections to date."""
    tables = Tables(spark, folder)
    return filings.ranking_as_of(tables.raw_ledger, tables.filing_lines, RANKING_DATES)
