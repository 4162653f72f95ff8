"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from outlay.runtime import new_run_folder
from outlay.sources.tables import Tables
from outlay.streaming.archives import ArchiveIngest
from outlay.streaming.coverage import YearCoverage
from outlay.streaming.execution import LatestExecution, OverExecutionAlerts
from outlay.streaming.inputs import archive_stream, filing_line_stream
from outlay.streaming.intake import DailyIntake, LedgerAppend


def _read_filing_stream(spark: SparkSession, folder: str) -> DataFrame:
    return filing_line_stream(spark, Tables(spark, folder).path("filing_lines"))


def stream_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Report the contents of the latest valid archive in each folder."""
    job = ArchiveIngest(spark, new_run_folder(spark, "archive-ingest"))
    return job.catch_up(
        archive_stream(spark, Tables(spark, folder).path("zip_archives"))
    )


def stream_ledger_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated, classified filing lines, with a reject reason for quarantined ones."""
    run_dir = new_run_folder(spark, "ledger-append")
    job = LedgerAppend(spark, run_dir, Tables(spark, folder).function_names)
    return job.catch_up(_read_filing_stream(spark, folder)).select(
        "line_id",
        "filing_id",
        "account_level",
        "function_code",
        "function_name",
        "amount",
        "reject_reason",
    )


def stream_latest_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the execution rate of the latest filing for each entity and year."""
    job = LatestExecution(spark, new_run_folder(spark, "latest-execution"))
    return job.catch_up(_read_filing_stream(spark, folder))


def stream_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Track each fiscal year's cumulative entity coverage by day."""
    job = YearCoverage(spark, new_run_folder(spark, "year-coverage"))
    return job.catch_up(_read_filing_stream(spark, folder))


def stream_daily_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Compute line volume, lateness and data quality metrics per filing day and state."""
    job = DailyIntake(spark, new_run_folder(spark, "daily-intake"))
    return job.catch_up(_read_filing_stream(spark, folder))


def stream_over_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Return open and closed alerts for filings where paid exceeds committed in a function."""
    job = OverExecutionAlerts(spark, new_run_folder(spark, "over-execution"))
    return job.catch_up(_read_filing_stream(spark, folder))
