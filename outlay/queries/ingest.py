"""Ingestion queries that load source archives into a stored ledger."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators.execution import select_execution_lines
from outlay.operators.rankings import entity_ranking
from outlay.plans.consolidate import consolidate
from outlay.plans.extract import ExtractionResult, extract
from outlay.plans.full_run import full_run
from outlay.plans.validate import convert_ledger
from outlay.runtime import new_run_folder
from outlay.sources import archives, landed
from outlay.sources.files import read_archives
from outlay.sources.landing import Landing, check_landing_freshness, open_landing
from outlay.sources.ledgers import read_ledger
from outlay.sources.tables import Tables


def _load_archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_archives(spark, Tables(spark, folder).path("zip_archives"))


def _load_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return open_landing(spark, Tables(spark, folder).path("landed_files")).files()


def _open_inherited_landing(tables: Tables, run: str) -> Landing:
    return open_landing(
        tables.spark, f"{run}/landed.parquet", tables.path("landed_files")
    )


def _run_extraction(
    spark: SparkSession, folder: str, *, overwrite: bool
) -> ExtractionResult:
    tables = Tables(spark, folder)
    run = new_run_folder(spark, "extract")
    source_path = tables.path("zip_archives")
    landing = _open_inherited_landing(tables, run)
    return extract(
        spark, source_path, landing, f"{run}/extraction", overwrite=overwrite
    )


def source_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each source archive with its folder year, modification time and size."""
    return archives.build_archive_manifest(_load_archives(spark, folder)).orderBy(
        "source_path"
    )


def archive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each source archive can be extracted, with the reason if it cannot."""
    return archives.audit_archives(_load_archives(spark, folder))


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered, decoded lines of all valid archives."""
    return archives.archive_lines(_load_archives(spark, folder))


def header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the year folder, encoding and header of each landed file."""
    return landed.audit_landed(_load_landed_files(spark, folder)).drop("sha256")


def parse_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the data lines of valid landed files into typed rows, flagging malformed ones."""
    return landed.parse_landed(_load_landed_files(spark, folder)).drop("line")


def extract_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Extract missing or corrupt files; return each archive's status and target checksum."""
    return _run_extraction(spark, folder, overwrite=False).manifest


def extract_archives_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Re-extract all valid archives; return each archive's status and target checksum."""
    return _run_extraction(spark, folder, overwrite=True).manifest


def landing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run an extraction and return the archive count per status, including zero counts."""
    return _run_extraction(spark, folder, overwrite=False).summary


def stale_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each valid landed file matches its source archive, is stale or is orphaned."""
    return check_landing_freshness(
        _load_archives(spark, folder), _load_landed_files(spark, folder)
    )


def consolidate_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate the landed files and return the saved ledger."""
    tables = Tables(spark, folder)
    output_path = f"{new_run_folder(spark, 'consolidate')}/ledger.parquet"
    consolidate(spark, tables.path("landed_files"), tables.function_names, output_path)
    return read_ledger(spark, output_path)


def consolidate_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the consolidation summary counts without saving the ledger."""
    tables = Tables(spark, folder)
    return consolidate(
        spark, tables.path("landed_files"), tables.function_names
    ).summary


def export_ledger_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored ledger as plain CSV and return the rows read back from it."""
    output_path = f"{new_run_folder(spark, 'export')}/ledger.csv"
    return convert_ledger(
        spark, Tables(spark, folder).path("stored_ledger"), output_path
    )


def reproduce_all(spark: SparkSession, folder: str) -> DataFrame:
    """Run all four stages from an empty landing area; return the resulting entity ranking."""
    tables = Tables(spark, folder)
    run = new_run_folder(spark, "full-run")
    result = full_run(spark, tables.path("zip_archives"), run, tables.function_names)
    return entity_ranking(select_execution_lines(result.ledger))


def resume_stopped_run(spark: SparkSession, folder: str) -> DataFrame:
    """Resume a run interrupted during extraction; return results for existing and new declarations."""
    tables = Tables(spark, folder)
    run = new_run_folder(spark, "full-run")
    source_path = tables.path("zip_archives")
    landing = _open_inherited_landing(tables, run)
    return full_run(
        spark, source_path, run, tables.function_names, landing=landing
    ).declarations()
