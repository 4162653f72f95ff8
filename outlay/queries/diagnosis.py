"""Queries that classify and profile the raw ledger."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import classification, profiling, sketches
from outlay.plans import studies
from outlay.plans.coverage import CoverageSketchStore
from outlay.runtime import new_run_folder
from outlay.sources.tables import Tables


def classify_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every raw ledger line with its account level, function and subfunction."""
    tables = Tables(spark, folder)
    return classification.classify_accounts(tables.raw_ledger, tables.function_names)


def ledger_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return all lines for the sample subfunction, across functions, entities and years."""
    tables = Tables(spark, folder)
    return classification.filter_ledger(
        tables.raw_ledger,
        tables.function_names,
        subfunction_codes=[studies.SAMPLE_SUBFUNCTION],
    )


def ledger_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows of the classified ledger when sorted by all columns."""
    tables = Tables(spark, folder)
    first_rows = profiling.preview(tables.raw_ledger)
    return classification.classify_accounts(first_rows, tables.function_names)


def diagnose_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ledger profiles and return the row, column, year and entity counts."""
    tables = Tables(spark, folder)
    run_dir = new_run_folder(spark, "diagnose")
    profiles = studies.diagnose_ledger(
        spark, tables.path("raw_ledger"), run_dir, tables.function_names
    )
    return profiles["overview"]


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's type and null rate for the full ledger and the sample subfunction."""
    tables = Tables(spark, folder)
    return profiling.profile_columns(
        tables.raw_ledger, tables.function_names, studies.SAMPLE_SUBFUNCTION
    )


def year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reporting entities and states per year and flag incomplete years."""
    return profiling.compute_year_coverage(Tables(spark, folder).raw_ledger)


def entity_roster(spark: SparkSession, folder: str) -> DataFrame:
    """List each year's reporting entities with their name, code and state."""
    return profiling.entity_roster(Tables(spark, folder).raw_ledger)


def stage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and year coverage of each spending stage."""
    return profiling.stage_profile(Tables(spark, folder).raw_ledger)


def level_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise rows, labels and amounts per account level."""
    return profiling.level_profile(Tables(spark, folder).raw_ledger)


def account_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five labels of each account level with their classification."""
    tables = Tables(spark, folder)
    return profiling.get_account_examples(tables.raw_ledger, tables.function_names)


def function_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the functions used in the declarations, including all spelling variants."""
    return profiling.function_catalog(Tables(spark, folder).raw_ledger)


def approx_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Write sketches of the ledger and use them to estimate the number of reporting entities."""
    sketch_store = CoverageSketchStore(spark, new_run_folder(spark, "coverage"))
    sketch_store.add("initial", Tables(spark, folder).raw_ledger)
    return sketches.approx_coverage(sketch_store.read())
