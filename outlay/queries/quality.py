"""Data quality checks and audits for ledgers."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import audits, chart_of_accounts, lineage, quality, suggestions
from outlay.operators.execution import select_execution_lines
from outlay.plans import validate
from outlay.runtime import new_run_folder
from outlay.sources.tables import Tables


def validate_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nine checks on the stored ledger and return the violation count for each."""
    tables = Tables(spark, folder)
    run_dir = new_run_folder(spark, "validate")
    result = validate.validate_ledger(
        spark, tables.path("stored_ledger"), run_dir, tables.control_slips
    )
    return result.checks.drop("examples").orderBy("check_no")


def quarantine_stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split the stored ledger using row-level checks and return the quarantined rows."""
    ledger_path = Tables(spark, folder).path("stored_ledger")
    run_dir = new_run_folder(spark, "quarantine")
    return validate.quarantine_rows(
        spark, ledger_path, f"{run_dir}/accepted.parquet", f"{run_dir}/quarantine"
    )


def check_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Report unrecognised raw label formats and child accounts of unknown functions, with examples."""
    tables = Tables(spark, folder)
    return quality.check_classification(tables.raw_ledger, tables.function_names).drop(
        "check_no"
    )


def check_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check the stored ledger's year and entity coverage against the control slips."""
    tables = Tables(spark, folder)
    return quality.check_coverage(tables.stored_ledger, tables.control_slips)


def check_column_values(spark: SparkSession, folder: str) -> DataFrame:
    """Check each column of the stored ledger for missing values and corrupt characters."""
    return quality.check_column_values(Tables(spark, folder).stored_ledger)


def check_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Report the stored ledger's violations of the nine hierarchy rules, with examples."""
    results = quality.check_hierarchy(Tables(spark, folder).stored_ledger)
    return results.drop("check_no").withColumnRenamed("check_name", "rule_name")


def classification_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored levels, codes and names that are inconsistent with their account label."""
    return chart_of_accounts.classification_drift(Tables(spark, folder).stored_ledger)


def misspelt_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Find function spellings that differ from the dictionary, with the amounts affected."""
    tables = Tables(spark, folder)
    execution_lines = select_execution_lines(tables.raw_ledger)
    return chart_of_accounts.misspelt_functions(execution_lines, tables.function_names)


def missing_declarations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the entities missing a declaration in each expected year."""
    return audits.missing_declarations(Tables(spark, folder).raw_ledger)


def reconcile_children(spark: SparkSession, folder: str) -> DataFrame:
    """Find function amounts that differ from the sum of their child accounts."""
    return audits.reconcile_children(Tables(spark, folder).raw_ledger)


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each declaration's total lines with the sum of its functions."""
    return audits.reconcile_totals(Tables(spark, folder).raw_ledger)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate account lines, whose amounts are summed in the reports."""
    return audits.repeated_lines(Tables(spark, folder).raw_ledger)


def declaration_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find declarations whose rows have conflicting names, states or populations."""
    return audits.declaration_conflicts(Tables(spark, folder).raw_ledger)


def per_capita_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find per capita spending outliers across entities within each function."""
    return audits.per_capita_outliers(
        select_execution_lines(Tables(spark, folder).raw_ledger)
    )


def suggest_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely intended account for each rejected label."""
    return suggestions.suggest_accounts(Tables(spark, folder).raw_ledger)


def entity_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Link the codes that identify the same entity across code and name changes."""
    return lineage.build_entity_lineage(Tables(spark, folder).raw_ledger)
