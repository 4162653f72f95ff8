"""Stage 3: validate a stored ledger and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators.quality import require_passed, split_by_checks
from outlay.operators.validation import ValidationResult, validate
from outlay.runtime import run_concurrently
from outlay.scope import DEFAULT_SCOPE, Scope
from outlay.sources.filesystem import require_source_outside_targets
from outlay.sources.ledgers import read_ledger, read_ledger_as_stored, write_ledger
from outlay.sources.tables import write_table, write_tables


def validate_ledger(
    spark: SparkSession,
    ledger_path: str,
    output_dir: str,
    control_slips: DataFrame | None = None,
    scope: Scope = DEFAULT_SCOPE,
    *,
    strict: bool = False,
) -> ValidationResult:
    """Validate a Parquet or CSV ledger and write ``checks`` and ``summary`` to ``output_dir``.

    A ``strict`` run then raises an error for the first failed check, in check order.
    """
    ledger = read_ledger_as_stored(spark, ledger_path)
    return validate_lines(ledger, output_dir, control_slips, scope, strict=strict)


def validate_lines(
    ledger: DataFrame,
    output_dir: str,
    control_slips: DataFrame | None,
    scope: Scope,
    *,
    strict: bool,
) -> ValidationResult:
    """Validate a ledger DataFrame and write the results. See :func:`validate_ledger`."""
    result = validate(ledger, control_slips, scope)
    tables = {"checks": lambda: result.checks, "summary": lambda: result.summary}
    saved_result = ValidationResult(
        **write_tables(ledger.sparkSession, output_dir, tables)
    )
    if strict:
        require_passed(saved_result.checks)
    return saved_result


def quarantine_rows(
    spark: SparkSession, ledger_path: str, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid rows to a new ledger and invalid rows to quarantine; return the invalid rows."""
    require_source_outside_targets(spark, ledger_path, accepted_path, quarantine_path)
    valid_rows, invalid_rows = split_by_checks(read_ledger(spark, ledger_path))
    write_tasks = [
        lambda: write_table(invalid_rows, quarantine_path),
        lambda: write_ledger(valid_rows, accepted_path),
    ]
    return run_concurrently(spark, write_tasks)[0]


def convert_ledger(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy a ledger to the format given by the target's extension and read the copy back."""
    require_source_outside_targets(spark, source, target)
    write_ledger(read_ledger(spark, source), target)
    return read_ledger(spark, target)
