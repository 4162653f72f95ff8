"""Write a repaired copy of a ledger, with a log of every change."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from outlay.errors import UnsupportedFormat
from outlay.operators.repairs import change_log, apply_repairs, add_repair_columns
from outlay.runtime import run_concurrently
from outlay.sources.filesystem import require_source_outside_targets
from outlay.sources.ledgers import ledger_format, read_ledger
from outlay.sources.tables import write_table


@dataclass(frozen=True)
class RepairResult:
    """The repaired ledger and the change log, as written."""

    ledger: DataFrame
    changes: DataFrame


def repair_ledger(
    spark: SparkSession,
    ledger_path: str,
    output_path: str,
    function_names: DataFrame,
    log_dir: str | None = None,
) -> RepairResult:
    """Write the repaired rows as a raw Parquet ledger without modifying the source.

    The change log is written to ``changes`` in ``log_dir``, which defaults to ``<output_path>.log``.
    """
    if ledger_format(output_path) != "parquet":
        raise UnsupportedFormat(
            f"a repaired ledger's path must end in .parquet: {output_path}"
        )
    changes_path = f"{log_dir or output_path.rstrip('/') + '.log'}/changes"
    require_source_outside_targets(spark, ledger_path, output_path, changes_path)
    require_source_outside_targets(spark, output_path, ledger_path)
    with_repairs = add_repair_columns(read_ledger(spark, ledger_path), function_names)
    write_tasks = [
        lambda: write_table(apply_repairs(with_repairs), output_path, ["fiscal_year"]),
        lambda: write_table(change_log(with_repairs), changes_path),
    ]
    return RepairResult(*run_concurrently(spark, write_tasks))
