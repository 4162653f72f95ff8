"""Stage 2: consolidate all landed files into a single typed, classified ledger."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from outlay.errors import MissingInput, RejectedData
from outlay.functions.logic import any_null, first_matching_condition
from outlay.functions.measures import money_sum
from outlay.operators.classification import (
    classification_error_rules,
    classify_accounts,
    label_part_columns,
)
from outlay.operators.profiling import to_metric_rows
from outlay.runtime import materialise, run_concurrently, union_by_name
from outlay.schema import DECLARATION_FILE, RAW_LEDGER_SCHEMA
from outlay.sources.filesystem import scratch_folder
from outlay.sources.landed import VALID, audit_and_parse
from outlay.sources.landing import Landing, open_landing
from outlay.sources.ledgers import ledger_format, write_ledger
from outlay.sources.tables import write_table, write_tables

_PROVENANCE_KEYS = ("path", "fiscal_year", "entity_id")

# The staging table is only filtered by ``reason``, so no other column needs Parquet statistics.
_MINIMAL_STATISTICS_OPTIONS = {
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.column.statistics.enabled#reason": "true",
}


@dataclass(frozen=True)
class ConsolidationResult:
    """Load metrics from a consolidation run or dry run.

    Attributes:
        summary: files read, rows, entities per year and rows per level as ``metric, item, total``.
        provenance: ledger row counts by source file, fiscal year and entity.
        files: ledger row count, total amount and quarantined line count per file with data lines.
    """

    summary: DataFrame
    provenance: DataFrame
    files: DataFrame


def consolidate(
    spark: SparkSession,
    source: str | Landing,
    function_names: DataFrame,
    output_path: str | None = None,
    log_dir: str | None = None,
    *,
    complete_rows_only: bool = False,
    strict: bool = False,
) -> ConsolidationResult:
    """Consolidate landed files and write the ledger to ``output_path`` (``.parquet`` or ``.csv``).

    Without ``output_path``, this is a dry run that only returns load metrics.

    Invalid files, malformed lines and labels that fail classification are rejected, as are rows
    containing nulls if ``complete_rows_only`` is set. They are written with their rejection reasons
    to ``quarantine`` under ``log_dir``, which defaults to ``<output_path>.log``. In ``strict``
    mode, any rejection fails the run before output is written.

    Each line is parsed once into a staging table from which all results are derived. The label
    part columns are not staged because recomputing them is cheaper than writing them twice.
    """
    if output_path:
        ledger_format(output_path)
    landing = open_landing(spark, source) if isinstance(source, str) else source
    audit, file_count, parsed_df = audit_and_parse(landing.files())
    if not file_count:
        raise MissingInput(f"no landed {DECLARATION_FILE} was found")
    lines = classify_and_flag_lines(
        parsed_df, function_names, complete_rows_only=complete_rows_only
    )
    if not output_path and not strict:
        return _build_result(audit, lines)

    with scratch_folder(spark, "lines") as staging_dir:
        lines = write_table(
            lines.drop(*label_part_columns()),
            f"{staging_dir}/lines",
            **_MINIMAL_STATISTICS_OPTIONS,
        )
        quarantine = build_quarantine(audit, lines)
        if strict:
            require_empty_quarantine(quarantine)
        if not output_path:
            return _build_result(audit, lines)
        log_dir = log_dir or f"{output_path.rstrip('/')}.log"
        accepted_df = lines.filter(col("reason").isNull()).withColumns(
            label_part_columns()
        )
        write_tasks = [
            lambda: _write_log(_build_result(audit, lines), log_dir),
            lambda: write_ledger(accepted_df, output_path),
            lambda: write_table(quarantine, f"{log_dir}/quarantine"),
        ]
        return run_concurrently(spark, write_tasks)[0]


def classify_and_flag_lines(
    parsed_df: DataFrame, function_names: DataFrame, *, complete_rows_only: bool = False
) -> DataFrame:
    """Classify parsed rows and set a ``reason`` on rejected ones.

    The raw line and its line number are retained only for rejected rows.
    """
    rejection_rules = {"malformed": col("is_malformed"), **classification_error_rules()}
    if complete_rows_only:
        rejection_rules["missing_value"] = any_null(RAW_LEDGER_SCHEMA.names)
    is_rejected = col("reason").isNotNull()
    return (
        classify_accounts(parsed_df, function_names)
        .withColumn("reason", first_matching_condition(rejection_rules))
        .withColumns(
            {name: when(is_rejected, col(name)) for name in ("line_no", "line")}
        )
        .drop("is_malformed")
    )


def build_quarantine(audit: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the rejected lines plus one row per invalid file, with a null line number."""
    rejected_lines = lines.filter(col("reason").isNotNull())
    invalid_files = audit.filter(col("verdict") != VALID).drop("sha256")
    return union_by_name(
        rejected_lines.select("path", "fiscal_year", "line_no", "reason", "line"),
        invalid_files.withColumnsRenamed({"verdict": "reason", "found_header": "line"}),
    )


def require_empty_quarantine(quarantine: DataFrame) -> None:
    """Raise :class:`RejectedData` for the first quarantined file or line, if any."""
    if first_rejected := quarantine.orderBy("path", "line_no").first():
        line_prefix = (
            f"line {first_rejected['line_no']} of " if first_rejected["line_no"] else ""
        )
        raise RejectedData(
            f"{line_prefix}{first_rejected['path']} is rejected: {first_rejected['reason']}"
        )


def _build_result(audit: DataFrame, lines: DataFrame) -> ConsolidationResult:
    is_accepted = col("reason").isNull()
    line_totals = materialise(
        lines.groupBy(*_PROVENANCE_KEYS, "account_level", "reason").agg(
            count("*").alias("count"), F.sum("amount").alias("amount")
        )
    )
    accepted_totals = line_totals.filter(is_accepted)
    row_count = F.sum("count")
    summary = union_by_name(
        to_metric_rows(audit, "files", count_if(col("verdict") == VALID)),
        to_metric_rows(accepted_totals, "rows", row_count),
        to_metric_rows(
            accepted_totals,
            "entities_per_year",
            count_distinct("entity_id"),
            "fiscal_year",
        ),
        to_metric_rows(accepted_totals, "rows_per_level", row_count, "account_level"),
    )
    file_metrics = line_totals.groupBy("path").agg(
        F.sum(when(is_accepted, col("count")).otherwise(0)).alias("ledger_rows"),
        F.sum(when(is_accepted, 0).otherwise(col("count"))).alias("quarantined_lines"),
        money_sum(when(is_accepted, col("amount"))).alias("amount_checksum"),
    )
    return ConsolidationResult(
        summary,
        accepted_totals.groupBy(*_PROVENANCE_KEYS).agg(row_count.alias("ledger_rows")),
        file_metrics,
    )


def _write_log(result: ConsolidationResult, log_dir: str) -> ConsolidationResult:
    tables = {
        "summary": lambda: result.summary,
        "provenance": lambda: result.provenance,
    }
    write_tables(result.summary.sparkSession, log_dir, tables)
    return result
