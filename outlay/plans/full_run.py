"""Run all four stages in order: extract, consolidate, validate, report.

Extraction skips files that are already landed, and every later stage overwrites its output. An
interrupted run can therefore be rerun without losing or duplicating data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from outlay.functions.measures import money_sum
from outlay.operators.validation import ValidationResult
from outlay.plans.consolidate import ConsolidationResult, consolidate
from outlay.plans.extract import EXTRACTED, REFRESHED, ExtractionResult, extract
from outlay.plans.publish import publish_reports
from outlay.plans.validate import validate_ledger
from outlay.scope import DEFAULT_SCOPE, Scope
from outlay.sources.landing import Landing
from outlay.sources.ledgers import read_ledger


@dataclass(frozen=True)
class FullRunResult:
    """The result of each stage, the saved ledger and the report paths by name."""

    extraction: ExtractionResult
    consolidation: ConsolidationResult
    ledger: DataFrame
    validation: ValidationResult
    reports: dict[str, str]

    def declarations(self) -> DataFrame:
        """Return total and newly landed row counts and an amount checksum per entity-year."""
        keys = ["fiscal_year", "entity_id"]
        new_files = self.extraction.manifest.filter(
            col("status").isin(EXTRACTED, REFRESHED)
        )
        relanded_counts = (
            self.consolidation.provenance.withColumnRenamed("path", "target_path")
            .join(new_files, "target_path", "left_semi")
            .groupBy(*keys)
            .agg(F.sum("ledger_rows").alias("relanded_rows"))
        )
        return (
            self.ledger.groupBy(*keys)
            .agg(
                count("*").alias("ledger_rows"),
                money_sum("amount").alias("amount_checksum"),
            )
            .join(relanded_counts, keys, "left")
            .fillna({"relanded_rows": 0})
            .select(*keys, "ledger_rows", "relanded_rows", "amount_checksum")
        )


def full_run(
    spark: SparkSession,
    source: str,
    folder: str,
    function_names: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    *,
    landing: str | Landing | None = None,
    control_slips: DataFrame | None = None,
    overwrite: bool = False,
    portuguese: bool = False,
    strict: bool = False,
) -> FullRunResult:
    """Run the full pipeline on the archives in ``source`` and write all outputs to ``folder``.

    Files are extracted to ``<folder>/landed.parquet`` unless ``landing`` is set. By default,
    invalid data is quarantined and failed checks are recorded. A ``strict`` run fails on the first
    rejected archive, invalid line or failed check, without publishing any reports.
    """
    landing = landing or f"{folder}/landed.parquet"
    ledger_path = f"{folder}/ledger.parquet"
    extraction = extract(
        spark,
        source,
        landing,
        f"{folder}/extraction",
        overwrite=overwrite,
        strict=strict,
    )
    consolidation = consolidate(
        spark,
        landing,
        function_names,
        ledger_path,
        f"{folder}/consolidation",
        complete_rows_only=True,
        strict=strict,
    )
    validation = validate_ledger(
        spark, ledger_path, f"{folder}/validation", control_slips, scope, strict=strict
    )
    reports = publish_reports(
        spark,
        ledger_path,
        f"{folder}/reports",
        function_names,
        scope,
        portuguese=portuguese,
    )
    return FullRunResult(
        extraction, consolidation, read_ledger(spark, ledger_path), validation, reports
    )
