"""Incrementally refresh the landed files and the ledger, then republish the reports.

Changes are detected by checksum: first between the deliveries and the landing area, then between
the landing area and the ledger. The comparisons are independent, so an interrupted run can be rerun.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from outlay.functions.measures import money_sum
from outlay.functions.paths import parent_folder
from outlay.lookup import Lookup
from outlay.operators.execution import is_execution_line, stage_amounts
from outlay.operators.validation import ValidationResult
from outlay.plans.consolidate import (
    classify_and_flag_lines,
    build_quarantine,
    require_empty_quarantine,
)
from outlay.plans.publish import publish_lines
from outlay.plans.validate import validate_lines
from outlay.runtime import materialise, run_concurrently, union_by_name
from outlay.scope import DEFAULT_SCOPE, Scope
from outlay.sources.archives import filter_archives
from outlay.sources.files import read_archives
from outlay.sources.landed import VALID, audit_landed, parse_landed
from outlay.sources.landing import Landing, get_latest_deliveries, open_landing
from outlay.sources.tables import write_table
from outlay.sources.tracked_ledger import TrackedLedger

KEPT = "kept"
ADDED = "added"
UNCHANGED = "unchanged"
REPLACED = "replaced"


@dataclass(frozen=True)
class RefreshResult:
    """The action per folder, the updated ledger's validation result and the report paths."""

    folders: DataFrame
    validation: ValidationResult
    reports: dict[str, str]


def consolidate_changes(
    ledger: TrackedLedger, landing: Landing, function_names: DataFrame
) -> None:
    """Load new and modified landed files into the ledger and remove rows from deleted files."""
    files = landing.files()
    audit = materialise(audit_landed(files))
    joined = audit.join(ledger.files().toDF("path", "loaded"), "path", "full")
    changed = Lookup(
        joined.filter(~col("sha256").eqNullSafe(col("loaded"))).select("path")
    )
    if changed.is_empty:
        return
    audit = changed.matching(audit, ["path"])
    lines = classify_and_flag_lines(
        parse_landed(changed.matching(files, ["path"])), function_names
    )
    ledger.replace(
        changed.table,
        audit,
        union_by_name(lines, build_quarantine(audit, lines.limit(0))),
    )


def _plan_actions(archives: DataFrame, landed_files: DataFrame) -> DataFrame:
    action = (
        when(col("source_path").isNull(), KEPT)
        .when(col("sha256").isNull(), ADDED)
        .when(col("sha256") == col("delivered_sha256"), UNCHANGED)
        .otherwise(REPLACED)
    )
    valid_files = audit_landed(landed_files).filter(col("verdict") == VALID)
    joined = valid_files.join(get_latest_deliveries(archives), "path", "full")
    return joined.select("path", "source_path", action.alias("action"))


def _with_totals(actions: DataFrame, **snapshots: DataFrame) -> DataFrame:
    """Add each folder's row count and paid amount for each named ledger snapshot."""
    paid = when(is_execution_line(), stage_amounts()["paid"])
    for name, snapshot in snapshots.items():
        totals = {f"rows_{name}": count("*"), f"paid_{name}": money_sum(paid)}
        file_totals = snapshot.groupBy("path").agg(
            *(total.alias(key) for key, total in totals.items())
        )
        actions = actions.join(file_totals, "path", "left").fillna(0, list(totals))
    metric_columns = [
        f"{metric}_{name}" for metric in ("rows", "paid") for name in snapshots
    ]
    folder = parent_folder(col("path")).alias("folder")
    return actions.select(folder, "source_path", "action", *metric_columns)


def refresh(
    spark: SparkSession,
    deliveries_path: str,
    landing: str | Landing,
    ledger: str,
    output: str,
    function_names: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    *,
    strict: bool = False,
) -> RefreshResult:
    """Extract each folder's last valid archive if new or changed, then update downstream outputs.

    ``ledger`` must be a tracked ledger or an unused ``.parquet`` path, which is checked before any
    write. ``folders``, ``validation`` and ``reports`` are written to ``output``. A ``strict`` run
    publishes nothing if a line is quarantined or a check fails.
    """
    tracked_ledger = TrackedLedger(spark, ledger)
    archives = read_archives(spark, deliveries_path)
    landing = open_landing(spark, landing) if isinstance(landing, str) else landing
    before = tracked_ledger.rows()
    actions = materialise(_plan_actions(archives, landing.files()))
    to_extract = actions.filter(col("action").isin(ADDED, REPLACED))
    if not to_extract.isEmpty():
        landing.land(filter_archives(archives, to_extract))
    consolidate_changes(tracked_ledger, landing, function_names)
    after = tracked_ledger.rows()

    def validate_and_publish() -> tuple[ValidationResult, dict[str, str]]:
        lines = after.drop("path")
        validation = validate_lines(
            lines, f"{output}/validation", None, scope, strict=strict
        )
        if strict:
            require_empty_quarantine(tracked_ledger.quarantine())
        return validation, publish_lines(
            lines, f"{output}/reports", function_names, scope
        )

    folder_summary = _with_totals(actions, before=before, after=after)
    tasks = [
        lambda: write_table(folder_summary, f"{output}/folders"),
        validate_and_publish,
    ]
    saved_summary, publish_result = run_concurrently(spark, tasks)
    return RefreshResult(saved_summary, *publish_result)
