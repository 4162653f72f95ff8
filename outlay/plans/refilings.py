"""Incrementally update stored tables with late and corrected declarations.

All three tables are keyed by entity-year, so an update writes only the refiled declarations,
commits atomically and is safe to rerun after an interruption.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from outlay.operators import filings
from outlay.operators.execution import select_execution_lines, aggregate_execution
from outlay.operators.filings import ENTITY_YEAR_KEY
from outlay.runtime import materialise
from outlay.schema import (
    TIMESTAMP,
    INTEGER,
    MONEY,
    RAW_LEDGER_SCHEMA,
    TEXT,
    columns,
    concat_schemas,
)
from outlay.sources.keyed_table import KeyedTable
from outlay.sources.tables import write_table

_PROVENANCE_SCHEMA = columns(filing_id=INTEGER, filed_at=TIMESTAMP, line_id=INTEGER)
_FUNCTION_TOTALS_SCHEMA = columns(
    fiscal_year=INTEGER, entity_id=TEXT, function_code=TEXT, committed=MONEY, paid=MONEY
)


class MergedLedger:
    """A raw ledger in which each filing replaces all rows for its entity-year."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = concat_schemas(RAW_LEDGER_SCHEMA, _PROVENANCE_SCHEMA)
        self.table = KeyedTable(spark, path, schema, ENTITY_YEAR_KEY, ["fiscal_year"])

    def load(self, ledger: DataFrame) -> None:
        """Initialise the table with the original ledger rows."""
        self.table.overwrite(
            ledger.withColumns(dict.fromkeys(_PROVENANCE_SCHEMA.names, lit(None)))
        )

    def merge(self, filing_lines: DataFrame) -> None:
        """Upsert a batch of filing lines.

        Stored rows retain their filing and line IDs, so the final table is the same even if
        batches are replayed, overlap, arrive out of order or contain partial filings.
        """
        existing = self.table.read_keys(filing_lines).filter(
            col("filing_id").isNotNull()
        )
        candidates = existing.unionByName(filing_lines.select(*existing.columns))
        latest = filings.filter_to_latest_filings(candidates)
        # Repartition first, or each scan task would buffer all its rows to drop a few duplicates.
        self.table.replace(latest.repartition(*latest.columns).distinct())

    def read(self) -> DataFrame:
        """Return the nine ledger columns and ``filing_id``, which is null for original rows."""
        return self.table.read().select(*RAW_LEDGER_SCHEMA.names, "filing_id")


class ExecutionStore:
    """Committed and paid amounts per year, entity and function, with a log of restatements."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = f"{folder}/figures"
        self.table = KeyedTable(
            spark, path, _FUNCTION_TOTALS_SCHEMA, ENTITY_YEAR_KEY, ["fiscal_year"]
        )
        self.change_log = f"{folder}/change_log"

    def load(self, ledger: DataFrame) -> None:
        """Initialise the table with a ledger's execution totals."""
        self.table.overwrite(
            aggregate_execution(
                select_execution_lines(ledger), *ENTITY_YEAR_KEY, "function_code"
            )
        )

    def update(self, filing_log: DataFrame, since: datetime | None = None) -> DataFrame:
        """Restate entity-years with lines received ``since`` (default: all); return the changes.

        The change log is written first, under the table's next version number. If the run fails
        before the table is updated, a retry rewrites the same log and completes the update.
        """
        refiled = filings.get_lines_refiled_since(filing_log, since)
        totals = materialise(filings.aggregate_filings(refiled, "function_code"))
        latest = filings.filter_to_latest_filings(totals).filter(
            col("function_code").isNotNull()
        )
        changes = write_table(
            filings.find_restatements(self.table.read_keys(totals), latest),
            f"{self.change_log}/update={self.table.version + 1}",
        )
        if not changes.isEmpty():
            self.table.replace(
                latest.join(changes, ENTITY_YEAR_KEY, "left_semi"), also_clear=changes
            )
        return changes


class FilingHistory:
    """Every filed version of each declaration, with its validity period and totals (SCD Type 2)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, filings.HISTORY_SCHEMA, ENTITY_YEAR_KEY)

    def update(self, filing_log: DataFrame, since: datetime | None = None) -> None:
        """Rebuild the history of entity-years with lines received ``since`` (default: all).

        Versions are renumbered so that late-arriving filings appear in the correct order.
        """
        totals = filings.aggregate_filings(
            filings.get_lines_refiled_since(filing_log, since)
        )
        self.table.replace(filings.build_version_history(totals))
