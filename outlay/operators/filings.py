"""Process late and corrected declarations.

A filing is one entity's complete declaration for one year. It supersedes the earlier filings and
the original rows of that entity-year. Filings are ordered by filing time and then by id, never by
arrival time. A redelivered line keeps its ``line_id`` and is identical in all columns, so
``distinct`` over any columns that include the id deduplicates it.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, explode, lead, lit, row_number, struct, when
from pyspark.sql.types import BooleanType

from outlay.functions import labels
from outlay.functions.dates import utc_date
from outlay.functions.logic import first_matching_condition
from outlay.functions.measures import execution_rate, stage_sums
from outlay.lookup import Lookup
from outlay.operators.execution import (
    is_execution_line,
    select_execution_lines,
    in_reference_year,
    stage_amounts,
)
from outlay.operators.ordering import Cohorts, add_global_position
from outlay.runtime import union_by_name
from outlay.schema import (
    FUNCTION,
    TIMESTAMP,
    INTEGER,
    MONEY,
    RAW_LEDGER_SCHEMA,
    TEXT,
    columns,
)
from outlay.scope import DEFAULT_SCOPE, Scope

ENTITY_YEAR_KEY = ["fiscal_year", "entity_id"]
VERSION_ORDER = ["filed_at", "filing_id"]
FILING_KEY = [*ENTITY_YEAR_KEY, *VERSION_ORDER]

HISTORY_SCHEMA = columns(
    fiscal_year=INTEGER,
    entity_id=TEXT,
    version_no=INTEGER,
    filing_id=INTEGER,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BooleanType(),
    line_count=INTEGER,
    committed=MONEY,
    paid=MONEY,
)


def extract_line_amounts(lines: DataFrame) -> DataFrame:
    """Return deduplicated lines with their filing key, function code and stage amounts.

    ``function_code`` and the amounts are null on non-execution lines. On a stream, the ids seen
    so far are kept as state.
    """
    code = when(
        is_execution_line(), labels.function_code(col("account"), lit(FUNCTION))
    )
    is_counted = col("function_code").isNotNull()
    line_amounts = lines.withColumn("function_code", code).select(
        "line_id",
        *FILING_KEY,
        "function_code",
        *[
            when(is_counted, amount).alias(name)
            for name, amount in stage_amounts().items()
        ],
    )
    return (
        line_amounts.dropDuplicates(["line_id"])
        if lines.isStreaming
        else line_amounts.distinct()
    )


def aggregate_filings(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Count all lines and execution lines, and sum both stages, per filing and any extra keys."""
    return (
        extract_line_amounts(lines)
        .groupBy(*FILING_KEY, *extra_keys)
        .agg(
            F.count("*").alias("line_count"),
            F.count("function_code").alias("counted_lines"),
            *stage_sums(),
        )
    )


def get_latest_filings(df: DataFrame) -> DataFrame:
    """Return the latest filing for each entity-year, from rows that include the filing key."""
    return (
        df.select(*FILING_KEY)
        .distinct()
        .groupBy(*ENTITY_YEAR_KEY)
        .agg(F.max(struct(*VERSION_ORDER)).alias("last"))
        .select(*ENTITY_YEAR_KEY, "last.*")
    )


def filter_to_latest_filings(df: DataFrame) -> DataFrame:
    """Keep the rows of each entity-year's latest filing.

    Filings are compared after aggregation, so a very large one is never sorted in a single task.
    """
    return Lookup(get_latest_filings(df)).matching(df, FILING_KEY)


def get_lines_refiled_since(log: DataFrame, since: datetime | None) -> DataFrame:
    """Return all lines of the entity-years that received any line at or after ``since``.

    A filing's lines can arrive months apart, so an incremental update reads an entity-year's lines
    from the whole log and not only from the latest load.
    """
    if since is None:
        return log
    affected_keys = (
        log.filter(col("received_at") >= since).select(*ENTITY_YEAR_KEY).distinct()
    )
    return Lookup(affected_keys).matching(log, ENTITY_YEAR_KEY)


def apply_refilings(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Return a raw ledger with each refiled entity-year replaced by its latest filing's lines."""
    latest_filings = Lookup(get_latest_filings(lines))
    refiled = latest_filings.matching(lines, FILING_KEY).select(
        "line_id", *RAW_LEDGER_SCHEMA.names
    )
    unchanged = latest_filings.excluding(ledger, ENTITY_YEAR_KEY)
    return union_by_name(unchanged, refiled.distinct()).select(*RAW_LEDGER_SCHEMA.names)


def build_version_history(totals: DataFrame) -> DataFrame:
    """Build an SCD Type 2 filing history per entity-year, with version numbers and validity periods."""
    declarations = Cohorts(totals, *ENTITY_YEAR_KEY)
    if declarations.fits:
        version_window = Window.partitionBy(*ENTITY_YEAR_KEY).orderBy(*VERSION_ORDER)
        versions = declarations.table.select(
            "*",
            row_number().over(version_window).cast("long").alias("version_no"),
            lead("filed_at").over(version_window).alias("valid_to"),
        )
    else:
        versions = _build_versions_by_global_sort(declarations.table)
    validity = {"valid_from": col("filed_at"), "is_current": col("valid_to").isNull()}
    return versions.withColumns(validity).select(*HISTORY_SCHEMA.names)


def _build_versions_by_global_sort(totals: DataFrame) -> DataFrame:
    """Add ``version_no`` and ``valid_to`` by global sort, for entity-years too skewed for a window."""
    position = col("position")
    ordered = add_global_position(totals, [asc(name) for name in FILING_KEY])
    start_positions = Lookup(
        ordered.groupBy(*ENTITY_YEAR_KEY).agg(F.min(position).alias("start"))
    )
    successors = ordered.select(
        *ENTITY_YEAR_KEY,
        (position - 1).alias("position"),
        col("filed_at").alias("valid_to"),
    )
    return (
        start_positions.attach(ordered, ENTITY_YEAR_KEY)
        .join(successors, [*ENTITY_YEAR_KEY, "position"], "left")
        .withColumn("version_no", position - col("start") + 1)
    )


def find_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find the function figures that were inserted, deleted or updated between two snapshots."""
    keys = [*ENTITY_YEAR_KEY, "function_code"]
    snapshots = [
        df.select(*keys, struct("committed", "paid").alias(side))
        for side, df in (("old", before), ("new", after))
    ]
    old, new = col("old"), col("new")
    change_kind = first_matching_condition(
        {"inserted": old.isNull(), "deleted": new.isNull(), "updated": old != new}
    )
    return (
        snapshots[0]
        .join(snapshots[1], keys, "full")
        .select(
            *keys,
            change_kind.alias("change_kind"),
            *[
                col(side)[stage].alias(f"{side}_{stage}")
                for side in ("old", "new")
                for stage in ("committed", "paid")
            ],
        )
        .filter(col("change_kind").isNotNull())
    )


def quarter_starts(start: date, count: int) -> list[date]:
    """Return ``count`` dates three months apart, from the first day of ``start``'s month."""
    months = [
        start.year * 12 + start.month - 1 + 3 * quarter for quarter in range(count)
    ]
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def _is_valid_on(as_of: Column) -> Column:
    """Match versions filed before ``as_of``. Original rows have no filing date and always match."""
    return col("filed_at").isNull() | (utc_date(col("filed_at")) < as_of)


def ranking_as_of(
    ledger: DataFrame,
    lines: DataFrame,
    as_of_dates: Sequence[date],
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the reference year's ranking as of the start of each given UTC date.

    Every version of a declaration is aggregated once; only those totals are exploded per date.
    """
    originals = (
        select_execution_lines(ledger.filter(in_reference_year(scope)))
        .groupBy("entity_id")
        .agg(F.count("*").alias("counted_lines"), *stage_sums())
    )
    versions = union_by_name(
        originals, aggregate_filings(lines.filter(in_reference_year(scope)))
    )
    effective_versions = (
        versions.withColumn("as_of", explode(lit(list(as_of_dates))))
        .filter(_is_valid_on(col("as_of")))
        .groupBy("as_of", "entity_id")
        .agg(
            F.max(struct(*VERSION_ORDER, "counted_lines", "committed", "paid")).alias(
                "last"
            )
        )
        .filter(col("last.counted_lines") > 0)
        .select("as_of", "entity_id", "last.filing_id", "last.committed", "last.paid")
        .withColumn("execution_rate", execution_rate())
    )
    return Cohorts(effective_versions, "as_of").ranked(rate_rank="execution_rate")
