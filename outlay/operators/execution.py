"""Build the execution table, which compares committed and paid amounts.

The analyses take two kinds of input, both with a ``committed`` and a ``paid`` column:

* *cells*, from :func:`function_execution`: one row per year, reporting entity and function;
* *figures*: either those cells or the unaggregated rows of :func:`select_execution_lines`. Analyses
  that only sum amounts accept figures, so reading directly from a ledger saves them one shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from outlay.functions import labels
from outlay.functions.logic import none_null
from outlay.functions.measures import execution_rate, ratio, stage_sums, unpaid_amount
from outlay.schema import COMMITTED_STAGE, FUNCTION, PAID_STAGE
from outlay.scope import DEFAULT_SCOPE, Scope

REPORTING_ENTITY_KEYS = (
    "fiscal_year",
    "institution",
    "entity_id",
    "state",
    "population",
)
EXECUTION_KEYS = (*REPORTING_ENTITY_KEYS, "function_code", "function_name")


def in_years(years: Iterable[int]) -> Column:
    """Match rows in the given fiscal years."""
    return col("fiscal_year").isin(list(years))


def in_reference_year(scope: Scope) -> Column:
    """Match rows in the reference year used for rankings."""
    return col("fiscal_year") == scope.reference_year


def is_priority(scope: Scope) -> Column:
    """Match rows for the scope's priority functions."""
    return col("function_name").isin(list(scope.priority_functions))


def is_focus(scope: Scope) -> Column:
    """Match the focus entity's rows by code, since names are not unique and can change."""
    return col("entity_id") == scope.focus_entity


def is_execution_stage() -> Column:
    """Match lines in the committed or paid stage."""
    return col("stage").isin(COMMITTED_STAGE, PAID_STAGE)


def is_execution_line() -> Column:
    """Match committed and paid function lines with no null reporting entity keys."""
    is_function = labels.has_level(col("account"), FUNCTION)
    return none_null(REPORTING_ENTITY_KEYS) & is_execution_stage() & is_function


def stage_amounts() -> dict[str, Column]:
    """Map a line's amount to ``committed`` or ``paid`` by stage, leaving the other column null."""
    stage, amount = col("stage"), col("amount")
    return {
        "committed": when(stage == COMMITTED_STAGE, amount),
        "paid": when(stage == PAID_STAGE, amount),
    }


def select_execution_lines(ledger: DataFrame) -> DataFrame:
    """Select a raw or classified ledger's execution lines, with their keys and both stage columns.

    Only declared function lines are included: totals and subfunctions would double-count amounts.
    """
    account, level = col("account"), lit(FUNCTION)
    return (
        ledger.filter(is_execution_line())
        .withColumns(
            {
                "function_code": labels.function_code(account, level),
                "function_name": labels.account_name(account, level),
                **stage_amounts(),
            }
        )
        .select(*EXECUTION_KEYS, "committed", "paid")
    )


def aggregate_execution(figures: DataFrame, *keys: str) -> DataFrame:
    """Compute both stage sums, the execution rate and the maximum declared population per key."""
    return (
        figures.groupBy(*keys)
        .agg(*stage_sums(), F.max("population").alias("population"))
        .withColumn("execution_rate", execution_rate())
    )


def pivot_stages(ledger: DataFrame) -> DataFrame:
    """Pivot both stages into summed columns per execution key; an undeclared stage is 0."""
    return select_execution_lines(ledger).groupBy(*EXECUTION_KEYS).agg(*stage_sums())


def function_execution(ledger: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Build the execution table with each row's rate, unpaid amount and per capita spending."""
    return pivot_stages(ledger).select(
        "fiscal_year",
        "institution",
        labels.entity_name(col("institution")).alias("entity_name"),
        "entity_id",
        "state",
        "population",
        "function_code",
        "function_name",
        "committed",
        "paid",
        execution_rate().alias("execution_rate"),
        (execution_rate() * 100).alias("execution_pct"),
        unpaid_amount().alias("unpaid"),
        ratio("paid", "population").alias("paid_per_capita"),
        (~in_years(scope.complete_years)).alias("is_partial_year"),
    )


def find_over_execution(cells: DataFrame) -> DataFrame:
    """Find rows where paid exceeds committed. These are flags for review, not errors."""
    return cells.filter(col("paid") > col("committed")).select(
        *EXECUTION_KEYS,
        "committed",
        "paid",
        (-col("unpaid")).alias("excess"),
        "execution_rate"
    )
