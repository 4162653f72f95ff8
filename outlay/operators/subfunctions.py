"""Break down budget functions into their subfunctions and residual.

Shares use the function's *declared* amount as the denominator rather than the sum of its children,
so shares that do not add up to 100 remain visible. Parents are matched by code and name: a function
row whose name differs from the function lookup is not used as a parent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    when,
)

from outlay.functions import labels
from outlay.functions.logic import any_of
from outlay.functions.measures import (
    execution_rate,
    money_sum,
    ratio,
    stage_sums,
    unpaid_amount,
)
from outlay.operators.classification import (
    parse_coded_lines,
    build_function_lookup,
    parse_labels,
)
from outlay.operators.execution import (
    is_execution_line,
    is_execution_stage,
    in_reference_year,
    is_focus,
    is_priority,
    stage_amounts,
)
from outlay.operators.ordering import Cohorts
from outlay.runtime import ROWS_PER_TASK_SETTING, limit, materialise_with_metrics
from outlay.schema import CHILD_LEVELS, FUNCTION, PAID_STAGE
from outlay.scope import DEFAULT_SCOPE, Scope

_PARENT_KEYS = ("entity_id", "fiscal_year", "function_code")
_SHARE_COLUMNS = (
    "function_code",
    "function_name",
    "account_level",
    "account_code",
    "account_name",
    "paid",
    "function_paid",
    "share_pct",
)


def compute_subfunction_shares(
    ledger: DataFrame, function_names: DataFrame
) -> DataFrame:
    """Compute each subfunction's share and rank of payments per entity, year and function.

    Parent and child accounts are aggregated together to one row per label. A window partition
    (entity, year, function) therefore has no more rows than the ledger has distinct labels, which
    normally fits in a single task.
    """
    account = col("account")
    has_child_label = any_of(labels.has_level(account, level) for level in CHILD_LEVELS)
    account_totals, metrics = materialise_with_metrics(
        ledger.filter(col("entity_id").isNotNull() & is_execution_stage())
        .filter(((col("stage") == PAID_STAGE) & has_child_label) | is_execution_line())
        .groupBy("fiscal_year", "entity_id", "account")
        .agg(money_sum(stage_amounts()["paid"]).alias("amount")),
        labels=approx_count_distinct(account),
    )
    is_parent = col("account_level") == FUNCTION
    matches_lookup_name = col("account_name") == col("listed_name")
    accounts = (
        parse_labels(account_totals)
        .join(build_function_lookup(function_names), "function_code", "left")
        .withColumns(
            {
                "function_name": col("listed_name"),
                "paid": when(~is_parent, col("amount")),
                "function_paid": when(is_parent & matches_lookup_name, col("amount")),
            }
        )
    )
    fits_in_task = metrics["labels"] <= limit(
        ledger.sparkSession, ROWS_PER_TASK_SETTING
    )
    return (
        (
            _rank_siblings_with_windows(accounts)
            if fits_in_task
            else _rank_siblings_with_slices(accounts)
        )
        .filter(~is_parent)
        .withColumn("share_pct", ratio("paid", "function_paid") * 100)
        .select("fiscal_year", "entity_id", *_SHARE_COLUMNS, "paid_rank")
    )


def _rank_siblings_with_windows(accounts: DataFrame) -> DataFrame:
    """Add ``paid_rank`` among siblings and the parent's ``function_paid`` using windows."""
    rank_window = Window.partitionBy(*_PARENT_KEYS).orderBy(desc_nulls_last("paid"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return accounts.withColumns(
        {
            "function_paid": F.max("function_paid").over(unbounded_window),
            "paid_rank": F.rank().over(rank_window).cast("long"),
        }
    )


def _rank_siblings_with_slices(accounts: DataFrame) -> DataFrame:
    """Add ``paid_rank`` and ``function_paid`` for sibling groups of any size.

    This costs about twice as much as :func:`_rank_siblings_with_windows`.
    """
    cohorts = Cohorts(accounts, *_PARENT_KEYS)
    parent_totals = cohorts.table.select(*_PARENT_KEYS, "function_paid").dropna()
    return cohorts.attach(
        cohorts.ranked(paid_rank="paid").drop("function_paid"), parent_totals
    )


def subfunction_share(
    ledger: DataFrame, function_names: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Break down the focus entity's payments in the priority functions by subfunction."""
    focus_df = ledger.filter(is_focus(scope) & in_reference_year(scope))
    return (
        compute_subfunction_shares(focus_df, function_names)
        .filter(is_priority(scope))
        .select(*_SHARE_COLUMNS)
        .orderBy("function_name", desc("paid"))
    )


def subfunction_ranking(ledger: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rank each function's subfunctions by ascending execution rate to show which lower its rate.

    A function has at most 1,000 subfunction codes, which bounds the window partition size.
    """
    execution_rows = ledger.filter(
        in_reference_year(scope) & col("entity_id").isNotNull() & is_execution_stage()
    )
    totals = (
        parse_coded_lines(execution_rows, CHILD_LEVELS)
        .withColumns(stage_amounts())
        .groupBy("function_code", "account_code")
        .agg(count_distinct("entity_id").alias("entities"), *stage_sums())
        .withColumns({"unpaid": unpaid_amount(), "execution_rate": execution_rate()})
    )
    rank_window = Window.partitionBy("function_code").orderBy(
        asc_nulls_last("execution_rate")
    )
    rank = when(col("execution_rate").isNotNull(), F.rank().over(rank_window))
    return totals.withColumn("lowest_rate_rank", rank.cast("long"))
