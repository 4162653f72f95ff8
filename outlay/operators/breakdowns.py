"""Break down national figures by state, stage, function mix and largest unpaid balances."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, count, desc, lit, when

from outlay.functions import labels
from outlay.functions.measures import (
    execution_rate,
    money_sum,
    positive_ratio,
    ratio,
    stage_sums,
    unpaid_amount,
)
from outlay.operators.execution import in_reference_year, aggregate_execution
from outlay.operators.ordering import add_global_position
from outlay.runtime import materialise_with_metrics
from outlay.schema import COMMITTED_STAGE, FUNCTION
from outlay.scope import DEFAULT_SCOPE, Scope


def state_rollup(figures: DataFrame) -> DataFrame:
    """Aggregate each year by state and function, with subtotals whose rolled-up keys are null.

    Every subtotal is first aggregated per entity, so its population is counted once however many
    functions it reports.
    """
    group_keys = ["fiscal_year", "state", "function_code"]
    grouping_sets = (["state", "function_code"], ["state"], ["function_code"], [])
    per_entity = figures.groupingSets(
        [["fiscal_year", "entity_id", *keys] for keys in grouping_sets],
        *group_keys,
        "entity_id",
    ).agg(F.max("population").alias("population"), *stage_sums())
    return (
        per_entity.groupBy(*group_keys)
        .agg(
            count("*").alias("entities"),
            F.sum("population").alias("population_base"),
            *stage_sums(),
        )
        .withColumns(
            {
                "execution_rate": execution_rate(),
                "paid_per_capita": positive_ratio("paid", "population_base"),
            }
        )
    )


def rate_gap_decomposition(
    figures: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Decompose each entity's gap to the overall rate into a mix effect and an execution effect.

    ``expected_rate`` is the rate the entity would have if it paid each of its functions at the
    national rate. Function codes have two digits, so at most 100 rates are broadcast.
    """
    totals = aggregate_execution(
        figures.filter(in_reference_year(scope)), "entity_id", "function_code"
    )
    committed_totals, metrics = materialise_with_metrics(
        totals.filter(col("committed") > 0).drop("population", "execution_rate"),
        rate=ratio(F.sum("paid"), F.sum("committed")),
    )
    national_rates = committed_totals.groupBy("function_code").agg(
        ratio(F.sum("paid"), F.sum("committed")).alias("function_rate")
    )
    expected_paid = F.sum(col("function_rate") * col("committed").cast("double"))
    return (
        committed_totals.join(broadcast(national_rates), "function_code")
        .groupBy("entity_id")
        .agg(
            ratio(F.sum("paid"), F.sum("committed")).alias("execution_rate"),
            ratio(expected_paid, F.sum("committed")).alias("expected_rate"),
            lit(metrics["rate"]).cast("double").alias("overall_rate"),
        )
        .withColumns(
            {
                "mix_points": (col("expected_rate") - col("overall_rate")) * 100,
                "execution_points": (col("execution_rate") - col("expected_rate"))
                * 100,
            }
        )
    )


def unpaid_concentration(figures: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rank unpaid balances from largest to smallest, with their cumulative share of the total."""
    keys = ("entity_id", "function_code")
    balances = (
        aggregate_execution(figures.filter(in_reference_year(scope)), *keys)
        .select(*keys, unpaid_amount().alias("unpaid"))
        .filter(col("unpaid") > 0)
    )
    return add_global_position(
        balances, [desc("unpaid"), *map(asc, keys)], amount="unpaid"
    ).select(
        *balances.columns,
        col("position").alias("unpaid_rank"),
        col("running_total").alias("cumulative_unpaid"),
        ratio("running_total", "grand_total").alias("cumulative_share"),
    )


def stage_funnel(ledger: DataFrame) -> DataFrame:
    """Return each function's amount per declared stage and its share of that year's commitments.

    The execution rate only compares the first stage with the last. The intermediate stages show
    where the unpaid amount is held up.
    """
    account = col("account")
    keys = ["fiscal_year", "function_code"]
    stage_totals = (
        ledger.filter(col("stage").isNotNull() & labels.has_level(account, FUNCTION))
        .withColumn("function_code", labels.function_code(account, lit(FUNCTION)))
        .groupBy(*keys, "stage")
        .agg(money_sum("amount").alias("amount"))
    )
    committed = F.max(when(col("stage") == COMMITTED_STAGE, col("amount")))
    share = positive_ratio("amount", committed.over(Window.partitionBy(*keys)))
    return stage_totals.withColumn("share_of_committed", share)
