"""Spending mix vectors: each entity's share of paid amounts by function."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    shiftrightunsigned,
    when,
    xxhash64,
)

from outlay.operators.execution import in_reference_year
from outlay.runtime import materialise_with_metrics
from outlay.scope import DEFAULT_SCOPE, Scope


class SpendingMixes(NamedTuple):
    """A DataFrame of ``entity_id, mix`` and the function code for each index of the mix vector."""

    table: DataFrame
    codes: list[str]


def compute_spending_mixes(
    figures: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> SpendingMixes:
    """Compute each entity's paid amounts by function in the reference year, normalised to sum to 1.

    Only positive totals are included; entities without any are omitted.
    """
    grouped = figures.filter(in_reference_year(scope)).groupBy(
        "entity_id", "function_code"
    )
    paid, metrics = materialise_with_metrics(
        grouped.agg(F.sum("paid").alias("paid")).filter(col("paid") > 0),
        codes=collect_set("function_code"),
    )
    codes = sorted(metrics["codes"])
    amount = col("paid").cast("double")
    total = F.sum("paid").cast("double")
    shares = [
        F.max(when(col("function_code") == code, amount).otherwise(0.0)) / total
        for code in codes
    ]
    mix = array(*shares).cast("array<double>")
    return SpendingMixes(paid.groupBy("entity_id").agg(mix.alias("mix")), codes)


def hash_to_uniform(key: Column) -> Column:
    """Hash a key to a uniform pseudo-random number in (0, 1] for reproducible sampling."""
    return (shiftrightunsigned(xxhash64(key), 11) + 1) / float(1 << 53)
