"""Elasticity of spending with respect to population."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from outlay.operators.execution import in_years, aggregate_execution
from outlay.scope import DEFAULT_SCOPE, Scope


def size_elasticity(
    figures: DataFrame, scope: Scope = DEFAULT_SCOPE, min_observations: int = 10
) -> DataFrame:
    """Regress ``ln(paid)`` on ``ln(population)`` for each complete year and function.

    An elasticity near 1 means that spending is proportional to population, so per capita figures
    are comparable. Below 1, they are biased in favour of small entities.
    """
    keys = ("fiscal_year", "function_code")
    totals = aggregate_execution(
        figures.filter(in_years(scope.complete_years)), *keys, "entity_id"
    )
    log_paid = log(col("paid").cast("double"))
    log_population = log("population")
    paid_varies = F.min("paid") < F.max("paid")
    return (
        totals.filter((col("paid") > 0) & (col("population") > 0))
        .groupBy(*keys)
        .agg(
            count("*").alias("observations"),
            regr_slope(log_paid, log_population).alias("elasticity"),
            regr_intercept(log_paid, log_population).alias("intercept"),
            when(paid_varies, regr_r2(log_paid, log_population)).alias("r_squared"),
            (F.min("population") < F.max("population")).alias("sizes_differ"),
        )
        .filter((col("observations") >= min_observations) & col("sizes_differ"))
        .drop("sizes_differ")
    )
