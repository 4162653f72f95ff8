"""Sums and ratios of monetary amounts.

Amounts are summed as decimals, so totals do not depend on partitioning. Ratios use doubles,
because dividing two high-precision decimals keeps only six decimal places. An undefined
ratio is null, never NaN, so that medians and means skip it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide, when

from outlay.schema import MONEY

ColumnOrName = Column | str


def _to_double(value: ColumnOrName) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def money_sum(amount: ColumnOrName) -> Column:
    """Return the exact sum of an amount column, or 0 if all values are null."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY)


def money_sum_where(condition: Column, amount: Column) -> Column:
    """Sum an amount over the rows matching a condition; null only if no row matches."""
    return F.sum(when(condition, coalesce(amount, lit(0)))).cast(MONEY)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def positive_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return try_divide(
        _to_double(numerator), greatest(_to_double(denominator), lit(0.0))
    )


def stage_sums() -> list[Column]:
    """Return sum aggregates for ``committed`` and ``paid``, aliased to the same names."""
    return [money_sum("committed").alias("committed"), money_sum("paid").alias("paid")]


def execution_rate() -> Column:
    """Return the uncapped ratio ``paid / committed``, or null if ``committed`` is not positive."""
    return positive_ratio("paid", "committed")


def unpaid_amount() -> Column:
    """Return the amount committed but not paid; negative if ``paid`` exceeds ``committed``."""
    return (col("committed") - col("paid")).cast(MONEY)
