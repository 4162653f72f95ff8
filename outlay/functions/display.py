"""Brazilian (pt-BR) number formatting, independent of the system locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    regexp_replace,
    replace,
    rint,
    translate,
)
from pyspark.sql.types import DecimalType


def round_scaled(value: Column, places: int) -> Column:
    """Round a double as NumPy does: scale it, round half to even, then scale back."""
    scale = float(10**places)
    return rint(value * scale) / scale


def format_decimal_comma(value: Column, places: int) -> Column:
    """Format a pre-rounded number without extra trailing zeros: ``100,0``, ``81,3``, ``-0,25``."""
    fixed_point = value.cast(DecimalType(38, places)).cast("string")
    return replace(regexp_replace(fixed_point, r"(?<!\.)0+\z", ""), lit("."), lit(","))


def format_grouped_number(value: Column, places: int) -> Column:
    """Format with fixed decimals and thousands separators: ``7.050,20``. Zero has no sign."""
    formatted = translate(format_number(value, places), ",.", ".,")
    return regexp_replace(formatted, r"\A-(?=[0,]+\z)", "")


def percent_text(value: Column, places: int = 1) -> Column:
    """Format a percentage without thousands separators: ``81,0%``."""
    return concat(replace(format_grouped_number(value, places), lit(".")), lit("%"))


def currency_text(value: Column) -> Column:
    """Format an amount in whole reais: ``R$ 2.480``."""
    return concat(lit("R$ "), format_grouped_number(value, 0))


def format_rank(rank: Column, size: Column) -> Column:
    """Format a rank with its group size: ``12º/1400``."""
    return concat(rank.cast("string"), lit("º/"), size.cast("string"))
