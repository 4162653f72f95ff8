"""Column expressions for small arrays, such as lookup tables or an entity's yearly values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, shiftright, size, sort_array, split


def literal_array_lookup(values: Iterable, index: Column, element_type: str) -> Column:
    """Return ``values[index]``, sending the values to the JVM as one literal regardless of size."""
    return get(
        split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>"),
        index,
    )


def lower_median(values: Column) -> Column:
    """Return the median of a null-free array, using the lower middle value for even lengths."""
    return get(sort_array(values), shiftright(size(values) - 1, 1))


def array_median(values: Column) -> Column:
    """Return the median of a null-free array, averaging the two middle values for even lengths."""
    upper_median = get(sort_array(values), shiftright(size(values), 1))
    return (lower_median(values) + upper_median) / 2
