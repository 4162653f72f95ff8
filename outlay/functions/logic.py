"""Helpers for building and combining column predicates."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

REPLACEMENT_CHARACTER = "\ufffd"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_null(column_names: Iterable[str]) -> Column:
    """Return true where any of the given columns is null."""
    return any_of(col(name).isNull() for name in column_names)


def none_null(column_names: Iterable[str]) -> Column:
    """Return true where all of the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in column_names)


def is_broken(name: str) -> Column:
    """Return true where a column contains U+FFFD, a sign of decoding with the wrong charset."""
    return col(name).contains(REPLACEMENT_CHARACTER)


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])
