"""Skew-aware joins between a large DataFrame and a smaller lookup table that grows with the data."""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from outlay.functions.logic import all_of
from outlay.runtime import (
    BROADCAST_BYTES_SETTING,
    limit,
    materialise_with_metrics,
    shuffle_partitions,
)

_Join = Callable[[DataFrame, DataFrame, list[str]], DataFrame]

# The minimum support that Spark's freqItems accepts.
_MIN_HOT_KEY_SHARE = 1e-4


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in memory: one 8-byte word plus any variable-length or nested data."""
    if isinstance(data_type, StringType | BinaryType):
        data_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        data_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        item_sizes = transform(
            value, lambda item: _estimate_bytes(item, data_type.elementType)
        )
        data_bytes = aggregate(item_sizes, lit(0), lambda total, size: total + size)
    else:
        return lit(8)
    return coalesce(data_bytes, lit(0)) + 8


class Lookup:
    """The smaller side of a join, materialised with an estimate of its size.

    If it fits within the broadcast threshold, it is broadcast and the large side is not shuffled.
    Otherwise, the large side's hot keys are detected first. The lookup rows for those keys are
    sized separately and broadcast, so the skewed rows stay in their input partitions and only the
    rest are shuffled. If that subset is also too large to broadcast, the skewed rows are salted and
    the subset is replicated for each salt.
    """

    def __init__(self, table: DataFrame) -> None:
        row_bytes = sum(
            (
                _estimate_bytes(col(field.name), field.dataType)
                for field in table.schema
            ),
            8,
        )
        self.table, metrics = materialise_with_metrics(table, size=F.sum(row_bytes))
        self.is_empty = metrics["size"] is None
        self.fits = (metrics["size"] or 0) <= limit(
            table.sparkSession, BROADCAST_BYTES_SETTING
        )

    def attach(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Add the lookup's other columns to the rows, by an ``inner`` or a ``left`` join."""
        return self._joined(
            rows, list(keys), lambda left, right, on: left.join(right, on, how)
        )

    def matching(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is in the lookup, using a null-safe left semi join."""
        return self._joined(
            rows, list(keys), partial(_filter_by_lookup, how="left_semi")
        )

    def excluding(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the lookup, using a null-safe left anti join."""
        return self._joined(
            rows, list(keys), partial(_filter_by_lookup, how="left_anti")
        )

    def _joined(self, rows: DataFrame, keys: list[str], join: _Join) -> DataFrame:
        if self.fits:
            return join(rows, broadcast(self.table), keys)
        is_hot = _has_hot_key(rows, keys)
        hot_lookup = Lookup(self.table.filter(is_hot))
        if hot_lookup.fits:
            hot_joined = join(rows.filter(is_hot), broadcast(hot_lookup.table), keys)
        else:
            hot_joined = _join_with_salt(
                rows.filter(is_hot), hot_lookup.table, keys, join
            )
        return hot_joined.unionByName(
            join(rows.filter(~is_hot), self.table.hint("merge"), keys)
        )


def _filter_by_lookup(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    def key_matches(key: str) -> Column:
        left_key = col(f"rows.{key}")
        right_key = col(f"lookup.{key}")
        return (
            left_key.eqNullSafe(right_key)
            if lookup.schema[key].nullable
            else left_key == right_key
        )

    return rows.alias("rows").join(
        lookup.alias("lookup"), all_of(map(key_matches, keys)), how
    )


def _join_with_salt(
    rows: DataFrame, lookup: DataFrame, keys: list[str], join: _Join
) -> DataFrame:
    """Join on the keys plus a salt hashed from each row, spreading each key across partitions.

    The lookup is replicated once per salt, so the salt count balances skew against replication.
    """
    num_salts = math.isqrt(shuffle_partitions(rows.sparkSession)) + 1
    salted = rows.withColumn(
        "_deal", pmod(xxhash64(to_json(struct("*"))), lit(num_salts))
    )
    replicated = lookup.withColumn(
        "_deal", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return join(salted, replicated.hint("merge"), [*keys, "_deal"]).drop("_deal")


def _has_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching every key that would fill half a shuffle partition on its own.

    Detection takes one pass with no shuffle and finds at most 10,000 keys, which may include false
    positives.
    """
    min_support = max(0.5 / shuffle_partitions(rows.sparkSession), _MIN_HOT_KEY_SHARE)
    hash_expr = f"xxhash64({', '.join(keys)})"
    hot_hashes = (
        rows.selectExpr(f"{hash_expr} AS digest")
        .freqItems(["digest"], min_support)
        .first()[0]
    )
    return (
        expr(f"{hash_expr} IN ({', '.join(map(str, hot_hashes))})")
        if hot_hashes
        else lit(False)
    )
