"""Exact positions, ranks, running totals and medians over groups of any size.

Window functions and exact percentiles process each group in a single task. Here there are a few
very large groups: each year and function has a row for every entity. To distribute the work,
values are range-partitioned into slices, each task sorts one slice, and the row count of the
preceding slices is added as an offset.
"""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    median,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from outlay.functions.arrays import literal_array_lookup
from outlay.lookup import Lookup
from outlay.runtime import (
    ROWS_PER_TASK_SETTING,
    materialise_with_count,
    limit,
    materialise,
    shuffle_partitions,
    union_by_name,
)
from outlay.schema import MONEY

_SLICES_PER_TASK = 4
_SAMPLE_PER_SLICE = 200


def add_global_position(
    table: DataFrame, order_by: Sequence[Column], amount: str | None = None
) -> DataFrame:
    """Sort globally and add a 1-based ``position`` and the total row count as ``positions``.

    If ``amount`` names a money column, ``running_total`` and ``grand_total`` are added too.
    Only one summary row per sorted partition is collected. The sorted rows are checkpointed
    first, so retried tasks see the same partitions that the summary was computed from.
    """
    sorted_df = materialise(
        table.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    summary = sorted_df.groupBy("_slice").agg(
        F.min("_serial").alias("first"),
        count("*").alias("rows"),
        F.sum(amount or lit(0)).alias("amount"),
    )
    partition_stats = {row["_slice"]: row for row in summary.collect()}

    def get_partition_values(name: str) -> list:
        partition_ids = range(max(partition_stats, default=0) + 1)
        return [
            (partition_stats[i][name] or 0) if i in partition_stats else 0
            for i in partition_ids
        ]

    partition_id = col("_slice")
    row_offsets = list(accumulate(get_partition_values("rows"), initial=0))
    local_position = (
        col("_serial")
        - literal_array_lookup(get_partition_values("first"), partition_id, "long")
        + 1
    )
    new_columns = {
        "position": literal_array_lookup(row_offsets, partition_id, "long")
        + local_position,
        "positions": lit(row_offsets[-1]).cast("long"),
    }
    if amount:
        amount_offsets = list(accumulate(get_partition_values("amount"), initial=0))
        running_window = Window.partitionBy("_slice").orderBy("_serial")
        offset = literal_array_lookup(
            amount_offsets, partition_id, MONEY.simpleString()
        )
        new_columns["running_total"] = (
            offset + F.sum(amount).over(running_window)
        ).cast(MONEY)
        new_columns["grand_total"] = lit(amount_offsets[-1]).cast(MONEY)
    return sorted_df.withColumns(new_columns).drop("_slice", "_serial")


def add_row_number(
    table: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort globally and add a 1-based row number as the first column."""
    return add_global_position(table, order_by).select(
        col("position").alias(output_col), *table.columns
    )


class _QuantileSlices:
    """A range partitioning of a table's cohorts at sampled quantiles of a value column.

    Split points can vary between samples, so slice assignments and sizes must come from the same
    instance.
    """

    def __init__(
        self, table: DataFrame, rows: int, cohort: list[str], value: str
    ) -> None:
        spark = table.sparkSession
        num_tasks = min(
            math.ceil(rows / limit(spark, ROWS_PER_TASK_SETTING)),
            shuffle_partitions(spark),
        )
        self._table = table
        self._value = value
        self._count = _SLICES_PER_TASK * num_tasks
        self.keys = [*cohort, "_band", "_salt"]

        sample = table.select(value).sample(
            min(1.0, _SAMPLE_PER_SLICE * self._count / rows), seed=0
        )
        probabilities = [i / self._count for i in range(1, self._count)]
        quantiles = sample.approxQuantile(value, probabilities, 0.1 / self._count) or [
            0.0
        ]
        self._repeats = Counter(split + 0.0 for split in quantiles)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``_band``, which increases with the value, and ``_salt``, which spreads hot values.

        A frequent value appears as a split point once for each slice it fills. Its rows get a
        dedicated band and need no relative ordering, so they are salted, as are nulls. Bucketing
        uses doubles, and adding 0.0 normalises negative zero. Due to precision loss, a very large
        decimal may fall just below its bucket's lower bound; it is assigned to the previous band.
        """
        splits = sorted(self._repeats)
        bucketizer = Bucketizer(
            splits=[-math.inf, *splits, math.inf],
            inputCol="_value",
            outputCol="_bucket",
        )
        bucketed_df = bucketizer.transform(
            rows.withColumn("_value", col(self._value) + 0.0)
        )
        bucket = col("_bucket").cast("int")
        value = col(self._value)
        lower_bound = literal_array_lookup(
            splits, bucket - 1, rows.schema[self._value].dataType.simpleString()
        )
        band_offset = (
            when(value == lower_bound, 0).when(value < lower_bound, -1).otherwise(1)
        )
        num_salts = when(bucket.isNull(), self._count).when(
            band_offset == 0,
            literal_array_lookup(
                (self._repeats[split] for split in splits), bucket - 1, "int"
            ),
        )
        salt = pmod(xxhash64(*self._table.columns), num_salts)
        return bucketed_df.withColumns(
            {
                "_band": coalesce(2 * bucket + band_offset, lit(-1)),
                "_salt": coalesce(salt, lit(0)),
            }
        ).drop("_value", "_bucket")

    def sizes(self) -> DataFrame:
        """Count the non-null values in each slice as ``_values``.

        The result has only a few rows per cohort and shuffle partition.
        """
        sliced_df = self.assign(self._table)
        return sliced_df.groupBy(*self.keys).agg(count(self._value).alias("_values"))


class Cohorts:
    """A table grouped into cohorts by non-null keys, for order statistics on numeric columns.

    The table is materialised and counted once. If the largest cohort is within the per-task row
    limit (``fits``), standard windows and aggregates are used. Otherwise values are
    range-partitioned into slices. Slicing only balances the load: results are exact either way.
    """

    def __init__(self, table: DataFrame, *keys: str) -> None:
        self.keys = list(keys)
        self.table, self._rows = materialise_with_count(table)
        rows_per_task = limit(table.sparkSession, ROWS_PER_TASK_SETTING)
        oversized_cohorts = (
            self.table.groupBy(*keys).count().filter(col("count") > rows_per_task)
        )
        self.fits = self._rows <= rows_per_task or oversized_cohorts.isEmpty()

    def ranked(self, **ranks: str) -> DataFrame:
        """Add a descending, 1-based rank within the cohort for each ``name=value_column``.

        Ties share a rank and leave a gap after it. Null values get a null rank.
        """
        df = self.table
        for name, value in ranks.items():
            partition_keys, rank_offset = self.keys, lit(0)
            if not self.fits:
                slices = self._slices(value)
                band_window = Window.partitionBy(*self.keys).orderBy(desc("_band"))
                higher_count = F.sum("_values").over(
                    band_window.rangeBetween(Window.unboundedPreceding, -1)
                )
                offsets = slices.sizes().select(
                    *slices.keys, higher_count.alias("_ahead")
                )
                df = slices.assign(df).join(offsets, slices.keys)
                partition_keys = slices.keys
                rank_offset = coalesce("_ahead", lit(0))
            rank_window = Window.partitionBy(*partition_keys).orderBy(
                desc_nulls_last(value)
            )
            rank = rank_offset + F.rank().over(rank_window).cast("long")
            df = df.withColumn(name, when(col(value).isNotNull(), rank))
            df = df.drop("_band", "_salt", "_ahead")
        return df

    def medians(self, *extra_aggs: Column, **medians: str) -> DataFrame:
        """Return one row per cohort with the exact median for each ``name=value_column``.

        Nulls are ignored. ``extra_aggs`` are additional aggregates to include in the result.
        """
        if self.fits:
            median_aggs = [median(value).alias(name) for name, value in medians.items()]
            return self.table.groupBy(*self.keys).agg(*extra_aggs, *median_aggs)
        middle_dfs = [
            self.middle(value).select(*self.keys, col("value").alias(name))
            for name, value in medians.items()
        ]
        aggregated_df = self.table.groupBy(*self.keys).agg(
            count("*").alias("_rows"), *extra_aggs
        )
        extra_columns = aggregated_df.drop(*self.keys, "_rows").columns
        return (
            union_by_name(aggregated_df, *middle_dfs)
            .groupBy(*self.keys)
            .agg(
                *[F.max(name).alias(name) for name in extra_columns],
                *[avg(name).alias(name) for name in medians],
            )
        )

    def middle(self, value: str, margin: int = 0) -> DataFrame:
        """Return each cohort's one or two middle values, plus ``margin`` values on either side.

        The result has the keys, the ascending ``position``, ``value``, and the cohort's non-null
        count as ``values``. Only slices that contain a requested position are sorted.
        """

        def overlaps_middle(start: Column, end: Column) -> Column:
            size = col("values")
            return (2 * (end + margin) >= size) & (2 * (start - margin) <= size + 2)

        df = self.table.filter(col(value).isNotNull())
        cohort_window = Window.partitionBy(*self.keys)
        if self.fits:
            df = df.withColumn("values", count("*").over(cohort_window))
            position = row_number().over(cohort_window.orderBy(value)).cast("long")
        else:
            slices = self._slices(value)
            offset = col("_ahead")
            running_count = F.sum("_values").over(
                cohort_window.orderBy("_band", "_salt")
            )
            offsets = slices.sizes().withColumns(
                {
                    "_ahead": running_count - col("_values"),
                    "values": F.sum("_values").over(cohort_window),
                }
            )
            middle_slices = offsets.filter(
                overlaps_middle(offset + 1, offset + col("_values"))
            )
            df = Lookup(middle_slices).attach(slices.assign(df), slices.keys)
            position = offset + row_number().over(
                Window.partitionBy(*slices.keys).orderBy(value)
            )
        return df.select(
            *self.keys, position.alias("position"), col(value).alias("value"), "values"
        ).filter(overlaps_middle(col("position"), col("position")))

    def attach(self, rows: DataFrame, summary: DataFrame) -> DataFrame:
        """Left-join a summary of this table to ``rows`` on the cohort keys.

        If every cohort fits in one task, any join strategy is safe, so the choice is left to Spark.
        """
        if self.fits:
            return rows.join(summary, self.keys, "left")
        return Lookup(summary).attach(rows, self.keys, "left")

    def with_medians(self, **medians: str) -> DataFrame:
        """Add the cohort median for each ``name=value_column`` to every row."""
        return self.attach(self.table, self.medians(**medians))

    def _slices(self, value: str) -> _QuantileSlices:
        return _QuantileSlices(self.table, self._rows, self.keys, value)
