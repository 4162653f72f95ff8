"""Tests that lookup joins match at any broadcast threshold and spread hot keys across tasks."""

import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    lit,
    rand,
    spark_partition_id,
    struct,
    when,
)

from outlay.lookup import Lookup
from outlay.runtime import BROADCAST_BYTES_SETTING
from tests.support import assert_same_rows, values

ROW_COUNT = 6_000


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third are duplicates with one key, and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id"))
    return spark.range(ROW_COUNT, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def names(spark):
    key = when(col("id") != 4, col("id"))
    return spark.range(0, ROW_COUNT, 4).select(
        key.alias("key"), col("id").cast("string").alias("name")
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000, 1_000_000])
def test_results_do_not_depend_on_broadcast_threshold(
    rows, names, configure, broadcast_bytes
):
    configure({BROADCAST_BYTES_SETTING: broadcast_bytes})
    lookup = Lookup(names)
    name_by_key = dict(values(names))
    keys = [key for (key,) in values(rows)]
    expected = [(key, None if key is None else name_by_key.get(key)) for key in keys]

    assert lookup.fits == (broadcast_bytes == 1_000_000)
    assert_same_rows(lookup.attach(rows, ["key"], "left"), expected)
    assert_same_rows(lookup.attach(rows, ["key"]), [row for row in expected if row[1]])
    assert_same_rows(
        lookup.matching(rows, ["key"]), [(key,) for key in keys if key in name_by_key]
    )
    assert_same_rows(
        lookup.excluding(rows, ["key"]),
        [(key,) for key in keys if key not in name_by_key],
    )


def test_join_avoids_partition_skew_without_adaptive_execution(rows, names, configure):
    configure({BROADCAST_BYTES_SETTING: 2_000, "spark.sql.adaptive.enabled": "false"})
    joined = Lookup(names).attach(rows, ["key"], "left")
    assert (
        max(values(joined.groupBy(spark_partition_id()).count(), "count"))[0]
        < ROW_COUNT / 10
    )


def test_broadcast_size_estimate_includes_nested_values(spark, configure):
    configure({BROADCAST_BYTES_SETTING: 10_000})
    entries = array_repeat(struct(lit("x" * 100).alias("text")), 50)
    assert [
        Lookup(spark.range(size).withColumn("entries", entries)).fits for size in (1, 2)
    ] == [
        True,
        False,
    ]


def test_hot_keys_are_salted_when_broadcast_is_disabled(rows, names, configure):
    configure({BROADCAST_BYTES_SETTING: 0, "spark.sql.adaptive.enabled": "false"})
    joined = Lookup(names).attach(rows.withColumn("noise", rand(0)), ["key"])
    hot_key_partitions = (
        joined.select("key", spark_partition_id()).filter("key = 0").distinct()
    )
    assert hot_key_partitions.count() > 1
