"""Helpers for selecting required document columns and filtering or replicating the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from outlay.lookup import Lookup


def _rename_columns_by_position(table: DataFrame) -> DataFrame:
    return table.toDF(*(f"_{index}" for index in range(len(table.columns))))


def _position(table: DataFrame, name: str) -> Column:
    if name not in table.columns:
        raise ValueError(f"the table has no column {name}")
    return col(f"_{table.columns.index(name)}")


def select_and_cast(table: DataFrame, **types: str) -> DataFrame:
    """Select and cast the first exact match for each column name, avoiding ambiguous references."""
    return _rename_columns_by_position(table).select(
        *(
            _position(table, name).cast(data_type).alias(name)
            for name, data_type in types.items()
        )
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def text_hash(text: Column | str) -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(null_to_empty(text)).alias("text_hash")


def select_text_columns(docs: DataFrame, **extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, any ``extra_columns``, and ``text``.

    Null text becomes an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return select_and_cast(docs, doc_id="long", text="string", **extra_columns).select(
        "doc_id",
        text_hash("text"),
        *extra_columns,
        make_valid_utf8(null_to_empty("text")).alias("text"),
    )


def join_by_id(
    df: DataFrame, lookup: Lookup, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a wide DataFrame to a lookup on a key that identifies its rows.

    Such keys are not skewed, so ``df`` is scanned only once. It is not shuffled if the lookup can
    be broadcast, and is shuffled once for a sort-merge join otherwise.
    """
    return df.join(
        lookup.table.hint("broadcast" if lookup.fits else "merge"), join_key, how
    )


def replicate_by_verdict(
    docs: DataFrame, verdicts_df: DataFrame, repeat_count: Column
) -> DataFrame:
    """Return each row of ``docs``, unchanged, ``repeat_count`` times.

    ``verdicts_df`` has a row with ``doc_id`` and ``text_hash`` for each row of ``docs``, and
    ``repeat_count`` is an integer or boolean expression over it. Rows with the same id and text
    share a join key. If their count changes, the row whose JSON sorts first is used for all copies.

    Only keys whose row count changes are joined, so texts are not shuffled as long as those keys
    can be broadcast.
    """
    count_changes = Lookup(
        verdicts_df.groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(
            count("*").alias("rows"),
            F.sum(repeat_count.cast("int")).cast("int").alias("times"),
        )
        .filter(col("rows") != col("times"))
    )
    join_key = struct(
        _position(docs, "doc_id").cast("long").alias("doc_id"),
        text_hash(_position(docs, "text").cast("string")),
    )
    keyed_df = _rename_columns_by_position(docs).select(
        struct("*").alias("row"), join_key.alias("key")
    )
    joined_df = join_by_id(keyed_df, count_changes, "key", "left").fillna(
        1, ["rows", "times"]
    )

    result_df = joined_df.filter(col("rows") == 1).select("row", "times")
    needs_dedup = (col("rows") > 1) & (col("times") > 0)
    if not count_changes.table.filter(needs_dedup).isEmpty():
        first_row = min_by("row", to_json("row")).alias("row")
        deduplicated_df = (
            joined_df.filter(needs_dedup).groupBy("key", "times").agg(first_row)
        )
        result_df = result_df.unionByName(deduplicated_df.drop("key"))
    replicated_df = result_df.select("row", explode(array_repeat(lit(0), col("times"))))
    return replicated_df.select("row.*").toDF(*docs.columns)
