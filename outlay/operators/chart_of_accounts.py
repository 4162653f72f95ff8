"""Validate labels and stored classifications against the chart of accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    count_distinct,
    inline,
    lit,
    regexp_replace,
    struct,
)

from outlay.functions.logic import first_matching_condition, is_broken
from outlay.functions.measures import stage_sums
from outlay.operators.classification import build_function_lookup, parse_labels
from outlay.schema import HIERARCHY_SCHEMA

# A child account's function name comes from a lookup table, which may differ between offices.
_LABEL_DERIVED_COLUMNS = [
    name for name in HIERARCHY_SCHEMA.names if name != "function_name"
]


def classification_drift(ledger: DataFrame) -> DataFrame:
    """Find stored hierarchy values that differ from those parsed from the row's label.

    Validation only checks that those columns are populated. A wrong level or code moves amounts
    between functions or double-counts them. Each distinct classification is parsed once.
    """
    counts = ledger.groupBy("account", *_LABEL_DERIVED_COLUMNS).agg(
        count("*").alias("row_count")
    )
    stored = counts.withColumnsRenamed(
        {name: f"stored_{name}" for name in _LABEL_DERIVED_COLUMNS}
    )
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col(f"stored_{name}").alias("stored_value"),
            col(name).alias("label_value"),
        )
        for name in _LABEL_DERIVED_COLUMNS
    ]
    return (
        parse_labels(stored)
        .select("account", "row_count", inline(array(*comparisons)))
        .filter(~col("stored_value").eqNullSafe(col("label_value")))
        .groupBy("account", "column_name", "stored_value", "label_value")
        .agg(F.sum("row_count").alias("row_count"))
    )


def misspelt_functions(figures: DataFrame, function_names: DataFrame) -> DataFrame:
    """Find function labels that pass validation but whose name differs from the lookup table's.

    Reports group by name, so such a label forms its own cohort and drops out of the priority
    functions. Each spelling is returned with its mismatch type and the amounts affected.
    """

    def names_match(collation: str) -> Column:
        declared, expected = (
            collate(regexp_replace(name, r"[\s\p{Z}]+", ""), collation)
            for name in ("function_name", "listed_name")
        )
        return declared == expected

    mismatch_type = first_matching_condition(
        {
            "unknown_code": col("listed_name").isNull(),
            "broken_characters": is_broken("function_name"),
            "spacing": names_match("UTF8_BINARY"),
            "case": names_match("UTF8_LCASE"),
            "accents": names_match("UNICODE_CI_AI"),
            "wording": lit(True),
        }
    )
    spellings = figures.groupBy("function_code", "function_name").agg(
        count_distinct("entity_id").alias("entities"), *stage_sums()
    )
    return (
        spellings.join(build_function_lookup(function_names), "function_code", "left")
        .filter(~col("function_name").eqNullSafe(col("listed_name")))
        .select(
            "function_code",
            "function_name",
            "listed_name",
            mismatch_type.alias("difference"),
            "entities",
            "committed",
            "paid",
        )
    )
