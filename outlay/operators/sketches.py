"""Approximate statistics that use bounded memory regardless of the number of entities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from outlay.operators.classification import parse_coded_lines
from outlay.runtime import union_by_name

QUANTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}

# 2^14 registers give a standard error of 0.8% in a sketch of at most 16 KB.
HLL_LG_CONFIG_K = 14


def approx_peer_quantiles(
    execution_df: DataFrame, relative_error: float = 0.004
) -> DataFrame:
    """Estimate five quantiles of execution rate and per capita spending by year and function.

    Each quantile is an input value with a rank error of at most ``relative_error`` times the
    cohort size.
    """
    keys = ["fiscal_year", "function_code"]
    quantiles = percentile_approx(
        "value", list(QUANTILES.values()), round(1 / relative_error)
    )
    return (
        execution_df.unpivot(
            keys, ["execution_rate", "paid_per_capita"], "measure", "value"
        )
        .filter(col("value").isNotNull())
        .groupBy(*keys, "measure")
        .agg(
            count("*").alias("value_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def build_coverage_sketches(ledger: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of entity IDs by year and function.

    IDs are hashed first because the sketch ignores empty strings.
    """
    return (
        parse_coded_lines(ledger.filter(col("entity_id").isNotNull()))
        .groupBy("fiscal_year", "function_code")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("entity_id"), HLL_LG_CONFIG_K).alias("entities"),
        )
    )


def approx_coverage(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any number of loads into row counts and estimated entity counts.

    Results are grouped by year, by function, by both and overall. The grand total is aggregated
    separately so that it is present even for empty input, where a cube would return no rows.
    """
    keys = ["fiscal_year", "function_code"]
    agg_exprs = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("entities")).alias("approx_entities"),
    ]
    subtotals = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(*agg_exprs)
    return union_by_name(subtotals, sketches.agg(*agg_exprs))
