"""Estimate a year's national spending when many entities have not yet declared it.

This is a ratio estimator. Each entity's baseline spending on a function (``usual``) is its median
over all earlier years, each rescaled to the level of the latest, so one year entered in the wrong
unit does not carry forward. Growth over the baseline is estimated from the entities that have
declared and applied to the baseline of those that have not.

Declared amounts are occasionally missing, doubled or a hundred times too large, so a normal
interval would be far too narrow. The interval is bootstrapped instead: each trial multiplies every
missing amount by a change ratio sampled from the declared ones. This assumes that early and late
filers behave alike.
"""

from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    nvl,
    percentile,
    pmod,
    sequence,
    sqrt,
    stddev_pop,
    when,
    xxhash64,
)

from outlay.functions.arrays import literal_array_lookup, lower_median
from outlay.functions.logic import first_matching_condition
from outlay.functions.measures import money_sum, positive_ratio
from outlay.lookup import Lookup
from outlay.runtime import materialise, shuffle_partitions
from outlay.scope import DEFAULT_SCOPE, Scope

# Changes beyond this factor are treated as data entry errors and excluded from growth estimates.
PLAUSIBLE_FACTOR = 3.0

# A declared amount above this multiple of its baseline is flagged as suspect.
SUSPECT_FACTOR = 20.0

# Each function's growth is shrunk towards the pooled mean, which counts as this many entities.
POOLED_WEIGHT = 30

NUM_TRIALS = 200
_NUM_CHANGE_QUANTILES = 8_192


def estimate_partial_year(
    figures: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    confidence: float = 0.9,
    awaited_years: int = 2,
) -> DataFrame:
    """Return each function's declared partial-year spending, estimated total and interval.

    Declared amounts are included as is; ``suspect_paid`` is the part that looks like data entry
    errors. The interval is null if no entity has declared both that year and an earlier one.

    An entity that has not declared is ``missing`` and included in the estimate, with two exceptions.
    It is ``recoded`` if its name continues under a new code, and ``silent`` if it declared none of
    the last ``awaited_years``. Both groups are reported separately, with their projected spending.
    """
    year = scope.partial_year
    declared = materialise(
        figures.filter(col("fiscal_year") <= year)
        .groupBy("fiscal_year", "entity_id", "institution", "state", "function_code")
        .agg(money_sum("paid").alias("paid"))
    )
    change = when(
        col("last_year") == year, positive_ratio(nvl("paid", lit(0)), "usual")
    )
    baselines = _compute_baseline_spending(declared, year).withColumn("change", change)
    is_inactive = col("last_year") < year - awaited_years
    absence = col("absence")
    reasons = {"recoded": col("is_recoded"), "silent": is_inactive}
    undeclared = materialise(
        baselines.filter((col("last_year") < year) & (col("usual") > 0))
        .join(_find_recoded_entities(declared), "entity_id", "left")
        .withColumn("absence", first_matching_condition(reasons))
    )
    missing = undeclared.filter(absence.isNull())
    excluded_totals = undeclared.groupBy("function_code").agg(
        *[
            count_if(absence == reason).alias(f"{reason}_entities")
            for reason in reasons
        ],
        *[
            F.sum(when(absence == reason, col("usual"))).alias(f"{reason}_usual")
            for reason in reasons
        ],
    )
    count_columns = [
        f"{status}_entities" for status in ("reporting", "missing", *reasons)
    ]

    growth_stats = _estimate_growth_per_function(baselines)
    quantiles = _compute_change_quantiles(baselines)
    intervals = (
        _simulate_missing_totals(missing, growth_stats, quantiles or [1.0])
        .groupBy("function_code")
        .agg(
            F.max("entities").alias("missing_entities"),
            percentile(
                "total", [(1 - confidence) / 2, 0.5, (1 + confidence) / 2]
            ).alias("totals"),
        )
    )
    lower, median, upper = (
        col("reported_paid").cast("double") + nvl(col("totals")[index], lit(0.0))
        for index in range(3)
    )
    has_interval = lit(bool(quantiles)) | col("totals").isNull()
    return (
        growth_stats.join(intervals, "function_code", "left")
        .join(excluded_totals, "function_code", "left")
        .fillna(0)
        .filter(sum(map(col, count_columns)) > 0)
        .select(
            lit(year).cast("long").alias("fiscal_year"),
            "function_code",
            *count_columns,
            "reported_paid",
            "suspect_paid",
            "growth",
            median.alias("estimated_paid"),
            when(has_interval, lower).alias("lower_paid"),
            when(has_interval, upper).alias("upper_paid"),
            *[
                (col(f"{reason}_usual") * col("growth")).alias(f"{reason}_paid")
                for reason in reasons
            ],
        )
    )


def _is_plausible(change: Column) -> Column:
    return change.between(1 / PLAUSIBLE_FACTOR, PLAUSIBLE_FACTOR)


def _compute_baseline_spending(declared: DataFrame, year: int) -> DataFrame:
    """Return the year's ``paid``, the baseline ``usual`` and ``last_year`` per entity and function."""
    fiscal_year = col("fiscal_year")
    paid = col("paid")
    keys = ["entity_id", "function_code"]
    prior_year_paid = F.max(when(fiscal_year == year - 1, paid)).over(
        Window.partitionBy(*keys)
    )
    yearly = materialise(
        declared.groupBy(*keys, "fiscal_year")
        .agg(F.sum(paid).alias("paid"))
        .withColumn(
            "last_year", F.max(fiscal_year).over(Window.partitionBy("entity_id"))
        )
        .withColumn("growth", positive_ratio(prior_year_paid, paid))
    )
    log_growth = when(_is_plausible(col("growth")), log("growth"))
    scale_factors = yearly.groupBy("fiscal_year").agg(
        F.round(exp(avg(log_growth)), 6).alias("level")
    )
    rescaled_paid = when(
        (fiscal_year < year) & (paid > 0), paid * nvl("level", lit(1.0))
    )
    # Use the lower median, because data entry errors mostly add digits or duplicate lines.
    return materialise(
        Lookup(scale_factors)
        .attach(yearly, ["fiscal_year"])
        .groupBy(*keys, "last_year")
        .agg(
            F.sum(when(fiscal_year == year, paid)).alias("paid"),
            lower_median(collect_list(rescaled_paid)).alias("usual"),
        )
    )


def _find_recoded_entities(declared: DataFrame) -> DataFrame:
    """Find codes that will not declare because their name and state continue under a new code."""
    name_keys = ["institution", "state"]
    year_ranges = declared.groupBy("entity_id", *name_keys).agg(
        F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"),
    )
    latest_starts = year_ranges.groupBy(*name_keys).agg(
        F.max("first_year").alias("newest_start")
    )
    return (
        Lookup(latest_starts)
        .attach(year_ranges, name_keys)
        .groupBy("entity_id")
        .agg((F.max("newest_start") > F.max("last_year")).alias("is_recoded"))
        .filter("is_recoded")
    )


def _estimate_growth_per_function(baselines: DataFrame) -> DataFrame:
    """Return declared totals and the geometric mean of plausible changes, with its standard error."""
    log_change = when(_is_plausible(col("change")), log("change"))
    pooled = baselines.agg(
        avg(log_change).alias("mean"), stddev_pop(log_change).alias("spread")
    ).first()
    total_weight = count(log_change) + POOLED_WEIGHT
    weighted_sum = nvl(F.sum(log_change), lit(0.0)) + POOLED_WEIGHT * (
        pooled["mean"] or 0.0
    )
    return baselines.groupBy("function_code").agg(
        count("paid").alias("reporting_entities"),
        money_sum("paid").alias("reported_paid"),
        money_sum(when(col("change") > SUSPECT_FACTOR, col("paid"))).alias(
            "suspect_paid"
        ),
        exp(weighted_sum / total_weight).alias("growth"),
        ((pooled["spread"] or 0.0) / sqrt(total_weight)).alias("growth_error"),
    )


def _compute_change_quantiles(baselines: DataFrame) -> list[float]:
    """Return evenly spaced quantiles of all changes, scaled so that plausible ones average 1.

    Outliers are included. The quantiles come from a log-scale histogram of at most a few thousand bins.
    """
    bin_value = F.round(asinh(col("change") * 10), 2).alias("grid")
    bins = (
        baselines.filter(col("change").isNotNull()).groupBy(bin_value).count().collect()
    )
    if not bins:
        return []
    bin_values, counts = np.array(sorted(bins)).T
    ranks = (
        (np.arange(_NUM_CHANGE_QUANTILES) + 0.5) / _NUM_CHANGE_QUANTILES * counts.sum()
    )
    changes = np.sinh(bin_values[np.searchsorted(counts.cumsum(), ranks)]) / 10
    plausible = changes[
        (changes >= 1 / PLAUSIBLE_FACTOR) & (changes <= PLAUSIBLE_FACTOR)
    ]
    return (changes / plausible.mean() if len(plausible) else changes).tolist()


def _simulate_missing_totals(
    missing: DataFrame, growth_stats: DataFrame, quantiles: list[float]
) -> DataFrame:
    """Simulate non-negative missing totals per function and trial, with deterministic hash sampling."""
    trial = col("trial")
    sample_index = pmod(
        xxhash64("entity_id", "function_code", trial), lit(len(quantiles))
    ).cast("int")
    z_scores = [
        NormalDist().inv_cdf((index + 0.5) / NUM_TRIALS) for index in range(NUM_TRIALS)
    ]
    growth = col("growth") * exp(
        col("growth_error") * literal_array_lookup(z_scores, trial, "double")
    )
    return (
        missing.repartition(
            shuffle_partitions(missing.sparkSession), "entity_id", "function_code"
        )
        .withColumn("trial", explode(sequence(lit(0), lit(NUM_TRIALS - 1))))
        .groupBy("function_code", "trial")
        .agg(
            count("*").alias("entities"),
            F.sum(
                col("usual") * literal_array_lookup(quantiles, sample_index, "double")
            ).alias("swung"),
        )
        .join(broadcast(growth_stats), "function_code")
        .withColumn("total", growth * greatest("swung", lit(0.0)))
    )
