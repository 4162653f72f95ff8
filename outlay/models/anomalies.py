"""Anomaly scoring to rank declarations for audit.

Six signals measure how far a declaration deviates from its same-year peers and from the entity's
own history, in amounts, execution rate and subfunction distribution. Historical signals use the
nearest of all earlier declarations, so a return to normal after an outlier year is not flagged.

Each signal is standardised to a robust z-score within its year, which makes them comparable. The
anomaly score is the L2 norm of the positive z-scores, so one extreme signal or several elevated
ones both rank highly. The strongest signal is reported so that an auditor knows where to look.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    asc,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    transform,
    when,
)

from outlay.functions.measures import positive_ratio
from outlay.lookup import Lookup
from outlay.operators.audits import DECLARATION_KEYS, with_robust_score
from outlay.operators.classification import parse_coded_lines
from outlay.operators.execution import select_execution_lines, aggregate_execution
from outlay.operators.ordering import Cohorts, add_row_number
from outlay.runtime import (
    materialise,
    materialise_with_metrics,
    run_concurrently,
    union_by_name,
)
from outlay.schema import CHILD_LEVELS, PAID_STAGE

SIGNALS = (
    "amount_vs_peers",
    "rate_vs_peers",
    "pattern_vs_peers",
    "amount_vs_past",
    "rate_vs_past",
    "pattern_vs_past",
)

NO_COUNTABLE_LINES = "no_countable_lines"


def score_declaration_anomalies(ledger: DataFrame) -> DataFrame:
    """Return the audit rank, anomaly score and signal z-scores for each entity and year.

    A signal is null if it cannot be computed, e.g. a historical signal in an entity's first year.
    A declaration with no lines eligible for any signal has top audit priority: it gets the maximum
    observed score, ranks first, and is flagged in ``leading_signal``.
    """
    function_signals, pattern_signals = run_concurrently(
        ledger.sparkSession,
        [
            lambda: _compute_function_signals(ledger),
            lambda: _compute_pattern_signals(ledger),
        ],
    )
    signals = function_signals.unionByName(pattern_signals)
    scored = with_robust_score(signals, "value", "fiscal_year", "signal")
    signal, score = col("signal"), col("score")
    declaration_keys = ledger.select(*DECLARATION_KEYS).filter(
        col("entity_id").isNotNull()
    )
    pivoted = (
        union_by_name(scored, declaration_keys)
        .groupBy(*DECLARATION_KEYS)
        .agg(
            (count(signal) == 0).alias("is_blank"),
            *[
                F.round(F.max(when(signal == name, score)), 6).alias(name)
                for name in SIGNALS
            ],
        )
    )
    clipped_scores = {name: greatest(col(name), lit(0.0)) for name in SIGNALS}
    strongest = greatest(
        *[
            struct(z.alias("z"), lit(name).alias("name"))
            for name, z in clipped_scores.items()
        ]
    )
    is_blank = col("is_blank")
    leading_signal = when(is_blank, NO_COUNTABLE_LINES).when(
        strongest["z"] > 0, strongest["name"]
    )
    l2_norm = sqrt(sum(z * z for z in clipped_scores.values()))
    pivoted, metrics = materialise_with_metrics(pivoted, highest=F.max(l2_norm))
    declarations = pivoted.select(
        *DECLARATION_KEYS,
        when(is_blank, metrics["highest"]).otherwise(l2_norm).alias("anomaly_score"),
        leading_signal.alias("leading_signal"),
        *SIGNALS,
        is_blank,
    )
    sort_order = [desc("anomaly_score"), desc(is_blank), *map(asc, DECLARATION_KEYS)]
    return add_row_number(declarations, sort_order, "audit_rank").drop("is_blank")


def _unpivot_signals(declarations: DataFrame) -> DataFrame:
    return declarations.unpivot(list(DECLARATION_KEYS), None, "signal", "value")


def _prior_year_values(value: Column, code_col: str) -> Column:
    """Collect the values for the same entity and code from all years before the current row."""
    window = Window.partitionBy("entity_id", code_col).orderBy("fiscal_year")
    return collect_list(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _distance_to_nearest(value: Column, candidates: Column) -> Column:
    return array_min(transform(candidates, lambda x: F.abs(value - x)))


def _compute_function_signals(ledger: DataFrame) -> DataFrame:
    """Compute each declaration's largest per-function deviation from the peer median and history.

    Amounts are compared per capita on a log scale. Years are compared by their offset from the
    peer median, which controls for inflation.
    """
    totals = aggregate_execution(
        select_execution_lines(ledger), *DECLARATION_KEYS, "function_code"
    )
    cohorts = Cohorts(
        totals.select(
            *DECLARATION_KEYS,
            "function_code",
            log(positive_ratio("paid", "population")).alias("amount"),
            col("execution_rate").alias("rate"),
        ),
        "fiscal_year",
        "function_code",
    )
    deviations: dict[str, Column] = {}
    for measure in ("amount", "rate"):
        offset = col(measure) - col(f"usual_{measure}")
        deviations[f"{measure}_vs_peers"] = F.abs(offset)
        deviations[f"{measure}_vs_past"] = _distance_to_nearest(
            offset, _prior_year_values(offset, "function_code")
        )
    return _unpivot_signals(
        cohorts.with_medians(usual_amount="amount", usual_rate="rate")
        .withColumns(deviations)
        .groupBy(*DECLARATION_KEYS)
        .agg(*[F.max(name).alias(name) for name in deviations])
    )


def _compute_pattern_signals(ledger: DataFrame) -> DataFrame:
    """Compute Hellinger distances from subfunction shares to the peer mean and to prior years.

    Window partitions are bounded: they hold one row per account code and year, and codes have at
    most five digits.
    """
    paid_lines = ledger.filter(
        (col("stage") == PAID_STAGE) & col("entity_id").isNotNull()
    )
    child_lines = parse_coded_lines(paid_lines, CHILD_LEVELS)
    paid = (
        child_lines.groupBy(*DECLARATION_KEYS, "account_code")
        .agg(F.sum("amount").alias("paid"))
        .filter(col("paid") > 0)
        .repartition("entity_id")
    )
    year_rank = dense_rank().over(
        Window.partitionBy("entity_id").orderBy("fiscal_year")
    )
    share = positive_ratio(
        "paid", F.sum("paid").over(Window.partitionBy(*DECLARATION_KEYS))
    )
    shares = paid.select(
        *DECLARATION_KEYS, "account_code", share.alias("share"), year_rank.alias("nth")
    )
    prior_shares = _prior_year_values(struct("nth", "share"), "account_code")
    shares = materialise(shares.withColumn("earlier", prior_shares))
    share_totals = shares.groupBy("fiscal_year", "account_code").agg(
        F.sum("share").alias("summed")
    )
    mean_share = positive_ratio(
        "summed", F.sum("summed").over(Window.partitionBy("fiscal_year"))
    )
    peer_means = share_totals.select(
        "fiscal_year", "account_code", mean_share.alias("mean_share")
    )

    # Treat the peer mean as another prior declaration, with the sentinel year rank 0.
    peer_entry = struct(lit(0).alias("nth"), col("mean_share").alias("share"))
    overlaps = (
        Lookup(peer_means)
        .attach(shares, ["fiscal_year", "account_code"])
        .withColumn("other", explode(array_append("earlier", peer_entry)))
        .groupBy(*DECLARATION_KEYS, "nth", col("other.nth").alias("against"))
        .agg(F.sum(sqrt(col("share") * col("other.share"))).alias("overlap"))
    )

    def min_hellinger_distance(condition: Column) -> Column:
        max_overlap = F.max(when(condition, col("overlap")).otherwise(0.0))
        return sqrt(F.abs(F.round(1 - max_overlap, 12)))

    return _unpivot_signals(
        overlaps.groupBy(*DECLARATION_KEYS).agg(
            min_hellinger_distance(col("against") == 0).alias("pattern_vs_peers"),
            when(F.max("nth") > 1, min_hellinger_distance(col("against") > 0)).alias(
                "pattern_vs_past"
            ),
        )
    )
