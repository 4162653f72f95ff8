"""Data quality checks on declarations: missing years, duplicates, conflicts and mismatched totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    greatest,
    inline,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from outlay.functions import labels
from outlay.functions.logic import first_matching_condition, none_null
from outlay.functions.measures import money_sum, money_sum_where, ratio
from outlay.lookup import Lookup
from outlay.operators.classification import parse_coded_lines
from outlay.operators.execution import aggregate_execution
from outlay.operators.ordering import Cohorts
from outlay.schema import (
    FUNCTION,
    INTRA_TOTAL,
    MAIN_TOTAL,
    MONEY,
    RAW_LEDGER_SCHEMA,
    TOTAL_LABELS,
)
from outlay.scope import DEFAULT_SCOPE, Scope

DECLARATION_KEYS = ("fiscal_year", "entity_id")
_STAGE_KEYS = (*DECLARATION_KEYS, "stage")

# Scale factor and standard outlier threshold for Iglewicz and Hoaglin's modified z-score.
MAD_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5


def missing_declarations(ledger: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Find the expected years each known entity has not declared, with its nearest declared years."""
    declared_year = col("fiscal_year")
    year_structs = [
        struct(
            lit(year).cast("long").alias("fiscal_year"),
            F.max(when(declared_year <= year, declared_year)).alias(
                "last_declared_year"
            ),
            F.min(when(declared_year > year, declared_year)).alias(
                "next_declared_year"
            ),
        )
        for year in scope.expected_years
    ]
    return (
        ledger.filter(col("entity_id").isNotNull())
        .groupBy("entity_id")
        .agg(array(*year_structs).alias("years"))
        .select("entity_id", inline("years"))
        .filter(~col("last_declared_year").eqNullSafe(col("fiscal_year")))
    )


def reconcile_children(ledger: DataFrame) -> DataFrame:
    """Find declared function amounts that differ from the sum of their subfunctions and residual."""
    is_parent = col("account_level") == FUNCTION
    amount = col("amount")
    parent_total = col("declared")
    child_total = col("children")
    difference = coalesce(parent_total, lit(0)) - coalesce(child_total, lit(0))
    finding = first_matching_condition(
        {
            "no_parent": parent_total.isNull(),
            "no_children": child_total.isNull(),
            "mismatch": parent_total != child_total,
        }
    )
    return (
        parse_coded_lines(ledger.filter(none_null(("entity_id", "stage"))))
        .groupBy(*_STAGE_KEYS, "function_code")
        .agg(
            money_sum_where(is_parent, amount).alias("declared"),
            money_sum_where(~is_parent, amount).alias("children"),
        )
        .withColumns({"difference": difference.cast(MONEY), "finding": finding})
        .filter(col("finding").isNotNull())
    )


def reconcile_totals(ledger: DataFrame) -> DataFrame:
    """Check per declaration and stage whether functions sum to the main total or main plus intra."""
    account = col("account")
    amount = col("amount")
    is_total = account.isin(*TOTAL_LABELS)
    main_total = col("main_total")
    function_sum = col("function_sum")
    finding = first_matching_condition(
        {
            "no_total": main_total.isNull(),
            "no_functions": function_sum.isNull(),
            "equals_main": function_sum == main_total,
            "equals_both": function_sum == main_total + col("intra_total"),
            "mismatch": lit(True),
        }
    )
    return (
        ledger.filter(none_null(("entity_id", "stage")))
        .filter(is_total | labels.has_level(account, FUNCTION))
        .groupBy(*_STAGE_KEYS)
        .agg(
            money_sum_where(account == MAIN_TOTAL, amount).alias("main_total"),
            money_sum_where(account == INTRA_TOTAL, amount).alias("intra_total"),
            money_sum_where(~is_total, amount).alias("function_sum"),
        )
        .withColumn("finding", finding)
    )


def repeated_lines(ledger: DataFrame) -> DataFrame:
    """Find accounts declared more than once, with the amount contributed by exact duplicates.

    Most lines are unique, so shuffling them in full would be wasteful. Candidates are first found
    by key hash, and only those lines are compared; a hash collision only adds a candidate.
    """
    keys = (*_STAGE_KEYS, "account")
    lines = ledger.filter(none_null(keys[1:])).withColumn("digest", xxhash64(*keys))
    occurrences = col("count")
    amount = col("amount")
    duplicate_hashes = (
        lines.groupBy("digest").count().filter(occurrences > 1).select("digest")
    )
    return (
        Lookup(duplicate_hashes)
        .matching(lines, ["digest"])
        .groupBy(*RAW_LEDGER_SCHEMA.names)
        .count()
        .groupBy(*keys)
        .agg(
            F.sum(occurrences).alias("row_count"),
            count("*").alias("distinct_rows"),
            money_sum(amount).alias("amount_sum"),
            money_sum(when(occurrences > 1, amount * (occurrences - 1))).alias(
                "copied_amount"
            ),
        )
        .filter(col("row_count") > 1)
        .withColumn(
            "amount_sum", (col("amount_sum") + col("copied_amount")).cast(MONEY)
        )
    )


def declaration_conflicts(ledger: DataFrame) -> DataFrame:
    """Find declarations whose rows conflict on name, state or population, with the mode of each."""
    attributes = ("institution", "state", "population")
    variants = (
        ledger.filter(col("entity_id").isNotNull())
        .groupBy(*DECLARATION_KEYS, *attributes)
        .count()
    )
    value_counts = variants.groupingSets(
        [[*DECLARATION_KEYS, name] for name in attributes],
        *DECLARATION_KEYS,
        *attributes,
    ).agg(F.sum("count").alias("votes"))

    def get_mode(name: str) -> Column:
        sort_key = when(col(name).isNotNull(), struct(-col("votes"), name))
        return F.min(sort_key)[name].alias(f"usual_{name}")

    return (
        value_counts.groupBy(*DECLARATION_KEYS)
        .agg(
            *[count(name).alias(f"{name}s") for name in attributes],
            *map(get_mode, attributes),
        )
        .filter(greatest(*[f"{name}s" for name in attributes]) > 1)
    )


def with_robust_score(df: DataFrame, value_column: str, *keys: str) -> DataFrame:
    """Add each cohort's ``median`` and each row's modified z-score as ``score``.

    Spread is the median absolute deviation, which is robust to the outliers being detected. The
    score is null in a cohort with zero spread.
    """
    with_median = Cohorts(df, *keys).with_medians(median=value_column)
    deviation = col(value_column) - col("median")
    return (
        Cohorts(with_median.withColumn("deviation", F.abs(deviation)), *keys)
        .with_medians(spread="deviation")
        .withColumn("score", ratio(MAD_SCALE * deviation, "spread"))
        .drop("deviation", "spread")
    )


def per_capita_outliers(
    figures: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Find outliers in per capita spending among entities in the same year and function.

    Scores use a log scale, so an amount in the wrong unit deviates equally for small and large
    entities.
    """
    keys = ("fiscal_year", "entity_id", "function_code")
    per_capita = (
        aggregate_execution(figures, *keys)
        .filter((col("paid") > 0) & (col("population") > 0))
        .select(*keys, ratio("paid", "population").alias("paid_per_capita"))
        .withColumn("logarithm", log("paid_per_capita"))
    )
    return (
        with_robust_score(per_capita, "logarithm", "fiscal_year", "function_code")
        .filter(F.abs("score") > threshold)
        .select(
            *keys, "paid_per_capita", exp("median").alias("typical_per_capita"), "score"
        )
    )
