"""Data profiling for a ledger: size, nulls, years, stages, levels and functions.

The ``amount_checksum`` columns intentionally sum across levels and stages. They detect
differences between loads and are not spending totals.

Most profiles first aggregate the ledger with :func:`aggregate_counts`. They also accept
pre-aggregated input with the required columns, so several profiles can share one scan.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    desc,
    explode,
    get,
    length,
    lit,
    posexplode,
    row_number,
    when,
)

from outlay.functions import labels
from outlay.functions.display import round_scaled
from outlay.functions.measures import money_sum, ratio
from outlay.lookup import Lookup
from outlay.operators.classification import classify_accounts, parse_coded_lines
from outlay.operators.execution import in_reference_year
from outlay.runtime import literal_table, materialise, materialise_with_metrics
from outlay.schema import FUNCTION, LEDGER_SCHEMA, RAW_LEDGER_SCHEMA
from outlay.scope import DEFAULT_SCOPE, Scope

PREVIEW_ROWS = 5
ROSTER_KEYS = ("fiscal_year", "institution", "entity_id", "state")


def aggregate_counts(ledger: DataFrame, *keys: str) -> DataFrame:
    """Compute ``row_count`` and total ``amount`` per key from a ledger or pre-aggregated counts."""
    row_count = F.sum("row_count") if "row_count" in ledger.columns else F.count("*")
    return ledger.groupBy(*keys).agg(
        row_count.alias("row_count"), money_sum("amount").alias("amount")
    )


def aggregate_non_null_counts(ledger: DataFrame, *keys: str) -> DataFrame:
    """Extend :func:`aggregate_counts` with a ``filled_<column>`` non-null count per raw column."""
    counts = {"row_count": F.count("*")} | {
        f"filled_{n}": F.count(n) for n in RAW_LEDGER_SCHEMA.names
    }
    if "row_count" in ledger.columns:
        counts = {name: F.sum(name) for name in counts}
    count_aggs = [count.alias(name) for name, count in counts.items()]
    return ledger.groupBy(*keys).agg(*count_aggs, money_sum("amount").alias("amount"))


def to_metric_rows(
    df: DataFrame, metric: str, agg_expr: Column, group_by: str | None = None
) -> DataFrame:
    """Aggregate to ``metric, item, total`` rows: one per ``group_by`` value, or one for ``all``."""
    item = col(group_by).cast("string") if group_by else lit("all")
    return (
        df.groupBy([group_by] if group_by else [])
        .agg(coalesce(agg_expr, lit(0)).cast("long").alias("total"))
        .select(lit(metric).alias("metric"), item.alias("item"), "total")
    )


def _aggregate_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
    totals = df.agg(
        *[agg_expr.cast("long").alias(name) for name, agg_expr in metrics.items()]
    )
    return totals.unpivot([], list(metrics), "metric", "total")


def summarise_ledger(ledger: DataFrame) -> DataFrame:
    """Count the ledger's rows, years and entities, and the columns in its classified schema."""
    return _aggregate_metrics(
        aggregate_counts(ledger, "fiscal_year", "entity_id"),
        rows=coalesce(F.sum("row_count"), lit(0)),
        columns=lit(len(LEDGER_SCHEMA)),
        years=count_distinct("fiscal_year"),
        entities=count_distinct("entity_id"),
    )


def summarise_execution(cells: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Count execution rows, complete years, and the reference year's entities and functions."""
    is_reference_year = in_reference_year(scope)
    return _aggregate_metrics(
        cells,
        execution_rows=F.count("*"),
        complete_years=lit(len(scope.complete_years)),
        entities=count_distinct(when(is_reference_year, col("entity_id"))),
        functions=count_distinct(when(is_reference_year, col("function_code"))),
    )


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by all columns for a deterministic result."""
    return materialise(df.orderBy(*map(asc_nulls_last, df.columns)).limit(num_rows))


def profile_columns(
    ledger: DataFrame, function_names: DataFrame, subfunction_code: str
) -> DataFrame:
    """Report each classified column's type and nulls, for the whole ledger and one subfunction.

    The hierarchy columns depend only on the label, so rows are pre-aggregated by label.
    """
    accounts = aggregate_non_null_counts(ledger, "account").withColumnRenamed(
        "row_count", "rows"
    )

    def count_non_nulls(name: str) -> Column:
        if name in RAW_LEDGER_SCHEMA.names:
            return col(f"filled_{name}")
        return when(col(name).isNotNull(), col("rows")).otherwise(0)

    scopes = array(lit("all"), "subfunction_code")
    counts = (
        classify_accounts(accounts, function_names)
        .withColumn("scope", explode(scopes))
        .filter(col("scope").isin("all", subfunction_code))
        .select(
            "scope",
            "rows",
            posexplode(array(*map(count_non_nulls, LEDGER_SCHEMA.names))),
        )
        .toDF("scope", "rows", "place", "filled")
    )
    zero_counts = product(
        ("all", subfunction_code), [0], range(len(LEDGER_SCHEMA)), [0]
    )
    data_types = [field.dataType.simpleString() for field in LEDGER_SCHEMA]
    null_count = col("rows") - col("filled")
    return (
        counts.union(literal_table(ledger.sparkSession, zero_counts, counts.schema))
        .groupBy("scope", "place")
        .agg(F.sum("rows").alias("rows"), F.sum("filled").alias("filled"))
        .select(
            "scope",
            get(lit(LEDGER_SCHEMA.names), "place").alias("column_name"),
            get(lit(data_types), "place").alias("data_type"),
            null_count.alias("null_rows"),
            round_scaled(ratio(null_count, "rows") * 100, 2).alias("null_pct"),
        )
    )


def compute_year_coverage(
    ledger: DataFrame, full_roster: int | None = None
) -> DataFrame:
    """Count rows, entities and states per year.

    A year is partial if it has fewer entities than ``full_roster``, which defaults to the highest
    entity count of any year.
    """
    year_stats, metrics = materialise_with_metrics(
        aggregate_counts(ledger, "fiscal_year", "entity_id", "state")
        .groupBy("fiscal_year")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("entity_id").alias("entities"),
            count_distinct("state").alias("states"),
            money_sum("amount").alias("amount_checksum"),
        ),
        entities=F.max("entities"),
    )
    expected_entities = metrics["entities"] if full_roster is None else full_roster
    return year_stats.withColumn(
        "is_partial_year", col("entities") < lit(expected_entities)
    )


def entity_roster(ledger: DataFrame) -> DataFrame:
    """List the entities that reported in each year, with their name, code and state."""
    entities = materialise(ledger.select(*ROSTER_KEYS).distinct())
    institution_counts = entities.groupBy("fiscal_year").agg(
        count_distinct("institution").alias("institutions_in_year")
    )
    order_by = map(asc_nulls_last, ("fiscal_year", "state", "institution", "entity_id"))
    return (
        Lookup(institution_counts)
        .attach(entities, ["fiscal_year"], "left")
        .orderBy(*order_by)
    )


def stage_profile(ledger: DataFrame) -> DataFrame:
    """Summarise the ledger's spending stages, ordered by descending row count."""
    return (
        aggregate_counts(
            ledger.filter(col("stage").isNotNull()), "stage", "fiscal_year"
        )
        .groupBy("stage")
        .agg(
            F.sum("row_count").alias("row_count"),
            money_sum("amount").alias("amount_checksum"),
            F.count("fiscal_year").alias("years"),
        )
        .orderBy(desc("row_count"), "stage")
    )


def level_profile(ledger: DataFrame) -> DataFrame:
    """Summarise rows, labels and amounts by account level, parsing each distinct label once."""
    return (
        aggregate_counts(ledger, "account")
        .groupBy(labels.account_level(col("account")).alias("account_level"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("account").alias("distinct_accounts"),
            money_sum("amount").alias("amount_checksum"),
        )
        .orderBy(desc("row_count"), "account_level")
    )


def get_account_examples(
    ledger: DataFrame, function_names: DataFrame, max_examples: int = 5
) -> DataFrame:
    """Return the first distinct labels per account level, with their parsed codes and names."""
    accounts = classify_accounts(ledger.select("account").distinct(), function_names)
    level_window = Window.partitionBy("account_level").orderBy(
        asc_nulls_last("account")
    )
    return (
        accounts.withColumn("example_no", row_number().over(level_window))
        .filter(col("example_no") <= max_examples)
        .select(
            "account_level",
            col("example_no").cast("long"),
            "account",
            "account_code",
            "account_name",
            "function_code",
            "function_name",
        )
    )


def function_catalog(ledger: DataFrame) -> DataFrame:
    """List the functions used in declarations, with one row per distinct spelling."""
    return (
        parse_coded_lines(materialise(ledger.select("account").distinct()), [FUNCTION])
        .select("function_code", col("account_name").alias("function_name"))
        .orderBy("function_code", "function_name")
    )


def compute_declaration_checksums(ledger: DataFrame) -> DataFrame:
    """Compute the row count and checksum per entity and year, for reconciling ledger versions."""
    return aggregate_counts(ledger, "fiscal_year", "entity_id").withColumnRenamed(
        "amount", "amount_checksum"
    )


def compute_level_checksums(ledger: DataFrame) -> DataFrame:
    """Compute the row count and checksum per entity, year and account level.

    Also sums the length of names and labels in code points, to detect lost text.
    """
    return ledger.groupBy("fiscal_year", "entity_id", "account_level").agg(
        F.count("*").alias("ledger_rows"),
        money_sum("amount").alias("amount_checksum"),
        F.sum(length(concat_ws("", "institution", "account"))).alias("text_length"),
    )
