"""Data quality checks that a consolidated ledger must pass before reporting.

Each check returns a DataFrame with one row per rule, so one failure never masks another. In
strict mode, jobs pass the results to :func:`require_passed` to raise on failure.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from outlay.errors import RejectedData
from outlay.functions.logic import any_null, any_of, is_broken
from outlay.operators.classification import (
    classification_error_rules,
    classify_accounts,
)
from outlay.runtime import literal_table, materialise, union_by_name
from outlay.schema import (
    CODED_LEVELS,
    INTEGER,
    LEDGER_SCHEMA,
    REQUIRED_COLUMNS,
    SUBFUNCTION,
    TEXT,
    TEXT_COLUMNS,
    TOTAL,
    TOTAL_LABELS,
    columns,
)
from outlay.scope import DEFAULT_SCOPE, Scope

MAX_EXAMPLES = 10
FINDINGS_SCHEMA = columns(check_name=TEXT, example=TEXT, violations=INTEGER)


def total_rules() -> dict[str, Column]:
    """Return conditions that flag rows with a total label or the total level, but not both."""
    level = col("account_level")
    has_total_label = coalesce(col("account").isin(*TOTAL_LABELS), lit(False))
    return {
        "total_label_other_level": has_total_label & (level != TOTAL),
        "total_level_other_label": (level == TOTAL) & ~has_total_label,
    }


def null_rules() -> dict[str, Column]:
    """Return conditions that flag missing or unexpected codes and names for a row's level."""
    level = col("account_level")
    is_coded = level.isin(*CODED_LEVELS)
    is_subfunction = level == SUBFUNCTION
    return {
        "account_code_missing": (level != TOTAL) & col("account_code").isNull(),
        "function_code_missing": is_coded & col("function_code").isNull(),
        "function_name_missing": is_coded & col("function_name").isNull(),
        "subfunction_code_missing": is_subfunction & col("subfunction_code").isNull(),
        "subfunction_name_missing": is_subfunction & col("subfunction_name").isNull(),
        "subfunction_code_stray": ~is_subfunction & col("subfunction_code").isNotNull(),
        "subfunction_name_stray": ~is_subfunction & col("subfunction_name").isNotNull(),
    }


def row_checks() -> dict[str, Column]:
    """Return the four row-level checks as conditions that are true on failure."""
    return {
        "required": any_null(REQUIRED_COLUMNS),
        "totals": any_of(total_rules().values()),
        "hierarchy": any_of(null_rules().values()),
        "encoding": any_of(map(is_broken, TEXT_COLUMNS)),
    }


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], weight: Column
) -> DataFrame:
    """Return one finding per row and violated rule, with the account label as the example."""
    violated_rules = array(
        *[when(condition, name) for name, condition in rules.items()]
    )
    return (
        df.filter(any_of(rules.values()))
        .select(
            explode(violated_rules).alias("check_name"),
            col("account").alias("example"),
            weight.cast("long").alias("violations"),
        )
        .filter(col("check_name").isNotNull())
    )


def summarise_findings(findings: DataFrame, check_names: Iterable[str]) -> DataFrame:
    """Return each check's number, violation count, pass status and first distinct examples.

    Spark applies the example limit within each partition before shuffling rows by check.
    """
    violation_counts = materialise(
        findings.groupBy("check_name", "example").agg(
            F.sum("violations").alias("violations")
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("check_name").orderBy("example")
    )
    examples_df = (
        violation_counts.filter(col("example").isNotNull())
        .select("check_name", "example", row_number.alias("nth"))
        .filter(col("nth") <= MAX_EXAMPLES)
    )
    checks_df = literal_table(
        findings.sparkSession,
        [(number, name, 0) for number, name in enumerate(check_names, start=1)],
        columns(check_no=INTEGER, check_name=TEXT, violations=INTEGER),
    )
    return (
        union_by_name(checks_df, violation_counts.drop("example"), examples_df)
        .groupBy("check_name")
        .agg(
            F.max("check_no").alias("check_no"),
            F.sum("violations").alias("violations"),
            (F.sum("violations") == 0).alias("passed"),
            array_join(sort_array(collect_list("example")), ", ").alias("examples"),
        )
        .select("check_no", "check_name", "violations", "passed", "examples")
    )


def require_passed(results: DataFrame) -> None:
    """Raise :class:`RejectedData` for the first failure in a :func:`summarise_findings` result."""
    failure = results.filter(~col("passed")).orderBy("check_no").first()
    if failure:
        raise RejectedData(
            f"check '{failure['check_name']}' failed with {failure['violations']} "
            f"violation(s): {failure['examples']}"
        )


def check_classification(df: DataFrame, function_names: DataFrame) -> DataFrame:
    """Validate a load by counting unrecognised label formats and children of unknown functions."""
    accounts = classify_accounts(df.groupBy("account").count(), function_names)
    rules = classification_error_rules()
    return summarise_findings(
        find_rule_violations(accounts, rules, col("count")), rules
    )


def check_hierarchy(ledger: DataFrame) -> DataFrame:
    """Validate a ledger's existing classification against the total rules and null rules."""
    rules = total_rules() | null_rules()
    return summarise_findings(find_rule_violations(ledger, rules, lit(1)), rules)


def check_coverage(
    ledger: DataFrame, control_totals: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Flag missing or unexpected years and compare actual with expected entity counts per year."""
    expected_years = literal_table(
        ledger.sparkSession, zip(scope.expected_years), columns(fiscal_year=INTEGER)
    )
    actual_counts = ledger.groupBy("fiscal_year").agg(
        count_distinct("entity_id").alias("found")
    )
    status = (
        when(~col("fiscal_year").isin(*scope.expected_years), "unexpected")
        .when(count("found") == 0, "missing")
        .otherwise("present")
    )
    return (
        union_by_name(
            expected_years,
            actual_counts,
            control_totals.select("fiscal_year", "announced_entities"),
        )
        .filter(col("fiscal_year").isNotNull())
        .groupBy("fiscal_year")
        .agg(
            status.alias("year_status"),
            coalesce(F.sum("found"), lit(0)).alias("found_entities"),
            coalesce(F.sum("announced_entities"), lit(0)).alias("expected_entities"),
        )
        .withColumn(
            "coverage_passed", col("found_entities") == col("expected_entities")
        )
    )


def check_column_values(ledger: DataFrame) -> DataFrame:
    """Count the rows with nulls or encoding errors for each column in a single scan."""

    def build_column_stats(name: str) -> Column:
        has_encoding_error = is_broken(name) if name in TEXT_COLUMNS else lit(False)
        return struct(
            lit(name).alias("column_name"),
            lit(name in REQUIRED_COLUMNS).alias("is_required"),
            count_if(col(name).isNull()).alias("null_rows"),
            count_if(has_encoding_error).alias("broken_rows"),
        )

    passes_null_check = ~col("is_required") | (col("null_rows") == 0)
    return (
        ledger.agg(
            array(*map(build_column_stats, LEDGER_SCHEMA.names)).alias("columns")
        )
        .select(inline("columns"))
        .withColumn("passed", passes_null_check & (col("broken_rows") == 0))
    )


def split_by_checks(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ledger into valid and invalid rows, adding ``failed_checks`` to the invalid ones."""
    checks = row_checks()
    is_invalid = coalesce(any_of(checks.values()), lit(False))
    failed_checks = concat_ws(
        ",", *[when(condition, name) for name, condition in checks.items()]
    )
    return ledger.filter(~is_invalid), ledger.filter(is_invalid).withColumn(
        "failed_checks", failed_checks
    )
