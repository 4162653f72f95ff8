"""Run nine data quality checks on a consolidated ledger in two scans, regardless of rule count.

One scan counts entities per year. The other counts rows by *condition*: the combination of account
level, null columns, columns with encoding errors and rule violations. Rows with the same condition
have the same check results and there are few distinct conditions, so the remaining checks all run
on that small aggregate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    concat_ws,
    count,
    count_distinct,
    format_string,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StringType, StructType

from outlay.functions.logic import any_of, is_broken
from outlay.operators.profiling import to_metric_rows
from outlay.operators.quality import (
    FINDINGS_SCHEMA,
    check_coverage,
    find_rule_violations,
    row_checks,
    summarise_findings,
)
from outlay.runtime import literal_table, materialise, run_concurrently, union_by_name
from outlay.schema import (
    AMOUNT,
    CONTROL_SLIPS_SCHEMA,
    INTEGER,
    KNOWN_LEVELS,
    LEDGER_SCHEMA,
    REQUIRED_COLUMNS,
    TEXT,
    TEXT_COLUMNS,
    columns,
)
from outlay.scope import DEFAULT_SCOPE, Scope

CHECKS = (
    "columns",
    "types",
    "years",
    "coverage",
    "required",
    "levels",
    "totals",
    "hierarchy",
    "encoding",
)
_LABEL_CHECKS = ("totals", "hierarchy")
_ACCEPTED_TYPES = {INTEGER: IntegralType, AMOUNT: NumericType, TEXT: StringType}


@dataclass(frozen=True)
class ValidationResult:
    """The result of each check, and ledger summary metrics as ``metric, item, total`` rows."""

    checks: DataFrame
    summary: DataFrame


def validate(
    stored_df: DataFrame,
    control_totals: DataFrame | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> ValidationResult:
    """Validate a ledger that was read with its stored schema.

    The coverage check is skipped without ``control_totals``, which supplies the expected entity
    counts.
    """
    spark = stored_df.sparkSession
    ledger = _conformed(stored_df)
    control_df = (
        literal_table(spark, [], CONTROL_SLIPS_SCHEMA)
        if control_totals is None
        else control_totals
    )
    yearly_coverage, condition_counts = run_concurrently(
        spark,
        [
            lambda: materialise(check_coverage(ledger, control_df, scope)),
            lambda: materialise(_count_rows_by_condition(ledger)),
        ],
    )
    null_counts = _count_flagged_rows_by_column(
        condition_counts, "null_columns", LEDGER_SCHEMA.names
    )
    encoding_error_counts = _count_flagged_rows_by_column(
        condition_counts, "broken_columns", TEXT_COLUMNS
    )
    coverage_message = format_string(
        "%s: %s of %s", "fiscal_year", "found_entities", "expected_entities"
    )
    findings = union_by_name(
        literal_table(spark, _check_schema(stored_df.schema), FINDINGS_SCHEMA),
        yearly_coverage.filter(col("year_status") != "present").select(
            *_finding_columns(
                "years", format_string("%s %s", "fiscal_year", "year_status")
            )
        ),
        yearly_coverage.filter(~col("coverage_passed")).select(
            *_finding_columns("coverage", coverage_message)
        ),
        null_counts.filter(col("column").isin(*REQUIRED_COLUMNS)).select(
            *_finding_columns("required", col("column"), "rows")
        ),
        _check_levels(condition_counts),
        find_rule_violations(
            condition_counts, {name: col(name) for name in _LABEL_CHECKS}, col("rows")
        ),
        encoding_error_counts.select(*_finding_columns("encoding", col("column"))),
    )
    checks = summarise_findings(findings, CHECKS)
    if control_totals is None:
        checks = checks.filter(col("check_name") != "coverage")

    years_with_entities = yearly_coverage.filter(col("found_entities") > 0)
    summary = union_by_name(
        to_metric_rows(condition_counts, "rows", F.sum("rows")),
        to_metric_rows(condition_counts, "columns", lit(len(stored_df.columns))),
        to_metric_rows(condition_counts, "years", count_distinct("fiscal_year")),
        to_metric_rows(
            years_with_entities,
            "entities_per_year",
            F.sum("found_entities"),
            "fiscal_year",
        ),
        to_metric_rows(null_counts, "nulls_per_column", F.sum("rows"), "column"),
    )
    return ValidationResult(checks, summary)


def _finding_columns(
    check_name: str, example: Column, count_col: str | None = None
) -> list[Column]:
    violation_count = col(count_col) if count_col else lit(1).cast("long")
    values = (lit(check_name), example, violation_count)
    return [
        value.alias(name)
        for name, value in zip(FINDINGS_SCHEMA.names, values, strict=True)
    ]


def _check_schema(schema: StructType) -> Iterator[tuple[str, str, int]]:
    for position, (actual, expected) in enumerate(
        zip_longest(schema.names, LEDGER_SCHEMA.names), start=1
    ):
        if actual != expected:
            yield "columns", f"{position:02}: {actual or 'nothing'} for {expected or 'nothing'}", 1
    for field in schema:
        expected = (
            LEDGER_SCHEMA[field.name].dataType
            if field.name in LEDGER_SCHEMA.names
            else TEXT
        )
        if not isinstance(field.dataType, _ACCEPTED_TYPES[expected]):
            yield "types", f"{field.name} is {field.dataType.simpleString()}", 1


def _conformed(stored_df: DataFrame) -> DataFrame:
    """Conform the input to the ledger schema so content checks can run despite schema errors.

    Missing columns and values that cannot be cast become null.
    """

    def get_castable_column(name: str) -> Column:
        if name not in stored_df.columns:
            return lit(None)
        is_numeric = isinstance(stored_df.schema[name].dataType, NumericType)
        return col(name) if is_numeric else col(name).cast("string")

    return stored_df.select(
        *[
            get_castable_column(field.name).try_cast(field.dataType).alias(field.name)
            for field in LEDGER_SCHEMA
        ]
    )


def _bit_mask(flags: Sequence[Column]) -> Column:
    return sum(
        (when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags)), lit(0)
    )


def _count_rows_by_condition(ledger: DataFrame) -> DataFrame:
    """Count rows by condition, retaining only labels that fail a label check, as examples."""
    checks = row_checks()
    flagged_df = ledger.withColumns({name: checks[name] for name in _LABEL_CHECKS})
    return flagged_df.groupBy(
        "fiscal_year",
        "account_level",
        *_LABEL_CHECKS,
        when(any_of(map(col, _LABEL_CHECKS)), col("account")).alias("account"),
        _bit_mask([col(name).isNull() for name in LEDGER_SCHEMA.names]).alias(
            "null_columns"
        ),
        _bit_mask([is_broken(name) for name in TEXT_COLUMNS]).alias("broken_columns"),
    ).agg(count("*").alias("rows"))


def _count_flagged_rows_by_column(
    condition_counts: DataFrame, mask_col: str, col_names: Sequence[str]
) -> DataFrame:
    """Count the rows flagged for each column in a bitmask, omitting columns with none."""
    return (
        condition_counts.select(
            mask_col, "rows", posexplode(lit(list(col_names))).alias("bit", "column")
        )
        .filter(bit_get(mask_col, "bit") == 1)
        .groupBy("column")
        .agg(F.sum("rows").alias("rows"))
    )


def _check_levels(condition_counts: DataFrame) -> DataFrame:
    """Return findings for unexpected and missing account levels."""
    level = col("account_level")
    known_levels = literal_table(
        condition_counts.sparkSession, zip(KNOWN_LEVELS), columns(account_level=TEXT)
    )
    problem = when(~level.isin(*KNOWN_LEVELS), "unexpected").when(
        count("rows") == 0, "missing"
    )
    return (
        union_by_name(known_levels, condition_counts.select(level, "rows"))
        .groupBy(level)
        .agg(problem.alias("problem"))
        .filter(col("problem").isNotNull())
        .select(*_finding_columns("levels", concat_ws(" ", level, "problem")))
    )
