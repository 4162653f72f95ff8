"""Classify declared lines into the account hierarchy and filter them by classification."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, when

from outlay.functions import labels
from outlay.functions.logic import any_of
from outlay.schema import (
    CHILD_LEVELS,
    CODED_LEVELS,
    FUNCTION,
    HIERARCHY_SCHEMA,
    SUBFUNCTION,
    UNCLASSIFIED,
)


def parse_labels(lines: DataFrame) -> DataFrame:
    """Add the hierarchy columns derived from the label alone: all except ``function_name``."""
    return _with_hierarchy(lines, labels.account_level(col("account")))


def parse_coded_lines(
    lines: DataFrame, levels: Iterable[str] = CODED_LEVELS
) -> DataFrame:
    """Filter to the given coded levels and add the label-derived columns, matching each label once."""
    account = col("account")
    coded_lines = lines.filter(
        any_of(labels.has_level(account, level) for level in levels)
    )
    return _with_hierarchy(coded_lines, labels.coded_level(account))


def _with_hierarchy(lines: DataFrame, account_level: Column) -> DataFrame:
    return lines.withColumn("account_level", account_level).withColumns(
        label_part_columns()
    )


def label_part_columns() -> dict[str, Column]:
    """Return the hierarchy columns extracted from ``account`` once ``account_level`` is known."""
    account = col("account")
    level = col("account_level")
    name = labels.account_name(account, level)
    return {
        "account_code": labels.account_code(account, level),
        "account_name": name,
        "function_code": labels.function_code(account, level),
        "subfunction_code": labels.subfunction_code(account, level),
        "subfunction_name": when(level == SUBFUNCTION, name),
    }


def build_function_lookup(function_names: DataFrame) -> DataFrame:
    """Build the ``function_code, listed_name`` lookup table with a broadcast hint.

    Its codes are unique and only two-digit ones can match a label, so it has at most 100 rows.
    """
    valid_functions = function_names.filter(col("function_code").rlike(r"\A[0-9]{2}\z"))
    return broadcast(
        valid_functions.selectExpr("function_code", "function_name AS listed_name")
    )


def add_function_names(parsed: DataFrame, function_names: DataFrame) -> DataFrame:
    """Add ``function_name``, from the label for functions and from the lookup for their children."""
    declared_name = when(col("account_level") == FUNCTION, col("account_name"))
    return (
        parsed.join(build_function_lookup(function_names), "function_code", "left")
        .withColumn("function_name", coalesce(declared_name, "listed_name"))
        .drop("listed_name")
    )


def classify_accounts(lines: DataFrame, function_names: DataFrame) -> DataFrame:
    """Insert the seven hierarchy columns after ``account``, keeping every row and column."""
    base_columns = [
        name for name in lines.columns if name not in HIERARCHY_SCHEMA.names
    ]
    insert_at = base_columns.index("account") + 1
    classified = add_function_names(parse_labels(lines), function_names)
    return classified.select(
        *base_columns[:insert_at], *HIERARCHY_SCHEMA.names, *base_columns[insert_at:]
    )


def classification_error_rules() -> dict[str, Column]:
    """Return the rules for rejecting a classified line from a ledger, in order of precedence."""
    level = col("account_level")
    return {
        "unclassified": level == UNCLASSIFIED,
        "unknown_function": level.isin(*CHILD_LEVELS) & col("function_name").isNull(),
    }


def filter_ledger(
    ledger: DataFrame,
    function_names: DataFrame,
    *,
    levels: Collection[str] | None = None,
    stages: Collection[str] | None = None,
    years: Collection[int] | None = None,
    function_codes: Collection[str] | None = None,
    subfunction_codes: Collection[str] | None = None,
) -> DataFrame:
    """Classify and return the ledger rows that match all the given filters.

    A code is part of its label, so a substring prefilter drops most other rows at the scan.
    """
    for codes in (function_codes, subfunction_codes):
        if codes:
            ledger = ledger.filter(
                any_of(col("account").contains(code) for code in codes)
            )
    ledger = classify_accounts(ledger, function_names)
    filters = {
        "fiscal_year": years,
        "stage": stages,
        "account_level": levels,
        "function_code": function_codes,
        "subfunction_code": subfunction_codes,
    }
    for name, values in filters.items():
        if values is not None:
            ledger = ledger.filter(col(name).isin(list(values)))
    return ledger
