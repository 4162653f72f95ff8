"""Test that each validation check accepts a valid ledger and detects the corruption it targets."""

import pytest
from pyspark.sql.functions import array, col, lit, when

from outlay.errors import RejectedData
from outlay.operators.classification import classify_accounts
from outlay.operators.quality import (
    check_classification,
    check_hierarchy,
    require_passed,
)
from outlay.operators.validation import validate
from outlay.plans.validate import quarantine_rows, validate_ledger
from outlay.schema import CONTROL_SLIPS_SCHEMA, LEDGER_SCHEMA, MAIN_TOTAL, PAID_STAGE
from outlay.scope import Scope
from outlay.sources.ledgers import read_ledger, write_csv, write_ledger
from tests.support import (
    HEALTH,
    assert_same_rows,
    make_dataframe,
    make_ledger_row,
    collect_records,
    values,
)

SCOPE = Scope(complete_years=(2024,), partial_year=2025)
LABELS = [MAIN_TOTAL, HEALTH, "10.301 - Atenção", "FU10 - Demais"]


@pytest.fixture(scope="module")
def sound(spark, function_names):
    rows = [
        make_ledger_row(entity, label, PAID_STAGE, 1, fiscal_year=year)
        for year, entity in [(2024, "A"), (2024, "B"), (2025, "A")]
        for label in LABELS
    ]
    return make_dataframe(
        spark,
        collect_records(classify_accounts(make_dataframe(spark, rows), function_names)),
        LEDGER_SCHEMA,
    )


@pytest.fixture(scope="module")
def slips(spark):
    rows = [
        {"fiscal_year": year, "announced_entities": 1} for year in (2024, 2024, 2025)
    ]
    return make_dataframe(spark, rows, CONTROL_SLIPS_SCHEMA)


def collect_failed_checks(checks_df) -> dict[str, tuple]:
    failed = values(
        checks_df.filter("not passed"), "check_name", "violations", "examples"
    )
    return {name: (count, examples) for name, count, examples in failed}


def make_corruptor(level: str, column: str, value):
    def corrupt(df):
        corrupted_col = when(col("account_level") == level, lit(value)).otherwise(
            col(column)
        )
        return df.withColumn(column, corrupted_col)

    return corrupt


# All corruptions, including the encoding error, are synthetic.
CORRUPTION_CASES = {
    "columns": (
        lambda df: df.select(*LEDGER_SCHEMA.names[:14], "amount", "account_id"),
        (2, "15: amount for account_id, 16: account_id for amount"),
    ),
    "types": (
        lambda df: df.withColumn("population", col("population").cast("string")),
        (1, "population is string"),
    ),
    "coverage": (lambda df: df.filter("entity_id = 'A'"), (1, "2024: 1 of 2")),
    "required": (make_corruptor("total", "amount", None), (3, "amount")),
    "levels": (
        lambda df: df.filter("account_level != 'residual'"),
        (1, "residual missing"),
    ),
    "totals": (make_corruptor("total", "account", "Soma"), (3, "Soma")),
    "hierarchy": (make_corruptor("function", "function_name", None), (3, HEALTH)),
    "encoding": (make_corruptor("total", "state", "\ufffd"), (1, "state")),
}


@pytest.mark.parametrize("check", CORRUPTION_CASES)
def test_corruption_fails_only_the_matching_check(sound, slips, check):
    corrupt, expected = CORRUPTION_CASES[check]
    assert collect_failed_checks(validate(corrupt(sound), slips, SCOPE).checks) == {
        check: expected
    }


def test_replaced_year_reports_missing_and_unexpected_years(sound):
    wrong_year_df = sound.replace(2025, 2026, "fiscal_year")
    assert collect_failed_checks(validate(wrong_year_df, None, SCOPE).checks) == {
        "years": (2, "2025 missing, 2026 unexpected")
    }


def test_missing_column_does_not_skip_later_checks(sound, slips):
    assert collect_failed_checks(
        validate(sound.drop("amount"), slips, SCOPE).checks
    ) == {
        "columns": (1, "16: nothing for amount"),
        "required": (12, "amount"),
    }


def test_incompatible_column_type_does_not_abort_validation(sound, slips):
    wrong_type_df = sound.withColumn("population", array("population"))
    assert collect_failed_checks(validate(wrong_type_df, slips, SCOPE).checks) == {
        "types": (1, "population is array<bigint>"),
        "required": (12, "population"),
    }


@pytest.mark.parametrize(
    ("rule", "level", "column", "value"),
    [
        ("total_label_other_level", "function", "account", MAIN_TOTAL),
        ("total_level_other_label", "total", "account", None),
        ("account_code_missing", "residual", "account_code", None),
        ("function_code_missing", "subfunction", "function_code", None),
        ("function_name_missing", "residual", "function_name", None),
        ("subfunction_code_missing", "subfunction", "subfunction_code", None),
        ("subfunction_name_missing", "subfunction", "subfunction_name", None),
        ("subfunction_code_stray", "total", "subfunction_code", ""),
        ("subfunction_name_stray", "function", "subfunction_name", "x"),
    ],
)
def test_hierarchy_violation_fails_only_the_matching_rule(
    sound, rule, level, column, value
):
    assert list(
        collect_failed_checks(
            check_hierarchy(make_corruptor(level, column, value)(sound))
        )
    ) == [rule]


@pytest.mark.parametrize("name", ["ledger.parquet", "ledger.csv"])
def test_valid_stored_ledger_passes_strict_validation_and_is_summarised(
    spark, sound, slips, tmp_path, name
):
    ledger_path = str(tmp_path / name)
    output_path = str(tmp_path / "out")
    write_ledger(sound, ledger_path)
    result = validate_ledger(spark, ledger_path, output_path, slips, SCOPE, strict=True)
    assert result.checks.count() == 9
    assert {
        ("rows", "all", 12),
        ("columns", "all", 16),
        ("years", "all", 2),
        ("entities_per_year", "2024", 2),
        ("entities_per_year", "2025", 1),
        ("nulls_per_column", "subfunction_code", 9),
    } <= set(values(result.summary))


def test_non_numeric_csv_amount_fails_type_check_in_strict_mode(spark, sound, tmp_path):
    ledger_path = str(tmp_path / "ledger.csv")
    write_csv(sound.withColumn("amount", lit("1,50")), ledger_path)
    with pytest.raises(RejectedData, match="check 'types' failed .* amount is string"):
        validate_ledger(
            spark, ledger_path, str(tmp_path / "out"), scope=SCOPE, strict=True
        )


def test_classification_check_reports_unclassified_labels_first(spark, function_names):
    def validate_labels(*labels):
        rows = [make_ledger_row("A", label, PAID_STAGE, 1) for label in labels]
        require_passed(
            check_classification(make_dataframe(spark, rows), function_names)
        )

    validate_labels("21 - Outra", *LABELS)
    with pytest.raises(RejectedData, match="unknown_function.*21.001 - Outra"):
        validate_labels("21.001 - Outra")
    with pytest.raises(RejectedData, match="unclassified.*10-X"):
        validate_labels("21.001 - Outra", "10-X")


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, sample_tables, tmp_path
):
    ledger_path = str(sample_tables / "sf0.01" / "stored_ledger.parquet")
    accepted_path = str(tmp_path / "accepted.parquet")
    quarantined_df = quarantine_rows(
        spark, ledger_path, accepted_path, str(tmp_path / "quarantine")
    )
    combined_df = read_ledger(spark, accepted_path).unionByName(
        quarantined_df.drop("failed_checks")
    )
    assert_same_rows(combined_df, read_ledger(spark, ledger_path))
