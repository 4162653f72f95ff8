"""Test queries on small synthetic ledgers with hand-computed tie, null and boundary cases."""

import math
from datetime import date
from decimal import Decimal

import pytest

from outlay.queries.catalog import QUERIES
from outlay.schema import COMMITTED_STAGE, INTRA_TOTAL, MAIN_TOTAL, PAID_STAGE
from outlay.sources.dictionary import STANDARD_FUNCTIONS
from tests.awkward import SCHEMAS
from tests.support import (
    EDUCATION,
    HEALTH,
    assert_same_rows,
    cell,
    make_filing_rows,
    make_ledger_row,
    write_parquet,
)

FOCUS_ENTITY = "0000007"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, raw_ledger, **extra_tables):
        function_rows = [
            {"function_code": code, "function_name": name}
            for code, name in STANDARD_FUNCTIONS.items()
        ]
        for table, rows in {
            "raw_ledger": raw_ledger,
            "function_names": function_rows,
            **extra_tables,
        }.items():
            write_parquet(tmp_path / f"{table}.parquet", rows, SCHEMAS[table])
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def make_paid_rows(entity, account, *amounts, **overrides):
    return [
        make_ledger_row(entity, account, PAID_STAGE, amount, **overrides)
        for amount in amounts
    ]


def make_yearly_health_rows(entity, *paid_amounts):
    """Build yearly health rows from 2020, each with 100 committed; a None amount skips a year."""
    yearly_amounts = [
        (year, amount)
        for year, amount in enumerate(paid_amounts, 2020)
        if amount is not None
    ]
    return [
        row
        for year, amount in yearly_amounts
        for row in cell(entity, 100, amount, fiscal_year=year)
    ]


def test_missing_declarations(run):
    rows = make_yearly_health_rows("A", None, 1, 1, None, 1) + make_paid_rows(
        None, HEALTH, 1, fiscal_year=2020
    )
    rows += [make_ledger_row("A", None, None, None, fiscal_year=2019)]
    expected = [
        ("A", 2020, 2019, 2021),
        ("A", 2023, 2022, 2024),
        ("A", 2025, 2024, None),
    ]
    assert_same_rows(run("missing_declarations", rows), expected)


def test_reconcile_children(run):
    rows = (
        make_paid_rows("A", HEALTH, 2, 2)
        + make_paid_rows("A", "10.301 - X", 3, None)
        + make_paid_rows("A", "FU10 - X", 1)
    )
    rows += make_paid_rows("B", HEALTH, "1.01") + make_paid_rows("B", "10.301 - X", 1)
    rows += (
        make_paid_rows("C", HEALTH, None)
        + make_paid_rows("D", "FU10 - X", 5)
        + make_paid_rows(None, HEALTH, 1)
    )
    result_df = run("reconcile_children", rows).drop(
        "fiscal_year", "stage", "function_code"
    )
    cent = Decimal("0.01")
    expected = [("B", 1 + cent, 1, cent, "mismatch"), ("C", 0, None, 0, "no_children")]
    assert_same_rows(result_df, [*expected, ("D", None, 5, -5, "no_parent")])


def test_reconcile_totals(run):
    expected = [
        ("A", None, 1, 1, "no_total"),
        ("B", 5, None, None, "no_functions"),
        ("C", 5, 0, 5, "equals_main"),
        ("D", 5, 1, 6, "equals_both"),
        ("E", 5, None, Decimal("5.01"), "mismatch"),
    ]
    rows = [
        make_ledger_row(entity, account, PAID_STAGE, amount)
        for entity, *amounts, _ in expected
        for account, amount in zip(
            (MAIN_TOTAL, INTRA_TOTAL, HEALTH), amounts, strict=True
        )
        if amount is not None
    ]
    result_df = run("reconcile_totals", rows + make_paid_rows("F", "10.301 - X", 1))
    assert_same_rows(result_df.drop("fiscal_year", "stage"), expected)


def test_repeated_lines(run):
    rows = make_paid_rows("A", "?", 2, 2, 3, None, None) + make_paid_rows(
        "A", "?", 2, state=None
    )
    rows += (
        make_paid_rows("B", HEALTH, 1, 2)
        + make_paid_rows("C", HEALTH, 1)
        + make_paid_rows(None, HEALTH, 1, 1)
    )
    result_df = run("repeated_lines", rows).drop("fiscal_year", "stage", "account")
    assert_same_rows(result_df, [("A", 6, 4, 9, 2), ("B", 2, 2, 3, 0)])


def test_declaration_conflicts(run):
    rows = make_paid_rows(
        "A", HEALTH, 1, 1, 1, state=None, population=20, institution=None
    )
    rows += [
        make_ledger_row("A", "?", None, 1, state=state, institution=None)
        for state in ("aa", "BB")
    ]
    rows += make_paid_rows("B", HEALTH, 1) + make_paid_rows("B", HEALTH, 1, state=None)
    assert_same_rows(
        run("declaration_conflicts", rows), [(2024, "A", 0, 2, 2, None, "BB", 20)]
    )


def test_per_capita_outliers(run):
    # In log2, the median is 7 and the median absolute deviation is 2: 18 is an outlier, 17 is not.
    exponents = [5, 6, 7, 7, 9, 17, 18]
    rows = [
        row
        for i, exponent in enumerate(exponents)
        for row in make_paid_rows(str(i), HEALTH, 10 * 2**exponent)
    ]
    rows += make_paid_rows("zero", HEALTH, 0) + make_paid_rows(
        "empty", HEALTH, 5, population=0
    )
    rows += (
        make_paid_rows("0", EDUCATION, 1)
        + make_paid_rows("1", EDUCATION, 1)
        + make_paid_rows("2", EDUCATION, 9_000)
    )
    expected = [(2024, "6", "10", 2.0**18, 2.0**7, 0.6745 * 11 / 2)]
    assert_same_rows(run("per_capita_outliers", rows), expected)


def test_ranking_baseline(run):
    rows = cell(FOCUS_ENTITY, 100, 20) + cell("A", 100, 50) + cell("B", 0, 9)
    result_df = run("ranking_baseline", rows).drop("entity_name", "state")
    expected = [
        (FOCUS_ENTITY, 20, 35, 20, True),
        ("A", 50, 35, 20, False),
        ("B", None, 35, 20, False),
    ]
    assert_same_rows(result_df, expected)


def test_rate_extremes(run):
    rows = [row for entity in "BCDEFGHIJK" for row in cell(entity, 10, 5)]
    rows += cell("A", 0, 1, EDUCATION) + cell("Z", 10, 9)
    ids_by_ranking = {
        "highest_entities": "ZBCDEFGHIJ",
        "lowest_entities": "BCDEFGHIJK",
        "lowest_functions": ["10", "12"],
    }
    expected = [
        (name, *entry)
        for name, ids in ids_by_ranking.items()
        for entry in enumerate(ids, 1)
    ]
    assert_same_rows(
        run("rate_extremes", rows).drop("subject_name", "execution_rate"), expected
    )


def test_focus_scorecard_and_positions(run, at_any_size):
    rows = (
        cell(FOCUS_ENTITY, 100, 50)
        + cell(FOCUS_ENTITY, None, 30, EDUCATION)
        + cell(FOCUS_ENTITY, 1, 1, "01 - X")
    )
    rows += cell(FOCUS_ENTITY, 10, 10, population=0) + cell(
        FOCUS_ENTITY, 10, 1, state="BB"
    )
    rows += cell("A", 200, 100) + cell("B", 100, 80) + cell("C", 0, 0)
    rank_columns = ["rate_rank", "per_capita_rank", "cohort_size"]
    scorecard_columns = [
        "display_order",
        "peer_median_pct",
        "rate_gap_points",
        "per_capita_gap",
        *rank_columns,
    ]
    expected = [
        (1, 65, -15, -3, 3, 3, 4),
        (1, 65, 35, None, 1, None, 4),
        (1, 65, -55, -7.9, 5, 4, 4),
        (2, None, None, None, None, 1, 1),
    ]
    assert_same_rows(run("focus_scorecard", rows).select(scorecard_columns), expected)
    assert_same_rows(
        run("focus_positions", rows).select(rank_columns), [row[4:] for row in expected]
    )


def test_size_band_benchmark(run):
    rows = (
        cell("A", 100, 50, population=5_000)
        + cell("B", 10, 5, population=0)
        + cell("C", 0, 1)
    )
    rows += cell("D", 10, 0, population=5_001) + cell("D", 10, 0, EDUCATION)
    expected = [
        ("A", 5_000, 1, 0.5, 0.01, 3, 0.5, 0.055, 1),
        ("B", 0, 1, 0.5, None, 3, 0.5, 0.055, 1),
        ("C", 10, 1, None, 0.1, 3, 0.5, 0.055, None),
        ("D", 5_001, 2, 0, 0, 1, 0, 0, 1),
    ]
    assert_same_rows(run("size_band_benchmark", rows), expected)


def test_subfunction_ranking(run):
    rows = cell("A", 10, 2, "10.301 - X") + cell("B", 10, 8, "10.301 - x", state=None)
    rows += cell("A", 2, 1, "FU10 - X") + cell("A", 5, 4, "10.302 - X")
    rows += cell("A", 0, 1, "10.303 - X")
    expected = [
        ("10", "10.301", 2, 20, 10, 10, 0.5, 1),
        ("10", "FU10", 1, 2, 1, 1, 0.5, 1),
        ("10", "10.302", 1, 5, 4, 1, 0.8, 3),
        ("10", "10.303", 1, 0, 1, -1, None, None),
    ]
    assert_same_rows(run("subfunction_ranking", rows + cell("A", 9, 9)), expected)


def test_function_trend(run):
    rows = (
        cell("A", 10, 10)
        + cell("A", 30, 0, population=30)
        + cell("B", 1, 1, fiscal_year=2025)
    )
    rows += cell("B", 0, 5, EDUCATION, population=0) + cell("B", 1, 1, "10 - saúde")
    expected = [(2024, "Saúde", 1, 40, 40, 10, 0.25, 25, 0.25)]
    expected += [(2024, "Educação", 1, 0, 0, 5, None, None, None)]
    assert_same_rows(run("function_trend", rows), expected)


def test_year_over_year(run):
    result_df = run(
        "year_over_year", make_yearly_health_rows("A", 0, 40, 50, None, 130, 1)
    )
    columns = ["previous_paid", "previous_rate", "paid_growth_pct", "cumulative_unpaid"]
    expected = [
        (2020, None, None, None, 100),
        (2021, 0, 0, None, 160),
        (2022, 40, 0.4, 25, 210),
    ]
    expected += [(2024, None, None, None, 180)]
    assert_same_rows(result_df.select("fiscal_year", *columns), expected)


def test_entity_rank_history(run):
    rows = (
        make_yearly_health_rows("A", 50, 10)
        + make_yearly_health_rows("B", 50, None, 1)
        + make_yearly_health_rows("C", 10, 90)
    )
    rows += cell("C", 0, 1, fiscal_year=2022)
    result_df = run("entity_rank_history", rows).drop(
        "committed", "paid", "execution_rate"
    )
    expected = [
        (2020, "A", 1, None, None),
        (2020, "B", 1, None, None),
        (2020, "C", 3, None, None),
    ]
    expected += [(2021, "A", 2, 1, -1), (2021, "C", 1, 3, 2)]
    assert_same_rows(
        result_df, [*expected, (2022, "B", 1, None, None), (2022, "C", None, 1, None)]
    )


def test_persistent_low_execution(run):
    rows = make_yearly_health_rows(
        "run", 50, 10, 20, 30, 50, 1
    ) + make_yearly_health_rows("gap", 10, 10, None, 10, 10)
    rows += [
        row for entity in "ABC" for row in make_yearly_health_rows(entity, *[50] * 6)
    ]
    assert_same_rows(
        run("persistent_low_execution", rows), [("run", "10", 2021, 2023, 3, 240)]
    )


def test_partial_year_comparison(run):
    rows = (
        cell("A", 10, 5)
        + cell("A", 10, 8, "10 - saúde", fiscal_year=2025)
        + cell("B", 99, 1)
    )
    rows += cell("B", 9, 9, EDUCATION, fiscal_year=2025)
    expected = [("10", 2, 1, 1, 5, 8, 0.5, 0.8), ("12", 0, 1, 0, 0, 0, None, None)]
    assert_same_rows(run("partial_year_comparison", rows), expected)


def test_state_rollup(run):
    rows = cell("A", 10, 5) + cell("A", 0, 3, EDUCATION, population=20)
    rows += cell("B", 10, 2, state="NA", population=0)
    expected = [
        ("AA", "10", 1, 10, 10, 5, 0.5, 0.5),
        ("AA", "12", 1, 20, 0, 3, None, 0.15),
        ("NA", "10", 1, 0, 10, 2, 0.2, None),
        ("AA", None, 1, 20, 10, 8, 0.8, 0.4),
        ("NA", None, 1, 0, 10, 2, 0.2, None),
        (None, "10", 2, 10, 20, 7, 0.35, 0.7),
        (None, "12", 1, 20, 0, 3, None, 0.15),
        (None, None, 2, 20, 20, 10, 0.5, 0.5),
    ]
    assert_same_rows(run("state_rollup", rows).drop("fiscal_year"), expected)


def test_rate_gap_decomposition(run):
    # Execution rates are 60% for health, 30% for education and 50% overall.
    rows = cell("A", 100, 80) + cell("A", 0, 99, EDUCATION)
    rows += cell("B", 100, 40) + cell("B", 100, 30, EDUCATION) + cell("C", 0, 1)
    expected = [("A", 0.8, 0.6, 0.5, 10, 20), ("B", 0.35, 0.45, 0.5, -5, -10)]
    assert_same_rows(run("rate_gap_decomposition", rows), expected)


def test_ranking_as_of(run):
    # Day 90 is April 1 at 00:00. The cutoff is exclusive, so the April 1 ranking omits that filing.
    filing_rows = make_filing_rows(
        1, 90, cell("A", 10, 9), received=999
    ) + make_filing_rows(2, 89.9, cell("C", 0, 1))
    result_df = run(
        "ranking_as_of", cell("A", 10, 5) + cell("B", 2, 1), filing_lines=filing_rows
    )
    april, july = date(2025, 4, 1), date(2025, 7, 1)
    expected = [(april, "A", None, 1), (april, "B", None, 1), (april, "C", 2, None)]
    expected += [(july, "A", 1, 1), (july, "B", None, 2), (july, "C", 2, None)]
    before_october_df = result_df.filter("as_of < '2025-10-01'").drop(
        "committed", "paid", "execution_rate"
    )
    assert_same_rows(before_october_df, expected)


def test_size_elasticity(run):
    rows = make_paid_rows("none", HEALTH, 0) + make_paid_rows(
        "nobody", HEALTH, 1, population=0
    )
    for n in range(1, 11):
        rows += make_paid_rows(
            str(n), HEALTH, 3 * n * n, population=n
        ) + make_paid_rows(str(n), "01 - X", n)
        rows += make_paid_rows(str(n), EDUCATION, 7, population=n)
        rows += make_paid_rows(str(n), "02 - X", n - 1, population=n)
    expected = [
        (2024, "10", 10, 2, math.log(3), 1),
        (2024, "12", 10, 0, math.log(7), None),
    ]
    assert_same_rows(run("size_elasticity", rows), expected)


def test_stage_funnel(run):
    rows = cell("A", 10, 4) + [
        make_ledger_row(None, HEALTH, "other", 8),
        make_ledger_row("A", HEALTH, None, 1),
    ]
    rows += cell("A", None, 3, EDUCATION) + cell("A", 9, 9, "10.301 - X")
    expected = [
        ("10", COMMITTED_STAGE, 10, 1),
        ("10", "other", 8, 0.8),
        ("10", PAID_STAGE, 4, 0.4),
    ]
    result_df = run("stage_funnel", rows).drop("fiscal_year")
    assert_same_rows(result_df, [*expected, ("12", PAID_STAGE, 3, None)])


def test_classification_drift(run):
    valid_fields = {
        "account_level": "function",
        "account_code": "10",
        "account_name": "Saúde",
    }
    stored_rows = make_paid_rows(
        "A", HEALTH, 1, function_code="10", function_name="any", **valid_fields
    )
    stored_rows += make_paid_rows(
        "A", HEALTH, 1, 2, function_code="12", **valid_fields
    ) + make_paid_rows("A", HEALTH, 1, **valid_fields)
    expected = [
        (HEALTH, "function_code", "12", "10", 2),
        (HEALTH, "function_code", None, "10", 1),
    ]
    assert_same_rows(
        run("classification_drift", [], stored_ledger=stored_rows), expected
    )


def test_misspelt_functions(run):
    error_type_by_label = {
        "21 - Saúde": "unknown_code",
        "10 - Sa\ufffdde": "broken_characters",
        "10 -  Saúde": "spacing",
        "10 - SAÚDE ": "case",
        "10 - saude": "accents",
        "10 - Hospitais": "wording",
    }
    rows = [
        row
        for label in [HEALTH, *error_type_by_label]
        for row in cell("A", 2, 1, label)
    ]
    expected = [
        (label[5:], error_type, 1, 2, 1)
        for label, error_type in error_type_by_label.items()
    ]
    assert_same_rows(
        run("misspelt_functions", rows).drop("function_code", "listed_name"), expected
    )
