"""Test the analysis rules on small ledgers with hand-computed expected results."""

from decimal import Decimal

import pytest

from outlay.operators import peers, profiling, rankings
from outlay.operators.classification import classify_accounts, filter_ledger
from outlay.operators.execution import (
    select_execution_lines,
    function_execution,
    find_over_execution,
)
from outlay.operators.subfunctions import subfunction_share
from outlay.schema import HIERARCHY_SCHEMA, INTRA_TOTAL, MAIN_TOTAL, PAID_STAGE
from outlay.scope import Scope
from tests.support import (
    EDUCATION,
    HEALTH,
    assert_same_rows,
    cell,
    make_dataframe,
    make_ledger_row,
    values,
)

FOCUS_B_SCOPE = Scope(focus_entity="B")


@pytest.fixture(scope="module")
def cohort(spark):
    """Six entities in one function: E has no paid row and F no committed row."""
    amounts = {"A": (100, 110), "B": (100, 90), "C": (200, 180), "D": (100, 50)}
    amounts |= {"E": (100, None), "F": (None, 20)}
    rows = [
        row
        for entity, stage_amounts in amounts.items()
        for row in cell(entity, *stage_amounts)
    ]
    return function_execution(make_dataframe(spark, rows))


def test_classifies_labels_without_normalising_them(spark, function_names):
    expected = {
        INTRA_TOTAL: ("total", None, INTRA_TOTAL, None, None, None, None),
        HEALTH: ("function", "10", "Saúde", "10", "Saúde", None, None),
        "10 - saúde ": ("function", "10", "saúde ", "10", "saúde ", None, None),
        "01.031 - A - B": (
            "subfunction",
            "01.031",
            "A - B",
            "01",
            "Legislativa",
            "031",
            "A - B",
        ),
        "FU12 - Demais": ("residual", "FU12", "Demais", "12", "Educação", None, None),
        "21.001 - Outra": (
            "subfunction",
            "21.001",
            "Outra",
            "21",
            None,
            "001",
            "Outra",
        ),
    }
    for label in (
        None,
        "",
        "1 - X",
        "10-X",
        "10 - ",
        "10.30 - X",
        "fu10 - X",
        "10 - X\n",
        "١٠ - X",
    ):
        expected[label] = ("unclassified", None, label, None, None, None, None)
    ledger_df = make_dataframe(
        spark, [make_ledger_row("A", label, PAID_STAGE, 1) for label in expected]
    )
    actual_rows = values(
        classify_accounts(ledger_df, function_names), "account", *HIERARCHY_SCHEMA.names
    )
    assert {row[0]: row[1:] for row in actual_rows} == expected


def test_filter_ledger_applies_only_specified_filters(spark, function_names):
    rows = (
        cell("A", 1, 2)
        + cell("A", 3, 4, "10.301 - X")
        + cell("A", 5, 6, EDUCATION, fiscal_year=2020)
    )

    def collect_amounts(**filters):
        filtered_df = filter_ledger(
            make_dataframe(spark, rows), function_names, **filters
        )
        return sorted(amount for (amount,) in values(filtered_df, "amount"))

    assert collect_amounts() == [1, 2, 3, 4, 5, 6]
    assert collect_amounts(levels=["function"], stages=[PAID_STAGE]) == [2, 6]
    assert collect_amounts(years=[2024], function_codes=["10", "12"]) == [1, 2, 3, 4]
    assert collect_amounts(subfunction_codes=["301"]) == [3, 4]
    assert (
        collect_amounts(subfunction_codes=["30"])
        == collect_amounts(subfunction_codes=[])
        == []
    )


def test_execution_table_aggregates_only_declared_function_lines(spark):
    rows = (
        cell("A", 1_000, 750) * 2
        + cell("A", 9, 9, "10.301 - Atenção")
        + cell("A", 9, 9, MAIN_TOTAL)
        + cell("A", 9, 9, state=None)
        + [
            make_ledger_row("A", HEALTH, "despesas pagas", 9),
            make_ledger_row("A", HEALTH, PAID_STAGE, None),
        ]
    )
    result_df = function_execution(make_dataframe(spark, rows))
    columns = (
        "entity_name",
        "committed",
        "paid",
        "execution_rate",
        "unpaid",
        "paid_per_capita",
    )
    assert values(result_df, *columns) == [("A - AA", 2_000, 1_500, 0.75, 500, 150.0)]


def test_ties_share_cohort_rank_and_null_rate_is_unranked(cohort, at_any_size):
    result_df = rankings.rank_within_cohorts(cohort).orderBy("entity_id")
    assert values(result_df, "rate_rank", "per_capita_rank", "cohort_size") == [
        (1, 2, 6),
        (2, 3, 6),
        (2, 1, 6),
        (4, 4, 6),
        (5, 6, 6),
        (None, 5, 6),
    ]


def test_overall_ranking_has_no_ties(cohort):
    assert values(rankings.entity_ranking(cohort), "rate_rank", "entity_id") == list(
        enumerate("ABCDEF", start=1)
    )


def test_peer_statistics_exclude_focus_entity_and_ignore_null_rates(
    cohort, at_any_size
):
    statistics_df = peers.compute_peer_statistics(cohort, FOCUS_B_SCOPE)
    assert_same_rows(statistics_df, [(2024, "Saúde", 5, 0.7, 0.625, 5.0, 7.2)])
    gaps_df = peers.peer_comparison(cohort, FOCUS_B_SCOPE).select(
        "rate_gap_points", "per_capita_gap"
    )
    assert_same_rows(gaps_df, [(20.0, 4.0)])


def test_payment_without_commitment_is_over_execution(cohort):
    result_df = find_over_execution(cohort).orderBy("entity_id")
    assert values(result_df, "entity_id", "excess", "execution_rate") == [
        ("A", 10, 1.1),
        ("F", 20, None),
    ]


def test_group_rates_are_ratios_of_sums_over_reporting_entities(spark):
    rows = (
        cell("A", 900, 900)
        + cell("B", 100, 0, population=40)
        + cell("A", 10, 5, EDUCATION)
    )
    result_df = rankings.function_ranking(
        function_execution(make_dataframe(spark, rows))
    )
    assert values(result_df, "function_code", "population_base", "execution_rate") == [
        ("12", 10, 0.5),
        ("10", 50, 0.9),
    ]


def test_ranking_uses_unrounded_rates(spark):
    rows = cell("A", 10**12, Decimal(10**12) - Decimal("0.01")) + cell(
        "B", 10**12, 10**12
    )
    ranking_df = rankings.entity_ranking(
        select_execution_lines(make_dataframe(spark, rows))
    )
    assert values(ranking_df, "entity_id") == [("B",), ("A",)]


def test_subfunction_share_uses_declared_parent_amount_and_requires_matching_name(
    spark, function_names
):
    paid_by_account = {
        HEALTH: 1_000,
        "10.301 - A": 800,
        "FU10 - B": 300,
        "12 - Educacao": 50,
        "12.361 - C": 50,
    }
    ledger_df = make_dataframe(
        spark,
        [
            make_ledger_row("B", label, PAID_STAGE, amount)
            for label, amount in paid_by_account.items()
        ],
    )
    result_df = subfunction_share(ledger_df, function_names, FOCUS_B_SCOPE)
    assert values(result_df, "account_code", "function_paid", "share_pct") == [
        ("12.361", None, None),
        ("10.301", 1_000, 80.0),
        ("FU10", 1_000, 30.0),
    ]


def test_partial_year_flag_uses_max_entity_count_or_given_roster_size(spark):
    ledger_df = make_dataframe(
        spark, cell("A", 1, 1) + cell("B", 1, 1) + cell("A", 1, 1, fiscal_year=2025)
    )

    def collect_partial_flags(**options):
        return dict(
            values(
                profiling.compute_year_coverage(ledger_df, **options),
                "fiscal_year",
                "is_partial_year",
            )
        )

    assert collect_partial_flags() == {2024: False, 2025: True}
    assert collect_partial_flags(full_roster=26) == {2024: True, 2025: True}
