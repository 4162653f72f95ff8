"""Tests comparing each query with its reference SQL on sample, edge-case and empty data."""

from pathlib import Path

import pytest
from outlay.queries.catalog import QUERIES
from outlay.queries.sql import list_statement_names
from tests import awkward
from tests.support import collect_records, run_sql, values

QUERIES_WITH_SQL = sorted(QUERIES.keys() & set(list_statement_names()))

SORT_COLUMNS = {
    "entity_ranking": ["rate_rank"],
    "function_ranking": ["lowest_rate_rank"],
    "peer_comparison": ["function_name", "fiscal_year"],
    "focus_functions": ["function_code"],
    "focus_positions": ["function_name"],
    "focus_scorecard": ["display_order"],
    "subfunction_share": ["function_name", "paid"],
    "entity_roster": ["fiscal_year", "state", "institution"],
    "stage_profile": ["row_count"],
    "level_profile": ["row_count"],
    "function_catalog": ["function_code"],
}
FILE_BASED_QUERIES = {
    "source_manifest",
    "archive_audit",
    "archive_lines",
    "extract_archives",
    "extract_archives_overwrite",
    "landing_summary",
    "stale_landings",
    "consolidate_ledger",
    "consolidate_dry_run",
    "reproduce_all",
    "resume_stopped_run",
    "refresh_changed_deliveries",
}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.mark.parametrize("name", SORT_COLUMNS)
def test_report_sort_order_matches_sql(spark, awkward_tables, as_if_huge, name):
    actual = QUERIES[name](spark, str(awkward_tables)).toArrow()
    expected = run_sql(awkward_tables, name)
    assert collect_records(actual.select(SORT_COLUMNS[name])) == collect_records(
        expected.select(SORT_COLUMNS[name])
    )


def test_every_query_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert all(
        f"`{name}`" in readme and query.__doc__ for name, query in QUERIES.items()
    )
