"""Tests for physical plan properties that determine whether jobs scale to large inputs."""

import io
import re
from contextlib import redirect_stdout
from functools import partial
from itertools import pairwise

import pytest
from pyspark import TaskContext

from outlay.operators import breakdowns, peers
from outlay.operators.execution import select_execution_lines, function_execution
from outlay.operators.ordering import Cohorts
from outlay.operators.rankings import aggregate_by_entity
from outlay.queries import diagnosis, execution, ingest, quality
from outlay.runtime import materialise_with_count
from outlay.sources.ledgers import read_ledger, write_ledger
from outlay.sources.tables import Tables
from tests.support import assert_matches_sql

# The JVM does not JIT-compile methods above this bytecode size, so they run about ten times slower.
HUGE_METHOD_LIMIT = 8_000


def explain_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", explain_plan(df), re.MULTILINE))


def test_execution_table_uses_one_shuffle_and_a_filtered_scan(spark, awkward_tables):
    execution_df = execution.function_execution(spark, str(awkward_tables))
    assert count_shuffles(execution_df) == 1
    assert "In(stage" in explain_plan(
        execution_df
    ) and "account_id" not in explain_plan(execution_df)


def test_classification_does_not_shuffle(spark, awkward_tables, as_if_huge):
    assert count_shuffles(diagnosis.classify_accounts(spark, str(awkward_tables))) == 0


def test_single_entity_report_pushes_down_filters(spark, awkward_tables, plans_run_by):
    plans = plans_run_by(
        lambda: execution.subfunction_share(spark, str(awkward_tables))
    )
    (plan,) = [plan for plan in plans if re.search("ReadSchema: .*amount", plan)]
    assert "EqualTo(entity_id,0000007)" in plan and "EqualTo(fiscal_year,2024)" in plan


def test_single_year_report_prunes_partitions(spark, awkward_tables, tmp_path):
    path = str(tmp_path / "ledger.parquet")
    write_ledger(diagnosis.classify_accounts(spark, str(awkward_tables)), path)
    plan = explain_plan(
        aggregate_by_entity(function_execution(read_ledger(spark, path)))
    )
    assert re.search(r"PartitionFilters: .*fiscal_year#\d+ = 2024", plan)


@pytest.mark.parametrize(
    "query",
    [
        ingest.header_audit,
        ingest.parse_landed_files,
        diagnosis.classify_accounts,
        execution.subfunction_share_all,
        quality.reconcile_children,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_avoid_python_udfs_and_stay_under_jit_limit(
    spark, awkward_tables, configure, query
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = query(spark, str(awkward_tables))
    assert not re.search("Python|Arrow|Pandas", explain_plan(df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen"))
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (ingest.parse_landed_files, 1),
        (ingest.archive_lines, 1),
        (ingest.consolidate_ledger, 2),
    ],
)
def test_ingest_avoids_redundant_scans_and_explodes_lines_once(
    spark, awkward_tables, as_if_huge, configure, plans_run_by, query, scans
):
    configure({"spark.sql.adaptive.enabled": "false"})
    plans = "".join(plans_run_by(lambda: query(spark, str(awkward_tables))))
    assert len(re.findall(r"ReadSchema: .*content:binary", plans)) == scans
    assert plans.count("posexplode(") == 1


@pytest.mark.parametrize(
    "query", [execution.focus_functions, execution.focus_scorecard]
)
def test_focus_entity_is_ranked_without_a_window(
    spark, sample_tables, plans_run_by, query
):
    assert "Window" not in "".join(
        plans_run_by(lambda: query(spark, f"{sample_tables}/sf0.001"))
    )


def test_large_cohorts_are_not_shuffled_to_a_single_partition(
    spark, awkward_tables, as_if_huge, plans_run_by
):
    input_dir = str(awkward_tables)
    cohorts = Cohorts(execution.function_execution(spark, input_dir), "function_name")
    assert not re.search(
        "percentile|median", explain_plan(cohorts.medians(usual="execution_rate"))
    )
    for query in (
        execution.entity_ranking,
        execution.unpaid_concentration,
        execution.cohort_ranks,
    ):
        plans = "".join(plans_run_by(partial(query, spark, input_dir)))
        assert "Scan parquet" in plans and not re.search("Cartesian|NestedLoop", plans)
        # Only hot key detection may use a single partition: it merges one bounded summary per task.
        for previous_node, node in pairwise(plans.split("\n\n")):
            assert (
                "SinglePartition" not in node
                or "partial_collect_frequent_items" in previous_node
            )


def test_results_and_counts_are_correct_after_task_retries(
    spark, awkward_tables, as_if_huge
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    ledger_df = Tables(spark, str(awkward_tables)).raw_ledger
    flaky_df = ledger_df.repartition(3, "account").mapInArrow(
        fail_first_attempt, ledger_df.schema
    )

    assert materialise_with_count(flaky_df)[1] == ledger_df.count()
    concentration_df = breakdowns.unpaid_concentration(select_execution_lines(flaky_df))
    assert_matches_sql(concentration_df, awkward_tables, "unpaid_concentration")
    comparison_df = peers.peer_comparison_all(function_execution(flaky_df))
    assert_matches_sql(comparison_df, awkward_tables, "peer_comparison_all")
