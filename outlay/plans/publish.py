"""Stage 4: publish the reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from outlay.operators.execution import (
    select_execution_lines,
    function_execution,
    in_reference_year,
    in_years,
    is_priority,
)
from outlay.operators.peers import focus_functions, peer_comparison
from outlay.operators.rankings import (
    entity_ranking,
    function_ranking,
    build_state_scorecards,
)
from outlay.operators.subfunctions import subfunction_share
from outlay.runtime import materialise, run_once, run_concurrently
from outlay.scope import DEFAULT_SCOPE, Scope
from outlay.sources.ledgers import read_ledger
from outlay.sources.reports import read_report, write_report


class Rankings:
    """The entity and function rankings of an execution table, each built lazily on first use."""

    def __init__(self, execution: DataFrame, scope: Scope) -> None:
        self.entities = run_once(partial(entity_ranking, execution, scope))
        self.functions = run_once(partial(function_ranking, execution, scope))


def publish_reports(
    spark: SparkSession,
    ledger_path: str,
    output_dir: str,
    function_names: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    *,
    portuguese: bool = False,
) -> dict[str, str]:
    """Publish the five reports for a stored ledger and return their paths by name.

    With ``portuguese``, headers and account levels are written in Portuguese.
    """
    ledger = read_ledger(spark, ledger_path)
    return publish_lines(
        ledger, output_dir, function_names, scope, portuguese=portuguese
    )


def publish_lines(
    ledger: DataFrame,
    output_dir: str,
    function_names: DataFrame,
    scope: Scope,
    *,
    portuguese: bool = False,
) -> dict[str, str]:
    """Publish the reports for a ledger DataFrame. See :func:`publish_reports`."""
    in_scope = in_reference_year(scope) | (
        in_years(scope.complete_years) & is_priority(scope)
    )
    execution = materialise(function_execution(ledger, scope).filter(in_scope))
    return write_reports(
        ledger, execution, output_dir, function_names, scope, portuguese=portuguese
    )


def write_reports(
    ledger: DataFrame,
    execution: DataFrame,
    output_dir: str,
    function_names: DataFrame,
    scope: Scope,
    rankings: Rankings | None = None,
    *,
    portuguese: bool = False,
) -> dict[str, str]:
    """Overwrite the five reports using a ledger and its materialised execution table.

    The two rankings are already sorted and are not sorted again.
    """
    rankings = rankings or Rankings(execution, scope)
    reports: dict[str, tuple[Callable[[], DataFrame], list[Column | str]]] = {
        "entity_ranking": (rankings.entities, []),
        "function_ranking": (rankings.functions, []),
        "peer_comparison": (
            partial(peer_comparison, execution, scope),
            ["function_name", "fiscal_year"],
        ),
        "focus_functions": (
            partial(focus_functions, execution, scope),
            ["function_code"],
        ),
        "subfunction_share": (
            partial(subfunction_share, ledger, function_names, scope),
            ["function_name", desc("paid")],
        ),
    }
    report_paths = {name: f"{output_dir}/{name}.csv" for name in reports}

    def publish_report(name: str) -> None:
        build_report, sort_columns = reports[name]
        write_report(
            build_report(), report_paths[name], sort_columns, portuguese=portuguese
        )

    run_concurrently(
        ledger.sparkSession, [partial(publish_report, name) for name in reports]
    )
    return report_paths


def publish_state_scorecards(
    spark: SparkSession, ledger_path: str, output_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Publish a scorecard per state under ``state_scorecards.csv`` and return all as read back."""
    scorecards = build_state_scorecards(
        select_execution_lines(read_ledger(spark, ledger_path)), scope
    )
    report_path = f"{output_dir}/state_scorecards.csv"
    sort_columns = ["state", "function_name", asc_nulls_last("state_rank"), "entity_id"]
    write_report(scorecards, report_path, sort_columns, split_by="state")
    # Neither column is ever null, so an empty CSV field represents an empty string.
    return read_report(spark, report_path, scorecards.schema).fillna(
        "", ["state", "entity_id"]
    )
