"""Command-line interface, run with ``python -m outlay <job> ...`` or ``spark-submit``."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from outlay.errors import OutlayError
from outlay.plans import (
    consolidate,
    extract,
    full_run,
    ingest,
    publish,
    refresh,
    reload,
    repair,
    studies,
    validate,
)
from outlay.plans.refilings import MergedLedger
from outlay.queries.catalog import QUERIES
from outlay.runtime import literal_table
from outlay.schema import CONTROL_SLIPS_SCHEMA, FILING_LINES_SCHEMA
from outlay.scope import DEFAULT_SCOPE, Scope
from outlay.session import create_session
from outlay.sources.dictionary import load_function_dictionary
from outlay.sources.ledgers import read_ledger
from outlay.sources.tables import read_table, write_table
from outlay.streaming.archives import ArchiveIngest
from outlay.streaming.coverage import YearCoverage
from outlay.streaming.execution import LatestExecution, OverExecutionAlerts
from outlay.streaming.inputs import archive_stream, filing_line_stream
from outlay.streaming.intake import DailyIntake, LedgerAppend

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

_MAX_DISPLAY_ROWS = 100

_STREAMING_JOBS = {
    "archives": (ArchiveIngest, archive_stream),
    "ledger": (LedgerAppend, filing_line_stream),
    "execution": (LatestExecution, filing_line_stream),
    "coverage": (YearCoverage, filing_line_stream),
    "intake": (DailyIntake, filing_line_stream),
    "alerts": (OverExecutionAlerts, filing_line_stream),
}

_ARGUMENTS = {
    "archives": {
        "help": "folder of <year>/*.zip deliveries, or a .parquet table of files"
    },
    "landing": {"help": "folder of landed files, or a .parquet table of files"},
    "ledger": {"help": "ledger path ending in .parquet or .csv"},
    "output": {"help": "where the results are written"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of the queries below"},
    "tables": {"help": "folder of the input tables"},
    "filings": {"help": "Parquet file or folder of filing lines"},
    "stream": {"choices": _STREAMING_JOBS},
    "inbox": {"help": "where the archives or the filing lines arrive"},
    "year": {"type": int, "help": "fiscal year"},
    "--start-from": {
        "metavar": "LEDGER",
        "help": "the original rows, if the table is still new",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--log": {"help": "folder for the run's own tables (default: beside the target)"},
    "--landing": {
        "help": "landing folder or table (default: a table in the output folder)"
    },
    "--overwrite": {"action": "store_true", "help": "land valid files again too"},
    "--no-save": {"action": "store_true", "help": "only summarise; write nothing"},
    "--strict": {
        "action": "store_true",
        "help": "stop at bad data instead of setting it aside",
    },
    "--portuguese": {
        "action": "store_true",
        "help": "write report headers in Portuguese",
    },
    "--functions": {
        "help": "Parquet dictionary of function names (default: the standard one)"
    },
    "--control-slips": {"help": "Parquet table of the entities announced per year"},
    "--expect": {
        "type": int,
        "nargs": 2,
        "action": "append",
        "metavar": ("YEAR", "ENTITIES"),
        "help": "in place of control slips; give it once per year",
    },
    "--complete-years": {
        "type": int,
        "nargs": "+",
        "default": DEFAULT_SCOPE.complete_years,
    },
    "--reference-year": {"type": int, "default": DEFAULT_SCOPE.reference_year},
    "--partial-year": {"type": int, "default": DEFAULT_SCOPE.partial_year},
    "--focus-entity": {
        "default": DEFAULT_SCOPE.focus_entity,
        "help": "the compared entity's code",
    },
    "--priority-functions": {"nargs": "+", "default": DEFAULT_SCOPE.priority_functions},
}
_SCOPE_ARGUMENTS = "--complete-years --reference-year --partial-year --focus-entity --priority-functions"


def _build_scope(options: Options) -> Scope:
    return Scope(
        tuple(options.complete_years),
        options.reference_year,
        options.partial_year,
        options.focus_entity,
        tuple(options.priority_functions),
    )


def _read_control_slips(spark: SparkSession, options: Options) -> DataFrame | None:
    if options.expect:
        slip_rows = [
            (index, *expected) for index, expected in enumerate(options.expect)
        ]
        return literal_table(spark, slip_rows, CONTROL_SLIPS_SCHEMA)
    return options.control_slips and read_table(
        spark, options.control_slips, CONTROL_SLIPS_SCHEMA
    )


def _show_tables(*tables: DataFrame) -> None:
    for table in tables:
        table.orderBy(*table.columns).show(_MAX_DISPLAY_ROWS, truncate=80)


def _print_locations(locations: dict[str, str]) -> None:
    for name, location in locations.items():
        print(f"{name}: {location}")


def _extract(spark: SparkSession, options: Options) -> None:
    """Land each year's declaration file from its archive."""
    log_dir = options.log or f"{options.landing.rstrip('/')}.log"
    flags = {"overwrite": options.overwrite, "strict": options.strict}
    result = extract.extract(spark, options.archives, options.landing, log_dir, **flags)
    _show_tables(result.summary, result.rejected)


def _consolidate(spark: SparkSession, options: Options) -> None:
    """Turn the landed files into one classified ledger."""
    function_names = load_function_dictionary(spark, options.functions)
    output_path = None if options.no_save else options.ledger
    result = consolidate.consolidate(
        spark,
        options.landing,
        function_names,
        output_path,
        options.log,
        strict=options.strict,
    )
    _show_tables(result.summary)


def _ingest(spark: SparkSession, options: Options) -> None:
    """Extract and consolidate, and account for every archive."""
    paths = (options.archives, options.landing, options.ledger)
    function_names = load_function_dictionary(spark, options.functions)
    audit_df = ingest.ingest_deliveries(
        spark, *paths, function_names, options.log, strict=options.strict
    )
    _show_tables(audit_df.groupBy("status", "verdict").count())


def _refresh(spark: SparkSession, options: Options) -> None:
    """Redo the folders whose deliveries changed, then validate and report."""
    paths = (options.archives, options.landing, options.ledger, options.output)
    function_names = load_function_dictionary(spark, options.functions)
    scope = _build_scope(options)
    result = refresh.refresh(
        spark, *paths, function_names, scope, strict=options.strict
    )
    _show_tables(result.folders.groupBy("action").count(), result.validation.checks)
    _print_locations(result.reports)


def _repair(spark: SparkSession, options: Options) -> None:
    """Copy a ledger without its misspellings and conflicts, logging every change."""
    function_names = load_function_dictionary(spark, options.functions)
    result = repair.repair_ledger(
        spark, options.ledger, options.output, function_names, options.log
    )
    _show_tables(result.changes.groupBy("column_name").sum("row_count"))


def _validate(spark: SparkSession, options: Options) -> None:
    """Run the checks on a stored ledger."""
    expectations = (_read_control_slips(spark, options), _build_scope(options))
    result = validate.validate_ledger(
        spark, options.ledger, options.output, *expectations, strict=options.strict
    )
    _show_tables(result.checks, result.summary)


def _report(spark: SparkSession, options: Options) -> None:
    """Publish the five reports."""
    function_names = load_function_dictionary(spark, options.functions)
    scope = _build_scope(options)
    locations = publish.publish_reports(
        spark,
        options.ledger,
        options.output,
        function_names,
        scope,
        portuguese=options.portuguese,
    )
    _print_locations(locations)


def _run(spark: SparkSession, options: Options) -> None:
    """Extract, consolidate, validate and report; this also finishes a stopped run."""
    result = full_run.full_run(
        spark,
        options.archives,
        options.output,
        load_function_dictionary(spark, options.functions),
        _build_scope(options),
        landing=options.landing,
        control_slips=_read_control_slips(spark, options),
        overwrite=options.overwrite,
        portuguese=options.portuguese,
        strict=options.strict,
    )
    _show_tables(
        result.extraction.summary,
        result.consolidation.summary,
        result.validation.checks,
    )
    _print_locations(result.reports)


def _diagnose(spark: SparkSession, options: Options) -> None:
    """Write previews and profiles of a ledger."""
    function_names = load_function_dictionary(spark, options.functions)
    _show_tables(
        studies.diagnose_ledger(spark, options.ledger, options.output, function_names)[
            "overview"
        ]
    )


def _analyse(spark: SparkSession, options: Options) -> None:
    """Write the execution table, the data behind the charts, and the reports."""
    function_names = load_function_dictionary(spark, options.functions)
    scope = _build_scope(options)
    tables = studies.analyse_execution(
        spark, options.ledger, options.output, function_names, scope
    )
    _show_tables(tables["overview"])


def _scorecards(spark: SparkSession, options: Options) -> None:
    """Publish a scorecard for each state."""
    scorecards_df = publish.publish_state_scorecards(
        spark, options.ledger, options.output, _build_scope(options)
    )
    _show_tables(scorecards_df.groupBy("state").count())


def _convert(spark: SparkSession, options: Options) -> None:
    """Copy a ledger from Parquet to CSV or back."""
    validate.convert_ledger(spark, options.ledger, options.output)


def _reload(spark: SparkSession, options: Options) -> None:
    """Replace one year of a ledger that is stored by year."""
    function_names = load_function_dictionary(spark, options.functions)
    audit_df = reload.reload_year(
        spark,
        options.ledger,
        options.landing,
        options.year,
        function_names,
        strict=options.strict,
    )
    _show_tables(audit_df.groupBy("verdict").count())


def _merge(spark: SparkSession, options: Options) -> None:
    """Merge late and corrected declarations into a stored ledger table."""
    merged_ledger = MergedLedger(spark, options.output)
    if options.start_from and not merged_ledger.table.version:
        merged_ledger.load(read_ledger(spark, options.start_from))
    merged_ledger.merge(read_table(spark, options.filings, FILING_LINES_SCHEMA))
    _show_tables(merged_ledger.read().groupBy("fiscal_year").count())


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job until it has caught up, or for good."""
    job_class, read_stream = _STREAMING_JOBS[options.stream]
    extra_args = (
        [load_function_dictionary(spark, options.functions)]
        if job_class is LedgerAppend
        else []
    )
    job = job_class(spark, options.output, *extra_args)
    job.start(read_stream(spark, options.inbox), options.every).awaitTermination()
    job.read().show(truncate=80)


def _query(spark: SparkSession, options: Options) -> None:
    """Save the result of a ready-made query as Parquet."""
    result_df = QUERIES[options.name](spark, options.tables)
    write_table(result_df, options.output).show(truncate=80)


_COMMANDS: dict[str, tuple[Command, str]] = {
    "extract": (_extract, "archives landing --log --overwrite --strict"),
    "consolidate": (
        _consolidate,
        "landing ledger --log --no-save --functions --strict",
    ),
    "validate": (
        _validate,
        f"ledger output --control-slips --expect --strict {_SCOPE_ARGUMENTS}",
    ),
    "report": (_report, f"ledger output --functions --portuguese {_SCOPE_ARGUMENTS}"),
    "run": (
        _run,
        "archives output --landing --overwrite --functions --control-slips --expect --portuguese "
        f"--strict {_SCOPE_ARGUMENTS}",
    ),
    "diagnose": (_diagnose, "ledger output --functions"),
    "analyse": (_analyse, f"ledger output --functions {_SCOPE_ARGUMENTS}"),
    "scorecards": (_scorecards, f"ledger output {_SCOPE_ARGUMENTS}"),
    "convert": (_convert, "ledger output"),
    "reload": (_reload, "ledger landing year --functions --strict"),
    "ingest": (_ingest, "archives landing ledger --log --functions --strict"),
    "refresh": (
        _refresh,
        f"archives landing ledger output --functions --strict {_SCOPE_ARGUMENTS}",
    ),
    "repair": (_repair, "ledger output --log --functions"),
    "merge": (_merge, "filings output --start-from"),
    "stream": (_stream, "stream inbox output --every --functions"),
    "query": (_query, "name tables output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="outlay", description="Budget execution jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return 0 on success. On ``OutlayError``, print the error and return 1."""
    options = build_parser().parse_args(argv)
    try:
        options.command(SparkSession.getActiveSession() or create_session(), options)
    except OutlayError as error:
        print(f"outlay: {error}", file=sys.stderr)
        return 1
    return 0
