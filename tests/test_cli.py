"""Test each pipeline stage through the CLI against real directories."""

import pytest

from outlay.cli import main
from outlay.schema import PAID_STAGE
from outlay.sources.ledgers import read_ledger
from tests.awkward import VALID_LABELS
from tests.support import (
    PREAMBLE,
    make_declaration,
    make_csv_line,
    values,
    write_files,
    make_zip,
)


def test_pipeline_stages_run_individually(spark, tmp_path, capsys):
    source_dir = write_files(
        tmp_path / "zips", {"2024/a.zip": make_zip(make_declaration("0000042"))}
    )
    landing_dir, ledger_path, csv_path = (
        str(tmp_path / name) for name in ("landed", "a.parquet", "a.csv")
    )
    commands = [
        ["extract", f"{source_dir}/2024", landing_dir, "--strict"],
        ["consolidate", landing_dir, ledger_path, "--strict"],
        ["convert", ledger_path, csv_path],
        ["validate", csv_path, str(tmp_path / "checks"), "--expect", "2024", "26"],
        ["report", csv_path, str(tmp_path / "reports"), "--focus-entity", "0000042"],
    ]

    assert [main(command) for command in commands] == [0] * len(commands)

    stdout = capsys.readouterr().out
    assert "2024: 1 of 26" in stdout
    assert f"focus_functions: {tmp_path}/reports/focus_functions.csv" in stdout
    (part_file,) = tmp_path.glob("reports/focus_functions.csv/*.csv")
    assert part_file.read_text(encoding="utf-8").endswith(
        "10;Saúde;2000,0;1500,0;75,0;1;1,5;1;1\n"
    )


def test_consolidated_ledger_remains_valid_after_reload(spark, tmp_path):
    def make_valid_csv(entity):
        return PREAMBLE + "".join(
            make_csv_line(entity, label, PAID_STAGE, "1") for label in VALID_LABELS
        )

    archives = {
        f"{year}/a.zip": make_zip(make_valid_csv("old")) for year in (2024, 2025)
    }
    source_dir = write_files(tmp_path / "zips", archives)
    ledger_path = str(tmp_path / "ledger.parquet")
    unclassified_line = make_csv_line("new", "?", PAID_STAGE, "1")
    landing_dir = write_files(
        tmp_path / "new", {"2025/finbra.csv": make_valid_csv("new") + unclassified_line}
    )
    commands = [
        ["ingest", source_dir, str(tmp_path / "landed"), ledger_path, "--strict"],
        ["reload", ledger_path, landing_dir, "2025", "--strict"],
        ["reload", ledger_path, landing_dir, "2025"],
        [
            "validate",
            ledger_path,
            str(tmp_path / "checks"),
            "--strict",
            "--complete-years",
            "2024",
        ],
    ]

    assert [main(command) for command in commands] == [0, 1, 0, 0]
    rows = values(
        read_ledger(spark, ledger_path).groupBy("fiscal_year", "entity_id").count()
    )
    assert sorted(rows) == [
        (2024, "old", len(VALID_LABELS)),
        (2025, "new", len(VALID_LABELS)),
    ]
    assert values(spark.read.parquet(f"{ledger_path}.log/reload-2025"), "reason") == [
        ("unclassified",)
    ]


def test_refreshed_ledger_can_be_repaired(spark, tmp_path, capsys):
    misspelt_csv = make_declaration().replace(PAID_STAGE, PAID_STAGE.lower())
    source_dir = write_files(tmp_path / "zips", {"2024/a.zip": make_zip(misspelt_csv)})
    names = ("landed", "a.parquet", "run", "b.parquet")
    landing_dir, ledger_path, output_dir, repaired_path = (
        str(tmp_path / name) for name in names
    )
    assert main(["refresh", source_dir, landing_dir, ledger_path, output_dir]) == main(
        ["repair", ledger_path, repaired_path]
    )
    assert "added" in capsys.readouterr().out
    assert (PAID_STAGE,) in values(read_ledger(spark, repaired_path), "stage")


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("diagnose {tables}/raw_ledger.parquet", "entities"),
        ("analyse {tables}/raw_ledger.parquet", "execution_rows"),
        ("scorecards {tables}/raw_ledger.parquet", "NA"),
        (
            "merge --start-from {tables}/raw_ledger.parquet {tables}/filing_lines.parquet",
            "2019",
        ),
        ("stream ledger {tables}/filing_lines.parquet", "reject_reason"),
        ("query level_profile {tables}", "residual"),
    ],
)
def test_other_commands_write_and_print_results(
    spark, awkward_tables, tmp_path, capsys, command, shown
):
    args = [arg.format(tables=awkward_tables) for arg in command.split()]
    assert main([*args, str(tmp_path)]) == 0
    assert shown in capsys.readouterr().out and any(tmp_path.rglob("part-*"))


def test_missing_input_prints_one_line_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["run", str(tmp_path / "absent"), str(tmp_path / "run")]) == 1
    assert capsys.readouterr().err == f"outlay: nothing found at {tmp_path}/absent\n"
