"""Tests for consolidating landed files into a ledger, and for Parquet and CSV ledger I/O."""

import re
from decimal import Decimal

import pytest

from outlay.errors import MissingInput, OccupiedOutput, RejectedData, UnsupportedFormat
from outlay.operators.classification import classify_accounts
from outlay.plans.consolidate import consolidate
from outlay.plans.validate import convert_ledger, validate_ledger
from outlay.schema import FILES_SCHEMA, HIERARCHY_SCHEMA, LEDGER_SCHEMA, PAID_STAGE
from outlay.scope import Scope
from outlay.sources import portuguese
from outlay.sources.landed import parse_landed
from outlay.sources.ledgers import read_ledger, write_ledger
from tests import awkward
from tests.support import (
    HEALTH,
    PREAMBLE,
    assert_matches_sql,
    make_declaration,
    make_file_rows,
    make_dataframe,
    make_ledger_row,
    collect_records,
    make_csv_line,
    values,
    write_files,
)


def test_numbers_parse_as_brazilian_format_or_null(spark):
    amounts = {
        "1.234,56": Decimal("1234.56"),
        "1234,5": Decimal("1234.50"),
        "-0,01": Decimal("-0.01"),
        "1.5": Decimal(15),
        '"7"': Decimal(7),
        "9.999.999.999.999.999,99": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            ["10.000.000.000.000.000", "1,234", "1,", ",5", "+1", " 1", "1e3", "١", ""]
        ),
    }
    text = PREAMBLE + "".join(
        make_csv_line("01", HEALTH, PAID_STAGE, amount) for amount in amounts
    )
    files_df = make_dataframe(
        spark, make_file_rows({"2024/finbra.csv": text}), FILES_SCHEMA
    )
    parsed_df = parse_landed(files_df).orderBy("line_no")
    expected = [("01", 1000, amount, False) for amount in amounts.values()]
    assert (
        values(parsed_df, "entity_id", "population", "amount", "is_malformed")
        == expected
    )


def test_long_quoted_field_is_not_truncated(spark):
    label = 'a;"b' * 50_000
    text = PREAMBLE + make_csv_line(
        "1", '"' + label.replace('"', '""') + '"', PAID_STAGE, "1"
    )
    parsed_df = parse_landed(
        make_dataframe(spark, make_file_rows({"2024/finbra.csv": text}), FILES_SCHEMA)
    )
    assert values(parsed_df, "account") == [(label,)]


def test_full_account_hierarchy_is_persisted_only_in_ledger(
    spark, function_names, tmp_path, plans_run_by
):
    text = PREAMBLE + make_csv_line("1", "10.301 - Atenção", PAID_STAGE, "1")
    source_dir = write_files(tmp_path / "landed", {"2024/finbra.csv": text})
    output_path = str(tmp_path / "ledger.parquet")

    plans = plans_run_by(
        lambda: consolidate(spark, source_dir, function_names, output_path)
    )

    read_schemas = "".join(re.findall("ReadSchema: .*", "".join(plans)))
    staged_columns = [name for name in HIERARCHY_SCHEMA.names if name in read_schemas]
    assert staged_columns == ["account_level", "function_name"]
    assert values(read_ledger(spark, output_path), *HIERARCHY_SCHEMA.names) == [
        ("subfunction", "10.301", "Atenção", "10", "Saúde", "301", "Atenção")
    ]


@pytest.mark.parametrize("name", ["ledger.parquet", "ledger.CSV"])
def test_consolidate_is_idempotent_for_parquet_and_csv(
    spark, awkward_tables, function_names, tmp_path, name
):
    source_dir = write_files(tmp_path / "landed", awkward.landed_files())
    output_path = str(tmp_path / name)
    for _ in range(2):
        consolidate(spark, source_dir, function_names, output_path)
    assert_matches_sql(
        read_ledger(spark, output_path), awkward_tables, "consolidate_ledger"
    )


def test_every_line_is_loaded_or_quarantined(spark, function_names, tmp_path):
    lines = [
        make_csv_line("1", "21 - Outra", PAID_STAGE, "1"),
        make_csv_line("1", "21.001 - Outra", PAID_STAGE, "1"),
        make_csv_line("1", "Saúde", PAID_STAGE, "1"),
        "Fim da página\n",
        make_csv_line("1", HEALTH, PAID_STAGE, "n/d"),
    ]
    files = {
        "2024/finbra.csv": PREAMBLE + "".join(lines),
        "2023/finbra.csv": "\n\n\nUF\n",
    }
    output_path = str(tmp_path / "ledger.parquet")
    log_dir = str(tmp_path / "log")
    source_dir = write_files(tmp_path / "landed", files)

    consolidate(
        spark, source_dir, function_names, output_path, log_dir, complete_rows_only=True
    )

    assert values(read_ledger(spark, output_path), "account", "function_name") == [
        ("21 - Outra", "Outra")
    ]
    quarantine_df = spark.read.parquet(f"{log_dir}/quarantine").orderBy("line_no")
    assert values(quarantine_df, "path", "line_no", "reason", "line") == [
        ("2023/finbra.csv", None, "bad_header", "UF"),
        ("2024/finbra.csv", 6, "unknown_function", lines[1].rstrip()),
        ("2024/finbra.csv", 7, "unclassified", lines[2].rstrip()),
        ("2024/finbra.csv", 8, "malformed", lines[3].rstrip()),
        ("2024/finbra.csv", 9, "missing_value", lines[4].rstrip()),
    ]


def test_failed_strict_run_and_dry_run_write_no_output(spark, function_names, tmp_path):
    source_dir = write_files(
        tmp_path / "landed", {"2024/finbra.csv": make_declaration() + "Fim\n"}
    )
    with pytest.raises(
        RejectedData, match="line 7 of 2024/finbra.csv is rejected: malformed"
    ):
        consolidate(
            spark,
            source_dir,
            function_names,
            str(tmp_path / "ledger.parquet"),
            strict=True,
        )
    assert ("rows", "all", 2) in values(
        consolidate(spark, source_dir, function_names).summary
    )
    assert [path.name for path in tmp_path.iterdir()] == ["landed"]


def test_rejects_missing_input_and_unsupported_formats(spark, function_names, tmp_path):
    source_dir = write_files(
        tmp_path / "landed", {"2024/finbra.csv.tmp": make_declaration()}
    )
    with pytest.raises(UnsupportedFormat):
        consolidate(spark, source_dir, function_names, str(tmp_path / "ledger.xlsx"))
    with pytest.raises(UnsupportedFormat):
        read_ledger(spark, source_dir)
    for invalid_source in (source_dir, str(tmp_path / "absent")):
        with pytest.raises(MissingInput):
            consolidate(spark, invalid_source, function_names)
    with pytest.raises(MissingInput):
        read_ledger(spark, str(tmp_path / "absent.csv"))


def test_csv_export_uses_standard_format(spark, tmp_path):
    row = make_ledger_row(
        "007", 'a "b", c\\', " x ", "1234567890123456.70", state="NA", institution=""
    )
    write_ledger(
        make_dataframe(spark, [row], LEDGER_SCHEMA), str(tmp_path / "ledger.csv")
    )
    (part_file,) = (tmp_path / "ledger.csv").glob("*.csv")
    assert part_file.read_text(encoding="utf-8").split("\n") == [
        ",".join(LEDGER_SCHEMA.names),
        '2024,,007,NA,10, x ,"a ""b"", c\\",,,,,,,,tag,1234567890123456.70',
        "",
    ]


def test_reads_single_csv_file_with_crlf_line_endings(spark, tmp_path):
    text = "fiscal_year,entity_id,account,amount\r\n" + '2024,007,"a\r\nb",1.5\r\n'
    write_files(tmp_path, {"ledger.csv": text})
    assert collect_records(read_ledger(spark, str(tmp_path / "ledger.csv"))) == [
        {
            "fiscal_year": 2024,
            "entity_id": "007",
            "account": "a\r\nb",
            "amount": Decimal("1.50"),
        }
    ]


@pytest.mark.parametrize("name", ["ledger.parquet", "ledger.csv"])
def test_empty_ledger_preserves_schema(spark, tmp_path, name):
    write_ledger(make_dataframe(spark, [], LEDGER_SCHEMA), str(tmp_path / name))
    assert read_ledger(spark, str(tmp_path / name)).schema == LEDGER_SCHEMA


def test_does_not_overwrite_unrelated_files_or_input(spark, tmp_path):
    ledger_df = make_dataframe(
        spark, [make_ledger_row("1", HEALTH, PAID_STAGE, 1)], LEDGER_SCHEMA
    )
    unrelated_files = {"single.csv": "kept", "folder.parquet/notes.txt": "kept"}
    write_files(tmp_path, unrelated_files)
    for name in ("single.csv", "folder.parquet"):
        with pytest.raises(OccupiedOutput):
            write_ledger(ledger_df, str(tmp_path / name))
    assert {
        path: (tmp_path / path).read_text() for path in unrelated_files
    } == unrelated_files

    ledger_path = str(tmp_path / "own.parquet")
    write_ledger(ledger_df, ledger_path)
    with pytest.raises(OccupiedOutput):
        convert_ledger(spark, ledger_path, f"file://{ledger_path}")
    assert read_ledger(spark, ledger_path).count() == 1


@pytest.mark.parametrize("name", ["razão.parquet", "razão.csv"])
def test_reads_and_validates_ledger_with_portuguese_names(
    spark, function_names, tmp_path, name
):
    rows = [
        make_ledger_row("007", label, PAID_STAGE, "0.10")
        for label in awkward.VALID_LABELS
    ]
    ledger_df = classify_accounts(make_dataframe(spark, rows), function_names)
    portuguese_pdf = (
        ledger_df.toPandas()
        .astype({"amount": float})
        .replace({"account_level": portuguese.LEVELS})
    )
    portuguese_pdf = portuguese_pdf.rename(columns=portuguese.LEDGER_COLUMNS)
    path = str(tmp_path / name)
    (portuguese_pdf.to_csv if name.endswith("csv") else portuguese_pdf.to_parquet)(
        path, index=False
    )

    assert collect_records(read_ledger(spark, path)) == collect_records(ledger_df)
    validate_ledger(
        spark, path, str(tmp_path / "out"), scope=Scope((), 2024, 2024), strict=True
    )
