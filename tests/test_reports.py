"""Tests for number formatting and published report content."""

import random
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from outlay.errors import MissingInput
from outlay.functions import display
from outlay.plans import publish, studies
from outlay.queries import execution
from outlay.schema import MONEY, RAW_LEDGER_SCHEMA, TEXT, columns
from outlay.scope import Scope
from outlay.sources.reports import read_report, read_report_lines, write_report
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    cell,
    make_dataframe,
    collect_records,
    run_sql,
    values,
    write_parquet,
)


def apply_column_function(spark, numbers, column_fn) -> list:
    df = make_dataframe(
        spark, [{"x": number} for number in numbers], columns(x=DoubleType())
    )
    return [result for (result,) in values(df.select(column_fn(col("x"))))]


def read_output_lines(output_dir) -> list[str]:
    part_files = sorted(Path(output_dir).glob("*.csv"))
    return [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def test_published_numbers_use_scaled_rounding_and_trim_trailing_zeros(spark):
    cases = {
        0.545: "0,55",
        1.015: "1,01",
        0.125: "0,12",
        100.0: "100,0",
        81.3: "81,3",
        -0.25: "-0,25",
        -0.001: "0,0",
        5577035959.33: "5577035959,33",
        None: None,
    }
    actual = apply_column_function(
        spark,
        cases,
        lambda x: display.format_decimal_comma(display.round_scaled(x, 2), 2),
    )
    assert actual == list(cases.values())


def test_percent_and_currency_formatting(spark):
    assert apply_column_function(
        spark, [81.0, 1234.25, -0.04, None], display.percent_text
    ) == [
        "81,0%",
        "1234,2%",
        "0,0%",
        None,
    ]
    assert apply_column_function(
        spark, [2480.5, -1234567.5, -0.5, None], display.currency_text
    ) == [
        "R$ 2.480",
        "R$ -1.234.568",
        "R$ 0",
        None,
    ]


def test_percent_formatting_matches_python_rounding(spark):
    rng = random.Random(5)
    numbers = [0.05, 0.15, 0.25] + [rng.randrange(100_000) / 100 for _ in range(3_000)]
    expected = [f"{number:.1f}%".replace(".", ",") for number in numbers]
    assert apply_column_function(spark, numbers, display.percent_text) == expected


def test_published_reports_match_expected_text(spark, tables):
    assert_same_rows(
        execution.publish_reports(spark, str(tables)),
        by_hand.render_report_lines(tables),
    )


def test_reports_respect_scope_and_overwrite_previous_output(
    spark, function_names, tmp_path
):
    rows = cell(
        "A", Decimal("5000000000.10"), 4_000_000_000, "13 - Cultura", fiscal_year=2010
    )
    ledger_path = write_parquet(
        tmp_path / "ledger.parquet", rows + cell("B", 1, 1), RAW_LEDGER_SCHEMA
    )
    scope = Scope(
        (2010,), 2010, 2011, focus_entity="A", priority_functions=("Cultura",)
    )

    publish.publish_reports(spark, ledger_path, str(tmp_path), function_names)
    report_paths = publish.publish_reports(
        spark, ledger_path, str(tmp_path), function_names, scope
    )

    assert read_output_lines(report_paths["entity_ranking"])[1:] == [
        "1;A - AA;AA;A;10;5000000000,1;4000000000,0;0,8;80,0;400000000,0"
    ]
    assert read_output_lines(report_paths["peer_comparison"])[1:] == [
        "2010;A - AA;AA;Cultura;5000000000,1;4000000000,0;80,0;;;400000000,0;;"
    ]
    assert len(read_output_lines(report_paths["subfunction_share"])) == 1


def test_large_amounts_are_published_with_cent_precision(
    spark, function_names, tmp_path
):
    make_focus_rows = partial(cell, "0000007", population=960_667)
    rows = (
        make_focus_rows("1300000000.00", "1262955548.42")
        + make_focus_rows("3298240265.21", "2949995041.70", "04 - Administração")
        + make_focus_rows("486918379.65", "486918379.65", "09 - Previdência Social")
        + make_focus_rows(None, "739098739.88", "10.302 - Hospitais")
    )
    ledger_path = write_parquet(tmp_path / "ledger.parquet", rows, RAW_LEDGER_SCHEMA)
    report_paths = publish.publish_reports(
        spark, ledger_path, str(tmp_path), function_names
    )
    ranking_line = read_output_lines(report_paths["entity_ranking"])[1]
    assert ranking_line.endswith(
        ";960667;5085158644,86;4699868969,77;0,924233;92,42;4892,3"
    )
    assert (
        ";486918379,65;486918379,65;100,0;"
        in read_output_lines(report_paths["focus_functions"])[2]
    )
    assert read_output_lines(report_paths["subfunction_share"])[1].endswith(
        ";739098739,88;1262955548,42;58,52"
    )


def test_reports_can_be_published_in_portuguese(spark, function_names, tmp_path):
    rows = cell("0000007", 8, 4) + cell("0000007", None, 1, "FU10 - Demais")
    ledger_path = write_parquet(tmp_path / "ledger.parquet", rows, RAW_LEDGER_SCHEMA)
    english_paths = publish.publish_reports(
        spark, ledger_path, str(tmp_path / "en"), function_names
    )
    portuguese_paths = publish.publish_reports(
        spark, ledger_path, str(tmp_path), function_names, portuguese=True
    )
    for name, path in portuguese_paths.items():
        assert not set(read_output_lines(path)[0].split(";")) & set(
            read_output_lines(english_paths[name])[0].split(";")
        )
    assert read_output_lines(portuguese_paths["entity_ranking"])[0].split(";")[2:4] == [
        "UF",
        "Cod.IBGE",
    ]
    assert read_output_lines(portuguese_paths["subfunction_share"])[1:] == [
        "10;Saúde;demais_subfunções;FU10;Demais;1,0;4,0;25,0"
    ]


def test_publish_raises_when_ledger_is_missing(spark, function_names, tmp_path):
    with pytest.raises(MissingInput):
        publish.publish_reports(
            spark, str(tmp_path / "absent.parquet"), str(tmp_path), function_names
        )


def test_scorecards_are_partitioned_by_state_and_stale_partitions_are_removed(
    spark, tmp_path
):
    retained_rows = cell("01", 100, 50.5, state="NA") + cell("02", 100, 90, state="BB")
    for rows in (retained_rows + cell("03", 1, 1, state="CC"), retained_rows):
        ledger_path = write_parquet(
            tmp_path / f"{len(rows)}.parquet", rows, RAW_LEDGER_SCHEMA
        )
        publish.publish_state_scorecards(spark, ledger_path, str(tmp_path))
    scorecards = {
        folder.name: read_output_lines(folder)[1:]
        for folder in tmp_path.glob("state_scorecards.csv/for=*")
    }
    assert scorecards == {
        "for=NA": ["NA;01;Saúde;100,0;50,5;1;1;2;2"],
        "for=BB": ["BB;02;Saúde;100,0;90,0;1;1;1;2"],
    }


def test_scorecards_support_arbitrary_state_values(spark, tmp_path):
    states = [
        "x" * 300,
        "ç" * 200,
        "",
        "..",
        "a/b",
        "aa",
        "AA",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    rows = [row for state in states for row in cell("01", 1, 1, state=state)]
    ledger_path = write_parquet(tmp_path / "ledger.parquet", rows, RAW_LEDGER_SCHEMA)
    scorecards_df = publish.publish_state_scorecards(spark, ledger_path, str(tmp_path))
    assert sorted(values(scorecards_df, "state")) == sorted(zip(states))
    assert len(list(tmp_path.glob("state_scorecards.csv/for=*"))) == len(states)


def test_scorecard_preserves_rank_order_across_part_files(
    spark, awkward_tables, tmp_path, as_if_huge
):
    ledger_path = str(awkward_tables / "raw_ledger.parquet")
    publish.publish_state_scorecards(spark, ledger_path, str(tmp_path))
    partition_dir = tmp_path / "state_scorecards.csv" / "for=AA"
    rows = [
        line.split(";")
        for line in read_output_lines(partition_dir)
        if line.startswith("AA;")
    ]
    sort_keys = [(row[2], float(row[5] or "inf")) for row in rows]
    assert len(list(partition_dir.glob("*.csv"))) > 1 and sort_keys == sorted(sort_keys)


def test_report_round_trip_preserves_types(spark, tmp_path):
    schema = columns(code=TEXT, paid=MONEY, execution_rate=DoubleType())
    rows = [
        {"code": '0;"1', "paid": Decimal("-1234.50"), "execution_rate": 2 / 3},
        {"code": "NA"},
    ]
    write_report(make_dataframe(spark, rows, schema), str(tmp_path), ["code"])
    assert values(read_report(spark, str(tmp_path), schema)) == [
        ('0;"1', Decimal("-1234.50"), 0.666667),
        ("NA", None, None),
    ]


def test_diagnose_ledger_writes_every_profile(
    spark, awkward_tables, function_names, tmp_path
):
    ledger_path = str(awkward_tables / "raw_ledger.parquet")
    outputs = studies.diagnose_ledger(spark, ledger_path, str(tmp_path), function_names)
    assert {path.name for path in tmp_path.iterdir()} == set(outputs)
    assert values(outputs.pop("slice_preview"), "subfunction_code") == [("031",)] * 5
    classified_rows = collect_records(run_sql(awkward_tables, "classify_accounts"))
    assert [
        row in classified_rows for row in collect_records(outputs.pop("ledger_preview"))
    ] == [True] * 5
    assert_matches_sql(outputs.pop("overview"), awkward_tables, "diagnose_ledger")
    for name, df in outputs.items():
        assert_matches_sql(df, awkward_tables, name)


def test_analyse_execution_writes_tables_and_reports(
    spark, awkward_tables, function_names, tmp_path
):
    ledger_path = str(awkward_tables / "raw_ledger.parquet")
    outputs = studies.analyse_execution(
        spark, ledger_path, str(tmp_path), function_names
    )
    assert_matches_sql(outputs.pop("overview"), awkward_tables, "analyse_execution")
    for name, df in outputs.items():
        assert_matches_sql(df, awkward_tables, name)
    report_paths = {
        name: str(tmp_path / "reports" / f"{name}.csv")
        for name in by_hand.REPORT_SORT_KEYS
    }
    assert_same_rows(
        read_report_lines(spark, report_paths),
        by_hand.render_report_lines(awkward_tables),
    )
