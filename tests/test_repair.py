"""Tests for repairs on a ledger small enough to verify by hand. The misspellings are deliberate."""

import pytest

from outlay.errors import OccupiedOutput
from outlay.plans.repair import repair_ledger
from outlay.schema import PAID_STAGE, RAW_LEDGER_SCHEMA
from tests.support import (
    HEALTH,
    assert_same_rows,
    make_ledger_row,
    values,
    write_parquet,
)


def test_each_repair_is_applied_and_logged(spark, function_names, tmp_path):
    rows = [
        make_ledger_row(
            "A", "10 - saude", " despesas PAGAS ", 1, state="BB", population=None
        ),
        make_ledger_row("A", "10.301 - b", "despesas pagas\t", 2, population=7),
        make_ledger_row("B", "10.301 - a", PAID_STAGE, 3, state=None),
        make_ledger_row(None, "21 - z", PAID_STAGE, 4),
        make_ledger_row(None, "21 - z", None, 5, state="CC"),
        make_ledger_row(None, "21 - a", PAID_STAGE, 6),
        make_ledger_row(None, "10-saude", PAID_STAGE, 7),
    ]
    source_path = write_parquet(tmp_path / "raw.parquet", rows, RAW_LEDGER_SCHEMA)
    result = repair_ledger(
        spark, source_path, str(tmp_path / "repaired.parquet"), function_names
    )

    assert_same_rows(
        result.ledger.select(
            "amount", "state", "population", "stage", "account", "repairs"
        ),
        [
            (1, "AA", 7, PAID_STAGE, HEALTH, "identity,stage,account"),
            (2, "AA", 7, "despesas pagas\t", "10.301 - a", "account"),
            (3, None, 10, PAID_STAGE, "10.301 - a", ""),
            (4, "AA", 10, PAID_STAGE, "21 - z", ""),
            (5, "CC", 10, None, "21 - z", ""),
            (6, "AA", 10, PAID_STAGE, "21 - z", "account"),
            (7, "AA", 10, PAID_STAGE, "10-saude", ""),
        ],
    )
    assert_same_rows(
        result.changes,
        [
            (2024, "A", "state", "BB", "AA", 1),
            (2024, "A", "population", None, "7", 1),
            (2024, "A", "stage", " despesas PAGAS ", PAID_STAGE, 1),
            (2024, "A", "account", "10 - saude", HEALTH, 1),
            (2024, "A", "account", "10.301 - b", "10.301 - a", 1),
            (2024, None, "account", "21 - a", "21 - z", 1),
        ],
    )


def test_repair_is_idempotent_and_never_overwrites_its_source(
    spark, awkward_tables, function_names, tmp_path
):
    first_path = str(tmp_path / "once.parquet")
    second_path = str(tmp_path / "twice.parquet")
    first_run = repair_ledger(
        spark, str(awkward_tables / "raw_ledger.parquet"), first_path, function_names
    )
    second_run = repair_ledger(spark, first_path, second_path, function_names)
    assert_same_rows(
        second_run.ledger.drop("repairs"), first_run.ledger.drop("repairs")
    )
    assert values(second_run.changes) == [] != values(first_run.changes)
    for overlapping_path in (first_path, f"{first_path}/copy.parquet"):
        with pytest.raises(OccupiedOutput):
            repair_ledger(spark, first_path, overlapping_path, function_names)
