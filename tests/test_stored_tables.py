"""Tests for in-place table updates: upserts by key, year partition reloads and filing merges."""

import random
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from outlay.errors import RejectedData, UnsupportedFormat
from outlay.operators.filings import apply_refilings
from outlay.plans.refilings import ExecutionStore, FilingHistory, MergedLedger
from outlay.plans.reload import reload_year, write_partitioned_by_year
from outlay.schema import (
    FILING_LINES_SCHEMA,
    INTEGER,
    MAIN_TOTAL,
    RAW_LEDGER_SCHEMA,
    TEXT,
    columns,
)
from outlay.sources.keyed_table import KeyedTable
from outlay.sources.tables import Tables, read_table
from tests.support import (
    EDUCATION,
    NEW_YEAR,
    PREAMBLE,
    assert_matches_sql,
    assert_same_rows,
    cell,
    make_declaration,
    make_filing_rows,
    make_dataframe,
    collect_records,
    run_sql,
    values,
    write_files,
)

KEY_VALUE_SCHEMA = columns(key=TEXT, value=INTEGER)


def make_key_value_df(spark, *rows):
    return make_dataframe(
        spark, [{"key": key, "value": value} for key, value in rows], KEY_VALUE_SCHEMA
    )


def get_data_file_mtimes(folder) -> dict[Path, float]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def test_upserts_and_deletes_do_not_rewrite_existing_files(
    spark, tmp_path, at_any_size
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(
        make_key_value_df(spark, ("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4))
    )
    initial_df = table.read()
    initial_mtimes = get_data_file_mtimes(tmp_path)

    table.replace(make_key_value_df(spark, ("b", 5), ("b", 6), (None, 7)))
    table.replace(
        make_key_value_df(spark, ("b", 8)),
        also_clear=make_key_value_df(spark, ("b", 0), ("c", 0)),
    )

    assert_same_rows(table.read(), [("a", 1), ("a", 1), ("b", 8), (None, 7)])
    assert initial_df.count() == 5
    assert initial_mtimes.items() <= get_data_file_mtimes(tmp_path).items()


def test_uncommitted_update_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        initial=make_key_value_df(spark, ("a", 1)),
    )
    # Simulate a partial file left by a killed writer; the content is arbitrary.
    write_files(tmp_path, {"change=1/part-00000.parquet": b"half"})
    assert values(table.read()) == [("a", 1)]
    table.replace(make_key_value_df(spark, ("a", 2)))
    assert values(table.read()) == [("a", 2)]


def test_changes_are_compacted_into_a_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=3)
    for i in range(5):
        table.replace(make_key_value_df(spark, ("same", i), (str(i), i)))
    assert_same_rows(table.read(), [("same", 4), *((str(i), i) for i in range(5))])
    assert spark.read.parquet(str(tmp_path / "snapshot=5")).count() == 5


def test_reload_overwrites_one_partition_only_when_valid_rows_exist(spark, tmp_path):
    table_path = str(tmp_path / "ledger.parquet")
    write_partitioned_by_year(
        make_dataframe(
            spark, cell("old", 1, None) + cell("old", 2, None, fiscal_year=2025)
        ),
        table_path,
    )
    other_year_mtimes = get_data_file_mtimes(f"{table_path}/fiscal_year=2024")

    def reload_and_read(name, text, **options):
        files = {
            "s/2025/finbra.csv": text,
            "t/2025/finbra.csv": "",
            "s/2024/finbra.csv": make_declaration(),
        }
        reload_year(
            spark, table_path, write_files(tmp_path / name, files), 2025, **options
        )
        return sorted(
            values(
                read_table(spark, table_path, RAW_LEDGER_SCHEMA),
                "fiscal_year",
                "entity_id",
            )
        )

    with pytest.raises(RejectedData, match="t/2025/finbra.csv is rejected: too_short"):
        reload_and_read("strict", make_declaration("new"), strict=True)
    assert reload_and_read("no rows", PREAMBLE + "Fim\n") == [
        (2024, "old"),
        (2025, "old"),
    ]
    for name in ("once", "twice"):
        assert reload_and_read(name, make_declaration("new")) == [
            (2024, "old"),
            (2025, "new"),
            (2025, "new"),
        ]
    assert get_data_file_mtimes(f"{table_path}/fiscal_year=2024") == other_year_mtimes


@pytest.mark.parametrize("layout", ["flat", "csv", "nested", "other columns", "mixed"])
def test_reload_rejects_incompatible_table_layouts(spark, tmp_path, layout):
    ledger_df = make_dataframe(
        spark, cell("old", 1, None) + cell("old", 2, None, fiscal_year=2025)
    )
    table_path = str(tmp_path / ("ledger.csv" if layout == "csv" else "ledger.parquet"))
    partition_cols = {"flat": [], "nested": ["fiscal_year", "state"]}.get(
        layout, ["fiscal_year"]
    )
    stored_df = (
        ledger_df.withColumn("note", lit(""))
        if layout == "other columns"
        else ledger_df
    )
    stored_df.write.save(
        table_path, table_path.rpartition(".")[2], partitionBy=partition_cols
    )
    if layout == "mixed":
        ledger_df.write.parquet(table_path, "append")
    landing_dir = write_files(
        tmp_path / "landed", {"2025/finbra.csv": make_declaration()}
    )
    initial_mtimes = get_data_file_mtimes(tmp_path)

    with pytest.raises(UnsupportedFormat):
        reload_year(spark, table_path, landing_dir, 2025)
    assert get_data_file_mtimes(tmp_path) == initial_mtimes


def test_batch_tables_enable_compaction_and_prune_year_partitions(
    spark, tmp_path, plans_run_by
):
    merged_ledger = MergedLedger(spark, str(tmp_path))
    merged_ledger.load(
        make_dataframe(spark, cell("A", 1, 1) + cell("A", 1, 1, fiscal_year=2020))
    )
    filings_df = make_dataframe(
        spark, make_filing_rows(1, 0, cell("A", 2, 2)), FILING_LINES_SCHEMA
    )
    plans = "".join(plans_run_by(lambda: merged_ledger.merge(filings_df)))
    partition_filters = re.findall("PartitionFilters: .*", plans)
    assert partition_filters and all(
        "2024" in predicate for predicate in partition_filters
    )
    stores = (
        merged_ledger,
        ExecutionStore(spark, str(tmp_path)),
        FilingHistory(spark, str(tmp_path)),
    )
    assert all(store.table.compact_after for store in stores)


def test_merge_does_not_buffer_rows_in_scan_tasks(
    spark, tmp_path, configure, plans_run_by
):
    configure({"spark.sql.adaptive.enabled": "false"})
    merged_ledger = MergedLedger(spark, str(tmp_path))
    ledger_df = make_dataframe(
        spark, cell("A", 1, 1) + cell("A", 1, 1, fiscal_year=2020)
    )
    filings_df = make_dataframe(
        spark, make_filing_rows(1, 0, cell("A", 2, 2)) * 2, FILING_LINES_SCHEMA
    )
    plans = plans_run_by(
        lambda: (merged_ledger.load(ledger_df), merged_ledger.merge(filings_df))
    )

    buffering_op_pattern = re.compile(
        r"^\(\d+\) (Sort|Exchange|HashAggregate)\b", re.MULTILINE
    )
    change_ops, base_ops = (
        buffering_op_pattern.findall(plan) for plan in plans if "WriteFiles" in plan
    )
    assert base_ops == [] and change_ops == [
        "Exchange",
        "HashAggregate",
        "HashAggregate",
    ]
    assert_same_rows(
        merged_ledger.read().select("fiscal_year", "amount"), [(2020, 1), (2024, 2)] * 2
    )


def test_writes_all_rows_when_partitions_exceed_the_open_file_limit(spark, tmp_path):
    rows = [row for i in range(200) for row in cell("A", i, 1, fiscal_year=i % 70)]
    table_path = str(tmp_path / "ledger.parquet")
    write_partitioned_by_year(make_dataframe(spark, rows).coalesce(1), table_path)
    assert_same_rows(
        read_table(spark, table_path, RAW_LEDGER_SCHEMA), make_dataframe(spark, rows)
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_merge_handles_overlapping_and_out_of_order_batches(
    spark, awkward_tables, tmp_path
):
    lines = collect_records(pq.read_table(awkward_tables / "filing_lines.parquet"))
    lines.sort(key=lambda row: row["filed_at"], reverse=True)
    split_index = len(lines) // 3
    batches = [
        random.Random(1).sample(lines, 40),
        lines[:split_index],
        lines[split_index:],
        lines[::2],
    ]
    merged_ledger = MergedLedger(spark, str(tmp_path))
    merged_ledger.load(Tables(spark, str(awkward_tables)).raw_ledger)
    for batch in batches:
        merged_ledger.merge(make_dataframe(spark, batch, FILING_LINES_SCHEMA))
    assert_matches_sql(merged_ledger.read(), awkward_tables, "merge_refilings")


def test_apply_refilings_matches_the_merged_table(spark, awkward_tables, at_any_size):
    tables = Tables(spark, str(awkward_tables))
    expected = collect_records(
        run_sql(awkward_tables, "merge_refilings").select(RAW_LEDGER_SCHEMA.names)
    )
    actual_df = apply_refilings(tables.raw_ledger, tables.filing_lines)
    assert_same_rows(actual_df, [tuple(row.values()) for row in expected])


def test_interrupted_restatement_completes_on_retry_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    store = ExecutionStore(spark, str(tmp_path))
    store.load(
        make_dataframe(spark, [row for entity in "ABCD" for row in cell(entity, 10, 5)])
    )
    lines = (
        make_filing_rows(1, 0, cell("A", 10, 6) + cell("A", 1, 1, EDUCATION))
        + make_filing_rows(2, 0, cell("B", 3, 3, MAIN_TOTAL))
        + make_filing_rows(3, 0, cell("C", 10, 5))
    )
    filings_df = make_dataframe(spark, lines, FILING_LINES_SCHEMA)

    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "replace", raise_interrupt)
        store.update(filings_df)
    expected = [("A", "10", "updated"), ("A", "12", "inserted"), ("B", "10", "deleted")]
    assert (
        sorted(
            values(
                store.update(filings_df), "entity_id", "function_code", "change_kind"
            )
        )
        == expected
    )
    assert store.update(filings_df).isEmpty()
    assert spark.read.parquet(store.change_log).count() == 3
    assert sorted(values(store.table.read(), "entity_id", "paid")) == [
        ("A", 1),
        ("A", 6),
        ("C", 5),
        ("D", 5),
    ]


def test_incremental_history_matches_full_rebuild(spark, awkward_tables, tmp_path):
    filings_df = Tables(spark, str(awkward_tables)).filing_lines
    history = FilingHistory(spark, str(tmp_path))
    since = None
    for day in (91.5, 125, 200, 900):
        until = NEW_YEAR + timedelta(days=day)
        history.update(filings_df.filter(col("received_at") < until), since)
        since = until
    assert_matches_sql(history.table.read(), awkward_tables, "filing_history")
