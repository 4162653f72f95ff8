"""End-to-end tests of all four pipeline stages, for both fresh and resumed runs."""

import shutil
from collections import Counter

import pytest

from outlay.errors import RejectedData
from outlay.plans import full_run as job
from outlay.queries import ingest
from outlay.schema import FILES_SCHEMA, RAW_LEDGER_SCHEMA
from outlay.sources.reports import read_report_lines
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_declaration,
    make_file_rows,
    collect_records,
    run_sql,
    values,
    write_files,
    write_parquet,
    make_zip,
)


def write_expected_raw_ledger(landed_files, tables, folder):
    """Write the raw ledger expected from the landed files to `folder` and return its rows."""
    write_parquet(
        folder / "landed_files.parquet", make_file_rows(landed_files), FILES_SCHEMA
    )
    shutil.copyfile(
        tables / "function_names.parquet", folder / "function_names.parquet"
    )
    rows = collect_records(
        run_sql(folder, "consolidate_ledger")
        .select(RAW_LEDGER_SCHEMA.names)
        .drop_null()
    )
    write_parquet(folder / "raw_ledger.parquet", rows, RAW_LEDGER_SCHEMA)
    return rows


def test_fresh_run_ranks_entities_from_valid_archives(spark, tables, tmp_path):
    write_expected_raw_ledger(
        by_hand.extract(by_hand.read_source_archives(tables), {})[1], tables, tmp_path
    )
    assert_matches_sql(
        ingest.reproduce_all(spark, str(tables)), tmp_path, "entity_ranking"
    )


def test_resumed_run_keeps_valid_files_and_extracts_the_rest(spark, tables, tmp_path):
    before = by_hand.read_stored_files(tables, "landed_files")
    after = by_hand.extract(by_hand.read_source_archives(tables), before)[1]
    changed = {
        path: content for path, content in after.items() if before.get(path) != content
    }
    row_counts = Counter()
    relanded_counts = Counter()
    checksums = Counter()
    for row in write_expected_raw_ledger(after, tables, tmp_path / "all"):
        row_counts[row["fiscal_year"], row["entity_id"]] += 1
        checksums[row["fiscal_year"], row["entity_id"]] += row["amount"]
    for row in write_expected_raw_ledger(changed, tables, tmp_path / "new"):
        relanded_counts[row["fiscal_year"], row["entity_id"]] += 1

    expected = [
        (*key, row_counts[key], relanded_counts[key], checksums[key])
        for key in row_counts
    ]
    assert_same_rows(ingest.resume_stopped_run(spark, str(tables)), expected)


def test_resuming_after_each_interrupted_stage_produces_same_ledger_and_reports(
    spark, awkward_tables, function_names, tmp_path, monkeypatch
):
    source = str(awkward_tables / "zip_archives.parquet")
    run_dir = tmp_path / "run"
    # Simulate the partial output of a killed writer; the file contents are dummy bytes.
    partial_outputs = {
        "extract": "landed.parquet/snapshot=1/part-00000.parquet",
        "consolidate": "ledger.parquet/fiscal_year=1999/part-00000.parquet",
        "validate_ledger": "validation/checks/part-00000.parquet",
        "publish_reports": "reports/entity_ranking.csv/part-00009-x-c000.csv",
    }

    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    for stage, partial_path in partial_outputs.items():
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(job, stage, raise_interrupt)
            job.full_run(spark, source, str(run_dir), function_names)
        write_files(run_dir, {partial_path: b"half\nwritten\n"})
    result = job.full_run(spark, source, str(run_dir), function_names)

    landed_files = by_hand.extract(by_hand.read_source_archives(awkward_tables), {})[1]
    rows = write_expected_raw_ledger(
        landed_files, awkward_tables, tmp_path / "expected"
    )
    assert_same_rows(
        result.ledger.select(*RAW_LEDGER_SCHEMA.names),
        [tuple(row.values()) for row in rows],
    )
    reports = read_report_lines(spark, result.reports)
    assert_same_rows(reports, by_hand.render_report_lines(tmp_path / "expected"))
    assert sorted(values(result.validation.checks, "check_no")) == list(
        zip([1, 2, 3, 5, 6, 7, 8, 9])
    )


def test_strict_mode_publishes_no_reports_when_validation_fails(
    spark, function_names, tmp_path
):
    source = write_files(
        tmp_path / "zips", {"2024/a.zip": make_zip(make_declaration())}
    )
    with pytest.raises(RejectedData, match="check 'years' failed with 5"):
        job.full_run(spark, source, str(tmp_path / "run"), function_names, strict=True)
    assert (tmp_path / "run" / "validation" / "checks").exists()
    assert not (tmp_path / "run" / "reports").exists()
