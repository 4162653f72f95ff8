"""Tests for delivery auditing and incremental refresh of folders whose deliveries changed."""

import posixpath

import pytest

from outlay.errors import RejectedData, UnsupportedFormat
from outlay.plans import refresh as job
from outlay.plans.consolidate import consolidate
from outlay.plans.ingest import ingest_deliveries
from outlay.queries import corrections
from outlay.schema import PAID_STAGE
from outlay.sources.landing import open_landing
from outlay.sources.ledgers import read_ledger
from outlay.sources.reports import read_report_lines
from outlay.sources.tracked_ledger import TrackedLedger
from tests import awkward, by_hand
from tests.support import (
    PREAMBLE,
    assert_same_rows,
    make_declaration,
    make_csv_line,
    values,
    write_files,
    make_zip,
)


def get_modification_times(*folders):
    return {
        path: path.stat().st_mtime_ns
        for folder in folders
        for path in folder.rglob("*")
    }


@pytest.fixture
def refresh(spark, function_names, tmp_path):
    def run_refresh(archives, ledger_name="ledger.parquet", **options):
        source_dir = write_files(tmp_path / "zips", archives)
        paths = [str(tmp_path / name) for name in ("landed", ledger_name, "run")]
        return job.refresh(spark, source_dir, *paths, function_names, **options)

    return run_refresh


def test_ingest_reports_the_outcome_of_every_archive(spark, function_names, tmp_path):
    archives = {
        "_a/2024/1.zip": b"",
        "_a/2024/2.zip": make_zip(
            make_declaration() + "Fim\n" + make_csv_line("1", "?", PAID_STAGE, "9")
        ),
        "_a/2024/3.zip": make_zip(PREAMBLE),
        "b:c/2024/.zip": make_zip(PREAMBLE),
        "b:c/24/1.zip": make_zip(make_declaration()),
    }
    source_dir = write_files(tmp_path / "zips", archives | {"b:c/2023/1.ZIP": b""})
    paths = [str(tmp_path / name) for name in ("landed", "ledger.parquet")]
    outcomes = [
        ("corrupt", "rejected", 0, 0, 0),
        ("good", "extracted", 2, 2, 3_500),
        ("good", "skipped", 0, 0, 0),
        ("good", "extracted", 0, 0, 0),
        ("bad_year", "rejected", 0, 0, 0),
    ]
    archive_outcomes = zip(archives.items(), outcomes, strict=True)
    expected = [
        (path, len(content), *outcome) for (path, content), outcome in archive_outcomes
    ]
    assert_same_rows(
        ingest_deliveries(spark, source_dir, *paths, function_names), expected
    )


def test_refresh_actions_match_per_folder_content_changes(spark, tables):
    archives = dict(
        sorted(by_hand.read_stored_files(tables, "branch_archives").items())
    )
    landed_files = by_hand.read_stored_files(tables, "branch_landings")
    valid_by_folder = {
        posixpath.dirname(path): content
        for path, content in landed_files.items()
        if path.endswith("/finbra.csv")
        and by_hand.parse_year(path)
        and by_hand.is_valid(content)
    }
    expected = {folder: (folder, None, "kept") for folder in valid_by_folder}
    for path, content in archives.items():
        if path.endswith(".zip") and (text := by_hand.open_archive(path, content)[2]):
            folder = posixpath.dirname(path)
            action = {None: "added", text.encode(): "unchanged"}.get(
                valid_by_folder.get(folder), "replaced"
            )
            expected[folder] = (folder, path, action)
    actual = values(corrections.refresh_changed_deliveries(spark, str(tables)))
    assert_same_rows([row[:3] for row in actual], expected.values())
    assert all(
        row[3::2] == row[4::2] for row in actual if row[2] in ("kept", "unchanged")
    )


def test_refresh_reprocesses_only_changed_folders_and_is_idempotent(
    spark, refresh, tmp_path
):
    write_files(
        tmp_path / "landed", {"kept/2024/finbra.csv": make_declaration(paid="1")}
    )
    initial_archive = make_zip(make_declaration(paid="2"))
    refresh({f"{name}/2024/a.zip": initial_archive for name in ("same", "new", "nil")})
    unchanged_mtimes = get_modification_times(
        tmp_path / "landed/kept", tmp_path / "landed/same"
    )

    changes = {
        "new": make_declaration(paid="4"),
        "nil": PREAMBLE,
        "added": make_declaration(paid="8"),
    }
    result = refresh(
        {f"{name}/2024/b.zip": make_zip(text) for name, text in changes.items()}
    )

    assert sorted(values(result.folders)) == [
        ("added/2024", "added/2024/b.zip", "added", 0, 2, 0, 8),
        ("kept/2024", None, "kept", 2, 2, 1, 1),
        ("new/2024", "new/2024/b.zip", "replaced", 2, 2, 2, 4),
        ("nil/2024", "nil/2024/b.zip", "replaced", 2, 0, 2, 0),
        ("same/2024", "same/2024/a.zip", "unchanged", 2, 2, 2, 2),
    ]
    report_lines = values(read_report_lines(spark, result.reports), "line")
    assert any(";8000,0;15,0;" in text for (text,) in report_lines)
    refreshed_mtimes = get_modification_times(
        tmp_path / "landed", tmp_path / "ledger.parquet"
    )
    assert unchanged_mtimes.items() < refreshed_mtimes.items()
    assert set(values(refresh({}).folders, "action")) == {("kept",), ("unchanged",)}
    assert (
        get_modification_times(tmp_path / "landed", tmp_path / "ledger.parquet")
        == refreshed_mtimes
    )


def test_rerun_of_refresh_interrupted_after_landing_matches_full_rebuild(
    spark, refresh, function_names, tmp_path, monkeypatch
):
    landing_dir = write_files(tmp_path / "landed", awkward.landed_files())
    ledger_path = str(tmp_path / "ledger.parquet")
    rebuilt_path = str(tmp_path / "fresh.parquet")
    tracked_ledger = TrackedLedger(spark, ledger_path)
    job.consolidate_changes(
        tracked_ledger, open_landing(spark, landing_dir), function_names
    )

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TrackedLedger, "replace", raise_interrupt)
        refresh(awkward.zip_archives())
    # Simulate a partial file left by a killed writer; the content is arbitrary.
    write_files(
        tmp_path / "ledger.parquet", {"change=2/part=rows/part-0.parquet": b"half"}
    )
    with pytest.raises(RejectedData, match="check"):
        refresh({}, strict=True)

    assert not (tmp_path / "run/reports").exists()
    consolidate(spark, landing_dir, function_names, rebuilt_path)
    assert_same_rows(read_ledger(spark, ledger_path), read_ledger(spark, rebuilt_path))
    assert_same_rows(
        tracked_ledger.quarantine(),
        spark.read.parquet(f"{rebuilt_path}.log/quarantine"),
    )


@pytest.mark.parametrize("name", ["plain.parquet", "plain.csv"])
def test_ledger_without_lineage_is_rejected_before_any_write(
    spark, refresh, function_names, tmp_path, name
):
    landing_dir = write_files(
        tmp_path / "landed", {"2024/finbra.csv": make_declaration()}
    )
    consolidate(spark, landing_dir, function_names, str(tmp_path / name))
    write_files(tmp_path / "zips", {"2024/a.zip": make_zip(make_declaration(paid="1"))})
    initial_mtimes = get_modification_times(tmp_path)
    with pytest.raises(UnsupportedFormat):
        refresh({}, name)
    assert get_modification_times(tmp_path) == initial_mtimes
