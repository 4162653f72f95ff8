"""Streaming results must not depend on batch boundaries, arrival order, restarts or replays."""

import os
import posixpath
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from outlay.queries import streams
from outlay.schema import FILES_SCHEMA, FILING_LINES_SCHEMA, LEDGER_SCHEMA, MAIN_TOTAL
from outlay.sources.keyed_table import KeyedTable
from outlay.streaming.archives import ArchiveIngest
from outlay.streaming.coverage import YearCoverage
from outlay.streaming.execution import LatestExecution, OverExecutionAlerts
from outlay.streaming.inputs import archive_stream, filing_line_stream
from outlay.streaming.intake import DailyIntake, LedgerAppend
from tests import awkward, by_hand
from tests.support import (
    PREAMBLE,
    assert_matches_sql,
    assert_same_rows,
    cell,
    make_declaration,
    make_file_rows,
    make_filing_rows,
    collect_records,
    run_sql,
    values,
    write_files,
    write_parquet,
    make_zip,
)

JOBS = {
    "stream_ledger_append": LedgerAppend,
    "stream_latest_execution": LatestExecution,
    "stream_year_coverage": YearCoverage,
    "stream_daily_intake": DailyIntake,
    "stream_over_execution": OverExecutionAlerts,
}


def write_to_inbox(inbox, rows, schema=FILING_LINES_SCHEMA) -> str:
    write_parquet(inbox / f"{len(list(inbox.glob('*')))}.parquet", rows, schema)
    return str(inbox)


def simulate_crash_before_commit(job, stream):
    """Run the job, then delete its last checkpoint commit to simulate a crash after the write."""
    job.catch_up(stream)
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_and_replayed_micro_batches_match_batch_result(
    spark, awkward_tables, function_names, tmp_path, name
):
    lines = collect_records(pq.read_table(awkward_tables / "filing_lines.parquet"))
    newest_first = sorted(lines, key=lambda row: row["filed_at"], reverse=True)
    extra_args = [function_names] if JOBS[name] is LedgerAppend else []
    job = JOBS[name](spark, str(tmp_path / "job"), *extra_args)
    inbox = tmp_path / "inbox"

    job.catch_up(
        filing_line_stream(spark, write_to_inbox(inbox, newest_first[300:900:2]))
    )
    simulate_crash_before_commit(
        job, filing_line_stream(spark, write_to_inbox(inbox, lines[:800]))
    )
    write_to_inbox(inbox, lines[700:1500])
    result_df = job.catch_up(
        filing_line_stream(
            spark, write_to_inbox(inbox, lines[1500:]), files_per_batch=1
        )
    )

    expected_cols = run_sql(awkward_tables, name).column_names
    assert_matches_sql(result_df.select(*expected_cols), awkward_tables, name)


def test_streamed_ledger_has_all_ledger_columns(spark, function_names, tmp_path):
    inbox = write_to_inbox(
        tmp_path / "inbox",
        make_filing_rows(1, 0, cell("A", 1, None) + cell("A", 1, None, "?")),
    )
    job = LedgerAppend(spark, str(tmp_path), function_names)
    job.catch_up(filing_line_stream(spark, inbox))
    assert job.ledger().select(*LEDGER_SCHEMA.names).count() == 1
    assert values(job.quarantine(), "reject_reason") == [("unclassified",)]


@pytest.mark.parametrize("name", ["stream_year_coverage", "stream_over_execution"])
def test_job_recovers_from_failure_between_table_writes(
    spark, awkward_tables, tmp_path, monkeypatch, name
):
    job = JOBS[name](spark, str(tmp_path))
    original_replace = KeyedTable.replace
    call_counter = count(1)

    def fail_second_write(*args, **kwargs):
        if next(call_counter) == 2:
            raise RuntimeError("stopped for the test")
        return original_replace(*args, **kwargs)

    monkeypatch.setattr(KeyedTable, "replace", fail_second_write)
    stream = filing_line_stream(spark, str(awkward_tables / "filing_lines.parquet"))
    with pytest.raises(StreamingQueryException, match="for the test"):
        job.catch_up(stream)
    assert_matches_sql(job.catch_up(stream), awkward_tables, name)


def test_running_job_processes_new_files_and_preserves_session_config(spark, tmp_path):
    job = LatestExecution(spark, str(tmp_path / "job"))
    original_conf = spark.conf.getAll
    inbox = write_to_inbox(
        tmp_path / "inbox", make_filing_rows(1, 0, cell("A", 100, 50))
    )
    query = job.start(filing_line_stream(spark, inbox), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert values(job.read(), "execution_rate") == [(0.5,)]
        staging_dir = write_to_inbox(
            tmp_path / "outbox", make_filing_rows(2, 1, cell("A", 100, 75))
        )
        Path(staging_dir, "0.parquet").rename(Path(inbox, "1.parquet"))
        query.processAllAvailable()
        assert values(job.read(), "execution_rate") == [(0.75,)]
        assert "rocksdb" in query.lastProgress.json
        assert spark.conf.getAll == original_conf
    finally:
        query.stop()


def test_alerts_are_raised_retracted_and_closed(spark, tmp_path):
    job = OverExecutionAlerts(spark, str(tmp_path / "job"))
    committed_row, paid_row, extra_paid_row = make_filing_rows(
        5, 10, cell("A", 100, 90) + cell("A", None, 20)
    )

    def ingest_and_get_alerts(*rows):
        stream = filing_line_stream(spark, write_to_inbox(tmp_path / "inbox", rows))
        return values(job.catch_up(stream), "excess", "is_open")

    assert ingest_and_get_alerts(paid_row) == [(90, True)]
    assert ingest_and_get_alerts(committed_row, paid_row) == []
    assert ingest_and_get_alerts(
        extra_paid_row, *make_filing_rows(9, 1, cell("A", 1, 1))
    ) == [(10, True)]
    assert ingest_and_get_alerts(
        *make_filing_rows(2, 20, cell("A", 1, 1, MAIN_TOTAL))
    ) == [(10, False)]


def test_ingest_keeps_the_latest_valid_archive_per_folder(spark, tables):
    latest_by_folder = {}
    files = collect_records(pq.read_table(tables / "zip_archives.parquet"))
    for file in sorted(files, key=lambda file: (file["modified_at"], file["path"])):
        text = by_hand.open_archive(file["path"], file["content"])[2]
        if text and file["path"].endswith(".zip"):
            latest_by_folder[posixpath.dirname(file["path"])] = (
                file["path"],
                *by_hand.summarize_declaration(text),
            )
    expected = [
        (folder, int(folder[-4:]), *summary)
        for folder, summary in latest_by_folder.items()
    ]
    assert_same_rows(streams.stream_archive_ingest(spark, str(tables)), expected)


def test_only_a_newer_valid_archive_replaces_the_current_one(spark, tmp_path):
    job = ArchiveIngest(spark, str(tmp_path / "job"))

    def deliver_archive(name, day, content):
        rows = make_file_rows({f"s/2024/{name}.zip": content}, day)
        return archive_stream(
            spark, write_to_inbox(tmp_path / "inbox.parquet", rows, FILES_SCHEMA)
        )

    def ingest_and_read(stream):
        return values(
            job.catch_up(stream), "source_path", "row_count", "malformed_lines"
        )

    initial_state = [("s/2024/m.zip", 2, 1)]
    assert (
        ingest_and_read(deliver_archive("m", 5, make_zip(make_declaration() + "Fim\n")))
        == initial_state
    )
    assert values(job.malformed_lines(), "line_no", "line") == [(7, "Fim")]
    assert sorted(values(job.rows(), "line_no", "amount")) == [(5, 2_000), (6, 1_500)]
    assert (
        ingest_and_read(deliver_archive("older", 1, make_zip(make_declaration())))
        == initial_state
    )
    assert ingest_and_read(deliver_archive("bad", 9, b"?")) == initial_state
    updated_stream = deliver_archive("a", 6, make_zip(PREAMBLE))
    simulate_crash_before_commit(job, updated_stream)
    assert ingest_and_read(updated_stream) == [("s/2024/a.zip", 0, 0)]
    assert values(job.bad_archives.read()) == [("s/2024/bad.zip", "corrupt")]


def test_archives_are_ingested_from_nested_directories(spark, tmp_path):
    job = ArchiveIngest(spark, str(tmp_path / "job"))
    for path in ("s/2024/a.zip", "t ç/2023/a.zip"):
        inbox = write_files(tmp_path / "inbox", {path: make_zip(make_declaration())})
        result_df = job.catch_up(archive_stream(spark, inbox))
    assert sorted(values(result_df, "folder", "row_count")) == [
        ("s/2024", 2),
        ("t ç/2023", 2),
    ]


def test_directory_source_matches_table_source_regardless_of_file_names(
    spark, awkward_tables, tmp_path
):
    inbox = write_files(tmp_path / "_inbox", awkward.zip_archives())
    for path in awkward.zip_archives():
        os.utime(f"{inbox}/{path}", (0, 0))
    directory_job, table_job = (
        ArchiveIngest(spark, str(tmp_path / name)) for name in "ab"
    )
    simulate_crash_before_commit(directory_job, archive_stream(spark, inbox))
    table_job.catch_up(
        archive_stream(spark, str(awkward_tables / "zip_archives.parquet"))
    )

    assert_same_rows(
        directory_job.catch_up(archive_stream(spark, inbox)), table_job.read()
    )
    assert_same_rows(directory_job.bad_archives.read(), table_job.bad_archives.read())
    assert ("a/2022/1.zip", "corrupt") in values(directory_job.bad_archives.read())

    write_files(tmp_path / "_inbox", {"a/2022/1.zip": make_zip(make_declaration())})
    assert ("a/2022",) in values(
        directory_job.catch_up(archive_stream(spark, inbox)), "folder"
    )
    assert ("a/2022/1.zip", "corrupt") not in values(directory_job.bad_archives.read())
