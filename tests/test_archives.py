"""Tests for auditing ZIP archives and reading their lines."""

import io
import random
import zipfile

import pytest

from outlay.errors import MissingInput
from outlay.queries import ingest
from outlay.schema import FILES_SCHEMA, PAID_STAGE
from outlay.sources import files, storage, streamed
from outlay.sources.archives import (
    archive_lines,
    build_archive_manifest,
    audit_archives,
)
from outlay.sources.files import list_folder, read_archives
from outlay.sources.landed import parse_landed
from tests import awkward, by_hand
from tests.support import (
    HEALTH,
    PREAMBLE,
    assert_same_rows,
    make_declaration,
    make_file_rows,
    make_dataframe,
    make_csv_line,
    values,
    write_files,
    make_zip,
)


def expected_audit(archives):
    for path, content in archives.items():
        verdict, member, text = by_hand.open_archive(path, content)
        yield path, by_hand.parse_year(path), verdict, member, text and len(
            by_hand.split_lines(text)
        )


def test_audit_assigns_first_matching_verdict(spark, tables):
    expected = expected_audit(by_hand.read_source_archives(tables))
    assert_same_rows(ingest.archive_audit(spark, str(tables)), expected)


def test_directory_audit_matches_table_audit_including_empty_files(
    spark, awkward_tables, tmp_path
):
    source_dir = write_files(
        tmp_path / "entregas [novas] 100% ção", awkward.zip_archives()
    )
    audit_df = audit_archives(read_archives(spark, source_dir))
    assert_same_rows(
        audit_df, expected_audit(by_hand.read_source_archives(awkward_tables))
    )
    assert len(set(values(audit_df, "verdict"))) == 7


def test_valid_archive_lines_are_numbered_and_decoded(spark, tables):
    expected = [
        (path, by_hand.parse_year(path), line_no, line)
        for path, content in by_hand.read_source_archives(tables).items()
        for line_no, line in enumerate(
            by_hand.split_lines(by_hand.open_archive(path, content)[2] or ""), 1
        )
    ]
    assert_same_rows(ingest.archive_lines(spark, str(tables)), expected)


def test_decodes_all_bytes_as_latin1(spark):
    latin1_chars = "".join(chr(code) for code in range(256) if chr(code) != "\n")
    archives_df = make_dataframe(
        spark,
        make_file_rows({"2024/a.zip": make_zip(PREAMBLE + latin1_chars)}),
        FILES_SCHEMA,
    )
    assert values(archive_lines(archives_df).filter("line_no > 4"), "line") == [
        (latin1_chars,)
    ]


def test_audit_tolerates_corrupt_archives(spark, tmp_path):
    # Deliberately corrupt synthetic archives, one byte at a time.
    rng, corrupt_archives = random.Random(3), {}
    for compression in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        valid_zip = make_zip(make_declaration(), compression)
        for offset in range(len(valid_zip)):
            flipped = bytes([valid_zip[offset] ^ rng.randrange(1, 256)])
            corrupt_archives[f"2024/{compression}-{offset}.zip"] = (
                valid_zip[:offset] + flipped + valid_zip[offset + 1 :]
            )
    audit_rows = values(
        audit_archives(
            make_dataframe(spark, make_file_rows(corrupt_archives), FILES_SCHEMA)
        ),
        "source_path",
        "verdict",
    )
    assert len(audit_rows) == len(corrupt_archives)
    dir_audit_df = audit_archives(
        read_archives(spark, write_files(tmp_path, corrupt_archives))
    )
    assert_same_rows(dir_audit_df.select("source_path", "verdict"), audit_rows)
    for path, verdict in audit_rows:
        if verdict == "good":
            archive = zipfile.ZipFile(io.BytesIO(corrupt_archives[path]))
            assert (
                archive.read(archive.namelist()[0]).decode("latin-1")
                == make_declaration()
            )


def test_large_file_is_split_across_partitions_preserving_line_numbers(
    spark, as_if_huge
):
    row_count = 40_007
    body = "".join(
        make_csv_line("1", HEALTH, PAID_STAGE, str(i + 5)) for i in range(row_count)
    )
    text = (PREAMBLE + body).replace("\n", "\r\n")
    assert len(text) > 2 * streamed.BLOCK_BYTES

    parsed_df = parse_landed(
        make_dataframe(spark, make_file_rows({"2024/finbra.csv": text}), FILES_SCHEMA)
    )
    assert sorted(values(parsed_df, "line_no", "amount")) == [
        (n, n) for n in range(5, row_count + 5)
    ]
    lines_df = archive_lines(
        make_dataframe(
            spark, make_file_rows({"2024/a.zip": make_zip(text)}), FILES_SCHEMA
        )
    )
    assert sorted(values(lines_df, "line_no", "line")) == list(
        enumerate(by_hand.split_lines(text), 1)
    )
    for df in (parsed_df, lines_df):
        assert df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_lists_directory_tree_in_multiple_passes_without_opening_files(
    spark, tmp_path, monkeypatch, plans_run_by
):
    monkeypatch.setattr(files, "FOLDERS_PER_TASK", 1)
    source_dir = write_files(tmp_path, awkward.zip_archives())
    manifest_df = build_archive_manifest(list_folder(spark, source_dir))
    expected_sizes = [
        (path, len(content)) for path, content in awkward.zip_archives().items()
    ]
    assert_same_rows(manifest_df.select("source_path", "size_bytes"), expected_sizes)
    assert not any(
        "content" in plan or "Arrow" in plan
        for plan in plans_run_by(lambda: manifest_df)
    )


def test_storage_error_is_not_treated_as_corrupt_archive(monkeypatch):
    class UnreadableFile(io.BytesIO):
        def size(self):
            return 100

        def read_at(self, *_):
            raise OSError("the store is made to fail")

    monkeypatch.setattr(storage, "open_file", lambda _: UnreadableFile())
    with pytest.raises(storage.StorageReadError):
        zipfile.ZipFile(storage.open_untrusted("file:/a.zip"))


@pytest.mark.parametrize("source", ["absent", "absent.parquet", "other"])
def test_source_without_archives_raises_missing_input(spark, tmp_path, source):
    write_files(tmp_path / "other", {"2024/a.ZIP": b"x"})
    with pytest.raises(MissingInput):
        read_archives(spark, str(tmp_path / source))
