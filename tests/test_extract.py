"""Tests for extracting declaration files from archives into the landing zone."""

import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from outlay.errors import RejectedData
from outlay.plans.extract import STATUSES, extract
from outlay.queries import ingest
from outlay.schema import FILES_SCHEMA, PAID_STAGE
from outlay.sources import streamed
from outlay.sources.landed import read_landed_blocks, parse_landed
from outlay.sources.landing import open_landing
from tests import awkward, by_hand
from tests.support import (
    HEALTH,
    PREAMBLE,
    assert_same_rows,
    make_declaration,
    make_file_rows,
    collect_records,
    run_sql,
    make_csv_line,
    values,
    write_files,
    write_parquet,
    make_zip,
)


def read_files(folder: str) -> dict[str, bytes]:
    paths = [path for path in Path(folder).rglob("*") if path.is_file()]
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


@pytest.mark.parametrize("overwrite", [False, True])
def test_statuses_match_sequential_extraction(spark, tables, overwrite):
    existing_files = by_hand.read_stored_files(tables, "landed_files")
    expected, _ = by_hand.extract(
        by_hand.read_source_archives(tables), existing_files, overwrite
    )
    query = ingest.extract_archives_overwrite if overwrite else ingest.extract_archives
    assert_same_rows(query(spark, str(tables)), expected)


def test_summary_counts_every_status(spark, awkward_tables):
    existing_files = by_hand.read_stored_files(awkward_tables, "landed_files")
    manifest, _ = by_hand.extract(
        by_hand.read_source_archives(awkward_tables), existing_files
    )
    counts = Counter(row[3] for row in manifest)
    assert set(counts) == set(STATUSES)
    assert dict(values(ingest.landing_summary(spark, str(awkward_tables)))) == counts


@pytest.mark.parametrize("overwrite", [False, True])
def test_landing_folder_contains_only_expected_files(
    spark, awkward_tables, tmp_path, overwrite
):
    source = write_files(tmp_path / "zips", awkward.zip_archives())
    target = write_files(tmp_path / "área de pouso", awkward.landed_files())
    manifest, expected_files = by_hand.extract(
        by_hand.read_source_archives(awkward_tables), read_files(target), overwrite
    )

    result = extract(spark, source, target, str(tmp_path / "log"), overwrite=overwrite)

    assert_same_rows(result.manifest, manifest)
    assert read_files(target) == expected_files


@pytest.mark.parametrize("name", ["landed", "landed.parquet"])
def test_changed_archive_is_extracted_only_with_overwrite(spark, tmp_path, name):
    target = str(tmp_path / name)
    log_path = str(tmp_path / "log")
    original = make_declaration(paid="1,00")
    updated = make_declaration(paid="2,00")

    def run_extract(text, **options):
        source = write_files(
            tmp_path / "zips", {"s/2024/a.zip": make_zip(text), "s/2023/a.zip": b"?"}
        )
        result = extract(spark, source, target, log_path, **options)
        assert values(result.rejected) == [("s/2023/a.zip", "corrupt")]
        landed = values(
            read_landed_blocks(open_landing(spark, target).files()), "path", "content"
        )
        return dict(values(result.summary)), landed

    def make_expected_state(text, extracted):
        counts = {
            "extracted": extracted,
            "refreshed": 0,
            "skipped": 1 - extracted,
            "rejected": 1,
        }
        return counts, [("s/2024/finbra.csv", text.encode())]

    assert run_extract(original) == make_expected_state(original, 1)
    stored_files = read_files(target)
    assert run_extract(updated) == make_expected_state(original, 0)
    assert read_files(target) == stored_files
    assert run_extract(updated, overwrite=True) == make_expected_state(updated, 1)


def test_files_are_outdated_when_reextraction_would_change_them(spark, tables):
    landed = by_hand.read_stored_files(tables, "landed_files")
    fresh = by_hand.extract(by_hand.read_source_archives(tables), {}, overwrite=True)[1]
    expected = [
        (
            path,
            {None: "orphaned", landed[path]: "current"}.get(
                fresh.get(path), "outdated"
            ),
        )
        for row in collect_records(run_sql(tables, "header_audit"))
        if row["verdict"] == "valid" and (path := row["path"])
    ]
    actual = ingest.stale_landings(spark, str(tables))
    assert_same_rows(actual.select("path", "freshness"), expected)


def test_plain_parquet_landing_table_is_updated_in_place(spark, tmp_path):
    target = tmp_path / "landed.parquet"
    before = {
        "2023/finbra.csv": make_declaration(paid="1,00"),
        "2024/finbra.csv": "cut",
    }
    write_parquet(target / "files-0", make_file_rows(before), FILES_SCHEMA)
    source = write_files(
        tmp_path / "zips", {"2024/a.zip": make_zip(make_declaration())}
    )

    extract(spark, source, str(target), str(tmp_path / "log"))

    after = dict(values(open_landing(spark, str(target)).files(), "path", "content"))
    expected = before | {"2024/finbra.csv": make_declaration()}
    assert after == {path: text.encode() for path, text in expected.items()}


def test_strict_mode_lands_no_files_when_an_archive_is_rejected(spark, tmp_path):
    source = write_files(
        tmp_path / "zips",
        {"2024/a.zip": make_zip(make_declaration()), "24/b.zip": b"x"},
    )
    with pytest.raises(RejectedData, match="24/b.zip is rejected: bad_year"):
        extract(
            spark, source, str(tmp_path / "landed"), str(tmp_path / "log"), strict=True
        )
    assert not (tmp_path / "landed").exists()


def test_rejects_path_traversal_outside_landing_folder(spark, tmp_path):
    rows = make_file_rows({"../2024/a.zip": make_zip(make_declaration())})
    source = write_parquet(tmp_path / "zips.parquet", rows, FILES_SCHEMA)
    with pytest.raises(PythonException, match="outside"):
        extract(spark, source, str(tmp_path / "landed"), str(tmp_path / "log"))
    assert not (tmp_path / "2024").exists()


def test_large_zip_member_is_stored_in_blocks_and_fully_overwritten(
    spark, tmp_path, at_any_size
):
    numbers = range(5, 40_000)
    lines = [make_csv_line("1", HEALTH, PAID_STAGE, str(number)) for number in numbers]
    text = "x" * streamed.BLOCK_BYTES + PREAMBLE + "".join(lines)
    target = str(tmp_path / "landed [1].parquet")
    log_path = str(tmp_path / "log")

    def run_extract(content, **options):
        source = write_files(tmp_path / "zips", {"2024/a.zip": make_zip(content)})
        return values(extract(spark, source, target, log_path, **options).manifest)[0][
            3:
        ]

    checksum = hashlib.sha256(text.encode()).hexdigest()
    assert [run_extract(text), run_extract(text)] == [
        ("extracted", checksum),
        ("skipped", checksum),
    ]
    blocks = open_landing(spark, target).files()
    assert blocks.count() > 2
    assert sorted(values(parse_landed(blocks), "line_no", "amount")) == [
        (n, n) for n in numbers
    ]

    run_extract(make_declaration(), overwrite=True)
    assert values(open_landing(spark, target).files(), "content") == [
        (make_declaration().encode(),)
    ]


def test_large_file_is_extracted_to_folder_and_read_in_blocks(spark, tmp_path):
    numbers = range(5, 40_000)
    block_size = streamed.BLOCK_BYTES
    lines = [make_csv_line("1", HEALTH, PAID_STAGE, str(number)) for number in numbers]
    lines[9] = make_csv_line("1", "ç" * block_size, PAID_STAGE, "14")
    text = (
        ("x" + "ã" * block_size + PREAMBLE + "".join(lines))
        .replace("\n", "\r\n")
        .rstrip()
    )
    source = write_files(tmp_path / "zips", {"2024/a.zip": make_zip(text)})
    target = tmp_path / "landed"

    extract(spark, source, str(target), str(tmp_path / "log"))

    assert read_files(target) == {"2024/finbra.csv": text.encode()}
    table_path = write_parquet(
        tmp_path / "landed.parquet", make_file_rows(read_files(target)), FILES_SCHEMA
    )
    for landing_path in (str(target), table_path):
        files = open_landing(spark, landing_path).files()
        sizes = values(read_landed_blocks(files).selectExpr("octet_length(content)"))
        assert len(sizes) > 3 and max(sizes)[0] < 3.1 * block_size
        assert sorted(values(parse_landed(files), "line_no", "amount")) == [
            (n, n) for n in numbers
        ]
