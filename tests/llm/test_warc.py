"""Test that WARC archives round-trip and use a format compatible with other readers."""

import base64
import hashlib
import re
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException

from outlay.llm import queries
from outlay.llm.warc import (
    CompressionConfig,
    fetch_records,
    read_archives,
    read_index,
    write_archives,
)
from tests.llm.corpus import (
    LONG_TEXT,
    make_pages_df,
    generate_text,
    read_stored_rows,
    make_df,
)
from tests.support import assert_same_rows, values

# Synthetic text that mimics WARC delimiters and headers, used as both a page body and a URL.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né\x00"


def get_payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_similar_pages_df(spark):
    rows = [
        (n, f"http://example.com/{n}", f"<p>{generate_text(n % 299)}</p>")
        for n in range(300)
    ]
    return make_pages_df(spark, rows).coalesce(1)


def test_query_returns_metadata_for_every_page(spark, sample):
    rows = read_stored_rows(sample, "pages", "page_id", "html")
    expected = [
        (page_id, *get_payload_length_and_digest(html), "response", None)
        for page_id, html in rows
    ]
    assert_same_rows(queries.archived_pages(spark, sample), expected)


@pytest.mark.parametrize("smallest", [0, 4])
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, at_any_size, smallest
):
    cases = [
        ((5, "http://a/5", "same"), 0),
        ((0, "http://a/0", "same"), None),
        ((None, None, "same"), 0),
        ((1, None, None), None),
        ((2, "", ""), None if smallest else 1),
        ((3, FAKE_WARC_RECORD, FAKE_WARC_RECORD), None),
        ((4, "http://a/4", LONG_TEXT), None),
        ((4, "http://a/4", LONG_TEXT), None),
        ((4, "http://b/4", LONG_TEXT), 4),
        ((None, "http://a/é ü", "alone"), None),
    ]
    write_archives(
        make_pages_df(spark, [page for page, _ in cases]), str(tmp_path), smallest
    )
    records_df = read_archives(spark, str(tmp_path))

    expected = [
        (
            (
                page_id,
                "response",
                None,
                *get_payload_length_and_digest(html),
                (html or "").encode(),
            )
            if original_id is None
            else (
                page_id,
                "revisit",
                original_id,
                *get_payload_length_and_digest(html),
                None,
            )
        )
        for (page_id, _, html), original_id in cases
    ]
    assert_same_rows(records_df.drop("url", "archive"), expected)
    assert {("about:blank",), ("http://a/%C3%A9%20%C3%BC",)} < set(
        values(records_df, "url")
    )
    assert_same_rows(
        fetch_records(read_index(spark, str(tmp_path)), str(tmp_path)), records_df
    )


def test_archive_starts_with_dictionary_and_has_one_frame_per_record(spark, tmp_path):
    captured_at = datetime(2025, 1, 2, tzinfo=UTC)
    write_archives(make_similar_pages_df(spark), str(tmp_path), captured_at=captured_at)
    (archive,) = tmp_path.glob("*.warc.zst")
    data = archive.read_bytes()
    magic, size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    assert magic == 0x184D2A5D and dictionary.dict_id()

    records, remaining = [], data[8 + size :]
    while remaining:
        frame = zstandard.get_frame_parameters(remaining)
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
        assert frame.has_checksum and frame.dict_id == dictionary.dict_id()
        assert frame.content_size == len(records[-1])
    assert len(records) == 300 and len(data) < 0.7 * sum(
        map(len, map(zstandard.compress, records))
    )

    def get_header(record, name):
        return re.search(rb"\r\n%b: (.*)\r\n" % name, record)[1]

    assert get_header(records[0], b"WARC-Date") == b"2025-01-02T00:00:00Z"
    assert get_header(records[-1], b"WARC-Refers-To") == get_header(
        records[0], b"WARC-Record-ID"
    )
    assert len({get_header(record, b"WARC-Record-ID") for record in records}) == 300

    archive.write_bytes(data[: len(data) // 2])
    with pytest.raises(PythonException, match="fewer than its 300"):
        read_archives(spark, str(tmp_path)).count()


def test_archive_rollover_is_idempotent_on_task_retry(spark, tmp_path):
    class FailOnceCompressionConfig(CompressionConfig):
        def dictionary(self, records):
            if (
                TaskContext.get().attemptNumber() == 0
                and b"Page-ID: 0\r" not in records[0]
            ):
                raise OSError("this attempt is made to fail after its first archive")
            return CompressionConfig.dictionary(self, records)

    compression = FailOnceCompressionConfig(archive_bytes=50_000)
    manifest_df = write_archives(
        make_similar_pages_df(spark), str(tmp_path), compression=compression
    )
    archive_names = [name for (name,) in values(manifest_df, "archive")]
    assert len(archive_names) > 2
    assert {path.name for path in tmp_path.iterdir()} == {
        "manifest",
        "index",
        *archive_names,
    }
    for name, size in values(manifest_df, "archive", "stored_bytes"):
        assert (tmp_path / name).stat().st_size == size
    assert sorted(values(read_archives(spark, str(tmp_path)), "page_id")) == list(
        zip(range(300))
    )


def test_fetch_records_reads_only_requested_frames(spark, tmp_path):
    archive_dir = str(tmp_path)
    write_archives(
        make_similar_pages_df(spark),
        archive_dir,
        compression=CompressionConfig(archive_bytes=150_000),
    )
    index_df = read_index(spark, archive_dir)
    # Zero out all other frames so that decoding any of them would fail.
    unrequested_df = index_df.filter("page_id NOT IN (7, 250)")
    for name, offset, size in values(
        unrequested_df, "archive", "offset", "stored_bytes"
    ):
        with (tmp_path / name).open("r+b") as archive:
            archive.seek(offset)
            archive.write(bytes(size))

    requested_df = make_df(spark, zip([7, 250, 250, 999, None]), "page_id long")
    records_df = fetch_records(
        requested_df.join(index_df, "page_id", "left"), archive_dir
    )
    expected = [(n, f"<p>{generate_text(n)}</p>".encode()) for n in (7, 250, 250)]
    assert_same_rows(records_df.select("page_id", "payload"), expected)


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()
    assert fetch_records(read_index(spark, str(tmp_path)), str(tmp_path)).isEmpty()
