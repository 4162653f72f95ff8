"""Read and write WARC 1.1 archives compressed with a Zstandard dictionary (``.warc.zst``).

Each record is a separate frame, which allows random access by offset. Small frames compress poorly,
so a dictionary is trained on an archive's first records and stored in a skippable frame at its
start. A folder holds the archives and two Parquet tables: ``index`` stores each record's location,
and ``manifest``, which is written last, lists the archives.
"""

import base64
import hashlib
import io
import string
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from outlay.llm.documents import join_by_id, select_and_cast, null_to_empty
from outlay.llm.tasks import BATCH_BYTES, Columns, map_arrow_partitions
from outlay.lookup import Lookup
from outlay.runtime import materialise, shuffle_partitions
from outlay.sources.filesystem import qualify_path, require_unused_folder
from outlay.sources.storage import create_file, open_file
from outlay.sources.tables import read_table, write_table

# Constants defined by the WARC 1.1 standard and its Zstandard extension.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
_BLANK_LINE = b"\r\n\r\n"

_NO_URL = "about:blank"
_ROW_BYTES = 1024
_INDEX_SCHEMA = "page_id long, url string, archive string, offset long, stored_bytes long, raw_bytes long"
_MANIFEST_SCHEMA = "archive string, records long, raw_bytes long, stored_bytes long"
_RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, archive string"
)


class _Record(NamedTuple):
    page_id: int | None
    url: str
    data: bytes

    def size(self) -> int:
        return len(self.data)


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _encode_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _take_until_bytes(
    items: Iterator, byte_budget: int, size: Callable[..., int]
) -> Iterator:
    """Yield items until their total size reaches or exceeds ``byte_budget``."""
    for item in items:
        yield item
        byte_budget -= size(item)
        if byte_budget <= 0:
            return


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batch_rows(rows: Iterator[dict]) -> Iterator[Columns]:
    def estimate_row_bytes(row: dict) -> int:
        return len(row.get("payload") or b"") + len(row["url"]) + _ROW_BYTES

    while batch := list(_take_until_bytes(rows, BATCH_BYTES, estimate_row_bytes)):
        yield {name: [row[name] for row in batch] for name in batch[0]}


@dataclass(frozen=True)
class CompressionConfig:
    """Compression settings and the uncompressed size at which to roll over to a new archive."""

    level: int = 6
    dictionary_bytes: int = 110 << 10
    training_bytes: int = 4 << 20
    archive_bytes: int = 1 << 30

    def dictionary(self, records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
        """Train a dictionary sized in proportion to the records; return None if too few."""
        size = min(self.dictionary_bytes, sum(map(len, records)) // 20)
        try:
            return zstandard.train_dictionary(
                size, records, k=256, d=8, level=self.level
            )
        except zstandard.ZstdError:
            return None


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    date: str
    compression: CompressionConfig

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Write one partition. Files are named by partition id, so retries add no extra files."""
        records = map(self._record, _rows(batches))
        for archive_number in count():
            archive_records = _take_until_bytes(
                records, self.compression.archive_bytes, _Record.size
            )
            training_records = list(
                _take_until_bytes(
                    archive_records, self.compression.training_bytes, _Record.size
                )
            )
            if not training_records:
                return
            name = f"pages-{TaskContext.get().partitionId():07}-{archive_number:05}.warc.zst"
            yield from _batch_rows(
                self._archive(name, training_records, archive_records)
            )

    def _archive(
        self,
        name: str,
        training_records: list[_Record],
        remaining_records: Iterator[_Record],
    ) -> Iterator[dict]:
        """Write one archive and yield an index row for each record."""
        level = self.compression.level
        dictionary = self.compression.dictionary(
            [record.data for record in training_records]
        )
        compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
        with create_file(f"{self.folder}/{name}") as stream:
            if dictionary:
                dict_frame = zstandard.compress(dictionary.as_bytes(), level)
                stream.write(
                    _DICTIONARY_MAGIC
                    + len(dict_frame).to_bytes(4, "little")
                    + dict_frame
                )
            for record in chain(training_records, remaining_records):
                offset, frame = stream.tell(), compressor.compress(record.data)
                stream.write(frame)
                yield {
                    "page_id": record.page_id,
                    "url": record.url,
                    "archive": name,
                    "offset": offset,
                    "stored_bytes": len(frame),
                    "raw_bytes": record.size(),
                }

    def _identity(self, page: dict, digest: str) -> tuple[str, str]:
        """Return a deterministic record id and target URI, so revisits can derive an original's."""
        target_uri = quote(page["url"] or _NO_URL, safe=string.punctuation)
        name = f"{target_uri} {self.date} {page['page_id']} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", target_uri

    def _record(self, page: dict) -> _Record:
        payload = page["payload"]
        original = page["original"]
        digest = _digest(payload)
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
            b"" if original else payload
        )
        record_id, target_uri = self._identity(page, digest)
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
            "WARC-Target-URI": target_uri,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        if original:
            original_id, original_uri = self._identity(original, digest)
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": original_id,
                "WARC-Refers-To-Target-URI": original_uri,
                "WARC-Refers-To-Date": self.date,
                "Refers-To-Page-ID": original["page_id"],
            }
        return _Record(
            page["page_id"],
            target_uri,
            _encode_headers(_VERSION, fields) + block + _BLANK_LINE,
        )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their ``payload`` and, for revisits, the id and URL of the ``original``.

    Duplicates are grouped using only their digests, so a skewed group does not shuffle its payloads
    to a single task.
    """
    url = make_valid_utf8("url").alias("url")
    payload = null_to_empty("html").cast("binary")
    content_hash = unhex(sha2(payload, 256)).alias("content")
    page_key = struct(
        col("page_id").isNull().alias("unnamed"), "page_id", url, content_hash
    )
    keyed_pages = select_and_cast(
        pages, page_id="long", url="string", html="string"
    ).select(page_key.alias("page"), payload.alias("payload"))
    dedup_candidates = keyed_pages.filter(octet_length("payload") >= min_revisit_bytes)
    digests = materialise(dedup_candidates.select("page", "page.content"))
    originals = (
        digests.groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    revisits = Lookup(originals).attach(digests, ["content"]).select("page", "original")
    revisits = Lookup(revisits.filter(col("page") != col("original")).distinct())
    joined = join_by_id(keyed_pages, revisits, "page", "left")
    return joined.select("page.page_id", "page.url", "payload", "original")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression: CompressionConfig = CompressionConfig(),
) -> DataFrame:
    """Write one record per page into an unused folder, and return the manifest.

    The payload is the UTF-8 encoded HTML, of any length; null is written as empty. Among pages with
    identical payloads of at least ``min_revisit_bytes``, the one with the smallest id is written as
    a ``response`` and the others as ``revisit`` records that refer to it. Null ids sort last, ties
    are broken by URL, and rows that match in all three columns produce identical records. A missing
    URL is written as ``about:blank``; spaces, control characters and non-ASCII characters in URLs
    are percent-encoded. Empty input produces an empty manifest, and extra columns are ignored.
    """
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    folder = require_unused_folder(pages.sparkSession, folder)
    writer = _WarcWriter(folder, f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}", compression)
    entries = map_arrow_partitions(
        _with_revisit_targets(pages, min_revisit_bytes), writer, _INDEX_SCHEMA
    )
    index = write_table(entries, f"{folder}/index")
    manifest = index.groupBy("archive").agg(
        F.count("*").alias("records"),
        F.sum("raw_bytes").alias("raw_bytes"),
        F.max(col("offset") + col("stored_bytes")).alias("stored_bytes"),
    )
    return write_table(manifest, f"{folder}/manifest")


def _load_decompressor(archive: pa.NativeFile) -> zstandard.ZstdDecompressor:
    """Load the dictionary, if present, and leave the archive positioned at its first record."""
    dictionary = None
    if archive.read(4) == _DICTIONARY_MAGIC:
        data = archive.read(int.from_bytes(archive.read(4), "little"))
        if data.startswith(zstandard.FRAME_HEADER):
            data = zstandard.decompress(data)
        dictionary = zstandard.ZstdCompressionDict(data)
    else:
        archive.seek(0)
    return zstandard.ZstdDecompressor(dictionary)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    pairs = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _read_record(stream: BinaryIO, archive: str) -> dict:
    """Parse and validate a record. The stream must be positioned just after its version line."""
    fields = _read_fields(stream)
    block = io.BytesIO(stream.read(int(fields["content-length"])))
    block.readline()
    http_headers = _read_fields(block)
    payload = block.read()
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_response = fields["warc-type"] == "response"
    is_complete = stream.read(len(_BLANK_LINE)) == _BLANK_LINE
    if not is_complete or (is_response and _digest(payload) != digest):
        raise ValueError(f"record {fields['warc-record-id']} of {archive} is damaged")
    page_id = fields.get("page-id")
    refers_to = fields.get("refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
        "archive": archive,
    }


def _read_archive(folder: str, name: str, expected_count: int) -> Iterator[dict]:
    with open_file(f"{folder}/{name}") as archive:
        reader = _load_decompressor(archive).stream_reader(
            archive, read_across_frames=True
        )
        stream = io.BufferedReader(reader)
        for _ in range(expected_count):
            if not stream.readline().startswith(b"WARC/"):
                raise ValueError(
                    f"{name} holds fewer than its {expected_count} records"
                )
            yield _read_record(stream, name)


def _read_archives(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for entry in _rows(batches):
        yield from _batch_rows(
            _read_archive(folder, entry["archive"], entry["records"])
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in a folder, streaming each archive within a single task.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page),
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) of the full payload, ``payload`` (null
    for revisits) and ``archive``. The read fails on a checksum or digest mismatch, or a missing
    record.
    """
    manifest = read_table(
        spark, f"{folder}/manifest", StructType.fromDDL(_MANIFEST_SCHEMA)
    )
    repartitioned = manifest.repartitionByRange(shuffle_partitions(spark), "archive")
    return map_arrow_partitions(
        repartitioned,
        partial(_read_archives, qualify_path(spark, folder)),
        _RECORDS_SCHEMA,
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's ``page_id``, ``url``, ``archive``, ``offset`` and sizes."""
    return read_table(spark, f"{folder}/index", StructType.fromDDL(_INDEX_SCHEMA))


def _read_indexed_records(folder: str, entries: Iterator[dict]) -> Iterator[dict]:
    for name, archive_entries in groupby(entries, itemgetter("archive")):
        with open_file(f"{folder}/{name}") as archive:
            decompressor = _load_decompressor(archive)
            for entry in archive_entries:
                frame = archive.read_at(entry["stored_bytes"], entry["offset"])
                stream = io.BytesIO(decompressor.decompress(frame))
                stream.readline()
                yield _read_record(stream, name)


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the given :func:`read_index` rows, in :func:`read_archives` format.

    Only the requested frames and their archives' dictionaries are read, so corruption elsewhere has
    no effect. Duplicate entries return duplicate records, and entries with a null location, such as
    those from an outer join, are skipped. Empty input returns no rows, and extra columns are
    ignored.
    """
    root = qualify_path(entries.sparkSession, folder)
    locations = select_and_cast(
        entries, archive="string", offset="long", stored_bytes="long"
    ).dropna()
    # Index entries are far smaller than their records, so Spark must not coalesce these partitions.
    num_partitions = shuffle_partitions(entries.sparkSession)
    sort_keys = ["archive", "offset"]
    ordered = locations.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return _batch_rows(_read_indexed_records(root, _rows(batches)))

    return map_arrow_partitions(ordered, fetch_partition, _RECORDS_SCHEMA)
