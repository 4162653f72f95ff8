"""ZIP member decompression, which Spark does not support natively.

These functions run on executors over Arrow batches of archives, each specified by ``content`` or
``location``. Members are streamed in blocks, so auditing and reading use little memory regardless
of member size. The module is pickled by value, so executors do not need the package installed.
"""

import hashlib
import io
import lzma
import posixpath
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle

from outlay.sources.storage import create_file, open_untrusted
from outlay.sources.streamed import (
    BLOCK_BYTES,
    BLOCK_SCHEMA,
    LineCounter,
    batch_rows,
    iter_chunks,
    iter_rows,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GOOD = "good"

# Members up to this size are buffered during inspection to avoid decompressing them twice.
_MAX_BUFFERED_BYTES = 64 << 20

INSPECTION_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "verdict": pa.string(),
        "member_name": pa.string(),
        "line_count": pa.int64(),
    }
)
CHECKSUM_SCHEMA = pa.schema({"path": pa.string(), "sha256": pa.string()})

_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _open_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, BinaryIO]]:
    for row in iter_rows(batches):
        file = (
            io.BytesIO(row["content"])
            if "content" in row
            else open_untrusted(row["location"])
        )
        with file:
            yield row["path"], file


@dataclass(frozen=True)
class MemberReader:
    """Reads the single member of each archive that matches a base name, case-insensitively.

    ``encoding`` must be a single-byte encoding because chunks are decoded independently.
    """

    name: str
    encoding: str
    header: str
    header_line: int

    def inspect(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Return each archive's verdict, plus the member name and line count if it is valid."""
        rows = (
            {"path": path, **self._inspection(file)[0]}
            for path, file in _open_archives(batches)
        )
        return batch_rows(rows, INSPECTION_SCHEMA)

    def read(
        self, batches: Iterable[pa.RecordBatch], *, audited: bool
    ) -> Iterator[pa.RecordBatch]:
        """Read valid members as UTF-8 blocks split on line boundaries.

        Corruption may only be detected at the end of a member, so archives are inspected first
        unless already ``audited``. A member's first block is emitted last because it includes the
        checksum of the whole member.
        """

        def iter_blocks() -> Iterator[dict]:
            for path, file in _open_archives(batches):
                inspection, buffered = (
                    ({"verdict": GOOD}, b"") if audited else self._inspection(file)
                )
                if inspection["verdict"] != GOOD:
                    continue
                with (
                    io.BytesIO(buffered) if buffered else self._open_member(file)
                ) as stream:
                    rows = ({"path": path, **block} for block in self._blocks(stream))
                    first_row = next(rows)
                    digest = hashlib.sha256(first_row["content"])
                    for row in rows:
                        digest.update(row["content"])
                        yield row
                yield {**first_row, "sha256": digest.hexdigest()}

        return batch_rows(iter_blocks(), BLOCK_SCHEMA)

    def land(
        self, root: str, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Extract each audited archive's member to ``root/path`` as UTF-8 and return checksums."""

        def extract_members() -> Iterator[dict]:
            for path, file in _open_archives(batches):
                if posixpath.pardir in path.split("/"):
                    raise ValueError(f"{path} would be landed outside {root}")
                digest = hashlib.sha256()
                with self._open_member(file) as stream, create_file(
                    f"{root}/{path}"
                ) as target:
                    for chunk in map(self._as_utf8, iter_chunks(stream)):
                        target.write(chunk)
                        digest.update(chunk)
                yield {"path": path, "sha256": digest.hexdigest()}

        return batch_rows(extract_members(), CHECKSUM_SCHEMA)

    def _as_utf8(self, data: bytes) -> bytes:
        return data.decode(self.encoding).encode()

    def _members(self, archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
        entries = archive.infolist()
        return [
            entry
            for entry in entries
            if entry.filename.split("/")[-1].lower() == self.name
        ]

    def _open_member(self, file: BinaryIO) -> BinaryIO:
        archive = zipfile.ZipFile(file)
        return archive.open(self._members(archive)[0])

    def _blocks(self, stream: BinaryIO) -> Iterator[dict]:
        """Yield each block with its line offset. The first block includes the full header."""
        lines_before = 0
        preamble = b"".join(stream.readline() for _ in range(self.header_line))
        while data := preamble + stream.read(BLOCK_BYTES) + stream.readline():
            yield {"lines_before": lines_before, "content": self._as_utf8(data)}
            lines_before = lines_before + data.count(b"\n")
            preamble = b""

    def _inspection(self, file: BinaryIO) -> tuple[dict, bytes]:
        """Return the inspection result, plus the member's bytes if it is valid and fits the buffer.

        Reading the member to the end verifies its CRC.
        """
        counter = LineCounter(self.header_line)
        buffered_chunks = []
        try:
            archive = zipfile.ZipFile(file)
            members = self._members(archive)
            if len(members) != 1:
                return {"verdict": "several_members" if members else "no_member"}, b""
            with archive.open(members[0]) as stream:
                for chunk in iter_chunks(stream):
                    counter.feed(chunk)
                    if members[0].file_size <= _MAX_BUFFERED_BYTES:
                        buffered_chunks.append(chunk)
        except _CORRUPT_ARCHIVE_ERRORS:
            return {"verdict": "corrupt"}, b""

        if counter.lines < self.header_line:
            return {"verdict": "too_short"}, b""
        valid_headers = [
            self.header + line_ending for line_ending in ("", "\n", "\r\n")
        ]
        if counter.kept.decode(self.encoding) not in valid_headers:
            return {"verdict": "bad_header"}, b""
        member_info = {"member_name": members[0].filename, "line_count": counter.lines}
        return {"verdict": GOOD, **member_info}, b"".join(buffered_chunks)
