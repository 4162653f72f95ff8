"""Reading declaration text of any size as a stream, inside tasks. The module travels with them."""

import codecs
import hashlib
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from outlay.sources.storage import open_file

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 10_000

_BYTE_RANGE_TYPE = pa.struct(
    {"start": pa.int64(), "length": pa.int64(), "lines_before": pa.int64()}
)
TEXT_METADATA_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_utf8": pa.bool_(),
        "header_line": pa.binary(),
        "sha256": pa.string(),
        "location": pa.string(),
        "ranges": pa.list_(_BYTE_RANGE_TYPE),
    }
)
BLOCK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "lines_before": pa.int64(),
        "content": pa.binary(),
        "sha256": pa.string(),
    }
)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows as dictionaries, converted one at a time because a row may hold a whole file."""
    for batch in batches:
        for place in range(batch.num_rows):
            yield from batch.slice(place, 1).to_pylist()


def batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Gather rows into batches with a bounded amount of ``content``."""
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += len(row.get("content", b""))
        if size >= _BATCH_BYTES or len(pending) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, size = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)


def iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """A stream's bytes, a block's worth at a time."""
    return iter(lambda: stream.read(BLOCK_BYTES), b"")


@dataclass
class LineCounter:
    """Counts the lines of a text that comes in chunks, and keeps one line with its line end."""

    kept_number: int
    kept: bytes = b""
    line_ends: int = 0
    is_open: bool = False

    def feed(self, chunk: bytes) -> None:
        """Take the next non-empty chunk."""
        if (ahead := self.kept_number - self.line_ends) > 0:
            parts = chunk.split(b"\n", ahead)[ahead - 1 :]
            self.kept += b"".join(parts[:1]) + b"\n" * (len(parts) == 2)
        self.line_ends += int(
            np.count_nonzero(np.frombuffer(chunk, np.uint8) == ord("\n"))
        )
        self.is_open = not chunk.endswith(b"\n")

    @property
    def lines(self) -> int:
        """The lines so far; a final line end starts no new one."""
        return self.line_ends + self.is_open


def _can_decode(decoder: codecs.IncrementalDecoder, chunk: bytes) -> bool:
    try:
        decoder.decode(chunk, final=not chunk)
    except UnicodeDecodeError:
        return False
    return True


def _read_text_metadata(location: str, header_line: int) -> dict:
    counter = LineCounter(header_line)
    digest = hashlib.sha256()
    decoder = codecs.getincrementaldecoder("utf-8")()
    is_utf8 = True
    cuts, size = [(0, 0)], 0
    with open_file(location) as stream:
        for chunk in iter_chunks(stream):
            counter.feed(chunk)
            digest.update(chunk)
            is_utf8 = is_utf8 and _can_decode(decoder, chunk)
            if whole_lines := chunk.rfind(b"\n") + 1:
                cuts.append((size + whole_lines, counter.line_ends))
            size += len(chunk)
    bounds = pairwise([*cuts, (size, None)])
    return {
        "is_utf8": is_utf8 and _can_decode(decoder, b""),
        "header_line": counter.kept,
        "sha256": digest.hexdigest(),
        "ranges": [
            (at, end - at, before) for (at, before), (end, _) in bounds if end > at
        ],
    }


def examine_texts(
    header_line: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream each file once for what decides its verdict, and cut it into ranges of whole lines."""
    facts = (
        {**row, **_read_text_metadata(row["location"], header_line)}
        for row in iter_rows(batches)
    )
    return batch_rows(facts, TEXT_METADATA_SCHEMA)


def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch the ranges that :func:`examine_texts` cut, as blocks."""

    def block(row: dict) -> dict:
        with open_file(row["location"]) as stream:
            content = stream.read_at(row["length"], row["start"])
        if len(content) != row["length"]:
            raise OSError(f"{row['location']} has changed while it was being read")
        return {**row, "content": content}

    return batch_rows(map(block, iter_rows(batches)), BLOCK_SCHEMA)
