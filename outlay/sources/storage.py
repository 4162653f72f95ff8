"""File listing and streaming I/O for use inside Spark tasks.

Spark's file sources skip names that start with ``_`` or ``.``, fail on colons and load a binary
file as a single value. Tasks therefore use Arrow's file systems (local or mounted, HDFS, S3, GCS
and Azure). Locations are unescaped, fully qualified Hadoop paths, such as ``file:/data/a b`` or
``s3a://bucket/key``. This module is pickled by value and shipped to the executors.
"""

import errno
import io
import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 1 << 20

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(.*)", location
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _filesystem_cache[base_uri]
    return filesystem, root.rstrip("/") + path


def entries(folder: str) -> list[fs.FileInfo]:
    """List the files and directories directly under ``folder``, including hidden ones."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.get_file_info(fs.FileSelector(path))


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


class StorageReadError(Exception):
    """A read failed in the storage layer. Unlike file corruption, this may be transient."""


class _SeekableReader(io.RawIOBase):
    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._position = file, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._file.size())[whence]
        if position < 0:
            raise OSError(errno.EINVAL, "the position is before the file's start")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._file.size() - self._position)
        try:
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        except OSError as error:
            raise StorageReadError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


def open_untrusted(location: str) -> io.BufferedReader:
    """Open a file for a parser that reports corruption as ``OSError``.

    Storage failures raise :class:`StorageReadError`, so they are not mistaken for a corrupt file.
    """
    return io.BufferedReader(_SeekableReader(open_file(location)))


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``location`` on success.

    The temporary name is unique, so task attempts never interleave their writes and a lost
    executor leaves no partial file at the final path.
    """
    filesystem, path = _resolve_filesystem(location)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
