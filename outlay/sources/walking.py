"""Executor-side recursive directory listing. The module is pickled by value with the tasks."""

import sys
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from outlay.sources.storage import entries
from outlay.sources.streamed import batch_rows, iter_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)


def walk(
    root: str, most: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List files in the given folders and up to ``most`` subfolders, breadth-first.

    Unvisited folders are also returned so they can be redistributed across tasks. A folder's
    ``path`` is either empty or ends with a slash.
    """

    def iter_entries() -> Iterator[dict]:
        pending_folders = deque(row["path"] for row in iter_rows(batches))
        for _ in range(len(pending_folders) + most):
            if not pending_folders:
                return
            folder = pending_folders.popleft()
            for entry in entries(f"{root}/{folder}"):
                path = folder + entry.base_name
                if entry.type == fs.FileType.Directory:
                    pending_folders.append(f"{path}/")
                elif entry.is_file:
                    metadata = {"modified_at": entry.mtime, "size_bytes": entry.size}
                    yield {"path": path, "is_folder": False, **metadata}
        yield from ({"path": folder, "is_folder": True} for folder in pending_folders)

    return batch_rows(iter_entries(), ENTRY_SCHEMA)
