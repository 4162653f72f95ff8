"""Store token ids in flat binary shards with Elias-Fano encoded document offsets.

A folder holds a Parquet table ``manifest`` and two files per shard:

* ``<shard>.ids``: the documents' concatenated token ids, little-endian. Ids are 16-bit if the
  vocabulary fits and 32-bit otherwise. There is no header, so a loader can memory-map the file.
* ``<shard>.idx``: a header, the document offsets and the document ids. Both sequences are
  Elias-Fano encoded, which takes about two bytes per document instead of sixteen.

Reading the shards in manifest order yields all documents in ascending id order.
"""

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from outlay.llm.documents import select_text_columns
from outlay.llm.elias_fano import EliasFano
from outlay.llm.tasks import (
    BATCH_BYTES,
    Columns,
    binary_slices,
    map_arrow_partitions,
    packed_bytes,
)
from outlay.llm.tokenizing import TOKEN_ID_DTYPE, get_max_token_id, broadcast_encoder
from outlay.runtime import shuffle_partitions
from outlay.sources.filesystem import qualify_path, require_unused_folder
from outlay.sources.storage import create_file, open_file
from outlay.sources.tables import read_table, write_table

# Header fields: magic bytes, bytes per token id, smallest document id.
_INDEX_HEADER_FORMAT = "<8sBq"
_FORMAT_MAGIC = b"EFTOKEN1"

_MANIFEST_SCHEMA = (
    "shard string, documents long, tokens long, first_doc_id long, last_doc_id long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_DOCUMENTS_PER_READ = 4096


def _write_shard(
    location: str, batches: Iterable[pa.RecordBatch], storage_dtype: np.dtype
) -> dict:
    lengths = [np.zeros(1, np.int64)]
    doc_id_chunks = []
    with create_file(f"{location}.ids") as stream:
        for batch in batches:
            data, byte_offsets = packed_bytes(batch["ids"])
            stream.write(data.view(TOKEN_ID_DTYPE).astype(storage_dtype))
            lengths.append(np.diff(byte_offsets) // TOKEN_ID_DTYPE.itemsize)
            doc_id_chunks.append(batch["doc_id"].drop_null().to_numpy().copy())
    token_offsets = np.cumsum(np.concatenate(lengths))
    doc_ids = np.concatenate(doc_id_chunks)
    first_doc_id, last_doc_id = (
        doc_ids[[0, -1]].tolist() if len(doc_ids) else (None, None)
    )
    with create_file(f"{location}.idx") as stream:
        stream.write(
            struct.pack(
                _INDEX_HEADER_FORMAT,
                _FORMAT_MAGIC,
                storage_dtype.itemsize,
                first_doc_id or 0,
            )
        )
        stream.write(EliasFano.of(token_offsets).to_bytes())
        stream.write(
            EliasFano.of((doc_ids - (first_doc_id or 0)).view(np.uint64)).to_bytes()
        )
    return {
        "documents": [len(token_offsets) - 1],
        "tokens": token_offsets[-1:],
        "first_doc_id": [first_doc_id],
        "last_doc_id": [last_doc_id],
    }


def _write_shards(
    folder: str,
    storage_dtype: np.dtype,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write one sorted partition. Shards are named by partition id, so retries add no extra files."""
    tokens_written = 0

    def assign_shard(batch: pa.RecordBatch) -> int:
        nonlocal tokens_written
        shard_index = tokens_written // shard_tokens
        tokens_written += len(packed_bytes(batch["ids"])[0]) // TOKEN_ID_DTYPE.itemsize
        return shard_index

    for shard_index, (_, shard_batches) in enumerate(groupby(batches, assign_shard)):
        shard_name = f"shard-{TaskContext.get().partitionId():07}-{shard_index:05}"
        yield {
            "shard": [shard_name],
            **_write_shard(f"{folder}/{shard_name}", shard_batches, storage_dtype),
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 26,
) -> DataFrame:
    """Write tokenised documents to an unused folder in ascending id order and return the manifest.

    Every document ends with ``end_id``; null or empty text produces only that token. A shard is
    closed soon after reaching ``shard_tokens`` tokens, and documents never span shards.
    Duplicate rows are all written, rows with the same id are ordered by text hash, and null ids
    sort first. Empty input produces an empty manifest. Other columns are ignored. The manifest
    is written last, so a folder without one is incomplete.
    """
    folder = require_unused_folder(docs.sparkSession, folder)
    storage_dtype = (
        np.dtype("<u2")
        if max(get_max_token_id(tokenizer_path), end_id) < 1 << 16
        else TOKEN_ID_DTYPE
    )
    sort_keys = ["doc_id", "text_hash"]
    # Sort before tokenising, or range partition sampling would tokenise everything a second time.
    sorted_df = (
        select_text_columns(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column("ids", encoder.get().encode(batch["text"], end_id))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return _write_shards(
            folder, storage_dtype, shard_tokens, map(encode_batch, batches)
        )

    return write_table(
        map_arrow_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA),
        f"{folder}/manifest",
    )


class TokenShard:
    """Provides random access to a shard's documents by position."""

    def __init__(self, location: str) -> None:
        self._location = location
        with open_file(f"{location}.idx") as index_file:
            header = index_file.read(struct.calcsize(_INDEX_HEADER_FORMAT))
            magic, bytes_per_id, self._first_id = struct.unpack(
                _INDEX_HEADER_FORMAT, header
            )
            if magic != _FORMAT_MAGIC:
                raise ValueError(f"{location}.idx is no index of token ids")
            self._boundaries = EliasFano.read(index_file)
            self._doc_ids = EliasFano.read(index_file)
        self._stored = np.dtype(f"<u{bytes_per_id}")

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, place: int) -> np.ndarray:
        """Return one document's token ids using an Elias-Fano select and a single read."""
        with open_file(f"{self._location}.ids") as stream:
            return self._read(
                stream, *self._boundaries.between(place, place + 2).tolist()
            )

    def scan(self, base_offset: int) -> Iterator[Columns]:
        """Yield all documents in order, in batches of a few megabytes."""
        position = 0
        with open_file(f"{self._location}.ids") as stream:
            while position < len(self):
                stop = min(position + _DOCUMENTS_PER_READ, len(self))
                offsets = self._boundaries.between(position, stop + 1).astype(np.int64)
                max_docs = np.searchsorted(
                    offsets, offsets[0] + BATCH_BYTES // TOKEN_ID_DTYPE.itemsize
                )
                offsets = offsets[: max_docs + 1]
                ids = self._read(stream, int(offsets[0]), int(offsets[-1]))
                yield {
                    "doc_id": self._names(position, position + len(offsets) - 1),
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_slices(ids, offsets - offsets[0]),
                }
                position += len(offsets) - 1

    def _read(self, stream: pa.NativeFile, start: int, stop: int) -> np.ndarray:
        bytes_per_id = self._stored.itemsize
        data = stream.read_at((stop - start) * bytes_per_id, start * bytes_per_id)
        return np.frombuffer(data, self._stored, stop - start).astype(TOKEN_ID_DTYPE)

    def _names(self, start: int, stop: int) -> pa.Array:
        null_count = len(self) - self._doc_ids.count
        relative_ids = self._doc_ids.between(
            max(start - null_count, 0), max(stop - null_count, 0)
        )
        doc_ids = pa.array(relative_ids.view(np.int64) + self._first_id)
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(doc_ids), pa.int64()), doc_ids]
        )


def _read_shards(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for row in batch.to_pylist():
            yield from TokenShard(f"{folder}/{row['shard']}").scan(row["tokens_before"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of the stored width. The read
    fails if a shard is shorter than its index specifies.
    """
    manifest_df = read_table(
        spark, f"{folder}/manifest", StructType.fromDDL(_MANIFEST_SCHEMA)
    )
    # This unpartitioned window processes only one row per shard, not per document.
    base_offset = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shards_df = manifest_df.select("shard", base_offset.alias("tokens_before"))
    read_partition = partial(_read_shards, qualify_path(spark, folder))
    return map_arrow_partitions(
        shards_df.repartition(shuffle_partitions(spark)),
        read_partition,
        _DOCUMENTS_SCHEMA,
    )
