"""Helpers for running NumPy and Arrow code on size-limited batches in Spark tasks."""

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outlay.runtime import apply_default_settings

T = TypeVar("T")
Columns = Mapping[str, Any]

BATCH_BYTES = 2 << 20


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition's non-empty batches through ``func``, which yields named columns."""
    # Spark's default limit lets a batch of long texts far exceed a worker's memory budget.
    batch_settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    apply_default_settings(df.sparkSession, batch_settings)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_arrow_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Map each Arrow batch to the named columns returned by ``func``."""
    return map_arrow_partitions(df, partial(map, func), schema)


def replace_column(
    df: DataFrame, column_name: str, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace a column with the columns ``func`` derives from it, one output row per input row."""
    passthrough_schema = df.drop(column_name).schema
    passthrough_names = passthrough_schema.names

    def derive_columns(batch: pa.RecordBatch) -> Columns:
        return {
            **{name: batch[name] for name in passthrough_names},
            **func(batch[column_name]),
        }

    return map_arrow_batches(
        df,
        derive_columns,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
    )


def find_run_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys, including row 0. Keys must be non-null."""
    key_changed = np.zeros(batch.num_rows - 1, bool)
    for key in keys:
        key_changed |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(np.r_[True, key_changed])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans batches. Group sizes must be bounded."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_run_starts(combined, keys)[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def packed_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy binary slices of ``data`` between consecutive element offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class WorkerSingleton(Generic[T]):
    """An object built once per Python worker from broadcast data and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], T], data: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            # An instance from an earlier job may be unreachable but not yet garbage collected.
            gc.collect()
            cache["built"] = self._build(cache["data"])
        return cache["built"]
