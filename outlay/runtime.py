"""Spark runtime utilities: shared scratch space, checkpoints and size limits."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK_SETTING = "spark.outlay.rowsPerTask"
BROADCAST_BYTES_SETTING = "spark.outlay.broadcastBytes"
LARGE_FILE_BYTES_SETTING = "spark.outlay.largeFileBytes"

_DEFAULT_LIMITS = {
    ROWS_PER_TASK_SETTING: 250_000,
    BROADCAST_BYTES_SETTING: 32 << 20,
    LARGE_FILE_BYTES_SETTING: 2 << 20,
}


def limit(spark: SparkSession, setting: str) -> int:
    """Read a size limit from the session config, falling back to its default."""
    return int(spark.conf.get(setting, str(_DEFAULT_LIMITS[setting])))


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply defaults for config keys that are unset in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), shared by all executors.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="outlay-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path for one run under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/outlay/{job_name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialise(df.observe(observation, *metric_exprs)), observation.get


def materialise_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count its rows in the same pass."""
    checkpointed_df, metrics = materialise_with_metrics(df, rows=count("*"))
    return checkpointed_df, metrics["rows"]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_once(func: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that runs ``func`` on the first call and caches its result."""
    lock, cached_func = threading.Lock(), cache(func)

    def wrapper() -> T:
        with lock:
            return cached_func()

    return wrapper


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        return [
            future.result() for future in [pool.submit(target) for target in targets]
        ]
