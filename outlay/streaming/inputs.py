"""Streaming sources with fixed schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from outlay.schema import FILES_SCHEMA, FILING_LINES_SCHEMA
from outlay.sources import filesystem
from outlay.sources.files import is_archive, is_table

BATCH_BYTES_PER_CORE = 128 << 20

WATCHED_FOLDER = "watched_folder"


def _build_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    """Build a reader that processes a backlog in bounded batches without skipping old files."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)


def _resolve_watch_path(spark: SparkSession, path: str) -> str:
    """Return the path to watch. File streams need a folder or glob, so a file becomes a glob."""
    qualified_path = filesystem.qualify_path(
        spark, filesystem.require_exists(spark, path)
    )
    folder, name = posixpath.split(filesystem.escape_glob(qualified_path))
    return (
        f"{folder}/{{{name}}}"
        if filesystem.is_file(spark, path)
        else f"{folder}/{name}"
    )


def filing_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream filing lines from a Parquet file or a folder that receives Parquet files."""
    return _build_stream_reader(spark, FILING_LINES_SCHEMA, files_per_batch).parquet(
        _resolve_watch_path(spark, path)
    )


def archive_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream archives from a Parquet table of files, or return a polling stream for a folder.

    Spark's file source skips empty files and names starting with ``_`` or ``.``. For a folder, the
    stream therefore only emits the folder path in each batch, and the job lists the files itself.
    """
    if is_table(source):
        files = _build_stream_reader(spark, FILES_SCHEMA, files_per_batch).parquet(
            _resolve_watch_path(spark, source)
        )
        return files.filter(is_archive())
    folder = filesystem.qualify_path(spark, filesystem.require_exists(spark, source))
    poll_stream = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return poll_stream.select(lit(folder).alias(WATCHED_FOLDER))
