"""Path utilities built on the Hadoop FileSystem API to support any file system Spark can read."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from outlay.errors import MissingInput, OccupiedOutput
from outlay.runtime import new_run_folder

# Matches Spark output: part files, partition directories, marker files and hidden files.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*}"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> str:
    """Return the path, or raise :class:`MissingInput` if it does not exist."""
    if not exists(spark, path):
        raise MissingInput(f"nothing found at {path}")
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _glob(spark: SparkSession, directory: str, pattern: str):
    fs, glob_path = _resolve(spark, f"{escape_glob(directory)}/{pattern}")
    return fs.globStatus(glob_path) or []


def matching(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under a directory that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, directory, pattern)]


def has_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any path under a directory matches a glob pattern."""
    return len(_glob(spark, directory, pattern)) > 0


def contains_only(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether the path is absent or is a directory whose entries all match a glob pattern."""
    if not exists(spark, path):
        return True
    unmatched_count = len(_glob(spark, path, "*")) - len(_glob(spark, path, pattern))
    return not unmatched_count and not is_file(spark, path)


def require_replaceable(spark: SparkSession, path: str) -> str:
    """Return the path if it is absent or contains only Spark output, and raise otherwise."""
    if not contains_only(spark, path, _SPARK_OUTPUT_GLOB):
        raise OccupiedOutput(f"{path} holds something other than an earlier result")
    return path


def require_unused_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path if it is absent or an empty directory, and raise otherwise."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
        raise OccupiedOutput(f"{path} is not empty")
    return qualify_path(spark, path)


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """Create a temporary directory for a job's intermediate tables and delete it on exit."""
    scratch_dir = require_unused_folder(spark, new_run_folder(spark, job))
    fs, hadoop_path = _resolve(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def require_source_outside_targets(
    spark: SparkSession, source: str, *targets: str
) -> None:
    """Raise if a target equals or contains the source, as Spark would delete it before reading."""
    qualified_source = f"{qualify_path(spark, source)}/"
    for target in targets:
        if qualified_source.startswith(f"{qualify_path(spark, target)}/"):
            raise OccupiedOutput(f"{target} holds the input {source}")


def extension(path: str) -> str:
    """Return the lowercase file extension, including the leading dot."""
    return PurePosixPath(path).suffix.lower()
