"""File collections as DataFrames, with a ``path`` and ``modified_at`` for each file.

A collection is a directory tree or, if its name ends in ``.parquet``, a table. A table stores each
file's ``content``, which avoids the overhead of opening millions of small files individually. A
directory listing has each file's ``size_bytes`` and ``location``; tasks stream files from their
location, so there are no restrictions on file size or name.
"""

import posixpath
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, lit, octet_length, when
from pyspark.sql.pandas.types import from_arrow_schema

from outlay.errors import MissingInput
from outlay.functions.paths import base_name, folder_year
from outlay.runtime import (
    literal_table,
    materialise_with_metrics,
    shuffle_partitions,
    union_by_name,
)
from outlay.schema import DECLARATION_FILE, FILES_SCHEMA, TEXT, columns
from outlay.sources import filesystem, walking
from outlay.sources.tables import read_table

ARCHIVE_SUFFIX = ".zip"
FOLDERS_PER_TASK = 2_000


def is_table(location: str) -> bool:
    """Return whether the location names a Parquet table rather than a directory tree."""
    return filesystem.extension(location) == ".parquet"


def is_listing(files: DataFrame) -> bool:
    """Return whether the DataFrame contains file locations rather than file contents."""
    return "location" in files.columns


def is_archive() -> Column:
    """Return a predicate that matches ZIP archives by file extension."""
    return col("path").endswith(ARCHIVE_SUFFIX)


def is_declaration() -> Column:
    """Return a predicate that matches landed declaration files, excluding temporary and other files."""
    return base_name(col("path")) == DECLARATION_FILE


def size_bytes(files: DataFrame) -> Column:
    """Return each file's size in bytes, without opening the files in a directory listing."""
    size = (
        col("size_bytes") if is_listing(files) else octet_length("content").cast("long")
    )
    return size.alias("size_bytes")


def prepare_for_read(files: DataFrame) -> DataFrame:
    """Select ``path`` and either ``content`` or ``location``; repartition listings for parallel reads."""
    if not is_listing(files):
        return files.select("path", "content")
    return files.select("path", "location").repartition(
        shuffle_partitions(files.sparkSession)
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list all files under a directory regardless of name, including empty files.

    Each task scans a bounded number of directories, and the rest are repartitioned for the next
    pass. Wide trees are therefore listed in parallel, without collecting paths to the driver.
    """
    root = filesystem.qualify_path(spark, filesystem.require_exists(spark, folder))
    if filesystem.is_file(spark, root):
        raise MissingInput(f"{folder} is a file, not a folder")
    walk = partial(walking.walk, root, FOLDERS_PER_TASK)
    is_folder = col("is_folder")
    pending_dirs = literal_table(spark, [("",)], columns(path=TEXT))
    file_dfs = []
    while True:
        listing = pending_dirs.mapInArrow(walk, from_arrow_schema(walking.ENTRY_SCHEMA))
        entries, metrics = materialise_with_metrics(
            listing, folders=count_if(is_folder)
        )
        file_dfs.append(entries.where(~is_folder).drop("is_folder"))
        if not metrics["folders"]:
            location = concat(lit(f"{root}/"), "path")
            return _prefix_year_folder(
                union_by_name(*file_dfs).withColumn("location", location), root
            )
        pending_dirs = (
            entries.where(is_folder)
            .select("path")
            .repartition(shuffle_partitions(spark))
        )


def _prefix_year_folder(files: DataFrame, root: str) -> DataFrame:
    """Prefix top-level file paths with the root's name if the root is itself a year folder."""
    root_name = posixpath.basename(root)
    path = col("path")
    prefixed_path = concat(lit(f"{root_name}/"), path)
    needs_prefix = ~path.contains("/") & folder_year(prefixed_path).isNotNull()
    return files.withColumn("path", when(needs_prefix, prefixed_path).otherwise(path))


def read_archives(spark: SparkSession, source: str) -> DataFrame:
    """Return the archives in a directory or table; raise :class:`MissingInput` if there are none."""
    files = (
        read_table(spark, source, FILES_SCHEMA)
        if is_table(source)
        else list_folder(spark, source)
    )
    archives = files.where(is_archive())
    if archives.isEmpty():
        raise MissingInput(f"no {ARCHIVE_SUFFIX} archive in {source}")
    return archives
