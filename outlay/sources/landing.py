"""The landing area, where extraction writes declaration files and consolidation reads them.

It is a directory tree with one text file per sender and year or, if its name ends in ``.parquet``,
a table of those files. In both cases each file is written atomically.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, max_by, when

from outlay.functions.paths import landing_path
from outlay.runtime import literal_table
from outlay.schema import FILES_SCHEMA, INTEGER, TEXT, columns, concat_schemas
from outlay.sources import filesystem
from outlay.sources.archives import extract_members, read_member_blocks
from outlay.sources.files import is_declaration, is_table, list_folder
from outlay.sources.keyed_table import UPDATE_FOLDER_GLOB, KeyedTable
from outlay.sources.landed import VALID, as_blocks, audit_landed
from outlay.sources.tables import read_table

_BLOCKS_SCHEMA = concat_schemas(
    FILES_SCHEMA, columns(lines_before=INTEGER, sha256=TEXT)
)

# Megabyte-sized rows need small row groups, or a reader would load gigabytes at once.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 4,
}


@dataclass(frozen=True)
class LandingTable:
    """A landing area backed by a table. Landing new files does not rewrite existing ones.

    Large files are stored in blocks, so they can be read in parallel and no task loads one in full.
    """

    table: KeyedTable

    def files(self) -> DataFrame:
        """Return the declaration files currently in the landing area."""
        return self.table.read().filter(is_declaration())

    def land(self, valid_archives: DataFrame) -> DataFrame:
        """Atomically upsert the members of valid archives and return their ``path, sha256``."""
        blocks = read_member_blocks(valid_archives, audited=True).withColumns(
            {"path": landing_path(col("path")), "modified_at": current_timestamp()}
        )
        return self.table.replace(blocks).select("path", "sha256").dropna()


@dataclass(frozen=True)
class LandingFolder:
    """A landing area backed by a directory tree that all executors can write to."""

    spark: SparkSession
    folder: str

    def files(self) -> DataFrame:
        """Return the declaration files currently in the landing area."""
        if not filesystem.exists(self.spark, self.folder):
            return literal_table(self.spark, [], FILES_SCHEMA)
        return list_folder(self.spark, self.folder).filter(is_declaration())

    def land(self, valid_archives: DataFrame) -> DataFrame:
        """Extract the members of valid archives to files and return their ``path, sha256``.

        Each file is streamed to a temporary path and then renamed. Task retries are idempotent:
        they write the same bytes to the same paths.
        """
        return extract_members(
            valid_archives, filesystem.qualify_path(self.spark, self.folder)
        )


Landing = LandingTable | LandingFolder


def open_landing(
    spark: SparkSession, location: str, base_table_path: str | None = None
) -> Landing:
    """Open the landing area at ``location``, which need not exist yet.

    ``base_table_path`` points to a read-only files table from an earlier extraction. A landing
    table uses it as its initial snapshot without copying it. A plain table at ``location`` itself
    is used in the same way.
    """
    if not is_table(location):
        if base_table_path:
            raise ValueError("only a landing table can continue from another table")
        return LandingFolder(spark, location)
    if base_table_path:
        initial_df = as_blocks(read_table(spark, base_table_path, FILES_SCHEMA))
    else:
        initial_df = _read_plain_files(spark, location)
    return LandingTable(
        KeyedTable(
            spark,
            location,
            _BLOCKS_SCHEMA,
            ["path"],
            initial=initial_df,
            options=_SMALL_ROW_GROUP_OPTIONS,
        )
    )


def _read_plain_files(spark: SparkSession, location: str) -> DataFrame | None:
    """Read any rows at ``location`` that were not written by a landing table."""
    if not filesystem.has_match(spark, location, UPDATE_FOLDER_GLOB):
        exists = filesystem.exists(spark, location)
        return as_blocks(read_table(spark, location, FILES_SCHEMA)) if exists else None
    update_paths = set(filesystem.matching(spark, location, UPDATE_FOLDER_GLOB))
    plain_paths = sorted(
        set(filesystem.matching(spark, location, "[!._]*")) - update_paths
    )
    reader = spark.read.schema(FILES_SCHEMA)
    return (
        as_blocks(reader.parquet(*map(filesystem.escape_glob, plain_paths)))
        if plain_paths
        else None
    )


def get_latest_deliveries(archives: DataFrame) -> DataFrame:
    """Return the last valid archive and its extracted file's checksum for each landing ``path``."""
    return (
        read_member_blocks(archives, audited=False)
        .filter(col("sha256").isNotNull())
        .withColumnRenamed("path", "source_path")
        .groupBy(landing_path(col("source_path")).alias("path"))
        .agg(
            F.max("source_path").alias("source_path"),
            max_by("sha256", "source_path").alias("delivered_sha256"),
        )
    )


def check_landing_freshness(archives: DataFrame, files: DataFrame) -> DataFrame:
    """Compare each valid landed file's checksum with that of its latest delivery.

    Extraction skips valid files, so it does not detect a changed delivery. A file is ``current``,
    ``outdated``, or ``orphaned`` if its source directory no longer contains a valid archive.
    """
    freshness = (
        when(col("source_path").isNull(), "orphaned")
        .when(col("sha256") == col("delivered_sha256"), "current")
        .otherwise("outdated")
    )
    return (
        audit_landed(files)
        .filter(col("verdict") == VALID)
        .join(get_latest_deliveries(archives), "path", "left")
        .select("path", "fiscal_year", "source_path", freshness.alias("freshness"))
    )
