"""A consolidated ledger that tracks the landed source file of each row.

Rows, quarantined records and file checksums are partitions of one keyed table, so all three are
replaced for a file in a single write. Any job that reads a ledger can read this format.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from outlay.errors import UnsupportedFormat
from outlay.runtime import union_by_name
from outlay.schema import INTEGER, LEDGER_SCHEMA, TEXT, columns, concat_schemas
from outlay.sources import filesystem
from outlay.sources.keyed_table import UPDATE_FOLDER_GLOB, KeyedTable

_ROWS = "rows"
_QUARANTINE = "quarantine"
_FILES = "files"
_TRACKED_LEDGER_SCHEMA = concat_schemas(
    LEDGER_SCHEMA,
    columns(path=TEXT, line_no=INTEGER, reason=TEXT, line=TEXT, sha256=TEXT, part=TEXT),
)


def is_tracked(spark: SparkSession, path: str) -> bool:
    """Return whether a :class:`TrackedLedger` has been written at ``path``."""
    return filesystem.has_match(spark, path, f"{UPDATE_FOLDER_GLOB}/part={_FILES}")


class TrackedLedger:
    """A new or existing tracked ledger. Raises ``UnsupportedFormat`` if the path has other data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, _TRACKED_LEDGER_SCHEMA, ["path"], ["part", "fiscal_year"]
        )
        if (
            filesystem.extension(path) != ".parquet"
            or not filesystem.contains_only(spark, path, UPDATE_FOLDER_GLOB)
            or (self._table.version and not is_tracked(spark, path))
        ):
            raise UnsupportedFormat(
                f"{path} cannot be updated file by file: name a new .parquet path to start such a "
                "ledger, which records where each row came from"
            )

    def rows(self) -> DataFrame:
        """Return the sixteen ledger columns and the ``path`` of each row's landed file."""
        return self._part(_ROWS, *LEDGER_SCHEMA.names, "path")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines and invalid files with their rejection reasons."""
        return self._part(
            _QUARANTINE, "path", "fiscal_year", "line_no", "reason", "line"
        )

    def files(self) -> DataFrame:
        """Return the ``path`` and ``sha256`` of each landed file tracked by the ledger."""
        return self._part(_FILES, "path", "sha256")

    def replace(self, paths: DataFrame, files: DataFrame, lines: DataFrame) -> None:
        """Delete all records for ``paths`` and write ``files`` and ``lines``.

        Lines with a non-null ``reason`` are quarantined.
        """
        partition_col = when(col("reason").isNull(), _ROWS).otherwise(_QUARANTINE)
        checksums = files.select("path", "sha256", lit(_FILES).alias("part"))
        self._table.replace(
            union_by_name(lines.withColumn("part", partition_col), checksums),
            also_clear=paths,
        )

    def _part(self, partition: str, *column_names: str) -> DataFrame:
        return self._table.read().filter(col("part") == partition).select(*column_names)
