"""A Parquet table that supports upserts by key without rewriting unaffected rows.

Plain Parquet has no MERGE, and overwriting a table while reading it loses rows if the job fails.
Each update is therefore written to a new versioned directory, and a key's rows are read from the
latest version that contains the key::

    snapshot=1/    all rows
    change=2/      rows for the keys replaced in version 2
    change=3/

A version is committed once Spark writes its ``_SUCCESS`` marker, so readers never see a partial
update and a failed one can simply be rerun. Nothing is ever deleted here; directories older than
the latest snapshot are unused and may be expired. Concurrent writers are not supported.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import BooleanType, StructType

from outlay.lookup import Lookup
from outlay.runtime import literal_table, union_by_name
from outlay.schema import INTEGER, columns, concat_schemas
from outlay.sources import filesystem
from outlay.sources.tables import read_table, write_table

UPDATE_FOLDER_GLOB = "{snapshot,change}=*"

_SUCCESS_MARKER_PATTERN = re.compile(r"/(snapshot|change)=([0-9]+)/_SUCCESS\Z")


@dataclass(frozen=True)
class KeyedTable:
    """A versioned Parquet table at ``path``. A key may have any number of rows.

    ``initial`` serves as the first snapshot, so a table can build on rows stored elsewhere
    without copying them. ``compact_after`` is the number of changes that triggers automatic
    compaction, and ``options`` are passed to the Parquet writer.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    initial: DataFrame | None = None
    compact_after: int | None = 16
    options: Mapping[str, int | str] | None = None

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if the table has never been written."""
        snapshot_version, change_versions = self._folders()
        return max(change_versions, default=snapshot_version)

    def read(self) -> DataFrame:
        """Return the current rows. Later updates to the table do not affect the result."""
        snapshot_version, change_versions = self._folders()
        if snapshot_version:
            base_df = read_table(
                self.spark, f"{self.path}/snapshot={snapshot_version}", self.schema
            )
        elif self.initial is not None:
            base_df = self.initial.select(*self.schema.names)
        else:
            base_df = literal_table(self.spark, [], self.schema)
        if not change_versions:
            return base_df

        change_schema = concat_schemas(
            self.schema, columns(is_marker=BooleanType(), change=INTEGER)
        )
        reader = self.spark.read.schema(change_schema).option("basePath", self.path)
        escaped_path = filesystem.escape_glob(self.path)
        changes_df = reader.parquet(
            *[f"{escaped_path}/change={version}" for version in change_versions]
        )
        latest_changes = Lookup(
            changes_df.groupBy(*self.keys).agg(F.max("change").alias("change"))
        )
        changes_df = changes_df.filter(~col("is_marker"))
        if len(change_versions) > 1:
            changes_df = latest_changes.matching(changes_df, [*self.keys, "change"])
        return latest_changes.excluding(base_df, self.keys).unionByName(
            changes_df.select(*self.schema.names)
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, pruning unrelated partitions."""
        df = self.read()
        if self._is_blank():
            return df
        key_lookup = Lookup(keys_df.select(*self.keys).distinct())
        for name in set(self.keys) & set(self.partition_by):
            partition_values = key_lookup.table.agg(collect_set(name)).first()[0]
            df = df.filter(col(name).isin(partition_values) | col(name).isNull())
        return key_lookup.matching(df, self.keys)

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``rows`` and return them as stored."""
        return self._write("snapshot", self._conformed(rows))

    def replace(
        self, rows: DataFrame, also_clear: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows for their keys, and return them as stored.

        Keys that occur only in ``also_clear`` are deleted.
        """
        if self._is_blank():
            return self.overwrite(rows)
        change_df = self._conformed(rows).withColumn("is_marker", lit(False))
        if also_clear is not None:
            tombstones = also_clear.select(*self.keys).distinct()
            change_df = union_by_name(
                change_df, tombstones.withColumn("is_marker", lit(True))
            )
        stored_df = self._write("change", change_df)
        if self.compact_after and len(self._folders()[1]) >= self.compact_after:
            self.compact()
        return stored_df.filter(~col("is_marker")).drop("is_marker")

    def compact(self) -> None:
        """Merge all changes into a new snapshot, a plain Parquet directory readable by any tool."""
        self.overwrite(self.read())

    def _write(self, update_type: str, rows: DataFrame) -> DataFrame:
        version_path = f"{self.path}/{update_type}={self.version + 1}"
        return write_table(
            rows, version_path, self.partition_by, **(self.options or {})
        )

    def _is_blank(self) -> bool:
        return self.initial is None and self.version == 0

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _folders(self) -> tuple[int, list[int]]:
        """Return the latest snapshot version (0 if none) and the change versions after it."""
        versions: dict[str, list[int]] = {"snapshot": [0], "change": []}
        for marker_path in filesystem.matching(
            self.spark, self.path, f"{UPDATE_FOLDER_GLOB}/_SUCCESS"
        ):
            if match := _SUCCESS_MARKER_PATTERN.search(marker_path):
                versions[match[1]].append(int(match[2]))
        snapshot_version = max(versions["snapshot"])
        return snapshot_version, sorted(
            version for version in versions["change"] if version > snapshot_version
        )
