"""Read and write the plain Parquet tables used as query inputs and job side outputs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from outlay import schema
from outlay.runtime import apply_default_settings, run_concurrently
from outlay.sources import filesystem

# Always overwrite the whole table and write a _SUCCESS marker, regardless of session config.
STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Each open file buffers one row group, so these two settings bound a write task's memory use.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
_ROW_GROUP_OPTIONS = {"parquet.block.size": 16 << 20}


def read_table(spark: SparkSession, path: str, table_schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with a known schema, in that schema's column order."""
    location = filesystem.escape_glob(filesystem.require_exists(spark, path))
    return spark.read.schema(table_schema).parquet(location).select(*table_schema.names)


def save_parquet(
    table: DataFrame, path: str, partition_by: Sequence[str], **options: int | str
) -> None:
    """Overwrite ``path`` with Parquet, using concurrent writers for partitioned output.

    By default a task sorts all its rows first, which takes many times their on-disk size. It still
    falls back to sorting the remaining rows once its partitions exceed the open writer limit.
    """
    spark = table.sparkSession
    writer = table.write.mode("overwrite")
    applied_keys = []
    if partition_by:
        writer = writer.partitionBy(*partition_by).options(**_ROW_GROUP_OPTIONS)
        applied_keys = apply_default_settings(spark, _CONCURRENT_WRITER_SETTINGS)
    try:
        writer.options(**options).parquet(path)
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def write_table(
    table: DataFrame, path: str, partition_by: Sequence[str] = (), **options: int | str
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return it read back from storage."""
    spark = table.sparkSession
    target = filesystem.require_replaceable(spark, path)
    save_parquet(table, target, partition_by, **STATIC_OVERWRITE_OPTIONS, **options)
    return read_table(spark, path, table.schema)


def write_tables(
    spark: SparkSession,
    output_dir: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write several tables concurrently, each to a subdirectory named after it."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), f"{output_dir}/{name}")

    written_tables = run_concurrently(
        spark, [partial(build_and_write, name) for name in builders]
    )
    return dict(zip(builders, written_tables, strict=True))


@dataclass(frozen=True)
class Tables:
    """A directory of input tables stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def files(self, name: str) -> DataFrame:
        """Read a table of delivered or landed files."""
        return read_table(self.spark, self.path(name), schema.FILES_SCHEMA)

    @property
    def raw_ledger(self) -> DataFrame:
        """Declaration lines for all years, typed but not yet classified or validated."""
        return read_table(self.spark, self.path("raw_ledger"), schema.RAW_LEDGER_SCHEMA)

    @property
    def stored_ledger(self) -> DataFrame:
        """An externally produced consolidated ledger whose classification needs validation."""
        return read_table(self.spark, self.path("stored_ledger"), schema.LEDGER_SCHEMA)

    @property
    def control_slips(self) -> DataFrame:
        """The expected entity count for each bundle of the stored ledger."""
        return read_table(
            self.spark, self.path("control_slips"), schema.CONTROL_SLIPS_SCHEMA
        )

    @property
    def filing_lines(self) -> DataFrame:
        """The lines of late and corrected declarations."""
        return read_table(
            self.spark, self.path("filing_lines"), schema.FILING_LINES_SCHEMA
        )

    @property
    def function_names(self) -> DataFrame:
        """The lookup table of government function names."""
        return read_table(
            self.spark, self.path("function_names"), schema.FUNCTION_NAMES_SCHEMA
        )
