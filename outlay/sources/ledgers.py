"""Read and write consolidated ledgers as Parquet or CSV, depending on the path's extension.

Parquet is partitioned by year, so a single-year report scans one partition. CSV is plain UTF-8
with comma delimiters, decimal points and a header in every part file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import IntegralType, NullType

from outlay.errors import UnsupportedFormat
from outlay.schema import (
    HIERARCHY_SCHEMA,
    INTEGER,
    LEDGER_SCHEMA,
    RAW_LEDGER_SCHEMA,
    TEXT,
)
from outlay.sources import filesystem
from outlay.sources.portuguese import translate_ledger_to_english
from outlay.sources.tables import STATIC_OVERWRITE_OPTIONS, write_table
from outlay.sources.tracked_ledger import TrackedLedger, is_tracked

# Preserve text exactly: by default Spark trims spaces, backslash-escapes and quotes empty strings.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}

# Multiline CSV files are not splittable, so keep the part files small.
CSV_ROWS_PER_FILE = 250_000

_PARTITION_COLUMN = "fiscal_year"


def ledger_format(path: str) -> str:
    """Return ``parquet`` or ``csv`` from the case-insensitive extension; raise for any other."""
    extension = filesystem.extension(path)
    if extension not in (".parquet", ".csv"):
        raise UnsupportedFormat(f"a ledger's path must end in .parquet or .csv: {path}")
    return extension[1:]


def write_csv(
    df: DataFrame, path: str, *partition_by: str, separator: str = ","
) -> None:
    """Overwrite the directory at ``path`` with CSV part files."""
    writer = (
        df.write.mode("overwrite")
        .partitionBy(*partition_by)
        .options(**LOSSLESS_CSV_OPTIONS)
    )
    writer = writer.options(
        **STATIC_OVERWRITE_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE
    )
    writer.csv(filesystem.require_replaceable(df.sparkSession, path), sep=separator)


def _is_partitioned(spark: SparkSession, path: str) -> bool:
    return filesystem.has_match(spark, path, f"{_PARTITION_COLUMN}=*")


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the sixteen ledger columns, or the nine columns of a raw ledger."""
    is_raw = not set(HIERARCHY_SCHEMA.names) & set(ledger.columns)
    ledger = ledger.select(*(RAW_LEDGER_SCHEMA if is_raw else LEDGER_SCHEMA).names)
    if ledger_format(path) == "csv":
        write_csv(ledger, path)
        return
    write_table(ledger, path, [_PARTITION_COLUMN])
    if not _is_partitioned(ledger.sparkSession, path):
        # An empty partitioned write creates no data files, so write one to preserve the schema.
        write_table(ledger.limit(0), path)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the year first as a bigint, as partitioning loses its position and type."""
    if is_tracked(spark, path):
        return TrackedLedger(spark, path).rows().drop("path")
    df = spark.read.parquet(filesystem.escape_glob(path))
    if not _is_partitioned(spark, path):
        return df
    inferred_type = df.schema[_PARTITION_COLUMN].dataType
    year = col(_PARTITION_COLUMN).cast(
        INTEGER if isinstance(inferred_type, IntegralType | NullType) else inferred_type
    )
    return df.select(
        year, *[f"`{name}`" for name in df.columns if name != _PARTITION_COLUMN]
    )


def _read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV as string columns named by the header. External files may use CRLF line endings."""
    reader = spark.read.options(**LOSSLESS_CSV_OPTIONS, enforceSchema=False)
    df = reader.csv(filesystem.escape_glob(path))
    if df.columns and df.columns[-1].endswith("\r"):
        return reader.csv(filesystem.escape_glob(path), lineSep="\r\n")
    return df


def _read_stored(spark: SparkSession, path: str) -> DataFrame:
    read = _read_csv_text if ledger_format(path) == "csv" else _read_parquet
    return translate_ledger_to_english(
        read(spark, filesystem.require_exists(spark, path))
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger and cast it to the ledger schema, keeping codes as strings and cents exact.

    Also supports raw ledgers, which lack the hierarchy columns, and ledgers with Portuguese column
    names.
    """
    df = _read_stored(spark, path)
    present_fields = [field for field in LEDGER_SCHEMA if field.name in df.columns]
    return df.select(
        *[col(field.name).cast(field.dataType) for field in present_fields]
    )


def read_ledger_as_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger without enforcing a schema, which would mask validation errors.

    CSV is untyped, so a numeric column is cast only if all its non-null values cast successfully.
    """
    df = _read_stored(spark, path)
    casts = {
        field.name: col(field.name).try_cast(field.dataType)
        for field in LEDGER_SCHEMA
        if field.dataType != TEXT and field.name in df.columns
    }
    if ledger_format(path) == "parquet" or not casts:
        return df
    failure_aggs = [
        (count(name) - count(expr)).alias(name) for name, expr in casts.items()
    ]
    failure_counts = df.agg(*failure_aggs).first()
    return df.withColumns(
        {name: expr for name, expr in casts.items() if failure_counts[name] == 0}
    )
