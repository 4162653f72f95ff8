"""Overwrite one year's partition of a stored ledger with data from the landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from outlay.errors import RejectedData, UnsupportedFormat
from outlay.functions.paths import folder_year
from outlay.plans.consolidate import (
    classify_and_flag_lines,
    build_quarantine,
    require_empty_quarantine,
)
from outlay.schema import LEDGER_SCHEMA, RAW_LEDGER_SCHEMA
from outlay.sources import filesystem
from outlay.sources.dictionary import load_function_dictionary
from outlay.sources.landed import VALID, audit_and_parse
from outlay.sources.landing import open_landing
from outlay.sources.ledgers import ledger_format
from outlay.sources.tables import save_parquet, write_table

_PARTITION_COLUMN = "fiscal_year"


def write_partitioned_by_year(ledger: DataFrame, table: str) -> None:
    """Write a raw ledger partitioned by year, as consolidation does for a classified ledger."""
    write_table(ledger.select(*RAW_LEDGER_SCHEMA.names), table, [_PARTITION_COLUMN])


def _get_reloadable_schema(spark: SparkSession, table: str) -> StructType:
    """Return the table's raw or classified schema, or raise if a partition overwrite is unsafe."""
    filesystem.require_exists(spark, table)
    is_partitioned = filesystem.contains_only(
        spark, table, f"{{{_PARTITION_COLUMN}=*,_*,.*}}"
    )
    if ledger_format(table) != "parquet" or not is_partitioned:
        raise UnsupportedFormat(
            f"{table} is not Parquet with a folder per year; convert it first"
        )
    if not filesystem.has_match(spark, table, f"{_PARTITION_COLUMN}=*"):
        return RAW_LEDGER_SCHEMA
    existing = spark.read.parquet(filesystem.escape_glob(table), mergeSchema=True).drop(
        _PARTITION_COLUMN
    )
    for schema in (RAW_LEDGER_SCHEMA, LEDGER_SCHEMA):
        if existing.dtypes == [
            (field.name, field.dataType.simpleString()) for field in schema[1:]
        ]:
            return schema
    raise UnsupportedFormat(
        f"{table} has neither the raw nor the classified ledger's columns"
    )


def reload_year(
    spark: SparkSession,
    table: str,
    source: str,
    year: int,
    function_names: DataFrame | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite a year with the valid rows from its valid landed files; return the file audit.

    A raw ledger receives all well-formed rows. For a consolidated ledger, rows are classified and
    filtered as in consolidation. Any other table is rejected before anything is written. Invalid
    data is quarantined in ``<table>.log/reload-<year>``; a ``strict`` run fails instead.

    Dynamic partition overwrite stages the new rows and replaces only that year, so other years are
    not rewritten, a restart never mixes old and new rows, and files with no rows replace nothing.
    """
    schema = _get_reloadable_schema(spark, table)
    landed_files = open_landing(spark, filesystem.require_exists(spark, source)).files()
    audit, _, rows = audit_and_parse(
        landed_files.filter(folder_year(col("path")) == year)
    )
    if strict and (
        first := audit.filter(col("verdict") != VALID).orderBy("path").first()
    ):
        raise RejectedData(f"{first['path']} is rejected: {first['verdict']}")

    if schema is LEDGER_SCHEMA:
        names = (
            load_function_dictionary(spark)
            if function_names is None
            else function_names
        )
        lines = classify_and_flag_lines(rows, names)
    else:
        is_malformed = col("is_malformed")
        lines = rows.withColumns(
            {
                "reason": when(is_malformed, "malformed"),
                "line": when(is_malformed, col("line")),
            }
        )
    with filesystem.scratch_folder(spark, "lines") as temp_dir:
        lines = write_table(lines, f"{temp_dir}/lines")
        quarantine = build_quarantine(audit, lines)
        if strict:
            require_empty_quarantine(quarantine)
        write_table(quarantine, f"{table.rstrip('/')}.log/reload-{year}")
        valid_rows = lines.filter(col("reason").isNull()).select(*schema.names)
        save_parquet(
            valid_rows, table, [_PARTITION_COLUMN], partitionOverwriteMode="dynamic"
        )
    return audit
