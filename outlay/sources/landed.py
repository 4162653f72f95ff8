"""Landed declaration files: UTF-8 text with three metadata lines, a header and data lines.

A files table has one row per file. A landing table stores a large file as several blocks, each
with its line offset in ``lines_before``. Later blocks were validated and landed with the first.
A file in a directory is streamed once for validation, then read and parsed in parallel by block.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_append,
    array_compact,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    element_at,
    inline,
    is_valid_utf8,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha2,
    spark_partition_id,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from outlay.functions.logic import first_matching_condition
from outlay.functions.paths import folder_year
from outlay.runtime import LARGE_FILE_BYTES_SETTING, limit, materialise_with_metrics
from outlay.schema import HEADER, HEADER_LINE
from outlay.sources import streamed
from outlay.sources.files import prepare_for_read, is_declaration, is_listing
from outlay.sources.lines import repartition_blocks, split_into_lines, parse_lines

VALID = "valid"

_AUDIT_COLUMNS = ("path", "fiscal_year", "verdict", "found_header", "sha256")


class ParsedFiles(NamedTuple):
    """The materialised audit results, the file count and the typed rows of the valid files."""

    audit: DataFrame
    files: int
    rows: DataFrame


def as_blocks(files: DataFrame) -> DataFrame:
    """Add the landing table columns to a plain files table, treating each file as one block."""
    if "lines_before" in files.columns:
        return files
    null_checksum = lit(None).cast("string")
    return files.withColumns(
        {"lines_before": lit(0).cast("long"), "sha256": null_checksum}
    )


def _is_first_block() -> Column:
    return col("lines_before") == 0


def _byte_length_of_lines(data: Column, line_count: int) -> Column:
    """Return the byte length through ``line_count`` newlines, or size + 1 if there are fewer."""
    return octet_length(substring_index(data.cast("string"), "\n", line_count)) + 1


def _inspect_content() -> tuple[Column, Column]:
    """Return whether ``content`` is UTF-8, and the line at the header position with any newline."""
    content = col("content")
    start, end = (
        _byte_length_of_lines(content, count)
        for count in (HEADER_LINE - 1, HEADER_LINE)
    )
    return is_valid_utf8(content.cast("string")), substr(
        content, start + 1, end - start
    )


def _decode_header(header_line: Column) -> Column:
    return regexp_replace(header_line.cast("string"), r"\r?\n\z", "")


def _validation_verdict(is_utf8: Column, header_line: Column) -> Column:
    return first_matching_condition(
        {
            "bad_year": folder_year(col("path")).isNull(),
            "bad_encoding": ~is_utf8,
            "too_short": octet_length(header_line) == 0,
            "bad_header": _decode_header(header_line) != HEADER,
            VALID: lit(True),
        }
    )


def _validate_files(files: DataFrame) -> DataFrame:
    files = files.where(is_declaration())
    if is_listing(files):
        read_metadata = partial(streamed.examine_texts, HEADER_LINE)
        df = prepare_for_read(files).mapInArrow(
            read_metadata, from_arrow_schema(streamed.TEXT_METADATA_SCHEMA)
        )
        is_utf8 = col("is_utf8")
        header_line = col("header_line")
    else:
        df = as_blocks(files).where(_is_first_block())
        df = df.withColumn("sha256", coalesce("sha256", sha2("content", 256)))
        is_utf8, header_line = _inspect_content()
    return df.withColumn(
        "verdict", _validation_verdict(is_utf8, header_line)
    ).withColumns(
        {
            "fiscal_year": folder_year(col("path")),
            "found_header": when(
                col("verdict") == "bad_header", _decode_header(header_line)
            ),
        }
    )


def audit_landed(files: DataFrame) -> DataFrame:
    """Report whether each declaration file is ``valid``, or why it must be landed again."""
    return _validate_files(files).select(*_AUDIT_COLUMNS)


def _split_large_blocks(blocks: DataFrame) -> DataFrame:
    """Split large blocks at the first newline past each megabyte boundary, using byte offsets."""
    content = col("content")
    block_size = lit(streamed.BLOCK_BYTES)
    size = octet_length(content)

    def find_split_point(offset: Column) -> Column:
        line_bytes = _byte_length_of_lines(substr(content, offset + 1, block_size), 1)
        return when(
            (offset > 0) & (line_bytes <= block_size) & (line_bytes < size - offset),
            offset + line_bytes,
        )

    def slice_content(start: Column, end: Column) -> Column:
        return substr(content, start + 1, end - start)

    def append_line_offset(line_offsets: Column, chunk: Column) -> Column:
        text = chunk.cast("string")
        line_count = octet_length(text) - octet_length(replace(text, lit("\n")))
        return array_append(line_offsets, element_at(line_offsets, -1) + line_count)

    chunks = zip_with(
        array_prepend("cuts", 0), array_append("cuts", size), slice_content
    )
    all_but_last = F.slice("content", 1, F.size("content") - 1)
    return (
        blocks.withColumn(
            "cuts",
            array_compact(
                transform(sequence(lit(0), size, block_size), find_split_point)
            ),
        )
        .withColumn("content", chunks)
        .withColumn(
            "lines_before",
            aggregate(all_but_last, array("lines_before"), append_line_offset),
        )
        .select("path", inline(arrays_zip("lines_before", "content")))
    )


def _filter_valid_blocks(files: DataFrame) -> DataFrame:
    is_valid = ~_is_first_block() | (_validation_verdict(*_inspect_content()) == VALID)
    return as_blocks(files).where(is_declaration() & is_valid)


def _read_valid_ranges(audit_df: DataFrame) -> DataFrame:
    valid_df = audit_df.where(col("verdict") == VALID)
    ranges = repartition_blocks(valid_df.select("path", "location", inline("ranges")))
    return ranges.mapInArrow(
        streamed.read_ranges, from_arrow_schema(streamed.BLOCK_SCHEMA)
    )


def read_landed_blocks(files: DataFrame) -> DataFrame:
    """Read valid files as repartitioned, line-aligned blocks of ``path, lines_before, content``."""
    if is_listing(files):
        return _read_valid_ranges(_validate_files(files))
    return repartition_blocks(_split_large_blocks(_filter_valid_blocks(files)))


def parse_landed(files: DataFrame) -> DataFrame:
    """Parse valid declaration files into typed rows with their source path and line number."""
    return parse_lines(split_into_lines(read_landed_blocks(files)))


def audit_and_parse(files: DataFrame) -> ParsedFiles:
    """Audit the files eagerly and build a lazy second pass that parses them into typed rows.

    The audit metrics determine whether a table needs repartitioning. It is skipped if the blocks
    are small and already span enough partitions, as in a large landing table.
    """
    spark = files.sparkSession
    validated_df = _validate_files(files)
    if is_listing(files):
        audit_df, metrics = materialise_with_metrics(validated_df, files=F.count("*"))
        blocks = _read_valid_ranges(audit_df)
    else:
        metric_columns = {
            "size": octet_length("content"),
            "split": spark_partition_id(),
        }
        audit_df, metrics = materialise_with_metrics(
            validated_df.withColumns(metric_columns).select(
                *_AUDIT_COLUMNS, *metric_columns
            ),
            files=F.count("*"),
            is_spread=(F.max("size") <= limit(spark, LARGE_FILE_BYTES_SETTING))
            & (approx_count_distinct("split") >= spark.sparkContext.defaultParallelism),
        )
        blocks = (
            _filter_valid_blocks(files)
            if metrics["is_spread"]
            else read_landed_blocks(files)
        )
    return ParsedFiles(
        audit_df.select(*_AUDIT_COLUMNS),
        metrics["files"],
        parse_lines(split_into_lines(blocks)),
    )
