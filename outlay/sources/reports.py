"""Published reports: UTF-8 CSV with semicolons and decimal commas, for Brazilian spreadsheets.

A report is a directory of part files. Each part starts with the header, and parts are ordered by
part number.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    row_number,
    sha2,
    size,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, DoubleType, StructField, StructType

from outlay.functions.display import format_decimal_comma, round_scaled
from outlay.functions.parsing import parse_amount
from outlay.lookup import Lookup
from outlay.runtime import union_by_name
from outlay.schema import TEXT, columns
from outlay.sources.filesystem import escape_glob
from outlay.sources.ledgers import LOSSLESS_CSV_OPTIONS, write_csv
from outlay.sources.portuguese import translate_report_to_portuguese

SEPARATOR = ";"

# Decimal places in published figures: six for the execution rate, two for everything else.
DECIMAL_PLACES = {"execution_rate": 6}
DEFAULT_DECIMAL_PLACES = 2

_CSV_RECORD_PATTERN = r'((?:[^\n"]++|"[^"]*+")*+)\n'
_PART_FILE_PATTERN = r"\Apart-([0-9]+)-.*c([0-9]+)\.csv\z"


def _format_field(field: StructField) -> Column:
    value = col(field.name)
    scale = DECIMAL_PLACES.get(field.name, DEFAULT_DECIMAL_PLACES)
    if isinstance(field.dataType, DoubleType):
        return format_decimal_comma(round_scaled(value, scale), scale)
    if isinstance(field.dataType, DecimalType):
        return format_decimal_comma(bround(value, scale), scale)
    return value.cast("string")


def _quote_csv_field(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return coalesce(when(text.rlike(r'[;"\r\n]'), quoted), text, lit(""))


def _encode_folder_name(value: Column) -> Column:
    """Hash all but short uppercase alphanumeric values, as file systems may be case-insensitive."""
    return when(value.rlike(r"\A[A-Z0-9]{1,32}\z"), value).otherwise(sha2(value, 256))


def write_report(
    report: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    *,
    split_by: str | None = None,
    portuguese: bool = False,
) -> None:
    """Overwrite the report at ``path``, breaking ties in ``order_by`` by each row's CSV text.

    Without ``order_by``, rows are not sorted. With ``split_by``, the output is partitioned into
    one report per value of that column, under ``for=<value>``. A value that is unsafe as a
    directory name is hashed in the path but left unchanged in the rows.
    """
    formatted_columns = {field.name: _format_field(field) for field in report.schema}
    partition_columns = {"for": _encode_folder_name(col(split_by))} if split_by else {}
    if order_by:
        report = report.orderBy(
            *order_by,
            concat_ws(SEPARATOR, *map(_quote_csv_field, formatted_columns.values())),
        )
    output_df = report.withColumns(partition_columns).withColumns(formatted_columns)
    if portuguese:
        output_df = translate_report_to_portuguese(output_df)
    write_csv(output_df, path, *partition_columns, separator=SEPARATOR)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a published report, or all reports under a directory, into typed columns."""
    string_schema = columns(**dict.fromkeys(schema.names, TEXT))
    reader = spark.read.schema(string_schema).options(
        **LOSSLESS_CSV_OPTIONS, recursiveFileLookup=True
    )

    def parse_field(field: StructField) -> Column:
        text = col(field.name)
        if isinstance(field.dataType, DecimalType):
            return parse_amount(text, field.dataType)
        if isinstance(field.dataType, DoubleType):
            text = replace(text, lit(","), lit("."))
        return text.cast(field.dataType)

    raw_df = reader.csv(escape_glob(path), sep=SEPARATOR)
    return raw_df.withColumns({field.name: parse_field(field) for field in schema})


def read_report_lines(
    spark: SparkSession, report_paths: Mapping[str, str]
) -> DataFrame:
    """Read published reports as ``report, line_no, line``, keeping one header line per report.

    Lines are indexed within each part file; the window only sums the per-file row counts.
    """
    file_name = col("_metadata.file_name")
    part_numbers = [
        regexp_extract(file_name, _PART_FILE_PATTERN, group).cast("long")
        for group in (1, 2)
    ]
    parts = union_by_name(
        *[
            spark.read.text(escape_glob(path), wholetext=True).select(
                lit(report).alias("report"),
                struct(*part_numbers).alias("part"),
                regexp_extract_all("value", lit(_CSV_RECORD_PATTERN), 1).alias("lines"),
            )
            for report, path in report_paths.items()
        ]
    )
    part_window = Window.partitionBy("report").orderBy("part")
    row_count = col("rows")
    offsets = parts.select("report", "part", (size("lines") - 1).alias("rows")).select(
        "report",
        "part",
        (F.sum(row_count).over(part_window) - row_count).alias("rows_before"),
        (row_number().over(part_window) == 1).alias("is_first"),
    )
    return (
        Lookup(offsets)
        .attach(parts, ["report", "part"])
        .select("*", posexplode("lines").alias("index", "line"))
        .filter(col("is_first") | (col("index") > 0))
        .select(
            "report", (col("rows_before") + col("index") + 1).alias("line_no"), "line"
        )
    )
