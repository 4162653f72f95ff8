"""Split blocks of declaration text into numbered lines and parse them into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    inline,
    lit,
    nullif,
    posexplode,
    replace,
    size,
    split,
    struct,
    when,
)

from outlay.functions.parsing import parse_amount, parse_integer, split_fields
from outlay.functions.paths import folder_year
from outlay.runtime import shuffle_partitions
from outlay.schema import HEADER_LINE, RAW_LEDGER_SCHEMA

_FIELDS = RAW_LEDGER_SCHEMA.names[1:]
_NUMBER_PARSERS = {"population": parse_integer, "amount": parse_amount}


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition blocks evenly to avoid skew when one sender's delivery is very large."""
    return blocks.repartition(
        shuffle_partitions(blocks.sparkSession), "path", "lines_before"
    )


def split_into_lines(blocks: DataFrame) -> DataFrame:
    """Explode line-aligned blocks (``path, lines_before, content``) into numbered lines.

    Lines end in LF or CRLF. A trailing newline does not produce an extra line.
    """
    text = col("content").cast("string")
    segments = col("pieces")
    # Checking for CR first is much cheaper than running a replace that matches nothing.
    normalised_text = when(text.contains("\r"), replace(text, lit("\r\n"), lit("\n")))
    split_df = blocks.select(
        "path",
        folder_year(col("path")).alias("fiscal_year"),
        "lines_before",
        split(normalised_text.otherwise(text), "\n").alias("pieces"),
        text.endswith("\n").cast("int").alias("ends_closed"),
    )
    lines = F.slice(segments, 1, size(segments) - col("ends_closed"))
    return split_df.select("*", posexplode(lines).alias("index", "line")).select(
        "path",
        "fiscal_year",
        (col("lines_before") + col("index") + 1).alias("line_no"),
        "line",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the non-empty lines after the header, keeping ``path``, ``line_no`` and ``line``.

    A line without exactly eight fields, or with an unclosed quote, is flagged ``is_malformed`` and
    all its fields are null. An unparseable number becomes null without making the line malformed.
    """
    fields = col("fields")
    record = struct(
        *[get(fields, index).alias(name) for index, name in enumerate(_FIELDS)]
    )
    is_well_formed = size(fields) == len(_FIELDS)

    def parse_field(name: str) -> Column:
        parser = _NUMBER_PARSERS.get(name, lambda text: nullif(text, lit("")))
        return parser(col(name)).alias(name)

    # Exploding a single-element array makes Spark evaluate it once, in its own generated method.
    # Otherwise each downstream filter repeats the split and the generated code is too big to compile.
    return (
        lines.filter((col("line_no") > HEADER_LINE) & (col("line") != ""))
        .withColumn("fields", explode(array(split_fields(col("line")))))
        .select(*lines.columns, inline(array(when(is_well_formed, record))))
        .select(
            "path",
            "line_no",
            "fiscal_year",
            *map(parse_field, _FIELDS),
            col(_FIELDS[0]).isNull().alias("is_malformed"),
            "line",
        )
    )
