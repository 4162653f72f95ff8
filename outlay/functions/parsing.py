"""Parse semicolon-delimited lines and numbers in Brazilian (pt-BR) format.

Spark's CSV parser silently pads short lines and closes unterminated quotes. Every delivered
line must be validated, so lines are split with string functions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)
from pyspark.sql.types import DecimalType

from outlay.schema import AMOUNT

# Matches a field and its trailing delimiter: group 1 captures the contents of a quoted field,
# group 2 any other field. Possessive quantifiers keep matching linear on long lines.
_FIELD_PATTERN = r'"([^"]*+(?:"[^;"]*+"[^"]*+)*+)";|((?:[^;"]++|"[^"]*+")*+);'


def split_fields(line: Column) -> Column:
    """Split a line on semicolons outside double quotes; null if a quote is unterminated.

    Enclosing quotes are removed and doubled quotes unescaped. Most lines have no quotes and skip
    the regex. The rest use a line feed as a temporary delimiter, since no line can contain one.
    """
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    delimited = regexp_replace(concat(line, lit(";")), _FIELD_PATTERN, "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    fast_path = when(~line.contains('"'), split(line, ";"))
    return fast_path.when(quote_count % 2 == 0, split(unquoted, "\n"))


def _strip_thousands_separators(text: Column) -> Column:
    return replace(text, lit("."))


def parse_integer(text: Column) -> Column:
    """Parse a string like ``1.234`` as a bigint; null on invalid input or overflow."""
    stripped = _strip_thousands_separators(text)
    return when(stripped.rlike(r"\A-?[0-9]+\z"), stripped.try_cast("long"))


def parse_amount(text: Column, kind: DecimalType = AMOUNT) -> Column:
    """Parse a string like ``1.234,56`` as a decimal; null on invalid input or overflow."""
    stripped = _strip_thousands_separators(text)
    normalised = replace(stripped, lit(","), lit("."))
    return when(
        stripped.rlike(r"\A-?[0-9]+(?:,[0-9]{1,2})?\z"), normalised.try_cast(kind)
    )
