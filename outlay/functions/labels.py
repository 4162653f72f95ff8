"""Parse account labels and institution names.

A label is a total, a function (``10 - Saúde``), a subfunction (``10.301 - Atenção Básica``) or a
function's residual (``FU10 - Demais Subfunções``). Labels are matched exactly, with no trimming,
case folding or normalisation, so a misspelt label is reported rather than silently corrected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    left,
    regexp_replace,
    substr,
    substring,
    when,
)

from outlay.schema import (
    CODED_LEVELS,
    FUNCTION,
    RESIDUAL,
    SUBFUNCTION,
    TOTAL,
    TOTAL_LABELS,
    UNCLASSIFIED,
)

SEPARATOR = " - "

# Maps each coded level to its code's regex and width in characters.
_CODES = {
    FUNCTION: (r"[0-9]{2}", 2),
    SUBFUNCTION: (r"[0-9]{2}\.[0-9]{3}", 6),
    RESIDUAL: (r"FU[0-9]{2}", 4),
}

# Prefix that precedes the municipality name in an institution name.
_INSTITUTION_PREFIX = r"\APrefeitura Municipal (?:de|do|da) "


def has_level(account: Column, level: str) -> Column:
    """Return true where a label matches the pattern of the given coded level.

    The separator position is checked first to avoid evaluating the regex on most rows.
    """
    code_pattern, width = _CODES[level]
    has_separator = substring(account, width + 1, len(SEPARATOR)) == SEPARATOR
    return has_separator & account.rlike(rf"\A{code_pattern}{SEPARATOR}[^\r\n]+\z")


def account_level(account: Column) -> Column:
    """Return a label's level, or ``unclassified`` if the label is null or unrecognised."""
    level_expr = when(account.isin(*TOTAL_LABELS), TOTAL)
    for level in CODED_LEVELS:
        level_expr = level_expr.when(has_level(account, level), level)
    return level_expr.otherwise(UNCLASSIFIED)


def coded_level(account: Column) -> Column:
    """Return the level of a label known to have a code, based on its third character."""
    third_char = substring(account, 3, 1)
    return (
        when(third_char == ".", SUBFUNCTION)
        .when(third_char == " ", FUNCTION)
        .otherwise(RESIDUAL)
    )


def _code_width(level: Column) -> Column:
    return coalesce(
        *[when(level == name, width) for name, (_, width) in _CODES.items()]
    )


def account_code(account: Column, level: Column) -> Column:
    """Extract the code before the separator; null for levels without a code."""
    return left(account, _code_width(level))


def account_name(account: Column, level: Column) -> Column:
    """Extract the name after the separator, or the whole label for levels without a code."""
    return coalesce(substr(account, _code_width(level) + len(SEPARATOR) + 1), account)


def function_code(account: Column, level: Column) -> Column:
    """Extract the two-digit function code; null for levels without a code."""
    return when(level.isin(FUNCTION, SUBFUNCTION), substring(account, 1, 2)).when(
        level == RESIDUAL, substring(account, 3, 2)
    )


def subfunction_code(account: Column, level: Column) -> Column:
    """Extract the three-digit subfunction code; null for other levels."""
    return when(level == SUBFUNCTION, substring(account, 4, 3))


def entity_name(institution: Column) -> Column:
    """Strip the common municipal prefix from an institution name."""
    return regexp_replace(institution, _INSTITUTION_PREFIX, "")
