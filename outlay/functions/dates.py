"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, unix_micros

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))
