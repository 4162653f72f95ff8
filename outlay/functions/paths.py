"""Parse delivery paths of the form ``<sender's folders>/<year>/<file>``."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lit, substring_index, when

from outlay.schema import DECLARATION_FILE


def base_name(path: Column) -> Column:
    """Return the last path component."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the parent folder's path, or an empty string for a bare file name."""
    return left(path, length(path) - length(base_name(path)) - 1)


def folder_year(path: Column) -> Column:
    """Parse the parent folder's name as a year; null unless it is four ASCII digits."""
    folder_name = base_name(parent_folder(path))
    return when(folder_name.rlike(r"\A[0-9]{4}\z"), folder_name.try_cast("long"))


def landing_path(archive_path: Column) -> Column:
    """Return the landing path of an archive's declaration file; null outside a year folder."""
    declaration_path = concat(parent_folder(archive_path), lit(f"/{DECLARATION_FILE}"))
    return when(folder_year(archive_path).isNotNull(), declaration_path)
