"""Validate source ZIP archives and read their Latin-1 declaration files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema

from outlay.functions.paths import folder_year, landing_path
from outlay.lookup import Lookup
from outlay.runtime import materialise
from outlay.schema import DECLARATION_FILE, DELIVERY_ENCODING, HEADER, HEADER_LINE
from outlay.sources import streamed, unzip
from outlay.sources.files import prepare_for_read, size_bytes
from outlay.sources.lines import repartition_blocks, split_into_lines

GOOD = unzip.GOOD

_READER = unzip.MemberReader(DECLARATION_FILE, DELIVERY_ENCODING, HEADER, HEADER_LINE)


def build_archive_manifest(archives: DataFrame) -> DataFrame:
    """List archives with their fiscal year, modification time and size, without opening them."""
    return archives.select(
        col("path").alias("source_path"),
        folder_year(col("path")).alias("fiscal_year"),
        "modified_at",
        size_bytes(archives),
    )


def audit_archives(archives: DataFrame) -> DataFrame:
    """Return ``good`` or a failure reason for each archive. Invalid archives never fail the job."""
    inspections = prepare_for_read(archives).mapInArrow(
        _READER.inspect, from_arrow_schema(unzip.INSPECTION_SCHEMA)
    )
    verdict = when(col("fiscal_year").isNull(), "bad_year").otherwise(col("verdict"))
    is_valid = col("verdict") == GOOD
    return (
        inspections.withColumn("fiscal_year", folder_year(col("path")))
        .withColumn("verdict", verdict)
        .select(
            col("path").alias("source_path"),
            "fiscal_year",
            "verdict",
            *[
                when(is_valid, col(name)).alias(name)
                for name in ("member_name", "line_count")
            ],
        )
    )


def filter_archives(archives: DataFrame, selected_archives: DataFrame) -> DataFrame:
    """Keep the archives listed in the ``source_path`` column of ``selected_archives``."""
    paths = selected_archives.select(col("source_path").alias("path"))
    return Lookup(paths).matching(archives, ["path"])


def read_member_blocks(archives: DataFrame, *, audited: bool) -> DataFrame:
    """Read the members of valid archives as UTF-8 blocks: ``path, lines_before, content, sha256``.

    Set ``audited`` if all archives are already known to be valid. Large members are split on line
    boundaries into rows of about 1 MB. Only a member's first row contains its checksum.
    """
    archives_with_year = archives.where(folder_year(col("path")).isNotNull())
    return prepare_for_read(archives_with_year).mapInArrow(
        partial(_READER.read, audited=audited), from_arrow_schema(streamed.BLOCK_SCHEMA)
    )


def extract_members(valid_archives: DataFrame, output_dir: str) -> DataFrame:
    """Extract the members of valid archives to ``output_dir`` and return their ``path, sha256``."""
    targets = prepare_for_read(
        valid_archives.withColumn("path", landing_path(col("path")))
    )
    extract_partition = partial(_READER.land, output_dir)
    return materialise(
        targets.mapInArrow(extract_partition, from_arrow_schema(unzip.CHECKSUM_SCHEMA))
    )


def read_member_lines(archives: DataFrame, *, audited: bool = False) -> DataFrame:
    """Return the numbered, decoded lines of the valid archives."""
    return split_into_lines(
        repartition_blocks(read_member_blocks(archives, audited=audited))
    )


def archive_lines(archives: DataFrame) -> DataFrame:
    """Read all valid archives into numbered lines with a ``source_path`` column."""
    return read_member_lines(archives).withColumnRenamed("path", "source_path")
