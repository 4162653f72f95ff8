"""Stage 1: extract each year folder's declaration file to the landing area as UTF-8."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from outlay.errors import RejectedData
from outlay.functions.paths import folder_year, landing_path
from outlay.lookup import Lookup
from outlay.runtime import materialise
from outlay.sources.archives import GOOD, audit_archives, filter_archives
from outlay.sources.files import read_archives
from outlay.sources.landed import VALID, audit_landed
from outlay.sources.landing import Landing, open_landing
from outlay.sources.tables import write_tables

STATUSES = ("extracted", "refreshed", "skipped", "rejected")
EXTRACTED, REFRESHED, SKIPPED, REJECTED = STATUSES

_TARGET_KEY = ["target_path"]
_MANIFEST_COLUMNS = (
    "source_path",
    "fiscal_year",
    "target_path",
    "status",
    "target_sha256",
)


@dataclass(frozen=True)
class ExtractionResult:
    """The result of an extraction run.

    Attributes:
        manifest: each archive's year, target and status, and the target's checksum after the run.
        rejected: the archives that could not be extracted, with the rejection reason.
        summary: the number of archives per status.
        verdicts: each archive's status and, if it was opened, its audit verdict.
    """

    manifest: DataFrame
    rejected: DataFrame
    summary: DataFrame
    verdicts: DataFrame


def extract(
    spark: SparkSession,
    source: str | DataFrame,
    target: str | Landing,
    log: str,
    *,
    overwrite: bool = False,
    strict: bool = False,
) -> ExtractionResult:
    """Extract archives from a folder or table and write the run logs to the ``log`` folder.

    By default, a valid landed file is kept and its archives are not opened. A missing or corrupt
    file is extracted from its folder's first valid archive. With ``overwrite``, each folder's last
    valid archive is extracted so that changed deliveries take effect. An invalid archive never
    modifies its target; if any archive is rejected, a ``strict`` run fails before extracting.
    """
    archives = read_archives(spark, source) if isinstance(source, str) else source
    landing = open_landing(spark, target) if isinstance(target, str) else target
    statuses = _assign_statuses(archives, landing.files(), overwrite)
    rejected = statuses.filter(col("status") == REJECTED).select(
        "source_path", col("verdict").alias("reason")
    )
    if strict and (first := rejected.orderBy("source_path").first()):
        raise RejectedData(
            f"archive {first['source_path']} is rejected: {first['reason']}"
        )

    to_extract = statuses.filter(col("source_path") == col("winner"))
    manifest = statuses.withColumn("target_sha256", col("old_sha256"))
    if not to_extract.isEmpty():
        landed = landing.land(filter_archives(archives, to_extract)).toDF(
            "target_path", "new_sha256"
        )
        manifest = manifest.join(landed, _TARGET_KEY, "left").withColumn(
            "target_sha256", coalesce("new_sha256", "old_sha256")
        )
    counts = statuses.agg(
        *[count_if(col("status") == name).alias(name) for name in STATUSES]
    )
    log_tables = {
        "manifest": lambda: manifest.select(*_MANIFEST_COLUMNS),
        "rejected": lambda: rejected,
        "summary": lambda: counts.unpivot([], list(STATUSES), "status", "archives"),
    }
    verdicts = statuses.select("source_path", "verdict", "status")
    return ExtractionResult(**write_tables(spark, log, log_tables), verdicts=verdicts)


def _assign_statuses(
    archives: DataFrame, landed_files: DataFrame, overwrite: bool
) -> DataFrame:
    """Add each archive's ``status`` and ``winner``, the archive selected for its folder.

    The statuses are equivalent to processing a folder's archives sequentially in path order. They
    are computed before anything is extracted because they depend on the targets' initial state.
    """
    targets = audit_landed(landed_files).select(
        col("path").alias("target_path"),
        ((col("verdict") == VALID) & lit(not overwrite)).alias("is_kept"),
        col("sha256").alias("old_sha256"),
    )
    with_targets = (
        Lookup(targets)
        .attach(
            archives.withColumn("target_path", landing_path(col("path"))),
            _TARGET_KEY,
            "left",
        )
        .fillna({"is_kept": False})
    )
    audit = audit_archives(with_targets.filter(~col("is_kept"))).select(
        "source_path", "verdict"
    )
    audited = materialise(
        with_targets.select(
            col("path").alias("source_path"),
            folder_year(col("path")).alias("fiscal_year"),
            *targets.columns,
        ).join(audit, "source_path", "left")
    )

    path = col("source_path")
    selected_path = col("winner")
    is_valid = col("verdict") == GOOD
    agg_func = F.max if overwrite else F.min
    selected = (
        audited.filter(is_valid)
        .groupBy("target_path")
        .agg(agg_func(path).alias("winner"))
    )
    if overwrite:
        status = when(is_valid, EXTRACTED)
    else:
        status = (
            when(col("is_kept") | (path > selected_path), SKIPPED)
            .when((path == selected_path) & col("old_sha256").isNotNull(), REFRESHED)
            .when(path == selected_path, EXTRACTED)
        )
    with_selection = Lookup(selected).attach(audited, _TARGET_KEY, "left")
    return with_selection.withColumn("status", status.otherwise(REJECTED))
