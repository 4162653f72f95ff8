"""Run extraction and consolidation as one job, with a summary of each delivered archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nvl

from outlay.plans.consolidate import consolidate
from outlay.plans.extract import EXTRACTED, REFRESHED, extract
from outlay.sources.archives import build_archive_manifest
from outlay.sources.files import read_archives
from outlay.sources.ledgers import ledger_format
from outlay.sources.tables import write_table


def ingest_deliveries(
    spark: SparkSession,
    deliveries_path: str,
    landing_path: str,
    ledger_path: str,
    function_names: DataFrame,
    log_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Extract archives of any name and size from ``deliveries_path`` and write the ledger.

    Returns one row per archive with its size, verdict, status and load metrics for this run:
    ledger rows, quarantined lines and the sum of the rows' amounts. An archive whose folder is
    already landed is not opened and has no verdict. The result is saved as ``archives`` alongside
    both stages' tables in ``log_dir``, which defaults to ``<ledger_path>.log``.
    """
    ledger_format(ledger_path)
    log_dir = log_dir or f"{ledger_path.rstrip('/')}.log"
    archives = read_archives(spark, deliveries_path)
    extraction = extract(
        spark, archives, landing_path, f"{log_dir}/extraction", strict=strict
    )
    file_metrics = consolidate(
        spark,
        landing_path,
        function_names,
        ledger_path,
        f"{log_dir}/consolidation",
        strict=strict,
    ).files

    landed = extraction.manifest.filter(col("status").isin(EXTRACTED, REFRESHED))
    metrics_schema = file_metrics.drop("path").schema
    archive_metrics = landed.join(
        file_metrics, landed["target_path"] == file_metrics["path"]
    )
    summary = (
        build_archive_manifest(archives)
        .join(extraction.verdicts, "source_path")
        .join(
            archive_metrics.select("source_path", *metrics_schema.names),
            "source_path",
            "left",
        )
        .select(
            "source_path",
            "size_bytes",
            "verdict",
            "status",
            *[
                nvl(field.name, lit(0)).cast(field.dataType).alias(field.name)
                for field in metrics_schema
            ],
        )
    )
    return write_table(summary, f"{log_dir}/archives")
