"""Spark session configuration for this library's jobs."""

from pyspark.sql import SparkSession

from outlay.runtime import apply_default_settings

# Static settings that can only be set when Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run compiles several hundred small classes, and its reports share many of them.
    "spark.sql.codegen.cache.maxEntries": "4096",
    # Recording a Python call site for every column slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied only when not already set by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.useIdInClassName": "false",
    # A ledger row takes about six bytes in Parquet, so default-sized splits contain too many rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # Sketches aggregate by year and function; a few hundred groups need no sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def create_session(builder: SparkSession.Builder | None = None) -> SparkSession:
    """Start a session with the recommended settings; the caller configures master and resources.

    The settings only affect performance. Every job gives the same results in any other session.
    """
    builder = builder or SparkSession.builder.appName("outlay")
    spark = builder.config(map=STARTUP_SETTINGS).getOrCreate()
    apply_default_settings(spark, DEFAULT_SETTINGS)
    return spark
