"""Filing line ingestion: validated ledger appends, plus volume and data quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from outlay.functions import labels
from outlay.functions.dates import MICROS_PER_DAY, utc_date
from outlay.functions.logic import any_null, any_of, first_matching_condition, is_broken
from outlay.operators.classification import (
    classification_error_rules,
    classify_accounts,
)
from outlay.schema import (
    FILING_METADATA_SCHEMA,
    INTEGER,
    LEDGER_SCHEMA,
    RAW_LEDGER_SCHEMA,
    TEXT,
    TEXT_COLUMNS,
    UNCLASSIFIED,
    columns,
    concat_schemas,
)
from outlay.sources.tables import read_table
from outlay.streaming.job import AggregatingJob, StreamJob

_CLASSIFIED_LINES_SCHEMA = concat_schemas(
    FILING_METADATA_SCHEMA, LEDGER_SCHEMA, columns(reject_reason=TEXT, table=TEXT)
)
_DAILY_COUNTS_SCHEMA = columns(
    filed_on=DateType(),
    state=TEXT,
    line_count=INTEGER,
    late_lines=INTEGER,
    unclassified_lines=INTEGER,
    incomplete_lines=INTEGER,
)


class LedgerAppend(StreamJob):
    """Classifies each line and appends it exactly once to the ledger or to the quarantine.

    The two tables are the ``table=ledger`` and ``table=quarantine`` partitions of one file sink, so
    each batch commits to both atomically.
    """

    def __init__(
        self, spark: SparkSession, folder: str, function_names: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.function_names = function_names
        self.sink = f"{folder}/lines"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        raw_text_cols = [
            name for name in RAW_LEDGER_SCHEMA.names if name in TEXT_COLUMNS
        ]
        reject_rules = {
            **classification_error_rules(),
            "missing_value": any_null(RAW_LEDGER_SCHEMA.names),
            "broken_text": any_of(map(is_broken, raw_text_cols)),
        }
        target_table = when(col("reject_reason").isNull(), "ledger").otherwise(
            "quarantine"
        )
        return (
            classify_accounts(stream.dropDuplicates(["line_id"]), self.function_names)
            .withColumn("reject_reason", first_matching_condition(reject_rules))
            .withColumn("table", target_table)
            .writeStream.format("parquet")
            .partitionBy("table")
            .option("path", self.sink)
        )

    def read(self) -> DataFrame:
        """Return the lines from both tables. ``reject_reason`` is null for ledger lines."""
        return read_table(self.spark, self.sink, _CLASSIFIED_LINES_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return the accepted lines with their IDs, timestamps and the sixteen ledger columns."""
        return (
            self.read().filter(col("table") == "ledger").drop("table", "reject_reason")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their rejection reasons."""
        return self.read().filter(col("table") == "quarantine").drop("table")


class DailyIntake(AggregatingJob):
    """Counts total, late, unclassified and incomplete lines per filing date and state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counts = self.keyed_table(
            "daily_counts", _DAILY_COUNTS_SCHEMA, ["filed_on", "state"]
        )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        delay_micros = unix_micros("received_at") - unix_micros("filed_at")
        flags = {
            "late_lines": delay_micros > MICROS_PER_DAY,
            "unclassified_lines": labels.account_level(col("account")) == UNCLASSIFIED,
            "incomplete_lines": any_null(RAW_LEDGER_SCHEMA.names),
        }
        return (
            stream.withColumns({"filed_on": utc_date(col("filed_at")), **flags})
            .select("line_id", "filed_on", "state", *flags)
            .dropDuplicates(["line_id"])
            .groupBy("filed_on", "state")
            .agg(
                count("*").alias("line_count"),
                *[count_if(name).alias(name) for name in flags],
            )
        )

    def apply(self, batch: DataFrame) -> None:
        self.counts.replace(batch)

    def read(self) -> DataFrame:
        return self.counts.read()
