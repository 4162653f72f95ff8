"""Streaming budget execution metrics for filings that arrive out of order and across batches.

Both jobs keep running totals per filing as state, and each batch contains the updated totals of
the affected filings. A filing's line count only increases, so the higher count is the newer total.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import BooleanType, DoubleType

from outlay.functions.measures import execution_rate, unpaid_amount
from outlay.operators.filings import (
    ENTITY_YEAR_KEY,
    FILING_KEY,
    VERSION_ORDER,
    aggregate_filings,
    get_latest_filings,
)
from outlay.runtime import union_by_name
from outlay.schema import TIMESTAMP, INTEGER, MONEY, TEXT, columns, concat_schemas
from outlay.streaming.job import AggregatingJob

_LATEST_EXECUTION_SCHEMA = columns(
    fiscal_year=INTEGER,
    entity_id=TEXT,
    filing_id=INTEGER,
    filed_at=TIMESTAMP,
    line_count=INTEGER,
    committed=MONEY,
    paid=MONEY,
    execution_rate=DoubleType(),
)
_FILING_SCHEMA = columns(
    fiscal_year=INTEGER, entity_id=TEXT, filed_at=TIMESTAMP, filing_id=INTEGER
)
_ALERTS_SCHEMA = concat_schemas(
    _FILING_SCHEMA,
    columns(
        function_code=TEXT,
        committed=MONEY,
        paid=MONEY,
        excess=MONEY,
        is_open=BooleanType(),
    ),
)


class LatestExecution(AggregatingJob):
    """Maintains the totals and execution rate of the latest filing per entity-year."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.current = self.keyed_table(
            "current", _LATEST_EXECUTION_SCHEMA, ENTITY_YEAR_KEY
        )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return aggregate_filings(stream)

    def apply(self, batch: DataFrame) -> None:
        self.current.replace(
            union_by_name(self.current.read_keys(batch), batch)
            .groupBy(*ENTITY_YEAR_KEY)
            .agg(
                F.max(struct(*VERSION_ORDER, "line_count", "committed", "paid")).alias(
                    "last"
                )
            )
            .select(*ENTITY_YEAR_KEY, "last.*")
            .withColumn("execution_rate", execution_rate())
        )

    def read(self) -> DataFrame:
        return self.current.read()


class OverExecutionAlerts(AggregatingJob):
    """Maintains an alert for each filing and function where paid exceeds committed.

    An alert raised on a partial filing is deleted if the remaining lines remove the excess. It is
    closed when its filing is superseded by a later one, even one with no function lines.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.in_force = self.keyed_table("in_force", _FILING_SCHEMA, ENTITY_YEAR_KEY)
        self.alerts = self.keyed_table("alerts", _ALERTS_SCHEMA, ENTITY_YEAR_KEY)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return aggregate_filings(stream, "function_code")

    def apply(self, batch: DataFrame) -> None:
        known_filings = union_by_name(self.in_force.read_keys(batch), batch)
        latest_filings = self.in_force.replace(get_latest_filings(known_filings))
        existing_alerts = self.alerts.read_keys(batch)
        unchanged_alerts = existing_alerts.join(
            batch, [*FILING_KEY, "function_code"], "left_anti"
        )
        alerts = (
            union_by_name(
                unchanged_alerts, batch.filter(col("paid") > col("committed"))
            )
            .drop("is_open")
            .join(latest_filings.withColumn("is_open", lit(True)), FILING_KEY, "left")
            .fillna({"is_open": False})
            .withColumn("excess", -unpaid_amount())
        )
        self.alerts.replace(alerts, also_clear=latest_filings)

    def read(self) -> DataFrame:
        return self.alerts.read()
