"""Streaming fiscal year coverage, based on each entity's first filing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import DateType

from outlay.functions.dates import utc_date
from outlay.operators.filings import ENTITY_YEAR_KEY
from outlay.schema import INTEGER, TEXT, columns
from outlay.streaming.job import AggregatingJob

_FIRST_FILINGS_SCHEMA = columns(
    fiscal_year=INTEGER, entity_id=TEXT, filed_on=DateType()
)
_COVERAGE_SCHEMA = columns(
    fiscal_year=INTEGER,
    filed_on=DateType(),
    new_entities=INTEGER,
    entities_so_far=INTEGER,
)


class YearCoverage(AggregatingJob):
    """Maintains new and cumulative entity counts per fiscal year and filing date.

    The state is the earliest filing date per entity-year. Duplicate lines cannot change a minimum,
    so line IDs are not stored. A late-arriving earlier filing moves its entity to another date, so
    daily counts are recomputed for every fiscal year in the batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.first_filings = self.keyed_table(
            "first_filings", _FIRST_FILINGS_SCHEMA, ENTITY_YEAR_KEY
        )
        self.coverage = self.keyed_table("coverage", _COVERAGE_SCHEMA, ["fiscal_year"])

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy(*ENTITY_YEAR_KEY).agg(
            utc_date(F.min("filed_at")).alias("filed_on")
        )

    def apply(self, batch: DataFrame) -> None:
        self.first_filings.replace(batch)
        cumulative_window = Window.partitionBy("fiscal_year").orderBy("filed_on")
        self.coverage.replace(
            self.first_filings.read()
            .groupBy("fiscal_year", "filed_on")
            .agg(count("*").alias("new_entities"))
            .join(batch.select("fiscal_year").distinct(), "fiscal_year", "left_semi")
            .withColumn(
                "entities_so_far", F.sum("new_entities").over(cumulative_window)
            )
        )

    def read(self) -> DataFrame:
        return self.coverage.read()
