"""Persisted sketches for estimating the number of reporting entities without a ledger scan."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from outlay.operators.sketches import build_coverage_sketches
from outlay.schema import INTEGER, TEXT, columns
from outlay.sources.tables import read_table, write_table

_SKETCH_SCHEMA = columns(
    fiscal_year=INTEGER, function_code=TEXT, row_count=INTEGER, entities=BinaryType()
)


@dataclass(frozen=True)
class CoverageSketchStore:
    """A directory of coverage sketches, partitioned by load."""

    spark: SparkSession
    folder: str

    def add(self, load_id: str, ledger: DataFrame) -> None:
        """Write the sketches for a load, overwriting its partition if it already exists."""
        write_table(build_coverage_sketches(ledger), f"{self.folder}/load={load_id}")

    def read(self) -> DataFrame:
        """Read the sketches for all loads."""
        return read_table(self.spark, self.folder, _SKETCH_SCHEMA)
