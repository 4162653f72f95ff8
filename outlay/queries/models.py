"""Model queries: peer groups, adjusted rates, forecasts and anomaly scores."""

from pyspark.sql import DataFrame, SparkSession

from outlay.models import anomalies, effects, elasticity, neighbours, partial_year
from outlay.operators.execution import select_execution_lines
from outlay.operators.filings import apply_refilings
from outlay.plans import modelling
from outlay.runtime import new_run_folder
from outlay.sources.tables import Tables


def similar_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Find each entity's five nearest neighbours by spending mix."""
    return neighbours.find_similar_entities(
        select_execution_lines(Tables(spark, folder).raw_ledger)
    )


def spending_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each entity to one of five spending clusters; also write the centroids and sizes."""
    ledger_path = Tables(spark, folder).path("raw_ledger")
    return modelling.cluster_budgets(
        spark, ledger_path, new_run_folder(spark, "clusters")
    ).members


def rate_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate entity and function execution rates, each adjusted for the other's effect."""
    return effects.estimate_rate_effects(
        select_execution_lines(Tables(spark, folder).raw_ledger)
    )


def size_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the elasticity of each function's spending with respect to population."""
    return elasticity.size_elasticity(
        select_execution_lines(Tables(spark, folder).raw_ledger)
    )


def rate_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the reference year's execution rates from earlier years and save the model."""
    ledger_path = Tables(spark, folder).path("raw_ledger")
    return modelling.train_rate_model(
        spark, ledger_path, new_run_folder(spark, "forecast")
    )


def estimate_partial_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the partial year's total spend per function with a 90% interval, including late filings."""
    tables = Tables(spark, folder)
    ledger = apply_refilings(tables.raw_ledger, tables.filing_lines)
    return partial_year.estimate_partial_year(select_execution_lines(ledger))


def declaration_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all declarations by anomaly score to prioritise audits."""
    return anomalies.score_declaration_anomalies(Tables(spark, folder).raw_ledger)
