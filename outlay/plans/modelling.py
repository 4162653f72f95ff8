"""Train models on a stored ledger and save the results."""

from pyspark.sql import DataFrame, SparkSession

from outlay.models.clusters import Clustering, cluster_entities_by_spending
from outlay.models.forecast import backtest, compute_forecast_errors
from outlay.operators.execution import select_execution_lines
from outlay.runtime import run_concurrently
from outlay.scope import DEFAULT_SCOPE, Scope
from outlay.sources.ledgers import read_ledger
from outlay.sources.tables import write_table, write_tables


def cluster_budgets(
    spark: SparkSession,
    ledger_path: str,
    output_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    num_clusters: int = 5,
) -> Clustering:
    """Cluster entities by spending and write ``members`` and ``centres`` to ``output_dir``."""
    clustering = cluster_entities_by_spending(
        select_execution_lines(read_ledger(spark, ledger_path)), scope, num_clusters
    )
    tables = {
        "members": lambda: clustering.members,
        "centres": lambda: clustering.centres,
    }
    return Clustering(**write_tables(spark, output_dir, tables))


def train_rate_model(
    spark: SparkSession, ledger_path: str, output_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Train the rate model and return its predictions for the reference year.

    Writes ``model``, ``predictions`` and ``errors`` to ``output_dir``.
    """
    model, predictions = backtest(
        select_execution_lines(read_ledger(spark, ledger_path)), scope
    )
    write_tasks = [
        lambda: write_table(predictions, f"{output_dir}/predictions"),
        lambda: model.save(f"{output_dir}/model"),
    ]
    saved_predictions = run_concurrently(spark, write_tasks)[0]
    write_table(compute_forecast_errors(saved_predictions), f"{output_dir}/errors")
    return saved_predictions
