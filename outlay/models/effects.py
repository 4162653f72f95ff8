"""Decomposition of execution rates into entity and function effects.

Each rate is modelled as the overall mean plus an entity effect plus a function effect, fitted by
ridge regression. Given the function effects, the entity effects have a closed form and can be
eliminated. That leaves one linear equation per function code, at most a hundred, whose
coefficients Spark aggregates in one pass. The solution is exact.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    when,
)
from pyspark.sql.types import DoubleType

from outlay.operators.execution import in_reference_year, aggregate_execution
from outlay.runtime import literal_table, materialise_with_metrics, union_by_name
from outlay.schema import INTEGER, TEXT, columns
from outlay.scope import DEFAULT_SCOPE, Scope

_FUNCTION_EFFECTS_SCHEMA = columns(
    function_code=TEXT, observations=INTEGER, effect=DoubleType()
)


def estimate_rate_effects(
    figures: DataFrame, scope: Scope = DEFAULT_SCOPE, penalty: float = 1.0
) -> DataFrame:
    """Estimate the adjusted rate (overall mean plus fitted effect) of each entity and function."""
    totals = aggregate_execution(
        figures.filter(in_reference_year(scope)), "entity_id", "function_code"
    )
    rates, metrics = materialise_with_metrics(
        totals.filter(col("committed") > 0).select(
            "entity_id", "function_code", "execution_rate"
        ),
        mean=avg("execution_rate"),
        codes=collect_set("function_code"),
    )
    mean = lit(metrics["mean"]).cast("double")
    centred = rates.withColumn("excess", col("execution_rate") - mean)
    function_effects = _fit_function_effects(centred, sorted(metrics["codes"]), penalty)
    entity_effects = (
        centred.join(broadcast(function_effects), "function_code")
        .groupBy("entity_id")
        .agg(
            count("*").alias("observations"),
            (F.sum(col("excess") - col("effect")) / (count("*") + penalty)).alias(
                "effect"
            ),
        )
    )
    return union_by_name(
        *[
            effects.select(
                lit(kind).alias("subject_kind"),
                col(effects.columns[0]).alias("subject_id"),
                "observations",
                (mean + col("effect")).alias("adjusted_rate"),
            )
            for kind, effects in (
                ("entity", entity_effects),
                ("function", function_effects),
            )
        ]
    )


def _fit_function_effects(
    centred: DataFrame, codes: list[str], penalty: float
) -> DataFrame:
    entity_window = Window.partitionBy("entity_id")
    weighted = centred.withColumns(
        {
            "weight": 1 / (count("*").over(entity_window) + penalty),
            "entity_excess": F.sum("excess").over(entity_window),
            "reported": collect_list(col("function_code").cast("int")).over(
                entity_window
            ),
        }
    )
    weight = col("weight")
    overlaps = [
        F.sum(when(array_contains("reported", int(code)), weight).otherwise(0.0))
        for code in codes
    ]
    equations = sorted(
        weighted.groupBy("function_code")
        .agg(
            count("*").alias("observations"),
            F.sum(col("excess") - weight * col("entity_excess")).alias("target"),
            array(*overlaps).alias("overlaps"),
        )
        .collect()
    )
    observations = [row["observations"] for row in equations]
    overlap_matrix = np.array([row["overlaps"] for row in equations]).reshape(
        len(codes), len(codes)
    )
    coefficient_matrix = np.diag(np.array(observations) + penalty) - overlap_matrix
    effects = np.linalg.solve(
        coefficient_matrix, np.array([row["target"] for row in equations])
    )
    rows = zip(codes, observations, effects.tolist(), strict=True)
    return literal_table(centred.sparkSession, rows, _FUNCTION_EFFECTS_SCHEMA)
