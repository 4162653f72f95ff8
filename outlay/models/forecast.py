"""Execution rate forecasts per entity and function, based on prior years.

The *shortfall*, the share left unpaid, is persistent: an entity with twice the typical shortfall
tends to repeat it, including in its other functions. The model therefore predicts the log
shortfall relative to the function's median, as a linear combination of historical features: the
entity's median, its median for this function, and the difference between its mean and median for
this function. Training predicts each year from the preceding years, exactly as inference does,
and minimises the absolute error of the rate. The shortfall floor is tuned by holding out the last
training year for validation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    sqrt,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import DoubleType

from outlay.functions.arrays import array_median
from outlay.functions.measures import money_sum, positive_ratio, ratio
from outlay.operators.execution import in_reference_year, in_years
from outlay.operators.ordering import Cohorts
from outlay.runtime import literal_table, materialise, run_concurrently
from outlay.schema import TEXT, columns
from outlay.scope import DEFAULT_SCOPE, Scope
from outlay.sources.tables import read_table, write_table

_ENTITY_FUNCTION_KEYS = ["entity_id", "function_code"]
_BASELINES_SCHEMA = columns(function_code=TEXT, baseline_rate=DoubleType())
_WEIGHTS_SCHEMA = columns(term=TEXT, weight=DoubleType())

# Candidate offsets added to the shortfall so that its log is defined for a fully paid function.
# Feature effects are multiplicative with a small offset and roughly additive with a large one.
_SHORTFALL_FLOORS = (0.01, 0.05, 0.5)

_FITTING_STEPS = 6
_MIN_ERROR = 1e-3

# Default weights when there is no training data: past behaviour is assumed to persist.
_PRIOR_WEIGHTS = {
    "constant": 0.0,
    "entity_habit": 1.0,
    "function_habit": 1.0,
    "stray_years": 0.0,
}


@dataclass(frozen=True)
class RateModel:
    """Median rates per function (at most 100 rows), feature weights and the shortfall floor."""

    baselines: DataFrame
    weights: dict[str, float]
    floor: float

    def save(self, path: str) -> None:
        """Save the model as two small Parquet tables."""
        params = {**self.weights, "floor": self.floor}
        weights = literal_table(
            self.baselines.sparkSession, params.items(), _WEIGHTS_SCHEMA
        )
        write_table(self.baselines, f"{path}/baselines")
        write_table(weights, f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RateModel":
        """Load a saved model."""
        weights = dict(read_table(spark, f"{path}/weights", _WEIGHTS_SCHEMA).collect())
        floor = weights.pop("floor")
        return cls(
            read_table(spark, f"{path}/baselines", _BASELINES_SCHEMA), weights, floor
        )

    @classmethod
    def fit(cls, rates: DataFrame, years: Sequence[int]) -> "RateModel":
        """Fit the model on the output of :func:`compute_yearly_rates`, using only ``years``."""
        history = Cohorts(rates.filter(in_years(years)), "function_code")
        baselines = materialise(history.medians(baseline_rate="rate"))

        is_held_out = col("fiscal_year") == max(years, default=0)

        def evaluate_floor(floor: float) -> tuple[float, RateModel, DataFrame]:
            log_shortfalls = _compute_log_shortfalls(history.table, baselines, floor)
            examples = materialise(
                _with_history_features(
                    log_shortfalls, log_shortfalls, sorted(years)[1:]
                ).drop("by_function")
            )
            model = cls(baselines, _PRIOR_WEIGHTS, floor)._refined(
                examples.filter(~is_held_out)
            )
            validation_error = (
                examples.filter(is_held_out).agg(avg(F.abs(model._error()))).first()[0]
            )
            return round(validation_error or 0.0, 9), model, examples

        trials = run_concurrently(
            rates.sparkSession,
            [partial(evaluate_floor, floor) for floor in _SHORTFALL_FLOORS],
        )
        _, best_model, examples = min(trials, key=lambda trial: trial[0])
        return best_model._refined(examples)

    def predict(self, pairs: DataFrame, rates: DataFrame, year: int) -> DataFrame:
        """Add ``baseline_rate`` and ``predicted_rate`` to entity-function pairs.

        ``rates`` is the output of :func:`compute_yearly_rates`; only rows before ``year`` are used.
        """
        log_shortfalls = _compute_log_shortfalls(
            rates.filter(col("fiscal_year") < year), self.baselines, self.floor
        )
        targets = _with_baseline(
            pairs.withColumn("fiscal_year", lit(year)), self.baselines
        )
        rate = 1 + self.floor - self._expected_shortfall()
        return _with_history_features(targets, log_shortfalls, [year]).select(
            *pairs.columns,
            "baseline_rate",
            _clip_to_unit_interval(rate).alias("predicted_rate"),
        )

    def _expected_shortfall(self) -> Column:
        log_shortfall = sum(
            (col(term) * self.weights[term] for term in _PRIOR_WEIGHTS), lit(0.0)
        )
        return _shortfall("baseline_rate", self.floor) * exp(log_shortfall)

    def _error(self) -> Column:
        return _shortfall("sound_rate", self.floor) - self._expected_shortfall()

    def _refined(self, examples: DataFrame) -> "RateModel":
        """Minimise absolute error with Gauss-Newton steps, reweighting rows by 1 / abs(error)."""
        model, prior = self, np.array(list(_PRIOR_WEIGHTS.values()))
        for _ in range(_FITTING_STEPS):
            scale = sqrt(greatest(F.abs(model._error()), lit(_MIN_ERROR)))
            scaled = examples.withColumns(
                {
                    "slope": model._expected_shortfall() / scale,
                    "error": model._error() / scale,
                }
            ).withColumns({term: col(term) * col("slope") for term in _PRIOR_WEIGHTS})
            products = [
                f"sum({left} * {right})"
                for left in _PRIOR_WEIGHTS
                for right in (*_PRIOR_WEIGHTS, "error")
            ]
            sums = [total or 0.0 for total in scaled.selectExpr(*products).first()]
            moments = np.reshape(sums, (len(prior), -1))
            weights = np.array([model.weights[term] for term in _PRIOR_WEIGHTS])
            negative_gradient = moments[:, -1] + prior - weights
            weights += np.linalg.solve(
                moments[:, :-1] + np.eye(len(prior)), negative_gradient
            )
            # Round for determinism: the trailing digits of the sums depend on row order.
            rounded_weights = dict(
                zip(_PRIOR_WEIGHTS, weights.round(6).tolist(), strict=True)
            )
            model = RateModel(self.baselines, rounded_weights, self.floor)
        return model


def _clip_to_unit_interval(rate: Column) -> Column:
    return least(greatest(rate, lit(0.0)), lit(1.0))


def _shortfall(rate_col: str, floor: float) -> Column:
    return 1 + floor - _clip_to_unit_interval(col(rate_col))


def _with_baseline(df: DataFrame, baselines: DataFrame) -> DataFrame:
    return df.join(broadcast(baselines), "function_code", "left").fillna(
        {"baseline_rate": 1.0}
    )


def compute_yearly_rates(figures: DataFrame) -> DataFrame:
    """Compute the declared ``rate`` and cleaned ``sound_rate`` per year, entity and function.

    Duplicate lines, missing stages and overpayments are reporting errors that say nothing about
    payment behaviour. The training target ``sound_rate`` therefore deduplicates a stage's amounts
    when they are all identical, and is null outside (0, 1].
    """
    committed, paid = (
        when(F.min(stage) == F.max(stage), F.max(stage)).otherwise(F.sum(stage))
        for stage in ("committed", "paid")
    )
    return (
        figures.groupBy("fiscal_year", *_ENTITY_FUNCTION_KEYS)
        .agg(
            positive_ratio(money_sum("paid"), money_sum("committed")).alias("rate"),
            when((paid > 0) & (paid <= committed), ratio(paid, committed)).alias(
                "sound_rate"
            ),
        )
        .filter(col("rate").isNotNull())
    )


def _compute_log_shortfalls(
    rates: DataFrame, baselines: DataFrame, floor: float
) -> DataFrame:
    """Compute ``lag``, the log ratio of actual to baseline shortfall, for each valid rate."""
    log_shortfall = log(
        _shortfall("sound_rate", floor) / _shortfall("baseline_rate", floor)
    )
    valid_rates = _with_baseline(rates.filter(col("sound_rate").isNotNull()), baselines)
    return valid_rates.select(
        "fiscal_year",
        *_ENTITY_FUNCTION_KEYS,
        "sound_rate",
        "baseline_rate",
        log_shortfall.alias("lag"),
    )


def _with_history_features(
    targets: DataFrame, log_shortfalls: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Filter targets to ``years`` and add features computed from each target's prior years.

    Features based on few observations are shrunk towards zero. Collected lists hold one value per
    year or per function of a single entity. The mean uses decimals to be independent of row order.
    """
    history = (
        log_shortfalls.repartition("entity_id")
        .withColumn("target_year", explode(lit(list(years)).cast("array<bigint>")))
        .filter(col("fiscal_year") < col("target_year"))
    )
    pair_stats = history.groupBy(
        col("target_year").alias("fiscal_year"), *_ENTITY_FUNCTION_KEYS
    ).agg(
        array_median(collect_list("lag")).alias("pair_lag"),
        avg(col("lag").cast("decimal(11,9)")).cast("double").alias("mean_lag"),
        count("*").alias("years"),
    )
    num_functions = count("*")
    entity_effect = (
        array_median(collect_list("pair_lag")) * num_functions / (num_functions + 1)
    )
    entity_features = pair_stats.groupBy("fiscal_year", "entity_id").agg(
        entity_effect.alias("entity_habit"),
        map_from_entries(
            collect_list(
                struct("function_code", struct("pair_lag", "mean_lag", "years"))
            )
        ).alias("by_function"),
    )
    stats = try_element_at("by_function", col("function_code"))
    function_effect = (
        (stats["pair_lag"] - col("entity_habit"))
        * stats["years"]
        / (stats["years"] + 0.5)
    )
    return (
        targets.filter(in_years(years))
        .join(entity_features, ["fiscal_year", "entity_id"], "left")
        .withColumns(
            {
                "constant": lit(1.0),
                "function_habit": function_effect,
                "stray_years": stats["mean_lag"] - stats["pair_lag"],
            }
        )
        .fillna(0.0, list(_PRIOR_WEIGHTS))
    )


def backtest(
    figures: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> tuple[RateModel, DataFrame]:
    """Train on the complete years before the reference year, then predict the reference year."""
    training_years = [
        year for year in scope.complete_years if year < scope.reference_year
    ]
    rates = materialise(
        compute_yearly_rates(
            figures.filter(in_years([*training_years, scope.reference_year]))
        )
    )
    model = RateModel.fit(rates, training_years)
    actual = rates.filter(in_reference_year(scope)).selectExpr(
        *_ENTITY_FUNCTION_KEYS, "rate AS actual_rate"
    )
    return model, model.predict(actual, rates, scope.reference_year)


def compute_forecast_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of the baseline."""
    return predictions.agg(
        count("*").alias("predictions"),
        avg(F.abs(col("predicted_rate") - col("actual_rate"))).alias("model_error"),
        avg(F.abs(col("baseline_rate") - col("actual_rate"))).alias("baseline_error"),
    )
