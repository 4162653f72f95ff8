"""Tests comparing models and sketches with brute force, exact solutions and held-out data."""

import math
import random
import statistics
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, xxhash64
from pyspark.sql.types import ArrayType, DoubleType

from outlay.models.anomalies import NO_COUNTABLE_LINES, score_declaration_anomalies
from outlay.models.clusters import cluster_mixes
from outlay.models.forecast import RateModel, backtest, compute_yearly_rates
from outlay.models.neighbours import find_nearest_mixes
from outlay.models.partial_year import estimate_partial_year
from outlay.operators.execution import select_execution_lines
from outlay.operators.sketches import QUANTILES, approx_coverage
from outlay.plans.coverage import CoverageSketchStore
from outlay.plans.modelling import cluster_budgets, train_rate_model
from outlay.queries import diagnosis, execution, models
from outlay.schema import RAW_LEDGER_SCHEMA, TEXT, columns
from outlay.scope import Scope
from outlay.sources.tables import Tables
from tests.support import (
    EDUCATION,
    HEALTH,
    assert_same_rows,
    cell,
    make_dataframe,
    collect_records,
    run_sql,
    values,
    write_parquet,
)

MIX_SCHEMA = columns(entity_id=TEXT, mix=ArrayType(DoubleType()))


def query_function_totals(folder, *years) -> list[dict]:
    return [
        row
        for row in collect_records(run_sql(folder, "entity_function_totals"))
        if row["fiscal_year"] in years
    ]


def compute_spending_mixes(folder) -> dict[str, np.ndarray]:
    paid = defaultdict(lambda: np.zeros(100))
    for row in query_function_totals(folder, 2024):
        if row["paid"] > 0:
            paid[row["entity_id"]][int(row["function_code"])] = row["paid"]
    return {entity: amounts / amounts.sum() for entity, amounts in paid.items()}


def make_mixes_df(spark, mixes):
    return make_dataframe(
        spark,
        [{"entity_id": entity, "mix": mix.tolist()} for entity, mix in mixes.items()],
        MIX_SCHEMA,
    )


def find_exact_neighbours(mixes, k=5):
    ids = list(mixes)
    points = np.array(list(mixes.values()))
    for entity, mix in mixes.items():
        ranked = sorted(
            zip(np.linalg.norm(points - mix, axis=1).tolist(), ids, strict=True)
        )
        nearest = [
            (other, distance) for distance, other in ranked[: k + 1] if other != entity
        ]
        for rank, neighbour in enumerate(nearest[:k], start=1):
            yield entity, rank, *neighbour


@pytest.fixture(scope="module")
def crowded_mixes():
    """Return skewed mixes: a third of the entities share one, and a few occur three times."""
    rng = np.random.default_rng(6)
    points = list(rng.dirichlet([4, 3, 2, 1, 0.3, 0.1], 900))
    points += [points[0]] * 450 + points[1:20] * 2
    return {
        f"{number:05}": points[index]
        for number, index in enumerate(rng.permutation(len(points)))
    }


def test_neighbours_match_brute_force_on_full_tables(spark, tables):
    assert_same_rows(
        models.similar_entities(spark, str(tables)),
        find_exact_neighbours(compute_spending_mixes(tables)),
    )


@pytest.mark.parametrize("group_rows", [3, 40, 10_000])
def test_neighbours_are_exact_across_many_split_cells(spark, crowded_mixes, group_rows):
    mixes = dict(list(crowded_mixes.items())[: group_rows * 50])
    actual = find_nearest_mixes(
        make_mixes_df(spark, mixes), 5, smallest_cell=1, group_rows=group_rows
    )
    assert_same_rows(actual, find_exact_neighbours(mixes))


def test_reduced_search_radius_meets_approximation_bound(spark, crowded_mixes):
    exact_distances = {
        (entity, rank): distance
        for entity, rank, _, distance in find_exact_neighbours(crowded_mixes)
    }
    actual = values(
        find_nearest_mixes(make_mixes_df(spark, crowded_mixes), 5, 0.5, smallest_cell=1)
    )
    assert len(actual) == len(exact_distances)
    assert all(
        distance <= 2 * exact_distances[entity, rank] + 1e-12
        for entity, rank, _, distance in actual
        if rank == 5
    )
    hits = [
        distance <= exact_distances[entity, 5] + 1e-12
        for entity, _, _, distance in actual
    ]
    assert np.mean(hits) > 0.95


@pytest.mark.parametrize("spread", ["sample", "even"])
def test_approximate_search_meets_recall_threshold(spark, sample_tables, spread):
    uniform_mixes = np.random.default_rng(2).dirichlet(np.ones(27), 1_500)
    mixes = {f"{number:04}": mix for number, mix in enumerate(uniform_mixes)}
    mixes = (
        mixes if spread == "even" else compute_spending_mixes(sample_tables / "sf0.1")
    )
    kth_distance = {
        entity: dist
        for entity, rank, _, dist in find_exact_neighbours(mixes)
        if rank == 5
    }
    actual = values(find_nearest_mixes(make_mixes_df(spark, mixes), 5, recall=0.97))
    assert len({row[::2] for row in actual}) == len(actual) == 5 * len(mixes)
    assert (
        np.mean([dist <= kth_distance[entity] + 1e-12 for entity, _, _, dist in actual])
        > 0.95
    )


@pytest.mark.parametrize("size", [1, 3])
def test_returns_all_neighbours_when_fewer_than_k_exist(spark, crowded_mixes, size):
    mixes = dict(list(crowded_mixes.items())[:size])
    assert_same_rows(
        find_nearest_mixes(make_mixes_df(spark, mixes), 5), find_exact_neighbours(mixes)
    )


def compute_best_kmeans_cost(
    points: np.ndarray, k: int = 5, restarts: int = 200
) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(restarts):
        centres = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(25):
            squared_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centres = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def assert_good_clustering(members_df, mixes):
    assignments = values(members_df)
    assert sorted(entity for entity, _, _ in assignments) == sorted(mixes)
    points = np.array([mixes[entity] for entity, _, _ in assignments])
    labels = np.array([cluster_no - 1 for _, cluster_no, _ in assignments])
    assert set(labels) == set(range(5))
    centres = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centres, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert [dist for _, _, dist in assignments] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    assert (assigned_distances**2).sum() <= 1.1 * compute_best_kmeans_cost(
        points
    ) + 1e-12


def test_clustering_converges_to_near_optimal_cost_on_full_tables(spark, tables):
    assert_good_clustering(
        models.spending_clusters(spark, str(tables)), compute_spending_mixes(tables)
    )


def test_clusters_do_not_depend_on_partitioning(spark, crowded_mixes):
    df = make_mixes_df(spark, crowded_mixes)
    first, second = (
        cluster_mixes(df.repartition(num_partitions), 5) for num_partitions in (1, 7)
    )
    assert_good_clustering(first.members, crowded_mixes)
    assert_same_rows(first.members, second.members)
    assert_same_rows(
        first.centres.drop("centre"), first.members.groupBy("cluster_no").count()
    )


def test_clustering_does_not_sample_or_limit_input(spark, crowded_mixes, plans_run_by):
    plans = plans_run_by(
        lambda: cluster_mixes(make_mixes_df(spark, crowded_mixes), 2).members
    )
    assert not any(
        node in plan for plan in plans for node in ("Limit", "TakeOrdered", "Sample")
    )


def test_centres_are_written_as_shares_by_function(spark, tmp_path):
    rows = (
        cell("A", 1, 30)
        + cell("A", 1, 10, EDUCATION)
        + cell("B", 1, 5)
        + cell("C", 1, 7)
    )
    ledger_path = write_parquet(tmp_path / "ledger.parquet", rows, RAW_LEDGER_SCHEMA)
    cluster_budgets(spark, ledger_path, str(tmp_path))
    assert values(
        spark.read.parquet(str(tmp_path / "centres")).orderBy("cluster_no")
    ) == [
        (1, 2, [("10", 1.0), ("12", 0.0)]),
        (2, 1, [("10", 0.75), ("12", 0.25)]),
    ]


@pytest.mark.parametrize("distinct", [2, 5])
def test_rare_mixes_form_separate_clusters_in_skewed_data(spark, distinct):
    mixes = {
        str(number): np.eye(5)[number if number < distinct else 0]
        for number in range(2_000)
    }
    result = cluster_mixes(make_mixes_df(spark, mixes), 5)
    assert values(result.centres, "entities") == [(2_001 - distinct,)] + [(1,)] * (
        distinct - 1
    )


def test_effects_match_closed_form_ridge_regression(spark, tables):
    rows = [row for row in query_function_totals(tables, 2024) if row["committed"] > 0]
    level_pairs = [
        {("entity", row["entity_id"]), ("function", row["function_code"])}
        for row in rows
    ]
    levels = sorted(set().union(*level_pairs))
    design = np.array(
        [[level in pair for level in levels] for pair in level_pairs], dtype=float
    )
    rates = np.array([row["execution_rate"] for row in rows])
    effects = np.linalg.solve(
        design.T @ design + np.eye(len(levels)), design.T @ (rates - rates.mean())
    )
    expected = [
        (*level, int(count), float(rates.mean() + effect))
        for level, count, effect in zip(
            levels, design.sum(axis=0), effects, strict=True
        )
    ]
    assert_same_rows(models.rate_effects(spark, str(tables)), expected)


def test_forecast_covers_every_rate_and_includes_baseline(spark, tables):
    history = defaultdict(list)
    for row in query_function_totals(tables, 2020, 2021, 2022, 2023):
        history[row["function_code"]] += (
            [row["execution_rate"]] if row["committed"] > 0 else []
        )
    baselines = defaultdict(
        lambda: 1.0,
        {code: statistics.median(rates or [1.0]) for code, rates in history.items()},
    )
    expected = [
        (
            row["entity_id"],
            row["function_code"],
            row["execution_rate"],
            baselines[row["function_code"]],
        )
        for row in query_function_totals(tables, 2024)
        if row["committed"] > 0
    ]
    predictions = models.rate_forecast(spark, str(tables))
    assert_same_rows(predictions.drop("predicted_rate"), expected)
    assert all(math.isfinite(rate) for (rate,) in values(predictions, "predicted_rate"))


def test_forecast_beats_baseline_and_is_reproducible_after_reload(
    spark, sample_tables, tmp_path
):
    tables = Tables(spark, str(sample_tables / "sf0.01"))
    predictions = train_rate_model(spark, tables.path("raw_ledger"), str(tmp_path))
    errors = spark.read.parquet(str(tmp_path / "errors")).first()
    assert errors["predictions"] > 500
    assert errors["model_error"] < 0.8 * errors["baseline_error"]

    model = RateModel.load(spark, str(tmp_path / "model"))
    pairs = predictions.drop("baseline_rate", "predicted_rate")
    rates = compute_yearly_rates(select_execution_lines(tables.raw_ledger))
    assert_same_rows(model.predict(pairs, rates, 2024), predictions)


@pytest.mark.parametrize("part", ["sf0.01", "sf0.1", "odd", "odd 2", "odd 3"])
def test_forecast_beats_baseline_by_ten_percent_or_is_no_worse_than_pair_median(
    spark, sample_tables, request, part
):
    name, _, modulus = part.partition(" ")
    folder = (
        request.getfixturevalue("odd_tables") if name == "odd" else sample_tables / name
    )
    lines_df = select_execution_lines(Tables(spark, str(folder)).raw_ledger)
    lines_df = (
        lines_df.filter(f"pmod(xxhash64(entity_id), {modulus}) > 0")
        if modulus
        else lines_df
    )
    is_valid = "count(*) = 2 AND count(committed) = 1 AND count(paid) = 1 AND sum(committed) > 0"
    rate = expr(f"if({is_valid}, double(sum(paid)) / double(sum(committed)), NULL)")
    history, valid_pairs = defaultdict(list), set()
    rates = lines_df.groupBy("entity_id", "function_code", "fiscal_year").agg(
        rate.alias("rate")
    )
    for entity, code, year, value in values(rates.dropna()):
        history[entity, code] += [value] if 2020 <= year <= 2023 else []
        valid_pairs |= {(entity, code)} if year == 2024 else set()

    rows = values(backtest(lines_df)[1])
    assert len(rows) >= 500
    for eval_rows in (rows, [row for row in rows if row[:2] in valid_pairs]):
        actual, baseline, predicted = np.array([row[2:] for row in eval_rows]).T
        pair_medians = np.array(
            [statistics.median(history[row[:2]] or [row[3]]) for row in eval_rows]
        )
        errors = [
            np.abs(estimate - actual).mean()
            for estimate in (predicted, baseline, pair_medians)
        ]
        assert errors[0] <= max(0.9 * errors[1], errors[2])


def test_forecast_has_no_target_year_leakage(spark, awkward_tables):
    ledger = Tables(spark, str(awkward_tables)).raw_ledger
    perturbed_amount = (xxhash64("entity_id", "account", "stage") % 100).cast(
        "decimal(18,2)"
    )
    perturbed_ledger = ledger.withColumn(
        "amount",
        when(col("fiscal_year") < 2024, col("amount")).otherwise(perturbed_amount),
    )
    before, after = (
        {row[:2]: row[-1] for row in values(backtest(select_execution_lines(df))[1])}
        for df in (ledger, perturbed_ledger)
    )
    common_pairs = before.keys() & after.keys()
    assert 10 < len(common_pairs) < len(before)
    assert all(before[pair] == after[pair] for pair in common_pairs)


def test_partial_year_intervals_cover_held_out_totals(spark):
    rng = random.Random(9)
    rows = []
    true_totals = defaultdict(float)
    for entity in map(str, range(150)):
        base_amount = rng.lognormvariate(10, 1)
        has_filed = rng.random() < 0.4
        for code, year in product(range(10, 50), range(2022, 2026)):
            paid = round(
                base_amount * 1.1 ** (year - 2022) * rng.lognormvariate(0, 0.12), 2
            )
            true_totals[str(code)] += paid if year == 2025 else 0
            outlier_factor = 100 if year == 2024 and rng.random() < 0.01 else 1
            if year < 2025 or has_filed:
                rows += cell(
                    entity,
                    None,
                    round(paid * outlier_factor, 2),
                    f"{code} - X",
                    fiscal_year=year,
                )

    estimates = collect_records(
        estimate_partial_year(select_execution_lines(make_dataframe(spark, rows)))
    )

    errors = [
        abs(row["estimated_paid"] / true_totals[row["function_code"]] - 1)
        for row in estimates
    ]
    covered = [
        row["lower_paid"] <= true_totals[row["function_code"]] <= row["upper_paid"]
        for row in estimates
    ]
    widths = [
        (row["upper_paid"] - row["lower_paid"]) / row["estimated_paid"]
        for row in estimates
    ]
    assert len(estimates) == 40 and np.mean(errors) < 0.025
    assert np.mean(covered) >= 0.8 and np.mean(widths) < 0.1


def test_partial_year_intervals_cover_sample_totals_with_half_of_entities_held_out(
    spark, sample_tables
):
    lines_df = select_execution_lines(
        Tables(spark, str(sample_tables / "sf0.1")).raw_ledger
    )
    year_df = lines_df.filter("fiscal_year = 2024")
    true_totals = dict(
        values(year_df.groupBy("function_code").agg(F.sum("paid").cast("double")))
    )
    observed_df = lines_df.join(year_df, "entity_id", "left_semi").filter(
        "fiscal_year < 2024 OR xxhash64(entity_id) > 0"
    )

    estimates = collect_records(
        estimate_partial_year(observed_df, Scope(partial_year=2024))
    )

    errors = [
        abs(row["estimated_paid"] / true_totals[row["function_code"]] - 1)
        for row in estimates
    ]
    covered = [
        row["lower_paid"] <= true_totals[row["function_code"]] <= row["upper_paid"]
        for row in estimates
    ]
    assert np.median(errors) < 0.05 and np.mean(covered) >= 0.75


def test_recoded_and_inactive_entities_are_not_counted_as_missing(spark):
    rows = (
        cell("filed", 1, 100)
        + cell("filed", 1, 200, fiscal_year=2025)
        + cell("late", 1, 10)
    )
    rows += cell("old code", 1, 7, institution="Vila")
    rows += cell("new code", 1, 7, institution="Vila", fiscal_year=2025)
    rows += cell("gone", 1, 1_000, fiscal_year=2022)
    estimates = estimate_partial_year(
        select_execution_lines(make_dataframe(spark, rows))
    )
    counts = estimates.select(
        "reporting_entities", "missing_entities", "estimated_paid"
    )
    assert_same_rows(counts, [(2, 1, 227.0)])
    excluded = estimates.select(
        "recoded_entities", "recoded_paid", "silent_entities", "silent_paid"
    )
    assert_same_rows(excluded, [(1, 14.0, 1, 2_000.0)])


def test_baseline_spending_uses_all_prior_years(spark):
    paid_by_year = {2015: 10, 2016: 10, 2017: 10, 2023: 1_000, 2024: 1_000}
    rows = [
        row
        for year, paid in paid_by_year.items()
        for row in cell("A", 1, paid, fiscal_year=year)
    ]
    lines_df = select_execution_lines(
        make_dataframe(spark, rows + cell("B", 1, 5, fiscal_year=2016))
    )
    estimates = estimate_partial_year(lines_df, awaited_years=9)
    assert_same_rows(
        estimates.select("missing_entities", "estimated_paid"), [(2, 15.0)]
    )


def test_partial_year_estimates_use_corrected_ledger(spark, tables):
    paid = defaultdict(int)
    for row in query_function_totals(tables, 2025):
        paid[row["function_code"]] += row["paid"]
    for row in collect_records(run_sql(tables, "upsert_execution")):
        if row["fiscal_year"] == 2025:
            paid[row["function_code"]] += (row["new_paid"] or 0) - (
                row["old_paid"] or 0
            )
    estimates = collect_records(models.estimate_partial_year(spark, str(tables)))
    assert sum(row["reported_paid"] for row in estimates) == sum(paid.values())
    for row in estimates:
        assert row["reported_paid"] == paid[row["function_code"]]
        assert row["lower_paid"] <= row["estimated_paid"] <= row["upper_paid"]
        assert float(row["reported_paid"]) <= row["lower_paid"]


def test_injected_anomalies_rank_highest_for_audit(spark, at_any_size):
    rng, rows = random.Random(12), []
    for entity, year, function in product(
        map(str, range(60)), (2023, 2024, 2025), (HEALTH, EDUCATION)
    ):
        committed = rng.uniform(900, 1_100)
        rate = rng.uniform(0.85, 0.95)
        first_share = rng.uniform(0.7, 0.8)
        if year == 2024:
            committed *= 100 if entity == "1" else 1
            rate = 0.05 if entity == "2" else rate
            first_share = 0.01 if entity == "3" else first_share
        paid = committed * 0.9
        rows += cell(
            entity, round(paid / rate), round(paid), function, fiscal_year=year
        )
        for code, share in (("001", first_share), ("002", 1 - first_share)):
            rows += cell(
                entity,
                None,
                round(paid * share),
                f"{function[:2]}.{code} - X",
                fiscal_year=year,
            )

    scored = values(
        score_declaration_anomalies(make_dataframe(spark, rows)),
        "audit_rank",
        "fiscal_year",
        "entity_id",
        "leading_signal",
        "anomaly_score",
    )

    assert [row[0] for row in scored] == list(range(1, 181))
    top_anomalies = {
        (year, entity, signal.split("_")[0])
        for _, year, entity, signal, _ in scored[:3]
    }
    assert top_anomalies == {
        (2024, "1", "amount"),
        (2024, "2", "rate"),
        (2024, "3", "pattern"),
    }
    assert (
        scored[3][4] < scored[2][4] / 3
    ), "the year after an anomaly must look ordinary"


def test_reversion_to_prior_level_is_not_anomalous_and_blank_declaration_ranks_first(
    spark,
):
    rng = random.Random(3)
    rows = cell("blank", 1, 1, "no label")
    for entity, year in product(map(str, range(20)), range(2020, 2025)):
        paid = round(rng.uniform(900, 1_100)) * (
            50 if entity == "0" and 2020 < year < 2024 else 1
        )
        rows += cell(entity, paid, paid, fiscal_year=year)
    scored = collect_records(score_declaration_anomalies(make_dataframe(spark, rows)))
    (reverted,) = [
        row for row in scored if (row["entity_id"], row["fiscal_year"]) == ("0", 2024)
    ]
    assert reverted["amount_vs_past"] < 10 < scored[1]["amount_vs_past"]
    assert (scored[0]["entity_id"], scored[0]["leading_signal"]) == (
        "blank",
        NO_COUNTABLE_LINES,
    )


def test_every_declaration_gets_a_finite_score(spark, tables):
    scored = values(
        models.declaration_anomaly_scores(spark, str(tables)),
        "fiscal_year",
        "entity_id",
        "anomaly_score",
    )
    declaration_keys = {
        (row["fiscal_year"], row["entity_id"])
        for row in collect_records(run_sql(tables, "classify_accounts"))
        if row["entity_id"] is not None
    }
    assert sorted(row[:2] for row in scored) == sorted(declaration_keys)
    assert all(math.isfinite(row[2]) for row in scored)


@pytest.mark.parametrize("scale", ["sf0.1", None])
def test_approximate_quantiles_are_within_one_percent_rank_error(
    spark, sample_tables, awkward_tables, scale
):
    folder = sample_tables / scale if scale else awkward_tables
    cohorts = defaultdict(list)
    for row, measure in product(
        collect_records(run_sql(folder, "function_execution")),
        ("execution_rate", "paid_per_capita"),
    ):
        if row[measure] is not None:
            cohorts[row["fiscal_year"], row["function_code"], measure].append(
                row[measure]
            )
    actual = collect_records(execution.approx_peer_quantiles(spark, str(folder)))
    assert len(actual) == len(cohorts)
    for row in actual:
        sorted_values = sorted(
            cohorts[row["fiscal_year"], row["function_code"], row["measure"]]
        )
        size = len(sorted_values)
        assert row["value_count"] == size
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * size), 1)
            max_rank = min(math.ceil((quantile + 0.01) * size + 1), size)
            assert (
                sorted_values[min_rank - 1] <= row[name] <= sorted_values[max_rank - 1]
            )


def test_coverage_estimates_are_accurate_for_full_and_incremental_loads(
    spark, tables, tmp_path
):
    groups = defaultdict(list)
    column_names = ["fiscal_year", "function_code", "entity_id"]
    for row in collect_records(
        run_sql(tables, "classify_accounts").select(column_names).drop_null()
    ):
        for key in product((row["fiscal_year"], None), (row["function_code"], None)):
            groups[key].append(row["entity_id"])
    ledger = Tables(spark, str(tables)).raw_ledger
    sketch_store = CoverageSketchStore(spark, str(tmp_path))
    is_first = xxhash64("amount") > 0
    for load_id, predicate in (
        ("first", is_first),
        ("second", ~is_first),
        ("second", ~is_first),
    ):
        sketch_store.add(load_id, ledger.filter(predicate))

    for estimates in (
        diagnosis.approx_coverage(spark, str(tables)),
        approx_coverage(sketch_store.read()),
    ):
        actual = values(estimates)
        assert len(actual) == len(groups)
        for year, code, row_count, approx_entity_count in actual:
            true_count = len(set(groups[year, code]))
            assert row_count == len(groups[year, code])
            assert abs(approx_entity_count - true_count) <= max(2, 0.05 * true_count)
