"""Tests comparing partitioned ranks, medians and running totals with brute force on skewed data."""

import random
import statistics
from bisect import bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, spark_partition_id
from pyspark.sql.types import DoubleType

from outlay.operators.leave_out import add_leave_one_out_medians
from outlay.operators.ordering import Cohorts, add_global_position
from outlay.runtime import ROWS_PER_TASK_SETTING
from outlay.schema import INTEGER, MONEY, TEXT, columns
from tests.support import assert_same_rows, make_dataframe, values

SCORE_SCHEMA = columns(id=INTEGER, cohort=TEXT, score=DoubleType())


@pytest.fixture(scope="module")
def scores() -> list[dict]:
    """Return skewed rows: most are in one cohort, and a third of all rows share one score."""
    rng = random.Random(11)
    rows = [("empty", None), ("single", 4.0), ("pair", 1.0), ("pair", 2.0)]
    for _ in range(3_000):
        score = rng.choice(
            [
                1.0,
                1.0,
                1.0,
                None,
                0.0,
                -0.0,
                rng.gauss(0, 9),
                rng.random(),
                1 + rng.random() / 1e12,
            ]
        )
        rows.append((rng.choice(["hot"] * 12 + ["a", "b"]), score))
    return [
        {"id": index, "cohort": cohort, "score": score}
        for index, (cohort, score) in enumerate(rows)
    ]


def sort_scores_by_cohort(scores) -> dict[str, list[float]]:
    scores_by_cohort = defaultdict(list)
    for row in scores:
        scores_by_cohort[row["cohort"]] += (
            [] if row["score"] is None else [row["score"]]
        )
    return {
        cohort: sorted(cohort_scores)
        for cohort, cohort_scores in scores_by_cohort.items()
    }


def test_rank_is_one_plus_count_of_higher_scores(spark, scores, at_any_size):
    scores_by_cohort = sort_scores_by_cohort(scores)

    def compute_rank(cohort, score):
        cohort_scores = scores_by_cohort[cohort]
        return (
            None
            if score is None
            else 1 + len(cohort_scores) - bisect_right(cohort_scores, score)
        )

    cohorts = Cohorts(make_dataframe(spark, scores, SCORE_SCHEMA), "cohort")
    ranked = cohorts.ranked(rank="score").orderBy("id")
    assert values(ranked, "rank") == [
        (compute_rank(row["cohort"], row["score"]),) for row in scores
    ]


def test_medians_are_exact(spark, scores, at_any_size):
    expected = [
        (
            cohort,
            len(cohort_scores),
            statistics.median(cohort_scores) if cohort_scores else None,
        )
        for cohort, cohort_scores in sorted(sort_scores_by_cohort(scores).items())
    ]
    cohorts = Cohorts(make_dataframe(spark, scores, SCORE_SCHEMA), "cohort")
    actual = cohorts.medians(count("score").alias("count"), median="score")
    assert values(actual.orderBy("cohort")) == expected


def test_middle_returns_values_around_median_with_positions(spark, scores, at_any_size):
    expected = [
        (cohort, position, score, len(cohort_scores))
        for cohort, cohort_scores in sort_scores_by_cohort(scores).items()
        for position, score in enumerate(cohort_scores, start=1)
        if (len(cohort_scores) + 1) // 2 - 300
        <= position
        <= len(cohort_scores) // 2 + 1 + 300
    ]
    assert_same_rows(
        Cohorts(make_dataframe(spark, scores, SCORE_SCHEMA), "cohort").middle(
            "score", 300
        ),
        expected,
    )


def test_results_do_not_depend_on_sampled_range_boundaries(
    spark, scores, configure, monkeypatch
):
    def collect_results():
        cohorts = Cohorts(make_dataframe(spark, scores, SCORE_SCHEMA), "cohort")
        return values(
            cohorts.attach(
                cohorts.ranked(rank="score"), cohorts.medians(median="score")
            )
        )

    expected = collect_results()
    rng = random.Random(1)
    configure({ROWS_PER_TASK_SETTING: 10})
    monkeypatch.setattr(
        type(spark.range(0)),
        "approxQuantile",
        lambda *_: [rng.gauss(0, 2) for _ in range(9)],
    )
    assert_same_rows(collect_results(), expected)


def test_decimals_beyond_double_precision_are_ranked_exactly(spark, as_if_huge):
    rows = [
        {"id": cents, "amount": Decimal(10**18 - cents) / 100}
        for cents in range(1, 900)
    ]
    df = make_dataframe(spark, rows, columns(id=INTEGER, amount=MONEY))
    assert Cohorts(df).ranked(rank="amount").filter("rank = id").count() == len(rows)


@pytest.mark.parametrize("rows_per_task", [100, 10_000])
def test_leave_one_out_medians_are_exact_with_skewed_member(
    spark, scores, configure, rows_per_task
):
    configure({ROWS_PER_TASK_SETTING: rows_per_task})
    rng, rows = random.Random(3), []
    for row in scores[:900]:
        member_id = rng.choice([-1, rng.randrange(20), row["id"]])
        score = row["score"] and float(rng.randrange(300) + 100 * (member_id == -1))
        rows.append({**row, "id": member_id, "score": score})

    def compute_peer_median(target):
        peer_scores = sort_scores_by_cohort(
            row for row in rows if row["id"] != target["id"]
        ).get(target["cohort"])
        return statistics.median(peer_scores) if peer_scores else None

    cohorts = Cohorts(make_dataframe(spark, rows, SCORE_SCHEMA), "cohort")
    actual = add_leave_one_out_medians(cohorts, "id", {"median": "score"})
    assert Counter(values(actual)) == Counter(
        (*row.values(), compute_peer_median(row)) for row in rows
    )


def test_skewed_cohorts_and_ties_are_split_across_partitions(
    spark, scores, as_if_huge, configure
):
    configure({"spark.sql.shuffle.partitions": 32})
    ranked = Cohorts(make_dataframe(spark, scores, SCORE_SCHEMA), "cohort").ranked(
        rank="score"
    )
    partition_sizes = ranked.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("rank")
    )
    assert max(values(partition_sizes, "rows"))[0] < len(scores) / 8


def test_positions_and_running_totals_span_partitions(spark, at_any_size):
    rng = random.Random(2)
    rows = [
        {"id": index, "amount": Decimal(rng.choice([5, 5, -1, index])) / 4}
        for index in range(500)
    ]
    df = make_dataframe(spark, rows, columns(id=INTEGER, amount=MONEY)).repartition(5)
    rows.sort(key=lambda row: (-row["amount"], row["id"]))
    totals = list(accumulate(row["amount"] for row in rows))

    actual = add_global_position(
        df, [desc("amount"), asc("id")], amount="amount"
    ).orderBy("position")

    assert values(
        actual, "id", "position", "positions", "running_total", "grand_total"
    ) == [
        (row["id"], index + 1, 500, totals[index], totals[-1])
        for index, row in enumerate(rows)
    ]
