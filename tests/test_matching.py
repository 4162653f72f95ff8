"""Tests comparing label suggestions and entity lineage with brute-force results."""

import random
from collections import Counter

import numpy as np
import pytest

from outlay.operators.lineage import build_entity_lineage
from outlay.operators.suggestions import suggest_accounts
from outlay.queries import quality
from outlay.schema import PAID_STAGE
from tests.support import (
    HEALTH,
    assert_same_rows,
    make_dataframe,
    make_ledger_row,
    collect_records,
    run_sql,
)


def edit_distance(source: str, target: str) -> int:
    codes = np.array([ord(char) for char in target])
    offsets = np.arange(len(target) + 1)
    row = offsets
    for index, char in enumerate(source, start=1):
        row = np.r_[index, np.minimum(row[1:] + 1, row[:-1] + (codes != ord(char)))]
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def find_nearest_labels(rejected: Counter, known: Counter):
    for label, row_count in rejected.items():
        candidates = [other for other in known if abs(len(other) - len(label)) <= 10]
        ranked = sorted(
            (edit_distance(label, other), -known[other], other) for other in candidates
        )
        distance, _, best_match = (
            ranked[0] if ranked and ranked[0][0] <= 10 else (None, None, None)
        )
        yield label, row_count, best_match, distance


def test_suggestions_match_brute_force_on_full_tables(spark, tables):
    rejected, known = Counter(), Counter()
    for row in collect_records(
        run_sql(tables, "classify_accounts").select(["account", "account_level"])
    ):
        if row["account"] is not None:
            (rejected if row["account_level"] == "unclassified" else known)[
                row["account"]
            ] += 1
    assert_same_rows(
        quality.suggest_accounts(spark, str(tables)),
        find_nearest_labels(rejected, known),
    )


def test_suggestions_match_brute_force_across_edit_distances_and_label_lengths(spark):
    # Generate synthetic labels, then corrupt them with random edits.
    rng = random.Random(8)
    alphabet = "abcdeçã\U0001f3ad"
    known = Counter()
    for _ in range(60):
        name = "".join(rng.choices(alphabet, k=rng.choice([1, 3, 8, 20, 45, 120])))
        known[f"{rng.randrange(10, 13)} - {name}"] = rng.randint(1, 2)
    rejected = Counter({"": 1})
    for label in rng.choices(list(known), k=250):
        corrupted = list(label.replace("-", rng.choice(["", "_"])))
        for _ in range(rng.randrange(16)):
            index = rng.randrange(len(corrupted) + 1)
            corrupted[index : index + rng.randint(0, 1)] = rng.choices(
                "xyé", k=rng.randint(0, 1)
            )
        rejected["".join(corrupted)] += 1
    ledger = make_dataframe(
        spark,
        [
            make_ledger_row("A", label, PAID_STAGE, 1)
            for label in (known + rejected).elements()
        ],
    )

    expected = list(find_nearest_labels(rejected, known))
    assert {row[3] for row in expected} == {None, *range(1, 11)}
    assert_same_rows(suggest_accounts(ledger), expected)


@pytest.mark.parametrize("shuffled", [False, True])
def test_lineage_resolves_long_chains_cycles_and_hubs(spark, at_any_size, shuffled):
    ids = [f"{number:04}" for number in range(400)]
    if shuffled:
        random.Random(4).shuffle(ids)
    chain = ids[:150]
    cycle = ids[150:190]
    hub = ids[190:396]
    isolated = ids[396:]

    def make_row(entity, name, **overrides):
        return make_ledger_row(
            entity, HEALTH, PAID_STAGE, 1, institution=name, **overrides
        )

    rows = [make_row(entity, "hub") for entity in hub] + [
        make_row(chain[70], None, fiscal_year=2001)
    ]
    for offset in (0, 1):
        rows += [
            make_row(entity, f"chain {i + offset}") for i, entity in enumerate(chain)
        ]
        rows += [
            make_row(entity, f"ring {(i + offset) % 40}")
            for i, entity in enumerate(cycle)
        ]
    states = ["BB", "CC", None, None]
    rows += [
        make_row(entity, "hub", state=state)
        for entity, state in zip(isolated, states, strict=True)
    ]

    expected = [
        (
            entity,
            min(component),
            len(component),
            2001 if component is chain else 2024,
            2024,
        )
        for component in (chain, cycle, hub, *zip(isolated))
        for entity in component
    ]
    assert_same_rows(build_entity_lineage(make_dataframe(spark, rows)), expected)
