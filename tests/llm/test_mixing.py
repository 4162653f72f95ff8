"""Test that the mixture exponent meets its targets and sampling matches the source weights."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from outlay.llm import queries
from outlay.llm.mixing import MixtureConfig, sample_mixture, mix_sources, plan_mixture
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, read_stored_rows, make_df, token_ids
from tests.support import assert_same_rows, collect_records

SOURCES = {"hot": 3_000, "middle": 600, None: 300, "small": 150}


@pytest.fixture
def sized(spark):
    rng = random.Random(0)
    source_names = Counter(SOURCES).elements()
    rows = [
        (n, 0, source, rng.randrange(1, 200)) for n, source in enumerate(source_names)
    ]
    return make_df(
        spark, rows, "doc_id long, text_hash long, source string, n_tokens long"
    )


def assert_quotas_are_met(plan, mixture):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    token_counts = {
        source: sum(row["n_tokens"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    raw_weights = {
        source: count ** plan[0]["exponent"] for source, count in token_counts.items()
    }
    for source, rows in rows_by_source.items():
        weight = raw_weights[source] / sum(raw_weights.values())
        sampled_tokens = sum(row["draws"] * row["n_tokens"] for row in rows)
        tolerance = max(row["n_tokens"] for row in rows) / 2 + 1
        draw_counts = [row["draws"] for row in rows]
        assert rows[0]["weight"] == pytest.approx(weight)
        assert (
            abs(sampled_tokens - weight * mixture.budget * sum(token_counts.values()))
            <= tolerance
        )
        assert max(draw_counts) - min(draw_counts) <= 1 and max(
            draw_counts
        ) <= math.ceil(mixture.max_epochs)


@pytest.mark.parametrize(
    ("mixture", "exponent"),
    [
        # At exponent 0.5, a 9:1 token ratio gives 3:1 weights and 2.5 epochs of the small source.
        (MixtureConfig(target_entropy=2 - 0.75 * math.log2(3)), 0.5),
        (MixtureConfig(target_entropy=1, max_epochs=2.5), 0.5),
        (MixtureConfig(target_entropy=1, max_epochs=5), 0),
        (MixtureConfig(target_entropy=1, max_epochs=1), 1),
        (MixtureConfig(target_entropy=0.3), 1),
    ],
)
def test_exponent_bisection_converges_to_binding_constraint(mixture, exponent):
    actual = mixture.exponent(np.array([900.0, 100.0]), np.ones(2))
    assert actual == pytest.approx(exponent, abs=1e-5)


@pytest.mark.parametrize(
    "settings", [{"target_entropy": 1.1}, {"budget": 0}, {"budget": 5}]
)
def test_rejects_invalid_mixture_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)


@pytest.mark.parametrize(
    "mixture", [MixtureConfig(0.9), MixtureConfig(max_epochs=1, budget=0.4)]
)
def test_full_mixture_and_prefix_match_source_weights(sized, mixture):
    plan = collect_records(sample_mixture(sized, mixture))
    assert len(plan) == sum(SOURCES.values()) and 0 < plan[0]["exponent"] < 1
    assert_quotas_are_met(plan, mixture)
    prefix_tokens = Counter()
    for row in plan:
        prefix_tokens[row["source"], row["quota"]] += row["n_tokens"] * sum(
            position <= 0.3 for position in row["positions"]
        )
    assert all(
        abs(tokens - 0.3 * quota) <= 100 for (_, quota), tokens in prefix_tokens.items()
    )


def test_sampling_depends_on_seed_not_partitioning(sized, as_if_huge):
    def sample_positions(df, seed):
        plan = collect_records(sample_mixture(df, MixtureConfig(seed=seed)))
        return {row["doc_id"]: row["positions"] for row in plan}

    assert (
        sample_positions(sized.repartition(5), 0)
        == sample_positions(sized, 0)
        != sample_positions(sized, 1)
    )


def test_query_token_counts_match_tokenizer(spark, sample, byte_tokenizer):
    plan = collect_records(queries.source_mixture(spark, sample))
    documents = read_stored_rows(sample, "documents", "doc_id", "text")
    token_counts = [
        (doc_id, len(token_ids(byte_tokenizer, text, 0))) for doc_id, text in documents
    ]
    assert_same_rows([(row["doc_id"], row["n_tokens"]) for row in plan], token_counts)
    assert_quotas_are_met(plan, MixtureConfig())


def test_upsamples_edge_case_documents_according_to_plan(awkward, byte_tokenizer):
    plan = collect_records(plan_mixture(awkward, byte_tokenizer))
    assert (
        len(plan) == len(EDGE_CASE_DOCUMENTS) and max(row["draws"] for row in plan) > 1
    )
    assert_quotas_are_met(plan, MixtureConfig())
    mixed_rows = mix_sources(awkward, byte_tokenizer).collect()
    expected_ids = [(row["doc_id"],) for row in plan for _ in range(row["draws"])]
    assert_same_rows([row[:1] for row in mixed_rows], expected_ids)
    assert set(mixed_rows) <= set(awkward.collect())


def test_empty_input_returns_no_rows(no_documents, byte_tokenizer):
    assert plan_mixture(no_documents, byte_tokenizer).isEmpty()
