"""Test exact deduplication against SQL and pure-Python reference implementations."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from outlay.llm import exact_dedup, queries
from outlay.llm.exact_dedup import (
    case_and_space_folded,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    query_duckdb,
    generate_text,
)
from tests.support import assert_same_rows, values


def reference_exact_dedup(rows, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), digest


def test_query_matches_reference_sql(spark, sample):
    expected = query_duckdb(sample, "documents", queries.EXACT_DEDUP_SQL)
    assert_same_rows(queries.exact_dedup(spark, sample), expected)


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_batches_and_partitions(
    spark, in_tiny_batches, keep, pick
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + n, generate_text(n % 7 if n % 3 else 0)) for n in range(150)),
    ]
    result_df = exact_duplicates(make_documents_df(spark, rows), keep=keep).drop(
        "text_hash"
    )
    assert_same_rows(result_df, reference_exact_dedup(rows, pick))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: lit("00"))
    rows = [(n, generate_text(0) + "ab"[n % 2]) for n in range(4)]
    result_df = exact_duplicates(make_documents_df(spark, rows))
    assert sorted(values(result_df, "doc_id", "keep_id")) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_sort_splits_skewed_group_across_partitions(spark, in_tiny_batches):
    docs_df = spark.range(4_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'x', string(id)) AS text"
    )
    sorted_df = exact_dedup._sort_by_content(docs_df, exact_dedup.unchanged, "smallest")
    assert max(Counter(values(sorted_df.select(spark_partition_id()))).values()) < 1_000


def test_matches_duplicates_on_normalised_text(spark):
    docs_df = make_documents_df(spark, [(1, " A\u00a0\n b"), (2, "a b"), (3, "ab")])
    result_df = exact_duplicates(docs_df, case_and_space_folded)
    assert sorted(values(result_df, "doc_id", "keep_id")) == [(1, 1), (2, 1), (3, 3)]


def test_keeps_one_unmodified_row_per_text(awkward, at_any_size):
    deduped_df = drop_exact_duplicates(awkward)
    assert deduped_df.columns == awkward.columns and set(deduped_df.collect()) <= set(
        awkward.collect()
    )
    expected_ids = [
        (row[0],) for row in reference_exact_dedup(EDGE_CASE_DOCUMENTS, min) if row[3]
    ]
    assert_same_rows([row[:1] for row in deduped_df.collect()], expected_ids)


def test_empty_input_returns_no_rows(no_documents):
    assert exact_duplicates(no_documents).isEmpty()
