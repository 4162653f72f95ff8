"""Test that each stage of the corpus pipeline processes the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from outlay.llm.queries import read_input_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    pack_token_ids,
    generate_text,
    replace_words,
    token_ids,
)
from tests.llm.test_packing import expected_pieces, unpack_sequences
from tests.llm.test_toxicity import EXAMPLES, make_labels_df
from tests.support import assert_same_rows, values


@pytest.fixture(scope="module")
def labelled_folder(spark, tmp_path_factory):
    labels_dir = tmp_path_factory.mktemp("labelled")
    make_labels_df(spark).write.parquet(str(labels_dir / "labels.parquet"))
    return str(labels_dir)


def test_stages_filter_and_pack_edge_case_documents(
    spark, labelled_folder, byte_tokenizer
):
    original = generate_text(50, 4_000)
    injected_rows = [
        (30, original),
        (31, original),
        (32, replace_words(original, 9)),
        (33, "zorg blat"),
    ]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, *EXAMPLES, *injected_rows]
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    dropped_ids = []
    for _, stage in filter_stages:
        input_counts, result_df = Counter(docs_df.collect()), stage(
            spark, docs_df, labelled_folder
        )
        output_rows = result_df.collect()
        assert (
            result_df.dtypes == docs_df.dtypes and Counter(output_rows) <= input_counts
        )
        dropped_ids.append(
            Counter(row[0] for row in (input_counts - Counter(output_rows)).elements())
        )
        docs_df = make_documents_df(spark, output_rows)

    assert dropped_ids[0] == Counter([33, *range(100, 300, 5)])
    assert dropped_ids[1] == Counter([1, None, 4, 4, None, -(2**63), 30])
    assert dropped_ids[2] == Counter([3, 7, 32])
    total_tokens = sum(len(token_ids(byte_tokenizer, row[1], 0)) for row in output_rows)
    assert (
        sum(n for (n,) in values(pack_stage(spark, docs_df, labelled_folder), "length"))
        == total_tokens
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, no_documents, labelled_folder, stage):
    assert stage(spark, no_documents, labelled_folder).isEmpty()


def test_run_writes_stage_outputs_and_packs_remaining_documents(
    spark, sample, monkeypatch, tmp_path
):
    monkeypatch.setattr(corpus_pipeline, "new_run_folder", lambda *_: str(tmp_path))
    sequences_df = corpus_pipeline.run(spark, sample)

    docs_df = read_input_table(spark, sample, "documents")
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = spark.read.parquet(str(tmp_path / stage_name))
        assert output_df.schema == docs_df.schema and set(output_df.collect()) <= set(
            docs_df.collect()
        )
        docs_df = output_df
    assert set(values(sequences_df.selectExpr("explode(doc_ids)"))) == set(
        values(docs_df, "doc_id")
    )


def test_final_stage_outputs_every_token_id(
    spark, awkward, labelled_folder, byte_tokenizer
):
    _, pack_stage = corpus_pipeline.STAGES[-1]
    actual = [
        piece[2:]
        for piece in unpack_sequences(pack_stage(spark, awkward, labelled_folder))
    ]
    pieces = expected_pieces(EDGE_CASE_DOCUMENTS, byte_tokenizer, 2048)
    assert_same_rows(
        actual,
        [(doc_id, start, pack_token_ids(ids)) for doc_id, _, start, ids in pieces],
    )
