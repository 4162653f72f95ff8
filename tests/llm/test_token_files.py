"""Test that token files and their Elias-Fano index round-trip losslessly."""

import io
import math
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from outlay.errors import OccupiedOutput
from outlay.llm import queries
from outlay.llm.elias_fano import EliasFano
from outlay.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    checksum,
    make_documents_df,
    pack_token_ids,
    generate_text,
    read_stored_rows,
    token_ids,
)
from tests.support import assert_same_rows, values


def round_trip_elias_fano(numbers):
    return EliasFano.read(
        io.BytesIO(EliasFano.of(np.array(numbers, np.uint64)).to_bytes())
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)).map(sorted))
def test_elias_fano_round_trips_sorted_integers(numbers):
    assert round_trip_elias_fano(numbers).between(0, len(numbers)).tolist() == numbers


@pytest.mark.parametrize("count", [255, 256, 257, 2_000])
def test_elias_fano_supports_random_access_in_near_optimal_space(count):
    numbers = np.cumsum(
        np.random.default_rng(count).geometric(1 / 1_300, count) - 1
    ).tolist()
    encoded = round_trip_elias_fano(numbers)
    for index in range(count - 1):
        assert encoded.between(index, index + 2).tolist() == numbers[index : index + 2]
    assert 8 * len(encoded.to_bytes()) / count < math.log2(numbers[-1] / count) + 2.7


def test_elias_fano_rejects_unsorted_input_and_out_of_range_indices():
    with pytest.raises(ValueError):
        round_trip_elias_fano([2, 1])
    with pytest.raises(IndexError):
        round_trip_elias_fano([1, 2]).between(1, 3)


def test_query_reads_back_every_document_in_order(spark, sample, word_tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(read_stored_rows(sample, "documents", "doc_id", "text")):
        ids = token_ids(word_tokenizer, text, 1)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, sample), expected)


@pytest.mark.parametrize(("end_id", "kind"), [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_documents_round_trip_across_multiple_shards(
    spark, awkward, in_tiny_batches, word_tokenizer, tmp_path, end_id, kind
):
    output_dir = tmp_path / "tokens [100%]"
    write_token_files(awkward, str(output_dir), word_tokenizer, end_id, shard_tokens=50)
    rows = values(read_token_files(spark, str(output_dir)).orderBy("start"))

    expected = [
        (row[0], pack_token_ids(token_ids(word_tokenizer, row[1], end_id)))
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([(row[0], row[3]) for row in rows], expected)
    doc_ids, starts, lengths, ids = zip(*rows, strict=True)
    assert list(doc_ids) == [None] * 3 + sorted(doc_ids[3:])
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    stored_ids = np.concatenate(
        [np.fromfile(path, kind) for path in sorted(output_dir.glob("*.ids"))]
    )
    assert pack_token_ids(stored_ids.tolist()) == b"".join(ids)


def test_shard_supports_random_access_and_detects_truncation(
    spark, word_tokenizer, tmp_path
):
    docs_df = make_documents_df(
        spark, [(3 * n, generate_text(n, n % 9)) for n in range(600)]
    )
    ((shard_name,),) = values(
        write_token_files(docs_df, str(tmp_path), word_tokenizer, 1), "shard"
    )
    shard = TokenShard(f"file:{tmp_path}/{shard_name}")
    assert (
        len(shard) == 600 and (tmp_path / f"{shard_name}.idx").stat().st_size < 2 * 600
    )
    for n in (0, 255, 256, 599):
        assert shard[n].tolist() == token_ids(
            word_tokenizer, generate_text(n, n % 9), 1
        )

    with pytest.raises(OccupiedOutput):
        write_token_files(docs_df, str(tmp_path), word_tokenizer, 1)
    (tmp_path / f"{shard_name}.ids").write_bytes(b"cut short on purpose")
    with pytest.raises(PythonException):
        read_token_files(spark, str(tmp_path)).count()


def test_empty_input_writes_no_shards(spark, no_documents, word_tokenizer, tmp_path):
    assert write_token_files(no_documents, str(tmp_path), word_tokenizer, 1).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
