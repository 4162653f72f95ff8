"""Test that packing is complete, valid and about as efficient as sequential best-fit decreasing."""

import bisect
import random
import zlib
from collections import defaultdict

import pytest

from outlay.llm import queries
from outlay.llm.packing import pack_best_fit, pack_documents, pack_sequences
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    checksum,
    make_documents_df,
    pack_token_ids,
    read_stored_rows,
    make_df,
    token_ids,
)
from tests.support import assert_same_rows, collect_records

LENGTH_DISTRIBUTIONS = {
    "skewed": lambda rng: min(int(rng.lognormvariate(3.5, 1)) + 1, 256),
    "awkward thirds": lambda rng: rng.randrange(62, 113),
    "mostly one size": lambda rng: rng.choice([1, 1, 1, 129, 256]),
}


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_efficient_packing(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    assert (
        len(end_offsets)
        <= 1.005 * best_fit_decreasing([row["length"] for row in rows], capacity) + 1
    )


def expected_pieces(rows, tokenizer_path, capacity):
    for doc_id, text, *_ in rows:
        ids = token_ids(tokenizer_path, text, 0)
        for piece_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, ids[start:end]


def unpack_sequences(sequences_df):
    for row in collect_records(sequences_df):
        offset, ids = 0, row["ids"]
        for *piece_key, length in zip(
            row["doc_ids"], row["starts"], row["lengths"], strict=True
        ):
            yield row["sequence_id"], offset, *piece_key, ids[
                4 * offset : 4 * (offset + length)
            ]
            offset += length
        assert len(ids) == 4 * offset == 4 * row["length"]


def assert_packing_complete(actual, rows, tokenizer_path, capacity):
    column_names = ("doc_id", "piece", "start", "length", "ids_crc32")
    expected = [
        (*key, len(ids), checksum(ids))
        for *key, ids in expected_pieces(rows, tokenizer_path, capacity)
    ]
    assert_same_rows(
        [tuple(row[name] for name in column_names) for row in actual], expected
    )
    assert_efficient_packing(actual, capacity)


def test_query_packs_every_token(spark, sample, byte_tokenizer):
    rows = read_stored_rows(sample, "documents", "doc_id", "text")
    assert_packing_complete(
        collect_records(queries.packed_pieces(spark, sample)),
        rows,
        byte_tokenizer,
        2048,
    )


def test_assigns_each_piece_to_best_fit_sequence(spark):
    actual = collect_records(
        pack_best_fit(make_df(spark, zip([14, 16, 18, 2, 3, 6]), "length long"), 20)
    )
    assignments = {row["length"]: (row["sequence_id"], row["offset"]) for row in actual}
    assert assignments == {
        18: (0, 0),
        2: (0, 18),
        16: (1, 0),
        3: (1, 16),
        14: (2, 0),
        6: (2, 14),
    }


@pytest.mark.parametrize("shape", LENGTH_DISTRIBUTIONS)
def test_packing_is_efficient_and_independent_of_partitioning(spark, configure, shape):
    rng = random.Random(0)
    rows = [(n, LENGTH_DISTRIBUTIONS[shape](rng)) for n in range(3_000)]
    pieces_df = make_df(spark, rows, "kind long, length long")
    result_df = pack_best_fit(pieces_df, 256)
    assert_same_rows(result_df.select("kind", "length"), rows)
    assert_efficient_packing(collect_records(result_df), 256)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(pack_best_fit(pieces_df.repartition(3), 256), result_df)


def test_assigns_equal_length_pieces_in_rank_order_across_batches_and_partitions(
    spark, in_tiny_batches
):
    pieces_df = make_df(spark, zip([12] * 40 + [8] * 25 + [4] * 20), "length long")
    actual = collect_records(pack_best_fit(pieces_df, 20))
    assert_efficient_packing(actual, 20)
    for length, expected_ids in {8: range(25), 4: [*range(25, 35)] * 2}.items():
        assigned_ids = [row["sequence_id"] for row in actual if row["length"] == length]
        assert sorted(assigned_ids) == sorted(expected_ids)


def test_splits_and_packs_edge_case_documents(awkward, byte_tokenizer):
    actual = collect_records(pack_documents(awkward, byte_tokenizer, capacity=500))
    assert_packing_complete(actual, EDGE_CASE_DOCUMENTS, byte_tokenizer, 500)


def test_sequences_contain_token_ids_of_their_pieces(spark, byte_tokenizer):
    rows = [(num_words, " a" * num_words) for num_words in (0, 2, 6, 7, 8, 15, 16)]
    actual = []
    for row in collect_records(
        pack_sequences(make_documents_df(spark, rows), byte_tokenizer, capacity=8)
    ):
        ids = row["ids"]
        assert len(ids) == 4 * sum(row["lengths"]) <= 4 * 8
        for doc_id, length in zip(row["doc_ids"], row["lengths"], strict=True):
            actual.append((doc_id, ids[: 4 * length]))
            ids = ids[4 * length :]
    expected = [
        (doc_id, pack_token_ids(ids))
        for doc_id, _, _, ids in expected_pieces(rows, byte_tokenizer, 8)
    ]
    assert_same_rows(actual, expected)


def test_sequences_match_piece_layout(awkward, byte_tokenizer, at_any_size):
    sequences_df = pack_sequences(awkward.repartition(3), byte_tokenizer, capacity=500)
    actual = [
        (*position, zlib.crc32(ids))
        for *position, ids in unpack_sequences(sequences_df)
    ]
    layout_df = pack_documents(awkward, byte_tokenizer, capacity=500)
    assert_same_rows(
        actual,
        layout_df.select("sequence_id", "offset", "doc_id", "start", "ids_crc32"),
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_null_or_out_of_range_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_best_fit(make_df(spark, [(length,)], "length long"), 10)


def test_empty_input_returns_no_pieces(no_documents, byte_tokenizer):
    assert pack_documents(no_documents, byte_tokenizer).isEmpty()
