"""Count word and stem frequencies in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Longer words also emit prefixes of these lengths, so inflections share terms in any language.
_STEM_LENGTHS = (4, 5, 6, 7)
_STEM_MARK = "*"


class TermCounts(NamedTuple):
    """A sorted sparse matrix: term ``terms[i]`` occurs ``counts[i]`` times in text ``rows[i]``."""

    vocabulary: pa.Array
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _extract_terms(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased alphanumeric words and their stems, with each term's source chunk index."""
    word_lists = pc.split_pattern_regex(pc.utf8_lower(chunks), r"[^\pL\pM\pN]+")
    words = word_lists.flatten()
    parent_indices = word_lists.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    terms = [words.filter(lengths > 0)]
    chunk_indices = [parent_indices[lengths > 0]]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.filter(lengths > stem_length), 0, stem_length
        )
        terms.append(pc.binary_join_element_wise(stems, _STEM_MARK, ""))
        chunk_indices.append(parent_indices[lengths > stem_length])
    return pa.concat_arrays(terms), np.concatenate(chunk_indices)


def lists_by_row(rows: np.ndarray, values: np.ndarray, size: int) -> pa.ListArray:
    """Group ``values`` into ``size`` lists, one per row. Values must be sorted by row index."""
    offsets = np.r_[0, np.cumsum(np.bincount(rows, minlength=size))]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count term frequencies in each full text, restricted to ``vocabulary`` if given.

    Each distinct whitespace-delimited chunk is analysed only once per batch.
    """
    chunk_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    chunks = chunk_lists.flatten().dictionary_encode()
    terms, chunk_indices = _extract_terms(chunks.dictionary)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()

    matched_indices = np.flatnonzero(term_ids >= 0)
    matched_indices = matched_indices[
        np.argsort(chunk_indices[matched_indices], kind="stable")
    ]
    ids_by_chunk = lists_by_row(
        chunk_indices[matched_indices],
        term_ids[matched_indices],
        len(chunks.dictionary),
    ).take(chunks.indices)
    row_indices = (
        chunk_lists.value_parent_indices()
        .take(ids_by_chunk.value_parent_indices())
        .to_numpy()
    )
    packed_keys, counts = np.unique(
        row_indices << 32 | ids_by_chunk.flatten().to_numpy(), return_counts=True
    )
    return TermCounts(
        vocabulary,
        packed_keys >> 32,
        packed_keys.astype(np.int32),
        counts.astype(np.int32),
    )
