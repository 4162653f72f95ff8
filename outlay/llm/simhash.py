"""Near-duplicate detection with 64-bit SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
)

from outlay.llm.documents import replicate_by_verdict, select_text_columns
from outlay.llm.hamming_trie import BITS, find_hamming_edges
from outlay.llm.tasks import Columns, replace_column
from outlay.lookup import Lookup
from outlay.operators.lineage import connected_components
from outlay.runtime import materialise

_HASH_SEED = 42


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``fingerprint`` (a signed long) of each full text.

    Text is split on ASCII whitespace, and A-Z is lowercased. Each shingle of ``shingle_words``
    consecutive words is joined by spaces and hashed with XXH64, including duplicates; a shorter
    text forms one shingle. A bit is set if it is set in more than half of the hashes, so ties give
    0. A text that is null or has no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(column: pa.Array) -> Columns:
        encoded_texts = column.cast(pa.large_binary()).to_pylist()
        return {
            "fingerprint": [_fingerprint(text, shingle_words) for text in encoded_texts]
        }

    return replace_column(
        select_text_columns(docs), "text", compute_fingerprints, "fingerprint long"
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster documents by linking fingerprints within a Hamming distance of ``max_distance``.

    Returns one row per input row: ``doc_id``; ``fingerprint``; ``component_id``, the smallest id in
    its connected component; ``kept``, true for one row with that id; and ``text_hash``.
    Fingerprints are deduplicated before the neighbour search.

    Null and empty texts have fingerprint 0 and are linked like any other. At most one copy of a
    duplicate row is kept. A row with a null id is clustered too, but is kept only if all ids in its
    component are null. Empty input returns no rows, and other columns are ignored.
    """
    fingerprints_df = simhash_fingerprints(docs, shingle_words)
    indexed_df = materialise(
        fingerprints_df.withColumn("serial", monotonically_increasing_id())
    )
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "serial"
    )
    distinct_df = materialise(
        indexed_df.groupBy("fingerprint").agg(
            F.min(row_key).alias("first"), count("*").alias("rows")
        )
    )
    roots_df = connected_components(find_hamming_edges(distinct_df, max_distance))

    members_df = distinct_df.join(
        roots_df, col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint", "first", "rows", coalesce("parent", "fingerprint").alias("root")
    )
    groups_df = members_df.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("rows").alias("size")
    )
    duplicates_df = Lookup(groups_df.filter(col("size") > 1)).attach(
        members_df, ["root"]
    )
    joined_df = Lookup(duplicates_df.select("fingerprint", "keeper")).attach(
        indexed_df, ["fingerprint"], "left"
    )
    canonical_key = coalesce("keeper", row_key)
    return joined_df.select(
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key["serial"] == col("serial")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per :func:`simhash_groups` component, with all its columns unchanged."""
    return replicate_by_verdict(
        docs, simhash_groups(docs, shingle_words, max_distance), col("kept")
    )
