"""MinHash fingerprints and near-duplicate detection using LSH bands and exact Jaccard verification.

A fingerprint holds the minimum hash of a text's shingles under each of many permutations. The
probability that two fingerprints agree at a permutation equals the texts' Jaccard similarity.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from outlay.llm.documents import (
    join_by_id,
    select_and_cast,
    null_to_empty,
    select_text_columns,
)
from outlay.llm.forests import EDGES_SCHEMA, UnionFind
from outlay.llm.tasks import (
    Columns,
    binary_slices,
    map_arrow_batches,
    map_arrow_partitions,
    replace_column,
    find_run_starts,
    rebatch_by_group,
)
from outlay.lookup import Lookup
from outlay.operators.lineage import connected_components
from outlay.runtime import materialise, union_by_name

# The 64-bit golden ratio, an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 512
_SHARED_PER_STEP = 4096
_TILE_KEYS = ["group", "low", "high"]


class MinHash:
    """A family of permutations ``(a * x + b) mod 2^64`` over hashed word shingles.

    A signature keeps the upper 32 bits of each minimum, as in multiply-shift hashing.
    """

    def __init__(
        self, permutations: int = 128, shingle_words: int = 5, seed: int = 0
    ) -> None:
        if min(permutations, shingle_words) < 1:
            raise ValueError(
                "there must be at least one permutation and one word in a shingle"
            )
        self.permutations = permutations
        self.shingle_words = shingle_words
        coefficients = [
            xxhash.xxh3_64_intdigest(str(i), seed) for i in range(2 * permutations)
        ]
        factors, self._addends = np.array(coefficients, np.uint64).reshape(
            2, permutations, 1
        )
        self._factors = factors | 1

    def shingles(self, text: str) -> np.ndarray:
        """Hash each lower-cased word n-gram. A text under n words, even if empty, is one shingle."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for start in range(width):
            hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER + word_hashes[
                start : start + len(hashes)
            ]
        return hashes

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature of hashed shingles, in chunks that fit the CPU cache."""
        min_hashes = np.full(self.permutations, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            permuted = self._factors * shingles[start : start + _SHINGLES_PER_STEP]
            permuted += self._addends
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes >> 32).astype("<u4")

    def signature(self, text: str) -> np.ndarray:
        """Compute the MinHash signature of a text."""
        return self.minima(self.shingles(text))

    def band_width(self, similarity: float, miss_rate: float) -> int:
        """Return the largest band width with a false-negative rate <= ``miss_rate`` at ``similarity``."""
        widths = range(1, self.permutations + 1)
        miss_rates = {
            width: (1 - similarity**width) ** (len(widths) // width) for width in widths
        }
        return max(
            (width for width in widths if miss_rates[width] <= miss_rate), default=1
        )


def fingerprint_texts(
    docs: DataFrame,
    compare_with: Sequence[str] = (),
    passthrough_cols: Sequence[str] = ("doc_id",),
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Return ``passthrough_cols`` and the binary ``fingerprint`` of ``text``, without a shuffle.

    Each text column in ``compare_with`` adds ``<name>_fingerprint`` and ``near_<name>``, the
    fraction of permutations at which it agrees with ``fingerprint``.

    Texts are never truncated, and equal texts have equal fingerprints. Null text is treated as
    empty, and empty texts match only each other. Null ids and duplicate rows pass through, empty
    input returns no rows, and other columns are ignored.
    """
    output_cols = {
        "text": "fingerprint",
        **{name: f"{name}_fingerprint" for name in compare_with},
    }
    passthrough_types = {
        name: docs.schema[name].dataType.simpleString() for name in passthrough_cols
    }
    output_types = {
        **passthrough_types,
        **dict.fromkeys(output_cols.values(), "binary"),
        **{f"near_{name}": "double" for name in compare_with},
    }

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        encoded = pa.concat_arrays(
            [batch[name] for name in output_cols]
        ).dictionary_encode()
        signature_lookup = np.array(
            [minhash.signature(text) for text in encoded.dictionary.to_pylist()]
        )
        signatures = dict(
            zip(
                output_cols,
                np.split(signature_lookup[encoded.indices], len(output_cols)),
                strict=True,
            )
        )
        offsets = np.arange(batch.num_rows + 1) * minhash.permutations
        return {
            **{name: batch[name] for name in passthrough_cols},
            **{
                output_cols[name]: binary_slices(signatures[name].ravel(), offsets)
                for name in output_cols
            },
            **{
                f"near_{name}": (signatures[name] == signatures["text"]).mean(1)
                for name in compare_with
            },
        }

    rows = select_and_cast(
        docs, **passthrough_types, **dict.fromkeys(output_cols, "string")
    )
    sanitised = rows.withColumns(
        {name: make_valid_utf8(null_to_empty(name)) for name in output_cols}
    )
    return map_arrow_batches(
        sanitised, fingerprint_batch, ", ".join(map(" ".join, output_types.items()))
    )


def _with_bands(rows: DataFrame, minhash: MinHash, width: int) -> DataFrame:
    """Replace ``text`` with its ``shingles`` count, a shingle ``digest`` and its LSH ``bands``."""
    band_starts = range(0, minhash.permutations - width + 1, width)

    def hash_text(text: str) -> tuple[int, bytes, list[int]]:
        shingles = minhash.shingles(text)
        signature = minhash.minima(shingles)
        bands = [
            xxhash.xxh3_64_intdigest(signature[start : start + width], start) >> 1
            for start in band_starts
        ]
        return len(shingles), xxhash.xxh3_128_digest(shingles), bands

    def compute_band_columns(texts: pa.Array) -> Columns:
        columns = zip(*map(hash_text, texts.to_pylist()), strict=True)
        return dict(zip(("shingles", "digest", "bands"), columns, strict=True))

    return replace_column(
        rows,
        "text",
        compute_band_columns,
        "shingles long, digest binary, bands array<long>",
    )


def _pairwise_jaccard(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute exact Jaccard similarities of a few sets as a matrix product over shared members."""
    sizes = np.array([len(members) for members in sets])
    members = np.concatenate(sets)
    order = np.argsort(members)
    is_run_start = np.r_[True, np.diff(members[order]) != 0, True]
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order][is_shared]
    col_indices = np.cumsum(is_run_start[:-1][is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, col_indices.max(initial=-1) + 1, _SHARED_PER_STEP):
        chunk = slice(*np.searchsorted(col_indices, [start, start + _SHARED_PER_STEP]))
        incidence = np.zeros(
            (len(sets), col_indices[chunk][-1] - start + 1), np.float32
        )
        incidence[set_indices[chunk], col_indices[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)


def _verify_candidates(
    minhash: MinHash, similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for tiles in rebatch_by_group(batches, _TILE_KEYS):
        node_ids, node_indices = np.unique(
            tiles["node"].to_numpy(), return_inverse=True
        )
        shingle_sets = [
            np.unique(minhash.shingles(text)) for text in tiles["text"].to_pylist()
        ]
        union_find = UnionFind(len(node_ids))
        starts = find_run_starts(tiles, _TILE_KEYS)
        for start, end in zip(starts, [*starts[1:], len(shingle_sets)], strict=True):
            left, right = np.nonzero(
                _pairwise_jaccard(shingle_sets[start:end]) >= similarity
            )
            union_find.link(node_indices[start + left], node_indices[start + right])
        yield union_find.edges(node_ids)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Split each ``group`` into tiles so that every ``probe`` is compared with all its group's nodes.

    Probes and non-probes are hashed into blocks with a total ``load`` of about one. A tile is a pair
    of blocks, at least one of them a probe block, so no task has to hold an entire large group.
    """
    is_probe = col("probe")
    block = col("block")
    probe_blocks = col("probe_blocks")
    block_counts = members.groupBy("group").agg(
        ceil(F.sum(when(is_probe, col("load")))).cast("long").alias("probe_blocks"),
        ceil(F.sum(when(~is_probe, col("load")))).cast("long").alias("other_blocks"),
    )
    large_groups = Lookup(block_counts.filter(probe_blocks + col("other_blocks") > 2))
    with_counts = large_groups.attach(members, ["group"], "left").fillna(
        1, ["probe_blocks", "other_blocks"]
    )
    node_hash = xxhash64("group", "node")
    assigned_block = when(is_probe, pmod(node_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(node_hash, "other_blocks")
    )
    num_partners = when(is_probe, probe_blocks + col("other_blocks")).otherwise(
        probe_blocks
    )
    return (
        with_counts.withColumn("block", assigned_block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .filter(block != col("partner"))
        .withColumns(
            {"low": least(block, "partner"), "high": greatest(block, "partner")}
        )
        .select(*_TILE_KEYS, "node")
    )


def _group_by_leader(candidates: DataFrame) -> DataFrame:
    """Merge buckets that share a leader into one group, with the leader as its probe."""
    is_probe = (col("node") == col("leader")).alias("probe")
    return candidates.select(
        col("leader").alias("group"), "node", "load", is_probe
    ).distinct()


def _find_unresolved_buckets(
    candidates: DataFrame, groups: DataFrame, components: DataFrame
) -> DataFrame:
    """Return members of buckets that may have uncompared pairs and still span multiple classes.

    Members outside a bucket's largest class are marked as probes.
    """
    loads = (
        groups.filter(~col("probe")).groupBy(col("group").alias("leader")).sum("load")
    )
    multi_block_leaders = Lookup(loads.filter(col("sum(load)") > 1).select("leader"))
    labelled = materialise(
        multi_block_leaders.matching(candidates, ["leader"])
        .join(components, "node", "left")
        .select("group", "node", "load", coalesce("parent", "node").alias("class"))
    )
    unresolved = (
        labelled.groupBy("group", "class")
        .count()
        .groupBy("group")
        .agg(
            F.max(struct("count", "class")).alias("largest"),
            count("*").alias("classes"),
        )
        .filter(col("classes") > 1)
    )
    is_probe = (col("class") != col("largest.class")).alias("probe")
    return (
        Lookup(unresolved)
        .attach(labelled, ["group"])
        .select("group", "node", "load", is_probe)
    )


def find_near_duplicate_edges(
    docs: DataFrame,
    similarity: float = 0.8,
    minhash: MinHash = MinHash(),
    miss_rate: float = 1e-4,
    block_documents: int = 96,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for each document transitively linked to a smaller id.

    Documents that share a signature band are candidates, and two are linked if the exact Jaccard
    similarity of their shingles is at least ``similarity``. The band width is chosen so that the
    false-negative rate is at most ``miss_rate`` at the threshold, and far lower for closer pairs.

    Candidate pairs are never materialised, and exact duplicates are collapsed before the join. Each
    bucket's members are first verified against its leader (the smallest id), which resolves a huge
    group of near duplicates in linear time. Only members left outside the bucket's largest class
    are then compared with the rest of the bucket. The block sizes limit how much a task compares at
    once and never drop candidates.
    """
    rows = select_text_columns(docs).filter(col("doc_id").isNotNull())
    rows = rows.select(col("doc_id").alias("node"), "text")
    banded = materialise(
        _with_bands(rows, minhash, minhash.band_width(similarity, miss_rate))
    )

    def find_leaders(df: DataFrame, key: str) -> Lookup:
        id_bounds = df.groupBy(key).agg(
            F.min("node").alias("leader"), F.max("node").alias("last")
        )
        return Lookup(id_bounds.filter(col("leader") < col("last")).drop("last"))

    def verify_groups(groups: DataFrame) -> DataFrame:
        node_tiles = (
            _assign_tiles(groups)
            .groupBy("node")
            .agg(collect_set(struct(*_TILE_KEYS)).alias("tiles"))
        )
        tile_texts = join_by_id(rows, Lookup(node_tiles), "node").select(
            inline("tiles"), "node", "text"
        )
        partitioned = tile_texts.repartition(*_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS
        )
        return map_arrow_partitions(
            partitioned, partial(_verify_candidates, minhash, similarity), EDGES_SCHEMA
        )

    with_leaders = find_leaders(banded, "digest").attach(banded, ["digest"], "left")
    is_duplicate = coalesce(col("node") > col("leader"), lit(False))
    duplicate_edges = with_leaders.filter(is_duplicate).select(
        "node", col("leader").alias("parent")
    )
    load = greatest(col("shingles") / block_shingles, lit(1 / block_documents))
    # Unlike double sums, decimal sums are order-independent, so block counts are deterministic.
    load = least(load, lit(1)).cast("decimal(8,7)").alias("load")
    buckets = with_leaders.filter(~is_duplicate).select(
        "node", load, explode("bands").alias("group")
    )
    candidates = materialise(find_leaders(buckets, "group").attach(buckets, ["group"]))

    groups = materialise(_group_by_leader(candidates))
    components = connected_components(
        union_by_name(duplicate_edges, verify_groups(groups)).distinct()
    )
    unresolved = materialise(_find_unresolved_buckets(candidates, groups, components))
    if not unresolved.isEmpty():
        components = connected_components(
            union_by_name(components, verify_groups(unresolved)).distinct()
        )
    return components.select(
        col("node").alias("doc_id"), col("parent").alias("class_id")
    )


def with_class_ids(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``class_id`` from :func:`find_near_duplicate_edges`, defaulting to ``doc_id``."""
    joined = Lookup(edges).attach(rows.drop("class_id"), ["doc_id"], "left")
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def find_near_duplicate_classes(docs: DataFrame, **settings) -> DataFrame:
    """Return each input row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    Accepts the settings of :func:`find_near_duplicate_edges`. Null and empty texts form one class,
    and the similarity threshold is inclusive. Rows that share an id are treated as one document,
    linked through any of its texts. A row with a null id is never linked and has a null class.
    Empty input returns no rows, and other columns are ignored.
    """
    return with_class_ids(
        select_and_cast(docs, doc_id="long"),
        find_near_duplicate_edges(docs, **settings),
    )
