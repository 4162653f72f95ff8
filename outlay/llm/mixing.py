"""Temperature sampling to mix sources to target weights.

A source's weight is its share of the tokens raised to an exponent and normalised: 1 keeps the
natural distribution and 0 makes it uniform. The weight determines the source's quota of the token
budget, which is filled by iterating over its documents in blocks that are permuted each epoch.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from outlay.llm.documents import replicate_by_verdict, select_text_columns
from outlay.llm.tokenizing import token_count, with_token_ids
from outlay.lookup import Lookup
from outlay.runtime import materialise

_BISECTION_STEPS = 50
_FLOAT_TOLERANCE = 1e-12


def _bisect(predicate: Callable[[float], bool], safe: float, target: float) -> float:
    """Find the value closest to ``target`` that satisfies ``predicate``, given that ``safe`` does."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (safe + target) / 2
        safe, target = (midpoint, target) if predicate(midpoint) else (safe, midpoint)
    return safe


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and constraints for a source mixture.

    ``target_entropy`` is the entropy of the weights as a fraction of that of uniform weights; the
    weights are flattened only as far as needed to reach it. ``max_epochs`` limits the passes over a
    source and takes precedence if the two conflict. ``budget`` is the size of the mixture as a
    multiple of the corpus token count.
    """

    target_entropy: float = 0.995
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must be between 0 and 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("budget must be above 0 and at most max_epochs")

    def exponent(self, tokens: np.ndarray, source_counts: np.ndarray) -> float:
        """Compute the exponent for a corpus with ``source_counts[i]`` sources of ``tokens[i]`` tokens."""
        shares = tokens / (tokens @ source_counts)

        def compute_weights(exponent: float) -> np.ndarray:
            return shares**exponent / (shares**exponent @ source_counts)

        def meets_target_entropy(exponent: float) -> bool:
            entropy = (
                -(compute_weights(exponent) * np.log(compute_weights(exponent)))
                @ source_counts
            )
            return (
                entropy
                >= self.target_entropy * math.log(source_counts.sum())
                - _FLOAT_TOLERANCE
            )

        def is_within_max_epochs(exponent: float) -> bool:
            return (
                self.budget * (compute_weights(exponent) / shares).max()
                <= self.max_epochs + _FLOAT_TOLERANCE
            )

        return max(
            _bisect(meets_target_entropy, 0.0, 1.0),
            _bisect(is_within_max_epochs, 1.0, 0.0),
        )


def _compute_source_quotas(rows: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the token count, weight, quota and number of blocks for each source."""
    source_stats = materialise(
        rows.groupBy("origin").agg(
            F.sum("n_tokens").alias("source_tokens"),
            ceil(sqrt(count("*"))).alias("blocks"),
        )
    )
    # Safe to collect for any number of sources: n tokens allow at most sqrt(2n) distinct sizes.
    size_histogram = (
        source_stats.filter(col("source_tokens") > 0)
        .groupBy("source_tokens")
        .count()
        .toArrow()
    )
    tokens, counts = (
        column.to_numpy().astype(float) for column in size_histogram.columns
    )
    exponent = config.exponent(tokens, counts) if len(tokens) else 1.0

    size = col("source_tokens")
    weight = when(
        size > 0, size**exponent / float(tokens**exponent @ counts)
    ).otherwise(0.0)
    uncapped_quota = F.round(weight * config.budget * float(tokens @ counts))
    quota = least(uncapped_quota, size * config.max_epochs).cast("long")
    return source_stats.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _compute_block_offsets(blocked: DataFrame, seed: int) -> DataFrame:
    """Compute each block's start offsets in its source's token stream, one per epoch."""
    num_epochs = coalesce(ceil(try_divide("quota", "source_tokens")), lit(0)).cast(
        "int"
    )
    block_epochs = (
        blocked.groupBy("origin", "block", "source_tokens", "quota")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("*", posexplode(array_repeat(lit(0), num_epochs)).alias("epoch", "_"))
    )
    epoch_window = Window.partitionBy("origin", "epoch").orderBy(
        xxhash64(lit(seed), "origin", "epoch", "block"), "block"
    )
    offset_in_epoch = F.sum("tokens").over(epoch_window) - col("tokens")
    start = col("epoch") * col("source_tokens") + offset_in_epoch
    return (
        block_epochs.select("origin", "block", start.alias("start"))
        .groupBy("origin", "block")
        .agg(sort_array(collect_list("start")).alias("starts"))
    )


def sample_mixture(
    token_counts: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Build the same sampling plan as :func:`plan_mixture` from precomputed token counts.

    ``token_counts`` has ``doc_id``, ``text_hash``, ``source`` and a non-null ``n_tokens``. A source
    of n documents is hashed into sqrt(n) blocks, so no task sorts more than about sqrt(n) blocks or
    documents, even if one source is the whole corpus.
    """
    passthrough_cols = ["doc_id", "source", "n_tokens"]
    # Structs with null fields compare equal, so wrapping the source gives a null-safe join key.
    rows = materialise(token_counts.select(*passthrough_cols, "text_hash")).withColumn(
        "origin", struct("source")
    )
    doc_hash = xxhash64(lit(config.seed), "doc_id", "text_hash")
    blocked = (
        Lookup(_compute_source_quotas(rows, config))
        .attach(rows, ["origin"])
        .withColumn("block", pmod(doc_hash, col("blocks")))
    )
    block_window = Window.partitionBy("origin", "block").orderBy(doc_hash)
    cumulative_tokens = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = blocked.join(
        _compute_block_offsets(blocked, config.seed), ["origin", "block"], "left"
    )
    with_offsets = with_offsets.withColumn(
        "middle", cumulative_tokens - col("n_tokens") / 2
    )

    starts = coalesce("starts", array().cast("array<long>"))
    positions = transform(starts, lambda start: (start + col("middle")) / col("quota"))
    sampled = with_offsets.withColumn(
        "positions", F.filter(positions, lambda position: position <= 1)
    )
    draws = F.size("positions").alias("draws")
    return sampled.select(
        *passthrough_cols,
        draws,
        "positions",
        "weight",
        "quota",
        "exponent",
        "text_hash"
    )


def plan_mixture(
    docs: DataFrame, tokenizer_path: str, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute how many times to sample each document so that each ``source`` meets its weight.

    Returns one row per input row: ``doc_id``, ``source``, ``n_tokens``, ``draws``, ``positions``,
    its source's ``weight`` and token ``quota``, the ``exponent``, and ``text_hash``. Each draw has
    a position from 0 to 1; in that order, every contiguous slice of the mixture has the target
    weights. Draw counts within a source differ by at most one. The plan is deterministic for the
    same rows and seed.

    A document is sampled whole if its midpoint falls within the quota, so a source deviates from
    its quota by at most half its longest document. Token counts include an end-of-document token,
    so a null or empty text counts as one token. A null source is treated as a separate source. Null
    ids and duplicate rows are sampled normally, empty input returns no rows, and other columns are
    ignored.
    """
    encoded = with_token_ids(
        select_text_columns(docs, source="string"), tokenizer_path, end_id=0
    )
    return sample_mixture(encoded.withColumn("n_tokens", token_count("ids")), config)


def mix_sources(
    docs: DataFrame, tokenizer_path: str, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return each document, with all its columns, once per draw in :func:`plan_mixture`."""
    return replicate_by_verdict(
        docs, plan_mixture(docs, tokenizer_path, config), col("draws")
    )
