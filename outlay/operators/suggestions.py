"""Suggest corrections for rejected account labels using fuzzy matching.

The search is exact and avoids a cross join of rejected and known labels. It uses the partition
filter from Li et al., "Pass-Join" (2011): if a known label is split into ``t + 1`` segments, any
label within ``t`` edits contains one of them unchanged, near its original position. Candidate pairs
can therefore be generated by an equi-join on segments. Short segments have poor selectivity, so the
search starts with a small ``t`` and increases it only for labels that are still unmatched.
A character frequency filter prunes most candidates before the edit distance is computed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from outlay.functions import labels
from outlay.lookup import Lookup
from outlay.runtime import (
    materialise,
    materialise_with_metrics,
    shuffle_partitions,
    union_by_name,
)
from outlay.schema import UNCLASSIFIED

MAX_DISTANCE = 10
DISTANCE_THRESHOLDS = (1, 3, 6)

_NUM_CHAR_MASKS = 5


def _char_count_masks(label: Column) -> Column:
    """Encode a label's character counts as an array of bitmasks.

    Bit ``c`` of mask ``n`` is set if character ``c`` occurs more than ``n`` times. Code points are
    taken modulo 64, and counts are capped at the number of masks.
    """

    def add_char(masks: Column, char: Column) -> Column:
        bit = call_function("shiftleft", lit(1).cast("long"), F.ascii(char) % 64)
        carries = [bit, *[masks[n].bitwiseAND(bit) for n in range(_NUM_CHAR_MASKS - 1)]]
        return array(*[masks[n].bitwiseOR(carry) for n, carry in enumerate(carries)])

    initial_masks = array_repeat(lit(0), _NUM_CHAR_MASKS).cast("array<bigint>")
    return aggregate(
        regexp_extract_all(label, lit("(?s)."), 0), initial_masks, add_char
    )


def _count_unmatched_chars(left_masks_col: str, right_masks_col: str) -> Column:
    """Count characters in the left label but not the right, a lower bound on edit distance."""
    unmatched_masks = [
        col(left_masks_col)[n].bitwiseAND(bitwise_not(col(right_masks_col)[n]))
        for n in range(_NUM_CHAR_MASKS)
    ]
    return sum(map(bit_count, unmatched_masks))


def _segment_key(
    text: Column, label_length: Column, max_edits: int, shift: Column
) -> Column:
    """Build the join key for segment number ``part``, read from ``text`` offset by ``shift``.

    Segment boundaries are computed for a label of ``label_length`` code points.
    """
    part = col("part")
    start, end = (
        floor(index * label_length / (max_edits + 1)).cast("int")
        for index in (part, part + 1)
    )
    segment = substr(text, start + shift + 1, end - start)
    return when(start + shift >= 0, xxhash64(label_length, part, segment)).alias(
        "segment"
    )


def _build_segment_index(known_df: DataFrame, max_edits: int) -> DataFrame:
    label = col("suggested_account")
    return known_df.withColumn(
        "part", explode(sequence(lit(0), lit(max_edits)))
    ).select(
        "known_id",
        "known_letters",
        _segment_key(label, length(label), max_edits, lit(0)),
    )


def _build_probe_segments(rejected_df: DataFrame, max_edits: int) -> DataFrame:
    """Generate each rejected label's segment join keys for every possible match length.

    In any match, at least one unchanged segment has no more edits than segments on each side of
    it, which bounds the range of shifts to probe.
    """
    label = col("account")
    part = col("part")
    length_diff = col("surplus")
    min_shift = greatest(-part, length_diff - (max_edits - part))
    max_shift = least(part, length_diff + (max_edits - part))
    return (
        rejected_df.withColumn(
            "surplus", explode(sequence(lit(-max_edits), lit(max_edits)))
        )
        .withColumn("known_length", length(label) - length_diff)
        .filter(col("known_length") > 0)
        .withColumn("part", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(sequence(min_shift, max_shift)))
        .select(
            "label_id",
            "letters",
            _segment_key(label, col("known_length"), max_edits, col("shift")),
        )
    )


def _find_nearest_label(
    rejected_df: DataFrame, known_lookup: Lookup, max_edits: int
) -> DataFrame:
    """Add a ``best`` column with the nearest known label within ``max_edits``, or null if none.

    Each label explodes into up to a thousand segments, so repartition first to balance the load.
    """
    rejected_df = rejected_df.repartition(
        shuffle_partitions(rejected_df.sparkSession), "label_id"
    )
    segment_index = Lookup(_build_segment_index(known_lookup.table, max_edits))
    segment_matches = segment_index.attach(
        _build_probe_segments(rejected_df, max_edits), ["segment"]
    ).filter(
        (_count_unmatched_chars("letters", "known_letters") <= max_edits)
        & (_count_unmatched_chars("known_letters", "letters") <= max_edits)
    )
    candidates = known_lookup.attach(
        segment_matches.select("label_id", "known_id").distinct(), ["known_id"]
    )
    sort_key = struct("distance", -col("known_rows"), "suggested_account")
    return (
        rejected_df.join(candidates.hint("merge"), "label_id", "left")
        .withColumn(
            "distance",
            levenshtein("account", "suggested_account", max_edits).cast("long"),
        )
        .groupBy(*rejected_df.columns)
        .agg(F.min(when(col("distance") >= 0, sort_key)).alias("best"))
    )


def suggest_accounts(ledger: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Match each unclassified label to the nearest well-formed ledger label by edit distance.

    Ties are broken by highest row count, then by code point order.
    """
    accounts = materialise(
        ledger.filter(col("account").isNotNull())
        .groupBy("account")
        .agg(count("*").alias("row_count"))
        .withColumn("label_id", monotonically_increasing_id())
        .withColumn("letters", _char_count_masks(col("account")))
    )
    is_rejected = labels.account_level(col("account")) == UNCLASSIFIED
    known_lookup = Lookup(
        accounts.filter(~is_rejected).toDF(
            "suggested_account", "known_rows", "known_id", "known_letters"
        )
    )

    unmatched_df = accounts.filter(is_rejected)
    matched_dfs = []
    is_unmatched = col("best").isNull()
    for max_edits in [
        *(threshold for threshold in DISTANCE_THRESHOLDS if threshold < max_distance),
        max_distance,
    ]:
        results_df, metrics = materialise_with_metrics(
            _find_nearest_label(unmatched_df, known_lookup, max_edits),
            open=count_if(is_unmatched),
        )
        matched_dfs.append(results_df.filter(~is_unmatched))
        unmatched_df = results_df.filter(is_unmatched).drop("best")
        if not metrics["open"]:
            break
    return union_by_name(*matched_dfs, unmatched_df).select(
        "account", "row_count", "best.suggested_account", "best.distance"
    )
