"""Exact leave-one-out medians: for each cohort member, the median of all other members' rows.

No pairwise self-join is needed. Removing a member's ``k`` rows shifts the median by at most ``k``
positions, so every leave-one-out median comes from a small range around the cohort's median.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    floor,
    get,
    lead,
    lit,
    when,
)

from outlay.lookup import Lookup
from outlay.operators.ordering import Cohorts
from outlay.runtime import ROWS_PER_TASK_SETTING, limit, run_concurrently


def add_leave_one_out_medians(
    cohorts: Cohorts, member_col: str, medians: Mapping[str, str]
) -> DataFrame:
    """For each ``name: value_column``, add the cohort median excluding the row's own member."""
    member_keys = [member_col, *cohorts.keys]
    member_counts = cohorts.table.groupBy(*member_keys).count()
    is_skewed = col("count") > limit(member_counts.sparkSession, ROWS_PER_TASK_SETTING)
    max_rows, skewed_count = member_counts.agg(
        F.max(when(~is_skewed, col("count"))), count_if(is_skewed)
    ).first()
    if not skewed_count:
        return _compute_windowed_medians(
            cohorts.table, cohorts, member_keys, medians, max_rows or 0
        )

    skewed_members = Lookup(member_counts.filter(is_skewed).drop("count"))
    non_skewed_df = skewed_members.excluding(cohorts.table, member_keys)
    return _compute_windowed_medians(
        non_skewed_df, cohorts, member_keys, medians, max_rows or 0
    ).unionByName(
        _compute_skewed_member_medians(skewed_members, cohorts, member_col, medians)
    )


def _compute_windowed_medians(
    df: DataFrame,
    cohorts: Cohorts,
    member_keys: list[str],
    medians: Mapping[str, str],
    max_rows: int,
) -> DataFrame:
    """Compute medians for members with at most ``max_rows`` rows, which bounds the window size."""
    counts = [count(value).alias(f"_all_{value}") for value in medians.values()]
    cohort_sizes, *middle_lookups = run_concurrently(
        df.sparkSession,
        [
            partial(Lookup, cohorts.table.groupBy(*cohorts.keys).agg(*counts)),
            *[
                partial(_build_middle_value_lookup, cohorts, value, max_rows)
                for value in medians.values()
            ],
        ],
    )
    member_window = Window.partitionBy(*member_keys)
    result_df = cohort_sizes.attach(df, cohorts.keys)
    for (name, value), middle_lookup in zip(
        medians.items(), middle_lookups, strict=True
    ):
        lower, upper = (
            F.min(bound).over(member_window) for bound in ("_lower", "_upper")
        )
        candidates = _add_median_candidates(
            result_df, cohorts.keys, member_window, value, middle_lookup
        )
        result_df = candidates.select(
            *result_df.columns, ((lower + upper) / 2).alias(name)
        )
    return result_df.select(*df.columns, *medians)


def _build_middle_value_lookup(cohorts: Cohorts, value: str, margin: int) -> Lookup:
    """Map each cohort ``position`` near the median to its value and the next two (``_onwards``)."""
    position_window = Window.partitionBy(*cohorts.keys).orderBy("position")
    lead_values = array(
        *[lead("value", offset).over(position_window) for offset in range(3)]
    )
    middle_df = cohorts.middle(value, margin)
    return Lookup(
        middle_df.select(*cohorts.keys, "position", lead_values.alias("_onwards"))
    )


def _add_median_candidates(
    df: DataFrame,
    cohort_keys: list[str],
    member_window: WindowSpec,
    value: str,
    middle_lookup: Lookup,
) -> DataFrame:
    """Add each row's ``_lower`` and ``_upper`` candidates for the leave-one-out median.

    Let ``x`` be the cohort's sorted values and ``t`` the target position among the other members'
    values. Each excluded value at or below the target shifts it up by one. A member's j-th
    smallest row therefore yields ``x[t + j - 1]`` if it exceeds that value; otherwise only its
    last row yields a candidate, ``x[t + j]``. The member's minimum candidate is the t-th value
    among the other members.
    """
    ordered_window = member_window.orderBy(asc_nulls_last(value))
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {
        "_own": count(value).over(full_window),
        "_nth": F.row_number().over(ordered_window),
    }
    own_count = col("_own")
    row_number = col("_nth")
    peer_count = col(f"_all_{value}") - own_count
    indexed_df = df.withColumns(counts).withColumn(
        "position", floor((peer_count + 1) / 2) + row_number - 1
    )

    def get_candidate(offset: Column) -> Column:
        current_value = get("_onwards", offset)
        next_value = get("_onwards", offset + 1)
        use_current = (own_count == 0) | (col(value) > current_value)
        return (
            when(peer_count == 0, None)
            .when(use_current, current_value)
            .when(row_number == own_count, next_value)
        )

    return middle_lookup.attach(
        indexed_df, [*cohort_keys, "position"], "left"
    ).withColumns(
        {
            "_lower": get_candidate(lit(0)),
            "_upper": get_candidate((1 - peer_count % 2).cast("int")),
        }
    )


def _compute_skewed_member_medians(
    skewed_members: Lookup,
    cohorts: Cohorts,
    member_col: str,
    medians: Mapping[str, str],
) -> DataFrame:
    """Compute medians for the few members that exceed the per-task row limit.

    Each such member's peers are treated as a separate cohort.
    """
    member_keys = [member_col, *cohorts.keys]
    peers_df = (
        Lookup(skewed_members.table.withColumnRenamed(member_col, "_left_out"))
        .attach(cohorts.table, cohorts.keys)
        .filter(col(member_col) != col("_left_out"))
    )
    medians_df = Cohorts(peers_df, "_left_out", *cohorts.keys).medians(**medians)
    skewed_df = skewed_members.matching(cohorts.table, member_keys)
    return Lookup(medians_df.withColumnRenamed("_left_out", member_col)).attach(
        skewed_df, member_keys, "left"
    )
