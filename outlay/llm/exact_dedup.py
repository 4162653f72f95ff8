"""Sort-based exact deduplication.

Normalised bytes are range-partitioned on sampled boundaries, and Spark's external sort makes equal
texts adjacent. Each text is compared in full with the previous one, so hash collisions cannot
cause false matches.
"""

from collections.abc import Callable
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    substring,
    trim,
    unhex,
)

from outlay.llm.documents import (
    replicate_by_verdict,
    select_and_cast,
    null_to_empty,
    text_hash,
)
from outlay.llm.tasks import Columns, map_arrow_batches, find_run_starts
from outlay.lookup import Lookup
from outlay.runtime import materialise

Normaliser = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]

_KEEP_SORT_ORDERS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}
_SPLITTER_BYTES = 16
_RUNS_SCHEMA = (
    "doc_id long, text_hash long, digest binary, "
    "place long, run_keeper long, run_size long, content binary"
)


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts match."""
    return text


def case_and_space_folded(text: Column) -> Column:
    """Lowercase the text, collapse consecutive whitespace and trim the result."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def _sort_by_content(
    docs: DataFrame, normalise: Normaliser, keep: KeepStrategy
) -> DataFrame:
    """Sort rows globally so that duplicates are adjacent, with the row to keep first.

    Partition boundaries are sampled on the driver, so the key uses a prefix and digest instead of
    the full text. The key ends with the id to spread very large groups across partitions.
    """
    content = normalise(null_to_empty("text")).cast("binary")
    keyed_df = (
        select_and_cast(docs, doc_id="long", text="string")
        .select("doc_id", text_hash("text"), content.alias("content"))
        .withColumn("leading", substring("content", 1, _SPLITTER_BYTES))
        .withColumn("digest", unhex(sha2("content", 256)))
    )
    id_order = _KEEP_SORT_ORDERS[keep]("doc_id")
    return (
        keyed_df.repartitionByRange("leading", "digest", id_order)
        .sortWithinPartitions("leading", "digest", "content", id_order, "text_hash")
        .drop("leading")
    )


def _find_duplicate_runs(batch: pa.RecordBatch) -> Columns:
    """Find runs of equal content in a sorted batch.

    The first and last runs may span batch boundaries, so their first rows retain their content.
    """
    run_starts = find_run_starts(batch, ["content"])
    run_sizes = np.diff(run_starts, append=batch.num_rows)
    row_indices = np.arange(batch.num_rows)
    start_indices = np.repeat(run_starts, run_sizes)
    return {
        **{name: batch[name] for name in ("doc_id", "text_hash", "digest")},
        "place": row_indices - start_indices,
        "run_keeper": batch["doc_id"].take(start_indices),
        "run_size": np.repeat(run_sizes, run_sizes),
        "content": batch["content"].take(
            pa.array(row_indices, mask=~np.isin(row_indices, run_starts[[0, -1]]))
        ),
    }


def exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Group documents by normalised text and flag the row to keep in each group.

    Returns one row per input row: ``doc_id``; ``keep_id``, the group's smallest or largest id;
    ``group_size``; ``kept``; ``text_sha256`` of the normalised text; and ``text_hash``.

    Null text is treated as empty, and all empty texts form one group. Texts are never truncated.
    Exactly one row per group is kept, even among identical rows. A row with a null id is kept only
    if every id in its group is null. Empty input returns no rows, and other columns are ignored.
    """
    if keep not in _KEEP_SORT_ORDERS:
        raise ValueError(f"keep must be one of {', '.join(_KEEP_SORT_ORDERS)}")
    batch_runs_df = map_arrow_batches(
        _sort_by_content(docs, normalise, keep), _find_duplicate_runs, _RUNS_SCHEMA
    )
    runs_df = materialise(
        batch_runs_df.withColumn("run", monotonically_increasing_id() - col("place"))
    )

    boundary_runs_df = runs_df.filter(col("content").isNotNull())
    merged_runs_df = boundary_runs_df.groupBy("content").agg(
        F.min("run").alias("first_run"),
        min_by("run_keeper", "run").alias("keeper"),
        F.sum("run_size").alias("size"),
        count("*").alias("runs"),
    )
    cross_batch_runs_df = (
        Lookup(merged_runs_df.filter(col("runs") > 1))
        .attach(boundary_runs_df.select("content", "run"), ["content"])
        .select("run", "first_run", "keeper", "size")
    )
    is_first_run = coalesce("first_run", "run") == col("run")
    return runs_df.join(cross_batch_runs_df, "run", "left").select(
        "doc_id",
        coalesce("keeper", "run_keeper").alias("keep_id"),
        coalesce("size", "run_size").alias("group_size"),
        (is_first_run & (col("place") == 0)).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicates`, with all columns unchanged."""
    return replicate_by_verdict(
        docs, exact_duplicates(docs, normalise, keep), col("kept")
    )
