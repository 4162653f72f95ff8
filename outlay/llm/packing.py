"""Best-fit packing of documents into training sequences, in bulk-synchronous steps.

Each step range-partitions and sorts the pending pieces together with the gaps (free space) of open
sequences, longest first. Each task sweeps its range and matches every piece to the smallest gap
that still has a slot for it. A range's unused gaps are then carried over to the unmatched pieces of
later ranges. Pieces that compete for the same gaps are assigned in rank order. A shuffle co-locates
each gap with its pieces and shrinks it, and unmatched pieces are retried in the next step. A gap
accepts many pieces at once, so about ten steps suffice regardless of the number of documents.

Sweeps operate on runs of equal size rather than individual rows. There are at most two runs per
size plus one per range, which bounds the data carried between ranges and the broadcast size.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    desc,
    element_at,
    explode,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from outlay.llm.documents import join_by_id, select_text_columns
from outlay.llm.tasks import (
    Columns,
    binary_slices,
    map_arrow_batches,
    map_arrow_partitions,
    packed_bytes,
    find_run_starts,
)
from outlay.llm.tokenizing import TOKEN_ID_DTYPE, broadcast_encoder
from outlay.lookup import Lookup
from outlay.runtime import (
    literal_table,
    materialise,
    materialise_with_metrics,
    union_by_name,
)

_GAP, _WAITING, _PLACED = range(3)

# Unopened sequences are represented as gaps positioned after all sorted rows.
_UNOPENED_SEQUENCE = 1 << 62
_SHORT_PIECES_PER_SEQUENCE = 4

_PIECES_SCHEMA = (
    "doc_id long, text_hash long, piece int, start long, length long, ids binary"
)
_SWEEP_RESULT_SCHEMA = (
    "range int, matches array<array<long>>, unseated array<array<long>>, gaps array<array<long>>, "
    "largest_left long, surplus long, peak_surplus long"
)


class _Run(NamedTuple):
    """Consecutive rows of the same size and kind within a range partition."""

    range: int
    size: int
    kind: int
    first: int
    rows: int


class _Gaps(NamedTuple):
    """Equal-sized gaps, filled backwards from position ``first`` so the nearest is used first.

    ``seats`` is the number of slots per gap. Only a single-gap entry can be partially filled.
    """

    size: int
    first: int
    number: int
    seats: int = 0
    taken: int = 0
    tokens_taken: int = 0


class _Match(NamedTuple):
    """Maps pieces at positions ``first`` to ``last`` to slots, starting at slot ``seat`` of ``gap``."""

    size: int
    range: int
    first: int
    last: int
    gap: int
    seat: int
    seats: int


_MATCHES_SCHEMA = StructType([StructField(name, LongType()) for name in _Match._fields])


class _BestFitSweep:
    """A best-fit sweep over runs in descending size order.

    Gaps are pushed onto a stack as they are encountered, so the top is always the best fit. The
    first piece assigned to a gap divides it into slots of its own size, which also fit all later
    pieces. ``largest_left`` is the maximum free space left in any gap whose slots are all filled.
    """

    def __init__(self) -> None:
        self.stack: list[_Gaps] = []
        self.matches: list[_Match] = []
        self.largest_left = 0

    def seat(self, run: _Run) -> _Run:
        """Match a run of pieces to the gaps on the stack and return the unmatched remainder."""
        while run.rows and self.stack:
            gaps = self.stack.pop()
            slots = gaps.seats or gaps.size // run.size
            num_matched = min(run.rows, gaps.number * slots - gaps.taken)
            bounds = run.first, run.first + num_matched - 1
            self.matches.append(
                _Match(run.size, run.range, *bounds, gaps.first, gaps.taken, slots)
            )
            self._take(gaps._replace(seats=slots), num_matched, run.size)
            run = run._replace(
                first=run.first + num_matched, rows=run.rows - num_matched
            )
        return run

    def _take(self, gaps: _Gaps, num_pieces: int, size: int) -> None:
        """Allocate slots to pieces and push gaps that still have free slots back onto the stack."""
        full_gaps, used_slots = divmod(gaps.taken + num_pieces, gaps.seats)
        used_gaps = full_gaps + bool(used_slots)
        if full_gaps:
            free_space = (
                gaps.size - gaps.tokens_taken - (gaps.seats - gaps.taken) * size
            )
            self.largest_left = max(self.largest_left, free_space)
        if used_gaps < gaps.number:
            self.stack.append(
                _Gaps(gaps.size, gaps.first - used_gaps, gaps.number - used_gaps)
            )
        if used_slots:
            used_tokens = gaps.tokens_taken + (used_slots - gaps.taken) * size
            self.stack.append(
                _Gaps(
                    gaps.size,
                    gaps.first - full_gaps,
                    1,
                    gaps.seats,
                    used_slots,
                    used_tokens,
                )
            )


def _iter_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[_Run]:
    """Yield the runs of a sorted range, merging those that span batch boundaries."""

    def iter_partial_runs() -> Iterator[_Run]:
        for batch in batches:
            starts = find_run_starts(batch, ["size", "kind"])
            start_values = batch.take(starts).to_pydict().values()
            yield from map(
                _Run, *start_values, np.diff(starts, append=batch.num_rows).tolist()
            )

    for _, (head, *rest) in groupby(iter_partial_runs(), attrgetter("size", "kind")):
        yield head._replace(rows=head.rows + sum(part.rows for part in rest))


def _sweep_range(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Match a range's pieces to its own gaps and yield the matches, unmatched pieces and unused gaps.

    ``surplus`` is the number of tokens by which the pieces exceed the gaps.
    """
    runs = list(_iter_runs(batches))
    sweep = _BestFitSweep()
    unmatched = []
    if not runs:
        return
    for run in runs:
        if run.kind == _GAP:
            sweep.stack.append(_Gaps(run.size, run.first + run.rows - 1, run.rows))
        elif (remainder := sweep.seat(run)).rows:
            unmatched.append((*remainder, sweep.largest_left))
    token_deltas = (
        run.size * run.rows * (-1 if run.kind == _GAP else 1) for run in runs
    )
    running_surplus = list(accumulate(token_deltas))
    yield {
        "range": [runs[0].range],
        "matches": [sweep.matches],
        "unseated": [unmatched],
        "gaps": [sweep.stack],
        "largest_left": [sweep.largest_left],
        "surplus": running_surplus[-1:],
        "peak_surplus": [max(running_surplus)],
    }


class _SweepMerger(_BestFitSweep):
    """Merges per-range sweep results into the matches a single global sweep would produce."""

    def __init__(
        self, ranges: Sequence[Row], capacity: int, num_sequences: int
    ) -> None:
        super().__init__()
        self.sequences = num_sequences
        self.waiting_sizes = []
        self._capacity, self._first_opener = capacity, 0
        overflow = surplus = 0
        for result in ranges:
            overflow = max(overflow, surplus + result.peak_surplus)
            surplus = surplus + result.surplus
        self._fewest_sequences = num_sequences - (-overflow // capacity)
        for result in ranges:
            self._pass(result)

    def _pass(self, result: Row) -> None:
        for *run, largest_left in result.unseated:
            self.largest_left = max(self.largest_left, largest_left)
            remainder = self.seat(_Run(*run))
            if (
                remainder.rows
                and (new_gaps := self._open(remainder.size, remainder.rows)).number
            ):
                self.stack.append(new_gaps)
                remainder = self.seat(remainder)
            if remainder.rows:
                self.waiting_sizes.append(remainder.size)
        self.matches += map(_Match._make, result.matches)
        self.stack += map(_Gaps._make, result.gaps)
        self.largest_left = max(self.largest_left, result.largest_left)

    def _open(self, size: int, num_pieces: int) -> _Gaps:
        """Open new sequences for unmatched pieces, unless they may fit a gap in the next step.

        Deferring short pieces would cost one step per distinct size. To avoid that, while the token
        count requires more sequences anyway, short pieces may open them if they are more than half
        the size of the first piece that opened a sequence in this step.
        """
        num_to_open = -(-num_pieces // (self._capacity // size))
        first_piece_size = self._first_opener or size
        if size <= self.largest_left:
            is_short = (
                first_piece_size * _SHORT_PIECES_PER_SEQUENCE <= self._capacity
                and 2 * size > first_piece_size
            )
            num_to_open = (
                min(num_to_open, max(self._fewest_sequences - self.sequences, 0))
                if is_short
                else 0
            )
        if num_to_open:
            self._first_opener = first_piece_size
        self.sequences += num_to_open
        return _Gaps(
            self._capacity,
            _UNOPENED_SEQUENCE - (self.sequences - num_to_open),
            num_to_open,
        )


def _sort_and_checkpoint(rows: DataFrame) -> DataFrame:
    """Sort and checkpoint so that each row's position (``place``) is stable across task retries."""
    tiebreakers = [desc("sequence_id"), "tie", "serial"]
    sort_keys = [col("kind") == _PLACED, desc("size"), "kind", *tiebreakers]
    position_cols = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialise(sorted_rows.withColumns(position_cols))


def _collect_sweep_results(rows: DataFrame) -> list[Row]:
    """Sweep all ranges in parallel, without a shuffle, and collect the results in range order."""
    results = map_arrow_partitions(
        rows.select("range", "size", "kind", "place"),
        _sweep_range,
        _SWEEP_RESULT_SCHEMA,
    )
    return sorted(results.collect(), key=attrgetter("range"))


def _apply_matches(
    rows: DataFrame, matches: Sequence[_Match], capacity: int
) -> DataFrame:
    """Shuffle matched pieces to their gaps, assign their offsets and shrink the gaps."""
    match_lookup = broadcast(literal_table(rows.sparkSession, matches, _MATCHES_SCHEMA))
    join_conditions = [
        rows["size"] == match_lookup["size"],
        rows["range"] == match_lookup["range"],
    ]
    join_conditions.append(
        rows["place"].between(match_lookup["first"], match_lookup["last"])
    )
    with_targets = rows.join(match_lookup, join_conditions, "left").select(
        *(
            rows[name]
            for name in ("size", "sequence_id", "row", "tie", "serial", "place")
        ),
        when(col("gap").isNotNull(), _PLACED).otherwise(col("kind")).alias("kind"),
        coalesce(expr("gap - (seat + place - first) div seats"), "place").alias(
            "target"
        ),
    )

    kind, size = col("kind"), col("size")
    target_window = Window.partitionBy("target").orderBy("place")
    new_sequence_id = when(kind != _WAITING, _UNOPENED_SEQUENCE - col("target"))
    filled = with_targets.withColumns(
        {
            "sequence_id": coalesce(
                F.first("sequence_id").over(target_window), new_sequence_id
            ),
            "end": F.sum(when(kind == _GAP, capacity - size).otherwise(size)).over(
                target_window
            ),
            "is_last": lead("place").over(target_window).isNull() & (kind != _WAITING),
        }
    )
    # Drop each sequence's old gap row and emit the updated gap from its last row.
    output_kinds = array(when(kind != _GAP, kind), when(col("is_last"), _GAP))
    return filled.withColumn("kind", explode(array_compact(output_kinds))).select(
        "kind",
        when(kind == _GAP, capacity - col("end")).otherwise(size).alias("size"),
        "sequence_id",
        when(kind == _PLACED, col("end") - size).alias("offset"),
        *(
            when(kind != _GAP, col(name)).alias(name)
            for name in ("row", "tie", "serial")
        ),
    )


def pack_best_fit(
    pieces: DataFrame, capacity: int, unranked: Sequence[str] = ()
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and are filled contiguously from
    offset 0. Ties in length are broken by a row hash, so the packing is deterministic regardless of
    partitioning. Duplicate rows are all placed. A length outside 1 to ``capacity`` raises
    ``ValueError``. Rows are shuffled in every step until placed, so they should be narrow. The
    ``unranked`` columns are passed through but excluded from the hash.
    """
    payload = pieces.drop("sequence_id", "offset")
    hash_input = struct("*").dropFields(*unranked) if unranked else "*"
    null_long = lit(None).cast("long")
    rows, metrics = materialise_with_metrics(
        payload.select(
            lit(_WAITING).alias("kind"),
            col("length").cast("long").alias("size"),
            null_long.alias("sequence_id"),
            null_long.alias("offset"),
            struct("*").alias("row"),
            xxhash64(hash_input).alias("tie"),
            monotonically_increasing_id().alias("serial"),
        ),
        misfits=count("*") - count_if(col("size").between(1, capacity)),
    )
    if metrics["misfits"]:
        raise ValueError(f"every length must be between 1 and {capacity}")
    is_placed = col("kind") == _PLACED
    placed_by_step = []
    num_sequences = 0
    while True:
        rows = _sort_and_checkpoint(rows)
        placed_by_step.append(rows.filter(is_placed))
        active = rows.filter(~is_placed)
        sweep = _SweepMerger(_collect_sweep_results(active), capacity, num_sequences)
        rows = _apply_matches(active, sweep.matches, capacity)
        num_sequences = sweep.sequences
        if not sweep.waiting_sizes:
            return union_by_name(rows.filter(is_placed), *placed_by_step).select(
                "row.*", "sequence_id", "offset"
            )
        rows = rows.filter(
            (col("kind") != _GAP) | (col("size") >= min(sweep.waiting_sizes))
        )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter. Returns ``doc_id``, ``text_hash``, the zero-based
    ``piece`` index, the ``start`` offset in the document, ``length``, and ``ids`` as little-endian
    unsigned 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = packed_bytes(encoder.get().encode(batch["text"], end_id))
        token_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices))
            - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
        )
        end = (token_counts[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
        length = np.minimum(end, capacity)
        return {
            **{name: batch[name].take(doc_indices) for name in ("doc_id", "text_hash")},
            "piece": piece_indices,
            "start": end - length,
            "length": length,
            "ids": binary_slices(
                data.view(TOKEN_ID_DTYPE), np.r_[0, np.cumsum(length)]
            ),
        }

    return map_arrow_batches(select_text_columns(docs), split_batch, _PIECES_SCHEMA)


def _replace_ids_with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Compute a best-fit layout of the documents in sequences of at most ``capacity`` tokens.

    Returns one row per piece: the columns of :func:`split_into_pieces` with ``ids_crc32`` in place
    of ``ids``, then ``sequence_id`` and ``offset``. The token ids themselves are never shuffled.

    A null or empty text becomes one piece containing only ``end_id``. Long texts are split, not
    truncated. Null ids and duplicate rows are packed normally. Empty input returns no rows, and
    other columns are ignored.
    """
    return pack_best_fit(
        _replace_ids_with_checksum(
            split_into_pieces(docs, tokenizer_path, capacity, end_id)
        ),
        capacity,
    )


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Pack documents as in :func:`pack_documents` and return the assembled sequences.

    Each row has a ``sequence_id``, its token ``ids`` and their count as ``length``. The ordered
    ``doc_ids`` and ``lengths`` of its pieces let a trainer build attention masks, and ``starts``
    holds each piece's offset in its document.

    Texts are tokenized once, and token ids are excluded from the packing steps. Pieces that fill a
    whole sequence skip the aggregation shuffle.
    """
    raw_pieces = split_into_pieces(docs, tokenizer_path, capacity, end_id)
    pieces = materialise(raw_pieces.withColumn("number", monotonically_increasing_id()))
    layout = pack_best_fit(
        _replace_ids_with_checksum(pieces), capacity, unranked=["number"]
    )
    placed = join_by_id(
        pieces, Lookup(layout.select("number", "sequence_id", "offset")), "number"
    )

    part = struct("offset", "doc_id", "start", "length", "ids")
    is_full = col("length") == capacity
    full_pieces = placed.filter(is_full).select(
        "sequence_id", array(part).alias("parts")
    )
    sorted_parts = sort_array(collect_list(part)).alias("parts")
    grouped_pieces = placed.filter(~is_full).groupBy("sequence_id").agg(sorted_parts)
    last_part = element_at("parts", -1)
    return union_by_name(full_pieces, grouped_pieces).select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        col("parts.start").alias("starts"),
        (last_part["offset"] + last_part["length"]).alias("length"),
    )
