"""Bin packing of document pieces into as few fixed-capacity sequences as practical.

At most two pieces longer than a third of the capacity fit in one sequence, so placing them is
a matching problem: the largest remaining piece is paired with the largest one that still fits.
The smaller pieces are then placed with best-fit decreasing.

Pieces of equal length are interchangeable, so the layout is planned on the length histogram,
one run of identical sequences at a time, and its size depends only on the capacity. The whole
corpus is packed globally without collecting any pieces to the driver: each piece looks up its
slot by its row number in length order.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playtide.llm.arrays import sizes_to_bounds
from playtide.operators.ordering import add_row_number
from playtide.sources.storage import workspace


class SlotRange(NamedTuple):
    """Slots for ``each`` equal-length pieces, starting at ``offset``, in every sequence of a run."""

    length: int
    first_sequence: int
    n_sequences: int
    offset: int
    each: int


class _Layout:
    """Planned slots, plus ``(free space, first sequence, count)`` runs sorted by free space."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.slots: list[SlotRange] = []
        self._runs: list[tuple[int, int, int]] = []
        self._n_sequences = 0

    def open(self, n_sequences: int, *lengths: int) -> None:
        """Open ``n_sequences`` new sequences, each holding one piece of every given length."""
        offset = 0
        for length in lengths:
            self.slots.append(
                SlotRange(length, self._n_sequences, n_sequences, offset, 1)
            )
            offset += length
        insort(self._runs, (self.capacity - offset, self._n_sequences, n_sequences))
        self._n_sequences += n_sequences

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` pieces of the given length in bulk using best fit.

        This matches placing them one at a time, because a sequence that has just taken a piece
        remains the best fit for as long as another one fits.
        """
        while count:
            best_idx = bisect_left(self._runs, (length,))
            if best_idx == len(self._runs):
                self.open(-(-count // (self.capacity // length)))
            free_space, first_sequence, n_sequences = self._runs.pop(best_idx)
            per_sequence = min(free_space // length, count)
            n_used = min(n_sequences, count // per_sequence)
            self.slots.append(
                SlotRange(
                    length,
                    first_sequence,
                    n_used,
                    self.capacity - free_space,
                    per_sequence,
                )
            )
            insort(
                self._runs, (free_space - per_sequence * length, first_sequence, n_used)
            )
            if n_used < n_sequences:
                insort(
                    self._runs,
                    (free_space, first_sequence + n_used, n_sequences - n_used),
                )
            count -= n_used * per_sequence


def _pair_large_pieces(layout: _Layout, counts: dict[int, int]) -> None:
    lengths = sorted(counts)
    while lengths:
        largest = lengths[-1]
        n_candidates = len(lengths) - (counts[largest] == 1)
        n_fitting = bisect_right(lengths, layout.capacity - largest, hi=n_candidates)
        piece_lengths = [largest, lengths[n_fitting - 1]] if n_fitting else [largest]
        n_sequences = min(
            counts[length] // piece_lengths.count(length) for length in piece_lengths
        )
        layout.open(n_sequences, *piece_lengths)
        for length in piece_lengths:
            counts[length] -= n_sequences
            if not counts[length]:
                lengths.pop(bisect_left(lengths, length))


def plan_layout(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Return slot ranges, sorted by length, with exactly one slot per piece in ``histogram``."""
    layout = _Layout(capacity)
    _pair_large_pieces(
        layout,
        {length: count for length, count in histogram.items() if 3 * length > capacity},
    )
    for length in sorted(histogram, reverse=True):
        if 3 * length <= capacity:
            layout.best_fit(length, histogram[length])
    return sorted(layout.slots)


def _place(position: Column, slots: list[SlotRange]) -> Column:
    """Map a piece's zero-based ``position`` in length order to its ``(sequence_id, offset)``."""
    plan = SlotRange(*np.array(slots, np.int64).reshape(-1, len(SlotRange._fields)).T)
    range_starts = sizes_to_bounds(plan.n_sequences * plan.each)

    @arrow_udf("sequence_id long, offset long")
    def lookup_placement(positions: pa.Array) -> pa.Array:
        range_idx = (
            np.searchsorted(range_starts, positions.to_numpy(), side="right") - 1
        )
        sequence_idx, slot_idx = np.divmod(
            positions.to_numpy() - range_starts[range_idx], plan.each[range_idx]
        )
        return pa.StructArray.from_arrays(
            [
                plan.first_sequence[range_idx] + sequence_idx,
                plan.offset[range_idx] + slot_idx * plan.length[range_idx],
            ],
            ["sequence_id", "offset"],
        )

    return lookup_placement(position)


def pack_pieces(pieces_df: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps between pieces.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. All other
    columns are passed through, and their hash is the tie-breaker; duplicate rows get separate
    slots. Existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns
    an empty DataFrame.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    valid_length = when(col("length").between(1, capacity), col("length")).alias(
        "length"
    )
    tie_breaker = xxhash64(struct("*").cast("string")).alias("tie")
    with workspace(pieces_df.sparkSession) as stage:
        staged_df = stage(
            pieces_df.select(valid_length, tie_breaker, struct("*").alias("row"))
        )
        histogram = dict(staged_df.groupBy("length").count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length from 1 to {capacity}"
            )
        numbered_df = add_row_number(staged_df, ["length", "tie"], "position")
    placement = _place(col("position") - 1, plan_layout(histogram, capacity))
    return numbered_df.select("row", placement.alias("place")).select(
        "row.*", "place.*"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, token_ids, doc_ids, offsets)`` training rows."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "token_ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
