"""Two-phase aggregation of least-squares moments.

Each task streams its rows into one small partial aggregate per key, and only those are
shuffled and merged. No group is ever held in memory, regardless of its size.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from playtide.functions import least_squares
from playtide.functions.batches import (
    append_columns,
    from_list_array,
    find_group_starts,
    to_list_array,
    to_matrix,
    append_double_fields,
)
from playtide.functions.least_squares import Moments
from playtide.functions.numbers import all_not_null

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class MomentAggregation:
    """Aggregates the moments of ``columns`` by ``keys``, skipping rows with a null in either.

    If ``keys`` is empty, all rows form a single group.
    """

    keys: Sequence[str]
    columns: Sequence[str]

    def apply(
        self,
        df: DataFrame,
        outputs: Sequence[str],
        finalize: Callable[[Moments], Sequence[np.ndarray]],
    ) -> DataFrame:
        """Return each group's keys, ``n_rows`` and the ``outputs`` computed by ``finalize``."""

        def aggregate_final(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in self._combine_runs(batches):
                moments = self._unpack(batch)
                output_columns = {
                    "n_rows": moments.count,
                    **dict(zip(outputs, finalize(moments))),
                }
                yield append_columns(
                    batch, self.keys, np.arange(len(batch)), output_columns
                )

        schema = append_double_fields(
            self._key_schema(df).add("n_rows", "long"), outputs
        )
        return self._partials(df).mapInArrow(aggregate_final, schema)

    def _partials(self, df: DataFrame) -> DataFrame:
        """Compute one partial aggregate per task and key, then repartition by key.

        Without keys, all partial aggregates go to a single partition.
        """

        def aggregate_partial(batches: Batches) -> Iterator[pa.RecordBatch]:
            return self._combine_runs(map(self._summarise_runs, batches))

        def sort_by_keys(input_df: DataFrame) -> DataFrame:
            return input_df.sortWithinPartitions(*self.keys) if self.keys else input_df

        required_columns = list(dict.fromkeys([*self.keys, *self.columns]))
        schema = self._key_schema(df).add("_moments", ArrayType(DoubleType()))
        partials_df = sort_by_keys(
            df.filter(all_not_null(required_columns)).select(*required_columns)
        ).mapInArrow(aggregate_partial, schema)
        return sort_by_keys(
            partials_df.repartition(*self.keys)
            if self.keys
            else partials_df.repartition(1)
        )

    def _key_schema(self, df: DataFrame) -> StructType:
        return StructType([df.schema[key] for key in self.keys])

    def _summarise_runs(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        group_starts = find_group_starts(batch, self.keys)
        moments = least_squares.compute_moments(
            to_matrix(batch, self.columns), group_starts
        )
        return append_columns(
            batch, self.keys, group_starts, _serialize_moments(moments)
        )

    def _combine_runs(self, partial_batches: Batches) -> Iterator[pa.RecordBatch]:
        """Merge consecutive partial aggregates of a key, including across batch boundaries."""
        carryover = []
        for incoming in partial_batches:
            batch = pa.concat_batches(
                [*(previous.cast(incoming.schema) for previous in carryover), incoming]
            )
            group_starts = find_group_starts(batch, self.keys)
            moments = least_squares.merge_moments(self._unpack(batch), group_starts)
            merged = append_columns(
                batch, self.keys, group_starts, _serialize_moments(moments)
            )
            if len(merged) > 1:
                yield merged[:-1]
            carryover = [merged[-1:]]
        yield from carryover

    def _unpack(self, batch: pa.RecordBatch) -> Moments:
        n_columns = len(self.columns)
        count, mean, root = np.split(
            from_list_array(batch["_moments"]), [1, 1 + n_columns], axis=1
        )
        return Moments(
            count[:, 0].astype(np.int64), mean, root.reshape(-1, n_columns, n_columns)
        )


def _serialize_moments(moments: Moments) -> Mapping[str, pa.ListArray]:
    flat_roots = moments.root.reshape(len(moments.count), -1)
    return {
        "_moments": to_list_array(
            np.column_stack([moments.count, moments.mean, flat_roots])
        )
    }
