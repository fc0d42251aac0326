"""Robust linear regression with Huber loss, which downweights launch spikes and outages."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at
from pyspark.sql.types import ArrayType, DoubleType, StructType

from playtide.functions import huber, least_squares
from playtide.functions.batches import (
    append_columns,
    from_list_array,
    find_group_starts,
    to_list_array,
    to_matrix,
    align_batches_to_groups,
    append_double_fields,
)
from playtide.functions.huber import HuberProblem
from playtide.functions.numbers import all_not_null
from playtide.operators.features import NAIVE_FORECAST_COLUMN, SEASONAL_FEATURES, TARGET
from playtide.operators.moments import MomentAggregation
from playtide.operators.regression import MIN_SEASONAL_ROWS, model_columns
from playtide.operators.series import SeriesSet
from playtide.sources.storage import iterate, staged


def fit_robust(
    series: SeriesSet,
    features: Sequence[str] = SEASONAL_FEATURES,
    min_rows: int = MIN_SEASONAL_ROWS,
) -> DataFrame:
    """Fit one linear model per series by minimising the mean Huber ``loss``.

    The loss is quadratic up to ``delta``, the series' mean absolute row-to-row change, and
    linear beyond it. Constant series and those with fewer than ``min_rows`` rows get no model.
    """
    fitter = _HuberFitter(series.keys, features)
    required_cols = [*series.keys, *fitter.columns]
    series = series.with_columns(
        {"change": F.abs(col(TARGET) - col(NAIVE_FORECAST_COLUMN))}
    ).map_rows(lambda df: df.filter(all_not_null(required_cols)).select(*required_cols))
    models = fitter.within_tasks(series.short)
    if series.long is not None:
        models = models.unionByName(fitter.across_tasks(series.long))
    return models.filter((col("n_rows") >= min_rows) & (col("delta") > 0))


@dataclass(frozen=True)
class _HuberFitter:
    """Runs the same Huber optimiser either locally within a task or as a distributed job."""

    keys: Sequence[str]
    features: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return [*self.features, TARGET, "change"]

    @property
    def width(self) -> int:
        return len(self.features) + 1

    def within_tasks(self, df: DataFrame) -> DataFrame:
        """Fit short series within their partitions, vectorised over each Arrow batch."""

        def fit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            starts = find_group_starts(batch, self.keys)
            values = to_matrix(batch, self.columns)
            problem = self._problem(least_squares.compute_moments(values, starts))
            group_ids = np.repeat(np.arange(len(starts)), problem.moments.count)

            def compute_sums(theta: np.ndarray, is_active: np.ndarray) -> np.ndarray:
                row_mask = is_active[group_ids]
                return problem.sums(theta, values[:-1, row_mask], group_ids[row_mask])

            return self._models(batch, starts, problem, problem.minimise(compute_sums))

        return df.sortWithinPartitions(*self.keys).mapInArrow(
            lambda batches: map(fit_batch, align_batches_to_groups(batches, self.keys)),
            self._schema(df),
        )

    def across_tasks(self, df: DataFrame) -> DataFrame:
        """Fit all long series together, with one distributed pass over their rows per iteration.

        Each series' optimiser state is one row of a state table, which is joined to the
        series' rows packed into chunks.
        """
        keys = list(self.keys)
        is_active = element_at("state", -1) > 0
        elementwise_sum = array(
            *(F.sum(col("sums")[i]) for i in range(huber.count_sum_terms(self.width)))
        )

        def update_states(states: DataFrame) -> DataFrame:
            partial_sums = self._map(
                chunks.join(states.filter(is_active), keys), self._sum_chunks, "sums"
            )
            totals = (
                partial_sums.groupBy(*keys)
                .agg(elementwise_sum.alias("sums"))
                .join(states, keys)
            )
            return self._map(totals, self._advance, "state").union(
                states.filter(~is_active)
            )

        def extract_models(batch: pa.RecordBatch) -> pa.RecordBatch:
            problem, state = self._state(batch)
            return self._models(
                batch, np.arange(len(batch)), problem, problem.solution(state)
            )

        with staged(self._map(df, self._pack_chunks, "chunk")) as chunks:
            states = iterate(
                self._start(df),
                update_states,
                lambda state_df: state_df.filter(is_active).isEmpty(),
            )
        return states.mapInArrow(
            lambda batches: map(extract_models, batches), self._schema(df)
        )

    def _map(self, df: DataFrame, batch_fn: Callable, output_col: str) -> DataFrame:
        """Apply ``batch_fn`` per batch and return the selected rows' keys with its double arrays."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_indices, values = batch_fn(batch)
                yield batch.select(self.keys).take(row_indices).append_column(
                    output_col, values
                )

        schema = StructType([*df.select(*self.keys).schema]).add(
            output_col, ArrayType(DoubleType())
        )
        return df.mapInArrow(process_batches, schema)

    def _start(self, df: DataFrame) -> DataFrame:
        def build_initial_state(moments: least_squares.Moments) -> np.ndarray:
            problem = self._problem(moments)
            return huber.serialize_state(problem, problem.start()).T

        state_cols = [f"_state{i}" for i in range(huber.get_state_size(self.width))]
        states = MomentAggregation(self.keys, self.columns).apply(
            df, state_cols, build_initial_state
        )
        return states.select(*self.keys, array(*state_cols).alias("state"))

    def _pack_chunks(self, batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        starts = find_group_starts(batch, self.keys)
        values = to_matrix(batch, self.columns[:-1])
        offsets = np.append(starts, len(batch)).astype(np.int32) * self.width
        return starts, pa.ListArray.from_arrays(offsets, values.T.ravel())

    def _sum_chunks(self, batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        problem, state = self._state(batch)
        values = batch["chunk"].flatten().to_numpy().reshape(-1, self.width).T
        chunk_ids = batch["chunk"].value_parent_indices().to_numpy()[:: self.width]
        return np.arange(len(batch)), to_list_array(
            problem.sums(state.trial, values, chunk_ids)
        )

    def _advance(self, batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        problem, state = self._state(batch)
        state = problem.advance(state, from_list_array(batch["sums"]))
        return np.arange(len(batch)), to_list_array(
            huber.serialize_state(problem, state)
        )

    def _state(self, batch: pa.RecordBatch) -> tuple[HuberProblem, huber.SearchState]:
        return huber.deserialize_state(from_list_array(batch["state"]), self.width)

    def _problem(self, moments: least_squares.Moments) -> HuberProblem:
        return HuberProblem.of(moments.select(range(self.width)), moments.mean[:, -1])

    def _outputs(self) -> list[str]:
        return ["delta", "loss", *model_columns(self.features)]

    def _schema(self, df: DataFrame) -> StructType:
        key_schema = StructType([df.schema[key] for key in self.keys])
        return append_double_fields(key_schema.add("n_rows", "long"), self._outputs())

    def _models(
        self, batch, row_indices, problem: HuberProblem, solution: np.ndarray
    ) -> pa.RecordBatch:
        outputs = dict(zip(self._outputs(), [problem.delta, *solution.T]))
        return append_columns(
            batch, self.keys, row_indices, {"n_rows": problem.moments.count, **outputs}
        )
