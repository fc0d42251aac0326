"""Skew-aware window operations over a table of many ordered series.

Lags, runs and training windows all depend on the preceding rows of a series. A window
partitioned by the series key needs only one shuffle, but sends each series to a single
task, and a hot key (a frequently collected game or a placeholder name) can hold a large share
of a table. ``SeriesSet`` therefore counts rows per key first and handles two cases separately:

* *Short* series, usually the vast majority, use plain windows and share one shuffle.
* *Long* series are numbered across range partitions and split into blocks by position. Each
  block overlaps the last rows of the previous one, so it can be processed independently.

Operators implement their logic once, using the methods below, and it applies to both cases.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    floor,
    lag,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from playtide.functions.numbers import all_not_null
from playtide.operators.ordering import (
    MIN_TASK_ROWS,
    Order,
    compute_num_partitions,
    add_row_number,
)
from playtide.sources.storage import materialize

# The default series key is the game name, so app IDs that share a name interleave in one series.
GAME_KEY = ("game_name",)

# Session config: a series with more rows than this is split across tasks.
MAX_ROWS_PER_TASK_CONF = "spark.playtide.series.maxRowsPerTask"
DEFAULT_MAX_ROWS = 65_536

# A single task sums a series' block sizes, so the block size grows to stay within this count.
_MAX_BLOCKS = 50_000


@dataclass(frozen=True)
class Layout:
    """Partitioning plan: the keys of the long series, and task counts for short and long series.

    ``long_keys`` is materialised, so Spark knows its size and broadcasts it only if it is small.
    """

    keys: tuple[str, ...]
    long_keys: DataFrame | None
    short_tasks: int
    long_tasks: int
    block_rows: int

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> "Layout":
        """Build a layout from per-series row counts, summing ``weight`` for pre-aggregated input."""
        spark = df.sparkSession
        max_rows = int(spark.conf.get(MAX_ROWS_PER_TASK_CONF, str(DEFAULT_MAX_ROWS)))
        length = col("_length")
        observation = Observation()
        long_keys = materialize(
            df.filter(all_not_null(keys))
            .groupBy(*keys)
            .agg(F.sum(weight or lit(1)).alias("_length"))
            .observe(
                observation,
                zeroifnull(F.sum(when(length > max_rows, length))).alias("long"),
                zeroifnull(F.sum(when(length <= max_rows, length))).alias("short"),
            )
            .filter(length > max_rows)
            .select(*keys)
        )
        n_long_rows, n_short_rows = observation.get.values()
        rows_per_task = min(max_rows, MIN_TASK_ROWS)
        return cls(
            tuple(keys),
            long_keys if n_long_rows else None,
            short_tasks=compute_num_partitions(spark, n_short_rows, rows_per_task),
            long_tasks=compute_num_partitions(spark, n_long_rows, rows_per_task),
            block_rows=max(rows_per_task, math.ceil(n_long_rows / _MAX_BLOCKS)),
        )

    def short_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of the short series, repartitioned by series key."""
        df = df.filter(all_not_null(self.keys))
        if self.long_keys is not None:
            df = df.join(self.long_keys, list(self.keys), "left_anti")
        return df.repartition(self.short_tasks, *self.keys)

    def long_rows(self, df: DataFrame) -> DataFrame | None:
        """Return the rows of the long series without repartitioning, or None if there are none."""
        if self.long_keys is None:
            return None
        return df.join(self.long_keys, list(self.keys), "left_semi")


@dataclass(frozen=True)
class SeriesSet:
    """Rows grouped into series, with a 1-based row number in the ``pos`` column.

    Each series in ``short`` is contained in a single partition.
    """

    layout: Layout
    short: DataFrame
    long: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Order) -> "SeriesSet":
        """Group ``df`` into ordered series, dropping null keys. Triggers a job to count rows."""
        layout = Layout.measure(df, keys)
        return cls.arrange(layout, order, layout.short_rows(df), layout.long_rows(df))

    @classmethod
    def arrange(
        cls,
        layout: Layout,
        order: Order,
        short: DataFrame,
        long: DataFrame | None = None,
    ) -> "SeriesSet":
        """Number rows already split by ``layout``, for callers that can split them more cheaply."""
        pos = (
            row_number()
            .over(Window.partitionBy(*layout.keys).orderBy(*order))
            .cast("long")
        )
        if long is not None:
            long = add_row_number(long, order, "pos", layout.keys, layout.long_tasks)
        return cls(layout, short.withColumn("pos", pos), long)

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns that identify a series."""
        return self.layout.keys

    @property
    def rows(self) -> DataFrame:
        """The union of the short and long series' rows."""
        return self.short if self.long is None else self.short.unionByName(self.long)

    def map_rows(self, transform: Callable[[DataFrame], DataFrame]) -> "SeriesSet":
        """Apply a row-wise ``transform``. It may truncate a series but must not leave gaps."""
        return self._each(transform, transform)

    def with_columns(self, columns: dict[str, Column]) -> "SeriesSet":
        """Add or replace columns that depend only on the current row."""
        return self.map_rows(lambda df: df.withColumns(columns))

    def with_totals(self, **aggregates: Column) -> "SeriesSet":
        """Add series-level aggregates to every row."""
        series_window = Window.partitionBy(*self.keys)

        def join_totals(df: DataFrame) -> DataFrame:
            agg_exprs = (
                aggregate.alias(name) for name, aggregate in aggregates.items()
            )
            totals = df.groupBy(*self.keys).agg(*agg_exprs)
            return df.drop(*aggregates).join(materialize(totals), list(self.keys))

        window_exprs = {
            name: aggregate.over(series_window)
            for name, aggregate in aggregates.items()
        }
        return self._each(lambda df: df.withColumns(window_exprs), join_totals)

    def look_back(
        self, lookback: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> "SeriesSet":
        """Add window columns that read at most ``lookback`` rows before the current row."""

        def process_long(df: DataFrame) -> DataFrame:
            df = self._blocks(df, lookback).withColumns(
                build_columns(self._in_order("_block"))
            )
            return df.filter(~col("_borrowed")).drop("_block", "_borrowed")

        return self._each(
            lambda df: df.withColumns(build_columns(self._in_order())), process_long
        )

    def with_complete_lags(
        self, value_col: str, lags: Mapping[str, int]
    ) -> "SeriesSet":
        """Add lags of ``value_col`` and drop rows where the value or any lag is missing.

        The remaining rows are renumbered.
        """

        def add_lags(df: DataFrame, window: WindowSpec, is_owned: Column) -> DataFrame:
            return (
                df.withColumns(
                    {name: lag(value_col, n).over(window) for name, n in lags.items()}
                )
                .filter(is_owned & all_not_null([value_col, *lags]))
                .withColumn("pos", row_number().over(window).cast("long"))
            )

        def process_long(df: DataFrame) -> DataFrame:
            blocks = self._blocks(df, max(lags.values()))
            offsets = materialize(
                self._complete_before_blocks(df, value_col, [*lags.values()])
            )
            numbered = add_lags(blocks, self._in_order("_block"), ~col("_borrowed"))
            return (
                numbered.join(offsets, [*self.keys, "_block"])
                .withColumn("pos", col("pos") + col("_offset"))
                .drop("_block", "_borrowed", "_offset")
            )

        return self._each(
            lambda df: add_lags(df, self._in_order(), lit(True)), process_long
        )

    def map_batches(
        self,
        lookback: int,
        batch_fn: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
        schema: StructType,
    ) -> DataFrame:
        """Stream the rows through ``batch_fn(batch, row_indices)`` in Arrow batches.

        Every row appears in the ``row_indices`` of exactly one call. In that batch it is
        preceded by the previous ``lookback`` rows of its series, or as many as exist.
        """

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            carryover = []
            for new_batch in batches:
                batch = pa.concat_batches([*carryover, new_batch])
                owned_indices = np.flatnonzero(
                    ~new_batch["_borrowed"].to_numpy(zero_copy_only=False)
                )
                yield batch_fn(batch, owned_indices + len(batch) - len(new_batch))
                carryover = [batch.slice(max(len(batch) - lookback, 0))]

        def process_short(df: DataFrame) -> DataFrame:
            df = df.withColumn("_borrowed", lit(False))
            return df.sortWithinPartitions(*self.keys, "pos").mapInArrow(
                process_batches, schema
            )

        def process_long(df: DataFrame) -> DataFrame:
            df = self._blocks(df, lookback)
            return df.sortWithinPartitions(*self.keys, "_block", "pos").mapInArrow(
                process_batches, schema
            )

        return self._each(process_short, process_long).rows

    @contextmanager
    def cached(self) -> Iterator["SeriesSet"]:
        """Persist the rows for reuse within the context, and unpersist them on exit."""
        self.map_rows(lambda df: df.persist())
        try:
            yield self
        finally:
            self.map_rows(lambda df: df.unpersist())

    def _each(self, short_fn: Callable, long_fn: Callable) -> "SeriesSet":
        long = None if self.long is None else long_fn(self.long)
        return replace(self, short=short_fn(self.short), long=long)

    def _in_order(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy("pos")

    def _block_size(self, lookback: int) -> int:
        return max(self.layout.block_rows, lookback)

    def _complete_before_blocks(
        self, df: DataFrame, value_col: str, lags: list[int]
    ) -> DataFrame:
        """Compute each block's ``_offset``, the number of complete rows in earlier blocks.

        A row is dropped if it is among the first ``max(lags)`` rows, or if its value or a lagged
        value is missing. Counting those needs no window, so only their positions are shuffled.
        """
        pos = col("pos")
        block_size = self._block_size(max(lags))
        is_missing = col("_missing")
        shifts = when(is_missing, lit([0, *lags])).otherwise(lit([0]))
        n_dropped = count_distinct(when(is_missing | (pos <= max(lags)), pos))
        running_total = F.sum("_kept").over(
            Window.partitionBy(*self.keys).orderBy("_block")
        )
        return (
            df.withColumn("_missing", ~all_not_null([value_col]))
            .withColumn("_shift", explode(shifts))
            .withColumn("pos", pos + col("_shift"))
            .groupBy(*self.keys, floor((pos - 1) / block_size).alias("_block"))
            .agg((block_size - n_dropped).alias("_kept"))
            .select(
                *self.keys, "_block", (running_total - col("_kept")).alias("_offset")
            )
        )

    def _blocks(self, df: DataFrame, lookback: int) -> DataFrame:
        """Repartition by block, copying each block's last ``lookback`` rows into the next.

        The copies are flagged with ``_borrowed``.
        """
        block_size = self._block_size(lookback)
        owner_block, last_block = (
            floor((col("pos") + shift - 1) / block_size) for shift in (0, lookback)
        )
        return (
            df.withColumn("_block", explode(sequence(owner_block, last_block)))
            .repartition(self.layout.long_tasks, *self.keys, "_block")
            .withColumn("_borrowed", col("_block") != owner_block)
        )
