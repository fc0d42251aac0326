"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from playtide.operators.cleaning import DEFAULT_RULE
from playtide.operators.periods import filter_dated_rows

# 2**14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def approx_distinct(value: Column) -> Column:
    """Estimate the number of distinct non-null values with a HyperLogLog sketch."""
    # Hash first, because the sketch ignores empty strings.
    hashed = when(value.isNotNull(), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _HLL_BITS))


def approx_percentiles(value: Column, percentiles: Sequence[int]) -> list[Column]:
    """Return ``p<percentile>`` aggregates from one shared sketch, without interpolation."""
    sketch = percentile_approx(
        value, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return [sketch[index].alias(f"p{p}") for index, p in enumerate(percentiles)]


def approx_games_per_year(raw_df: DataFrame) -> DataFrame:
    """Return each year's exact count of dated rows and approximate distinct ID and name counts."""
    return (
        filter_dated_rows(raw_df)
        .groupBy(year("date").alias("year"))
        .agg(
            count("*").alias("n_rows"),
            approx_distinct(col("appid")).alias("approx_appids"),
            approx_distinct(col("game_name")).alias("approx_names"),
        )
    )


def approx_player_quantiles(
    raw_df: DataFrame,
    threshold: float = DEFAULT_RULE.threshold,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate yearly percentiles of monthly averages and count those reaching ``threshold``."""
    average = col("avg_players")
    return (
        filter_dated_rows(raw_df)
        .filter(average.isNotNull())
        .groupBy(year("date").alias("year"))
        .agg(
            count("*").alias("n_values"),
            count_if(average >= threshold).alias("n_active"),
            *approx_percentiles(average, percentiles),
        )
    )


def approx_error_quantiles(
    folds: DataFrame,
    forecast_cols: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of absolute percentage error per year and forecast column."""
    pct_error = F.abs((col("y") - col("forecast")) / col("y")) * 100
    return (
        folds.filter(col("y") != 0)
        .unpivot(["date", "y"], list(forecast_cols), "model", "forecast")
        .groupBy(year("date").alias("year"), "model")
        .agg(
            count(pct_error).alias("n_values"),
            *approx_percentiles(pct_error, percentiles),
        )
    )


def _misra_gries_summary(
    n_counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries summary, then its total row count keyed by a null name.

    Each count is underestimated by less than ``1 / n_counters`` of the partition's rows.
    """
    summary, n_rows = [], 0
    for batch in batches:
        n_rows += len(batch)
        batch_counts = pa.RecordBatch.from_struct_array(
            batch["game_name"].value_counts()
        )
        grouped = pa.Table.from_batches([*summary, batch_counts]).group_by(
            "values", use_threads=False
        )
        names, counts = grouped.aggregate([("counts", "sum")]).columns
        counts = counts.to_numpy()
        if len(counts) > n_counters:
            counts = counts - np.sort(counts)[-n_counters - 1]
        summary = (
            pa.table([names, counts], schema=batch_counts.schema)
            .filter(counts > 0)
            .to_batches()
        )
    yield from summary
    if n_rows:
        yield pa.record_batch([[None], [n_rows]], batch_counts.schema)


def approx_top_by_records(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the most frequent game names (heavy hitters) in a single scan.

    The result includes every name with at least ``min_share`` of the non-null names' rows, and
    none with less than half that. Each task keeps ``2 / min_share`` counters, so a count is
    underestimated by less than ``min_share / 2`` of the rows.
    """
    n_counters = math.ceil(2 / min_share)
    names = records.select("game_name").filter(col("game_name").isNotNull())
    return (
        names.mapInArrow(
            partial(_misra_gries_summary, n_counters), "values string, counts long"
        )
        .groupBy(col("values").alias("game_name"))
        .agg(F.sum("counts").alias("approx_records"))
        .orderBy(desc("approx_records"))
        .limit(n_counters + 1)
        .withColumn("n_total", F.max("approx_records").over(Window.partitionBy()))
        .filter(col("game_name").isNotNull())
        .filter(col("approx_records") / col("n_total") >= min_share / 2)
    )
