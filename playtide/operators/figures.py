"""Aggregate per-game forecast metrics into study-level summary metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, when

from playtide.functions.metrics import TIE_TOLERANCE, improvement_pct
from playtide.operators.features import with_series_length
from playtide.operators.series import SeriesSet


def pooled_metrics(n_rows: Column) -> list[Column]:
    """Return aggregate expressions that pool per-game error metrics, weighted by ``n_rows``.

    Games whose ``n_rows`` is null are excluded.
    """

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(value * n_rows), F.sum(n_rows))

    def build_error_metrics(prefix: str) -> list[Column]:
        return [
            weighted_mean(col(f"{prefix}mae")).alias(f"{prefix}mae"),
            sqrt(weighted_mean(col(f"{prefix}rmse") ** 2)).alias(f"{prefix}rmse"),
            weighted_mean(col(f"{prefix}mape")).alias(f"{prefix}mape"),
        ]

    beats_baseline = col("naive_mae") - col("mae") > TIE_TOLERANCE
    return [
        count(n_rows).alias("n_games"),
        F.sum(n_rows).alias("n_rows"),
        *build_error_metrics(""),
        *build_error_metrics("naive_"),
        count(when(beats_baseline, n_rows)).alias("games_better"),
    ]


def summarize_study_metrics(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``pooled_metrics`` and the median improvement over the naive forecast per ``keys``.

    The median over games is exact. It uses distributed row numbering instead of collecting them.
    """
    improvement = improvement_pct(col("mae"), col("naive_mae")).alias("gain")
    ranked_series = with_series_length(
        SeriesSet.of(metrics_df.select(*keys, improvement).dropna(), keys, ["gain"])
    )
    medians_df = (
        ranked_series.rows.filter(F.abs(2 * col("pos") - col("length") - 1) <= 1)
        .groupBy(*keys)
        .agg(avg("gain").alias("median_improvement_pct"))
    )
    pooled_df = metrics_df.groupBy(*keys).agg(*pooled_metrics(col("n_rows")))
    return pooled_df.join(medians_df, list(keys), "left")
