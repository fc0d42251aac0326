"""Prediction intervals for next month's forecast, based on each game's walk-forward errors."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    isnull,
    lit,
    month,
    sequence,
    struct,
    when,
)

from playtide.functions.months import encode_cyclical_month
from playtide.operators.backtesting import (
    DEFAULT_WINDOW,
    BacktestConfig,
    backtest_model,
)
from playtide.operators.features import (
    NAIVE_FORECAST_COLUMN,
    TARGET,
    with_series_length,
)
from playtide.operators.series import SeriesSet
from playtide.sources.storage import materialize


def _append_next_month(rows: DataFrame) -> DataFrame:
    """Append a next-month row to each series, with seasonal features and a null target."""
    horizon = col("ahead")
    is_last = col("pos") == col("length")
    return (
        rows.withColumn("ahead", explode(sequence(lit(0), is_last.cast("int"))))
        .withColumns(
            {
                "pos": col("pos") + horizon,
                "date": add_months("date", horizon),
                NAIVE_FORECAST_COLUMN: when(
                    horizon == 0, col(NAIVE_FORECAST_COLUMN)
                ).otherwise(col(TARGET)),
                TARGET: when(horizon == 0, col(TARGET)),
            }
        )
        .withColumns(encode_cyclical_month(month("date")))
    )


def forecast_interval(
    feature_series: SeriesSet, window: int = DEFAULT_WINDOW, level: float = 0.95
) -> DataFrame:
    """Return each series' next-month seasonal forecast with a ``level`` prediction interval.

    As in conformal prediction, the half-width is the k-th smallest of the n absolute backtest
    errors, where k = ceil(level * (n + 1)). Series with fewer than k folds are omitted.
    """
    if not 0 < level < 1:
        raise ValueError(f"level must lie between 0 and 1, got {level}")
    coverage = Fraction(str(level))
    layout = feature_series.layout
    abs_error = F.abs(col("y") - col("model"))
    folds_df = backtest_model(
        with_series_length(feature_series).map_rows(_append_next_month),
        BacktestConfig(window),
    )
    folds_df = materialize(
        folds_df.select(
            *feature_series.keys, "date", "model", abs_error.alias("half_width")
        )
    )
    ranked_errors = SeriesSet.arrange(
        layout,
        [asc_nulls_last("half_width")],
        layout.short_rows(folds_df),
        layout.long_rows(folds_df),
    ).with_totals(
        folds=count("half_width"),
        next=F.max(when(isnull("half_width"), struct("date", "model"))),
    )
    forecast = col("next.model")
    half_width = col("half_width")
    quantile_rank = ceil((col("folds") + 1) * coverage.numerator / coverage.denominator)
    has_enough_folds = col("folds") >= math.ceil(coverage / (1 - coverage))
    return ranked_errors.rows.filter(
        has_enough_folds & (col("pos") == quantile_rank)
    ).select(
        *feature_series.keys,
        "next.date",
        "folds",
        forecast.alias("forecast"),
        half_width,
        (forecast - half_width).alias("band_low"),
        (forecast + half_width).alias("band_high"),
    )
