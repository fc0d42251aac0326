"""Pooled models trained on all series, which also cover games too new for a per-series model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    first,
    greatest,
    lag,
    least,
    lit,
    log1p,
)

from playtide.functions.metrics import mean_absolute_error, mean_squared_log_error
from playtide.operators.features import (
    NAIVE_FORECAST_COLUMN,
    SEASONAL_FEATURES,
    TARGET,
    TEST,
    TRAIN,
    VALIDATION,
    in_split,
)
from playtide.operators.holdout import scores
from playtide.operators.regression import (
    join_models,
    fit_linear,
    linear_prediction,
    model_columns,
)
from playtide.operators.series import SeriesSet

# Monthly log changes beyond this threshold indicate a shock, such as a launch or an outage.
# Shocks tend to revert while typical changes tend to persist, so they get separate weights.
_TYPICAL_CHANGE_LIMIT = 0.3
_MONTHS_PER_YEAR = 12
# Cap on the predicted log change, which keeps predictions finite for any input.
_MAX_CHANGE = 10.0
# Light regularization stabilizes the growth model when there are few training rows.
_GROWTH_RIDGE_ALPHA = 10.0
# Task completion order affects a weight's last digits; rounding makes runs reproducible.
_WEIGHT_DIGITS = 8


def pooled_linear_model(
    split_series: SeriesSet, features: Sequence[str] = SEASONAL_FEATURES
) -> DataFrame:
    """Fit one model on all training rows and evaluate it on the validation and test splits.

    The naive baseline's metrics are included for comparison.
    """
    model_df = fit_linear(split_series.rows.filter(in_split(TRAIN)), features, keys=())
    return (
        join_models(
            split_series.rows.filter(in_split(VALIDATION, TEST)), model_df, keys=()
        )
        .groupBy("split")
        .agg(
            first("n_rows").alias("n_train"),
            count("*").alias("n_rows"),
            *(first(name).alias(name) for name in model_columns(features)),
            *scores(linear_prediction(features)),
            *scores(col(NAIVE_FORECAST_COLUMN), "naive_"),
        )
        .filter(col("n_train").isNotNull())
    )


def _log_players(col_name: str) -> Column:
    return log1p(greatest(col(col_name), lit(0.0)))


def _clip(value: Column, limit: float) -> Column:
    return least(greatest(value, lit(-limit)), lit(limit))


def _build_growth_features(split_series: SeriesSet) -> tuple[DataFrame, list[str]]:
    """Return the rows with the log ``growth`` target and its features, and the feature names.

    Features use only earlier observations, which avoids target leakage.
    """

    def build_window_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier_growth": lag("last_growth", 1, 0.0).over(window),
            "year_ago_growth": lag("growth", _MONTHS_PER_YEAR, 0.0).over(window),
            "year_level": avg("level").over(
                window.rowsBetween(1 - _MONTHS_PER_YEAR, 0)
            ),
        }

    log_level = _log_players(NAIVE_FORECAST_COLUMN)
    base_columns = {
        "level": log_level,
        "growth": _log_players(TARGET) - log_level,
        "last_growth": log_level - _log_players("lag2"),
        "youth": 1 / col("pos"),
    }
    df = (
        split_series.with_columns(base_columns)
        .look_back(_MONTHS_PER_YEAR, build_window_features)
        .rows
    )
    df = df.withColumn("shortfall", col("year_level") - col("level"))
    change_features = ["last_growth", "earlier_growth", "year_ago_growth", "shortfall"]
    clipped_features = {
        f"ordinary_{name}": _clip(col(name), _TYPICAL_CHANGE_LIMIT)
        for name in change_features
    }
    features = [
        "level",
        "youth",
        "month_sin",
        "month_cos",
        *change_features,
        *clipped_features,
    ]
    return df.withColumns(clipped_features), features


def pooled_growth_forecast(split_series: SeriesSet) -> DataFrame:
    """Predict every validation and test row with a single pooled model of relative growth.

    Unlike raw player counts, growth is comparable across games of any size, so training
    rows can be pooled across series. Falls back to the naive forecast if there are no
    training rows.
    """
    features_df, features = _build_growth_features(split_series)
    fitted_df = fit_linear(
        features_df.filter(in_split(TRAIN)), features, "growth", (), _GROWTH_RIDGE_ALPHA
    )
    model_df = fitted_df.select(
        *(F.round(name, _WEIGHT_DIGITS).alias(name) for name in model_columns(features))
    )
    predicted_growth = _clip(
        coalesce(linear_prediction(features), lit(0.0)), _MAX_CHANGE
    )
    return join_models(
        features_df.filter(in_split(VALIDATION, TEST)), model_df, keys=()
    ).select(
        *split_series.keys,
        "pos",
        "date",
        "split",
        col(TARGET).alias("y"),
        col(NAIVE_FORECAST_COLUMN).alias("naive"),
        expm1(greatest(col("level") + predicted_growth, lit(0.0))).alias("prediction"),
    )


def growth_forecast_errors(predictions: DataFrame) -> DataFrame:
    """Compute MSLE and MAE per split for ``pooled_growth_forecast`` and the naive baseline."""
    actual = col("y")
    predicted = col("prediction")
    naive = col("naive")
    return predictions.groupBy("split").agg(
        count("*").alias("n_rows"),
        mean_squared_log_error(actual, predicted).alias("msle"),
        mean_squared_log_error(actual, naive).alias("naive_msle"),
        mean_absolute_error(actual, predicted).alias("mae"),
        mean_absolute_error(actual, naive).alias("naive_mae"),
    )
