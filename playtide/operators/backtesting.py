"""Walk-forward backtests: predict each row from a model fitted to the preceding window."""

import copy
import statistics
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import array, avg, col, inline, lag, lit, struct

from playtide.functions import least_squares
from playtide.functions.batches import append_columns, to_matrix, append_double_fields
from playtide.operators.features import (
    NAIVE_FORECAST_COLUMN,
    SEASONAL_FEATURES,
    TARGET,
    with_series_length,
)
from playtide.operators.series import SeriesSet

DEFAULT_WINDOW = 24
DEFAULT_WINDOWS = (12, 24, 36)
DEFAULT_ALPHA = 10.0


class Estimator(Protocol):
    """A scikit-learn-style model. Features are NumPy arrays of shape (n_samples, n_features)."""

    def fit(self, features: np.ndarray, target: np.ndarray) -> object:
        """Fit the model to a fold's training rows."""

    def predict(self, features: np.ndarray) -> Sequence[float]:
        """Return one prediction per row, or NaN where there is no prediction."""


class MedianRatio:
    """Predicts the first feature multiplied by the median target-to-feature ratio."""

    ratio = np.nan

    def fit(self, features: np.ndarray, target: np.ndarray) -> "MedianRatio":
        """Compute the median ratio over the rows whose first feature is nonzero."""
        ratios = [y / x for x, y in zip(features[:, 0].tolist(), target.tolist()) if x]
        self.ratio = statistics.median(ratios) if ratios else np.nan
        return self

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Scale the first feature by the ratio."""
        return features[:, 0] * self.ratio


@dataclass(frozen=True)
class BacktestConfig:
    """Model and training window settings for a backtest.

    Each fold fits a fresh copy of ``estimator`` if one is given. Otherwise it uses least
    squares or, if ``alpha`` is positive, ridge on features standardised within the fold.
    Rows with missing values are dropped without extending the window, and folds with fewer
    than ``min_train`` remaining rows are skipped.
    """

    window: int = DEFAULT_WINDOW
    features: Sequence[str] = SEASONAL_FEATURES
    alpha: float = 0.0
    estimator: Estimator | None = None
    min_train: int = 1

    def __post_init__(self):
        if not 1 <= self.min_train <= self.window:
            raise ValueError(
                f"need 1 <= min_train <= window, got {self.min_train}, {self.window}"
            )
        if self.alpha < 0:
            raise ValueError(f"alpha must not be negative, got {self.alpha}")


class _Folds:
    """The folds in a batch: test row indices (``rows``) and concatenated training rows."""

    def __init__(
        self, values: np.ndarray, rows: np.ndarray, window: int, min_train: int
    ):
        train_idx = rows[:, np.newaxis] + np.arange(-window, 0)
        is_complete = ~np.isnan(values).any(axis=0)[train_idx]
        train_sizes = is_complete.sum(axis=1)
        has_min_train = train_sizes >= min_train
        self.rows = rows[has_min_train]
        self._ends = np.cumsum(train_sizes[has_min_train])
        self._starts = self._ends - train_sizes[has_min_train]
        self._training = values.take(
            train_idx[is_complete & has_min_train[:, np.newaxis]], axis=1
        )
        self._test = values[:-1, self.rows].T

    @cached_property
    def _moments(self) -> least_squares.Moments:
        return least_squares.compute_moments(self._training, self._starts)

    def predict(self, config: BacktestConfig) -> np.ndarray:
        """Return one prediction per fold, or NaN where the test row is missing a feature."""
        if not len(self.rows):
            return np.empty(0)
        if config.estimator is not None:
            return np.array(list(self._predict_each(config.estimator)), dtype=float)
        intercept, weights = least_squares.solve(self._moments, config.alpha)
        return intercept + (weights * self._test).sum(axis=1)

    def _predict_each(self, estimator: Estimator) -> Iterator[float]:
        features = self._training[:-1].T.copy()
        target = self._training[-1].copy()
        test_rows = self._test[:, np.newaxis].copy()
        is_incomplete = np.isnan(self._test).any(axis=1)
        for start, end, test_row, skip in zip(
            self._starts, self._ends, test_rows, is_incomplete
        ):
            if skip:
                yield np.nan
                continue
            model = copy.deepcopy(estimator)
            model.fit(features[start:end], target[start:end])
            yield model.predict(test_row)[0]


def walk_forward(
    features: SeriesSet,
    configs: Mapping[str, BacktestConfig],
    target: str = TARGET,
    only: Column | None = None,
) -> DataFrame:
    """Backtest several configs in one pass over the series.

    Returns each row that is a test row for at least one config, with the keys, ``pos``,
    ``date``, the target as ``y``, the ``naive`` forecast, and a prediction column named after
    each config. ``only`` filters the rows to predict without affecting the training rows.
    """
    passthrough_cols = [*features.keys, "pos", "date", "y", "naive"]
    feature_cols = [name for config in configs.values() for name in config.features]
    should_predict = lit(True) if only is None else only
    derived_cols = {
        "y": col(target),
        "naive": col(NAIVE_FORECAST_COLUMN),
        "_wanted": should_predict,
    }
    series = features.with_columns(derived_cols).map_rows(
        lambda rows: rows.select(
            *dict.fromkeys([*passthrough_cols, *feature_cols, "_wanted"])
        )
    )

    def predict_batch(batch: pa.RecordBatch, test_idx: np.ndarray) -> pa.RecordBatch:
        test_idx = test_idx[
            batch["_wanted"].fill_null(False).to_numpy(zero_copy_only=False)[test_idx]
        ]
        pos = batch["pos"].to_numpy()[test_idx]

        @cache
        def build_folds(window: int, min_train: int, *feature_names: str) -> _Folds:
            return _Folds(
                to_matrix(batch, [*feature_names, "y"]),
                test_idx[pos > window],
                window,
                min_train,
            )

        predictions = np.full((len(configs), len(batch)), np.nan)
        has_fold = np.zeros(len(batch), dtype=bool)
        for config, prediction in zip(configs.values(), predictions):
            folds = build_folds(config.window, config.min_train, *config.features)
            prediction[folds.rows] = folds.predict(config)
            has_fold[folds.rows] = True
        rows = np.flatnonzero(has_fold)
        return append_columns(
            batch, passthrough_cols, rows, dict(zip(configs, predictions[:, rows]))
        )

    schema = append_double_fields(
        series.short.select(*passthrough_cols).schema, configs
    )
    return series.map_batches(
        max(config.window for config in configs.values()), predict_batch, schema
    )


def backtest_model(
    features: SeriesSet,
    config: BacktestConfig,
    target: str = TARGET,
    only: Column | None = None,
) -> DataFrame:
    """Backtest one config, returning ``y`` and the ``model`` and ``naive`` forecasts per fold."""
    folds = walk_forward(features, {"model": config}, target, only)
    return folds.select(*features.keys, "pos", "date", "y", "model", "naive")


def backtest_tail(
    features: SeriesSet, config: BacktestConfig, n: int = 5, target: str = TARGET
) -> DataFrame:
    """Backtest the last ``n`` rows of each series without fitting earlier folds."""
    rows_remaining = col("length") - col("pos")
    tails = with_series_length(features).map_rows(
        lambda rows: rows.filter(rows_remaining < n + config.window)
    )
    return backtest_model(tails, config, target, only=rows_remaining < n)


def build_sliding_folds(
    features: SeriesSet, windows: Sequence[int] = DEFAULT_WINDOWS
) -> DataFrame:
    """Return the folds for each window size, with their training date range and mean target."""

    def build_fold_columns(window_spec: WindowSpec) -> dict[str, Column]:
        folds = [
            struct(
                lit(size).alias("window_rows"),
                "pos",
                col("date").alias("fold_date"),
                lag("date", size).over(window_spec).alias("train_start"),
                lag("date").over(window_spec).alias("train_end"),
                avg(TARGET)
                .over(window_spec.rowsBetween(-size, -1))
                .alias("train_mean"),
            )
            for size in windows
        ]
        return {"folds": array(*folds)}

    folds_df = features.look_back(max(windows), build_fold_columns).rows
    return folds_df.select(*features.keys, inline("folds")).filter("pos > window_rows")
