"""Tests for model-independent guarantees of walk-forward backtesting."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, when

from playtide.operators.backtesting import BacktestConfig, backtest_model, walk_forward
from playtide.operators.tuning import backtest_summary, window_sweep
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.spark import make_monthly_features

SERIES_VALUES = np.random.default_rng(5).uniform(1e5, 2e6, 40).tolist()


def test_fold_count_depends_on_window_size(spark):
    sweep_df = window_sweep(
        make_monthly_features(spark, {"A": SERIES_VALUES, "Short": SERIES_VALUES[:15]})
    )
    assert_same_rows(
        sweep_df.select("game_name", "window_rows", "folds"),
        [("A", 12, 25), ("A", 24, 13), ("A", 36, 1)],
    )


def test_future_values_do_not_leak_into_predictions(spark):
    games = {"as is": SERIES_VALUES, "changed": [*SERIES_VALUES[:30], *[7.0] * 10]}
    folds_df = backtest_model(
        make_monthly_features(spark, games), BacktestConfig(12, alpha=10)
    )
    counts_df = folds_df.groupBy("pos").agg(count_distinct("model"))
    first_changed = 28
    assert dict(counts_df.collect()) == {
        pos: 1 + (pos > first_changed) for pos in range(13, 38)
    }


def test_each_fold_gets_fresh_estimator_and_copy_of_training_data(spark):
    class MutatingEstimator:
        def __init__(self):
            self.seen = []

        def fit(self, features, target):
            self.seen.extend(target)
            features[:], target[:] = -1, -1

        def predict(self, features):
            return [sum(self.seen)]

    config = BacktestConfig(2, ["lag1"], estimator=MutatingEstimator())
    features = make_monthly_features(spark, {"A": range(7), "B": range(6)})
    folds_df = walk_forward(features, {"first": config, "second": config})
    assert_same_rows(
        folds_df.select("game_name", "pos", "first", "second"),
        [("A", 3, 7.0, 7.0), ("A", 4, 9.0, 9.0), ("B", 3, 7.0, 7.0)],
    )


def test_incomplete_rows_are_dropped_without_extending_window(spark):
    pos = col("pos")
    features = make_monthly_features(spark, {"A": range(12)}).with_columns(
        {"x": when(pos != 9, pos), "square": when(~pos.isin(4, 5), pos * pos)}
    )
    folds_df = backtest_model(
        features, BacktestConfig(3, ["x"], min_train=2), target="square"
    )
    # Folds 6 and 7 have only one complete training row each; fold 9 has a null feature.
    expected = [(4, None, 38 / 3), (5, None, 19.0), (8, 64, 62.0), (9, 81, None)]
    assert_same_rows(folds_df.select("pos", "y", "model"), expected)


def test_improvement_is_null_when_baseline_error_is_zero(spark):
    folds_df = backtest_model(
        make_monthly_features(spark, {"A": [5.5] * 20}), BacktestConfig(12)
    )
    assert collect_tuples(backtest_summary(folds_df)) == [
        ("A", 5, 0, 0, 0, 0, 0, 0, None)
    ]


@pytest.mark.parametrize(
    "options", [{"window": 0}, {"window": 2, "min_train": 3}, {"alpha": -1}]
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        BacktestConfig(**options)
