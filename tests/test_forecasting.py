"""Tests for features, splits, diagnostics and models on hand-computed and synthetic series."""

import math
from collections import Counter

import numpy as np
import pytest

from playtide.operators import diagnostics, holdout, pooled, regression
from playtide.operators.features import build_features, chronological_split
from playtide.operators.loading import load_tables
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.series import encode_month
from tests.support.spark import (
    AS_OF,
    create_df,
    make_monthly_features,
    make_monthly_records,
)


def random_walk(seed, length=40):
    return (
        1000 * np.exp(np.random.default_rng(seed).normal(0, 0.1, length).cumsum())
    ).tolist()


def test_lag_features_drop_first_three_rows(spark):
    features_df = make_monthly_features(spark, {"A": [10, 20, 30, 40, 50]}).rows
    actual_df = features_df.select(
        "pos", "avg_players", "lag1", "lag2", "ma3", "month_num"
    )
    assert sorted(collect_tuples(actual_df)) == [
        (1, 40, 30, 20, 20, 4),
        (2, 50, 40, 30, 30, 5),
    ]


def test_build_features_supports_name_filter_and_custom_keys(spark):
    tables = load_tables(
        make_monthly_records(spark, {"A": range(5), "B": range(6)}), AS_OF
    )
    assert build_features(*tables, names=["B"]).rows.count() == 3
    max_pos_df = (
        build_features(*tables, keys=["appid"]).rows.groupBy("appid").max("pos")
    )
    assert dict(max_pos_df.collect()) == {1: 2, 2: 3}


@pytest.mark.parametrize(
    ("months", "sizes", "expected"),
    [
        (40, (), {"train": 29, "validation": 6, "test": 2}),
        (40, (0, 10), {"train": 27, "test": 10}),
        (6, (), {"validation": 1, "test": 2}),
    ],
)
def test_splits_are_assigned_from_end_of_series(spark, months, sizes, expected):
    split = chronological_split(
        make_monthly_features(spark, {"A": range(months)}), *sizes
    )
    split_labels = [row.split for row in split.rows.orderBy("pos").collect()]
    assert split_labels == list(Counter(expected).elements())


def test_autocorrelations_of_linear_series(spark):
    series = make_monthly_features(spark, {"A": [0, 0, 0, 1, 2, 3, 4, 5]})
    actual_df = diagnostics.correlogram(series, n_lags=3).select("lag", "acf", "pacf")
    assert_same_rows(
        actual_df, [(0, 1.0, 1.0), (1, 0.4, 0.4), (2, -0.1, -13 / 42), (3, -0.4, None)]
    )


def test_recovers_known_seasonal_coefficients_and_forecasts_ahead(spark):
    values = [2e6]
    for month in range(2, 53):
        sin, cos = encode_month(month)
        values.append(3e5 + 0.7 * values[-1] + 4e4 * sin - 9e4 * cos)
    features = make_monthly_features(spark, {"A": values[:40]})

    scores = holdout.final_evaluation(chronological_split(features)).first()
    forecast_rows = regression.forecast_ahead(features).orderBy("horizon").collect()

    coefficients = scores.intercept, scores.w_lag1, scores.w_sin, scores.w_cos
    assert coefficients == pytest.approx((3e5, 0.7, 4e4, -9e4))
    assert scores.mae < 1e-6 < scores.naive_mae
    assert [row.forecast for row in forecast_rows] == pytest.approx(values[40:])


def test_holdout_rows_do_not_leak_into_weights(spark):
    values = random_walk(1)
    games = {"as is": values, "changed": [*values[:-2], 1.0, 1e7]}
    scores_df = holdout.final_evaluation(
        chronological_split(make_monthly_features(spark, games))
    )
    first, second = scores_df.select("intercept", "w_lag1", "w_sin", "w_cos").collect()
    assert first == pytest.approx(second, rel=1e-12)


def test_fit_linear_supports_grouped_and_global_models(spark, tiny_tasks):
    rows = [
        (key, float(x), slope * x + 1.0)
        for x in range(60)
        for key, slope in [(1, 2), (2, 4)]
    ]
    df = create_df(
        spark, "key int, x double, y double", [*rows, (1, None, 5), (3, 1, None)]
    )

    grouped_models_df = regression.fit_linear(df, ["x"], "y", ["key"])
    global_model_df = regression.fit_linear(df, ["x"], "y", [])
    predictions_df = regression.predict_linear(
        df.filter("x = 1"), grouped_models_df, ["x"], ["key"]
    )

    assert_same_rows(grouped_models_df, [(1, 60, 1.0, 2.0), (2, 60, 1.0, 4.0)])
    assert_same_rows(global_model_df, [(120, 1.0, 3.0)])
    assert_same_rows(
        predictions_df.select("key", "prediction"), [(1, 3.0), (2, 5.0), (3, None)]
    )


def collect_growth_predictions(spark, games):
    forecast_df = pooled.pooled_growth_forecast(
        chronological_split(make_monthly_features(spark, games))
    )
    return {(row.game_name, row.pos): row.prediction for row in forecast_df.collect()}


def test_growth_forecasts_do_not_leak_current_or_future_values(spark):
    games = {f"Game {seed}": random_walk(seed) for seed in range(5)}
    changed_games = {name: [*values[:-5], *[0.0] * 5] for name, values in games.items()}
    before = collect_growth_predictions(spark, games)
    after = collect_growth_predictions(spark, changed_games)
    first_changed = 37 - 4
    assert {key for key in before if before[key] == after[key]} == {
        key for key in before if key[1] <= first_changed
    }


def test_growth_forecasts_are_naive_without_training_rows_and_non_negative(spark):
    predictions = collect_growth_predictions(spark, {"Young": [1, 2, 30, -4, 5]})
    assert predictions == {("Young", 1): pytest.approx(30), ("Young", 2): 0}
    assert all(map(math.isfinite, predictions.values()))


def test_empty_validation_split_produces_no_validation_scores(spark):
    split = chronological_split(
        make_monthly_features(spark, {"A": range(20)}), n_validation=0
    )
    assert holdout.compare_models(split).collect() == []
    assert holdout.final_evaluation(split).first().n_fit == 15
