"""Test the model queries against per-game NumPy reference fits."""

import numpy as np
import pytest

from playtide.plans import models, streams
from tests.support import records, series
from tests.support.compare import assert_same_rows
from tests.support.series import (
    FULL_FEATURES,
    LAG1_FEATURES,
    SEASONAL_FEATURES,
    compute_error_metrics,
    fit,
    predict,
    stored_series,
)


def assign_split(pos, length):
    return "test" if pos > length - 2 else "validation" if pos > length - 8 else "train"


def test_forecast_holdout(spark, data_dir):
    expected = series.compute_test_scores(stored_series(data_dir))
    assert_same_rows(models.forecast_holdout(spark, data_dir), expected, abs_=1e-6)


@pytest.mark.parametrize(
    ("query", "features"),
    [
        (models.validate_full, FULL_FEATURES),
        (models.validate_seasonal, SEASONAL_FEATURES),
    ],
)
def test_validation_scores(spark, data_dir, query, features):
    expected = []
    for name, train, validation, _ in series.split_trainable_series(
        stored_series(data_dir)
    ):
        model = fit(train, features)
        scores = compute_error_metrics(
            validation["y"], predict(model, validation, features)
        )
        expected.append((name, len(train), *model, *scores))
    assert_same_rows(query(spark, data_dir), expected, abs_=1e-6)


def expected_validation_errors(data_dir):
    for name, train, validation, _ in series.split_trainable_series(
        stored_series(data_dir)
    ):
        forecasts = {"naive": validation["lag1"]} | {
            model: predict(fit(train, features), validation, features)
            for model, features in [
                ("lag1", LAG1_FEATURES),
                ("seasonal", SEASONAL_FEATURES),
                ("full", FULL_FEATURES),
            ]
        }
        yield name, {
            model: compute_error_metrics(validation["y"], values)
            for model, values in forecasts.items()
        }


def test_compare_models(spark, data_dir):
    expected = [
        (name, model, *scores)
        for name, scores_by_model in expected_validation_errors(data_dir)
        for model, scores in scores_by_model.items()
    ]
    assert_same_rows(models.compare_models(spark, data_dir), expected, abs_=1e-6)


def test_select_best_model(spark, data_dir):
    expected = []
    for name, scores_by_model in expected_validation_errors(data_dir):
        maes = {model: scores[0] for model, scores in scores_by_model.items()}
        best_model = next(
            model for model, mae in maes.items() if mae <= min(maes.values()) + 1e-4
        )
        expected.append((name, *maes.values(), best_model))
    assert_same_rows(models.select_best_model(spark, data_dir), expected, abs_=1e-6)


def test_fit_linear(spark, data_dir):
    games = stored_series(data_dir).items()
    expected = [
        (name, len(rows), *fit(rows, SEASONAL_FEATURES))
        for name, rows in games
        if len(rows)
    ]
    assert_same_rows(models.fit_linear(spark, data_dir), expected, abs_=1e-6)


def test_score_stored_models(spark, data_dir):
    expected = []
    for name, rows in stored_series(data_dir).items():
        model = fit(rows[:-8], SEASONAL_FEATURES) if len(rows) > 8 else None
        predictions = (
            [None] * len(rows)
            if model is None
            else predict(model, rows, SEASONAL_FEATURES)
        )
        for pos, (row, prediction) in enumerate(zip(rows, predictions), 1):
            scored = prediction, None if prediction is None else row["y"] - prediction
            expected.append(
                (
                    name,
                    pos,
                    row["date"],
                    assign_split(pos, len(rows)),
                    row["y"],
                    *scored,
                )
            )
    assert_same_rows(models.score_stored_models(spark, data_dir), expected, abs_=1e-6)


def test_forecast_twelve_months(spark, data_dir):
    expected = [
        (name, *step)
        for name, rows in stored_series(data_dir).items()
        if len(rows) >= 12
        for step in series.forecast_months_ahead(rows, 12)
    ]
    assert_same_rows(
        models.forecast_twelve_months(spark, data_dir), expected, abs_=1e-6
    )


def test_stream_forecast_errors(spark, data_dir):
    readings = sorted(
        (row["scraped_at"], row["avg_players"], row["game_name"], row["month"])
        for row in records.read(data_dir, "raw_history")
        if None not in (row["game_name"], row["month"], row["avg_players"])
        and not np.isnan(row["avg_players"])
    )
    actuals = {(name, month): value for _, value, name, month in readings}
    expected = [
        (name, date, forecast, rows["y"][-1], actuals[name, f"{date:%B %Y}"])
        for name, rows in stored_series(data_dir).items()
        if len(rows) >= 12
        for _, date, forecast in series.forecast_months_ahead(rows, 1)
        if (name, f"{date:%B %Y}") in actuals
    ]
    assert expected
    assert_same_rows(
        streams.stream_forecast_errors(spark, data_dir), expected, abs_=1e-6
    )


def huber_loss(model, rows, delta):
    abs_errors = np.abs(rows["y"] - predict(model, rows, SEASONAL_FEATURES))
    return np.where(
        abs_errors <= delta, abs_errors**2 / 2, delta * (abs_errors - delta / 2)
    ).mean()


def fit_irls(rows, delta):
    design = np.column_stack(
        [np.ones(len(rows)), series.build_feature_matrix(rows, SEASONAL_FEATURES)]
    )
    model, loss = fit(rows, SEASONAL_FEATURES), np.inf
    while loss > (loss := huber_loss(model, rows, delta)):
        sqrt_weights = np.sqrt(
            delta / np.maximum(np.abs(rows["y"] - design @ model), delta)
        )
        model = np.linalg.lstsq(
            design * sqrt_weights[:, None], rows["y"] * sqrt_weights, rcond=1e-12
        )[0]
    return model


def test_robust_seasonal_fit(spark, data_dir):
    all_series, expected = stored_series(data_dir), []
    for name, rows in all_series.items():
        if len(rows) >= 12 and (delta := np.abs(rows["y"] - rows["lag1"]).mean()):
            min_loss = huber_loss(fit_irls(rows, delta), rows, delta)
            expected.append((name, len(rows), delta, min_loss, min_loss))

    fits = models.robust_seasonal_fit(spark, data_dir).collect()

    actual_losses = [
        huber_loss(np.array(row[4:]), all_series[row.game_name], row.delta)
        for row in fits
    ]
    assert_same_rows(
        [(*row[:4], loss) for row, loss in zip(fits, actual_losses)],
        expected,
        abs_=1e-7,
    )


def test_pooled_seasonal_model(spark, data_dir):
    def pool_rows(row_slice):
        return np.concatenate(
            [rows[row_slice] for rows in stored_series(data_dir).values()]
        )

    train, validation, test = map(
        pool_rows, [slice(-8), slice(-8, -2), slice(-2, None)]
    )
    model = fit(train, SEASONAL_FEATURES)
    expected = [
        (split, len(train), len(rows), *model)
        + compute_error_metrics(rows["y"], predict(model, rows, SEASONAL_FEATURES))
        + compute_error_metrics(rows["y"], rows["lag1"])
        for split, rows in [("validation", validation), ("test", test)]
    ]
    assert_same_rows(models.pooled_seasonal_model(spark, data_dir), expected, abs_=1e-6)


def test_pooled_learned_forecast_covers_holdout_rows(spark, data_dir):
    expected = [
        (name, pos, row["date"], assign_split(pos, len(rows)), row["y"], row["lag1"])
        for name, rows in stored_series(data_dir).items()
        for pos, row in enumerate(rows, 1)
        if pos > len(rows) - 8
    ]
    forecasts = models.pooled_learned_forecast(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in forecasts], expected)
    assert all(0 <= row.prediction < np.inf for row in forecasts)


def test_pooled_learned_forecast_outperforms_naive_baseline(spark, sample_dir):
    forecasts_df = models.pooled_learned_forecast(spark, sample_dir)
    y, naive, predicted = np.log1p(
        forecasts_df.select("y", "naive", "prediction").collect()
    ).T
    assert ((y - predicted) ** 2).mean() < 0.9 * ((y - naive) ** 2).mean()
