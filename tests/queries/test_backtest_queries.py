"""Test the backtest queries against a NumPy reference that fits one model per fold."""

from collections import defaultdict

import numpy as np

from playtide.plans import backtests, models
from tests.support import series
from tests.support.compare import assert_same_rows
from tests.support.series import LAG1_FEATURES, SEASONAL_FEATURES, compute_error_metrics


def expected_fold_rows(data_dir, alpha=0, last=None):
    return [
        (name, pos, row["date"], row["y"], prediction, row["lag1"])
        for name, (rows, predictions) in series.backtests(
            data_dir, 24, SEASONAL_FEATURES, alpha
        ).items()
        for pos, (row, prediction) in enumerate(zip(rows, predictions), 25)
        if last is None or pos > 24 + len(rows) - last
    ]


def test_backtest_seasonal(spark, data_dir):
    assert_same_rows(
        backtests.backtest_seasonal(spark, data_dir),
        expected_fold_rows(data_dir),
        abs_=1e-6,
    )


def test_backtest_tail(spark, data_dir):
    expected = expected_fold_rows(data_dir, last=5)
    assert_same_rows(backtests.backtest_tail(spark, data_dir), expected, abs_=1e-6)


def test_backtest_ridge(spark, data_dir):
    expected = expected_fold_rows(data_dir, alpha=10)
    assert_same_rows(backtests.backtest_ridge(spark, data_dir), expected, abs_=1e-6)


def expected_backtest_summaries(data_dir, window, features=SEASONAL_FEATURES, alpha=0):
    for name, (rows, predictions) in series.backtests(
        data_dir, window, features, alpha
    ).items():
        model_metrics = compute_error_metrics(rows["y"], predictions)
        naive_metrics = compute_error_metrics(rows["y"], rows["lag1"])
        improvement_pct = (
            100 * (naive_metrics[0] - model_metrics[0]) / naive_metrics[0]
            if naive_metrics[0]
            else None
        )
        yield name, len(rows), *model_metrics, *naive_metrics, improvement_pct


def test_backtest_summary(spark, data_dir):
    expected = expected_backtest_summaries(data_dir, 24)
    assert_same_rows(backtests.backtest_summary(spark, data_dir), expected, abs_=1e-6)


def test_window_sweep(spark, data_dir):
    expected = [
        (name, window, *metrics)
        for window in (12, 24, 36)
        for name, *metrics in expected_backtest_summaries(data_dir, window)
    ]
    assert_same_rows(backtests.window_sweep(spark, data_dir), expected, abs_=1e-6)


def test_backtest_suite(spark, data_dir):
    configs = [("seasonal", window, SEASONAL_FEATURES, 0) for window in (12, 24, 36)]
    configs += [("lag1", 24, LAG1_FEATURES, 0), ("ridge", 24, SEASONAL_FEATURES, 10)]
    expected = [
        (name, model, window, *metrics)
        for model, window, *params in configs
        for name, *metrics in expected_backtest_summaries(data_dir, window, *params)
    ]
    assert_same_rows(backtests.backtest_suite(spark, data_dir), expected, abs_=1e-6)


def test_ridge_alpha_sweep(spark, data_dir):
    expected = [
        (name, alpha, len(rows), *compute_error_metrics(rows["y"], predictions))
        for alpha in (1, 10, 100)
        for name, (rows, predictions) in series.backtests(
            data_dir, 24, SEASONAL_FEATURES, alpha
        ).items()
    ]
    assert_same_rows(backtests.ridge_alpha_sweep(spark, data_dir), expected, abs_=1e-6)


def test_select_best_window(spark, data_dir):
    runs = {
        window: series.backtests(data_dir, window, SEASONAL_FEATURES, 0)
        for window in (12, 24, 36)
    }
    expected = []
    for name, (rows, _) in runs[36].items():
        aligned_predictions = {
            window: run[name][1][-len(rows) :] for window, run in runs.items()
        }
        maes = {
            window: compute_error_metrics(rows["y"], predictions)[0]
            for window, predictions in aligned_predictions.items()
        }
        best_window = min(
            window for window, mae in maes.items() if mae <= min(maes.values()) + 1e-4
        )
        expected.append(
            (
                name,
                len(rows),
                *maes.values(),
                compute_error_metrics(rows["y"], rows["lag1"])[0],
                best_window,
            )
        )
    assert_same_rows(backtests.select_best_window(spark, data_dir), expected, abs_=1e-6)


def test_backtest_error_by_month(spark, data_dir):
    errors_by_month = defaultdict(list)
    for name, _, date, y, prediction, naive_prediction in expected_fold_rows(data_dir):
        errors_by_month[date].append(
            (name, abs(y - prediction), abs(y - naive_prediction))
        )
    expected = []
    for date, folds in errors_by_month.items():
        names, model_errors, naive_errors = zip(*folds)
        n_wins = int((np.subtract(naive_errors, model_errors) > 1e-4).sum())
        expected.append(
            (
                date,
                len(folds),
                len(set(names)),
                np.mean(model_errors),
                np.mean(naive_errors),
                n_wins,
            )
        )
    assert_same_rows(
        backtests.backtest_error_by_month(spark, data_dir), expected, abs_=1e-6
    )


def test_backtest_custom_estimator(spark, data_dir):
    expected = []
    for name, rows in series.stored_series(data_dir).items():
        for index, row in enumerate(rows[12:], 12):
            window = rows[index - 12 : index]
            valid_pairs = [
                pair
                for pair in zip(window["peak"], window["lag1"])
                if pair[0] is not None
            ]
            ratios = [peak / lag1 for peak, lag1 in valid_pairs if lag1]
            prediction = row["lag1"] * np.median(ratios) if ratios else None
            if len(valid_pairs) >= 3:
                expected.append(
                    (name, index + 1, row["date"], row["peak"], prediction, row["lag1"])
                )
    assert_same_rows(backtests.backtest_custom_estimator(spark, data_dir), expected)


def test_forecast_interval(spark, data_dir):
    expected = []
    for name, (rows, predictions) in series.backtests(
        data_dir, 24, SEASONAL_FEATURES, 0
    ).items():
        if len(rows) >= 19:
            half_width = np.sort(np.abs(rows["y"] - predictions))[
                -(-19 * (len(rows) + 1) // 20) - 1
            ]
            [(_, date, forecast)] = series.forecast_months_ahead(
                series.stored_series(data_dir)[name][-24:], 1
            )
            expected.append(
                (
                    name,
                    date,
                    len(rows),
                    forecast,
                    half_width,
                    forecast - half_width,
                    forecast + half_width,
                )
            )
    assert_same_rows(backtests.forecast_interval(spark, data_dir), expected, abs_=1e-6)


def test_forecast_study_report(spark, data_dir):
    results = defaultdict(list)
    for _, train, validation, test in series.split_trainable_series(
        series.stored_series(data_dir)
    ):
        for model, features in [
            ("lag1", LAG1_FEATURES),
            ("seasonal", SEASONAL_FEATURES),
            ("full", series.FULL_FEATURES),
        ]:
            predictions = series.predict(
                series.fit(train, features), validation, features
            )
            results["validation", model, 0].append((validation, predictions))
        final_model = series.fit(np.concatenate([train, validation]), SEASONAL_FEATURES)
        results["test", "seasonal", 0].append(
            (test, series.predict(final_model, test, SEASONAL_FEATURES))
        )
    configs = [("seasonal", window, SEASONAL_FEATURES, 0) for window in (12, 24, 36)]
    for model, *params in [
        *configs,
        ("lag1", 24, LAG1_FEATURES, 0),
        ("ridge", 24, SEASONAL_FEATURES, 10),
    ]:
        results["backtest", model, params[0]] = list(
            series.backtests(data_dir, *params).values()
        )

    def aggregate_metrics(game_results):
        rows, predictions = map(np.concatenate, zip(*game_results))
        maes = [
            (
                compute_error_metrics(r["y"], p)[0],
                compute_error_metrics(r["y"], r["lag1"])[0],
            )
            for r, p in game_results
        ]
        return (
            *(
                len(game_results),
                len(rows),
                *compute_error_metrics(rows["y"], predictions),
            ),
            *compute_error_metrics(rows["y"], rows["lag1"]),
            sum(bool(naive_mae - mae > 1e-4) for mae, naive_mae in maes),
            np.median(
                [
                    100 * (naive_mae - mae) / naive_mae
                    for mae, naive_mae in maes
                    if naive_mae
                ]
            ),
        )

    expected = [
        (*key, *aggregate_metrics(game_results))
        for key, game_results in results.items()
    ]
    assert_same_rows(models.forecast_study_report(spark, data_dir), expected, abs_=1e-6)
