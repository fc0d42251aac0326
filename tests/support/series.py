"""NumPy reference implementations of features, model fits and backtests, per game and fold."""

from collections import defaultdict
from functools import cache

import numpy as np

from tests.support.records import nulls_last_key, read

LAG1_FEATURES = ("lag1",)
SEASONAL_FEATURES = ("lag1", "sin", "cos")
FULL_FEATURES = ("lag1", "lag2", "ma3", "month")

_FEATURE_DTYPE = [("date", object), ("peak", object)] + [
    (name, float) for name in ("y", "lag1", "lag2", "ma3", "month", "sin", "cos")
]


def encode_month(month):
    return np.sin(2 * np.pi * month / 12), np.cos(2 * np.pi * month / 12)


def build_feature_rows(games, history):
    """Map each game name to a structured array of its rows with a non-null target and lags."""
    names_by_appid = defaultdict(list)
    rows_by_name = defaultdict(list)
    for appid, name in games:
        names_by_appid[appid].append(name)
    for appid, _, avg, peak, _, _, date in history:
        for name in names_by_appid[appid]:
            if name is not None and date is not None:
                rows_by_name[name].append((date, appid, avg, peak))
    series = {}
    for name, rows in rows_by_name.items():
        rows.sort(key=lambda row: nulls_last_key(*row))
        feature_rows = []
        for index, (date, _, y, peak) in enumerate(rows[3:], 3):
            previous = [row[2] for row in rows[index - 3 : index]]
            if None not in (y, *previous):
                lags = previous[2], previous[1], sum(previous) / 3
                feature_rows.append(
                    (date, peak, y, *lags, date.month, *encode_month(date.month))
                )
        series[name] = np.array(feature_rows, dtype=_FEATURE_DTYPE)
    return series


@cache
def stored_series(data_dir):
    tables = (read(data_dir, table) for table in ("games", "player_history"))
    return build_feature_rows(
        *([tuple(row.values()) for row in table] for table in tables)
    )


def split_trainable_series(series):
    """Return ``(name, train, validation, test)`` for each series that has training rows."""
    return [
        (name, s[:-8], s[-8:-2], s[-2:]) for name, s in series.items() if len(s) > 8
    ]


def build_feature_matrix(rows, features):
    return np.column_stack([rows[name] for name in features])


def fit(rows, features, alpha=0):
    """Fit OLS, or ridge if ``alpha`` is nonzero, and return ``[intercept, *weights]``."""
    x = build_feature_matrix(rows, features)
    y = rows["y"]
    has_variance = np.ptp(x, axis=0) > 1e-9
    centred = (x - x.mean(axis=0)) * has_variance
    if alpha:
        scale = np.where(has_variance, x.std(axis=0), 1)
        z = centred / scale
        regularised_gram = z.T @ z + alpha * np.eye(len(scale))
        weights = np.linalg.solve(regularised_gram, z.T @ (y - y.mean())) / scale
    else:
        inverse = np.linalg.pinv(centred, rcond=1e-10)
        weights = inverse @ (y - y.mean())
        # SVD loses precision on badly scaled columns; one iterative refinement step restores it.
        weights += (
            inverse @ inverse.T @ (centred.T @ (y - y.mean() - centred @ weights))
        )
    return np.array([y.mean() - x.mean(axis=0) @ weights, *weights])


def predict(model, rows, features):
    return model[0] + build_feature_matrix(rows, features) @ model[1:]


def compute_error_metrics(actual, forecast):
    """Return MAE, RMSE and MAPE."""
    abs_errors = np.abs(actual - forecast)
    relative_sum = sum(error / abs(y) for error, y in zip(abs_errors, actual) if y)
    return (
        abs_errors.mean(),
        np.sqrt((abs_errors**2).mean()),
        100.0 * relative_sum / len(actual),
    )


def predict_walk_forward(rows, window, features=SEASONAL_FEATURES, alpha=0):
    """Predict each of ``rows[window:]`` with a model fitted on the preceding ``window`` rows."""
    return np.array(
        [
            predict(
                fit(rows[i - window : i], features, alpha), rows[i : i + 1], features
            )[0]
            for i in range(window, len(rows))
        ]
    )


@cache
def backtests(data_dir, window, features=SEASONAL_FEATURES, alpha=0):
    """Return ``{name: (test rows, predictions)}`` for the series with at least one fold."""
    return {
        name: (rows[window:], predict_walk_forward(rows, window, features, alpha))
        for name, rows in stored_series(data_dir).items()
        if len(rows) > window
    }


def compute_test_scores(series):
    """Yield each game's refitted seasonal model with the model and naive baseline test errors."""
    for name, train, validation, test in split_trainable_series(series):
        model = fit(np.concatenate([train, validation]), SEASONAL_FEATURES)
        scores = compute_error_metrics(
            test["y"], predict(model, test, SEASONAL_FEATURES)
        ) + compute_error_metrics(test["y"], test["lag1"])
        yield name, len(train) + len(validation), *test["date"], *model, *scores


def forecast_months_ahead(rows, n_months):
    """Yield ``(horizon, date, forecast)`` recursively from a seasonal model fitted on all rows."""
    model = fit(rows, SEASONAL_FEATURES)
    date = rows["date"][-1]
    value = rows["y"][-1]
    for horizon in range(1, n_months + 1):
        date = date.replace(
            year=date.year + date.month // 12, month=date.month % 12 + 1
        )
        value = model @ [1, value, *encode_month(date.month)]
        yield horizon, date, value
