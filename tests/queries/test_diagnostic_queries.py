"""Test the diagnostics against direct Yule-Walker solutions and singular value decompositions."""

import numpy as np

from playtide.plans import features
from tests.support.compare import assert_same_rows
from tests.support.series import (
    FULL_FEATURES,
    build_feature_matrix,
    stored_series,
    split_trainable_series,
)


def expected_correlogram_rows(data_dir):
    """Yield ``(name, lag, n_train, acf, acf_band, pacf, pacf_band)`` for each series and lag."""
    for name, train, _, _ in split_trainable_series(stored_series(data_dir)):
        n, demeaned = len(train), train["y"] - train["y"].mean()
        if np.ptp(train["y"]) == 0:
            yield from ((name, lag, n, None, None, None, None) for lag in range(25))
            continue
        acf = np.array(
            [demeaned[lag:] @ demeaned[: max(n - lag, 0)] for lag in range(25)]
        ) / (demeaned @ demeaned)
        yield name, 0, n, 1.0, 0.0, 1.0, 0.0
        for lag in range(1, 25):
            acf_band = 1.959964 * np.sqrt((1 + 2 * (acf[1:lag] ** 2).sum()) / n)
            pacf_and_band = None, None
            if lag <= n / 2:
                toeplitz = acf[np.abs(np.subtract.outer(range(lag), range(lag)))]
                pacf_and_band = np.linalg.solve(toeplitz, acf[1 : lag + 1])[
                    -1
                ], 1.959964 / np.sqrt(n)
            yield name, lag, n, acf[lag], acf_band, *pacf_and_band


def test_pacf(spark, data_dir):
    expected = [(*row[:3], row[5]) for row in expected_correlogram_rows(data_dir)]
    assert_same_rows(features.pacf(spark, data_dir), expected)


def test_correlogram(spark, data_dir):
    expected = [(*row[:2], *row[3:]) for row in expected_correlogram_rows(data_dir)]
    assert_same_rows(features.correlogram(spark, data_dir), expected)


def test_condition_number(spark, data_dir):
    expected = []
    for name, train, _, _ in split_trainable_series(stored_series(data_dir)):
        singular_values = np.linalg.svd(
            build_feature_matrix(train, FULL_FEATURES), compute_uv=False
        )
        is_full_rank = singular_values[-1] >= 1e-10 * singular_values[0]
        expected.append(
            (
                name,
                len(train),
                singular_values[0] / singular_values[-1] if is_full_rank else None,
            )
        )
    assert_same_rows(features.condition_number(spark, data_dir), expected)
