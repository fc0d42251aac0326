"""The in-task arithmetic of linear and robust fits."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtide.functions import least_squares
from playtide.functions.huber import HuberProblem

X = np.arange(1.0, 6.0)
SINGLE_GROUP_STARTS = np.array([0])


def moments(*columns):
    return least_squares.compute_moments(
        np.array(columns, dtype=float), SINGLE_GROUP_STARTS
    )


def solution(*columns, alpha=0.0):
    intercept, weights = least_squares.solve(moments(*columns), alpha)
    return [*intercept, *weights[0]]


def test_a_line_is_recovered():
    assert solution(X, 2 * X + 1) == pytest.approx([1, 2])


def test_a_repeated_feature_shares_its_weight():
    assert solution(X, X, 2 * X + 1) == pytest.approx([1, 1, 1])


def test_ridge_penalises_standardised_weights_but_not_the_intercept():
    assert solution(X, 2 * X + 1, alpha=10) == pytest.approx([5, 2 / 3])
    assert solution(X * 1e6, 2 * X + 1, alpha=10) == pytest.approx([5, 2e-6 / 3])


@pytest.mark.parametrize("alpha", [0, 10])
def test_a_constant_feature_gets_no_weight(alpha):
    assert solution(np.full(5, 1_000_000.07), X, alpha=alpha) == [3, 0]


def test_nearly_collinear_features_are_still_told_apart():
    rng = np.random.default_rng(1)
    first = rng.uniform(0, 1e6, 50)
    second = first + rng.uniform(0, 0.01, 50)
    assert solution(first, second, 3 * first - 2 * second)[1:] == pytest.approx(
        [3, -2], rel=1e-6
    )


@pytest.mark.parametrize(
    ("columns", "expected"),
    [
        ([(3, 0), (0, 1)], 3),
        ([(5,), (7,)], 1),
        ([(1, 2), (2, 4)], np.nan),
        ([(0,), (0,)], np.nan),
    ],
)
def test_condition_numbers(columns, expected):
    found = least_squares.compute_condition_numbers(moments(*columns))
    assert found == pytest.approx([expected], nan_ok=True)


@settings(deadline=None, database=None)
@given(st.integers(0, 2**32), st.sets(st.integers(1, 39)))
def test_parts_combine_to_the_whole_wherever_it_is_cut(seed, cuts):
    columns = np.random.default_rng(seed).normal(1000, [[1e5], [1], [0], [50]], (4, 40))
    parts = least_squares.compute_moments(columns, np.array([0, *sorted(cuts)]))
    for combined, whole in zip(
        least_squares.merge_moments(parts, SINGLE_GROUP_STARTS), moments(*columns)
    ):
        np.testing.assert_allclose(combined, whole, rtol=1e-9, atol=1e-9)


def test_huber_fit_all_but_ignores_a_spike():
    x = np.arange(40.0)
    y = np.where(x == 35, 1e6, 2 * x + 1)
    problem = HuberProblem.of(moments(x, y), delta=np.array([0.01]))
    group = np.zeros(40, dtype=int)
    fitted = problem.minimise(
        lambda theta, _: problem.sums(theta, np.array([x, y]), group)
    )
    assert fitted[0, 1:] == pytest.approx([1, 2], abs=1e-3)
