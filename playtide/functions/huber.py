"""Huber regression vectorised over groups, using partial sums that can be merged across tasks."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from playtide.functions import least_squares

# A fit has converged once the norm of its mean gradient is at most this fraction of delta.
_GRADIENT_TOLERANCE = 1e-8


def count_sum_terms(n_columns: int) -> int:
    """Return the number of values that ``HuberProblem.sums`` produces per group."""
    return 1 + n_columns + 2 * n_columns**2


class SearchState(NamedTuple):
    """Per-group optimiser state: the best ``theta`` and its mean terms, and the next candidate."""

    theta: np.ndarray
    best: np.ndarray
    trial: np.ndarray
    damping: np.ndarray
    is_open: np.ndarray


class HuberProblem(NamedTuple):
    """Each group's Huber threshold ``delta`` and the basis that whitens its features.

    ``theta`` denotes the parameters in this basis: the intercept followed by the weights.
    Whitening keeps the Newton system well conditioned regardless of feature scale.
    """

    moments: least_squares.Moments
    delta: np.ndarray
    basis: np.ndarray

    @classmethod
    def of(cls, moments: least_squares.Moments, delta: np.ndarray) -> "HuberProblem":
        """Build the problem of regressing each group's last column on the others."""
        inverse = least_squares.pseudo_inverse(moments.root[:, :-1, :-1])
        return cls(
            moments, delta, inverse * np.sqrt(moments.count)[:, np.newaxis, np.newaxis]
        )

    def sums(
        self, theta: np.ndarray, values: np.ndarray, group_ids: np.ndarray
    ) -> np.ndarray:
        """Sum the loss, negative gradient and two Hessian terms per group over the given rows.

        The first Hessian term covers the inliers, whose residuals are within ``delta``. The
        second covers the outliers, weighted as in iteratively reweighted least squares (IRLS).
        """
        centred = values.T - self.moments.mean[group_ids]
        delta = self.delta[group_ids]
        whitened = np.einsum("ri,rij->jr", centred[:, :-1], self.basis[group_ids])
        design = np.vstack([np.ones(len(group_ids)), whitened])
        residual = centred[:, -1] - (design * theta[group_ids].T).sum(axis=0)
        clipped_residual = np.clip(residual, -delta, delta)
        is_inlier = clipped_residual == residual
        outlier_weight = np.divide(
            clipped_residual, residual, out=np.zeros_like(residual), where=~is_inlier
        )
        products = [left * right for left in design for right in design]
        terms = [
            clipped_residual * (residual - clipped_residual / 2),
            *(design * clipped_residual),
            *(product * is_inlier for product in products),
            *(product * outlier_weight for product in products),
        ]
        return np.column_stack(
            [np.bincount(group_ids, term, len(theta)) for term in terms]
        )

    def start(self) -> SearchState:
        """Return the initial state, with the least-squares solution as the first candidate."""
        count = self.moments.count[:, np.newaxis]
        theta = np.pad(self.moments.root[:, :-1, -1] / np.sqrt(count), [(0, 0), (1, 0)])
        initial_best = np.full((len(theta), count_sum_terms(theta.shape[1])), np.inf)
        return SearchState(
            theta, initial_best, theta, np.ones(len(theta)), self.delta > 0
        )

    def advance(self, state: SearchState, totals: np.ndarray) -> SearchState:
        """Run one iteration, given ``sums`` at ``state.trial`` over all rows of unconverged groups.

        Steps interpolate between Newton's method, which is fast, and IRLS, which never
        overshoots. Each step either lowers the loss or increases the damping towards IRLS, so
        the search terminates without an iteration limit, usually within ten steps.
        """
        trial_means = totals / self.moments.count[:, np.newaxis]
        improved = state.is_open & (trial_means[:, 0] < state.best[:, 0])
        theta = np.where(improved[:, np.newaxis], state.trial, state.theta)
        best = np.where(improved[:, np.newaxis], trial_means, state.best)
        damping = np.clip(
            state.damping * np.where(improved, 0.1, 5), np.finfo(float).eps, 1
        )

        n_params = theta.shape[1]
        neg_gradient, inlier_hessian, outlier_hessian = np.split(
            best[:, 1:], [n_params, n_params + n_params**2], axis=1
        )
        # If even a pure IRLS step does not improve the loss, it is minimal to double precision.
        is_open = state.is_open & (improved | (state.damping < 1))
        is_open &= (
            np.linalg.norm(neg_gradient, axis=1) > _GRADIENT_TOLERANCE * self.delta
        )
        hessian = (inlier_hessian + damping[:, np.newaxis] * outlier_hessian).reshape(
            -1, n_params, n_params
        )
        inverse_hessian = np.linalg.pinv(hessian[is_open], rcond=1e-14, hermitian=True)
        trial = theta.copy()
        trial[is_open] += np.einsum(
            "gij,gj->gi", inverse_hessian, neg_gradient[is_open]
        )
        return SearchState(theta, best, trial, damping, is_open)

    def solution(self, state: SearchState) -> np.ndarray:
        """Return each group's lowest mean loss, followed by the matching intercept and weights."""
        weights = np.einsum("gij,gj->gi", self.basis, state.theta[:, 1:])
        mean = self.moments.mean
        intercept = (
            mean[:, -1] + state.theta[:, 0] - (mean[:, :-1] * weights).sum(axis=1)
        )
        return np.column_stack([state.best[:, 0], intercept, weights])

    def minimise(
        self, compute_sums: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Iterate to convergence and return the ``solution``.

        ``compute_sums(theta, is_open)`` must return ``sums`` over all rows of unconverged groups.
        """
        state = self.start()
        while state.is_open.any():
            state = self.advance(state, compute_sums(state.trial, state.is_open))
        return self.solution(state)


def _get_state_shapes(n_columns: int) -> list[tuple[int, ...]]:
    moment_shapes = [(), (n_columns,), (n_columns, n_columns)]
    search_shapes = [(n_columns,), (count_sum_terms(n_columns),), (n_columns,), (), ()]
    return [*moment_shapes, (), (n_columns - 1, n_columns - 1), *search_shapes]


def get_state_size(n_columns: int) -> int:
    """Return the number of values that ``serialize_state`` produces per group."""
    return sum(map(math.prod, _get_state_shapes(n_columns)))


def serialize_state(problem: HuberProblem, state: SearchState) -> np.ndarray:
    """Flatten the problem and state to one row of doubles per group, for storage in a table.

    The last value in each row is 1 until the group converges.
    """
    arrays = [*problem.moments, problem.delta, problem.basis, *state]
    return np.column_stack([array.reshape(len(array), -1) for array in arrays])


def deserialize_state(
    rows: np.ndarray, n_columns: int
) -> tuple[HuberProblem, SearchState]:
    """Restore the problem and state from the output of ``serialize_state``."""
    shapes = _get_state_shapes(n_columns)
    arrays = np.split(rows, np.cumsum([math.prod(shape) for shape in shapes]), axis=1)
    count, mean, root, delta, basis, *search_fields, is_open = (
        array.reshape(-1, *shape) for array, shape in zip(arrays, shapes)
    )
    moments = least_squares.Moments(count.astype(np.int64), mean, root)
    return HuberProblem(moments, delta, basis), SearchState(*search_fields, is_open > 0)
