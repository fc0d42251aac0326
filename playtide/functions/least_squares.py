"""Vectorised solvers for many small least-squares fits, for use on executors.

Rows are reduced to triangular QR factors rather than covariance matrices. Partial factors
can be merged like partial sums (Demmel et al. 2012, "Communication-optimal
parallel and sequential QR and LU factorizations"), but they do not square the condition
number. That matters here: a series' lags are nearly collinear, and a million times
larger than its seasonal terms.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Singular values below this fraction of the largest are treated as zero.
RANK_CUTOFF = 1e-10
# A column whose standard deviation is below this is treated as constant.
CONSTANT_TOLERANCE = 1e-9


class Moments(NamedTuple):
    """Per-group sufficient statistics for a linear fit.

    ``root[g]`` is upper triangular, and ``root[g].T @ root[g]`` holds the cross products
    of group ``g``'s centred columns.
    """

    count: np.ndarray
    mean: np.ndarray
    root: np.ndarray

    def take(self, groups) -> "Moments":
        """Return the moments of the selected groups."""
        return Moments(*(field[groups] for field in self))

    def select(self, columns: Sequence[int]) -> "Moments":
        """Return the moments of the selected columns, in the given order."""
        root = np.linalg.qr(self.root[:, :, columns], mode="r")
        return Moments(self.count, self.mean[:, columns], root)


def _centre_columns(columns, group_starts, group_sizes, weights=None):
    """Return the group means and centred columns. A constant column becomes exactly zero."""
    first_values = columns[:, group_starts]
    shifted = columns - np.repeat(first_values, group_sizes, axis=1)
    if weights is None:
        shift = np.add.reduceat(shifted, group_starts, axis=1) / group_sizes
    else:
        shift = np.add.reduceat(shifted * weights, group_starts, axis=1)
        shift /= np.add.reduceat(weights, group_starts)
    shifted -= np.repeat(shift, group_sizes, axis=1)
    return (first_values + shift).T, shifted


def _compute_qr_factors(columns, group_starts, group_sizes):
    """Compute each group's R factor by modified Gram-Schmidt, overwriting ``columns``."""
    n_columns = len(columns)
    root = np.zeros((len(group_starts), n_columns, n_columns))
    for pivot in range(n_columns):
        products = np.add.reduceat(
            columns[pivot] * columns[pivot:], group_starts, axis=1
        )
        squared_norm = np.where(products[0] > 0, products[0], np.inf)
        root[:, pivot, pivot:] = (products / np.sqrt(squared_norm)).T
        columns[pivot + 1 :] -= columns[pivot] * np.repeat(
            products[1:] / squared_norm, group_sizes, axis=1
        )
    return root


def compute_moments(columns: np.ndarray, group_starts: np.ndarray) -> Moments:
    """Compute moments per contiguous group of rows. ``columns`` has shape (n_columns, n_rows)."""
    group_sizes = np.diff(group_starts, append=columns.shape[1])
    mean, centred = _centre_columns(columns, group_starts, group_sizes)
    return Moments(
        group_sizes, mean, _compute_qr_factors(centred, group_starts, group_sizes)
    )


def merge_moments(partials: Moments, group_starts: np.ndarray) -> Moments:
    """Merge each contiguous group of partial moments into the moments of all its rows."""
    n_partials, n_columns = partials.mean.shape
    if n_partials == len(group_starts):
        return partials
    group_sizes = np.diff(group_starts, append=n_partials)
    mean, mean_offsets = _centre_columns(
        partials.mean.T, group_starts, group_sizes, partials.count
    )
    mean_offsets = (mean_offsets * np.sqrt(partials.count)).T[:, np.newaxis]
    stacked = (
        np.concatenate([partials.root, mean_offsets], axis=1)
        .reshape(-1, n_columns)
        .T.copy()
    )
    root = _compute_qr_factors(
        stacked, group_starts * (n_columns + 1), group_sizes * (n_columns + 1)
    )
    return Moments(np.add.reduceat(partials.count, group_starts), mean, root)


def pseudo_inverse(r_factors: np.ndarray) -> np.ndarray:
    """Invert triangular matrices directly if provably full rank, else use the SVD pseudoinverse."""
    norms = np.linalg.norm(r_factors, axis=(1, 2))
    is_full_rank = (
        np.abs(np.diagonal(r_factors, axis1=1, axis2=2)).min(axis=1)
        > RANK_CUTOFF * norms
    )
    inverse = np.zeros_like(r_factors)
    inverse[is_full_rank] = np.linalg.inv(r_factors[is_full_rank])
    is_full_rank &= RANK_CUTOFF * norms * np.linalg.norm(inverse, axis=(1, 2)) < 1
    inverse[~is_full_rank] = np.linalg.pinv(r_factors[~is_full_rank], rcond=RANK_CUTOFF)
    return inverse


def _solve_ridge(count, features, target, alpha):
    stddev = np.linalg.norm(features, axis=1) / np.sqrt(count)[:, np.newaxis]
    scale = 1 / np.where(stddev < CONSTANT_TOLERANCE, np.inf, stddev)
    standardised = (features * scale[:, np.newaxis]).swapaxes(1, 2)
    penalised_gram = standardised @ standardised.swapaxes(1, 2) + alpha * np.eye(
        features.shape[2]
    )
    return np.linalg.solve(penalised_gram, standardised @ target)[:, :, 0] * scale


def solve(moments: Moments, alpha: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Regress each group's last column on the others and return the intercepts and weights.

    Without a ridge penalty, collinear features get the minimum-norm solution. With one,
    ``alpha`` applies to the weights of the standardised features. Either way the weights
    are in the features' original units, and a constant feature has weight 0.
    """
    features = moments.root[:, :-1, :-1]
    target = moments.root[:, :-1, -1:]
    if alpha:
        weights = _solve_ridge(moments.count, features, target, alpha)
    else:
        weights = (pseudo_inverse(features) @ target)[:, :, 0]
    return moments.mean[:, -1] - (moments.mean[:, :-1] * weights).sum(axis=1), weights


def compute_condition_numbers(moments: Moments) -> np.ndarray:
    """Return the 2-norm condition number of each group's uncentred data, or NaN if singular."""
    scaled_mean = moments.mean * np.sqrt(moments.count)[:, np.newaxis]
    uncentred = np.concatenate([moments.root, scaled_mean[:, np.newaxis]], axis=1)
    singular_values = np.linalg.svd(uncentred, compute_uv=False)
    max_rank = np.minimum(moments.count, singular_values.shape[1])
    largest = singular_values[:, 0]
    smallest = singular_values[np.arange(len(max_rank)), max_rank - 1]
    return largest / np.where(smallest > RANK_CUTOFF * largest, smallest, np.nan)
