"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Each update solves the secular equation of Bunch, Nielsen and Sorensen (1978) after deflation. Eigenvectors are
computed following Gu and Eisenstat (1994), so they stay orthogonal even for tightly clustered eigenvalues.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

_TOLERANCE = 8 * np.finfo(float).eps
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Spectrum:
    """Count and mean of a set of vectors, with the ascending eigenpairs of their centred scatter matrix."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Self:
        """Return the spectrum of an empty set of vectors."""
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def with_rows(self, rows: np.ndarray) -> Self:
        """Return the spectrum updated with a batch of vectors.

        QR decomposition first reduces the centred rows to a triangular matrix with the same scatter. A batch
        therefore costs at most one update per dimension, plus one for the shift in the mean.
        """
        mean = rows.mean(axis=0)
        return self._absorbing(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merged(self, other: Self) -> Self:
        """Merge two spectra by applying each eigenpair of `other` as a rank-one update."""
        if not (self.count and other.count):
            return self if self.count else other
        return self._absorbing(
            other.count, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def _absorbing(
        self, count: int, mean: np.ndarray, centred_rows: np.ndarray
    ) -> Self:
        total_count = self.count + count
        mean_delta = mean - self.mean
        eigvals, eigvecs = self.values, self.vectors
        for row in (
            *centred_rows,
            math.sqrt(self.count * count / total_count) * mean_delta,
        ):
            eigvals, eigvecs = rank_one_update(eigvals, eigvecs, row)
        return type(self)(
            total_count,
            self.mean + mean_delta * (count / total_count),
            eigvals,
            eigvecs,
        )


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs of `A + outer(row, row)`, given those of a symmetric matrix `A` in ascending order."""
    scale = max(eigvals[-1], row @ row)
    if not scale:
        return eigvals, eigvecs
    poles = eigvals / scale
    coeffs = row @ eigvecs / math.sqrt(scale)
    eigvecs = eigvecs.copy()
    active = _deflate(poles, coeffs, eigvecs)
    if len(active):
        gaps = _solve_secular_gaps(poles[active], coeffs[active] ** 2)
        eigvecs[:, active] = eigvecs[:, active] @ _eigenvectors(
            poles[active], coeffs[active], gaps
        )
        poles[active] -= gaps.diagonal()
    order = poles.argsort(kind="stable")
    return scale * poles[order], eigvecs[:, order]


def _deflate(poles: np.ndarray, coeffs: np.ndarray, eigvecs: np.ndarray) -> np.ndarray:
    """Return the indices of the eigenpairs affected by the update.

    For repeated eigenvalues, in-place Givens rotations zero out all but one of the update coefficients.
    """
    significant = np.flatnonzero(np.abs(coeffs) * np.linalg.norm(coeffs) > _TOLERANCE)
    tied = np.flatnonzero(np.diff(poles[significant]) <= _TOLERANCE)
    for left, right in zip(significant[tied], significant[tied + 1]):
        norm = math.hypot(coeffs[left], coeffs[right])
        sine = coeffs[left] / norm
        cosine = coeffs[right] / norm
        eigvecs[:, [left, right]] = eigvecs[:, [left, right]] @ [
            [cosine, sine],
            [-sine, cosine],
        ]
        coeffs[left], coeffs[right] = 0.0, norm
    return np.delete(significant, tied)


def _solve_secular_gaps(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve `1 + sum(weights / (poles - x)) = 0` and return `poles - root`, with one row per root.

    Each root lies between two poles and is computed as an offset from the nearer one, which keeps tiny gaps
    accurate. The iteration is vectorized over all roots: each step fits one hyperbola to the poles on either
    side, falling back to bisection if the result would leave the bracket.
    """
    widths = np.append(np.diff(poles), 4 * weights.sum())
    pole_diffs = poles - poles[:, None]
    is_nearer_left = 1 + (weights / (pole_diffs - widths[:, None] / 2)).sum(axis=1) >= 0
    shifted_poles = np.where(
        is_nearer_left[:, None], pole_diffs, np.roll(pole_diffs, -1, axis=0)
    )
    left = np.where(is_nearer_left, 0.0, -widths)
    right = np.where(is_nearer_left, widths, 0.0)
    low, high = left / 2, right / 2
    offsets, is_left = low + high, np.tri(len(poles))
    for _ in range(_MAX_ITERATIONS):
        gaps = shifted_poles - offsets[:, None]
        terms = weights / gaps
        residual = 1 + terms.sum(axis=1)
        unconverged = (np.abs(residual) > _TOLERANCE * np.abs(terms).sum(axis=1)) & (
            high - low > _TOLERANCE * abs(offsets)
        )
        if not unconverged.any():
            return gaps
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual < 0, high, offsets)
        slopes = terms / gaps
        left_slope = (slopes * is_left).sum(axis=1)
        right_slope = (slopes * (1 - is_left)).sum(axis=1)
        left_gap = left - offsets
        right_gap = right - offsets
        left_weight = left_gap**2 * left_slope
        right_weight = right_gap**2 * right_slope
        quadratic = residual - left_gap * left_slope - right_gap * right_slope
        linear = quadratic * (left + right) + left_weight + right_weight
        constant = left_weight * right + right_weight * left
        sqrt_disc = np.sqrt(np.abs(linear**2 - 4 * quadratic * constant))
        with np.errstate(divide="ignore", invalid="ignore"):
            interpolated = np.where(
                linear > 0,
                2 * constant / (linear + sqrt_disc),
                (linear - sqrt_disc) / (2 * quadratic),
            )
        next_offsets = np.where(
            (low < interpolated) & (interpolated < high), interpolated, (low + high) / 2
        )
        offsets = np.where(unconverged, next_offsets, offsets)
    raise ArithmeticError("the secular equation did not converge")


def _eigenvectors(
    poles: np.ndarray, coeffs: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Return the eigenvectors, as columns, of the rank-one update for which the computed roots are exact."""
    pole_diffs = poles - poles[:, None] - np.eye(len(poles))
    exact_coeffs = np.copysign(np.sqrt((gaps / pole_diffs).prod(axis=0)), coeffs)
    eigvecs = (exact_coeffs / gaps).T
    return eigvecs / np.linalg.norm(eigvecs, axis=0)
