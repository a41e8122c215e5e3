"""Eigendecomposition of a symmetric matrix, computed in single precision and refined in double.

Each iteration updates all eigenvectors with a few matrix products and converges quadratically (Ogita
and Aishima, 2018). It cannot separate eigenvalues closer than the current error. Such a cluster is
shifted to zero, which increases its relative gaps, and solved separately (Ogita and Aishima, 2019).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Refinement usually converges in two or three iterations.
_MAX_STEPS = 30
_ROUNDING = np.finfo(np.float64).eps


class Spectrum(NamedTuple):
    """Eigenvalues in descending order (`values`) and their unit eigenvectors as columns (`vectors`).

    `errors` holds the relative error initially and after each iteration. `sub_solves` counts the clusters solved.
    """

    values: np.ndarray
    vectors: np.ndarray
    errors: list[float]
    sub_solves: int


class _Residuals(NamedTuple):
    """Orthonormality and diagonalisation residuals of approximate eigenvectors."""

    overlap: np.ndarray
    projected: np.ndarray
    values: np.ndarray
    error: float

    @property
    def least_gap(self) -> float:
        """Gap threshold for clustering eigenvalues. Below sqrt(machine epsilon), refinement only adds noise."""
        return max(self.error, np.sqrt(_ROUNDING))


def _compute_residuals(matrix: np.ndarray, vectors: np.ndarray) -> _Residuals:
    """Compute residuals for a unit-norm matrix. Each eigenvalue is within `error / 2` of its estimate."""
    overlap = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ matrix @ vectors
    # Rounding makes the product slightly asymmetric, and dividing by a small gap would amplify that.
    projected = (projected + projected.T) / 2
    values = np.diag(projected) / (1 - np.diag(overlap))
    error = 2 * (np.linalg.norm(projected - np.diag(values)) + np.linalg.norm(overlap))
    return _Residuals(overlap, projected, values, float(error))


def _compute_correction(residuals: _Residuals) -> np.ndarray:
    """Compute the correction that decouples eigenvectors. Vectors within a cluster are only orthonormalised."""
    gaps = residuals.values - residuals.values[:, None]
    coupling = residuals.projected + residuals.values * residuals.overlap
    return np.divide(
        coupling,
        gaps,
        out=residuals.overlap / 2,
        where=np.abs(gaps) > residuals.least_gap,
    )


def _find_clusters(residuals: _Residuals) -> list[np.ndarray]:
    order = np.argsort(residuals.values)
    groups = np.split(
        order,
        np.flatnonzero(np.diff(residuals.values[order]) > residuals.least_gap) + 1,
    )
    return [group for group in groups if len(group) > 1]


def _solve_cluster(
    matrix: np.ndarray, basis: np.ndarray, shift: float, tolerance: float
) -> np.ndarray:
    """Return the eigenvectors in the span of `basis`. Any basis is valid for eigenvalues equal within `tolerance`."""
    shifted = basis.T @ (matrix @ basis - shift * basis)
    if np.linalg.norm(shifted) <= tolerance:
        return basis
    return basis @ compute_refined_spectrum((shifted + shifted.T) / 2).vectors


def compute_refined_spectrum(matrix: np.ndarray) -> Spectrum:
    """Eigendecompose a symmetric matrix to double precision. Each vector's largest-magnitude entry is positive."""
    size = len(matrix)
    max_abs = np.abs(matrix).max(initial=0)
    if not max_abs:
        return Spectrum(np.zeros(size), np.eye(size), [0.0], 0)
    norm = max_abs * np.linalg.norm(matrix / max_abs)
    matrix = matrix / norm
    tolerance = size * _ROUNDING
    vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64)
    errors, sub_solves = [], 0
    for _ in range(_MAX_STEPS):
        residuals = _compute_residuals(matrix, vectors)
        errors.append(residuals.error)
        if residuals.error <= 8 * tolerance:
            order = np.argsort(-residuals.values, kind="stable")
            signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(size)])
            return Spectrum(
                norm * residuals.values[order],
                (vectors * signs)[:, order],
                errors,
                sub_solves,
            )
        vectors = vectors + vectors @ _compute_correction(residuals)
        for cluster in _find_clusters(residuals):
            vectors[:, cluster] = _solve_cluster(
                matrix, vectors[:, cluster], residuals.values[cluster].mean(), tolerance
            )
            sub_solves += 1
    raise ArithmeticError(
        f"the eigenvectors still have an error of {errors[-1]:.1e} after {_MAX_STEPS} steps"
    )
