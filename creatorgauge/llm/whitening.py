"""PCA whitening: center embeddings, project them onto their principal components, and scale to unit variance.

Covariance is computed in two distributed passes (sums, then products of centered vectors) to avoid
precision loss from a large mean. Only the aggregates are collected to the driver. Eigenvectors are
computed in single precision and refined to double; see `eigenvectors`. Vectors are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from creatorgauge.llm.eigenvectors import compute_refined_spectrum
from creatorgauge.llm.vectors import (
    as_lists,
    as_matrix,
    infer_dimension,
    null_safe_udf,
    sum_over_blocks,
    is_valid_vector,
)


class Moments(NamedTuple):
    """Vector count, per-dimension `sums` (exact for integers up to 2^53), and population covariance."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    def pooled_with(self, other: Moments) -> Moments:
        """Merge the moments of two sets of vectors (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        w_self = self.n / max(n, 1)
        w_other = other.n / max(n, 1)
        delta = self.mean - other.mean
        covariance = (
            w_self * self.covariance
            + w_other * other.covariance
            + w_self * w_other * np.outer(delta, delta)
        )
        return Moments(n, self.sums + other.sums, covariance)


def compute_moments(vectors: DataFrame, dimension: int) -> Moments:
    """Compute the moments of the valid vectors in two passes. All moments are zero if there are none."""
    valid_df = vectors.where(is_valid_vector(dimension))
    totals = sum_over_blocks(
        valid_df, dimension, lambda block: np.append(block.sum(axis=0), len(block))
    )
    n, sums = int(totals[-1]), totals[:-1]
    mean = sums / max(n, 1)

    def compute_scatter(block: np.ndarray) -> np.ndarray:
        centered = block - mean
        return np.vstack([centered.T @ centered, centered.sum(axis=0)])

    averages = sum_over_blocks(valid_df, dimension, compute_scatter) / max(n, 1)
    # The last row is the rounding error of the mean, which would inflate the variance if not corrected for.
    return Moments(n, sums, averages[:-1] - np.outer(averages[-1], averages[-1]))


@dataclass(frozen=True)
class Whitening:
    """A whitening model: unit-norm `components` as columns, their descending `variances`, and the `fitted` moments."""

    fitted: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.fitted.covariance)


def _fit_leading_components(moments: Moments, n_components: int | None) -> Whitening:
    spectrum = compute_refined_spectrum(moments.covariance)
    rel_tol = 16 * len(moments.sums) * np.finfo(np.float64).eps
    noise_floor = max(
        rel_tol * spectrum.values.max(initial=0),
        (rel_tol * np.abs(moments.mean).max(initial=0)) ** 2,
    )
    top_indices = np.flatnonzero(spectrum.values > noise_floor)[:n_components]
    return Whitening(
        moments, spectrum.values[top_indices], spectrum.vectors[:, top_indices]
    )


def fit_whitening(
    vectors: DataFrame, n_components: int | None = None, dimension: int | None = None
) -> Whitening:
    """Fit the top `n_components` principal components (default: all) on the valid vectors, including duplicates.

    Zero-variance directions cannot be whitened and are dropped, so n distinct vectors give at most
    n - 1 components, and an empty table gives none. Repeated eigenvalues get an arbitrary orthonormal
    basis of their eigenspace. `dimension` defaults to the most common vector length; specifying it
    saves a pass. Each task holds a few `dimension` x `dimension` matrices of doubles in memory.
    """
    dimension = infer_dimension(vectors) if dimension is None else dimension
    return _fit_leading_components(compute_moments(vectors, dimension), n_components)


def extend_whitening(
    model: Whitening, vectors: DataFrame, n_components: int | None = None
) -> Whitening:
    """Update `model` incrementally, reading only the new vectors. Equivalent to `fit_whitening` on all the data.

    The components change, so outputs of the old and new models are not comparable.
    """
    return _fit_leading_components(
        model.fitted.pooled_with(compute_moments(vectors, len(model.fitted.sums))),
        n_components,
    )


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add a `whitened` column with one double per component, or null for invalid vectors."""
    mean = model.fitted.mean
    projection = model.components / np.sqrt(model.variances)

    def project(embeddings: pa.Array) -> pa.Array:
        return as_lists(
            (as_matrix(embeddings, len(mean), np.float64) - mean) @ projection
        )

    embedding = when(is_valid_vector(len(mean)), col("embedding"))
    return vectors.withColumn(
        "whitened", null_safe_udf(project, "array<double>")(embedding)
    )


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the `whitened` column's covariance and the identity matrix.

    On the training vectors this validates the fit. On new vectors it measures drift.
    """
    n_components = len(model.variances)
    moments = compute_moments(
        whitened.select(col("whitened").alias("embedding")), n_components
    )
    return float(np.abs(moments.covariance - np.eye(n_components)).max(initial=0))


def save_whitening(spark: SparkSession, model: Whitening, path: str) -> None:
    """Save the model as Parquet in a new folder, so it can be applied to or updated with new vectors."""
    arrays = {
        "sums": model.fitted.sums,
        "covariance": model.fitted.covariance,
        "variances": model.variances,
        "components": model.components,
    }
    columns = {name: as_lists(values.ravel()[None]) for name, values in arrays.items()}
    spark.createDataFrame(pa.table({"n": [model.fitted.n], **columns})).write.parquet(
        path
    )


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    table = spark.read.parquet(path).toArrow()
    sums, covariance, variances, components = (
        table[name][0].values.to_numpy()
        for name in ("sums", "covariance", "variances", "components")
    )
    moments = Moments(
        table["n"][0].as_py(), sums, covariance.reshape(len(sums), len(sums))
    )
    return Whitening(moments, variances, components.reshape(len(sums), len(variances)))
