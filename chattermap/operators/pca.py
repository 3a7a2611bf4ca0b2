"""Project author embeddings onto their first two principal components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.vectors import to_matrix
from chattermap.operators.vector_set import VectorSet, collect_matrix

POINT_TYPE = "struct<x: double, y: double>"


def to_points(coordinates: np.ndarray) -> pa.Array:
    """Convert a two-column matrix to an Arrow array of ``POINT_TYPE``."""
    return pa.record_batch(
        {"x": coordinates[:, 0], "y": coordinates[:, 1]}
    ).to_struct_array()


def compute_principal_axes(covariance: np.ndarray) -> np.ndarray:
    """Return the top two principal axes as columns, each with its dominant loading positive."""
    axes = np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :2]
    max_abs_idx = np.abs(axes).round(12).argmax(axis=0)
    axes = axes * np.sign(axes[max_abs_idx, np.arange(len(max_abs_idx))])
    return np.pad(axes, ((0, 0), (0, 2 - len(max_abs_idx))))


def with_principal_components(vectors: DataFrame) -> DataFrame:
    """Replace ``embedding`` with ``x`` and ``y``, scanning once to fit PCA and once to project."""
    mean, axes = _fit_pca(vectors.select("user_id", "embedding"))

    @F.arrow_udf(POINT_TYPE)
    def project(embeddings: pa.Array) -> pa.Array:
        return to_points((to_matrix(embeddings) - mean) @ axes)

    projected = vectors.withColumn("_point", project("embedding"))
    return projected.select("*", "_point.*").drop("_point", "embedding")


def _fit_pca(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    points = VectorSet(vectors)
    if not points.size:
        return np.empty(0), np.empty((0, 2))
    # Shift by one of the vectors to keep the moments numerically stable for data far from zero.
    [origin] = collect_matrix(vectors.limit(1))

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        shifted = to_matrix(batch["embedding"]) - origin
        return np.vstack([shifted.sum(axis=0), shifted.T @ shifted])

    moments = points.sum(compute_moments).reshape(-1, len(origin)) / points.size
    shift, second_moment = moments[0], moments[1:]
    return origin + shift, compute_principal_axes(
        second_moment - np.outer(shift, shift)
    )
