"""Vector arithmetic: column expressions, and NumPy helpers for processing batches within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate error in squared distances from matrix products, relative to the squared norms.
ROUNDING_TOLERANCE = 1e-13
# Target number of elements per intermediate matrix, to bound task memory.
CHUNK_CELLS = 1 << 19


def dot(left: str, right: str) -> Column:
    """Return the dot product of two array columns."""
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (s, x) -> s + x)"
    )


def distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two array columns."""
    diff_expr = f"zip_with({left}, {right}, (a, b) -> a - b)"
    return F.expr(f"sqrt(aggregate({diff_expr}, 0D, (s, x) -> s + x * x))")


def fingerprint(vector: str) -> Column:
    """Hash a vector to a 128-bit deduplication key that is much cheaper to sort and shuffle."""
    return F.expr(
        f"concat(hex(xxhash64(1, {vector})), ':', hex(xxhash64(2, {vector})))"
    )


def unit_vector(vector: str) -> Column:
    """L2-normalize an array column. Zero vectors are unchanged."""
    normalize_expr = (
        f"squares -> transform({vector}, x -> IF(squares > 0, x / sqrt(squares), 0D))"
    )
    return F.expr(
        f"aggregate({vector}, 0D, (squares, x) -> squares + double(x) * x, {normalize_expr})"
    )


def weighted_mean(left: str, left_weight: str, right: str, right_weight: str) -> Column:
    """Return the weighted mean of two array columns. If one is null, return the other."""
    mean_expr = (
        f"(a * {left_weight} + b * {right_weight}) / ({left_weight} + {right_weight})"
    )
    return F.expr(
        f"coalesce(zip_with({left}, {right}, (a, b) -> {mean_expr}), {left}, {right})"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix."""
    if len(vectors) == 0:
        return np.empty((0, 0))
    lengths = pc.unique(pc.list_value_length(vectors))
    if len(lengths) > 1 or vectors.null_count:
        raise ValueError(
            f"Vectors must be present and equally long; found {lengths.to_pylist()}"
        )
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column."""
    num_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def _iter_chunk_slices(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Yield row slices that split a matrix into chunks of about ``CHUNK_CELLS`` elements."""
    chunk_size = max(CHUNK_CELLS // max(num_cols, 1), 16)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. All-zero rows are unchanged."""
    norms = np.sqrt(squared_norms(matrix))
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


class CenteredPoints:
    """Points centered on an origin, reusable by any ``DistanceCalculator`` with that origin."""

    def __init__(self, points: np.ndarray, origin: np.ndarray):
        centered = points - origin
        sq_norms = squared_norms(centered)
        self.terms = np.column_stack([centered, sq_norms, np.ones(len(centered))])
        self.noise = ROUNDING_TOLERANCE * sq_norms[:, None]
        self.most_noise = self.noise.max(initial=0)


class DistanceCalculator:
    """Compute squared Euclidean distances to fixed targets. Equal vectors give exactly 0."""

    def __init__(self, targets: np.ndarray, origin: np.ndarray | None = None):
        # Centering near the vectors preserves precision even when they are all far from zero.
        self._origin = targets[0] if origin is None else origin
        centered = targets - self._origin
        self._factors = np.vstack(
            [-2 * centered.T, np.ones(len(centered)), squared_norms(centered)]
        )

    def squared(self, points: np.ndarray | CenteredPoints) -> np.ndarray:
        """Return the squared distance matrix, with one row per point and one column per target."""
        centered = (
            CenteredPoints(points, self._origin)
            if isinstance(points, np.ndarray)
            else points
        )
        sq_dists = centered.terms @ self._factors
        if not sq_dists.min(initial=np.inf) > centered.most_noise:
            sq_dists[sq_dists <= centered.noise] = 0
        return sq_dists

    def squared_in_chunks(
        self, points: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, squared distances) in chunks of bounded size."""
        for rows in _iter_chunk_slices(len(points), self._factors.shape[1]):
            yield rows, self.squared(points[rows])


def find_nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center, breaking ties by lowest index."""
    offsets = centers - centers[0]
    biases = (squared_norms(offsets) + 2 * offsets @ centers[0])[:, None]
    nearest_idx = np.empty(len(points), dtype=np.int64)
    for rows in _iter_chunk_slices(len(points), len(centers)):
        scores = (-2 * offsets) @ points[rows].T
        scores += biases
        min_scores = scores.min(axis=0)
        tolerance = ROUNDING_TOLERANCE * (
            np.abs(min_scores) + np.median(np.abs(biases))
        )
        nearest_idx[rows] = (scores <= min_scores + tolerance).argmax(axis=0)
    return nearest_idx


def group_sums(rows: np.ndarray, group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum the rows by group, for group IDs from 0 to ``num_groups - 1``."""
    if num_groups <= 32:
        return (group_ids == np.arange(num_groups)[:, None]).astype(np.float64) @ rows
    dim = rows.shape[1]
    flat_idx = group_ids.astype(np.int64)[:, None] * dim + np.arange(dim)
    return np.bincount(flat_idx.ravel(), rows.ravel(), num_groups * dim).reshape(
        -1, dim
    )


def group_means(
    sums: np.ndarray, sizes: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    """Divide each group's sum by its size, using the ``fallback`` row for empty groups."""
    return np.divide(
        sums, sizes[:, None], out=fallback.copy(), where=sizes[:, None] > 0
    )
