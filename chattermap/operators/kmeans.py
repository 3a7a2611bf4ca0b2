"""Euclidean k-means that shares data scans across all cluster counts and initializations.

A sweep over 16 values of k with 10 initializations each is 160 fits. MLlib would run them
sequentially, each with dozens of scans. Here all fits are seeded from the same few scans and then
refined together, with one scan per iteration. Each scan skips vectors whose assignment cannot have
changed, and tasks emit only per-cluster sums.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.functions.vectors import (
    group_means,
    group_sums,
    find_nearest_centers,
    squared_norms,
    to_matrix,
)
from chattermap.operators.centers import MAX_BROADCAST_CENTERS, center_table
from chattermap.operators.lloyd import ClusterSums
from chattermap.operators.seeding import Candidates, find_farthest_vectors
from chattermap.operators.vector_set import SEED, VectorSet, collect_matrix

logger = logging.getLogger(__name__)

DEFAULT_NUM_CLUSTERS = 10
MAX_ITERATIONS = 300
# A fit converges when its squared center shifts sum to at most this fraction of the mean variance.
CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model.

    Vectors are assigned to the nearest of ``anchors``; ``centers`` are the resulting cluster means.
    """

    anchors: np.ndarray
    centers: np.ndarray
    sizes: np.ndarray

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Replace ``embedding`` with its ``cluster`` and ``distance`` to that cluster's mean."""
        anchors, centers = self.anchors, self.centers

        @F.arrow_udf("struct<cluster: int, distance: double>")
        def assign_cluster(embeddings: pa.Array) -> pa.Array:
            points = to_matrix(embeddings)
            clusters = find_nearest_centers(points, anchors)
            distances = np.linalg.norm(points - centers[clusters], axis=1)
            batch = pa.record_batch(
                {"cluster": clusters.astype(np.int32), "distance": distances}
            )
            return batch.to_struct_array()

        assigned = vectors.withColumn("_place", assign_cluster("embedding"))
        return assigned.select("*", "_place.*").drop("_place", "embedding")

    def center_table(self, spark: SparkSession) -> DataFrame:
        """Return the centers as a DataFrame keyed by cluster."""
        return center_table(spark, np.arange(len(self.sizes)), self.sizes, self.centers)

    def separation(self) -> float:
        """Return the between-cluster sum of squares. On fixed data, higher means lower inertia."""
        global_mean = self.sizes @ self.centers / self.sizes.sum()
        return float(self.sizes @ squared_norms(self.centers - global_mean))


@dataclass(frozen=True)
class KMeans:
    """A k-means estimator that keeps the best of several initializations.

    The result depends only on the keys, vectors and seed.
    """

    starts: int = 10
    seed: int = SEED
    max_iterations: int = MAX_ITERATIONS

    def fit(
        self, vectors: DataFrame, k: int = DEFAULT_NUM_CLUSTERS, key: str = "user_id"
    ) -> Clustering:
        """Fit ``k`` clusters, or one per distinct vector if there are fewer."""
        with VectorSet(vectors.select(key, "embedding"), key) as points:
            if not points.size:
                return Clustering(
                    np.empty((0, 0)), np.empty((0, 0)), np.zeros(0, dtype=np.int64)
                )
            candidates = self._candidates(points, k)
        # Release the cache first: the iterations need the space for their own copy of the vectors.
        return self._fit_all(points, candidates, [k])[0]

    def fit_each(
        self, points: VectorSet, k_values: Iterable[int]
    ) -> dict[int, Clustering]:
        """Fit a model for each k that is less than the number of distinct vectors."""
        if not points.size:
            return {}
        requested_ks = sorted(set(k_values))
        candidates = self._candidates(points, requested_ks[-1])
        valid_ks = [k for k in requested_ks if k < len(candidates.vectors)]
        return (
            dict(zip(valid_ks, self._fit_all(points, candidates, valid_ks)))
            if valid_ks
            else {}
        )

    def refine(
        self, points: VectorSet, initial_centers: Sequence[np.ndarray]
    ) -> list[Clustering]:
        """Iterate on all vectors until every trial converges or ``max_iterations`` is reached.

        Center shifts are compared with the within-cluster variance, which outliers cannot inflate.
        """
        variance = _mean_variance(points, origin=initial_centers[0][0])

        def has_converged(fit: Clustering) -> bool:
            within_variance = variance - fit.separation() / (
                points.size * fit.centers.shape[1]
            )
            unchanged = np.allclose(fit.centers, fit.anchors, rtol=1e-12, atol=1e-15)
            in_tolerance = (
                squared_norms(fit.centers - fit.anchors).sum()
                <= CONVERGENCE_TOLERANCE * within_variance
            )
            return fit.sizes.all() and (unchanged or in_tolerance)

        fits: dict[int, Clustering] = {}
        trials = dict(enumerate(initial_centers))
        with ClusterSums(points) as sums:
            for _ in range(self.max_iterations):
                fits.update(
                    zip(
                        trials,
                        map(_build_clustering, trials.values(), sums.under(trials)),
                    )
                )
                active = (
                    trial_id for trial_id in trials if not has_converged(fits[trial_id])
                )
                trials = {
                    trial_id: _update_centers(fits[trial_id], points)
                    for trial_id in active
                }
                if not trials:
                    break
        logger.info(
            "k-means measured %d distances and was spared %d",
            sums.measured,
            sums.spared,
        )
        return list(fits.values())

    def _candidates(self, points: VectorSet, k: int) -> Candidates:
        if not 1 <= k <= MAX_BROADCAST_CENTERS:
            raise ValueError(
                f"The cluster count must be from 1 to {MAX_BROADCAST_CENTERS}"
            )
        return Candidates.draw(points, k, self.seed)

    def _fit_all(
        self, points: VectorSet, candidates: Candidates, k_values: Sequence[int]
    ) -> list[Clustering]:
        trial_params = [
            (k, restart, self.seed) for k in k_values for restart in range(self.starts)
        ]
        fits = self.refine(
            points, candidates.starts(points.frame.sparkSession, trial_params)
        )
        offsets = range(0, len(fits), self.starts)
        return [
            _select_best_fit(fits[offset : offset + self.starts]) for offset in offsets
        ]


def warm_start(
    vectors: DataFrame, centers: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> tuple[DataFrame, int]:
    """Run k-means from the given centers and return the final centers and iteration count.

    Cluster IDs are preserved, and a cluster that becomes empty keeps its previous center.
    """
    initial_centers = (
        centers.orderBy("cluster").limit(MAX_BROADCAST_CENTERS + 1).toArrow()
    )
    if initial_centers.num_rows > MAX_BROADCAST_CENTERS:
        raise ValueError(f"The cluster count must be at most {MAX_BROADCAST_CENTERS}")
    with VectorSet(vectors.select("user_id", "embedding")) as points, ClusterSums(
        points
    ) as sums:
        if not (initial_centers.num_rows and points.size):
            return centers, 0
        anchors = to_matrix(initial_centers["center"])
        tolerance = CONVERGENCE_TOLERANCE * _mean_variance(points, origin=anchors[0])
        for iteration in range(1, max_iterations + 1):
            fit = _build_clustering(anchors, *sums.under({0: anchors}))
            if squared_norms(fit.centers - anchors).sum() <= tolerance:
                break
            anchors = fit.centers
    cluster_ids = np.asarray(initial_centers["cluster"], dtype=np.int64)
    return (
        center_table(vectors.sparkSession, cluster_ids, fit.sizes, fit.centers),
        iteration,
    )


def quantize(
    points: VectorSet, k: int, iterations: int, seed: int = SEED
) -> np.ndarray:
    """Summarize the vectors with at most ``k`` centers, using a fixed number of full iterations."""
    centers = np.unique(collect_matrix(points.sample(k, seed)), axis=0)
    for _ in range(iterations):
        centers = _build_clustering(
            centers, _compute_cluster_sums(points, centers)
        ).centers
    return centers


def _select_best_fit(fits: Sequence[Clustering]) -> Clustering:
    """Return the lowest-inertia fit. Near-ties go to the first, so rounding cannot decide them."""
    max_separation = max(fit.separation() for fit in fits)
    best = next(fit for fit in fits if fit.separation() >= max_separation * (1 - 1e-10))
    # A cluster stays empty only when vectors differ by less than floating-point precision.
    non_empty = best.sizes > 0
    return Clustering(
        best.anchors[non_empty], best.centers[non_empty], best.sizes[non_empty]
    )


def _mean_variance(points: VectorSet, origin: np.ndarray) -> float:
    def sum_moments(batch: pa.RecordBatch) -> np.ndarray:
        shifted = to_matrix(batch["embedding"]) - origin
        return np.stack([shifted.sum(axis=0), (shifted**2).sum(axis=0)])

    means, mean_squares = points.sum(sum_moments).reshape(2, -1) / points.size
    return max(float(np.mean(mean_squares - means**2)), 0.0)


def _compute_cluster_sums(points: VectorSet, centers: np.ndarray) -> np.ndarray:
    """Compute per-cluster counts and sums like ``ClusterSums``, but without pruning.

    Used when the centers still move too far for distance bounds to help.
    """

    def sum_by_cluster(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["embedding"])
        augmented = np.column_stack([np.ones(len(vectors)), vectors])
        return group_sums(
            augmented, find_nearest_centers(vectors, centers), len(centers)
        )

    return points.sum(sum_by_cluster).reshape(len(centers), -1)


def _build_clustering(anchors: np.ndarray, sums: np.ndarray) -> Clustering:
    sizes = sums[:, 0]
    return Clustering(
        anchors, group_means(sums[:, 1:], sizes, anchors), sizes.astype(int)
    )


def _update_centers(fit: Clustering, points: VectorSet) -> np.ndarray:
    """Return the cluster means, reseeding empty clusters with the farthest vectors."""
    non_empty_centers = fit.centers[fit.sizes > 0]
    if num_empty := len(fit.centers) - len(non_empty_centers):
        return np.vstack(
            [
                non_empty_centers,
                *find_farthest_vectors(points, non_empty_centers, num_empty),
            ]
        )
    return non_empty_centers
