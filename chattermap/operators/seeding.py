"""Initialize k-means centers from the full dataset with k-means|| (Bahmani et al., 2012).

Each of a few scans samples many vectors, weighted by squared distance to the existing candidates,
so even small, distant clusters are found. Each candidate is then weighted by the number of vectors
nearest to it. All restarts and cluster counts share the candidates and reduce them independently.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chattermap.functions.vectors import (
    DistanceCalculator,
    group_means,
    group_sums,
    find_nearest_centers,
    to_lists,
    to_matrix,
)
from chattermap.operators.vector_set import VectorSet, collect_matrix

DRAWS = 3
# Each scan samples twice as many vectors as there are clusters, plus this many.
EXTRA_CANDIDATES = 100
REDUCTION_ITERATIONS = 30


@dataclass(frozen=True)
class Candidates:
    """Distinct candidate centers, each weighted by the number of vectors nearest to it."""

    vectors: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, points: VectorSet, num_clusters: int, seed: int) -> "Candidates":
        """Sample more than ``num_clusters`` candidates, or all distinct vectors if too few exist.

        ``points`` must not be empty.
        """
        vectors, rounds = collect_matrix(points.sample(1, seed)), 0
        while rounds < DRAWS or len(vectors) <= num_clusters:
            rounds += 1
            # Weighted sampling: divide exponential variates by the weights and take the smallest.
            random_int = F.pmod(
                F.xxhash64(points.key, F.lit(seed), F.lit(rounds)), 2**50
            )
            exp_variate = -F.ln((random_int + 0.5) / 2**50)
            sampled = find_farthest_vectors(
                points, vectors, 2 * num_clusters + EXTRA_CANDIDATES, exp_variate
            )
            previous_count, vectors = len(vectors), np.unique(
                np.vstack([vectors, *sampled]), axis=0
            )
            if len(vectors) == previous_count:
                break

        def count_assignments(batch: pa.RecordBatch) -> np.ndarray:
            labels = find_nearest_centers(to_matrix(batch["embedding"]), vectors)
            return np.bincount(labels, minlength=len(vectors))

        weights = points.sum(count_assignments)
        return cls(vectors[weights > 0], weights[weights > 0])

    def starts(
        self, spark: SparkSession, runs: Sequence[tuple[int, ...]]
    ) -> list[np.ndarray]:
        """Compute initial centers for each ``(num_clusters, *seeds)`` tuple in ``runs``."""
        num_tasks = min(len(runs), spark.sparkContext.defaultParallelism)
        broadcast_candidates = spark.sparkContext.broadcast(
            (self.vectors, self.weights)
        )

        def initialize_centers(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            candidates = Candidates(*broadcast_candidates.value)
            for task_id in (
                task_id for batch in batches for task_id in batch["id"].to_pylist()
            ):
                for run_idx in range(task_id, len(runs), num_tasks):
                    num_clusters = runs[run_idx][0]
                    rng = np.random.default_rng(runs[run_idx])
                    centers = candidates._settle(
                        candidates._spread(num_clusters, rng)
                    ).reshape(1, -1)
                    yield pa.record_batch(
                        {"number": [run_idx], "centers": to_lists(centers)}
                    )

        task_ids = spark.range(num_tasks, numPartitions=num_tasks)
        results = task_ids.mapInArrow(
            initialize_centers, "number bigint, centers array<double>"
        ).toArrow()
        broadcast_candidates.destroy()
        flat_centers = results.sort_by("number")["centers"]
        return [
            np.asarray(centers.values).reshape(-1, self.vectors.shape[1])
            for centers in flat_centers
        ]

    def _spread(self, num_clusters: int, rng: np.random.Generator) -> np.ndarray:
        """Select centers with greedy k-means++ (Arthur and Vassilvitskii, 2007).

        Stops early if no candidates remain.
        """
        vectors = self.vectors
        weights = self.weights
        distances = DistanceCalculator(self.vectors)
        center_indices = [rng.choice(len(vectors), p=weights / weights.sum())]
        [costs] = distances.squared(vectors[center_indices]) * weights
        while len(center_indices) < num_clusters and costs.any():
            trials = rng.choice(
                len(vectors), 2 + int(np.log(num_clusters)), p=costs / costs.sum()
            )
            trial_costs = np.minimum(
                distances.squared(vectors[trials]) * weights, costs
            )
            best_trial = trial_costs.sum(axis=1).argmin()
            center_indices.append(trials[best_trial])
            costs = trial_costs[best_trial]
        return vectors[center_indices]

    def _settle(self, centers: np.ndarray) -> np.ndarray:
        """Run weighted Lloyd iterations on the candidates, stopping early on convergence."""
        weighted_vectors = self.vectors * self.weights[:, None]
        previous_labels = None
        for _ in range(REDUCTION_ITERATIONS):
            labels = find_nearest_centers(self.vectors, centers)
            if np.array_equal(labels, previous_labels):
                break
            sizes = np.bincount(labels, self.weights, len(centers))
            centers = group_means(
                group_sums(weighted_vectors, labels, len(centers)), sizes, centers
            )
            previous_labels = labels
        return centers


def find_farthest_vectors(
    points: VectorSet, centers: np.ndarray, count: int, divisor: Column | int = 1
) -> np.ndarray:
    """Return up to ``count`` vectors that are farthest from their nearest center.

    Vectors are ranked by squared distance divided by ``divisor``.
    """

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield only rows in the partition's running top ``count``, including ties."""
        distances = DistanceCalculator(centers)
        smallest_keys = np.full(count, np.inf)
        for batch in batches:
            chunks = distances.squared_in_chunks(to_matrix(batch["embedding"]))
            min_sq_dists = np.concatenate(
                [sq_dists.min(axis=1) for _, sq_dists in chunks]
            )
            nonzero_idx = np.flatnonzero(min_sq_dists)
            sort_keys = (
                np.asarray(batch["turn"])[nonzero_idx] / min_sq_dists[nonzero_idx]
            )
            smallest_keys = np.partition(
                np.append(smallest_keys, sort_keys), count - 1
            )[:count]
            in_top_k = ~(sort_keys > smallest_keys[-1])
            yield batch.drop_columns("turn").take(nonzero_idx[in_top_k]).append_column(
                "turn", sort_keys[in_top_k]
            )

    df = points.frame.select(
        points.key, "embedding", F.lit(divisor).cast("double").alias("turn")
    )
    ranked = df.mapInArrow(prune_partition, df.schema).orderBy("turn", points.key)
    return collect_matrix(ranked.limit(count))
