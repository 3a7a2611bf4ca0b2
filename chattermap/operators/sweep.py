"""Select the number of clusters by silhouette score."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.vectors import find_nearest_centers, to_lists, to_matrix
from chattermap.operators.kmeans import Clustering, KMeans
from chattermap.operators.silhouette import Assignment, estimate_silhouettes
from chattermap.operators.vector_set import SEED, VectorSet

CLUSTER_COUNTS = range(5, 21)


@dataclass(frozen=True)
class Sweep:
    """Fitted models and silhouette scores for a set of vectors, keyed by cluster count."""

    vectors: DataFrame
    fits: Mapping[int, Clustering]
    scores: Mapping[int, float]

    @property
    def best_k(self) -> int:
        """The cluster count with the highest score, breaking ties by smallest count."""
        if not self.scores:
            raise ValueError(
                "There are too few distinct vectors for any of the cluster counts"
            )
        return max(sorted(self.scores), key=self.scores.get)

    def score_table(self) -> DataFrame:
        """Return one row per cluster count with ``k``, ``silhouette_score`` and ``is_best``."""
        columns = {
            "k": pa.array(list(self.scores), pa.int32()),
            "silhouette_score": pa.array(list(self.scores.values()), pa.float64()),
            "is_best": pa.array([k == self.best_k for k in self.scores], pa.bool_()),
        }
        return self.vectors.sparkSession.createDataFrame(pa.table(columns)).coalesce(1)

    def assignments(self) -> DataFrame:
        """Return each user's cluster for every ``k``, along with that model's silhouette score."""
        anchors_by_model = [model.anchors for model in self.fits.values()]

        @F.arrow_udf("array<int>")
        def assign_clusters(embeddings: pa.Array) -> pa.Array:
            points = to_matrix(embeddings)
            labels = np.array(
                [find_nearest_centers(points, anchors) for anchors in anchors_by_model],
                dtype=np.int32,
            )
            return to_lists(labels.reshape(len(anchors_by_model), len(points)).T)

        pairs = F.arrays_zip(
            F.lit(list(self.fits)).cast("array<int>"), assign_clusters("embedding")
        )
        user_clusters = self.vectors.select(
            "user_id", F.inline(pairs).alias("k", "cluster")
        )
        scored = user_clusters.join(F.broadcast(self.score_table()), "k")
        return scored.select("k", "user_id", "cluster", "silhouette_score", "is_best")


def score_fits(
    points: VectorSet, models: Mapping[int, Clustering], seed: int = SEED
) -> Sweep:
    """Score models fitted on the same vectors in shared scans, skipping single-cluster models."""

    def build_assignment(model: Clustering) -> Assignment:
        anchors = model.anchors
        sizes = dict(enumerate(model.sizes))
        return Assignment(
            sizes,
            lambda batch: find_nearest_centers(to_matrix(batch["embedding"]), anchors),
        )

    models = {k: model for k, model in models.items() if len(model.sizes) > 1}
    assignments = [build_assignment(model) for model in models.values()]
    scores = estimate_silhouettes(points, lambda: [assignments], seed) if models else []
    return Sweep(points.frame, models, dict(zip(models, scores)))


def sweep_cluster_counts(
    vectors: DataFrame, cluster_counts: Iterable[int] = CLUSTER_COUNTS, seed: int = SEED
) -> Sweep:
    """Fit and score a model for each cluster count below the number of distinct vectors."""
    with VectorSet(vectors.select("user_id", "embedding")) as points:
        return score_fits(
            points, KMeans(seed=seed).fit_each(points, cluster_counts), seed
        )


def choose_clustering(
    vectors: DataFrame, num_clusters: int | None = None, seed: int = SEED
) -> tuple[Clustering, Sweep | None]:
    """Return the best model and its sweep, or ``(model, None)`` if ``num_clusters`` is given."""
    if num_clusters is not None:
        return KMeans(seed=seed).fit(vectors, num_clusters), None
    sweep = sweep_cluster_counts(vectors, seed=seed)
    return sweep.fits[sweep.best_k], sweep
