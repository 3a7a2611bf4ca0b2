"""Check that k-means bounds prune distance computations without changing cluster assignments."""

import numpy as np
import pytest
from pyspark import Accumulator

from chattermap.functions.vectors import find_nearest_centers
from chattermap.operators import lloyd, vector_set
from chattermap.operators.lloyd import ClusterSums
from chattermap.operators.vector_set import VectorSet
from chattermap.sources.workspace import materialize
from tests.datasets import make_blobs, make_vectors_df


def assert_sums_match_reference(
    actual: list[np.ndarray], vectors: np.ndarray, trials: dict
) -> None:
    for sums, centers in zip(actual, trials.values(), strict=True):
        labels = find_nearest_centers(vectors, centers)
        assert (sums[:, 0] == np.bincount(labels, minlength=len(centers))).all()
        totals = [np.bincount(labels, values, len(centers)) for values in vectors.T]
        assert sums[:, 1:] == pytest.approx(np.transpose(totals))


def test_pruning_reduces_distance_computations_without_changing_clusters(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"})
    vectors, _ = make_blobs(groups=10, size=10_000, noise=3)
    trials = {0: vectors[:10], 1: vectors[100:114], 2: vectors[200:206]}
    with ClusterSums(
        VectorSet(materialize(make_vectors_df(spark, vectors)))
    ) as aggregator:
        for _ in range(25):
            actual = aggregator.under(trials)
            assert_sums_match_reference(actual, vectors, trials)
            trials = {
                trial_id: sums[:, 1:] / sums[:, :1]
                for trial_id, sums in zip(trials, actual)
            }
    brute_force_count = 25 * 30 * len(vectors)
    assert (
        aggregator.measured + aggregator.spared == brute_force_count
        and aggregator.measured < 0.6 * brute_force_count
    )


@pytest.mark.parametrize("offset", [0, 1e6])
def test_sums_handle_ties_large_center_shifts_finished_trials_and_cache_eviction(
    spark, monkeypatch, offset
):
    monkeypatch.setattr(lloyd, "CENSUS_OVERHEAD", 0)
    vectors = offset + np.random.default_rng(0).integers(0, 9, (600, 1))
    steps = [
        {0: [0, 4, 8], 1: [5], 2: [1, 1, 7]},
        {0: [0, 4, 8], 1: [4], 2: [1, 2, 6]},
        {0: [8, 4, 0], 2: [1.01, 2.99, 99]},
        {2: [1, 3]},
        {2: [1.5, 2.5], 3: [0, 8]},
    ]
    with ClusterSums(VectorSet(make_vectors_df(spark, vectors))) as aggregator:
        for step in steps:
            trials = {
                trial_id: offset + np.array(centers, float)[:, None]
                for trial_id, centers in step.items()
            }
            assert_sums_match_reference(aggregator.under(trials), vectors, trials)
            spark.catalog.clearCache()


def track_scans(spark, monkeypatch, metric_fn) -> Accumulator:
    """Accumulate a metric over every batch sent to Python when scanning the cached assignments."""
    total = spark.sparkContext.accumulator(0)
    corrected_sums = lloyd._corrected_sums

    def corrected_sums_spy(*args) -> np.ndarray:
        total.add(metric_fn(args[-1]))
        return corrected_sums(*args)

    monkeypatch.setattr(lloyd, "_corrected_sums", corrected_sums_spy)
    return total


def test_large_assignment_cache_is_scanned_in_bounded_batches(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"})
    monkeypatch.setattr(vector_set, "MIN_ROWS_PER_TASK", 100_000)
    oversized_batches = track_scans(
        spark, monkeypatch, lambda batch: batch.get_total_buffer_size() > 8 << 20
    )
    vectors = spark.range(100_000, numPartitions=1).selectExpr(
        "id AS user_id", "array_repeat(double(id % 2), 64) AS embedding"
    )
    with ClusterSums(VectorSet(vectors)) as aggregator:
        [sums] = aggregator.under({0: np.stack([np.zeros(64), np.ones(64)])})
    assert sums[:, :2].tolist() == [[50_000, 0], [50_000, 50_000]]
    assert oversized_batches.value == 0


def test_pruned_vectors_are_not_sent_to_python(spark, monkeypatch):
    def count_vectors(batch) -> int:
        """Count the vectors in a batch. Each takes two doubles here: a count and one component."""
        return sum(map(len, batch["counted"].to_pylist())) // 16

    vectors_sent = track_scans(spark, monkeypatch, count_vectors)
    vectors = np.arange(5000.0)[:, None]
    steps = [
        {0: [0, 9], 1: [1000, 4000], 2: [500, 2000]},
        {1: [1010, 4010], 2: [490, 1990]},
    ]
    with ClusterSums(VectorSet(make_vectors_df(spark, vectors))) as aggregator:
        for step in steps:
            trials = {
                trial_id: np.array(centers, float)[:, None]
                for trial_id, centers in step.items()
            }
            assert_sums_match_reference(aggregator.under(trials), vectors, trials)
    assert 0 < vectors_sent.value < 500
