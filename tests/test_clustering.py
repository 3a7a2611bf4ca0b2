"""Tests for k-means, selection of k, and nearest-center assignment."""

import numpy as np
import pytest

from chattermap.operators import vector_set
from chattermap.operators.centers import center_table, with_nearest_center
from chattermap.operators.kmeans import KMeans, warm_start
from chattermap.operators.seeding import find_farthest_vectors
from chattermap.operators.sweep import Sweep, choose_clustering, sweep_cluster_counts
from chattermap.plans import clustering, saved_clusters
from chattermap.plans.cleaning import CLEANED_TEXT_SQL, DEDUP_POSTS_SQL
from chattermap.plans.embeddings import ALL_USER_EMBEDDINGS_SQL, TEXT_VECTORS_SQL
from tests.datasets import make_blobs, make_vectors_df
from tests.support import (
    pairwise_distances,
    assert_good_clustering,
    assert_same_rows,
    brute_force_silhouette,
    cluster_means,
    column_to_numpy,
    rows_of,
    run_sql,
    load_author_vectors,
)


def predict_labels(fit, df) -> np.ndarray:
    return column_to_numpy(fit.assign(df).toArrow().sort_by("user_id"), "cluster")


def assert_valid_clustering_result(result, key, expected, output) -> None:
    """Check clustering quality on the expected vectors, and the resulting distances and centers."""
    actual = result.toArrow().sort_by(key)
    expected = expected.sort_by(key)
    assert actual[key].to_pylist() == expected[key].to_pylist()
    vectors = column_to_numpy(expected, "embedding")
    labels = column_to_numpy(actual, "cluster")
    assert_good_clustering(vectors, labels, 10)
    means = cluster_means(vectors, labels)
    distances = np.linalg.norm(vectors - means[labels], axis=1)
    assert column_to_numpy(actual, "distance") == pytest.approx(distances)
    centers = output.table("cluster_centers").read().toArrow().sort_by("cluster")
    assert column_to_numpy(centers, "center") == pytest.approx(means)


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_saved_vectors_are_clustered(spark, request, dataset, output):
    data_dir = request.getfixturevalue(dataset)
    result = clustering.kmeans_users(spark, data_dir, output.folder)
    assert_valid_clustering_result(
        result, "user_id", run_sql(data_dir, "FROM author_vectors"), output
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_all_active_authors_are_clustered(spark, request, dataset, output):
    data_dir = request.getfixturevalue(dataset)
    active_authors = run_sql(
        data_dir, f"FROM ({ALL_USER_EMBEDDINGS_SQL}) WHERE cast_count >= 5"
    )
    result = clustering.cluster_all_authors(spark, data_dir, output.folder)
    assert_valid_clustering_result(result, "user_id", active_authors, output)


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_posts_are_clustered(spark, request, dataset, output):
    data_dir = request.getfixturevalue(dataset)
    vectors = run_sql(
        data_dir,
        f"""FROM (SELECT post_key, {CLEANED_TEXT_SQL} AS cleaned_text FROM ({DEDUP_POSTS_SQL}))
        JOIN ({TEXT_VECTORS_SQL}) USING (cleaned_text) WHERE list_max(embedding) > 0""",
    )
    result = clustering.cluster_posts(spark, data_dir, output.folder)
    assert_valid_clustering_result(result, "post_key", vectors, output)


def test_overlapping_clusters_are_refined_on_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_set, "FAN_IN", 2)
    vectors, _ = make_blobs(groups=4, size=400, noise=4)
    df = make_vectors_df(spark, vectors)
    assert_good_clustering(vectors, predict_labels(KMeans().fit(df, 5), df), 5)


def test_fit_is_independent_of_row_order(spark):
    df = make_vectors_df(spark, make_blobs(groups=3, size=100, noise=5)[0])
    shuffled_df = df.repartition(5).sortWithinPartitions("embedding")
    first, second = (
        predict_labels(KMeans().fit(input_df, 7), input_df)
        for input_df in (df, shuffled_df)
    )
    assert (first == second).all()


def test_rare_vectors_get_own_clusters_when_most_are_duplicates(spark):
    vectors = np.array(
        [[0.0, 0.0]] * 900 + [[-0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [5.0, 5.0]]
    )
    fit = KMeans().fit(make_vectors_df(spark, vectors), 10)
    assert sorted(fit.sizes) == [1, 1, 1, 901]


def test_fit_is_numerically_stable_far_from_origin(spark):
    vectors, true_labels = make_blobs(groups=3, size=20)
    df = make_vectors_df(spark, vectors * 1e-3 + 1e6)
    assert len(set(zip(predict_labels(KMeans().fit(df, 3), df), true_labels))) == 3


def test_empty_cluster_is_reseeded_at_farthest_vector(spark):
    points = vector_set.VectorSet(make_vectors_df(spark, [[0.0], [1.0], [10.0]]))
    [fit] = KMeans().refine(points, [np.array([[1.0], [99.0]])])
    assert sorted(fit.centers.ravel()) == [0.5, 10]


def test_farthest_vectors_are_ranked_across_batches_with_ties_broken_by_lowest_key(
    spark,
):
    vectors = np.random.default_rng(0).integers(-200, 201, (3000, 1)).astype(float)
    points = vector_set.VectorSet(make_vectors_df(spark, vectors).repartition(3))
    ranked = vectors[np.argsort(-np.abs(vectors.ravel()), kind="stable")]
    assert (find_farthest_vectors(points, np.zeros((1, 1)), 40) == ranked[:40]).all()
    assert len(
        find_farthest_vectors(points, np.zeros((1, 1)), 3000)
    ) == np.count_nonzero(vectors)


def test_small_outlier_clusters_are_found_in_large_dataset(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"})
    vectors, true_labels = make_blobs(groups=5, size=20_000, noise=1)
    true_labels[:15] = 5 + np.arange(15) % 5
    vectors[:15] += 300 * np.eye(7)[true_labels[:15] - 5]
    df = make_vectors_df(spark, vectors)
    cost = (
        KMeans().fit(df, 10).assign(df).selectExpr("sum(pow(distance, 2))").first()[0]
    )
    assert (
        cost
        <= 1.01
        * ((vectors - cluster_means(vectors, true_labels)[true_labels]) ** 2).sum()
    )


@pytest.mark.parametrize(
    "job",
    [
        clustering.kmeans_users,
        clustering.silhouette_sweep,
        clustering.kmeans_warm_start,
        clustering.cluster_posts,
        saved_clusters.cluster_classifier,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_sweep_recovers_ground_truth_clusters(spark):
    vectors, true_labels = make_blobs(groups=6, size=20)
    df = make_vectors_df(spark, vectors)
    fit, sweep = choose_clustering(df)
    assert list(sweep.scores) == list(range(5, 21)) and sweep.best_k == 6
    assert len(set(zip(predict_labels(fit, df), true_labels))) == 6


def test_sweep_breaks_ties_by_smallest_k(spark):
    assert Sweep(spark.range(0), fits={}, scores={7: 0.4, 5: 0.1, 6: 0.4}).best_k == 6


def test_sweep_keeps_k_below_distinct_vector_count(spark):
    seven_distinct_df, five_distinct_df = (
        make_vectors_df(spark, np.tile(np.eye(n), (4, 1))) for n in (7, 5)
    )
    assert list(sweep_cluster_counts(seven_distinct_df).scores) == [5, 6]
    assert sweep_cluster_counts(five_distinct_df).assignments().collect() == []
    with pytest.raises(ValueError, match="too few distinct vectors"):
        choose_clustering(five_distinct_df)


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_sweep_scores_every_fit_and_selects_best(spark, request, dataset, output):
    data_dir = request.getfixturevalue(dataset)
    vectors = load_author_vectors(data_dir)
    sweep = (
        clustering.silhouette_sweep(spark, data_dir)
        .toPandas()
        .sort_values(["k", "user_id"])
    )
    assert sorted(set(sweep.k)) == list(range(5, 21))
    for k, fit in sweep.groupby("k"):
        assert_good_clustering(vectors, fit.cluster.to_numpy(), k)
        expected_score = brute_force_silhouette(vectors, fit.cluster.to_numpy())
        assert fit.silhouette_score.to_numpy() == pytest.approx(expected_score)
    best = sweep[sweep.is_best]
    assert len(best) == len(vectors)
    assert best.silhouette_score.min() == sweep.silhouette_score.max()

    result = clustering.cluster_users(spark, data_dir, output.folder)
    assignments = result.toPandas().sort_values("user_id")
    assert list(assignments.cluster) == list(best.cluster) and set(
        assignments.k
    ) == set(best.k)
    assert_same_rows(
        output.csv("user_clusters").read(), result.drop("k", "silhouette_score")
    )
    assert output.csv("silhouette_scores").read().count() == 16
    sizes = dict(rows_of(output.csv("cluster_sizes").read().drop("cast_count")))
    assert sizes == assignments.cluster.value_counts().to_dict()


def test_explicit_k_skips_sweep(spark, tiny_dir, output):
    result = clustering.cluster_users(spark, tiny_dir, output.folder, clusters=3)
    assert rows_of(result.select("k").distinct()) == [(3,)]
    assert rows_of(output.csv("silhouette_scores").read().select("k")) == [(3,)]


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_warm_start_matches_reference_lloyd_algorithm(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    saved_centers = run_sql(data_dir, saved_clusters.CLUSTER_CENTERS_SQL).sort_by(
        "cluster"
    )
    vectors = load_author_vectors(data_dir)
    centers = column_to_numpy(saved_centers, "center")
    for iterations in range(1, 301):
        labels = pairwise_distances(centers, vectors).argmin(axis=0)
        previous_centers = centers.copy()
        centers[np.unique(labels)] = cluster_means(vectors, labels)
        if ((centers - previous_centers) ** 2).sum() <= 1e-4 * vectors.var(
            axis=0
        ).mean():
            break
    distances = pairwise_distances(centers, vectors)

    actual = clustering.kmeans_warm_start(spark, data_dir).toArrow().sort_by("user_id")
    assert (
        column_to_numpy(actual, "cluster")
        == column_to_numpy(saved_centers, "cluster")[distances.argmin(axis=0)]
    ).all()
    assert column_to_numpy(actual, "distance") == pytest.approx(distances.min(axis=0))
    assert set(column_to_numpy(actual, "rounds")) == {iterations}


def test_warm_start_leaves_empty_cluster_center_unchanged(spark):
    centers = center_table(
        spark, np.array([4, 9]), np.ones(2, int), np.array([[0.0], [50.0]])
    )
    final_centers, _ = warm_start(make_vectors_df(spark, [[1.0], [3.0]]), centers)
    assert rows_of(final_centers) == [(4, 2, [2.0]), (9, 0, [50.0])]


@pytest.mark.parametrize("page_size", [2, 100])
def test_nearest_center_breaks_ties_by_lowest_cluster_id_for_any_page_size(
    spark, page_size
):
    center_vectors = np.array([[0.7, 0.3], [0.1, 0.3], [9.0, 9.0], [0.1, 0.3]])
    centers = center_table(
        spark, np.array([8, 30, 20, 10]), np.ones(4, int), center_vectors
    )
    points = make_vectors_df(spark, [[0.4, 0.3], [0.0, 0.0], [8.0, 9.0]])
    actual = with_nearest_center(points, centers, page_size).select(
        "user_id", "cluster", "is_zero"
    )
    assert rows_of(actual) == [(0, 8, False), (1, 10, True), (2, 20, False)]
