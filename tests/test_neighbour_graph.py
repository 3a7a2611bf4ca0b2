"""Tests for NN-descent recall against brute force and for how its cost scales."""

import numpy as np
import pytest

from chattermap.functions import links
from chattermap.functions.split_tree import SplitTree
from chattermap.operators import neighbour_graph as descent
from chattermap.operators import tsne
from chattermap.operators.neighbour_graph import NeighbourGraph, build_neighbour_graph
from chattermap.operators.vector_set import VectorSet
from chattermap.sources.workspace import materialize
from tests.datasets import make_blobs, make_vectors_df
from tests.support import (
    pairwise_distances,
    column_to_numpy,
    rows_of,
    load_author_vectors,
)


@pytest.fixture(autouse=True)
def full_batches(settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"})


def build_graph(
    spark, vectors: np.ndarray, k: int, target_recall: float
) -> NeighbourGraph:
    return build_neighbour_graph(
        VectorSet(materialize(make_vectors_df(spark, vectors))), k, target_recall
    )


def measure_recall(
    graph: NeighbourGraph, vectors: np.ndarray, k: int, every: int = 1
) -> float:
    """Validate the neighbour lists and return their recall against brute-force k-NN."""
    nodes = graph.nodes.drop("embedding").toArrow().sort_by("user_id")
    assert sorted(column_to_numpy(nodes, "node")) == list(range(len(vectors)))
    neighbours = np.argsort(column_to_numpy(nodes, "node"))[
        column_to_numpy(nodes, "found")
    ]
    self_indices = np.arange(len(vectors))[:, None]
    assert (
        neighbours.shape[1] == k
        and (np.diff(np.sort(np.hstack([neighbours, self_indices]))) > 0).all()
    )
    distances = pairwise_distances(vectors[::every], vectors)
    neighbour_distances = np.take_along_axis(distances, neighbours[::every], axis=1)
    assert np.allclose(
        neighbour_distances,
        column_to_numpy(nodes, "distances")[::every],
        rtol=1e-12,
        atol=0,
    )
    return (neighbour_distances <= np.partition(distances, k)[:, [k]]).mean()


def test_tsne_graph_reaches_target_recall(spark, large_dir):
    vectors = np.unique(load_author_vectors(large_dir), axis=0)
    k = int(3 * tsne.PERPLEXITY)
    graph = build_graph(spark, vectors, k, tsne.GRAPH_RECALL)
    recall = measure_recall(graph, vectors, k, every=2)
    assert graph.recalls[0] < tsne.GRAPH_RECALL <= recall
    assert graph.recalls[-1] == pytest.approx(recall, abs=0.015)


def test_round_cost_is_linear_and_4x_input_adds_at_most_one_round(spark, monkeypatch):
    pair_counter = spark.sparkContext.accumulator(0)
    original_bounds = links.squared_distance_bounds

    def counting_bounds(left: np.ndarray, right: np.ndarray):
        pair_counter.add(len(left) * len(right))
        return original_bounds(left, right)

    monkeypatch.setattr(links, "squared_distance_bounds", counting_bounds)
    rounds = []
    for size in (6_000, 24_000):
        vectors = np.random.default_rng(size).normal(size=(size, 10))
        pairs_before = pair_counter.value
        graph = build_graph(spark, vectors, 10, 0.95)
        assert measure_recall(graph, vectors, 10, size // 400) >= 0.93
        rounds.append(len(graph.recalls) - 1)
        pairs_per_vector = (
            descent.NUM_TREES * descent.LEAF_ROWS
            + rounds[-1] * descent.DRAWS * descent.MIN_WIDTH
        )
        assert pair_counter.value - pairs_before == pytest.approx(
            size * pairs_per_vector, rel=0.05
        )
    assert 1 <= rounds[1] <= rounds[0] + 1


def test_widens_neighbour_lists_to_reach_recall_despite_hub(spark, monkeypatch):
    for name, value in {
        "MIN_WIDTH": 5,
        "DRAWS": 5,
        "LEAF_ROWS": 20,
        "SETTLED": 0.3,
    }.items():
        monkeypatch.setattr(descent, name, value)
    # The origin is a hub: it is the nearest neighbour of all the other vectors.
    vectors = np.vstack([np.zeros(40), np.random.default_rng(0).normal(size=(400, 40))])
    graph = build_graph(spark, vectors, 5, 0.93)
    assert (
        graph.recalls[1] < 0.8
        and measure_recall(graph, vectors, 5) == graph.recalls[-1] >= 0.93
    )


def test_hot_block_is_salted_without_dropping_candidates(spark, monkeypatch):
    vectors = np.vstack([np.zeros(40), np.random.default_rng(0).normal(size=(300, 40))])
    nn_descent = descent._Descent(len(vectors), width=4, draws=4, seed=0)
    neighbours_df = materialize(
        nn_descent.start(VectorSet(make_vectors_df(spark, vectors)), vectors)
    )
    unsalted_rows = rows_of(nn_descent.improve(neighbours_df, 1))
    monkeypatch.setattr(descent, "BLOCK_PAIRS", 100)
    neighbours_df = materialize(neighbours_df.repartition(6))
    assignments_df, group_cols = nn_descent._seats(neighbours_df, 1)
    group_sizes = column_to_numpy(
        assignments_df.where("guest IS NOT NULL")
        .groupBy(*group_cols)
        .count()
        .toArrow(),
        "count",
    )
    assert (
        group_sizes.sum() == 4 * len(vectors) and group_sizes.max() < len(vectors) / 2
    )
    assert (
        "_salt" in group_cols
        and rows_of(nn_descent.improve(neighbours_df, 1)) == unsalted_rows
    )


def test_many_rounds_plan_quickly_and_missed_recall_logs_warning(
    spark, monkeypatch, caplog
):
    overrides = {
        "MIN_WIDTH": 2,
        "DRAWS": 1,
        "MAX_DRAWS": 1,
        "LEAF_ROWS": 4,
        "MAX_ROUNDS": 16,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(descent, name, value)
    vectors = np.random.default_rng(0).normal(size=(100, 40))
    graph = build_graph(spark, vectors, 2, 0.99)
    assert (
        len(graph.recalls) == 17
        and measure_recall(graph, vectors, 2) == graph.recalls[-1] < 0.99
    )
    assert [record.levelname for record in caplog.records] == ["WARNING"]


def test_graph_with_ties_far_from_origin_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(descent, "LEAF_ROWS", 60)
    lattice = np.unique(np.random.default_rng(1).integers(0, 3, (900, 12)), axis=0)
    vectors = np.vstack([1e6 + lattice / 1024, np.full(12, 1e6 + 5)])
    baseline = build_graph(spark, vectors, 8, 0.99)
    monkeypatch.setattr(descent, "BLOCK_PAIRS", 100_000)
    repartitioned = build_neighbour_graph(
        VectorSet(make_vectors_df(spark, vectors).repartition(7)), 8, 0.99
    )
    assert len(baseline.recalls) > 1 and measure_recall(baseline, vectors, 8) >= 0.98
    assert rows_of(baseline.nodes) == rows_of(repartitioned.nodes)


def test_group_search_returns_nearest_neighbours_within_each_radius():
    points = np.array([[0.0], [1.0], [3.0], [7.0], [-1.0]])
    groups = [
        (np.array([0, 2]), np.array([0, 1, 2, 4])),
        (np.array([1, 2]), np.array([3])),
    ]
    radii = np.array([9, 9, 2.5, np.inf, 0.5])
    edges = np.column_stack(
        links.find_neighbors_in_groups(groups, points, radii, 2)
    ).tolist()
    assert edges == [
        [0, 1, 1],
        [0, 4, 1],
        [1, 0, 1],
        [1, 2, 2],
        [2, 1, 2],
        [3, 2, 4],
        [3, 1, 6],
    ]


def test_split_tree_preserves_clusters_and_partitions_unseen_vectors():
    vectors, labels = make_blobs(groups=4, size=5000)
    keys = SplitTree(vectors[:400], np.random.default_rng(0)).keys(vectors)
    assert np.count_nonzero(np.diff(labels[np.argsort(keys)])) == 3
    assert np.unique(keys, return_counts=True)[1].max() < descent.LEAF_ROWS / 10
