"""Tests for initializing neighbour lists on large tables by probing the nearest cells."""

import numpy as np
import pytest

from chattermap.functions.links import find_neighbors_in_cells
from chattermap.operators import neighbour_graph as descent
from chattermap.operators.neighbour_graph import build_neighbour_graph
from chattermap.operators.vector_set import VectorSet
from tests.datasets import make_vectors_df
from tests.support import pairwise_distances, rows_of
from tests.test_neighbour_graph import build_graph, measure_recall


def test_cell_search_meets_recall_without_refinement_for_any_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(descent, "MAX_LEAF_START", 1000)
    rng = np.random.default_rng(0)
    # Low-norm vectors are hubs that skew one cell; the last few are outliers in their own cell.
    vectors = rng.normal(size=(2000, 24)) * rng.uniform(0.1, 1, (2000, 1))
    vectors[-3:] *= 1000
    graph = build_graph(spark, vectors, 10, 0.95)
    assert len(graph.recalls) == 1 and measure_recall(graph, vectors, 10) >= 0.94
    repartitioned_graph = build_neighbour_graph(
        VectorSet(make_vectors_df(spark, vectors).repartition(3)), 10, 0.95
    )
    assert rows_of(repartitioned_graph.nodes) == rows_of(graph.nodes)


def test_finds_nearest_candidates_in_probed_cells_within_radius():
    queries, candidates = np.split(
        1e6 + np.random.default_rng(0).normal(size=(3300, 8)), [300]
    )
    radii = np.tile([np.inf, 1.2], 150)
    probes = [(np.arange(300), range(5)), (np.arange(200), range(5, 3000))]
    actual = find_neighbors_in_cells(probes, queries, candidates, radii, 7)
    distances = pairwise_distances(queries, candidates)
    for query_id, radius in enumerate(radii):
        nearest = np.sort(distances[query_id, : 3000 if query_id < 200 else 5])[:7]
        assert actual.distances[actual.nodes == query_id] == pytest.approx(
            nearest[nearest <= radius]
        )
