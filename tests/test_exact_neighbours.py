"""Tests for the number of candidates per vector in exact nearest-neighbour search."""

import numpy as np

from chattermap.operators import neighbours
from chattermap.operators.vector_set import VectorSet
from tests.datasets import make_vectors_df


def test_query_keeps_one_candidate_list_per_cell_group_regardless_of_cells_probed(
    spark,
):
    vectors = np.random.default_rng(0).normal(size=(3000, 32))
    points = VectorSet(make_vectors_df(spark, vectors).selectExpr("*", "1 AS copy"))
    index = neighbours._CellIndex(points, 3, neighbours.TILE_ROWS)
    num_cell_groups, max_probes = index.homes.selectExpr(
        "max(district) + 1", "max(size(visits))"
    ).first()
    [max_candidates] = (
        index.candidates().groupBy("user_id").count().selectExpr("max(count)").first()
    )
    assert max_probes <= num_cell_groups and max_candidates <= 3 * (num_cell_groups + 1)
