"""Tests for exact and estimated silhouette scores."""

import numpy as np
import pyarrow as pa
import pytest

from chattermap.functions.vectors import to_lists
from chattermap.operators.vector_set import VectorSet
from chattermap.plans import saved_clusters
from tests.datasets import make_vectors_df
from tests.support import assert_same_rows, rows_of, run_sql


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir", "empty_dir"])
def test_estimate_is_exact_on_small_table(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    estimate_df = saved_clusters.silhouette_estimate(spark, data_dir)
    assert_same_rows(estimate_df, run_sql(data_dir, saved_clusters.SILHOUETTE_SQL))
