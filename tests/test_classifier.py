"""Tests for predicting cluster labels from author vectors."""

import numpy as np
import pytest

from chattermap.operators.classifier import cross_val_predict
from chattermap.plans.embeddings import ALL_USER_EMBEDDINGS_SQL
from chattermap.plans.saved_clusters import cluster_classifier
from tests.datasets import make_vectors_df
from tests.support import (
    pairwise_distances,
    cluster_means,
    column_to_numpy,
    rows_of,
    run_sql,
)


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_predictions_are_out_of_fold(spark, request, dataset, output):
    data_dir = request.getfixturevalue(dataset)
    sql = f"FROM ({ALL_USER_EMBEDDINGS_SQL}) LEFT JOIN author_clusters USING (user_id)"
    authors = run_sql(data_dir, sql).sort_by("user_id")
    vectors = column_to_numpy(authors, "embedding")
    labels = column_to_numpy(authors, "cluster")
    folds = column_to_numpy(authors, "user_id") % 5
    has_label = np.asarray(authors["cluster"].is_valid())
    expected = np.zeros(len(vectors), dtype=np.int64)
    for fold in range(5):
        train_mask = has_label & (folds != fold)
        centroids = cluster_means(vectors[train_mask], labels[train_mask])
        nearest = pairwise_distances(centroids, vectors[folds == fold]).argmin(axis=0)
        expected[folds == fold] = np.unique(labels[train_mask])[nearest]

    actual = (
        cluster_classifier(spark, data_dir, output.folder).toArrow().sort_by("user_id")
    )
    assert (column_to_numpy(actual, "fold") == folds).all() and (
        column_to_numpy(actual, "label") == labels
    ).all()
    assert (column_to_numpy(actual, "predicted") == expected).all()
    accuracy = pytest.approx((expected == labels)[has_label].mean())
    assert rows_of(output.csv("classifier_accuracy").read()) == [
        (has_label.sum(), accuracy)
    ]


def test_prediction_is_null_when_training_folds_have_no_labels(spark):
    authors_df = make_vectors_df(spark, [[1.0], [2.0]], clusters=[7, 7])
    predictions_df = cross_val_predict(
        authors_df.drop("cluster"), authors_df.where("user_id = 0")
    )
    assert rows_of(predictions_df) == [(0, 7, 0, None), (1, None, 1, 7)]
