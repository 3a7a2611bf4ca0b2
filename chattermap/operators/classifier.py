"""Predict saved community labels from author embeddings using k-fold cross-validation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.operators.centers import with_nearest_center
from chattermap.operators.vector_sums import mean_vector, merge_vector_sums, sum_vectors
from chattermap.sources.workspace import materialize

FOLDS = 5


def cross_val_predict(
    embeddings: DataFrame, labels: DataFrame, num_folds: int = FOLDS
) -> DataFrame:
    """Predict each author's label with a nearest-centroid classifier trained on the other folds.

    This model trains in a single pass and is robust to label noise, which is common in this data.
    """
    user_labels = labels.selectExpr("user_id", "cluster AS label")
    authors = embeddings.join(user_labels, "user_id", "left").selectExpr(
        "user_id",
        "embedding",
        "label",
        f"CAST(pmod(user_id, {num_folds}) AS INT) AS fold",
    )
    authors = materialize(authors)
    fold_centers = materialize(
        _held_out_means(authors.where("label IS NOT NULL"), num_folds)
    )

    def predict_fold(fold: int) -> DataFrame:
        return with_nearest_center(
            authors.where(f"fold = {fold}"), fold_centers.where(f"fold = {fold}")
        )

    assignments = reduce(DataFrame.union, map(predict_fold, range(num_folds)))
    predictions = assignments.selectExpr("user_id", "cluster AS predicted")
    return authors.select("user_id", "label", "fold").join(
        predictions, "user_id", "left"
    )


def _held_out_means(labelled_vectors: DataFrame, num_folds: int) -> DataFrame:
    """Compute the out-of-fold label centroids for each ``fold`` in one pass over the vectors."""
    sums = sum_vectors(
        labelled_vectors.withColumn("cell", F.expr("concat(label, ' ', fold)")), "cell"
    )
    label_sql = "split_part(cell, ' ', 1)"
    fold_sql = "int(split_part(cell, ' ', 2))"
    training_sums = sums.selectExpr(
        "*", f"explode(array_remove(sequence(0, {num_folds - 1}), {fold_sql})) AS other"
    )
    training_sums = training_sums.withColumn(
        "cell", F.expr(f"concat({label_sql}, ' ', other)")
    )
    means = merge_vector_sums(training_sums, "cell").withColumn("center", mean_vector())
    return means.selectExpr(
        f"bigint({label_sql}) AS cluster", f"{fold_sql} AS fold", "center"
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled authors and the accuracy on them."""
    return predictions.where("label IS NOT NULL").selectExpr(
        "count(*) AS labelled_users", "avg(IF(predicted <=> label, 1D, 0D)) AS accuracy"
    )
