"""Compute cluster centers from assignments and match vectors against them."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.functions.columns import sql_to_columns, add_pushdown_barrier
from chattermap.functions.scores import RANK_DECIMALS
from chattermap.functions.vectors import (
    CHUNK_CELLS,
    dot,
    find_nearest_centers,
    to_lists,
    to_matrix,
)
from chattermap.operators.skew import join_small
from chattermap.operators.vector_sums import mean_vector, sum_vectors
from chattermap.sources.workspace import materialize

# Maximum number of centers broadcast to the executors at once.
MAX_BROADCAST_CENTERS = 4096
CENTER_SCHEMA = "cluster bigint, vector_count bigint, center array<double>"
_NEAREST_MATCH_TYPE = (
    "struct<distance: double, cluster: bigint, similarity: double, is_zero: boolean>"
)
_MOST_SIMILAR_MATCH_TYPE = (
    "struct<rank_by: double, best_cluster: bigint, best_similarity: double>"
)


def cluster_centers(labelled_vectors: DataFrame) -> DataFrame:
    """Compute each cluster's vector count and unweighted mean vector."""
    sums = sum_vectors(labelled_vectors, "cluster")
    return sums.select("cluster", "vector_count", mean_vector().alias("center"))


def center_table(
    spark: SparkSession, cluster_ids: np.ndarray, sizes: np.ndarray, centers: np.ndarray
) -> DataFrame:
    """Build a DataFrame of fitted centers with the same schema as ``cluster_centers``."""
    columns = {
        "cluster": cluster_ids,
        "vector_count": sizes,
        "center": to_lists(centers),
    }
    return spark.createDataFrame(pa.table(columns), CENTER_SCHEMA).coalesce(1)


def user_cluster_table(clusters: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return each labelled user's cluster and embedded post count (0 if they have no vector)."""
    joined = clusters.join(vectors.select("user_id", "cast_count"), "user_id", "left")
    return joined.selectExpr(
        "user_id", "cluster", "coalesce(cast_count, 0) AS cast_count"
    )


def cluster_sizes(user_clusters: DataFrame) -> DataFrame:
    """Count users and embedded posts per cluster."""
    return user_clusters.groupBy("cluster").agg(
        *sql_to_columns("count(*) AS user_count", "sum(cast_count) AS cast_count")
    )


def with_center_similarity(vectors: DataFrame, centers: DataFrame) -> DataFrame:
    """Add ``similarity``, the dot product with the cluster center. Drop rows without a center."""
    lookup = centers.select("cluster", "center")
    joined = join_small(vectors, lookup, "cluster", max_rows=MAX_BROADCAST_CENTERS)
    dimension_error = F.raise_error("The vectors and the centers differ in length")
    similarity = F.coalesce(dot("embedding", "center"), dimension_error)
    return joined.withColumn("similarity", similarity).drop("embedding", "center")


def with_nearest_center(
    vectors: DataFrame, centers: DataFrame, page_size: int = MAX_BROADCAST_CENTERS
) -> DataFrame:
    """Replace ``embedding`` with the nearest ``cluster``, breaking ties by lowest cluster id.

    Also adds the ``distance`` and ``similarity`` (dot product) to that center, and an ``is_zero``
    flag for zero vectors. Centers are sent to the executors one page at a time, so any number of
    them is supported. The result is empty if there are no centers.
    """
    matched = _with_best_match(
        vectors, _iter_center_pages(centers, page_size), _nearest_center_in_page
    )
    if matched is None:
        matched = vectors.limit(0).withColumn(
            "_match", F.lit(None).cast(_NEAREST_MATCH_TYPE)
        )
    return (
        add_pushdown_barrier(matched.drop("embedding"), "_match")
        .select("*", "_match.*")
        .drop("_match")
    )


def with_most_similar_center(vectors: DataFrame, centers: DataFrame) -> DataFrame:
    """Add the ``best_cluster``, ranked by rounded dot product, and its ``best_similarity``.

    Ties go to the lowest cluster id. Both columns are null if there are no centers.
    """
    matched = _with_best_match(
        vectors,
        _iter_center_pages(centers, MAX_BROADCAST_CENTERS),
        _most_similar_center_in_page,
    )
    if matched is None:
        matched = vectors.withColumn(
            "_match", F.lit(None).cast(_MOST_SIMILAR_MATCH_TYPE)
        )
    return (
        add_pushdown_barrier(matched, "_match")
        .select("*", "_match.*")
        .drop("_match", "rank_by")
    )


def _with_best_match(
    vectors: DataFrame,
    pages: Iterator[pa.Table],
    match_fn: Callable[[pa.Table], Column],
) -> DataFrame | None:
    """Add the minimum ``_match`` across all pages, or return None if there are no pages."""
    matched = None
    for match in map(match_fn, pages):
        if matched is None:
            matched = vectors.withColumn("_match", match)
        else:
            matched = materialize(matched).withColumn(
                "_match", F.least("_match", match)
            )
    return matched


def _iter_center_pages(centers: DataFrame, page_size: int) -> Iterator[pa.Table]:
    remaining = centers
    while True:
        page = (
            remaining.select("cluster", "center")
            .orderBy("cluster")
            .limit(page_size)
            .toArrow()
        )
        if page.num_rows:
            yield page
        if page.num_rows < page_size:
            return
        remaining = centers.where(F.col("cluster") > page["cluster"][-1].as_py())


def _nearest_center_in_page(page: pa.Table) -> Column:
    cluster_ids = np.asarray(page["cluster"], dtype=np.int64)
    centers = to_matrix(page["center"])

    @F.arrow_udf(_NEAREST_MATCH_TYPE)
    def nearest_center(embeddings: pa.Array) -> pa.Array:
        points = to_matrix(embeddings)
        nearest_idx = find_nearest_centers(points, centers)
        match = {
            "distance": np.linalg.norm(points - centers[nearest_idx], axis=1),
            "cluster": cluster_ids[nearest_idx],
            "similarity": np.einsum("ij,ij->i", points, centers[nearest_idx]),
            "is_zero": ~points.any(axis=1),
        }
        return pa.record_batch(match).to_struct_array()

    return nearest_center("embedding")


def _most_similar_center_in_page(page: pa.Table) -> Column:
    cluster_ids = np.asarray(page["cluster"], dtype=np.int64)
    centers = to_matrix(page["center"])

    @F.arrow_udf(_MOST_SIMILAR_MATCH_TYPE)
    def most_similar_center(embeddings: pa.Array) -> pa.Array:
        points = to_matrix(embeddings)
        chunks = np.array_split(points, 1 + len(points) * len(centers) // CHUNK_CELLS)
        chunk_scores = ((chunk @ centers.T).round(RANK_DECIMALS) for chunk in chunks)
        best_idx = np.concatenate([scores.argmax(axis=1) for scores in chunk_scores])
        similarity = np.einsum("ij,ij->i", points, centers[best_idx])
        match = {
            "rank_by": -similarity.round(RANK_DECIMALS),
            "best_cluster": cluster_ids[best_idx],
            "best_similarity": similarity,
        }
        return pa.record_batch(match).to_struct_array()

    return most_similar_center("embedding")


def assign_users(
    embeddings: DataFrame, centers: DataFrame, saved_clusters: DataFrame
) -> DataFrame:
    """Assign each author to the nearest saved center and flag changes from their saved label."""
    saved_labels = saved_clusters.selectExpr("user_id", "cluster AS saved_cluster")
    assignments = with_nearest_center(embeddings, centers).join(
        saved_labels, "user_id", "left"
    )
    return assignments.selectExpr(
        "user_id",
        "cluster",
        "distance",
        "saved_cluster",
        "cluster != saved_cluster AS moved",
    )
