"""Clustering jobs. Each writes its cluster centers to the ``cluster_centers`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.operators.centers import cluster_sizes, with_nearest_center
from chattermap.operators.cleaning import dedup_posts, filter_usable_posts
from chattermap.operators.embeddings import embed_nonzero_posts, user_embeddings
from chattermap.operators.encoders import Encoder
from chattermap.operators.kmeans import DEFAULT_NUM_CLUSTERS, KMeans, warm_start
from chattermap.operators.ranking import MIN_POSTS
from chattermap.operators.sweep import (
    choose_clustering,
    score_fits,
    sweep_cluster_counts,
)
from chattermap.operators.vector_set import SEED, VectorSet
from chattermap.plans.embeddings import resolve_encoder
from chattermap.plans.saved_clusters import compute_saved_centers
from chattermap.sources.inputs import Dataset
from chattermap.sources.tables import Output
from chattermap.sources.workspace import materialize


def _fit_and_assign(
    vectors: DataFrame, output: Output, clusters: int, seed: int, key: str = "user_id"
) -> DataFrame:
    model = KMeans(seed=seed).fit(vectors, clusters, key)
    output.table("cluster_centers").replace(model.center_table(output.spark))
    return model.assign(vectors)


def kmeans_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Run k-means with a fixed k on the saved author vectors, keeping the best of ten restarts."""
    vectors = Dataset(spark, data_dir).author_vectors
    assignments = _fit_and_assign(vectors, Output(spark, output_dir), clusters, seed)
    return assignments.select("user_id", "cluster", "cast_count", "distance")


def silhouette_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Fit k-means for each k from 5 to 20 and write the ``silhouette_scores`` report."""
    sweep = sweep_cluster_counts(Dataset(spark, data_dir).author_vectors, seed=seed)
    Output(spark, output_dir).csv("silhouette_scores").replace(sweep.score_table())
    return sweep.assignments()


def cluster_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Cluster the saved author vectors, selecting k by silhouette score unless it is given.

    Writes the reports ``silhouette_scores``, ``user_clusters`` and ``cluster_sizes``.
    """
    vectors = Dataset(spark, data_dir).author_vectors
    output = Output(spark, output_dir)
    model, sweep = choose_clustering(vectors, clusters, seed)
    k = len(model.centers)
    sweep = sweep or score_fits(VectorSet(vectors), {k: model}, seed)
    assignments = materialize(
        model.assign(vectors).select("user_id", "cluster", "cast_count")
    )
    output.table("cluster_centers").replace(model.center_table(spark))
    output.replace_all(
        {
            output.csv("silhouette_scores"): sweep.score_table(),
            output.csv("user_clusters"): assignments,
            output.csv("cluster_sizes"): cluster_sizes(assignments),
        }
    )
    score = F.lit(sweep.scores.get(k)).cast("double")
    return assignments.withColumns({"k": F.lit(k), "silhouette_score": score})


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Warm-start k-means from the saved clusters' centers, preserving cluster IDs and labels."""
    data = Dataset(spark, data_dir)
    centers, iterations = warm_start(data.author_vectors, compute_saved_centers(data))
    stored_centers = Output(spark, output_dir).table("cluster_centers").replace(centers)
    assignments = with_nearest_center(data.author_vectors, stored_centers)
    return assignments.select(
        "user_id", "cluster", "distance", F.lit(iterations).alias("rounds")
    )


def cluster_all_authors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    min_posts: int = MIN_POSTS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster all active authors from raw posts and write the ``user_clusters`` table."""
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    vectors = user_embeddings(data.posts, resolve_encoder(data, encoder))
    active = materialize(vectors.where(F.col("cast_count") >= min_posts))
    return output.table("user_clusters").replace(
        _fit_and_assign(active, output, clusters, seed)
    )


def cluster_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Discover topics by clustering deduplicated posts instead of their authors."""
    data = Dataset(spark, data_dir)
    encoded = embed_nonzero_posts(
        filter_usable_posts(dedup_posts(data.posts)), resolve_encoder(data, encoder)
    )
    vectors = materialize(encoded.select("post_key", "fid", "embedding"))
    return _fit_and_assign(
        vectors, Output(spark, output_dir), clusters, seed, key="post_key"
    )
