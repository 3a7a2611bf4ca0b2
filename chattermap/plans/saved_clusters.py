"""Jobs that summarise, evaluate and apply the dataset's saved cluster labels."""

from pyspark.sql import DataFrame, SparkSession

from chattermap.operators import centers, classifier
from chattermap.operators import silhouette as scoring
from chattermap.operators.embeddings import user_embeddings
from chattermap.operators.encoders import Encoder
from chattermap.operators.vector_set import SEED
from chattermap.plans.embeddings import ALL_USER_EMBEDDINGS_SQL, resolve_encoder
from chattermap.sources.inputs import Dataset
from chattermap.sources.tables import Output
from chattermap.sources.workspace import materialize


def compute_saved_centers(data: Dataset) -> DataFrame:
    """Compute the centroids of the saved clusters and materialize them for reuse."""
    return materialize(centers.cluster_centers(data.labelled_vectors))


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid (mean vector) of each saved cluster."""
    return centers.cluster_centers(Dataset(spark, data_dir).labelled_vectors)


def user_cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled user's cluster and embedded post count."""
    data = Dataset(spark, data_dir)
    return centers.user_cluster_table(data.author_clusters, data.author_vectors)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and embedded posts per saved cluster."""
    return centers.cluster_sizes(user_cluster_table(spark, data_dir))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette score of the saved clusters."""
    return scoring.silhouette(Dataset(spark, data_dir).labelled_vectors)


def silhouette_estimate(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Estimate the mean silhouette score to within 0.01 when pairwise comparison is too costly."""
    return scoring.silhouette_estimate(Dataset(spark, data_dir).labelled_vectors, seed)


def user_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's silhouette score and nearest other cluster to detect misassignments."""
    return scoring.user_silhouettes(Dataset(spark, data_dir).labelled_vectors)


def assign_users(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Assign each current author to the nearest saved cluster and flag changed assignments."""
    data = Dataset(spark, data_dir)
    vectors = user_embeddings(data.posts, resolve_encoder(data, encoder))
    return centers.assign_users(
        vectors, compute_saved_centers(data), data.author_clusters
    )


def cluster_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Predict each author's cluster from their posts and report the held-out accuracy."""
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    vectors = user_embeddings(data.posts, resolve_encoder(data, encoder))
    predictions = classifier.cross_val_predict(vectors, data.author_clusters)
    stored_predictions = output.table("predicted_clusters").replace(predictions)
    output.csv("classifier_accuracy").replace(
        classifier.held_out_accuracy(stored_predictions)
    )
    return stored_predictions


CLUSTER_CENTERS_SQL = """
SELECT cluster, max(vectors) AS vector_count, list(mean ORDER BY i) AS center
FROM (SELECT cluster, i, avg(x) AS mean, count(*) AS vectors
      FROM (SELECT cluster, generate_subscripts(embedding, 1) AS i, unnest(embedding) AS x
            FROM author_vectors JOIN author_clusters USING (user_id))
      GROUP BY ALL)
GROUP BY cluster"""

USER_CLUSTER_TABLE_SQL = """
SELECT user_id, cluster, coalesce(cast_count, 0) AS cast_count
FROM author_clusters LEFT JOIN author_vectors USING (user_id)"""

CLUSTER_SIZES_SQL = f"""
SELECT cluster, count(*) AS user_count, sum(cast_count)::BIGINT AS cast_count
FROM ({USER_CLUSTER_TABLE_SQL}) GROUP BY cluster"""

USER_SILHOUETTES_SQL = """
WITH users AS (FROM author_vectors JOIN author_clusters USING (user_id)),
means AS (
    SELECT a.user_id, a.cluster, b.cluster AS target,
           avg(list_distance(a.embedding, b.embedding)) FILTER (a.user_id <> b.user_id) AS mean
    FROM users a, users b GROUP BY ALL
), compared AS (
    SELECT user_id, cluster, max(mean) FILTER (target = cluster) AS own_distance,
           first(target ORDER BY mean, target) FILTER (target <> cluster) AS other_cluster,
           min(mean) FILTER (target <> cluster) AS other_distance
    FROM means GROUP BY ALL
)
SELECT *, CASE WHEN other_cluster IS NULL THEN NULL
               WHEN own_distance IS NULL OR own_distance + other_distance = 0 THEN 0
               ELSE (other_distance - own_distance) / greatest(own_distance, other_distance)
          END AS silhouette
FROM compared"""

SILHOUETTE_SQL = f"""
SELECT count(*) AS user_count, count(DISTINCT cluster) AS cluster_count,
       avg(silhouette) AS silhouette_score
FROM ({USER_SILHOUETTES_SQL})"""

ASSIGN_USERS_SQL = f"""
WITH nearest AS (
    SELECT user_id, cluster, list_distance(embedding, center) AS distance
    FROM ({ALL_USER_EMBEDDINGS_SQL}), ({CLUSTER_CENTERS_SQL})
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY distance, cluster) = 1
)
SELECT nearest.*, saved.cluster AS saved_cluster, nearest.cluster <> saved.cluster AS moved
FROM nearest LEFT JOIN author_clusters saved USING (user_id)"""
