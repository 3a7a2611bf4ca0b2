"""Jobs that select representative posts for each saved cluster."""

from pyspark.sql import DataFrame, SparkSession

from chattermap.operators import prompts, representatives
from chattermap.operators.encoders import Encoder
from chattermap.operators.engagement import engagement_counts
from chattermap.operators.representatives import POSTS_PER_CLUSTER, USERS_PER_CLUSTER
from chattermap.operators.skew import repartition_if_small
from chattermap.operators.vector_set import SEED
from chattermap.plans.cleaning import CLEANED_TEXT_SQL
from chattermap.plans.embeddings import (
    EMBEDDED_POSTS_SQL,
    TEXT_VECTORS_SQL,
    resolve_encoder,
)
from chattermap.plans.saved_clusters import CLUSTER_CENTERS_SQL, compute_saved_centers
from chattermap.plans.timelines import TOP_POSTS_PER_USER_SQL
from chattermap.sources.inputs import Dataset
from chattermap.sources.tables import Output
from chattermap.sources.workspace import materialize


def _score_posts(
    data: Dataset, centers: DataFrame, encoder: Encoder | None
) -> DataFrame:
    posts = repartition_if_small(data.posts)
    encoder = resolve_encoder(data, encoder)
    return representatives.compute_centroid_similarity(
        posts, data.author_clusters, centers, encoder
    )


def sample_cluster_users(
    spark: SparkSession, data_dir: str, size: int = USERS_PER_CLUSTER, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of users from each cluster."""
    clusters = Dataset(spark, data_dir).author_clusters
    return representatives.sample_cluster_users(clusters, size, seed)


def centroid_similarity(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Score each cluster member's usable posts by similarity to the cluster centroid."""
    data = Dataset(spark, data_dir)
    scored_posts = _score_posts(data, compute_saved_centers(data), encoder)
    return scored_posts.select("cluster", "fid", "hash", "similarity")


def central_posts(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder | None = None,
    count: int = POSTS_PER_CLUSTER,
) -> DataFrame:
    """Return each cluster's top posts by centroid similarity, across all of its members."""
    data = Dataset(spark, data_dir)
    return representatives.central_posts(
        _score_posts(data, compute_saved_centers(data), encoder), count
    )


def representative_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
    count: int = POSTS_PER_CLUSTER,
    seed: int = SEED,
) -> DataFrame:
    """Return the posts most similar to each centroid among sampled members' top-engagement posts.

    Also writes the JSON report ``representative_posts``.
    """
    data = Dataset(spark, data_dir)
    centers = compute_saved_centers(data)
    counts = engagement_counts(data.posts, data.reactions)
    selected_posts = representatives.representative_posts(
        data.posts,
        counts,
        data.author_clusters,
        centers,
        resolve_encoder(data, encoder),
        count,
        seed,
    )
    selected_posts = materialize(selected_posts)
    report = Output(spark, output_dir).json("representative_posts")
    report.replace(representatives.post_lists(selected_posts, centers))
    return selected_posts.drop(
        "cleaned_text", "likes_count", "recasts_count", "reply_count"
    )


def build_cluster_prompts(data: Dataset, encoder: Encoder | None = None) -> DataFrame:
    """Build a prompt for each saved cluster that has posts."""
    scored_posts = _score_posts(data, compute_saved_centers(data), encoder)
    return prompts.build_topic_prompts(representatives.central_posts(scored_posts))


def topic_prompts(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Build one LLM prompt per cluster, quoting the posts most similar to its centroid."""
    return build_cluster_prompts(Dataset(spark, data_dir), encoder)


def json_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Write the JSON report ``central_posts`` and return it exploded to one row per post.

    A cluster with no posts yields a single row with rank 0.
    """
    data = Dataset(spark, data_dir)
    centers = compute_saved_centers(data)
    selected_posts = representatives.central_posts(_score_posts(data, centers, encoder))
    report = Output(spark, output_dir).json("central_posts")
    report_df = report.replace(representatives.post_lists(selected_posts, centers))
    return report_df.selectExpr(
        "cluster", "posexplode_outer(posts) AS (place, post)"
    ).selectExpr(
        "cluster",
        "coalesce(place + 1, 0) AS rank",
        "post.fid",
        "post.hash",
        "post.text",
        "post.datetime AS datetime_iso",
        "post.similarity",
    )


SAMPLE_CLUSTER_USERS_SQL = """
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY user_id)::INT AS pick,
       user_id, cluster_size
FROM (SELECT *, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM author_clusters
      QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY md5('42:' || user_id)) <= 5)"""

_SCORED_POSTS_SQL = f"""
SELECT cluster, fid, hash, text, datetime, list_dot_product(embedding, center) AS similarity
FROM ({EMBEDDED_POSTS_SQL})
JOIN author_clusters ON user_id = fid JOIN ({CLUSTER_CENTERS_SQL}) USING (cluster)"""

CENTROID_SIMILARITY_SQL = (
    f"SELECT cluster, fid, hash, similarity FROM ({_SCORED_POSTS_SQL})"
)

CENTRAL_POSTS_SQL = f"""
SELECT cluster,
       row_number() OVER (
           PARTITION BY cluster ORDER BY round(similarity, 6) DESC, hash, fid, text, datetime
       )::INT AS rank,
       fid, hash, text, datetime, similarity
FROM ({_SCORED_POSTS_SQL}) QUALIFY rank <= 5"""

REPRESENTATIVE_POSTS_SQL = f"""
WITH drawn AS ({SAMPLE_CLUSTER_USERS_SQL}),
members AS (SELECT cluster, list(user_id ORDER BY pick) AS sampled_users FROM drawn GROUP BY ALL),
shortlists AS (SELECT * RENAME (rank AS user_rank), {CLEANED_TEXT_SQL} AS cleaned_text
               FROM ({TOP_POSTS_PER_USER_SQL})),
scored AS (
    SELECT *, list_dot_product(embedding, center) AS similarity
    FROM shortlists JOIN drawn ON user_id = fid JOIN members USING (cluster)
    JOIN ({CLUSTER_CENTERS_SQL}) USING (cluster) JOIN ({TEXT_VECTORS_SQL}) USING (cleaned_text)
)
SELECT cluster,
       row_number() OVER (
           PARTITION BY cluster ORDER BY round(similarity, 6) DESC, hash, fid, user_rank
       )::INT AS rank,
       sampled_users, fid, hash, text, datetime, engagement_score, similarity
FROM scored QUALIFY rank <= 5"""

JSON_REPORTS_SQL = f"""
SELECT cluster, coalesce(rank, 0) AS rank, fid, hash, text,
       strftime(datetime, '%Y-%m-%dT%H:%M:%S') AS datetime_iso, similarity
FROM ({CLUSTER_CENTERS_SQL}) LEFT JOIN ({CENTRAL_POSTS_SQL}) USING (cluster)"""
