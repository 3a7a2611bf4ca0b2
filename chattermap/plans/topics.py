"""Jobs that report on the topics of the saved clusters."""

from pyspark.sql import DataFrame, SparkSession

from chattermap.operators import topics
from chattermap.operators.encoders import Encoder
from chattermap.operators.engagement import compute_post_engagement
from chattermap.operators.labelling import get_latest_themes
from chattermap.operators.representatives import get_member_posts
from chattermap.operators.skew import repartition_if_small
from chattermap.plans.cleaning import USABLE_POSTS_SQL, WORD_SQL
from chattermap.plans.embeddings import TEXT_VECTORS_SQL, resolve_encoder
from chattermap.plans.labels import (
    ACCEPTED_REPLIES_SQL,
    LATEST_THEMES_SQL,
    replay_answers,
    theme_summary,
)
from chattermap.plans.ranking import USER_METRICS_SQL, user_metrics
from chattermap.plans.saved_clusters import CLUSTER_CENTERS_SQL, compute_saved_centers
from chattermap.plans.timelines import USABLE_ENGAGED_POSTS_SQL
from chattermap.sources.inputs import Dataset


def author_topic_mix(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Compute each author's post distribution across clusters, which a mean vector cannot show."""
    data = Dataset(spark, data_dir)
    tagged_posts = topics.tag_posts(
        repartition_if_small(data.posts),
        compute_saved_centers(data),
        resolve_encoder(data, encoder),
    )
    return topics.compute_author_topic_mix(tagged_posts)


def topic_trends(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Aggregate weekly post counts, author counts and engagement for each cluster's topic."""
    data = Dataset(spark, data_dir)
    posts_with_engagement = compute_post_engagement(data.posts, data.reactions)
    tagged_posts = topics.tag_posts(
        posts_with_engagement,
        compute_saved_centers(data),
        resolve_encoder(data, encoder),
    )
    return topics.compute_topic_trends(tagged_posts)


def cluster_keywords(
    spark: SparkSession, data_dir: str, count: int = topics.KEYWORDS_PER_CLUSTER
) -> DataFrame:
    """Extract each cluster's most distinctive keywords, to label clusters without an LLM."""
    data = Dataset(spark, data_dir)
    return topics.extract_cluster_keywords(
        get_member_posts(data.posts, data.author_clusters), count
    )


def topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per LLM-generated topic for each logged run."""
    data = Dataset(spark, data_dir)
    return topics.compute_topic_distribution(
        replay_answers(data.model_replies), data.author_clusters
    )


def cluster_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each cluster for the final report: size, popularity, top user and latest theme."""
    clusters = Dataset(spark, data_dir).author_clusters
    themes = get_latest_themes(theme_summary(spark, data_dir))
    return topics.build_cluster_overview(
        clusters, user_metrics(spark, data_dir), themes
    )


# The nearest centroid for each distinct cleaned text with a non-zero embedding.
TEXT_CLUSTERS_SQL = f"""
SELECT cleaned_text, cluster, list_dot_product(embedding, center) AS similarity
FROM ({TEXT_VECTORS_SQL}), ({CLUSTER_CENTERS_SQL})
WHERE list_dot_product(embedding, embedding) > 0
QUALIFY row_number()
    OVER (PARTITION BY cleaned_text ORDER BY list_distance(embedding, center), cluster) = 1"""

TAGGED_POSTS_SQL = f"""
SELECT fid, hash, cluster, similarity
FROM ({USABLE_POSTS_SQL}) JOIN ({TEXT_CLUSTERS_SQL}) USING (cleaned_text)"""

AUTHOR_TOPIC_MIX_SQL = f"""
SELECT fid AS user_id, cluster, count(*) AS post_count,
       count(*) / sum(count(*)) OVER (PARTITION BY fid) AS share
FROM ({TAGGED_POSTS_SQL}) WHERE fid IS NOT NULL GROUP BY fid, cluster"""

TOPIC_TRENDS_SQL = f"""
SELECT *, post_count / sum(post_count) OVER (PARTITION BY week_start) AS share
FROM (SELECT date_trunc('week', datetime)::DATE AS week_start, cluster, count(*) AS post_count,
             count(DISTINCT fid) AS author_count, sum(engagement_score)::BIGINT AS engagement_score
      FROM ({USABLE_ENGAGED_POSTS_SQL}) JOIN ({TEXT_CLUSTERS_SQL}) USING (cleaned_text)
      WHERE datetime IS NOT NULL GROUP BY ALL)"""

CLUSTER_KEYWORDS_SQL = f"""
WITH uses AS (
    SELECT cluster, unnest(regexp_extract_all(cleaned_text, {WORD_SQL})) AS word
    FROM ({USABLE_POSTS_SQL}) JOIN author_clusters ON user_id = fid
), scored AS (
    SELECT cluster, word, occurrences,
           occurrences * ln(1 + (SELECT count(*) / count(DISTINCT cluster) FROM uses) / overall)
               AS score
    FROM (SELECT cluster, word, count(*) AS occurrences FROM uses GROUP BY ALL)
    JOIN (SELECT word, count(*) AS overall FROM uses GROUP BY word) USING (word)
)
SELECT cluster,
       row_number() OVER (PARTITION BY cluster ORDER BY round(score, 6) DESC, word)::INT AS rank,
       word, occurrences, score
FROM scored QUALIFY rank <= 10"""

TOPIC_DISTRIBUTION_SQL = f"""
WITH named AS (
    SELECT DISTINCT run_id, cluster, trim(lower(unnest(labels)), ' ') AS topic
    FROM ({ACCEPTED_REPLIES_SQL})
)
SELECT run_id, topic, count(DISTINCT cluster) AS cluster_count, count(user_id) AS user_count,
       count(user_id) / (SELECT nullif(count(*), 0) FROM author_clusters) AS user_share
FROM named LEFT JOIN author_clusters USING (cluster) WHERE topic <> '' GROUP BY run_id, topic"""

CLUSTER_OVERVIEW_SQL = f"""
WITH totals AS (
    SELECT cluster, count(*) AS user_count, count(fid) AS ranked_users,
           coalesce(sum(m.cast_count), 0)::BIGINT AS cast_count,
           coalesce(sum(m.popularity_score), 0)::BIGINT AS popularity_score,
           first(fid ORDER BY m.popularity_score DESC, fid) AS top_user
    FROM author_clusters LEFT JOIN ({USER_METRICS_SQL}) m ON fid = user_id GROUP BY cluster
)
SELECT totals.*, theme, topics FROM totals LEFT JOIN ({LATEST_THEMES_SQL}) USING (cluster)"""
