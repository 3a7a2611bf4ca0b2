"""Jobs that compute popularity metrics and rank authors."""

from pyspark.sql import DataFrame, SparkSession

from chattermap.operators import ranking, sketches
from chattermap.operators.engagement import (
    engagement_counts,
    compute_post_engagement,
    with_engagement,
)
from chattermap.operators.ranking import MIN_POSTS, TOP_USERS
from chattermap.plans.engagement import ENGAGED_POSTS_SQL
from chattermap.sources.inputs import Dataset
from chattermap.sources.tables import Output
from chattermap.sources.workspace import materialize


def rank_authors(
    data: Dataset,
    count: int = TOP_USERS,
    min_posts: int = MIN_POSTS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Rank authors by popularity, reusing precomputed engagement ``counts`` if provided."""
    if counts is None:
        counts = engagement_counts(data.posts, data.reactions)
    scored_posts = with_engagement(data.posts, counts, data.post_loads)
    return ranking.top_users(
        ranking.compute_user_metrics(scored_posts, min_posts), count
    )


def user_metrics(
    spark: SparkSession, data_dir: str, min_posts: int = MIN_POSTS
) -> DataFrame:
    """Compute engagement totals, averages and popularity for authors meeting ``min_posts``."""
    data = Dataset(spark, data_dir)
    return ranking.compute_user_metrics(
        compute_post_engagement(data.posts, data.reactions), min_posts
    )


def top_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = TOP_USERS,
    min_posts: int = MIN_POSTS,
) -> DataFrame:
    """Return the most popular authors meeting ``min_posts`` and write the ``top_users`` CSV."""
    ranked = materialize(rank_authors(Dataset(spark, data_dir), count, min_posts))
    Output(spark, output_dir).csv("top_users").replace(ranked)
    return ranked


def top_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of top authors and the range of their scores and post counts."""
    return ranking.top_user_summary(rank_authors(Dataset(spark, data_dir)))


def monthly_top_users(
    spark: SparkSession,
    data_dir: str,
    count: int = TOP_USERS,
    min_posts: int = MIN_POSTS,
) -> DataFrame:
    """Rank authors within each calendar month, including their previous month's rank."""
    data = Dataset(spark, data_dir)
    return ranking.rank_users_by_month(
        compute_post_engagement(data.posts, data.reactions), count, min_posts
    )


def popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score and post count quantiles over all authors, for tuning ranking thresholds."""
    return sketches.estimate_popularity_quantiles(
        user_metrics(spark, data_dir, min_posts=0)
    )


ALL_USER_METRICS_SQL = f"""
SELECT fid, count(DISTINCT hash) AS cast_count,
       sum(likes_count)::BIGINT AS total_likes, sum(recasts_count)::BIGINT AS total_recasts,
       sum(total_reactions)::BIGINT AS total_reactions, sum(reply_count)::BIGINT AS total_replies,
       avg(likes_count) AS avg_likes_per_cast, avg(recasts_count) AS avg_recasts_per_cast,
       avg(reply_count) AS avg_replies_per_cast, sum(engagement_score)::BIGINT AS popularity_score
FROM ({ENGAGED_POSTS_SQL}) GROUP BY fid"""

USER_METRICS_SQL = f"SELECT * FROM ({ALL_USER_METRICS_SQL}) WHERE cast_count >= 5"

TOP_USERS_SQL = f"""
SELECT row_number() OVER (ORDER BY popularity_score DESC, fid)::INT AS rank,
       fid, cast_count, total_likes, total_recasts, total_replies, total_reactions, popularity_score
FROM ({USER_METRICS_SQL}) QUALIFY rank <= 1000"""

TOP_USER_SUMMARY_SQL = f"""
SELECT count(*) AS user_count,
       min(popularity_score) AS min_score, max(popularity_score) AS max_score,
       avg(cast_count) AS mean_casts, min(cast_count) AS min_casts, max(cast_count) AS max_casts
FROM ({TOP_USERS_SQL})"""

MONTHLY_TOP_USERS_SQL = f"""
WITH totals AS (
    SELECT date_trunc('month', datetime)::DATE AS month_start, fid,
           count(DISTINCT hash) AS cast_count, sum(engagement_score)::BIGINT AS popularity_score
    FROM ({ENGAGED_POSTS_SQL}) WHERE datetime IS NOT NULL GROUP BY ALL HAVING cast_count >= 5
), ranked AS (
    SELECT month_start,
           row_number() OVER (PARTITION BY month_start ORDER BY popularity_score DESC, fid)::INT
               AS rank,
           fid, cast_count, popularity_score
    FROM totals QUALIFY rank <= 1000
)
SELECT this.*, earlier.rank AS previous_rank
FROM ranked this LEFT JOIN ranked earlier
  ON earlier.fid = this.fid AND earlier.month_start + INTERVAL 1 MONTH = this.month_start"""
