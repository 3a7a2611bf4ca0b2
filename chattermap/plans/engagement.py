"""Jobs that count reactions and replies to posts."""

from pyspark.sql import DataFrame, SparkSession

from chattermap.operators import engagement, sketches
from chattermap.operators.cleaning import post_authors
from chattermap.plans.inputs import SCAN_POSTS_SQL, SCAN_REACTIONS_SQL
from chattermap.sources.inputs import Dataset


def reactions_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total reactions, likes and reposts per target post, including unknown posts."""
    return engagement.reactions_per_post(Dataset(spark, data_dir).reactions)


def replies_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct replies per parent post, including unknown posts."""
    return engagement.count_replies_per_post(Dataset(spark, data_dir).posts)


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement counts and a weighted engagement score for each post row with text."""
    data = Dataset(spark, data_dir)
    scored_posts = engagement.compute_post_engagement(data.posts, data.reactions)
    return scored_posts.select(
        "fid", "hash", *engagement.ENGAGEMENT_COUNT_COLUMNS, "engagement_score"
    )


def unmatched_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement excluded from the ranking because its post is missing or has no text."""
    data = Dataset(spark, data_dir)
    counts = engagement.engagement_counts(data.posts, data.reactions)
    return engagement.get_unmatched_engagement(data.posts, counts)


def viral_posts_approx(
    spark: SparkSession, data_dir: str, share: float = sketches.VIRAL_SHARE
) -> DataFrame:
    """Find posts with at least ``share`` of all reactions, without computing every post's count."""
    return sketches.find_viral_posts(Dataset(spark, data_dir).reactions, share)


def author_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reacting accounts per author, to tell broad reach from repeat activity."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_author_reach(
        post_authors(data.posts), data.account_reactions
    )


REACTIONS_PER_POST_SQL = f"""
SELECT post_key, count(*) AS total_reactions,
       count(*) FILTER (reaction_type = 'Like') AS likes_count,
       count(*) FILTER (reaction_type = 'Recast') AS recasts_count
FROM ({SCAN_REACTIONS_SQL}) GROUP BY post_key"""

REPLIES_PER_POST_SQL = f"""
SELECT parent_key AS post_key, count(*) AS reply_count
FROM ({SCAN_POSTS_SQL}) WHERE is_reply GROUP BY parent_key"""

_COUNTS_OR_ZERO_SQL = """
coalesce(total_reactions, 0) AS total_reactions, coalesce(likes_count, 0) AS likes_count,
coalesce(recasts_count, 0) AS recasts_count, coalesce(reply_count, 0) AS reply_count"""

ENGAGEMENT_COUNTS_SQL = f"""
SELECT post_key, {_COUNTS_OR_ZERO_SQL}
FROM ({REACTIONS_PER_POST_SQL}) FULL JOIN ({REPLIES_PER_POST_SQL}) USING (post_key)
WHERE post_key IS NOT NULL"""

ENGAGED_POSTS_SQL = f"""
SELECT *, likes_count + 3 * recasts_count + 5 * reply_count AS engagement_score
FROM (SELECT p.*, {_COUNTS_OR_ZERO_SQL}
      FROM ({SCAN_POSTS_SQL}) p
      LEFT JOIN ({REACTIONS_PER_POST_SQL}) USING (post_key)
      LEFT JOIN ({REPLIES_PER_POST_SQL}) USING (post_key)
      WHERE has_text)"""

POST_ENGAGEMENT_SQL = f"""
SELECT fid, hash, total_reactions, likes_count, recasts_count, reply_count, engagement_score
FROM ({ENGAGED_POSTS_SQL})"""

UNMATCHED_ENGAGEMENT_SQL = f"""
WITH p AS ({SCAN_POSTS_SQL})
SELECT post_key, IF(post_key IN (SELECT post_key FROM p), 'no_text', 'unknown_post') AS reason,
       total_reactions, likes_count, recasts_count, reply_count,
       likes_count + 3 * recasts_count + 5 * reply_count AS lost_score
FROM ({ENGAGEMENT_COUNTS_SQL}) c
WHERE NOT EXISTS (FROM p WHERE p.post_key = c.post_key AND has_text)"""
