"""Jobs that analyse the graph of replies and reactions."""

from pyspark.sql import DataFrame, SparkSession

from chattermap.operators import network
from chattermap.operators.cleaning import dedup_posts, dedup_reactions
from chattermap.plans.cleaning import DEDUP_POSTS_SQL, DEDUP_REACTIONS_SQL
from chattermap.sources.inputs import Dataset


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse reply chains to find each post's thread root, depth and thread size."""
    return network.reply_threads(dedup_posts(Dataset(spark, data_dir).posts))


def cluster_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes, reposts and replies within and between the saved clusters."""
    data = Dataset(spark, data_dir)
    posts = dedup_posts(data.posts)
    reactions = dedup_reactions(data.account_reactions)
    return network.count_cluster_interactions(posts, reactions, data.author_clusters)


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the engagement graph, so influential accounts' engagement counts for more."""
    data = Dataset(spark, data_dir)
    posts = dedup_posts(data.posts)
    reactions = dedup_reactions(data.account_reactions)
    return network.compute_author_influence(
        network.build_engagement_graph(posts, reactions)
    )


REPLY_THREADS_SQL = f"""
WITH RECURSIVE p AS MATERIALIZED ({DEDUP_POSTS_SQL}),
walk AS (
    SELECT post_key, post_key AS root_key, 0::BIGINT AS depth FROM p
    WHERE parent_key IS NULL OR parent_key NOT IN (SELECT post_key FROM p)
    UNION ALL
    SELECT p.post_key, root_key, depth + 1 FROM p JOIN walk ON p.parent_key = walk.post_key
)
SELECT post_key, root_key, depth, thread_size
FROM p LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_key) AS thread_size FROM walk)
USING (post_key)"""

# One row per deduplicated like, repost or reply, with its source and target accounts.
INTERACTIONS_SQL = f"""
WITH p AS ({DEDUP_POSTS_SQL})
SELECT acts.fid AS source, p.fid AS target, kind,
       CASE kind WHEN 'Like' THEN 1 WHEN 'Recast' THEN 3 ELSE 5 END AS weight
FROM (SELECT fid, post_key, reaction_type AS kind FROM ({DEDUP_REACTIONS_SQL})
      UNION ALL SELECT fid, parent_key, 'Reply' FROM p) acts
JOIN p USING (post_key)"""

CLUSTER_INTERACTIONS_SQL = f"""
SELECT a.cluster AS from_cluster, b.cluster AS to_cluster,
       count(*) FILTER (kind = 'Like') AS likes_count,
       count(*) FILTER (kind = 'Recast') AS recasts_count,
       count(*) FILTER (kind = 'Reply') AS reply_count, sum(weight)::BIGINT AS engagement_score
FROM ({INTERACTIONS_SQL})
JOIN author_clusters a ON a.user_id = source JOIN author_clusters b ON b.user_id = target
GROUP BY ALL"""
