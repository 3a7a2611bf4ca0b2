"""Embedding-based jobs for semantic search, audience interests and theme evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chattermap.operators import audience, search, topics
from chattermap.operators.cleaning import (
    dedup_posts,
    dedup_reactions,
    filter_usable_posts,
)
from chattermap.operators.encoders import Encoder
from chattermap.operators.labelling import get_latest_labels
from chattermap.plans.cleaning import (
    CLEANED_TEXT_SQL,
    DEDUP_POSTS_SQL,
    DEDUP_REACTIONS_SQL,
)
from chattermap.plans.embeddings import (
    TEXT_VECTORS_SQL,
    VECTORS_OF_TEXTS_SQL,
    resolve_encoder,
)
from chattermap.plans.labels import ACCEPTED_REPLIES_SQL, replay_answers
from chattermap.plans.saved_clusters import CLUSTER_CENTERS_SQL, compute_saved_centers
from chattermap.sources.inputs import Dataset


def search_posts(
    spark: SparkSession,
    data_dir: str,
    phrases: Sequence[str] | None = None,
    count: int = search.POSTS_PER_PHRASE,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Run a semantic search over posts for each phrase, defaulting to the latest topic labels."""
    data = Dataset(spark, data_dir)
    if phrases is None:
        queries = get_latest_labels(replay_answers(data.model_replies)).selectExpr(
            "label AS phrase"
        )
    else:
        queries = spark.createDataFrame(
            [[phrase] for phrase in phrases], "phrase string"
        )
    posts = filter_usable_posts(dedup_posts(data.posts))
    return search.search_posts(posts, queries, resolve_encoder(data, encoder), count)


def audience_interests(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Assign accounts to clusters by their reactions, covering the many that never post."""
    data = Dataset(spark, data_dir)
    interests = audience.account_interests(
        dedup_posts(data.posts),
        dedup_reactions(data.account_reactions),
        resolve_encoder(data, encoder),
    )
    return audience.assign_account_clusters(
        interests, compute_saved_centers(data), data.posts
    )


def theme_fit(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Check whether each logged theme is more similar to its own cluster than to any other."""
    data = Dataset(spark, data_dir)
    answers = replay_answers(data.model_replies)
    return topics.evaluate_theme_fit(
        answers, compute_saved_centers(data), resolve_encoder(data, encoder)
    )


_NONZERO_EMBEDDING_SQL = "list_dot_product(embedding, embedding) > 0"

_POST_VECTORS_SQL = f"""
SELECT post_key, fid, text, embedding
FROM (SELECT *, {CLEANED_TEXT_SQL} AS cleaned_text FROM ({DEDUP_POSTS_SQL}))
JOIN ({TEXT_VECTORS_SQL}) USING (cleaned_text) WHERE {_NONZERO_EMBEDDING_SQL}"""

SEARCH_POSTS_SQL = f"""
WITH latest AS (
    FROM ({ACCEPTED_REPLIES_SQL}) QUALIFY run_id = max(run_id) OVER (PARTITION BY cluster)
), wanted AS (
    SELECT text AS phrase, {CLEANED_TEXT_SQL} AS cleaned_text
    FROM (SELECT DISTINCT unnest(labels) AS text FROM latest) WHERE text IS NOT NULL
), phrases AS (
    SELECT phrase, embedding AS query
    FROM wanted JOIN ({VECTORS_OF_TEXTS_SQL}) USING (cleaned_text) WHERE {_NONZERO_EMBEDDING_SQL}
)
SELECT phrase,
       row_number() OVER (PARTITION BY phrase ORDER BY round(similarity, 6) DESC, post_key)::INT
           AS rank,
       post_key, fid, text, similarity
FROM (SELECT *, list_dot_product(query, embedding) AS similarity
      FROM phrases, ({_POST_VECTORS_SQL}))
QUALIFY rank <= 10"""

AUDIENCE_INTERESTS_SQL = f"""
WITH elements AS (
    SELECT r.fid, IF(reaction_type = 'Like', 1, 3) AS weight,
           generate_subscripts(embedding, 1) AS i, unnest(embedding) AS x
    FROM ({DEDUP_REACTIONS_SQL}) r JOIN ({_POST_VECTORS_SQL}) USING (post_key)
), interests AS (
    SELECT fid, max(total)::BIGINT AS total_weight, list(mean ORDER BY i) AS interest
    FROM (SELECT fid, i, sum(weight) AS total, sum(weight * x) / sum(weight) AS mean
          FROM elements GROUP BY fid, i)
    GROUP BY fid
)
SELECT fid, EXISTS (FROM posts WHERE posts.fid = interests.fid) AS is_author, total_weight,
       interest, cluster, list_distance(interest, center) AS distance
FROM interests LEFT JOIN ({CLUSTER_CENTERS_SQL}) ON true
QUALIFY row_number() OVER (PARTITION BY fid ORDER BY round(distance, 12), cluster) = 1"""

THEME_FIT_SQL = f"""
WITH wanted AS (
    SELECT run_id, cluster, {CLEANED_TEXT_SQL} AS cleaned_text
    FROM (SELECT *, concat_ws(' ', cluster_theme, array_to_string(labels, ' ')) AS text
          FROM ({ACCEPTED_REPLIES_SQL}))
), cosines AS (
    SELECT run_id, wanted.cluster, c.cluster AS rival,
           list_cosine_similarity(embedding, center) AS cosine
    FROM wanted JOIN ({VECTORS_OF_TEXTS_SQL}) USING (cleaned_text), ({CLUSTER_CENTERS_SQL}) c
    WHERE {_NONZERO_EMBEDDING_SQL} AND list_dot_product(center, center) > 0
)
SELECT run_id, cluster, max(cosine) FILTER (rival = cluster) AS own_similarity,
       first(rival ORDER BY round(cosine, 6) DESC, rival) AS best_cluster,
       first(cosine ORDER BY round(cosine, 6) DESC, rival) AS best_similarity,
       IF(own_similarity IS NULL, NULL, best_cluster = cluster) AS fits
FROM wanted LEFT JOIN cosines USING (run_id, cluster) GROUP BY run_id, cluster"""
