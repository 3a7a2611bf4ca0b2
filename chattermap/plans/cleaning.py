"""Jobs that clean text and deduplicate posts and reactions."""

from pyspark.sql import DataFrame, SparkSession

from chattermap.operators import cleaning, ranking
from chattermap.plans.inputs import (
    NORMALISED_POSTS_SQL,
    SCAN_POSTS_SQL,
    SCAN_REACTIONS_SQL,
)
from chattermap.plans.ranking import TOP_USERS_SQL, rank_authors
from chattermap.sources.inputs import Dataset
from chattermap.sources.tables import Output
from chattermap.sources.workspace import materialize


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip links, mentions and symbols from each post and flag those still long enough to use."""
    cleaned = cleaning.with_cleaned_text(Dataset(spark, data_dir).posts)
    return cleaned.select("fid", "hash", "cleaned_text", "usable", "encoder_input")


def dedup_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest record per post. Write rows without a key to ``quarantined_posts``."""
    posts = Dataset(spark, data_dir).posts
    Output(spark, output_dir).table("quarantined_posts").replace(
        cleaning.filter_posts_missing_key(posts)
    )
    return cleaning.dedup_posts(posts)


def dedup_reactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate reactions to at most one like and one repost per account and post.

    Invalid rows are written to ``quarantined_reactions``.
    """
    reactions = Dataset(spark, data_dir).account_reactions
    quarantine = Output(spark, output_dir).table("quarantined_reactions")
    quarantine.replace(cleaning.get_rejected_reactions(reactions))
    return cleaning.dedup_reactions(reactions)


def preprocess_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated, usable posts to ``clean_posts`` and report what was dropped and why."""
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    deduped = materialize(cleaning.dedup_posts(data.posts))
    cleaned = cleaning.preprocess_posts(
        deduped, cleaning.dedup_reactions(data.account_reactions)
    )
    stored = output.table("clean_posts").replace(cleaned)
    output.csv("dropped_posts").replace(
        cleaning.dropped_posts(data.posts, deduped, stored)
    )
    return stored


def top_users_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user rankings on cleaned and raw data to show which ranks duplicates inflate."""
    data = Dataset(spark, data_dir)
    deduped = cleaning.dedup_posts(data.posts)
    cleaned = cleaning.preprocess_posts(
        deduped, cleaning.dedup_reactions(data.account_reactions)
    )
    return ranking.rank_users_deduplicated(cleaned, rank_authors(data))


WORD_SQL = r"'[\pL\pN_]+'"
TOKEN_SQL = r"'[^\pZ\t-\r\x1c-\x1f\x85]+'"

CLEANED_TEXT_SQL = r"""
coalesce(text, '')
    .regexp_replace('http[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g')
    .regexp_replace('@[\pL\pN_]+', '', 'g')
    .regexp_replace('[^\pL\pN_\pZ\t-\r\x1c-\x1f\x85.,?!]', '', 'g')
    .lower()
    .regexp_replace('^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')"""

CLEAN_TEXT_SQL = f"""
SELECT fid, hash, {CLEANED_TEXT_SQL} AS cleaned_text, length(cleaned_text) > 10 AS usable,
       IF(cleaned_text = '', 'empty_text', cleaned_text) AS encoder_input
FROM posts"""

USABLE_POSTS_SQL = f"""
SELECT *, {CLEANED_TEXT_SQL} AS cleaned_text
FROM ({NORMALISED_POSTS_SQL}) WHERE length(cleaned_text) > 10"""

DEDUP_POSTS_SQL = f"""
SELECT post_key, fid, text, datetime, parent_key, count(*) OVER (PARTITION BY post_key) AS copies
FROM ({SCAN_POSTS_SQL}) WHERE post_key <> ''
QUALIFY row_number()
    OVER (PARTITION BY post_key ORDER BY datetime DESC, fid, text, parent_key) = 1"""

DEDUP_REACTIONS_SQL = f"""
SELECT fid, post_key, reaction_type, min(datetime) AS first_time, count(*) AS copies
FROM ({SCAN_REACTIONS_SQL})
WHERE fid IS NOT NULL AND post_key <> '' AND reaction_type IN ('Like', 'Recast') GROUP BY ALL"""

PREPROCESS_POSTS_SQL = f"""
WITH p AS ({DEDUP_POSTS_SQL}), r AS ({DEDUP_REACTIONS_SQL})
SELECT *, likes_count + 3 * recasts_count + 5 * reply_count AS engagement_score
FROM (
    SELECT post_key, fid, datetime, {CLEANED_TEXT_SQL} AS cleaned_text,
           (SELECT count(*) FROM r WHERE r.post_key = p.post_key AND reaction_type = 'Like')
               AS likes_count,
           (SELECT count(*) FROM r WHERE r.post_key = p.post_key AND reaction_type = 'Recast')
               AS recasts_count,
           (SELECT count(*) FROM p reply WHERE reply.parent_key = p.post_key) AS reply_count
    FROM p
) WHERE length(cleaned_text) > 10"""

TOP_USERS_DEDUPLICATED_SQL = f"""
WITH totals AS (
    SELECT fid, count(*) AS cast_count, sum(engagement_score)::BIGINT AS popularity_score
    FROM ({PREPROCESS_POSTS_SQL}) WHERE fid IS NOT NULL GROUP BY fid HAVING count(*) >= 5
), ranked AS (
    SELECT row_number() OVER (ORDER BY popularity_score DESC, fid)::INT AS rank, *
    FROM totals QUALIFY rank <= 1000
), raw AS ({TOP_USERS_SQL})
SELECT ranked.*, raw.rank AS raw_rank FROM ranked LEFT JOIN raw USING (fid)"""
