"""Reaction and reply counts per post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import aggregate_columns, add_pushdown_barrier
from chattermap.functions.scores import IS_LIKE, IS_RECAST, engagement_score
from chattermap.operators.skew import KeyLoad, KeyLoads

REACTION_COUNT_COLUMNS = ("total_reactions", "likes_count", "recasts_count")
ENGAGEMENT_COUNT_COLUMNS = (*REACTION_COUNT_COLUMNS, "reply_count")


def build_reaction_events(reactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Map each reaction to count increments for its post, passing through ``extra_columns``."""
    return reactions.selectExpr(
        "post_key",
        "1L AS total_reactions",
        f"IF({IS_LIKE}, 1L, 0L) AS likes_count",
        f"IF({IS_RECAST}, 1L, 0L) AS recasts_count",
        "0L AS reply_count",
        *extra_columns,
    )


def build_reply_events(posts: DataFrame, *extra_columns: str) -> DataFrame:
    """Map each reply to count increments for its parent, passing through ``extra_columns``."""
    zeros = (f"0L AS {name}" for name in REACTION_COUNT_COLUMNS)
    # On raw posts, is_reply is pushed down to the Parquet scan; a filter on the derived key is not.
    replies = posts.where(
        "is_reply" if "is_reply" in posts.columns else "parent_key IS NOT NULL"
    )
    return replies.selectExpr(
        "parent_key AS post_key", *zeros, "1L AS reply_count", *extra_columns
    )


def build_engagement_events(
    posts: DataFrame, reactions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union reaction and reply events so they share a single shuffle and join."""
    return build_reaction_events(reactions, *extra_columns).unionByName(
        build_reply_events(posts, *extra_columns)
    )


def reactions_per_post(reactions: DataFrame) -> DataFrame:
    """Count total reactions, likes and reposts per target key, including the null key."""
    return (
        build_reaction_events(reactions)
        .groupBy("post_key")
        .agg(*aggregate_columns("sum", *REACTION_COUNT_COLUMNS))
    )


def count_replies_per_post(posts: DataFrame) -> DataFrame:
    """Count direct replies per parent key."""
    return (
        build_reply_events(posts)
        .groupBy("post_key")
        .agg(*aggregate_columns("sum", "reply_count"))
    )


def engagement_counts(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Compute all four counts for each non-null post key referenced by a reaction or reply."""
    events = add_pushdown_barrier(build_engagement_events(posts, reactions), "post_key")
    return (
        events.where("post_key IS NOT NULL")
        .groupBy("post_key")
        .agg(*aggregate_columns("sum", *ENGAGEMENT_COUNT_COLUMNS))
    )


def with_engagement_score(joined: DataFrame) -> DataFrame:
    """Fill null counts from a left join with 0 and add ``engagement_score``."""
    return joined.fillna(0, ENGAGEMENT_COUNT_COLUMNS).withColumn(
        "engagement_score", engagement_score()
    )


def with_engagement(
    posts: DataFrame, counts: DataFrame, key_loads: KeyLoads | None = None
) -> DataFrame:
    """Return posts that have text with their engagement counts and score, keeping duplicates."""
    # Measure key skew before filtering so that this scan does not read the text column.
    key_load = KeyLoad.of(posts, "post_key", key_loads)
    return with_engagement_score(key_load.join(posts.where("has_text"), counts, "left"))


def compute_post_engagement(
    posts: DataFrame, reactions: DataFrame, key_loads: KeyLoads | None = None
) -> DataFrame:
    """Apply ``with_engagement`` to all posts, using counts from the full tables."""
    return with_engagement(posts, engagement_counts(posts, reactions), key_loads)


def get_unmatched_engagement(posts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return counts not attributed to an author because the post is unknown or has no text."""
    known_posts = posts.groupBy("post_key").agg(
        *aggregate_columns("bool_or", "has_text")
    )
    return (
        counts.join(known_posts, "post_key", "left")
        .where("has_text IS NOT TRUE")
        .select(
            "post_key",
            F.expr("IF(has_text IS NULL, 'unknown_post', 'no_text') AS reason"),
            *ENGAGEMENT_COUNT_COLUMNS,
            engagement_score().alias("lost_score"),
        )
    )
