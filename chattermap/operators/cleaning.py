"""Validate, deduplicate and clean raw posts and reactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import sql_to_columns, add_pushdown_barrier
from chattermap.functions.scores import IS_SCORED
from chattermap.functions.text import clean_text, encoder_input, is_usable
from chattermap.functions.times import NETWORK_EPOCH
from chattermap.operators.engagement import engagement_counts, with_engagement_score
from chattermap.sources.inputs import POST_FIELDS, REACTION_FIELDS

_HAS_KEY = "(post_key != '') IS TRUE"
_IS_VALID_REACTION = f"fid IS NOT NULL AND {IS_SCORED} AND {_HAS_KEY}"
# Timestamp ties between records of a post are broken by the smallest values in these columns.
_TIE_BREAK_COLUMNS = ("fid", "text", "parent_key")


def with_cleaned_text(posts: DataFrame) -> DataFrame:
    """Add ``cleaned_text`` and the ``usable`` flag and ``encoder_input`` derived from it."""
    return posts.withColumn("cleaned_text", clean_text("text")).withColumns(
        {
            "usable": is_usable("cleaned_text"),
            "encoder_input": encoder_input("cleaned_text"),
        }
    )


def filter_usable_posts(posts: DataFrame) -> DataFrame:
    """Add ``cleaned_text`` and keep the posts where it is long enough to embed."""
    cleaned = posts.withColumn("cleaned_text", clean_text("text"))
    return add_pushdown_barrier(cleaned, "cleaned_text").where(
        is_usable("cleaned_text")
    )


def filter_valid_keys(df: DataFrame) -> DataFrame:
    """Keep the posts or reactions whose ``post_key`` is neither null nor empty."""
    return add_pushdown_barrier(df, "post_key").where(_HAS_KEY)


def _latest(tie_break_columns: Sequence[str]) -> Column:
    # Unlike a window function, min() is partially aggregated map-side, so duplicates are cheap.
    newest_first = (
        f"datetime IS NULL, TIMESTAMP_NTZ '{NETWORK_EPOCH}' - datetime, datetime"
    )
    nulls_last = ", ".join(f"{name} IS NULL, {name}" for name in tie_break_columns)
    return F.expr(f"min(struct({newest_first}, {nulls_last})) AS latest")


def merge_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the latest record per key and sum the ``copies``. Can be applied incrementally."""
    merged = deliveries.groupBy("post_key").agg(
        _latest(_TIE_BREAK_COLUMNS), F.expr("sum(copies) AS copies")
    )
    return merged.select(
        "post_key",
        "latest.fid",
        "latest.text",
        "latest.datetime",
        "latest.parent_key",
        "copies",
    )


def dedup_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts with a valid key, keeping the latest record and counting ``copies``."""
    return merge_deliveries(filter_valid_keys(posts).withColumn("copies", F.lit(1)))


def post_authors(posts: DataFrame) -> DataFrame:
    """Return the same ``fid`` per key as ``dedup_posts``, without reading the text column."""
    latest = filter_valid_keys(posts).groupBy("post_key").agg(_latest(["fid"]))
    return latest.select("post_key", "latest.fid")


def filter_posts_missing_key(posts: DataFrame) -> DataFrame:
    """Return the raw rows that ``dedup_posts`` rejects for having a null or empty key."""
    return posts.where(f"NOT ({_HAS_KEY})").select(
        *(field.name for field in POST_FIELDS)
    )


def dedup_reactions(reactions: DataFrame) -> DataFrame:
    """Deduplicate likes and reposts per account and post, adding ``first_time`` and ``copies``."""
    return (
        filter_valid_keys(reactions)
        .where(_IS_VALID_REACTION)
        .groupBy("fid", "post_key", "reaction_type")
        .agg(*sql_to_columns("min(datetime) AS first_time", "count(*) AS copies"))
    )


def get_rejected_reactions(reactions: DataFrame) -> DataFrame:
    """Return the raw rows that ``dedup_reactions`` rejects, with the first matching ``reason``."""
    return reactions.where(f"NOT ({_IS_VALID_REACTION})").selectExpr(
        *(field.name for field in REACTION_FIELDS),
        f"CASE WHEN fid IS NULL THEN 'null_fid' WHEN {_HAS_KEY} THEN 'other_type' "
        "ELSE 'missing_key' END AS reason",
    )


def preprocess_posts(unique_posts: DataFrame, unique_reactions: DataFrame) -> DataFrame:
    """Return usable deduplicated posts with cleaned text and deduplicated engagement metrics."""
    counts = engagement_counts(unique_posts, unique_reactions)
    # Both sides have one row per join key, so the join cannot be skewed.
    return with_engagement_score(
        filter_usable_posts(unique_posts).join(counts, "post_key", "left")
    ).select(
        "post_key",
        "fid",
        "datetime",
        "cleaned_text",
        "likes_count",
        "recasts_count",
        "reply_count",
        "engagement_score",
    )


def dropped_posts(
    posts: DataFrame, unique_posts: DataFrame, clean_posts: DataFrame
) -> DataFrame:
    """Return one row that counts every raw post as missing a key, duplicate, unusable or kept."""
    stage_counts = (
        posts.selectExpr("1L AS raw", "0L AS keyed", "0L AS single", "0L AS kept")
        .union(unique_posts.selectExpr("0L", "copies", "1L", "0L"))
        .union(clean_posts.selectExpr("0L", "0L", "0L", "1L"))
    )
    return stage_counts.selectExpr(
        "sum(raw) AS total_rows",
        "sum(raw - keyed) AS keyless",
        "sum(keyed - single) AS repeated",
        "sum(single - kept) AS unusable",
        "sum(kept) AS kept",
    ).fillna(0)
