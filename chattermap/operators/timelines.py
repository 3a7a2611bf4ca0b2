"""Rank each author's usable posts by recency or engagement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import ascending
from chattermap.operators.cleaning import filter_usable_posts
from chattermap.operators.engagement import with_engagement
from chattermap.operators.skew import (
    KeyLoads,
    rank_in_group,
    semi_join,
    get_top_per_group,
)

POSTS_PER_USER = 10


def _recency_order() -> list[Column]:
    return [F.desc_nulls_last("datetime"), *ascending("hash", "text")]


def filter_posts_by_authors(
    posts: DataFrame, authors: DataFrame, loads: KeyLoads | None = None
) -> DataFrame:
    """Return posts whose ``fid`` appears in ``authors``, which should be stored or materialized."""
    return semi_join(posts, authors, "fid", loads=loads)


def find_most_active_author(posts: DataFrame) -> int | None:
    """Return the non-null ``fid`` with the most rows (lowest on ties), or None if there is none."""
    post_counts = posts.where("fid IS NOT NULL").groupBy("fid").count()
    return post_counts.selectExpr("min(struct(-count, fid)).fid").first()[0]


def build_timelines(
    posts: DataFrame, engagement_counts: DataFrame, loads: KeyLoads | None = None
) -> DataFrame:
    """Return all usable posts with engagement counts, ranked from newest to oldest per author.

    For one author's timeline, filter ``posts`` on ``fid``; the filter is pushed down to the scan.
    """
    columns = ["hash", "text", "datetime", "cleaned_text"]
    columns += ["likes_count", "recasts_count", "reply_count"]
    engaged_posts = filter_usable_posts(
        with_engagement(posts.where("fid IS NOT NULL"), engagement_counts, loads)
    )
    ranked = rank_in_group(
        engaged_posts.select("fid", *columns), "fid", _recency_order()
    )
    return ranked.select("fid", "rank", *columns)


def get_top_posts_per_user(
    posts: DataFrame,
    engagement_counts: DataFrame,
    count: int = POSTS_PER_USER,
    loads: KeyLoads | None = None,
) -> DataFrame:
    """Return each author's top ``count`` usable posts by engagement score, then by recency."""
    engaged_posts = filter_usable_posts(
        with_engagement(posts.where("fid IS NOT NULL"), engagement_counts, loads)
    )
    return get_top_per_group(
        engaged_posts, "fid", [F.desc("engagement_score"), *_recency_order()], count
    )
