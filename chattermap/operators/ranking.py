"""Author popularity metrics and rankings. All null ``fid`` values are grouped as one author."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import aggregate_columns, ascending, sql_to_columns
from chattermap.functions.scores import engagement_score
from chattermap.functions.times import month_start
from chattermap.operators.engagement import ENGAGEMENT_COUNT_COLUMNS
from chattermap.operators.skew import get_top_per_group, get_top_rows

TOP_USERS = 1000
MIN_POSTS = 5

# Maps each author-level total column to the post-level count column it sums.
TOTAL_COLUMNS = {
    "total_likes": "likes_count",
    "total_recasts": "recasts_count",
    "total_replies": "reply_count",
    "total_reactions": "total_reactions",
}


def popularity_score() -> Column:
    """Return the engagement score computed from an author's totals."""
    return engagement_score("total_likes", "total_recasts", "total_replies")


def _popularity_order() -> list[Column]:
    return [F.desc("popularity_score"), *ascending("fid")]


def _aggregate_author_totals(
    engaged_posts: DataFrame, group_keys: list[str], min_posts: int
) -> DataFrame:
    # Pre-aggregate duplicates per post to reuse the join's partitioning and avoid a distinct count.
    per_post = engaged_posts.groupBy("post_key", "hash", *group_keys).agg(
        F.expr("count(*) AS deliveries"),
        *aggregate_columns("sum", *ENGAGEMENT_COUNT_COLUMNS),
    )
    totals = per_post.groupBy(*group_keys).agg(
        *sql_to_columns(
            "count(hash) AS cast_count",
            "sum(deliveries) AS deliveries",
            *(
                f"sum({count_col}) AS {total_col}"
                for total_col, count_col in TOTAL_COLUMNS.items()
            ),
        )
    )
    active_authors = totals.where(f"cast_count >= {min_posts}")
    return active_authors.withColumn("popularity_score", popularity_score())


def compute_user_metrics(
    engaged_posts: DataFrame, min_posts: int = MIN_POSTS
) -> DataFrame:
    """Compute totals, averages and popularity for each author.

    Only authors with at least ``min_posts`` distinct hashes are included. Totals and averages are
    computed over rows, so a post that was delivered twice is counted twice.
    """
    return _aggregate_author_totals(engaged_posts, ["fid"], min_posts).selectExpr(
        "fid",
        "cast_count",
        "total_likes",
        "total_recasts",
        "total_reactions",
        "total_replies",
        "total_likes / deliveries AS avg_likes_per_cast",
        "total_recasts / deliveries AS avg_recasts_per_cast",
        "total_replies / deliveries AS avg_replies_per_cast",
        "popularity_score",
    )


def top_users(metrics: DataFrame, count: int = TOP_USERS) -> DataFrame:
    """Return the top ``count`` authors ranked by popularity, breaking ties by lowest ID."""
    ranked = get_top_rows(metrics, _popularity_order(), count)
    return ranked.select(
        "rank", "fid", "cast_count", *TOTAL_COLUMNS, "popularity_score"
    )


def top_user_summary(ranking: DataFrame) -> DataFrame:
    """Summarize a ranking in one row: author count, score range and post count statistics."""
    return ranking.selectExpr(
        "count(*) AS user_count",
        "min(popularity_score) AS min_score",
        "max(popularity_score) AS max_score",
        "avg(cast_count) AS mean_casts",
        "min(cast_count) AS min_casts",
        "max(cast_count) AS max_casts",
    )


def rank_users_by_month(
    engaged_posts: DataFrame, count: int = TOP_USERS, min_posts: int = MIN_POSTS
) -> DataFrame:
    """Rank authors within each calendar month and include their rank from the previous month."""
    posts_with_month = engaged_posts.withColumn("month_start", month_start("datetime"))
    totals = _aggregate_author_totals(
        posts_with_month.where("datetime IS NOT NULL"),
        ["month_start", "fid"],
        min_posts,
    )
    author_window = "OVER (PARTITION BY fid ORDER BY month_start)"
    is_consecutive = f"fid IS NOT NULL AND add_months(lag(month_start) {author_window}, 1) = month_start"
    return get_top_per_group(
        totals, "month_start", _popularity_order(), count
    ).selectExpr(
        "month_start",
        "rank",
        "fid",
        "cast_count",
        "popularity_score",
        f"IF({is_consecutive}, lag(rank) {author_window}, NULL) AS previous_rank",
    )


def rank_users_deduplicated(
    clean_posts: DataFrame,
    raw_ranking: DataFrame,
    count: int = TOP_USERS,
    min_posts: int = MIN_POSTS,
) -> DataFrame:
    """Rank non-null authors by their preprocessed posts and join their rank from the raw data."""
    totals = (
        clean_posts.where("fid IS NOT NULL")
        .groupBy("fid")
        .agg(
            *sql_to_columns(
                "count(*) AS cast_count", "sum(engagement_score) AS popularity_score"
            )
        )
        .where(f"cast_count >= {min_posts}")
    )
    return (
        get_top_rows(totals, _popularity_order(), count)
        .join(raw_ranking.selectExpr("fid", "rank AS raw_rank"), "fid", "left")
        .select("rank", "fid", "cast_count", "popularity_score", "raw_rank")
    )
