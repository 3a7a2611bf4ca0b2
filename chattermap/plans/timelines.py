"""Jobs that build and query author timelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.operators import timelines
from chattermap.operators.engagement import engagement_counts
from chattermap.operators.skew import semi_join
from chattermap.operators.timeline_store import TimelineStore
from chattermap.plans.cleaning import CLEANED_TEXT_SQL
from chattermap.plans.engagement import ENGAGED_POSTS_SQL
from chattermap.plans.ranking import TOP_USERS_SQL, rank_authors
from chattermap.sources.inputs import Dataset
from chattermap.sources.tables import Output
from chattermap.sources.workspace import materialize


def user_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top author's full timeline, newest first, with cleaned text and engagement."""
    data = Dataset(spark, data_dir)
    counts = materialize(engagement_counts(data.posts, data.reactions))
    authors = materialize(rank_authors(data, counts=counts))
    posts = timelines.filter_posts_by_authors(data.posts, authors, data.post_loads)
    return timelines.build_timelines(posts, counts, data.post_loads)


def get_or_build_timelines(data: Dataset, output: Output) -> TimelineStore:
    """Return the timeline store for all authors, rebuilding it if the inputs have changed."""
    store = TimelineStore(output)
    input_fingerprint = data.describe()
    if store.origin() != input_fingerprint:
        counts = engagement_counts(data.posts, data.reactions)
        ranked_posts = timelines.build_timelines(data.posts, counts, data.post_loads)
        store.replace(ranked_posts, data.post_loads["fid"].rows, input_fingerprint)
    return store


def timeline_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all author timelines for fast lookups by ``user_timeline`` and return them."""
    return get_or_build_timelines(
        Dataset(spark, data_dir), Output(spark, output_dir)
    ).read()


def user_timeline(
    spark: SparkSession,
    data_dir: str,
    fid: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return one author's usable posts, newest first. Defaults to the author with the most rows.

    Not limited to top authors; an unknown ``fid`` returns no rows. If ``output_dir`` is set, the
    first lookup stores all timelines there, and later lookups do not scan posts or reactions
    until those inputs change.
    """
    data = Dataset(spark, data_dir)
    fid = timelines.find_most_active_author(data.posts) if fid is None else fid
    if output_dir:
        return get_or_build_timelines(data, Output(spark, output_dir)).timeline(fid)
    author_posts = materialize(data.posts.where(F.col("fid") == fid))
    # Catalyst pushes this semi-join below the aggregation, so unrelated reactions are not shuffled.
    counts = semi_join(
        engagement_counts(data.posts, data.reactions), author_posts, "post_key"
    )
    return timelines.build_timelines(author_posts, counts)


def top_posts_per_user(
    spark: SparkSession, data_dir: str, count: int = timelines.POSTS_PER_USER
) -> DataFrame:
    """Return each author's top usable posts by engagement score."""
    data = Dataset(spark, data_dir)
    counts = engagement_counts(data.posts, data.reactions)
    top_posts = timelines.get_top_posts_per_user(data.posts, counts, count)
    return top_posts.select(
        "fid", "rank", "hash", "text", "datetime", "engagement_score"
    )


USABLE_ENGAGED_POSTS_SQL = f"""
SELECT *, {CLEANED_TEXT_SQL} AS cleaned_text
FROM ({ENGAGED_POSTS_SQL}) WHERE length(cleaned_text) > 10"""

_TIMELINES_SQL = f"""
SELECT fid, row_number() OVER (PARTITION BY fid ORDER BY datetime DESC, hash, text) AS rank,
       hash, text, datetime, cleaned_text, likes_count, recasts_count, reply_count
FROM ({USABLE_ENGAGED_POSTS_SQL})"""

ALL_TIMELINES_SQL = f"{_TIMELINES_SQL} WHERE fid IS NOT NULL"

USER_POSTS_SQL = f"{_TIMELINES_SQL} WHERE fid IN (SELECT fid FROM ({TOP_USERS_SQL}))"

USER_TIMELINE_SQL = f"""{_TIMELINES_SQL} WHERE fid = (
    SELECT fid FROM posts WHERE fid IS NOT NULL GROUP BY fid ORDER BY count(*) DESC, fid LIMIT 1
)"""

TOP_POSTS_PER_USER_SQL = f"""
SELECT fid,
       row_number() OVER (
           PARTITION BY fid ORDER BY engagement_score DESC, datetime DESC, hash, text
       )::INT AS rank,
       hash, text, datetime, engagement_score
FROM ({USABLE_ENGAGED_POSTS_SQL}) WHERE fid IS NOT NULL QUALIFY rank <= 10"""
