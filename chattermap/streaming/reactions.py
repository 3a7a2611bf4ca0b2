"""Streaming jobs that aggregate incoming reactions. Running totals use Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import aggregate_columns
from chattermap.functions.scores import IS_SCORED, reaction_score
from chattermap.operators.cleaning import filter_valid_keys
from chattermap.operators.engagement import (
    REACTION_COUNT_COLUMNS,
    build_reaction_events,
)
from chattermap.operators.skew import get_top_per_group
from chattermap.plans.inputs import NORMALISED_REACTIONS_SQL
from chattermap.sources.tables import Output
from chattermap.streaming.job import RunningTotals

TRENDING_POSTS = 10


class LiveReactionCounts(RunningTotals):
    """Maintains reaction, like and repost counts and the last reaction time for each post."""

    def __init__(self, output: Output):
        super().__init__(output, "reaction_counts", self._latest)

    def changes(self, reactions: DataFrame) -> DataFrame:
        events = build_reaction_events(
            reactions.where("target_cast_id IS NOT NULL"), "datetime"
        )
        return events.groupBy("post_key").agg(
            *aggregate_columns("sum", *REACTION_COUNT_COLUMNS),
            F.expr("max(datetime) AS last_reaction_time"),
        )

    @staticmethod
    def _latest(totals: DataFrame) -> DataFrame:
        # Totals never decrease, so the maximum is the latest value.
        max_aggs = aggregate_columns(
            "max", *REACTION_COUNT_COLUMNS, "last_reaction_time"
        )
        return totals.groupBy("post_key").agg(*max_aggs)


class TrendingPosts(RunningTotals):
    """Maintains each day's top posts by likes and reposts. Late reactions update their event date.

    Scores never decrease, so a day's top N is a subset of its previous top N and the top N of the
    posts updated in the batch. Only those rows are stored.
    """

    def __init__(self, output: Output, count: int = TRENDING_POSTS):
        super().__init__(output, "trending_posts", self._merge)
        self._count = count

    def changes(self, reactions: DataFrame) -> DataFrame:
        eligible = filter_valid_keys(
            reactions.where(f"{IS_SCORED} AND datetime IS NOT NULL")
        )
        return (
            build_reaction_events(eligible, "CAST(datetime AS DATE) AS reaction_day")
            .groupBy("reaction_day", "post_key")
            .agg(*aggregate_columns("sum", "likes_count", "recasts_count"))
        )

    def _merge(self, top_posts: DataFrame) -> DataFrame:
        max_aggs = aggregate_columns("max", "likes_count", "recasts_count")
        return self._worth_keeping(
            top_posts.groupBy("reaction_day", "post_key").agg(*max_aggs)
        )

    def _worth_keeping(self, totals: DataFrame) -> DataFrame:
        scored = totals.withColumn("score", reaction_score())
        ranked = get_top_per_group(
            scored, "reaction_day", [F.desc("score"), "post_key"], self._count
        )
        return ranked.select(
            "reaction_day", "rank", "post_key", "likes_count", "recasts_count", "score"
        )


# DuckDB reference queries for the tests: each job's expected result after processing all input.
TYPE_COUNTS_SQL = """
count(*) FILTER (reaction_type = 'Like') AS likes_count,
count(*) FILTER (reaction_type = 'Recast') AS recasts_count"""

LIVE_REACTION_COUNTS_SQL = f"""
SELECT post_key, count(*) AS total_reactions, {TYPE_COUNTS_SQL},
       max(datetime) AS last_reaction_time
FROM ({NORMALISED_REACTIONS_SQL}) WHERE post_key IS NOT NULL GROUP BY post_key"""

TRENDING_POSTS_SQL = f"""
SELECT reaction_day,
       row_number() OVER (PARTITION BY reaction_day ORDER BY score DESC, post_key)::INT AS rank,
       post_key, likes_count, recasts_count, score
FROM (SELECT datetime::DATE AS reaction_day, post_key, {TYPE_COUNTS_SQL},
             likes_count + 3 * recasts_count AS score
      FROM ({NORMALISED_REACTIONS_SQL}) WHERE post_key <> '' AND datetime IS NOT NULL
      GROUP BY reaction_day, post_key)
WHERE score > 0 QUALIFY rank <= 10"""
