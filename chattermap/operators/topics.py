"""Topic analysis for clusters: keywords, trends, theme evaluation and author breakdowns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import aggregate_columns, sql_to_columns
from chattermap.functions.scores import round_score
from chattermap.functions.text import clean_text, words
from chattermap.functions.times import week_start
from chattermap.functions.vectors import dot, unit_vector
from chattermap.operators.centers import (
    MAX_BROADCAST_CENTERS,
    with_most_similar_center,
    with_nearest_center,
)
from chattermap.operators.cleaning import filter_usable_posts
from chattermap.operators.embeddings import embed_nonzero_posts
from chattermap.operators.encoders import Encoder
from chattermap.operators.skew import join_small, get_top_per_group
from chattermap.sources.workspace import materialize

KEYWORDS_PER_CLUSTER = 10


def tag_posts(posts: DataFrame, centers: DataFrame, encoder: Encoder) -> DataFrame:
    """Return usable posts with nonzero embeddings, each assigned to its nearest ``cluster``."""
    tagged_posts = with_nearest_center(
        encoder.encode(filter_usable_posts(posts)), centers
    )
    return tagged_posts.where("NOT is_zero").drop("is_zero")


def compute_author_topic_mix(tagged_posts: DataFrame) -> DataFrame:
    """Compute the count and share of each non-null author's posts assigned to each cluster."""
    post_counts = (
        tagged_posts.where("fid IS NOT NULL").groupBy("fid", "cluster").count()
    )
    return post_counts.selectExpr(
        "fid AS user_id",
        "cluster",
        "count AS post_count",
        "count / sum(count) OVER (PARTITION BY fid) AS share",
    )


def compute_topic_trends(tagged_posts: DataFrame) -> DataFrame:
    """Compute each cluster's weekly post count, author count, engagement and share of posts."""
    weekly_totals = (
        tagged_posts.where("datetime IS NOT NULL")
        .groupBy(week_start("datetime").alias("week_start"), "cluster")
        .agg(
            *sql_to_columns(
                "count(*) AS post_count", "count(DISTINCT fid) AS author_count"
            ),
            *aggregate_columns("sum", "engagement_score"),
        )
    )
    return weekly_totals.selectExpr(
        "*", "post_count / sum(post_count) OVER (PARTITION BY week_start) AS share"
    )


def extract_cluster_keywords(
    member_posts: DataFrame, count: int = KEYWORDS_PER_CLUSTER
) -> DataFrame:
    """Extract each cluster's top keywords using class-based TF-IDF (Grootendorst, 2022)."""
    tokens = filter_usable_posts(member_posts).withColumn(
        "word", F.explode(words("cleaned_text"))
    )
    term_counts = materialize(
        tokens.groupBy("cluster", "word").agg(F.expr("count(*) AS occurrences"))
    )
    cluster_totals = term_counts.groupBy("cluster").agg(
        *aggregate_columns("sum", "occurrences")
    )
    avg_token_count = cluster_totals.selectExpr("avg(occurrences)").scalar()
    idf = F.log1p(avg_token_count / F.expr("sum(occurrences) OVER (PARTITION BY word)"))
    scored = term_counts.withColumn("score", F.col("occurrences") * idf)
    keywords = get_top_per_group(
        scored, "cluster", [round_score("score").desc(), "word"], count
    )
    return keywords.select("cluster", "rank", "word", "occurrences", "score")


def compute_topic_distribution(responses: DataFrame, clusters: DataFrame) -> DataFrame:
    """For each run and topic label, count the clusters with that label and the users in them."""
    cluster_sizes = materialize(
        clusters.groupBy("cluster").agg(F.expr("count(*) AS users"))
    )
    topics_expr = "array_distinct(transform(labels, label -> trim(lower(label))))"
    cluster_topics = (
        join_small(responses.where("labelled"), cluster_sizes, "cluster", "left")
        .selectExpr("run_id", "users", f"explode({topics_expr}) AS topic")
        .where("topic != ''")
    )
    totals = cluster_topics.groupBy("run_id", "topic").agg(
        *sql_to_columns(
            "count(*) AS cluster_count", "coalesce(sum(users), 0) AS user_count"
        )
    )
    total_users = cluster_sizes.selectExpr("sum(users)").scalar()
    return totals.withColumn("user_share", F.try_divide("user_count", total_users))


def evaluate_theme_fit(
    responses: DataFrame, centers: DataFrame, encoder: Encoder
) -> DataFrame:
    """Compare each accepted theme and its topic labels with all centers by cosine similarity.

    ``fits`` is true if the theme is most similar to its own cluster's center. Values are null when
    they cannot be computed because the text has no in-vocabulary words or the center is missing.
    """
    themes = responses.where("labelled").selectExpr(
        "run_id", "cluster", "concat_ws(' ', cluster_theme, labels) AS text"
    )
    themes = materialize(themes.withColumn("cleaned_text", clean_text("text")))
    unit_centers = centers.where("exists(center, value -> value != 0)").select(
        "cluster", unit_vector("center").alias("center")
    )
    join_keys = ["run_id", "cluster"]
    # Materialize between encoding and matching so a task does not hold a Python worker for each.
    encoded = materialize(
        embed_nonzero_posts(themes, encoder).select(*join_keys, "embedding")
    )
    matched = with_most_similar_center(encoded, unit_centers)
    similarities = join_small(
        matched, unit_centers, "cluster", "left", MAX_BROADCAST_CENTERS
    ).select(
        *join_keys,
        dot("embedding", "center").alias("own_similarity"),
        "best_cluster",
        "best_similarity",
        F.expr("IF(center IS NULL, NULL, best_cluster = cluster) AS fits"),
    )
    return themes.select(join_keys).join(similarities, join_keys, "left")


def build_cluster_overview(
    clusters: DataFrame, metrics: DataFrame, themes: DataFrame
) -> DataFrame:
    """Return one row per cluster with its size, totals for ranked members, top user and theme."""
    user_metrics = metrics.selectExpr(
        "fid AS user_id", "cast_count", "popularity_score"
    )
    top_user_expr = (
        "min(struct(-popularity_score, user_id)) FILTER (WHERE cast_count IS NOT NULL)"
    )
    totals = (
        clusters.join(user_metrics, "user_id", "left")
        .groupBy("cluster")
        .agg(
            *sql_to_columns(
                "count(*) AS user_count",
                "count(cast_count) AS ranked_users",
                "coalesce(sum(cast_count), 0) AS cast_count",
                "coalesce(sum(popularity_score), 0) AS popularity_score",
                f"({top_user_expr}).user_id AS top_user",
            )
        )
    )
    return totals.join(themes.select("cluster", "theme", "topics"), "cluster", "left")
