"""Infer each account's interests from the posts it likes and reposts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.scores import reaction_score
from chattermap.operators.centers import with_nearest_center
from chattermap.operators.cleaning import filter_usable_posts
from chattermap.operators.embeddings import embed_nonzero_posts
from chattermap.operators.encoders import Encoder
from chattermap.operators.engagement import build_reaction_events
from chattermap.operators.skew import KeyLoad, repartition_by_load, join_lookup
from chattermap.operators.vector_sums import mean_vector, sum_weighted_vectors
from chattermap.sources.workspace import materialize

# Above this size, a text takes more shuffle space than a small embedding.
MAX_SHUFFLE_TEXT_BYTES = 400


def account_interests(
    unique_posts: DataFrame, unique_reactions: DataFrame, encoder: Encoder
) -> DataFrame:
    """Compute each account's ``total_weight`` and ``interest`` vector.

    ``interest`` is the weighted mean embedding of the posts the account reacted to. Most posts have
    no reactions and are never encoded. With a cheap encoder, short posts are shuffled by account
    as text and re-encoded after the shuffle. All other posts are encoded once.
    """
    events = build_reaction_events(unique_reactions, "fid")
    events = materialize(
        events.select("post_key", "fid", reaction_score().alias("weight"))
    )
    posts_with_reactions = unique_posts.select("post_key", "text").join(
        events.select("post_key").distinct(), "post_key", "left_semi"
    )
    vectors = embed_nonzero_posts(filter_usable_posts(posts_with_reactions), encoder)
    if encoder.cheap:
        embedded_events = _shuffle_then_encode(events, vectors, encoder)
    else:
        embedded_events = join_lookup(
            events, vectors.select("post_key", "embedding"), "post_key"
        )
    sums = sum_weighted_vectors(embedded_events, "fid", "weight")
    return sums.select("fid", "vector_count", mean_vector()).toDF(
        "fid", "total_weight", "interest"
    )


def _shuffle_then_encode(
    events: DataFrame, vectors: DataFrame, encoder: Encoder
) -> DataFrame:
    """Repartition the events by account and add each post's ``embedding``."""
    is_short = f"octet_length(cleaned_text) <= {MAX_SHUFFLE_TEXT_BYTES}"
    posts = vectors.selectExpr(
        "post_key",
        f"IF({is_short}, cleaned_text, '') AS cleaned_text",
        f"IF({is_short}, NULL, embedding) AS carried",
    )
    events_with_posts = join_lookup(events, posts, "post_key").drop("post_key")
    encoded = encoder.encode(
        repartition_by_load(events_with_posts, KeyLoad.measure(events, "fid"))
    )
    return encoded.withColumn("embedding", F.coalesce("carried", "embedding"))


def assign_account_clusters(
    interests: DataFrame, centers: DataFrame, posts: DataFrame
) -> DataFrame:
    """Add each account's ``is_author`` flag and nearest ``cluster`` (null without centers)."""
    if centers.isEmpty():
        assignments = interests.selectExpr(
            "*", "bigint(NULL) AS cluster", "double(NULL) AS distance"
        )
    else:
        assignments = with_nearest_center(
            interests.withColumn("embedding", F.col("interest")), centers
        )
    authors = posts.select("fid").distinct().withColumn("is_author", F.lit(True))
    return (
        assignments.join(authors, "fid", "left")
        .fillna({"is_author": False})
        .select("fid", "is_author", "total_weight", "interest", "cluster", "distance")
    )
