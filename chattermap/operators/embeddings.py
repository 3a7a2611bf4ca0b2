"""Post embeddings and mean embeddings per author."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import add_pushdown_barrier
from chattermap.functions.vectors import weighted_mean
from chattermap.operators.cleaning import filter_usable_posts
from chattermap.operators.encoders import Encoder
from chattermap.operators.skew import KeyLoad, KeyLoads, repartition_by_load
from chattermap.operators.timelines import filter_posts_by_authors
from chattermap.operators.vector_sums import mean_vector


def embed_nonzero_posts(posts: DataFrame, encoder: Encoder) -> DataFrame:
    """Add an ``embedding`` to cleaned posts, dropping those with empty text or a zero vector."""
    encoded = add_pushdown_barrier(
        encoder.encode(posts.where("cleaned_text != ''")), "embedding"
    )
    return encoded.where("exists(embedding, value -> value != 0)")


def sum_author_vectors(
    posts: DataFrame, encoder: Encoder, key_loads: KeyLoads | None = None
) -> DataFrame:
    """Sum and count the embeddings of usable posts for each non-null author.

    Texts are much smaller than their embeddings, so posts are repartitioned by author before
    encoding. After that, only about one partial sum per author needs to be shuffled.
    """
    texts = posts.where("fid IS NOT NULL AND has_text").select("fid", "text")
    repartitioned = repartition_by_load(texts, KeyLoad.of(posts, "fid", key_loads))
    return encoder.sum_by(filter_usable_posts(repartitioned), "fid")


def compute_author_means(sums: DataFrame) -> DataFrame:
    """Convert ``sum_author_vectors`` rows to ``user_id``, mean ``embedding`` and ``cast_count``."""
    means = sums.select("fid", mean_vector(), "vector_count")
    return means.toDF("user_id", "embedding", "cast_count")


def user_embeddings(
    posts: DataFrame, encoder: Encoder, key_loads: KeyLoads | None = None
) -> DataFrame:
    """Compute the mean embedding of each author's usable posts, without renormalizing it."""
    return compute_author_means(sum_author_vectors(posts, encoder, key_loads))


def merge_embeddings(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert author embeddings, weighting means by post count and recording the ``action``."""
    old = existing.selectExpr(
        "user_id", "embedding AS old_mean", "cast_count AS old_count"
    )
    new = updates.selectExpr(
        "user_id", "embedding AS new_mean", "cast_count AS new_count"
    )
    return old.join(new, "user_id", "full").select(
        "user_id",
        weighted_mean("old_mean", "old_count", "new_mean", "new_count").alias(
            "embedding"
        ),
        F.expr("coalesce(old_count, 0) + coalesce(new_count, 0) AS cast_count"),
        F.expr(
            "CASE WHEN new_count IS NULL THEN 'kept' WHEN old_count IS NULL THEN 'inserted' "
            "ELSE 'updated' END AS action"
        ),
    )


def embedding_totals(embeddings: DataFrame) -> DataFrame:
    """Return one row with the author and post counts of an author embeddings table."""
    return embeddings.selectExpr(
        "count(*) AS embedded_users", "coalesce(sum(cast_count), 0) AS embedded_posts"
    )


def compute_embedding_coverage(posts: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return one row counting the ranked authors and posts to embed, without encoding them."""
    post_counts = (
        filter_usable_posts(filter_posts_by_authors(posts, ranking))
        .groupBy("fid")
        .agg(F.expr("count(*) AS posts"))
    )
    return ranking.join(post_counts, "fid", "left").selectExpr(
        "count(*) AS top_user_count",
        "count(posts) AS embedded_users",
        "count(*) - count(posts) AS skipped_users",
        "coalesce(sum(posts), 0) AS embedded_posts",
    )
