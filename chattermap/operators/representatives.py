"""Select representative posts for each cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import ascending
from chattermap.functions.scores import round_score
from chattermap.functions.times import format_iso_timestamp
from chattermap.operators.centers import with_center_similarity
from chattermap.operators.cleaning import filter_usable_posts
from chattermap.operators.encoders import Encoder
from chattermap.operators.skew import KeyLoads, join_small, semi_join, get_top_per_group
from chattermap.operators.timelines import get_top_posts_per_user
from chattermap.operators.vector_set import SEED
from chattermap.sources.workspace import materialize

USERS_PER_CLUSTER = 5
POSTS_PER_CLUSTER = 5


def _sample_members(clusters: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample each cluster's members by lowest seeded hash into a sorted ``sampled_users`` array."""
    hashed = clusters.selectExpr(
        "cluster", "user_id", f"md5(concat('{seed}:', user_id)) AS draw"
    )
    sampled = get_top_per_group(hashed, "cluster", ["draw", "user_id"], size)
    return sampled.groupBy("cluster").agg(
        F.expr("sort_array(collect_list(user_id)) AS sampled_users")
    )


def sample_cluster_users(
    clusters: DataFrame, size: int = USERS_PER_CLUSTER, seed: int = SEED
) -> DataFrame:
    """Randomly sample exactly ``size`` members per cluster, or all members if there are fewer.

    The sample does not depend on the input row order.
    """
    cluster_sizes = clusters.groupBy("cluster").agg(F.expr("count(*) AS cluster_size"))
    return (
        _sample_members(clusters, size, seed)
        .join(cluster_sizes, "cluster")
        .selectExpr(
            "cluster", "cluster_size", "posexplode(sampled_users) AS (place, user_id)"
        )
        .selectExpr("cluster", "place + 1 AS pick", "user_id", "cluster_size")
    )


def get_member_posts(
    posts: DataFrame, clusters: DataFrame, loads: KeyLoads | None = None
) -> DataFrame:
    """Return posts by the authors in ``clusters``, each with its author's ``cluster``."""
    return join_small(
        posts, clusters.selectExpr("user_id AS fid", "cluster"), "fid", loads=loads
    )


def compute_centroid_similarity(
    posts: DataFrame,
    clusters: DataFrame,
    centers: DataFrame,
    encoder: Encoder,
    loads: KeyLoads | None = None,
) -> DataFrame:
    """Return all members' usable posts with their ``similarity`` to the author's cluster center."""
    encoded = encoder.encode(
        filter_usable_posts(get_member_posts(posts, clusters, loads))
    )
    return with_center_similarity(encoded, centers)


def central_posts(scored_posts: DataFrame, count: int = POSTS_PER_CLUSTER) -> DataFrame:
    """Return each cluster's top ``count`` posts, as scored by ``compute_centroid_similarity``."""
    order_by = [
        round_score("similarity").desc(),
        *ascending("hash", "fid", "text", "datetime"),
    ]
    return get_top_per_group(scored_posts, "cluster", order_by, count).select(
        "cluster", "rank", "fid", "hash", "text", "datetime", "similarity"
    )


def representative_posts(
    posts: DataFrame,
    engagement_counts: DataFrame,
    clusters: DataFrame,
    centers: DataFrame,
    encoder: Encoder,
    count: int = POSTS_PER_CLUSTER,
    seed: int = SEED,
    loads: KeyLoads | None = None,
) -> DataFrame:
    """Sample members, take their top posts by engagement and keep those most similar to the center.

    Only the candidate posts are encoded, which keeps the cost low even with an expensive model.
    """
    members = materialize(
        _sample_members(clusters, USERS_PER_CLUSTER, seed)
    ).selectExpr("cluster", "sampled_users", "explode(sampled_users) AS fid")
    member_posts = materialize(join_small(posts, members, "fid", loads=loads))
    # Catalyst pushes this semi-join below the aggregation, so unrelated reactions are not shuffled.
    candidates = get_top_posts_per_user(
        member_posts,
        semi_join(engagement_counts, member_posts, "post_key"),
        loads=loads,
    )
    encoded = encoder.encode(candidates.withColumnRenamed("rank", "user_rank"))
    order_by = [
        round_score("similarity").desc(),
        *ascending("hash", "fid", "user_rank"),
    ]
    return get_top_per_group(
        with_center_similarity(encoded, centers), "cluster", order_by, count
    ).select(
        "cluster",
        "rank",
        "sampled_users",
        "fid",
        "hash",
        "text",
        "datetime",
        "engagement_score",
        "similarity",
        "cleaned_text",
        "likes_count",
        "recasts_count",
        "reply_count",
    )


def post_lists(ranked_posts: DataFrame, centers: DataFrame) -> DataFrame:
    """Return one row per center with its ``posts`` sorted by rank, using ISO timestamps.

    Expects only a few posts per cluster. Centers without posts get an empty array.
    """
    posts = ranked_posts.withColumn("datetime", format_iso_timestamp("datetime")).drop(
        "sampled_users"
    )
    fields = [name for name in posts.columns if name not in ("cluster", "rank")]
    posts_by_cluster = posts.groupBy("cluster").agg(
        F.sort_array(F.collect_list(F.struct("rank", *fields))).alias("posts")
    )
    joined = centers.select("cluster").join(posts_by_cluster, "cluster", "left")
    return joined.selectExpr("cluster", "coalesce(posts, array()) AS posts")
