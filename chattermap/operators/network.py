"""Engagement network analysis: reply threads, interactions between clusters, and influence.

All three expect deduplicated posts and reactions.
"""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import aggregate_columns
from chattermap.functions.scores import engagement_score
from chattermap.operators.engagement import build_engagement_events
from chattermap.operators.representatives import get_member_posts
from chattermap.operators.skew import KeyLoad, join_lookup
from chattermap.sources.workspace import ScratchDirectory, cached, materialize

DAMPING_FACTOR = 0.85
PAGERANK_ITERATIONS = 20
MIN_EDGES_PER_PARTITION = 100_000

_INTERACTION_COLUMNS = ("likes_count", "recasts_count", "reply_count")


def count_cluster_interactions(
    posts: DataFrame, reactions: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Count likes, reposts and replies for each pair of source and target clusters."""
    posts = materialize(posts.select("post_key", "fid", "parent_key"))
    events = get_member_posts(
        build_engagement_events(posts, reactions, "fid"), clusters
    )
    # Pre-aggregate to one row per post and cluster so that viral posts do not skew the join.
    post_counts = events.groupBy(
        "post_key", F.col("cluster").alias("from_cluster")
    ).agg(*aggregate_columns("sum", *_INTERACTION_COLUMNS))
    post_clusters = get_member_posts(posts, clusters).selectExpr(
        "post_key", "cluster AS to_cluster"
    )
    return (
        post_counts.join(post_clusters, "post_key")
        .groupBy("from_cluster", "to_cluster")
        .agg(*aggregate_columns("sum", *_INTERACTION_COLUMNS))
        .withColumn("engagement_score", engagement_score())
    )


def reply_threads(posts: DataFrame) -> DataFrame:
    """Return each post's ``root_key``, ``depth`` and ``thread_size``; null in or below a cycle."""
    posts = materialize(posts.select("post_key", "parent_key"))
    replies = posts.where("parent_key != ''").selectExpr(
        "post_key", "parent_key AS ancestor"
    )
    parent_links = materialize(
        join_lookup(
            replies, posts.selectExpr("post_key AS ancestor"), "ancestor", "left_semi"
        )
    )
    roots = posts.join(parent_links, "post_key", "left_anti")
    with ScratchDirectory(posts.sparkSession, "threads") as scratch:
        thread_posts = materialize(
            _resolve_roots(parent_links, scratch)
            .selectExpr("post_key", "IF(at_root, ancestor, NULL) AS root_key", "depth")
            .union(roots.selectExpr("post_key", "post_key AS root_key", "0L AS depth"))
        )
    thread_sizes = thread_posts.groupBy("root_key").agg(
        F.expr("count(*) AS thread_size")
    )
    return join_lookup(thread_posts, thread_sizes, "root_key", "left").selectExpr(
        "post_key",
        "root_key",
        "IF(root_key IS NULL, NULL, depth) AS depth",
        "thread_size",
    )


def _resolve_roots(parent_links: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Resolve each reply's root by pointer jumping, using about log2(n) joins for depth n.

    Each join resolves all posts in the next range of depths. If it resolves none, no deeper post
    can reach a root either, so the remaining posts are returned unresolved.
    """
    unresolved = parent_links.selectExpr(
        "post_key", "ancestor", "1L AS depth", "false AS at_root"
    )
    pointers, resolved_dfs = unresolved, []
    key_load = KeyLoad.measure(unresolved, "ancestor")
    while key_load.rows:
        ancestors = pointers.selectExpr("post_key AS ancestor", "struct(*) AS above")
        updated = scratch.table(
            key_load.join(unresolved, ancestors, "left").selectExpr(
                "post_key",
                "coalesce(above.ancestor, ancestor) AS ancestor",
                "depth + coalesce(above.depth, 0) AS depth",
                "coalesce(above.at_root, true) AS at_root",
                "IF(above.at_root, above, NULL) AS foothold",
            )
        )
        # A previously resolved post can match in the next join only if it matched in this one.
        # Dropping the rest lets both sides of the join shrink.
        resolved_ancestors = (
            updated.where("foothold IS NOT NULL").select("foothold.*").distinct()
        )
        updated = updated.drop("foothold")
        pointers = updated.union(resolved_ancestors)
        unresolved = updated.where("NOT at_root")
        resolved_dfs.append(updated.where("at_root"))
        previous_count = key_load.rows
        key_load = KeyLoad.measure(unresolved, "ancestor")
        if key_load.rows == previous_count:
            break
    return reduce(DataFrame.union, resolved_dfs, unresolved)


def build_engagement_graph(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Sum engagement ``weight`` per ``source`` and ``target`` account, excluding self-loops."""
    posts = materialize(
        posts.where("fid IS NOT NULL").select("post_key", "fid", "parent_key")
    )
    events = build_engagement_events(posts, reactions, "fid").select(
        "post_key", F.col("fid").alias("source"), engagement_score().alias("weight")
    )
    authors = posts.selectExpr("post_key", "fid AS target")
    return (
        join_lookup(materialize(events), authors, "post_key")
        .where("source != target")
        .groupBy("source", "target")
        .agg(*aggregate_columns("sum", "weight"))
    )


def compute_author_influence(
    graph: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Return each account's ``received_weight`` and weighted PageRank (``influence``, sums to 1).

    Each iteration uniformly redistributes the rank that does not flow along edges (teleportation).
    The final rank is therefore the sum of every iteration's teleport share, propagated through the
    remaining steps. Propagation does not depend on those shares, which keeps global aggregations
    out of the loop.
    """
    graph = materialize(graph)
    endpoints = graph.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (fid, sent_weight, received_weight)"
    )
    accounts = materialize(
        endpoints.groupBy("fid").agg(
            *aggregate_columns("sum", "sent_weight", "received_weight")
        )
    )
    flows = _propagate_unit_flows(graph, accounts, iterations)
    totals = defaultdict(float, flows.groupBy("steps").sum("flow").collect())
    # Stored latest first, so each share's index is the number of steps it has propagated.
    teleport_shares = []
    for _ in range(iterations + 1):
        propagated = sum(
            share * totals[steps]
            for steps, share in enumerate(teleport_shares, start=1)
        )
        teleport_shares.insert(0, (1 - propagated) / max(totals[0], 1))
    influence = F.sum(F.col("flow") * F.get(F.lit(teleport_shares), "steps")).alias(
        "influence"
    )
    return accounts.drop("sent_weight").join(flows.groupBy("fid").agg(influence), "fid")


def _propagate_unit_flows(
    graph: DataFrame, accounts: DataFrame, iterations: int
) -> DataFrame:
    """Propagate one unit of rank from every account; return ``flow`` by account and ``steps``."""
    key_load = KeyLoad.measure(graph, "source")
    out_weights = accounts.selectExpr("fid AS source", "sent_weight")
    transitions = key_load.join(graph, out_weights, "inner").selectExpr(
        "source", "target", f"{DAMPING_FACTOR}D * weight / sent_weight AS share"
    )
    # Partition and sort the edges once, so each iteration shuffles only one row per account.
    shuffle_partitions = int(
        graph.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(
        shuffle_partitions, 1 + key_load.rows // MIN_EDGES_PER_PARTITION
    )
    edges = key_load.salt(transitions).repartition(num_partitions, *key_load.join_keys)
    flows = [accounts.selectExpr("fid", "1D AS flow")]
    with cached(edges.sortWithinPartitions(*key_load.join_keys)) as edges:
        for _ in range(iterations):
            ranks = key_load.replicate(flows[-1].withColumnRenamed("fid", "source"))
            contribs = edges.join(ranks.hint("merge"), key_load.join_keys).groupBy(
                F.expr("target AS fid")
            )
            flows.append(materialize(contribs.agg(F.expr("sum(share * flow) AS flow"))))
    step_flows = (
        flow.withColumn("steps", F.lit(steps)) for steps, flow in enumerate(flows)
    )
    return reduce(DataFrame.union, step_flows)
