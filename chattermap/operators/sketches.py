"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import sql_to_columns
from chattermap.functions.times import month_start
from chattermap.operators.cleaning import filter_valid_keys
from chattermap.sources.workspace import materialize

# 2^14 registers give a standard error below 1%, and small sets are counted almost exactly.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERMILLES = (250, 500, 750, 900, 990, 999)
VIRAL_SHARE = 0.001
# Partial sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return F.expr(f"spark_partition_id() % {MERGE_GROUPS} AS merge_group")


def _distinct_estimate_expr(sketch_col: str) -> str:
    # Union the sketch with itself, as its estimate depends on input order until it has been merged.
    merged = f"hll_union_agg({sketch_col})"
    return f"hll_sketch_estimate(hll_union({merged}, {merged}))"


def build_monthly_profile(posts: DataFrame) -> DataFrame:
    """Count rows and estimate distinct authors and posts per month, plus an ``all`` total."""
    monthly_sketches = posts.groupBy(
        month_start("datetime").alias("month"), _merge_group()
    ).agg(
        *sql_to_columns(
            "count(*) AS row_count",
            f"hll_sketch_agg(fid, {HLL_PRECISION}) AS authors",
            f"hll_sketch_agg(nullif(post_key, ''), {HLL_PRECISION}) AS posts",
        )
    )
    month_label = "coalesce(left(CAST(month AS STRING), 7), 'unknown')"
    periods = monthly_sketches.withColumn(
        "period", F.expr(f"explode(array({month_label}, 'all'))")
    )
    # Ensure the total row exists even when the input is empty.
    zero_total = posts.limit(0).selectExpr("'all' AS period", "count(*) AS row_count")
    return (
        periods.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            *sql_to_columns(
                "sum(row_count) AS row_count",
                f"{_distinct_estimate_expr('authors')} AS author_count",
                f"{_distinct_estimate_expr('posts')} AS post_count",
            )
        )
    )


def estimate_popularity_quantiles(
    metrics: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Compute approximate quantiles of author popularity scores and post counts."""
    metric_cols = ("popularity_score", "cast_count")
    probabilities = (
        f"array({', '.join(f'{permille / 1000}D' for permille in permilles)})"
    )
    quantiles = metrics.selectExpr(
        "count(*) AS author_count",
        *(
            f"percentile_approx({name}, {probabilities}, {QUANTILE_ACCURACY}) AS {name}"
            for name in metric_cols
        ),
    )
    return (
        quantiles.unpivot("author_count", list(metric_cols), "metric", "estimates")
        .selectExpr(
            "metric", "author_count", "posexplode(estimates) AS (place, estimate)"
        )
        .withColumn("permille", F.get(F.lit(list(permilles)), "place"))
        .select("metric", "permille", "estimate", "author_count")
    )


def find_viral_posts(reactions: DataFrame, share: float = VIRAL_SHARE) -> DataFrame:
    """Return all post keys with at least ``share`` of the reactions, and none below ``share / 2``.

    Each frequent-items sketch tracks ``16 / share`` counters and reports the top half, giving an
    error below ``share / 4``. The bound also holds for their sum, so a threshold of
    ``0.75 * share`` satisfies both guarantees.
    """
    sketch_expr = (
        f"approx_top_k(post_key, {int(8 / share)}, {int(16 / share)}) AS frequent"
    )
    sketches = (
        filter_valid_keys(reactions)
        .groupBy(_merge_group())
        .agg(*sql_to_columns("count(*) AS n", sketch_expr))
    )
    sketches = materialize(sketches)
    return (
        sketches.selectExpr("inline(frequent) AS (post_key, estimate)")
        .groupBy("post_key")
        .agg(F.expr("sum(estimate) AS reaction_estimate"))
        .withColumn("total_rows", sketches.selectExpr("sum(n)").scalar())
        .where(f"reaction_estimate >= {0.75 * share}D * total_rows")
    )


def estimate_author_reach(post_authors: DataFrame, reactions: DataFrame) -> DataFrame:
    """Compute each author's exact reaction count and approximate distinct reacting accounts.

    Reactions are aggregated into one sketch per post first, so viral posts do not skew the join.
    """
    audience_sketches = (
        filter_valid_keys(reactions.where("fid IS NOT NULL"))
        .groupBy("post_key")
        .agg(
            *sql_to_columns(
                "count(*) AS reactions", f"hll_sketch_agg(fid, {HLL_PRECISION}) AS fans"
            )
        )
    )
    return (
        audience_sketches.join(post_authors.where("fid IS NOT NULL"), "post_key")
        .groupBy("fid")
        .agg(
            *sql_to_columns(
                "sum(reactions) AS reaction_count",
                f"least({_distinct_estimate_expr('fans')}, sum(reactions)) AS reach",
            )
        )
    )
