"""Tests that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest

from chattermap.operators.sketches import build_monthly_profile, find_viral_posts
from chattermap.plans.cleaning import DEDUP_POSTS_SQL
from chattermap.plans.engagement import (
    REACTIONS_PER_POST_SQL,
    author_reach_approx,
    viral_posts_approx,
)
from chattermap.plans.inputs import (
    SCAN_POSTS_SQL,
    SCAN_REACTIONS_SQL,
    dataset_profile_approx,
)
from chattermap.plans.ranking import ALL_USER_METRICS_SQL, popularity_quantiles
from chattermap.sources.inputs import Dataset
from tests.support import column_to_numpy, rows_of, run_sql


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_tolerance(
    estimate: int, exact: int, rel_tol: float, abs_tol: int
) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def assert_heavy_hitters_found(
    heavy_hitters: list[tuple], exact: dict[str, int]
) -> None:
    total = sum(exact.values())
    assert {key for key, n in exact.items() if n >= total / 1000} <= {
        row[0] for row in heavy_hitters
    }
    for key, estimate, row_count in heavy_hitters:
        assert row_count == total and exact[key] >= total / 2000 >= abs(
            estimate - exact[key]
        )


def test_monthly_distinct_counts_are_within_tolerance(spark, folder):
    sql = f"""
        SELECT period, count(has_text), count(DISTINCT fid), count(DISTINCT nullif(post_key, ''))
        FROM (SELECT *, unnest([coalesce(strftime(datetime, '%Y-%m'), 'unknown'), 'all']) AS period
              FROM ({SCAN_POSTS_SQL}) UNION ALL BY NAME SELECT 'all' AS period)
        GROUP BY period"""
    estimates = rows_of(dataset_profile_approx(spark, folder))
    exact = rows_of(run_sql(folder, sql))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for row, exact_row in zip(estimates, exact):
        assert is_within_tolerance(
            row[2], exact_row[2], 0.05, 1
        ) and is_within_tolerance(row[3], exact_row[3], 0.05, 1)


def test_distinct_counts_ignore_duplicates_and_row_order(spark, large_dir):
    posts_df = Dataset(spark, large_dir).posts
    baseline_df, duplicated_df = (
        build_monthly_profile(df)
        for df in (posts_df, posts_df.union(posts_df).repartition(5))
    )
    assert rows_of(baseline_df.drop("row_count")) == rows_of(
        duplicated_df.drop("row_count")
    )


def test_quantiles_are_within_rank_error_bound(spark, folder):
    metrics = run_sql(folder, ALL_USER_METRICS_SQL)
    quantiles = rows_of(popularity_quantiles(spark, folder))
    num_rows = metrics.num_rows
    assert len(quantiles) == (12 if num_rows else 0)
    for metric, permille, estimate, author_count in quantiles:
        ranks = (
            np.flatnonzero(np.sort(column_to_numpy(metrics, metric)) == estimate) + 1
        )
        assert author_count == num_rows
        assert np.abs(ranks - num_rows * permille / 1000).min() <= 0.0005 * num_rows + 1


def test_viral_posts_include_all_heavy_hitters(spark, folder):
    sql = f"SELECT post_key, total_reactions FROM ({REACTIONS_PER_POST_SQL}) WHERE post_key <> ''"
    exact = dict(rows_of(run_sql(folder, sql)))
    assert_heavy_hitters_found(rows_of(viral_posts_approx(spark, folder)), exact)


def test_finds_viral_post_at_threshold_with_more_keys_than_counters(spark):
    key_expr = "CASE WHEN id % 1000 = 0 THEN 'in' WHEN id % 2002 = 1 THEN 'out' ELSE string(id) END"
    reactions_df = spark.range(300_000).selectExpr(f"{key_expr} AS post_key")
    [(post_key, estimate, total)] = rows_of(find_viral_posts(reactions_df))
    assert (post_key, total) == ("in", 300_000) and abs(estimate - 300) <= 150


def test_author_reach_is_within_tolerance(spark, folder):
    sql = f"""
        SELECT p.fid, count(*), count(DISTINCT r.fid)
        FROM ({SCAN_REACTIONS_SQL}) r JOIN ({DEDUP_POSTS_SQL}) p USING (post_key)
        WHERE p.fid IS NOT NULL AND r.fid IS NOT NULL GROUP BY p.fid"""
    estimates = rows_of(author_reach_approx(spark, folder))
    exact = rows_of(run_sql(folder, sql))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    pairs = [(row[2], exact_row[2]) for row, exact_row in zip(estimates, exact)]
    assert all(is_within_tolerance(*pair, 0.2, 2) for pair in pairs)
    assert sum(is_within_tolerance(*pair, 0.05, 1) for pair in pairs) >= 0.99 * len(
        pairs
    )
