"""Tests for cluster member sampling and representative post reports."""

from collections import Counter

import pytest

from chattermap.operators.encoders import HashingEncoder
from chattermap.operators.representatives import sample_cluster_users
from chattermap.plans.representatives import central_posts, representative_posts
from chattermap.plans.saved_clusters import CLUSTER_CENTERS_SQL
from tests.support import read_json_records, rows_of, run_sql


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    members_df = spark.range(8000).selectExpr("id AS user_id", "id DIV 8 AS cluster")
    sample = rows_of(sample_cluster_users(members_df, size=2, seed=1))
    assert all(
        200 < n < 300
        for n in Counter(user_id % 8 for _, _, user_id, _ in sample).values()
    )
    assert sample == rows_of(
        sample_cluster_users(members_df.repartition(3), size=2, seed=1)
    )
    assert sample != rows_of(sample_cluster_users(members_df, size=2, seed=2))


def test_report_lists_every_cluster_with_posts_in_rank_order(spark, odd_dir, output):
    posts_df = representative_posts(spark, odd_dir, output.folder, count=2)
    expected = {row[0]: [] for row in rows_of(run_sql(odd_dir, CLUSTER_CENTERS_SQL))}
    for cluster, rank, text, timestamp in rows_of(
        posts_df.select("cluster", "rank", "text", "datetime")
    ):
        expected[cluster].append((rank, text, timestamp and timestamp.isoformat()))
    assert {len(posts) for posts in expected.values()} == {0, 2}
    assert expected == {
        record["cluster"]: [
            (p["rank"], p["text"], p["datetime"]) for p in record["posts"]
        ]
        for record in read_json_records(output.json("representative_posts"))
    }


def test_central_posts_rejects_encoder_dimension_mismatch(spark, odd_dir):
    with pytest.raises(Exception, match="differ in length"):
        central_posts(spark, odd_dir, HashingEncoder(8)).collect()
