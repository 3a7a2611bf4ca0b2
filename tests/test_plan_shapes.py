"""Tests that physical query plans are suitable for large inputs."""

import re

import pytest

from chattermap.operators.engagement import engagement_counts
from chattermap.operators.skew import semi_join
from chattermap.plans import (
    cleaning,
    discovery,
    embeddings,
    engagement,
    ranking,
    timelines,
    topics,
)
from chattermap.sources.inputs import Dataset
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def as_on_large_tables(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "1024",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )


def test_user_metrics_use_three_shuffles_and_no_python_udfs(spark, tiny_dir):
    plan = get_physical_plan(ranking.user_metrics(spark, tiny_dir))
    assert plan.count("Exchange ") == 3
    assert "Python" not in plan and "Arrow" not in plan


def test_scans_prune_columns_and_push_down_filters(spark, tiny_dir):
    plan = get_physical_plan(engagement.post_engagement(spark, tiny_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "fid:bigint,hash:string,text:string",
        "target_cast_id:string,reaction_type:string",
        "parent_cast_id:string",
    }
    assert "PushedFilters: [IsNotNull(text), Not(EqualTo(text,))]" in plan
    assert (
        "PushedFilters: [IsNotNull(parent_cast_id), Not(EqualTo(parent_cast_id,))]"
        in plan
    )


def test_author_lookup_prunes_text_column(spark, tiny_dir):
    assert "text:string" not in get_physical_plan(
        engagement.author_reach_approx(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "job", [cleaning.clean_text, embeddings.embed_text, embeddings.embed_text_hashed]
)
def test_text_is_cleaned_once_without_shuffle(spark, tiny_dir, job):
    plan = get_physical_plan(job(spark, tiny_dir))
    assert plan.count("http[^") == 1
    assert "Exchange" not in plan


def test_encoding_and_tagging_share_one_python_eval(spark, tiny_dir):
    assert (
        get_physical_plan(topics.author_topic_mix(spark, tiny_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_top_posts_apply_partial_limit_before_shuffle(spark, tiny_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        timelines.top_posts_per_user(spark, tiny_dir)
    )


def test_deduplication_uses_aggregation_instead_of_window(spark, tiny_dir):
    plan = get_physical_plan(cleaning.dedup_posts(spark, tiny_dir))
    assert "partial_min" in plan and "Window" not in plan


def test_semi_join_filters_engagement_counts_before_shuffle(spark, tiny_dir):
    dataset = Dataset(spark, tiny_dir)
    counts_df = engagement_counts(dataset.posts, dataset.reactions)
    plan = get_physical_plan(
        semi_join(counts_df, dataset.posts.where("fid = 1"), "post_key")
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_theme_fit_uses_one_python_eval(spark, tiny_dir):
    assert (
        get_physical_plan(discovery.theme_fit(spark, tiny_dir)).count("ArrowEvalPython")
        == 1
    )
