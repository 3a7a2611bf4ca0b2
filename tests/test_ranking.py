"""Tests for engagement, popularity and deduplication against hand-computed results."""

import pytest

from chattermap.operators.engagement import engagement_counts
from chattermap.operators.timelines import build_timelines
from chattermap.plans import cleaning, engagement, ranking
from chattermap.sources.inputs import Dataset
from tests import datasets
from tests.support import assert_same_rows, read_report_text, rows_of

POSTS = [
    (1, "0xA1", "Hello @bob see https://x.io NOW!", 0, None),
    (1, " 0xa2 ", "gm", 60, ""),
    (2, "0xb1", "delivered twice over", 120, "1:0xa1"),
    (2, "0xb1", "delivered twice over", 120, "1:0xa1"),
    (2, "0xb2", None, 180, "0xA2"),
    (3, "0xc1", "", 240, "2:0xb1"),
    (3, "0xc2", "   ", 86400, "9:0xzz"),
]
REACTIONS = [
    ("1:0xa1", "Like", 0, 7),
    ("1:0xA1 ", "Like", 0, 7),
    ("0xa1", "Recast", 0, 7),
    ("1:0xa2", "like", 0, 7),
    ("2:0xb1", "Like", 0, 7),
    ("2:0xb2", "Recast", 0, None),
    (None, "Like", 0, 7),
    ("1:2:0xa1", None, 0, 7),
]


@pytest.fixture
def small_dir(tmp_path) -> str:
    return datasets.write(tmp_path / "small", posts=POSTS, reactions=REACTIONS)


def test_reactions_are_counted_per_key_and_exact_type(spark, small_dir):
    assert set(rows_of(engagement.reactions_per_post(spark, small_dir))) == {
        ("0xa1", 3, 2, 1),
        ("0xa2", 1, 0, 0),
        ("0xb1", 1, 1, 0),
        ("0xb2", 1, 0, 1),
        ("2:0xa1", 1, 0, 0),
        (None, 1, 1, 0),
    }


def test_duplicate_post_counts_once_in_post_count_but_twice_in_totals(spark, small_dir):
    assert rows_of(ranking.user_metrics(spark, small_dir, min_posts=1)) == [
        (1, 2, 2, 1, 4, 3, 1.0, 0.5, 1.5, 20),
        (2, 1, 2, 0, 2, 2, 1.0, 0.0, 1.0, 12),
        (3, 1, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0),
    ]


def test_top_users_applies_count_and_min_posts_and_writes_report(
    spark, small_dir, output
):
    ranking.top_users(spark, small_dir, output.folder, count=2, min_posts=1)
    assert read_report_text(output.csv("top_users")).splitlines() == [
        "rank,fid,cast_count,total_likes,total_recasts,total_replies,total_reactions,"
        "popularity_score",
        "1,1,2,2,1,3,4,20",
        "2,2,1,2,0,2,2,12",
    ]


def test_single_author_timeline_counts_engagement_from_all_users(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    timeline_df = build_timelines(
        dataset.posts.where("fid = 2"),
        engagement_counts(dataset.posts, dataset.reactions),
    )
    actual_df = timeline_df.select("rank", "hash", "likes_count", "reply_count")
    assert rows_of(actual_df) == [(1, "0xb1", 1, 1), (2, "0xb1", 1, 1)]


def test_rejected_reactions_are_quarantined_with_a_reason(spark, small_dir, output):
    deduped_df = cleaning.dedup_reactions(spark, small_dir, output.folder)
    reasons = [
        row.reason for row in output.table("quarantined_reactions").read().collect()
    ]
    assert sorted(reasons) == ["missing_key", "null_fid", "other_type", "other_type"]
    assert sum(row.copies for row in deduped_df.collect()) + len(reasons) == len(
        REACTIONS
    )


def test_every_post_is_either_deduplicated_or_quarantined(spark, odd_dir, output):
    deduped_df = cleaning.dedup_posts(spark, odd_dir, output.folder)
    quarantined_count = output.table("quarantined_posts").read().count()
    assert quarantined_count > 0
    input_count = len(datasets.make_edge_case_tables()["posts"])
    assert (
        sum(row.copies for row in deduped_df.select("copies").collect())
        + quarantined_count
        == input_count
    )


def test_preprocessing_accounts_for_every_row(spark, tmp_path, output):
    keyless_post = (4, " ", "a post without any key", 0, None)
    data_dir = datasets.write(
        tmp_path / "data", posts=[*POSTS, keyless_post], reactions=REACTIONS
    )
    clean_df = cleaning.preprocess_posts(spark, data_dir, output.folder)
    assert rows_of(clean_df.select("post_key", "engagement_score")) == [
        ("0xa1", 9),
        ("0xb1", 6),
    ]
    report = output.csv("dropped_posts").read().first().asDict()
    assert report == {
        "total_rows": 8,
        "keyless": 1,
        "repeated": 1,
        "unusable": 4,
        "kept": 2,
    }


def test_duplicated_input_does_not_change_preprocessed_posts(spark, odd_dir, tmp_path):
    edge_cases = datasets.make_edge_case_tables()
    duplicated_dir = datasets.write(
        tmp_path, posts=edge_cases["posts"] * 2, reactions=edge_cases["reactions"] * 2
    )
    expected_df, actual_df = (
        cleaning.preprocess_posts(spark, data_dir)
        for data_dir in (odd_dir, duplicated_dir)
    )
    assert_same_rows(actual_df, expected_df)
