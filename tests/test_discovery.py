"""Tests for search, audiences, theme fit and cluster reports against hand-computed results."""

import json
import math
from datetime import date

import pytest

from chattermap.operators.cleaning import dedup_posts, filter_usable_posts
from chattermap.operators.encoders import build_token_encoder
from chattermap.operators.search import search_posts
from chattermap.plans import discovery, inputs, ranking, timelines, topics
from chattermap.sources.inputs import Dataset
from tests import datasets
from tests.support import assert_same_rows, rows_of

SECONDS_PER_DAY = 86_400
COS_45_DEGREES = pytest.approx(0.5**0.5)


def reply(theme: str, *labels: str) -> str:
    """Build a fake model reply with the given theme and topic labels."""
    return json.dumps(
        {"cluster_theme": theme, "topics": [{"label": label} for label in labels]}
    )


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    """Dataset for January and February 2021: author 1 posts about cats, author 2 about stocks."""
    return datasets.write(
        tmp_path_factory.mktemp("small"),
        posts=[
            (1, "a", "cats and more cats", 3 * SECONDS_PER_DAY, None),
            (1, "b", "cats like stocks", 31 * SECONDS_PER_DAY, None),
            (2, "c", "stocks and stocks", 4 * SECONDS_PER_DAY, None),
            (2, "d", "more stocks now", 32 * SECONDS_PER_DAY, "1:b"),
            (2, "D", None, None, "1:gone"),
        ],
        reactions=[("2:c", "Like", 0, 9), ("2:c", "Like", 0, 9), ("c", "Recast", 0, 1)]
        + [("a", "Recast", 0, 9), ("x", "Wave", None, None)],
        token_vectors=[("cats", [2.0, 0.0]), ("stocks", [0.0, 2.0])],
        author_vectors=[(1, [1.0, 0.0], 1), (2, [0.0, 0.5], 1)],
        author_clusters=[(1, 10), (2, 20), (3, 20), (4, 20)],
        model_replies=[
            (1, 10, 1, reply("Cats", "Pets", " pets")),
            (1, 20, 1, reply("Cats", "pets", "Stocks", "cats")),
            (2, 10, 1, reply("Unheard of")),
        ],
    )


def test_search(spark, small_dir):
    matches = discovery.search_posts(
        spark, small_dir, ["STOCKS!", "STOCKS!", "unknown", ""], count=3
    )
    assert rows_of(matches.drop("fid", "text")) == [
        ("STOCKS!", 1, "c", 1.0),
        ("STOCKS!", 2, "d", 1.0),
        ("STOCKS!", 3, "b", COS_45_DEGREES),
    ]


def test_search_is_independent_of_phrase_page_size(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    posts = filter_usable_posts(dedup_posts(data.posts))
    encoder = build_token_encoder(data.token_vectors)
    phrases = (
        data.token_vectors.selectExpr("token AS phrase").orderBy("phrase").limit(7)
    )
    assert_same_rows(
        *(search_posts(posts, phrases, encoder, 4, page_size) for page_size in (3, 100))
    )


def test_audience_interests(spark, small_dir):
    assert rows_of(discovery.audience_interests(spark, small_dir)) == [
        (1, True, 3, [0.0, 1.0], 20, 0.5),
        (9, False, 4, [0.75, 0.25], 10, pytest.approx(0.125**0.5)),
    ]


def test_theme_fit(spark, small_dir):
    assert rows_of(discovery.theme_fit(spark, small_dir)) == [
        (1, 10, 1.0, 10, 1.0, True),
        (1, 20, pytest.approx(0.2**0.5), 10, pytest.approx(0.8**0.5), False),
        (2, 10, None, None, None, None),
    ]


def test_user_timeline_for_known_and_unknown_authors(spark, small_dir):
    def get_timeline(fid: int) -> list[tuple]:
        posts = timelines.user_timeline(spark, small_dir, fid)
        return rows_of(posts.select("rank", "hash", "recasts_count", "reply_count"))

    assert get_timeline(1) == [(1, "b", 0, 1), (2, "a", 1, 0)]
    assert get_timeline(404) == []


def test_monthly_top_users(spark, small_dir):
    january = date(2021, 1, 1)
    february = date(2021, 2, 1)
    assert rows_of(ranking.monthly_top_users(spark, small_dir, min_posts=1)) == [
        (january, 1, 2, 1, 5, None),
        (january, 2, 1, 1, 3, None),
        (february, 1, 1, 1, 5, 2),
        (february, 2, 2, 1, 0, 1),
    ]


def test_topic_trends(spark, small_dir):
    assert rows_of(topics.topic_trends(spark, small_dir)) == [
        (date(2021, 1, 4), 10, 1, 1, 3, 0.5),
        (date(2021, 1, 4), 20, 1, 1, 5, 0.5),
        (date(2021, 2, 1), 20, 2, 2, 5, 1.0),
    ]


def test_cluster_keywords(spark, small_dir):
    mean_words = (7 + 6) / 2
    assert rows_of(topics.cluster_keywords(spark, small_dir, count=1)) == [
        (10, 1, "cats", 3, pytest.approx(3 * math.log(1 + mean_words / 3))),
        (20, 1, "stocks", 3, pytest.approx(3 * math.log(1 + mean_words / 4))),
    ]


def test_topic_distribution(spark, small_dir):
    assert rows_of(topics.topic_distribution(spark, small_dir)) == [
        (1, "cats", 1, 3, 0.75),
        (1, "pets", 2, 4, 1.0),
        (1, "stocks", 1, 3, 0.75),
    ]


def test_cluster_overview(spark, tmp_path):
    data_dir = datasets.write(
        tmp_path,
        posts=[
            (fid, f"{fid}-{n}", "text", 0, None)
            for fid in (1, 2)
            for n in range(4 + fid)
        ],
        reactions=[("1-0", "Like", 0, 9), ("2-0", "Recast", 0, 9)],
        author_clusters=[(1, 10), (2, 10), (3, 10), (4, 20)],
        model_replies=[(1, 10, 1, reply("Old")), (2, 10, 1, reply("New", "a", "b"))],
    )
    assert rows_of(topics.cluster_overview(spark, data_dir)) == [
        (10, 3, 2, 11, 4, 2, "New", "a, b"),
        (20, 1, 0, 0, 0, None, None, None),
    ]


def test_input_quality_report(spark, small_dir):
    report = inputs.input_quality_report(spark, small_dir)
    problems = {
        "posts": ["missing_time", "no_text", "repeated_key", "unknown_parent"],
        "reactions": [
            "missing_time",
            "null_fid",
            "other_type",
            "repeated_row",
            "unknown_target",
        ],
    }
    expected = [
        (source, problem, 1, 5) for source in problems for problem in problems[source]
    ]
    assert rows_of(report.where("bad_rows > 0")) == expected
