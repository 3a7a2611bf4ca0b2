"""Tests for incrementally refreshing a saved analysis with new periods."""

import json

import pyarrow.parquet as pq
import pytest

from chattermap.operators.encoders import HashingEncoder
from chattermap.operators.model_clients import build_function_client
from chattermap.plans.analysis import Options, TopicAnalysis, read_published_records
from chattermap.plans.refresh import topic_analysis_refresh
from chattermap.plans.stores import USER_EMBEDDINGS_MERGE_SQL
from chattermap.sources.inputs import Dataset, Period
from tests import datasets
from tests.support import assert_same_rows, read_json_records, rows_of, run_sql

SAVED_TABLES = {
    "token_vectors": [("eastwards", [1.0]), ("westwards", [-1.0])],
    "author_vectors": [(1, [1.0], 1), (2, [-1.0], 1), (3, [-1.0], 1)],
    "author_clusters": [(1, 10), (2, 20), (3, 20)],
    # Synthetic model response.
    "model_replies": [(1, 10, 1, '{"cluster_theme": "East"}')],
}


def test_refresh_is_incremental_and_idempotent(spark, tmp_path, output, caplog):
    def refresh(*posts: tuple[int, str], **kwargs) -> list[tuple]:
        rows = [
            (fid, str(i), f"going {direction}", 0, None)
            for i, (fid, direction) in enumerate(posts)
        ]
        data_dir = datasets.write(tmp_path / "data", posts=rows, **SAVED_TABLES)
        return rows_of(topic_analysis_refresh(spark, data_dir, output.folder, **kwargs))

    first_period_posts = [*[(3, "eastwards")] * 3, (4, "westwards")]
    expected = [
        (1, 1, 10, 10, 0.25, 0, "East"),
        (2, 1, 20, 20, 0.0, 0, None),
        (3, 4, 20, 10, 0.25, 3, "East"),
        (4, 1, None, 20, 0.0, 1, None),
    ]
    assert refresh(*first_period_posts) == expected
    with pytest.raises(Exception, match="equally long"):
        refresh((1, "astray"), encoder=HashingEncoder(3))
    assert refresh(*first_period_posts) == expected and "is skipped" in caplog.text

    assert refresh((3, "westwards"), (3, "eastwards"), *[(3, "eastwards")] * 10)[
        2:
    ] == [
        (3, 16, 10, 10, 0.125, 5, "East"),
        (4, 1, 20, 20, 0.0, 0, None),
    ]
    post_counts = {
        r["cluster"]: len(r["posts"])
        for r in read_json_records(output.json("central_posts"))
    }
    assert post_counts == {10: 5, 20: 0}


@pytest.mark.parametrize("dataset", ["odd_dir", "empty_dir"])
def test_refresh_includes_every_merged_author(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = run_sql(
        data_dir, f"SELECT user_id, cast_count FROM ({USER_EMBEDDINGS_MERGE_SQL})"
    )
    assert_same_rows(
        topic_analysis_refresh(spark, data_dir).select("user_id", "cast_count"),
        expected,
    )


def test_consecutive_periods_cover_every_row_exactly_once(spark, odd_dir):
    periods = [Period(before=0), Period(0, 105_062_400), Period(since=105_062_400)]
    subsets = [Dataset(spark, odd_dir, period) for period in periods]
    full_dataset = Dataset(spark, odd_dir)
    assert sum(subset.posts.count() for subset in subsets) == full_dataset.posts.count()
    assert (
        sum(subset.reactions.count() for subset in subsets)
        == full_dataset.reactions.count()
    )
    assert len({str(dataset.describe()) for dataset in (*subsets, full_dataset)}) == 4


def test_refresh_resumes_from_analysis_in_output_directory(
    spark, tmp_path, output, caplog
):
    post_specs = [
        (1, "east", 0),
        (2, "west", 0),
        (3, "west", 0),
        *[(3, "east", 10)] * 3,
    ]
    post_specs += [(4, "west", 19), (4, "west", 20), (5, "west", None)]
    posts = [
        (fid, str(i), f"to {direction}wards", ts, None)
        for i, (fid, direction, ts) in enumerate(post_specs)
    ]
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    for name, rows in {**SAVED_TABLES, "posts": posts, "reactions": []}.items():
        if name in ("posts", "reactions", "token_vectors"):
            pq.write_table(datasets.table(name, rows), data_dir / f"{name}.parquet")

    def run_analysis(before: int, **kwargs) -> dict[int, int]:
        dataset = Dataset(spark, data_dir, Period(before=before))
        options = Options(9, 1, clusters=2)
        authors_df = TopicAnalysis(dataset, output, options, **kwargs).run().authors()
        return dict(authors_df["user_id", "cluster"].collect())

    def refresh(**kwargs) -> list[tuple]:
        return rows_of(
            topic_analysis_refresh(spark, str(data_dir), output.folder, **kwargs)
        )

    # Stub model client.
    client = build_function_client(
        lambda prompt: json.dumps({"cluster_theme": "EW"["westwards" in prompt]})
    )
    clusters = run_analysis(10, client=client)
    east = clusters[1]
    west = clusters[2]
    reports = rows_of(read_published_records(output))
    with pytest.raises(ValueError, match="not from hashing:1"):
        refresh(since=10, encoder=HashingEncoder(1))
    expected = [
        (1, 1, east, east, 0.25, 0, "E"),
        (2, 1, west, west, 0.0, 0, "W"),
        (3, 4, west, east, 0.25, 3, "E"),
        (4, 1, None, west, 0.0, 1, "W"),
    ]
    assert refresh(since=10, before=20) == expected
    assert refresh(since=10, before=20) == expected and "is skipped" in caplog.text
    assert [row[:3] for row in refresh(since=20)[2:]] == [
        (3, 4, east),
        (4, 2, west),
        (5, 1, None),
    ]
    assert rows_of(read_published_records(output)) == reports

    run_analysis(20)
    counts_and_themes = [(row[1], row[6]) for row in refresh(since=20)]
    assert counts_and_themes == [(1, None), (1, None), (4, None), (2, None), (1, None)]
