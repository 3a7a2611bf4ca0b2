"""Tests for timeline store lookups, file pruning and rebuilds."""

import pytest

from chattermap.operators import timeline_store
from chattermap.operators.timeline_store import TimelineStore
from chattermap.plans.timelines import ALL_TIMELINES_SQL, user_timeline
from tests import datasets
from tests.support import assert_same_rows, get_physical_plan, rows_of, run_sql


def test_subsequent_lookups_skip_input_scans_and_prune_files(
    spark, odd_dir, output, scans, monkeypatch
):
    monkeypatch.setattr(timeline_store, "ROWS_PER_BUCKET", 25)
    user_timeline(spark, odd_dir, 1, output.folder)
    scans.clear()
    stored_files = TimelineStore(output).read().inputFiles()
    for fid in (1, -3, 2**63 - 1, 404, 405):
        timeline_df = user_timeline(spark, odd_dir, fid, output.folder)
        assert_same_rows(
            timeline_df, run_sql(odd_dir, f"{ALL_TIMELINES_SQL} AND fid = {fid}")
        )
        assert len(timeline_df.inputFiles()) <= len(stored_files) / 10
    assert not scans


def test_hot_author_spans_multiple_files_and_page_filter_is_pushed_down(
    spark, output, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )
    store = TimelineStore(output)
    store.replace(
        spark.range(9000).selectExpr("greatest(id, 5999) AS fid", "id rank"), 9000, "x"
    )
    assert store.timeline(5999).selectExpr("input_file_name()").distinct().count() >= 5
    page_df = store.timeline(5999).where("rank < 20")
    assert (
        page_df.count() == 20
        and "EqualTo(fid,5999), LessThan(rank,20)" in get_physical_plan(page_df)
    )


def test_store_rebuilds_on_input_change_and_survives_failed_rebuild(
    spark, tmp_path, output
):
    def write_and_read_likes(num_likes: int) -> list[tuple]:
        posts = [(1, "a", "a usable post", 0, None)]
        reactions = [("1:a", "Like", 0, 2)] * num_likes
        data_dir = datasets.write(tmp_path / "data", posts=posts, reactions=reactions)
        return rows_of(
            user_timeline(spark, data_dir, 1, output.folder).select("likes_count")
        )

    store = TimelineStore(output)
    with pytest.raises(FileNotFoundError):
        store.timeline(1)
    assert [write_and_read_likes(1), write_and_read_likes(2)] == [[(1,)], [(2,)]]
    with pytest.raises(Exception, match="disk full"):
        store.replace(store.read().where("raise_error('disk full') IS NULL"), 1, "x")
    assert store.timeline(1).first().likes_count == 2
