"""Tests that reports are published atomically, regardless of when the writer fails."""

from pathlib import Path

import pytest

from chattermap.sources.reports import ReportContent, Report, publish
from tests.support import killed_after, read_report_text

# Two reports are replaced, one is added and one is removed, which takes six renames.
OLD_VERSIONS = {
    "top_users": 1,
    "user_clusters": 1,
    "silhouette_scores": None,
    "cluster_themes": 1,
}
NEW_VERSIONS = {
    "top_users": 2,
    "user_clusters": 2,
    "silhouette_scores": 2,
    "cluster_themes": None,
}


def publish_versions(output, versions: dict[str, int | None]) -> None:
    def make_content(version: int) -> ReportContent:
        return ReportContent(
            output.spark.range(version, version + 1, numPartitions=1), f"run {version}"
        )

    publish(
        {
            output.csv(name): version and make_content(version)
            for name, version in versions.items()
        }
    )


def read_versions_via_api(output) -> dict[str, int | None]:
    reports = {name: output.csv(name) for name in OLD_VERSIONS}
    return {
        name: r.read().first().id if r.exists() else None for name, r in reports.items()
    }


def read_versions_from_files(output) -> dict[str, int | None]:
    texts = {name: read_report_text(output.csv(name)) for name in OLD_VERSIONS}
    return {
        name: int(text.split()[1]) if text else None for name, text in texts.items()
    }


@pytest.mark.parametrize("renames", range(1, 6))
def test_crash_at_any_rename_preserves_previous_reports(output, renames):
    publish_versions(output, OLD_VERSIONS)
    with killed_after(renames):
        publish_versions(output, NEW_VERSIONS)
    assert (
        read_versions_via_api(output) == OLD_VERSIONS
        and output.csv("top_users").origin() == "run 1"
    )
    assert len(output.recover()) == 4 and output.recover() == []
    assert read_versions_from_files(output) == OLD_VERSIONS


def test_interrupted_recovery_preserves_reports_and_allows_next_publish(output):
    publish_versions(output, OLD_VERSIONS)
    with killed_after(5):
        publish_versions(output, NEW_VERSIONS)
    for _ in range(4):
        with killed_after(1):
            output.recover()
        assert read_versions_via_api(output) == OLD_VERSIONS
    publish_versions(output, NEW_VERSIONS)
    assert (
        read_versions_from_files(output)
        == read_versions_via_api(output)
        == NEW_VERSIONS
    )


def test_interrupt_between_renames_rolls_back_immediately(output, monkeypatch):
    original_move = Report._move

    def interrupting_move(report: Report, source: str, target: str) -> None:
        if source.endswith("incoming") and target.endswith("user_clusters.csv"):
            raise KeyboardInterrupt
        original_move(report, source, target)

    publish_versions(output, OLD_VERSIONS)
    monkeypatch.setattr(Report, "_move", interrupting_move)
    with pytest.raises(KeyboardInterrupt):
        publish_versions(output, NEW_VERSIONS)
    assert read_versions_from_files(output) == OLD_VERSIONS


def test_one_failed_write_aborts_entire_publish(spark, output):
    publish_versions(output, OLD_VERSIONS)
    failing_df = spark.range(3).selectExpr(
        "IF(id < 2, id, raise_error('disk full')) AS id"
    )
    reports = {
        output.csv("top_users"): spark.range(5),
        output.csv("user_clusters"): failing_df,
    }
    with pytest.raises(Exception, match="disk full"):
        output.replace_all(reports)
    assert read_versions_from_files(output) == OLD_VERSIONS


def test_published_reports_do_not_depend_on_history_directory(output, tmp_path):
    publish_versions(output, OLD_VERSIONS)
    Path(output.folder, "history").rename(tmp_path / "archive")
    assert output.recover() == [] and read_versions_via_api(output) == OLD_VERSIONS
    publish_versions(output, NEW_VERSIONS)
    assert read_versions_from_files(output) == NEW_VERSIONS
