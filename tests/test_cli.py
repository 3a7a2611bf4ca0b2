"""Tests for the command-line interface."""

import shutil
from pathlib import Path

import pytest

from chattermap.cli import STREAMING_JOBS, get_batch_jobs, main
from chattermap.plans.topics import TAGGED_POSTS_SQL
from tests.support import assert_same_rows, read_json_records, killed_after, run_sql


def test_analyse(spark, odd_dir, output):
    options = "--top-users 12 --min-posts 2 --clusters 2 --posts-per-cluster 1 --encoder hashing"
    main(["analyse", odd_dir, output.folder, *options.split(), "--reuse", "all"])
    assert output.csv("top_users").read().count() == 12
    records = read_json_records(output.json("representative_posts"))
    assert [len(record["posts"]) for record in records] == [1, 1]


def test_missing_input_exits_with_error_message(spark, odd_dir, output, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(
            ["analyse", odd_dir, output.folder, "--posts", f"{odd_dir}/missing.parquet"]
        )
    assert "missing.parquet" in capsys.readouterr().err


def test_recover_restores_report_after_crash(spark, output, capsys):
    report = output.csv("user_clusters")
    report.replace(spark.range(3))
    with killed_after(renames=1):
        report.replace(spark.range(9))
    main(["recover", output.folder])
    assert "Restored clusters/user_clusters.csv" in capsys.readouterr().out
    assert spark.read.csv(report.path, header=True).count() == 3


def test_run_passes_options_and_writes_result(spark, odd_dir, output):
    main(["run", "top_users", odd_dir, output.folder, "--count", "3"])
    assert output.table("top_users_result").read().count() == 3
    assert output.csv("top_users").exists()


def test_stream_processes_available_files(spark, odd_dir, output, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    shutil.copy(f"{odd_dir}/posts.parquet", source_dir)
    main(
        ["stream", "post_clusters", odd_dir, output.folder, "--posts", str(source_dir)]
    )
    assert_same_rows(
        output.table("tagged_posts").read(), run_sql(odd_dir, TAGGED_POSTS_SQL)
    )


@pytest.mark.parametrize(
    "command, names", [("run", get_batch_jobs()), ("stream", STREAMING_JOBS)]
)
def test_every_job_is_listed_in_help_and_readme(command, names, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [
        name for name in names if name not in help_text or f"`{name}`" not in readme
    ] == []
