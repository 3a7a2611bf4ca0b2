"""End-to-end tests for the analysis pipeline: results, reports, resuming and rerunning."""

import json
import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from chattermap.operators.encoders import HashingEncoder
from chattermap.operators.model_clients import build_function_client
from chattermap.plans.analysis import (
    STAGES,
    Options,
    TopicAnalysis,
    read_published_records,
    topic_analysis_replay,
    topic_analysis_rerun,
    topic_analysis_run,
)
from chattermap.plans.embeddings import USER_EMBEDDINGS_SQL
from chattermap.plans.labels import THEME_SUMMARY_SQL
from chattermap.plans.publishing import PublishedRun
from chattermap.plans.ranking import TOP_USERS_SQL
from chattermap.sources.inputs import Dataset, InputError
from chattermap.sources.tables import Output
from tests import datasets
from tests.support import (
    assert_good_clustering,
    assert_same_rows,
    column_to_numpy,
    read_json_records,
    killed_after,
    rank_projection_neighbours,
    rows_of,
    run_sql,
    trustworthiness,
)

OPTIONS = Options(clusters=3)
CSV_REPORTS = ("top_users", "user_clusters", "tsne_coordinates", "cluster_themes")
# Stub model that derives its theme from the prompt.
CLIENT = build_function_client(
    lambda prompt: json.dumps({"cluster_theme": f"length {len(prompt)}"})
)


def analyse(spark, data_dir, output, **kwargs):
    kwargs = {"options": OPTIONS, "client": CLIENT, **kwargs}
    return TopicAnalysis(Dataset(spark, data_dir), output, **kwargs).run()


@pytest.fixture(scope="module")
def first_run(spark, odd_dir, tmp_path_factory):
    output = Output(spark, str(tmp_path_factory.mktemp("first")))
    return output, analyse(spark, odd_dir, output).authors().toArrow()


@pytest.fixture
def finished(first_run, output) -> Output:
    """Return an output directory populated with a completed run."""
    shutil.copytree(first_run[0].folder, output.folder)
    return output


def assert_posts_per_cluster(authors, max_posts: int) -> None:
    labels = column_to_numpy(authors, "cluster")
    post_counts = column_to_numpy(authors, "representative_count")
    for cluster, cluster_size in Counter(labels).items():
        assert (
            min(max_posts, cluster_size)
            <= post_counts[labels == cluster].sum()
            <= max_posts
        )


def test_default_run_produces_expected_results_and_reports(spark, sample_dir, output):
    authors = (
        topic_analysis_replay(spark, sample_dir, output.folder)
        .toArrow()
        .sort_by("user_id")
    )
    sql = f"""SELECT user_id, popularity_score, e.cast_count, embedding
              FROM ({USER_EMBEDDINGS_SQL}) e JOIN ({TOP_USERS_SQL}) ON fid = user_id ORDER BY 1"""
    expected = run_sql(sample_dir, sql)
    assert_same_rows(authors.select([0, 1, 2]), expected.drop_columns("embedding"))

    vectors = column_to_numpy(expected, "embedding")
    labels = column_to_numpy(authors, "cluster")
    scores = {
        k: score for k, score, _ in rows_of(output.csv("silhouette_scores").read())
    }
    best_k = max(scores, key=scores.get)
    assert sorted(scores) == list(range(5, 21))
    assert_good_clustering(vectors, labels, best_k)
    assert_posts_per_cluster(authors, 5)
    coordinates = np.column_stack(
        [column_to_numpy(authors, "x"), column_to_numpy(authors, "y")]
    )
    assert trustworthiness(rank_projection_neighbours(vectors, coordinates)) >= 0.95

    replies = run_sql(sample_dir, f"FROM ({THEME_SUMMARY_SQL}) WHERE run_id = 1")
    themes = {cluster: tuple(label) for _, cluster, *label in rows_of(replies)}
    for cluster, *label in rows_of(authors.select(["cluster", "theme", "topics"])):
        assert tuple(label) == themes.get(cluster, (None, None))

    assert all(output.csv(name).exists() for name in CSV_REPORTS)
    assert output.table("user_embeddings").read().count() == len(vectors)
    assert output.table("cluster_centers").read().count() == best_k
    assert len(read_json_records(output.json("representative_posts"))) == best_k
    labelled_clusters = {
        record["cluster"] for record in read_json_records(output.json("cluster_topics"))
    }
    assert labelled_clusters == set(themes) & set(labels)
    assert dict(read_published_records(output).groupBy("report").count().collect()) == {
        "top_users.csv": run_sql(sample_dir, TOP_USERS_SQL).num_rows,
        "clusters/silhouette_scores.csv": 16,
        "clusters/user_clusters.csv": len(vectors),
        "clusters/tsne_coordinates.csv": len(vectors),
        "clusters/representative_posts.json": best_k,
        "topics/cluster_topics.json": len(labelled_clusters),
        "topics/cluster_themes.csv": len(labelled_clusters),
    }


def test_run_limits_input_scans_and_requires_no_model(spark, odd_dir, scans):
    assert (
        topic_analysis_run(spark, odd_dir, options=OPTIONS)
        .where("theme IS NOT NULL")
        .isEmpty()
    )
    assert (scans["posts"].value, scans["reactions"].value) == pytest.approx((5, 2))
    assert "model_replies" not in scans


@pytest.mark.parametrize("reuse", [STAGES, STAGES[::2], STAGES[1::2]])
def test_reusing_stages_does_not_change_result(
    spark, odd_dir, first_run, finished, reuse
):
    result = analyse(spark, odd_dir, finished, reuse=reuse)
    assert result.reused == reuse
    assert_same_rows(result.authors(), first_run[1])


def test_failed_run_resumes_and_produces_same_reports(
    spark, odd_dir, first_run, output
):
    class FailingEncoder(HashingEncoder):
        def encode(self, posts):
            return (
                super().encode(posts).where("fid > 5 OR raise_error('executor lost')")
            )

    with pytest.raises(Exception, match="executor lost"):
        analyse(spark, odd_dir, output, encoder=FailingEncoder())
    result = analyse(spark, odd_dir, output, reuse=STAGES)
    assert result.reused == ("ranking",)
    expected_output, expected_authors = first_run
    assert_same_rows(result.authors(), expected_authors)
    for name in CSV_REPORTS:
        assert_same_rows(output.csv(name).read(), expected_output.csv(name).read())


@pytest.mark.parametrize("moment", ["clustering", "publishing"])
def test_interrupted_rerun_preserves_previous_reports(
    spark, odd_dir, finished, monkeypatch, moment
):
    def rerun():
        return analyse(
            spark, odd_dir, finished, options=Options(12, clusters=2), reuse=STAGES
        )

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    previous_records = rows_of(read_published_records(finished))
    if moment == "clustering":
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(TopicAnalysis, "clustering", raise_interrupt)
            rerun()
    else:
        with killed_after(renames=7):
            rerun()
    assert rows_of(read_published_records(finished)) == previous_records
    assert PublishedRun(finished).stages("ranking")["ranking"].settings["count"] == 1000
    assert bool(finished.recover()) == (moment == "publishing")
    assert rows_of(read_published_records(finished)) == previous_records

    assert rerun().reused == (STAGES[:2] if moment == "clustering" else STAGES)
    counts_df = read_published_records(finished).groupBy("report").count()
    assert sorted(count for _, count in counts_df.collect()) == [2, 2, 2, 12, 12, 12]


def test_changed_options_recompute_downstream_stages_and_remove_stale_topics(
    spark, odd_dir, finished
):
    options = Options(clusters=2)
    result = analyse(
        spark, odd_dir, finished, options=options, client=None, reuse=STAGES
    )
    assert result.reused == ("ranking", "embedding")
    assert rows_of(result.authors().select("cluster", "theme").distinct()) == [
        (0, None),
        (1, None),
    ]
    assert len(read_json_records(finished.json("representative_posts"))) == 2
    assert not finished.csv("cluster_themes").exists()
    assert not finished.json("cluster_topics").exists()


def test_changed_inputs_or_encoder_invalidate_saved_stages(spark, tmp_path, output):
    tables = datasets.make_edge_case_tables()

    def run_and_get_reuse_flags(encoder) -> tuple[bool, bool]:
        analysis = TopicAnalysis(
            Dataset(spark, data_dir), output, encoder=encoder, reuse=STAGES
        )
        ranking = analysis.ranking()
        return ranking.reused, analysis.embedding(ranking).reused

    data_dir = datasets.write(tmp_path / "data", **tables)
    assert run_and_get_reuse_flags(HashingEncoder(8)) == (False, False)
    assert run_and_get_reuse_flags(HashingEncoder(9)) == (True, False)
    datasets.write(tmp_path / "data", posts=tables["posts"])
    assert run_and_get_reuse_flags(HashingEncoder(9)) == (False, False)


def test_topics_are_not_saved_if_no_cluster_was_labelled(spark, odd_dir, output):
    result = analyse(
        spark, odd_dir, output, client=build_function_client(lambda prompt: "Sorry.")
    )
    assert result.authors().where("theme IS NOT NULL").isEmpty()
    assert not Path(output.folder, "stages", "topics").exists()
    assert not output.csv("cluster_themes").exists()


def test_rerun_matches_fresh_run(spark, tiny_dir, output):
    rerun = topic_analysis_rerun(spark, tiny_dir).toArrow()
    assert set(column_to_numpy(rerun, "reused")) == {"ranking,embedding"}
    assert set(column_to_numpy(rerun, "first_cluster")) == set(range(10))
    assert_posts_per_cluster(rerun, 3)
    options = Options(clusters=6, posts_per_cluster=3)
    expected_df = analyse(
        spark, tiny_dir, output, options=options, client=None
    ).authors()
    common_columns = ["user_id", "cast_count", "cluster", "representative_count"]
    assert_same_rows(rerun.select(common_columns), expected_df.select(common_columns))


def test_invalid_arguments_fail_before_writing_output(spark, odd_dir, tmp_path, output):
    with pytest.raises(InputError, match="posts.parquet"):
        analyse(spark, str(tmp_path), output)
    with pytest.raises(ValueError, match="Unknown stages"):
        analyse(spark, odd_dir, output, reuse=["rankings"])
    assert not Path(output.folder).exists()
