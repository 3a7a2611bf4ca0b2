"""Incrementally update a saved analysis with a new period's posts, without reading older posts."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.operators.centers import assign_users
from chattermap.operators.embeddings import merge_embeddings, user_embeddings
from chattermap.operators.encoders import Encoder
from chattermap.operators.kmeans import warm_start
from chattermap.operators.labelling import get_latest_themes, theme_summary
from chattermap.operators.representatives import (
    central_posts,
    compute_centroid_similarity,
    post_lists,
)
from chattermap.operators.upserts import derive_period_name
from chattermap.plans.embeddings import resolve_encoder
from chattermap.plans.labels import replay_answers
from chattermap.plans.publishing import PublishedRun
from chattermap.plans.saved_clusters import compute_saved_centers
from chattermap.sources.inputs import Dataset, Period
from chattermap.sources.stages import Stage, StageStore, Tables
from chattermap.sources.tables import Output
from chattermap.sources.workspace import materialize

logger = logging.getLogger(__name__)

STAGE = "refreshed"
_THEME_SCHEMA = "cluster int, theme string, topics string"


def topic_analysis_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
    period: str | None = None,
    since: int | None = None,
    before: int | None = None,
) -> DataFrame:
    """Merge the dataset's posts into the saved analysis and return one row per author.

    ``since`` and ``before`` filter posts on ``timestamp_s``. ``period`` defaults to a name derived
    from the posts' content. A period that has already been applied is skipped.
    """
    data = Dataset(spark, data_dir, Period(since, before))
    return refresh(data, Output(spark, output_dir), encoder, period)


def refresh(
    data: Dataset,
    output: Output,
    encoder: Encoder | None = None,
    period: str | None = None,
) -> DataFrame:
    """Apply one period to the saved analysis, preserving cluster IDs and therefore their themes.

    Refreshes are cumulative. The first starts from the run published in the output folder, falling
    back to the dataset's author vectors, clusters and reply log. A new run with different inputs or
    options resets the refresh history. All tables are committed atomically, so a failed refresh
    leaves the previous one intact. The published run is never modified.
    """
    store = StageStore(data.spark, f"{output.folder}/stages")
    run_stages = PublishedRun(output).stages("embedding", "clustering", "topics")
    run_fingerprint = run_stages["clustering"].fingerprint if run_stages else None
    stage = store.latest(STAGE)
    period = period or derive_period_name(data.posts)
    if stage and stage.settings.get("run") != run_fingerprint:
        logger.warning(
            "A new run was published, so the refreshes of the earlier one are set aside"
        )
        stage = None
    applied_periods = stage.settings["periods"] if stage else []
    if period in applied_periods:
        logger.warning(
            "The period %s is in the analysis already and is skipped", period
        )
    else:
        encoder = resolve_encoder(data, encoder)
        previous_tables = stage.tables if stage else {}
        base_tables = (
            _load_run_tables(run_stages, previous_tables, encoder)
            if run_stages
            else previous_tables or _load_dataset_tables(data)
        )
        tables = _refresh_tables(base_tables, data, encoder)
        stage = store.save(
            STAGE,
            {"run": run_fingerprint, "periods": [*applied_periods, period]},
            tables,
        )

    tables = stage.tables
    report = output.json("central_posts")
    if report.origin() != stage.token:
        posts_by_cluster = post_lists(
            tables["central_posts"], tables["cluster_centers"]
        )
        report.replace(posts_by_cluster, origin=stage.token)
    representative_counts = (
        tables["central_posts"].groupBy(F.expr("fid AS user_id")).count()
    )
    return (
        tables["user_clusters"]
        .join(tables["author_vectors"].select("user_id", "cast_count"), "user_id")
        .join(representative_counts, "user_id", "left")
        .join(tables["cluster_labels"], "cluster", "left")
        .selectExpr(
            "user_id",
            "cast_count",
            "saved_cluster",
            "cluster",
            "distance",
            "coalesce(count, 0) AS representative_count",
            "theme",
        )
    )


def _load_run_tables(
    run_stages: Mapping[str, Stage], refreshed_tables: Tables, encoder: Encoder
) -> Tables:
    """Return a run's tables, overridden by any refreshed ones. Themes always come from the run."""
    run_encoder_name = run_stages["embedding"].settings["encoder"]
    if run_encoder_name != encoder.name:
        raise ValueError(
            f"The run's vectors are from the encoder {run_encoder_name}, not from {encoder.name}"
        )
    vectors = run_stages["embedding"].tables["user_embeddings"]
    clustering = run_stages["clustering"].tables
    if "topics" in run_stages:
        themes = theme_summary(run_stages["topics"].tables["model_answers"])
    else:
        themes = vectors.sparkSession.createDataFrame([], _THEME_SCHEMA)
    return {
        "author_vectors": vectors,
        **clustering,
        **refreshed_tables,
        "cluster_labels": themes,
    }


def _load_dataset_tables(data: Dataset) -> Tables:
    return {
        "author_vectors": data.author_vectors,
        "user_clusters": data.author_clusters,
        "cluster_centers": compute_saved_centers(data),
        "cluster_labels": get_latest_themes(
            theme_summary(replay_answers(data.model_replies))
        ),
    }


def _refresh_tables(base_tables: Tables, data: Dataset, encoder: Encoder) -> Tables:
    new_vectors = user_embeddings(data.posts, encoder, data.post_loads)
    vectors = materialize(merge_embeddings(base_tables["author_vectors"], new_vectors))
    centers, _ = warm_start(vectors, base_tables["cluster_centers"])
    previous_clusters = base_tables["user_clusters"].selectExpr(
        "user_id", "bigint(cluster) AS cluster"
    )
    clusters = materialize(assign_users(vectors, centers, previous_clusters))
    scored_posts = compute_centroid_similarity(
        data.posts, clusters, centers, encoder, data.post_loads
    )
    return {
        "author_vectors": vectors,
        "user_clusters": clusters,
        "cluster_centers": centers,
        "cluster_labels": base_tables["cluster_labels"],
        "central_posts": central_posts(scored_posts),
    }
