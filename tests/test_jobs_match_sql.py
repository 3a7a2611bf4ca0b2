"""Check each SQL-expressible job against its reference query on sample, edge-case and empty data."""

import pytest

from chattermap.plans import (
    cleaning,
    discovery,
    embeddings,
    engagement,
    geometry,
    inputs,
    labels,
    network,
    ranking,
    representatives,
    saved_clusters,
    stores,
    timelines,
    topics,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql

SQL_OF_JOB = {
    cleaning.clean_text: cleaning.CLEAN_TEXT_SQL,
    cleaning.dedup_posts: cleaning.DEDUP_POSTS_SQL,
    cleaning.dedup_reactions: cleaning.DEDUP_REACTIONS_SQL,
    cleaning.preprocess_posts: cleaning.PREPROCESS_POSTS_SQL,
    cleaning.top_users_deduplicated: cleaning.TOP_USERS_DEDUPLICATED_SQL,
    discovery.audience_interests: discovery.AUDIENCE_INTERESTS_SQL,
    discovery.search_posts: discovery.SEARCH_POSTS_SQL,
    discovery.theme_fit: discovery.THEME_FIT_SQL,
    embeddings.all_user_embeddings: embeddings.ALL_USER_EMBEDDINGS_SQL,
    embeddings.embed_text: embeddings.EMBED_TEXT_SQL,
    embeddings.embed_text_hashed: embeddings.EMBED_TEXT_HASHED_SQL,
    embeddings.embedding_coverage: embeddings.EMBEDDING_COVERAGE_SQL,
    embeddings.user_embeddings: embeddings.USER_EMBEDDINGS_SQL,
    engagement.post_engagement: engagement.POST_ENGAGEMENT_SQL,
    engagement.reactions_per_post: engagement.REACTIONS_PER_POST_SQL,
    engagement.replies_per_post: engagement.REPLIES_PER_POST_SQL,
    engagement.unmatched_engagement: engagement.UNMATCHED_ENGAGEMENT_SQL,
    geometry.similar_users: geometry.SIMILAR_USERS_SQL,
    inputs.dataset_profile: inputs.DATASET_PROFILE_SQL,
    inputs.input_quality_report: inputs.INPUT_QUALITY_REPORT_SQL,
    inputs.scan_posts: inputs.SCAN_POSTS_SQL,
    inputs.scan_reactions: inputs.SCAN_REACTIONS_SQL,
    labels.csv_reports: labels.CSV_REPORTS_SQL,
    labels.extract_topic_json: labels.EXTRACT_TOPIC_JSON_SQL,
    labels.label_clusters: labels.LABEL_CLUSTERS_SQL,
    labels.theme_summary: labels.THEME_SUMMARY_SQL,
    labels.topic_reply_validation: labels.TOPIC_REPLY_VALIDATION_SQL,
    network.cluster_interactions: network.CLUSTER_INTERACTIONS_SQL,
    network.reply_threads: network.REPLY_THREADS_SQL,
    ranking.monthly_top_users: ranking.MONTHLY_TOP_USERS_SQL,
    ranking.top_user_summary: ranking.TOP_USER_SUMMARY_SQL,
    ranking.top_users: ranking.TOP_USERS_SQL,
    ranking.user_metrics: ranking.USER_METRICS_SQL,
    representatives.central_posts: representatives.CENTRAL_POSTS_SQL,
    representatives.centroid_similarity: representatives.CENTROID_SIMILARITY_SQL,
    representatives.json_reports: representatives.JSON_REPORTS_SQL,
    representatives.representative_posts: representatives.REPRESENTATIVE_POSTS_SQL,
    representatives.sample_cluster_users: representatives.SAMPLE_CLUSTER_USERS_SQL,
    saved_clusters.assign_users: saved_clusters.ASSIGN_USERS_SQL,
    saved_clusters.cluster_centers: saved_clusters.CLUSTER_CENTERS_SQL,
    saved_clusters.cluster_sizes: saved_clusters.CLUSTER_SIZES_SQL,
    saved_clusters.silhouette: saved_clusters.SILHOUETTE_SQL,
    saved_clusters.user_cluster_table: saved_clusters.USER_CLUSTER_TABLE_SQL,
    saved_clusters.user_silhouettes: saved_clusters.USER_SILHOUETTES_SQL,
    stores.cluster_labels_upsert: labels.LATEST_THEMES_SQL,
    stores.user_embeddings_merge: stores.USER_EMBEDDINGS_MERGE_SQL,
    stores.vector_tables: stores.VECTOR_TABLES_SQL,
    timelines.timeline_store: timelines.ALL_TIMELINES_SQL,
    timelines.top_posts_per_user: timelines.TOP_POSTS_PER_USER_SQL,
    timelines.user_posts: timelines.USER_POSTS_SQL,
    timelines.user_timeline: timelines.USER_TIMELINE_SQL,
    topics.author_topic_mix: topics.AUTHOR_TOPIC_MIX_SQL,
    topics.cluster_keywords: topics.CLUSTER_KEYWORDS_SQL,
    topics.cluster_overview: topics.CLUSTER_OVERVIEW_SQL,
    topics.topic_distribution: topics.TOPIC_DISTRIBUTION_SQL,
    topics.topic_trends: topics.TOPIC_TRENDS_SQL,
}


@pytest.mark.parametrize("job", SQL_OF_JOB)
@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, dataset, job):
    data_dir = request.getfixturevalue(dataset)
    result = job(spark, data_dir)
    assert_same_rows(result, run_sql(data_dir, SQL_OF_JOB[job]))
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)
