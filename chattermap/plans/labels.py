"""Jobs that request cluster topic labels from a language model and parse its replies."""

import logging

from pyspark.sql import DataFrame, SparkSession

from chattermap.operators import labelling
from chattermap.operators.answer_store import ReplyCache
from chattermap.operators.encoders import Encoder
from chattermap.operators.model_clients import (
    ModelClient,
    build_hosted_client,
    get_logged_requests,
    build_replay_client,
)
from chattermap.operators.prompts import check_reply_limits
from chattermap.plans.cleaning import TOKEN_SQL
from chattermap.plans.representatives import build_cluster_prompts
from chattermap.sources.inputs import Dataset
from chattermap.sources.tables import Output
from chattermap.sources.workspace import materialize

logger = logging.getLogger(__name__)

MODEL_URL_SETTING = "spark.chattermap.model.url"
MODEL_NAME_SETTING = "spark.chattermap.model.name"


def get_configured_client(spark: SparkSession) -> ModelClient | None:
    """Build a hosted model client from the Spark config, or return None if no URL is set."""
    url = spark.conf.get(MODEL_URL_SETTING, None)
    return build_hosted_client(url, spark.conf.get(MODEL_NAME_SETTING)) if url else None


def run_labelling(
    requests: DataFrame, client: ModelClient | None, output: Output
) -> DataFrame | None:
    """Request labels, cache the replies and write reports. Skipped if ``client`` is None.

    Replies are cached in the ``model_answers`` table, so downstream steps never repeat a call and
    a rerun sends only failed and changed requests. The reports are ``cluster_topics`` and
    ``cluster_themes``.
    """
    if client is None:
        logger.warning("No model client was given, so no cluster is labelled")
        return None
    answers = ReplyCache(output).ask(requests, client)
    output.replace_all(
        {
            output.json("cluster_topics"): labelling.topic_records(answers),
            output.csv("cluster_themes"): labelling.theme_summary(answers),
        }
    )
    return answers


def replay_answers(log: DataFrame) -> DataFrame:
    """Replay logged replies per run and cluster. Makes no model calls, so no cache is needed."""
    return labelling.request_labels(get_logged_requests(log), build_replay_client(log))


def label_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Call ``run_labelling`` for every logged run and cluster, replaying replies from the log."""
    log = Dataset(spark, data_dir).model_replies
    answers = run_labelling(
        get_logged_requests(log), build_replay_client(log), Output(spark, output_dir)
    )
    return labelling.get_label_outcomes(answers)


def label_clusters_hosted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    client: ModelClient | None = None,
) -> DataFrame:
    """Call ``run_labelling`` on each saved cluster's prompt, defaulting to the configured model."""
    client = _require_client(spark, client)
    data = Dataset(spark, data_dir)
    answers = run_labelling(
        build_cluster_prompts(data), client, Output(spark, output_dir)
    )
    return labelling.get_label_outcomes(answers)


def relabel(
    data: Dataset, output: Output, client: ModelClient, encoder: Encoder | None = None
) -> DataFrame:
    """Rebuild the saved clusters' prompts and send only the new, changed or unanswered ones.

    Returns one row per cluster with a prompt: the quoted posts, this run's ``attempts``, the cached
    theme and topics, the run that produced them, and whether they are ``stale``.
    """
    prompts = materialize(build_cluster_prompts(data, encoder))
    return prompts.join(run_labelling(prompts, client, output), "cluster").select(
        "cluster", "post_block", "attempts", "labelled_in", "stale", "theme", "topics"
    )


def relabel_changed_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
    client: ModelClient | None = None,
) -> DataFrame:
    """Incrementally update themes as posts arrive, reusing cached replies for unchanged prompts."""
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    return relabel(data, output, _require_client(spark, client), encoder)


def _require_client(spark: SparkSession, client: ModelClient | None) -> ModelClient:
    client = client or get_configured_client(spark)
    if client is None:
        raise ValueError(
            f"Pass a client, or set {MODEL_URL_SETTING} and {MODEL_NAME_SETTING}"
        )
    return client


def extract_topic_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each logged reply for one strict JSON object and extract its theme and topics."""
    return labelling.extract_topic_json(Dataset(spark, data_dir).model_replies)


def theme_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the theme and topic labels of each cluster labelled in a logged run."""
    return labelling.theme_summary(
        replay_answers(Dataset(spark, data_dir).model_replies)
    )


def topic_reply_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each accepted reply against the limits specified in the prompt."""
    return check_reply_limits(replay_answers(Dataset(spark, data_dir).model_replies))


def csv_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the ``cluster_themes`` report. CSV has no null, so null text is empty."""
    report = Output(spark, output_dir).csv("cluster_themes")
    return report.replace(theme_summary(spark, data_dir)).fillna(
        "", ["theme", "topics"]
    )


# DuckDB accepts trailing commas in JSON, so check for them explicitly outside string literals.
_PARSED_REPLIES_SQL = r"""
WITH cuts AS (
    SELECT DISTINCT run_id, cluster, attempt, regexp_extract(response, '(?s)\{.*\}') AS cut
    FROM model_replies
), objects AS (
    SELECT *, regexp_replace(cut, '"([^"\\]|\\.)*"', '""', 'g') AS outline,
           coalesce(json_valid(cut) AND NOT regexp_matches(outline, ',\s*[}\]]'), false) AS valid,
           IF(valid, cut, NULL) AS reply
    FROM cuts
), listed AS (SELECT *, json_extract(reply, '$.topics[*]') AS entries FROM objects)
SELECT run_id, cluster, attempt, valid,
       IF(json_type(reply, '$.cluster_theme') = 'VARCHAR', reply ->> '$.cluster_theme', NULL)
           AS cluster_theme,
       [IF(json_type(e, '$.label') = 'VARCHAR', e ->> '$.label', NULL) FOR e IN entries] AS labels,
       [IF(json_type(e, '$.explanation') = 'VARCHAR', e ->> '$.explanation', NULL) FOR e IN entries]
           AS explanations,
       json_exists(reply, '$.cluster_theme') AS has_theme
FROM listed"""

EXTRACT_TOPIC_JSON_SQL = f"SELECT * EXCLUDE (has_theme) FROM ({_PARSED_REPLIES_SQL})"

ACCEPTED_REPLIES_SQL = f"""
SELECT *, IF(has_theme, cluster_theme, 'Unknown') AS theme,
       coalesce(array_to_string([coalesce(label, '') FOR label IN labels], ', '), '') AS topics
FROM ({_PARSED_REPLIES_SQL}) WHERE valid AND attempt BETWEEN 1 AND 3
QUALIFY row_number() OVER (PARTITION BY run_id, cluster ORDER BY attempt) = 1"""

LABEL_CLUSTERS_SQL = f"""
SELECT run_id, cluster, coalesce(attempt, 3) AS attempts, attempt IS NOT NULL AS labelled,
       theme, topics
FROM (SELECT DISTINCT run_id, cluster FROM model_replies)
LEFT JOIN ({ACCEPTED_REPLIES_SQL}) USING (run_id, cluster)"""

THEME_SUMMARY_SQL = (
    f"SELECT run_id, cluster, theme, topics FROM ({ACCEPTED_REPLIES_SQL})"
)

CSV_REPORTS_SQL = f"""
SELECT run_id, cluster, coalesce(theme, '') AS theme, topics FROM ({THEME_SUMMARY_SQL})"""

LATEST_THEMES_SQL = f"""
SELECT cluster, run_id, theme, topics FROM ({THEME_SUMMARY_SQL})
QUALIFY run_id = max(run_id) OVER (PARTITION BY cluster)"""

TOPIC_REPLY_VALIDATION_SQL = f"""
SELECT run_id, cluster, len(labels)::INT AS topic_count,
       len(regexp_extract_all(coalesce(cluster_theme, ''), {TOKEN_SQL})) BETWEEN 1 AND 5
           AS theme_ok,
       topic_count BETWEEN 3 AND 5 AS count_ok,
       false NOT IN [len(regexp_extract_all(coalesce(x, ''), {TOKEN_SQL})) BETWEEN 2 AND 5
                     FOR x IN labels] AS labels_ok,
       false NOT IN [regexp_matches(coalesce(x, ''), {TOKEN_SQL}) FOR x IN explanations]
           AS explanations_ok,
       theme_ok AND count_ok AND labels_ok AND explanations_ok AS conforms
FROM ({ACCEPTED_REPLIES_SQL})"""
