"""Request topic labels for each cluster from a language model and parse the responses."""

import time
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from chattermap.functions.replies import (
    REPLY_TYPE,
    UNKNOWN_THEME,
    replace_lone_surrogates,
    parse_reply,
    parse_reply_column,
)
from chattermap.operators.model_clients import ModelClient, get_request_keys

# Keep batches small: requests and responses use several times more memory as Python objects.
REQUEST_BATCH_SIZE = 256

_OUTCOME_SCHEMA = pa.schema(
    {
        "attempts": pa.int32(),
        "response": pa.string(),
        "error": pa.string(),
        "reply": REPLY_TYPE,
    }
)


def request_labels(
    requests: DataFrame, client: ModelClient, carried: Sequence[str] = ()
) -> DataFrame:
    """Call the model and return one row per request, retrying up to the client's attempt limit.

    Failed requests are kept, with ``labelled`` false and the last ``error``. The request keys and
    ``carried`` columns are passed through. Every action on the result calls the model again, so
    materialize it before use.
    """
    passthrough = [*get_request_keys(requests), *carried]
    call_model = client.call
    retry_wait = client.retry_wait
    max_attempts = client.max_tries

    def call_with_retries(request: Mapping[str, Any]) -> dict[str, Any]:
        last_failure = {}
        for attempt in range(1, max_attempts + 1):
            try:
                response = replace_lone_surrogates(call_model(request, attempt))
            except Exception as error:
                # Catch any client error so that the remaining clusters are still processed.
                last_failure = {
                    "error": replace_lone_surrogates(f"{type(error).__name__}: {error}")
                }
                if retry_wait and attempt < max_attempts:
                    time.sleep(retry_wait)
                continue
            if reply := parse_reply(response):
                return {"attempts": attempt, "response": response, "reply": reply}
            last_failure = {
                "response": response,
                "error": "The reply holds no valid JSON object",
            }
        return {"attempts": max_attempts, **last_failure}

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), REQUEST_BATCH_SIZE):
                chunk = batch.slice(start, REQUEST_BATCH_SIZE)
                answers = [call_with_retries(request) for request in chunk.to_pylist()]
                outcomes = pa.RecordBatch.from_pylist(answers, _OUTCOME_SCHEMA)
                columns = [*chunk.select(passthrough).columns, *outcomes.columns]
                yield pa.record_batch(
                    columns, names=[*passthrough, *_OUTCOME_SCHEMA.names]
                )

    schema = StructType(
        [*requests.select(passthrough).schema, *from_arrow_schema(_OUTCOME_SCHEMA)]
    )
    results = client.prepare(requests).mapInArrow(label_partition, schema)
    return results.selectExpr(
        *passthrough,
        "attempts",
        "reply IS NOT NULL AS labelled",
        f"IF(NOT reply.has_theme, '{UNKNOWN_THEME}', reply.cluster_theme) AS theme",
        "array_join(reply.labels, ', ', '') AS topics",
        "reply.cluster_theme",
        "reply.labels",
        "reply.explanations",
        "reply.reply_json",
        "response",
        "error",
    )


def extract_topic_json(call_log: DataFrame) -> DataFrame:
    """Parse the response of each distinct logged call into topic fields and a ``valid`` flag."""
    calls = call_log.select("run_id", "cluster", "attempt", "response").distinct()
    return calls.withColumn("reply", parse_reply_column("response")).selectExpr(
        "run_id",
        "cluster",
        "attempt",
        "reply IS NOT NULL AS valid",
        "reply.cluster_theme",
        "reply.labels",
        "reply.explanations",
    )


def get_label_outcomes(answers: DataFrame) -> DataFrame:
    """Return each request's attempt count and success flag, with theme and topics if labelled."""
    return answers.select(
        *get_request_keys(answers), "attempts", "labelled", "theme", "topics"
    )


def theme_summary(answers: DataFrame) -> DataFrame:
    """Return the theme and comma-separated topic labels of each labelled cluster."""
    return answers.where("labelled").select(
        *get_request_keys(answers), "theme", "topics"
    )


def topic_records(answers: DataFrame) -> DataFrame:
    """Return the parsed topics and source JSON of each labelled cluster."""
    topic_lambda = "(label, explanation) -> named_struct('label', label, 'explanation', explanation)"
    return answers.where("labelled").selectExpr(
        *get_request_keys(answers),
        "cluster_theme",
        f"zip_with(labels, explanations, {topic_lambda}) AS topics",
        "reply_json",
    )


def get_latest_themes(themes: DataFrame) -> DataFrame:
    """Return each cluster's ``theme_summary`` row with the highest ``run_id``.

    Can be applied incrementally.
    """
    latest = themes.groupBy("cluster").agg(
        F.expr("max(struct(run_id, theme, topics)) AS latest")
    )
    return latest.select("cluster", "latest.*")


def get_latest_labels(answers: DataFrame) -> DataFrame:
    """Return one row per topic ``label`` from the latest successful run of each ``cluster``."""
    latest_expr = F.expr("max(struct(run_id, labels)).labels AS labels")
    latest_labels = answers.where("labelled").groupBy("cluster").agg(latest_expr)
    return latest_labels.selectExpr("cluster", "explode(labels) AS label")
