"""Clients for calling a language model from the executors."""

import json
import os
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ATTEMPTS = 3
RETRY_WAIT_SECONDS = 2.0
CONCURRENT_CALLS = 4
TIMEOUT_SECONDS = 120
API_KEY_ENV_VAR = "CHATTERMAP_API_KEY"

# Sends an HTTP request and returns the response body.
Transport = Callable[[urllib.request.Request], bytes]


@dataclass(frozen=True)
class ModelClient:
    """The language model interface used by the labelling job.

    ``call`` runs on executors. It takes a request row and a 1-based attempt number, and returns the
    response text or raises. ``prepare`` transforms the requests beforehand, either repartitioning
    them to limit concurrency or joining in the data that ``call`` needs.
    """

    call: Callable[[Mapping[str, Any], int], str]
    prepare: Callable[[DataFrame], DataFrame]
    retry_wait: float = RETRY_WAIT_SECONDS
    max_tries: int = MAX_ATTEMPTS


def get_request_keys(df: DataFrame) -> list[str]:
    """Return whichever of the request key columns ``run_id`` and ``cluster`` are present."""
    return [name for name in ("run_id", "cluster") if name in df.columns]


def build_function_client(
    completion_fn: Callable[[str], str],
    concurrent_calls: int = CONCURRENT_CALLS,
    retry_wait: float = RETRY_WAIT_SECONDS,
) -> ModelClient:
    """Build a client from any picklable function that maps a prompt to response text."""
    return ModelClient(
        call=lambda request, attempt: completion_fn(request["prompt"]),
        prepare=lambda requests: requests.repartition(
            concurrent_calls, *get_request_keys(requests)
        ),
        retry_wait=retry_wait,
    )


def _send_request(request: urllib.request.Request) -> bytes:
    with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
        return response.read()


def build_hosted_client(
    url: str,
    model: str,
    concurrent_calls: int = CONCURRENT_CALLS,
    retry_wait: float = RETRY_WAIT_SECONDS,
    transport: Transport = _send_request,
) -> ModelClient:
    """Build a client for an endpoint that implements the chat completions API.

    The API key is read from ``CHATTERMAP_API_KEY`` on the executor, so it never appears in a query
    plan or table.
    """

    def request_completion(prompt: str) -> str:
        body = json.dumps(
            {"model": model, "messages": [{"role": "user", "content": prompt}]}
        )
        request = urllib.request.Request(
            url, body.encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            request.add_unredirected_header(
                "Authorization", f"Bearer {api_key.strip()}"
            )
        return json.loads(transport(request))["choices"][0]["message"]["content"]

    return build_function_client(request_completion, concurrent_calls, retry_wait)


def get_logged_requests(call_log: DataFrame) -> DataFrame:
    """Aggregate a call log to one row per request, with each attempt's ``recorded`` response."""
    response_exprs = (
        f"max(response) FILTER (WHERE attempt = {n})"
        for n in range(1, MAX_ATTEMPTS + 1)
    )
    return call_log.groupBy(*get_request_keys(call_log)).agg(
        F.expr(f"array({', '.join(response_exprs)}) AS recorded")
    )


def build_replay_client(call_log: DataFrame) -> ModelClient:
    """Build a client that replays responses from a call log, with no retry delay.

    Requests are matched on ``cluster``, and on ``run_id`` if the log has one. The log grows over
    time, so it is joined to the requests rather than sent to every task. Requests from
    ``get_logged_requests`` already include their responses and skip the join.
    """

    def with_responses(requests: DataFrame) -> DataFrame:
        if "recorded" in requests.columns:
            return requests
        return requests.join(
            get_logged_requests(call_log), get_request_keys(call_log), "left"
        )

    def replay(request: Mapping[str, Any], attempt: int) -> str:
        response = request["recorded"] and request["recorded"][attempt - 1]
        if response is None:
            raise LookupError(f"no response is recorded for try {attempt}")
        return response

    return ModelClient(replay, with_responses, retry_wait=0)


def get_earliest_run(call_log: DataFrame) -> DataFrame:
    """Return the earliest run's calls, for replay against requests that have no ``run_id``."""
    return call_log.where(
        F.col("run_id") == call_log.selectExpr("min(run_id)").scalar()
    ).drop("run_id")
