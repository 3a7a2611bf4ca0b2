"""Tests for prompts, reply parsing and retries. All model replies and the API key are fake."""

import json
import tracemalloc
from dataclasses import replace
from pathlib import Path
from time import monotonic

import hypothesis
import pytest
from hypothesis import strategies as st

from chattermap.functions.replies import parse_reply
from chattermap.operators.labelling import request_labels, get_label_outcomes
from chattermap.operators.model_clients import (
    API_KEY_ENV_VAR,
    ModelClient,
    build_function_client,
    build_hosted_client,
)
from chattermap.plans import labels, representatives
from tests.support import read_json_records, rows_of, run_sql

VALID_RESPONSE = '{"cluster_theme": "Cats", "topics": [{"label": "x", "explanation": "y"}, {}], "more": 1}'


@pytest.mark.parametrize(
    "response",
    [
        None,
        "",
        "no json",
        "} backwards {",
        '{"a": 1',
        '{"a": 1} x {"b": 2}',
        '{"a": 1},{"b": 2}',
        "{'cluster_theme': 'A'}",
        '{"a": 1,}',
        '{"a": "line\nbreak"}',
        '{"a": NaN}',
        '{"a": 01}',
        pytest.param('{"a":' + "[" * 100_000 + "}", id="endless nesting"),
    ],
)
def test_parse_reply_requires_single_strict_json_object(response):
    assert parse_reply(response) is None


@pytest.mark.parametrize(
    "response, fields",
    [
        (
            f"Sure!\n```json\n{VALID_RESPONSE}\n```",
            (True, "Cats", ["x", None], ["y", None]),
        ),
        ("[{}]", (False, None, [], [])),
        ('{"cluster_theme": null, "topics": "x"}', (True, None, [], [])),
        ('{"cluster_theme": 5}', (True, None, [], [])),
        ('{"topics": ["x", {"label": 5}]}', (False, None, [None, None], [None, None])),
        ('{"cluster_theme": "a", "cluster_theme": " b\\n"}', (True, " b\n", [], [])),
        (
            '{"Cluster_Theme": "a", "inner": {"cluster_theme": "b"}}',
            (False, None, [], []),
        ),
        (
            json.dumps({"cluster_theme": "half " + chr(0xD800)}),
            (True, "half ?", [], []),
        ),
        pytest.param(
            '{"n": ' + "9" * 5000 + "}", (False, None, [], []), id="long number"
        ),
    ],
)
def test_parse_reply_extracts_fields(response, fields):
    assert parse_reply(response)[1:] == fields


@hypothesis.settings(database=None, deadline=None)
@hypothesis.given(
    st.text(), st.lists(st.text()), st.text(st.characters(exclude_characters="{}"))
)
def test_arbitrary_strings_round_trip_with_surrounding_prose(
    theme, topic_labels, prose
):
    payload = json.dumps(
        {"cluster_theme": theme, "topics": [{"label": label} for label in topic_labels]}
    )
    reply = parse_reply(prose + payload + prose)
    assert (reply.cluster_theme, reply.labels) == (theme, topic_labels)


def make_scripted_client(log_dir: Path, retry_wait: float = 0):
    """Build a client that runs one step of the prompt's script per call and logs the call time."""

    def complete(prompt: str) -> str:
        log_path = log_dir / prompt
        step = len(log_path.read_text().split()) if log_path.exists() else 0
        with log_path.open("a") as log_file:
            print(monotonic(), file=log_file)
        return {"good": VALID_RESPONSE, "bad": "{oops}"}[prompt.split("-")[step]]

    return build_function_client(complete, retry_wait=retry_wait)


def make_requests_df(spark, *scripts: str):
    return spark.createDataFrame(
        list(enumerate(scripts)), "cluster bigint, prompt string"
    )


def test_cluster_gets_up_to_three_attempts_without_duplicate_calls(
    spark, tmp_path, output
):
    expected_calls = {"good": 1, "raise-bad-good": 3, "bad-bad-raise-good": 3}
    responses = labels.run_labelling(
        make_requests_df(spark, *expected_calls), make_scripted_client(tmp_path), output
    )
    assert rows_of(get_label_outcomes(responses)) == [
        (0, 1, True, "Cats", "x, "),
        (1, 3, True, "Cats", "x, "),
        (2, 3, False, None, None),
    ]
    assert responses.where("cluster = 2").first().error == "KeyError: 'raise'"
    assert {
        script: len((tmp_path / script).read_text().split())
        for script in expected_calls
    } == expected_calls
    assert rows_of(output.csv("cluster_themes").read()) == [
        (0, "Cats", "x, "),
        (1, "Cats", "x, "),
    ]
    topics = [{"label": "x", "explanation": "y"}, {"label": None, "explanation": None}]
    assert sorted(read_json_records(output.json("cluster_topics")), key=str) == [
        {
            "cluster": cluster,
            "cluster_theme": "Cats",
            "topics": topics,
            "reply_json": VALID_RESPONSE,
        }
        for cluster in (0, 1)
    ]


def test_failed_call_is_retried_after_delay(spark, tmp_path):
    assert build_function_client(str).retry_wait == 2
    request_labels(
        make_requests_df(spark, "raise-good"), make_scripted_client(tmp_path, 0.3)
    ).collect()
    first_call_time, retry_time = map(
        float, (tmp_path / "raise-good").read_text().split()
    )
    assert retry_time - first_call_time >= 0.3


def test_max_tries_is_configurable(spark, tmp_path):
    client = replace(make_scripted_client(tmp_path), max_tries=1)
    responses = request_labels(make_requests_df(spark, "bad-good"), client)
    assert rows_of(get_label_outcomes(responses)) == [(0, 1, False, None, None)]


def test_labelling_without_client_writes_nothing(spark, output):
    assert labels.run_labelling(make_requests_df(spark, "good"), None, output) is None
    assert not Path(output.folder).exists()


def test_hosted_client_posts_prompt_with_api_key(monkeypatch):
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    sent_requests = []

    def fake_transport(request):
        sent_requests.append(request)
        return json.dumps(
            {"choices": [{"message": {"content": VALID_RESPONSE}}]}
        ).encode()

    client = build_hosted_client(
        "https://model.invalid/chat", "small", transport=fake_transport
    )
    assert client.call({"prompt": "Hello"}, 1) == VALID_RESPONSE
    [request] = sent_requests
    assert (request.get_method(), request.full_url) == (
        "POST",
        "https://model.invalid/chat",
    )
    assert request.get_header("Authorization") == "Bearer made-up-key"
    body = {"model": "small", "messages": [{"role": "user", "content": "Hello"}]}
    assert json.loads(request.data) == body


def test_endpoint_is_read_from_session_config(spark, settings, tmp_path):
    # A file URL returns the file's contents for every request, so no server is needed.
    endpoint = tmp_path / "answer.json"
    endpoint.write_text(
        json.dumps({"choices": [{"message": {"content": VALID_RESPONSE}}]})
    )
    settings(
        {
            labels.MODEL_URL_SETTING: endpoint.as_uri(),
            labels.MODEL_NAME_SETTING: "small",
        }
    )
    responses = request_labels(
        make_requests_df(spark, "Hello"), labels.get_configured_client(spark)
    )
    assert rows_of(get_label_outcomes(responses)) == [(0, 1, True, "Cats", "x, ")]


def test_hosted_labelling_sends_matching_prompt_for_each_cluster(spark, odd_dir):
    with pytest.raises(ValueError, match=labels.MODEL_URL_SETTING):
        labels.label_clusters_hosted(spark, odd_dir)
    echo_client = build_function_client(
        lambda prompt: json.dumps({"cluster_theme": prompt})
    )
    outcomes = labels.label_clusters_hosted(spark, odd_dir, client=echo_client)
    prompts = representatives.topic_prompts(spark, odd_dir)
    assert rows_of(outcomes.select("cluster", "theme")) == rows_of(
        prompts["cluster", "prompt"]
    )


def test_prompts_include_raw_texts_in_rank_order(spark, odd_dir):
    central_posts = rows_of(run_sql(odd_dir, representatives.CENTRAL_POSTS_SQL))
    prompts = rows_of(representatives.topic_prompts(spark, odd_dir))
    assert {row[0] for row in prompts} == {row[0] for row in central_posts}
    for cluster, count, block, prompt in prompts:
        formatted_posts = [
            f"Post {row[1]}: {row[4]}" for row in central_posts if row[0] == cluster
        ]
        assert (count, block) == (len(formatted_posts), "\n\n".join(formatted_posts))
        for part in (
            block,
            f"{count} posts",
            "cluster_theme",
            "at most 5",
            "3 to 5",
            "2 to 5",
        ):
            assert part in prompt


def test_response_buffering_uses_bounded_memory(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"})

    def report_memory(request, _attempt) -> str:
        if request["cluster"] == 0:
            tracemalloc.start()
        allocated_bytes, _ = tracemalloc.get_traced_memory()
        if request["cluster"] == 2999:
            tracemalloc.stop()
        return json.dumps(
            {"cluster_theme": str(allocated_bytes), "padding": "x" * 5000}
        )

    client = ModelClient(report_memory, prepare=lambda requests: requests)
    responses = request_labels(
        spark.range(3000, numPartitions=1).toDF("cluster"), client
    )
    labelled_count, peak_bytes = responses.selectExpr(
        "count_if(labelled)", "max(bigint(theme))"
    ).first()
    assert labelled_count == 3000 and peak_bytes < 10_000_000
