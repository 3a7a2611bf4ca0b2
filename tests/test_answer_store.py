"""Tests that the reply cache avoids duplicate model calls. The model and its replies are fake."""

import json
from collections import Counter
from pathlib import Path
from uuid import uuid4

import pytest

from chattermap.operators.answer_store import ReplyCache
from chattermap.operators.model_clients import build_function_client
from chattermap.plans import labels
from chattermap.sources.inputs import Dataset, Period
from tests.support import assert_same_rows, rows_of, run_sql


class EchoModel:
    """Fake model that logs calls and echoes each prompt as its theme, except failing prompts."""

    def __init__(self, base_dir: Path, failing_prompts: tuple[str, ...] = ()):
        self._log = log_dir = base_dir / uuid4().hex
        log_dir.mkdir()

        def complete(prompt: str) -> str:
            (log_dir / uuid4().hex).write_bytes(prompt.encode())
            return (
                "Sorry."
                if prompt in failing_prompts
                else json.dumps({"cluster_theme": prompt})
            )

        self.client = build_function_client(complete, retry_wait=0)

    def calls(self) -> Counter:
        return Counter(file.read_bytes().decode() for file in self._log.iterdir())


def test_calls_model_only_for_new_changed_or_failed_prompts(spark, output, tmp_path):
    def send_prompts(
        prompts: dict[int, str], *failing_prompts: str, force_refresh: bool = False
    ):
        model = EchoModel(tmp_path, failing_prompts)
        requests_df = spark.createDataFrame(
            list(prompts.items()), "cluster bigint, prompt string"
        )
        replies_df = ReplyCache(output).ask(requests_df, model.client, force_refresh)
        rows = rows_of(
            replies_df.select("cluster", "attempts", "labelled_in", "stale", "theme")
        )
        return model.calls(), {cluster: tuple(rest) for cluster, *rest in rows}

    calls, replies = send_prompts({1: "a", 2: "b", 3: "c", 4: "d", 5: "e"}, "b")
    assert calls == Counter("abbbcde")
    assert (replies[1], replies[2]) == ((1, 1, False, "a"), (3, None, None, None))

    calls, replies = send_prompts({1: "a", 2: "b", 3: "c ", 4: "D", 6: "a"}, "D")
    assert calls == {"b": 1, "c ": 1, "D": 3, "a": 1}
    assert replies == {
        1: (0, 1, False, "a"),
        2: (1, 2, False, "b"),
        3: (1, 2, False, "c "),
        4: (3, 1, True, "d"),
        6: (1, 2, False, "a"),
    }

    calls, replies = send_prompts({3: "c", 4: "d", 5: "e"})
    assert calls == {"c": 1}
    assert replies == {
        3: (1, 3, False, "c"),
        4: (0, 1, False, "d"),
        5: (0, 1, False, "e"),
    }
    assert send_prompts({}) == ({}, {})
    assert send_prompts({1: "a"}, "a", force_refresh=True) == (
        {"a": 3},
        {1: (3, None, None, None)},
    )


def test_relabel_calls_model_only_for_clusters_with_changed_posts(
    spark, odd_dir, output, tmp_path
):
    initial_data = Dataset(spark, odd_dir, Period(before=102_400_002))
    initial_model, update_model, noop_model = (EchoModel(tmp_path) for _ in range(3))
    initial_themes = dict(
        labels.relabel(initial_data, output, initial_model.client)[
            "cluster", "theme"
        ].collect()
    )
    for client in (update_model.client, noop_model.client):
        labelled_df = labels.relabel_changed_clusters(
            spark, odd_dir, output.folder, client=client
        )
    themes = dict(labelled_df["cluster", "theme"].collect())
    changed_themes = [
        theme
        for cluster, theme in themes.items()
        if initial_themes.get(cluster) != theme
    ]
    assert 0 < len(changed_themes) < len(themes)
    assert update_model.calls() == Counter(changed_themes) and not noop_model.calls()
    assert all(
        block in theme for block, theme in labelled_df["post_block", "theme"].collect()
    )
    assert (
        dict(output.csv("cluster_themes").read()["cluster", "theme"].collect())
        == themes
    )
    with pytest.raises(ValueError, match=labels.MODEL_URL_SETTING):
        labels.relabel_changed_clusters(spark, odd_dir, output.folder)


def test_replayed_rerun_retries_only_failed_prompts(spark, odd_dir, output):
    labels.label_clusters(spark, odd_dir, output.folder)
    sql = f"SELECT * REPLACE (IF(labelled, 0, 3) AS attempts) FROM ({labels.LABEL_CLUSTERS_SQL})"
    assert_same_rows(
        labels.label_clusters(spark, odd_dir, output.folder), run_sql(odd_dir, sql)
    )
