"""Tests for stores that are updated incrementally through batch upserts."""

from pathlib import Path

import numpy as np
import pytest

from chattermap.operators.encoders import Encoder, SentenceModel, build_sentence_encoder
from chattermap.operators.upserts import (
    AuthorVectorStore,
    ClusterLabelStore,
    PostCountStore,
    PostEmbeddingStore,
)
from chattermap.plans import stores
from tests import datasets
from tests.datasets import make_posts_df, make_reactions_df
from tests.support import rows_of


def test_count_store_handles_late_and_duplicate_batches(spark, output):
    def add_batch(batch_id: int, post_key: str) -> bool:
        posts_df = make_posts_df(spark, [(1, "reply", None, 0, "9:A")])
        reactions_df = make_reactions_df(
            spark, [(post_key, "Like", 0, 1)] * 2 + [(None, "Like", 0, 1)]
        )
        return PostCountStore(output).add(batch_id, posts_df, reactions_df)

    assert [add_batch(5, "a"), add_batch(2, "b"), add_batch(5, "a")] == [
        True,
        True,
        False,
    ]
    stored_df = PostCountStore(output).table.read()
    assert rows_of(stored_df) == [("a", 2, 2, 0, 2, 2, 5), ("b", 2, 2, 0, 0, 2, 2)]


def test_failed_and_older_runs_do_not_overwrite_labels(spark, output):
    def upsert_labels(*rows) -> list[tuple]:
        schema = "run_id bigint, cluster bigint, labelled boolean, theme string, topics string"
        return rows_of(
            ClusterLabelStore(output).add(spark.createDataFrame(list(rows), schema))
        )

    assert upsert_labels((2, 0, True, "good", "a")) == [(0, 2, "good", "a")]
    assert upsert_labels((3, 0, False, None, None), (1, 0, True, "old", "b")) == [
        (0, 2, "good", "a")
    ]
    assert upsert_labels((4, 0, True, None, ""), (2, 0, True, "good", "a")) == [
        (0, 4, None, "")
    ]


def make_recording_encoder(log_path: Path) -> Encoder:
    def encode(texts):
        with log_path.open("a") as log_file:
            log_file.write("".join(f"{text}\n" for text in texts))
        return np.ones((len(texts), 1))

    return build_sentence_encoder("recording", lambda: SentenceModel(encode))


def test_only_new_and_changed_texts_are_encoded(spark, output, tmp_path):
    log_path = tmp_path / "encoded"
    store = PostEmbeddingStore(output, make_recording_encoder(log_path))
    first_batch = [
        (1, key, f"first text of {key}", 0, None)
        for key in ("same", "edited", "emptied")
    ]
    second_batch = [
        (2, "same", "First text of same @someone", 9, None),
        (1, "edited", "second text of edited", 9, None),
        (1, "emptied", "", 9, None),
        (1, "new", "first text of new", 9, None),
    ]
    store.load(make_posts_df(spark, first_batch))
    for _ in range(2):
        stored_df = store.load(make_posts_df(spark, first_batch + second_batch))
        rows = rows_of(stored_df.select("post_key", "fid", "encoded_in"))
        assert rows == [("edited", 1, 2), ("new", 1, 2), ("same", 2, 1)]
    encoded_after_first_load = log_path.read_text().splitlines()[len(first_batch) :]
    assert sorted(encoded_after_first_load) == [
        "first text of new",
        "second text of edited",
    ]


def test_period_merge_is_idempotent_and_preserves_data_on_failure(spark, output):
    def make_vectors_df(*rows):
        return spark.createDataFrame(datasets.table("author_vectors", rows))

    store = AuthorVectorStore(output)
    period_df = make_vectors_df((2, [5.0], 1), (3, [7.0], 2))
    store.start_from(make_vectors_df((1, [0.1], 3), (2, [1.0], 3)))
    with pytest.raises(Exception, match="disk full"):
        store.add("may", period_df.where("user_id = 2 OR raise_error('disk full')"))
    assert store.table.read().count() == 2
    assert [AuthorVectorStore(output).add("may", period_df) for _ in range(2)] == [
        True,
        False,
    ]
    assert rows_of(store.table.read()) == [
        (1, [0.1], 3, "kept"),
        (2, [2.0], 4, "updated"),
        (3, [7.0], 2, "inserted"),
    ]


def test_embedding_job_skips_unchanged_posts(spark, odd_dir, output, tmp_path):
    log_path = tmp_path / "encoded"
    encoder = make_recording_encoder(log_path)
    initial_rows = rows_of(
        stores.post_embedding_store(spark, odd_dir, output.folder, encoder)
    )
    log_path.write_text("")
    rerun_df = stores.post_embedding_store(spark, odd_dir, output.folder, encoder)
    assert rows_of(rerun_df) == initial_rows and log_path.read_text() == ""
    versions = sorted(Path(output.table("post_embeddings").folder).iterdir())
    assert [spark.read.parquet(str(version)).count() for version in versions] == [
        len(initial_rows),
        0,
    ]


def test_merge_job_deduplicates_periods_by_post_set(spark, output, tmp_path, caplog):
    def merge_and_get_cast_count(*post_hashes: str) -> int:
        posts = [(1, key, "one known word", 0, None) for key in post_hashes]
        input_dir = datasets.write(
            tmp_path / "data", posts=posts, token_vectors=[("word", [1.0])]
        )
        return (
            stores.user_embeddings_merge(spark, input_dir, output.folder)
            .first()
            .cast_count
        )

    assert [
        merge_and_get_cast_count("a", "b"),
        merge_and_get_cast_count("c", "d"),
        merge_and_get_cast_count("b", "a"),
    ] == [2, 4, 4]
    assert caplog.text.count("is skipped") == 1


def test_patches_write_only_added_rows_until_compaction(spark, output, monkeypatch):
    monkeypatch.setattr("chattermap.sources.tables.MAX_REMOVED_KEYS", 3)
    table = output.table("patched")
    schema = "value string, id bigint"

    def apply_patch(
        removed_keys: list[int], *added_rows: tuple
    ) -> tuple[list[tuple], list[int]]:
        removed_keys_df = spark.createDataFrame(
            [[key] for key in removed_keys], "id bigint"
        )
        table.patch(removed_keys_df, spark.createDataFrame(list(added_rows), schema))
        row_counts = [
            spark.read.parquet(folder).count() for folder in table.locations()
        ]
        return rows_of(output.table("patched").read()), row_counts

    table.replace(spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], schema))
    assert apply_patch([1, 2], ("d", 2)) == ([("c", 3), ("d", 2)], [3, 1])
    assert apply_patch([2], ("e", 1)) == ([("c", 3), ("e", 1)], [3, 1, 1])
    assert apply_patch([3], ("f", 4)) == ([("e", 1), ("f", 4)], [2])
