"""Tests for text encoders and vector aggregation."""

import itertools
import os
import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from chattermap.operators.cleaning import filter_usable_posts
from chattermap.operators.embeddings import user_embeddings
from chattermap.operators.encoders import (
    HashingEncoder,
    SentenceModel,
    load_pretrained,
    build_sentence_encoder,
    build_token_encoder,
)
from chattermap.operators.vector_sums import sum_vectors
from chattermap.plans import embeddings
from chattermap.sources.inputs import Dataset
from tests import datasets
from tests.support import assert_same_rows, column_to_numpy, rows_of, run_sql


def encode(spark, encoder, texts) -> np.ndarray:
    posts = pa.table(
        {"id": range(len(texts)), "cleaned_text": pa.array(texts, pa.string())}
    )
    return column_to_numpy(
        encoder.encode(spark.createDataFrame(posts)).toArrow().sort_by("id"),
        "embedding",
    )


def make_letter_count_model(
    max_length: int = 400, max_batch_size: int = 64, fail_first: bool = False
):
    """Return a loader for a fake sentence model that counts the letters a, b and c.

    The model rejects oversized batches and any text that a real model would truncate.
    """

    def count_letters(texts):
        assert len(texts) <= max_batch_size and max(map(len, texts)) <= max_length
        if fail_first and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return np.array([[text.count(letter) for letter in "abc"] for text in texts])

    return lambda: SentenceModel(count_letters, max_tokens=max_length)


@pytest.mark.parametrize("max_bytes", [1 << 20, 0], ids=["broadcast", "joined"])
def test_token_vectors_are_summed_and_normalised(spark, max_bytes):
    weights = [
        ("a", [3.0, 0.0]),
        ("b", [0.0, 2.0]),
        ("not", [-3.0, 0.0]),
        ("empty_text", [0, -1]),
    ]
    tokens = spark.createDataFrame(datasets.table("token_vectors", weights))
    encoder = build_token_encoder(tokens, max_bytes)
    texts = ["a b,b unknown", "unknown", "not a", "unknown " * 50_000 + "b", "", None]
    expected = [[0.6, 0.8], [0, 0], [0, 0], [0, 1], [0, -1], [0, -1]]
    assert encode(spark, encoder, texts) == pytest.approx(np.array(expected))


def test_weights_too_large_to_broadcast_produce_same_vectors(spark, odd_dir):
    join_encoder = build_token_encoder(
        Dataset(spark, odd_dir).token_vectors, max_bytes=0
    )
    vectors = embeddings.all_user_embeddings(spark, odd_dir, encoder=join_encoder)
    assert_same_rows(vectors, run_sql(odd_dir, embeddings.ALL_USER_EMBEDDINGS_SQL))


def test_encoder_name_is_derived_from_weights(spark, odd_dir):
    weights = Dataset(spark, odd_dir).token_vectors
    assert (
        build_token_encoder(weights).name
        == build_token_encoder(weights.repartition(3)).name
    )
    assert (
        build_token_encoder(weights).name
        != build_token_encoder(weights.where("token != 'up'")).name
    )


def test_dense_and_sparse_hashed_vectors_match(spark, odd_dir):
    encoder = HashingEncoder(16)
    posts = filter_usable_posts(Dataset(spark, odd_dir).posts)
    encoded_df = encoder.encode_sparse(encoder.encode(posts)).select(
        "embedding", "buckets", "weights"
    )
    for dense, buckets, weights in rows_of(encoded_df):
        assert dense == [
            dict(zip(buckets, weights)).get(bucket, 0) for bucket in range(16)
        ]


@pytest.mark.parametrize("batch_size", [2, 64])
def test_sentence_encoder_limits_batch_size_and_avoids_truncation(spark, batch_size):
    encoder = build_sentence_encoder(
        "abc", make_letter_count_model(9, batch_size), batch_size
    )
    texts = [
        "aaa bbbb",
        "xyz",
        " ".join(["aaaaaa"] * 3 + ["cccccc"] * 4),
        "a" * 9 + "b" * 9,
    ]
    expected = [[0.6, 0.8, 0], [0, 0, 0], [0.6, 0, 0.8], [0.5**0.5, 0.5**0.5, 0]]
    assert encode(spark, encoder, texts) == pytest.approx(np.array(expected))


def test_length_sorted_batches_reduce_padding_without_changing_vectors(sample_dir):
    sql = "SELECT DISTINCT text FROM posts WHERE text != '' ORDER BY md5(text)"
    texts = run_sql(sample_dir, sql)["text"].combine_chunks()
    batches = []
    tokenizer_batch_sizes = []
    base_model = make_letter_count_model()()

    def encode_spy(passages: list[str]) -> np.ndarray:
        batches.append(passages)
        return base_model.encode(passages)

    def count_tokens_spy(passages: list[str]) -> list[int]:
        tokenizer_batch_sizes.append(len(passages))
        return [len(passage) for passage in passages]

    def count_padded_tokens(text_batches) -> int:
        return sum(len(batch) * max(map(len, batch)) for batch in text_batches)

    model = SentenceModel(encode_spy, count_tokens_spy, base_model.max_tokens)
    vectors = build_sentence_encoder("abc", lambda: model)._to_vectors(texts)
    encode_reference = build_sentence_encoder("abc", lambda: base_model)._to_vectors
    assert np.allclose(
        vectors, np.vstack([encode_reference(texts[i:][:1]) for i in range(len(texts))])
    )
    unsorted = [
        passage.text
        for text in texts.to_pylist()
        for passage in base_model.passages([text])
    ]
    unpadded_tokens = sum(map(len, unsorted))
    assert (
        count_padded_tokens(batches) < 1.05 * unpadded_tokens
        and count_padded_tokens(itertools.batched(unsorted, 64)) > 2 * unpadded_tokens
    )
    assert tokenizer_batch_sizes[0] == len(texts) and len(tokenizer_batch_sizes) <= 10


def test_pretrained_model_chunks_with_own_tokenizer_and_requires_package(monkeypatch):
    def make_fake_model(name):
        return SimpleNamespace(
            encode=lambda texts, **kwargs: (name, texts),
            tokenizer=lambda texts: {"input_ids": [text.split() for text in texts]},
            max_seq_length=256,
        )

    package = SimpleNamespace(SentenceTransformer=make_fake_model)
    monkeypatch.setitem(sys.modules, "sentence_transformers", package)
    model = load_pretrained("small")
    assert model.encode(["text"]) == ("small", ["text"])
    assert [
        len(model.passages(["word " * num_words])) for num_words in (60, 256, 257)
    ] == [1, 1, 2]
    monkeypatch.setitem(sys.modules, "sentence_transformers", None)
    with pytest.raises(ImportError, match="Install sentence-transformers"):
        load_pretrained("small")


def test_model_is_loaded_once_per_worker(spark, tmp_path):
    def load_model() -> SentenceModel:
        with open(tmp_path / "loads", "a") as log:
            log.write(f"{os.getpid()}\n")
        return SentenceModel(lambda texts: np.ones((len(texts), 1)))

    posts = spark.range(100, numPartitions=100).selectExpr("string(id) AS cleaned_text")
    assert (
        len(build_sentence_encoder("ones", load_model).encode(posts).collect()) == 100
    )
    worker_pids = (tmp_path / "loads").read_text().split()
    assert len(worker_pids) == len(set(worker_pids)) < 100


def test_task_retry_does_not_change_embeddings(spark, odd_dir):
    posts = Dataset(spark, odd_dir).posts
    stable_encoder, flaky_encoder = (
        build_sentence_encoder("abc", make_letter_count_model(fail_first=f))
        for f in (False, True)
    )
    assert_same_rows(
        user_embeddings(posts, flaky_encoder), user_embeddings(posts, stable_encoder)
    )


def test_sum_vectors_aggregates_across_batches_and_keeps_null_key(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 4))
    keys = np.where(np.arange(3000) % 3 == 0, 5, np.arange(3000) % 701)
    df = datasets.make_vectors_df(spark, vectors, keys).replace(6, None, "cluster")
    sums = rows_of(sum_vectors(df, "cluster"))
    assert len(sums) == 701
    for key, total, count in sums:
        members = vectors[keys == (6 if key is None else key)]
        assert count == len(members) and total == pytest.approx(members.sum(axis=0))


def test_sum_vectors_rejects_mismatched_dimensions(spark):
    df = spark.createDataFrame(
        pa.table({"key": [1, 1], "embedding": [[1.0], [1.0, 2.0, 3.0]]})
    )
    with pytest.raises(Exception, match="equally long"):
        sum_vectors(df.coalesce(1), "key").collect()


def test_user_embeddings_writes_table_and_totals_report(spark, odd_dir, output):
    vectors = embeddings.user_embeddings(spark, odd_dir, output.folder)
    assert_same_rows(output.table("user_embeddings").read(), vectors)
    coverage = run_sql(odd_dir, embeddings.EMBEDDING_COVERAGE_SQL)
    totals = coverage.select(["embedded_users", "embedded_posts"])
    assert_same_rows(output.csv("embedding_totals").read(), totals)
