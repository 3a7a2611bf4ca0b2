"""Tests for importance resampling and cutoff selection against a pure Python reference."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chattermap.llm import jobs
from chattermap.llm.cutoff import kth_smallest, iter_quickselect_pivots
from chattermap.llm.hashed_ngrams import HashedNgrams
from chattermap.llm.resampling import resample
from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows_of, run_sql


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams(text: str | None) -> list[int]:
    words = split_words(text)
    ngrams = (
        words[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(words) - size + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]


def brute_force_resample(
    rows: list[tuple], target_texts: list[str | None], percent: int
) -> Counter:
    rows = [
        (doc_id, len(split_words(text)), hash_ngrams(text))
        for doc_id, text in normalize_rows(rows)
    ]
    source_counts = Counter(bucket for _, _, buckets in rows for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1) * source_total / ((n + 1) * target_total)
            )
        )
        for bucket, n in source_counts.items()
    }
    scored = []
    for doc_id, num_words, buckets in rows:
        uniform_sample = (
            int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        log_weight = sum(map(log_ratios.get, buckets))
        score = log_weight + math.floor(-1000 * math.log(-math.log(uniform_sample)))
        scored.append([doc_id, len(buckets), log_weight, score, None, num_words])
    eligible = sorted(
        (row for row in scored if row[5] >= 20), key=lambda row: (-row[3], row[0])
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return Counter(map(tuple, scored))


def drawn(
    spark, rows: list[tuple], target_texts: list[str | None], percent: int
) -> Counter:
    target_df = make_documents_df(spark, [(None, text) for text in target_texts])
    documents_df = make_documents_df(spark, rows).withColumns(
        {"rank": F.lit(1), "weight": F.lit("x")}
    )
    return Counter(rows_of(resample(documents_df, target_df, percent / 100)))


@given(
    st.lists(st.lists(st.sampled_from(["a", "Z", "9", "é", "語" * 10, " ", "_", "\0"])))
)
def test_buckets_match_crc32_of_ngrams(fragments):
    texts = ["", *map("".join, fragments)]
    featurizer = HashedNgrams()
    buckets = [hash_ngrams(text) for text in texts]
    expected_counts = np.bincount(np.array(sum(buckets, []), int), minlength=10_000)
    assert (featurizer.counts(pa.array(texts)) == expected_counts).all()
    assert featurizer.weigh(pa.array(texts), np.arange(10_000)).T.tolist() == [
        [len(split_words(text)), len(doc_buckets), sum(doc_buckets)]
        for text, doc_buckets in zip(texts, buckets)
    ]


def test_job_weights_and_sample_match_brute_force(spark, sample_dir):
    rows = rows_of(run_sql(sample_dir, "SELECT doc_id, text FROM documents"))
    target_texts = run_sql(sample_dir, "FROM benchmark")["text"].to_pylist()
    actual = Counter(rows_of(jobs.importance_resampling(spark, sample_dir)))
    assert actual == brute_force_resample(rows, target_texts, 5)


@pytest.mark.parametrize(
    "target, percent", [([generate_text(2, 300), None, ""], 100), ([], 0)]
)
def test_handles_edge_case_rows_and_empty_target(spark, target, percent):
    rows = make_edge_case_rows()
    assert drawn(spark, rows, target, percent) == brute_force_resample(
        rows, target, percent
    )


def test_sample_size_is_exact_with_duplicates_at_cutoff(spark):
    rows = [(7, generate_text(0, 30))] * 12 + [
        (seed, generate_text(seed, 30)) for seed in range(10, 38)
    ]
    actual = drawn(spark, rows, [generate_text(0, 30)] * 50, 20)
    assert actual == brute_force_resample(rows, [generate_text(0, 30)] * 50, 20)
    assert sorted((row[4], row[0]) for row in actual if row[4]) == [
        (n, 7) for n in range(1, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert not drawn(spark, [], ["some text"], 5)


def test_each_pivot_prunes_at_least_a_quarter_of_keys_with_skewed_partitions(spark):
    rng = random.Random(0)
    keys = sorted(
        [int(rng.expovariate(0.5)), rng.randrange(-40, 40)] for _ in range(600)
    )
    keys_df = spark.createDataFrame([(key,) for key in keys], "key array<bigint>")
    pivots, sizes = zip(
        *iter_quickselect_pivots(keys_df.repartition(5, F.col("key")[0]), 222)
    )
    assert pivots[-1] == keys[221] and sizes[0] == 600
    assert all(
        4 * next_size <= 3 * size for size, next_size in itertools.pairwise(sizes)
    )


def test_kth_smallest_orders_keys_lexicographically_and_handles_extremes(spark):
    keys = [[-(2**63), 5], [0, -1], [0, 1], [0, 1], [2**63 - 1, 0]]
    keys_df = spark.createDataFrame(keys, "high long, low long")
    for k in (1, 2, 5):
        assert kth_smallest(keys_df, F.array("high", "low"), k) == keys[k - 1]
    with pytest.raises(ValueError, match="no key number 6"):
        kth_smallest(keys_df, F.array("high", "low"), 6)
