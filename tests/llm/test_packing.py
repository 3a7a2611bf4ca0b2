"""Tests that sequence packing preserves all token ids in order and finds minimum-cost splits."""

import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from chattermap.llm import jobs, shards
from chattermap.llm.packing import PackingCosts, find_optimal_splits, pack
from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, rows_of, run_sql

ROWS = make_edge_case_rows() + [
    (100 + seed, generate_text(seed, 5 * seed)) for seed in range(60)
]


@examples(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_splits_minimize_cost(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)])
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(splits) -> float:
        gaps = np.diff(splits)
        return (
            (10 - gaps).sum() + sum(map(penalties.get, splits))
            if gaps.max() <= 10
            else np.inf
        )

    interior = positions[1:-1]
    candidates = (
        c for n in range(len(interior) + 1) for c in itertools.combinations(interior, n)
    )
    splits = find_optimal_splits(positions, np.array(list(penalties.values())), 10)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert compute_cost(splits) == min(
        compute_cost([0, *candidate, positions[-1]]) for candidate in candidates
    )


@pytest.mark.parametrize("window", [7, 2048])
def test_sequences_contain_every_token_once_and_in_order(
    spark, word_tokenizers, window
):
    shared_tokenizer, reference_tokenizer = word_tokenizers
    packed_df = pack(
        make_documents_df(spark, ROWS),
        shared_tokenizer,
        1,
        PackingCosts(window),
        shard_bytes=30_000,
    )
    segments = packed_df.orderBy("sequence_id", "offset").collect()
    for _, sequence in itertools.groupby(segments, lambda segment: segment.sequence_id):
        num_tokens = 0
        for segment in sequence:
            assert (
                segment.offset == num_tokens and len(segment.ids) == 4 * segment.length
            )
            num_tokens += segment.length
        assert num_tokens <= window

    remaining = iter(segments)
    for doc_id, text in normalize_rows(ROWS):
        expected = [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        actual = []
        while len(actual) < len(expected):
            segment = next(remaining)
            assert (segment.doc_id, segment.doc_tokens) == (doc_id, len(expected))
            assert segment.start == len(actual)
            actual += np.frombuffer(segment.ids, "<u4").tolist()
        assert actual == expected
    assert next(remaining, None) is None


def test_splits_at_sentence_boundaries(spark, word_tokenizers):
    shared_tokenizer, reference_tokenizer = word_tokenizers
    documents_df = make_documents_df(spark, [(1, "one two three four five six. " * 30)])
    for segment in pack(
        documents_df, shared_tokenizer, 1, PackingCosts(window=32)
    ).collect():
        assert np.frombuffer(segment.ids, "<u4")[-1] in (
            reference_tokenizer.token_to_id(".</w>"),
            1,
        )


def test_output_is_independent_of_input_order_and_partitioning(spark, word_tokenizers):
    input_dfs = make_documents_df(spark, ROWS).coalesce(1), make_documents_df(
        spark, ROWS[::-1]
    ).repartition(5)
    assert_same_rows(
        *(pack(df, word_tokenizers[0], 1, shard_bytes=30_000) for df in input_dfs)
    )


def test_splits_are_unchanged_when_shard_count_is_capped(
    spark, word_tokenizers, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    documents_df = make_documents_df(
        spark, ROWS + [(130, generate_text(seed, 100)) for seed in range(30)]
    )
    baseline_df = pack(documents_df, word_tokenizers[0], 1, shard_bytes=9_000)
    monkeypatch.setattr(shards, "MAX_SHARDS", 9)
    capped_df = pack(documents_df, word_tokenizers[0], 1, shard_bytes=9_000)
    assert 1 < capped_df.rdd.getNumPartitions() < baseline_df.rdd.getNumPartitions()
    assert_same_rows(capped_df, baseline_df)


def test_empty_input_returns_no_rows(spark, word_tokenizers):
    assert pack(make_documents_df(spark, []), word_tokenizers[0], 1).count() == 0


def test_job_has_low_padding_overhead(spark, sample_dir):
    packed_df = jobs.packed_sequences(spark, sample_dir)
    assert (
        packed_df.selectExpr(
            "sum(length) / count(DISTINCT sequence_id) / 2048"
        ).first()[0]
        > 0.985
    )


def test_job_returns_checksum_of_each_segment(spark, word_tokenizers, tiny_dir):
    texts_by_id = dict(
        normalize_rows(rows_of(run_sql(tiny_dir, "SELECT doc_id, text FROM documents")))
    )
    for segment in jobs.packed_sequences(spark, tiny_dir).collect():
        token_ids = [
            *word_tokenizers[1]
            .encode(texts_by_id[segment.doc_id], add_special_tokens=False)
            .ids,
            1,
        ]
        assert segment.ids_crc32 == zlib.crc32(
            np.array(token_ids[segment.start :][: segment.length], "<u4")
        )
