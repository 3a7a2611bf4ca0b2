"""Tests for Stupid Backoff scores against a reference implementation."""

import math
from collections import Counter

import pytest

from chattermap.llm import jobs
from chattermap.llm.language_model import backoff_scores
from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, rows_of, run_sql

ROWS = make_edge_case_rows() + [
    (100 + seed, generate_text(seed, 8 * seed)) for seed in range(40)
]


def count_ngrams(words: list[str], order: int) -> Counter:
    sizes = range(order + 1)
    spans = ((start, start + size) for start in range(len(words)) for size in sizes)
    return Counter(
        tuple(words[start:stop]) for start, stop in spans if stop <= len(words)
    )


def stupid_backoff_score(
    ngram: tuple, corpus_counts: Counter, doc_counts: Counter
) -> float:
    if not ngram:
        return 1 / max(corpus_counts[()] - doc_counts[()], 1)
    if corpus_counts[ngram] > doc_counts[ngram]:
        return (corpus_counts[ngram] - doc_counts[ngram]) / (
            corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
        )
    return 0.4 * stupid_backoff_score(ngram[1:], corpus_counts, doc_counts)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_implementation(spark, order):
    tokenized_docs = [
        (doc_id, split_words(text)) for doc_id, text in normalize_rows(ROWS)
    ]
    corpus_counts = Counter()
    for _, words in tokenized_docs:
        corpus_counts.update(count_ngrams(words, order))
    actual = sorted(
        rows_of(backoff_scores(make_documents_df(spark, ROWS), order, block_bytes=3000))
    )
    for (doc_id, words), row in zip(tokenized_docs, actual, strict=True):
        doc_counts = count_ngrams(words, order)
        ngrams = (
            tuple(words[max(0, end - order) : end]) for end in range(1, len(words) + 1)
        )
        log_score = sum(
            math.log(stupid_backoff_score(ngram, corpus_counts, doc_counts))
            for ngram in ngrams
        )
        perplexity = math.exp(-log_score / len(words)) if words else None
        assert row == pytest.approx((doc_id, len(words), log_score, perplexity))


def test_score_matches_hand_computed_value(spark):
    scores_df = backoff_scores(make_documents_df(spark, [(1, "a b c"), (2, "A b d b")]))
    # In document 2, "a" is one of four words, "b" always follows it, and "c" is out of vocabulary.
    expected = 1 / 4 * 1 * 0.4**3 / 4
    assert scores_df.where("doc_id = 1").first().log_score == pytest.approx(
        math.log(expected)
    )


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, None)], [(1, 0, 0.0, None)])]
)
def test_handles_empty_input_and_null_text(spark, rows, expected):
    assert rows_of(backoff_scores(make_documents_df(spark, rows))) == expected


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, jobs.LANGUAGE_MODEL_SCORES_SQL)
    assert_same_rows(jobs.language_model_scores(spark, sample_dir), expected)
