"""Tests for reply threads and PageRank author influence."""

import numpy as np
import pyarrow as pa

from chattermap.operators import skew
from chattermap.plans.network import INTERACTIONS_SQL, author_influence, reply_threads
from tests import datasets
from tests.support import assert_same_rows, rows_of, run_sql


def test_reply_threads_resolve_deep_chains_and_return_null_for_cycles(spark, tmp_path):
    parents = {f"chain{depth}": f"chain{depth - 1}" for depth in range(130)}
    parents |= {
        "self": "self",
        "a": "b",
        "b": "c",
        "c": "a",
        "below": "a",
        "alone": None,
    }
    posts = [(1, key, None, 0, parent) for key, parent in parents.items()]
    expected = {(f"chain{depth}", "chain0", depth, 130) for depth in range(130)}
    expected |= {(key, None, None, None) for key in ("self", "a", "b", "c", "below")}
    threads_df = reply_threads(spark, datasets.write(tmp_path, posts=posts))
    assert set(rows_of(threads_df)) == expected | {("alone", "alone", 0, 1)}


def dense_pagerank(data_dir: str) -> pa.Table:
    sql = f"SELECT source, target, weight FROM ({INTERACTIONS_SQL}) WHERE source <> target"
    edges = np.array(rows_of(run_sql(data_dir, sql)))
    accounts, endpoints = np.unique(edges[:, :2], return_inverse=True)
    num_accounts = len(accounts)
    weights = np.zeros((num_accounts, num_accounts))
    np.add.at(weights, tuple(endpoints.reshape(-1, 2).T), edges[:, 2])
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_accounts
    )
    scores = np.full(num_accounts, 1 / num_accounts)
    for _ in range(20):
        scores = 0.15 / num_accounts + 0.85 * scores @ transition_matrix
    in_weights = weights.sum(axis=0).astype(int)
    return pa.table(
        {"fid": accounts, "received_weight": in_weights, "influence": scores}
    )


def test_influence_matches_twenty_pagerank_iterations(spark, sample_dir):
    assert_same_rows(author_influence(spark, sample_dir), dense_pagerank(sample_dir))


def test_influence_matches_pagerank_with_edge_cases_and_salting(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 5)
    assert_same_rows(author_influence(spark, odd_dir), dense_pagerank(odd_dir))


def test_influence_is_empty_without_engagement(spark, empty_dir):
    assert author_influence(spark, empty_dir).collect() == []
