"""Tests for hard-negative mining and its helpers against exact Python integer arithmetic."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chattermap.llm import jobs
from chattermap.llm.hard_negatives import NegativeMiner
from chattermap.llm.heaps import LOWEST, TopKHeaps
from chattermap.llm.strassen import inner_products
from tests.support import rows_of, run_sql


def brute_force_triples(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    valid_rows = {}
    for vec_id, label, vector in (row for row in rows if None not in row):
        if all(x is not None and abs(x) < 1e9 for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triples = []
    for anchor_id in (vec_id for vec_id in valid_rows if vec_id % anchor_stride == 0):
        anchor_label, anchor_vector = valid_rows[anchor_id]
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (label, vector) in valid_rows.items()
            if vec_id != anchor_id
        )
        for positive_score, positive_id in [
            (-score, vec_id) for score, vec_id, same_label in ranked if same_label
        ][:5]:
            negatives = [
                (-score, vec_id)
                for score, vec_id, same_label in ranked
                if not same_label
            ]
            hard_negatives = [
                pair
                for pair in negatives
                if 80 * positive_score <= 100 * pair[0] <= 100 * positive_score
            ]
            for rank, (score, negative_id) in enumerate(hard_negatives[:5], start=1):
                triples.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return sorted(triples)


def mine_triples(
    spark, rows: list[tuple], anchor_stride: int, **options: int
) -> list[tuple]:
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    df = df.withColumns(
        dict.fromkeys(("score", "rank", "vector", "is_anchor"), F.lit("x"))
    )
    return sorted(
        rows_of(NegativeMiner(**options).mine(df, F.col("vec_id") % anchor_stride == 0))
    )


@pytest.mark.parametrize("shape", [(1, 1, 0), (1, 3, 17), (7, 5, 64), (33, 18, 101)])
def test_inner_products_are_exact_beyond_double_precision(shape):
    *sizes, dim = shape
    rng = np.random.default_rng(0)
    left, right = (rng.integers(-(2**28), 2**28, (size, dim)) for size in sizes)
    assert (
        inner_products(left, right) == left.astype(object) @ right.astype(object).T
    ).all()


def test_heaps_keep_top_k_regardless_of_insertion_order():
    rng = np.random.default_rng(1)
    scores = np.where(rng.random((50, 40)) < 0.8, LOWEST, rng.integers(-3, 3, (50, 40)))
    heaps = TopKHeaps(50, 6)
    for ids in rng.permutation(np.arange(40).reshape(8, 5)):
        heaps.offer(scores[:, ids], ids)
    expected = [
        (heap_id, row[index], index)
        for heap_id, row in enumerate(scores.tolist())
        for index in sorted(range(40), key=lambda index: -row[index])[:6]
        if row[index] > LOWEST
    ]
    assert sorted(zip(*heaps.entries())) == sorted(expected)


def test_job_matches_brute_force_on_real_embeddings(spark, large_dir):
    rows = rows_of(
        run_sql(large_dir, "SELECT vec_id, label, embedding FROM embeddings")
    )
    expected = brute_force_triples(rows, 100)
    assert (
        expected and sorted(rows_of(jobs.hard_negatives(spark, large_dir))) == expected
    )


def test_handles_ties_duplicates_label_skew_and_edge_cases_across_tiles(spark):
    rng = random.Random(2)
    rows = [
        (
            vec_id,
            rng.choice([0, 0, 0, 1, 2]),
            [rng.randint(-1, 1) / 256 for _ in range(19)],
        )
        for vec_id in range(-300, 300)
    ]
    rows += [(vec_id, vec_id % 3, rows[0][2]) for vec_id in range(300, 400)]
    edge_case_vectors = [
        None,
        [],
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [1e300],
        [-0.001],
        [0.5] * 300,
    ]
    rows += [(400 + 2 * i, 1, vector) for i, vector in enumerate(edge_case_vectors)]
    rows += [(500 + i, i % 2, [1e7 - i / 256, 0.3]) for i in range(6)]
    rows += [
        rows[0],
        (2, 0, [1.0]),
        (600, None, [1.0]),
        (None, 1, [1.0]),
        (-(2**63), 9, [1.0]),
    ]
    assert mine_triples(spark, rows, 2, block_numbers=60_000) == brute_force_triples(
        rows, 2
    )


def test_score_window_is_inclusive_and_empty_for_positive_scoring_below_zero(spark):
    values = {
        0: (0, 1),
        1: (0, 10),
        2: (0, -5),
        3: (1, 11),
        4: (1, 10),
        5: (1, 8),
        6: (1, 7),
    }
    rows = [
        (vec_id, label, [x / 256])
        for vec_id, (label, x) in {**values, 7: (1, -5)}.items()
    ]
    assert mine_triples(spark, rows, 100) == [(0, 1, 1, 4, 10, 10), (0, 1, 2, 5, 10, 8)]


@pytest.mark.parametrize("rows", [[], [(1, 0, [1.0]), (2, 1, [1.0])], [(0, 0, [1.0])]])
def test_returns_no_rows_without_anchors_or_candidates(spark, rows):
    assert mine_triples(spark, rows, 100) == []
