"""Select documents that resemble a target text by importance resampling (Xie et al., 2023).

The corpus and the target are each modelled as a bag of hashed word n-grams. A document's weight is
its log-likelihood ratio between the target and corpus models. Adding Gumbel noise and taking the
top k scores samples without replacement, in proportion to the likelihood ratio.

Logarithms are stored as fixed-point integers (thousandths), so sums are exact in any order. The
texts are scanned twice and never shuffled, and only the sampled documents are sorted.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.llm.arrays import rebatch_by_size
from chattermap.llm.corpus import select_texts
from chattermap.llm.cutoff import key_literal, kth_smallest
from chattermap.llm.hashed_ngrams import HashedNgrams
from chattermap.operators.skew import rank_in_group
from chattermap.sources.workspace import materialize

SAMPLE_FRACTION = 0.05
MIN_WORDS = 20
SEED = 42
# Fixed-point scale factor for natural logarithms.
SCALE = 1000


def resample(
    documents: DataFrame,
    target: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    features: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Return each document's ``n_features``, ``weight``, noisy ``score``, ``rank`` and ``n_words``.

    Samples ``fraction`` of the documents with at least ``min_words`` words, rounding down. Sampled
    documents are ranked from 1 by descending score, with ties broken by ascending id; all others
    have a null rank. ``target`` only needs a ``text`` column.

    Null or empty texts have no features and a weight of 0, and long texts are not truncated. Rows
    with a null id are dropped. Duplicate rows count separately and get consecutive ranks, up to the
    sample size. An empty corpus returns no rows, and an empty target is treated as uniform.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share to draw must be from 0 to 1")
    texts = select_texts(documents)
    log_ratios = bucket_log_ratios(
        bucket_counts(target, features), bucket_counts(texts, features)
    )
    hash_prefix = f"left(sha2(concat('{seed}:', doc_id), 256), 8)"
    uniform = f"(bigint(conv({hash_prefix}, 16, 10)) + 0.5D) / {2**32}D"
    score = F.expr(f"weight + floor(-{SCALE} * ln(-ln({uniform})))")
    scored = materialize(
        _compute_importance_weights(texts, log_ratios, features).withColumn(
            "score", score
        )
    )
    ranked = _with_rank(scored, fraction, min_words)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def bucket_counts(texts: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count the ``text`` column's features per hash bucket, pre-aggregating within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for chunk in rebatch_by_size(batches):
            totals += features.counts(chunk["text"])
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "size": totals[totals > 0]}
        )

    non_null = texts.selectExpr("string(text) AS text").dropna()
    sums = (
        non_null.mapInArrow(count_partition, "bucket bigint, size bigint")
        .groupBy("bucket")
        .sum("size")
    )
    buckets, sizes = (column.to_numpy() for column in sums.toArrow().columns)
    counts = np.zeros(features.buckets, np.int64)
    counts[buckets] = sizes
    return counts


def bucket_log_ratios(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return each bucket's log probability ratio with add-one smoothing, scaled and floored."""
    target, source = target + 1.0, source + 1.0
    ratios = target * source.sum() / (source * target.sum())
    return np.floor(SCALE * np.log(ratios)).astype(np.int64)


def _compute_importance_weights(
    texts: DataFrame, log_ratios: np.ndarray, features: HashedNgrams
) -> DataFrame:
    names = ["doc_id", "n_words", "n_features", "weight"]

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches):
            yield pa.record_batch(
                [chunk["doc_id"], *features.weigh(chunk["text"], log_ratios)], names
            )

    return texts.mapInArrow(
        compute_weights, ", ".join(f"{name} bigint" for name in names)
    )


def _with_rank(scored: DataFrame, fraction: float, min_words: int) -> DataFrame:
    eligible = F.col("n_words") >= min_words
    key = F.expr("array(-score, doc_id)")
    unranked = scored.withColumn("rank", F.lit(None).cast("bigint"))
    n_samples = math.floor(Fraction(str(fraction)) * scored.where(eligible).count())
    if not n_samples:
        return unranked
    in_sample = eligible & (
        key <= key_literal(kth_smallest(scored.where(eligible), key, n_samples))
    )
    sampled = scored.where(in_sample).withColumn("drawn", F.lit(True))
    ranked = rank_in_group(sampled, "drawn", [F.desc("score"), "doc_id"]).drop("drawn")
    # Duplicate rows can tie on the cutoff key, so some may fall beyond the sample size.
    ranked = ranked.withColumn(
        "rank", F.when(F.col("rank") <= n_samples, F.col("rank"))
    )
    return ranked.unionByName(unranked.where(~in_sample))
