"""Element-wise sums and means of vectors per key.

Spark has no element-wise aggregate for arrays. Each task pre-aggregates its rows by key before the
shuffle, and the partial sums are merged after it. Both steps process one batch at a time, so memory
use does not depend on group size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.vectors import group_sums, to_lists, to_matrix


def sum_vectors(
    df: DataFrame,
    key: str,
    value_col: Column | str = "embedding",
    to_vectors: Callable[[pa.Array], np.ndarray] = to_matrix,
) -> DataFrame:
    """Compute ``vector_sum`` and ``vector_count`` per key.

    ``to_vectors`` converts a batch of ``value_col`` to a matrix. Pass an encoder to sum post
    embeddings in the same task that computes them.
    """

    def extract_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return to_vectors(batch["value"]), np.ones(batch.num_rows)

    partial_sums = _sum_batches_by_key(
        df.select(key, value_col).toDF(key, "value"), key, extract_vectors
    )
    return merge_vector_sums(partial_sums, key)


def sum_weighted_vectors(df: DataFrame, key: str, weight_col: str) -> DataFrame:
    """Like ``sum_vectors``, but weight each ``embedding`` by the integer in ``weight_col``."""

    def apply_weights(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        weights = np.asarray(batch[weight_col])
        return to_matrix(batch["embedding"]) * weights[:, None], weights

    partial_sums = _sum_batches_by_key(
        df.select(key, weight_col, "embedding"), key, apply_weights
    )
    return merge_vector_sums(partial_sums, key)


def merge_vector_sums(sums: DataFrame, key: str) -> DataFrame:
    """Merge partial results of ``sum_vectors`` into one row per key."""

    def extract_sums(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return to_matrix(batch["vector_sum"]), np.asarray(batch["vector_count"])

    return _sum_batches_by_key(
        sums.repartition(key).sortWithinPartitions(key), key, extract_sums
    )


def mean_vector() -> Column:
    """Return an expression that computes the mean vector from a ``sum_vectors`` row."""
    return F.expr("transform(vector_sum, total -> total / vector_count)")


def _sum_batches_by_key(
    df: DataFrame,
    key: str,
    get_sums_and_counts: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Sum each batch by key.

    The last group is carried over to the next batch, so sorted input yields one row per key.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in (batch for batch in batches if batch.num_rows):
            keys, (vectors, counts) = batch[key], get_sums_and_counts(batch)
            if pending_group is not None:
                keys = pa.concat_arrays([pending_group[key], keys])
                vectors = np.vstack([to_matrix(pending_group["vector_sum"]), vectors])
                counts = np.concatenate([pending_group["vector_count"], counts])
            encoded_keys = keys.dictionary_encode(null_encoding="encode")
            group_ids = np.asarray(encoded_keys.indices)
            num_groups = len(encoded_keys.dictionary)
            aggregated = pa.record_batch(
                {
                    key: encoded_keys.dictionary,
                    "vector_sum": to_lists(group_sums(vectors, group_ids, num_groups)),
                    "vector_count": np.bincount(group_ids, counts, num_groups).astype(
                        np.int64
                    ),
                }
            )
            if num_groups > 1:
                yield aggregated.slice(0, num_groups - 1)
            pending_group = aggregated.take([num_groups - 1])
        if pending_group is not None:
            yield pending_group

    key_type = df.schema[key].dataType.simpleString()
    return df.mapInArrow(
        sum_partition,
        f"{key} {key_type}, vector_sum array<double>, vector_count bigint",
    )
