"""Find the k-th smallest key in a table without a global sort (Saukas and Song, 1998).

Each partition reports the median and count of its remaining keys. The pivot is the count-weighted
median of those medians, which has at least a quarter of the remaining keys on either side. A single
scan computes the counts and medians of each side, and the side without the target key is discarded.
This repeats until the pivot is the target. Each scan collects at most three rows per partition.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chattermap.sources.workspace import cached

# Keys per task: the maximum bounds memory, and below the minimum a task is not worth its overhead.
MAX_PARTITION_KEYS = 1 << 21
MIN_PARTITION_KEYS = 256

Key = Sequence[int]


def key_literal(key: Key) -> Column:
    """Convert a key to an array literal that can be compared with a key column."""
    return F.array(*(F.lit(part).cast("bigint") for part in key))


def kth_smallest(df: DataFrame, key: Column, k: int) -> Key:
    """Return the ``k``-th smallest (one-based) integer array key in a materialized DataFrame.

    Arrays are compared lexicographically, and duplicates are counted separately.
    """
    row_count = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if not 1 <= k <= row_count:
        raise ValueError(f"There is no key number {k} among {row_count}")
    partitions = max(
        math.ceil(row_count / MAX_PARTITION_KEYS),
        min(parallelism, row_count // MIN_PARTITION_KEYS),
    )
    with cached(df.select(key.alias("key")).repartition(partitions)) as keys:
        *_, (pivot, _) = iter_quickselect_pivots(keys, k)
    return pivot


def iter_quickselect_pivots(keys: DataFrame, k: int) -> Iterator[tuple[Key, int]]:
    """Yield each pivot and its candidate count. The last pivot is the ``k``-th smallest key."""
    key = F.col("key")
    above_low = F.lit(True)
    below_high = F.lit(True)
    medians = _partition_medians(keys, F.lit(0))
    while True:
        pivot = _weighted_median(medians)
        yield pivot, _size(medians)
        below = key < key_literal(pivot)
        above = key > key_literal(pivot)
        stats = _partition_medians(
            keys.where(above_low & below_high), above.cast("int") - below.cast("int")
        )
        smaller, equal, larger = (
            [row for row in stats if row.side == s] for s in (-1, 0, 1)
        )
        if k <= _size(smaller):
            medians, below_high = smaller, below
        elif k > _size(smaller + equal):
            medians = larger
            above_low = above
            k = k - _size(smaller + equal)
        else:
            return


def _partition_medians(keys: DataFrame, side: Column) -> list[Row]:
    """Collect the ``size`` and ``median`` of each ``side`` within each partition."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if len(batch)]:
            partition = pa.concat_batches(non_empty)
            key_matrix = (
                partition["key"].flatten().to_numpy().reshape(len(partition), -1)
            )
            sides = partition["side"].to_numpy()
            for side_id in np.unique(sides).tolist():
                group = key_matrix[sides == side_id]
                median = group[
                    np.lexsort(group.T[::-1])[(len(group) - 1) // 2]
                ].tolist()
                yield pa.record_batch(
                    {"side": [side_id], "size": [len(group)], "median": [median]}
                )

    schema = "side bigint, size bigint, median array<bigint>"
    return keys.withColumn("side", side).mapInArrow(summarise, schema).collect()


def _weighted_median(medians: Sequence[Row]) -> Key:
    sorted_medians = sorted(medians, key=lambda row: row.median)
    cumulative_counts = np.cumsum([row.size for row in sorted_medians])
    return sorted_medians[
        np.searchsorted(2 * cumulative_counts, cumulative_counts[-1])
    ].median


def _size(medians: Sequence[Row]) -> int:
    return sum(row.size for row in medians)
