"""Sampling, splitting and aggregation of vector tables for iterative algorithms."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.vectors import to_matrix

SEED = 42
# Below this many vectors, an extra task is not worth its startup overhead.
MIN_ROWS_PER_TASK = 1024
VECTOR_BATCH_SIZE = 4096
# Target number of partial sums merged at each node of the tree aggregation.
FAN_IN = 16


class VectorSet:
    """A stored or materialized DataFrame with a unique ``key`` and an ``embedding`` column.

    Use it as a context manager to cache its rows on the executors.
    """

    def __init__(self, vectors: DataFrame, key: str = "user_id"):
        partition_sizes = [
            n for _, n in vectors.groupBy(F.spark_partition_id()).count().collect()
        ]
        self.key = key
        self.size = sum(partition_sizes)
        self.frame = vectors
        self._tasks = len(partition_sizes)
        # Per-vector work is expensive, so repartition skewed or under-partitioned input.
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        target_partitions = min(parallelism, math.ceil(self.size / MIN_ROWS_PER_TASK))
        if (
            partition_sizes
            and max(partition_sizes) > 1.5 * self.size / target_partitions
        ):
            self.frame = vectors.repartition(target_partitions, key)
            self._tasks = target_partitions
        self._stored = vectors

    def __enter__(self) -> "VectorSet":
        self.frame.persist()
        return self

    def __exit__(self, *error: object) -> None:
        self.frame.unpersist()

    def sample(self, rows: int, seed: int) -> DataFrame:
        """Sample up to ``rows`` rows, in an order determined only by the keys and the seed."""
        hash_expr = f"xxhash64({self.key}, {seed}L)"
        # Prefilter by hash during the scan to keep the final sort small regardless of task count.
        fraction = (2 * rows + 100) / max(self.size, 1)
        candidates = self._stored.where(
            f"{hash_expr} / pow(2, 64) + 0.5 <= {fraction}D"
        )
        return candidates.orderBy(F.expr(hash_expr), self.key).limit(rows)

    def slice(self, number: int, num_buckets: int, seed: int) -> DataFrame:
        """Hash all rows into ``num_buckets`` roughly equal buckets and return bucket ``number``."""
        return self._stored.where(
            f"pmod(xxhash64({seed}L, {self.key}), {num_buckets}) = {number}"
        )

    def sum(
        self,
        batch_fn: Callable[[pa.RecordBatch], np.ndarray],
        derived_df: DataFrame | None = None,
    ) -> np.ndarray:
        """Apply ``batch_fn`` to each batch and return the flattened sum, using tree aggregation.

        ``batch_fn`` must return a fixed-size array. Batches come from the vectors or, if given,
        from ``derived_df``, which must be derived from them without a shuffle.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_arrays(
                batch_fn(batch.slice(start, VECTOR_BATCH_SIZE))
                for batch in batches
                for start in range(0, batch.num_rows, VECTOR_BATCH_SIZE)
            )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_arrays(
                np.frombuffer(blob.as_py()) for batch in batches for blob in batch[0]
            )

        df = self.frame.drop(self.key) if derived_df is None else derived_df
        partial_sums, num_partitions = (
            df.mapInArrow(sum_partition, "total binary"),
            self._tasks,
        )
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            repartitioned = partial_sums.repartition(
                num_partitions, F.spark_partition_id()
            )
            partial_sums = repartitioned.mapInArrow(merge_partial_sums, "total binary")
        return sum(np.frombuffer(row.total) for row in partial_sums.collect())


def collect_matrix(df: DataFrame) -> np.ndarray:
    """Collect embeddings to the driver as a matrix. The caller must limit the size of ``df``."""
    return to_matrix(df.select("embedding").toArrow()["embedding"])


def _sum_arrays(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for array in arrays:
        total = (
            array.astype(np.float64)
            if total is None
            else np.add(total, array, out=total)
        )
    if total is not None:
        yield pa.record_batch({"total": [total.tobytes()]})
