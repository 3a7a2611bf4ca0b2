"""Range-partition a corpus by id into shards of roughly equal text size.

Spark's range partitioning relies on sampling, so its boundaries vary between executions, and it
balances rows rather than bytes. These boundaries use exact running totals and are deterministic.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import aggregate_columns
from chattermap.llm.arrays import CHUNK_BYTES, ROW_BYTES, run_starts
from chattermap.sources.workspace import materialize

# Caps the shard index at 16 MB. Beyond this many runs, each shard holds multiple runs.
MAX_SHARDS = 1 << 20


class Shards:
    """A partitioning of texts into shards, numbered from 0 in id order.

    Run n contains the ids whose text starts in the n-th ``run_bytes`` byte range of the corpus.
    Each shard contains one or more complete runs, so runs are independent of the shard count.
    """

    def __init__(self, texts: DataFrame, run_bytes: int = CHUNK_BYTES):
        first_ids, starts = _find_shard_boundaries(texts, run_bytes)
        self.count = max(1, len(first_ids))
        self._run_bytes = run_bytes
        self._first_ids = texts.sparkSession.sparkContext.broadcast(first_ids)
        self._starts = texts.sparkSession.sparkContext.broadcast(starts)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the ``shard`` for each ``doc_id``, and an ``opens`` flag for a shard's first id."""
        first_ids = self._first_ids

        def assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"].to_numpy()
                shards = (
                    np.searchsorted(first_ids.value, ids, "right").astype(np.int32) - 1
                )
                is_first_id = first_ids.value[shards] == ids
                yield batch.append_column("shard", shards).append_column(
                    "opens", is_first_id
                )

        return rows.mapInArrow(
            assign_shards, f"{rows.schema.toDDL()}, shard int, opens boolean"
        )

    def gather(self, texts: DataFrame) -> DataFrame:
        """Add the ``shard`` column and repartition into one sorted partition per shard."""
        return (
            self.assign(texts)
            .drop("opens")
            .repartitionById(self.count, "shard")
            .sortWithinPartitions("doc_id", "text")
        )

    def runs(
        self, shard: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
        """Yield the index and batches of each run in one partition produced by ``gather``."""
        for run_index, slices in itertools.groupby(self._slices(shard), itemgetter(0)):
            yield run_index, map(itemgetter(1), slices)

    def _slices(
        self, shard: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        offset, last_id, last_run = 0, None, 0
        for batch in filter(len, shard):
            ids = batch["doc_id"].to_numpy()
            sizes = (
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
            )
            starts = (
                self._starts.value[batch["shard"][0].as_py()]
                + offset
                + sizes.cumsum()
                - sizes
            )
            is_new_id = run_starts(ids)
            is_new_id[0] = ids[0] != last_id
            runs = np.maximum.accumulate(
                np.where(is_new_id, starts // self._run_bytes, last_run)
            )
            for start, stop in itertools.pairwise(
                [*np.flatnonzero(run_starts(runs)), len(batch)]
            ):
                yield int(runs[start]), batch[start:stop]
            offset = offset + sizes.sum()
            last_id = ids[-1]
            last_run = runs[-1]


def group_into_shards(texts: DataFrame, shard_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Repartition the texts into sorted shards of roughly ``shard_bytes`` each."""
    return Shards(texts, shard_bytes).gather(texts)


def _find_shard_boundaries(
    texts: DataFrame, run_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shard's first id and its byte offset in the corpus."""
    sizes = materialize(
        texts.groupBy("doc_id")
        .agg(F.expr(f"sum(octet_length(text) + {ROW_BYTES}L) AS size"))
        .orderBy("doc_id")
        .withColumn("slice", F.spark_partition_id())
    )
    totals = dict(sorted(sizes.groupBy("slice").sum("size").collect()))
    if not totals:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    shard_bytes = run_bytes * math.ceil(sum(totals.values()) / (MAX_SHARDS * run_bytes))
    prefix_sums = list(itertools.accumulate(totals.values(), initial=0))[:-1]
    offsets = pa.table({"slice": list(totals), "earlier": prefix_sums})
    partition_offsets = texts.sparkSession.createDataFrame(offsets)
    start_expr = "earlier + sum(size) OVER (PARTITION BY slice ORDER BY doc_id) - size"
    boundaries = (
        sizes.join(F.broadcast(partition_offsets), "slice")
        .selectExpr("doc_id", f"{start_expr} AS start")
        .groupBy(F.expr(f"start DIV {shard_bytes} AS shard"))
        .agg(*aggregate_columns("min", "doc_id", "start"))
        .drop("shard")
        .toArrow()
    )
    return np.sort(boundaries["doc_id"].to_numpy()), np.sort(
        boundaries["start"].to_numpy()
    )
