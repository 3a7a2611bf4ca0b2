"""Store a corpus as a single sequence of token ids in patched frame-of-reference blocks.

    <folder>/segments/   one file per shard, in id order. Each row is a few megabytes and holds
                         the encoded blocks, their start offsets and the documents they contain
    <folder>/shards/     each shard's start offset in the global sequence; written last

See ``frame_of_reference`` for the block format. Uncompressed Parquet is only used as a container,
so that Spark handles file commits, executor failures and access to any storage backend.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.llm.arrays import CHUNK_BYTES, RaggedArray, rebatch_by_size
from chattermap.llm.corpus import select_texts
from chattermap.llm.frame_of_reference import (
    BLOCK_IDS,
    PERCENTILE,
    decode_blocks,
    encode_blocks,
)
from chattermap.llm.shards import group_into_shards
from chattermap.llm.tokenizing import SharedTokenizer

_SEGMENT_SCHEMA = (
    "shard int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,"
    " block_starts binary, blocks binary"
)
_OFFSET_TYPE = "<u4"


class TokenStore:
    """Read and write a folder of token files. Ids are returned as little-endian 32-bit integers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._segments_path = f"{folder}/segments"
        self._shards_path = f"{folder}/shards"

    def write(
        self,
        documents: DataFrame,
        tokenizer: SharedTokenizer,
        end_id: int,
        percentile: float = PERCENTILE,
        shard_bytes: int = CHUNK_BYTES,
    ) -> None:
        """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order.

        A null or empty text is stored as just ``end_id``. Rows with the same ``doc_id`` are all
        stored, ordered by text. Empty input creates an empty store. Fails if the store exists.
        """

        def to_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            offset = 0
            for chunk in rebatch_by_size(batches):
                ids = tokenizer.encoder().encode_texts(chunk["text"], end_id)
                blocks, block_starts = encode_blocks(ids.values, percentile)
                yield pa.record_batch(
                    {
                        "shard": chunk["shard"][:1],
                        "offset": [offset],
                        "n_tokens": [len(ids.values)],
                        "doc_ids": [chunk["doc_id"].to_numpy()],
                        "doc_tokens": [ids.sizes],
                        "block_starts": [block_starts.astype(_OFFSET_TYPE).tobytes()],
                        "blocks": [blocks.tobytes()],
                    }
                )
                offset += len(ids.values)

        sharded_texts = group_into_shards(select_texts(documents), shard_bytes)
        sharded_texts.mapInArrow(to_segments, _SEGMENT_SCHEMA).write.option(
            "parquet.enable.dictionary", "false"
        ).parquet(self._segments_path, compression="none")
        # One row per shard, so the unpartitioned window sees at most about a million rows.
        totals = (
            self._stored().groupBy("shard").agg(F.expr("sum(n_tokens) AS n_tokens"))
        )
        start_expr = "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS shard_start"
        totals.selectExpr("shard", start_expr).write.parquet(self._shards_path)

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``."""

        def to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in _rows(batches):
                ids = _read_ids(segment, 0, segment["n_tokens"])
                ids = RaggedArray.from_sizes(ids, segment["doc_tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": segment["doc_ids"],
                        "start": segment["start"] + ids.offsets[:-1],
                        "n_tokens": ids.sizes,
                        "ids": ids.to_binary(),
                    }
                )

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self._placed().mapInArrow(to_documents, schema)

    def between(self, start: int, stop: int) -> DataFrame:
        """Read the token ids at offsets ``[start, stop)`` as rows of ``start`` and ``ids``.

        Uses the block offset index to decode only the blocks that overlap the range.
        """

        def to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in _rows(batches):
                offset = max(start - segment["start"], 0)
                ids = _read_ids(
                    segment, offset, min(stop - segment["start"], segment["n_tokens"])
                )
                yield pa.record_batch(
                    {"start": [segment["start"] + offset], "ids": [ids.tobytes()]}
                )

        overlaps = f"greatest(start, {start}) < least(start + n_tokens, {stop})"
        return (
            self._placed()
            .where(overlaps)
            .mapInArrow(to_slices, "start long, ids binary")
        )

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(_SEGMENT_SCHEMA).parquet(self._segments_path)

    def _placed(self) -> DataFrame:
        """Read the segments and add their global ``start`` offsets."""
        shards = F.broadcast(self._spark.read.parquet(self._shards_path))
        segments = self._stored().join(shards, "shard")
        return segments.withColumn("start", F.expr("shard_start + offset"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _read_ids(segment: dict, start: int, stop: int) -> np.ndarray:
    block_starts = np.frombuffer(segment["block_starts"], _OFFSET_TYPE)
    selected_starts = block_starts[start // BLOCK_IDS : (stop - 1) // BLOCK_IDS + 1]
    ids = decode_blocks(np.frombuffer(segment["blocks"], np.uint8), selected_starts)
    return ids[start % BLOCK_IDS :][: stop - start]
