"""Encode a corpus using a table of its distinct words, and decode it using the vocabulary.

1. Texts are split into words. Each *block* of consecutive documents is dictionary-encoded, so its
   texts become sequences of *slots* (indices into the block's distinct words).
2. The blocks' words are hash-partitioned, and each distinct word is encoded once in a word table.
3. The blocks' words are joined to that table. The token ids are shuffled back to their blocks,
   matched to their slots, and expanded to every occurrence.

Each word is shuffled once per block rather than once per occurrence, so frequent words do not
become hot keys. All words for a block and partition are packed into one row. Similarly, decoding
joins each distinct id in a task to its piece once, then expands the pieces to every occurrence.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.llm.arrays import (
    RaggedArray,
    rebatch_by_size,
    run_starts,
    compress_ints,
    decompress_ints,
)
from chattermap.llm.corpus import select_texts
from chattermap.llm.joins import repartition_and_group
from chattermap.llm.shingles import string_hashes
from chattermap.llm.tokenizing import ID_TYPE, SharedTokenizer, split_words
from chattermap.operators.skew import repartition_if_small

BLOCK_BYTES = 32 << 20
# Bytes of input text per word table partition, and therefore per join task.
PARTITION_BYTES = 16 << 20
# Number of words in a block to expand to token ids at a time.
_WORDS_PER_BATCH = 1 << 18

_BLOCK_SCHEMA = "block long, doc_ids binary, lengths binary, slots binary, homes binary"
_WORD_COLUMNS = "words binary, words_sizes binary"
_ID_COLUMNS = "ids binary, ids_sizes binary"


def encode(
    documents: DataFrame, tokenizer: SharedTokenizer, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and token ``ids`` as little-endian 32-bit integers.

    Null or empty texts produce no ids, and duplicate rows are preserved. The input is re-read
    rather than persisted, so the job fails if the documents change between reads.
    """
    texts = select_texts(documents)
    [total_bytes] = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    min_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(min_partitions, total_bytes // PARTITION_BYTES)
    short_id = tokenizer.encoder().shortest_id_type()

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
        return (
            _Block(chunk, partitions)
            for chunk in rebatch_by_size(batches, limit=block_bytes)
        )

    def encode_distinct(uses: pa.Table) -> pa.Table:
        words = pc.unique(_unpack(uses, "words"))
        encoded = tokenizer.encoder().encode_words(words.view(pa.string()))
        ids = encoded.astype(short_id).to_binary()
        offsets = np.array([0, len(words)])
        columns = {**_pack(words, offsets, "words"), **_pack(ids, offsets, "ids")}
        return pa.table({"partition": uses["partition"][:1], **columns})

    texts = repartition_if_small(texts).sortWithinPartitions("doc_id", "text")
    blocks = texts.mapInArrow(
        lambda batches: map(_Block.row, iter_blocks(batches)), _BLOCK_SCHEMA
    )
    block_words = texts.mapInArrow(
        lambda batches: map(_Block.uses, iter_blocks(batches)),
        f"block long, partition long, {_WORD_COLUMNS}",
    )
    grouped_words = repartition_and_group(block_words, "partition", partitions)
    word_table = grouped_words.applyInArrow(
        encode_distinct, f"partition long, {_WORD_COLUMNS}, {_ID_COLUMNS}"
    )
    token_ids = grouped_words.cogroup(
        repartition_and_group(word_table, "partition", partitions)
    ).applyInArrow(_join_ids, f"block long, partition long, {_ID_COLUMNS}")
    return (
        repartition_and_group(blocks, "block", partitions)
        .cogroup(repartition_and_group(token_ids, "block", partitions))
        .applyInArrow(
            partial(_assemble_document_ids, short_id), "doc_id long, ids binary"
        )
    )


def decode(encoded: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Decode token ids with a byte-level vocabulary, returning ``doc_id``, ``ids`` and ``text``.

    Special tokens are included in the text. As in the tokenizer library, unknown ids are skipped
    and invalid UTF-8 becomes U+FFFD. Null or empty ids decode to an empty string. The vocabulary
    has a fixed size and is broadcast, which preserves row order and avoids a shuffle.
    """
    if tokenizer.decoder_kind() != "ByteLevel":
        raise ValueError(
            "Only a tokenizer with a byte-level decoder can give texts back"
        )
    pieces = tokenizer.encoder().pieces()
    vocabulary = pa.table({"id": list(pieces), "piece": list(pieces.values())})
    return (
        encoded.selectExpr("CAST(doc_id AS BIGINT)", "coalesce(ids, X'') AS ids")
        .mapInArrow(_emit_id_lookups, "id long, doc_id long, ids binary")
        .join(
            F.broadcast(encoded.sparkSession.createDataFrame(vocabulary)), "id", "left"
        )
        .mapInArrow(_decode_documents, "doc_id long, ids binary, text string")
    )


class _Block:
    """Dictionary-encoded documents, with each slot's word and hash partition (``homes``)."""

    def __init__(self, chunk: pa.RecordBatch, partitions: int):
        self._words, slots = split_words(chunk["text"])
        self._homes = (string_hashes(self._words) % partitions).astype(np.int64)
        self._fields = {
            "doc_ids": chunk["doc_id"].to_numpy().tobytes(),
            "lengths": compress_ints(slots.sizes),
            "slots": compress_ints(slots.values),
            "homes": compress_ints(self._homes),
        }
        # Key the block by a content hash so it cannot be joined to another block's token ids.
        word_bytes = RaggedArray.from_binary(self._words, np.uint8).values
        self._name = (
            xxhash.xxh3_64_intdigest(b"".join([*self._fields.values(), word_bytes]))
            >> 1
        )

    def row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"block": self._name, **self._fields}])

    def uses(self) -> pa.RecordBatch:
        order = np.argsort(self._homes, kind="stable")
        starts = np.flatnonzero(run_starts(self._homes[order]))
        keys = {
            "block": np.full(len(starts), self._name),
            "partition": self._homes[order[starts]],
        }
        words = _pack(self._words.take(order), np.append(starts, len(order)), "words")
        return pa.record_batch(keys | words)


def _release_arrow_memory() -> None:
    """Release Arrow memory left by earlier tasks, since one task here can use three workers."""
    pa.default_memory_pool().release_unused()


def _pack(items: pa.Array, offsets: np.ndarray, name: str) -> dict[str, pa.Array]:
    """Pack ``items[offsets[i]:offsets[i + 1]]`` into row ``i`` of a data and a sizes column."""
    data = RaggedArray.from_binary(items, np.uint8)
    return {
        name: RaggedArray(data.values, data.offsets[offsets]).to_binary(),
        f"{name}_sizes": RaggedArray(data.sizes.astype(np.uint32), offsets).to_binary(),
    }


def _unpack(packed: pa.Table, name: str) -> pa.Array:
    sizes = RaggedArray.from_binary(packed[f"{name}_sizes"], np.uint32).values
    return RaggedArray.from_sizes(
        RaggedArray.from_binary(packed[name], np.uint8).values, sizes
    ).to_binary()


def _join_ids(uses: pa.Table, table: pa.Table) -> pa.Table:
    indices = pc.index_in(_unpack(uses, "words"), value_set=_unpack(table, "words"))
    offsets = RaggedArray.from_binary(uses["words_sizes"], np.uint32).offsets
    ids = _pack(_unpack(table, "ids").take(indices), offsets, "ids")
    return pa.table({"block": uses["block"], "partition": uses["partition"], **ids})


def _assemble_document_ids(
    short_id: np.dtype, blocks: pa.Table, answers: pa.Table
) -> pa.Table:
    """Expand slots to token ids for each document in one block or several identical blocks."""
    if not len(blocks):
        raise RuntimeError(
            "The documents changed while they were encoded; store them first"
        )
    _release_arrow_memory()
    block = blocks.slice(0, 1).to_pylist()[0]
    slots = RaggedArray.from_sizes(
        decompress_ints(block["slots"]), decompress_ints(block["lengths"])
    )
    ids_by_partition = answers.take(
        pc.sort_indices(answers["partition"])[:: len(blocks)]
    )
    slot_order = np.argsort(decompress_ints(block["homes"]), kind="stable")
    widened_ids = RaggedArray.from_binary(
        _unpack(ids_by_partition, "ids"), short_id
    ).astype(ID_TYPE)
    ids_by_slot = widened_ids.to_binary().take(np.argsort(slot_order))

    batch_offsets = np.arange(_WORDS_PER_BATCH, len(slots.values), _WORDS_PER_BATCH)
    bounds = np.unique([0, *np.searchsorted(slots.offsets, batch_offsets), len(slots)])
    chunks = (slots.between(start, stop) for start, stop in zip(bounds, bounds[1:]))
    ids = pa.chunked_array(
        [chunk.expand(ids_by_slot, ID_TYPE).to_binary() for chunk in chunks]
    )
    encoded = pa.table(
        {"doc_id": np.frombuffer(block["doc_ids"], np.int64), "ids": ids}
    )
    return pa.concat_tables([encoded] * len(blocks))


def _emit_id_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each chunk of documents, preceded by a lookup row for each ``id`` new to this task."""
    _release_arrow_memory()
    seen_ids = pa.array([], pa.uint32())
    for chunk in rebatch_by_size(batches, "ids"):
        distinct_ids = pc.unique(RaggedArray.from_binary(chunk["ids"], ID_TYPE).values)
        new_ids = distinct_ids.filter(pc.invert(pc.is_in(distinct_ids, seen_ids)))
        seen_ids = pa.concat_arrays([seen_ids, new_ids])
        null_rows = chunk.take(pa.nulls(len(new_ids), pa.int64()))
        yield null_rows.add_column(0, "id", new_ids.cast(pa.int64()))
        yield chunk.add_column(0, "id", pa.nulls(len(chunk), pa.int64()))


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cache the ``piece`` joined to each lookup row and use the cache to decode the documents."""
    _release_arrow_memory()
    cache = pa.record_batch(
        {"id": pa.array([], pa.uint32()), "piece": pa.array([], pa.binary())}
    )
    for batch in batches:
        lookup_rows = batch.select(["id", "piece"]).drop_null().cast(cache.schema)
        cache = pa.concat_batches([cache, lookup_rows])
        pieces = pa.concat_arrays([cache["piece"], pa.array([b""])])
        documents = batch.select(["doc_id", "ids"]).filter(batch["ids"].is_valid())
        for chunk in rebatch_by_size([documents], "ids"):
            ids = RaggedArray.from_binary(chunk["ids"], ID_TYPE)
            indices = pc.index_in(ids.values, value_set=cache["id"]).fill_null(
                len(cache)
            )
            text_bytes = (
                RaggedArray(indices.to_numpy(), ids.offsets)
                .expand(pieces, np.uint8)
                .to_binary()
            )
            texts = [text.decode(errors="replace") for text in text_bytes.to_pylist()]
            yield chunk.append_column("text", pa.array(texts))
