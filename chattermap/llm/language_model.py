"""Score documents with a stupid backoff n-gram model (Brants et al., 2007) of the whole corpus.

For each n-gram length the job is an aggregation and a join:

    n-grams(block, partition, ngram, count)   the exploded documents, pre-aggregated per block
    counts(partition, ngram, total)           n-grams grouped by hash partition and n-gram
    totals(block, partition, total)           n-grams joined to counts

The totals are then joined back to their block, where word scores are summed per document. A *block*
is a few megabytes of consecutive documents, so even the most frequent n-gram has only one entry per
block. There are about as many n-grams as words, so each row packs all entries of one block and
partition.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
from chattermap.llm.shingles import ngrams, dictionary_encode_words
from chattermap.operators.skew import repartition_if_small
from chattermap.sources.workspace import ScratchDirectory, materialize

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 8 << 20
# Approximate maximum number of n-grams per hash partition, and therefore per task.
PARTITION_NGRAMS = 1 << 20
# Totals are shuffled as one byte each. The few at or above this value go in an overflow array.
_COUNT_OVERFLOW_MARKER = 255

_BLOCK_SCHEMA = (
    "n_words long, doc_ids binary, lengths binary, vocabulary binary, slots binary"
)


def backoff_scores(
    documents: DataFrame,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_score`` (natural log) and ``perplexity`` for each row.

    A word's score is count(context, word) / count(context), using the longest context of up to
    ``order`` - 1 words with a nonzero score, times ``backoff`` for each context word dropped. An
    out-of-vocabulary word is scored as if seen once, with one more ``backoff`` factor. Counts are
    leave-one-out so that a document cannot predict itself, but duplicate texts and rows still
    contribute to each other's counts.

    Null or blank text has no words, a log score of 0 and a null perplexity. Empty input returns
    no rows.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_to_block, rebatch_by_size(batches, limit=block_bytes))

    spark = documents.sparkSession
    blocks = repartition_if_small(select_texts(documents)).mapInArrow(
        to_blocks, _BLOCK_SCHEMA
    )
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    total_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        total_words // PARTITION_NGRAMS,
    )

    def score_group(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _score_block(block.to_pylist()[0], totals, order, backoff, total_words)

    with ScratchDirectory(spark, "ngrams") as scratch:
        totals = scratch.table(_corpus_ngram_counts(blocks, 1, num_partitions))
        for ngram_size in range(2, order + 1):
            totals = totals.union(
                scratch.table(_corpus_ngram_counts(blocks, ngram_size, num_partitions))
            )
        scores = materialize(
            repartition_and_group(blocks, "block", num_partitions)
            .cogroup(repartition_and_group(totals, "block", num_partitions))
            .applyInArrow(score_group, "doc_id long, n_words long, log_score double")
        )
    return scores.withColumn(
        "perplexity", F.expr("exp(-try_divide(log_score, n_words))")
    )


def _to_block(chunk: pa.RecordBatch) -> pa.RecordBatch:
    vocabulary, word_indices = dictionary_encode_words(chunk["text"])
    return pa.record_batch(
        {
            "n_words": [len(word_indices.values)],
            "doc_ids": [chunk["doc_id"].to_numpy().tobytes()],
            "lengths": [compress_ints(word_indices.sizes)],
            "vocabulary": [vocabulary.tobytes()],
            "slots": [compress_ints(word_indices.values)],
        }
    )


def _decode_block_words(block: dict) -> RaggedArray:
    vocabulary = np.frombuffer(block["vocabulary"], np.uint64)
    return RaggedArray.from_sizes(
        vocabulary[decompress_ints(block["slots"])], decompress_ints(block["lengths"])
    )


def _corpus_ngram_counts(
    blocks: DataFrame, ngram_size: int, num_partitions: int
) -> DataFrame:
    """Return the corpus-wide counts of each block's distinct n-grams, ordered by hash."""

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _block_ngrams(
                    batch.slice(row, 1).to_pylist()[0], ngram_size, num_partitions
                )

    schema = "block long, partition long, ngrams binary, counts binary"
    by_partition = repartition_and_group(
        blocks.mapInArrow(explode_ngrams, schema), "partition", num_partitions
    )
    counts = by_partition.applyInArrow(
        _count, "partition long, ngrams binary, totals binary"
    )
    return (
        by_partition.cogroup(repartition_and_group(counts, "partition", num_partitions))
        .applyInArrow(
            _look_up_counts, "block long, partition long, totals binary, large binary"
        )
        .withColumn("size", F.lit(ngram_size))
    )


def _block_ngrams(block: dict, ngram_size: int, num_partitions: int) -> pa.RecordBatch:
    words = _decode_block_words(block)
    hashes = np.sort(ngrams(words, ngram_size).values[words.places >= ngram_size - 1])
    starts = np.flatnonzero(run_starts(hashes))
    hashes, counts = hashes[starts], np.diff(starts, append=len(hashes)).astype(
        np.uint32
    )
    # Range-partition on the hash, so sorted n-grams are already grouped by partition.
    partition_ids = (
        (hashes >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32)
    ).view(np.int64)
    offsets = np.append(np.flatnonzero(run_starts(partition_ids)), len(hashes))
    return pa.record_batch(
        {
            "block": np.full(len(offsets) - 1, block["block"]),
            "partition": partition_ids[offsets[:-1]],
            "ngrams": RaggedArray(hashes, offsets).to_binary(),
            "counts": RaggedArray(counts, offsets).to_binary(),
        }
    )


def _count(entries: pa.Table) -> pa.Table:
    """Sum one partition's n-gram counts, sorted by hash, omitting n-grams that occur only once."""
    hashes = RaggedArray.from_binary(entries["ngrams"], np.uint64).values
    counts = RaggedArray.from_binary(entries["counts"], np.uint32).values
    sort_order = np.argsort(hashes)
    starts = np.flatnonzero(run_starts(hashes[sort_order]))
    totals = np.add.reduceat(counts[sort_order], starts, dtype=np.int64)
    return pa.table(
        {
            "partition": entries["partition"][:1],
            "ngrams": [hashes[sort_order[starts[totals > 1]]].tobytes()],
            "totals": [totals[totals > 1].tobytes()],
        }
    )


def _look_up_counts(entries: pa.Table, counts: pa.Table) -> pa.Table:
    query_hashes = RaggedArray.from_binary(entries["ngrams"], np.uint64)
    known_hashes = pa.array(RaggedArray.from_binary(counts["ngrams"], np.uint64).values)
    known_totals = pa.array(RaggedArray.from_binary(counts["totals"], np.int64).values)
    totals = (
        known_totals.take(pc.index_in(query_hashes.values, value_set=known_hashes))
        .fill_null(1)
        .to_numpy()
    )
    capped = RaggedArray(
        np.minimum(totals, _COUNT_OVERFLOW_MARKER).astype(np.uint8),
        query_hashes.offsets,
    )
    overflow = RaggedArray(totals, query_hashes.offsets).where(
        totals >= _COUNT_OVERFLOW_MARKER
    )
    keys = entries.select(["block", "partition"])
    return keys.append_column("totals", capped.to_binary()).append_column(
        "large", overflow.to_binary()
    )


def _unpack_counts(packed_counts: pa.Table) -> np.ndarray:
    totals = RaggedArray.from_binary(packed_counts["totals"], np.uint8).values.astype(
        np.int64
    )
    totals[totals == _COUNT_OVERFLOW_MARKER] = RaggedArray.from_binary(
        packed_counts["large"], np.int64
    ).values
    return totals


def _score_block(
    block: dict, totals: pa.Table, order: int, backoff: float, total_words: int
) -> pa.Table:
    words = _decode_block_words(block)
    doc_indices = words.owners
    positions = words.places
    # The count of the empty context is the number of words in all other documents.
    context_counts = np.maximum(total_words - words.sizes, 1)[doc_indices]
    scores = -np.log(context_counts)
    for ngram_size in range(1, order + 1):
        ends = np.flatnonzero(positions >= ngram_size - 1)
        ngram_ranks, _ = _dense_ranks_and_counts(ngrams(words, ngram_size).values[ends])
        doc_ngram_ranks, doc_ngram_counts = _dense_ranks_and_counts(
            ngram_ranks * len(words) + doc_indices[ends]
        )
        packed_counts = totals.filter(pc.field("size") == ngram_size).sort_by(
            "partition"
        )
        other_doc_counts = np.zeros(len(doc_indices), np.int64)
        other_doc_counts[ends] = (
            _unpack_counts(packed_counts)[ngram_ranks]
            - doc_ngram_counts[doc_ngram_ranks]
        )

        scores[ends] += math.log(backoff)
        seen = np.flatnonzero(other_doc_counts)
        scores[seen] = np.log(other_doc_counts[seen] / context_counts[seen])
        context_counts = np.roll(other_doc_counts, 1)
    doc_ids = np.frombuffer(block["doc_ids"], np.int64)
    return pa.table(
        {"doc_id": doc_ids, "n_words": words.sizes, "log_score": words.sums(scores)}
    )


def _dense_ranks_and_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of each value and the count of each distinct value."""
    sort_order = np.argsort(values)
    is_run_start = run_starts(values[sort_order])
    ranks = np.empty(len(values), np.int64)
    ranks[sort_order] = np.cumsum(is_run_start) - 1
    return ranks, np.diff(np.flatnonzero(is_run_start), append=len(values))
