"""Remove every long substring that occurs more than once in a corpus (Lee et al., 2022).

A suffix array of the full corpus does not fit on one machine. However, only suffixes that match
over a full window need to be co-located, and those share an anchor. The suffix array is therefore
built in blocks partitioned by anchor:

1. Split texts into segments, keeping only their offsets and hashes. An anchor that occurs once
   cannot be part of a duplicate, so most of the corpus is never indexed.
2. Deduplicate identical segments into one row with a count, regardless of the number of copies.
3. Group segments into blocks by anchor and find duplicates with the Burrows-Wheeler transform.
4. Recurse on hot anchors, where a common line or passage produces more segments than fit in a
   block, using a longer anchor to separate them. Once the anchor spans the full window, all
   segments that share it deduplicate to one. Segments of hot anchors are mostly duplicates, so
   they are first deduplicated within each task.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chattermap.functions.columns import sql_to_columns
from chattermap.llm.anchors import split_into_segments, deduplicate_segments
from chattermap.llm.arrays import RaggedArray, rebatch_by_size
from chattermap.llm.burrows_wheeler import repeated_spans
from chattermap.llm.corpus import select_texts
from chattermap.llm.joins import MIN_ROWS_PER_SALT, salted_join
from chattermap.llm.selection import flag_possible_matches
from chattermap.operators.skew import KeyLoad
from chattermap.sources.workspace import ScratchDirectory, materialize

MIN_LENGTH = 400
# Anchor lengths as fractions of a window. Short anchors give fewer segments; long ones reduce skew.
ANCHOR_SIZE_RATIOS = (0.32, 0.92, 1)
# Target segment bytes per block, and the most that a single anchor can contribute.
BLOCK_BYTES = 1 << 17
# Searching is far more expensive than reading, so limit each task to a few seconds of work.
TASK_BYTES = 4 << 20

# Composite key of a text: a document's id and content hash, or a segment's digest.
_KEY_COLUMNS = ["key", "subkey"]
_INTEGER_COLUMNS = (
    *_KEY_COLUMNS,
    "copies",
    "start",
    "size",
    "anchor",
    "sightings",
    "kind",
    "subkind",
)
_SEGMENT_SCHEMA = pa.schema(
    {**dict.fromkeys(_INTEGER_COLUMNS, pa.int64()), "folded": pa.bool_()}
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def remove_duplicate_substrings(
    documents: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each document's UTF-8 length ``n_bytes``, ``removed`` spans and ``kept`` bytes.

    A byte is removed if it lies in a window of ``min_length`` bytes that also occurs elsewhere, in
    the same document or another. All occurrences are removed, including overlapping ones, and
    matches never cross documents. Spans are maximal, sorted ``[start, end)`` ranges. They can end
    mid-character, which is why ``kept`` is binary. ``block_bytes`` only affects performance.

    Null texts are treated as empty, short texts are kept, and long texts are searched in full. Rows
    with a null id are dropped; every other row produces one output row. Duplicate rows match each
    other like any two documents. An empty corpus returns no rows.
    """
    if min_length < 1:
        raise ValueError("A repeat is at least one byte long")
    texts = select_texts(documents).selectExpr(
        "doc_id AS key",
        "xxhash64(text) AS subkey",
        "binary(text) AS bytes",
        "1L AS copies",
    )
    anchor_sizes = sorted(
        {math.ceil(min_length * ratio) for ratio in ANCHOR_SIZE_RATIOS}
    )
    with ScratchDirectory(documents.sparkSession, "repeats") as scratch:
        spans = _DuplicateSubstringSearch(scratch, min_length, block_bytes).spans(
            texts, anchor_sizes, alike=False
        )
        # The collected list is bounded because a text has fewer spans than bytes.
        sorted_spans = F.expr("sort_array(collect_list(struct(start, end))) AS spans")
        spans = materialize(spans.groupBy(*_KEY_COLUMNS).agg(sorted_spans))

    flagged = flag_possible_matches(texts, spans, "key")
    unchanged = flagged.where("NOT possible").selectExpr(
        "key AS doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "array() AS removed",
        "bytes AS kept",
    )
    candidates = _salted_join_on_pair(
        flagged.where("possible"), spans, _KEY_COLUMNS, "left"
    )
    cleaned = candidates.select("key", "bytes", "spans").mapInArrow(
        _remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )
    return cleaned.unionByName(unchanged)


@dataclass(frozen=True)
class _DuplicateSubstringSearch:
    """Duplicate substring search over texts with ``key``, ``subkey``, ``bytes`` and ``copies``."""

    scratch: ScratchDirectory
    window: int
    block_bytes: int

    def spans(
        self, texts: DataFrame, anchor_sizes: Sequence[int], alike: bool
    ) -> DataFrame:
        """Find the ``start`` and ``end`` of each text's duplicate spans, which may overlap.

        Set ``alike`` for highly redundant texts to deduplicate within each task before any shuffle.
        """
        anchor_size, *longer_sizes = anchor_sizes
        segments = self._segments(texts, anchor_size, alike)
        candidates = self._sharing_anchors(
            segments.where("NOT folded"), can_split=bool(longer_sizes)
        )
        distinct = self._folded(candidates, texts)
        sizes = dict(distinct.groupBy("crowded").sum("size").collect())
        matches = self._search_blocks(
            distinct.where("NOT crowded"), sizes.get(False, 0)
        )
        if True in sizes:
            matches = matches.union(
                self.spans(distinct.where("crowded"), longer_sizes, alike=True)
            )
        matches = matches.toDF("kind", "subkind", "first", "stop")
        text_spans = _salted_join_on_pair(
            candidates, matches, ["kind", "subkind"]
        ).selectExpr(*_KEY_COLUMNS, "start + first AS start", "start + stop AS end")
        return text_spans.union(
            segments.where("folded").selectExpr(*_KEY_COLUMNS, "start", "start + size")
        )

    def _segments(self, texts: DataFrame, anchor_size: int, alike: bool) -> DataFrame:
        window = self.window

        def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch_by_size(batches, "bytes"):
                data = RaggedArray.from_binary(chunk["bytes"], np.uint8)
                columns = split_into_segments(data, window, anchor_size)
                columns["folded"] = np.zeros(len(columns["owner"]), bool)
                for name in (*_KEY_COLUMNS, "copies"):
                    columns[name] = chunk[name].to_numpy()[columns["owner"]]
                yield pa.record_batch(
                    deduplicate_segments(columns) if alike else columns,
                    schema=_SEGMENT_SCHEMA,
                )

        eligible = texts.where(F.length("bytes") >= window).select(
            *_KEY_COLUMNS, "copies", "bytes"
        )
        return self.scratch.table(
            eligible.mapInArrow(split_texts, from_arrow_schema(_SEGMENT_SCHEMA))
        )

    def _sharing_anchors(self, segments: DataFrame, can_split: bool) -> DataFrame:
        """Keep segments whose anchor occurs more than once, flagging hot anchors as ``crowded``."""
        aggregates = sql_to_columns(
            "sum(sightings * copies) > 1 AS shared",
            f"{can_split} AND sum(size) > {self.block_bytes} AS crowded",
        )
        anchors = (
            segments.groupBy("anchor").agg(*aggregates).where("shared").drop("shared")
        )
        return self.scratch.table(
            salted_join(segments.drop("sightings"), anchors, "anchor")
        )

    def _folded(self, segments: DataFrame, texts: DataFrame) -> DataFrame:
        """Extract each distinct segment as its own text, from the source with the smallest key."""
        distinct = (
            segments.groupBy("kind", "subkind", "anchor", "size", "crowded")
            .agg(
                *sql_to_columns(
                    "sum(copies) AS copies", "min(struct(key, subkey, start)) AS holder"
                )
            )
            .select("*", "holder.*")
        )
        slices_expr = "collect_list(struct(kind, subkind, anchor, size, crowded, copies, start)) AS cuts"
        slices = self.scratch.table(
            distinct.groupBy(*_KEY_COLUMNS).agg(F.expr(slices_expr))
        )
        sources = (
            flag_possible_matches(texts, slices, "key")
            .where("possible")
            .select(*_KEY_COLUMNS, "bytes")
        )
        segment_expr = """struct(
            cut.kind AS key, cut.subkind AS subkey, cut.anchor, cut.size, cut.crowded, cut.copies,
            substr(bytes, cut.start + 1, cut.size) AS bytes
        )"""
        joined = sources.dropDuplicates(_KEY_COLUMNS).join(
            slices.hint("merge"), _KEY_COLUMNS
        )
        return self.scratch.table(
            joined.selectExpr(f"inline(transform(cuts, cut -> {segment_expr}))")
        )

    def _search_blocks(self, segments: DataFrame, size: int) -> DataFrame:
        window = self.window
        block_bytes = self.block_bytes

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _align_chunks_to_anchors(
                rebatch_by_size(batches, "bytes", block_bytes)
            ):
                strings = RaggedArray.from_binary(block["bytes"], np.uint8)
                indices, starts, ends = repeated_spans(
                    strings, block["copies"].to_numpy(), window
                )
                keys = block.select(_KEY_COLUMNS).take(indices)
                yield keys.append_column("start", starts).append_column("end", ends)

        cores = segments.sparkSession.sparkContext.defaultParallelism
        n_partitions = (
            max(size // TASK_BYTES, min(size // block_bytes, 2 * cores - 1)) + 1
        )
        return self.scratch.table(
            segments.select(*_KEY_COLUMNS, "anchor", "copies", "bytes")
            .repartition(n_partitions, "anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                search_partition, "key bigint, subkey bigint, start bigint, end bigint"
            )
        )


def _align_chunks_to_anchors(
    chunks: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted chunks, carrying the last anchor forward so that none is split."""
    carryover = []
    for chunk in chunks:
        rows = pa.concat_batches([*carryover, chunk])
        anchors = rows["anchor"].to_numpy()
        if split_index := int(np.searchsorted(anchors, anchors[-1])):
            yield rows[:split_index]
        carryover = [rows[split_index:]]
    yield from carryover


def _salted_join_on_pair(
    rows: DataFrame, lookup: DataFrame, key_pair: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on two columns, salting hot keys in the first to spread their rows across tasks."""
    load = KeyLoad.measure(rows, key_pair[0], MIN_ROWS_PER_SALT)
    join_keys = [*load.join_keys, key_pair[1]]
    return load.salt(rows).join(load.replicate(lookup).hint("merge"), join_keys, how)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_size(batches, "bytes"):
        rows = []
        for doc_id, data, spans in zip(*chunk.to_pydict().values()):
            removed = _merged(spans or [])
            offsets = [
                0,
                *(offset for span in removed for offset in span.values()),
                len(data),
            ]
            kept = b"".join(
                data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
            rows.append(
                {
                    "doc_id": doc_id,
                    "n_bytes": len(data),
                    "removed": removed,
                    "kept": kept,
                }
            )
        yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)


def _merged(sorted_spans: Iterable[dict[str, int]]) -> list[dict[str, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by ``start``."""
    merged = []
    for span in sorted_spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged
