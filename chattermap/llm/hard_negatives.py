"""Mine training triplets: an anchor, a same-label positive and a different-label hard negative.

Vectors are quantized to integers, so scores and ties are reproducible across machines. Anchors and
candidates are hash-partitioned into blocks by id, regardless of label, and each pair of blocks
forms a tile of bounded size. Each tile emits only a few entries per anchor. The first pass over the
tiles finds the positives, whose scores define the windows the second pass searches for negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chattermap.llm.heaps import HIGHEST, LOWEST, TopKHeaps
from chattermap.llm.strassen import inner_products
from chattermap.operators.skew import get_top_per_group
from chattermap.sources.workspace import materialize

# Approximate limit on vector components per tile, for anchors and candidates separately.
VALUES_PER_BLOCK = 1 << 22
# Anchor and candidate batch sizes for each matrix multiplication within a tile.
_STRIP_ANCHORS, _STRIP_CANDIDATES = 128, 2048

_HEAP_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(("anchor_id", "window_id", "high", "vec_id", "score"), "i8")
)


@dataclass(frozen=True)
class NegativeMiner:
    """Hard negative miner that selects triplets by inner product.

    Each component ``x`` is quantized to ``floor(scale * x)``, and a row's score is its inner
    product with the anchor. Rows rank by descending score, then ascending id. An anchor's positives
    are the top ``positives`` other rows with its label. For each positive, the negatives are the
    top ``negatives`` rows with a different label and ``min_percent`` to 100 percent of its score.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    scale: int = 256
    block_numbers: int = VALUES_PER_BLOCK

    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Return one row per triplet, with both scores and the negative's 1-based ``rank``.

        ``embeddings`` has a ``vec_id``, an integer ``label`` and an ``embedding``; ``is_anchor``
        may use any of its columns. A row is dropped if any of the three is null, if a component is
        null or non-finite, or if its squared norm risks 64-bit overflow. Shorter vectors are
        zero-padded. Duplicate ids are resolved by keeping the smallest (label, vector). Positives
        without negatives produce no rows, and empty input gives an empty result.
        """
        quantized = materialize(self._integer_rows(embeddings, is_anchor))
        tiles = _Tiles(quantized, self.block_numbers)
        anchors = quantized.where("is_anchor")

        unbounded_window_expr = f"array(struct(0L AS id, {LOWEST + 1}L AS low, {HIGHEST}L AS high)) AS windows"
        positives = tiles.best(
            anchors.selectExpr("*", unbounded_window_expr),
            self.positives,
            same_label=True,
        )
        min_score_expr = (
            f"bigint(ceil(CAST(score AS DECIMAL(19)) * {self.min_percent} / 100))"
        )
        windows = positives.groupBy("anchor_id").agg(
            F.expr(
                f"collect_list(struct(vec_id AS id, {min_score_expr} AS low, score AS high))"
            )
        )
        anchors = anchors.join(materialize(windows.toDF("vec_id", "windows")), "vec_id")
        return tiles.best(anchors, self.negatives, same_label=False).selectExpr(
            "anchor_id",
            "window_id AS positive_id",
            "rank",
            "vec_id AS negative_id",
            "high AS positive_score",
            "score AS negative_score",
        )

    def _integer_rows(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        scaled_rows = embeddings.select(
            F.expr("bigint(vec_id) AS vec_id"),
            F.expr("bigint(label) AS label"),
            F.expr(f"transform(embedding, x -> {self.scale} * double(x)) AS scaled"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
        # The larger squared norm bounds any inner product. This also rejects null, NaN and infinity.
        fits_int64 = "aggregate(scaled, 0D, (total, x) -> total + (abs(x) + 1) * (abs(x) + 1)) < 9e18"
        dedup_expr = "min(struct(label, transform(scaled, x -> floor(x)) AS vector, is_anchor)) AS least"
        valid_rows = scaled_rows.dropna().where(fits_int64)
        return (
            valid_rows.groupBy("vec_id")
            .agg(F.expr(dedup_expr))
            .select("vec_id", "least.*")
        )


class _Tiles:
    """Blocked cross join that pairs every anchor block with every candidate block."""

    def __init__(self, rows: DataFrame, block_numbers: int):
        num_rows, num_anchors, max_dim = rows.selectExpr(
            "count(*)", "count_if(is_anchor)", "greatest(max(size(vector)), 1)"
        ).first()
        rows_per_block = max(block_numbers // max_dim, 1)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self._rows = rows
        self._anchor_blocks = max(math.ceil(num_anchors / rows_per_block), 1)
        self._row_blocks = max(math.ceil(num_rows / rows_per_block), parallelism)

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` candidates, ranked, per anchor and score range in ``windows``."""

        def search(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
            batches = _search_tile(anchor_block, row_block, k, same_label)
            return pa.Table.from_batches(batches, _HEAP_ENTRY_SCHEMA)

        block_counts = {
            "anchor_block": self._anchor_blocks,
            "row_block": self._row_blocks,
        }
        grouped_anchors = _replicate_to_tiles(
            anchors, "anchor_block", block_counts
        ).groupBy(*block_counts)
        grouped_candidates = _replicate_to_tiles(
            self._rows, "row_block", block_counts
        ).groupBy(*block_counts)
        entries = grouped_anchors.cogroup(grouped_candidates).applyInArrow(
            search, from_arrow_schema(_HEAP_ENTRY_SCHEMA)
        )
        entries = entries.withColumn("heap", F.struct("anchor_id", "window_id"))
        return get_top_per_group(entries, "heap", [F.desc("score"), "vec_id"], k)


def _replicate_to_tiles(
    rows: DataFrame, partition_col: str, block_counts: dict[str, int]
) -> DataFrame:
    """Hash each row to a ``partition_col`` block and replicate it across the other side's blocks."""
    block_cols = [
        (
            F.expr(f"int(pmod(xxhash64(vec_id), {num_blocks})) AS {block_col}")
            if block_col == partition_col
            else F.expr(f"explode(sequence(0, {num_blocks - 1})) AS {block_col}")
        )
        for block_col, num_blocks in block_counts.items()
    ]
    # Both sides derive from one DataFrame, so alias the columns to avoid ambiguity in the cogroup.
    return rows.select(*(F.col(name).alias(name) for name in rows.columns), *block_cols)


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, k: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the tile's top ``k`` heap entries for each anchor and score window."""
    if not (anchors.num_rows and candidates.num_rows):
        return
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    labels = candidates["label"].to_numpy()
    vectors = _to_padded_matrix(candidates["vector"].combine_chunks())
    for batch in anchors.sort_by("label").to_batches(_STRIP_ANCHORS):
        anchor_indices = np.repeat(
            np.arange(len(batch)), batch["windows"].value_lengths()
        )
        window_ids, min_scores, max_scores = (
            f.to_numpy() for f in batch["windows"].flatten().flatten()
        )
        anchor_ids, anchor_labels = (
            batch[name].to_numpy()[anchor_indices] for name in ("vec_id", "label")
        )
        anchor_vectors = _to_padded_matrix(batch["vector"])
        heaps = TopKHeaps(len(anchor_indices), k)
        candidate_indices = np.flatnonzero(
            np.isin(labels, anchor_labels) | (not same_label)
        )
        for start in range(0, len(candidate_indices), _STRIP_CANDIDATES):
            rows = candidate_indices[start : start + _STRIP_CANDIDATES]
            scores = inner_products(anchor_vectors, vectors[rows])[anchor_indices]
            excluded = (scores < min_scores[:, None]) | (scores > max_scores[:, None])
            excluded |= (anchor_labels[:, None] == labels[rows]) != same_label
            excluded |= anchor_ids[:, None] == ids[rows]
            heaps.offer(np.where(excluded, LOWEST, scores), ids[rows])
        heap_indices, scores, match_ids = heaps.entries()
        columns = [
            anchor_ids[heap_indices],
            window_ids[heap_indices],
            max_scores[heap_indices],
            match_ids,
            scores,
        ]
        yield pa.record_batch(columns, schema=_HEAP_ENTRY_SCHEMA)


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert integer lists to matrix rows, right-padding shorter lists with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix
